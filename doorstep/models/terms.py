"""Sufficient statistics for linear models: per-fold sums of products of *terms*, in one pass.

The terms are a constant, an indicator per categorical level, the missing indicator and value of
each numeric feature, and the label. Imputation, scaling and one-hot encoding are all linear in
them, so these sums determine any linear model, with its own encoding, on any subset of folds.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import median_low
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from doorstep.functions.names import as_number
from doorstep.operators.encoding import Encoding, NumericStats, level_of
from doorstep.operators.frames import SizeLimitError, collect_at_most
from doorstep.settings import FeatureSpec

# Each collected product uses at least as much memory as this many dense matrix entries.
_ENTRIES_PER_PRODUCT = 8
_SAMPLE_ROWS = 25


class Term(NamedTuple):
    kind: str
    column: str = ""
    level: str | None = None


ONE = Term("one")


@dataclass(frozen=True)
class Moments:
    """Means and covariances of the encoded inputs and the label (last), with the encoding used."""

    encoding: Encoding
    means: np.ndarray
    covariance: np.ndarray


class TermSums:
    """Per-fold sums of term products for training data with a ``fold`` column.

    Each numeric column is shifted by an origin, the median of its first rows, and missing values
    count as 0. Results do not depend on the origin; it only prevents catastrophic cancellation when
    a column's values are far from zero.
    """

    def __init__(self, train: DataFrame, spec: FeatureSpec):
        self.spec = spec
        sample_rows = train.selectExpr(*map(as_number, spec.numeric_and_label)).head(
            _SAMPLE_ROWS
        )
        self.origins = {
            name: median_low(
                [row[index] for row in sample_rows if row[index] is not None] or [0.0]
            )
            for index, name in enumerate(spec.numeric_and_label)
        }

        fixed_terms = [ONE, *(Term("missing", name) for name in spec.numeric)]
        fixed_terms += [Term("value", name) for name in spec.numeric_and_label]
        level_terms = [Term("level", name) for name in spec.categorical]
        pairs = list(combinations_with_replacement(level_terms + fixed_terms, 2))
        sums_df = _sum_by_entry(_sum_by_pattern(train, spec, self.origins), spec, pairs)

        products, self.extremes = [], []
        max_products = spec.max_terms**2 // _ENTRIES_PER_PRODUCT
        for row in collect_at_most(sums_df, max_products, "combinations of two levels"):
            if row.entry < len(pairs):
                a, b = (
                    term._replace(level=v)
                    for term, v in zip(pairs[row.entry], (row.a, row.b))
                )
                products.append((row.fold, a, b, row.total))
            elif row.lo is not None:
                name = spec.numeric[(row.entry - len(pairs)) // 2]
                self.extremes += [(row.fold, name, row.lo), (row.fold, name, row.hi)]

        terms = sorted({*fixed_terms, *(a for _, a, _, _ in products)})
        if len(terms) > spec.max_terms:
            raise SizeLimitError(
                f"more than {spec.max_terms:,} inputs to a linear model"
            )
        self.place = {term: index for index, term in enumerate(terms)}
        self.products = np.array(
            [
                (fold, self.place[a], self.place[b], total)
                for fold, a, b, total in products
            ],
            dtype=[("fold", int), ("a", int), ("b", int), ("total", float)],
        )

    def moments(self, held_out_fold: int | None, balanced: bool = False) -> Moments:
        """Fit an encoding on the rows outside ``held_out_fold`` and return their encoded moments.

        If ``balanced``, every fold has equal weight in the moments, regardless of its row count.
        """
        products = self.products[self.products["fold"] != held_out_fold]
        if not len(products):
            raise ValueError("there are no rows to fit a model on")
        constant_index = self.place[ONE]
        mean_products = self._mean_products(products)
        encoding = self._encoding(
            dict(zip(self.place, mean_products[constant_index].tolist())), held_out_fold
        )
        if balanced:
            fold_sizes = np.sort(
                products[
                    (products["a"] == constant_index)
                    & (products["b"] == constant_index)
                ]
            )
            products["total"] /= fold_sizes["total"][
                np.searchsorted(fold_sizes["fold"], products["fold"])
            ]
            mean_products = self._mean_products(products)

        means, (weights, constants) = mean_products[
            constant_index
        ], self._inputs_from_terms(encoding)
        covariance = weights @ (mean_products - np.outer(means, means)) @ weights.T
        return Moments(encoding, weights @ means + constants, covariance)

    def _mean_products(self, products: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.place), len(self.place)))
        constant_index = self.place[ONE]
        np.add.at(sums, (products["a"], products["b"]), products["total"])
        return (sums + sums.T - np.diag(sums.diagonal())) / sums[
            constant_index, constant_index
        ]

    def _encoding(
        self, means: dict[Term, float], held_out_fold: int | None
    ) -> Encoding:
        numeric_stats = dict.fromkeys(self.spec.numeric, NumericStats(None, None, None))
        for name in numeric_stats:
            if bounds := [
                bound
                for fold, column, bound in self.extremes
                if column == name and fold != held_out_fold
            ]:
                offset = means[Term("value", name)] / (1 - means[Term("missing", name)])
                numeric_stats[name] = NumericStats(
                    self.origins[name] + offset, min(bounds), max(bounds)
                )
        levels = {name: [] for name in self.spec.categorical}
        for term, frequency in means.items():
            if term.kind == "level" and frequency:
                levels[term.column].append(term.level)
        return Encoding(numeric_stats, levels)

    def _inputs_from_terms(self, encoding: Encoding) -> tuple[np.ndarray, np.ndarray]:
        """Return the affine map (weights, constants) from terms to encoded inputs and the label."""
        weights = np.zeros((len(encoding.input_names()) + 1, len(self.place)))
        constants = np.zeros(len(weights))
        for row, (name, stats) in enumerate(encoding.numeric.items()):
            if stats.lo != stats.hi:
                origin = self.origins[name]
                weights[row, self.place[Term("value", name)]] = 1 / stats.width
                weights[row, self.place[Term("missing", name)]] = (
                    stats.mean - origin
                ) / stats.width
                constants[row] = (origin - stats.lo) / stats.width
        for row, (name, _, level) in enumerate(
            encoding.dummy_levels(), len(encoding.numeric)
        ):
            weights[row, self.place[Term("level", name, level)]] = 1
        weights[-1, self.place[Term("value", self.spec.label)]] = 1
        constants[-1] = self.origins[self.spec.label]
        return weights, constants


def _sum_by_pattern(
    train: DataFrame, spec: FeatureSpec, origins: dict[str, float]
) -> DataFrame:
    """Sum numeric values and their products by fold, categorical levels and missingness pattern.

    All other terms are constant within a group, so the cost per row is independent of the number
    of levels. Output columns are named after the indices of the input columns they involve.
    """
    value_exprs = [
        f"coalesce({as_number(name)} - {origin!r}d, 0d)"
        for name, origin in origins.items()
    ]
    agg_exprs = [
        "double(count(*)) AS sum",
        *(f"sum({v}) AS sum_{i}" for i, v in enumerate(value_exprs)),
    ]
    for (i, first), (j, second) in combinations_with_replacement(
        enumerate(value_exprs), 2
    ):
        agg_exprs.append(f"sum({first} * {second}) AS sum_{i}_{j}")

    group_keys = [
        level_of(name).alias(f"level_{i}") for i, name in enumerate(spec.categorical)
    ]
    for i, numeric_expr in enumerate(map(as_number, spec.numeric)):
        group_keys.append(expr(f"int({numeric_expr} IS NULL) AS missing_{i}"))
        agg_exprs += [
            f"min({numeric_expr}) AS min_{i}",
            f"max({numeric_expr}) AS max_{i}",
        ]
    return train.groupBy("fold", *group_keys).agg(*map(expr, agg_exprs))


def _sum_by_entry(
    pattern_sums_df: DataFrame, spec: FeatureSpec, pairs: list[tuple]
) -> DataFrame:
    """Unpivot the pattern sums and aggregate by fold, ``entry`` and its levels ``a`` and ``b``.

    The entries are the term pairs, followed by the minimum and maximum of each numeric feature.
    """

    def build_level_expr(term: Term) -> str:
        is_level = term.kind == "level"
        return (
            f"level_{spec.categorical.index(term.column)}"
            if is_level
            else "string(NULL)"
        )

    def get_column_indices(pair: tuple, kind: str) -> list[int]:
        return [
            spec.numeric_and_label.index(term.column)
            for term in pair
            if term.kind == kind
        ]

    entries = []
    for pair in pairs:
        factors = ["sum" + "".join(f"_{i}" for i in get_column_indices(pair, "value"))]
        factors += [f"missing_{i}" for i in get_column_indices(pair, "missing")]
        entries.append(
            f"{build_level_expr(pair[0])}, {build_level_expr(pair[1])}, {' * '.join(factors)}"
        )
    for i in range(len(spec.numeric)):
        entries += [f"NULL, NULL, min_{i}", f"NULL, NULL, max_{i}"]

    stack_args = ", ".join(f"{index}, {entry}" for index, entry in enumerate(entries))
    return (
        pattern_sums_df.selectExpr(
            "fold", f"stack({len(entries)}, {stack_args}) AS (entry, a, b, amount)"
        )
        .groupBy("fold", "entry", "a", "b")
        .agg(
            *map(
                expr, ["sum(amount) AS total", "min(amount) AS lo", "max(amount) AS hi"]
            )
        )
    )
