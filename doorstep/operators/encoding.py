"""Feature imputation, scaling and categorical encoding, fitted on training data only."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    concat,
    expr,
    get,
    lit,
    pmod,
    posexplode,
)

from doorstep.functions.names import as_number, quoted
from doorstep.operators.cleaning import UNKNOWN
from doorstep.operators.frames import collect_at_most
from doorstep.session import run_concurrently
from doorstep.settings import MAX_LEVELS, ORDER_FEATURE_SPEC, FeatureSpec


@dataclass(frozen=True)
class NumericStats:
    """Training mean, min and max of a numeric feature; all ``None`` if every value was null."""

    mean: float | None
    lo: float | None
    hi: float | None

    @property
    def width(self) -> float:
        """The min-max scaling denominator; 1 for a constant column."""
        return 1.0 if self.lo == self.hi else self.hi - self.lo

    def fill(self, value: Column) -> Column:
        return coalesce(value, lit(self.mean))

    def scale(self, value: Column) -> Column:
        """Min-max scale so that training values lie in [0, 1]. New values are not clipped."""
        return (value - lit(self.lo)) / self.width


@dataclass(frozen=True)
class Encoding:
    """Fitted statistics for numeric features and sorted levels for categorical features."""

    numeric: dict[str, NumericStats]
    levels: dict[str, list[str]]

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> "Encoding":
        return cls(
            {n: NumericStats(**s) for n, s in data["numeric"].items()}, data["levels"]
        )

    def dummy_levels(self) -> list[tuple[str, int, str]]:
        """Return the column, code and level of each dummy variable.

        One baseline level per column is dropped to avoid collinearity with the intercept:
        ``Unknown`` if present, otherwise the first level.
        """
        dummies = []
        for name, levels in self.levels.items():
            baseline = levels.index(UNKNOWN) if UNKNOWN in levels else 0
            dummies += [
                (name, code, level)
                for code, level in enumerate(levels)
                if code != baseline
            ]
        return dummies

    def dummy_names(self) -> list[str]:
        return [f"{name}_{level}" for name, _, level in self.dummy_levels()]

    def input_names(self) -> list[str]:
        """Return the encoded feature names: numeric features first, then dummy variables."""
        return [*self.numeric, *self.dummy_names()]

    def impute(self, df: DataFrame) -> DataFrame:
        """Impute missing numeric values with their training means."""
        return df.withColumns(
            {n: s.fill(expr(as_number(n))) for n, s in self.numeric.items()}
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Min-max scale numeric features using their training ranges, preserving nulls."""
        return df.withColumns(
            {n: s.scale(expr(as_number(n))) for n, s in self.numeric.items()}
        )

    def encoded_number(self, name: str) -> Column:
        """Return a numeric feature, imputed and then scaled."""
        stats = self.numeric[name]
        return stats.scale(stats.fill(expr(as_number(name))))

    def code(self, name: str) -> Column:
        """Return the level's index among the training levels, or the level count if unseen."""
        levels = self.levels[name]
        position = array_position(lit(levels).cast("array<string>"), level_of(name))
        return pmod(position - 1, len(levels) + 1).cast("int")

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each categorical feature.

        The levels are stored as MLlib column metadata, which Parquet preserves.
        """
        codes = [
            self.code(name).alias(
                f"{name}_code",
                metadata={"ml_attr": {"type": "nominal", "name": name, "vals": levels}},
            )
            for name, levels in self.levels.items()
        ]
        return df.drop(*self._code_columns()).select("*", *codes)

    def with_dummies(self, df: DataFrame) -> DataFrame:
        """Add ``dummies`` (the one-hot values) and ``hot_columns`` (the names of those set to 1)."""
        dummies = self.dummy_levels()
        values_sql = ", ".join(
            f"double({quoted(f'{n}_code')} = {code})" for n, code, _ in dummies
        )
        names_by_code = {
            name: [None] * len(levels) for name, levels in self.levels.items()
        }
        for (name, code, _), dummy_name in zip(dummies, self.dummy_names()):
            names_by_code[name][code] = dummy_name
        active_names = [
            get(lit(names), quoted(f"{n}_code")) for n, names in names_by_code.items()
        ]
        new_cols = {
            "dummies": expr(f"CAST(array({values_sql}) AS array<double>)"),
            "hot_columns": array_compact(array(*active_names).cast("array<string>")),
        }
        return self.with_codes(df).withColumns(new_cols).drop(*self._code_columns())

    def with_encoded(self, df: DataFrame) -> DataFrame:
        """Add ``encoded``, the full feature array in :meth:`input_names` order."""
        numeric_values = array(*map(self.encoded_number, self.numeric))
        encoded = self.with_dummies(df).withColumn(
            "encoded", concat(numeric_values, "dummies")
        )
        return encoded.drop("dummies", "hot_columns")

    def _code_columns(self) -> list[str]:
        return [f"{name}_code" for name in self.levels]


def level_of(name: str) -> Column:
    """Return a categorical column with nulls replaced by ``Unknown``."""
    return expr(f"coalesce({quoted(name)}, '{UNKNOWN}')")


def fit_numeric(train: DataFrame, columns: Sequence[str]) -> dict[str, NumericStats]:
    """Compute the mean, min and max of each numeric column."""
    if not columns:
        return {}
    stat_exprs = [
        f"struct(avg({x}), min({x}), max({x}))" for x in map(as_number, columns)
    ]
    (stats_row,) = train.selectExpr(*stat_exprs).collect()
    return {name: NumericStats(*values) for name, values in zip(columns, stats_row)}


def fit_levels(
    train: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> dict[str, list[str]]:
    """Collect each categorical column's distinct levels in code-point order, to store in a model."""
    if not columns:
        return {}
    distinct_levels = train.select(
        posexplode(array(*map(level_of, columns)))
    ).distinct()
    level_rows = collect_at_most(
        distinct_levels, max_levels, "levels in the categorical features"
    )
    return {
        name: sorted(level for position, level in level_rows if position == index)
        for index, name in enumerate(columns)
    }


def fit_encoding(train: DataFrame, spec: FeatureSpec = ORDER_FEATURE_SPEC) -> Encoding:
    """Fit the numeric statistics and categorical levels concurrently.

    The two jobs read different columns, so each column is scanned only once.
    """
    numeric, levels = run_concurrently(
        train.sparkSession,
        lambda: fit_numeric(train, spec.numeric),
        lambda: fit_levels(train, spec.categorical, spec.max_levels),
    )
    return Encoding(numeric, levels)


def get_stored_levels(df: DataFrame) -> dict[str, list[str]]:
    """Read each categorical feature's levels, in code order, from the schema metadata."""
    attributes = (field.metadata.get("ml_attr", {}) for field in df.schema)
    return {
        attr["name"]: attr["vals"]
        for attr in attributes
        if attr.get("type") == "nominal"
    }
