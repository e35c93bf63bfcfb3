"""Feature binning for tree models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from doorstep.functions.names import as_number
from doorstep.operators.encoding import Encoding, NumericStats, fit_levels
from doorstep.operators.profiling import value_counts
from doorstep.operators.ranking import running_totals, with_range_ids
from doorstep.session import run_concurrently
from doorstep.settings import MAX_BINS, FeatureSpec


@dataclass(frozen=True)
class Binning:
    """Candidate split thresholds for numeric features and the encoding for categorical ones.

    A numeric value's bin index is the number of thresholds below it, with an extra bin for missing
    values. A categorical value's bin index is its category code.
    """

    encoding: Encoding
    thresholds: dict[str, list[float]]

    @property
    def sizes(self) -> dict[str, int]:
        """Number of bins per feature, with numeric features first."""
        numeric = {name: len(splits) + 2 for name, splits in self.thresholds.items()}
        return numeric | {
            name: len(levels) for name, levels in self.encoding.levels.items()
        }

    @property
    def columns(self) -> list[str]:
        return [f"bin_{index}" for index in range(len(self.sizes))]

    def with_bins(self, df: DataFrame) -> DataFrame:
        bin_cols = dict(zip(self.sizes, self.columns))
        ranges = {
            bin_cols[name]: (as_number(name), splits)
            for name, splits in self.thresholds.items()
        }
        codes = {
            bin_cols[name]: self.encoding.code(name) for name in self.encoding.levels
        }
        return with_range_ids(df, ranges).withColumns(codes)


def fit_binning(
    train: DataFrame, spec: FeatureSpec, max_bins: int = MAX_BINS
) -> Binning:
    """Compute thresholds that split each numeric feature into roughly equal-frequency bins.

    Binning uses exact ranks, so it is invariant to feature scale, offset and row order. A feature
    with at most ``max_bins`` distinct values gets one bin per value.
    """
    bins, levels = run_concurrently(
        train.sparkSession,
        lambda: _compute_quantile_bins(train, spec.numeric, max_bins),
        lambda: fit_levels(train, spec.categorical, spec.max_levels),
    )
    numeric_stats, thresholds = {}, {}
    for name in spec.numeric:
        bin_stats = sorted(tuple(row[1:]) for row in bins if row.feature == name)
        if not bin_stats:
            numeric_stats[name], thresholds[name] = NumericStats(None, None, None), []
            continue
        lo, hi, n, total = np.array(bin_stats).T
        numeric_stats[name] = NumericStats(
            float(total.sum() / n.sum()), float(lo[0]), float(hi[-1])
        )
        midpoints = hi[:-1] / 2 + lo[1:] / 2
        thresholds[name] = np.where(midpoints < lo[1:], midpoints, hi[:-1]).tolist()
    return Binning(Encoding(numeric_stats, levels), thresholds)


def _compute_quantile_bins(
    train: DataFrame, columns: Sequence[str], max_bins: int
) -> list[Row]:
    """Return the min, max, count and sum of each feature's quantile bins."""
    if not columns:
        return []
    counts_df = value_counts(train, columns).withColumn("kinds", lit(1))
    quantile_bin = f"(2 * n_running - n) * {max_bins:d} DIV (2 * n_total)"
    bin_index = expr(
        f"if(kinds_total <= {max_bins:d}, kinds_running, {quantile_bin}) AS bin"
    )
    return (
        running_totals(counts_df, ["feature"], "value", ["n", "kinds"])
        .groupBy("feature", bin_index)
        .agg(F.min("value"), F.max("value"), F.sum("n"), F.sum("mass"))
        .drop("bin")
        .collect()
    )
