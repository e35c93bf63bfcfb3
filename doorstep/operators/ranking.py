"""Exact running totals in value order, for groups of any size.

A plain window would sort each group in a single task. Instead, values are range-partitioned into
roughly equal ranges, a window runs within each range, and a small table of range totals supplies
the offsets. As in Spark's own range partitioning, the boundaries are estimated from a sample. They
only affect load balancing: every row is counted, and the totals do not depend on them.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from doorstep.operators.frames import broadcast_if_small, join_null_safe

# Using several ranges per shuffle partition reduces skew from hashing ranges to partitions. Above
# _FEW_RANGES, a minimum range size keeps the per-range overhead worthwhile.
_RANGES_PER_PARTITION = 4
_FEW_RANGES = 32
_MIN_RANGE_ROWS = 50_000
_SAMPLES_PER_RANGE = 100

# Inputs up to this size use a single range, skipping the jobs that compute boundaries and offsets.
SINGLE_RANGE_ROWS = 50_000


def compute_range_boundaries(
    df: DataFrame, value_col: str, n_rows: int | None = None
) -> list[float]:
    """Return ascending boundaries that split the rows into ranges of roughly equal size."""
    n_rows = df.count() if n_rows is None else n_rows
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(
        min(_RANGES_PER_PARTITION * n_partitions, n_rows // _MIN_RANGE_ROWS),
        _FEW_RANGES,
    )
    quantiles = ", ".join(f"{i / n_ranges}d" for i in range(1, n_ranges))
    sample_df = df.sample(
        min(_SAMPLES_PER_RANGE * n_ranges / max(n_rows, 1), 1.0), seed=0
    )
    ((boundaries,),) = sample_df.selectExpr(
        f"percentile_approx({value_col}, array({quantiles}), {4 * n_ranges})"
    ).collect()
    return sorted(set(filter(math.isfinite, boundaries or [])))


def with_range_ids(
    df: DataFrame, range_specs: dict[str, tuple[str, Sequence[float]]]
) -> DataFrame:
    """Add range ID columns, specified as ``{output column: (value column, boundaries)}``.

    A value's range ID is the number of boundaries below it, so a value equal to a boundary falls in
    the lower range. Missing values get a separate range after all others.
    """
    if not range_specs:
        return df
    input_cols = {f"{name}_value": source for name, (source, _) in range_specs.items()}
    # Bucketizer requires at least two buckets and treats them as left-closed, so add an empty first
    # bucket and place each split just above its boundary.
    splits = [
        [
            -math.inf,
            *(math.nextafter(bound, math.inf) for bound in [-math.inf, *boundaries]),
            math.inf,
        ]
        for _, boundaries in range_specs.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(input_cols),
        outputCols=list(range_specs),
        handleInvalid="keep",
    )
    nan_filled = {
        name: expr(f"coalesce({source}, double('NaN'))")
        for name, source in input_cols.items()
    }
    return (
        bucketizer.transform(df.withColumns(nan_filled))
        .withColumns(
            {name: expr(f"greatest(int({name}) - 1, 0)") for name in range_specs}
        )
        .drop(*input_cols)
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
    boundaries: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``<weight>_running`` (inclusive cumulative sum) and ``<weight>_total`` per key.

    ``df`` must be unique on the keys and value, which also prevents a frequent value from skewing
    a range. It is scanned several times, so it should be checkpointed.
    """
    if boundaries is None:
        n_rows = df.count()
        if n_rows <= SINGLE_RANGE_ROWS:
            return _running_totals_single_range(df, keys, value_col, weight_cols)
        boundaries = compute_range_boundaries(df, value_col, n_rows)
    bucketed_df = with_range_ids(df, {"value_range": (value_col, boundaries)})

    across_ranges = Window.partitionBy(*keys).orderBy("value_range")
    prior_ranges = across_ranges.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = across_ranges.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed_df.groupBy(*keys, "value_range")
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .select(
            *keys,
            "value_range",
            *(
                zeroifnull(F.sum(w).over(prior_ranges)).alias(f"{w}_offset")
                for w in weight_cols
            ),
            *(F.sum(w).over(all_ranges).alias(f"{w}_total") for w in weight_cols),
        )
    )

    within_range = Window.partitionBy(*keys, "value_range").orderBy(value_col)
    running_window = within_range.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_sums = bucketed_df.withColumns(
        {f"{w}_running": F.sum(w).over(running_window) for w in weight_cols}
    )
    return (
        join_null_safe(
            partial_sums, broadcast_if_small(offsets), [*keys, "value_range"]
        )
        .withColumns(
            {f"{w}_running": expr(f"{w}_running + {w}_offset") for w in weight_cols}
        )
        .drop("value_range", *(f"{w}_offset" for w in weight_cols))
    )


def _running_totals_single_range(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(value_col)
    frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
    frames = {
        name: window.rowsBetween(Window.unboundedPreceding, end)
        for name, end in frame_ends.items()
    }
    return df.withColumns(
        {
            f"{w}_{name}": F.sum(w).over(frame)
            for name, frame in frames.items()
            for w in weight_cols
        }
    )
