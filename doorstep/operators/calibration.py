"""Post-hoc prediction calibration: isotonic regression and prediction intervals."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from doorstep.operators.evaluation import ERROR
from doorstep.operators.frames import broadcast_if_small
from doorstep.operators.ranking import (
    compute_range_boundaries,
    running_totals,
    with_range_ids,
)
from doorstep.operators.splitting import IS_TEST, IS_TRAIN
from doorstep.sources.workspace import checkpointed

# Maximum number of pools merged by a single task after the first pass.
MAX_POOLS_PER_TASK = 500_000

_POOL_SCHEMA = "model string, lo double, hi double, n bigint, total double"


def compute_prediction_intervals(
    predictions: DataFrame, *by: str, tail: int = 20
) -> DataFrame:
    """Compute interval offsets from the training errors, along with their test coverage.

    The offsets are exact order statistics that leave ``1 / tail`` of the training errors on each
    side. Test errors are ranked with the training errors at zero weight, so coverage does not
    require a second pass.
    """
    error_counts = checkpointed(
        predictions.groupBy(*by, expr(f"{ERROR} AS error")).agg(
            expr(f"count_if({IS_TRAIN}) AS train"), expr(f"count_if({IS_TEST}) AS test")
        )
    )
    at_least_low = f"{tail:d} * train_running >= train_total"
    at_least_high = f"{tail:d} * train_running >= {tail - 1} * train_total"
    at_most_high = f"{tail:d} * (train_running - train) < {tail - 1} * train_total"
    return (
        running_totals(error_counts, by, "error", ["train"])
        .filter("train_total > 0")
        .groupBy(*by)
        .agg(
            expr("sum(train) AS n_train"),
            expr(f"min(error) FILTER (WHERE {at_least_low}) AS low_offset"),
            expr(f"min(error) FILTER (WHERE {at_least_high}) AS high_offset"),
            expr("sum(test) AS n_test"),
            expr(f"sum(if({at_least_low} AND {at_most_high}, test, 0)) AS n_inside"),
        )
        .selectExpr("* EXCEPT (n_inside)", "try_divide(n_inside, n_test) AS coverage")
    )


def fit_isotonic(predictions: DataFrame) -> DataFrame:
    """Fit an isotonic (non-decreasing) regression of ``y_true`` on ``y_pred`` for each model.

    Returns one row per segment of the fitted function, which equals ``level`` from ``start`` to
    ``flat_until`` and then increases linearly to ``next_level`` at ``end``.

    Adjacent violators can be pooled in any order, so each range of predictions is first pooled
    independently. This usually leaves few enough pools to finish in one more pass. Otherwise,
    chunks of consecutive pools are merged, shifting the boundaries each pass, until convergence.
    """
    points = checkpointed(
        predictions.groupBy("model", expr("y_pred AS lo"))
        .agg(expr("count(*) AS n"), expr("sum(y_true) AS total"))
        .withColumn("hi", col("lo"))
    )
    pools = _pool_each_run(
        with_range_ids(points, {"run": ("lo", compute_range_boundaries(points, "lo"))})
    )
    pool_counts = [pools.count()]
    while pool_counts[-1] > MAX_POOLS_PER_TASK:
        numbered = running_totals(
            pools.withColumn("one", lit(1)), ["model"], "lo", ["one"]
        )
        if pool_counts[-3:] == pool_counts[-1:] * 3:
            return _build_isotonic_segments(
                numbered.withColumnRenamed("one_running", "position")
            )
        offset = len(pool_counts) % 2 * (MAX_POOLS_PER_TASK // 2)
        run_id = expr(f"(one_running + {offset}) DIV {MAX_POOLS_PER_TASK}")
        pools = _pool_each_run(numbered.withColumn("run", run_id))
        pool_counts.append(pools.count())
    position = "row_number() OVER (PARTITION BY model ORDER BY lo) AS position"
    return _build_isotonic_segments(
        _pool_each_run(pools.withColumn("run", lit(0))).selectExpr("*", position)
    )


def apply_isotonic(
    predictions: DataFrame, segments: DataFrame, where: str = "true"
) -> DataFrame:
    """Add ``y_calibrated`` by applying each model's fitted isotonic segments.

    Falls back to ``y_pred`` if the model has no segments or the row does not satisfy ``where``.
    The range join is binned, so a prediction is only compared with segments overlapping its bin.
    """
    boundaries = compute_range_boundaries(segments, "flat_until")
    binned_segments = (
        with_range_ids(
            segments, {"first": ("start", boundaries), "last": ("end", boundaries)}
        )
        .selectExpr(
            "* EXCEPT (first, last)", "explode(sequence(first, last)) AS piece_range"
        )
        .withColumnRenamed("model", "piece_model")
    )
    join_condition = """model = piece_model AND own_range = piece_range
                  AND start <= y_pred AND y_pred < end"""
    increment = "(next_level - level) * (y_pred - flat_until) / (end - flat_until)"
    calibrated = f"coalesce(level + if(y_pred > flat_until, {increment}, 0), y_pred) AS y_calibrated"
    return (
        with_range_ids(predictions, {"own_range": ("y_pred", boundaries)})
        .join(
            broadcast_if_small(binned_segments),
            expr(f"{join_condition} AND ({where})"),
            "left",
        )
        .selectExpr(*predictions.columns, calibrated)
    )


def _pool_each_run(pools: DataFrame) -> DataFrame:
    return checkpointed(
        pools.groupBy("model", "run").applyInArrow(
            _pool_adjacent_violators, _POOL_SCHEMA
        )
    )


def _pool_adjacent_violators(run: pa.Table) -> pa.Table:
    """Merge adjacent pools until their means are strictly increasing (PAVA)."""
    fields = ["lo", "hi", "n", "total"]
    sorted_pools = run.sort_by("lo")
    stack = []
    for lo, hi, n, total in zip(
        *(sorted_pools[name].to_numpy().tolist() for name in fields)
    ):
        while stack and stack[-1][3] * n >= total * stack[-1][2]:
            lo, _, prev_n, prev_total = stack.pop()
            n, total = n + prev_n, total + prev_total
        stack.append((lo, hi, n, total))
    return pa.table(
        {"model": run["model"][: len(stack)], **dict(zip(fields, zip(*stack)))}
    )


def _build_isotonic_segments(pools: DataFrame) -> DataFrame:
    next_pools = pools.selectExpr(
        "model", "position - 1 AS position", "lo AS next_lo", "total / n AS next_mean"
    )
    return pools.join(next_pools, ["model", "position"], "left").selectExpr(
        "model",
        "if(position = 1, double('-Infinity'), lo) AS start",
        "hi AS flat_until",
        "coalesce(next_lo, double('Infinity')) AS end",
        "total / n AS level",
        "coalesce(next_mean, total / n) AS next_level",
    )
