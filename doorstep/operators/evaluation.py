"""Model evaluation metrics, overall and by segment.

Predictions are a long-format table with ``model``, ``dataset``, ``y_true`` and ``y_pred``. The
error is ``y_true - y_pred``, so it is positive when a model underestimates.
"""

import sys
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from doorstep.functions.names import quoted
from doorstep.functions.numbers import equal_width_bin, round_half_even
from doorstep.operators.encoding import level_of
from doorstep.operators.frames import (
    explode_records,
    broadcast_if_small,
    collect_at_most,
    create_local_df,
    union_all,
)
from doorstep.operators.splitting import IS_TEST, IS_TRAIN, TEST, TRAIN
from doorstep.settings import MODELS

ERROR = "(y_true - y_pred)"
SQUARED_ERROR = f"{ERROR} * {ERROR}"
METRICS = ("r2", "mae", "mape", "rmse")
SEGMENT_FEATURES = ("traffic_level", "weather", "vehicle_type")

# Per-model metrics are small enough to collect; exceeding this limit indicates a mixed-up column.
MAX_MODELS = 100_000


def regression_metrics(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute ``n``, R2, MAE, MAPE (as a fraction) and RMSE for each group.

    R2 is null for a single row. With a constant label it is 1 for a perfect fit, and otherwise 0.
    """
    r2 = f"""CASE WHEN count(*) < 2 THEN NULL
                  WHEN min(y_true) = max(y_true) THEN double(avg(abs({ERROR})) = 0)
                  ELSE 1 - try_divide(avg({SQUARED_ERROR}), var_pop(y_true)) END"""
    return predictions.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr(f"{r2} AS r2"),
        expr(f"avg(abs({ERROR})) AS mae"),
        expr(
            f"avg(abs({ERROR}) / greatest(abs(y_true), {sys.float_info.epsilon}d)) AS mape"
        ),
        expr(f"sqrt(avg({SQUARED_ERROR})) AS rmse"),
    )


def error_aggregates() -> list[Column]:
    """Return aggregate expressions for row count, mean error, MAE and RMSE."""
    return [
        expr("count(*) AS n"),
        expr(f"avg({ERROR}) AS mean_error"),
        expr(f"avg(abs({ERROR})) AS mae"),
        expr(f"sqrt(avg({SQUARED_ERROR})) AS rmse"),
    ]


def train_and_test_errors(predictions: DataFrame) -> DataFrame:
    """Compute each model's row count and RMSE on the training and test sets."""
    return predictions.groupBy("model").agg(
        expr(f"count_if({IS_TRAIN}) AS n_train"),
        expr(f"count_if({IS_TEST}) AS n_test"),
        expr(f"sqrt(avg({SQUARED_ERROR}) FILTER (WHERE {IS_TRAIN})) AS train_rmse"),
        expr(f"sqrt(avg({SQUARED_ERROR}) FILTER (WHERE {IS_TEST})) AS test_rmse"),
    )


def model_summary(predictions: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Pivot metrics to one row per dataset and metric, with ``n_rows`` and one column per model.

    Values are rounded to two decimal places.
    """
    metric_records = explode_records(
        {"metric": lit(name.upper()), "amount": col(name)} for name in METRICS
    )
    all_combinations = create_local_df(
        predictions.sparkSession,
        product([TRAIN, TEST], map(str.upper, METRICS)),
        {"dataset": "string", "metric": "string"},
    )
    filtered = predictions.filter(col("model").isin(*models)).filter(
        f"{IS_TRAIN} OR {IS_TEST}"
    )
    model_metrics = regression_metrics(filtered, "model", "dataset")
    long_metrics = model_metrics.select("model", "dataset", "n", metric_records)
    model_cols = [
        round_half_even(F.max(when(col("model") == model, col("amount"))), 2).alias(
            model
        )
        for model in models
    ]
    return (
        union_all([long_metrics, all_combinations])
        .groupBy("dataset", "metric")
        .agg(expr("coalesce(max(n), 0) AS n_rows"), *model_cols)
    )


def rank_models(predictions: DataFrame, max_models: int = MAX_MODELS) -> DataFrame:
    """Rank models that have test rows by ascending test RMSE, with the test-train RMSE gap."""
    errors = train_and_test_errors(predictions).filter("n_test > 0")
    error_rows = collect_at_most(errors, max_models, "models")
    ranked = enumerate(
        sorted(error_rows, key=lambda row: (row.test_rmse, row.model)), start=1
    )
    return create_local_df(
        predictions.sparkSession,
        [(row.model, row.train_rmse, row.test_rmse, rank) for rank, row in ranked],
        {
            "model": "string",
            "train_rmse": "double",
            "test_rmse": "double",
            "place": "int",
        },
    ).selectExpr(
        "* EXCEPT (place)",
        "test_rmse - train_rmse AS overfit_gap",
        "place",
        "place = 1 AS is_champion",
    )


def paired_comparison(predictions: DataFrame, margin: float = 1.96) -> DataFrame:
    """Compare errors for each unordered pair of models on the orders that both predicted.

    The gap is ``model_a``'s squared error minus ``model_b``'s. ``better_model`` is null unless the
    absolute mean gap exceeds ``margin`` standard errors; the default gives 95% confidence.
    """
    errors = sort_array(
        collect_list(struct("model", expr(SQUARED_ERROR).alias("squared")))
    )
    better_model = f"if(abs(mean_gap) > {margin}d * std_error, if(mean_gap < 0, model_a, model_b), NULL)"
    return (
        predictions.groupBy("order_id")
        .agg(errors.alias("errors"))
        .selectExpr("errors", "posexplode(errors) AS (place, a)")
        .selectExpr("a", "explode(slice(errors, place + 2, size(errors))) AS b")
        .groupBy(expr("a.model AS model_a"), expr("b.model AS model_b"))
        .agg(
            expr("count(*) AS n"),
            expr("sqrt(avg(a.squared)) AS rmse_a"),
            expr("sqrt(avg(b.squared)) AS rmse_b"),
            expr("avg(a.squared - b.squared) AS mean_gap"),
            expr("stddev_samp(a.squared - b.squared) / sqrt(count(*)) AS std_error"),
        )
        .withColumn("better_model", expr(better_model))
    )


def join_test_predictions(
    predictions: DataFrame,
    orders: DataFrame,
    features: Sequence[str] = SEGMENT_FEATURES,
    key: str = "order_id",
) -> DataFrame:
    """Left-join test predictions to order features, flagging rows that ``matched`` an order."""
    return (
        predictions.filter(IS_TEST)
        .join(orders.withColumn("matched", lit(True)), key, "left")
        .select("model", "y_true", "y_pred", "matched", *features)
    )


def segment_r2(
    test_predictions: DataFrame, features: Sequence[str] = SEGMENT_FEATURES
) -> DataFrame:
    """Compute each model's R2 per feature level, using that level's mean as the baseline.

    Expects the output of :func:`join_test_predictions`.
    """
    segments = test_predictions.filter("matched").select(
        "*", explode_records(_segment_columns(features))
    )
    keys = ["model", "feature", "category_value"]
    return regression_metrics(segments, *keys).select(*keys, "n", "r2")


def segment_r2_across_models(r2_by_model: DataFrame) -> DataFrame:
    """Compute the unweighted mean R2 across models per segment, ranked worst first per feature."""
    worst_first_window = Window.partitionBy("feature").orderBy(
        asc_nulls_last("avg_r2"), "category_value"
    )
    return (
        r2_by_model.groupBy("feature", "category_value")
        .agg(expr("count(r2) AS n_models"), expr("avg(r2) AS avg_r2"))
        .withColumn("place", row_number().over(worst_first_window))
    )


def predicted_vs_actual(
    test_predictions: DataFrame,
    features: Sequence[str] = SEGMENT_FEATURES,
    bins: int = 20,
) -> DataFrame:
    """Compute a 2D histogram of predicted vs. actual values per model, overall and per segment.

    Both axes of a panel span the min to max of its actual and predicted values combined. Expects
    the output of :func:`join_test_predictions`, which should be checkpointed because it is read
    twice: once for the bounds and once for the counts.
    """
    panel_keys = ["model", "feature", "category_value"]
    overall = {"feature": lit("all"), "category_value": lit("all")}
    panels = explode_records([overall, *_segment_columns(features)])

    def explode_panels(df: DataFrame) -> DataFrame:
        return df.select("*", panels).filter("matched OR feature = 'all'")

    group_bounds = test_predictions.groupBy(
        "model", "matched", *map(quoted, dict.fromkeys(features))
    ).agg(
        expr("min(least(y_true, y_pred)) AS lo"),
        expr("max(greatest(y_true, y_pred)) AS hi"),
    )
    bounds = (
        explode_panels(group_bounds)
        .groupBy(*panel_keys)
        .agg(expr("min(lo) AS lo"), expr("max(hi) AS hi"))
    )
    bin_cols = [
        equal_width_bin(col(f"y_{axis}"), col("lo"), col("hi"), bins).alias(
            f"{axis}_bin"
        )
        for axis in ("true", "pred")
    ]
    return (
        explode_panels(test_predictions)
        .join(broadcast_if_small(bounds), panel_keys)
        .groupBy(*panel_keys, "lo", "hi", *bin_cols)
        .agg(expr("count(*) AS n"))
    )


def underprediction_by_duration(
    predictions: DataFrame, band_minutes: int = 30
) -> DataFrame:
    """Compute each model's underprediction rate and error on test rows, by band of actual time."""
    band = expr(f"floor(y_true / {band_minutes:d}) * {band_minutes:d} AS band_start")
    return (
        predictions.filter(IS_TEST)
        .groupBy("model", band)
        .agg(
            *error_aggregates(),
            expr("avg(double(y_pred < y_true)) AS share_under"),
            expr(f"sum({SQUARED_ERROR}) AS sse"),
        )
        .selectExpr(
            "model",
            "band_start",
            "n",
            "share_under",
            "mean_error",
            "rmse",
            "try_divide(sse, sum(sse) OVER (PARTITION BY model)) AS share_of_sse",
        )
    )


def _segment_columns(features: Sequence[str]) -> list[dict[str, Column]]:
    return [
        {"feature": lit(name), "category_value": level_of(name)} for name in features
    ]
