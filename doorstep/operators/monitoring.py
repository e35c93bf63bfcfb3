"""Model monitoring: prediction error over time and feature drift in scoring requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, sqrt

from doorstep.functions.dates import year_month
from doorstep.functions.names import as_number
from doorstep.operators.encoding import level_of
from doorstep.operators.evaluation import SQUARED_ERROR, error_aggregates
from doorstep.operators.frames import explode_records, union_all
from doorstep.operators.ranking import compute_range_boundaries, running_totals
from doorstep.operators.splitting import IS_TEST
from doorstep.settings import ORDER_FEATURE_SPEC, FeatureSpec
from doorstep.sources.workspace import checkpointed


def monthly_model_error(predictions: DataFrame) -> DataFrame:
    """Compare each model's monthly test error with its pooled RMSE over all prior months."""
    prior_months = (
        Window.partitionBy("model")
        .orderBy("year_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        predictions.filter(IS_TEST)
        .groupBy("model", year_month("ordered_at").alias("year_month"))
        .agg(*error_aggregates(), expr(f"sum({SQUARED_ERROR}) AS sse"))
        .withColumn(
            "history_rmse",
            sqrt(F.sum("sse").over(prior_months) / F.sum("n").over(prior_months)),
        )
        .selectExpr("* EXCEPT (sse)", "try_divide(rmse, history_rmse) AS rmse_ratio")
    )


def feature_drift(
    train: DataFrame, requests: DataFrame, spec: FeatureSpec = ORDER_FEATURE_SPEC
) -> DataFrame:
    """Compute per-feature drift (0 to 1) between each month's requests and the training data.

    Numeric features use the exact Kolmogorov-Smirnov distance, and categorical features use total
    variation distance. Both tables are scanned once and aggregated to counts per month and value.
    Training rows have a null ``year_month``.
    """
    null_value = expr("double(NULL)")
    null_level = expr("string(NULL)")
    feature_records = [
        {"feature": lit(name), "value": expr(as_number(name)), "level": null_level}
        for name in spec.numeric
    ] + [
        {"feature": lit(name), "value": null_value, "level": level_of(name)}
        for name in spec.categorical
    ]
    requests_with_month = requests.select(
        *spec.features, year_month("requested_at").alias("year_month")
    )
    counts = checkpointed(
        union_all([train.select(*spec.features), requests_with_month])
        .select("year_month", explode_records(feature_records))
        .groupBy("feature", "year_month", "value", "level")
        .agg(expr("count(value) + count(level) AS n"))
    )

    keys = ["feature", "year_month"]
    n_train_expr = (
        "sum(if(year_month IS NULL, n, 0)) OVER (PARTITION BY feature) AS n_train"
    )
    sample_sizes = (
        counts.groupBy(*keys)
        .agg(F.sum("n").alias("n"))
        .selectExpr(*keys, n_train_expr, "n AS n_new")
        .filter("year_month IS NOT NULL")
    )
    drift = union_all(
        [
            _ks_distance(counts.filter("value IS NOT NULL")),
            _total_variation_distance(counts.filter("level IS NOT NULL"), sample_sizes),
        ]
    )
    return sample_sizes.join(drift, keys, "left")


def _ks_distance(counts: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from the training data per feature and month.

    A month's empirical CDF is constant between its observed values, so the maximum difference
    occurs at or just below one of them. This avoids cross joining training values with months.
    """
    boundaries = compute_range_boundaries(counts, "value")
    train_counts = counts.groupBy("feature", "value").agg(
        expr("sum(if(year_month IS NULL, n, 0)) AS seen")
    )
    monthly_counts = counts.filter("year_month IS NOT NULL")
    cdf_diff_at = "n_running / n_total - try_divide(seen_running, seen_total)"
    cdf_diff_below = (
        "(n_running - n) / n_total - try_divide(seen_running - seen, seen_total)"
    )
    return (
        running_totals(
            monthly_counts, ["feature", "year_month"], "value", ["n"], boundaries
        )
        .join(
            running_totals(train_counts, ["feature"], "value", ["seen"], boundaries),
            ["feature", "value"],
        )
        .groupBy("feature", "year_month")
        .agg(expr(f"max(greatest(abs({cdf_diff_at}), abs({cdf_diff_below}))) AS drift"))
    )


def _total_variation_distance(counts: DataFrame, sample_sizes: DataFrame) -> DataFrame:
    """Compute the total variation distance from the training data per feature and month.

    Increases and decreases in relative frequency cancel out, so it is enough to sum the increases
    over the levels present in that month.
    """
    train_counts = counts.filter("year_month IS NULL").selectExpr(
        "feature", "level", "n AS seen"
    )
    return (
        counts.join(sample_sizes, ["feature", "year_month"])
        .filter("n_train > 0")
        .join(train_counts, ["feature", "level"], "left")
        .groupBy("feature", "year_month")
        .agg(
            expr(
                "least(sum(greatest(n / n_new - zeroifnull(seen) / n_train, 0)), 1) AS drift"
            )
        )
    )
