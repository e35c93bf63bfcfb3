"""Reports on the logged predictions: model accuracy, error analysis and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import calibration, evaluation, monitoring
from doorstep.operators.cleaning import clean_orders, fill_unknown, clean_requests
from doorstep.operators.splitting import IS_TEST
from doorstep.sources.tables import read_table, read_tables
from doorstep.sources.workspace import checkpointed

PREDICTIONS_AND_ORDERS = ("logged_predictions", "delivery_times")


def regression_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the four regression metrics for each model on the training and test sets."""
    predictions = read_table(spark, input_dir, "logged_predictions")
    return evaluation.regression_metrics(predictions, "model", "dataset")


def model_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the regression metrics, rounded and pivoted to one column per model."""
    predictions = read_table(spark, input_dir, "logged_predictions")
    return evaluation.model_summary(predictions).drop("n_rows")


def paired_model_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test whether each pair of models differs significantly in error on the same test orders."""
    predictions = read_table(spark, input_dir, "logged_predictions")
    return evaluation.paired_comparison(predictions.filter(IS_TEST))


def segment_r2(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's test R2 by traffic level, weather and vehicle."""
    return evaluation.segment_r2(_read_test_predictions(spark, input_dir))


def segment_r2_across_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the segments by mean test R2 across all models."""
    return evaluation.segment_r2_across_models(segment_r2(spark, input_dir))


def predicted_vs_actual(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return binned counts of predicted vs. actual delivery time per model and segment."""
    return evaluation.predicted_vs_actual(
        checkpointed(_read_test_predictions(spark, input_dir))
    )


def underprediction_by_duration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure underprediction on the test set by 30-minute bucket of actual delivery time."""
    predictions = read_table(spark, input_dir, "logged_predictions")
    return evaluation.underprediction_by_duration(predictions)


def monthly_model_error(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track model degradation as the ratio of each month's test error to the historical error."""
    return monitoring.monthly_model_error(
        read_table(spark, input_dir, "logged_predictions")
    )


def feature_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure drift between the requests and the training orders, by feature and month."""
    orders, requests = read_tables(spark, input_dir, "delivery_times", "eta_requests")
    return monitoring.feature_drift(clean_orders(orders), clean_requests(requests))


def eta_range_by_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 90% prediction intervals and their empirical coverage per model and weather."""
    predictions, orders = read_tables(spark, input_dir, *PREDICTIONS_AND_ORDERS)
    joined = predictions.join(fill_unknown(orders), "order_id")
    return calibration.compute_prediction_intervals(joined, "model", "weather")


def _read_test_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    return evaluation.join_test_predictions(
        *read_tables(spark, input_dir, *PREDICTIONS_AND_ORDERS)
    )
