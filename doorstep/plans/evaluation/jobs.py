"""Jobs on the logged predictions: error analysis, model selection and calibration."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import calibration, evaluation
from doorstep.operators.splitting import IS_TEST, IS_TRAIN
from doorstep.plans.evaluation.queries import PREDICTIONS_AND_ORDERS
from doorstep.session import run_concurrently
from doorstep.sources import files
from doorstep.sources.tables import read_table, read_tables, store_parquet
from doorstep.sources.workspace import checkpointed, resolve_output_dir


def segment_error_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write R2 and predicted-vs-actual counts by model and segment; return segments worst first."""
    tables = read_tables(spark, input_dir, *PREDICTIONS_AND_ORDERS)
    test_predictions = checkpointed(evaluation.join_test_predictions(*tables))
    report_dir = resolve_output_dir(spark, output_dir, "segment-errors")

    def write_report(report: DataFrame, name: str) -> DataFrame:
        return store_parquet(report, files.join(report_dir, name))

    def write_segment_ranking() -> DataFrame:
        r2_by_model = write_report(
            evaluation.segment_r2(test_predictions), "segment_r2"
        )
        return write_report(
            evaluation.segment_r2_across_models(r2_by_model), "segment_ranking"
        )

    def write_predicted_vs_actual() -> DataFrame:
        return write_report(
            evaluation.predicted_vs_actual(test_predictions), "predicted_vs_actual"
        )

    ranking, _ = run_concurrently(
        spark, write_segment_ranking, write_predicted_vs_actual
    )
    return ranking


def select_champion_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the models by test RMSE, and name the best in ``champion.json`` for deployment."""
    ranking = evaluation.rank_models(read_table(spark, input_dir, "logged_predictions"))
    champion = ranking.filter("is_champion").select("model", "test_rmse").first()
    path = files.join(
        resolve_output_dir(spark, output_dir, "champion"), "champion.json"
    )
    files.write_json(spark, path, champion.asDict() if champion else None)
    return ranking


def rainy_calibration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the test predictions for rainy orders, which the models tend to underestimate.

    An isotonic regression is fitted per model on its rainy training orders and saved as the
    ``calibration`` table, which :func:`doorstep.operators.calibration.apply_isotonic` can apply to
    any predictions.
    """
    predictions, orders = read_tables(spark, input_dir, *PREDICTIONS_AND_ORDERS)
    rain_flags = orders.selectExpr("order_id", "weather <=> 'Rainy' AS is_rainy")
    joined = predictions.join(rain_flags, "order_id")

    path = files.join(
        resolve_output_dir(spark, output_dir, "rainy-calibration"), "calibration"
    )
    rainy_train = joined.filter(f"is_rainy AND {IS_TRAIN}")
    calibration_df = store_parquet(calibration.fit_isotonic(rainy_train), path)
    test_predictions = joined.filter(IS_TEST).select(
        "order_id", "model", "is_rainy", "y_true", "y_pred"
    )
    return calibration.apply_isotonic(
        test_predictions, calibration_df, where="is_rainy"
    )
