"""Jobs that write accuracy and explainability reports for trained models."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.models import explanation
from doorstep.operators.cleaning import clean_requests
from doorstep.operators.evaluation import model_summary
from doorstep.operators.frames import union_with_label
from doorstep.plans.explanation import queries
from doorstep.session import run_concurrently
from doorstep.settings import MODELS, ORDER_FEATURE_SPEC, FeatureSpec
from doorstep.sources import files
from doorstep.sources.csv_files import write_csv
from doorstep.sources.tables import read_tables, store_parquet
from doorstep.sources.workspace import checkpointed, resolve_output_dir


def build_tree_reports(
    trees: DataFrame, df: DataFrame, key: str, spec: FeatureSpec = ORDER_FEATURE_SPEC
) -> dict[str, DataFrame]:
    """Build feature importance and SHAP summaries, plus per-level SHAP for the boosted models."""
    shap_sums = checkpointed(explanation.compute_shap_sums(df, trees, key, spec))
    return {
        "feature_importance": explanation.feature_importance(trees),
        "shap_summary": explanation.shap_summary(shap_sums),
        "shap_by_category": explanation.shap_by_category(shap_sums),
    }


def publish_reports(
    reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the reports as CSV and return them. Feature-level reports are partitioned by model."""

    def write_report(name: str) -> DataFrame:
        report = checkpointed(reports[name])
        string_cols = [column for column, dtype in report.dtypes if dtype == "string"]
        partition_cols = ["model"] if "feature" in string_cols else []
        write_csv(
            report.sortWithinPartitions(*string_cols),
            files.join(output_dir, name),
            partition_cols,
        )
        return report

    spark = next(iter(reports.values())).sparkSession
    return dict(
        zip(
            reports,
            run_concurrently(spark, *(partial(write_report, name) for name in reports)),
        )
    )


def model_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accuracy, feature importance and SHAP reports, and return them in long format.

    No models are trained: accuracy comes from the logged predictions, and SHAP values are computed
    from the saved trees on the cleaned requests.
    """
    predictions, trees, requests = read_tables(
        spark, input_dir, "logged_predictions", "model_trees", "eta_requests"
    )
    reports = build_tree_reports(trees, clean_requests(requests), "request_id")
    reports["model_summary"] = model_summary(predictions).drop("n_rows")
    written = publish_reports(
        reports, resolve_output_dir(spark, output_dir, "model-reports")
    )

    summary = written.pop("model_summary").toDF("item", "measure", *MODELS)
    long_reports = {
        "model_summary": summary.unpivot(["item", "measure"], None, "model", "amount")
    }
    for name, report in written.items():
        id_cols = [column for column, dtype in report.dtypes if dtype == "string"]
        long_df = report.unpivot(id_cols, None, "measure", "amount")
        long_reports[name] = long_df.withColumnRenamed("feature", "item")
    return union_with_label(long_reports, "report").select(
        "report", "model", "item", "category_value", "measure", "amount"
    )


def feature_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a per-feature comparison of linear coefficients, forest importance and forest SHAP."""
    reports = run_concurrently(
        spark,
        partial(queries.coefficient_table, spark, input_dir),
        partial(queries.feature_importance, spark, input_dir),
        partial(queries.shap_summary, spark, input_dir, ["random_forest"]),
    )
    path = files.join(
        resolve_output_dir(spark, output_dir, "feature-comparison"),
        "feature_comparison",
    )
    return store_parquet(explanation.feature_comparison(*reports), path)
