"""The exploratory data analysis (EDA) job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from doorstep.operators import association, profiling
from doorstep.operators.frames import union_with_label
from doorstep.plans.preparation.inputs import read_clean_orders
from doorstep.session import run_concurrently
from doorstep.settings import ORDER_FEATURE_SPEC, FeatureSpec
from doorstep.sources.tables import write_reports
from doorstep.sources.workspace import resolve_output_dir


def write_exploration(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    columns: FeatureSpec = ORDER_FEATURE_SPEC,
) -> dict[str, DataFrame]:
    """Overwrite the numeric summary, association matrix and pairwise density, and return them."""
    orders = read_clean_orders(spark, input_dir, columns)
    builders = {
        "numeric_summary": partial(
            profiling.numeric_summary, orders, columns.numeric_and_label
        ),
        "association_matrix": partial(association.association_matrix, orders, columns),
        "pairwise_density": partial(profiling.pairwise_density, orders, columns),
    }
    return write_reports(
        dict(zip(builders, run_concurrently(spark, *builders.values()))), output_dir
    )


def eda_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    columns: FeatureSpec = ORDER_FEATURE_SPEC,
) -> DataFrame:
    """Write the three EDA reports and return them in long format, aggregating density per pair."""
    report_dir = resolve_output_dir(spark, output_dir, "exploration")
    written = write_exploration(spark, input_dir, report_dir, columns)
    pair_cols = ["feature_a", "feature_b"]
    long_reports = {
        "numeric_summary": written["numeric_summary"]
        .drop("n")
        .withColumnRenamed("feature", "feature_a")
        .unpivot("feature_a", None, "statistic", "amount"),
        "association_matrix": written["association_matrix"].toDF(
            *pair_cols, "statistic", "amount"
        ),
        "pairwise_density": written["pairwise_density"]
        .groupBy(*pair_cols)
        .agg(
            expr("count(*) AS cells"),
            expr("max(n) AS largest_cell"),
            expr("sum(n) AS rows"),
        )
        .unpivot(pair_cols, None, "statistic", "amount"),
    }
    return union_with_label(long_reports, "report").select(
        "report", *pair_cols, "statistic", "amount"
    )
