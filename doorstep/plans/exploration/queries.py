"""Exploratory analysis of completed orders, after cleaning and before the train/test split."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import association, profiling
from doorstep.operators.cleaning import filter_implausible
from doorstep.plans.preparation.inputs import read_clean_orders
from doorstep.settings import ORDER_FEATURE_SPEC
from doorstep.sources.tables import read_table


def numeric_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics and three-sigma bounds for the numeric features and the label."""
    return profiling.numeric_summary(
        read_clean_orders(spark, input_dir), ORDER_FEATURE_SPEC.numeric_and_label
    )


def numeric_summary_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate the numeric summary in one pass, for when an exact median is too expensive."""
    orders = read_clean_orders(spark, input_dir)
    return profiling.numeric_summary_approx(
        orders, ORDER_FEATURE_SPEC.numeric_and_label
    )


def three_sigma_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """List orders with three-sigma outliers for inspection; they are not removed from training."""
    orders = read_clean_orders(spark, input_dir)
    return profiling.three_sigma_outliers(
        orders, ORDER_FEATURE_SPEC.key, ORDER_FEATURE_SPEC.numeric_and_label
    )


def missing_value_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure, per feature, whether missing values are associated with longer delivery times."""
    orders = filter_implausible(read_table(spark, input_dir, "delivery_times"))
    nullable_features = [
        name for name in ORDER_FEATURE_SPEC.features if name != "distance_km"
    ]
    return profiling.missing_value_effect(
        orders, nullable_features, ORDER_FEATURE_SPEC.label
    )


def pearson_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric features and the label."""
    orders = read_clean_orders(spark, input_dir)
    return association.pearson_correlation(orders, ORDER_FEATURE_SPEC.numeric_and_label)


def contingency_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate the categorical features, including zero-count combinations."""
    return association.contingency_table(
        read_clean_orders(spark, input_dir), ORDER_FEATURE_SPEC.categorical
    )


def cramers_v(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute Cramer's V (0 to 1) for each pair of categorical features."""
    return association.cramers_v(
        read_clean_orders(spark, input_dir), ORDER_FEATURE_SPEC.categorical
    )


def correlation_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation ratio (0 to 1) for each categorical feature and numeric column."""
    orders = read_clean_orders(spark, input_dir)
    return association.correlation_ratio(
        orders, ORDER_FEATURE_SPEC.categorical, ORDER_FEATURE_SPEC.numeric_and_label
    )


def association_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a symmetric association matrix of all features, to identify redundant ones."""
    return association.association_matrix(
        read_clean_orders(spark, input_dir), ORDER_FEATURE_SPEC
    )


def pairwise_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 2D histogram per column pair, small enough to plot at any data volume."""
    return profiling.pairwise_density(
        read_clean_orders(spark, input_dir), ORDER_FEATURE_SPEC
    )
