"""Explanations of the linear models, and of the saved tree ensembles on the cleaned requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep.models import explanation
from doorstep.models.fitted import fit_models
from doorstep.models.scoring import explain_trees
from doorstep.operators.cleaning import clean_requests
from doorstep.plans.preparation.inputs import read_clean_orders
from doorstep.settings import (
    BOOSTED_MODELS,
    DEFAULT_PARAMETERS,
    LINEAR_MODELS,
    ORDER_FEATURE_SPEC,
    Fit,
)
from doorstep.sources.tables import read_table, read_tables
from doorstep.sources.workspace import checkpointed


def coefficient_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit both linear models and return their coefficients in minutes (0 for dropped inputs)."""
    fit_specs = [Fit(name, DEFAULT_PARAMETERS.of(name)) for name in LINEAR_MODELS]
    models = fit_models(read_clean_orders(spark, input_dir), fit_specs)
    return explanation.coefficient_table(spark, models.linear)


def feature_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute split-based feature importance for each saved ensemble."""
    return explanation.feature_importance(read_table(spark, input_dir, "model_trees"))


def shap_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the base value and SHAP value, in minutes, per request, model and feature."""
    shap_df = explain_trees(*_read_requests_and_trees(spark, input_dir), ["request_id"])
    return explanation.explode_contributions(shap_df).select(
        "request_id", "model", "feature", "base_value", "contribution"
    )


def shap_summary(
    spark: SparkSession, input_dir: str, models: Sequence[str] | None = None
) -> DataFrame:
    """Compute the mean and mean absolute SHAP value per feature and ensemble."""
    requests, trees = _read_requests_and_trees(spark, input_dir, models)
    shap_sums = explanation.compute_shap_sums(
        requests, trees, "request_id", by_level=False
    )
    return explanation.shap_summary(shap_sums)


def shap_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the boosted models' SHAP values, in minutes, by categorical feature and level."""
    requests, trees = _read_requests_and_trees(spark, input_dir, BOOSTED_MODELS)
    return explanation.shap_by_category(
        explanation.compute_shap_sums(requests, trees, "request_id")
    )


def shap_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bin the random forest's SHAP values for a violin plot coloured by feature value."""
    requests, trees = _read_requests_and_trees(spark, input_dir, ["random_forest"])
    shap_df = checkpointed(explain_trees(requests, trees, ORDER_FEATURE_SPEC.features))
    return explanation.shap_distribution(
        shap_df, explanation.split_inputs(trees), ORDER_FEATURE_SPEC
    )


def _read_requests_and_trees(
    spark: SparkSession, input_dir: str, models: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    requests, trees = read_tables(spark, input_dir, "eta_requests", "model_trees")
    return clean_requests(requests), (
        trees.filter(col("model").isin(*models)) if models else trees
    )
