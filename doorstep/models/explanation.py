"""Model explainability reports built from coefficients, saved trees and SHAP values."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from doorstep.functions.names import as_number
from doorstep.functions.numbers import equal_width_bin, round_half_even
from doorstep.models.linear import LinearModel
from doorstep.models.scoring import explain_trees
from doorstep.operators.encoding import level_of
from doorstep.operators.frames import broadcast_if_small, create_local_df
from doorstep.settings import (
    BOOSTED_MODELS,
    ORDER_FEATURE_SPEC,
    TREE_MODELS,
    FeatureSpec,
)

# Cover-weighted sum of the leaf values under each node. A split node is computed once both of its
# children are, so reaching the root takes one iteration per level of the tree.
_WEIGHTED_LEAF_SUM_SQL = """
    aggregate(sequence(0, size(nodes) DIV 2), transform(nodes, n -> n.cover * n.leaf_value),
        (known, pass) -> if(known[0] IS NOT NULL, known,
            transform(nodes,
                (n, i) -> coalesce(known[i], known[n.left_child] + known[n.right_child]))))
"""


def coefficient_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return each linear model's coefficients on the encoded scale, rounded to three decimals."""
    rows = [
        (name, *pair)
        for name, model in models.items()
        for pair in model.named_coefficients()
    ]
    df = create_local_df(
        spark, rows, {"model": "string", "feature": "string", "exact": "double"}
    )
    return df.select(
        "model", "feature", round_half_even("exact", 3).alias("coefficient")
    )


def feature_importance(trees_df: DataFrame) -> DataFrame:
    """Compute feature importance for the three tree ensembles, using each one's standard metric.

    Random forest sums a feature's share of each tree's gain, and gradient boosting uses the mean
    gain of the feature's splits; both are normalized to sum to 1. Categorical boosting uses the
    cover-weighted change in prediction caused by the feature's splits, normalized to sum to 100.
    """
    prediction_change_sql = " + ".join(
        f"zeroifnull(nodes[{child}].cover"
        f" * pow(try_divide(mass[{child}], nodes[{child}].cover) - mass[i] / n.cover, 2))"
        for child in ("n.left_child", "n.right_child")
    )
    score_sql = f"""CASE WHEN n.feature IS NULL THEN NULL
                     WHEN model = 'random_forest' THEN zeroifnull(try_divide(n.gain, tree_gain))
                     WHEN model = 'gradient_boosting' THEN n.gain
                     ELSE {prediction_change_sql} END"""
    share = zeroifnull(
        try_divide("score", F.sum("score").over(Window.partitionBy("model")))
    )
    scale = F.expr("if(model = 'categorical_boosting', 100, 1)")
    return (
        trees_df.filter(col("model").isin(*TREE_MODELS))
        .selectExpr(
            "model",
            "nodes",
            "aggregate(nodes, 0d, (gain, n) -> gain + zeroifnull(n.gain)) AS tree_gain",
            f"if(model = 'categorical_boosting', {_WEIGHTED_LEAF_SUM_SQL}, NULL) AS mass",
        )
        .selectExpr(
            "model",
            f"inline(transform(nodes, (n, i) -> struct(n.feature AS feature, {score_sql} AS score)))",
        )
        .filter("feature IS NOT NULL")
        .groupBy("model", "feature")
        .agg(F.expr("if(model = 'gradient_boosting', avg(score), sum(score)) AS score"))
        .select(
            "model", "feature", round_half_even(share * scale, 3).alias("importance")
        )
    )


def explode_contributions(explained_df: DataFrame) -> DataFrame:
    """Explode the ``contributions`` map into one row per ``feature`` and ``contribution``.

    If ``contributions`` is an array, ``feature`` is the array index.
    """
    is_array = isinstance(explained_df.schema["contributions"].dataType, ArrayType)
    generator = "posexplode" if is_array else "explode"
    return explained_df.selectExpr(
        "* EXCEPT (contributions)",
        f"{generator}(contributions) AS (feature, contribution)",
    )


def compute_shap_sums(
    df: DataFrame,
    trees_df: DataFrame,
    key: str,
    spec: FeatureSpec = ORDER_FEATURE_SPEC,
    by_level: bool = True,
) -> DataFrame:
    """Sum SHAP values by model, feature and, if ``by_level`` is set, category level.

    :func:`shap_summary` and :func:`shap_by_category` both derive from these sums, so SHAP values
    only need to be computed once.
    """
    categorical_cols = spec.categorical if by_level else ()
    explained_df = explain_trees(
        df, trees_df, [key, *categorical_cols], spec.features, always=categorical_cols
    )
    return aggregate_contributions(explained_df, categorical_cols)


def aggregate_contributions(
    explained_df: DataFrame, categorical_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum precomputed SHAP values like :func:`compute_shap_sums`, by level for the given columns."""
    level_cases = [
        when(col("feature") == name, level_of(name)) for name in categorical_cols
    ]
    level = coalesce(*level_cases, lit(None).cast("string")).alias("category_value")
    return (
        explode_contributions(explained_df)
        .groupBy("model", "feature", level)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(contribution) AS signed"),
            F.expr("sum(abs(contribution)) AS absolute"),
        )
    )


def shap_summary(sums_df: DataFrame) -> DataFrame:
    """Return the mean and mean absolute SHAP value of each feature that a model splits on."""
    return (
        sums_df.filter("signed IS NOT NULL")
        .groupBy("model", "feature")
        .agg(*_mean_shap_columns())
    )


def shap_by_category(sums_df: DataFrame) -> DataFrame:
    """Return the SHAP means per category level, for models with native categorical support."""
    return (
        sums_df.filter(col("model").isin(*BOOSTED_MODELS) & isnotnull("category_value"))
        .groupBy("model", "feature", "category_value")
        .agg(*_mean_shap_columns())
    )


def split_inputs(trees_df: DataFrame) -> DataFrame:
    """Map each ``feature`` a forest splits on to its ``input_column`` and, if one-hot, ``level``."""
    column_sql = "min(input_column) AS input_column"
    level_sql = "min(get(left_levels, 0)) AS level"
    return (
        trees_df.selectExpr("inline(nodes)")
        .groupBy("feature")
        .agg(F.expr(column_sql), F.expr(level_sql))
    )


def shap_distribution(
    explained_df: DataFrame, inputs_df: DataFrame, spec: FeatureSpec, bins: int = 10
) -> DataFrame:
    """Build a histogram of one model's SHAP values per feature, with the mean feature value per bin.

    ``inputs_df`` is the output of :func:`split_inputs`. A one-hot feature's value is 1 if the row
    has its level and 0 otherwise. ``explained_df`` is scanned twice, first to find the value ranges,
    so it should be checkpointed.
    """
    contributions_df = explode_contributions(explained_df)
    ranges_df = (
        contributions_df.groupBy("feature")
        .agg(F.expr("min(contribution) AS lo"), F.expr("max(contribution) AS hi"))
        .join(inputs_df, "feature")
    )
    value_exprs = chain(
        ((name, F.expr(as_number(name))) for name in spec.numeric),
        (
            (name, (level_of(name) == col("level")).cast("double"))
            for name in spec.categorical
        ),
    )
    feature_value = coalesce(
        *(when(col("input_column") == name, expr) for name, expr in value_exprs)
    )
    bin_index = equal_width_bin(col("contribution"), col("lo"), col("hi"), bins)
    return (
        contributions_df.join(broadcast_if_small(ranges_df), "feature")
        .groupBy("feature", bin_index.alias("bin"), "lo", "hi")
        .agg(F.expr("count(*) AS n"), avg(feature_value).alias("mean_feature_value"))
    )


def feature_comparison(
    coefficients_df: DataFrame, importance_df: DataFrame, shap_df: DataFrame
) -> DataFrame:
    """Join the linear models' coefficients with the forest's metrics on their shared features."""

    def select_metrics(report_df: DataFrame, model: str, prefix: str) -> DataFrame:
        model_df = report_df.filter(col("model") == model).drop("model")
        return model_df.toDF(
            "feature", *(f"{prefix}_{metric}" for metric in model_df.columns[1:])
        )

    return (
        select_metrics(coefficients_df, "linear_regression", "linear")
        .join(select_metrics(coefficients_df, "lasso_regression", "lasso"), "feature")
        .join(select_metrics(importance_df, "random_forest", "forest"), "feature")
        .join(select_metrics(shap_df, "random_forest", "forest"), "feature")
    )


def _mean_shap_columns() -> list[Column]:
    return [
        round_half_even(F.expr(f"zeroifnull(sum({sum_col})) / sum(n)"), 3).alias(name)
        for name, sum_col in [("mean_shap", "signed"), ("mean_abs_shap", "absolute")]
    ]
