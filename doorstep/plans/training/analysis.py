"""Reports on the models of a completed run, built only from the artifacts in its directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, map_values, transform, zeroifnull

from doorstep.models import explanation
from doorstep.models.fitted import Models, load_models
from doorstep.models.scoring import explain_trees
from doorstep.operators import evaluation
from doorstep.operators.frames import create_local_df, union_with_label
from doorstep.operators.splitting import IS_TEST
from doorstep.plans.training.run import ModellingRun
from doorstep.session import run_concurrently
from doorstep.settings import DEFAULT_PARAMETERS, MODELS, Parameters
from doorstep.sources import files, ledger
from doorstep.sources.tables import write_reports
from doorstep.sources.workspace import checkpointed, resolve_output_dir

_REPORT_KEYS = ("model", "feature", "category_value", "true_bin", "pred_bin", "bin")
_INPUT_COLUMNS = {"feature": "int", "input_column": "string", "level": "string"}


def write_run_analysis(
    spark: SparkSession, run_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the five reports on a run's test set, and return them. No models are fitted.

    Raises ``FileNotFoundError`` if the run's inputs, predictions or any of its five models are
    missing or incomplete.
    """
    models = [f"models/{name}" for name in MODELS]
    required = ["inputs", "predictions", *models]
    if missing := [
        n for n in required if not ledger.read_lineage(spark, files.join(run_dir, n))
    ]:
        raise FileNotFoundError(f"the run in {run_dir} lacks {', '.join(missing)}")
    saved_models = load_models(spark, [files.join(run_dir, name) for name in models])
    run = ModellingRun(
        spark, None, run_dir, replace(DEFAULT_PARAMETERS, columns=saved_models.spec)
    )
    orders = run.inputs().filter(IS_TEST)

    error_reports, effect_reports = run_concurrently(
        spark,
        lambda: _build_error_reports(run.predictions(), orders, saved_models.spec.key),
        lambda: _build_effect_reports(saved_models, orders),
    )
    return write_reports(error_reports | effect_reports, output_dir)


def analyze_training_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Train the models in ``run`` if needed, write ``analysis``, and return it in long format."""
    base_dir = resolve_output_dir(spark, output_dir, "run-analysis")
    run_dir = files.join(base_dir, "run")
    ModellingRun(spark, input_dir, run_dir, parameters).run(resume=True)

    long_reports = {}
    for name, report in write_run_analysis(
        spark, run_dir, files.join(base_dir, "analysis")
    ).items():
        id_cols = [column for column in report.columns if column in _REPORT_KEYS]
        long_reports[name] = report.unpivot(id_cols, None, "measure", "amount")
    return union_with_label(long_reports, "report").select(
        "report", *_REPORT_KEYS, "measure", "amount"
    )


def _build_error_reports(
    predictions: DataFrame, orders: DataFrame, key: str
) -> dict[str, DataFrame]:
    test_predictions = checkpointed(
        evaluation.join_test_predictions(predictions, orders, key=key)
    )
    r2_by_model = evaluation.segment_r2(test_predictions)
    return {
        "segment_r2": r2_by_model,
        "segment_error_report": evaluation.segment_r2_across_models(r2_by_model),
        "predicted_vs_actual": evaluation.predicted_vs_actual(test_predictions),
    }


def _build_effect_reports(models: Models, orders: DataFrame) -> dict[str, DataFrame]:
    """Build the SHAP distribution and feature comparison reports for every encoded input.

    Inputs that the random forest never splits on are reported as 0. Features are referenced by
    index until after aggregation, to avoid carrying all their names on every row.
    """
    spark = orders.sparkSession
    spec = models.spec
    forest = models.only(["random_forest"]).trees
    encoding = models.linear["linear_regression"].encoding
    feature_names = list(dict.fromkeys(encoding.input_names()))
    inputs = [(name, name, None) for name in encoding.numeric]
    inputs += [
        (f"{name}_{level}", name, level) for name, _, level in encoding.dummy_levels()
    ]
    inputs = create_local_df(
        spark,
        [(feature_names.index(name), *rest) for name, *rest in inputs],
        _INPUT_COLUMNS,
    )

    def with_feature_names(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "feature", get(lit(feature_names).cast("array<string>"), "feature")
        )

    shap_df = explain_trees(orders, forest, spec.features, spec.features, feature_names)
    shap_array = transform(
        F.slice(map_values("contributions"), 1, len(feature_names)), zeroifnull
    )
    shap_df = shap_df.withColumn("contributions", shap_array).drop(
        "model", "base_value"
    )
    shap_df = checkpointed(shap_df).withColumn("model", lit("random_forest"))
    importance = (
        with_feature_names(inputs)
        .select(lit("random_forest").alias("model"), "feature")
        .join(explanation.feature_importance(forest), ["model", "feature"], "left")
        .fillna(0.0, "importance")
    )
    return {
        "shap_distribution": with_feature_names(
            explanation.shap_distribution(shap_df, inputs, spec)
        ),
        "feature_comparison": explanation.feature_comparison(
            explanation.coefficient_table(spark, models.linear),
            importance,
            with_feature_names(
                explanation.shap_summary(explanation.aggregate_contributions(shap_df))
            ),
        ),
    }
