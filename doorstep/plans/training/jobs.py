"""Jobs that run the modelling pipeline or one of its stages and return the written output."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.encoding import Encoding
from doorstep.plans.preparation.inputs import get_order_columns
from doorstep.plans.training.run import ModellingRun
from doorstep.settings import DEFAULT_PARAMETERS, Parameters
from doorstep.sources import files
from doorstep.sources.workspace import resolve_output_dir


def prepare_model_inputs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Clean, split and encode the orders, write each output, and return the encoded orders."""
    run = _create_run(spark, input_dir, output_dir, parameters)
    run.run("prepare", "prepare")
    encoding = Encoding.from_dict(
        files.read_json(spark, run.path("inputs", "encoding.json"))
    )
    key = parameters.columns.key
    non_key_cols = [
        name for name in get_order_columns(parameters.columns) if name != key
    ]
    return encoding.with_encoded(run.inputs()).select(
        key, "dataset", *non_key_cols, "encoded"
    )


def train_all_models(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str | None = None,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Fit and save the five models, and return their training and cross-validated errors."""
    run = _create_run(spark, input_dir, output_dir, parameters)
    run.run("train", "train")
    return run.scores()


def predict_all_models(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str | None = None,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Write and return the five saved models' predictions for the training and test orders."""
    run = _create_run(spark, input_dir, output_dir, parameters)
    run.run("predict", "predict")
    return run.predictions()


def train_and_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Run the full pipeline from raw orders to reports, and return the model metrics summary.

    Rerunning with the same output directory resumes from where the previous run stopped.
    """
    run = _create_run(spark, input_dir, output_dir, parameters)
    run.run(resume=True)
    return run.summary()


def _create_run(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str | None,
    parameters: Parameters,
) -> ModellingRun:
    return ModellingRun(
        spark, input_dir, resolve_output_dir(spark, output_dir, "modelling"), parameters
    )
