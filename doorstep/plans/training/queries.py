"""Jobs that train a single model or run inference with saved models."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.models.fitted import Models, fit_models, load_models
from doorstep.models.scoring import predict_trees
from doorstep.models.serving import build_responses, validate_requests
from doorstep.operators import segment_models, transfer
from doorstep.operators.cleaning import clean_orders, clean_requests
from doorstep.operators.dictionaries import Dictionaries
from doorstep.operators.frames import union_all
from doorstep.operators.splitting import IS_TRAIN, split_train_test
from doorstep.plans.preparation.inputs import (
    read_clean_orders,
    read_orders_with_folds,
    read_train_and_new,
)
from doorstep.settings import DEFAULT_PARAMETERS, ORDER_FEATURE_SPEC, Fit, Parameters
from doorstep.sources import files
from doorstep.sources.tables import (
    read_table,
    read_tables,
    store_parquet,
    write_reports,
)
from doorstep.sources.workspace import resolve_output_dir


def linear_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit least squares on all clean orders and return predictions for them and new requests."""
    return _predict_train_and_new(spark, input_dir, "linear_regression")


def lasso_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a lasso model on all clean orders and return predictions for them and new requests."""
    return _predict_train_and_new(spark, input_dir, "lasso_regression")


def random_forest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a random forest on the training set and return train and test predictions."""
    return _predict_split(spark, input_dir, "random_forest")


def gradient_boosted_trees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training set and return train and test predictions."""
    return _predict_split(spark, input_dir, "gradient_boosting")


def categorical_boosted_trees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit boosted symmetric trees on the training set and return train and test predictions."""
    return _predict_split(spark, input_dir, "categorical_boosting")


def per_weather_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate whether a separate linear model of the numeric features helps each weather type."""
    orders = read_clean_orders(spark, input_dir)
    fits = segment_models.fit_per_group(
        orders, "weather", ORDER_FEATURE_SPEC.numeric, ORDER_FEATURE_SPEC.label
    )
    slope_columns = ["per_km", "per_preparation_min", "per_experience_yr"]
    return fits.withColumnsRenamed(dict(zip(ORDER_FEATURE_SPEC.numeric, slope_columns)))


def area_transfer_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate prediction error in a new area using leave-one-area-out validation."""
    return transfer.area_transfer_check(read_table(spark, input_dir, "deliveries"))


def score_stored_trees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the delivery time of each valid request with each saved tree ensemble."""
    requests, trees = read_tables(spark, input_dir, "eta_requests", "model_trees")
    return predict_trees(clean_requests(requests), trees, ["request_id"])


def predict(
    spark: SparkSession,
    input_dir: str,
    model: str = "lasso_regression",
    model_dir: str | None = None,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Return a model's train and test predictions in the schema that evaluation expects.

    The model is fitted on the training set, or loaded from ``model_dir`` if given. When loading,
    ``parameters`` must match the run that saved the model, to reproduce its train/test split.
    """
    orders = read_orders_with_folds(spark, input_dir, parameters)
    if model_dir:
        return load_models(spark, [model_dir]).predict_labelled(orders, "dataset")
    return _fit_model(orders.filter(IS_TRAIN), model, parameters).predict_labelled(
        orders, "dataset"
    )


def validate_eta_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write requests to ``valid`` or ``quarantine`` and return each request's failed columns."""
    orders, requests = read_tables(spark, input_dir, "delivery_times", "eta_requests")
    validated = validate_requests(
        requests, Dictionaries(clean_orders(orders), ORDER_FEATURE_SPEC.categorical)
    )
    tables = {
        "valid": validated.filter("is_valid"),
        "quarantine": validated.filter("NOT is_valid"),
    }
    written = write_reports(
        tables, resolve_output_dir(spark, output_dir, "checked-requests")
    )
    return union_all(written.values()).select(
        "request_id", "is_valid", "failed_columns"
    )


def save_model(
    spark: SparkSession, input_dir: str, model_dir: str, model: str = "lasso_regression"
) -> None:
    """Fit a model on all clean orders and save it, with its feature encoding, for serving."""
    _fit_model(read_clean_orders(spark, input_dir), model).save(spark, model, model_dir)


def score_requests(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Write a response for every request using a saved model; no training data is needed."""
    requests = read_table(spark, input_dir, "eta_requests")
    responses = build_responses(
        requests, load_models(spark, [model_dir]), ["request_id"]
    )
    return store_parquet(responses, files.join(output_dir, "responses"))


def saved_model_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the lasso model, then reload it to score or reject each request."""
    scoring_dir = resolve_output_dir(spark, output_dir, "scoring")
    save_model(spark, input_dir, files.join(scoring_dir, "model"))
    return score_requests(
        spark, input_dir, files.join(scoring_dir, "model"), scoring_dir
    )


def _fit_model(
    train: DataFrame, model: str, parameters: Parameters = DEFAULT_PARAMETERS
) -> Models:
    fit_spec = Fit(model, parameters.of(model))
    return fit_models(train, [fit_spec], parameters.columns, parameters.seed)


def _predict_train_and_new(
    spark: SparkSession, input_dir: str, model: str
) -> DataFrame:
    train, scoring_df = read_train_and_new(spark, input_dir)
    return (
        _fit_model(train, model)
        .predict(scoring_df, ["source", "row_id", "y_true"])
        .drop("model")
    )


def _predict_split(spark: SparkSession, input_dir: str, model: str) -> DataFrame:
    orders = split_train_test(read_clean_orders(spark, input_dir))
    return (
        _fit_model(orders.filter(IS_TRAIN), model)
        .predict_labelled(orders, "dataset")
        .drop("model")
    )
