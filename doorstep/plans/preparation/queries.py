"""Individual preprocessing steps from raw orders to model inputs.

The encoding steps are fitted on all cleaned orders and applied to both those orders and new
requests. Requests are never used for fitting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from doorstep.operators import cleaning, splitting
from doorstep.operators.dictionaries import Dictionaries
from doorstep.operators.encoding import Encoding, fit_encoding, fit_levels, fit_numeric
from doorstep.operators.frames import explode_records
from doorstep.plans.preparation.inputs import read_clean_orders, read_train_and_new
from doorstep.settings import ORDER_FEATURE_SPEC
from doorstep.sources import files
from doorstep.sources.tables import read_table, store_parquet, write_reports
from doorstep.sources.workspace import resolve_output_dir

_ROW_KEY = ("source", "row_id")


def filter_implausible(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return raw orders with a delivery time between 0 and 300 minutes and a positive distance."""
    return cleaning.filter_implausible(read_table(spark, input_dir, "delivery_times"))


def fill_unknown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's categorical features, with missing values filled as ``Unknown``."""
    orders = read_table(spark, input_dir, "delivery_times")
    return cleaning.fill_unknown(orders).select(
        ORDER_FEATURE_SPEC.key, *ORDER_FEATURE_SPEC.categorical
    )


def clean_delivery_times(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders for training, with implausible rows dropped and missing categories filled."""
    path = files.join(resolve_output_dir(spark, output_dir, "clean-orders"), "cleaned")
    return store_parquet(read_clean_orders(spark, input_dir), path)


def select_features_target(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each cleaned order's key, features and label in one row to keep them aligned."""
    orders = read_clean_orders(spark, input_dir)
    return orders.selectExpr(
        ORDER_FEATURE_SPEC.key,
        *ORDER_FEATURE_SPEC.features,
        f"double({ORDER_FEATURE_SPEC.label}) AS y_true",
    )


def split_train_test(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an 80/20 ``Train``/``Test`` split of the cleaned orders, and return the assignments."""
    path = files.join(resolve_output_dir(spark, output_dir, "split-orders"), "split")
    split_df = splitting.split_train_test(read_clean_orders(spark, input_dir))
    return store_parquet(split_df, path, ["dataset"]).select(
        ORDER_FEATURE_SPEC.key, "dataset"
    )


def kfold_assign(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign the cleaned orders to train or test, and each training order to one of 5 equal folds."""
    orders_with_folds = splitting.assign_folds(read_clean_orders(spark, input_dir))
    return orders_with_folds.select(ORDER_FEATURE_SPEC.key, "dataset", "fold")


def index_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the integer code of each category level, with its counts in orders and requests.

    Levels unseen in training share one code per feature, following those of the training levels.
    """
    train, combined = read_train_and_new(spark, input_dir)
    exploded_codes = explode_records(
        {"feature": lit(name), "category_value": col(name), "code": col(f"{name}_code")}
        for name in ORDER_FEATURE_SPEC.categorical
    )
    return (
        Dictionaries(train, ORDER_FEATURE_SPEC.categorical)
        .with_codes(combined)
        .select("source", exploded_codes)
        .groupBy("feature", "category_value", "code")
        .agg(
            expr("count_if(source = 'train') AS n_train"),
            expr("count_if(source = 'new') AS n_new"),
        )
    )


def native_model_input(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unscaled numeric features and category codes as ``native``, plus a ``levels`` lookup."""
    train, combined = read_train_and_new(spark, input_dir)
    dictionaries = Dictionaries(train, ORDER_FEATURE_SPEC.categorical)
    distance_col, *other_numeric_cols = ORDER_FEATURE_SPEC.numeric
    code_cols = [f"{name}_code" for name in ORDER_FEATURE_SPEC.categorical]
    indexed = dictionaries.with_codes(combined).select(
        *_ROW_KEY, distance_col, *code_cols, *other_numeric_cols
    )
    tables = {"native": indexed, "levels": dictionaries.levels}
    return write_reports(tables, resolve_output_dir(spark, output_dir, "native-input"))[
        "native"
    ]


def one_hot_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode the categorical features; baseline and unseen levels encode as all zeros."""
    train, combined = read_train_and_new(spark, input_dir)
    encoding = Encoding({}, fit_levels(train, ORDER_FEATURE_SPEC.categorical))
    return encoding.with_dummies(combined).select(*_ROW_KEY, "dummies", "hot_columns")


def impute_train_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing preparation time and courier experience with the training mean."""
    train, combined = read_train_and_new(spark, input_dir)
    columns = ["preparation_time_min", "courier_experience_yrs"]
    return (
        Encoding(fit_numeric(train, columns), {})
        .impute(combined)
        .select(*_ROW_KEY, *columns)
    )


def min_max_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Min-max scale numeric features using the training range; requests may fall outside [0, 1]."""
    train, combined = read_train_and_new(spark, input_dir)
    encoding = Encoding(fit_numeric(train, ORDER_FEATURE_SPEC.numeric), {})
    return encoding.scale(combined).select(*_ROW_KEY, *ORDER_FEATURE_SPEC.numeric)


def encoded_model_input(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the full encoding, then reload it and apply it to orders and requests."""
    train, combined = read_train_and_new(spark, input_dir)
    path = files.join(
        resolve_output_dir(spark, output_dir, "encoded-input"), "encoding.json"
    )
    files.write_json(spark, path, fit_encoding(train).to_dict())

    encoding = Encoding.from_dict(files.read_json(spark, path))
    encoded = encoding.with_dummies(encoding.scale(encoding.impute(combined)))
    return encoded.select(*_ROW_KEY, *ORDER_FEATURE_SPEC.numeric, "dummies", "y_true")
