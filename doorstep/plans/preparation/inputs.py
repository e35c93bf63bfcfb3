"""Input readers shared by most modelling queries."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.cleaning import clean_orders, clean_requests
from doorstep.operators.frames import union_with_label
from doorstep.operators.splitting import assign_folds
from doorstep.settings import ORDER_FEATURE_SPEC, FeatureSpec, Parameters
from doorstep.sources.schemas import TABLE_SCHEMAS
from doorstep.sources.tables import read_table, read_tables


def get_order_columns(spec: FeatureSpec) -> dict[str, str]:
    """Return the ``delivery_times`` schema, extended with any additional columns in ``spec``."""
    spec_schema = {spec.key: "bigint"}
    spec_schema |= dict.fromkeys(spec.numeric_and_label, "double")
    spec_schema |= dict.fromkeys(spec.categorical, "string")
    base_schema = dict(TABLE_SCHEMAS["delivery_times"])
    return base_schema | {
        name: dtype for name, dtype in spec_schema.items() if name not in base_schema
    }


def read_clean_orders(
    spark: SparkSession, input_dir: str, spec: FeatureSpec = ORDER_FEATURE_SPEC
) -> DataFrame:
    """Read completed orders with a plausible time and distance, filling in missing categories."""
    orders = read_table(spark, input_dir, "delivery_times", get_order_columns(spec))
    return clean_orders(orders, spec.categorical)


def read_orders_with_folds(
    spark: SparkSession, input_dir: str, parameters: Parameters
) -> DataFrame:
    """Read the cleaned orders and assign ``dataset`` and ``fold`` according to ``parameters``."""
    cleaned = read_clean_orders(spark, input_dir, parameters.columns)
    key = parameters.columns.key
    return assign_folds(
        cleaned, key, parameters.test_share, parameters.seed, parameters.folds
    )


def read_train_and_new(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned training orders, and their union with the cleaned requests.

    The union is keyed by ``source`` (``train`` or ``new``) and ``row_id``. ``y_true`` is the
    delivery time for orders and null for requests.
    """
    orders, requests = read_tables(spark, input_dir, "delivery_times", "eta_requests")
    train = clean_orders(orders)
    sources = {
        "train": train.selectExpr(
            "order_id AS row_id",
            *ORDER_FEATURE_SPEC.features,
            "double(delivery_time_min) AS y_true"
        ),
        "new": clean_requests(requests).selectExpr(
            "request_id AS row_id", *ORDER_FEATURE_SPEC.features
        ),
    }
    return train, union_with_label(sources, "source")
