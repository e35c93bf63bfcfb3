"""Source table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.names import quoted

Columns = Mapping[str, str]

_FEATURE_COLUMNS = {
    "distance_km": "double",
    "weather": "string",
    "traffic_level": "string",
    "time_of_day": "string",
    "vehicle_type": "string",
    "preparation_time_min": "bigint",
    "courier_experience_yrs": "double",
}

_UPLOADED_LINE_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

_TREE_NODE_TYPE = (
    "struct<feature:string,input_column:string,threshold:double,null_left:boolean,"
    "left_levels:array<string>,left_child:int,right_child:int,"
    "cover:bigint,gain:double,leaf_value:double>"
)

TABLE_SCHEMAS: dict[str, Columns] = {
    "deliveries": {
        "delivery_id": "string",
        "delivery_person_id": "bigint",
        "customer_area": "string",
        "restaurant_area": "string",
        "order_placed_at": "timestamp_ntz",
        "delivery_time_min": "double",
        "delivery_distance_km": "double",
        "delivery_rating": "double",
        "traffic_condition": "string",
        "weather_condition": "string",
        "recorded_at": "timestamp_ntz",
    },
    "food_orders": {
        "order_id": "bigint",
        "delivery_id": "string",
        "restaurant_id": "string",
        "customer_id": "string",
        "order_value": "decimal(12,2)",
        "items_count": "bigint",
    },
    "restaurants": {
        "restaurant_id": "string",
        "area": "string",
        "name": "string",
        "cuisine_type": "string",
        "avg_preparation_time_min": "double",
    },
    "delivery_persons": {
        "delivery_person_id": "bigint",
        "name": "string",
        "region": "string",
        "hired_date": "date",
        "is_active": "boolean",
    },
    "delivery_times": {
        "order_id": "bigint",
        **_FEATURE_COLUMNS,
        "delivery_time_min": "bigint",
    },
    "eta_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        **_FEATURE_COLUMNS,
    },
    "logged_predictions": {
        "order_id": "bigint",
        "model": "string",
        "dataset": "string",
        "y_true": "double",
        "y_pred": "double",
        "ordered_at": "timestamp_ntz",
    },
    "served_orders": {
        "order_id": "bigint",
        "ordered_at": "timestamp_ntz",
        **_FEATURE_COLUMNS,
        "delivery_time_min": "bigint",
        "y_pred": "double",
    },
    "model_trees": {
        "tree_id": "bigint",
        "model": "string",
        "weight": "double",
        "nodes": f"array<{_TREE_NODE_TYPE}>",
    },
    "delivery_time_lines": _UPLOADED_LINE_COLUMNS,
    "roster_lines": _UPLOADED_LINE_COLUMNS,
}

# Tables with free-text fields that may contain line breaks.
MULTI_LINE_TABLES = {
    "restaurants",
    "delivery_persons",
    "delivery_time_lines",
    "roster_lines",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def conform_to_schema(df: DataFrame, columns: Columns, table_name: str) -> DataFrame:
    """Validate and select the declared columns in order, ignoring case and dropping any others."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for name, dtype in columns.items():
        if name.lower() not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name.lower()] != dtype:
            errors.append(f"{name} is {actual_types[name.lower()]}, not {dtype}")
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))
    if df.columns == list(columns):
        return df
    return df.selectExpr(*(f"{quoted(name)} AS {quoted(name)}" for name in columns))
