"""Validation rules for orders and prediction requests, and handling of missing categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from doorstep.settings import ORDER_FEATURE_SPEC

# Delivery times over five hours are treated as measurement errors.
MAX_MINUTES = 300

# Placeholder level for missing categorical values.
UNKNOWN = "Unknown"


def is_plausible_time(max_minutes: float = MAX_MINUTES) -> Column:
    return expr("delivery_time_min > 0") & (col("delivery_time_min") <= max_minutes)


def is_plausible_distance() -> Column:
    """Check for a positive distance, excluding NaN, which Spark orders above every number."""
    return expr("distance_km > 0 AND NOT isnan(distance_km)")


def filter_implausible(
    orders: DataFrame, max_minutes: float = MAX_MINUTES
) -> DataFrame:
    """Drop orders with a missing or invalid time or distance. Long but valid deliveries are kept."""
    return orders.filter(is_plausible_time(max_minutes)).filter(is_plausible_distance())


def fill_unknown(
    df: DataFrame, columns: Sequence[str] = ORDER_FEATURE_SPEC.categorical
) -> DataFrame:
    """Fill null categorical values with ``Unknown``, leaving numeric nulls unchanged."""
    return df.fillna(UNKNOWN, list(columns))


def clean_orders(
    orders: DataFrame, categorical: Sequence[str] = ORDER_FEATURE_SPEC.categorical
) -> DataFrame:
    """Prepare completed orders for training by dropping invalid rows and filling null categories."""
    return fill_unknown(filter_implausible(orders), categorical)


def clean_requests(requests: DataFrame) -> DataFrame:
    """Drop prediction requests with an invalid distance and fill null categories as for orders."""
    return fill_unknown(requests.filter(is_plausible_distance()))
