"""Delivery delay reports by area, month, day type, traffic and weather."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_sub,
    desc_nulls_last,
    expr,
    percentile_approx,
)

from doorstep.functions.dates import date_or_today, day_type, start_of_day, year_month
from doorstep.functions.moments import correlation, slope
from doorstep.operators import service
from doorstep.operators.cleaning import is_plausible_time

# The sketch's relative rank error is 1 / accuracy, half of the report's 0.001 tolerance.
_PERCENTILE_ACCURACY = 2000

AREA_DAY_KEYS = ("customer_area", "day_type")
CONDITION_KEYS = ("traffic_condition", "weather_condition")
CONDITION_MEANS = (
    "avg_rating",
    "avg_delivery_time_min",
    "avg_actual_delivery_time_min",
    "avg_order_value",
    "avg_distance_km",
    "avg_speed_km_per_min",
)


def slowest_customer_areas(
    deliveries: DataFrame, as_of: date | None = None, days: int = 30, k: int = 5
) -> DataFrame:
    """Return the ``k`` slowest customer areas by mean time since ``days`` before ``as_of``."""
    cutoff = start_of_day(date_sub(date_or_today(as_of), days))
    return (
        service.aggregate_deliveries(
            deliveries.filter(col("order_placed_at") >= cutoff), "customer_area"
        )
        .select("customer_area", *service.means("avg_time"))
        .orderBy(desc_nulls_last("avg_time"), asc_nulls_last("customer_area"))
        .limit(k)
    )


def time_by_area_cuisine_traffic(
    deliveries: DataFrame, orders: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Compute the mean delivery time by restaurant area, cuisine and traffic condition."""
    keys = ["area", "cuisine_type", "traffic_condition"]
    order_aggregates = service.aggregate_orders(
        orders, restaurants, "area", "cuisine_type"
    )
    aggregates = service.join_and_aggregate(deliveries, order_aggregates, *keys)
    return aggregates.select(*keys, *service.means("avg_time")).orderBy(
        *map(asc_nulls_last, keys)
    )


def monthly_delivery_metrics(deliveries: DataFrame) -> DataFrame:
    """Compute the delivery count and mean rating, time, distance and speed per month, unsorted."""
    month = year_month("order_placed_at").alias("year_month")
    return service.aggregate_deliveries(deliveries, month).select(
        "year_month",
        "n_deliveries",
        *service.means(
            "avg_rating",
            "avg_delivery_time_min",
            "avg_distance_km",
            "avg_speed_km_per_min",
        ),
    )


def monthly_delivery_summary(deliveries: DataFrame) -> DataFrame:
    """Return the monthly metrics in chronological order, with undated deliveries last."""
    return monthly_delivery_metrics(deliveries).orderBy(asc_nulls_last("year_month"))


def with_day_type(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("day_type", day_type("order_placed_at"))


def weekday_weekend_by_area(
    deliveries: DataFrame, orders: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Compute service metrics by customer area and day type (weekday or weekend)."""
    aggregates = service.aggregate_deliveries_with_orders(
        with_day_type(deliveries), orders, restaurants, *AREA_DAY_KEYS
    )
    return area_day_report(aggregates)


def area_day_report(aggregates: DataFrame) -> DataFrame:
    """Build the weekday/weekend report from precomputed aggregates."""
    mean_cols = service.means(
        "avg_order_value",
        "avg_rating",
        "avg_delivery_time_min",
        "avg_actual_delivery_time_min",
        "avg_distance_km",
        "avg_speed_km_per_min",
    )
    metrics = aggregates.select(*AREA_DAY_KEYS, "n_deliveries", *mean_cols)
    return metrics.orderBy(*map(asc_nulls_last, AREA_DAY_KEYS))


def traffic_weather_summary(
    deliveries: DataFrame, orders: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Compute service metrics by traffic and weather condition."""
    aggregates = service.aggregate_deliveries_with_orders(
        deliveries, orders, restaurants, *CONDITION_KEYS
    )
    return conditions_report(aggregates)


def conditions_report(aggregates: DataFrame) -> DataFrame:
    """Build the traffic and weather summary from precomputed aggregates."""
    metrics = aggregates.select(
        *CONDITION_KEYS, "n_deliveries", *service.means(*CONDITION_MEANS)
    )
    return metrics.orderBy(*map(asc_nulls_last, CONDITION_KEYS))


def time_rating_by_month(deliveries: DataFrame) -> DataFrame:
    """Compute the monthly correlation and regression slope of rating against delivery time."""
    return (
        deliveries.filter(is_plausible_time())
        .filter("delivery_rating IS NOT NULL AND order_placed_at IS NOT NULL")
        .groupBy(year_month("order_placed_at").alias("year_month"))
        .agg(
            expr("count(*) AS n"),
            expr("avg(delivery_time_min) AS avg_time"),
            expr("avg(delivery_rating) AS avg_rating"),
            correlation("delivery_time_min", "delivery_rating").alias("correlation"),
            slope("delivery_rating", "delivery_time_min").alias("rating_per_minute"),
        )
    )


def delivery_time_percentiles(deliveries: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 times per customer area and month using mergeable sketches."""
    quantiles = percentile_approx(
        "delivery_time_min", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        deliveries.filter(is_plausible_time())
        .groupBy("customer_area", year_month("order_placed_at").alias("year_month"))
        .agg(
            expr("count(*) AS n"),
            quantiles.alias("quantiles"),
            expr("max(delivery_time_min) AS max_time"),
        )
        .selectExpr(
            "customer_area",
            "year_month",
            "n",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
            "max_time",
        )
    )
