"""Denormalized order tables for storage and export.

These joins return every matching row, so the inputs cannot be pre-aggregated. Hot keys, such as a
restaurant chain or a delivery with many rows, are salted instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from doorstep.functions.dates import day_type, year_month
from doorstep.operators.frames import salted_join


def order_facts(
    deliveries: DataFrame, orders: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Build the fact table, with one row per matching delivery, order and restaurant combination."""
    enriched_orders = salted_join(orders, restaurants, "restaurant_id", by="order_id")
    return salted_join(
        deliveries, enriched_orders, "delivery_id", by="recorded_at"
    ).select(
        "order_id",
        "delivery_id",
        "restaurant_id",
        "delivery_person_id",
        "customer_area",
        "area",
        "cuisine_type",
        "traffic_condition",
        "weather_condition",
        "order_value",
        "delivery_rating",
        "delivery_time_min",
        "delivery_distance_km",
        year_month("order_placed_at").alias("year_month"),
        day_type("order_placed_at").alias("day_type"),
        expr(
            "delivery_time_min - avg_preparation_time_min AS actual_delivery_time_min"
        ),
        expr("try_divide(delivery_distance_km, delivery_time_min) AS speed_km_per_min"),
    )


def orders_with_restaurants(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Left-join orders to restaurant details, which are null for unknown restaurants."""
    return salted_join(
        orders, restaurants, "restaurant_id", by="order_id", how="left"
    ).select(
        *orders.columns, "name", "area", "cuisine_type", "avg_preparation_time_min"
    )
