"""Additive aggregates for service measures (rating, time, distance, speed, order value).

A measure ``m`` is stored as ``m_sum`` and ``m_n``, the sum and count of its non-null values.
Reports aggregate over the many-to-many join of deliveries and orders without materializing it:
orders are pre-aggregated per delivery, and each delivery row is multiplied with those sums.
Deliveries are therefore shuffled once, regardless of duplicate join keys in the orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, grouping, lit, when

from doorstep.functions.numbers import round_half_away
from doorstep.operators.frames import find_hot_keys, salted_join
from doorstep.sources.workspace import checkpointed

# Summing whole cents is as exact as summing decimals, but several times faster.
ORDER_CENTS = "rint(double(order_value) * 100)"

_DELIVERY_MEASURES = {
    "rating": "delivery_rating",
    "time": "delivery_time_min",
    "distance": "delivery_distance_km",
    "speed": "try_divide(delivery_distance_km, delivery_time_min)",
}

# Report column -> (numerator, denominator, decimal places).
_MEAN_SPECS = {
    "avg_time": ("time_sum", "time_n", 2),
    "avg_rating": ("rating_sum", "rating_n", 2),
    "avg_delivery_time_min": ("time_sum", "time_n", 2),
    "avg_actual_delivery_time_min": ("travel_sum", "travel_n", 2),
    "avg_order_value": ("cents_sum", "100d * cents_n", 2),
    "avg_distance_km": ("distance_sum", "distance_n", 2),
    "avg_speed_km_per_min": ("speed_sum", "speed_n", 3),
}


def aggregate_deliveries(deliveries: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_deliveries`` and the rating, time, distance and speed aggregates per key."""
    agg_exprs = [expr("count(*) AS n_deliveries")]
    for measure, value_expr in _DELIVERY_MEASURES.items():
        agg_exprs += _sum_and_count(measure, value_expr)
    return deliveries.groupBy(*keys).agg(*agg_exprs)


def aggregate_orders(
    orders: DataFrame, restaurants: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate order value and preparation time per delivery and key, for known restaurants."""
    orders = orders.filter("delivery_id IS NOT NULL")
    matched_orders = salted_join(orders, restaurants, "restaurant_id", by="order_id")
    if keys and not find_hot_keys(orders, "delivery_id"):
        # Partition by delivery_id alone so this aggregation and the next join share one shuffle.
        matched_orders = matched_orders.repartition("delivery_id")
    return matched_orders.groupBy("delivery_id", *keys).agg(
        expr("count(*) AS n_orders"),
        *_sum_and_count("cents", ORDER_CENTS),
        *_sum_and_count("kitchen", "avg_preparation_time_min"),
    )


def join_and_aggregate(
    deliveries: DataFrame, order_sums: DataFrame, *keys: str
) -> DataFrame:
    """Compute the same result as :func:`combine_sums` from unaggregated deliveries."""
    return (
        _join_order_sums(deliveries, order_sums)
        .groupBy(*keys)
        .agg(*_combined_sum_exprs())
    )


def combine_sums(
    delivery_sums: DataFrame, order_sums: DataFrame, *keys: str
) -> DataFrame:
    """Combine delivery and order aggregates into per-key sums over all matching row pairs."""
    return (
        delivery_sums.join(order_sums, "delivery_id")
        .groupBy(*keys)
        .agg(*_combined_sum_exprs())
    )


def aggregate_deliveries_with_orders(
    deliveries: DataFrame, orders: DataFrame, restaurants: DataFrame, *keys: str
) -> DataFrame:
    """Join deliveries to orders and restaurants, and aggregate all measures by delivery columns."""
    return join_and_aggregate(deliveries, aggregate_orders(orders, restaurants), *keys)


def aggregate_by_key_sets(
    deliveries: DataFrame,
    orders: DataFrame,
    restaurants: DataFrame,
    *key_sets: Sequence[str],
) -> list[DataFrame]:
    """Compute :func:`aggregate_deliveries_with_orders` for disjoint key sets with a single join."""
    keys = [key for key_set in key_sets for key in key_set]
    key_set_id = coalesce(
        *(when(grouping(key_set[0]) == 0, i) for i, key_set in enumerate(key_sets))
    )
    sums = checkpointed(
        _join_order_sums(deliveries, aggregate_orders(orders, restaurants))
        .groupingSets([list(key_set) for key_set in key_sets], *keys)
        .agg(key_set_id.alias("key_set"), *_combined_sum_exprs())
    )
    return [sums.filter(f"key_set = {i}") for i in range(len(key_sets))]


def means(*columns: str, rounded: bool = True) -> list[Column]:
    """Build the named mean columns from their sums and counts. A mean is null if its count is 0."""
    result = []
    for column in columns:
        total, count, scale = _MEAN_SPECS[column]
        mean = expr(f"try_divide({total}, {count})")
        result.append((round_half_away(mean, scale) if rounded else mean).alias(column))
    return result


def _join_order_sums(deliveries: DataFrame, order_sums: DataFrame) -> DataFrame:
    """Join deliveries to their order aggregates and add single-row sum and count columns."""
    row_measures = {"n_deliveries": lit(1)}
    for measure, value_expr in _DELIVERY_MEASURES.items():
        row_measures[f"{measure}_sum"] = expr(value_expr)
        row_measures[f"{measure}_n"] = expr(f"int({value_expr} IS NOT NULL)")
    return salted_join(
        deliveries, order_sums, "delivery_id", by="recorded_at"
    ).withColumns(row_measures)


def _combined_sum_exprs() -> list[Column]:
    """Build the post-join sums. ``travel`` is delivery time minus average preparation time."""
    products = {
        "n_deliveries": "n_deliveries * n_orders",
        "cents_sum": "cents_sum * n_deliveries",
        "cents_n": "cents_n * n_deliveries",
        "travel_sum": "time_sum * kitchen_n - kitchen_sum * time_n",
        "travel_n": "time_n * kitchen_n",
    }
    for measure in _DELIVERY_MEASURES:
        products[f"{measure}_sum"] = f"{measure}_sum * n_orders"
        products[f"{measure}_n"] = f"{measure}_n * n_orders"
    return [expr(f"sum({product}) AS {name}") for name, product in products.items()]


def _sum_and_count(measure: str, value_expr: str) -> list[Column]:
    return [
        expr(f"sum({value_expr}) AS {measure}_sum"),
        expr(f"count({value_expr}) AS {measure}_n"),
    ]
