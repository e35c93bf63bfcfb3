"""Revenue reports by area and customer. Amounts are summed in cents, so rankings are exact."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    first,
    grouping,
    row_number,
)

from doorstep.functions.dates import date_or_today, start_of_day
from doorstep.functions.numbers import round_half_away
from doorstep.operators.frames import salted_join, filter_to_key_range
from doorstep.operators.service import ORDER_CENTS

_TOTAL_CENTS = f"sum(bigint({ORDER_CENTS})) AS cents"


def top_revenue_areas(
    deliveries: DataFrame,
    orders: DataFrame,
    as_of: date | None = None,
    months: int = 3,
    k: int = 1,
) -> DataFrame:
    """Return the top ``k`` pick-up areas by order value since ``months`` months before ``as_of``.

    Orders are pre-aggregated per delivery, so duplicate keys on both sides cause no join fan-out.
    """
    cutoff = start_of_day(add_months(date_or_today(as_of), -months))
    recent_deliveries = deliveries.filter(col("order_placed_at") >= cutoff)
    candidate_orders = filter_to_key_range(orders, recent_deliveries, "delivery_id")
    order_totals = candidate_orders.groupBy("delivery_id").agg(expr(_TOTAL_CENTS))
    return (
        salted_join(recent_deliveries, order_totals, "delivery_id", by="recorded_at")
        .groupBy("restaurant_area")
        .agg(expr("sum(CAST(cents AS decimal(20))) AS cents"))
        .orderBy(desc_nulls_last("cents"), asc_nulls_last("restaurant_area"))
        .limit(k)
        .selectExpr("restaurant_area", "cents / 100d AS total")
    )


def top_customers(orders: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` customers by total order value."""
    return (
        orders.groupBy("customer_id")
        .agg(
            expr("count(*) AS n_deliveries"),
            expr(_TOTAL_CENTS),
            expr("count(order_value) AS n_valued"),
        )
        .orderBy(desc_nulls_last("cents"), asc_nulls_last("customer_id"))
        .limit(k)
        .select(
            "customer_id",
            "n_deliveries",
            expr("cents / 100d AS total_order_value"),
            round_half_away(expr("cents / (100 * n_valued)"), 2).alias(
                "avg_order_value"
            ),
        )
    )


def top_customers_by_area_cuisine(
    orders: DataFrame, restaurants: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` customers by order value per market (area and cuisine), with its total.

    The market's subtotal row gets rank 0, ahead of its customers. Spark applies the rank limit in
    each task before the shuffle, so a skewed market is never sent to a single task in full.
    """
    market_keys = ["area", "cuisine_type"]
    rank_window = Window.partitionBy(*market_keys).orderBy(
        desc("is_market"), desc_nulls_last("cents"), asc_nulls_last("customer_id")
    )
    return (
        salted_join(orders, restaurants, "restaurant_id", by="order_id")
        .groupingSets(
            [[*market_keys, "customer_id"], market_keys], *market_keys, "customer_id"
        )
        .agg(
            grouping("customer_id").alias("is_market"),
            expr("count(*) AS n_orders"),
            expr(_TOTAL_CENTS),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k + 1)
        .withColumn("market_cents", first("cents").over(rank_window))
        .filter("is_market = 0")
        .selectExpr(
            *market_keys,
            "position - 1 AS place",
            "customer_id",
            "n_orders",
            "cents / 100d AS total_order_value",
            "market_cents / 100d AS market_value",
        )
    )
