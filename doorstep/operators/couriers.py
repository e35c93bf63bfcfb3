"""Courier performance reports.

Deliveries are pre-aggregated per courier before joining the courier table, so a high-volume shared
account cannot skew the joins and windows.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count_distinct,
    desc_nulls_last,
    expr,
    lead,
    row_number,
)

from doorstep.functions.dates import date_or_today, calendar_months_between, year_month
from doorstep.functions.numbers import round_half_away
from doorstep.operators import service


def fastest_active_couriers(
    couriers: DataFrame, deliveries: DataFrame, min_deliveries: int = 50, k: int = 10
) -> DataFrame:
    """Return the ``k`` fastest active couriers by mean time with at least ``min_deliveries``."""
    return (
        couriers.filter("is_active")
        .join(
            service.aggregate_deliveries(deliveries, "delivery_person_id"),
            "delivery_person_id",
            "left",
        )
        .filter(expr("coalesce(n_deliveries, 0)") >= min_deliveries)
        .select(
            "delivery_person_id", expr("name AS name_dvr"), *service.means("avg_time")
        )
        .orderBy(asc_nulls_last("avg_time"), "delivery_person_id")
        .limit(k)
    )


def monthly_courier_times(deliveries: DataFrame) -> DataFrame:
    """Compute the rounded mean time per courier and month. Supports batch and streaming input."""
    month = year_month("order_placed_at").alias("year_month")
    aggregates = service.aggregate_deliveries(deliveries, "delivery_person_id", month)
    return aggregates.select(
        "delivery_person_id", "year_month", *service.means("avg_time")
    )


def latest_trend(monthly_times: DataFrame, couriers: DataFrame) -> DataFrame:
    """Compute the percent change in mean time between each courier's last two observed months.

    Undated deliveries are treated as the oldest month. A change from zero is infinite.
    """
    latest_first_window = Window.partitionBy("delivery_person_id").orderBy(
        desc_nulls_last("year_month")
    )
    pct_change = expr("""CASE WHEN last_month_avg_time != 0
                    THEN 100 * (avg_time - last_month_avg_time) / last_month_avg_time
                WHEN last_month_avg_time = 0 AND avg_time = 0 THEN 0d
                WHEN last_month_avg_time = 0 THEN avg_time * double('Infinity') END""")
    trend = expr("""CASE WHEN diff_avg_time > 0 THEN 'Increasing'
                WHEN diff_avg_time < 0 THEN 'Decreasing'
                WHEN diff_avg_time = 0 THEN 'Same'
                ELSE 'Insufficient history' END""")
    return (
        monthly_times.withColumns(
            {
                "last_month_avg_time": lead("avg_time").over(latest_first_window),
                "rank": row_number().over(latest_first_window),
            }
        )
        .filter("rank = 1")
        .join(couriers, "delivery_person_id")
        .select(
            "delivery_person_id",
            "name",
            "year_month",
            "avg_time",
            "last_month_avg_time",
            round_half_away(pct_change, 2).alias("diff_avg_time"),
            expr("bigint(rank) AS rank"),
        )
        .withColumn("delivery_trend", trend)
    )


def courier_time_trend(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Report whether each courier's mean time increased or decreased in their latest month."""
    return latest_trend(monthly_courier_times(deliveries), couriers)


def courier_dashboard(
    deliveries: DataFrame,
    orders: DataFrame,
    restaurants: DataFrame,
    couriers: DataFrame,
    as_of: date | None = None,
    active_only: bool = False,
) -> DataFrame:
    """Compute tenure and service metrics per courier, sorted by descending speed."""
    aggregates = service.aggregate_deliveries_with_orders(
        deliveries, orders, restaurants, "delivery_person_id"
    )
    return dashboard_report(
        aggregates, couriers.filter("is_active") if active_only else couriers, as_of
    )


def dashboard_report(
    aggregates: DataFrame, couriers: DataFrame, as_of: date | None
) -> DataFrame:
    """Build the courier dashboard from per-courier aggregates."""
    return (
        aggregates.join(couriers, "delivery_person_id")
        .select(
            "delivery_person_id",
            "name",
            "is_active",
            calendar_months_between("hired_date", date_or_today(as_of)).alias(
                "months_experience"
            ),
            "n_deliveries",
            *service.means(
                "avg_rating",
                "avg_delivery_time_min",
                "avg_actual_delivery_time_min",
                "avg_distance_km",
                "avg_speed_km_per_min",
            ),
        )
        .orderBy(desc_nulls_last("avg_speed_km_per_min"), "delivery_person_id")
    )


def service_by_courier_tenure(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Compute mean rating, time and speed by courier tenure in months as of each delivery."""
    month = expr("trunc(date(order_placed_at), 'month') AS month")
    sum_cols = [
        "n_deliveries",
        "rating_sum",
        "rating_n",
        "time_sum",
        "time_n",
        "speed_sum",
        "speed_n",
    ]
    return (
        service.aggregate_deliveries(deliveries, "delivery_person_id", month)
        .join(couriers, "delivery_person_id")
        .groupBy(
            calendar_months_between("hired_date", "month").alias("months_experience")
        )
        .agg(
            count_distinct("delivery_person_id").alias("n_couriers"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .select(
            "months_experience",
            "n_couriers",
            "n_deliveries",
            *service.means(
                "avg_rating",
                "avg_delivery_time_min",
                "avg_speed_km_per_min",
                rounded=False,
            ),
        )
    )
