import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit, sequence

from doorstep.functions.numbers import round_half_away, round_half_even
from doorstep.operators import couriers, delays, revenue
from doorstep.plans import get_sql_definition
from doorstep.plans.business import jobs, queries
from doorstep.sources.schemas import SchemaError
from doorstep.sources.tables import read_table
from tests.support import (
    collect_by_key,
    connect_duckdb,
    table,
    collect_tuples,
    write_tables,
)

SORTED_REPORTS = [
    queries.slowest_customer_areas,
    queries.time_by_area_cuisine_traffic,
    queries.fastest_active_couriers,
    queries.top_revenue_areas,
    queries.top_customers,
    queries.monthly_delivery_summary,
    queries.courier_dashboard,
    queries.weekday_weekend_by_area,
    queries.traffic_weather_summary,
]
UNSORTED_REPORTS = [
    queries.courier_time_trend,
    queries.top_customers_by_area_cuisine,
    queries.time_rating_by_month,
    queries.service_by_courier_tenure,
]


@pytest.fixture
def kitchen(spark):
    return table(
        spark, "restaurants", [{"restaurant_id": "R", "avg_preparation_time_min": 25.0}]
    )


def create_orders_df(spark, *delivery_ids):
    rows = [{"order_id": i, "delivery_id": key} for i, key in enumerate(delivery_ids)]
    return table(
        spark, "food_orders", rows, restaurant_id="R", order_value=Decimal("10.00")
    )


@pytest.mark.parametrize(
    "value, away, even",
    [
        (0.125, 0.13, 0.12),
        (-0.125, -0.13, -0.12),
        (1.005, 1.01, 1.0),
        (2.675 - 1e-14, 2.68, 2.68),
    ],
)
def test_rounding_ties_use_decimal_semantics(spark, value, away, even):
    rounded_df = spark.range(1).select(
        round_half_away(lit(value), 2), round_half_even(lit(value), 2)
    )
    assert collect_tuples(rounded_df) == [(away, even)]


def test_lookback_window_starts_at_midnight_with_no_upper_bound(spark):
    cutoff = datetime(2024, 3, 1)
    timestamps = {
        "at the cut-off": cutoff,
        "just before": cutoff - timedelta(microseconds=1),
        "in the future": datetime(2030, 1, 1),
        "undated": None,
    }
    rows = [
        {"customer_area": area, "order_placed_at": ts}
        for area, ts in timestamps.items()
    ]
    report_df = delays.slowest_customer_areas(
        table(spark, "deliveries", rows), date(2024, 3, 31)
    )
    assert collect_tuples(report_df) == [
        ("at the cut-off", None),
        ("in the future", None),
    ]


def test_lookback_as_of_date_defaults_to_today(spark):
    rows = [
        {
            "customer_area": "recent",
            "order_placed_at": datetime.now() - timedelta(days=5),
        },
        {
            "customer_area": "old",
            "order_placed_at": datetime.now() - timedelta(days=40),
        },
    ]
    report_df = delays.slowest_customer_areas(table(spark, "deliveries", rows))
    assert collect_tuples(report_df, "customer_area") == [("recent",)]


def test_rounded_mean_ties_are_broken_by_area_name(spark):
    times = {
        "b": 30.004,
        "a": 30.001,
        None: 30.0,
        "B": 29.996,
        "slow": 50.0,
        "untimed": None,
    }
    rows = [
        {"customer_area": area, "delivery_time_min": time}
        for area, time in times.items()
    ]
    deliveries_df = table(
        spark, "deliveries", rows, order_placed_at=datetime(2024, 1, 1)
    )
    report_df = delays.slowest_customer_areas(deliveries_df, date(2024, 1, 1))
    assert [row.customer_area for row in report_df.collect()] == [
        "slow",
        "B",
        "a",
        "b",
        None,
    ]


def test_courier_trend_handles_gaps_zeros_and_null_months(spark):
    histories = {
        1: [(1, 20.0), (4, 25.0)],
        2: [(2, 30.0)],
        3: [(1, 0.0), (2, 5.0)],
        4: [(1, 0.0), (2, 0.0)],
        5: [(1, 0.0), (2, -5.0)],
        6: [(None, 40.0), (1, 30.0)],
        7: [(1, 10.0), (2, None), (3, 10.0)],
    }
    rows = [
        {
            "delivery_person_id": courier_id,
            "order_placed_at": month and datetime(2024, month, 9),
            "delivery_time_min": time,
        }
        for courier_id, history in histories.items()
        for month, time in history
    ]
    couriers_df = table(
        spark, "delivery_persons", [{"delivery_person_id": i} for i in range(1, 9)]
    )
    trend_df = couriers.courier_time_trend(
        table(spark, "deliveries", rows), couriers_df
    )
    assert sorted(
        collect_tuples(
            trend_df, "delivery_person_id", "diff_avg_time", "delivery_trend"
        )
    ) == [
        (1, 25.0, "Increasing"),
        (2, None, "Insufficient history"),
        (3, math.inf, "Increasing"),
        (4, 0.0, "Same"),
        (5, -math.inf, "Decreasing"),
        (6, -25.0, "Decreasing"),
        (7, None, "Insufficient history"),
    ]


def test_weekend_is_saturday_and_sunday(spark, kitchen):
    days = {"Friday": 5, "Saturday": 6, "Sunday": 7, "Monday": 8, "undated": None}
    rows = [
        {"customer_area": name, "order_placed_at": day and datetime(2024, 1, day)}
        for name, day in days.items()
    ]
    deliveries_df = table(spark, "deliveries", rows, delivery_id="D")
    report_df = delays.weekday_weekend_by_area(
        deliveries_df, create_orders_df(spark, "D"), kitchen
    )
    weekend_days = {
        row.customer_area for row in report_df.collect() if row.day_type == "Weekend"
    }
    assert weekend_days == {"Saturday", "Sunday"} and report_df.count() == 5


def test_dashboard_counts_joined_rows_and_excludes_zero_durations_from_speed(
    spark, kitchen
):
    rows = [
        {"delivery_id": "two orders", "delivery_time_min": 20.0},
        {"delivery_id": "instant", "delivery_time_min": 0.0},
        {"delivery_id": "no order", "delivery_time_min": 99.0},
    ]
    deliveries_df = table(
        spark, "deliveries", rows, delivery_person_id=1, delivery_distance_km=5.0
    )
    orders_df = create_orders_df(spark, "two orders", "two orders", "instant", None)
    courier = {
        "delivery_person_id": 1,
        "hired_date": date(2024, 1, 31),
        "is_active": False,
    }
    tables = (
        deliveries_df,
        orders_df,
        kitchen,
        table(spark, "delivery_persons", [courier]),
    )
    assert collect_tuples(couriers.courier_dashboard(*tables, date(2024, 2, 1))) == [
        (1, None, False, 1, 3, None, 13.33, -11.67, 5.0, 0.25)
    ]
    assert couriers.courier_dashboard(*tables, active_only=True).isEmpty()


def test_courier_ranking_groups_by_id_and_excludes_inactive_couriers(spark):
    active_flags = {1: True, 2: True, 3: False, 4: None, 5: True}
    rows = [
        {"delivery_person_id": i, "name": "Sam", "is_active": flag}
        for i, flag in active_flags.items()
    ]
    couriers_df = table(spark, "delivery_persons", rows)
    times = [
        (1, None),
        (1, None),
        (2, 9.0),
        (2, None),
        (3, 1.0),
        (3, 1.0),
        (4, 1.0),
        (4, 1.0),
    ]
    rows = [{"delivery_person_id": i, "delivery_time_min": time} for i, time in times]
    deliveries_df = table(spark, "deliveries", rows)
    report_df = couriers.fastest_active_couriers(
        couriers_df, deliveries_df, min_deliveries=2
    )
    assert collect_tuples(report_df) == [(2, "Sam", 9.0), (1, "Sam", None)]
    assert (
        couriers.fastest_active_couriers(
            couriers_df, deliveries_df, min_deliveries=0
        ).count()
        == 3
    )


def test_many_to_many_join_is_counted_without_row_explosion(spark, kitchen):
    copy_index = explode(sequence(lit(1), lit(300_000)))
    delivery_df = table(
        spark, "deliveries", [{"delivery_id": "D", "delivery_time_min": 40.0}]
    )
    report_df = delays.traffic_weather_summary(
        delivery_df.withColumn("copy", copy_index),
        create_orders_df(spark, "D").withColumn("order_copy", copy_index),
        kitchen,
    )
    metrics = collect_tuples(
        report_df, "n_deliveries", "avg_actual_delivery_time_min", "avg_order_value"
    )
    assert metrics == [(300_000**2, 15.0, 10.0)]


def test_market_value_includes_null_customer_ids_and_customers_outside_top_k(
    spark, kitchen
):
    purchases = [
        ("a", "5.00"),
        (None, "7.00"),
        ("b", "7.00"),
        ("c", "-1.00"),
        ("d", None),
    ]
    rows = [
        {"customer_id": customer, "order_value": amount and Decimal(amount)}
        for customer, amount in purchases
    ]
    orders_df = table(spark, "food_orders", rows, restaurant_id="R")
    report_df = revenue.top_customers_by_area_cuisine(orders_df, kitchen, k=2).orderBy(
        "place"
    )
    assert collect_tuples(report_df) == [
        (None, None, 1, "b", 1, 7.0, 18.0),
        (None, None, 2, None, 1, 7.0, 18.0),
    ]


def test_correlation_is_null_for_constant_times_across_partitions(spark):
    rows = [{"delivery_rating": float(i % 5)} for i in range(147)]
    defaults = {"delivery_time_min": 0.1 + 0.2, "order_placed_at": datetime(2024, 1, 1)}
    report_df = delays.time_rating_by_month(
        table(spark, "deliveries", rows, **defaults).repartition(3)
    )
    assert collect_tuples(report_df, "n", "correlation", "rating_per_minute") == [
        (147, None, None)
    ]


def test_approximate_percentiles_are_within_rank_error_bound(spark, small_dir):
    groups = connect_duckdb(small_dir).sql(
        """SELECT customer_area, strftime(order_placed_at, '%Y%m')::INT, list(delivery_time_min)
           FROM deliveries WHERE delivery_time_min > 0 AND delivery_time_min <= 300 GROUP BY ALL"""
    )
    report_df = queries.delivery_time_percentiles(spark, small_dir)
    rows = collect_by_key(report_df, "customer_area", "year_month")
    assert len(rows) == len(groups)
    for area, month, times in groups.fetchall():
        row = rows[area, month]
        assert (row.n, row.max_time) == (len(times), max(times))
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in times
            assert sum(time < value for time in times) <= (quantile + 0.001) * row.n + 1
            assert sum(time > value for time in times) <= (1.001 - quantile) * row.n + 1


def test_job_fails_before_writing_on_schema_mismatch(spark, tiny_dir, tmp_path):
    tables = {name: read_table(spark, tiny_dir, name) for name in queries.SOURCE_TABLES}
    tables["restaurants"] = (
        tables["restaurants"].drop("area").withColumn("name", lit(1))
    )
    with pytest.raises(SchemaError, match="area is missing; name is int, not string"):
        jobs.write_business_questions(
            spark, write_tables(tmp_path, **tables), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()
