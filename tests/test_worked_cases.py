"""Test reports against hand-computed results on small inputs with ties, nulls and boundaries."""

from datetime import date, datetime
from decimal import Decimal

from doorstep.operators import (
    association,
    calibration,
    couriers,
    delays,
    evaluation,
    monitoring,
    profiling,
    revenue,
)
from doorstep.sources.csv_files import write_csv
from doorstep.sources.tables import read_table
from tests.support import assert_same_rows, table, collect_tuples


def create_table_from_tuples(spark, name, columns, rows, **defaults):
    return table(
        spark, name, [dict(zip(columns.split(), row)) for row in rows], **defaults
    )


def create_prediction_log(spark, columns, rows):
    return create_table_from_tuples(
        spark, "logged_predictions", columns, rows, model="m", dataset="Test"
    )


def test_time_by_area_cuisine_traffic(spark):
    deliveries = [
        ("a", "Low", 10.0),
        ("b", "Low", 10.015),
        ("c", None, None),
        (None, "Low", 99.0),
    ]
    orders = [
        ("a", "R"),
        ("a", "R"),
        ("b", "R"),
        ("b", "gone"),
        ("c", "R"),
        (None, "R"),
    ]
    report_df = delays.time_by_area_cuisine_traffic(
        create_table_from_tuples(
            spark,
            "deliveries",
            "delivery_id traffic_condition delivery_time_min",
            deliveries,
        ),
        create_table_from_tuples(
            spark, "food_orders", "delivery_id restaurant_id", orders
        ),
        create_table_from_tuples(
            spark, "restaurants", "restaurant_id area", [("R", "North")]
        ),
    )
    assert collect_tuples(report_df) == [
        ("North", None, "Low", 10.01),
        ("North", None, None, None),
    ]


def test_top_revenue_areas(spark):
    window_start = datetime(2024, 2, 29)
    before_window = datetime(2024, 2, 28, 23, 59, 59)
    deliveries = [
        ("a", None, window_start),
        ("b", "B", window_start),
        ("b", "B", window_start),
        ("c", "C", before_window),
    ]
    orders = [
        ("a", Decimal("6.00")),
        ("b", Decimal("3.00")),
        ("b", None),
        ("c", Decimal("9.00")),
    ]
    report_df = revenue.top_revenue_areas(
        create_table_from_tuples(
            spark,
            "deliveries",
            "delivery_id restaurant_area order_placed_at",
            deliveries,
        ),
        create_table_from_tuples(
            spark, "food_orders", "delivery_id order_value", orders
        ),
        as_of=date(2024, 5, 31),
        k=3,
    )
    assert collect_tuples(report_df) == [("B", 6.0), (None, 6.0)]


def test_top_customers(spark):
    orders = [
        ("b", "0.05"),
        ("b", "0.00"),
        ("b", None),
        (None, "0.05"),
        ("c", None),
        ("a", "-1.00"),
    ]
    orders = [
        (customer_id, amount and Decimal(amount)) for customer_id, amount in orders
    ]
    orders_df = create_table_from_tuples(
        spark, "food_orders", "customer_id order_value", orders
    )
    report_df = revenue.top_customers(orders_df, 3)
    assert collect_tuples(report_df) == [
        ("b", 3, 0.05, 0.03),
        (None, 1, 0.05, 0.05),
        ("a", 1, -1.0, -1.0),
    ]


def test_monthly_delivery_summary(spark):
    jan_end = datetime(2024, 1, 31, 23, 59, 59)
    feb_start = datetime(2024, 2, 1)
    deliveries = [
        (jan_end, 10.0, 5.0),
        (jan_end, 0.0, 1.0),
        (feb_start, None, 2.0),
        (None, 4.0, 1.0),
    ]
    columns = "order_placed_at delivery_time_min delivery_distance_km"
    report_df = delays.monthly_delivery_summary(
        create_table_from_tuples(spark, "deliveries", columns, deliveries)
    )
    assert collect_tuples(report_df) == [
        (202401, 2, None, 5.0, 3.0, 0.5),
        (202402, 1, None, None, 2.0, None),
        (None, 1, None, 4.0, 1.0, 0.25),
    ]


def test_service_by_courier_tenure(spark):
    placed_at = datetime(2024, 2, 1)
    deliveries = [
        (1, placed_at, 10.0),
        (1, placed_at, 20.0),
        (2, placed_at, 60.0),
        (3, placed_at, 7.0),
        (9, placed_at, 99.0),
    ]
    hire_dates = [(1, date(2024, 1, 31)), (2, date(2024, 1, 1)), (3, None)]
    report_df = couriers.service_by_courier_tenure(
        create_table_from_tuples(
            spark,
            "deliveries",
            "delivery_person_id order_placed_at delivery_time_min",
            deliveries,
        ),
        create_table_from_tuples(
            spark, "delivery_persons", "delivery_person_id hired_date", hire_dates
        ),
    )
    assert_same_rows(
        collect_tuples(report_df),
        [(1, 2, 3, None, 30.0, None), (None, 1, 1, None, 7.0, None)],
    )


def test_contingency_table(spark):
    df = spark.createDataFrame(
        [("x", "p"), ("x", "p"), ("X", None)], "a string, b string"
    )
    actual = collect_tuples(
        association.contingency_table(df, ["a", "b"]), "level_a", "level_b", "n"
    )
    assert sorted(actual) == [
        ("X", "Unknown", 1),
        ("X", "p", 0),
        ("x", "Unknown", 0),
        ("x", "p", 2),
    ]


def test_missing_value_effect(spark):
    rows = [(None, 1, 10), (None, 1, 16), (1, 1, 2), (1, 1, 10), (None, 1, None)]
    df = spark.createDataFrame(rows, "gappy int, whole int, y int")
    assert_same_rows(
        collect_tuples(profiling.missing_value_effect(df, ["gappy", "whole"], "y")),
        [("gappy", 2, 2, 13.0, 6.0, 7.0, 5.0), ("whole", 0, 4, None, 9.5, None, None)],
    )


def test_segment_r2_and_predicted_vs_actual(spark):
    predictions = [(1, 0, 1), (2, 4, 3), (3, 5, 5), (4, 5, 5), (5, 1, 2), (6, 0, 10)]
    weather = [(1, "Rainy"), (2, "Rainy"), (3, None), (4, None), (5, "Foggy")]
    joined_df = evaluation.join_test_predictions(
        create_prediction_log(spark, "order_id y_true y_pred", predictions),
        create_table_from_tuples(spark, "delivery_times", "order_id weather", weather),
    )
    actual = collect_tuples(
        evaluation.segment_r2(joined_df, ["weather"]), "category_value", "n", "r2"
    )
    assert_same_rows(
        actual, [("Rainy", 2, 0.75), ("Unknown", 2, 1.0), ("Foggy", 1, None)]
    )
    grid_df = evaluation.predicted_vs_actual(joined_df, ["weather"], bins=2).drop(
        "model", "feature"
    )
    assert sorted(collect_tuples(grid_df)) == [
        ("Foggy", 1, 2, 1, 2, 1),
        ("Rainy", 0, 4, 1, 1, 1),
        ("Rainy", 0, 4, 2, 2, 1),
        ("Unknown", 5, 5, 1, 1, 2),
        ("all", 0, 10, 1, 1, 3),
        ("all", 0, 10, 1, 2, 1),
        ("all", 0, 10, 2, 2, 2),
    ]


def test_underprediction_by_duration(spark):
    predictions_df = create_prediction_log(
        spark, "y_true y_pred", [(29.0, 29.0), (30.0, 23.0), (59.0, 60.0)]
    )
    expected = [("m", 0, 1, 0.0, 0.0, 0.0, 0.0), ("m", 30, 2, 0.5, 3.0, 5.0, 1.0)]
    assert_same_rows(
        collect_tuples(evaluation.underprediction_by_duration(predictions_df)), expected
    )


def test_monthly_model_error(spark):
    errors = [(1, 0.0), (2, 3.0), (2, -3.0), (2, 3.0), (2, -3.0), (5, 6.0)]
    rows = [(datetime(2024, month, 1), error, 0.0) for month, error in errors]
    historical_rmse = (36 / 5) ** 0.5
    assert_same_rows(
        collect_tuples(
            monitoring.monthly_model_error(
                create_prediction_log(spark, "ordered_at y_true y_pred", rows)
            )
        ),
        [
            ("m", 202401, 1, 0.0, 0.0, 0.0, None, None),
            ("m", 202402, 4, 0.0, 3.0, 3.0, 0.0, None),
            ("m", 202405, 1, 6.0, 6.0, 6.0, historical_rmse, 6 / historical_rmse),
        ],
    )


def test_prediction_interval_bounds_are_inclusive(spark):
    rows = [("Train", float(error), 0.0) for error in range(1, 41)]
    rows += [("Test", error, 0.0) for error in (1.9, 2.0, 38.0, 38.1)]
    intervals_df = calibration.compute_prediction_intervals(
        create_prediction_log(spark, "dataset y_true y_pred", rows), "model"
    )
    assert collect_tuples(intervals_df) == [("m", 40, 2.0, 38.0, 4, 0.5)]


def test_read_table_partitions_large_csv_and_preserves_multiline_names(
    spark, tiny_dir, tmp_path
):
    deliveries_df = read_table(spark, tiny_dir, "deliveries")
    restaurants_df = create_table_from_tuples(
        spark, "restaurants", "restaurant_id name", [("R", "two\nlines")]
    )
    write_csv(deliveries_df.coalesce(1), f"{tmp_path}/deliveries.csv")
    write_csv(restaurants_df, f"{tmp_path}/restaurants.csv")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    partitioned_df = read_table(session, str(tmp_path), "deliveries")
    assert (
        partitioned_df.rdd.getNumPartitions() > 4
        and partitioned_df.count() == deliveries_df.count()
    )
    assert collect_tuples(
        read_table(session, str(tmp_path), "restaurants")
    ) == collect_tuples(restaurants_df)
