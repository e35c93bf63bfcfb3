"""Streaming job tests covering out-of-order data, restarts and replay of already written batches."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from doorstep.models import scoring
from doorstep.operators import couriers, delays
from doorstep.operators.frames import union_with_label
from doorstep.plans.training.queries import save_model, score_requests
from doorstep.session import run_concurrently
from doorstep.sources.tables import read_table, read_tables
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming.area_board import AreaBoard
from doorstep.streaming.conditions import ConditionsSummary
from doorstep.streaming.courier_trend import CourierTrend
from doorstep.streaming.feeds import Pace
from doorstep.streaming.intake import DeliveryIntake
from doorstep.streaming.model_error import ModelErrorTracker
from doorstep.streaming.scoring import RequestScoring
from tests.support import assert_same_rows, rmse, table, collect_tuples


def split_into_random_batches(df, seed=1):
    return df.randomSplit([1.0, 1.0, 1.0], seed)


def run_with_crash_and_restart(job_factory, base_dir, *batches_by_source):
    """Run a job over three batches, crashing after the second is written but before it is committed."""
    source_dirs = [
        str(base_dir / f"feed{index}") for index in range(len(batches_by_source))
    ]
    for index, batch_dfs in enumerate(zip(*batches_by_source)):
        for df, source_dir in zip(batch_dfs, source_dirs):
            df.coalesce(1).write.parquet(source_dir, mode="append")
        if index == 1:
            failing_job = job_factory(str(base_dir / "output"))

            def store_and_fail(batch, batch_id, store=failing_job.store):
                store(batch, batch_id)
                raise InterruptedError("made to fail")

            failing_job.store = store_and_fail
            with pytest.raises(StreamingQueryException, match="made to fail"):
                failing_job.start(*source_dirs).awaitTermination()
        job = job_factory(str(base_dir / "output"))
        job.start(*source_dirs).awaitTermination()
    return job


def test_ingestion_deduplicates_records_regardless_of_lateness(spark, tmp_path):
    def make_record(delivery_id, month, time=30.0, distance=2.0):
        measures = {"delivery_time_min": time, "delivery_distance_km": distance}
        return {
            "delivery_id": delivery_id,
            "recorded_at": datetime(2024, month, 1),
        } | measures

    valid_record = make_record("a", 1)
    null_record = make_record("b", 1, time=None, distance=None)
    batches = [
        [valid_record, valid_record, null_record],
        [
            make_record("a", 2, time=301.0),
            make_record("c", 6, time=300.0, distance=0.0),
        ],
        [
            make_record("d", 12),
            valid_record,
            null_record,
            make_record("c", 6, time=300.0, distance=0.0),
        ],
    ]
    batch_dfs = [table(spark, "deliveries", batch) for batch in batches]
    job = run_with_crash_and_restart(
        partial(DeliveryIntake, spark), tmp_path, batch_dfs
    )
    assert sorted(collect_tuples(job.accepted.read(), "delivery_id", "batch")) == [
        ("a", 0),
        ("d", 2),
    ]
    quarantined = sorted(collect_tuples(job.quarantine.read(), "delivery_id", "status"))
    assert quarantined == [("a", "bad_time"), ("b", "bad_time"), ("c", "bad_distance")]
    assert job.result().count() == 5


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    source_dir = tmp_path / "feed"
    job = DeliveryIntake(spark, str(tmp_path / "output"))
    source_dir.mkdir()
    query = job.start(str(source_dir), Pace(interval="200 milliseconds"))
    try:
        for day in (1, 2):
            record = {"delivery_id": "a", "recorded_at": datetime(2024, 1, day)}
            table(spark, "deliveries", [record]).write.parquet(
                str(source_dir), mode="append"
            )
            query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive and job.result().count() == 2
    finally:
        query.stop()


def test_late_delivery_updates_all_affected_leaderboards(spark, tmp_path):
    def make_delivery(area, placed_at, time):
        return {
            "customer_area": area,
            "order_placed_at": placed_at,
            "delivery_time_min": time,
        }

    batches = [
        [
            make_delivery("a", datetime(2024, 4, 1, 23), 30.0),
            make_delivery(None, datetime(2024, 4, 2), 30.0),
        ],
        [
            make_delivery("b", datetime(2024, 3, 2), 50.0),
            make_delivery("b", None, 99.0),
        ],
        [
            make_delivery("c", datetime(2024, 3, 2), None),
            make_delivery("a", datetime(2024, 3, 2), 10.0),
        ],
    ]
    batch_dfs = [table(spark, "deliveries", batch) for batch in batches]
    job = run_with_crash_and_restart(
        partial(AreaBoard, spark, k=2), tmp_path, batch_dfs
    )
    assert sorted(collect_tuples(job.result())) == [
        (date(2024, 3, 2), 1, "b", 1, 50.0),
        (date(2024, 3, 2), 2, "a", 1, 10.0),
        (date(2024, 4, 1), 1, "b", 1, 50.0),
        (date(2024, 4, 1), 2, "a", 2, 20.0),
        (date(2024, 4, 2), 1, "a", 1, 30.0),
        (date(2024, 4, 2), 2, None, 1, 30.0),
    ]


def test_streaming_courier_trend_matches_batch(spark, tiny_dir, tmp_path):
    deliveries, persons = read_tables(spark, tiny_dir, "deliveries", "delivery_persons")
    job_factory = partial(CourierTrend, spark, couriers=persons)
    actual_df = run_with_crash_and_restart(
        job_factory, tmp_path, split_into_random_batches(deliveries)
    ).result()
    expected_df = couriers.courier_time_trend(deliveries, persons).drop("rank")
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_two_stream_conditions_summary_matches_batch(spark, tiny_dir, tmp_path):
    tables = read_tables(spark, tiny_dir, "deliveries", "food_orders", "restaurants")
    job_factory = partial(ConditionsSummary, spark, restaurants=tables[2])
    job = run_with_crash_and_restart(
        job_factory,
        tmp_path,
        split_into_random_batches(tables[0]),
        split_into_random_batches(tables[1], seed=2),
    )
    assert_same_rows(
        job.result().collect(), delays.traffic_weather_summary(*tables).collect()
    )


def test_streaming_weekly_error_matches_batch(spark, tiny_dir, tmp_path):
    predictions, orders = read_tables(
        spark, tiny_dir, "logged_predictions", "delivery_times"
    )
    job_factory = partial(ModelErrorTracker, spark, orders=orders)
    job = run_with_crash_and_restart(
        job_factory, tmp_path, split_into_random_batches(predictions)
    )
    weather_pdf = orders.select("order_id", "weather").toPandas()
    pdf = (
        predictions.where("dataset = 'Test'")
        .toPandas()
        .merge(weather_pdf, how="left")
        .fillna("Unknown")
    )
    week_start = pdf.ordered_at.dt.to_period("W-SUN").dt.start_time.dt.date
    weekly_errors = (pdf.y_true - pdf.y_pred).groupby(
        [pdf.model, week_start, pdf.weather]
    )
    expected = [
        (*key, len(e), e.mean(), e.abs().mean(), rmse(e)) for key, e in weekly_errors
    ]
    assert_same_rows(job.result().collect(), expected)


@pytest.mark.parametrize("model", ["lasso_regression", "gradient_boosting"])
def test_requests_are_scored_exactly_once_across_restarts(
    spark, tiny_dir, tmp_path, model
):
    model_dir, source_dir, output_dir = (
        str(tmp_path / name) for name in ("model", "feed", "output")
    )
    save_model(spark, tiny_dir, model_dir, model)
    for batch_df in split_into_random_batches(
        read_table(spark, tiny_dir, "eta_requests")
    ):
        batch_df.repartition(2).write.parquet(source_dir, mode="append")
        job = RequestScoring(spark, output_dir, model_dir)
        job.start(source_dir, Pace(files_per_batch=1)).awaitTermination()
    expected_df = score_requests(spark, tiny_dir, model_dir, str(tmp_path / "batch"))
    assert_same_rows(
        collect_tuples(job.result(), *expected_df.columns), expected_df.collect()
    )


def test_streaming_scoring_handles_model_too_large_to_broadcast(
    spark, tiny_dir, tmp_path, monkeypatch
):
    model_dir, source_dir, output_dir = (
        str(tmp_path / name) for name in ("model", "feed", "output")
    )
    save_model(spark, tiny_dir, model_dir, "gradient_boosting")
    expected_df = score_requests(spark, tiny_dir, model_dir, str(tmp_path / "batch"))
    monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", 100)
    read_table(spark, tiny_dir, "eta_requests").write.parquet(source_dir)
    job = RequestScoring(spark, output_dir, model_dir)
    job.start(source_dir).awaitTermination()
    assert_same_rows(
        collect_tuples(job.result(), *expected_df.columns), expected_df.collect()
    )


def test_files_read_and_rewritten_per_batch_stay_constant(spark, tmp_path, monkeypatch):
    """Each of the twenty batches adds a new month, id range and courier range, plus one late row."""
    files_read = []
    original_read = VersionedTable.read

    def spy_read(versioned_table, partitions=None):
        df = original_read(versioned_table, partitions)
        files_read.extend(df.inputFiles())
        return df

    def make_record(batch_id, minute):
        timestamp = datetime(2020 + batch_id, 1, 1, 0, minute)
        keys = {
            "delivery_id": f"D{batch_id:02d}0000",
            "delivery_person_id": 4096 * batch_id,
        }
        return keys | {"order_placed_at": timestamp, "recorded_at": timestamp}

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    persons = [{"delivery_person_id": 4096 * batch_id} for batch_id in range(20)]
    restaurants = table(spark, "restaurants", [{"restaurant_id": "R"}])
    ingestion = DeliveryIntake(spark, f"{tmp_path}/intake")
    trend = CourierTrend(
        spark, f"{tmp_path}/trend", table(spark, "delivery_persons", persons)
    )
    summary = ConditionsSummary(spark, f"{tmp_path}/summary", restaurants)

    io_counts, n_files = [], 0
    for batch_id in range(20):
        rows = [make_record(batch_id, 0), make_record(0, batch_id + 1)]
        deliveries = table(spark, "deliveries", rows, delivery_time_min=30.0)
        order = {"delivery_id": rows[0]["delivery_id"], "restaurant_id": "R"}
        sources = {
            "deliveries": deliveries,
            "orders": table(spark, "food_orders", [order]),
        }
        files_read.clear()
        run_concurrently(
            spark,
            partial(ingestion.store, deliveries, batch_id),
            partial(trend.store, couriers.monthly_courier_times(deliveries), batch_id),
            partial(summary.store, union_with_label(sources, "feed"), batch_id),
        )
        prev_n_files = n_files
        n_files = len(list(tmp_path.rglob("part-*.parquet")))
        io_counts.append(
            (len(set(files_read)), len(files_read), n_files - prev_n_files)
        )
    # Six files are read, one per table: seen keys, months, latest months, both sums and the summary.
    assert set(io_counts[1:]) == {io_counts[1]} and io_counts[1][0] == 6
    assert ingestion.result().count() == summary.result().first().n_deliveries == 40
    assert trend.result().count() == 20
