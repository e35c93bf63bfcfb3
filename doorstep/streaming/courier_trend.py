"""Incrementally update each courier's month-over-month delivery time trend."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from doorstep.operators.couriers import latest_trend, monthly_courier_times
from doorstep.operators.frames import join_null_safe
from doorstep.operators.merging import range_partition, upsert
from doorstep.session import run_concurrently
from doorstep.sources import files
from doorstep.sources.versioned import VersionedTable
from doorstep.sources.workspace import checkpointed
from doorstep.streaming import feeds

_COURIER_KEY = "delivery_person_id"
_MONTHLY_COLUMNS = {
    _COURIER_KEY: "bigint",
    "year_month": "bigint",
    "avg_time": "double",
}
_TREND_COLUMNS = {
    _COURIER_KEY: "bigint",
    "name": "string",
    "year_month": "bigint",
    "avg_time": "double",
    "last_month_avg_time": "double",
    "diff_avg_time": "double",
    "delivery_trend": "string",
}


class CourierTrend:
    """Maintains ``monthly`` (mean time per courier and month) and ``trend`` (the latest change).

    The stream upserts every month that a batch touches, however old. A trend needs only a courier's
    two latest months, which are stored in ``latest`` to avoid scanning the full history. ``latest``
    and ``trend`` are range-partitioned by courier id, and only affected partitions are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        couriers: DataFrame,
        ids_per_partition: int = 4096,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.couriers = couriers
        table_path = partial(files.join, output_dir)
        id_range = range_partition(expr(f"{_COURIER_KEY} DIV {ids_per_partition:d}"))
        self.monthly = VersionedTable(
            spark, table_path("monthly"), _MONTHLY_COLUMNS, col("year_month")
        )
        self.latest = VersionedTable(
            spark, table_path("latest_months"), _MONTHLY_COLUMNS, id_range
        )
        self.trend = VersionedTable(
            spark, table_path("trend"), _TREND_COLUMNS, id_range
        )

    def start(
        self, deliveries_path: str, trigger: feeds.Pace = feeds.AVAILABLE_NOW
    ) -> StreamingQuery:
        session = feeds.create_stateful_session(
            self.spark, self.spark.sparkContext.defaultParallelism
        )
        monthly_df = monthly_courier_times(
            feeds.read_file_stream(session, deliveries_path, "deliveries", trigger)
        )
        return feeds.start_aggregation(monthly_df, self.store, self.output_dir, trigger)

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpointed(updates_df)
        keys = [_COURIER_KEY, "year_month"]
        partitions = self.latest.partitions_of(updates_df)
        unchanged_df = join_null_safe(
            self.latest.read(partitions), updates_df.select(keys), keys, "anti"
        )
        recency_rank = f"row_number() OVER (PARTITION BY {_COURIER_KEY} ORDER BY year_month DESC NULLS LAST)"
        ranked_df = unchanged_df.unionByName(updates_df).withColumn(
            "age", expr(recency_rank)
        )
        latest_df = checkpointed(ranked_df.filter("age <= 2"))
        run_concurrently(
            self.spark,
            partial(upsert, self.monthly, updates_df, keys),
            partial(self.latest.replace, latest_df, partitions),
            partial(
                self.trend.replace, latest_trend(latest_df, self.couriers), partitions
            ),
        )

    def result(self) -> DataFrame:
        return self.trend.read()
