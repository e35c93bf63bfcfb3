"""A daily leaderboard of the slowest customer areas over a trailing window."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_add,
    date_sub,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from doorstep.functions.dates import year_quarter
from doorstep.operators import service
from doorstep.operators.merging import upsert
from doorstep.sources import files
from doorstep.sources.versioned import VersionedTable
from doorstep.sources.workspace import checkpointed
from doorstep.streaming import feeds

# State holds only a few aggregates per area and day, regardless of delivery volume.
_STATE_PARTITIONS = 4

_DAILY_COLUMNS = {
    "day": "date",
    "customer_area": "string",
    "n_deliveries": "bigint",
    "time_sum": "double",
    "time_n": "bigint",
}
_LEADERBOARD_COLUMNS = {
    "as_of": "date",
    "place": "int",
    "customer_area": "string",
    "n_deliveries": "bigint",
    "avg_time": "double",
}


class AreaBoard:
    """Maintains ``boards``: the ``k`` slowest areas for each day with orders.

    Each window covers that day and the preceding ``days`` days. The stream only aggregates by area
    and day, and windows are built from those aggregates. A delivery is therefore counted once
    rather than once per window, and late data updates every leaderboard that it belongs to.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, days: int = 30, k: int = 5
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.days = days
        self.k = k
        daily_path = files.join(output_dir, "daily")
        boards_path = files.join(output_dir, "boards")
        self.daily = VersionedTable(
            spark, daily_path, _DAILY_COLUMNS, year_quarter("day")
        )
        self.boards = VersionedTable(
            spark, boards_path, _LEADERBOARD_COLUMNS, year_quarter("as_of")
        )

    def start(
        self, deliveries_path: str, trigger: feeds.Pace = feeds.AVAILABLE_NOW
    ) -> StreamingQuery:
        session = feeds.create_stateful_session(self.spark, _STATE_PARTITIONS)
        deliveries_df = feeds.read_file_stream(
            session, deliveries_path, "deliveries", trigger
        )
        dated_df = deliveries_df.withColumn("day", to_date("order_placed_at")).filter(
            "day IS NOT NULL"
        )
        daily_df = service.aggregate_deliveries(
            dated_df, "day", "customer_area"
        ).select(*_DAILY_COLUMNS)
        return feeds.start_aggregation(daily_df, self.store, self.output_dir, trigger)

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpointed(updates_df)
        ((min_day, max_day),) = updates_df.selectExpr(
            "string(min(day))", "string(max(day))"
        ).collect()
        if min_day is not None:
            upsert(self.daily, updates_df, ["day", "customer_area"])
            boards_df = self._boards(
                lit(min_day).cast("date"), date_add(lit(max_day), self.days)
            )
            upsert(self.boards, checkpointed(boards_df), ["as_of"])

    def result(self) -> DataFrame:
        return self.boards.read()

    def _boards(self, start_date: Column, end_date: Column) -> DataFrame:
        """Compute the leaderboards for a date range from the stored daily aggregates."""
        daily_df = self.daily.read().filter(
            col("day").between(date_sub(start_date, self.days), end_date)
        )
        rank_window = Window.partitionBy("as_of").orderBy(
            desc_nulls_last("avg_time"), asc_nulls_last("customer_area")
        )
        return (
            daily_df.withColumn(
                "as_of", expr(f"explode(sequence(day, day + {self.days:d}))")
            )
            .filter(col("as_of") >= start_date)
            .groupBy("as_of", "customer_area")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_deliveries", "time_sum", "time_n")
                )
            )
            .select(
                "as_of", "customer_area", "n_deliveries", *service.means("avg_time")
            )
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= self.k)
            .join(daily_df.selectExpr("day AS as_of").distinct(), "as_of")
        )
