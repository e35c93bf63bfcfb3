"""Incremental loads that maintain the current state of each delivery and a monthly summary."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doorstep.functions.dates import start_of_day, year_month
from doorstep.operators.delays import monthly_delivery_metrics
from doorstep.operators.merging import upsert_newer
from doorstep.sources import files
from doorstep.sources.schemas import TABLE_SCHEMAS
from doorstep.sources.tables import read_table
from doorstep.sources.versioned import VersionedTable
from doorstep.sources.workspace import resolve_output_dir

# By default, rows recorded before this date are loaded first, as the historical backfill.
LOAD_DATES = (date(2025, 6, 1),)


class DeliveryStore:
    """Versioned tables of the latest record per delivery (``current``) and a monthly ``summary``.

    Both are partitioned by order month, so a load rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        current_path = files.join(folder, "current")
        summary_path = files.join(folder, "summary")
        order_month = year_month("order_placed_at")
        self.current = VersionedTable(
            spark, current_path, TABLE_SCHEMAS["deliveries"], order_month
        )
        summary_schema = dict(monthly_delivery_metrics(self.current.read([])).dtypes)
        self.summary = VersionedTable(
            spark, summary_path, summary_schema, col("year_month")
        )

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch that may contain new, duplicate, corrected and late-arriving records."""
        upsert_newer(self.current, batch, "delivery_id", "recorded_at")

    def refresh_summary(self) -> list[str]:
        """Recompute the months that changed since the last refresh, and return their partitions.

        The summary records the version of ``current`` it was built from, so it recovers correctly
        if the job is interrupted between a load and its refresh.
        """
        stale_partitions = self.current.changed_since(self.summary.note or 0)
        if stale_partitions:
            metrics = monthly_delivery_metrics(self.current.read(stale_partitions))
            self.summary.replace(metrics, stale_partitions, note=self.current.version)
        return stale_partitions


def upsert_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_dates: Sequence[date] = LOAD_DATES,
) -> DataFrame:
    """Upsert the delivery records into the store, and return the latest record for each delivery.

    Records are applied in batches, split on ``recorded_at`` at each of ``load_dates``.
    """
    store = DeliveryStore(
        spark, resolve_output_dir(spark, output_dir, "delivery-store")
    )
    for batch in _split_into_loads(
        read_table(spark, input_dir, "deliveries"), load_dates
    ):
        store.apply(batch)
    return store.current.read()


def refresh_monthly_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_dates: Sequence[date] = LOAD_DATES,
) -> DataFrame:
    """Upsert the deliveries in batches, refreshing the summary after each, and return the summary.

    Each delivery is counted once. ``refreshed`` flags the months recomputed for the last batch.
    """
    store = DeliveryStore(
        spark, resolve_output_dir(spark, output_dir, "delivery-store")
    )
    for batch in _split_into_loads(
        read_table(spark, input_dir, "deliveries"), load_dates
    ):
        store.apply(batch)
        refreshed_partitions = store.refresh_summary()
    return store.summary.read().withColumn(
        "refreshed", store.summary.partition.isin(refreshed_partitions)
    )


def _split_into_loads(
    deliveries: DataFrame, load_dates: Sequence[date]
) -> Iterator[DataFrame]:
    for cutoff in sorted(load_dates):
        is_before_cutoff = col("recorded_at") < start_of_day(lit(cutoff))
        yield deliveries.filter(is_before_cutoff)
        deliveries = deliveries.filter(~is_before_cutoff)
    yield deliveries
