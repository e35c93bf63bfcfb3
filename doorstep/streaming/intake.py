"""Ingest delivery reports, dropping duplicates and quarantining implausible rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from doorstep.functions.dates import year_month
from doorstep.operators.cleaning import is_plausible_time
from doorstep.operators.merging import append_batch, read_prior_batches
from doorstep.session import run_concurrently
from doorstep.sources import files
from doorstep.sources.schemas import TABLE_SCHEMAS
from doorstep.sources.versioned import BatchTable, VersionedTable
from doorstep.sources.workspace import checkpointed
from doorstep.streaming import feeds

_DEDUP_KEYS = ["delivery_id", "recorded_at"]


class DeliveryIntake:
    """Appends each distinct report exactly once to either ``accepted`` or ``quarantine``.

    A resent row keeps its ``recorded_at``, so it can only duplicate a row recorded on the same day.
    Deduplication keys are stored in ``seen``, partitioned by day, and a batch reads and rewrites
    only the partitions it touches.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir
        columns = {
            **TABLE_SCHEMAS["deliveries"],
            "status": "string",
            "recorded_month": "bigint",
        }
        self.accepted, self.quarantine = (
            BatchTable(spark, files.join(output_dir, name), columns, ["recorded_month"])
            for name in ("accepted", "quarantine")
        )
        key_columns = {name: columns[name] for name in _DEDUP_KEYS} | {
            "batch": "bigint"
        }
        epoch_day = unix_date(to_date("recorded_at"))
        self.seen = VersionedTable(
            spark, files.join(output_dir, "seen"), key_columns, epoch_day
        )

    def start(
        self, deliveries_path: str, trigger: feeds.Pace = feeds.AVAILABLE_NOW
    ) -> StreamingQuery:
        reports_df = feeds.read_file_stream(
            self.spark, deliveries_path, "deliveries", trigger
        )
        return feeds.start(
            reports_df.writeStream.foreachBatch(self.store), self.output_dir, trigger
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        distance_status = expr(
            "if(delivery_distance_km > 0, 'accepted', 'bad_distance')"
        )
        reports_df = batch_df.withColumns(
            {
                "status": when(is_plausible_time(), distance_status).otherwise(
                    "bad_time"
                ),
                "recorded_month": year_month("recorded_at"),
            }
        )
        partitions = self.seen.partitions_of(reports_df)
        seen_df = read_prior_batches(self.seen, partitions, batch_id)
        new_df = checkpointed(
            reports_df.dropDuplicates(_DEDUP_KEYS).join(
                seen_df, _DEDUP_KEYS, "left_anti"
            )
        )
        run_concurrently(
            self.spark,
            partial(
                self.accepted.write, batch_id, new_df.filter("status = 'accepted'")
            ),
            partial(
                self.quarantine.write, batch_id, new_df.filter("status != 'accepted'")
            ),
            partial(append_batch, self.seen, new_df, partitions, batch_id),
        )

    def result(self) -> DataFrame:
        """Return all accepted and quarantined reports ingested so far, with their status."""
        ingested_df = self.accepted.read().unionByName(self.quarantine.read())
        return ingested_df.select(*TABLE_SCHEMAS["deliveries"], "status")
