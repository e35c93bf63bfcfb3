"""Helpers for reading file streams and starting streaming queries.

No job sets a watermark, because late rows must always be counted. State still stays small: Spark
holds only aggregates, and anything that grows with the row count is stored in Parquet tables. Every
job checkpoints to its output directory, and writes are idempotent when a batch is replayed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doorstep.sources import files
from doorstep.sources.schemas import TABLE_SCHEMAS, to_ddl


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval``, a job processes all available files and stops."""

    interval: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = Pace()


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, trigger: Pace
) -> DataFrame:
    """Stream Parquet files from a directory, using the declared schema of a source table."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
    return reader.option("maxFilesPerTrigger", trigger.files_per_batch).parquet(
        str(path)
    )


def start(writer: DataStreamWriter, output_dir: str, trigger: Pace) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists."""
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    checkpoint_dir = files.join(output_dir, "checkpoint")
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_kwargs)
        .start()
    )


def create_stateful_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Create a session with the same config, capping shuffle partitions at ``state_partitions``.

    Spark commits one state store per shuffle partition in every batch, and a session sized for raw
    rows has far more partitions than aggregates need. The count is fixed when a query first starts.
    """
    session = spark.newSession()
    shuffle_conf = "spark.sql.shuffle.partitions"
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        shuffle_conf, min(state_partitions, int(spark.conf.get(shuffle_conf)))
    )
    return session


def start_aggregation(
    agg_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger: Pace,
) -> StreamingQuery:
    """Start an update-mode query that passes each batch's changed aggregates to ``write_batch``."""
    return start(
        agg_df.writeStream.outputMode("update").foreachBatch(write_batch),
        output_dir,
        trigger,
    )
