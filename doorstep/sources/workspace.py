"""Working directories and checkpoints on storage that survives executor loss."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from doorstep.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.doorstep.output.dir"
LOCAL_HOME_ENV_VAR = "DOORSTEP_LOCAL_HOME"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a default."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = files.join(_get_home_dir(spark), "checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this job under the output root.

    The output root is separate from the checkpoints, so they can expire without deleting results.
    """
    if output_dir:
        return str(output_dir)
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or files.join(
        _get_home_dir(spark), "results"
    )
    return files.join(root, f"{job_name}-{uuid.uuid4().hex}")


def _get_home_dir(spark: SparkSession) -> str:
    """Return the library's warehouse directory, or the environment override in local mode."""
    override_dir = _is_local(spark) and os.environ.get(LOCAL_HOME_ENV_VAR)
    return override_dir or files.join(
        spark.conf.get("spark.sql.warehouse.dir"), "doorstep"
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, for multiple consumers or iterative use."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
