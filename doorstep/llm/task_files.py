"""Manifest-based commit protocol for files written directly by Spark tasks.

A task writes to a temporary file and renames it on completion. File names and contents are
deterministic, so task retries are idempotent. The manifest lists the files from successful
attempts, and a small commit marker then publishes it. Readers rely only on the committed manifest,
so they see either the complete output or none of it, even if a lost executor left files behind.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from doorstep.sources import files

COMMIT_FILE = "_COMMITTED.json"


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that tasks can open."""
    return quote(files.qualify_path(spark, path), safe="/:@")


@contextmanager
def created(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` only if the block succeeds."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def commit_files(manifest: DataFrame, folder: str) -> None:
    """Run the write tasks, which yield ``id_range`` and ``file``, and commit their manifest.

    Raises ``FileExistsError`` if the folder is already committed. Uncommitted output from a failed
    run is completed.
    """
    spark = manifest.sparkSession
    marker_path = files.join(folder, COMMIT_FILE)
    if files.exists(spark, marker_path):
        raise FileExistsError(f"{folder} is already committed")
    name = f"_manifest-{uuid.uuid4().hex}"
    manifest.write.parquet(files.join(folder, name, "files"))
    files.publish_json(spark, marker_path, {"manifest": f"{name}/files"})


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file, with its current location in ``uri``."""
    marker_path = files.join(folder, COMMIT_FILE)
    if not files.exists(spark, marker_path):
        raise FileNotFoundError(f"nothing is committed in {folder}")
    manifest = spark.read.parquet(
        files.join(folder, files.read_json(spark, marker_path)["manifest"])
    )
    return manifest.withColumn(
        "uri", concat(lit(resolve_uri(spark, folder) + "/"), "file")
    )


def repartition_by_id_range(manifest: DataFrame) -> DataFrame:
    """Restore the write-time partitioning, since Spark cannot estimate the cost of each file."""
    max_range_id = manifest.agg(F.max("id_range")).first()[0] or 0
    return manifest.repartitionById(max_range_id + 1, "id_range")
