"""Helpers for small metadata files on any Hadoop file system (local, HDFS or an object store)."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Valid table directory entries: data files, partitions, checksums, markers and staging directories.
_TABLE_ENTRY_PATTERN = re.compile(
    r"part-.+|.+=.*|\..+\.crc|_[A-Z_]+(\.json)?|_temporary|__magic.*|\.spark-staging-.+"
)


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names non-recursively; return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark table files, as an overwrite would delete it."""
    unexpected = [
        name
        for name in list_names(spark, path)
        if not _TABLE_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"cannot replace {path}: {min(unexpected)} is no part of a table"
        )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=2))


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically by renaming a temporary file; fail if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
