"""Parquet tables that can be updated safely even if a write is interrupted."""

import uuid
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from doorstep.functions.names import quoted
from doorstep.sources import files
from doorstep.sources.schemas import Columns, to_ddl, create_empty_df
from doorstep.sources.tables import write_parquet


class VersionedTable:
    """A single-writer table whose partitions are replaced atomically.

    A plain Parquet overwrite deletes the old files before the new ones are in place. Instead, each
    write goes to a new directory under ``data`` and then commits a numbered manifest under
    ``versions`` that maps every partition to its current directory. Nothing is deleted: old
    directories stay readable until the storage retention policy removes them, and
    :meth:`current_folders` lists those that must be retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition_expr: Column | None = None,
    ):
        """``partition_expr`` is an integer expression whose string value names the partition."""
        self.spark = spark
        self.path = str(path)
        self.columns = columns
        self.partition = coalesce(
            lit(partition_expr).cast("bigint").cast("string"), lit("none")
        )
        self._dealt_by = [] if partition_expr is None else ["part"]
        names = files.list_names(spark, files.join(self.path, "versions"))
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._version = max(versions, default=0)

    @property
    def version(self) -> int:
        """The latest version, equal to the number of commits so far."""
        while files.exists(self.spark, self._version_path(self._version + 1)):
            self._version += 1
        return self._version

    @property
    def note(self) -> Any:
        """Metadata stored with the latest commit, such as the writer's input offset."""
        return self._state(self.version)["note"]

    def current_folders(self, partitions: Collection[str] | None = None) -> list[str]:
        partition_dirs = self._state(self.version)["folders"]
        selected = [
            name for name in partition_dirs if partitions is None or name in partitions
        ]
        return [files.join(self.path, partition_dirs[name]) for name in selected]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        return _read_folders(self.spark, self.current_folders(partitions), self.columns)

    def partitions_of(self, df: DataFrame) -> list[str]:
        return [name for (name,) in df.select(self.partition).distinct().collect()]

    def changed_since(self, version: int) -> list[str]:
        """Return the partitions that were written or emptied after ``version``."""
        before, after = (self._state(v)["folders"] for v in (version, self.version))
        return sorted(
            name for name in before | after if before.get(name) != after.get(name)
        )

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None, note: Any = None
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with ``df``."""
        version = self.version
        data_dir = f"data/{uuid.uuid4().hex}"
        labelled_df = df.select(
            *map(quoted, self.columns), self.partition.alias("part")
        )
        rebalanced_df = labelled_df.hint("rebalance", *self._dealt_by)
        write_parquet(rebalanced_df, files.join(self.path, data_dir), ["part"])

        previous_dirs = {} if partitions is None else self._state(version)["folders"]
        partition_dirs = {
            name: path for name, path in previous_dirs.items() if name not in partitions
        }
        for name in files.list_names(self.spark, files.join(self.path, data_dir)):
            if name.removeprefix("part=") in partition_dirs:
                raise ValueError(
                    f"some rows belong to {name}, which is not being replaced"
                )
            if name.startswith("part="):
                partition_dirs[name.removeprefix("part=")] = f"{data_dir}/{name}"
        manifest = {"folders": partition_dirs, "note": note}
        files.publish_json(self.spark, self._version_path(version + 1), manifest)

    def _state(self, version: int) -> dict:
        if version == 0:
            return {"folders": {}, "note": None}
        return files.read_json(self.spark, self._version_path(version))

    def _version_path(self, version: int) -> str:
        return files.join(self.path, "versions", f"{version:010d}.json")


class BatchTable:
    """An append-only table with one directory per batch, which makes batch writes idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.columns = columns
        self.partition_by = partition_by

    def write(self, batch_id: int, df: DataFrame) -> None:
        batch_dir = files.join(self.path, f"batch={batch_id}")
        write_parquet(
            df.select(*map(quoted, self.columns)), batch_dir, self.partition_by
        )

    def read(self) -> DataFrame:
        """Read all rows with their ``batch`` column, which supports partition pruning."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return _read_folders(self.spark, paths, {**self.columns, "batch": "bigint"})


def _read_folders(
    spark: SparkSession, paths: Sequence[str], columns: Columns
) -> DataFrame:
    if not paths:
        return create_empty_df(spark, columns)
    return spark.read.schema(to_ddl(columns)).parquet(*paths)
