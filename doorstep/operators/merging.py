"""Upserts and incremental merges into versioned tables. Only affected partitions are rewritten."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from doorstep.operators.frames import join_null_safe, filter_to_key_range
from doorstep.sources.versioned import VersionedTable
from doorstep.sources.workspace import checkpointed

_MAX_RANGE_PARTITIONS = 4096


def range_partition(key_range: Column) -> Column:
    """Hash a key range to one of a fixed number of partitions. Ranges may share a partition."""
    return pmod(xxhash64(key_range), _MAX_RANGE_PARTITIONS)


def get_latest_per_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the full row with the greatest ``order_col``.

    Partial aggregation reduces each task's output to one row per key before the shuffle.
    """
    payload = struct(
        order_col, *(name for name in rows.columns if name not in (key, order_col))
    )
    latest = rows.groupBy(key).agg(F.max(payload).alias("rest"))
    return latest.select(key, "rest.*").select(rows.columns)


def upsert(table: VersionedTable, changes: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``changes`` by ``keys`` into a table whose partition is derived from those keys.

    ``changes`` is read several times, so it should be checkpointed.
    """
    affected_partitions = table.partitions_of(changes)
    if affected_partitions:
        unchanged = join_null_safe(
            table.read(affected_partitions), changes.select(*keys), keys, "left_anti"
        )
        table.replace(unchanged.unionByName(changes), affected_partitions)


def read_prior_batches(
    history: VersionedTable, partitions: Sequence[str], batch_id: int
) -> DataFrame:
    """Read the rows in ``partitions`` whose ``batch`` column is less than ``batch_id``."""
    return history.read(partitions).filter(col("batch") < batch_id)


def append_batch(
    history: VersionedTable, rows: DataFrame, partitions: Sequence[str], batch_id: int
) -> None:
    """Append a batch, rewriting its partitions to keep them compact. A replay replaces the batch."""
    if partitions:
        new_rows = rows.withColumn("batch", lit(batch_id)).select(*history.columns)
        history.replace(
            read_prior_batches(history, partitions, batch_id).union(new_rows),
            partitions,
        )


def accumulate(
    table: VersionedTable,
    sums: DataFrame,
    keys: Sequence[str],
    figures: Sequence[Column],
    batch_id: int,
) -> None:
    """Add a batch's sums to the stored totals and recompute the derived metrics in ``figures``.

    The batch ID is committed together with the data, so replaying a batch is a no-op.
    """
    if table.note == batch_id:
        return
    sums = checkpointed(sums)
    affected_partitions = table.partitions_of(sums)
    sum_exprs = [F.sum(name).alias(name) for name in sums.columns if name not in keys]
    merged = (
        table.read(affected_partitions)
        .select(sums.columns)
        .union(sums)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    table.replace(merged.select("*", *figures), affected_partitions, note=batch_id)


def upsert_newer(
    table: VersionedTable, updates: DataFrame, key: str, order_col: str
) -> None:
    """Deduplicate and upsert ``updates``, keeping each key's row with the greatest ``order_col``.

    A newer row may belong to a different partition than the row it replaces. Existing rows are
    located by scanning just three columns, and only the affected partitions are then read in full.
    The operation is idempotent, and batches of updates can be applied in any order.
    """
    latest = get_latest_per_key(updates, key, order_col)
    if table.version == 0:
        table.replace(latest)
        return

    existing = (
        filter_to_key_range(table.read(), updates, key)
        .join(updates.select(key).distinct(), key, "left_semi")
        .select(
            key,
            col(order_col).alias("stored_order"),
            table.partition.alias("stored_in"),
        )
    )
    upserts = checkpointed(
        latest.join(existing, key, "left").filter(
            isnull("stored_in") | (col(order_col) > col("stored_order"))
        )
    )
    partitions_df = (
        upserts.select(explode(array(table.partition, "stored_in"))).dropna().distinct()
    )
    affected_partitions = [name for (name,) in partitions_df.collect()]
    if affected_partitions:
        unchanged = table.read(affected_partitions).join(upserts, key, "left_anti")
        table.replace(
            unchanged.unionByName(upserts.select(*table.columns)), affected_partitions
        )
