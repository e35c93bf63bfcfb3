"""Size-bounded sharding by extendible hashing, using only built-in DataFrame functions.

Every row has an address: a 1 followed by 62 hash bits. A bucket is an address prefix, so its ID
encodes its bits: 1 is the whole table, 2 and 3 are its halves, and so on. A bucket is split on its
next bit only if it is too large, so most shards are unaffected as a table grows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.operators.frames import MAX_BROADCAST_ROWS
from doorstep.sources import files
from doorstep.sources.workspace import checkpointed

SHARD_BYTES = 16 * 2**20
SHARD_COLUMNS = ("shard_id", "depth", "shard_rows", "shard_bytes", "oversized")

_HALF_BITS = 31
_ADDRESS_BITS = 2 * _HALF_BITS
# Minimum and maximum number of additional address bits examined per pass.
_LEAST_STEP, _GREATEST_STEP = 6, 12


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Add ``n_bytes``, the size of the text in UTF-8, and the ``SHARD_COLUMNS`` to every row.

    The first 31 hash bits come from ``key`` and the rest from the ID and text. Rows with the same
    key (including null) are therefore co-located, unless they are too large for one shard. Only a
    single row, or duplicates of one row, can exceed ``max_bytes``; that shard contains nothing else
    and is flagged as ``oversized``.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows_df = docs.select(
        struct("*").alias("row"),
        _hash_address(key).alias("address"),
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
    )
    levels = _build_directory_levels(checkpointed(rows_df.drop("row")), max_bytes)
    for depth, slots_df in levels.items():
        lookup_df = _broadcast_if_small(
            slots_df.selectExpr("slot", f"shard AS shard_{depth}")
        )
        rows_df = rows_df.withColumn("slot", _address_prefix(depth)).join(
            lookup_df, "slot", "left"
        )
    shard = coalesce(*(f"shard_{depth}" for depth in levels))
    row = col("row").withField("n_bytes", col("n_bytes"))
    for name in SHARD_COLUMNS:
        row = row.withField(name, shard[name])
    return rows_df.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard into a new folder, and return the rows as read back.

    Files are partitioned as ``shards/shard_id=<n>``. The ``directory`` table is written last and
    lists each shard with its hash ``prefix``; prefixes with no rows are omitted.
    """
    assigned_df = assign_shards(docs, max_bytes, key)
    path = files.join(folder, "shards")
    assigned_df.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
    stored_df = docs.sparkSession.read.schema(assigned_df.schema).parquet(path)
    directory_df = stored_df.selectExpr(
        "substring(bin(shard_id), 2) AS prefix", *SHARD_COLUMNS
    )
    directory_df.distinct().write.parquet(files.join(folder, "directory"))
    return stored_df


def _hash_address(key: str) -> Column:
    def hash_31_bits(*columns: str) -> Column:
        return shiftrightunsigned(xxhash64(*columns), 64 - _HALF_BITS)

    return (
        2**_ADDRESS_BITS
        + shiftleft(hash_31_bits(key), _HALF_BITS)
        + hash_31_bits("text", "doc_id", key)
    )


def _address_prefix(depth: int) -> Column:
    return shiftright("address", _ADDRESS_BITS - depth)


def _build_directory_levels(
    sizes_df: DataFrame, max_bytes: int
) -> dict[int, DataFrame]:
    """Build the directory as ``{depth: (slot, shard)}``, where a slot is a ``depth``-bit prefix.

    As in any extendible hash table, several slots can point to one shallower shard. Slots that are
    still too large are resolved at the next level, so skew does not double the whole directory.
    """
    levels, start_depth = {}, 0
    max_slot_bytes = sizes_df.agg(F.sum("n_bytes")).first()[0] or 1
    while True:
        bits_needed = math.ceil(math.log2(max_slot_bytes / max_bytes)) + 2
        depth = min(
            start_depth + min(max(bits_needed, _LEAST_STEP), _GREATEST_STEP),
            _ADDRESS_BITS,
        )
        sizes_df = sizes_df.withColumn("slot", _address_prefix(depth))
        slots_df = checkpointed(_resolve_slots(sizes_df, start_depth, depth, max_bytes))
        levels[depth] = slots_df.filter("shard IS NOT NULL")
        overflow_df = slots_df.filter("shard IS NULL")
        max_slot_bytes = overflow_df.agg(F.max("slot_bytes")).first()[0]
        if max_slot_bytes is None:
            return levels
        remaining_df = sizes_df.join(
            _broadcast_if_small(overflow_df.select("slot")), "slot", "left_semi"
        )
        sizes_df = checkpointed(remaining_df)
        start_depth = depth


def _broadcast_if_small(slots_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if there are at most ``MAX_BROADCAST_ROWS`` slots.

    Slots are checkpointed and fixed-width, so a row count is cheap and bounds their size.
    """
    return broadcast(slots_df) if slots_df.count() <= MAX_BROADCAST_ROWS else slots_df


def _resolve_slots(
    sizes_df: DataFrame, start_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shallowest enclosing bucket that needs no split, or null if none."""
    bucket_window = Window.partitionBy("shard_id")
    candidate_shard = when(
        expr("NOT (oversized AND divisible)"), struct(*SHARD_COLUMNS)
    )
    return (
        sizes_df.groupBy("slot")
        .agg(
            count("*").alias("slot_rows"),
            F.sum("n_bytes").alias("slot_bytes"),
            F.min("address").alias("low"),
            F.max("address").alias("high"),
        )
        .withColumn("depth", explode(sequence(lit(start_depth), lit(depth))))
        .withColumn("shard_id", expr(f"shiftright(slot, {depth} - depth)"))
        .withColumns(
            {
                "shard_rows": F.sum("slot_rows").over(bucket_window),
                "shard_bytes": F.sum("slot_bytes").over(bucket_window),
                "divisible": F.min("low").over(bucket_window)
                < F.max("high").over(bucket_window),
            }
        )
        .withColumn("oversized", col("shard_bytes") > max_bytes)
        .groupBy("slot", "slot_bytes")
        .agg(F.min(candidate_shard).alias("shard"))
    )
