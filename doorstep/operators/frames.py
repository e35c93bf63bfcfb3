"""General DataFrame utilities, mainly size-aware collects, broadcasts, repartitioning and joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from doorstep.functions.names import quoted
from doorstep.sources.schemas import Columns, to_ddl

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20

SMALL_INPUT_BYTES = 128 * 2**20
_MAX_SALT_BUCKETS = 64

# Spark does not coalesce partitions of this size if doing so would leave cores idle.
_SALT_BUCKET_BYTES = 2**20

# A key is hot if it appears at least _HOT_HITS times in a sample of about _PROBE_BYTES.
_HOT_HITS, _PROBE_BYTES = 100, 4 * 2**20
_MAX_HOT_KEYS = 1000


class SizeLimitError(ValueError):
    """Raised when data that must be stored in a model exceeds its size limit."""


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small aggregate to the driver, raising rather than truncating above ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise SizeLimitError(f"more than {limit:,} {description}")
    return collected


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast an aggregate if it is small enough; otherwise return it as is for a shuffle join.

    The planner cannot estimate the size of an aggregate of a large table, and would shuffle the
    other side of the join before the actual size is known.
    """
    head = lookup.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return lookup
    return broadcast(lookup.sparkSession.createDataFrame(head, lookup.schema))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work across all cores.

    A small input may span only one or two row groups and is cheap to shuffle. Inputs that are
    streaming, large, or already have a reasonably sized file per core are returned unchanged.
    """
    if (
        rows.isStreaming
        or (size_bytes := _estimate_size_bytes(rows)) > SMALL_INPUT_BYTES
    ):
        return rows
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, _MAX_SALT_BUCKETS
    )
    if (
        size_bytes >= num_partitions * _SALT_BUCKET_BYTES
        and len(rows.inputFiles()) >= num_partitions
    ):
        return rows
    return rows.repartition(num_partitions)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on the input file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    column_values = list(zip(*rows)) or [()] * len(columns)
    return spark.createDataFrame(
        pa.table(dict(zip(columns, column_values))), to_ddl(columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Find keys frequent enough to cause skew by sampling. Small tables return an empty list."""
    size_bytes = _estimate_size_bytes(rows)
    if size_bytes <= SMALL_INPUT_BYTES:
        return []
    sampled_keys = (
        rows.select(key).dropna().sample(min(_PROBE_BYTES / size_bytes, 1.0), seed=0)
    )
    frequent_keys = sampled_keys.groupBy(key).count().filter(col("count") >= _HOT_HITS)
    return [
        row[key] for row in frequent_keys.orderBy(desc("count")).head(_MAX_HOT_KEYS)
    ]


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, by: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of ``rows`` to avoid skew.

    A hot key's rows are salted with a hash of column ``by``, and its rows in ``other`` are
    replicated to every salt bucket. Adaptive query execution cannot split skewed partitions when
    one side of the join comes directly from an aggregate.
    """
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys:
        return rows.join(other, key, how)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = when(col(key).isin(hot_keys), 4 * shuffle_partitions).otherwise(1)
    salted = rows.withColumn("_share", pmod(F.hash(by), num_buckets))
    replicated = other.withColumn("_share", explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [key, "_share"], how).drop("_share")


def filter_to_key_range(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to rows whose key is between the min and max key of ``batch``.

    Keys tend to increase over time, so this lets the scan skip most historical data.
    """
    ((min_key, max_key),) = batch.select(F.min(key), F.max(key)).collect()
    return table.filter(col(key).between(min_key, max_key))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per ``{column: expression}`` record."""
    structs = [
        struct(*(v.alias(name) for name, v in record.items())) for record in records
    ]
    return inline(array(*structs))
