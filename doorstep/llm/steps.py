"""Shared DataFrame transformations for the corpus operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    ifnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from doorstep.operators.frames import broadcast_if_small
from doorstep.operators.ranking import running_totals, with_range_ids
from doorstep.sources.workspace import checkpointed

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 128

_SAMPLES_PER_RANGE = 256
_MAX_SAMPLES = 2_000_000
_HASH_SPACE_SIZE = 2.0**64


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and delete its upstream shuffle files.

    Spark would otherwise keep those files until garbage collection runs on the driver.
    """
    checkpointed_df = checkpointed(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content`` value for each id.

    The id column is checked for duplicates first, so full rows are only shuffled when necessary.
    """
    non_null_df = df.filter(col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return non_null_df
    sort_key = struct(
        col("row")[content].alias("content"), to_json("row").alias("rest")
    )
    return (
        non_null_df.select(struct("*").alias("row"))
        .groupBy(col("row")[id_col])
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return a non-null ``doc_id`` and ``text`` for each document, deduplicated by id."""
    return deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "ifnull(text, '') AS text")
    )


def semi_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids_df``, preserving the schema."""
    return _filter_by_ids(docs, ids_df, "left_semi")


def anti_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids_df``, preserving the schema."""
    return _filter_by_ids(docs, ids_df, "left_anti")


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    lookup_df = broadcast_if_small(
        checkpoint_and_clean_shuffle(ids_df.select(col("doc_id").alias("named_id")))
    )
    return docs.join(lookup_df, docs["doc_id"] == lookup_df["named_id"], how)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a checkpointed lookup table with one row per key, salting hot keys to avoid skew.

    The lookup's ``count_col`` holds the number of rows in ``df`` for each key. Rows with a hot key
    are salted by a hash of their ``by`` column, and the lookup row is replicated for every salt.
    Any key left unsalted by the ``MAX_HOT_KEYS`` limit has less than 1 / ``MAX_HOT_KEYS`` of the rows.
    """
    spark, join_keys = df.sparkSession, list(join_keys)
    salt_count = least(
        ceil(col(count_col) / ROWS_PER_SALT), lit(4 * get_shuffle_partitions(spark))
    )
    hot_keys_df = (
        lookup_df.filter(col(count_col) > ROWS_PER_SALT)
        .select(*join_keys, count_col)
        .orderBy(desc(count_col))
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, salt_count.alias("n_salts"))
    )
    hot_keys_table = hot_keys_df.toArrow()
    if not hot_keys_table.num_rows:
        return df.join(lookup_df, join_keys, how)

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        salt_counts_df = broadcast(
            spark.createDataFrame(hot_keys_table, hot_keys_df.schema)
        )
        return (
            input_df.join(salt_counts_df, join_keys, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    n_salts = ifnull("n_salts", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(by), n_salts))
    replicated_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup_df, [*join_keys, "salt"], how).drop("salt")


def add_group_row_number(
    df: DataFrame, group_col: str, order_hash: Column
) -> DataFrame:
    """Add ``number``, a zero-based row number within each group, ordered by a 64-bit hash.

    The work is range-partitioned on the hash, so groups can be arbitrarily large.
    """
    n_ranges = get_shuffle_partitions(df.sparkSession)
    boundaries = [(i / n_ranges - 0.5) * _HASH_SPACE_SIZE for i in range(1, n_ranges)]
    hashed_df = df.withColumns({"draw": order_hash, "one": lit(1)})
    return (
        running_totals(hashed_df, [group_col], "draw", ["one"], boundaries)
        .withColumn("number", col("one_running") - 1)
        .drop("draw", "one", "one_running", "one_total")
    )


def compute_range_boundaries(
    sizes_df: DataFrame, id_col: str, size_col: str, target_size: int
) -> list[float]:
    """Return the ids that split a checkpointed table into ranges of about ``target_size`` each.

    Rows are sampled by a hash of their id, with probability proportional to ``size_col``. The
    boundaries therefore depend only on the data, not on how it is partitioned.
    """
    total_size = sizes_df.agg(F.sum(size_col)).first()[0] or 0
    n_ranges = math.ceil(total_size / target_size)
    if n_ranges < 2:
        return []
    probability = col(size_col) * (
        min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES) / total_size
    )
    sample_df = sizes_df.filter(
        xxhash64(id_col) / _HASH_SPACE_SIZE + 0.5 < probability
    ).select(id_col)
    ids = sample_df.toArrow().sort_by(id_col)[id_col].to_numpy()
    return sorted({float(ids[len(ids) * i // n_ranges]) for i in range(1, n_ranges)})


def range_partition_and_sort(
    df: DataFrame, key_col: str, boundaries: Sequence[float], *tiebreakers: Column
) -> DataFrame:
    """Range-partition on ``key_col``, one partition per ``id_range``, and sort each partition."""
    return (
        with_range_ids(df, {"id_range": (key_col, boundaries)})
        .repartitionById(len(boundaries) + 1, "id_range")
        .sortWithinPartitions(key_col, *tiebreakers)
    )
