import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id, xxhash64

from doorstep.llm.components import connected_components
from doorstep.llm.steps import (
    compute_range_boundaries,
    join_salted,
    add_group_row_number,
    deduplicate_by_id,
    checkpoint_and_clean_shuffle,
)
from doorstep.operators.frames import create_local_df
from tests.llm.corpus import create_documents_df, reference_degrees_and_components
from tests.support import collect_tuples


def test_deduplicate_keeps_one_row_per_non_null_id(spark):
    rows = [
        (1, "a", "en"),
        (1, "b", "de"),
        (2, None, "fr"),
        (2, None, "fr"),
        (None, "c", "en"),
    ]
    deduped_df = deduplicate_by_id(create_documents_df(spark, rows))
    assert sorted(collect_tuples(deduped_df, "doc_id", "text", "lang")) == [
        (1, "b", "de"),
        (2, None, "fr"),
    ]


def test_salted_join_distributes_hot_key_and_preserves_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    joined_df = join_salted(
        skewed_df,
        checkpoint_and_clean_shuffle(skewed_df.groupBy("key").count()),
        ["key"],
        "count",
        by="id",
    )
    partition_sizes = [
        n for _, n in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6_000


def test_row_numbers_are_contiguous_in_skewed_and_null_groups(spark):
    df = checkpoint_and_clean_shuffle(
        spark.range(3_000).selectExpr("id", "nullif(least(id % 10, 2), 0) AS kind")
    )
    grouped = add_group_row_number(df, "kind", xxhash64("id")).groupBy("kind")
    summary_df = grouped.agg(F.min("number"), F.max("number"), count_distinct("number"))
    assert set(collect_tuples(summary_df)) == {
        (None, 0, 299, 300),
        (1, 0, 299, 300),
        (2, 0, 2399, 2400),
    }


def test_range_boundaries_are_size_balanced_and_independent_of_partitioning(spark):
    sizes_df = spark.range(20_000).selectExpr("id", "if(id < 2000, 91, 1) AS size")
    boundaries = compute_range_boundaries(sizes_df, "id", "size", 50_000)
    assert boundaries == compute_range_boundaries(
        sizes_df.repartition(3), "id", "size", 50_000
    )
    assert boundaries == pytest.approx([550, 1100, 1650], abs=120)


def test_connected_components_of_path_and_star_graphs(spark):
    ids = random.Random(1).sample(range(-500, 500), 400)
    edges = set(zip(ids[:60], ids[1:60])) | {
        (max(ids[60:]), neighbor) for neighbor in ids[60:]
    }
    expected = reference_degrees_and_components(
        ids, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    actual = collect_tuples(
        connected_components(create_local_df(spark, edges, {"a": "long", "b": "long"}))
    )
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, (_, component_id) in expected.items()
        if node != component_id
    )
