from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from doorstep.llm import queries
from doorstep.llm.sharding import _hash_address, assign_shards, write_shards
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_tuples


def reference_shard_assignments(rows, max_bytes, depth=0):
    """Assign shard IDs to (doc_id, address, n_bytes) rows by recursively splitting buckets."""
    if sum(row[2] for row in rows) <= max_bytes or len({row[1] for row in rows}) == 1:
        return {doc_id: address >> (62 - depth) for doc_id, address, _ in rows}
    halves = (
        [row for row in rows if row[1] >> (61 - depth) & 1 == bit] for bit in (0, 1)
    )
    low, high = (
        reference_shard_assignments(half, max_bytes, depth + 1) for half in halves
    )
    return low | high


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (i, generate_text(i % 40, i), "en", "hot" if i % 3 == 0 else f"s{i % 97}")
        for i in range(600)
    ]
    return create_documents_df(
        spark, [*rows, (600, generate_text(3_000, 0), "en", "long")]
    )


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_only_oversized_buckets_are_split(corpus, key):
    rows = (
        assign_shards(corpus, 3_000, key)
        .withColumn("address", _hash_address(key))
        .collect()
    )
    expected = reference_shard_assignments(
        [(row.doc_id, row.address, row.n_bytes) for row in rows], 3_000
    )
    assert len(rows) == 601 and {row.doc_id: row.shard_id for row in rows} == expected

    sizes_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for row in rows:
        sizes_by_shard[row.shard_id].append(len(row.text.encode()))
        shards_by_key[row[key]].add(row.shard_id)
    for row in rows:
        assert (row.shard_rows, row.shard_bytes) == (
            len(doc_sizes := sizes_by_shard[row.shard_id]),
            sum(doc_sizes),
        )
        assert row.oversized == (row.shard_bytes > 3_000) == (row.doc_id == 600)
    assert {
        key_value for key_value, shards in shards_by_key.items() if len(shards) > 1
    } <= {"hot"}


def test_physical_plan_has_no_python_udfs(corpus):
    plan = assign_shards(corpus, 30_000)._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_write_shards_writes_each_row_once_and_does_not_overwrite(
    spark, corpus, tmp_path
):
    written_df = write_shards(corpus, str(tmp_path), 30_000)
    assert sorted(collect_tuples(written_df, *corpus.columns)) == sorted(
        collect_tuples(corpus)
    )
    prefixes = [
        row.prefix for row in spark.read.parquet(f"{tmp_path}/directory").collect()
    ]
    assert len(prefixes) == len(list(tmp_path.glob("shards/*/*.parquet"))) > 1
    assert sum(2.0 ** -len(prefix) for prefix in prefixes) == 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(corpus, str(tmp_path))


def test_edge_case_documents(spark):
    rows = assign_shards(create_edge_case_documents(spark), 300).collect()
    assert len(rows) == 9 and {row["odd.name"] for row in rows} == {"extra"}
    assert sorted(row.doc_id for row in rows if row.oversized) == [-(2**62), 4, 4]


def test_empty_input(spark, tmp_path):
    assert write_shards(create_documents_df(spark, []), str(tmp_path)).count() == 0


def test_query_assigns_every_document_to_a_shard(spark, tiny_dir):
    rows = queries.hash_shards(spark, tiny_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == queries.read_corpus_table(spark, tiny_dir).count()
    )
