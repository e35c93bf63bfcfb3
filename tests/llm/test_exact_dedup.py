import pytest

from doorstep.llm import queries
from doorstep.llm.definitions import EXACT_DUPLICATES_SQL
from doorstep.llm.exact_dedup import (
    HASH_BASES,
    MODULUS,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    assert_matches_reference_sql,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key, collect_tuples


def expected_duplicate_groups(texts):
    lowercased = {doc_id: (text or "").encode().lower() for doc_id, text in texts}
    groups = {
        i: [j for j in lowercased if lowercased[j] == text]
        for i, text in lowercased.items()
    }
    return sorted(
        (i, max(group), len(group), i == max(group)) for i, group in groups.items()
    )


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.exact_dedup(spark, small_dir)
    assert_matches_reference_sql(result_df, small_dir, EXACT_DUPLICATES_SQL)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**16])
def test_combined_chunk_hashes_equal_full_text_polynomial_hash(spark, chunk_bytes):
    texts = list(enumerate(["", "a", "Grüße, ÄÖÜ", generate_text(200, 1)]))
    expected = [
        (
            i,
            len(raw),
            *(
                sum(b * base**n for n, b in enumerate(raw)) % MODULUS
                for base in HASH_BASES
            ),
        )
        for i, raw in ((i, text.encode().lower()) for i, text in texts)
    ]
    fingerprints_df = compute_fingerprints(
        create_documents_df(spark, texts).select("doc_id", "text"), chunk_bytes
    )
    assert sorted(collect_tuples(fingerprints_df)) == expected


def test_lowercases_only_ascii_and_deduplicates_large_groups(spark):
    texts = ["Ärger", "ärger", "ÄRGER", "a b", "a  b", "A B"] + ["Same text"] * 500
    texts = list(enumerate(texts))
    assert sorted(
        collect_tuples(find_exact_duplicates(create_documents_df(spark, texts)))
    ) == expected_duplicate_groups(texts)


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    suffixes = ["a", "A", "c", "e", "c", "b", "E", "a"]
    texts = list(enumerate(f"{generate_text(30, 1)} {suffix}" for suffix in suffixes))
    docs_df = create_documents_df(spark, texts)
    assert (
        compute_fingerprints(docs_df, 16, modulus=2).drop("doc_id").distinct().count()
        == 2
    )
    assert sorted(
        collect_tuples(find_exact_duplicates(docs_df, 16, modulus=2))
    ) == expected_duplicate_groups(texts)


def test_handles_edge_case_rows(spark):
    actual = collect_by_key(
        find_exact_duplicates(create_edge_case_documents(spark)), "doc_id"
    )
    assert set(actual) == EDGE_CASE_IDS
    assert {i: row[1:3] for i, row in actual.items() if not row.kept} == {
        1: (2, 2),
        4: (5, 2),
    }
