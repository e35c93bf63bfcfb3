from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries
from doorstep.llm.definitions import TRIGRAM_DUPLICATES_SQL
from doorstep.llm.jaccard import jaccard_join, meets_jaccard_threshold
from doorstep.llm.shingles import compute_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    assert_matches_reference_sql,
    create_documents_df,
    make_near_duplicate,
    reference_degrees_and_components,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key


def reference_shingles(text, n_words):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, min(len(words), 1)))
    return {tuple(words[start : start + n_words]) for start in starts}


def similar(a, b, threshold):
    return bool(a) and len(a & b) >= threshold * len(a | b)


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.trigram_duplicates(spark, small_dir)
    assert_matches_reference_sql(result, small_dir, TRIGRAM_DUPLICATES_SQL)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAÄä \t\n\x0b\x1c\xa0"), min_size=1),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, n_words):
    hashed_sets = [
        set(hashes)
        for hashes in compute_shingle_sets(pa.array(texts, pa.string()), n_words)
    ]
    reference_sets = [reference_shingles(text, n_words) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def test_intersection_counts_accumulate_across_panels():
    sets = [
        set(range(start, start + size))
        for start in (0, 400, 900)
        for size in (7_000, 8_000)
    ]
    rows = pa.array([sorted(members) for members in sets])
    expected = [[similar(a, b, Fraction(7, 8)) for b in sets] for a in sets]
    assert np.array_equal(meets_jaccard_threshold(rows, rows, Fraction(7, 8)), expected)


@pytest.mark.parametrize(
    "n_words, threshold, block_rows", [(3, 0.9, 16), (5, 0.8, 128), (1, 0.4, 9)]
)
def test_jaccard_join_matches_brute_force(spark, n_words, threshold, block_rows):
    shared_prefix = generate_text(150, "passage")
    numbered_words = [f"w{n}" for n in range(400)]
    texts = [
        make_near_duplicate(generate_text(120, "crowd"), seed % 4, seed)
        for seed in range(200)
    ]
    texts += [f"{shared_prefix} {generate_text(seed, seed)}" for seed in range(40)]
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 100, 4)
    ]
    texts += [" ".join(numbered_words[300:stop]) for stop in range(301, 326)]
    texts += [generate_text(seed, -seed) for seed in range(60)] + [
        "one",
        "ONE",
        "one two",
        "two one",
    ]
    texts = {(n * 7919) % 1009: text for n, text in enumerate(texts)}

    shingles = {
        doc_id: reference_shingles(text, n_words) for doc_id, text in texts.items()
    }
    exact_threshold = Fraction(str(threshold))
    expected = reference_degrees_and_components(
        texts, lambda a, b: similar(shingles[a], shingles[b], exact_threshold)
    )
    actual = jaccard_join(
        create_documents_df(spark, texts.items()), n_words, threshold, block_rows
    ).collect()
    assert len(actual) == len(texts)
    assert {row.doc_id: (row.n_links, row.component_id) for row in actual} == expected
    assert all(row.n_shingles == len(shingles[row.doc_id]) for row in actual)


def test_edge_case_documents(spark):
    rows_by_id = collect_by_key(
        jaccard_join(create_edge_case_documents(spark)), "doc_id"
    )
    assert set(rows_by_id) == EDGE_CASE_IDS
    assert {i: row.component_id for i, row in rows_by_id.items() if row.n_links} == {
        4: 4,
        5: 4,
    }
    assert [rows_by_id[i].n_shingles for i in (1, 2, 3, 2**62)] == [0, 0, 0, 1]
