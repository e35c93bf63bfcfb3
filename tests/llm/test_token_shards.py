import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries, token_shards
from doorstep.llm.tokenizing import Encoder
from doorstep.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    create_documents_df,
    read_file_contents,
    create_edge_case_documents,
    reference_token_ids,
    generate_text,
    get_tokenizer_path,
)
from tests.support import collect_by_key, collect_tuples

# Synthetic fragments that exercise edge cases in word-by-word tokenization.
EDGE_CASE_FRAGMENTS = [
    *"aZJHIéÉÀàÞ×÷ßíΣİ#.,!?' \t\n\x0b\x1c\x85\xa0\x00097<|>中😀",
    *["̌", "̱", "̇", "̸", "᷀", "'s", "'LL", "word", "</w>"],
    *["<|endoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = np.random.default_rng(0)
    samples = (
        rng.integers(len(EDGE_CASE_FRAGMENTS), size=n % 14) for n in range(6_000)
    )
    texts = [
        None,
        "x" * 5_000,
        *("".join(EDGE_CASE_FRAGMENTS[n] for n in sample) for sample in samples),
    ]
    texts += [generate_text(300, 0, lang).title() for lang in ("en", "de", "fr")]
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    for batch in (texts[:3_000], texts[1_000:], [""]):
        token_ids, offsets = encoder.encode(pa.array(batch))
        assert [
            tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])
        ] == reference_token_ids(batch, name)


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from([1, 2, 63, 64, 65, 1000, 70_000]),
    st.integers(1, 700),
    st.integers(0, 99),
)
def test_wavelet_matrix_access_rank_and_select_match_numpy(length, n_symbols, seed):
    rng = np.random.default_rng(seed)
    symbols = rng.integers(n_symbols, size=length).astype(np.uint16)
    matrix = WaveletMatrix.build(symbols, n_symbols)
    positions = rng.integers(length, size=20)
    assert np.array_equal(matrix.unpack(), symbols)
    assert np.array_equal(matrix.access(positions), symbols[positions])
    for position in positions[:3]:
        occurrences = np.flatnonzero(symbols == symbols[position])
        stops = np.array([0, position, length])
        ranks = matrix.rank(np.full(3, symbols[position]), stops)
        assert np.array_equal(ranks, np.searchsorted(occurrences, stops))
        assert np.array_equal(
            matrix.select(int(symbols[position]), np.arange(len(occurrences))),
            occurrences,
        )


@pytest.fixture(scope="module")
def texts():
    return {
        (n * 37) % 101 - 20: generate_text(900 if n == 5 else n, n) for n in range(60)
    }


@pytest.fixture(scope="module")
def stream(texts):
    """Return the expected token stream as ordered (token_id, doc_id, offset) tuples."""
    tokenized_docs = zip(
        sorted(texts), reference_token_ids(texts[doc_id] for doc_id in sorted(texts))
    )
    return [
        (token, doc_id, offset)
        for doc_id, tokens in tokenized_docs
        for offset, token in enumerate(tokens)
    ]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens") / "a folder")
    token_shards.write_token_shards(
        create_documents_df(spark, texts.items()), output_dir, shard_tokens=700
    )
    return output_dir


def test_round_trip_preserves_all_tokens_in_order(spark, folder, stream):
    rows = sorted(token_shards.read_documents(spark, folder).collect())
    token_ids = np.frombuffer(b"".join(row.ids for row in rows), "<u4")
    assert token_ids.tolist() == [token for token, _, _ in stream]
    assert all(stream[row.start][1:] == (row.doc_id, 0) for row in rows)
    shards = token_shards.list_shards(spark, folder).collect()
    assert len({shard.id_range for shard in shards}) > 3
    assert all(shard.n_tokens <= 700 or shard.n_docs == 1 for shard in shards)


def test_lookup_count_and_find_tokens(spark, folder, stream):
    positions_df = spark.range(-3, len(stream) + 3).toDF("position")
    tokens_df = token_shards.lookup_tokens(positions_df.union(positions_df), folder)
    assert sorted(collect_tuples(tokens_df)) == [
        (position, t[0]) for position, t in enumerate(stream)
    ]
    counts = Counter(token for token, _, _ in stream)
    assert dict(collect_tuples(token_shards.count_tokens(spark, folder))) == counts
    target_ids = [1, stream[10][0], 49_000]
    expected = [
        (t[0], position, *t[1:])
        for position, t in enumerate(stream)
        if t[0] in target_ids
    ]
    assert sorted(
        collect_tuples(token_shards.find_tokens(spark, folder, target_ids))
    ) == sorted(expected)


def test_shard_files_are_independent_of_partitioning(spark, texts, folder, tmp_path):
    repartitioned_df = create_documents_df(spark, texts.items()).repartition(3)
    token_shards.write_token_shards(repartitioned_df, str(tmp_path), shard_tokens=700)
    assert read_file_contents(tmp_path, "*.wm") == read_file_contents(folder, "*.wm")


def test_query_matches_reference_tokenizer(spark, tiny_dir):
    doc_ids, texts = zip(
        *sorted(
            collect_tuples(queries.read_corpus_table(spark, tiny_dir), "doc_id", "text")
        )
    )
    token_arrays = [np.array(tokens, "<u4") for tokens in reference_token_ids(texts)]
    starts = np.cumsum([0, *map(len, token_arrays)])
    expected = [
        (i, start, len(tokens), zlib.crc32(tokens))
        for i, start, tokens in zip(doc_ids, starts, token_arrays)
    ]
    assert sorted(collect_tuples(queries.token_shards(spark, tiny_dir))) == expected


def test_edge_case_documents_and_empty_input(spark, tmp_path):
    token_shards.write_token_shards(
        create_edge_case_documents(spark), f"{tmp_path}/odd"
    )
    rows_by_id = collect_by_key(
        token_shards.read_documents(spark, f"{tmp_path}/odd"), "doc_id"
    )
    assert set(rows_by_id) == EDGE_CASE_IDS
    assert [rows_by_id[i].n_tokens for i in (1, 2, 3)] == [1, 1, 1]
    token_shards.write_token_shards(create_documents_df(spark, []), f"{tmp_path}/none")
    assert token_shards.read_documents(spark, f"{tmp_path}/none").count() == 0
