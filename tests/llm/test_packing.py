import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries
from doorstep.llm.bin_slack import compute_bin_patterns
from doorstep.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents,
    reference_token_ids,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_tuples


def validate_sequence_lengths(pieces, capacity):
    """Assert that no sequence has gaps, overlaps or exceeds ``capacity``; return their lengths."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_each_bin_has_minimum_slack_for_remaining_items(lengths):
    remaining = Counter(lengths)
    for pattern, n_bins in compute_bin_patterns(dict(remaining), 30):
        for _ in range(n_bins):
            subset_sums = {0}
            for length in remaining.elements():
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert pattern <= remaining and sum(pattern.elements()) == max(subset_sums)
            remaining -= pattern
    assert not remaining


def test_query_splits_only_long_documents_and_packs_near_optimally(spark, small_dir):
    doc_ids, texts = zip(
        *collect_tuples(queries.read_corpus_table(spark, small_dir), "doc_id", "text")
    )
    expected = [
        (doc_id, start // 4096, start, len(piece), zlib.crc32(np.array(piece, "<u4")))
        for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts))
        for start in range(0, len(token_ids), 4096)
        for piece in [token_ids[start : start + 4096]]
    ]
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = validate_sequence_lengths(pieces, 4096)
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    packed_rows = pack_pieces(add_conflicting_columns(pieces), 50).collect()
    lengths = validate_sequence_lengths(packed_rows, 50)
    assert len(packed_rows) == 3_000 and len(lengths) <= 1.02 * sum(lengths) / 50
    repartitioned_rows = collect_tuples(
        pack_pieces(add_conflicting_columns(pieces.repartition(5)), 50)
    )
    assert sorted(repartitioned_rows) == sorted(map(tuple, packed_rows))


def test_sequences_contain_token_ids_of_their_pieces(spark):
    docs = create_documents_df(spark, [(n, generate_text(n, n)) for n in range(40)])
    packed_df = pack_pieces(split_into_pieces(docs, 32), 32)
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id")
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
        assert len(sequence.ids) == 4 * sequence.n_tokens


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(spark.range(9, 12).toDF("length"), 10)


def test_packs_all_edge_case_documents(spark):
    pieces = queries.packing_layout(create_edge_case_documents(spark)).collect()
    texts = [
        text for (text,) in collect_tuples(create_edge_case_documents(spark), "text")
    ]
    assert sum(validate_sequence_lengths(pieces, 4096)) == sum(
        map(len, reference_token_ids(texts))
    )
