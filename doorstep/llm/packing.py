"""Packing of tokenised documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bins are planned from a corpus-wide length histogram
of at most ``capacity`` rows. Spark then assigns row numbers within each length, and a piece's row
number determines its placement. Planning globally avoids underfilled sequences in each partition.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from doorstep.llm.batches import to_binary_array, split_into_chunks, slice_batches
from doorstep.llm.bin_slack import compute_bin_patterns
from doorstep.llm.steps import add_group_row_number, checkpoint_and_clean_shuffle
from doorstep.llm.tokenizing import END_ID, Vocabulary
from doorstep.operators.frames import collect_at_most, create_local_df

SEQUENCE_TOKENS = 4096

_PLACEMENT_COLUMNS = dict.fromkeys(
    [
        "length",
        "first_number",
        "n_seats",
        "first_sequence",
        "per_sequence",
        "first_offset",
    ],
    "long",
)


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each document and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).
    ``end_id`` is appended to each document's token IDs, so a null or empty text yields one token.
    Only documents longer than ``capacity`` are split.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text"):
            encoder = encoder or vocabulary.encoder()
            token_ids, offsets = encoder.encode(batch["text"])
            row_indices, piece_indices = split_into_chunks(np.diff(offsets), capacity)
            offsets = np.append(
                offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(offsets),
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), offsets
                    ),
                }
            )

    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0, fullest first, and have no gaps. Pieces of equal length are
    placed in row-hash order, so the result does not depend on partitioning.
    """
    length = col("length").cast("long").alias("length")
    rows_df = checkpoint_and_clean_shuffle(
        pieces.select(length, struct("*").alias("row"))
    )
    length_counts = dict(
        collect_at_most(
            rows_df.groupBy("length").count(), capacity, "different lengths"
        )
    )
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"every length must be from 1 to {capacity}")

    placements_df = create_local_df(
        pieces.sparkSession,
        _iter_placements(length_counts, capacity),
        _PLACEMENT_COLUMNS,
    )
    packed_row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + seat DIV per_sequence"))
        .withField("offset", expr("first_offset + seat % per_sequence * length"))
    )
    return (
        add_group_row_number(rows_df, "length", xxhash64("row"))
        .join(broadcast(placements_df), "length")
        .withColumn("seat", expr("number - first_number"))
        .filter("seat >= 0 AND seat < n_seats")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into sequences with ``n_tokens``, ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _iter_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PLACEMENT_COLUMNS`` row for each length in each bin pattern.

    Every pattern consumes more than half of the remaining pieces of some length, so the table size
    is bounded by the capacity, up to a factor logarithmic in the counts.
    """
    placed_counts, first_sequence = Counter(), 0
    for pattern, n_bins in compute_bin_patterns(length_counts, capacity):
        offset = 0
        for length, pieces_per_bin in sorted(pattern.items(), reverse=True):
            yield length, placed_counts[
                length
            ], n_bins * pieces_per_bin, first_sequence, pieces_per_bin, offset
            placed_counts[length] += n_bins * pieces_per_bin
            offset += length * pieces_per_bin
        first_sequence += n_bins
