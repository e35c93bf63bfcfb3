"""Exact deduplication using polynomial fingerprints, verified by byte-wise comparison.

The fingerprint of the bytes ``t`` is ``sum(t[i] * base**i) mod p``, computed for two bases. A chunk
at byte offset ``s`` contributes its own fingerprint times ``base**s``, so the chunks of a very
large text can be hashed in separate tasks and combined with a sum.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, octet_length

from doorstep.llm.batches import (
    to_binary_array,
    is_ascii_upper,
    to_lowercase,
    slice_batches,
    to_byte_buffer,
    split_text_ranges,
)
from doorstep.llm.steps import join_salted, checkpoint_and_clean_shuffle, texts_by_id
from doorstep.operators.frames import broadcast_if_small, union_all

CHUNK_BYTES = 2**16
MODULUS = 2**31 - 1
# Two primitive roots of the modulus.
HASH_BASES = (742_938_285, 950_706_376)

# Up to this chunk size, the dot product of bytes and powers fits in 63 bits.
_MAX_CHUNK_BYTES = 2**24
_FINGERPRINT_COLUMNS = ["n_bytes", "first_hash", "second_hash"]


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document.

    Texts are duplicates if they are identical after lowercasing A-Z; null and empty texts are
    treated as equal. The largest id in each group is kept. Every candidate duplicate is compared
    chunk by chunk with its group's kept document. Hash collisions are regrouped and checked again,
    so the result is exact for any ``modulus``.
    """
    texts = texts_by_id(docs)
    fingerprints = pending = checkpoint_and_clean_shuffle(
        compute_fingerprints(texts, chunk_bytes, modulus)
    )
    confirmed = [fingerprints.limit(0).selectExpr("doc_id", "doc_id AS keep_id")]
    while not pending.isEmpty():
        candidates = checkpoint_and_clean_shuffle(_find_duplicate_candidates(pending))
        mismatches = _find_mismatched_chunks(texts, candidates, chunk_bytes)
        pending = checkpoint_and_clean_shuffle(
            candidates.join(mismatches, "doc_id", "left_semi")
        )
        confirmed.append(
            candidates.join(pending, "doc_id", "left_anti").select("doc_id", "keep_id")
        )

    duplicates = checkpoint_and_clean_shuffle(union_all(confirmed))
    group_sizes = checkpoint_and_clean_shuffle(
        duplicates.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    )
    return (
        fingerprints.select("doc_id")
        .join(
            join_salted(
                duplicates, group_sizes, ["keep_id"], "group_size", by="doc_id"
            ),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id",
            "ifnull(keep_id, doc_id) AS keep_id",
            "ifnull(group_size, 1) AS group_size",
            "ifnull(keep_id = doc_id, true) AS kept",
        )
    )


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Return each normalised text's byte length and two hashes, independent of ``chunk_bytes``."""
    if not (0 < chunk_bytes <= _MAX_CHUNK_BYTES and 1 < modulus <= MODULUS):
        raise ValueError(
            "chunk_bytes must be from 1 to 2**24, and modulus from 2 to 2**31 - 1"
        )

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _base_powers(chunk_bytes, modulus)
        for batch in slice_batches(batches, "chunk"):
            data, offsets = to_byte_buffer(batch["chunk"])
            chunks = np.split(to_lowercase(data, is_ascii_upper(data)), offsets[1:-1])
            hashes = (
                np.array([powers[:, : len(chunk)] @ chunk for chunk in chunks])
                % modulus
            )
            starts = batch["start"].to_numpy()
            for row in np.flatnonzero(starts):
                hashes[row] *= [
                    pow(base, int(starts[row]), modulus) for base in HASH_BASES
                ]
            columns = [batch["doc_id"], np.diff(offsets), *(hashes % modulus).T]
            yield pa.record_batch(columns, ["doc_id", *_FINGERPRINT_COLUMNS])

    is_long = octet_length("text") > chunk_bytes
    schema = "doc_id long, n_bytes long, first_hash long, second_hash long"
    short_fingerprints = _explode_chunks(
        texts.filter(~is_long), chunk_bytes
    ).mapInArrow(hash_chunks, schema)
    long_fingerprints = (
        _explode_chunks(texts.filter(is_long), chunk_bytes)
        .repartition("doc_id", "start")
        .mapInArrow(hash_chunks, schema)
        .groupBy("doc_id")
        .agg(
            F.sum("n_bytes"),
            F.sum("first_hash") % modulus,
            F.sum("second_hash") % modulus,
        )
    )
    return short_fingerprints.union(long_fingerprints)


def normalise_text(text: Column) -> Column:
    """Return the UTF-8 bytes of a text or chunk with A-Z lowercased. Nulls become empty bytes."""

    @arrow_udf("binary")
    def lower_ascii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in split_text_ranges(texts):
                data, offsets = to_byte_buffer(texts[start:stop])
                yield to_binary_array(to_lowercase(data, is_ascii_upper(data)), offsets)

    return lower_ascii(text)


def _base_powers(count: int, modulus: int) -> np.ndarray:
    """Return at least ``count`` modular powers of each hash base, starting at exponent 0."""
    powers = np.ones((len(HASH_BASES), 1), np.int64)
    while (n_powers := powers.shape[1]) < count:
        multiplier = np.array([[pow(base, n_powers, modulus)] for base in HASH_BASES])
        powers = np.hstack([powers, powers * multiplier % modulus])
    return powers


def _explode_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into ``start`` and ``chunk`` rows. An empty text yields one empty chunk."""
    starts_expr = f"sequence(0, greatest(length(text) - 1, 0), {chunk_bytes})"
    return (
        texts.withColumn("text", col("text").cast("binary"))
        .withColumn("start", explode(expr(starts_expr)))
        .withColumn("chunk", expr(f"substring(text, start + 1, {chunk_bytes})"))
        .drop("text")
    )


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return documents that share a fingerprint, with their group's largest id as ``keep_id``."""
    groups = (
        fingerprints.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n_claims"))
        .filter("n_claims > 1")
    )
    members = fingerprints.select("doc_id", *_FINGERPRINT_COLUMNS)
    return join_salted(
        members,
        checkpoint_and_clean_shuffle(groups),
        _FINGERPRINT_COLUMNS,
        "n_claims",
        by="doc_id",
    )


def _find_mismatched_chunks(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return a ``doc_id`` row per chunk that differs from the same chunk of the kept document."""
    candidate_texts = texts.join(
        broadcast_if_small(candidates.drop(*_FINGERPRINT_COLUMNS)), "doc_id"
    )
    chunks = checkpoint_and_clean_shuffle(
        _explode_chunks(candidate_texts, chunk_bytes).withColumn(
            "chunk", normalise_text(col("chunk"))
        )
    )
    candidate_chunks = chunks.filter("doc_id != keep_id").drop("n_claims")
    kept_chunks = chunks.filter("doc_id = keep_id").selectExpr(
        "keep_id", "start", "n_claims", "chunk AS kept_chunk"
    )
    chunk_pairs = join_salted(
        candidate_chunks, kept_chunks, ["keep_id", "start"], "n_claims", by="doc_id"
    )
    return chunk_pairs.filter("chunk != kept_chunk").select("doc_id")
