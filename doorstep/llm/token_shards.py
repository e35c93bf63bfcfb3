"""Store a tokenised corpus as wavelet matrices, one compressed file per shard.

The files hold the token ids of all documents in ascending ``doc_id`` order. Each shard supports
access (the token at a position), rank (a token's count) and select (a token's positions) without
decoding the full sequence.

A file consists of the magic bytes ``DSWM1``, the section count, the section sizes, and the sections
as checksummed Zstandard frames; integers are little-endian. The sections are the shard's alphabet
(distinct 32-bit token ids, most frequent first), its document ids and offsets (64-bit), and the bit
planes. Tokens are dictionary-encoded as indices into the alphabet, which needs fewer planes and
makes the high-order planes compressible.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from doorstep.llm import task_files
from doorstep.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    slice_batches,
    split_ranges_by_size,
)
from doorstep.llm.steps import (
    compute_range_boundaries,
    range_partition_and_sort,
    checkpoint_and_clean_shuffle,
    texts_by_id,
)
from doorstep.llm.tokenizing import END_ID, Encoder, Vocabulary
from doorstep.llm.wavelet import BitPlane, WaveletMatrix
from doorstep.operators.ranking import running_totals
from doorstep.sources.schemas import to_ddl

SHARD_TOKENS = 2**24

_MAGIC = b"DSWM1"
# Each task receives about this many bytes of text per token of shard capacity.
_TEXT_BYTES_PER_TOKEN = 2
_BATCH_TOKENS = 2**20
_STRIPE_SIZE = 2**20
_MANIFEST_SCHEMA = pa.schema(
    {
        "id_range": pa.int32(),
        "part": pa.int32(),
        "file": pa.string(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
        "n_bytes": pa.int64(),
    }
)


@dataclass(frozen=True)
class Shard:
    """An in-memory shard. Document ``doc_ids[i]`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    alphabet: np.ndarray
    doc_ids: np.ndarray
    bounds: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def build(
        cls, doc_ids: np.ndarray, lengths: np.ndarray, token_chunks: list[np.ndarray]
    ) -> "Shard":
        """Build a shard from document ids, their token counts, and chunks of their token ids."""
        vocab_size = max(int(chunk.max()) for chunk in token_chunks) + 1
        counts = sum(np.bincount(chunk, minlength=vocab_size) for chunk in token_chunks)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(vocab_size, np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = np.concatenate([token_to_symbol[chunk] for chunk in token_chunks])
        matrix = WaveletMatrix.build(symbols, len(alphabet))
        return cls(alphabet.astype("<u4"), doc_ids, sizes_to_offsets(lengths), matrix)

    def to_bytes(self) -> bytes:
        sections = [
            self.alphabet,
            self.doc_ids.astype("<i8"),
            self.bounds.astype("<i8"),
        ]
        sections += [plane.words for plane in self.matrix.planes]
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        frames = [compressor.compress(section.tobytes()) for section in sections]
        header = struct.pack(f"<B{len(frames)}Q", len(frames), *map(len, frames))
        return b"".join([_MAGIC, header, *frames])

    @classmethod
    def read(cls, uri: str) -> "Shard":
        with task_files.open_input_file(uri) as file:
            if file.read(len(_MAGIC)) != _MAGIC:
                raise ValueError(f"{uri} is no token shard")
            (n_sections,) = file.read(1)
            sizes = struct.unpack(f"<{n_sections}Q", file.read(8 * n_sections))
            alphabet, doc_ids, offsets, *planes = [
                zstandard.decompress(file.read(n)) for n in sizes
            ]
        offsets = np.frombuffer(offsets, "<i8")
        matrix = WaveletMatrix(
            [BitPlane(np.frombuffer(p, "<u8"), int(offsets[-1])) for p in planes]
        )
        return cls(
            np.frombuffer(alphabet, "<u4"),
            np.frombuffer(doc_ids, "<i8"),
            offsets,
            matrix,
        )

    def counts(self, token_ids: Sequence[int] | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols and counts of the given tokens (all if None) found in this shard."""
        requested_ids = self.alphabet if token_ids is None else token_ids
        symbols = np.flatnonzero(np.isin(self.alphabet, requested_ids))
        return symbols, self.matrix.rank(
            symbols, np.full(len(symbols), self.matrix.length)
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenise every text, append ``end_id``, and commit the shards to a new folder.

    A null or empty text encodes to just ``end_id``. Documents are never split, so a shard exceeds
    ``shard_tokens`` only if it holds a single document. The output is deterministic.
    """
    if not 0 < shard_tokens < 2**32:
        raise ValueError("shard_tokens must be positive and below 2**32")
    spark = docs.sparkSession
    texts_df = texts_by_id(docs)
    vocabulary = Vocabulary.load(spark, tokenizer_path, end_id)
    uri = task_files.resolve_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _build_shards(batches, vocabulary.encoder(), shard_tokens)
        for part, (id_range, shard) in enumerate(shards):
            file_name = f"tokens-{id_range:06d}-{part:04d}.wm"
            with task_files.created(uri, file_name) as file:
                n_bytes = file.write(shard.to_bytes())
            row = [
                id_range,
                part,
                file_name,
                len(shard.doc_ids),
                shard.matrix.length,
                n_bytes,
            ]
            yield pa.record_batch([[value] for value in row], _MANIFEST_SCHEMA)

    sizes_df = checkpoint_and_clean_shuffle(
        texts_df.selectExpr("doc_id", "octet_length(text) + 8L AS n_bytes")
    )
    boundaries = compute_range_boundaries(
        sizes_df, "doc_id", "n_bytes", _TEXT_BYTES_PER_TOKEN * shard_tokens
    )
    sorted_df = range_partition_and_sort(
        texts_df.withColumn("text", make_valid_utf8("text")), "doc_id", boundaries
    )
    task_files.commit_files(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
        folder,
    )


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest with a ``start`` column holding each shard's global token offset."""
    manifest = task_files.read_manifest(spark, folder)
    keyed_df = manifest.withColumn(
        "place", expr("shiftleft(bigint(id_range), 31) + part")
    )
    return checkpoint_and_clean_shuffle(
        running_totals(
            keyed_df.withColumn("corpus", lit(0)), ["corpus"], "place", ["n_tokens"]
        )
        .withColumn("start", expr("n_tokens_running - n_tokens"))
        .select(*manifest.columns, "start")
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

    def decode_shard(shard: Shard, shard_start: int) -> Iterator[list]:
        symbols = shard.matrix.unpack()
        lengths = np.diff(shard.bounds)
        for start, stop in split_ranges_by_size(lengths, _BATCH_TOKENS):
            offsets = shard.bounds[start : stop + 1]
            ids = shard.alphabet.take(symbols[offsets[0] : offsets[-1]])
            packed_ids = to_binary_array(ids, offsets - offsets[0])
            yield [
                shard.doc_ids[start:stop],
                shard_start + offsets[:-1],
                lengths[start:stop],
                packed_ids,
            ]

    schema = {"doc_id": "long", "start": "long", "n_tokens": "long", "ids": "binary"}
    return _map_shards(spark, folder, decode_shard, schema)


def count_tokens(
    spark: SparkSession, folder: str, token_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return ``token_id`` and count ``n`` for the given tokens (default: all) using rank queries.

    Tokens that do not occur in the corpus are omitted.
    """

    def count_in_shard(shard: Shard, shard_start: int) -> Iterator[list]:
        symbols, counts = shard.counts(token_ids)
        yield [shard.alphabet[symbols].astype(np.int64), counts]

    counts_df = _map_shards(
        spark, folder, count_in_shard, {"token_id": "long", "n": "long"}
    )
    return counts_df.groupBy("token_id").agg(F.sum("n").alias("n"))


def find_tokens(
    spark: SparkSession, folder: str, token_ids: Sequence[int]
) -> DataFrame:
    """Find every occurrence of the given tokens using select queries.

    Returns ``token_id``, ``position``, ``doc_id`` and ``offset`` for each occurrence.
    """

    def find_in_shard(shard: Shard, shard_start: int) -> Iterator[list]:
        for symbol, count in zip(*shard.counts(token_ids)):
            for first_rank in range(0, count, _BATCH_TOKENS):
                ranks = np.arange(first_rank, min(first_rank + _BATCH_TOKENS, count))
                positions = shard.matrix.select(int(symbol), ranks)
                doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
                tokens = np.full(len(positions), shard.alphabet[symbol], np.int64)
                yield [
                    tokens,
                    shard_start + positions,
                    shard.doc_ids[doc_indices],
                    positions - shard.bounds[doc_indices],
                ]

    schema = dict.fromkeys(["token_id", "position", "doc_id", "offset"], "long")
    return _map_shards(spark, folder, find_in_shard, schema)


def lookup_tokens(positions_df: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct ``position``, dropping out-of-range positions."""

    def lookup_in_stripe(group: pa.Table) -> pa.Table:
        shard = Shard.read(group["uri"][0].as_py())
        positions = group["position"].to_numpy()
        symbols = shard.matrix.access(positions - group["start"][0].as_py())
        return pa.table(
            {
                "position": positions,
                "token_id": shard.alphabet[symbols].astype(np.int64),
            }
        )

    stripes_expr = f"explode(sequence(start DIV {_STRIPE_SIZE}, (start + n_tokens - 1) DIV {_STRIPE_SIZE}))"
    shards_df = list_shards(positions_df.sparkSession, folder).withColumn(
        "stripe", expr(stripes_expr)
    )
    return (
        positions_df.selectExpr(
            "bigint(position) AS position", f"position DIV {_STRIPE_SIZE} AS stripe"
        )
        .distinct()
        .join(shards_df, "stripe")
        .where("position >= start AND position < start + n_tokens")
        .select("position", "stripe", "start", "uri")
        .groupBy("start", "stripe")
        .applyInArrow(lookup_in_stripe, "position long, token_id long")
    )


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[tuple[int, Shard]]:
    """Greedily pack one partition's documents into shards without splitting any document."""
    doc_ids = []
    lengths = []
    token_chunks = []
    n_buffered = 0
    for batch in slice_batches(batches, "text"):
        id_range = batch["id_range"][0].as_py()
        ids, offsets = encoder.encode(batch["text"])
        ids = ids.astype(np.min_scalar_type(ids.max()))
        start = 0
        while start < len(batch):
            stop = (
                np.searchsorted(
                    offsets, offsets[start] + shard_tokens - n_buffered, "right"
                )
                - 1
            )
            if stop <= start and n_buffered:
                yield id_range, Shard.build(
                    np.concatenate(doc_ids), np.concatenate(lengths), token_chunks
                )
                doc_ids = []
                lengths = []
                token_chunks = []
                n_buffered = 0
                continue
            stop = max(stop, start + 1)
            doc_ids.append(batch["doc_id"].to_numpy()[start:stop].copy())
            lengths.append(np.diff(offsets[start : stop + 1]))
            token_chunks.append(ids[offsets[start] : offsets[stop]])
            n_buffered = n_buffered + len(token_chunks[-1])
            start = stop
    if n_buffered:
        yield id_range, Shard.build(
            np.concatenate(doc_ids), np.concatenate(lengths), token_chunks
        )


def _map_shards(
    spark: SparkSession,
    folder: str,
    shard_fn: Callable[[Shard, int], Iterator[list]],
    schema: dict[str, str],
) -> DataFrame:
    """Apply ``shard_fn(shard, shard_start)``, which yields lists of column arrays, to every shard."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for arrays in shard_fn(Shard.read(row["uri"]), row["start"]):
                    yield pa.record_batch(arrays, list(schema))

    return task_files.repartition_by_id_range(list_shards(spark, folder)).mapInArrow(
        map_partition, to_ddl(schema)
    )
