"""Exact Jaccard similarity self-join, computed as a blocked sparse matrix product.

If ``A`` is the binary document-by-n-gram matrix, ``A @ A.T`` holds all pairwise overlaps. Most
pairs can be pruned by size alone: at threshold ``t``, a document with ``n`` n-grams can have at
most ``(1 - t) * n`` that are missing from a matching document. This bound is called its *slack*.

1. Drop rows with more unique n-grams than their slack, since they cannot match any other row.
2. Deduplicate identical rows, keeping a count of the copies.
3. Apply prefix filtering: two rows can match only if they share one of their ``slack + 1`` rarest
   n-grams. Candidate rows are grouped into blocks of bounded size, and only pairs of blocks that
   share such an n-gram are multiplied.
4. For each pair of blocks (a *tile*), accumulate overlaps over column panels and prune pairs that
   can no longer reach the minimum overlap for their sizes. A tile emits one row per document
   rather than one per pair.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    log,
    row_number,
    size,
    struct,
)

from doorstep.llm.batches import sizes_to_offsets, slice_batches
from doorstep.llm.components import (
    LINK_SUMMARY_SCHEMA,
    merge_link_summaries,
    summarise_links,
)
from doorstep.llm.shingles import compute_shingle_sets
from doorstep.llm.steps import (
    join_salted,
    checkpoint_and_clean_shuffle,
    texts_by_id,
    semi_join_ids,
)

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
BLOCK_ROWS = 128

_BLOCK_ENTRIES = 500_000
_PANEL_COLUMNS = 2048


def jaccard_join(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every document.

    Two documents are linked if their word n-gram sets have a Jaccard similarity of at least
    ``threshold``, evaluated in integer arithmetic. ``n_links`` counts the other directly linked
    documents, including duplicates, and ``component_id`` is the smallest id in the connected
    component. A text without words has no n-grams and no links. N-grams are compared by their
    64-bit hashes.
    """
    if n_words < 1 or block_rows < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n_words and block_rows must be positive, and threshold in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = texts_by_id(docs)

    ngram_counts = checkpoint_and_clean_shuffle(
        _count_unique_ngrams(texts, n_words, min_similarity)
    )
    candidates = ngram_counts.filter(
        (col("n_shingles") > 0) & (col("n_own") <= _max_unshared_ngrams(min_similarity))
    )
    shingle_sets, doc_digests = _deduplicate_shingle_sets(
        _build_shingle_rows(semi_join_ids(texts, candidates), n_words)
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, min_similarity)

    tiles = shingle_sets.join(
        _assign_tiles(
            _find_shared_prefixes(shingle_sets, min_similarity),
            min_similarity,
            block_rows,
        ),
        "node",
    )
    links = merge_link_summaries(
        tiles.groupBy("tile").applyInArrow(find_links, LINK_SUMMARY_SCHEMA)
    )
    digest_links = checkpoint_and_clean_shuffle(
        shingle_sets.join(links, "node", "left").selectExpr(
            "digest",
            "copies",
            "ifnull(component_id, node) AS component_id",
            "ifnull(n_links, 0) + copies - 1 AS n_links",
        )
    )
    doc_links = join_salted(
        doc_digests, digest_links, ["digest"], "copies", by="doc_id"
    )
    return ngram_counts.join(doc_links, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "ifnull(component_id, doc_id) AS component_id",
        "ifnull(n_links, 0) AS n_links",
    )


def _max_unshared_ngrams(min_similarity: Fraction) -> Column:
    return expr(
        f"n_shingles * {min_similarity.denominator - min_similarity.numerator}L DIV {min_similarity.denominator}"
    )


def _count_unique_ngrams(
    texts: DataFrame, n_words: int, min_similarity: Fraction
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``n_own``, a lower bound on n-grams unique to it.

    Only n-grams in a hash range sized to cover twice the slack are counted. This is enough to prune
    a typical document at a fraction of the shuffle cost; any that is not pruned stays a candidate.
    """
    max_hash = min(int(2 * (1 - min_similarity) * 2**64) - 2**63, 2**63 - 1)

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["doc_id", "ngram", "n_shingles"]
        for batch in slice_batches(batches, "text"):
            doc_ids, shingle_sets = batch["doc_id"].to_numpy(), compute_shingle_sets(
                batch["text"], n_words
            )
            sizes, ngrams = np.array(
                [len(ngrams) for ngrams in shingle_sets]
            ), np.concatenate(shingle_sets)
            sample_idx = np.flatnonzero(ngrams <= max_hash)
            null_sizes = pa.nulls(len(sample_idx), pa.int64())
            yield pa.record_batch(
                [doc_ids.repeat(sizes)[sample_idx], ngrams[sample_idx], null_sizes],
                column_names,
            )
            # Carry the set size through the shuffle as a sentinel row with a unique grouping key.
            yield pa.record_batch([doc_ids, doc_ids, sizes], column_names)

    return (
        texts.mapInArrow(sample_ngrams, "doc_id long, ngram long, n_shingles long")
        .groupBy("ngram", "n_shingles")
        .agg(count("*").alias("n_docs"), F.min("doc_id").alias("doc_id"))
        .filter("n_docs = 1")
        .groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"), (count("*") - 1).alias("n_own"))
    )


def _build_shingle_rows(texts: DataFrame, n_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = compute_shingle_sets(batch["text"], n_words)
            offsets = sizes_to_offsets([len(ngrams) for ngrams in shingle_sets]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [
                        xxhash.xxh3_128_digest(ngrams.tobytes())
                        for ngrams in shingle_sets
                    ],
                    "ngrams": pa.ListArray.from_arrays(
                        offsets, np.concatenate(shingle_sets)
                    ),
                }
            )

    return checkpoint_and_clean_shuffle(
        texts.mapInArrow(
            shingle_batches, "doc_id long, digest binary, ngrams array<long>"
        )
    )


def _deduplicate_shingle_sets(shingle_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets (``node`` is the smallest id) and each document's set digest."""
    distinct_sets = shingle_rows.groupBy("digest").agg(
        F.min("doc_id").alias("node"),
        count("*").alias("copies"),
        first("ngrams").alias("ngrams"),
    )
    sets_with_size = distinct_sets.withColumn("n_shingles", size("ngrams"))
    return checkpoint_and_clean_shuffle(sets_with_size), shingle_rows.select(
        "doc_id", "digest"
    )


def _find_shared_prefixes(
    shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return those of each set's ``slack + 1`` rarest n-grams that also occur in another set."""
    node_ngrams = shingle_sets.select(
        "node", "n_shingles", explode("ngrams").alias("ngram")
    )
    shared_ngrams = checkpoint_and_clean_shuffle(
        node_ngrams.groupBy("ngram").count().filter("count > 1")
    )
    # Rank by descending frequency so that unique n-grams, dropped by the join, implicitly rank last.
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "ngram")
    )
    return checkpoint_and_clean_shuffle(
        join_salted(node_ngrams, shared_ngrams, ["ngram"], "count", by="node")
        .withColumn("place", frequency_rank)
        .filter(
            col("place") >= col("n_shingles") - _max_unshared_ngrams(min_similarity)
        )
        .select("node", "n_shingles", "ngram")
    )


def _assign_tiles(
    prefixes: DataFrame, min_similarity: Fraction, block_rows: int
) -> DataFrame:
    """Map each ``node`` to every ``tile`` (pair of blocks) it belongs to, and to its side in each.

    Each anchor's rows are assigned to the cluster (``crowd``) of its largest neighbour, usually the
    anchor itself. Otherwise every outlying near-duplicate would form its own block and need its own
    replica of the whole cluster. Each cluster is hash-partitioned into blocks, with the number of
    blocks determined by its row count and total n-gram count.
    """
    node_anchors, anchor_stats, neighbours = _assign_anchors(prefixes, min_similarity)
    cluster_id = F.max(struct("n_other", "other"))["other"].alias("crowd")
    anchor_clusters = anchor_stats.join(
        neighbours.groupBy("anchor").agg(cluster_id), "anchor"
    )
    n_blocks = ceil(
        greatest(F.sum("n") / block_rows, F.sum("n_entries") / _BLOCK_ENTRIES)
    )
    block_layout = checkpoint_and_clean_shuffle(
        anchor_clusters.join(
            anchor_clusters.groupBy("crowd").agg(n_blocks.alias("n_blocks")), "crowd"
        )
    )

    node_blocks = join_salted(
        node_anchors, block_layout, ["anchor"], "n", by="node"
    ).selectExpr("node", "array(crowd, pmod(xxhash64(node), n_blocks)) AS block")
    tiles = (
        neighbours.join(block_layout, "anchor")
        .join(
            block_layout.selectExpr(
                "anchor AS other", "struct(crowd, n_blocks) AS facing"
            ),
            "other",
        )
        .select("crowd", "n_blocks", "facing")
        .distinct()
        .withColumn("block", _explode_blocks("crowd", "n_blocks"))
        .withColumn("other_block", _explode_blocks("facing.crowd", "facing.n_blocks"))
        .selectExpr("block", "sort_array(array(block, other_block)) AS tile")
    )
    return node_blocks.join(tiles, "block").selectExpr(
        "node", "tile", "block = tile[0] AS is_left", "block = tile[1] AS is_right"
    )


def _assign_anchors(
    prefixes: DataFrame, min_similarity: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each node's anchor, per-anchor size statistics, and the candidate anchor pairs.

    A node's anchor is the smallest node in the longest posting list of its prefix n-grams, with
    lengths compared by order of magnitude. Near-duplicates therefore tend to share an anchor, and
    a long posting list spans few anchors.
    """
    ngram_stats = prefixes.groupBy("ngram").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    shared_prefixes = checkpoint_and_clean_shuffle(
        join_salted(
            prefixes,
            checkpoint_and_clean_shuffle(ngram_stats.filter("n > 1")),
            ["ngram"],
            "n",
            by="node",
        )
    )
    anchor = F.min(struct(-floor(log(8.0, "n")), "first"))["first"]
    node_anchors = checkpoint_and_clean_shuffle(
        shared_prefixes.groupBy("node", "n_shingles").agg(anchor.alias("anchor"))
    )
    anchor_stats = node_anchors.groupBy("anchor").agg(
        count("*").alias("n"),
        F.sum("n_shingles").alias("n_entries"),
        F.min("n_shingles").cast("long").alias("smallest"),
        F.max("n_shingles").cast("long").alias("largest"),
    )
    ngram_anchors = (
        shared_prefixes.join(node_anchors, "node").select("ngram", "anchor").distinct()
    )
    neighbours = (
        ngram_anchors.join(ngram_anchors.withColumnRenamed("anchor", "other"), "ngram")
        .select("anchor", "other")
        .distinct()
        .join(anchor_stats, "anchor")
        .join(
            anchor_stats.selectExpr("anchor AS other", "struct(*) AS facing"), "other"
        )
        .filter(
            f"largest * {min_similarity.denominator} >= facing.smallest * {min_similarity.numerator}"
        )
        .filter(
            f"facing.largest * {min_similarity.denominator} >= smallest * {min_similarity.numerator}"
        )
        .selectExpr("anchor", "other", "facing.n AS n_other")
    )
    return node_anchors, anchor_stats, checkpoint_and_clean_shuffle(neighbours)


def _explode_blocks(cluster_col: str, n_blocks_col: str) -> Column:
    return explode(
        expr(
            f"transform(sequence(0L, {n_blocks_col} - 1), n -> array({cluster_col}, n))"
        )
    )


def _find_tile_links(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    ngrams = tile["ngrams"].combine_chunks()
    left_idx, right_idx = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    is_linked = meets_jaccard_threshold(
        ngrams.take(left_idx), ngrams.take(right_idx), min_similarity
    )
    i, j = np.nonzero(
        np.triu(is_linked, 1) if np.array_equal(left_idx, right_idx) else is_linked
    )
    return summarise_links(
        left_idx[i], right_idx[j], tile["node"].to_numpy(), tile["copies"].to_numpy()
    )


def meets_jaccard_threshold(
    left: pa.ListArray, right: pa.ListArray, min_similarity: Fraction
) -> np.ndarray:
    """Return a mask of left-right set pairs with Jaccard similarity at least ``min_similarity``."""
    rows = [side.value_parent_indices().to_numpy() for side in (left, right)]
    left_sizes, right_sizes = (
        side.value_lengths().to_numpy().astype(np.int64) for side in (left, right)
    )
    min_overlap = -(
        -np.add.outer(left_sizes, right_sizes)
        * min_similarity.numerator
        // (min_similarity.numerator + min_similarity.denominator)
    )

    columns, n_columns = _index_common_ngrams(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )
    row_counts = (len(left), len(right))
    remaining = [
        np.bincount(r[c >= 0], minlength=n)
        for r, c, n in zip(rows, columns, row_counts)
    ]
    overlap = np.zeros(min_overlap.shape, np.int64)
    is_candidate = np.minimum.outer(*remaining) >= min_overlap
    for panels in zip(
        *(
            _iter_dense_panels(*side, n_columns)
            for side in zip(rows, columns, row_counts)
        )
    ):
        i = np.flatnonzero(is_candidate.any(1))
        j = np.flatnonzero(is_candidate.any(0))
        if not len(i):
            break
        overlap[np.ix_(i, j)] += (panels[0][i] @ panels[1][j].T).astype(np.int64)
        remaining = [
            counts - panel.sum(1, np.int64) for counts, panel in zip(remaining, panels)
        ]
        is_candidate &= overlap + np.minimum.outer(*remaining) >= min_overlap
    return is_candidate


def _index_common_ngrams(
    left: np.ndarray, right: np.ndarray
) -> tuple[list[np.ndarray], int]:
    """Assign column indices to n-grams present on both sides. Others add no overlap and get -1."""
    distinct_ngrams, codes = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    codes_by_side = np.split(codes, [len(left)])
    is_common = np.logical_and(
        *(np.bincount(side, minlength=len(distinct_ngrams)) for side in codes_by_side)
    )
    column_idx = np.where(is_common, np.cumsum(is_common) - 1, -1)
    return [column_idx[side] for side in codes_by_side], int(is_common.sum())


def _iter_dense_panels(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> Iterator[np.ndarray]:
    """Yield dense column panels, left to right, from a sparse binary matrix in COO format."""
    order = np.argsort(columns)
    rows, columns = rows[order], columns[order]
    for start in range(0, n_columns, _PANEL_COLUMNS):
        stop = min(start + _PANEL_COLUMNS, n_columns)
        entries = slice(*np.searchsorted(columns, [start, stop]))
        panel = np.zeros((n_rows, stop - start), np.float32)
        panel[rows[entries], columns[entries] - start] = 1
        yield panel
