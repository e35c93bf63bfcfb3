"""Near-duplicate embedding detection using an IVF-PQ index and exact reranking.

Each distinct vector is stored as a product-quantised member of one inverted list and probes its
nearest few lists as a query. Lists are partitioned into tiles of bounded size. Within a tile,
lookup tables give the distance from every query to every member's code. A pair is pruned if that
distance exceeds the threshold distance by more than the member's quantisation error, which is
lossless by the triangle inequality. The remaining candidates are checked by exact cosine
similarity, so a link is missed only if neither vector probes the other's list.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    try_divide,
    xxhash64,
)

from doorstep.llm.batches import to_binary_array, to_byte_buffer
from doorstep.llm.components import (
    LINK_SUMMARY_SCHEMA,
    merge_link_summaries,
    summarise_links,
)
from doorstep.llm.quantizer import Quantizer, l2_normalise
from doorstep.llm.steps import (
    join_salted,
    deduplicate_by_id,
    checkpoint_and_clean_shuffle,
)
from doorstep.operators.frames import broadcast_if_small

COSINE_THRESHOLD = 0.95
TARGET_RECALL = 0.999
SAMPLE_VALUES = 2**22
BLOCK_ROWS = 512

_QUERIES_PER_MEMBER = 4
_SAMPLE_ROWS_PER_LIST = 8
_ROUNDING_MARGIN = 1e-4
_DIGEST_COLUMNS = ["first_hash", "second_hash"]


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    sample_values: int = SAMPLE_VALUES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors of the same dimension are linked if their double-precision cosine similarity is at least
    ``threshold``. Vectors that are null, empty or zero, or contain a null or non-finite element,
    are never linked. The smallest id in each connected component is its ``component_id`` and is
    the row that is kept.

    The quantiser is fitted on a sample of at most ``sample_values`` elements in total, then used to
    index every row. The number of lists is the square root of the row count, limited by the sample
    size. The number of probes is calibrated to reach ``recall`` on trial pairs at the threshold.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must lie in (0, 1]")
    df = _embeddings_by_id(embeddings)
    hashes = {name: xxhash64(lit(name), "embedding") for name in _DIGEST_COLUMNS}
    valid_df = _filter_valid_vectors(df).withColumns(hashes)
    distinct_df = checkpoint_and_clean_shuffle(
        valid_df.groupBy(*_DIGEST_COLUMNS, "embedding").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )
    quantizer = df.sparkSession.sparkContext.broadcast(
        _fit_quantizer(distinct_df, threshold, recall, sample_values)
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, quantizer.value, threshold)

    tiles = _build_tiles(
        checkpoint_and_clean_shuffle(_index_vectors(distinct_df, quantizer)), block_rows
    )
    links = merge_link_summaries(
        tiles.groupBy("list_id", "width", "member_block", "query_block").applyInArrow(
            search_tile, LINK_SUMMARY_SCHEMA
        )
    )
    components = checkpoint_and_clean_shuffle(
        distinct_df.join(links, "node", "left").selectExpr(
            *_DIGEST_COLUMNS,
            "copies",
            "ifnull(component_id, node) AS component_id",
            "ifnull(n_links, 0) + copies - 1 AS n_links",
        )
    )
    linked_df = join_salted(
        valid_df.drop("embedding"), components, _DIGEST_COLUMNS, "copies", by="vec_id"
    )
    return df.join(linked_df, "vec_id", "left").selectExpr(
        "vec_id",
        "ifnull(n_links, 0) AS n_links",
        "ifnull(component_id, vec_id) AS component_id",
        "ifnull(component_id = vec_id, true) AS kept",
    )


def measure_recall(
    embeddings: DataFrame,
    duplicates: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    sample_every: int = 50,
    block_rows: int = 2048,
) -> DataFrame:
    """Return one row of ``n_true``, ``n_found`` and ``recall`` for the links in ``duplicates``.

    Ground truth comes from a blockwise brute-force comparison of all rows with the vectors whose id
    is divisible by ``sample_every``. Recall is null if those vectors have no true links.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        ids = tile["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
        query_mask = tile["is_query"].to_numpy()
        is_similar = (
            _cosine_similarities(vectors[query_mask], vectors[~query_mask]) >= threshold
        )
        return pa.table(
            {
                "n_true": [
                    int(
                        (is_similar & (ids[query_mask, None] != ids[~query_mask])).sum()
                    )
                ]
            }
        )

    df = checkpoint_and_clean_shuffle(
        _filter_valid_vectors(_embeddings_by_id(embeddings)).withColumn(
            "node", col("vec_id")
        )
    )
    is_query = col("vec_id") % sample_every == 0
    counts = {"member": df.count(), "query": df.filter(is_query).count()}
    block_counts = {
        f"n_{side}_blocks": lit(n // block_rows + 1) for side, n in counts.items()
    }
    tiles = _assign_tiles(
        df.withColumns(block_counts), df.filter(is_query).withColumns(block_counts)
    )
    return (
        tiles.groupBy("width", "member_block", "query_block")
        .applyInArrow(count_links, "n_true long")
        .unionByName(
            duplicates.filter(is_query).select("n_links"), allowMissingColumns=True
        )
        .selectExpr(
            "ifnull(sum(n_true), 0) AS n_true", "ifnull(sum(n_links), 0) AS n_found"
        )
        .withColumn("recall", try_divide("n_found", "n_true"))
    )


def _embeddings_by_id(embeddings: DataFrame) -> DataFrame:
    df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return deduplicate_by_id(df, "vec_id", "embedding")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep finite, nonzero vectors without null elements and add their dimension as ``width``.

    Spark orders NaN above all other values, so the infinity check also rejects NaN.
    """
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    is_valid = has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    return df.filter(is_valid).withColumn("width", size("embedding"))


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-width vectors as doubles, scaled by powers of two so squares cannot overflow."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer(np.square(left).sum(1), np.square(right).sum(1)))
    )


def _fit_quantizer(
    distinct_df: DataFrame, threshold: float, recall: float, sample_values: int
) -> Quantizer | None:
    width_counts = distinct_df.groupBy(size("embedding").alias("width")).count()
    width, n_rows = width_counts.orderBy(desc("count"), "width").first() or (0, 0)
    if not n_rows:
        return None
    n_sample = max(sample_values // width, 1)
    sample_key = xxhash64("node") / 2.0**64 + 0.5
    sample = (
        distinct_df.filter(
            (size("embedding") == width)
            & (sample_key <= (1.2 * n_sample + 50) / n_rows)
        )
        .orderBy(sample_key, "node")
        .limit(n_sample)
        .select("embedding")
        .toArrow()
    )
    n_lists = max(min(math.isqrt(n_rows), len(sample) // _SAMPLE_ROWS_PER_LIST), 1)
    unit_vectors = l2_normalise(_to_scaled_matrix(sample["embedding"].combine_chunks()))
    return Quantizer.fit(unit_vectors, n_lists, threshold, recall)


def _index_vectors(distinct_df: DataFrame, quantizer: Broadcast) -> DataFrame:
    """Add each vector's probed lists (``probes``), PQ ``codes`` and quantisation ``error``.

    The ``vector`` itself is stored as binary, which transfers to a task much faster than an array.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            widths = input_batch["width"].to_numpy()
            for width in np.unique(widths):
                batch = input_batch.filter(widths == width)
                vectors = _to_scaled_matrix(batch["embedding"])
                probes, codes, errors = quantizer.value.encode(l2_normalise(vectors))
                if batch["embedding"].type.value_type == pa.float32():
                    vectors = vectors.astype(np.float32)
                batch = batch.drop_columns("embedding")
                row_offsets = np.arange(len(batch) + 1, dtype=np.int32)
                index_columns = [
                    to_binary_array(vectors.ravel(), row_offsets * width),
                    pa.ListArray.from_arrays(
                        row_offsets * probes.shape[1], probes.ravel()
                    ),
                    to_binary_array(codes.ravel(), row_offsets * codes.shape[1]),
                    errors,
                ]
                names = [*batch.column_names, "vector", "probes", "codes", "error"]
                yield pa.record_batch([*batch.columns, *index_columns], names)

    df = distinct_df.select(
        "node", "copies", "embedding", size("embedding").alias("width")
    )
    index_schema = "vector binary, probes array<int>, codes binary, error float"
    return df.mapInArrow(
        encode_batches, f"node long, copies long, width int, {index_schema}"
    )


def _build_tiles(indexed_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign each vector to tiles as a member of its own list and a query of each probed list."""
    probes_df = indexed_df.select("*", posexplode("probes").alias("place", "list_id"))
    n_members = count_if(col("place") == 0)
    n_queries = count("*")
    block_counts = probes_df.groupBy("list_id", "width").agg(
        ceil(n_members / block_rows).alias("n_member_blocks"),
        ceil(n_queries / (_QUERIES_PER_MEMBER * block_rows)).alias("n_query_blocks"),
    )
    non_empty_lists = broadcast_if_small(block_counts.filter("n_member_blocks > 0"))
    joined_df = probes_df.join(non_empty_lists, ["list_id", "width"])
    queries = joined_df.withColumn("home", col("probes")[0]).drop(
        "probes", "codes", "error"
    )
    return _assign_tiles(joined_df.filter("place = 0"), queries).drop("place")


def _assign_tiles(members: DataFrame, queries: DataFrame) -> DataFrame:
    """Hash both sides into blocks and replicate each row across the other side's blocks."""

    def build_tile_columns(side: str, other_side: str) -> list[Column]:
        return [
            lit(side == "query").alias("is_query"),
            expr(f"pmod(xxhash64(node), n_{side}_blocks) AS {side}_block"),
            expr(
                f"explode(sequence(0L, n_{other_side}_blocks - 1)) AS {other_side}_block"
            ),
        ]

    return (
        members.select("*", *build_tile_columns("member", "query"))
        .unionByName(
            queries.select("*", *build_tile_columns("query", "member")),
            allowMissingColumns=True,
        )
        .drop("n_member_blocks", "n_query_blocks")
    )


def _find_tile_links(
    tile: pa.Table, quantizer: Quantizer, threshold: float
) -> pa.Table:
    ids = tile["node"].to_numpy()
    query_mask = tile["is_query"].to_numpy()
    vector_bytes = to_byte_buffer(tile["vector"].combine_chunks())[0].reshape(
        len(ids), -1
    )
    vectors = vector_bytes.view(f"f{vector_bytes.shape[1] // tile['width'][0].as_py()}")
    queries, members = np.flatnonzero(query_mask), np.flatnonzero(~query_mask)
    if not len(queries) or not len(members):
        return summarise_links(members[:0], queries[:0], ids, tile["copies"].to_numpy())

    member_batch = (
        tile.select(["probes", "codes", "error"])
        .take(members)
        .combine_chunks()
        .to_batches()[0]
    )
    codes = to_byte_buffer(member_batch["codes"])[0].reshape(len(members), -1)
    max_sq_distance = (
        np.square(math.sqrt(2 - 2 * threshold) + member_batch["error"].to_numpy())
        + _ROUNDING_MARGIN
    )
    list_id = tile["list_id"][0].as_py()
    unit_queries = l2_normalise(vectors[queries])
    candidates = (
        quantizer.squared_distances(list_id, codes, unit_queries)
        <= max_sq_distance[:, None]
    )
    candidates &= ids[members, None] != ids[queries]

    i = np.flatnonzero(candidates.any(1))
    j = np.flatnonzero(candidates.any(0))
    probes = member_batch["probes"].flatten().to_numpy().reshape(len(members), -1)[i]
    candidates, members, queries = candidates[np.ix_(i, j)], members[i], queries[j]
    # If the member also probes the query's own list, the pair is found twice; count it only once.
    query_lists = tile["home"].take(queries).to_numpy()
    is_mutual = np.zeros_like(candidates)
    for probed_lists in probes.T:
        is_mutual |= probed_lists[:, None] == query_lists
    candidates &= ~is_mutual | (ids[members, None] < ids[queries])

    cosines = _cosine_similarities(
        *(vectors[side].astype(np.float64) for side in (members, queries))
    )
    i, j = np.nonzero(candidates & (cosines >= threshold))
    return summarise_links(members[i], queries[j], ids, tile["copies"].to_numpy())
