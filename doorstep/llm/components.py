"""Connected components, computed locally for each tile and then merged across the cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, ifnull, isnull

from doorstep.llm.steps import join_salted, checkpoint_and_clean_shuffle

# Per-tile summary of a linked row: the smallest id in its local component and its link count.
LINK_SUMMARY_SCHEMA = "node long, root long, n_links long"


def summarise_links(
    left: np.ndarray, right: np.ndarray, ids: np.ndarray, weights: np.ndarray
) -> pa.Table:
    """Aggregate links, given as row indices, into one ``LINK_SUMMARY_SCHEMA`` row per linked row.

    Each row represents ``weights`` identical items, so a link to it counts that many times.
    """
    n_links = np.bincount(left, weights[right], len(ids)) + np.bincount(
        right, weights[left], len(ids)
    )
    unique_ids, node_idx = np.unique(ids, return_inverse=True)
    root = unique_ids[
        _find_component_roots(node_idx[left], node_idx[right], len(unique_ids))[
            node_idx
        ]
    ]
    summary = pa.table({"node": ids, "root": root, "n_links": n_links.astype(np.int64)})
    return summary.filter(pa.array(n_links > 0))


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def merge_link_summaries(summaries: DataFrame) -> DataFrame:
    """Merge per-tile summaries into ``node``, ``n_links`` and ``component_id`` per linked node."""
    summaries = checkpoint_and_clean_shuffle(summaries)
    components = connected_components(summaries.selectExpr("node AS a", "root AS b"))
    return (
        summaries.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node", "left")
        .withColumn("component_id", ifnull("component_id", "node"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``component_id``, the smallest id reachable over links (a, b).

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014) until every component is a star. Neither step increases the edge count, and
    each round halves the length of a chain.
    """
    edges, use_small_star = _edges(links), False
    while True:
        nodes = checkpoint_and_clean_shuffle(_compute_degrees(edges))
        has_multiple_parents, has_chains = nodes.selectExpr(
            "bool_or(n_parents > 1)", "bool_or(n_parents > 0 AND n_children > 0)"
        ).first()
        if not has_multiple_parents and not has_chains:
            return edges.selectExpr("child AS node", "parent AS component_id")
        use_small_star = has_multiple_parents and not (use_small_star and has_chains)
        step = _small_star if use_small_star else _large_star
        edges = _edges(step(edges, nodes.filter("n_parents > 0")))


def _edges(links: DataFrame) -> DataFrame:
    ordered = links.filter("a != b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    return checkpoint_and_clean_shuffle(ordered.distinct())


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, child, parent, parent, bigint(NULL)) AS (node, above)"
    )
    return endpoints.groupBy("node").agg(
        F.min("above").alias("least_parent"),
        count("above").alias("n_parents"),
        count_if(isnull("above")).alias("n_children"),
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    children = nodes.withColumnRenamed("node", "child")
    return join_salted(edges, children, ["child"], "n_parents", by="parent").selectExpr(
        "if(parent = least_parent, child, parent) AS a", "least_parent AS b"
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's children to that node's smallest parent."""
    parents = nodes.withColumnRenamed("node", "parent")
    return join_salted(
        edges, parents, ["parent"], "n_children", by="child", how="left"
    ).selectExpr("child AS a", "ifnull(least_parent, parent) AS b")
