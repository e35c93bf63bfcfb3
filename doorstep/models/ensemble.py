"""Flat-array representation of a model's saved trees, used for batch inference."""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.models.growth import SMALL_TREE_NODES, walk_small_tree
from doorstep.operators.cleaning import UNKNOWN

_SPLIT_CONDITION_FIELDS = [
    "feature",
    "input_column",
    "threshold",
    "null_left",
    "left_levels",
]

# Batches are sliced so that the condition-by-row outcome matrix has at most this many entries.
_MAX_OUTCOMES = 2**26


@dataclass(frozen=True)
class Ensemble:
    """One model's trees as per-node arrays, with split conditions deduplicated in ``tests``.

    ``value`` already includes the tree weight. A leaf is its own child, so rows that reach a leaf
    early need no special handling during vectorized traversal.
    """

    model: str
    tests: list[dict]
    roots: np.ndarray
    is_split: np.ndarray
    test: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    def pack(self) -> bytes:
        """Serialize the ensemble for transfer between tasks of one job. It is never persisted."""
        return pickle.dumps(vars(self))

    @classmethod
    def unpack(cls, payload: bytes) -> "Ensemble":
        return cls(**pickle.loads(payload))

    def outcomes(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield a condition-by-row matrix for each batch slice, with 1 where the row goes right."""
        slice_size = max(_MAX_OUTCOMES // max(len(self.tests), 1), 1)
        for start in range(0, len(batch), slice_size):
            yield _evaluate_conditions(self.tests, batch.slice(start, slice_size))

    def predict(self, goes_right: np.ndarray) -> np.ndarray:
        """Return the weighted sum of leaf values for each row."""
        prediction = np.zeros(goes_right.shape[1])
        for tree in map(slice, self.roots, [*self.roots[1:], len(self.value)]):
            prediction += self.value[tree].take(
                self._leaves_reached(tree, goes_right), mode="wrap"
            )
        return prediction

    def _leaves_reached(self, tree: slice, goes_right: np.ndarray) -> np.ndarray:
        """Return each row's leaf index within the tree.

        Large trees use ``walk_small_tree`` for the top nodes and level-wise traversal for the rest.
        """
        children = self.children[tree].astype(np.intp) - tree.start
        condition_ids = self.test[tree].astype(np.intp)
        is_split = self.is_split[tree]
        end = (
            len(children)
            if len(children) <= SMALL_TREE_NODES
            else SMALL_TREE_NODES // 2
        )
        top_nodes = np.flatnonzero(is_split[:end] & (children[:end].max(axis=1) < end))
        splits = dict(zip(top_nodes.tolist(), children[top_nodes].tolist()))
        node = walk_small_tree(splits, lambda split: goes_right[condition_ids[split]])
        if end == len(children):
            return node

        row_idx = np.arange(goes_right.shape[1])
        condition_offsets = condition_ids * len(row_idx)
        node = node + np.zeros_like(row_idx)
        frontier = np.flatnonzero(np.bincount(node))
        while len(frontier := frontier[is_split[frontier]]):
            branch = goes_right.take(
                condition_offsets.take(node, mode="wrap") + row_idx, mode="wrap"
            )
            node = children.take(2 * node + branch, mode="wrap")
            frontier = children.take(frontier, axis=0).ravel()
        return node


def to_ensembles(trees: pa.Table) -> list[Ensemble]:
    """Build one ensemble per model from a table of saved trees."""
    models = sorted(trees["model"].unique().to_pylist())
    return [
        _flatten_trees(name, trees.filter(pc.equal(trees["model"], name)))
        for name in models
    ]


def _flatten_trees(model: str, trees: pa.Table) -> Ensemble:
    trees = trees.sort_by("tree_id")
    node_lists = trees["nodes"].combine_chunks()
    nodes = pa.Table.from_struct_array(node_lists.flatten())
    sizes = node_lists.value_lengths().to_numpy()
    roots = np.cumsum(sizes) - sizes
    is_split = nodes["feature"].is_valid().to_numpy()

    def get_column(name: str) -> np.ndarray:
        return nodes[name].fill_null(0).to_numpy()

    children = np.array(
        [get_column("left_child"), get_column("right_child")]
    ) + np.repeat(roots, sizes)
    children = np.where(is_split, children, np.arange(len(nodes))).T.astype(
        np.int32, order="C"
    )
    condition_ids = np.zeros(len(nodes), dtype=np.int32)
    conditions, condition_ids[is_split] = _distinct_rows(
        nodes.select(_SPLIT_CONDITION_FIELDS).filter(is_split)
    )
    value = get_column("leaf_value") * np.repeat(trees["weight"].to_numpy(), sizes)
    return Ensemble(
        model,
        conditions,
        roots,
        is_split,
        condition_ids,
        children,
        get_column("cover"),
        value,
    )


def _distinct_rows(table: pa.Table) -> tuple[list[dict], np.ndarray]:
    """Deduplicate a table, returning the distinct rows and each input row's index into them."""
    inverse = np.zeros(len(table), dtype=np.int64)
    for column in (chunks.combine_chunks() for chunks in table.columns):
        if pa.types.is_list(column.type):
            codes = (
                column.values.dictionary_encode()
                .indices.fill_null(-1)
                .cast(pa.string())
            )
            column = pc.binary_join(
                pa.ListArray.from_arrays(column.offsets, codes), ","
            )
        encoded = column.dictionary_encode(null_encoding="encode")
        composite_key = inverse * len(encoded.dictionary) + encoded.indices.to_numpy()
        inverse = (
            pa.array(composite_key)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    distinct_idx = np.zeros(inverse.max(initial=-1) + 1, dtype=np.int64)
    distinct_idx[inverse] = np.arange(len(inverse))
    return table.take(distinct_idx).to_pylist(), inverse


def _evaluate_conditions(conditions: list[dict], batch: pa.RecordBatch) -> np.ndarray:
    @cache
    def get_numeric_column(name: str) -> np.ndarray:
        return batch[name].to_numpy(zero_copy_only=False).astype(float)

    @cache
    def encode_categorical(name: str) -> tuple[list[str], np.ndarray]:
        encoded = batch[name].fill_null(UNKNOWN).dictionary_encode()
        return encoded.dictionary.to_pylist(), encoded.indices.to_numpy().astype(
            np.intp
        )

    goes_right = np.empty((len(conditions), len(batch)), dtype=bool)
    for outcome, condition in zip(goes_right, conditions):
        if condition["left_levels"] is None:
            values = get_numeric_column(condition["input_column"])
            threshold = condition["threshold"]
            outcome[:] = (
                values > threshold if condition["null_left"] else ~(values <= threshold)
            )
        else:
            (levels, codes), left_levels = encode_categorical(
                condition["input_column"]
            ), set(condition["left_levels"])
            outcome[:] = np.array([level not in left_levels for level in levels]).take(
                codes
            )
    return goes_right.view(np.uint8)
