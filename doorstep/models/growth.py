"""Single-tree training: histograms, split selection and serialization.

The bins of all features share one global index, whose entries are called *slots*. A candidate split
sends a contiguous range of slots to the left. A tree is an array of nodes sorted by ``path``: the
root is 1, and the children of ``p`` are ``2p`` and ``2p + 1``. Subtrees grown in different tasks
can therefore be merged by concatenation.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

NODE_DTYPE = np.dtype(
    [("path", "i8"), ("split", "i4"), ("n", "f8"), ("total", "f8"), ("gain", "f8")]
)

# Sentinel values of ``split``: a leaf, a node whose split has not been chosen yet, and the root of
# a subtree that is delegated to a single task.
LEAF, OPEN, DELEGATED = -1, -2, -3

STORED_CONDITION_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "input_column": pa.string(),
        "threshold": pa.float64(),
        "null_left": pa.bool_(),
        "left_levels": pa.list_(pa.string()),
    }
)
STORED_NODE_TYPE = pa.struct(
    [
        *STORED_CONDITION_TYPE,
        ("left_child", pa.int32()),
        ("right_child", pa.int32()),
        ("cover", pa.int64()),
        ("gain", pa.float64()),
        ("leaf_value", pa.float64()),
    ]
)

# Gains below this fraction of a node's score are treated as floating-point noise.
MIN_RELATIVE_GAIN = 1e-12

# Sized so that the gains of one batch fit in the CPU cache.
_NODES_PER_BATCH = 128

# Node indices fit in a uint8 for trees up to this size.
SMALL_TREE_NODES = 255

# Maximum number of bin combinations for features that share a joint histogram.
_MAX_JOINT_BINS = 512


@dataclass(frozen=True)
class SplitRule:
    """Split selection settings. With ``symmetric``, all nodes at a depth use the same split."""

    min_leaf: float
    l2: float = 0.0
    symmetric: bool = False

    def value(self, counts: np.ndarray, label_sums: np.ndarray) -> np.ndarray:
        """Return the L2-regularized mean that a leaf predicts, or 0 for an empty leaf."""
        return np.where(counts > 0, label_sums, 0.0) / np.maximum(counts + self.l2, 1)

    def score(self, counts: np.ndarray, label_sums: np.ndarray) -> np.ndarray:
        """Return the reduction in penalized squared error from predicting the leaf value."""
        return label_sums * label_sums / np.maximum(counts + self.l2, 1)


@dataclass(frozen=True)
class SplitCandidate:
    """A split that sends bins ``first`` to ``last`` of a feature left.

    ``test`` is the equivalent condition on raw values. With ``flipped``, it describes the right
    branch, and the children are stored swapped.
    """

    feature: int
    first: int
    last: int
    test: dict
    flipped: bool = False


class Splitter:
    """Grows trees on binned cells from a fixed set of candidate splits."""

    def __init__(self, bin_counts: Sequence[int], candidates: Sequence[SplitCandidate]):
        self.starts = np.concatenate([[0], np.cumsum(bin_counts)]).astype(np.intp)
        self.feature = np.array([c.feature for c in candidates], dtype=np.intp)
        self.first = np.array([c.first for c in candidates], dtype=np.intp)
        self.last = np.array([c.last for c in candidates], dtype=np.intp)
        self.flipped = np.array([c.flipped for c in candidates], dtype=bool)
        self.tests = pa.array([c.test for c in candidates], STORED_CONDITION_TYPE)

    @property
    def n_slots(self) -> int:
        return int(self.starts[-1])

    def sides(self) -> list[tuple[int, bytes]]:
        """Return each candidate's feature and a mask with one byte per bin (1 = goes right)."""
        bin_counts = np.diff(self.starts)
        return [
            (
                feature,
                (b"\1" * first + b"\0" * (last + 1 - first)).ljust(
                    bin_counts[feature], b"\1"
                ),
            )
            for feature, first, last in zip(
                self.feature.tolist(), self.first, self.last
            )
        ]

    def histogram(self, bins, node, n_nodes: int, counts, label_sums) -> np.ndarray:
        """Return counts and label sums, indexed by node, statistic (count or sum) and slot."""
        hist = np.empty((n_nodes, 2, self.n_slots))
        for feature_bins, start, end in zip(bins, self.starts, self.starts[1:]):
            index = node * (end - start) + feature_bins
            for stat, weights in enumerate((counts, label_sums)):
                bin_totals = np.bincount(index, weights, n_nodes * (end - start))
                hist[:, stat, start:end] = bin_totals.reshape(n_nodes, -1)
        return hist

    def split(self, paths: np.ndarray, histogram: np.ndarray, rule: SplitRule):
        """Choose splits for the nodes at ``paths``. Return the nodes and their new leaf children."""
        if len(paths) > _NODES_PER_BATCH and not rule.symmetric:
            offsets = range(_NODES_PER_BATCH, len(paths), _NODES_PER_BATCH)
            batches = zip(np.split(paths, offsets), np.split(histogram, offsets))
            return tuple(
                map(
                    np.concatenate,
                    zip(*(self.split(*batch, rule) for batch in batches)),
                )
            )

        # From here on, axis 0 selects the statistic: counts or label sums.
        cumulative = np.zeros((2, len(paths), self.n_slots + 1))
        np.cumsum(histogram.swapaxes(0, 1), axis=2, out=cumulative[:, :, 1:])
        parent = cumulative[:, :, self.starts[1], None]
        nodes = create_nodes(paths, *parent[:, :, 0])
        if not len(self.feature):
            return nodes, nodes[:0]

        start = self.starts[self.feature]
        left = cumulative.take(start + self.last + 1, 2) - cumulative.take(
            start + self.first, 2
        )
        right = parent - left
        parent_score = rule.score(*parent)
        gains = rule.score(*left) + rule.score(*right) - parent_score
        min_gain = MIN_RELATIVE_GAIN * parent_score[:, 0]
        if rule.symmetric:
            best = np.full(len(paths), gains.sum(axis=0).argmax())
            should_split = (nodes["n"] > 0) & (gains[:, best[0]].sum() > min_gain.sum())
        else:
            gains *= np.minimum(left[0], right[0]) >= rule.min_leaf
            best = gains.argmax(axis=1)
            should_split = gains.max(axis=1) > min_gain

        selected = np.flatnonzero(should_split)
        best = best[selected]
        nodes["split"][selected], nodes["gain"][selected] = best, np.maximum(
            gains[selected, best], 0
        )
        child_stats = np.stack(
            [left[:, selected, best], right[:, selected, best]], axis=2
        ).reshape(2, -1)
        return nodes, create_nodes(
            (2 * paths[selected, None] + [0, 1]).ravel(), *child_stats
        )

    def grow(
        self, path: int, max_depth: int, bins, counts, label_sums, rule: SplitRule
    ) -> np.ndarray:
        """Grow the subtree at ``path`` by up to ``max_depth`` levels from all cells that reach it."""
        levels = [create_nodes([path])]
        is_open = np.array([True])
        # Each cell's index among the open nodes. Cells that have reached a leaf are dropped.
        node = np.zeros(len(counts), dtype=np.intp)
        while True:
            paths = levels[-1]["path"][is_open]
            histogram = self.histogram(bins, node, len(paths), counts, label_sums)
            parents, children = self.split(paths, histogram, rule)
            levels[-1][is_open] = parents
            levels.append(children)

            is_open = children["n"] >= 2 * rule.min_leaf
            if len(levels) > max_depth or not is_open.any():
                return np.concatenate(levels)
            node = self._descend(parents, node, bins, first_child=0, at_leaf=-1)
            if is_open.sum() < 2 * len(parents):
                active = np.flatnonzero(np.append(is_open, False).take(node))
                node = (is_open.cumsum() - 1).take(node.take(active))
                bins = bins.take(active, axis=1)
                counts = counts.take(active)
                label_sums = label_sums.take(active)

    def locate(self, tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the index in ``tree`` of the terminal node that each cell reaches."""
        if 1 < len(tree) <= SMALL_TREE_NODES:
            split_nodes = np.flatnonzero(tree["split"] >= 0).tolist()
            children = {
                node: (2 * rank + 1, 2 * rank + 2)
                for rank, node in enumerate(split_nodes)
            }

            def goes_right(node: int) -> np.ndarray:
                split = tree["split"][node]
                values = bins[self.feature[split]]
                first = int(self.first[split])
                above_range = values > int(self.last[split])
                return (above_range | (values < first) if first else above_range).view(
                    np.uint8
                )

            return walk_small_tree(children, goes_right).astype(np.intp)

        node = np.zeros(bins.shape[1], dtype=np.intp)
        for _ in range(node_depth(tree["path"][-1])):
            node = self._descend(
                tree, node, bins, first_child=1, at_leaf=np.arange(len(tree))
            )
        return node

    def _descend(self, nodes, node, bins, first_child: int, at_leaf) -> np.ndarray:
        """Move each cell one level down. Children are numbered in pairs, in parent order."""
        is_split = nodes["split"] >= 0
        split_ids = np.where(is_split, nodes["split"], 0)
        left_child = np.where(
            is_split, 2 * is_split.cumsum() - 2 + first_child, at_leaf
        )
        first = np.where(is_split, self.first[split_ids], 0)
        last = np.where(is_split, self.last[split_ids], self.n_slots)
        row_start = self.feature[split_ids] * bins.shape[1]
        value = bins.take(row_start.take(node) + np.arange(len(node)))
        return left_child.take(node) + (
            (value < first.take(node)) | (value > last.take(node))
        )

    def stored(self, trees: Sequence[np.ndarray], rule: SplitRule) -> pa.ListArray:
        """Serialize trees to Arrow for the ``nodes`` column of a table of saved trees."""
        nodes = np.concatenate(trees)
        is_leaf = nodes["split"] < 0
        left = np.concatenate([2 * np.cumsum(tree["split"] >= 0) - 1 for tree in trees])
        flipped = np.zeros(len(nodes), dtype=bool)
        flipped[~is_leaf] = self.flipped[nodes["split"][~is_leaf]]
        conditions = self.tests.take(pa.array(nodes["split"], mask=is_leaf)).flatten()
        fields = dict(zip(STORED_CONDITION_TYPE.names, conditions)) | {
            "left_child": pa.array((left + flipped).astype(np.int32), mask=is_leaf),
            "right_child": pa.array((left + ~flipped).astype(np.int32), mask=is_leaf),
            "cover": pa.array(nodes["n"].astype(np.int64)),
            "gain": pa.array(nodes["gain"], mask=is_leaf),
            "leaf_value": pa.array(
                rule.value(nodes["n"], nodes["total"]), mask=~is_leaf
            ),
        }
        offsets = np.cumsum([0, *map(len, trees)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields.values(), fields)
        )


class JointBins:
    """A block's bins with several features packed per code, so histograms need fewer passes."""

    def __init__(self, splitter: Splitter, bins: np.ndarray):
        self.starts = splitter.starts
        self.sizes = np.diff(splitter.starts)
        self.groups: list[list[int]] = []
        for feature in np.argsort(-self.sizes, kind="stable"):
            eligible = (
                g
                for g in self.groups
                if self.sizes[[*g, feature]].prod() <= _MAX_JOINT_BINS
            )
            if (group := next(eligible, None)) is None:
                self.groups.append(group := [])
            group.insert(0, feature)
        self.codes = [
            np.ravel_multi_index(bins[group], self.sizes[group])
            for group in self.groups
        ]

    def histogram(
        self, node: np.ndarray, n_nodes: int, counts, label_sums
    ) -> np.ndarray:
        """Compute the same result as :meth:`Splitter.histogram` from the joint codes."""
        hist = np.empty((n_nodes, 2, self.starts[-1]))
        for group, codes in zip(self.groups, self.codes):
            size = self.sizes[group].prod()
            index = node * size + codes
            for stat, weights in enumerate((counts, label_sums)):
                joint = np.bincount(index, weights, n_nodes * size).reshape(
                    -1, *self.sizes[group]
                )
                for axis, feature in enumerate(group, start=1):
                    slots = slice(self.starts[feature], self.starts[feature + 1])
                    hist[:, stat, slots] = np.einsum(
                        joint, range(joint.ndim), [0, axis]
                    )
        return hist


def walk_small_tree(
    children: dict[int, Sequence[int]],
    goes_right: Callable[[int], np.ndarray],
    node: int = 0,
) -> np.ndarray:
    """Return the index of the leaf each row reaches, given every split's children and outcomes.

    All splits are evaluated on all rows in uint8 arithmetic. For a small tree, this is several times
    faster than looking up each row's next node level by level. Branches no row takes are skipped.
    """
    if node not in children:
        return np.array(node, dtype=np.uint8)
    right_mask = goes_right(node)
    if (n_right := np.count_nonzero(right_mask.view(bool))) in (0, len(right_mask)):
        leaf_ids = walk_small_tree(children, goes_right, children[node][bool(n_right)])
        return leaf_ids if leaf_ids.ndim else np.full(len(right_mask), leaf_ids)
    left, right = (
        walk_small_tree(children, goes_right, child) for child in children[node]
    )
    leaf_ids = right_mask * (right - left)
    leaf_ids += left
    return leaf_ids


def create_nodes(paths, counts=0.0, label_sums=0.0, split: int = LEAF) -> np.ndarray:
    nodes = np.zeros(len(paths), dtype=NODE_DTYPE)
    nodes["path"], nodes["split"], nodes["n"], nodes["total"] = (
        paths,
        split,
        counts,
        label_sums,
    )
    return nodes


def node_depth(path: int) -> int:
    return int(path).bit_length() - 1


def attach_subtrees(
    tree: np.ndarray, placeholder: int, serialized_subtrees: Iterable[bytes]
) -> np.ndarray:
    """Return the tree with the nodes marked ``placeholder`` replaced by the given subtrees."""
    subtrees = [
        np.frombuffer(buffer, dtype=NODE_DTYPE) for buffer in serialized_subtrees
    ]
    nodes = np.concatenate([tree[tree["split"] != placeholder], *subtrees])
    return nodes[np.argsort(nodes["path"])]
