"""A single boosted tree, grown level-wise from residual histograms.

Each node evaluates every candidate split of every feature. A numeric feature can be split at any
bin boundary, with missing values sent to either side. Categories are first sorted by their mean
residual within the node, so the candidates include the optimal subset split (Fisher, 1958).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np

from doorstep.models.growth import MIN_RELATIVE_GAIN, SplitRule

# A numeric feature's last bin holds missing values. "ranked levels" bins are already sorted.
FeatureKind = Literal["number", "levels", "ranked levels"]


@dataclass(frozen=True)
class BoostedTree:
    """A tree stored as node arrays in breadth-first order.

    A leaf is its own ``left`` child, and a right child is stored at ``left + 1``. ``goes_right``
    has one row per node and one column per bin of the node's split feature. Nodes from
    ``first_open`` onward are open, meaning they have not yet been evaluated for a split.
    """

    n: np.ndarray
    total: np.ndarray
    gain: np.ndarray
    feature: np.ndarray
    left: np.ndarray
    goes_right: np.ndarray
    first_open: int = 0
    depth: int = 0

    @classmethod
    def leaf(cls, max_bins: int, n: float = 0.0, total: float = 0.0) -> "BoostedTree":
        zero = np.zeros(1, np.intp)
        goes_right = np.zeros((1, max_bins), bool)
        return cls(
            np.array([n]), np.array([total]), np.zeros(1), zero, zero, goes_right
        )

    @property
    def n_open(self) -> int:
        return len(self.n) - self.first_open

    def is_top_of(self, other: "BoostedTree") -> bool:
        """Return whether this tree's finalized nodes are a prefix of the other tree."""
        array_pairs = zip(
            *((tree.left, tree.feature, tree.goes_right) for tree in (self, other))
        )
        return self.depth <= other.depth and all(
            np.array_equal(a[: self.first_open], b[: self.first_open])
            for a, b in array_pairs
        )

    def descend(self, node: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Route each cell (a column of ``bins``) from its current node to the next level."""
        bin_index = bins.take(
            (self.feature * len(node)).take(node) + np.arange(len(node))
        )
        return (self.left[:, None] + self.goes_right).take(
            node * self.goes_right.shape[1] + bin_index
        )

    def deepened(
        self,
        histograms: Sequence[np.ndarray],
        kinds: Sequence[FeatureKind],
        rule: SplitRule,
    ) -> "BoostedTree":
        """Return the tree grown by one level, given each feature's counts and sums by node and bin.

        A symmetric tree takes the level's best split even at zero gain, so that deeper levels can
        capture feature interactions. Empty nodes remain leaves.
        """
        parent = histograms[0].sum(axis=2)
        node_idx = np.arange(self.n_open)
        parent_score = rule.score(*parent)
        min_gain = -np.inf if rule.symmetric else MIN_RELATIVE_GAIN * parent_score
        gain_threshold = np.where(parent[0] > 0, min_gain, np.inf)
        feature = np.full(len(node_idx), -1)
        goes_right = np.zeros((len(node_idx), self.goes_right.shape[1]), bool)

        # Score the candidate splits of all features at once. Ties go to the first candidate.
        orderings = [
            (f, *ordering)
            for f, kind in enumerate(kinds)
            for ordering in _iter_bin_orderings(histograms[f], kind)
        ]
        left_sums = np.concatenate(
            [hist.cumsum(axis=2) for _, _, hist in orderings], axis=2
        )
        right_sums = parent[:, :, None] - left_sums
        gains = rule.score(*left_sums) + rule.score(*right_sums) - parent_score[:, None]
        min_child_count = np.minimum(left_sums[0], right_sums[0])
        gains *= min_child_count >= rule.min_leaf
        if rule.symmetric:
            level_gains = np.where(
                min_child_count.any(axis=0), gains.sum(axis=0), -np.inf
            )
            gains = np.broadcast_to(level_gains, gains.shape)
        best = gains.argmax(axis=1)
        should_split = gains[node_idx, best] > gain_threshold
        left = np.where(should_split, left_sums[:, node_idx, best], 0.0)

        offsets = np.cumsum([0, *(hist.shape[2] for _, _, hist in orderings)])
        best_ordering = np.searchsorted(offsets, best, side="right") - 1
        for i in set(best_ordering[should_split].tolist()):
            (best_feature, order, _), mask = orderings[i], should_split & (
                best_ordering == i
            )
            right_bins = np.argsort(order, axis=-1) > (best - offsets[i])[:, None]
            routing = _route_unseen_bins(
                right_bins, histograms[best_feature][0], kinds[best_feature], rule
            )
            feature[mask], goes_right[mask, : routing.shape[1]] = (
                best_feature,
                routing[mask],
            )

        is_split, right = feature >= 0, parent - left
        children = np.stack([left[:, is_split], right[:, is_split]], axis=2).reshape(
            2, -1
        )
        child_ids = len(self.n) + np.arange(children.shape[1])
        left_child = node_idx + self.first_open
        left_child[is_split] = child_ids[::2]

        def extend_nodes(
            old: np.ndarray, updated: np.ndarray, new: np.ndarray | None = None
        ):
            new = (
                np.zeros((len(child_ids), *old.shape[1:]), old.dtype)
                if new is None
                else new
            )
            return np.concatenate([old[: self.first_open], updated, new])

        return BoostedTree(
            extend_nodes(self.n, parent[0], children[0]),
            extend_nodes(self.total, parent[1], children[1]),
            extend_nodes(
                self.gain,
                np.maximum(rule.score(*left) + rule.score(*right) - parent_score, 0),
            ),
            extend_nodes(self.feature, np.maximum(feature, 0)),
            extend_nodes(self.left, left_child, child_ids),
            extend_nodes(self.goes_right, goes_right),
            len(self.n),
            self.depth + 1,
        )


def _iter_bin_orderings(
    histogram: np.ndarray, kind: FeatureKind
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each bin ordering to scan for splits, along with the reordered histogram."""
    if kind == "levels":
        order = np.argsort(SplitRule(0).value(*histogram), axis=1, kind="stable")
        yield order, np.take_along_axis(histogram, order[None], axis=2)
        return
    order = np.arange(histogram.shape[2])
    yield order, histogram
    if kind == "number" and histogram[0, :, -1].any():
        yield np.roll(order, 1), np.roll(histogram, 1, axis=2)


def _route_unseen_bins(
    goes_right: np.ndarray, counts: np.ndarray, kind: FeatureKind, rule: SplitRule
) -> np.ndarray:
    """Route categories or missing values not seen at a split to its larger child."""
    if kind == "ranked levels":
        return goes_right
    counts = counts.sum(axis=0, keepdims=True) if rule.symmetric else counts
    unseen = counts == 0
    if kind == "number":
        unseen[:, :-1] = False
    right_is_larger = 2 * (counts * goes_right).sum(axis=1) >= counts.sum(axis=1)
    return np.where(unseen, right_is_larger[:, None], goes_right)
