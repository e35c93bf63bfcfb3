"""Estimate histograms for the top levels of a boosted tree from residual sums per pair of bins.

The first two levels of a tree depend only on these sums. They are recomputed periodically. In
between, each finished tree's predictions are subtracted from them, assuming that features are
independent within a leaf. Estimates only determine which nodes a pass aggregates; splits are always
chosen from exact sums.
"""

from collections.abc import Sequence

import numpy as np

from doorstep.models.boosted_tree import BoostedTree

FORECAST_LEVELS = 2


class Forecast:
    """Estimates node histograms from pairwise bin sums and the root histogram.

    ``pair_sums`` comes from a :class:`~doorstep.models.tally.PairHistogram`, and ``bin_counts`` is
    the number of bins per feature. A slot is a bin's index in the concatenated bins of all features.
    """

    def __init__(
        self, bin_counts: Sequence[int], pair_sums: np.ndarray, root: np.ndarray
    ):
        self._feature = np.repeat(np.arange(len(bin_counts)), bin_counts)
        self._starts = np.cumsum([0, *bin_counts[:-1]])
        self._bin = np.arange(len(self._feature)) - self._starts[self._feature]
        pair_matrix = np.zeros((len(self._feature),) * 2, complex)
        pair_matrix[self._feature[:, None] < self._feature] = pair_sums
        pair_matrix = pair_matrix + pair_matrix.T
        self._n, self._total = root
        self._pair_n = pair_matrix.real + np.diag(self._n)
        self._pair_total = pair_matrix.imag.copy()

    def histogram(self, tree: BoostedTree) -> np.ndarray:
        """Estimate counts and residual sums for the open nodes of a tree with at most one split."""
        counts, sums, node_sums = (
            self._n[None],
            self._total[None],
            self._total[self._feature == 0].sum(),
        )
        if tree.depth:
            side_masks = self._sides(tree, np.array([0]))[0]
            counts, sums = side_masks @ self._pair_n, side_masks @ self._pair_total
            sums += counts * _safe_divide(self._total - sums.sum(axis=0), self._n)
            node_sums = side_masks @ self._total[:, None]
        # Every feature must sum to the same total, or the difference looks like gain in the last bin.
        node_counts, feature_sums = (
            np.add.reduceat(arr, self._starts, axis=1) for arr in (counts, sums)
        )
        return np.stack(
            [
                counts,
                sums
                + counts
                * _safe_divide(node_sums - feature_sums, node_counts)[:, self._feature],
            ],
            1,
        )

    def subtract(
        self, tree: BoostedTree, node_values: np.ndarray, exact_histograms: np.ndarray
    ) -> None:
        """Subtract a finished tree's predictions, given exact histograms for all non-open nodes."""
        is_leaf = tree.left == np.arange(len(tree.left))
        counts = np.vstack(
            [exact_histograms[:, 0], self._last_counts(tree, exact_histograms[:, 0])]
        )[is_leaf]
        fractions = _safe_divide(counts.T, tree.n[is_leaf])
        node_values = node_values[is_leaf]
        self._total = exact_histograms[0, 1] - node_values @ counts
        self._pair_total -= self._pair_n * _safe_divide(
            (fractions * node_values) @ counts, fractions @ counts
        )

    def _last_counts(self, tree: BoostedTree, counts: np.ndarray) -> np.ndarray:
        """Estimate per-slot counts for the tree's last level, which no pass has aggregated."""
        parents = np.flatnonzero(tree.left[: tree.first_open] >= tree.first_open)
        side_masks = self._sides(tree, parents)
        flat_masks = side_masks.reshape(-1, len(self._n))
        weights = (
            flat_masks
            @ self._pair_n
            * _safe_divide(tree.n[tree.first_open :], flat_masks @ self._n)[:, None]
        )
        weights = weights.reshape(side_masks.shape)
        return (
            weights * _safe_divide(counts[parents], weights.sum(axis=1))[:, None]
        ).reshape(flat_masks.shape)

    def _sides(self, tree: BoostedTree, split_nodes: np.ndarray) -> np.ndarray:
        """Return a (split, side, slot) mask: 1 if the split tests the slot and routes it that way."""
        is_split_feature = tree.feature[split_nodes, None] == self._feature
        goes_right = tree.goes_right[split_nodes][:, self._bin]
        return np.stack(
            [is_split_feature & ~goes_right, is_split_feature & goes_right], axis=1
        ).astype(float)


def _safe_divide(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Divide element-wise, treating zero counts as 1. Their values are expected to be zero too."""
    return values / (counts + (counts == 0))
