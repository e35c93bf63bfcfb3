"""Histograms that a task accumulates over successive batches of cells.

A count and a sum are packed into one complex number, and several features share a joint table, so
each cell needs only a few additions. The tables are marginalised per feature once, at the end.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

# Size limits for a joint table: maximum number of entries, and minimum input cells per entry.
_MAX_ENTRIES, _CELLS_PER_ENTRY = 2**16 - 1, 4

# Features that share a joint table, each as (feature index, number of bins, number of cohorts).
_FeatureGroup = tuple[tuple[int, int, int], ...]


class Histogram:
    """Accumulates weights by slot (histogram row) and code, sized for about ``n_cells`` cells.

    ``layout`` gives each feature's number of bins and cohorts; a code is ``cohort * n_bins + bin``.
    A cell has the same cohort in all features; a feature with one cohort is summed by bin only.
    """

    def __init__(self, layout: Sequence[tuple[int, int]], n_slots: int, n_cells: int):
        max_width = min(_MAX_ENTRIES, n_cells // _CELLS_PER_ENTRY) // n_slots
        groups: list[list] = []
        for feature in sorted(
            range(len(layout)), key=lambda f: (layout[f][1], -layout[f][0])
        ):
            member = (feature, *layout[feature])
            eligible_groups = (
                group
                for group in groups
                if math.prod(_histogram_shape([*group, member])) <= max_width
            )
            if (group := next(eligible_groups, None)) is None:
                groups.append(group := [])
            group.append(member)
        self._tables = {
            tuple(g): np.zeros((n_slots, math.prod(_histogram_shape(g))), complex)
            for g in groups
        }

    def add(
        self,
        get_joint_code: Callable[[_FeatureGroup], np.ndarray],
        slots: np.ndarray | None,
        weights: np.ndarray,
    ) -> None:
        """Add cell weights at their :func:`joint_code`, using slot 0 if ``slots`` is None."""
        for group, table in self._tables.items():
            index = get_joint_code(group)
            if slots is not None:
                index = (
                    slots.astype(np.min_scalar_type(table.size)) * table.shape[1]
                    + index
                )
            np.add.at(table.reshape(-1), index.astype(np.intp), weights)

    def sums(self) -> np.ndarray:
        """Return the sums with one row per slot and one column per code, in feature order."""
        sums_by_feature = {}
        for group, table in self._tables.items():
            remaining = table.reshape(len(table), _histogram_shape(group)[0], -1)
            for feature, n_bins, n_cohorts in group:
                reshaped = remaining.reshape(*remaining.shape[:2], n_bins, -1)
                marginal = np.einsum("pcbr->pcb", reshaped)
                remaining = np.einsum("pcbr->pcr", reshaped)
                sums_by_feature[feature] = (
                    marginal.reshape(len(marginal), -1)
                    if n_cohorts > 1
                    else marginal.sum(axis=1)
                )
        return np.hstack(
            [sums_by_feature[feature] for feature in sorted(sums_by_feature)]
        )


class PairHistogram:
    """Accumulates weights per pair of bins of different features, for about ``n_cells`` cells."""

    def __init__(
        self, bin_counts: Sequence[int], code_to_bin: Sequence[np.ndarray], n_cells: int
    ):
        self._bin_of_code = [
            lookup.astype(np.min_scalar_type(n))
            for n, lookup in zip(bin_counts, code_to_bin)
        ]
        self._tallies = [
            Histogram(
                [(other_n_bins, 1) for other_n_bins in bin_counts[feature + 1 :]],
                n_bins,
                n_cells,
            )
            for feature, n_bins in enumerate(bin_counts[:-1])
        ]

    def add(self, codes: Sequence[np.ndarray], weights: np.ndarray) -> None:
        bins = [
            lookup.take(feature_codes)
            for lookup, feature_codes in zip(self._bin_of_code, codes)
        ]
        for feature, histogram in enumerate(self._tallies):
            histogram.add(
                partial(joint_code, bins[feature + 1 :]), bins[feature], weights
            )

    def sums(self) -> np.ndarray:
        """Return a flat array of each bin's joint sums with the bins of all later features."""
        return np.concatenate(
            [[], *(histogram.sums().ravel() for histogram in self._tallies)]
        )


def joint_code(codes: Sequence[np.ndarray], group: _FeatureGroup) -> np.ndarray:
    """Return each cell's column index in the joint table of a feature group."""
    shape = _histogram_shape(group)
    index = np.zeros(len(codes[0]), np.min_scalar_type(math.prod(shape)))
    cohort = None
    for feature, n_bins, n_cohorts in group:
        values = codes[feature]
        if values.max() >= n_bins:
            quotient = values // n_bins
            values = values - quotient * n_bins
            cohort = quotient if n_cohorts > 1 else cohort
        index *= n_bins
        index += values
    return (
        index
        if cohort is None
        else index + cohort.astype(index.dtype) * math.prod(shape[1:])
    )


def _histogram_shape(group: Sequence[tuple[int, int, int]]) -> list[int]:
    return [
        max(n_cohorts for _, _, n_cohorts in group),
        *(n_bins for _, n_bins, _ in group),
    ]
