"""Merge several trees into one overlay, so that each cell is aggregated once for all of them."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from doorstep.models.growth import LEAF, OPEN
from doorstep.models.lookup import Lookup, Test

# Above this many regions, finding a cell's region costs more than the shared aggregation saves.
MAX_REGIONS = 64


@dataclass(frozen=True)
class Overlay:
    """A tree whose leaves, called regions, each lie within one leaf of every tree in ``trees``.

    ``split`` is in breadth-first order. ``reached[node, tree]`` is the index of the tree's open
    node that contains the overlay node, or -1 if there is none.
    """

    trees: list[int]
    split: np.ndarray
    reached: np.ndarray

    @classmethod
    def of(cls, tree_id: int, nodes: np.ndarray) -> "Overlay":
        is_open = nodes["split"] == OPEN
        return cls([tree_id], nodes["split"], (is_open * is_open.cumsum() - 1)[:, None])

    @property
    def left(self) -> np.ndarray:
        is_split = self.split >= 0
        return np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(is_split)))

    @property
    def wanted(self) -> np.ndarray:
        """Node indices of the regions that lie in an open node of at least one tree."""
        return np.flatnonzero((self.split < 0) & (self.reached >= 0).any(axis=1))

    def places(self, tests: Sequence[Test]) -> tuple[Lookup, int]:
        """Return a lookup from cell to bucket index, and the number of buckets.

        Each region in ``wanted`` has its own bucket, and any other regions share one extra bucket.
        """
        open_regions = self.wanted
        buckets = np.full(
            len(self.split), len(open_regions), np.min_scalar_type(len(open_regions))
        )
        buckets[open_regions] = np.arange(len(open_regions))
        splits = {
            i: tests[split_id]
            for i, split_id in enumerate(self.split.tolist())
            if split_id >= 0
        }
        return (
            Lookup(self.left, splits, buckets),
            int(buckets[self.split < 0].max()) + 1,
        )

    def joined(self, other: "Overlay", tests: Sequence[Test]) -> "Overlay | None":
        """Subdivide each region by ``other``'s splits. Return ``None`` if too many regions result."""
        self_left, other_left = self.left, other.left
        # Each entry holds a node from each overlay and a per-feature mask of the reachable bins.
        nodes, split = [(0, 0, {})], []
        for i, (self_node, other_node, bin_masks) in enumerate(nodes):
            if len(nodes) >= 2 * MAX_REGIONS:
                return None
            split_id, children = self.split[self_node], [
                (self_left[self_node] + side, other_node) for side in (0, 1)
            ]
            while split_id < 0 <= other.split[other_node]:
                left, right = _split_bin_masks(
                    bin_masks, tests[other.split[other_node]]
                )
                if left and right:
                    split_id = other.split[other_node]
                    children = [
                        (self_node, other_left[other_node] + side) for side in (0, 1)
                    ]
                else:
                    other_node = other_left[other_node] + bool(right)
            nodes[i] = self_node, other_node, bin_masks
            split.append(max(split_id, LEAF))
            if split_id >= 0:
                branches = zip(children, _split_bin_masks(bin_masks, tests[split_id]))
                nodes += [
                    (*child, bin_masks | {tests[split_id][0]: mask})
                    for child, mask in branches
                ]
        self_node, other_node, _ = map(list, zip(*nodes))
        reached = np.hstack([self.reached[self_node], other.reached[other_node]])
        return Overlay(self.trees + other.trees, np.array(split), reached)


def merge_overlays(overlays: Iterable[Overlay], tests: Sequence[Test]) -> list[Overlay]:
    """Greedily merge consecutive overlays while the region count stays within ``MAX_REGIONS``."""
    merged: list[Overlay] = []
    for overlay in overlays:
        if merged and (combined := merged[-1].joined(overlay, tests)):
            merged[-1] = combined
        else:
            merged.append(overlay)
    return merged


def _split_bin_masks(bin_masks: dict[int, int], test: Test) -> tuple[int, int]:
    """Return masks (one byte per bin) of the reachable bins that a test sends left and right."""
    feature, mask = test
    reachable = bin_masks.get(feature, int.from_bytes(b"\1" * len(mask)))
    right = int.from_bytes(mask)
    return reachable & ~right, reachable & right
