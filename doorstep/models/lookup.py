"""Vectorized tree evaluation on a batch of cells, using uint8 arithmetic where possible."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from functools import cache, lru_cache

import numpy as np

from doorstep.models.growth import walk_small_tree

# A tree with at most _TABULATED_TESTS distinct tests becomes a lookup table indexed by their
# outcomes. Otherwise, all splits within the first _WALKED_NODES nodes are evaluated on all cells,
# and the rest of the tree is traversed one level at a time.
_TABULATED_TESTS, _WALKED_NODES = 12, 127

# Tests whose outcome changes at no more than this many codes use comparisons, which are faster
# than a table lookup.
_MAX_COMPARED_EDGES = 6

# A split condition: a feature index and a mask with one byte per code (1 = goes right).
Test = tuple[int, bytes]


class Lookup:
    """A callable that maps cells' feature codes to the ``values`` of the leaves they reach.

    Nodes are in breadth-first order, and ``splits`` holds the test of each internal node. A leaf is
    its own ``left`` child; a right child directly follows its sibling.
    """

    def __init__(
        self, left: np.ndarray, splits: Mapping[int, Test], values: np.ndarray
    ):
        test_ids: dict[Test, int] = {}
        self.left = left
        self.test = np.full(len(left), -1)
        for node_id, test in splits.items():
            self.test[node_id] = test_ids.setdefault(test, len(test_ids))
        self.tests, self.values = list(test_ids), values
        if len(test_ids) <= _TABULATED_TESTS:
            pattern = np.arange(2 ** len(test_ids))
            node = np.zeros_like(pattern)
            bit = self.test % (len(test_ids) + 1)
            while self.test[node].max() >= 0:
                node = left[node] + (pattern >> bit[node] & 1)
            self.values = values[node]
            self.left = None
            self.test = None

    def __call__(
        self, codes: Sequence[np.ndarray], evaluate_test: Callable
    ) -> np.ndarray:
        """Return each cell's leaf value.

        ``codes`` has one array per feature, and ``evaluate_test`` is ``outcomes(codes)``.
        """
        if not self.tests:
            return self.values.repeat(len(codes[0]))
        # Indices are always in range; mode="wrap" is used only because it is the fastest mode.
        if self.left is not None:
            return self.values.take(self._walk(codes, evaluate_test), mode="wrap")
        return self.values.take(
            _pack_bits([*map(evaluate_test, self.tests)]), mode="wrap"
        )

    def plus(self, other: "Lookup") -> "Lookup | None":
        """Return a lookup for the sum of both, or ``None`` if there are too many tests to tabulate."""
        tests = list(dict.fromkeys([*self.tests, *other.tests]))
        if len(tests) > _TABULATED_TESTS:
            return None
        other_pattern = np.zeros(1, np.intp)
        for test in tests:
            bit = 1 << other.tests.index(test) if test in other.tests else 0
            other_pattern = np.concatenate([other_pattern, other_pattern + bit])
        merged = copy(self)
        other_values = other.values.take(other_pattern).reshape(-1, len(self.values))
        merged.tests, merged.values = tests, (other_values + self.values).ravel()
        return merged

    def _walk(self, codes: Sequence[np.ndarray], evaluate_test: Callable) -> np.ndarray:
        top_nodes = np.flatnonzero((self.test >= 0) & (self.left + 1 < _WALKED_NODES))
        children = {
            i: (left, left + 1)
            for i, left in zip(top_nodes.tolist(), self.left[top_nodes].tolist())
        }
        node = walk_small_tree(
            children, lambda i: evaluate_test(self.tests[self.test[i]])
        )
        if len(self.left) <= _WALKED_NODES:
            return node

        features, masks = zip(*self.tests)
        code_offsets = np.multiply(features, len(node))[self.test]
        mask_offsets = np.cumsum([0, *map(len, masks)])[self.test]
        codes = np.concatenate(codes)
        masks = np.frombuffer(b"".join(masks), np.uint8)
        node = node.astype(np.intp)
        is_split = self.test >= 0
        while len(active := np.flatnonzero(is_split.take(node, mode="wrap"))):
            current = node.take(active, mode="wrap")
            code = codes.take(
                code_offsets.take(current, mode="wrap") + active, mode="wrap"
            )
            goes_right = masks.take(
                mask_offsets.take(current, mode="wrap") + code, mode="wrap"
            )
            node[active] = self.left.take(current, mode="wrap") + goes_right
        return node


def merge_lookups(lookups: Iterable[Lookup]) -> list[Lookup]:
    """Merge consecutive lookups where possible, preserving their sum (exactly, for integers)."""
    merged: list[Lookup] = []
    for lookup in lookups:
        if merged and (combined := merged[-1].plus(lookup)):
            merged[-1] = combined
        else:
            merged.append(lookup)
    return merged


def _pack_bits(bits: Sequence[np.ndarray]) -> np.ndarray:
    """Pack up to 16 bit arrays into integers, least significant bit first, one byte at a time."""
    if len(bits) > 8:
        return _pack_bits(bits[8:]) * np.uint16(256) + _pack_bits(bits[:8])
    packed = bits[-1].copy()
    for bit in reversed(bits[:-1]):
        packed += packed
        packed += bit
    return packed


def outcomes(codes: Sequence[np.ndarray]) -> Callable[[Test], np.ndarray]:
    """Return an LRU-cached function that evaluates a test on every cell (1 = goes right)."""

    @cache
    def remainders(feature: int, period: int) -> np.ndarray:
        values = codes[feature]
        return values if values.max() < period else values - values // period * period

    @lru_cache
    def evaluate_test(test: Test) -> np.ndarray:
        values, mask = codes[test[0]], test[1]
        period, edges = _edges(mask)
        if 0 < len(edges) <= _MAX_COMPARED_EDGES:
            values = remainders(test[0], period) if period < len(mask) else values
            goes_right = values < edges[0] if mask[0] else values >= edges[0]
            for edge in edges[1:]:
                goes_right ^= values >= edge
            return goes_right.view(np.uint8)
        if values.dtype == np.uint8:
            return np.frombuffer(
                values.tobytes().translate(mask[:256].ljust(256)), np.uint8
            )
        return np.frombuffer(mask, np.uint8).take(values)

    return evaluate_test


def _edges(mask: bytes) -> tuple[int, list[int]]:
    """Return the mask's period (it may repeat per cohort) and where it flips within one period."""
    period = (mask + mask).find(mask, 1)
    edges = []
    offset = 0
    while (offset := mask.find(1 - mask[offset], offset, period)) > 0:
        edges.append(offset)
    return period, edges


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Downcast codes or counts to the smallest dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max())))
