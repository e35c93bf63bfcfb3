"""Deterministic Poisson bootstrap of cells, with no stored samples or RNG state.

Each row gets a Poisson-distributed sample count, so a cell of ``n`` identical rows is sampled
Poisson(``n``) times. For a given seed, the draw depends only on the cell's hash and the tree ID.
Every pass and task retry therefore sees the same sample, regardless of partitioning.
"""

from statistics import NormalDist

import numpy as np

_QUANTILE_BITS = 12

# Cells with up to this many rows use a lookup table; larger ones use a normal approximation.
_TABULATED_ROWS = 64


class Bootstrap:
    """Bootstrap sampler for a block of cells, given their row counts and 64-bit hashes."""

    def __init__(self, n: np.ndarray, hashes: np.ndarray, seed: int):
        self._hashes = hashes.view(np.uint64)
        self._seed = seed % 2**64
        probs = (np.arange(2**_QUANTILE_BITS) + 0.5) / 2**_QUANTILE_BITS
        capped_n = np.minimum(n, _TABULATED_ROWS).astype(np.intp)
        self._table = np.array(
            [_poisson_quantiles(mean, probs) for mean in range(capped_n.max() + 1)]
        )
        self._table_row = capped_n << _QUANTILE_BITS
        self._large = np.flatnonzero(n > _TABULATED_ROWS)
        self._large_n = n[self._large]
        self._normal = np.array(
            [*map(NormalDist().inv_cdf, probs if len(self._large) else [])]
        )

    def draw(self, tree_id: int) -> np.ndarray:
        """Return each cell's bootstrap sample count for the given tree."""
        (multiplier,) = np.random.SeedSequence([self._seed, tree_id]).generate_state(
            1, np.uint64
        )
        hashed = self._hashes * (multiplier | np.uint64(1))
        hashed >>= np.uint64(64 - _QUANTILE_BITS)
        index = hashed.view(np.intp)
        z = self._normal[index[self._large]]
        index += self._table_row
        draws = self._table.take(index)
        draws[self._large] = np.rint(
            self._large_n + np.sqrt(self._large_n) * z + (z * z - 1) / 6
        )
        return draws


def _poisson_quantiles(mean: int, probs: np.ndarray) -> np.ndarray:
    pmf = np.exp(-mean) * np.cumprod([1, *(mean / np.arange(1, 2 * mean + 16))])
    return np.searchsorted(pmf.cumsum(), probs).astype(float)
