"""Exact Shapley values for a tree ensemble, with absent features marginalised by node cover.

Uses the cooperative game from Lundberg et al., "Consistent Individualized Feature Attribution for
Tree Ensembles" (2018), which decomposes into one small game per leaf. For each feature on the path
to a leaf, let ``share`` be the fraction of the cover that follows the path at that feature's
splits, and ``on_path`` be 1 if the row follows it. The contribution of feature ``i`` is then

    value * (on_path[i] - share[i]) * integral over t from 0 to 1 of
        the product, over j other than i, of (1 - t) * share[j] + t * on_path[j]

because the Shapley weights are Beta integrals. The integrand is a low-degree polynomial, which
Gauss-Legendre quadrature integrates exactly.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from doorstep.models.ensemble import Ensemble

# Leaves that together depend on at most this many split tests share a lookup table, precomputed for
# every outcome of those tests. Contributions of the remaining leaves are computed per row.
_MAX_TESTS_PER_TABLE = 8
_MAX_TABLES = 8192


@dataclass(frozen=True)
class _Leaf:
    value: float
    shares: dict[int, float]
    turns: tuple[
        tuple[int, int, int], ...
    ]  # (feature, split test, 1 if the path branches right)


class Explainer:
    """Computes feature contributions that, with ``base_value``, sum to an ensemble's prediction."""

    def __init__(self, ensemble: Ensemble):
        self.features = sorted({test["feature"] for test in ensemble.tests})
        leaves = list(self._leaves(ensemble))
        self.base_value = float(
            sum(leaf.value * np.prod(list(leaf.shares.values())) for leaf in leaves)
        )

        max_path_features = max(len(leaf.shares) for leaf in leaves)
        points, weights = np.polynomial.legendre.leggauss(
            max((max_path_features + 1) // 2, 1)
        )
        self._points = (points[:, None, None] + 1) / 2
        self._weights = weights[:, None, None] / 2

        groups: list[tuple[set[int], list[_Leaf]]] = []
        self._untabled: list[_Leaf] = []
        for leaf in (leaf for leaf in leaves if leaf.turns):
            tests = {test for _, test, _ in leaf.turns}
            if groups and len(groups[-1][0] | tests) <= _MAX_TESTS_PER_TABLE:
                groups[-1][0].update(tests)
                groups[-1][1].append(leaf)
            elif len(tests) <= _MAX_TESTS_PER_TABLE and len(groups) < _MAX_TABLES:
                groups.append((tests, [leaf]))
            else:
                self._untabled.append(leaf)
        self._tables = [
            self._tabulate(sorted(tests), group_leaves)
            for tests, group_leaves in groups
        ]

    def contributions(self, goes_right: np.ndarray) -> np.ndarray:
        """Return Shapley values of shape (features, input rows), given the split test outcomes."""
        result = np.zeros((len(self.features), goes_right.shape[1]))
        for tests, table in self._tables:
            bitmask = np.zeros(goes_right.shape[1], dtype=np.uint8)
            for test in reversed(tests):
                bitmask += bitmask
                bitmask += goes_right[test]
            bitmask = bitmask.astype(np.intp)
            for feature, values_by_bitmask in table.items():
                result[feature] += values_by_bitmask.take(bitmask)
        for feature, values in self._work_out(self._untabled, goes_right).items():
            result[feature] += values
        return result

    def _tabulate(self, tests: list[int], leaves: list[_Leaf]):
        bitmasks = np.arange(2 ** len(tests))
        outcomes = {test: bitmasks >> bit & 1 for bit, test in enumerate(tests)}
        return tests, self._work_out(leaves, outcomes)

    def _work_out(self, leaves: list[_Leaf], goes_right: Mapping | np.ndarray) -> dict:
        totals = {}
        for leaf in leaves:
            on_path = dict.fromkeys(leaf.shares, True)
            for feature, test, is_right in leaf.turns:
                on_path[feature] = on_path[feature] & (goes_right[test] == is_right)
            share = np.array(list(leaf.shares.values()))[:, None]
            delta = np.array(list(on_path.values())) - share
            factors = share + self._points * delta
            # A factor is zero only where delta is zero, so the substitute divisor has no effect.
            product_of_others = factors.prod(axis=1, keepdims=True) / np.where(
                factors == 0, 1, factors
            )
            values = (
                leaf.value * delta * (self._weights * product_of_others).sum(axis=0)
            )
            for feature, value in zip(leaf.shares, values):
                totals[feature] = totals.get(feature, 0) + value
        return totals

    def _leaves(self, ensemble: Ensemble) -> Iterator[_Leaf]:
        feature_by_test = [
            self.features.index(test["feature"]) for test in ensemble.tests
        ]
        stack = [(root, {}, ()) for root in ensemble.roots]
        while stack:
            node, shares, path = stack.pop()
            if not ensemble.is_split[node]:
                yield _Leaf(ensemble.value[node], shares, path)
                continue
            test = int(ensemble.test[node])
            feature = feature_by_test[test]
            for is_right, child in enumerate(ensemble.children[node]):
                share = (
                    shares.get(feature, 1.0)
                    * ensemble.cover[child]
                    / ensemble.cover[node]
                )
                stack.append(
                    (
                        child,
                        shares | {feature: share},
                        (*path, (feature, test, is_right)),
                    )
                )
