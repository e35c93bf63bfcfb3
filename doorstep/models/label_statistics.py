"""Target encoding for categorical boosting, based on the mean label of each level.

Including a row's own label in the mean would cause target leakage (Prokhorenkova et al., 2018). Rows
are therefore split into cohorts, and training uses each level's mean over the other cohorts only.

Levels are ranked by quantized mean, with ties broken by level code. Two levels thus never share a
rank, and noise does not reorder levels with equal means from one cohort to the next.
"""

import math
from dataclasses import dataclass

import numpy as np

N_COHORTS = 8

# Smoothing weight, in rows, that shrinks each level's mean towards the global mean.
_PRIOR_WEIGHT = 1.0

_STEPS_PER_STDDEV = 16


@dataclass(frozen=True)
class LabelStatistics:
    """Target-encoded ranks in ``range(size)``. A split can fall between any two ranks.

    ``fitting`` holds the training rank for each cohort and level, ``final`` the inference rank for
    each level, and ``unseen`` the rank for levels absent from the training data.
    """

    fitting: np.ndarray
    final: np.ndarray
    unseen: int
    size: int


def compute_label_statistics(
    counts: np.ndarray, label_sums: np.ndarray
) -> LabelStatistics:
    """Rank levels from the count and label sum of each cohort (rows) and level (columns)."""
    n_levels = counts.shape[1]
    centered_sums = label_sums - counts * (label_sums.sum() / counts.sum())
    step = _estimate_label_stddev(counts, centered_sums) / _STEPS_PER_STDDEV or 1.0

    def sort_keys(count: np.ndarray, label_sum: np.ndarray) -> np.ndarray:
        quantized_means = np.rint(label_sum / (count + _PRIOR_WEIGHT) / step)
        return quantized_means * (n_levels + 1) + np.arange(n_levels)

    level_n = counts.sum(axis=0)
    level_sum = centered_sums.sum(axis=0)
    keys = np.vstack(
        [
            sort_keys(level_n - counts, level_sum - centered_sums),
            sort_keys(level_n, level_sum),
        ]
    )
    unique_keys = np.unique(np.append(keys, n_levels))
    ranks = np.searchsorted(unique_keys, keys)
    return LabelStatistics(
        ranks[:-1],
        ranks[-1],
        int(np.searchsorted(unique_keys, n_levels)),
        len(unique_keys),
    )


def _estimate_label_stddev(counts: np.ndarray, centered_sums: np.ndarray) -> float:
    """Estimate the label's standard deviation from between-level and within-level variance."""
    level_n = counts.sum(axis=0)
    ss_between = (np.square(centered_sums.sum(axis=0)) / np.maximum(level_n, 1)).sum()
    ss_within = max(
        (np.square(centered_sums) / np.maximum(counts, 1)).sum() - ss_between, 0
    )
    degrees_of_freedom = np.count_nonzero(counts) - np.count_nonzero(level_n)
    return math.sqrt(ss_between / counts.sum() + ss_within / max(degrees_of_freedom, 1))
