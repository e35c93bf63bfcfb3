"""Deterministic random splits with exact sizes, without sorting or shuffling the rows.

Rows are logically ordered by a seeded hash of their key: test rows first, then each fold in turn.
Only the boundary hashes need to be computed. Each row is then assigned by comparing its hash with
them, so the result is stable across file layouts and task retries.
"""

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from doorstep.functions.names import quoted
from doorstep.settings import FOLDS, ORDER_FEATURE_SPEC, SEED, TEST_SHARE
from doorstep.sources.workspace import checkpointed

TRAIN, TEST = "Train", "Test"
IS_TRAIN = f"dataset = '{TRAIN}'"
IS_TEST = f"dataset = '{TEST}'"

# Each search step extends the hash prefix by this many bits, until the buckets are small enough to
# collect to the driver.
_BITS_PER_STEP = 10
_LISTABLE_HASHES = 10_000


def split_train_test(
    df: DataFrame,
    key: str = ORDER_FEATURE_SPEC.key,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``dataset``: ``Test`` for exactly ``ceil(n * test_share)`` rows, else ``Train``."""
    return assign_folds(df, key, test_share, seed, folds=1).drop("fold")


def assign_folds(
    df: DataFrame,
    key: str = ORDER_FEATURE_SPEC.key,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    folds: int = FOLDS,
) -> DataFrame:
    """Add ``dataset`` and, for training rows, a zero-based ``fold``. The key must be unique.

    Folds are equal in size, except that any remainder adds one row to each of the first folds.
    """
    row_hash = f"xxhash64({seed:d}L, {quoted(key)})"
    hashes = df.selectExpr(f"{row_hash} AS hash")
    bucket_counts = _count_by_prefix(hashes, 64 - _BITS_PER_STEP)
    n_rows = sum(bucket_counts.values())
    n_test = math.ceil(n_rows * Fraction(str(test_share)))
    fold_size, remainder = divmod(n_rows - n_test, folds)
    end_ranks = list(
        accumulate([n_test, *(fold_size + (i < remainder) for i in range(folds - 1))])
    )
    hash_by_rank = _find_hashes_at_ranks(
        hashes, bucket_counts, [end for end in end_ranks if end]
    )

    in_test, *fold_conditions = (
        f"{row_hash} <= {hash_by_rank[end]}L" if end else "false" for end in end_ranks
    )
    fold_cases = " ".join(
        f"WHEN {condition} THEN {fold}"
        for fold, condition in enumerate(fold_conditions)
    )
    return df.withColumns(
        {
            "dataset": expr(f"if({in_test}, '{TEST}', '{TRAIN}')"),
            "fold": expr(
                f"CASE WHEN {in_test} THEN NULL {fold_cases} ELSE {folds - 1} END"
            ),
        }
    )


def _count_by_prefix(hashes: DataFrame, shift: int) -> dict[int, int]:
    return dict(sorted(hashes.groupBy(shiftright("hash", shift)).count().collect()))


def _find_hashes_at_ranks(
    hashes: DataFrame, bucket_counts: dict[int, int], ranks: list[int]
) -> dict[int, int]:
    """Find the hash at each one-based rank by radix selection on the prefix buckets.

    The table is scanned once more; any further steps read only the checkpointed boundary buckets.
    """
    shift, relative_ranks = 64 - _BITS_PER_STEP, ranks
    while True:
        prefixes, end_ranks = list(bucket_counts), list(
            accumulate(bucket_counts.values())
        )
        bucket_indices = [bisect_left(end_ranks, rank) for rank in relative_ranks]
        if shift == 0 or not ranks:
            return {rank: prefixes[i] for rank, i in zip(ranks, bucket_indices)}

        boundary_counts = {
            prefixes[i]: bucket_counts[prefixes[i]] for i in sorted(bucket_indices)
        }
        boundary_end_ranks = dict(
            zip(boundary_counts, accumulate(boundary_counts.values()))
        )
        relative_ranks = [
            boundary_end_ranks[prefixes[i]] - (end_ranks[i] - rank)
            for rank, i in zip(relative_ranks, bucket_indices)
        ]
        hashes = hashes.filter(shiftright("hash", shift).isin(list(boundary_counts)))
        if max(boundary_counts.values()) <= _LISTABLE_HASHES:
            shift = 0
        else:
            shift = max(shift - _BITS_PER_STEP, 0)
            hashes = checkpointed(hashes)
        bucket_counts = _count_by_prefix(hashes, shift)
