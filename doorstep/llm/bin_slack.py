"""Minimum bin slack (Gupta and Ho, 1999) bin packing over a histogram of item lengths.

Each step picks the pattern of remaining lengths that best fills a bin. A pattern stays optimal
until one of its lengths runs out, so it is applied to as many bins as possible at once. Running
time therefore depends on the bin capacity and barely on the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping


def compute_bin_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each bin pattern, as ``{length: count}``, with its number of bins, fullest first."""
    available = [counts.get(length, 0) for length in range(capacity + 1)]

    def allocate_bins(pattern: Counter) -> tuple[Counter, int]:
        n_bins = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= n_bins * count
        return pattern, n_bins

    # Among zero-slack patterns, start with the longest item because it is the hardest to place.
    for max_length in range(capacity, 0, -1):
        while available[max_length]:
            available[max_length] -= 1
            pattern = solve_subset_sum(available, capacity - max_length) + Counter(
                [max_length]
            )
            available[max_length] += 1
            if sum(length * count for length, count in pattern.items()) < capacity:
                break
            yield allocate_bins(pattern)
    while any(available):
        yield allocate_bins(solve_subset_sum(available, capacity))


def solve_subset_sum(available: list[int], capacity: int) -> Counter:
    """Select the items that best fill ``capacity``, at most ``available[length]`` of each length.

    Uses dynamic programming over a bitset, in which bit ``s`` is set if a subset of the items seen
    so far sums to ``s``. Long items are tried first and the search stops at an exact fit, which
    saves short items for later bins.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length in range(capacity, 0, -1):
        remaining = available[length] and min(available[length], capacity // length)
        group_size = 1
        while remaining:
            count = min(group_size, remaining)
            history.append((reachable, length, count))
            reachable |= (reachable << length * count) & capacity_mask
            remaining = remaining - count
            group_size = 2 * group_size
        if reachable.bit_length() > capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, count in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected
