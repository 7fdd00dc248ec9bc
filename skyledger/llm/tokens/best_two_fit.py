"""Best-two-fit bin packing over a histogram of item lengths.

The algorithm depends only on the remaining lengths, so the histogram gives the same result as
packing items individually. Each bin pattern is repeated for as long as it would be chosen again, so
runtime depends on the capacity rather than the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Pack ``histogram[length]`` items of each length, yielding each bin pattern and the number of bins using it.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then replaced
    with two unpacked items if that reduces the unused space.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern, free_space = Counter(), capacity
        while len(eligible_lengths := np.flatnonzero(remaining[: free_space + 1])):
            length = int(eligible_lengths[-1])
            pattern[length] = min(int(remaining[length]), free_space // length)
            remaining[length] -= pattern[length]
            free_space -= pattern[length] * length

        required, shortest = pattern.copy(), min(pattern)
        if (
            free_space
            and pattern.total() > 1
            and sum(pair := _find_best_pair(remaining, shortest + free_space))
            > shortest
        ):
            required.update(pair)
            pattern = required - Counter([shortest])
            np.subtract.at(remaining, list(pair), 1)
            remaining[shortest] += 1

        n_repeats = max(
            0,
            min(
                (int(remaining[length]) - required[length]) // n + 1
                for length, n in pattern.items()
            ),
        )
        for length, n in pattern.items():
            remaining[length] -= n_repeats * n
        yield pattern, n_repeats + 1


def _find_best_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum that fits. Ties go to the most balanced pair to save short items."""
    shorter = np.flatnonzero(remaining[: free_space // 2 + 1])[::-1]
    longest_available = np.maximum.accumulate(
        np.where(remaining > 0, np.arange(len(remaining)), 0)
    )
    longer = longest_available[free_space - shorter]
    sums = np.where((longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0)
    return (
        (int(longer[sums.argmax()]), int(shorter[sums.argmax()])) if sums.any() else ()
    )
