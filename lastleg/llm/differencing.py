"""Multiway number partitioning using the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Sequence

Window = tuple[int, tuple[int, ...]]


def balance_windows(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into ``num_windows`` windows of near-equal load.

    Each item starts as its own partial partition. The two partitions with the largest spread are merged repeatedly,
    pairing the heaviest window of one with the lightest of the other, until one partition remains.

    Returns ``(load, item indices)`` tuples in descending order of load. Empty windows are omitted.
    """
    # Negate loads and spreads so that the heaviest window and the partition with the largest spread sort first.
    heap = [(-size, index, [(-size, (index,))]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, merged), (_, _, smaller) = heapq.heappop(heap), heap[0]
        if len(merged) < len(smaller):
            merged, smaller = smaller, merged
        n_empty = num_windows - len(merged)
        for i in range(n_empty, len(smaller)):
            (load, items), (other_load, other_items) = smaller[i], merged.pop()
            smaller[i] = (load + other_load, items + other_items)
        for window in smaller:
            insort(merged, window)
        lightest_load = merged[-1][0] if len(merged) == num_windows else 0
        heapq.heapreplace(heap, (merged[0][0] - lightest_load, tiebreaker, merged))
    return [(-load, items) for _, _, windows in heap for load, items in windows]
