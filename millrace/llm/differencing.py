"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from math import ceil
from typing import NamedTuple

# A window's total load and the indices of its items.
_Window = tuple[int, list[int]]

# Minimum fractional increase in the window count per attempt. Bounds both the number of attempts and the overshoot.
_MIN_GROWTH_RATE = 0.005


class ItemSlice(NamedTuple):
    """A contiguous slice of an item, usually the entire item."""

    item: int
    start: int
    length: int


def balance_windows(sizes: Sequence[int], num_windows: int) -> list[_Window]:
    """Partition items into at most `num_windows` windows of near-equal load.

    Each item starts as its own partial partition. The two partitions with the largest difference between maximum and
    minimum load are merged until one remains. Each merge pairs the heaviest windows of one with the lightest of the
    other so that the differences cancel. A partition is stored as a heap of its non-empty windows.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, max_load, windows), (_, _, other_max_load, other_windows) = (
            heappop(partitions),
            heappop(partitions),
        )
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(max_load, other_max_load)
        other_windows.sort(reverse=True)
        # Skip the leading windows, which pair with empty ones and need no merging.
        for i in range(num_windows - len(windows), len(other_windows)):
            load, items = heappop(windows)
            other_windows[i] = (load + other_windows[i][0], items + other_windows[i][1])
            max_load = max(max_load, other_windows[i][0])
        for window in other_windows:
            heappush(windows, window)
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, windows))
    return partitions[0][3] if partitions else []


def pack_windows(
    sizes: Sequence[int], capacity: int, spare_room: int
) -> list[list[ItemSlice]]:
    """Pack items into balanced windows of at most `capacity`. No item may be larger than `capacity`.

    The window count starts at its lower bound and increases whenever a window overflows. Items are split only if
    another window would push the total unused capacity above `spare_room`. In that case, each overfull window's
    overflow is split off one of its slices, and all slices are rebalanced.
    """
    slices = [ItemSlice(item, 0, size) for item, size in enumerate(sizes)]
    num_windows = -(-sum(sizes) // capacity)
    max_windows = (sum(sizes) + spare_room) // capacity
    while True:
        windows = balance_windows(
            [item_slice.length for item_slice in slices], num_windows
        )
        overfull = [
            (load - capacity, slice_ids)
            for load, slice_ids in windows
            if load > capacity
        ]
        if not overfull:
            return [sorted(slices[i] for i in slice_ids) for _, slice_ids in windows]
        if num_windows < max_windows:
            extra_windows = sum(overflow for overflow, _ in overfull) / capacity
            num_windows = min(
                max_windows,
                num_windows + ceil(max(extra_windows, num_windows * _MIN_GROWTH_RATE)),
            )
        else:
            for overflow, slice_ids in overfull:
                _split_overflow(slices, slice_ids, overflow)


def _split_overflow(
    slices: list[ItemSlice], slice_ids: list[int], overflow: int
) -> None:
    """Split `overflow` off the window's shortest slice that exceeds it, or else halve the longest slice overall."""
    if candidates := [i for i in slice_ids if slices[i].length > overflow]:
        split_idx = min(candidates, key=lambda i: slices[i].length)
        tail_length = overflow
    else:
        split_idx = max(range(len(slices)), key=lambda i: slices[i].length)
        tail_length = slices[split_idx].length // 2
    if tail_length:
        item, start, length = slices[split_idx]
        slices[split_idx] = ItemSlice(item, start, length - tail_length)
        slices.append(ItemSlice(item, start + length - tail_length, tail_length))
