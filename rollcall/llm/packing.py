"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of equal size are placed in batches, one bin at a time. The result is the same as placing them individually,
but the cost scales with the number of distinct sizes rather than the number of items.
"""

import bisect
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

# Relative tolerance at which both the minimum-capacity search and bin rebalancing stop.
_CAPACITY_TOLERANCE = 1e-4


class Placement(NamedTuple):
    """Assignment of the next ``count`` items of the histogram entry at index ``entry`` to ``bin``."""

    entry: int
    count: int
    bin: int


class _Node(NamedTuple):
    left: "_Node | None"
    key: tuple[int, int]
    right: "_Node | None"
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    """Build a balanced AVL node from two subtrees whose heights differ by at most two."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(left.left) >= _height(inner):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(left.left, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(right.right) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, right.right),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_best_fit(
    node: _Node | None, size: int
) -> tuple[tuple[int, int] | None, _Node | None]:
    """Return the smallest ``(free_space, bin)`` key that fits ``size`` (or None), and the tree without that key."""
    if node is None:
        return None, None
    if node.key[0] < size:
        best_fit, right = _pop_best_fit(node.right, size)
        return best_fit, _rebalance(node.left, node.key, right) if best_fit else node
    best_fit, left = _pop_best_fit(node.left, size)
    if best_fit:
        return best_fit, _rebalance(left, node.key, node.right)
    successor, right = _pop_best_fit(node.right, size)
    return node.key, _rebalance(node.left, successor, right) if successor else node.left


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> list[Placement]:
    """Pack a histogram of ``(size, count)`` entries, which must be sorted by descending size.

    Each item goes into the bin with the least free space that fits it, with ties going to the oldest bin. If
    none fits, a new bin is opened. An item larger than the capacity gets its own bin.
    """
    open_bins, num_bins, placements = None, 0, []
    for entry, (size, count) in enumerate(histogram):
        while count:
            best_fit, open_bins = _pop_best_fit(open_bins, size)
            if best_fit is None:
                best_fit = (max(capacity, size), num_bins)
                num_bins = num_bins + 1
            free_space, bin_id = best_fit
            num_placed = min(count, free_space // size)
            placements.append(Placement(entry, num_placed, bin_id))
            count -= num_placed
            if free_space > num_placed * size:
                open_bins = _insert(open_bins, (free_space - num_placed * size, bin_id))
    return placements


def find_min_capacity(histogram: Sequence[tuple[int, int]], num_bins: int) -> int:
    """Find the approximate minimum capacity that fits all items in ``num_bins`` bins, which fills them evenly."""

    def fits(capacity: int) -> bool:
        return all(
            placement.bin < num_bins
            for placement in best_fit_decreasing(histogram, capacity)
        )

    # Items larger than the average load each take a bin; the average load of the remaining bins is a lower bound.
    total_size = sum(size * count for size, count in histogram)
    free_bins = num_bins
    for size, count in histogram:
        if size * free_bins <= total_size:
            break
        total_size = total_size - size * count
        free_bins = free_bins - count
    low = max(1, -(-total_size // free_bins)) if total_size else 1
    step = tolerance = max(1, int(low * _CAPACITY_TOLERANCE))
    high = low + tolerance - 1
    while not fits(high):
        low, high, step = high + 1, high + step, 2 * step
    while high - low >= tolerance:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return high


def pack_evenly(histogram: Sequence[tuple[int, int]], num_bins: int) -> list[Placement]:
    """Pack items into ``num_bins`` bins whose loads differ by at most the size of the largest item.

    With tied sizes, best-fit-decreasing can fill some bins completely and leave others empty. Items are therefore
    moved from the fullest bin to the emptiest for as long as that narrows the gap.
    """
    sizes = [size for size, _ in histogram]
    bin_contents = [Counter() for _ in range(num_bins)]
    for entry, count, bin_id in best_fit_decreasing(
        histogram, find_min_capacity(histogram, num_bins)
    ):
        bin_contents[bin_id][entry] += count
    loads = sorted(
        (sum(sizes[entry] * counts[entry] for entry in counts), bin_id)
        for bin_id, counts in enumerate(bin_contents)
    )
    while len(loads) > 1:
        (min_load, emptiest), (max_load, fullest) = loads[0], loads.pop()
        gap = max_load - min_load
        if gap <= min(max_load * _CAPACITY_TOLERANCE, max(sizes[:1], default=0)):
            break
        # Gaps only shrink, so a bin with no item small enough to move never needs to be revisited.
        if movable := [
            entry
            for entry, count in bin_contents[fullest].items()
            if count and sizes[entry] < gap
        ]:
            entry = min(movable, key=lambda candidate: abs(2 * sizes[candidate] - gap))
            count = min(max(gap // (2 * sizes[entry]), 1), bin_contents[fullest][entry])
            bin_contents[fullest][entry] -= count
            bin_contents[emptiest][entry] += count
            del loads[0]
            bisect.insort(loads, (min_load + count * sizes[entry], emptiest))
            bisect.insort(loads, (max_load - count * sizes[entry], fullest))
    assignments = (
        (entry, bin_id, count)
        for bin_id, counts in enumerate(bin_contents)
        for entry, count in counts.items()
        if count
    )
    return [
        Placement(entry, count, bin_id) for entry, bin_id, count in sorted(assignments)
    ]
