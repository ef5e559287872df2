"""Best-fit-decreasing bin packing on a histogram of item sizes.

The best-fit bin for an item remains the best fit for items of the same size until it is full, so
equal-sized items are placed in bulk with the same result as placing them one at a time.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from operator import neg
from typing import NamedTuple

# (item size, item count) pairs, sorted by descending size.
Histogram = Sequence[tuple[int, int]]

# (remaining capacity, bin id)
Bin = tuple[int, int]

# Relative tolerance of the search for the minimum capacity.
_CAPACITY_TOLERANCE = 1e-4


class BinAssignment(NamedTuple):
    """An assignment of the next ``items`` items, in descending size order, to ``bin``."""

    items: int
    bin: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[BinAssignment]:
    """Assign each item to the fullest bin it fits in, opening a new bin only if there is none.

    Ties are broken by lowest bin id. An item larger than ``capacity`` gets its own bin.
    """
    assignments: list[BinAssignment] = []
    tree, num_bins = None, 0
    for size, count in histogram:
        while count:
            if best_fit := _ceiling(tree, (size, 0)):
                (free_space, bin_id), tree = best_fit, _remove(tree, best_fit)
            else:
                free_space = max(capacity, size)
                bin_id = num_bins
                num_bins = num_bins + 1
            num_placed = min(count, free_space // size) if size else count
            assignments.append(BinAssignment(num_placed, bin_id))
            tree = _insert(tree, (free_space - num_placed * size, bin_id))
            count -= num_placed
    return assignments


def find_min_capacity(histogram: Histogram, num_bins: int) -> int:
    """Approximate the minimum capacity that fits the items in ``num_bins`` bins, to balance loads.

    Items larger than the average load each get their own bin and are excluded from the average.
    """
    total_size = sum(size * count for size, count in histogram)
    shared_bins = num_bins
    for size, count in histogram:
        if count >= shared_bins or size * shared_bins <= total_size:
            break
        total_size = total_size - size * count
        shared_bins = shared_bins - count

    def fits(capacity: int) -> bool:
        return all(
            assignment.bin < num_bins
            for assignment in best_fit_decreasing(histogram, capacity)
        )

    lower_bound = max(-(-total_size // shared_bins), 1) - 1
    precision = step = max(1, int(lower_bound * _CAPACITY_TOLERANCE))
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > precision:
        step //= 2
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + step


def rebalance_bins(
    histogram: Histogram, assignments: Sequence[BinAssignment], num_bins: int
) -> list[BinAssignment]:
    """Rebalance a packing by moving items to the least-loaded bin while that narrows a load gap.

    Best fit leaves all the spare capacity in its last bins. After rebalancing, no two loads differ
    by more than the largest item, and no bin is empty while another has two items.
    """
    bins = [_BinContents() for _ in range(num_bins)]
    assignment_iter = iter(assignments)
    for size, count in histogram:
        while count:
            assignment = next(assignment_iter)
            bins[assignment.bin].add(size, assignment.items)
            count -= assignment.items
    while True:
        least_loaded, *donors = sorted(bins, key=lambda b: b.load)
        if not any(donor.give_to(least_loaded) for donor in reversed(donors)):
            break
    placements = sorted(
        (-size, bin_id) for bin_id in range(num_bins) for size in bins[bin_id].counts
    )
    return [
        BinAssignment(bins[bin_id].counts[-neg_size], bin_id)
        for neg_size, bin_id in placements
    ]


class _BinContents:
    """The total load of one bin and its item counts by size."""

    def __init__(self) -> None:
        self.load = 0
        self.counts = Counter()
        self._falling = []

    def add(self, size: int, count: int) -> None:
        if size not in self.counts:
            insort(self._falling, size, key=neg)
        self.load += size * count
        self.counts[size] += count
        if not self.counts[size]:
            del (
                self.counts[size],
                self._falling[bisect_left(self._falling, -size, key=neg)],
            )

    def give_to(self, other: _BinContents) -> bool:
        """Move about half the load gap to ``other``. Return False if no item is below the gap."""
        gap = self.load - other.load
        if not self._falling or self._falling[-1] >= gap:
            return False
        size_index = bisect_left(
            self._falling, -(gap // 2), hi=len(self._falling) - 1, key=neg
        )
        size = self._falling[size_index]
        count = min(self.counts[size], max(gap // (2 * size), 1))
        self.add(size, -count)
        other.add(size, count)
        return True


class _AvlNode(NamedTuple):
    """A node of the AVL tree of open bins."""

    left: _AvlNode | None
    key: Bin
    right: _AvlNode | None
    height: int


def _height(node: _AvlNode | None) -> int:
    return node.height if node else 0


def _make_node(left: _AvlNode | None, key: Bin, right: _AvlNode | None) -> _AvlNode:
    return _AvlNode(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _AvlNode | None, key: Bin, right: _AvlNode | None) -> _AvlNode:
    """Build a balanced node, rotating if needed. The subtree heights must differ by at most two."""
    if _height(left) > _height(right) + 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, child_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), child_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, child_key, outer),
        )
    return _make_node(left, key, right)


def _ceiling(node: _AvlNode | None, key: Bin) -> Bin | None:
    """Return the smallest key greater than or equal to ``key``, or None if there is none."""
    best = None
    while node:
        best, node = (node.key, node.left) if node.key >= key else (best, node.right)
    return best


def _insert(node: _AvlNode | None, key: Bin) -> _AvlNode:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _remove(node: _AvlNode, key: Bin) -> _AvlNode | None:
    if key < node.key:
        return _rebalance(_remove(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _remove(node.right, key))
    if successor := _ceiling(node.right, key):
        return _rebalance(node.left, successor, _remove(node.right, successor))
    return node.left
