"""Bin completion, based on Korf, "A New Algorithm for Optimal Bin Packing" (2002).

The search branches on whole bins. The largest remaining item must go in some bin, so only the
undominated completions of that bin are explored.

A search that is thousands of bins deep never backtracks to its first choices. It is therefore run
first on small subsets of underfilled bins, where it can finish, and each bin saved there improves
the incumbent solution.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from sensorframe.llm.best_fit import best_fit_decreasing

# Number of completions with nonzero waste to buffer before trying the best one.
LOOKAHEAD = 8
# Target waste of a subset, in multiples of the bin capacity, and its step budget per item.
SUBSET_WASTE_FACTOR = 1.5
SUBSET_STEPS_PER_ITEM = 16
# Random bins, typically full, added to a subset to give its search more sizes to choose from.
SUBSET_EXTRA_BINS = 4
# After this many consecutive subsets without improvement, search all bins together.
MAX_STALLED_ROUNDS = 64

Bin = tuple[int, ...]


class Packing(NamedTuple):
    """Packed bins and a lower ``bound`` on their count, tight unless the search stopped early."""

    bins: list[Bin]
    bound: int


def pack_bins(
    sizes: Sequence[int], capacity: int, max_steps: float = math.inf
) -> Packing:
    """Pack items with positive sizes of at most ``capacity``, minimizing the number of bins.

    Best-fit-decreasing provides the initial incumbent, so the result is never worse than that. It
    is deterministic, and optimal unless the budget of ``max_steps`` completions is exhausted.
    """
    counts = Counter(sizes)
    rng = np.random.default_rng(0)
    best, bound, stalled_rounds = (
        _best_fit(counts, capacity),
        lower_bound(counts, capacity),
        0,
    )
    while len(best) > bound and max_steps > 0 and stalled_rounds < MAX_STALLED_ROUNDS:
        subset_ids = _sample_bins_by_waste(best, capacity, rng)
        subset = [best[bin_id] for bin_id in subset_ids]
        step_budget = min(max_steps, SUBSET_STEPS_PER_ITEM * sum(map(len, subset)))
        repacked, steps_left = _branch_and_bound(subset, capacity, step_budget)
        max_steps -= step_budget - steps_left
        stalled_rounds = stalled_rounds + 1 if len(repacked) == len(subset) else 0
        if not stalled_rounds:
            best = [
                items for bin_id, items in enumerate(best) if bin_id not in subset_ids
            ] + repacked
    best, steps_left = _branch_and_bound(best, capacity, max_steps)
    return Packing(best, len(best) if steps_left > 0 else bound)


def _sample_bins_by_waste(
    bins: list[Bin], capacity: int, rng: np.random.Generator
) -> set[int]:
    """Sample bin indices, weighted by waste, until their total waste is enough to save a bin."""
    wastes = capacity - np.fromiter(map(sum, bins), np.int64, len(bins))
    order = np.argsort(-wastes / rng.exponential(size=len(bins)))[
        : np.count_nonzero(wastes)
    ]
    n_sampled = 1 + np.searchsorted(
        np.cumsum(wastes[order]), SUBSET_WASTE_FACTOR * capacity
    )
    return {
        *order[:n_sampled].tolist(),
        *rng.integers(len(bins), size=SUBSET_EXTRA_BINS).tolist(),
    }


def _branch_and_bound(
    best: list[Bin], capacity: int, max_steps: float
) -> tuple[list[Bin], float]:
    """Try to improve on the incumbent, returning the best packing and the remaining step budget.

    A branch is pruned once it wastes more space than a packing with one fewer bin would allow.
    """
    counts = Counter(chain(*best))
    total_size = sum(map(sum, best))
    min_bins = lower_bound(counts, capacity)
    remaining = _RemainingItems(counts, capacity, max_steps)
    bins, waste, stack = [], 0, []

    def waste_budget() -> int:
        return (len(best) - 1) * capacity - total_size - waste

    while len(best) > min_bins and remaining.steps_left > 0:
        if len(stack) == len(bins):
            stack.append(remaining.fillings(waste_budget()))
        completion = next(
            (items for items in stack[-1] if capacity - sum(items) <= waste_budget()),
            None,
        )
        if completion:
            remaining.change(completion, -1)
            bins.append(completion)
            waste += capacity - sum(completion)
            if not remaining.sizes:
                best = list(bins)
        elif bins:
            stack.pop()
            remaining.change(bins[-1], +1)
            waste -= capacity - sum(bins.pop())
        else:
            break
    return best, remaining.steps_left


def lower_bound(counts: Counter, capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus unavoidable waste.

    Each item larger than half the capacity needs its own bin, leaving a gap that only fits items
    up to the size of that gap. For any size threshold, the gap space at or below it that exceeds
    the total size of the items at or below it must be wasted.
    """
    gap_surplus = np.zeros(capacity + 1, np.int64)
    for size, count in counts.items():
        if 2 * size > capacity:
            gap_surplus[capacity - size] += (capacity - size) * count
        else:
            gap_surplus[size] -= size * count
    total_size = sum(size * count for size, count in counts.items())
    return -(-(total_size + int(gap_surplus.cumsum().max())) // capacity)


def _best_fit(counts: Counter, capacity: int) -> list[Bin]:
    bins = defaultdict(list)
    for size, first, end, bin_id in best_fit_decreasing(counts.items(), capacity):
        bins[bin_id] += [size] * (end - first)
    return list(map(tuple, bins.values()))


class _RemainingItems:
    """A multiset of unpacked items. Bit ``s`` of ``sizes`` is set if any item has size ``s``."""

    def __init__(self, counts: Counter, capacity: int, max_steps: int):
        self.counts = [counts[size] for size in range(capacity + 1)]
        self.sizes = sum(1 << size for size in counts)
        self.capacity = capacity
        self.steps_left = max_steps

    def change(self, items: Sequence[int], delta: int) -> None:
        """Adjust the count of each item by ``delta``: -1 removes it and +1 restores it."""
        for size in items:
            was_available = self.counts[size] > 0
            self.counts[size] += delta
            if was_available != (self.counts[size] > 0):
                self.sizes ^= 1 << size

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated completions for the largest item, roughly fullest first.

        The caller must restore the remaining items to their initial state before each iteration.
        """
        heap = []
        for completion, waste, remaining_sizes in self._maximal_bins():
            if waste <= max_waste and not _is_dominated(
                completion[1:], waste, remaining_sizes
            ):
                heapq.heappush(heap, (waste, len(completion), completion))
                if not waste or len(heap) >= LOOKAHEAD:
                    yield heapq.heappop(heap)[-1]
        yield from (completion for *_, completion in sorted(heap))

    def _maximal_bins(self) -> Iterator[tuple[Bin, int, int]]:
        """Yield ``(bin, waste, remaining_sizes)``, descending, for bins that fit no smaller item."""
        selected = []
        free_space = self.capacity
        max_size = self.capacity
        while self.steps_left > 0:
            while candidate_sizes := self.sizes & (2 << min(free_space, max_size)) - 1:
                max_size = candidate_sizes.bit_length() - 1
                self.change([max_size], -1)
                selected.append(max_size)
                free_space -= max_size
            self.steps_left -= 1
            remaining_sizes = self.sizes
            self.change(selected, +1)
            if selected:
                yield tuple(selected), free_space, remaining_sizes
            if len(selected) < 2:
                return
            free_space = free_space + selected[-1]
            max_size = selected.pop() - 1
            self.change(selected, -1)
        self.change(selected, +1)


def _is_dominated(items: Bin, waste: int, remaining_sizes: int) -> bool:
    """Return whether an unpacked item fits as is, or can replace a smaller or several ``items``."""
    subset_sums = multi_item_sums = 0
    for size in items:
        multi_item_sums |= subset_sums << size
        subset_sums |= subset_sums << size | 1 << size
    dominating_sizes = multi_item_sums
    if waste:
        dominating_sizes |= _dilate_bits(subset_sums | 1, waste - 1) << 1
    return bool(dominating_sizes & remaining_sizes)


def _dilate_bits(bits: int, width: int) -> int:
    """Return ``bits`` with the ``width`` bits above each set bit also set."""
    covered = 0
    while covered < width:
        step = min(covered + 1, width - covered)
        bits = bits | bits << step
        covered = covered + step
    return bits
