"""A log-frequency Bloom filter, after Talbot and Osborne, "Smoothed Bloom filter language models".

A value v is quantised to level 1 + floor(log2 v), and its key is inserted once for each level up to
that. A lookup probes successive levels until one is absent, so levels are never underestimated.
Values that need higher precision also store the mantissa bits that follow the leading one.

The filter is blocked: all bits of an entry fall in one 64-bit cell, so a probe is one memory access.
A probe has a false positive rate of ``CELL_FALSE_POSITIVE_RATE``, and each additional copy of the
entry multiplies the rate by that factor again. The filter has one partition per key bucket, each
sized for its own entries.
"""

import math
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from sensorframe.llm.arrays import GOLDEN_GAMMA, mix64, ranges
from sensorframe.llm.buckets import assign_buckets

BITS_PER_ENTRY = 10
NUM_HASH_BITS = 5
CELL_FALSE_POSITIVE_RATE = 0.018
COPIES, MOST_COPIES = 2, 16
MAX_LEVEL = 64
# Four mantissa bits limit the relative error to 1/32.
FINE_DIGITS = 4
CODE_DTYPE = np.int16


def required_copies(n_absent: int) -> int:
    """Return the copies needed to expect at most about two false positives in ``n_absent`` keys."""
    return max(
        COPIES, math.ceil(math.log(2 / max(n_absent, 1), CELL_FALSE_POSITIVE_RATE))
    )


def make_entries(
    keys: np.ndarray, slots: np.ndarray | int = 1, copies: int = COPIES
) -> np.ndarray:
    """Build the hashed entries that mark 64-bit keys as present in ``slots``, such as a level."""
    return np.concatenate(
        [_hash_entries(keys, slots, copy_index) for copy_index in range(copies)]
    )


def make_level_entries(
    keys: np.ndarray, values: np.ndarray, first_copies: int = COPIES
) -> np.ndarray:
    """Build the level entries for values of at least 1. Only level 1 determines membership."""
    n_upper_levels = np.frexp(values)[1] - 1
    upper_entries = make_entries(
        np.repeat(keys, n_upper_levels), ranges(2, n_upper_levels)
    )
    return np.append(make_entries(keys, 1, first_copies), upper_entries)


def make_fine_entries(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build level and mantissa entries for values of at least 1, as read by ``Filter.codes``."""
    mantissas = (np.frexp(values)[0] * (2 << FINE_DIGITS)).astype(np.int64)
    bit_entries = (
        make_entries(keys[mantissas >> n & 1 > 0], MAX_LEVEL + n)
        for n in range(FINE_DIGITS)
    )
    return np.concatenate([make_level_entries(keys, values), *bit_entries])


def required_cells(n_entries: int) -> int:
    """Return the number of 64-bit cells needed to store ``n_entries`` entries."""
    return 1 + n_entries * BITS_PER_ENTRY // 64


def locate_entry_bits(
    entries: np.ndarray, n_cells: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask of each entry in a partition of ``n_cells`` cells."""
    masks = np.zeros_like(entries)
    for hash_index in range(NUM_HASH_BITS):
        masks |= np.uint64(1) << (entries >> 6 * hash_index & 63)
    return (entries >> 33).view(np.int64) * n_cells >> 31, masks


def build_filter_partition(entries: np.ndarray) -> np.ndarray:
    """Build the cell array of a filter partition containing the given entries."""
    cells = np.zeros(required_cells(len(entries)), np.uint64)
    np.bitwise_or.at(cells, *locate_entry_bits(entries, len(cells)))
    return cells


def quantise_values(values: np.ndarray) -> np.ndarray:
    """Map each value to the midpoint of the integer range of its level. Zero maps to zero."""
    return _level_midpoints(np.frexp(values)[1])


def decode_values(codes: np.ndarray) -> np.ndarray:
    """Decode the output of ``Filter.codes`` into approximate values."""
    levels, mantissas = np.divmod(np.arange(MAX_LEVEL << FINE_DIGITS), 1 << FINE_DIGITS)
    fine_values = np.ldexp(
        (1 << FINE_DIGITS) + mantissas + 0.5, levels - 1 - FINE_DIGITS
    )
    return np.append(_level_midpoints(np.arange(MAX_LEVEL)), fine_values)[codes]


class Filter(NamedTuple):
    """A partitioned Bloom filter. Bucket ``b`` is stored in ``cells[bounds[b] : bounds[b + 1]]``."""

    cells: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_part(cls, cells: np.ndarray) -> "Filter":
        """Create a filter that looks up all keys in a single partition."""
        return cls(cells, np.array([0, len(cells)]))

    def holding(
        self, keys: np.ndarray, slot: int = 1, copies: int = COPIES
    ) -> np.ndarray:
        """Return the indices of the keys present in ``slot``, possibly with false positives."""
        indices = np.arange(len(keys))
        for copy_index in range(copies):
            buckets = (
                assign_buckets(keys, len(self.bounds) - 1)
                if len(self.bounds) > 2
                else 0
            )
            offsets = self.bounds[buckets]
            sizes = self.bounds[buckets + 1] - self.bounds[buckets]
            cell_indices, masks = locate_entry_bits(
                _hash_entries(keys, slot, copy_index), sizes
            )
            cell_values = (
                self.cells.take(offsets + cell_indices, mode="clip")
                if len(self.cells)
                else 0
            )
            hits = np.flatnonzero((cell_values & masks == masks) & (sizes > 0))
            keys, indices = keys[hits], indices[hits]
        return indices

    def codes(
        self,
        keys: np.ndarray,
        first_copies: ArrayLike = COPIES,
        is_fine: ArrayLike = False,
    ) -> np.ndarray:
        """Return a 16-bit code for the stored value of each key, or 0 if the key is absent.

        The code is the key's level or, where ``is_fine`` is set, a number above all levels that
        encodes its level and mantissa bits. ``first_copies`` and ``is_fine`` may vary per key.
        """
        codes = np.zeros(len(keys), CODE_DTYPE)
        for copies in np.flatnonzero(np.bincount(np.atleast_1d(first_copies))):
            group_indices = np.flatnonzero(
                np.broadcast_to(first_copies == copies, len(keys))
            )
            codes[group_indices[self.holding(keys[group_indices], 1, copies)]] = 1
        present_indices = np.flatnonzero(codes)
        for level in range(2, MAX_LEVEL - 1):
            if not len(present_indices):
                break
            present_indices = present_indices[
                self.holding(keys[present_indices], level)
            ]
            codes[present_indices] = level
        fine_indices = np.flatnonzero((codes > 0) & is_fine)
        codes[fine_indices] = MAX_LEVEL + (codes[fine_indices] << FINE_DIGITS)
        for bit in range(FINE_DIGITS):
            codes[fine_indices[self.holding(keys[fine_indices], MAX_LEVEL + bit)]] += (
                1 << bit
            )
        return codes


def _level_midpoints(levels: np.ndarray) -> np.ndarray:
    lower_bounds = 2.0 ** np.arange(MAX_LEVEL)
    return np.append(0, (3 * lower_bounds - 1) / 2)[levels]


def _hash_entries(
    keys: np.ndarray, slots: np.ndarray | int, copy_index: int
) -> np.ndarray:
    salts = np.atleast_1d(slots * MOST_COPIES + copy_index).astype(np.uint64)
    return mix64(keys.view(np.uint64) + salts * GOLDEN_GAMMA)
