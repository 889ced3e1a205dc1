"""Re-Pair compression of token ids (Larsson and Moffat, "Off-line dictionary-based compression").

Each frequent pair of adjacent symbols becomes a rule, and its occurrences are replaced with that
rule's nonterminal until no frequent pairs remain. Each round replaces many pairs at once. When two
overlap, the more frequent one takes priority, as it would with sequential replacement.

Symbols below ``n_terminals`` are token ids, and symbol ``n_terminals + i`` refers to rule ``i``.
"""

from typing import NamedTuple

import numpy as np

from sensorframe.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    ranges,
    find_runs,
)

# A rule costs two symbols and a length, and saves one symbol per use.
MIN_PAIR_COUNT = 4


class Grammar(NamedTuple):
    """Production rules, stored as rows of two symbols, and their expanded lengths in tokens."""

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray

    def expand(
        self, symbols: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Expand ``symbols`` and return the tokens in the range ``[start, end)``.

        The stored lengths give the offsets of both halves of a rule, so symbols outside the range
        are skipped without being expanded.
        """
        sizes = np.append(np.ones(self.n_terminals, np.int64), self.lengths)
        offsets = lengths_to_offsets(sizes[symbols]) - start
        n_tokens = max(0, offsets[-1] if end is None else min(offsets[-1], end - start))
        is_partial = start > 0 or n_tokens < offsets[-1]
        tokens = np.empty(n_tokens, "<u4")
        offsets = offsets[:-1]
        while len(symbols):
            if is_partial:
                overlaps = (offsets < n_tokens) & (offsets + sizes[symbols] > 0)
                symbols = symbols[overlaps]
                offsets = offsets[overlaps]
            is_terminal = symbols < self.n_terminals
            terminal_idx = np.flatnonzero(is_terminal)
            nonterminal_idx = np.flatnonzero(~is_terminal)
            tokens[offsets[terminal_idx]] = symbols[terminal_idx]
            left, right = self.rules.take(
                symbols[nonterminal_idx] - self.n_terminals, axis=0
            ).T
            offsets = offsets[nonterminal_idx]
            symbols = np.append(left, right)
            offsets = np.append(offsets, offsets + sizes[left])
        return tokens


class CompressedTexts(NamedTuple):
    """Compressed texts, where ``symbols[bounds[i] : bounds[i + 1]]`` expands to text ``i``."""

    grammar: Grammar
    symbols: np.ndarray
    bounds: np.ndarray


def compress(
    token_ids: np.ndarray, offsets: np.ndarray, min_count: int = MIN_PAIR_COUNT
) -> CompressedTexts:
    """Compress the texts ``token_ids[offsets[i] : offsets[i + 1]]`` with one shared grammar.

    Rules never cross text boundaries, and each is used at least ``min_count`` times when created.

    An infrequent pair cannot become frequent through later replacements. Symbols between two such
    pairs are finalized and leave the working set, so each round processes only what can change.
    """
    n_terminals = int(token_ids.max(initial=0)) + 1
    symbols = token_ids.astype(np.int64)
    positions = np.arange(len(token_ids))
    final_symbols = np.full(len(token_ids), -1)
    can_pair = np.ones(len(token_ids), bool)
    can_pair[offsets[offsets > 0] - 1] = False
    rules = [np.empty((0, 2), np.int64)]
    sizes = np.ones(n_terminals, np.int64)

    while len(starts := np.flatnonzero(can_pair)):
        pairs, pair_codes, counts = _factorize_keys(
            symbols[starts] * len(sizes) + symbols[starts + 1]
        )
        can_pair[starts] = (counts >= min_count)[pair_codes]
        selected = _select_replacements(
            starts, pair_codes, counts, len(symbols), min_count
        )
        if not len(selected):
            break
        is_new_rule = np.bincount(pair_codes[selected], minlength=len(pairs)) > 0
        rules.append(np.stack(np.divmod(pairs[is_new_rule], len(sizes)), axis=1))
        replace_idx = starts[selected]
        symbols[replace_idx] = (
            len(sizes) - 1 + np.cumsum(is_new_rule)[pair_codes[selected]]
        )
        sizes = np.append(sizes, sizes[rules[-1]].sum(axis=1))

        is_active = can_pair | np.roll(can_pair, 1)
        inactive_idx = np.flatnonzero(~is_active)
        final_symbols[positions[inactive_idx]] = symbols[inactive_idx]
        can_pair[replace_idx], is_active[replace_idx + 1] = (
            can_pair[replace_idx + 1],
            False,
        )
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        positions = positions[active_idx]
        can_pair = can_pair[active_idx]

    final_symbols[positions] = symbols
    remaining_idx = np.flatnonzero(final_symbols >= 0)
    grammar = Grammar(n_terminals, np.concatenate(rules), sizes[n_terminals:])
    return CompressedTexts(
        grammar, final_symbols[remaining_idx], np.searchsorted(remaining_idx, offsets)
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the inverse indices, and the count of each distinct key."""
    shift = len(keys).bit_length()
    if int(keys.max()).bit_length() + shift > 63:
        return np.unique(keys, return_inverse=True, return_counts=True)
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = np.sort(keys << shift | np.arange(len(keys)))
    sorted_keys = packed >> shift
    run_starts, counts = find_runs(sorted_keys)
    codes = np.empty_like(keys)
    codes[packed & (1 << shift) - 1] = lengths_to_segment_ids(counts)
    return sorted_keys[run_starts], codes, counts


def _select_replacements(
    starts: np.ndarray,
    pair_codes: np.ndarray,
    counts: np.ndarray,
    n_symbols: int,
    min_count: int,
) -> np.ndarray:
    """Select the occurrences to replace: those with higher priority than both overlapping pairs.

    Pairs with similar counts are ordered pseudorandomly, so a long repeat shrinks by a third per
    round rather than by one symbol. In a run of identical symbols, only alternate pairs qualify.
    """
    count_bins = (4 * np.log2(counts)).astype(np.int64) * (counts >= min_count)
    tiebreakers = (mix64(np.arange(len(counts))) >> 33).view(np.int64)
    priorities = np.zeros(n_symbols + 1, np.int64)
    priorities[starts + 1] = ((count_bins << 32 | tiebreakers) * (count_bins > 0))[
        pair_codes
    ]

    repeat_idx = 1 + np.flatnonzero(
        (priorities[1:] == priorities[:-1]) & (priorities[1:] > 0)
    )
    _, run_lengths = find_runs(repeat_idx - np.arange(len(repeat_idx)))
    priorities[repeat_idx[ranges(0, run_lengths) % 2 == 0]] = 0

    is_peak = (priorities[1:-1] > priorities[:-2]) & (priorities[1:-1] > priorities[2:])
    peaks = np.flatnonzero(is_peak[starts])
    peak_counts = np.bincount(pair_codes[peaks], minlength=len(counts))
    return peaks[peak_counts[pair_codes[peaks]] >= min_count]
