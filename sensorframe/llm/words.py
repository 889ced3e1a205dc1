"""Split a batch of texts into 64-bit word hashes, lowercasing ASCII letters."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorframe.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64_view,
    flatten_bytes,
    mix64,
    lengths_to_segment_ids,
    ranges,
)

# Lookup tables that flag which byte values count as word characters.
NON_WHITESPACE_ALPHABET = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_ALPHABET = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts; text ``i`` spans ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def grams(self, width: int) -> np.ndarray:
        """Hash the ``width``-word n-gram starting at each position, ignoring text boundaries."""
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        ngrams = self.hashes.copy()
        for offset in range(1, width):
            ngrams *= GOLDEN_GAMMA
            ngrams += padded[offset : offset + len(ngrams)]
        return ngrams

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of each ``width``-word shingle.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        counts = self.counts
        text_starts = self.bounds[:-1]
        ngrams = self.grams(width)
        short_texts = np.flatnonzero((counts > 0) & (counts < width))
        ngrams[text_starts[short_texts]] = 0
        for offset in range(width - 1):
            positions = text_starts[short_texts[counts[short_texts] > offset]]
            ngrams[positions] = (
                ngrams[positions] * GOLDEN_GAMMA + self.hashes[positions + offset]
            )
        n_shingles = np.maximum(counts - width + 1, counts > 0)
        return ngrams[ranges(text_starts, n_shingles)], lengths_to_segment_ids(
            n_shingles
        )


def split_words(texts: pa.Array, alphabet: bytes) -> HashedWords:
    """Split binary texts into words (maximal runs of ``alphabet`` bytes) and hash each in full."""
    empty = pa.scalar(b"", texts.type)
    space = pa.scalar(b" ", texts.type)
    data, bounds = flatten_bytes(pc.binary_join_element_wise(empty, texts, space))
    data = (data.tobytes() + b" " * 8).lower()
    in_word = np.frombuffer(data.translate(alphabet), bool)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]
    return HashedWords(
        _hash_words(data, starts, lengths), np.searchsorted(starts, bounds)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each binary string."""
    data, bounds = flatten_bytes(strings)
    return _hash_words(data.tobytes() + bytes(8), bounds[:-1], np.diff(bounds))


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the hashes of each word's 8-byte chunks, salting each with the remaining byte count."""
    chunks = sliding_uint64_view(data)

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunk = chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(mix64(chunk) + remaining_bytes.view(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_chunks)
    chunk_offsets = 8 * ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes
