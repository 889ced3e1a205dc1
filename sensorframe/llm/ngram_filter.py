"""Count all n-grams of a corpus and store the counts in a log-frequency Bloom filter.

The filter stores three types of value: the count of each word, the count of each longer n-gram
minus one, and each context's *mass*, the sum of the discounted counts of its continuations. The
discount drops singleton n-grams, so most n-grams take no space. The rest can then use enough bits
that false positives for a context are rare, even across the whole vocabulary.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Tokens are
identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm import bloom
from sensorframe.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_segment_ids,
    ranges,
    slice_text_batches,
)
from sensorframe.llm.buckets import (
    BucketShuffle,
    RawBytesField,
    Records,
    assign_buckets,
)
from sensorframe.llm.corpus import select_text_bytes, deduplicate_by_id, total_bytes
from sensorframe.llm.words import NON_WHITESPACE_ALPHABET, split_words
from sensorframe.operators.columns import union_all
from sensorframe.workspace import materialize_and_clean_shuffles

END_TOKEN = GOLDEN_GAMMA
BYTES_PER_WORD = 6
SLICE_BYTES = 2 << 20
ENTRIES_PER_VALUE = 8
# Keys are counted in this many waves, so only one wave's shuffle data is on disk at a time.
COUNTING_WAVES = 3

WORD, GRAM, MASS = range(3)


class Tokens(NamedTuple):
    """The tokens of a slice of documents. Each is also prefixed with an end token as context."""

    doc_ids: np.ndarray
    counts: np.ndarray
    stream: np.ndarray

    @classmethod
    def of_texts(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Tokens"]:
        """Tokenize the output of ``select_text_bytes`` in slices of bounded size."""
        for batch in slice_text_batches(batches, SLICE_BYTES):
            words = split_words(batch["data"], NON_WHITESPACE_ALPHABET)
            stream = np.insert(
                words.hashes, np.repeat(words.bounds, 2)[1:-1], END_TOKEN
            )
            yield cls(
                batch["doc_id"].to_numpy(), words.counts + 1, stream.view(np.int64)
            )

    def grams(self, order: int) -> list[np.ndarray]:
        """Return the keys of the n-grams ending at each position, for n from 1 to ``order``."""
        ngrams = [self.stream]
        for _ in range(1, order):
            ngrams.append(hash_ngram_keys(np.roll(ngrams[-1], 1), self.stream))
        return ngrams

    def after(self, context_len: int) -> np.ndarray:
        """Return a mask of the document tokens with at least ``context_len`` tokens of context."""
        return ranges(0, self.counts + 1) >= max(1, context_len)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values over the tokens of each document."""
        return np.bincount(
            lengths_to_segment_ids(self.counts + 1), values * self.after(0)
        )


def hash_ngram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each (context, next word) pair into an n-gram key."""
    return (contexts.view(np.uint64) * GOLDEN_GAMMA + words.view(np.uint64)).view(
        np.int64
    )


def mass_keys(contexts: np.ndarray) -> np.ndarray:
    """Return the key under which each context's mass is stored."""
    return ~contexts


def lookup_codes(
    bloom_filter: bloom.Filter,
    keys: np.ndarray,
    key_types: np.ndarray,
    gram_copies: int,
) -> np.ndarray:
    """Look up the filter's ``codes`` for keys of type ``WORD``, ``GRAM`` or ``MASS``."""
    return bloom_filter.codes(
        keys, np.where(key_types == GRAM, gram_copies, bloom.COPIES), key_types == MASS
    )


@dataclass(frozen=True)
class BloomModel:
    """A trained n-gram model. ``parts`` contains the filter's ``cells`` for each ``bucket``.

    The bucket count is derived from ``n_entries``. ``vocabulary`` contains each ``word`` with its
    exact ``count``, for the unigram baseline. The counts sum to ``n_tokens``, or to ``n_quantised``
    after quantisation.
    """

    parts: DataFrame
    vocabulary: DataFrame
    n_entries: int
    order: int
    n_distinct: int
    n_tokens: int
    n_quantised: float


def train_model(docs: DataFrame, order: int = 2) -> BloomModel:
    """Count all n-grams of up to ``order`` tokens, and store the counts in a Bloom filter.

    Counts are pre-aggregated per slice, so frequent words do not become hot keys. A null or empty
    text counts as one end token, and duplicate texts are all counted. Empty input produces an empty
    model. See the package docstring for how ids, long texts and other columns are handled.
    """
    ngram_counts = _count_ngrams(select_text_bytes(deduplicate_by_id(docs)), order)
    words = ngram_counts.where(F.col("sort") == WORD).select(
        F.inline(F.arrays_zip("keys", "values"))
    )
    vocabulary = words.selectExpr("keys AS word", "bigint(values) AS count")
    by_level = vocabulary.groupBy(F.length(F.bin("count")))
    level_stats = by_level.agg(F.count("*"), F.sum("count"), F.min("count")).toArrow()
    _, n_words, n_tokens, min_counts = (
        column.to_numpy() for column in level_stats.columns
    )
    totals = [
        n.item()
        for n in (
            n_words.sum(),
            n_tokens.sum(),
            n_words @ bloom.quantise_values(min_counts),
        )
    ]

    n_entries = ENTRIES_PER_VALUE * (
        ngram_counts.agg(F.sum(F.size("keys"))).first()[0] or 0
    )
    partitions = _build_filter_partitions(
        ngram_counts, n_entries, bloom.required_copies(totals[0])
    )
    return BloomModel(partitions, vocabulary, n_entries, order, *totals)


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams into ``keys`` and ``values`` arrays by ``sort``. Masses are partial sums."""
    int64_field = RawBytesField(np.int64)
    int32_field = RawBytesField(np.int32)
    n_records = order * total_bytes(texts) // BYTES_PER_WORD // COUNTING_WAVES
    shuffle = BucketShuffle(
        n_records,
        word=int64_field,
        word_count=int32_field,
        context=int64_field,
        last=int64_field,
        count=int32_field,
    )

    def emit_counts(
        wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tokens in Tokens.of_texts(batches):
            ngrams = tokens.grams(order)
            word_positions, *ngram_positions = (
                np.flatnonzero(
                    tokens.after(context_len) & (keys % COUNTING_WAVES == wave)
                )
                for context_len, keys in enumerate(ngrams)
            )
            words, counts = np.unique(tokens.stream[word_positions], return_counts=True)
            yield shuffle.pack(words, word=words, word_count=counts)
            for context_keys, idx in zip(ngrams, ngram_positions, strict=False):
                contexts, last_words, counts = _sum_ngram_counts(
                    context_keys[idx - 1], tokens.stream[idx], None
                )
                keys = hash_ngram_keys(contexts, last_words)
                yield shuffle.pack(
                    keys, context=contexts, last=last_words, count=counts
                )

    def merge_counts(records: Records) -> Iterator[pa.RecordBatch]:
        contexts, last_words, counts = _sum_ngram_counts(
            *map(records.get, ("context", "last", "count"))
        )
        contexts, last_words, counts = (
            column[counts > 1] for column in (contexts, last_words, counts - 1)
        )
        by_type = {
            WORD: _sum_by_key(records["word"], records["word_count"]),
            GRAM: (hash_ngram_keys(contexts, last_words), counts),
            MASS: _sum_by_key(mass_keys(contexts), bloom.quantise_values(counts)),
        }
        sizes = [len(keys) for keys, _ in by_type.values()]
        keys, values = (
            np.concatenate(column) for column in zip(*by_type.values(), strict=True)
        )
        columns = [
            list(by_type),
            to_list_array(keys, sizes),
            to_list_array(values.astype(float), sizes),
        ]
        yield pa.record_batch(columns, ["sort", "keys", "values"])

    schema = "sort long, keys array<long>, values array<double>"
    partial_counts = (
        texts.mapInArrow(partial(emit_counts, wave), shuffle.schema)
        for wave in range(COUNTING_WAVES)
    )
    return union_all(
        materialize_and_clean_shuffles(shuffle.reduce(wave, merge_counts, schema))
        for wave in partial_counts
    )


def _build_filter_partitions(
    ngram_counts: DataFrame, n_entries: int, gram_copies: int
) -> DataFrame:
    shuffle = BucketShuffle(
        n_entries,
        key=RawBytesField(np.int64),
        sort=RawBytesField(np.int8),
        value=RawBytesField(np.float64),
    )

    def emit_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = (
                batch[name].flatten().to_numpy() for name in ("keys", "values")
            )
            key_types = np.repeat(
                batch["sort"].to_numpy(), batch["keys"].value_lengths()
            )
            yield shuffle.pack(keys, key=keys, sort=key_types, value=values)

    def build_partitions(records: Records) -> Iterator[pa.RecordBatch]:
        bucket_ids = assign_buckets(records["key"], shuffle.count)
        for bucket in pd.unique(bucket_ids):
            masks = (
                (bucket_ids == bucket) & (records["sort"] == key_type)
                for key_type in (WORD, GRAM, MASS)
            )
            words, ngrams, masses = (
                (records["key"][mask], records["value"][mask]) for mask in masks
            )
            entries = [
                bloom.make_level_entries(*words),
                bloom.make_level_entries(*ngrams, gram_copies),
                bloom.make_fine_entries(*_sum_by_key(*masses)),
            ]
            cells = bloom.build_filter_partition(np.concatenate(entries))
            yield pa.record_batch({"bucket": [bucket], "cells": [cells.tobytes()]})

    packed_records = ngram_counts.mapInArrow(emit_records, shuffle.schema)
    return materialize_and_clean_shuffles(
        shuffle.reduce(packed_records, build_partitions, "bucket long, cells binary")
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    group_ids, unique_keys = pd.factorize(keys)
    return unique_keys, np.bincount(group_ids, values)


def _sum_ngram_counts(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (context, word) pairs with their summed counts."""
    group_ids, unique_keys = pd.factorize(hash_ngram_keys(contexts, words))
    representative_idx = np.empty(len(unique_keys), np.int64)
    representative_idx[group_ids] = np.arange(len(group_ids))
    return (
        contexts[representative_idx],
        words[representative_idx],
        np.bincount(group_ids, counts),
    )
