"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Each slice of texts queries the filter for its distinct words, n-grams and contexts. The filter
grows with the corpus, so it is broadcast only if its measured size is small enough. If it is too
large for a worker, the queries are shuffled to the filter's partitions in packed arrays, and the
results are shuffled back to their slices as two-byte codes. Both strategies produce the same
scores, and neither shuffles the raw text.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm import bloom
from sensorframe.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    slice_by_size,
    find_runs,
)
from sensorframe.llm.buckets import (
    BucketShuffle,
    RawBytesField,
    Records,
    DeltaVarintField,
    assign_buckets,
)
from sensorframe.llm.corpus import select_text_bytes, deduplicate_by_id
from sensorframe.llm.ngram_filter import (
    GRAM,
    MASS,
    WORD,
    BloomModel,
    Tokens,
    mass_keys,
    lookup_codes,
)
from sensorframe.workspace import materialize_and_clean_shuffles

ADDITIVE_SMOOTHING = 0.1
MAX_FILTER_BYTES = 256 << 20
# Fetch and broadcast the filter in chunks of this size, so Python never assembles it in full.
PORTION_BYTES = 8 << 20
MAX_COMMON_WORDS = 1 << 21
# Most words occur at most this many times. Joining them is cheaper than broadcasting them.
MIN_RARE_THRESHOLD = 2
# Queries are shuffled in this many waves, so only one wave's shuffle data is on disk at a time.
NUM_WAVES = 4

_SCORED_SCHEMA = (
    "doc_id long, n_tokens long, base_score double, score double, rare array<long>"
)
# A slice is identified by the id of its first document.
_SLICES_SCHEMA = "slice long, n_tokens long, stored binary"


class FilterQueries:
    """The distinct ``keys`` to look up in the filter for a slice, and their types (``sorts``)."""

    def __init__(self, tokens: Tokens, order: int):
        self.tokens = tokens
        indices, ngrams = zip(*map(pd.factorize, tokens.grams(order)), strict=True)
        key_groups = [*ngrams, *map(mass_keys, ngrams[:-1])]
        sizes = list(map(len, key_groups))
        self.keys = np.concatenate(key_groups)
        self.sorts = np.repeat(
            [WORD, *[GRAM] * (order - 1), *[MASS] * (order - 1)], sizes
        )
        self._numbers = [*indices, *indices[:-1]]
        self._firsts = lengths_to_offsets(sizes)[:-1]

    def by_position(self, values: np.ndarray) -> list[np.ndarray]:
        """Return the counts of the n-grams ending at each position, then their context masses."""
        return [
            values[offset + idx]
            for offset, idx in zip(self._firsts, self._numbers, strict=True)
        ]

    def answers(self, chunks: list[bloom.Filter], gram_copies: int) -> np.ndarray:
        """Look up each key in the chunk from ``iter_filter_chunks`` that contains its bucket."""
        bucket_ids = assign_buckets(self.keys, len(chunks[0].bounds) - 1)
        codes = np.zeros(len(self.keys), bloom.CODE_DTYPE)
        for chunk in chunks:
            idx = np.flatnonzero((np.diff(chunk.bounds) > 0)[bucket_ids])
            codes[idx] = lookup_codes(
                chunk, self.keys[idx], self.sorts[idx], gram_copies
            )
        return bloom.decode_values(codes)


Scorer = Callable[[FilterQueries, np.ndarray], pa.RecordBatch]


def make_token_probability_fn(
    model: BloomModel, back_off_share: float = 0.6, back_off_prior: float = 30.0
) -> Callable[[FilterQueries, np.ndarray], np.ndarray]:
    """Return a function that computes per-token probabilities from a slice's lookup results.

    A token's probability p starts from its quantised count plus 0.1; all unknown words count as one
    extra word. Each longer context then updates it to (g + b p) / (m + f + b). Here g is the
    n-gram's discounted count, m is the sum of those counts for the context, f is the expected
    contribution of false positives to that sum, and b is ``back_off_share`` of the context's count
    plus ``back_off_prior``. The probabilities for any context therefore sum to 1, within about 3%.
    """
    order = model.order
    total = model.n_quantised + ADDITIVE_SMOOTHING * (model.n_distinct + 1)
    false_positive_mass = (
        model.n_distinct
        * bloom.CELL_FALSE_POSITIVE_RATE ** bloom.required_copies(model.n_distinct)
    )

    def compute_probabilities(
        queries: FilterQueries, results: np.ndarray
    ) -> np.ndarray:
        values = queries.by_position(results)
        counts, masses = values[:order], values[order:]
        probs = np.minimum(1, (counts[0] + ADDITIVE_SMOOTHING) / total)
        for context_len in range(1, order):
            idx = np.flatnonzero(
                np.roll(masses[context_len - 1], 1) * queries.tokens.after(context_len)
            )
            back_off = (
                back_off_share * counts[context_len - 1][idx - 1] + back_off_prior
            )
            denominator = (
                masses[context_len - 1][idx - 1] + false_positive_mass + back_off
            )
            probs[idx] = np.minimum(
                1, (counts[context_len][idx] + back_off * probs[idx]) / denominator
            )
        return probs

    return compute_probabilities


def score_documents(
    docs: DataFrame,
    model: BloomModel,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_common_words: int = MAX_COMMON_WORDS,
    **smoothing: float,
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id``.

    ``score`` is the text's log10 probability from ``make_token_probability_fn``, which receives the
    ``smoothing`` arguments. ``base_score`` is the same sum for the unigram step alone, using exact
    counts. ``n_known`` is the number of tokens found in the vocabulary.

    A null or empty text is scored as one end token. With an empty model all scores are 0. The two
    limits cap the broadcast sizes and never change the result. See the package docstring for how
    ids, long texts, other columns and empty tables are handled.
    """
    exact_total = model.n_tokens + ADDITIVE_SMOOTHING * (model.n_distinct + 1)
    is_common = F.col("count") > _find_rare_threshold(
        model.vocabulary, max_common_words
    )
    sc = docs.sparkSession.sparkContext
    probability_fn = make_token_probability_fn(model, **smoothing)
    common_vocab = sc.broadcast(_collect_vocabulary(model.vocabulary.where(is_common)))

    def score_slice(queries: FilterQueries, results: np.ndarray) -> pa.RecordBatch:
        tokens, (indices, words) = queries.tokens, pd.factorize(queries.tokens.stream)
        exact_counts = _lookup_counts(words, *common_vocab.value)[indices]
        is_rare = (exact_counts == 0) & tokens.after(0)
        columns = {
            "doc_id": tokens.doc_ids,
            "n_tokens": tokens.counts,
            "base_score": tokens.sum(
                np.log10((exact_counts + ADDITIVE_SMOOTHING) / exact_total)
            ),
            "score": tokens.sum(np.log10(probability_fn(queries, results))),
            "rare": to_list_array(
                tokens.stream[is_rare], tokens.sum(is_rare).astype(np.int64)
            ),
        }
        return pa.record_batch(columns)

    filter_bytes = model.parts.agg(F.sum(F.octet_length("cells"))).first()[0] or 0
    strategy = (
        _score_with_broadcast_filter
        if filter_bytes <= max_filter_bytes
        else _score_with_partitioned_filter
    )
    scored = strategy(select_text_bytes(deduplicate_by_id(docs)), model, score_slice)
    common_vocab.destroy()
    return _correct_for_rare_words(scored, model.vocabulary.where(~is_common))


def iter_filter_chunks(model: BloomModel) -> Iterator[bloom.Filter]:
    """Yield chunks of consecutive partitions, each as a filter whose other partitions are empty."""
    size_table = model.parts.select("bucket", F.octet_length("cells")).toArrow()
    sizes = np.zeros(BucketShuffle(model.n_entries).count, np.int64)
    sizes[size_table[0].to_numpy()] = size_table[1].to_numpy()
    offsets = lengths_to_offsets(sizes // 8)
    for chunk in slice_by_size(sizes, PORTION_BYTES):
        bounds = (
            offsets.clip(offsets[chunk.start], offsets[chunk.stop])
            - offsets[chunk.start]
        )
        cells = np.empty(bounds[-1], np.uint64)
        rows = model.parts.where(F.col("bucket").between(chunk.start, chunk.stop - 1))
        for bucket, partition in rows.collect():
            cells[bounds[bucket] : bounds[bucket + 1]] = np.frombuffer(
                partition, np.uint64
            )
        yield bloom.Filter(cells, bounds)


def _score_with_broadcast_filter(
    texts: DataFrame, model: BloomModel, score: Scorer
) -> DataFrame:
    broadcasts = list(
        map(texts.sparkSession.sparkContext.broadcast, iter_filter_chunks(model))
    )
    order = model.order
    copies = bloom.required_copies(model.n_distinct)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [broadcast.value for broadcast in broadcasts]
        for tokens in Tokens.of_texts(batches):
            queries = FilterQueries(tokens, order)
            yield score(queries, queries.answers(chunks, copies))

    scored = materialize_and_clean_shuffles(
        texts.mapInArrow(score_batches, _SCORED_SCHEMA)
    )
    for broadcast in broadcasts:
        broadcast.destroy()
    return scored


def _score_with_partitioned_filter(
    texts: DataFrame, model: BloomModel, score: Scorer
) -> DataFrame:
    """Score via shuffled lookups. Slices are materialized so every read yields the same queries."""
    order = model.order
    copies = bloom.required_copies(model.n_distinct)
    slices = materialize_and_clean_shuffles(
        texts.mapInArrow(_serialize_slices, _SLICES_SCHEMA)
    )
    n_tokens = slices.agg(F.sum("n_tokens")).first()[0] or 0
    routing_fields = {"slice": RawBytesField(np.int64), "number": DeltaVarintField()}
    query_shuffle = BucketShuffle(
        model.n_entries,
        key=RawBytesField(np.int64),
        sort=RawBytesField(np.int8),
        **routing_fields,
    )
    result_shuffle = BucketShuffle(
        order * n_tokens // NUM_WAVES,
        code=RawBytesField(bloom.CODE_DTYPE),
        stored=pa.binary(),
        **routing_fields,
    )

    def emit_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in (
            _deserialize_slice(cell) for batch in batches for cell in batch["stored"]
        ):
            queries = FilterQueries(tokens, order)
            indices = np.arange(len(queries.keys))
            routing = {
                "slice": np.full_like(indices, tokens.doc_ids[0]),
                "number": indices,
            }
            yield query_shuffle.pack(
                queries.keys, key=queries.keys, sort=queries.sorts, **routing
            )

    def run_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream each bucket's queries against its filter partition, which sorts before them."""
        bucket = partition = None
        for batch in batches:
            for start, length in zip(
                *find_runs(batch["bucket"].to_numpy()), strict=True
            ):
                rows = batch.slice(start, length)
                if cells := rows["cells"][0].as_py():
                    bucket = rows["bucket"][0]
                    partition = np.frombuffer(cells, np.uint64)
                if rows["bucket"][0] == bucket:
                    queries, bloom_filter = query_shuffle.unpack(
                        [rows]
                    ), bloom.Filter.of_part(partition)
                    queries["code"] = lookup_codes(
                        bloom_filter, queries.pop("key"), queries.pop("sort"), copies
                    )
                    hit_indices = np.flatnonzero(queries["code"])
                    hits = {
                        name: column[hit_indices] for name, column in queries.items()
                    }
                    yield result_shuffle.pack(hits["slice"], **hits)

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield result_shuffle.pack_delivered(
                batch["slice"].to_numpy(), stored=batch["stored"]
            )

    def score_slices(records: Records) -> Iterator[pa.RecordBatch]:
        for tokens in map(_deserialize_slice, records["stored"]):
            queries = FilterQueries(tokens, order)
            in_slice = records["slice"] == tokens.doc_ids[0]
            codes = np.zeros(len(queries.keys), bloom.CODE_DTYPE)
            codes[records["number"][in_slice]] = records["code"][in_slice]
            yield score(queries, bloom.decode_values(codes))

    def score_wave(wave: int) -> DataFrame:
        wave_slices = slices.where(
            F.pmod(F.xxhash64("slice"), F.lit(NUM_WAVES)) == wave
        )
        queries = query_shuffle.deliver(
            wave_slices.mapInArrow(emit_queries, query_shuffle.schema)
        )
        colocated = queries.unionByName(
            model.parts, allowMissingColumns=True
        ).repartition("bucket")
        results = colocated.sortWithinPartitions("bucket", "kind").mapInArrow(
            run_queries, result_shuffle.schema
        )
        packed_slices = wave_slices.mapInArrow(emit_slices, result_shuffle.schema)
        return materialize_and_clean_shuffles(
            result_shuffle.reduce(
                results, score_slices, _SCORED_SCHEMA, delivered=packed_slices
            )
        )

    return reduce(DataFrame.unionByName, map(score_wave, range(NUM_WAVES)))


def _serialize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each slice to one compressed binary value, with its tokens dictionary-encoded."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for doc_ids, counts, stream in Tokens.of_texts(batches):
        indices, words = pd.factorize(stream)
        columns = [
            to_list_array(array, [len(array)])
            for array in (doc_ids, counts, words, np.int32(indices))
        ]
        row = pa.record_batch(columns, ["doc_ids", "counts", "words", "tokens"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
            writer.write_batch(row)
        serialized = [sink.getvalue().to_pybytes()]
        yield pa.record_batch(
            {"slice": doc_ids[:1], "n_tokens": [len(stream)], "stored": serialized}
        )


def _deserialize_slice(cell: pa.BinaryScalar) -> Tokens:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    row = pa.ipc.open_stream(cell.as_py(), options=options).read_next_batch()
    doc_ids, counts, words, indices = (
        column.values.to_numpy() for column in row.columns
    )
    return Tokens(doc_ids, counts, words[indices])


def _lookup_counts(
    keys: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Look up each key in the sorted ``words`` and return its count, or 0 if it is missing."""
    key_counts = np.zeros(len(keys), np.int64)
    if len(words):
        order = np.argsort(keys)
        idx = np.minimum(np.searchsorted(words, keys[order]), len(words) - 1)
        key_counts[order] = counts[idx] * (words[idx] == keys[order])
    return key_counts


def _find_rare_threshold(vocabulary: DataFrame, max_common_words: int) -> int:
    """Find a count that at most ``max_common_words`` words exceed, using a log-scale histogram."""
    histogram = vocabulary.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.max("count"), F.count("*")
    )
    remaining = max_common_words
    for _, max_count, n_words in sorted(histogram.collect(), reverse=True):
        remaining -= n_words
        if remaining < 0:
            return max(max_count, MIN_RARE_THRESHOLD)
    return MIN_RARE_THRESHOLD


def _collect_vocabulary(vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    words, counts = (column.to_numpy() for column in vocabulary.toArrow().columns)
    order = np.argsort(words)
    return words[order], counts[order]


def _correct_for_rare_words(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Correct the baseline for the ``rare`` words, which the scoring tasks treated as unknown."""
    corrections = (
        scored.select("doc_id", F.explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("count") / ADDITIVE_SMOOTHING + 1)).alias("gain"),
        )
    )
    rows = scored.withColumn("n_common", F.col("n_tokens") - F.size("rare"))
    return rows.join(corrections, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0))).alias("base_score"),
        "score",
    )
