"""Detect benchmark contamination in documents using a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A
document can contain the window only if it contains every shingle, so the prefix is just the rarest
one. The window's length and that shingle's offset give one candidate position per prefix match.
Documents are joined to the windows on the prefix and on the full word sequence at that position.

The corpus is scanned twice regardless of benchmark size: once to count shingles and once to find
prefixes. Each scan applies a Bloom filter of bounded size, so only likely matches are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm import bloom
from sensorframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    ranges,
    slice_text_batches,
)
from sensorframe.llm.corpus import (
    select_text_bytes,
    deduplicate_by_id,
    text_bytes,
    exclude_documents,
)
from sensorframe.llm.words import ALPHANUMERIC_ALPHABET, HashedWords, split_words
from sensorframe.workspace import (
    as_lookup,
    materialize_and_clean_shuffles,
    broadcast_if_small,
)

SHINGLE_WORDS = 3
MAX_FILTER_BYTES = 64 << 20
# Gives a false positive rate of six per million as long as the filter fits its byte limit.
FILTER_COPIES = 3

_CANDIDATES_SCHEMA = "doc_id long, n_words long, start long, prefix long, words binary"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Report which words in each document match a window of the ``(item_id, text)`` benchmark.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    window is ``window_words`` consecutive words of an item, or all words of a shorter item. Returns
    ``doc_id``, ``n_words``, ``n_hit``, the matched word positions in ``hit_words``, the sorted
    ``item_ids`` as strings, and a ``contaminated`` flag, set when matches cover at least
    ``min_hit_percent`` of the document's words. ``max_filter_bytes`` never changes the result.

    Documents and items without words match nothing. Duplicate items count once. An item with a
    null id still matches but is omitted from ``item_ids``. An empty benchmark flags no documents.
    See the package docstring for the handling of ids, long texts, other columns and empty tables.
    """
    texts = select_text_bytes(deduplicate_by_id(docs))
    prefix_index = _build_prefix_index(
        texts, _build_benchmark_windows(benchmark, window_words), max_filter_bytes
    )
    windows = prefix_index.select("prefix", "words", "length", "item_id")
    joined = _find_candidates(texts, prefix_index, max_filter_bytes).join(
        broadcast_if_small(windows, F.col("length")), ["prefix", "words"], "left"
    )
    hit_span = F.expr("if(length IS NULL, NULL, (start, start + length - 1 AS last))")
    doc_hits = joined.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(hit_span).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span["start"], span["last"]))
    )
    n_hit = F.size("hit_words").cast("long")
    return doc_hits.withColumn(
        "hit_words", F.sort_array(F.array_distinct(hit_positions))
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "hit_words",
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).where("contaminated")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each window's ``item_id``, ``length``, ``words`` and ``width``-word ``shingles``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 1 << 17):
            words = split_words(batch["data"], ALPHANUMERIC_ALPHABET)
            window_lengths = np.minimum(words.counts, window_words)
            for length in np.unique(window_lengths[window_lengths > 0]):
                item_idx = np.flatnonzero(window_lengths == length)
                width = min(length, SHINGLE_WORDS)
                n_windows = words.counts[item_idx] - length + 1
                starts = ranges(words.bounds[item_idx], n_windows)
                n_shingles = np.full_like(starts, length - width + 1)
                columns = {
                    "item_id": batch["item_id"].take(np.repeat(item_idx, n_windows)),
                    "length": np.full_like(starts, length),
                    "words": _pack_word_hashes(words, starts, length),
                    "shingles": to_list_array(
                        _hash_shingles(words, width)[ranges(starts, n_shingles)],
                        n_shingles,
                    ),
                }
                yield pa.record_batch(columns)

    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("data")
    )
    windows = items.mapInArrow(
        extract_windows,
        "item_id string, length long, words binary, shingles array<long>",
    )
    return materialize_and_clean_shuffles(
        windows.withColumn("width", F.least("length", F.lit(SHINGLE_WORDS)))
    )


def _build_prefix_index(
    texts: DataFrame, windows: DataFrame, max_filter_bytes: int
) -> DataFrame:
    """Return each item's distinct windows, with the rarest shingle as ``prefix`` at ``offset``."""
    key_cols = ["item_id", "length", "width", "words"]
    exploded = windows.select(
        *key_cols, F.posexplode("shingles").alias("offset", "shingle")
    )
    widths = [width for (width,) in windows.select("width").distinct().collect()]
    bloom_bc = _broadcast_bloom_filter(
        exploded.select("shingle").distinct(), max_filter_bytes
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["data"], ALPHANUMERIC_ALPHABET)
            for shingles in (_hash_shingles(words, width) for width in widths):
                batch_counts = np.unique(
                    shingles[_probe_bloom_filter(bloom_bc, shingles)],
                    return_counts=True,
                )
                yield pa.record_batch(list(batch_counts), ["shingle", "n"])

    partial_counts = texts.mapInArrow(count_shingles, "shingle long, n long").groupBy(
        "shingle"
    )
    with_counts = exploded.join(
        as_lookup(partial_counts.agg(F.sum("n").alias("n"))), "shingle", "left"
    )
    rarest = F.min(
        F.struct(F.zeroifnull("n"), "offset", F.col("shingle").alias("prefix"))
    )
    prefixes = with_counts.groupBy(*key_cols).agg(rarest.alias("rarest"))
    return materialize_and_clean_shuffles(
        prefixes.select(*key_cols, "rarest.offset", "rarest.prefix")
    )


def _find_candidates(
    texts: DataFrame, prefix_index: DataFrame, max_filter_bytes: int
) -> DataFrame:
    """Return one ``n_words`` row per document, plus one row per candidate window ``start``.

    The Bloom filter stores each prefix both on its own and tagged with its window's length and
    offset. The number of such shapes is less than the square of the maximum window length.
    """
    shapes = prefix_index.select("width", "length", "offset").distinct().collect()
    tagged_prefix = F.col("prefix").bitwiseXOR(
        F.shiftleft("length", 32) + F.col("offset")
    )
    keys = prefix_index.select(F.explode(F.array("prefix", tagged_prefix))).distinct()
    bloom_bc = _broadcast_bloom_filter(keys, max_filter_bytes)

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["data"], ALPHANUMERIC_ALPHABET)
            doc_ids = batch["doc_id"]
            null_cols = (
                pa.nulls(len(batch), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.binary())
            )
            yield _make_candidate_batch(doc_ids, words.counts, *null_cols)
            for width in {width for width, _, _ in shapes}:
                shingles = _hash_shingles(words, width)
                hits = _probe_bloom_filter(bloom_bc, shingles)
                for _, length, offset in (
                    shape for shape in shapes if shape[0] == width
                ):
                    positions = hits[
                        _probe_bloom_filter(
                            bloom_bc, shingles[hits] ^ (length << 32) + offset
                        )
                    ]
                    doc_idx = words.text_at(positions)
                    start = positions - offset
                    end = positions - offset + length
                    in_bounds = (start >= words.bounds[doc_idx]) & (
                        end <= words.bounds[doc_idx + 1]
                    )
                    doc_idx = doc_idx[in_bounds]
                    start = start[in_bounds]
                    if len(doc_idx):
                        doc_cols = (
                            doc_ids.take(doc_idx),
                            words.counts[doc_idx],
                            start - words.bounds[doc_idx],
                        )
                        word_hashes = _pack_word_hashes(words, start, length)
                        yield _make_candidate_batch(
                            *doc_cols, shingles[start + offset], word_hashes
                        )

    return texts.mapInArrow(emit_candidates, _CANDIDATES_SCHEMA)


def _make_candidate_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), ["doc_id", "n_words", "start", "prefix", "words"]
    )


def _hash_shingles(words: HashedWords, width: int) -> np.ndarray:
    return words.grams(width).view(np.int64)


def _pack_word_hashes(words: HashedWords, starts: np.ndarray, length: int) -> pa.Array:
    """Pack the hashes of ``length`` words from each start position into one binary value."""
    lengths = np.full_like(starts, length)
    return to_binary_array(
        words.hashes[ranges(starts, lengths)], 8 * lengths_to_offsets(lengths)
    )


def _broadcast_bloom_filter(keys: DataFrame, max_bytes: int) -> Broadcast:
    """Build and broadcast a Bloom filter of one column, sized by row count up to ``max_bytes``."""
    keys = materialize_and_clean_shuffles(keys)
    n_cells = min(
        bloom.required_cells(FILTER_COPIES * keys.count()), 1 + max_bytes // 8
    )

    def compute_cell_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = bloom.make_entries(batch[0].to_numpy(), copies=FILTER_COPIES)
            cell_idx, bits = bloom.locate_entry_bits(entries, n_cells)
            yield pa.record_batch({"cell": cell_idx, "bits": bits.view(np.int64)})

    cell_bits = (
        keys.mapInArrow(compute_cell_bits, "cell long, bits long")
        .groupBy("cell")
        .agg(F.bit_or("bits"))
    )
    cells, (cell_idx, bits) = np.zeros(n_cells, np.int64), cell_bits.toArrow().columns
    cells[cell_idx.to_numpy()] = bits.to_numpy()
    return keys.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _probe_bloom_filter(bloom_bc: Broadcast, keys: np.ndarray) -> np.ndarray:
    return bloom.Filter.of_part(bloom_bc.value).holding(keys, copies=FILTER_COPIES)
