"""Prefilter a corpus to the candidate regions that may contain long repeated substrings.

A window's minimizer is the smallest hash among its half-length substrings. Equal windows have equal
minimizers, so a window whose minimizer occurs nowhere else is unique. Adjacent windows usually
share a minimizer, so one record covers dozens of bytes. There are no false negatives.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64_view,
    flatten_bytes,
    ranges,
    find_runs,
    slice_text_batches,
)
from sensorframe.llm.buckets import BucketShuffle, Records
from sensorframe.llm.corpus import total_bytes

SLICE_BYTES = 8 << 20
CACHE_BLOCK_BYTES = 1 << 15


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` bytes."""
    current_width = 8 if width >= 8 else 1
    hashes = (sliding_uint64_view(data) if current_width == 8 else data) * GOLDEN_GAMMA
    hashes ^= hashes >> 32
    while current_width < width:
        step = min(current_width, width - current_width)
        combined_hashes = hashes[:-step] * np.uint64(
            pow(int(GOLDEN_GAMMA), current_width, 1 << 64)
        )
        combined_hashes += hashes[step:]
        hashes = combined_hashes
        current_width = current_width + step
    return hashes


def compute_minimizers(
    data: np.ndarray, width: int, inner_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group windows of ``width`` bytes into segments that share the same minimizer occurrence.

    Returns each segment's minimizer (a hash of ``inner_width`` bytes) and its window count.
    """
    n_windows = max(0, len(data) - width + 1)
    step = max(CACHE_BLOCK_BYTES, width)
    positions = np.arange(step + width, dtype=np.uint64)
    position_mask = np.uint64((1 << (step + width).bit_length()) - 1)
    segments = [np.empty((3, 0), np.int64)]
    for start in range(0, n_windows, step):
        hashes = window_hashes(data[start : start + step + width - 1], inner_width)
        # Pack the position into the low bits of each hash so that ties resolve to the leftmost.
        packed = hashes & ~position_mask | positions[: len(hashes)]
        minima = _sliding_minimum(packed, width - inner_width + 1)
        run_starts, _ = find_runs(minima)
        min_positions = (minima[run_starts] & position_mask).view(np.int64)
        segments.append(
            np.stack(
                [
                    start + run_starts,
                    start + min_positions,
                    hashes[min_positions].view(np.int64),
                ]
            )
        )
    run_starts, min_positions, hashes = np.hstack(segments)
    distinct_indices, _ = find_runs(min_positions)
    return hashes[distinct_indices], np.diff(
        run_starts[distinct_indices], append=n_windows
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals for each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    intervals = intervals.withColumn("is_apart", F.col("start") > prev_max_end)
    intervals = intervals.withColumn("island", F.count_if("is_apart").over(window))
    islands = intervals.groupBy(*keys, "island")
    return islands.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "island"
    )


def find_candidate_repeats(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, start, end)`` regions covering every repeated ``width``-byte substring.

    Where a text repeats a short pattern periodically, everything after the first two periods forms
    a region flagged ``is_echo``. Each of its substrings also occurs twice in the unflagged regions,
    which are disjoint.

    Each batch shuffles at most two segments per minimizer by that minimizer. The rest are known
    duplicates and are partitioned by document, so a frequent passage does not become a hot key.
    """
    buckets = BucketShuffle(
        4 * total_bytes(texts) // width,
        fingerprint=pa.int32(),
        is_known=pa.bool_(),
        is_echo=pa.bool_(),
        doc_id=pa.int64(),
        start=pa.int32(),
        length=pa.int32(),
    )

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            segments = [
                _extract_minimizer_segments(chunk, width)
                for chunk in slice_text_batches([batch])
            ]
            minimizers, doc_ids, starts, lengths, is_periodic = map(
                np.concatenate, zip(*segments, strict=True)
            )
            is_known_duplicate = pd.Index(minimizers).duplicated("first") & pd.Index(
                minimizers
            ).duplicated("last")
            yield buckets.pack(
                np.where(is_known_duplicate, doc_ids, minimizers),
                fingerprint=minimizers.astype(np.int32),
                is_known=is_known_duplicate,
                is_echo=is_periodic,
                doc_id=doc_ids,
                start=starts,
                length=lengths,
            )

    def keep_duplicates(records: Records) -> Iterator[pa.RecordBatch]:
        is_duplicate = records["is_known"] | pd.Index(
            records["fingerprint"]
        ).duplicated(keep=False)
        columns = {
            name: records[name][is_duplicate] for name in ("doc_id", "is_echo", "start")
        }
        yield pa.record_batch(
            columns | {"end": columns["start"] + records["length"][is_duplicate]}
        )

    # Sort for determinism: a retried task must slice the same batches and emit the same records.
    packed_segments = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_segments, buckets.schema
    )
    schema = "doc_id long, is_echo boolean, start int, end int"
    return merge_intervals(
        buckets.reduce(packed_segments, keep_duplicates, schema), ["doc_id", "is_echo"]
    )


def _extract_minimizer_segments(
    texts: pa.RecordBatch, width: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's minimizer, document id, start, byte length and periodic-repeat flag."""
    data, offsets = flatten_bytes(texts["data"])
    minimizers, counts = compute_minimizers(data, width, width // 2)
    last_window_starts = np.cumsum(counts) - 1
    doc_indices = np.searchsorted(offsets, last_window_starts, "right") - 1
    starts = np.maximum(last_window_starts - counts + 1, offsets[doc_indices])
    lengths = np.minimum(last_window_starts + width, offsets[doc_indices + 1]) - starts

    periodic_indices, n_following = _find_periodic_repeats(
        data, starts, lengths, find_runs(minimizers, doc_indices, lengths), width
    )
    lengths[periodic_indices] += n_following * (lengths[periodic_indices] - width + 1)
    lengths[ranges(periodic_indices + 1, n_following)] = 0
    is_periodic = np.isin(np.arange(len(minimizers)), periodic_indices)
    columns = (
        minimizers,
        texts["doc_id"].to_numpy()[doc_indices],
        starts - offsets[doc_indices],
        lengths,
        is_periodic,
    )
    return tuple(column[lengths >= width] for column in columns)


def _find_periodic_repeats(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    candidate_runs: tuple,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the ``candidate_runs`` that begin with more than three byte-identical segments.

    Returns the index of each run's third segment and the number of identical segments after it.
    """
    run_starts, n_periods = candidate_runs
    is_long = (n_periods > 3) & (lengths[run_starts] >= width)
    run_starts = run_starts[is_long]
    n_periods = n_periods[is_long]
    periods = lengths[run_starts] - width + 1
    compare_lengths = (n_periods - 1) * periods + width - 1
    is_mismatch = (
        data[ranges(starts[run_starts], compare_lengths)]
        != data[ranges(starts[run_starts + 1], compare_lengths)]
    )
    offsets = lengths_to_offsets(compare_lengths)[:-1]
    mismatches = np.flatnonzero(np.append(is_mismatch, True))
    match_lengths = np.minimum(
        mismatches[np.searchsorted(mismatches, offsets)] - offsets, compare_lengths
    )
    n_periods = 1 + (match_lengths - width + 1) // periods
    return run_starts[n_periods > 3] + 2, n_periods[n_periods > 3] - 3


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
