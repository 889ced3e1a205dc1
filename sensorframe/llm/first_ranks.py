"""Compute the initial ranks for prefix doubling from each suffix's leading bytes (its seed).

A seed's rank is the position of one canonical occurrence. Within a repeated passage, position and
rank increase together, so ranks are run-length encoded: ``length`` positions from ``start`` in
``doc_id`` have consecutive ranks from ``rank_start`` in ``rank_doc``.

Equal seeds must be shuffled to the same task. They are partitioned by minimizer, so adjacent seeds
can be shuffled as one piece of text. Two measures limit skew. Each slice of texts emits a seed only
once and records its duplicates as forwarding references to that occurrence. Seeds with a hot (very
frequent) minimizer are partitioned by their own hash instead.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    lengths_to_segment_ids,
    ranges,
    find_runs,
    slice_text_batches,
)
from sensorframe.llm.buckets import RECORDS_PER_BUCKET, BucketShuffle, Records
from sensorframe.llm.corpus import total_bytes
from sensorframe.llm.repeat_regions import compute_minimizers, window_hashes

MAX_HOT_MINIMIZERS = 1 << 16
MIN_HOT_CANDIDATE_SHARE = 1 / 1024

RUNS_SCHEMA = "doc_id long, start int, length int, rank_doc long, rank_start int"
_RUN_FIELDS = {
    "doc_id": pa.int64(),
    "start": pa.int32(),
    "length": pa.int32(),
    "rank_doc": pa.int64(),
    "rank_start": pa.int32(),
}
_PIECE_FIELDS = {
    "piece_doc": pa.int64(),
    "piece_start": pa.int32(),
    "piece": pa.binary(),
}


def rank_seeds(
    regions: DataFrame, width: int, hot_threshold: int = RECORDS_PER_BUCKET
) -> DataFrame:
    """Return rank runs for all ``width``-byte substrings of the ``(doc_id, start, data)`` regions.

    Two positions share a rank if and only if their bytes are equal. A minimizer is hot if more
    than ``hot_threshold`` seeds share it.
    """
    n_seeds = total_bytes(regions)
    seed_shuffle = BucketShuffle(n_seeds, **_PIECE_FIELDS, **_RUN_FIELDS)
    doc_shuffle = BucketShuffle(n_seeds, is_forward=pa.bool_(), **_RUN_FIELDS)
    hot_minimizers = _find_hot_minimizers(regions, width, hot_threshold)

    def partition_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            doc_ids = batch["doc_id"].to_numpy()
            starts = batch["start"].to_numpy()
            seeds = _SeedIndex(doc_ids, starts, batch["data"], width)
            shuffle_keys, pieces = seeds.first_pieces(hot_minimizers)
            yield seed_shuffle.pack(shuffle_keys, **pieces)
            forwarded = seeds.ranks(seeds.starts != seeds.sources)
            yield seed_shuffle.pack(forwarded["rank_doc"], **forwarded)

    def rank_bucket(records: Records) -> Iterator[pa.RecordBatch]:
        order = np.lexsort([records["piece_start"], records["piece_doc"]])
        ranks = _SeedIndex(
            *(records[name].take(order) for name in _PIECE_FIELDS), width
        ).ranks()
        forwarded = {name: records[name] for name in _RUN_FIELDS}
        for runs, key in ((ranks, "doc_id"), (forwarded, "rank_doc")):
            is_forward = np.full(len(runs[key]), runs is forwarded)
            yield doc_shuffle.pack(runs[key], is_forward=is_forward, **runs)

    def resolve_bucket(records: Records) -> Iterator[pa.RecordBatch]:
        is_forward = records["is_forward"]
        ranks = _merge_adjacent_runs(
            {name: records[name][~is_forward] for name in _RUN_FIELDS}
        )
        resolved = _resolve_forwarded_runs(
            {name: records[name][is_forward] for name in _RUN_FIELDS}, ranks
        )
        yield from (
            pa.record_batch(runs, pa.schema(_RUN_FIELDS)) for runs in (ranks, resolved)
        )

    ranked = seed_shuffle.reduce(
        regions.mapInArrow(partition_seeds, seed_shuffle.schema),
        rank_bucket,
        doc_shuffle.schema,
    )
    return doc_shuffle.reduce(ranked, resolve_bucket, RUNS_SCHEMA)


class _SeedIndex:
    """An index mapping each seed in a set of text pieces to its first occurrence among them.

    The ``lengths[i]`` seeds from ``starts[i]`` in ``data`` equal those from ``sources[i]``.
    """

    def __init__(
        self, doc_ids: np.ndarray, doc_starts: np.ndarray, pieces: pa.Array, width: int
    ):
        self.data, self._bounds = flatten_bytes(pieces)
        self._doc_ids = doc_ids
        self._doc_starts = doc_starts
        self._width = width
        self.starts = self.sources = self.lengths = np.empty(0, np.int64)
        if len(pieces):
            self._link(ranges(self._bounds[:-1], np.diff(self._bounds) - width + 1))

    def _link(self, positions: np.ndarray) -> None:
        """Match seeds by hash and verify their bytes; on a collision, sort the raw bytes instead."""
        self._hashes = window_hashes(self.data, self._width).view(np.int64)
        codes, _ = pd.factorize(self._hashes[positions])
        first_idx, _ = find_runs(np.maximum.accumulate(codes))
        self._keep_runs(positions, positions[first_idx][codes])
        is_duplicate = self.starts != self.sources
        duplicate_bytes = self._bytes(
            self.starts[is_duplicate], self.lengths[is_duplicate]
        )
        if not np.array_equal(
            duplicate_bytes,
            self._bytes(self.sources[is_duplicate], self.lengths[is_duplicate]),
        ):
            windows = sliding_window_view(self.data, self._width)[positions]
            _, first_idx, codes = np.unique(windows, True, True, axis=0)
            self._keep_runs(positions, positions[first_idx][codes])

    def _keep_runs(self, positions: np.ndarray, source: np.ndarray) -> None:
        run_starts, self.lengths = find_runs(
            positions - np.arange(len(positions)), positions - source
        )
        self.starts, self.sources = positions[run_starts], source[run_starts]

    def _bytes(self, starts: np.ndarray, n_seeds: np.ndarray) -> np.ndarray:
        return self.data[ranges(starts, n_seeds + self._width - 1)]

    def _place(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        piece_idx = np.searchsorted(self._bounds, positions, "right") - 1
        return (
            self._doc_ids[piece_idx],
            positions - self._bounds[piece_idx] + self._doc_starts[piece_idx],
        )

    def ranks(self, chosen: np.ndarray | slice = slice(None)) -> Records:
        """Return the runs selected by ``chosen``, with document-relative positions."""
        locations = self._place(self.starts[chosen]), self._place(self.sources[chosen])
        return dict(
            zip(
                _RUN_FIELDS,
                (*locations[0], self.lengths[chosen], *locations[1]),
                strict=True,
            )
        )

    def first_pieces(self, hot_minimizers: np.ndarray) -> tuple[np.ndarray, Records]:
        """Group the first occurrences of all seeds into pieces, each with a single shuffle key."""
        minimizers, counts = _seed_minimizers(self.data, self._width)
        is_hot = np.repeat(np.isin(minimizers, hot_minimizers), counts)
        keys = np.where(is_hot, self._hashes, np.repeat(minimizers, counts))
        is_first = self.starts == self.sources
        pos = ranges(self.starts[is_first], self.lengths[is_first])
        run_starts, n_seeds = find_runs(pos - np.arange(len(pos)), keys[pos])
        pieces = to_binary_array(
            self._bytes(pos[run_starts], n_seeds),
            lengths_to_offsets(n_seeds + self._width - 1),
        )
        return keys[pos[run_starts]], dict(
            zip(_PIECE_FIELDS, (*self._place(pos[run_starts]), pieces), strict=True)
        )


def _seed_minimizers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    return compute_minimizers(data, width, max(1, width // 3))


def _find_hot_minimizers(
    regions: DataFrame, width: int, hot_threshold: int
) -> np.ndarray:
    """Find the most frequent minimizers. The result affects partition balance, never the ranks."""

    def count_minimizers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            minimizers, counts = _seed_minimizers(
                flatten_bytes(batch["data"])[0], width
            )
            codes, distinct = pd.factorize(minimizers)
            totals = np.bincount(codes, counts)
            is_candidate = totals >= MIN_HOT_CANDIDATE_SHARE * counts.sum()
            yield pa.record_batch(
                {"minimizer": distinct[is_candidate], "n": totals[is_candidate]}
            )

    partial_counts = regions.mapInArrow(
        count_minimizers, "minimizer long, n double"
    ).groupBy("minimizer")
    hot_counts = partial_counts.agg(F.sum("n").alias("n")).where(
        F.col("n") > hot_threshold
    )
    top_rows = (
        hot_counts.orderBy(F.desc("n"), "minimizer").limit(MAX_HOT_MINIMIZERS).collect()
    )
    return np.array([row.minimizer for row in top_rows], np.int64)


def _merge_adjacent_runs(ranks: Records) -> Records:
    """Sort runs by position and merge those that are contiguous in both position and rank."""
    order = np.lexsort([ranks["start"], ranks["doc_id"]])
    doc_id, start, length, rank_doc, rank_start = (
        ranks[name][order] for name in _RUN_FIELDS
    )
    run_starts, _ = find_runs(
        doc_id, start - lengths_to_offsets(length)[:-1], rank_doc, rank_start - start
    )
    merged = {name: ranks[name][order[run_starts]] for name in _RUN_FIELDS}
    return merged | {"length": np.add.reduceat(length, run_starts)}


def _resolve_forwarded_runs(forwarded: Records, ranks: Records) -> Records:
    """Assign forwarded runs the ranks of their target positions. ``ranks`` must be sorted."""

    def to_global_position(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
        return np.searchsorted(ranks["doc_id"], doc_id) << 32 | start

    starts = to_global_position(ranks["doc_id"], ranks["start"])
    targets = to_global_position(forwarded["rank_doc"], forwarded["rank_start"])
    first_idx = np.searchsorted(starts, targets, "right") - 1
    n_overlaps = np.searchsorted(starts, targets + forwarded["length"]) - first_idx
    forward_idx = lengths_to_segment_ids(n_overlaps)
    run_idx = ranges(first_idx, n_overlaps)
    overlap_start = np.maximum(targets[forward_idx], starts[run_idx])
    overlap_end = np.minimum(
        (targets + forwarded["length"])[forward_idx],
        (starts + ranks["length"])[run_idx],
    )
    return {
        "doc_id": forwarded["doc_id"][forward_idx],
        "start": (forwarded["start"] - targets)[forward_idx] + overlap_start,
        "length": overlap_end - overlap_start,
        "rank_doc": ranks["rank_doc"][run_idx],
        "rank_start": (ranks["rank_start"] - starts)[run_idx] + overlap_start,
    }
