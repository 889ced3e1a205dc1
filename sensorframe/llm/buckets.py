"""Shuffle large numbers of small records by packing them into array columns.

A corpus produces a record for nearly every word. Shuffling each as its own row would cost several
times its size and a microsecond. Instead, a task emits one row per bucket, with an array column for
each record field. Rows may hold different record types, in different columns.

The bucket count grows with the corpus, but the size of a task's input slice does not, so a slice is
never partitioned into more than ``MAX_FAN_OUT`` rows. When there are more buckets, each row covers
a span (a range of buckets), and a relay stage merges a span's rows from many tasks and repartitions
them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    mix64,
    find_runs,
)

RECORDS_PER_BUCKET = 1 << 20
MIN_BUCKETS = 256
MAX_FAN_OUT = 1024
WORKING_BYTES = 2 << 20

Values = np.ndarray | pa.Array
Records = dict[str, Values]


class ListField:
    """A field encoded as an Arrow list."""

    def __init__(self, kind: pa.DataType):
        self.column_type = pa.list_(kind)

    def pack(self, values: Values, counts: np.ndarray) -> pa.Array:
        """Pack consecutive values into cells, with ``counts[i]`` values in cell ``i``."""
        return to_list_array(pa.array(values, self.column_type.value_type), counts)

    def unpack(self, cells: list[pa.Array]) -> Values:
        """Unpack all cells into one flat array."""
        values = pa.concat_arrays([column.flatten() for column in cells])
        is_primitive = pa.types.is_primitive(values.type)
        return values.to_numpy(zero_copy_only=False) if is_primitive else values


class RawBytesField:
    """A numeric field encoded as raw bytes, which Spark copies without deserializing."""

    column_type = pa.binary()

    def __init__(self, kind: DTypeLike):
        self._kind = np.dtype(kind)

    def pack(self, values: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Pack consecutive values into cells, with ``counts[i]`` values in cell ``i``."""
        data = np.ascontiguousarray(values, self._kind)
        return to_binary_array(data, lengths_to_offsets(counts) * self._kind.itemsize)

    def unpack(self, cells: list[pa.Array]) -> np.ndarray:
        """Unpack all cells into one flat array."""
        return flatten_bytes(pa.concat_arrays(cells))[0].view(self._kind)


class DeltaVarintField:
    """A field of 64-bit integers in which consecutive values are usually close.

    Deltas are stored as zigzag varints: seven bits per byte, with the sign in the lowest bit.
    """

    column_type = pa.binary()

    def pack(self, values: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Pack ``counts[i]`` values into cell ``i``. A cell's first delta is relative to zero."""
        values = values.astype(np.int64)
        cell_offsets = lengths_to_offsets(counts)
        deltas = np.diff(values, prepend=0)
        deltas[cell_offsets[:-1]] = values[cell_offsets[:-1]]
        remaining = (deltas << 1 ^ deltas >> 63).view(np.uint64)
        widths = np.ones(len(remaining), np.uint8)
        for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
            widths += remaining >= 1 << bits
        value_offsets = lengths_to_offsets(widths)
        data = np.empty(value_offsets[-1], np.uint8)
        positions = value_offsets[:-1]
        while len(remaining):
            has_more = remaining > 127
            data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
            pending = np.flatnonzero(has_more)
            remaining = remaining[pending] >> 7
            positions = positions[pending] + 1
        return to_binary_array(data, value_offsets[cell_offsets])

    def unpack(self, cells: list[pa.Array]) -> np.ndarray:
        """Unpack all cells into one flat array."""
        data, cell_offsets = flatten_bytes(pa.concat_arrays(cells))
        value_offsets = np.append(0, np.flatnonzero(data < 128) + 1)
        starts = value_offsets[:-1]
        widths = np.diff(value_offsets)
        zigzag = (data[starts] & 127).astype(np.uint64)
        for byte in range(1, widths.max(initial=0)):
            pending = np.flatnonzero(widths > byte)
            zigzag[pending] |= (data[starts[pending] + byte] & 127).astype(
                np.uint64
            ) << 7 * byte
        prefix_sums = lengths_to_offsets(
            (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
        )
        cell_starts = np.searchsorted(value_offsets, cell_offsets)
        return prefix_sums[1:] - np.repeat(
            prefix_sums[cell_starts[:-1]], np.diff(cell_starts)
        )


class CompressedLinesField:
    """A field of byte strings that each start with a newline and contain no other.

    They are encoded as compressed text, a third of the size of a list of short strings.
    """

    column_type = pa.binary()

    def pack(self, values: pa.Array, counts: np.ndarray) -> pa.Array:
        """Compress ``counts[i]`` values into cell ``i``, prefixed with the uncompressed length."""
        (data, offsets), codec = flatten_bytes(values), pa.Codec("zstd", 1)
        texts = (
            data[start:end]
            for start, end in pairwise(offsets[lengths_to_offsets(counts)].tolist())
        )
        cells = [
            len(text).to_bytes(4) + codec.compress(text, asbytes=True) for text in texts
        ]
        return pa.array(cells, self.column_type)

    def unpack(self, cells: list[pa.Array]) -> pa.Array:
        """Unpack all cells into one flat array."""
        codec = pa.Codec("zstd")
        packed = pa.concat_arrays(cells).drop_null().to_pylist()
        text = b"".join(
            codec.decompress(cell[4:], int.from_bytes(cell[:4])) for cell in packed
        )
        data = np.frombuffer(text, np.uint8)
        return to_binary_array(
            data, np.append(np.flatnonzero(data == ord("\n")), len(data))
        )


class BucketShuffle:
    """A shuffle of records with the given fields, using enough buckets to keep each one small."""

    def __init__(
        self,
        n_records: int,
        **fields: pa.DataType | RawBytesField | DeltaVarintField | CompressedLinesField
    ):
        self.count = max(MIN_BUCKETS, n_records // RECORDS_PER_BUCKET)
        n_stages = next(
            stages for stages in count(1) if MAX_FAN_OUT**stages >= self.count
        )
        fan_out = math.ceil(self.count ** (1 / n_stages))
        self._spans = [fan_out**remaining for remaining in reversed(range(n_stages))]
        # Records sent to a relay stage include their bucket's offset within the span.
        self._homes = RawBytesField(np.min_scalar_type(self._spans[0] - 1))
        self._fields = {
            name: (
                ListField(field_type)
                if isinstance(field_type, pa.DataType)
                else field_type
            )
            for name, field_type in fields.items()
        }
        self._layout = pa.schema(
            {"bucket": pa.int64(), "kind": pa.int32(), "homes": self._homes.column_type}
            | {name: field.column_type for name, field in self._fields.items()}
        )

    @property
    def schema(self) -> StructType:
        """The Spark schema of the rows returned by ``pack``."""
        return from_arrow_schema(self._layout)

    def pack(self, keys: np.ndarray, **records: Values) -> pa.RecordBatch:
        """Pack records into rows, hash-partitioned by their 64-bit keys."""
        return self._rows(assign_buckets(keys, self.count), self._spans[0], records)

    def pack_delivered(self, keys: np.ndarray, **records: Values) -> pa.RecordBatch:
        """Like ``pack``, but skip relay stages, for records large enough to justify a row each."""
        return self._rows(assign_buckets(keys, self.count), 1, records)

    def deliver(self, packed: DataFrame) -> DataFrame:
        """Run relay stages until each packed row holds records of a single ``bucket``."""
        for span, next_span in pairwise(self._spans):
            # Use one salt value per bucket in the span, so no relay gets over one bucket's volume.
            repartitioned = packed.repartition("bucket", F.spark_partition_id() % span)
            ordered = repartitioned.sortWithinPartitions("bucket", "kind")
            packed = ordered.mapInArrow(
                partial(self._relay, span, next_span), self.schema
            )
        return packed

    def reduce(
        self,
        packed: DataFrame,
        reducer: Callable[[Records], Iterable[pa.RecordBatch]],
        schema: StructType | str,
        delivered: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle packed rows and call ``reducer`` on all records of a few buckets at a time.

        ``delivered`` holds additional rows produced by ``pack_delivered``.
        """

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group in _group_by_bucket(batches):
                yield from reducer(self.unpack(group))

        bucketed = self.deliver(packed)
        if delivered is not None:
            bucketed = bucketed.unionByName(delivered)
        ordered = bucketed.repartition("bucket").sortWithinPartitions("bucket")
        return ordered.mapInArrow(reduce_partition, schema)

    def unpack(self, batches: list[pa.RecordBatch]) -> Records:
        """Unpack batches of packed rows into one array per field."""
        fields = self._fields.items()
        return {
            name: field.unpack([batch[name] for batch in batches])
            for name, field in fields
        }

    def _rows(self, homes: np.ndarray, span: int, records: Records) -> pa.RecordBatch:
        span_ids = homes // span
        sort_keys = span_ids - span_ids.min(initial=self.count)
        order = np.argsort(
            sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0))),
            kind="stable",
        )
        starts, counts = find_runs(span_ids[order])
        field_mask = sum(
            1 << bit for bit, name in enumerate(self._fields) if name in records
        )
        columns = {
            "bucket": span_ids[order[starts]],
            "kind": np.full(len(starts), field_mask, np.int32),
        }
        if span > 1:
            columns["homes"] = self._homes.pack(
                (homes - span_ids * span)[order], counts
            )
        for name, values in records.items():
            columns[name] = self._fields[name].pack(values.take(order), counts)
        arrays = [
            columns.get(f.name, pa.nulls(len(starts), f.type)) for f in self._layout
        ]
        return pa.record_batch(arrays, self._layout)

    def _relay(
        self, span: int, next_span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for group in _group_by_span_and_kind(batches):
            offsets = self._homes.unpack([batch["homes"] for batch in group]).astype(
                np.int64
            )
            records = self.unpack(group).items()
            populated = {
                name: values for name, values in records if group[0][name][0].is_valid
            }
            yield self._rows(
                group[0]["bucket"][0].as_py() * span + offsets, next_span, populated
            )


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each 64-bit key to a bucket id in ``[0, n_buckets)``."""
    return ((mix64(keys) >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def _group_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Group sorted rows without splitting a bucket across groups."""
    return _group_sorted_batches(
        batches,
        ["bucket"],
        lambda key_changed, size: key_changed and size >= WORKING_BYTES,
    )


def _group_by_span_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Split sorted rows into size-bounded groups, each with a single span and record type."""
    max_bytes = 4 * WORKING_BYTES
    return _group_sorted_batches(
        batches,
        ["bucket", "kind"],
        lambda key_changed, size: key_changed or size >= max_bytes,
    )


def _group_sorted_batches(
    batches: Iterator[pa.RecordBatch],
    keys: list[str],
    should_flush: Callable[[bool, int], bool],
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer sorted rows, yielding a group when ``should_flush(key_changed, buffered_bytes)``."""
    buffer, buffered_bytes, current_key = [], 0, None
    for batch in batches:
        columns = [batch[name].to_numpy() for name in keys]
        for start, length in zip(*find_runs(*columns), strict=True):
            key = [column[start] for column in columns]
            if buffer and should_flush(key != current_key, buffered_bytes):
                yield buffer
                buffer, buffered_bytes = [], 0
            buffer.append(batch.slice(start, length))
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            current_key = key
    if buffer:
        yield buffer
