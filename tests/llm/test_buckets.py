from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorframe.llm import buckets as routing
from sensorframe.llm.buckets import (
    RECORDS_PER_BUCKET,
    BucketShuffle,
    CompressedLinesField,
    RawBytesField,
    DeltaVarintField,
)

LONGS = st.integers(-200, 200) | st.integers(-(2**63), 2**63 - 1)


@pytest.mark.parametrize("field", [RawBytesField(np.int64), DeltaVarintField()])
@settings(deadline=None)
@given(st.lists(st.lists(LONGS, min_size=1)))
@example([[-(2**63), 2**63 - 1, -(2**63)], [63, 127, 0]])
def test_integers_round_trip_through_sliced_cells(field, groups):
    values = np.array([value for group in groups for value in group], np.int64)
    cells = field.pack(values, np.array([len(group) for group in groups], np.int64))
    nulls = pa.nulls(2, field.column_type)
    assert (
        field.unpack([nulls, cells[:1], nulls, cells[1:]]).tolist() == values.tolist()
    )
    assert field.unpack([cells[1:]]).tolist() == [
        value for group in groups[1:] for value in group
    ]


def test_small_deltas_encode_to_one_byte_each():
    (cell,) = (
        DeltaVarintField()
        .pack(10**12 + np.arange(0, 60_000, 60), np.array([1000]))
        .to_pylist()
    )
    assert len(cell) == 6 + 999


@pytest.mark.parametrize("fan_out", [1024, 16, 7])
def test_shuffle_colocates_equal_keys_for_any_fan_out(spark, monkeypatch, fan_out):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", fan_out)
    shuffle = BucketShuffle(
        0, number=pa.int64(), line=CompressedLinesField(), weight=pa.int32()
    )

    def pack_batches(batches):
        for batch in batches:
            keys = batch["id"].to_numpy() % 1000
            lines = pa.array([b"\n%d" % key for key in keys], pa.binary())
            yield shuffle.pack(keys, number=keys)
            yield shuffle.pack(keys, line=lines, weight=keys)
            yield shuffle.pack(keys[:0], line=lines[:0], weight=keys[:0])

    def sum_by_key(records):
        totals = Counter(records["number"].tolist())
        for line, weight in zip(
            records["line"].to_pylist(), records["weight"], strict=True
        ):
            totals[int(line)] += int(weight)
        yield pa.record_batch({"key": list(totals), "total": list(totals.values())})

    def pack_direct_batches(batches):
        for keys in (batch["id"].to_numpy() for batch in batches):
            yield shuffle.pack_delivered(keys, number=keys)

    packed_df = spark.range(5000, numPartitions=3).mapInArrow(
        pack_batches, shuffle.schema
    )
    direct_df = spark.range(1000, numPartitions=1).mapInArrow(
        pack_direct_batches, shuffle.schema
    )
    totals = shuffle.reduce(
        packed_df, sum_by_key, "key long, total long", direct_df
    ).collect()
    assert sorted(totals) == [(key, 6 + 5 * key) for key in range(1000)]


def test_pack_emits_few_rows_with_large_bucket_count():
    shuffle = BucketShuffle(160_000 * RECORDS_PER_BUCKET, key=pa.int64())
    keys = np.arange(170_000)
    assert (
        shuffle.count == 160_000 and len(keys) / len(shuffle.pack(keys, key=keys)) > 400
    )


def test_rows_stay_densely_packed_after_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", 16)
    shuffle = BucketShuffle(0, key=pa.int64())

    def pack_batches(batches):
        for batch in batches:
            for keys in np.array_split(batch["id"].to_numpy(), 3):
                yield shuffle.pack(keys, key=keys)

    packed_df = spark.range(1_000_000, numPartitions=4).mapInArrow(
        pack_batches, shuffle.schema
    )
    for df in (packed_df, shuffle.deliver(packed_df)):
        assert df.agg(F.avg(F.size("key"))).first()[0] > 200
