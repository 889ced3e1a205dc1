"""Bin-pack documents into fixed-capacity shards without splitting any group.

Groups of equal size are interchangeable in best-fit-decreasing, so running it on the histogram of
group sizes gives the same result as running it on the groups. Sizes that sum to n bytes have fewer
than sqrt(2n) distinct values, which bounds the data collected to the driver. Spark then numbers the
groups of each size and joins them to their placements.
"""

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.best_fit import Placement, best_fit_decreasing
from sensorframe.llm.corpus import deduplicate_by_id, text_bytes, text_digest
from sensorframe.workspace import materialize_and_clean_shuffles, materialize

NUM_SALT_BUCKETS = 4096
CAPACITY_STEPS = 1 << 14

Histogram = list[tuple[int, int]]


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``size``, assigned ``shard`` and ``slot`` within the shard.

    Shards and slots are numbered consecutively from 0. Size is the text's UTF-8 byte length plus
    one for a separator. With ``capacity``, documents are packed into as few shards of that many
    bytes as best fit allows. With ``n_shards``, the capacity is minimized for that shard count,
    which balances the shards. Documents with the same ``group`` key (by default, their text) share
    a shard, and a group that exceeds the capacity gets its own.

    Null and empty texts compare equal and have size 1, and null group keys compare equal. Ties
    between groups are broken by hash, so the result is deterministic. Shards may be left unused if
    there are very few groups. See the package docstring for how ids, long texts, extra columns and
    empty tables are handled.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError("Give either a positive capacity or a positive n_shards.")
    group_key = (
        text_digest() if group is None else F.sha2(F.to_json(F.array(group)), 256)
    )
    size = F.octet_length(text_bytes()).cast("long") + 1
    members = materialize(
        deduplicate_by_id(docs).select(
            "doc_id", size.alias("size"), group_key.alias("group")
        )
    )
    groups = materialize_and_clean_shuffles(
        members.groupBy("group").agg(F.sum("size").alias("size"))
    )

    counts = groups.groupBy("size").count().toArrow().to_pydict()
    histogram = sorted(zip(counts["size"], counts["count"], strict=True), reverse=True)
    capacity = capacity or _find_min_capacity(histogram, n_shards)
    group_shards = _assign_groups_to_shards(
        groups, list(best_fit_decreasing(histogram, capacity))
    )
    doc_shards = materialize_and_clean_shuffles(
        members.join(group_shards, "group").select("doc_id", "size", "shard")
    )
    return _add_salted_row_number(doc_shards, "shard", "doc_id").select(
        *doc_shards.columns, F.col("n").alias("slot")
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents to a new Parquet directory, partitioned by shard and sorted by slot.

    Large shards are written by multiple tasks. Existing ``shard`` and ``slot`` columns are replaced.
    """
    shard_slots = assignment.select("doc_id", "shard", "slot")
    assigned_docs = (
        deduplicate_by_id(docs).drop("shard", "slot").join(shard_slots, "doc_id")
    )
    sorted_docs = assigned_docs.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _find_min_capacity(histogram: Histogram, n_shards: int) -> int:
    """Find a capacity at which ``n_shards`` suffice, by exponential search from the balanced size."""
    balanced_size = _balanced_shard_size(histogram, n_shards)
    step = max(1, balanced_size // CAPACITY_STEPS)

    def fits(n_steps: int) -> bool:
        placements = best_fit_decreasing(histogram, balanced_size + n_steps * step)
        return all(placement.bin < n_shards for placement in placements)

    low, high = -1, 0
    while not fits(high):
        low, high = high, 2 * high + 1
    return balanced_size + step * bisect_left(range(high), True, lo=low + 1, key=fits)


def _balanced_shard_size(histogram: Histogram, n_shards: int) -> int:
    """Return the average bytes per shard after giving each group above that size its own shard."""
    remaining_bytes = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * n_shards <= remaining_bytes or count >= n_shards:
            break
        remaining_bytes = remaining_bytes - size * count
        n_shards = n_shards - count
    return max(1, -(-remaining_bytes // n_shards))


def _assign_groups_to_shards(
    groups: DataFrame, placements: list[Placement]
) -> DataFrame:
    """Map each group to its shard using a binned range join against the placements.

    The join key is the size plus a row-number page, which limits fan-out for common sizes.
    """
    columns = {
        name: pa.array([placement[i] for placement in placements], pa.int64())
        for i, name in enumerate(Placement._fields)
    }
    pages = F.sequence(
        F.expr(f"first DIV {NUM_SALT_BUCKETS}"),
        F.expr(f"(end - 1) DIV {NUM_SALT_BUCKETS}"),
    )
    placements_df = groups.sparkSession.createDataFrame(pa.table(columns))
    return (
        _add_salted_row_number(groups, "size", "group")
        .withColumn("page", F.expr(f"n DIV {NUM_SALT_BUCKETS}"))
        .join(placements_df.withColumn("page", F.explode(pages)), ["size", "page"])
        .where((F.col("first") <= F.col("n")) & (F.col("n") < F.col("end")))
        .select("group", F.col("bin").cast("int").alias("shard"))
    )


def _add_salted_row_number(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add a zero-based row number ``n`` per key, without shuffling a whole key to one task.

    Rows are hashed into salt buckets and numbered within each bucket, then offset by the row count
    of the preceding buckets.
    """
    df = df.withColumn("lane", F.pmod(F.xxhash64(id_col), F.lit(NUM_SALT_BUCKETS)))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("lane")) - F.col(
        "count"
    )
    bucket_offsets = (
        df.groupBy(key, "lane").count().select(key, "lane", offset.alias("before"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(key, "lane").orderBy(id_col)) - 1
    )
    return df.join(bucket_offsets, [key, "lane"]).withColumn(
        "n", F.col("before") + index_in_bucket
    )
