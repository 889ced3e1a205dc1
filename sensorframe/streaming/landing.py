"""Stream files from a landing folder, and replay stored tables into one."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorframe.functions.numbers import equal_width_bin_index
from sensorframe.operators.columns import union_all
from sensorframe.session import SHUFFLE_PARTITIONS, configure, setting, get_task_count
from sensorframe.sources.tables import MAX_INCREMENT_BYTES, SCHEMAS
from sensorframe.workspace import Folder

# A row group is read by a single task, and a replay batch may be written by only a few tasks.
# Parquet's default 128 MB row groups would limit parsing to the same few tasks.
ROW_GROUP_BYTES = 1 << 20


def read_landing_stream(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream the Parquet files under ``<landing_dir>/<name>``, including subfolders."""
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    reader = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_INCREMENT_BYTES
    )
    return reader.parquet(f"{landing_dir}/{name}")


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    # This setting determines the number of state stores, each of which is opened per micro-batch.
    with setting(spark, SHUFFLE_PARTITIONS, get_task_count(spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_tables(
    tables: Mapping[str, DataFrame],
    order_column: str,
    landing_dir: Folder,
    consume: Callable[[], None],
    increments: int,
) -> None:
    """Copy tables unchanged to the landing folder in batches, calling ``consume`` after each.

    This replays historical data through a streaming job. Batches are ascending, equal-width ranges
    of ``order_column``. An interrupted replay resumes from the first batch not fully written.
    """
    sort_key = F.col(order_column).cast("double")
    sort_keys_df = union_all(
        df.select(sort_key.alias("place")) for df in tables.values()
    )
    min_key, max_key = sort_keys_df.agg(F.min("place"), F.max("place")).first()
    row_batch_id = equal_width_bin_index(
        sort_key, F.lit(min_key), F.lit(max_key), increments
    )
    pending = [
        batch_id
        for batch_id in range(increments)
        if not landing_dir.has(f"_LANDED_{batch_id}")
    ]
    for batch_id in pending:
        for name, df in tables.items():
            writer = df.where(row_batch_id == batch_id).write.mode("overwrite")
            writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
            writer.parquet(f"{landing_dir.path}/{name}/{batch_id}")
        landing_dir.mark(f"_LANDED_{batch_id}")
        consume()
    if not pending:
        consume()
