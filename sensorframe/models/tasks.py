"""Apply NumPy functions to bounded-size blocks of a series, using Arrow for input and output."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.session import get_task_count
from sensorframe.workspace import materialize, broadcast_if_small

# An input row within a task: array columns are NumPy views, other columns are Python values.
Block = dict[str, Any]
# Output rows, given as columns of equal length.
Columns = Mapping[str, Sequence]

VALUES_PER_BATCH, BLOCKS_PER_BATCH = 500_000, 256
# Blocks that start in the same range of this many rows share one copy of their series' weights.
ROWS_PER_GROUP = 65_536


def repartition_blocks(
    blocks: DataFrame, keys: Sequence[str], waves: int = 1
) -> DataFrame:
    """Distribute blocks across all tasks, including the blocks of a single long series.

    Using multiple ``waves`` of tasks reduces skew when block processing times vary widely.
    """
    return blocks.repartition(
        waves * get_task_count(blocks.sparkSession), *keys, "start"
    )


def map_blocks(
    blocks: DataFrame,
    func: Callable[[Block], Columns],
    keep: Sequence[str],
    fields: str,
) -> DataFrame:
    """Map each block to zero or more rows with the ``keep`` columns and the new ``fields``."""
    schema = _build_output_schema(blocks, keep, fields)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _results_to_batches(
            ((block, func(block)) for block in _batches_to_blocks(batches)), schema
        )

    return blocks.mapInArrow(map_partition, schema)


def map_blocks_with_weights(
    blocks: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    func: Callable[[Block], Columns],
    keep: Sequence[str],
    fields: str,
) -> DataFrame:
    """Like ``map_blocks``, but attach the ``weights`` of the series' model to each block.

    Weights can be much larger than a block, so batch inputs avoid a join. Instead, each group of
    blocks (a ``run``) is sorted after one copy of the weights, which are shuffled only once. A long
    series has many runs and is therefore spread across tasks. Blocks without a model are skipped.

    Streaming inputs use a join: they cannot be sorted, but deliver only one block per series at a
    time.
    """
    schema, keys = _build_output_schema(blocks, keep, fields), list(keys)
    if blocks.isStreaming:
        return map_blocks(
            blocks.join(models.select(*keys, "weights"), keys), func, keep, fields
        )

    def attach_weights(rows: Iterator[Block]) -> Iterator[Block]:
        for _, group in groupby(rows, itemgetter(*keys, "run")):
            model = next(group)
            if model["start"] is None:
                yield from (block | {"weights": model["weights"]} for block in group)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            (block, func(block))
            for block in attach_weights(_batches_to_blocks(batches))
        )
        return _results_to_batches(results, schema)

    run_blocks = blocks.withColumn("run", F.expr(f"start DIV {ROWS_PER_GROUP}"))
    weights_df = models.select(*keys, "weights", F.array(F.lit(0)).alias("runs"))
    if not run_blocks.where("run > 0").isEmpty():
        extra_runs = (
            run_blocks.where("run > 0")
            .groupBy(*keys)
            .agg(F.collect_set("run").alias("later"))
        )
        weights_df = weights_df.join(
            broadcast_if_small(materialize(extra_runs), F.size("later")), keys, "left"
        )
        weights_df = weights_df.withColumn(
            "runs", F.coalesce(F.concat("runs", "later"), "runs")
        )
    weights_df = weights_df.select(*keys, "weights", F.explode("runs").alias("run"))
    combined = run_blocks.unionByName(weights_df, allowMissingColumns=True)
    partitioned = combined.repartition(
        get_task_count(blocks.sparkSession), *keys, "run"
    )
    return partitioned.sortWithinPartitions(*keys, "run", "start").mapInArrow(
        map_partition, schema
    )


def reduce_blocks(
    partials: DataFrame,
    combine: Callable[[Iterator[Block]], Columns],
    keys: Sequence[str],
    fields: str,
) -> DataFrame:
    """Reduce the per-block partial aggregates of each series with ``combine``.

    Partials are passed one at a time in ``start`` order, so sums are deterministic.
    """
    schema = _build_output_schema(partials, keys, fields)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            _batches_to_blocks(batches), lambda row: {key: row[key] for key in keys}
        )
        return _results_to_batches(
            ((key, combine(group)) for key, group in groups), schema
        )

    return (
        partials.repartition(*keys)
        .sortWithinPartitions(*keys, "start")
        .mapInArrow(reduce_partition, schema)
    )


def _build_output_schema(df: DataFrame, keep: Sequence[str], fields: str) -> StructType:
    return StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(fields)]
    )


def _batches_to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for values in zip(*map(_column_to_list, batch.columns)):
            yield dict(zip(batch.schema.names, values))


def _column_to_list(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_pylist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def _results_to_batches(
    results: Iterable[tuple[Block, Columns]], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    buffer = []
    n_values = 0
    for block, columns in results:
        buffer.append((block, columns))
        n_values += sum(map(np.size, columns.values()))
        if n_values >= VALUES_PER_BATCH or len(buffer) >= BLOCKS_PER_BATCH:
            yield _to_record_batch(buffer, arrow_schema)
            buffer, n_values = [], 0
    if buffer:
        yield _to_record_batch(buffer, arrow_schema)


def _to_record_batch(
    results: Sequence[tuple[Block, Columns]], schema: pa.Schema
) -> pa.RecordBatch:
    blocks, outputs = zip(*results)
    row_counts = [len(next(iter(columns.values()))) for columns in outputs]
    block_indices = np.repeat(np.arange(len(blocks)), row_counts)

    def build_column(field: pa.Field) -> pa.Array:
        if field.name not in outputs[0]:
            return pa.array([block[field.name] for block in blocks], field.type).take(
                block_indices
            )
        chunks = [columns[field.name] for columns in outputs]
        values = (
            list(chain(*chunks))
            if pa.types.is_list(field.type)
            else np.concatenate(chunks)
        )
        return pa.array(values, field.type)

    return pa.RecordBatch.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )
