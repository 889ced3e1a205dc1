"""Skew-resistant window functions over series of any length.

``Window.partitionBy(device)`` processes a whole series in one task, and a single series may make up
a third of a table. This module splits each series into consecutive blocks instead. Each block is
aggregated to one summary row, a window over the summaries computes the value carried into each
block from the others, and a window within the block computes the final result::

    series = Series(["device_id"], step=HOUR)
    series.annotate(df, row_no=position(), moisture=last_non_null("moisture"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorframe.functions.times import interval_index
from sensorframe.workspace import materialize

BLOCK = "_block"


@dataclass(frozen=True)
class Series:
    """Specification of how a DataFrame's rows are grouped and ordered into series.

    Attributes:
        keys: The columns that identify a series. They must not be null.
        time: The column that orders a series. It must not be null.
        ties: Tie-breaker columns for rows with the same timestamp.
        step: The interval between rows, for hourly or daily tables. Blocks are then fixed time
            ranges, assigned without a shuffle. Omit it for raw data of unknown density.
        block_steps: The block size in steps, or in rows if ``step`` is not set.
    """

    keys: Sequence[str]
    time: str = "ts"
    ties: Sequence[str] = ()
    step: timedelta | None = None
    block_steps: int = 8192

    @property
    def order(self) -> list[str]:
        return [self.time, *self.ties]

    def split(self, df: DataFrame) -> DataFrame:
        """Add a block ID that is non-decreasing within each series, unless one already exists."""
        if BLOCK in df.columns:
            return df
        if self.step:
            block_id = interval_index(self.time, self.step * self.block_steps)
            # If the block ID were nullable, Spark would push a null filter down one side of the
            # join in ``annotate``, and the two sides could no longer share upstream computation.
            return df.withColumn(BLOCK, F.coalesce(block_id, F.lit(0)))
        # Range partitions stay balanced even with skewed keys or timestamps. Their boundaries are
        # sampled, so materialize the result before two branches of a plan depend on it.
        sort_cols = [*self.keys, *self.order]
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        block_id = F.expr(f"monotonically_increasing_id() div {self.block_steps}")
        return materialize(sorted_df.withColumn(BLOCK, block_id))

    def annotate(self, df: DataFrame, /, **columns: "Running") -> DataFrame:
        """Add or replace columns with window functions over whole series."""
        blocks_df = self.split(df)
        windows = _BlockWindows(self)
        block_keys = [*self.keys, BLOCK]
        carry_cols = [f"_inherited_{index}" for index in range(len(columns))]
        summaries_df = (
            blocks_df.groupBy(*block_keys)
            .agg(*(window_func.per_block(windows) for window_func in columns.values()))
            .toDF(*block_keys, *carry_cols)
        )
        output_cols = {name: name for name in df.columns} | {
            name: window_func.per_row(windows, F.col(carry_col))
            for (name, window_func), carry_col in zip(
                columns.items(), carry_cols, strict=True
            )
        }
        # The window already requires a shuffle by block, so a shuffle hash join can reuse it.
        joined_df = blocks_df.join(summaries_df.hint("shuffle_hash"), block_keys)
        return joined_df.select(*output_cols.values()).toDF(*output_cols)


class _BlockWindows:
    """Window specs over the rows within a block and over the block summaries of a series."""

    def __init__(self, series: Series):
        self.series = series

    @cached_property
    def order(self) -> Column:
        return (
            F.struct(*self.series.order)
            if self.series.ties
            else F.col(self.series.time)
        )

    @cached_property
    def forward(self) -> WindowSpec:
        return Window.partitionBy(*self.series.keys, BLOCK).orderBy(*self.series.order)

    @cached_property
    def backward(self) -> WindowSpec:
        return Window.partitionBy(*self.series.keys, BLOCK).orderBy(
            *map(F.desc, self.series.order)
        )

    @cached_property
    def up_to_row(self) -> WindowSpec:
        return self.forward.rowsBetween(Window.unboundedPreceding, 0)

    @cached_property
    def from_row(self) -> WindowSpec:
        # Unbounded following frames take quadratic time in Spark, so reverse the order instead.
        return self.backward.rowsBetween(Window.unboundedPreceding, 0)

    @cached_property
    def all_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.series.keys)

    @cached_property
    def earlier_blocks(self) -> WindowSpec:
        return self.all_blocks.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def later_blocks(self) -> WindowSpec:
        return self.all_blocks.orderBy(F.desc(BLOCK)).rowsBetween(
            Window.unboundedPreceding, -1
        )


class Running(NamedTuple):
    """A two-stage window function.

    ``per_block`` computes the value carried into each block, and ``per_row`` uses it to compute
    each row's result.
    """

    per_block: Callable[[_BlockWindows], Column]
    per_row: Callable[[_BlockWindows, Column], Column] = lambda windows, carry: carry


def position(first: int = 0) -> Running:
    """Return the row number within the series, starting at ``first``."""
    return Running(
        lambda w: F.coalesce(F.sum(F.count("*")).over(w.earlier_blocks), F.lit(0))
        + (first - 1),
        lambda w, carry: carry + F.row_number().over(w.forward),
    )


def length() -> Running:
    """Return the number of rows in the series."""
    return Running(lambda w: F.sum(F.count("*")).over(w.all_blocks))


def total(column: str) -> Running:
    """Return the sum of a column over the series."""
    return Running(lambda w: F.sum(F.sum(column)).over(w.all_blocks))


def running_total(column: str) -> Running:
    """Return the cumulative sum, including the current row. The column must not contain nulls."""
    return Running(
        lambda w: F.coalesce(F.sum(F.sum(column)).over(w.earlier_blocks), F.lit(0)),
        lambda w, carry: carry + F.sum(column).over(w.up_to_row),
    )


def first_time() -> Running:
    """Return the timestamp of the series' first row."""
    return Running(lambda w: F.min(F.min(w.series.time)).over(w.all_blocks))


def previous_time() -> Running:
    """Return the previous row's timestamp, or null for the first row."""
    return Running(
        lambda w: F.max(F.max(w.series.time)).over(w.earlier_blocks),
        lambda w, carry: F.coalesce(F.lead(w.series.time).over(w.backward), carry),
    )


def next_time() -> Running:
    """Return the next row's timestamp, or null for the last row."""
    return Running(
        lambda w: F.min(F.min(w.series.time)).over(w.later_blocks),
        lambda w, carry: F.coalesce(F.lead(w.series.time).over(w.forward), carry),
    )


def last_non_null(value: Column | str) -> Running:
    """Return the last non-null value at or before the current row, with unbounded lookback."""

    def per_block(w: _BlockWindows) -> Column:
        last_in_block = F.max_by(value, F.when(F.isnotnull(value), w.order))
        return F.last(last_in_block, ignorenulls=True).over(w.earlier_blocks)

    return Running(
        per_block,
        lambda w, carry: F.coalesce(
            F.last(value, ignorenulls=True).over(w.up_to_row), carry
        ),
    )


def next_non_null(value: Column | str) -> Running:
    """Return the first non-null value at or after the current row, with unbounded lookahead."""

    def per_block(w: _BlockWindows) -> Column:
        first_in_block = F.min_by(value, F.when(F.isnotnull(value), w.order))
        return F.last(first_in_block, ignorenulls=True).over(w.later_blocks)

    return Running(
        per_block,
        lambda w, carry: F.coalesce(
            F.last(value, ignorenulls=True).over(w.from_row), carry
        ),
    )
