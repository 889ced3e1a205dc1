"""Gap detection and gap filling on regular time grids. A tick is one timestamp of a grid."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.times import floor_time, to_micros, shift_timestamp
from sensorframe.operators.series import Series, last_non_null, next_time
from sensorframe.workspace import as_lookup

TICK = "_tick"
TICKS_PER_ARRAY = 8192


def explode_ticks(
    df: DataFrame, start: Column, end: Column, step: timedelta
) -> DataFrame:
    """Explode each row into one row per ``TICK`` from ``start`` to ``end``, inclusive.

    Rows with an empty range are dropped. Ticks are generated in chunks, so an outlier timestamp
    cannot produce an oversized array.
    """
    step_micros = to_micros(step)
    chunk_micros = step_micros * TICKS_PER_ARRAY
    ranges_df = df.withColumns(
        {"_from": F.unix_micros(start), "_to": F.unix_micros(end)}
    )
    ticks_df = (
        ranges_df.where("_from <= _to")
        .selectExpr("*", f"explode(sequence(_from, _to, {chunk_micros}L)) AS _start")
        .selectExpr(
            "*",
            f"explode(sequence(_start, least(_start + {chunk_micros - 1}, _to), {step_micros}L)) AS _at",
        )
    )
    return ticks_df.select(*df.columns, F.timestamp_micros("_at").alias(TICK))


def find_missing_ticks(df: DataFrame, series: Series, step: timedelta) -> DataFrame:
    """Return the keys and timestamps of missing ticks. Each series' grid starts at its first row.

    Timestamps must be unique within a series.
    """
    times_df = df.select(*series.keys, series.time)
    incomplete_df = times_df.join(
        as_lookup(_get_grid_bounds(times_df, series, step).where("_gappy")),
        list(series.keys),
    )
    spans_df = series.annotate(
        incomplete_df.where(_is_on_grid(series, step)), _next=next_time()
    )
    ticks_df = explode_ticks(
        spans_df, shift_timestamp(series.time, step), _end_of_span(step), step
    )
    return ticks_df.select(*series.keys, F.col(TICK).alias(series.time))


def repair_gaps(
    df: DataFrame, series: Series, step: timedelta, measures: Sequence[str]
) -> DataFrame:
    """Reindex each series that has gaps to its full grid, and forward-fill its measures.

    A repaired series has exactly one row per tick, so off-grid rows are dropped. Complete series
    are unchanged, including their nulls. New rows are flagged as ``inserted`` and are null except
    for the keys, time and measures. Timestamps must be unique within a series.
    """
    has_gaps = F.col("_gappy")
    time = F.col(series.time)
    with_bounds_df = df.join(
        as_lookup(_get_grid_bounds(df, series, step)), list(series.keys)
    )
    spans_df = series.annotate(
        with_bounds_df.where(~has_gaps | _is_on_grid(series, step)),
        _next=next_time(),
        **{f"_{measure}": last_non_null(measure) for measure in measures},
    )
    ticks_df = explode_ticks(
        spans_df, time, F.when(has_gaps, _end_of_span(step)).otherwise(time), step
    )
    is_inserted = F.col(TICK) > time

    def repair_column(name: str) -> Column:
        if name in series.keys:
            return F.col(name)
        if name == series.time:
            return F.col(TICK)
        if name in measures:
            return F.when(has_gaps, F.col(f"_{name}")).otherwise(F.col(name))
        return F.when(~is_inserted, F.col(name))

    return ticks_df.select(
        *(repair_column(name).alias(name) for name in df.columns),
        is_inserted.alias("inserted"),
    )


def _get_grid_bounds(df: DataFrame, series: Series, step: timedelta) -> DataFrame:
    """Return each series' first and last timestamps and whether any tick in between is missing."""
    step_micros = to_micros(step)
    # A row is on the grid if its timestamp modulo the step equals that of the first row.
    offsets_df = df.groupBy(
        *series.keys, F.pmod(F.unix_micros(series.time), F.lit(step_micros))
    ).agg(
        F.min(series.time).alias("earliest"),
        F.max(series.time).alias("latest"),
        F.count("*").alias("present"),
    )
    expected_ticks = F.expr(
        f"(unix_micros(max(latest)) - unix_micros(min(earliest))) div {step_micros} + 1"
    )
    return offsets_df.groupBy(*series.keys).agg(
        F.min("earliest").alias("_first"),
        F.max("latest").alias("_last"),
        (F.min_by("present", "earliest") < expected_ticks).alias("_gappy"),
    )


def _is_on_grid(series: Series, step: timedelta) -> Column:
    return floor_time(series.time, step, origin=F.col("_first")) == F.col(series.time)


def _end_of_span(step: timedelta) -> Column:
    return F.coalesce(shift_timestamp("_next", -step), "_last")
