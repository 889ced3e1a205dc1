"""Jobs that profile the stored hourly histories: distributions, gaps and daily seasonality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorframe.feeds import WEATHER_MAST
from sensorframe.functions.times import HOUR
from sensorframe.operators.columns import (
    move_columns_first,
    rename_columns,
    unpivot_measures,
)
from sensorframe.operators.grid import find_missing_ticks, repair_gaps
from sensorframe.operators.profile import describe, extent, histogram, pooled_quantile
from sensorframe.operators.resample import sample_asof
from sensorframe.operators.seasonal import decompose
from sensorframe.operators.series import Series
from sensorframe.plans.findings import resolve_table_name_column
from sensorframe.plans.inputs import (
    DEVICE_KEYS,
    DEVICE_HOURLY_SERIES,
    load_complete_histories,
    map_histories,
    load_histories,
    read_stored_hours,
)

HOURS_PER_DAY = 24


def series_describe(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per stored series."""
    histories = load_histories(spark, data_dir, tables)
    summaries = map_histories(
        histories, lambda df, measures: describe(df, DEVICE_KEYS, measures)
    )
    return resolve_table_name_column(summaries.drop("row_count"), tables)


def series_extent(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ()
) -> DataFrame:
    """Report the time span, row count, null counts and value range of each stored series."""
    histories = load_histories(spark, data_dir, tables)
    extents = map_histories(
        histories, lambda df, measures: extent(df, DEVICE_KEYS, measures)
    )
    return rename_columns(
        resolve_table_name_column(extents, tables), {"total_nulls": "device_nulls"}
    )


def value_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10, tables: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram of each stored series over the complete rows used as model input."""
    histories = load_complete_histories(spark, data_dir, tables)
    counts = map_histories(
        histories, lambda df, measures: histogram(df, DEVICE_KEYS, measures, bins)
    )
    return resolve_table_name_column(counts, tables)


def fleet_quantile_approx(
    spark: SparkSession, data_dir: str, level: float = 0.01
) -> DataFrame:
    """Approximate a quantile of each measure across all devices and count the values below it."""
    return map_histories(
        load_histories(spark, data_dir),
        lambda df, measures: pooled_quantile(df, measures, level),
    ).drop("feed")


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing hours between each device's first and last stored timestamps."""
    return map_histories(
        load_histories(spark, data_dir),
        lambda df, _: find_missing_ticks(df, DEVICE_HOURLY_SERIES, HOUR),
    )


def gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex masts with missing hours to a full hourly grid and forward-fill their values."""
    hourly_df = read_stored_hours(spark, data_dir, WEATHER_MAST)
    repaired = repair_gaps(hourly_df, DEVICE_HOURLY_SERIES, HOUR, WEATHER_MAST.metrics)
    return move_columns_first(repaired, "device_id", "ts", "inserted")


def daily_cycle_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each stored series into trend, daily seasonality and residual.

    Gaps are forward-filled first. Series shorter than two days are excluded.
    """
    long_df = map_histories(
        load_histories(spark, data_dir),
        lambda df, measures: unpivot_measures(df, ["device_id", "ts"], measures),
    )
    series = Series(["device_id", "metric"], step=HOUR)
    observed = (
        long_df.drop("feed")
        .where("value IS NOT NULL")
        .withColumnRenamed("value", "observed")
    )
    return decompose(
        sample_asof(observed, series, HOUR, from_first_row=True), series, HOURS_PER_DAY
    )
