"""Row-level cleaning: time filters, sentinel replacement, range checks and missing values."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.numbers import Bound, finite, null_if_out_of_range
from sensorframe.functions.times import LOCAL_ZONE


def filter_lookback(
    df: DataFrame, as_of: datetime, lookback: timedelta, column: str = "ts"
) -> DataFrame:
    """Keep the rows strictly after ``as_of - lookback``. There is no upper bound."""
    return df.where(F.col(column) > _to_utc(as_of) - lookback)


def filter_before_midnight(
    df: DataFrame,
    as_of: datetime,
    lookback: timedelta,
    zone: str = LOCAL_ZONE,
    column: str = "ts",
) -> DataFrame:
    """Keep the rows in the ``lookback`` window ending at the last local midnight (exclusive)."""
    midnight = get_last_midnight(as_of, zone)
    return df.where((F.col(column) >= midnight - lookback) & (F.col(column) < midnight))


def get_last_midnight(as_of: datetime, zone: str = LOCAL_ZONE) -> datetime:
    """Return the start of the local day containing ``as_of``, in UTC."""
    local_date = _to_utc(as_of).astimezone(ZoneInfo(zone)).date()
    return _to_utc(datetime.combine(local_date, time(), ZoneInfo(zone)))


def nullify_non_finite(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return df.withColumns({measure: finite(measure) for measure in measures})


def mask_out_of_range(
    df: DataFrame, ranges: Mapping[str, tuple[Bound, Bound]]
) -> DataFrame:
    """Set values outside their column's inclusive range to null, without dropping rows."""
    return df.withColumns(
        {
            name: null_if_out_of_range(F.col(name), *bounds)
            for name, bounds in ranges.items()
        }
    )


def replace_sentinels(
    df: DataFrame,
    sentinel: str,
    replacements: Mapping[str, str | None],
    exact: bool = False,
) -> DataFrame:
    """Replace entire string values that contain ``sentinel``, or equal it if ``exact`` is set."""
    replaced = {}
    for name, replacement in replacements.items():
        value = F.col(name)
        is_sentinel = value == sentinel if exact else value.contains(sentinel)
        replaced[name] = F.when(is_sentinel, replacement).otherwise(value)
    return df.withColumns(replaced)


def drop_empty_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop the rows in which every measure is missing."""
    return df.dropna(how="all", subset=list(measures))


def drop_incomplete_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop the rows in which any measure is null or not finite."""
    return df.where(" AND ".join(f"abs(`{name}`) < double('inf')" for name in measures))


def _to_utc(timestamp: datetime) -> datetime:
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone.")
    return timestamp.astimezone(UTC)
