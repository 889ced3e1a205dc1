"""Timestamp arithmetic, conversion, parsing and formatting, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
LOCAL_ZONE = "Europe/Athens"

# The first and last second of the years 1 to 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_LOCAL_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)
_NTZ_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(instant: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def floor_time(
    instant: Column | str, step: timedelta, origin: Column | None = None
) -> Column:
    """Round a timestamp down to a multiple of ``step`` from ``origin`` (default: the epoch)."""
    micros = F.unix_micros(instant)
    elapsed = micros if origin is None else micros - F.unix_micros(origin)
    return F.timestamp_micros(micros - F.pmod(elapsed, F.lit(to_micros(step))))


def ceil_time(
    instant: Column | str, step: timedelta, origin: Column | None = None
) -> Column:
    """Round a timestamp up to a multiple of ``step`` from ``origin`` (default: the epoch)."""
    return floor_time(
        shift_timestamp(instant, step - timedelta.resolution), step, origin
    )


def interval_index(instant: Column | str, step: timedelta) -> Column:
    """Return the number of whole steps since the epoch, negative for earlier timestamps."""
    return F.call_function(
        "div", F.unix_micros(floor_time(instant, step)), F.lit(to_micros(step))
    )


def utc_date(instant: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(interval_index(instant, DAY).cast("int"))


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(seconds.between(*EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds))


def wall_clock(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``timestamp_ntz``."""
    local_micros = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.timestamp_add("MICROSECOND", local_micros, F.expr(_NTZ_EPOCH_SQL))


def offset_minutes(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the UTC offset of ``zone`` at the given timestamp, in minutes."""
    offset_seconds = F.unix_seconds(
        F.from_utc_timestamp(instant, zone)
    ) - F.unix_seconds(instant)
    return (offset_seconds / 60).cast("int")


def parse_local_timestamp(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss``. Other formats and invalid dates yield null."""
    return F.when(text.rlike(_LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def local_to_utc(local: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert local time to UTC, assuming DST if ambiguous and standard time if nonexistent."""
    seconds = (local - F.expr(_NTZ_EPOCH_SQL)).cast("decimal(18,6)")
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)


def is_before_dst_fall_back(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return whether the same local time occurs again an hour later because DST ends."""
    return F.from_utc_timestamp(
        shift_timestamp(instant, HOUR), zone
    ) == F.from_utc_timestamp(instant, zone)


def standard_instant(local: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert local time to UTC, assuming standard time if ambiguous or nonexistent."""
    earliest = local_to_utc(local, zone)
    return F.when(
        is_before_dst_fall_back(earliest, zone), shift_timestamp(earliest, HOUR)
    ).otherwise(earliest)


def utc_text(instant: Column | str) -> Column:
    """Text like ``2023-10-01 07:00:00+00:00``, with six decimals only for a fractional second."""
    text = wall_clock(instant, "UTC").cast("string")
    has_fraction = F.unix_micros(instant) % 1_000_000 != 0
    padded = F.rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
    return F.concat(F.when(has_fraction, padded).otherwise(text), F.lit("+00:00"))


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as ISO 8601, like ``2023-10-01T07:00:00+00:00``."""
    return F.replace(utc_text(instant), F.lit(" "), F.lit("T"))
