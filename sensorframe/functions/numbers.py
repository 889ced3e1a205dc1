"""Numeric parsing and validation for dirty text. Missing values are always null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal.
DECIMAL_PATTERN = r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"

Bound = Column | float | None


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column, strict: bool = False) -> Column:
    """Parse ``text`` as a finite decimal. Invalid text yields null, or raises if ``strict``."""
    value = text.try_cast("double")
    parsed = F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)
    if strict:
        return parsed.when(
            text.isNotNull(), F.raise_error(F.concat(F.lit("Not a number: "), text))
        )
    return parsed


def null_if_out_of_range(value: Column, low: Bound, high: Bound) -> Column:
    """Replace values outside the inclusive range with null. A null bound means unbounded."""
    if low is None and high is None:
        return value
    return F.when((value < low) | (value > high), None).otherwise(value)


def apply_sign(value: Column, sign: Column) -> Column:
    """Negate the value for ``-``, keep it for ``+`` or an empty string, and return null otherwise."""
    return F.when(sign == "-", F.lit(0.0) - value).when(sign.isin("+", ""), value)


def equal_width_bin_index(
    value: Column, low: Column, high: Column, n_bins: int
) -> Column:
    """Return the value's zero-based index among ``n_bins`` equal bins from ``low`` to ``high``.

    The last bin is closed on the right. If ``low`` equals ``high``, there is a single bin.
    """
    bin_index = F.floor(F.try_divide((value - low) * n_bins, high - low))
    return F.least(F.coalesce(bin_index, F.lit(0)), F.lit(n_bins - 1)).cast("int")
