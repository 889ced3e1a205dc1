"""Circular statistics for directions, which wrap around so that 350 and 10 degrees are close."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RESULTANT_LENGTH = 1e-9


def circular_mean(degrees: Column) -> Column:
    """Return the angle of the mean unit vector in ``[0, 360)``, rounded to six decimals.

    The result is null if the directions cancel out.
    """
    mean_sin = F.avg(F.sin(F.radians(degrees)))
    mean_cos = F.avg(F.cos(F.radians(degrees)))
    angle = F.round(F.pmod(F.degrees(F.atan2(mean_sin, mean_cos)), F.lit(360.0)), 6)
    return F.when(F.hypot(mean_sin, mean_cos) >= MIN_RESULTANT_LENGTH, angle % 360.0)
