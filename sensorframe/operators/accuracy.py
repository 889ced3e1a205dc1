"""Score daily weather forecasts against observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.numbers import finite

# Maps each observed measure to the forecast it is compared with. The existing accuracy tables
# compare gusts with the forecast wind speed rather than the forecast gust.
FORECAST_MEASURE_MAP = {
    "max_temperature": "max_temperature",
    "min_temperature": "min_temperature",
    "wind_speed": "wind_speed",
    "wind_gust_speed": "wind_speed",
}
RANKED_MEASURES = ("max_temperature", "min_temperature", "wind_speed")

SCORES_SCHEMA = ", ".join(
    [
        *(f"{measure}_error double" for measure in FORECAST_MEASURE_MAP),
        *(f"{measure}_accuracy double" for measure in (*RANKED_MEASURES, "average")),
        *(f"{measure}_accuracy_max boolean" for measure in RANKED_MEASURES),
    ]
)


def score_forecasts(daily_df: DataFrame, keep: list[str]) -> DataFrame:
    """Compute errors, accuracies and best-measure flags from ``actual_*`` and ``forecasted_*``.

    Error is the absolute relative error divided by 100, matching the unit of the existing tables.
    Accuracy is 100 minus the error. Both are null if an input is null or non-finite, or the actual
    is zero. ``<measure>_accuracy_max`` flags the ranked measures with the lowest error.
    """
    errors = {}
    for measure, forecast in FORECAST_MEASURE_MAP.items():
        actual = F.col(f"actual_{measure}")
        abs_error = F.abs(actual - F.col(f"forecasted_{forecast}"))
        errors[f"{measure}_error"] = finite(
            F.try_divide(abs_error, F.abs(actual)) / 100
        )

    ranked_errors = {measure: F.col(f"{measure}_error") for measure in RANKED_MEASURES}
    min_error = F.least(*ranked_errors.values())
    return daily_df.withColumns(errors).select(
        *keep,
        *errors,
        *(
            (100 - error).alias(f"{measure}_accuracy")
            for measure, error in ranked_errors.items()
        ),
        (100 - sum(map(F.col, errors)) / len(errors)).alias("average_accuracy"),
        *(
            F.coalesce(error == min_error, F.lit(False)).alias(
                f"{measure}_accuracy_max"
            )
            for measure, error in ranked_errors.items()
        ),
    )
