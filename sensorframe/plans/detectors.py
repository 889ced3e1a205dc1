"""Anomaly detectors configured for the jobs that process hourly tables."""

from pyspark.sql import DataFrame

from sensorframe.functions.times import HOUR
from sensorframe.models.isolation import IsolationForest
from sensorframe.models.recurrent import Autoencoder
from sensorframe.models.sequence import SequenceDetector, last_values, next_value
from sensorframe.models.training import Schedule
from sensorframe.operators.grid import repair_gaps
from sensorframe.operators.order import add_row_positions
from sensorframe.operators.thresholds import beyond_limits, fit_limits
from sensorframe.operators.windows import pack_measures
from sensorframe.plans.inputs import (
    DEVICE_KEYS,
    DEVICE_HOURLY_SERIES,
    Histories,
    map_histories,
)
from sensorframe.workspace import as_lookup, materialize

SERIES_KEYS = ["feed", "device_id", "metric"]
FOREST = IsolationForest(DEVICE_HOURLY_SERIES)

# Windows per block, chosen so that an epoch on one block takes about a second at most.
LINEAR_BLOCK, RECURRENT_BLOCK = 65_536, 2048


def repair_hourly_gaps(hours: DataFrame, measures: list[str]) -> DataFrame:
    """Reindex each device that has gaps onto a complete hourly grid and materialize the result."""
    return materialize(
        repair_gaps(hours, DEVICE_HOURLY_SERIES, HOUR, measures).drop("inserted")
    )


def find_threshold_violations(hours: DataFrame, measures: list[str]) -> DataFrame:
    """Return the readings outside the thresholds fitted to their own series."""
    thresholds = as_lookup(fit_limits(hours, DEVICE_KEYS, measures))
    return beyond_limits(hours, thresholds, DEVICE_KEYS, measures)


def near_extremes(hours: DataFrame, measures: list[str]) -> DataFrame:
    """Run the threshold detector: repair gaps, then apply ``find_threshold_violations``."""
    return find_threshold_violations(repair_hourly_gaps(hours, measures), measures)


def isolation_scores(
    hours: DataFrame, measures: list[str], keep_all: bool = False
) -> DataFrame:
    """Score every reading in complete hourly rows with its series' isolation forest."""
    return FOREST.score_readings(
        hours, measures, FOREST.draw_pools(hours, measures), keep_all
    )


def build_sequence_detector(
    model_name: str, window_size: int, epochs: int = 100, patience: int = 10
) -> SequenceDetector:
    """Build a ``next_value`` detector, which trains in a single pass, or an ``autoencoder``."""
    if model_name == "next_value":
        return SequenceDetector(SERIES_KEYS, next_value(window_size))
    if model_name == "autoencoder":
        schedule = Schedule(epochs, patience, restore_best=True)
        return SequenceDetector(
            SERIES_KEYS, Autoencoder(last_values(window_size)), schedule
        )
    raise ValueError("The sequence model is next_value or autoencoder.")


def build_sequence_blocks(
    complete_histories: Histories, detector: SequenceDetector
) -> DataFrame:
    """Pack complete hourly rows into input blocks for the detector and materialize them."""
    block_size = RECURRENT_BLOCK if detector.predictor.lane_windows else LINEAR_BLOCK

    def pack_blocks(hours: DataFrame, measures: list[str]) -> DataFrame:
        indexed_hours = add_row_positions(hours, DEVICE_HOURLY_SERIES)
        return pack_measures(
            indexed_hours, DEVICE_KEYS, measures, detector.steps, block_size
        )

    return materialize(map_histories(complete_histories, pack_blocks))
