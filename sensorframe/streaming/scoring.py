"""Score a stream of hourly values with saved sequence models."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from sensorframe.models.sequence import SequenceDetector
from sensorframe.workspace import as_lookup

JOIN_SALTS = 16

_WINDOW_SCHEMA = "micros array<bigint>, value array<double>"


def score_stream(
    stream: DataFrame, models: DataFrame, detector: SequenceDetector
) -> DataFrame:
    """Score each row after its series' training period, with the same results as batch scoring.

    ``stream`` must contain the detector's keys, ``ts`` and ``value``. Each series must arrive in
    time order across micro-batches; rows at or before the latest timestamp seen are ignored. The
    state holds each series' last window, so scoring starts once a full window has arrived. Rows
    before the last training window are filtered out first, so each task processes only a series'
    new hours, regardless of the length of its history.
    """
    keys = list(detector.keys)
    window_size = detector.steps

    def update_window_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        timestamps, values = state.get if state.exists else ([], [])
        batch_pdf = pd.concat(pdf_iter)
        batch_timestamps, first_indices = np.unique(
            batch_pdf["micros"].to_numpy(), return_index=True
        )
        is_new = batch_timestamps > timestamps[-1] if timestamps else slice(None)
        timestamps = [*timestamps, *batch_timestamps[is_new].tolist()]
        values = [
            *values,
            *batch_pdf["value"].to_numpy()[first_indices][is_new].tolist(),
        ]
        state.update((timestamps[-window_size:], values[-window_size:]))
        if len(timestamps) > window_size:
            yield pd.DataFrame(
                [(*key, timestamps, values)], columns=[*keys, "micros", "value"]
            )

    recent = _filter_from_last_training_window(stream, models, keys)
    output_schema = StructType(
        [*(stream.schema[key] for key in keys), *StructType.fromDDL(_WINDOW_SCHEMA)]
    )
    sequences = (
        recent.select(*keys, F.unix_micros("ts").alias("micros"), "value")
        .groupBy(*keys)
        .applyInPandasWithState(
            update_window_state,
            output_schema,
            _WINDOW_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    blocks = sequences.select(
        *keys,
        F.lit(0).alias("start"),
        F.transform("micros", F.timestamp_micros).alias("ts"),
        "value",
    )
    return detector.score(blocks, models)


def _filter_from_last_training_window(
    stream: DataFrame, models: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep rows at or after the start of their series' last training window.

    Rows before the earliest such window are filtered out before the join. Spark does not split
    skewed keys in a stateful stream, so the join is salted.
    """
    min_start_micros = models.agg(F.unix_micros(F.min("last_window_from"))).first()[0]
    recent = stream.where(F.col("ts") >= F.timestamp_micros(F.lit(min_start_micros)))
    salted = recent.withColumn("salt", F.pmod(F.hash("ts"), F.lit(JOIN_SALTS)))
    salts = F.explode(F.lit(list(range(JOIN_SALTS)))).alias("salt")
    window_starts = as_lookup(models.select(*keys, "last_window_from", salts))
    return salted.join(window_starts, [*keys, "salt"]).where(
        F.col("ts") >= F.col("last_window_from")
    )
