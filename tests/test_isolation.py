"""Tests for isolation forests against a recursive reference and across partitioning strategies."""

import math
from dataclasses import replace
from itertools import groupby

import numpy as np
import pytest

from sensorframe.functions.times import HOUR
from sensorframe.plans import anomalies, inputs_sql, profiles_sql
from tests.support.compare import assert_same_rows, to_pandas
from tests.support.tables import timestamp_at, create_df


def average_path_length(sample_size: int) -> float:
    return (
        2 * sum(1 / k for k in range(1, sample_size))
        - 2 * (sample_size - 1) / sample_size
    )


def compute_reference_scores(
    values: np.ndarray, points: np.ndarray, n_trees: int = 300
) -> np.ndarray:
    rng = np.random.default_rng(0)
    sample_size = min(256, len(values))

    def compute_path_lengths(
        sample: np.ndarray, x: np.ndarray, depth: int
    ) -> np.ndarray:
        if (
            depth == math.ceil(math.log2(sample_size))
            or sample.min() == sample.max()
            or not len(x)
        ):
            return np.full(len(x), depth + average_path_length(len(sample)))
        split = rng.uniform(sample.min(), sample.max())
        path_lengths = np.empty(len(x))
        path_lengths[x <= split] = compute_path_lengths(
            sample[sample <= split], x[x <= split], depth + 1
        )
        path_lengths[x > split] = compute_path_lengths(
            sample[sample > split], x[x > split], depth + 1
        )
        return path_lengths

    total_path_lengths = sum(
        compute_path_lengths(rng.choice(values, sample_size, replace=False), points, 0)
        for _ in range(n_trees)
    )
    return 0.5 - 2 ** (-total_path_lengths / n_trees / average_path_length(sample_size))


@pytest.fixture(scope="module")
def values() -> dict[int, np.ndarray]:
    rng = np.random.default_rng(4)
    return {
        1: np.append(rng.normal(size=600), 15.0),
        2: np.append(rng.normal(0, 1, 60), rng.normal(20, 1, 60)),
        3: np.where(rng.random(400) < 0.9, 0.0, rng.exponential(size=400)),
        4: np.full(30, 2.5),
        5: np.array([1.0, 2.0]),
        6: np.array([1.0]),
    }


@pytest.fixture
def rows(spark, values):
    records = [
        (key, timestamp_at(hour), x)
        for key in values
        for hour, x in enumerate(values[key])
    ]
    return create_df(spark, records, "id int, ts timestamp, x double")


def test_isolation_jobs_cover_all_stored_series(spark, data_dir, sql, tmp_path):
    stored_readings = sql(f"""
        WITH {inputs_sql.STORED_CTE} SELECT device_id, metric, ts, value FROM complete_series
        QUALIFY count(*) OVER (PARTITION BY device_id, metric) >= 2
    """)
    scored_df = anomalies.isolation_reading_scores(spark, data_dir, str(tmp_path))
    assert_same_rows(scored_df.drop("score", "outlier"), stored_readings)
    outliers_df = spark.read.csv(f"{tmp_path}/anomalies/isolation", header=True)
    assert outliers_df.count() == scored_df.where("outlier").count() > 0

    curve_pdf = to_pandas(
        anomalies.isolation_score_curve(spark, data_dir, str(tmp_path))
    )
    values_by_series = (
        stored_readings.to_pandas().groupby(["device_id", "metric"]).value
    )
    for series_index, (key, points) in enumerate(
        curve_pdf.groupby(["device_id", "metric"])
    ):
        observed_values = values_by_series.get_group(key).to_numpy()
        x = np.linspace(
            min(observed_values), max(observed_values), len(observed_values)
        )
        np.testing.assert_allclose(points.x, x, atol=1e-9)
        if series_index % 12 == 0:
            np.testing.assert_allclose(
                points.score, compute_reference_scores(observed_values, x), atol=0.06
            )
    histograms_df = spark.read.csv(f"{tmp_path}/csv/histograms", header=True)
    assert histograms_df.count() == sql(profiles_sql.VALUE_HISTOGRAM).num_rows

    regions_pdf = to_pandas(anomalies.isolation_outlier_regions(spark, data_dir))
    assert regions_pdf.points.sum() == curve_pdf.outlier.sum()
