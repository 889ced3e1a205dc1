"""Tests for the output rows and held-out accuracy of jobs that train a model."""

import numpy as np
import pandas as pd
import pytest
from sensorframe.plans import (
    climate_sql,
    effluent,
    effluent_sql,
    sequences_sql,
)
from sensorframe.sources.tables import EFFLUENT_FEATURES
from tests.support.compare import assert_same_rows, collect_sorted_rows, to_pandas
from tests.support.tables import timestamp_at, write_tables

SERIES_KEYS = ["device_id", "metric"]


@pytest.fixture(scope="module")
def samples(sql) -> pd.DataFrame:
    """Return rows with a full window and their scaled history, for series of at least 50 rows."""
    return to_pandas(sql(f"""
        SELECT device_id, metric, ts, is_test, value, scaled, list(scaled) OVER before AS history
        FROM ({sequences_sql.MINMAX_SCALE})
        WINDOW before AS (
            PARTITION BY device_id, metric ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
        )
        QUALIFY len(history) = 24 AND count(*) OVER (PARTITION BY device_id, metric) >= 50
        """))


@pytest.fixture(scope="module")
def held_out_windows(sql) -> pd.DataFrame:
    return to_pandas(sql(f"""
        SELECT site_id, ts, history[-1][2] AS latest, labels, single_label
        FROM ({climate_sql.HORIZON_WINDOWS}) JOIN ({climate_sql.STANDARDIZE_CLIMATE})
        USING (site_id, ts) WHERE NOT is_train
        """))


@pytest.fixture(scope="module")
def complete_samples(sql) -> pd.DataFrame:
    samples_pdf = sql(
        "FROM effluent_samples ORDER BY sampled_on, sample_id"
    ).to_pandas()
    return samples_pdf.replace([np.inf, -np.inf], np.nan).dropna()


def test_pruning_drops_correlated_features_by_mutual_information(spark, data_dir, sql):
    strong_correlations = sql(
        f"FROM ({effluent_sql.FEATURE_CORRELATIONS}) WHERE strong"
    ).to_pandas()
    correlated_pairs = set(
        map(frozenset, zip(strong_correlations.column_a, strong_correlations.column_b))
    )
    mutual_info_query = effluent_sql.FEATURE_MUTUAL_INFORMATION
    ranked = sql(f"FROM ({mutual_info_query}) ORDER BY information DESC, feature")
    selected, expected = [], []
    for feature in ranked["feature"].to_pylist():
        correlated_with = next(
            (other for other in selected if {feature, other} in correlated_pairs), None
        )
        if correlated_with is None:
            selected.append(feature)
        expected.append(
            (
                feature,
                correlated_with is None,
                selected.index(correlated_with or feature) + 1,
                correlated_with,
            )
        )
    assert 1 < len(selected) < len(expected)
    assert_same_rows(effluent.correlated_feature_pruning(spark, data_dir), expected)


def test_feature_selection_excludes_constant_and_correlated_features(
    spark, data_dir, complete_samples
):
    result = to_pandas(effluent.feature_selection(spark, data_dir)).set_index("feature")
    selected = result[result.selected].sort_values("importance", ascending=False)
    is_correlated = (complete_samples[list(EFFLUENT_FEATURES)].corr().abs() > 0.7)[
        selected.index
    ]
    assert (is_correlated.loc[selected.index].sum(axis=1) == 1).all()
    assert is_correlated.drop(index="probe_depth").any(axis=1).all()
    assert not result.selected["probe_depth"]
    assert (
        selected.importance.sum() == pytest.approx(1)
        and selected.index[0] == "suspended_solids"
    )
    assert selected.importance_rank.tolist() == list(range(1, len(selected) + 1))
    assert (
        result[~result.selected][["importance", "importance_rank"]]
        .isna()
        .all(axis=None)
    )


def test_forest_regression_generalizes_to_held_out_samples(
    spark, data_dir, complete_samples, tmp_path
):
    by_site = complete_samples.groupby("site_id")
    is_validation = by_site.cumcount(ascending=False) < np.ceil(
        by_site.sample_id.transform("size") / 5
    )
    training = complete_samples[~is_validation]
    validation = complete_samples[is_validation]

    result = to_pandas(effluent.forest_regression(spark, data_dir, f"{tmp_path}/out"))
    assert result.sample_id.tolist() == sorted(validation.sample_id)
    assert result.prediction.between(
        training.lab_cod.min(), training.lab_cod.max()
    ).all()
    predictions = (result.prediction, training.lab_cod.mean())
    l2_errors = [
        np.linalg.norm(result.truth - prediction) for prediction in predictions
    ]
    assert l2_errors[0] < 0.6 * l2_errors[1]
    report_df = spark.read.csv(
        f"{tmp_path}/out/reports/latest_predictions", header=True
    )
    assert (
        report_df.count() == validation.groupby("site_id").size().clip(upper=10).sum()
    )

    relabelled = pd.concat([validation.assign(lab_cod=0.0), training])
    modified_dir = write_tables(
        tmp_path, effluent_samples=list(relabelled.itertuples(index=False))
    )
    relabelled_result = to_pandas(effluent.forest_regression(spark, modified_dir))
    np.testing.assert_allclose(
        relabelled_result.prediction, result.prediction, rtol=1e-9
    )

    is_outlier = complete_samples.sample_id == training.sample_id.iloc[0]
    with_outlier = complete_samples.assign(
        lab_cod=complete_samples.lab_cod.mask(is_outlier, 999_999)
    )
    modified_dir = write_tables(
        tmp_path, effluent_samples=list(with_outlier.itertuples(index=False))
    )
    outlier_result = to_pandas(effluent.forest_regression(spark, modified_dir))
    median_errors = [
        (pdf.prediction - pdf.truth).abs().median() for pdf in (outlier_result, result)
    ]
    assert median_errors[0] < 1.5 * median_errors[1]


def test_constant_label_yields_constant_predictions_and_equal_importances(
    spark, tmp_path
):
    rows = [
        (i, 1, timestamp_at(days=i).date(), float(i), float(i % 2), *[1.0] * 11, 7.0)
        for i in range(10)
    ]
    data_dir = write_tables(tmp_path, effluent_samples=rows)
    assert collect_sorted_rows(
        effluent.forest_regression(spark, data_dir), "prediction"
    ) == [(7.0,), (7.0,)]
    assert collect_sorted_rows(
        effluent.feature_selection(spark, data_dir).where("selected")
    ) == [
        ("inflow", True, 0.5, 1),
        ("pump_hours", True, 0.5, 2),
    ]
