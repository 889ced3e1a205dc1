"""Jobs that score the providers' daily forecasts and analyse those scores.

``forecast_accuracy`` exports the scores as CSV for the analysis jobs to read. Pass the export
directory as ``scores_dir``; if it is omitted, the analysis jobs export the scores first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.times import DAY
from sensorframe.operators.accuracy import SCORES_SCHEMA, score_forecasts
from sensorframe.operators.align import join_and_diff
from sensorframe.operators.clean import nullify_non_finite
from sensorframe.operators.columns import rename_columns, select_matching
from sensorframe.operators.profile import describe, null_counts
from sensorframe.operators.resample import sample_asof
from sensorframe.operators.seasonal import decompose, find_undecomposable_series
from sensorframe.operators.series import Series
from sensorframe.sinks.files import write_csv
from sensorframe.sources.forecasts import FLAT, NESTED
from sensorframe.sources.tables import read_csv, read_table
from sensorframe.workspace import materialize, resolve_output_dir

SITE_PROVIDER_KEYS = ["site_id", "provider"]
SITE_DAY_KEYS = ["site_id", "ts"]
DAYS_PER_WEEK = 7


def forecast_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each daily forecast against the observations, and export the scores by provider."""
    forecasts_df = read_table(spark, data_dir, "forecast_days").dropDuplicates(
        [*SITE_PROVIDER_KEYS, "ts"]
    )
    scores_df = score_forecasts(forecasts_df, keep=[*SITE_PROVIDER_KEYS, "ts"])
    write_csv(
        scores_df,
        _get_scores_dir(resolve_output_dir(spark, out_dir)),
        apart_by=["provider"],
    )
    return scores_df


def accuracy_seasonality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scores_dir: str | None = None,
    column: str = "average_accuracy",
) -> DataFrame:
    """Decompose each provider's daily score ``column`` into trend, weekly seasonality and residual.

    Series that are shorter than two weeks or contain nulls are skipped and written to a report.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    series = Series(SITE_PROVIDER_KEYS, step=DAY)
    observed_df = _read_scores(spark, data_dir, out_dir, scores_dir).select(
        *SITE_PROVIDER_KEYS, "ts", F.col(column).alias("observed")
    )
    daily_df = materialize(sample_asof(observed_df, series, DAY))
    skipped_df = find_undecomposable_series(daily_df, SITE_PROVIDER_KEYS, DAYS_PER_WEEK)
    write_csv(skipped_df, f"{out_dir}/reports/refused_accuracy_series")
    return decompose(daily_df, series, DAYS_PER_WEEK)


def provider_accuracy_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scores_dir: str | None = None,
    column: str = "average_accuracy",
) -> DataFrame:
    """Summarise per site the providers' daily difference in ``column`` (flat minus nested)."""
    scores_df = _read_scores(
        spark, data_dir, resolve_output_dir(spark, out_dir), scores_dir
    )
    pairs_df = join_and_diff(*_split_by_provider(scores_df), SITE_DAY_KEYS, column)
    summary_df = describe(materialize(pairs_df), ["site_id"], ["difference"])
    return rename_columns(summary_df.drop("metric"), {"row_count": "pairs"})


def accuracy_null_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scores_dir: str | None = None,
    containing: str = "accuracy",
) -> DataFrame:
    """Count nulls in the score columns whose names contain the given substring."""
    scores_df = _read_scores(
        spark, data_dir, resolve_output_dir(spark, out_dir), scores_dir
    )
    selected_df = select_matching(scores_df, containing, keep=SITE_PROVIDER_KEYS)
    counts_df = null_counts(
        selected_df, SITE_PROVIDER_KEYS, selected_df.columns[len(SITE_PROVIDER_KEYS) :]
    )
    return rename_columns(counts_df, {"metric": "column_name"})


def provider_alignment(
    spark: SparkSession, data_dir: str, column: str = "forecasted_max_temperature"
) -> DataFrame:
    """Full outer join both providers on site and time, and compute the difference in ``column``."""
    forecasts_df = read_table(spark, data_dir, "forecast_days").select(
        *SITE_PROVIDER_KEYS, "ts", column
    )
    flat_df, nested_df = _split_by_provider(nullify_non_finite(forecasts_df, [column]))
    return join_and_diff(
        flat_df.dropDuplicates(SITE_DAY_KEYS),
        nested_df.dropDuplicates(SITE_DAY_KEYS),
        SITE_DAY_KEYS,
        column,
        how="full",
    )


def _get_scores_dir(out_dir: str) -> str:
    return f"{out_dir}/csv/forecast_accuracy"


def _read_scores(
    spark: SparkSession, data_dir: str, out_dir: str, scores_dir: str | None
) -> DataFrame:
    if scores_dir is None:
        forecast_accuracy(spark, data_dir, out_dir)
    schema = f"ts timestamp, site_id bigint, {SCORES_SCHEMA}, provider string"
    scores_df = read_csv(spark, scores_dir or _get_scores_dir(out_dir), schema)
    # Partition directory names do not distinguish empty strings from nulls. The provider is never
    # null, so restore the empty string.
    return scores_df.fillna({"provider": ""})


def _split_by_provider(df: DataFrame) -> list[DataFrame]:
    return [df.where(F.col("provider") == provider.name) for provider in (FLAT, NESTED)]
