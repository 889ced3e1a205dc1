"""Jobs that process hourly forecasts from the two providers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorframe.plans.inputs import read_raw_forecasts, read_validated_forecasts
from sensorframe.sinks.files import write_csv, write_parquet
from sensorframe.sinks.forecast_table import ForecastTable
from sensorframe.sources.forecasts import (
    FLAT,
    NESTED,
    Provider,
    accepted_entries,
    rejected_responses,
    screen,
)
from sensorframe.workspace import cached, resolve_output_dir, run_concurrently


def flat_forecast_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored table with the flat provider's latest forecast per site and hour."""
    return _refresh_forecasts(spark, data_dir, resolve_output_dir(spark, out_dir), FLAT)


def nested_forecast_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored table with the nested provider's latest forecast per site and hour."""
    return _refresh_forecasts(
        spark, data_dir, resolve_output_dir(spark, out_dir), NESTED
    )


def flat_forecast_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hourly entry from the flat provider's valid responses."""
    return accepted_entries(read_validated_forecasts(spark, data_dir, FLAT), FLAT)


def nested_forecast_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hourly entry from the nested provider's valid responses."""
    return accepted_entries(read_validated_forecasts(spark, data_dir, NESTED), NESTED)


def forecast_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid responses, including their bodies, and return the rejection reasons."""
    path = f"{resolve_output_dir(spark, out_dir)}/quarantine/forecast_responses"
    quarantined = write_parquet(
        rejected_responses(screen(read_raw_forecasts(spark, data_dir))), path
    )
    return quarantined.select("response_id", "site_id", "provider", "reason", "message")


def _refresh_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str, provider: Provider
) -> DataFrame:
    table = ForecastTable(spark, out_dir, provider)
    with cached(
        read_validated_forecasts(spark, data_dir, provider).drop("body")
    ) as responses:
        report_path = f"{out_dir}/reports/rejected_{provider.name}_responses"
        write_tasks = [
            partial(table.refresh, responses),
            partial(write_csv, rejected_responses(responses), report_path),
        ]
        run_concurrently(spark, write_tasks)
    return table.read().drop("response_id")
