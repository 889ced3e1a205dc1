"""Stored table of a provider's latest forecasts."""

from pyspark.sql import DataFrame, SparkSession

from sensorframe.sinks.table import StoredTable
from sensorframe.sources.forecasts import RECENCY, Provider, newest_entries


class ForecastTable:
    """One row per site and hour. Rows record their response so older ones cannot overwrite them."""

    def __init__(self, spark: SparkSession, out_dir: str, provider: Provider):
        self.provider = provider
        path = f"{out_dir}/tables/{provider.name}_forecast"
        self._table = StoredTable(spark, path, ["site_id", "ts"])

    def refresh(self, screened_df: DataFrame) -> None:
        """Upsert the leading entries of the provider's accepted responses."""
        self._table.upsert(newest_entries(screened_df, self.provider), RECENCY)

    def read(self) -> DataFrame:
        measures_ddl = ", ".join(
            f"{metric} double" for metric in self.provider.measures
        )
        return self._table.read(
            f"site_id bigint, ts timestamp, fetched_at timestamp, response_id bigint, {measures_ddl}"
        )
