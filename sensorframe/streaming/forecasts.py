"""Maintain the latest forecast per site and hour from a possibly out-of-order response stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorframe.operators.columns import unpivot_measures, union_all
from sensorframe.sinks.forecast_table import ForecastTable
from sensorframe.sources.forecasts import PROVIDERS, rejected_responses, screen
from sensorframe.sources.tables import repartition_if_needed
from sensorframe.workspace import cached, run_concurrently


class LatestForecasts:
    """A streaming sink with one forecast table per provider and a folder of rejected responses."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = [ForecastTable(spark, folder, provider) for provider in PROVIDERS]

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        return responses.writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch and write its rejected responses. This is idempotent."""
        rejected_path = f"{self.folder}/rejected_responses/increment={batch_id}"
        with cached(
            screen(repartition_if_needed(batch_df, "response_id"))
        ) as validated:
            upserts = [partial(table.refresh, validated) for table in self.tables]
            write_rejected = partial(
                rejected_responses(validated).write.parquet, rejected_path, "overwrite"
            )
            run_concurrently(self.spark, [*upserts, write_rejected])

    def read(self) -> DataFrame:
        """Return one row per provider, site, hour and measure, with its source ``response_id``."""
        unpivoted = union_all(
            unpivot_measures(
                table.read().withColumn("provider", F.lit(table.provider.name)),
                ["provider", "site_id", "ts", "response_id"],
                list(table.provider.measures),
            )
            for table in self.tables
        )
        return unpivoted.select(
            "provider", "site_id", "ts", "metric", "response_id", "value"
        )
