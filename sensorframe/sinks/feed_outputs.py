"""Per-feed outputs: a CSV export, a JSON export and a stored hourly table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorframe.sinks.database import DatabaseTable
from sensorframe.sinks.files import write_csv, write_json
from sensorframe.sinks.table import StoredTable
from sensorframe.workspace import materialize, run_concurrently

HOUR_KEY = ["device_id", "ts"]
TABLES_DIR = "tables"


def get_hourly_table(spark: SparkSession, out_dir: str, feed_name: str) -> StoredTable:
    """Return a feed's stored hourly table, which has one column per measure."""
    return StoredTable(spark, f"{out_dir}/{TABLES_DIR}/{feed_name}", HOUR_KEY)


def publish_feed(hourly_df: DataFrame, out_dir: str, feed_name: str) -> DataFrame:
    """Materialize and return a feed's hourly data, exporting and upserting it if non-empty."""
    hourly_df = materialize(hourly_df)
    if not hourly_df.isEmpty():
        publish_feeds(hourly_df.sparkSession, out_dir, {feed_name: hourly_df})
    return hourly_df


def publish_feeds(
    spark: SparkSession, out_dir: str, hourly_dfs: Mapping[str, DataFrame]
) -> None:
    """Export and upsert each feed's hourly data. The DataFrames should be cheap to re-read.

    Omit empty feeds to avoid overwriting their previous exports.
    """
    actions = []
    for feed_name, df in hourly_dfs.items():
        actions += [
            partial(get_hourly_table(spark, out_dir, feed_name).upsert, df),
            partial(write_csv, df, f"{out_dir}/csv/{feed_name}"),
            partial(write_json, df, f"{out_dir}/json/{feed_name}"),
        ]
    run_concurrently(spark, actions)


def upsert_feeds_to_database(
    spark: SparkSession, url: str, hourly_dfs: Mapping[str, DataFrame]
) -> None:
    """Upsert each feed's hourly data into the database table named after the feed."""
    # Run sequentially, because databases lock their catalog while creating and dropping tables.
    for feed_name, df in hourly_dfs.items():
        DatabaseTable(spark, url, feed_name, df.schema, HOUR_KEY).upsert(df)
