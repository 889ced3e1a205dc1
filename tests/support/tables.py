"""Helpers for building test input tables."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.sources.tables import SCHEMAS

START = datetime(2023, 10, 1, tzinfo=UTC)

NULLABLE_COLUMNS = {"arrived_at", "payload", "body", "file_bytes", "sampled_on"}
TABLES_WITH_DUPLICATES = {"device_messages", "forecast_days"}
TABLES_WITH_OFF_GRID_TIMES = {"soil_hours", "mast_hours"}


def timestamp_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2023-10-01 00:00 UTC."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write input tables as Parquet. Trailing columns omitted from a row are set to null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, table_name), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_message(
    seq: int, device_id: int, arrived_at: datetime | None, payload_json: str | None
) -> tuple:
    return seq, device_id, arrived_at, {"objectjson": payload_json}


def make_catalogue_rows(*feeds) -> list[tuple]:
    return [
        (feed.name, m.metric, m.raw_key, m.valid_min, m.valid_max, m.summed)
        for feed in feeds
        for m in feed.measures
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def write_dirty_tables(source_dir: Path, target_dir: Path) -> str:
    """Copy the tables in random row order, injecting data quality issues that jobs must handle."""
    rng = np.random.default_rng(7)
    for table_name in SCHEMAS:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        if table_name != "feed_measures":
            table = pa.table(
                {
                    c: _corrupt_column(table_name, c, table[c], rng)
                    for c in table.column_names
                }
            )
        row_indices = np.arange(len(table))
        if table_name in TABLES_WITH_DUPLICATES:
            row_indices = np.append(
                row_indices, rng.choice(row_indices, len(row_indices) // 20)
            )
        pq.write_table(
            table.take(rng.permutation(row_indices)),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)


def _corrupt_column(
    table_name: str, column_name: str, column: pa.ChunkedArray, rng
) -> pa.ChunkedArray:
    def replace_randomly(fraction: float, replacement) -> pa.ChunkedArray:
        return pc.if_else(rng.random(len(column)) < fraction, replacement, column)

    if pa.types.is_floating(column.type):
        for value in (None, np.nan, np.inf, -np.inf):
            column = replace_randomly(0.0002, pa.scalar(value, column.type))
    elif column_name in NULLABLE_COLUMNS or (table_name, column_name) == (
        "climate_log",
        "ts",
    ):
        column = replace_randomly(0.01, pa.scalar(None, column.type))
    elif column_name == "ts" and table_name in TABLES_WITH_OFF_GRID_TIMES:
        column = replace_randomly(
            0.003, pc.add(column, timedelta(minutes=17, microseconds=500))
        )
    return column
