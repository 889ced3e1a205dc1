"""CSV, JSON and Parquet exports. Each write overwrites a directory of part files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from sensorframe.functions.times import utc_text
from sensorframe.operators.columns import move_columns_first


def write_csv(rows: DataFrame, path: str, apart_by: Sequence[str] = ()) -> None:
    """Write CSV with a header, ``ts`` first, UTC timestamps with offset, and nulls as empty fields.

    The output is partitioned by the ``apart_by`` columns.
    """
    timestamp_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp"]
    formatted_df = rows.withColumns({name: utc_text(name) for name in timestamp_cols})
    if "ts" in timestamp_cols:
        formatted_df = move_columns_first(formatted_df, "ts")
    _overwrite_writer(formatted_df, apart_by).csv(
        path,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write JSON Lines with explicit nulls, replacing ``ts`` with a ``timestamp`` string."""
    formatted_df = rows.select(utc_text("ts").alias("timestamp"), "*").drop("ts")
    _overwrite_writer(formatted_df).json(path, ignoreNullFields=False)


def write_parquet(
    rows: DataFrame, path: str, apart_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet and return a DataFrame over the written files to avoid recomputation."""
    _overwrite_writer(rows, apart_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_flagged(flagged_df: DataFrame, path: str, source_col: str = "feed") -> None:
    """Write a detector's flagged rows as CSV, partitioned by ``source_col`` and metric."""
    partition_cols = [source_col, "metric"]
    write_csv(flagged_df.hint("rebalance", *partition_cols), path, partition_cols)


def to_json_record(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object with explicit nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _overwrite_writer(rows: DataFrame, apart_by: Sequence[str] = ()) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*apart_by)
