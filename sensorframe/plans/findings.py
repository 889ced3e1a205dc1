"""Shared output handling for the anomaly detection jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorframe.operators.columns import move_columns_first
from sensorframe.sinks.files import write_flagged
from sensorframe.workspace import materialize, resolve_output_dir


def report_anomalies(
    df: DataFrame,
    out_dir: str | None,
    detector_name: str,
    flag_col: str | None = None,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Write the flagged rows to ``anomalies/<detector_name>`` and return all rows.

    If ``flag_col`` is not given, every row is treated as flagged. The result's ``feed`` column is
    renamed or dropped by ``resolve_table_name_column``.
    """
    df = materialize(df)
    path = f"{resolve_output_dir(df.sparkSession, out_dir)}/anomalies/{detector_name}"
    write_flagged(df.where(flag_col) if flag_col else df, path)
    return resolve_table_name_column(
        move_columns_first(df, "feed", "device_id", "metric", "ts"), tables
    )


def resolve_table_name_column(df: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Rename ``feed`` to ``table_name`` if ``tables`` is non-empty, and drop it otherwise."""
    return df.withColumnRenamed("feed", "table_name") if tables else df.drop("feed")
