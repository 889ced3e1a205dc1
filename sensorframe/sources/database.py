"""JDBC readers for time series in SQL tables, including tables created by other software."""

from bisect import bisect_left
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe.operators.columns import quoted
from sensorframe.session import configure

JDBC_FETCH_SIZE = 10_000

_DERBY_URL_PREFIX = "jdbc:derby:"
_TIME_FIELDS = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
_JDBC_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": str(JDBC_FETCH_SIZE)}


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    time: str,
    tz: str = "UTC",
    num_partitions: int = 8,
) -> DataFrame:
    """Read all rows and columns of a table in parallel, range-partitioned on its ``time`` column.

    Partition bounds come from hourly row counts computed in the database, which keeps partitions
    roughly equal in size despite skew across time or devices. Timestamps without a time zone are
    interpreted as local time in ``tz``. They are fetched as separate date and time fields because
    JDBC would convert them through the JVM time zone, where that local time may not exist.
    """
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in read_sql_schema(spark, url, table)
    }
    if not dtypes.get(time, "").startswith("timestamp"):
        raise ValueError(f"The table {table} has no timestamp column {time}.")
    bounds = _compute_partition_bounds(
        spark, url, table, time, dtypes[time], num_partitions
    )
    return _read_jdbc(
        spark,
        url,
        sql_name(table),
        dtypes,
        tz,
        _build_partition_predicates(url, sql_name(time), bounds),
    )


def read_sql_schema(spark: SparkSession, url: str, table: str) -> StructType:
    """Return a table's schema without reading any rows."""
    return (
        configure(spark)
        .read.jdbc(url, sql_name(table), properties=_JDBC_OPTIONS)
        .schema
    )


def sql_name(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def sql_timestamp(url: str, expr: str) -> str:
    """Build SQL to parse a timestamp string. Avoids Derby's CAST, which uses the JVM time zone."""
    return (
        f"TIMESTAMP({expr})"
        if url.startswith(_DERBY_URL_PREFIX)
        else f"CAST({expr} AS TIMESTAMP)"
    )


def _read_jdbc(
    spark: SparkSession,
    url: str,
    source: str,
    dtypes: dict[str, str],
    tz: str,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read the given columns from a table or subquery, with one partition per predicate."""
    select_exprs = [sql_name(name) for name in dtypes]
    columns = []
    for name, dtype in dtypes.items():
        column = quoted(name)
        if dtype == "timestamp_ntz":
            field_exprs = {
                f"{name} {field}": _extract_time_field(url, name, field)
                for field in _TIME_FIELDS
            }
            select_exprs += [
                f"{expr} AS {sql_name(alias)}" for alias, expr in field_exprs.items()
            ]
            *year_to_minute, second = map(quoted, field_exprs)
            column = F.make_timestamp(
                *year_to_minute, second.cast("decimal(16, 6)"), F.lit(tz)
            )
        columns.append(column.alias(name))
    query = f"(SELECT {', '.join(select_exprs)} FROM {source}) selected"
    return spark.read.jdbc(
        url, query, predicates=predicates, properties=_JDBC_OPTIONS
    ).select(*columns)


def _extract_time_field(url: str, column: str, field: str) -> str:
    if url.startswith(_DERBY_URL_PREFIX):
        return f"{field}({sql_name(column)})"
    return f"EXTRACT({field} FROM {sql_name(column)})"


def _compute_partition_bounds(
    spark: SparkSession,
    url: str,
    table: str,
    time: str,
    dtype: str,
    num_partitions: int,
) -> list[int]:
    """Return bounds, in epoch seconds, that split a table into partitions of similar row count."""
    column, fields = sql_name(time), _TIME_FIELDS[:4]
    fields_sql = ", ".join(
        f"{_extract_time_field(url, time, field)} AS {sql_name(field)}"
        for field in fields
    )
    subquery = f'SELECT {column} AS "time", {fields_sql} FROM {sql_name(table)} WHERE {column} IS NOT NULL'
    histogram_query = (
        f'(SELECT MIN("time") AS "start", COUNT(*) AS "size" FROM ({subquery}) timed '
        f"GROUP BY {', '.join(map(sql_name, fields))}) counted"
    )
    histogram_df = _read_jdbc(
        spark, url, histogram_query, {"start": dtype, "size": "bigint"}, "UTC"
    )
    # Safe to collect: there is only one row per hour of data.
    histogram = sorted(histogram_df.select(F.unix_seconds("start"), "size").collect())
    row_offsets = list(accumulate((count for _, count in histogram), initial=0))
    split_indices = {
        bisect_left(row_offsets, row_offsets[-1] * i / num_partitions)
        for i in range(1, num_partitions)
    }
    return [
        histogram[index][0] for index in sorted(split_indices) if index < len(histogram)
    ]


def _build_partition_predicates(
    url: str, column: str, epoch_bounds: list[int]
) -> list[str] | None:
    """Build non-overlapping predicates that cover every row, including null timestamps."""
    if not epoch_bounds:
        return None
    epoch = datetime(1970, 1, 1)
    bounds = [
        sql_timestamp(url, f"'{epoch + timedelta(seconds=bound)}'")
        for bound in epoch_bounds
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *(
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(bounds)
        ),
        f"{column} >= {bounds[-1]}",
    ]
