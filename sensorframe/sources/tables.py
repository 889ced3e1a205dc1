"""Schemas and readers for the input tables."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorframe.feeds import SOIL_PROBE, WEATHER_MAST, Catalogue
from sensorframe.session import configure, clone_session_with
from sensorframe.workspace import Folder

# Supported input formats in order of preference, with reader options for strict parsing.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": True, "enforceSchema": False, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}
# Caps the micro-batch size when a stream is catching up on a backlog.
MAX_INCREMENT_BYTES = 64 << 30
# Stored messages decompress to roughly ten times their size on disk.
SMALL_SPLIT_BYTES = 8 << 20

DAILY_WEATHER_MEASURES = (
    "max_temperature",
    "min_temperature",
    "wind_gust_speed",
    "wind_speed",
)
CLIMATE_MEASURES = ("pressure", "temperature", "density", "humidity")
EFFLUENT_FEATURES = (
    "inflow",
    "pump_hours",
    "energy",
    "turbidity",
    "suspended_solids",
    "water_temperature",
    "air_temperature",
    "oxygen",
    "ph",
    "conductivity",
    "rainfall",
    "panel_voltage",
    "probe_depth",
)


def _double_columns_ddl(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{name} double" for name in names)


SCHEMAS = {
    "feed_measures": (
        "feed string, metric string, raw_key string, valid_min double, valid_max double, "
        "summed boolean"
    ),
    "devices": "device_id bigint, feed string, site_id bigint",
    "device_messages": (
        "seq bigint, device_id bigint, arrived_at timestamp, payload struct<objectjson: string>"
    ),
    "station_responses": "response_id bigint, device_id bigint, fetched_at timestamp, body string",
    "station_exports": (
        "export_id bigint, device_id bigint, exported_at timestamp, file_bytes binary"
    ),
    "forecast_responses": (
        "response_id bigint, site_id bigint, provider string, fetched_at timestamp, body string"
    ),
    "forecast_days": (
        "site_id bigint, provider string, ts timestamp, "
        f"{_double_columns_ddl(DAILY_WEATHER_MEASURES, 'actual_')}, {_double_columns_ddl(DAILY_WEATHER_MEASURES, 'forecasted_')}"
    ),
    "soil_hours": SOIL_PROBE.hours_schema,
    "mast_hours": WEATHER_MAST.hours_schema,
    "soil_batches": (
        "batch_id bigint, device_id bigint, ts timestamp, soil_moisture double, "
        "soil_temperature double"
    ),
    "climate_log": f"line_id bigint, site_id bigint, ts timestamp, {_double_columns_ddl(CLIMATE_MEASURES)}",
    "effluent_samples": (
        f"sample_id bigint, site_id bigint, sampled_on date, {_double_columns_ddl(EFFLUENT_FEATURES)}, "
        "lab_cod double"
    ),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, keep_extra_columns: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Looks in ``data_dir`` for a file or folder named ``<name>.parquet``, then ``<name>.csv`` (with
    a header), then ``<name>.json`` (JSON Lines). With ``keep_extra_columns``, a Parquet table is
    read with its stored schema instead.
    """
    file_format = _detect_format(spark, data_dir, name)
    reader = configure(spark).read
    if not (keep_extra_columns and file_format == "parquet"):
        reader = reader.schema(SCHEMAS[name])
    return reader.load(
        f"{data_dir.rstrip('/')}/{name}.{file_format}",
        file_format,
        **FORMAT_OPTIONS[file_format],
    )


def read_in_small_splits(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read like ``read_table``, but with one task per ``SMALL_SPLIT_BYTES`` for large tables.

    A map task writing many shuffle partitions buffers all its rows in memory, uncompressed, and
    Spark's default split size grows with the table up to 128 MB. Parquet row groups are never split.
    """
    df = read_table(spark, data_dir, name)
    table_path = (
        Folder(spark, data_dir) / f"{name}.{_detect_format(spark, data_dir, name)}"
    )
    num_splits = table_path.size() // SMALL_SPLIT_BYTES
    if num_splits <= spark.sparkContext.defaultParallelism:
        return df
    # Splits are planned at execution time from the config of the session that opened the files. The
    # union binds the result to the caller's session without changing that session's config.
    read_session = clone_session_with(
        spark, "spark.sql.files.minPartitionNum", num_splits
    )
    return df.limit(0).unionByName(read_table(read_session, data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream that processes each file once."""
    file_format = _detect_format(spark, data_dir, name)
    reader = configure(spark).readStream
    reader = reader.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_INCREMENT_BYTES
    )
    # A streaming source path must be a directory or a glob, so use a glob to allow single files.
    return reader.load(
        f"{data_dir.rstrip('/')}/{{{name}.{file_format}}}",
        file_format,
        **FORMAT_OPTIONS[file_format],
    )


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an ID that is stable as files are added but changes if a single-file table is replaced.

    A file stream tracks files by path only, so it needs a new checkpoint when the ID changes.
    """
    folder = Folder(spark, data_dir)
    file_name = f"{name}.{_detect_format(spark, data_dir, name)}"
    fingerprint = f"{folder.path}/{file_name} {folder.file_stamp(file_name)}"
    return hashlib.sha256(fingerprint.encode()).hexdigest()[:16]


def read_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """Load the feed catalogue from the ``feed_measures`` table."""
    return Catalogue.from_table(read_table(spark, data_dir, "feed_measures"))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read CSV files with a header row, parsing only the selected columns.

    Fails if a header does not match the schema or a value cannot be parsed.
    """
    return spark.read.csv(path, schema, **FORMAT_OPTIONS["csv"]).select(*columns)


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a newly read table by ``key`` if it has fewer partitions than there are cores.

    Raw text compresses well, so even a small file can be expensive to parse. Large tables already
    have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _detect_format(spark: SparkSession, data_dir: str, name: str) -> str:
    folder = Folder(spark, data_dir)
    for file_format in FORMAT_OPTIONS:
        if folder.has(f"{name}.{file_format}"):
            return file_format
    raise FileNotFoundError(
        f"{data_dir} holds no Parquet, CSV or JSON table named {name}."
    )
