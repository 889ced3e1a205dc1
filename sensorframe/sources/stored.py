"""Read time series tables with arbitrary schemas by name, from files or a SQL database.

Column roles are inferred from the table schema:

- The time column is ``ts`` or ``timestamp``, falling back to the only timestamp-typed column.
- The device column is ``device_id``. If it is missing, all rows are assigned to device 0.
- Every other numeric column is a measure, unless its name is ``id`` or ends in ``_id``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from sensorframe import feeds
from sensorframe.functions.times import local_to_utc
from sensorframe.operators.columns import quoted, select_existing
from sensorframe.session import configure
from sensorframe.sinks.feed_outputs import HOUR_KEY, get_hourly_table
from sensorframe.sources.database import read_sql_table, read_sql_schema
from sensorframe.workspace import Folder, materialize, run_concurrently

DEVICE_COLUMN = "device_id"
TIME_COLUMN_NAMES = ("ts", "timestamp")

# The hourly history table of each standard feed.
STANDARD_TABLES = {
    "soil_hours": feeds.SOIL_PROBE,
    "mast_hours": feeds.WEATHER_MAST,
    "profile_hours": feeds.SOIL_PROFILE,
    "chlorine_hours": feeds.CHLORINE,
    "sonde_hours": feeds.WATER_SONDE,
    "channel_hours": feeds.WATER_CHANNELS,
    "station_hours": feeds.STATION,
}
# Tables that may share one file, with ``feed`` as the discriminator column.
SHARED_FILES = {"chlorine_hours": "water_hours", "sonde_hours": "water_hours"}

_FILE_OPTIONS = {
    "parquet": {},
    "csv": {"header": True, "inferSchema": True, "mode": "FAILFAST"},
    "json": {"inferTimestamp": True, "mode": "FAILFAST"},
}


@dataclass(frozen=True)
class TableLayout:
    """The names of a table's time, device and measure columns."""

    name: str
    time: str
    device: str | None
    measures: tuple[str, ...]

    @classmethod
    def find(
        cls,
        name: str,
        schema: StructType,
        time: str | None = None,
        with_text: bool = False,
    ) -> "TableLayout":
        """Infer the layout from a schema. ``with_text`` also treats string columns as measures."""
        timestamp_columns = [
            field.name for field in schema if "timestamp" in field.dataType.typeName()
        ]
        preferred = [
            column
            for known in TIME_COLUMN_NAMES
            for column in timestamp_columns
            if column.lower() == known
        ]
        candidates = (
            list({time} & set(timestamp_columns))
            if time
            else preferred[:1] or timestamp_columns
        )
        if len(candidates) != 1:
            raise ValueError(
                f"The table {name} has no single timestamp column to go by."
            )
        device_column = next(
            (column for column in schema.names if column.lower() == DEVICE_COLUMN), None
        )
        measure_types = (NumericType, StringType) if with_text else NumericType
        measures = tuple(
            field.name
            for field in schema
            if isinstance(field.dataType, measure_types)
            and not f"_{field.name.lower()}".endswith("_id")
        )
        if not measures:
            raise ValueError(f"The table {name} has no measure.")
        return cls(name, candidates[0], device_column, measures)

    @property
    def metrics(self) -> list[str]:
        """Positional aliases that operators use in place of the arbitrary measure names."""
        return [f"measure_{index}" for index in range(len(self.measures))]

    def own_name(self, metric: Column) -> Column:
        """Map an alias in ``metrics`` back to its source column name."""
        return F.map_from_arrays(F.lit(self.metrics), F.lit(list(self.measures)))[
            metric
        ]

    def standardized(self, df: DataFrame, time_zone: str) -> DataFrame:
        """Project to ``device_id``, ``ts`` and ``metrics``; drop rows with a null device or time."""
        time_column = quoted(self.time)
        is_timestamp_ntz = dict(df.dtypes)[self.time] == "timestamp_ntz"
        projected = df.select(
            (quoted(self.device) if self.device else F.lit(0)).cast("bigint"),
            local_to_utc(time_column, time_zone) if is_timestamp_ntz else time_column,
            *(quoted(name).try_cast("double") for name in self.measures),
        )
        return projected.toDF(*HOUR_KEY, *self.metrics).dropna(subset=HOUR_KEY)


@dataclass(frozen=True)
class TableSource:
    """A reader for tables at a JDBC URL, in an input folder, or in an ingestion ``out_dir``.

    Naive timestamps are interpreted in ``zone``. Timestamps must be unique per device.
    ``time`` and ``with_text`` are passed to ``TableLayout.find``.
    """

    spark: SparkSession
    location: str
    zone: str = "UTC"
    time: str | None = None
    with_text: bool = False

    def read_all(self, table_names: Sequence[str]) -> dict[TableLayout, DataFrame]:
        """Read the tables concurrently and return their standardized DataFrames by layout."""
        read_actions = [
            partial(self._read, name) for name in dict.fromkeys(table_names)
        ]
        return dict(run_concurrently(configure(self.spark), read_actions))

    def _read(self, name: str) -> tuple[TableLayout, DataFrame]:
        infer_layout = partial(
            TableLayout.find, name, time=self.time, with_text=self.with_text
        )
        if not self.location.startswith("jdbc:"):
            df = self._read_files(name)
            layout = infer_layout(df.schema)
            return layout, layout.standardized(df, self.zone)
        layout = infer_layout(read_sql_schema(self.spark, self.location, name))
        df = read_sql_table(self.spark, self.location, name, layout.time, self.zone)
        # Materialize so that downstream actions do not query the database again.
        return layout, materialize(layout.standardized(df, self.zone))

    def _read_files(self, name: str) -> DataFrame:
        feed = STANDARD_TABLES.get(name)
        if df := self._read_file(name):
            return df
        if name in SHARED_FILES and (df := self._read_file(SHARED_FILES[name])):
            feed_df = df.where(F.col("feed") == feed.name)
            return select_existing(
                feed_df, [DEVICE_COLUMN, *TIME_COLUMN_NAMES, *feed.metrics]
            )
        hourly_table = get_hourly_table(
            self.spark, self.location, feed.name if feed else name
        )
        if schema := hourly_table.schema():
            return hourly_table.read(schema)
        raise FileNotFoundError(f"{self.location} holds no table named {name}.")

    def _read_file(self, name: str) -> DataFrame | None:
        folder = Folder(self.spark, self.location)
        for file_format, options in _FILE_OPTIONS.items():
            if folder.has(f"{name}.{file_format}"):
                reader = self.spark.read.options(**options, timeZone=self.zone)
                return reader.load(f"{folder.path}/{name}.{file_format}", file_format)
        return None
