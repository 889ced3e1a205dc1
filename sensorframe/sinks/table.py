"""Keyed Parquet tables with upsert support."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe.functions.times import HOUR, interval_index, utc_date
from sensorframe.operators.dedup import keep_last
from sensorframe.operators.merge import (
    validate_batch_columns,
    merge_by_key,
    assert_unique_keys,
)
from sensorframe.session import get_task_count
from sensorframe.workspace import Folder, cached

DAY, HOUR_OF_DAY = "day", "hour"

# Compact a partition once it has this many more files than its size requires.
SPARE_FILES = 8
TARGET_FILE_BYTES = 16 << 20

_STAGING_DIR = "_stages"
_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"
_SEEDED = "_SEEDED"


class StoredTable:
    """A plain Parquet directory, partitioned by the UTC ``day`` of a timestamp column.

    ``by_hour`` adds an ``hour`` partition level, and ``buckets`` greater than one adds a level that
    hashes the first key. The layout is fixed for the life of the table.

    An upsert reads and rewrites only the affected partitions, so the time column must be one of
    the keys. Partition overwrites are not atomic, so merged rows are first written to a staging
    directory. If publishing is interrupted, readers load those partitions from staging and the
    next write retries the publish, so no rows are lost. A batch that touches only new partitions
    puts no existing data at risk and skips staging. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time: str = "ts",
        buckets: int = 1,
        by_hour: bool = False,
    ):
        if time not in keys:
            raise ValueError(
                f"The keys {list(keys)} must include the time column {time}."
            )
        self.spark = spark
        self.folder = Folder(spark, path)
        self.keys = list(keys)
        self._levels = {DAY: utc_date(time)}
        if by_hour:
            self._levels[HOUR_OF_DAY] = F.pmod(interval_index(time, HOUR), F.lit(24))
        if buckets > 1:
            self._levels[f"bucket_of_{buckets}"] = F.pmod(
                F.xxhash64(keys[0]), F.lit(buckets)
            )
        self._check_layout()

    def exists(self) -> bool:
        """Return whether the table has at least one partition."""
        return any(self._all_partitions())

    def schema(self) -> StructType | None:
        """Return the stored schema, or None if the table does not exist."""
        partition = next(self._all_partitions(), None)
        return (
            partition
            and self.spark.read.parquet(f"{self.folder.path}/{partition}").schema
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition paths of ``df``. The time range and bucket count bound the list."""
        return [name for (name,) in df.select(self._partition()).distinct().collect()]

    def rows_in(self, df: DataFrame, partitions: Sequence[str]) -> DataFrame:
        """Filter ``df`` to the given partitions."""
        return df.where(self._partition().isin(*partitions))

    def partitions_between(self, start: datetime, end: datetime) -> list[str]:
        """List the partitions in an inclusive UTC date range without scanning other days."""
        start_date, end_date = (ts.astimezone(UTC).date() for ts in (start, end))
        days = (
            start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
        )
        return [name for day in days for name in self._all_partitions(f"{DAY}={day}")]

    def read(
        self, schema: StructType | str, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all or selected partitions with the given schema. A missing table reads as empty."""
        df = self._read_published(schema, partitions)
        for staging_dir in self._interrupted():
            staged_df = self.spark.read.parquet(staging_dir.path)
            staged_partitions = self.partitions_of(staged_df)
            requested = self._all_partitions() if partitions is None else partitions
            published_df = self._read_published(
                schema, [p for p in requested if p not in staged_partitions]
            )
            selected_df = (
                staged_df
                if partitions is None
                else staged_df.where(self._partition().isin(*requested))
            )
            df = published_df.unionByName(selected_df.to(published_df.schema))
        return df

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish_interrupted()
        self._write(df, "overwrite", "static")

    def seed(self, df: DataFrame) -> None:
        """Run the initial load. Once it has succeeded, later calls are no-ops."""
        if not self.folder.has(_SEEDED):
            self.insert_new(df)
            self.folder.mark(_SEEDED)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking keys, for logs whose readers ignore duplicates."""
        self._publish_interrupted()
        self._write(df, "append", is_log=True)

    def insert_new(self, batch_df: DataFrame) -> None:
        """Append rows whose keys are not yet in the table, without rewriting existing data."""
        self._publish_interrupted()
        if not self.exists():
            self._write(batch_df, "append")
            return
        with cached(batch_df):
            existing_df = self.read(
                batch_df.select(*self.keys).schema, self.partitions_of(batch_df)
            )
            self._write(
                batch_df.join(existing_df, self.keys, "left_anti").select(
                    *batch_df.columns
                ),
                "append",
            )

    def upsert(self, batch_df: DataFrame, recency: Sequence[str] = ()) -> None:
        """Upsert a batch with ``merge_by_key`` semantics, creating the table if needed.

        With ``recency``, the whole row with the greatest values in those columns is kept per key,
        so batches may arrive out of order. An empty or rejected batch leaves the table unchanged.
        """
        self._publish_interrupted()
        if not (schema := self.schema()):
            self._write(assert_unique_keys(batch_df, self.keys), "append")
            return
        validate_batch_columns(batch_df.columns, schema.names, self.keys)
        with cached(batch_df):
            affected_partitions = self.partitions_of(batch_df)
            existing_df = self._read_published(schema, affected_partitions)
            if recency:
                merged_df = keep_last(
                    existing_df.unionByName(batch_df), self.keys, recency
                )
            else:
                merged_df = merge_by_key(existing_df, batch_df, self.keys)
            if any(map(self.folder.has, affected_partitions)):
                self._overwrite(merged_df.to(schema))
            elif affected_partitions:
                self._write(merged_df.to(schema), "append")

    def compact(self, partitions: Sequence[str]) -> None:
        """Compact any of the given partitions that have accumulated too many small files."""

        def needs_compaction(partition: str) -> bool:
            num_files, num_bytes = self.folder.usage(partition)
            return num_files > SPARE_FILES + num_bytes // TARGET_FILE_BYTES

        self._publish_interrupted()
        if to_compact := [
            p for p in partitions if self.folder.has(p) and needs_compaction(p)
        ]:
            self._overwrite(self._read_published(self.schema(), to_compact))

    def _check_layout(self) -> None:
        """Validate the layout of one partition path, which may be incomplete after a failure."""
        folder = self.folder
        for expected_prefix in [*(f"{level}=" for level in self._levels), "part-"]:
            name = next(folder.names("{*=,part-}*"), None)
            if name is None:
                return
            if not name.startswith(expected_prefix):
                raise ValueError(
                    f"The table {self.folder.path} has other hours or buckets."
                )
            folder = folder / name

    def _partition(self) -> Column:
        """Return an expression for each row's partition path, relative to the table root."""
        segments = (
            F.concat(F.lit(f"{name}="), value) for name, value in self._levels.items()
        )
        return F.concat_ws("/", *segments)

    def _all_partitions(self, *parent_segments: str) -> Iterator[str]:
        if len(parent_segments) == len(self._levels):
            yield "/".join(parent_segments)
            return
        partition_col = list(self._levels)[len(parent_segments)]
        for name in self.folder.names(
            "/".join([*parent_segments, f"{partition_col}=*"])
        ):
            yield from self._all_partitions(*parent_segments, name)

    def _read_published(
        self, schema: StructType | str, partitions: Sequence[str] | None
    ) -> DataFrame:
        if partitions is None:
            paths = [self.folder.path] if self.exists() else []
        else:
            paths = [
                f"{self.folder.path}/{name}"
                for name in partitions
                if self.folder.has(name)
            ]
        return self.spark.read.schema(schema).parquet(*paths).drop(*self._levels)

    def _interrupted(self) -> list[Folder]:
        """List fully written but unpublished staging directories. There is at most one."""
        staging_dirs = (
            self.folder / _STAGING_DIR / name
            for name in self.folder.names(f"{_STAGING_DIR}/*")
        )
        return [d for d in staging_dirs if d.has(_STAGED) and not d.has(_PUBLISHED)]

    def _publish_interrupted(self) -> None:
        for staging_dir in self._interrupted():
            self._publish(staging_dir, self.spark.read.parquet(staging_dir.path))

    def _overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` via a staging directory."""
        with (self.folder / _STAGING_DIR).scratch() as staging_dir:
            df.write.parquet(staging_dir.path)
            staging_dir.mark(_STAGED)
            self._publish(
                staging_dir, self.spark.read.schema(df.schema).parquet(staging_dir.path)
            )

    def _publish(self, staging_dir: Folder, df: DataFrame) -> None:
        self._write(df, "overwrite", "dynamic")
        staging_dir.mark(_PUBLISHED)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str = "static",
        is_log: bool = False,
    ) -> None:
        partition_cols = list(self._levels)
        output_df = df.withColumns(self._levels)
        if HOUR_OF_DAY in partition_cols and not is_log:
            # Hourly partitions are numerous and small, so file-open overhead dominates the write.
            output_df = output_df.repartition(
                get_task_count(self.spark), *partition_cols
            )
        else:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = output_df.hint("rebalance", *partition_cols)
        writer = output_df.sortWithinPartitions(
            *partition_cols, *self.keys
        ).write.partitionBy(*partition_cols)
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.folder.path, mode
        )
