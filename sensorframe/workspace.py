"""Helpers for job output locations and for checkpointing and caching intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.session import is_local, setting

MAX_CONCURRENT_ACTIONS = 8
MAX_BROADCAST_CELLS = 2_000_000
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="sensorframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/sensorframe-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and immediately clean up the upstream shuffle files.

    A job with several heavy phases then needs disk space only for its largest phase.
    """
    # Spark reads this setting when a DataFrame is created, not when it is executed.
    with shuffle_cleanup_enabled(rows.sparkSession):
        df_with_cleanup = rows.select("*")
    return materialize(df_with_cleanup)


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each write or action on a new DataFrame.

    Other threads cannot change a ``setting`` while this is active, so do not wait on one that does.
    """
    return setting(spark, SHUFFLE_CLEANUP_KEY, "true")


def materialize_sequentially(dfs: Sequence[DataFrame]) -> DataFrame:
    """Write same-schema DataFrames to the shared directory one at a time and return their union.

    Uses Parquet, which stores wide rows in a fraction of the disk space of a checkpoint.
    """
    spark = dfs[0].sparkSession
    path = resolve_output_dir(spark, None)
    for df in dfs:
        df.write.parquet(path, mode="append", compression="zstd")
    return spark.read.schema(dfs[0].schema).parquet(path)


def as_lookup(summary: DataFrame) -> DataFrame:
    """Prepare a fixed-width, per-series summary as a lookup table to join back to its series.

    The summary grows with the number of series, so it is materialized and sized first. A small one
    is broadcast to avoid shuffling the series rows. Otherwise a sort-merge join is used, where
    adaptive query execution splits skewed series across tasks.
    """
    return broadcast_if_small(materialize(summary))


def broadcast_if_small(
    stored: DataFrame, num_elements: Column | None = None
) -> DataFrame:
    """Hint a broadcast join if a materialized table is small, otherwise a sort-merge join.

    ``num_elements`` is the number of array elements per row, which counts toward the table size.
    """
    num_columns = F.lit(len(stored.columns))
    num_cells = stored.agg(
        F.sum(num_columns if num_elements is None else num_columns + num_elements)
    ).first()[0]
    return stored.hint(
        "broadcast" if (num_cells or 0) <= MAX_BROADCAST_CELLS else "merge"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], object]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    A failure does not cancel the other actions; it is raised after all have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


class Folder:
    """A folder on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._hadoop_path(self.path, name))

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Iterate over the names matching a glob pattern; empty if the folder does not exist."""
        statuses = self._files.globStatus(self._hadoop_path(self.path, pattern)) or []
        return (status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def usage(self, name: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under ``name``."""
        summary = self._files.getContentSummary(self._hadoop_path(self.path, name))
        return summary.getFileCount(), summary.getLength()

    def file_stamp(self, name: str) -> tuple[int, int] | None:
        """Return a file's modification time and size in bytes, or ``None`` for a folder."""
        status = self._files.getFileStatus(self._hadoop_path(self.path, name))
        return (
            (status.getModificationTime(), status.getLen()) if status.isFile() else None
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._hadoop_path(self.path, name)).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        with closing(self._files.create(self._hadoop_path(self.path, name))) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._hadoop_path(self.path, name))) as file:
            return bytes(file.readAllBytes()).decode()

    @contextmanager
    def scratch(self) -> Iterator["Folder"]:
        """Yield a temporary subfolder that is deleted on success and kept for recovery on failure."""
        name = uuid.uuid4().hex
        yield self / name
        self._files.delete(self._hadoop_path(self.path, name), True)
