"""SparkSession creation and configuration."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

REQUIRED_SETTINGS = {
    # Joins on series keys must split skewed partitions, even if that adds a downstream shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, which very wide feeds can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Lets jobs that repeat a plan per day, increment or epoch compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # An increment reads a few days of hourly partitions, which list faster without a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTING_LOCK = RLock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("sensorframe")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=PREFERRED_SETTINGS | (settings or {})).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-bound stage.

    Adaptive query execution sizes partitions by bytes and would run such a stage on too few cores.
    It does not coalesce an explicit partition count either, so local mode uses one task per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return num_cores
    return max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def clone_session_with(spark: SparkSession, name: str, value: object) -> SparkSession:
    """Return a new session with the same SparkContext and config, overriding one setting."""
    new_session = spark.newSession()
    target_conf = spark.conf.getAll | {name: str(value)}
    for conf_entry in target_conf.items() - new_session.conf.getAll.items():
        new_session.conf.set(*conf_entry)
    return new_session


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, holding a lock to serialize concurrent overrides."""
    with _SETTING_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, str(value))
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)
