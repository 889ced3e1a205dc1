"""The daily ingestion job. Run it from any scheduler at 00:05 local time."""

from datetime import UTC, datetime, time, timedelta
from functools import partial, reduce
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.feeds import SOIL_PROBE, STATION, Feed
from sensorframe.functions.times import DAY, HOUR, LOCAL_ZONE, shift_timestamp
from sensorframe.operators.clean import (
    filter_before_midnight,
    drop_empty_rows,
    get_last_midnight,
    filter_lookback,
)
from sensorframe.operators.columns import unpivot_measures
from sensorframe.operators.dedup import keep_last
from sensorframe.operators.resample import resample
from sensorframe.plans.inputs import read_raw_messages, read_stored_hours
from sensorframe.sinks.feed_outputs import (
    HOUR_KEY,
    upsert_feeds_to_database,
    get_hourly_table,
    publish_feeds,
)
from sensorframe.sinks.run_ledger import RunLedger
from sensorframe.sources.device_feeds import FeedDecoder, decode_valid_readings
from sensorframe.sources.station_index import ResponseIndex
from sensorframe.sources.station_xml import station_hours
from sensorframe.sources.tables import read_catalogue, read_table
from sensorframe.workspace import (
    Folder,
    materialize,
    resolve_output_dir,
    run_concurrently,
)

RUN_TIME = time(0, 5, tzinfo=ZoneInfo(LOCAL_ZONE))
MAX_RUNS_PER_BATCH = 7

# A fixed default keeps calls without a run time reproducible. The CLI passes the current time.
DEFAULT_AS_OF = datetime(2023, 10, 31, 22, 5, tzinfo=UTC)


def daily_sensor_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lookback_hours: int = 24,
    database_url: str | None = None,
) -> DataFrame:
    """Aggregate the last day of all seven feeds by hour, then export and upsert each feed.

    The device window starts ``lookback_hours`` before ``as_of``. The station window spans that
    many hours and ends at the last local midnight. A feed without input keeps its previous output,
    and it is safe to rerun at any point. Returns the written data as one row per feed, device,
    hour and metric.

    Runs that share an ``out_dir`` index the readings from each station response by the day they
    cover, so a run parses only new responses and reads only its own day.
    """
    out_dir, lookback = resolve_output_dir(spark, out_dir), timedelta(
        hours=lookback_hours
    )

    def ingest_devices() -> tuple[DataFrame, dict[str, DataFrame]]:
        messages, devices = read_raw_messages(spark, data_dir)
        decoder = FeedDecoder(read_catalogue(spark, data_dir).device_feeds)
        hours = materialize(
            decoder.hours(
                filter_lookback(messages, as_of, lookback, "arrived_at"), devices
            )
        )
        active_feeds = {row.feed for row in hours.select("feed").distinct().collect()}
        tables = {
            f.name: decoder.wide(hours, f)
            for f in decoder.feeds
            if f.name in active_feeds
        }
        publish_feeds(spark, out_dir, tables)
        return decoder.long(hours), tables

    def ingest_stations() -> tuple[DataFrame, dict[str, DataFrame]]:
        index = ResponseIndex(spark, f"{out_dir}/indexes/responses")
        window_end = get_last_midnight(as_of)
        index.update(data_dir)
        readings = index.reported_around(window_end - lookback, window_end)
        hours = materialize(
            station_hours(filter_before_midnight(readings, as_of, lookback))
        )
        tables = {} if hours.isEmpty() else {STATION.name: hours}
        publish_feeds(spark, out_dir, tables)
        hours_with_feed = hours.withColumn("feed", F.lit(STATION.name))
        return (
            unpivot_measures(hours_with_feed, ["feed", *HOUR_KEY], STATION.metrics),
            tables,
        )

    (device_rows, device_tables), (station_rows, station_tables) = run_concurrently(
        spark, [ingest_devices, ingest_stations]
    )
    if database_url:
        upsert_feeds_to_database(spark, database_url, device_tables | station_tables)
    return device_rows.unionByName(station_rows)


def daily_runs_resumed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: datetime | None = None,
    recount: bool = False,
) -> DataFrame:
    """Bring the stored soil probe table up to date by executing every daily run that is due.

    The table is seeded from the stored history. A run is due if its 24-hour window contains a
    message that has landed since the last call, even one with an out-of-order timestamp or ID. The
    result therefore always matches a full replay of all runs in chronological order. Runs after
    ``until`` remain due. If late messages supersede an hour's readings, that hour stays in the
    table with null measures and is excluded from the result.

    Set ``recount`` after registering probes that have already sent messages, to reschedule the
    runs for the days that gain messages. Stored hourly rows are retained even if their source
    messages or their probe are removed.

    Runs execute in batches whose only state is the table and the run ledger, so the job can be
    interrupted at any point and resumed.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    history = read_stored_hours(spark, data_dir, SOIL_PROBE)
    table = get_hourly_table(spark, out_dir, SOIL_PROBE.name)
    table.seed(history)
    while (
        len(execute_due_runs(spark, data_dir, out_dir, until, recount))
        == MAX_RUNS_PER_BATCH
    ):
        recount = False
    hours = table.read(history.schema)
    is_all_null = F.coalesce(*SOIL_PROBE.metrics).isNull()
    original_null_rows = hours.where(is_all_null).join(
        history.where(is_all_null), HOUR_KEY, "left_semi"
    )
    return hours.where(~is_all_null).unionByName(original_null_rows)


def execute_due_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    until: datetime | None = None,
    recount: bool = False,
) -> list[datetime]:
    """Execute the next batch of due runs, decoding messages once and upserting each run in turn.

    Returns the scheduled times of the executed runs.
    """
    ledger = RunLedger(Folder(spark, f"{out_dir}/runs/{SOIL_PROBE.name}"))
    messages, devices = read_raw_messages(spark, data_dir)
    probes = devices.where(F.col("feed") == SOIL_PROBE.name)
    _schedule_runs_for_new_messages(
        ledger, read_table(spark, data_dir, "device_messages"), probes, recount
    )
    runs = [run for run in ledger.due() if run <= (until or run)][:MAX_RUNS_PER_BATCH]
    if not runs:
        return []

    # A run's first and last hours overlap with the adjacent runs, so a rerun must account for them.
    high_watermark = ledger.reached()
    reruns = [run for run in runs if high_watermark and run <= high_watermark]
    adjacent_runs = [
        other
        for run in reruns
        for other in _get_adjacent_runs(run)
        if other <= high_watermark
    ]
    feed = (
        read_catalogue(spark, data_dir).feed(SOIL_PROBE.name).only(*SOIL_PROBE.metrics)
    )
    hours_by_run = materialize(
        _compute_hours_by_run(messages, devices, feed, sorted({*runs, *adjacent_runs}))
    )
    updates = drop_empty_rows(hours_by_run, feed.metrics)

    table = get_hourly_table(spark, out_dir, SOIL_PROBE.name)
    for run in runs:
        ledger.begin(run)
        if run in reruns:
            run_keys = hours_by_run.where(F.col("run") == run).select(*HOUR_KEY)
            history = read_stored_hours(spark, data_dir, SOIL_PROBE)
            history = history.where(F.col("ts").between(run - DAY - HOUR, run))
            table.upsert(
                _resolve_latest_versions(
                    run_keys, updates.where(F.col("run") <= high_watermark), history
                )
            )
        else:
            table.upsert(updates.where(F.col("run") == run).drop("run"))
        ledger.finish(run)
    return runs


def run_at_or_after(timestamp: datetime) -> datetime:
    """Return the first daily run time at or after ``timestamp``, in UTC."""
    local_date = timestamp.astimezone(RUN_TIME.tzinfo).date()
    runs = (
        datetime.combine(day, RUN_TIME).astimezone(UTC)
        for day in (local_date, local_date + DAY)
    )
    return next(run for run in runs if run >= timestamp)


def get_runs_covering(timestamp: datetime) -> list[datetime]:
    """Return the runs whose 24-hour window contains ``timestamp``.

    There is normally one, but there can be two or none around a DST transition.
    """
    first_run = run_at_or_after(timestamp)
    return [
        run
        for run in (first_run, _get_adjacent_runs(first_run)[1])
        if run - DAY < timestamp
    ]


def _get_adjacent_runs(run: datetime) -> tuple[datetime, datetime]:
    return run_at_or_after(run - DAY * 1.5), run_at_or_after(run + timedelta.resolution)


def _schedule_runs_for_new_messages(
    ledger: RunLedger, messages: DataFrame, devices: DataFrame, recount: bool
) -> None:
    """Mark the runs that cover new messages from ``devices`` as due.

    A run that overlaps a time range within one day also covers one of its endpoints, so only the
    endpoints need to be checked.
    """
    intake, endpoints = ledger.intake.updated(messages, devices, recount)
    if intake != ledger.intake:
        ledger.advance(
            intake,
            (run for endpoint in endpoints for run in get_runs_covering(endpoint)),
        )


def _compute_hours_by_run(
    messages: DataFrame, devices: DataFrame, feed: Feed, runs: list[datetime]
) -> DataFrame:
    """Compute the gap-filled hourly rows for each ``run``, including all-null rows.

    The scan skips days outside the run windows.
    """
    arrived_at = F.col("arrived_at")
    run_messages = messages.where(
        reduce(or_, ((arrived_at > run - DAY) & (arrived_at <= run) for run in runs))
    )
    covering_runs = F.filter(
        F.lit(runs),
        lambda run: (F.col("ts") <= run) & (run < shift_timestamp("ts", DAY)),
    )
    readings_by_run = decode_valid_readings(run_messages, devices, feed).withColumn(
        "run", F.explode(covering_runs)
    )
    return resample(readings_by_run, ["device_id", "run"], feed.rules)


def _resolve_latest_versions(
    keys: DataFrame, updates: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each key's row from the latest run that wrote it, falling back to history, then nulls.

    A late message can supersede an hour's only reading, which removes that hour from its run.
    """
    versions = [
        keys.withColumn("rank", F.lit(0)),
        history.withColumn("rank", F.lit(1)),
        updates.withColumn("rank", F.lit(2)),
    ]
    all_versions = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), versions
    )
    candidates = all_versions.join(keys, HOUR_KEY, "left_semi")
    return keep_last(candidates, HOUR_KEY, ["rank", "run"]).drop("rank", "run")
