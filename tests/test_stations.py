"""Tests comparing station jobs with a reference implementation on sample and edge-case input."""

import pandas as pd
import pytest

from sensorframe.feeds import STATION
from sensorframe.plans import (
    anomalies,
    comparisons,
    devices_sql,
    forecasts_sql,
    readings_sql,
    streams,
)
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.tables import timestamp_at, read_rows, write_tables

HEADER = ";".join(["Date", "Time", *by_hand.EXPORT_COLUMNS])


def node(*values: tuple[str, object]) -> str:
    return (
        "<node>" + "".join(f'<v t="{t}">{value}</v>' for t, value in values) + "</node>"
    )


def make_response_xml(*nodes: str) -> str:
    return f"<response>{''.join(nodes)}</response>"


def make_export_bytes(*lines: str, end: str = "\r\n") -> bytes:
    return end.join(lines).encode("cp1253")


SINGLE_VALUE_NODE = node(("20231028T12:00:00", 1))

# Synthetic response bodies, some deliberately malformed.
EDGE_CASE_BODIES = [
    make_response_xml(
        node(
            ("20231029T02:50:00", 1),
            ("+600", 2),
            ("+3600", 3),
            ("+0", 4),
            ("-60", "n/a"),
        )
    ),
    make_response_xml(
        node(("20231029T03:30:00", " 5 ")), "<node/>", node(("20231029T03:00:00", 61))
    ),
    make_response_xml(
        node(("20231029T02:50:00", "NaN"), ("+?", 7), ("+60", 8)),
        node(("20231332T00:00:00", 1)),
    ),
    make_response_xml(
        '<node><error msg=" a &amp; b "/><error msg="second"/></node><node><error/></node>'
    ),
    make_response_xml(
        node(("20231028T24:00:00", 1)),
        node(("2023-10-28 12:00:00", 1)),
        "<node><v>1</v></node>",
    ),
    make_response_xml(
        SINGLE_VALUE_NODE.replace("node", "Node"),
        SINGLE_VALUE_NODE.replace("v", "V"),
        SINGLE_VALUE_NODE,
    ),
    make_response_xml(
        f"<group>{SINGLE_VALUE_NODE}</group>",
        node(("20231028T12:00:00", "<![CDATA[1e1]]>")),
    ),
    make_response_xml(*[SINGLE_VALUE_NODE] * 30),
    make_response_xml(
        SINGLE_VALUE_NODE.replace("t=", "T="),
        SINGLE_VALUE_NODE.replace('">', """" s='T=' T = "+1">"""),
    ),
    make_response_xml(
        '<node><error MSG="loud"/></node><node><error Msg="no" msg="T=5" MSG="no"/></node>'
    ),
    make_response_xml(
        node(
            ("20231027T00:00:00", 0), *((f"+{step % 7}", step) for step in range(5000))
        )
    ),
    f'<?xml version="1.0"?>\n<!-- hello -->{make_response_xml(SINGLE_VALUE_NODE)}\n<!-- bye -->\n',
    f"<answer>{SINGLE_VALUE_NODE}</answer>",
    make_response_xml(SINGLE_VALUE_NODE) + " and more",
    make_response_xml(SINGLE_VALUE_NODE) * 2,
    make_response_xml(SINGLE_VALUE_NODE)[:-3],
    make_response_xml(SINGLE_VALUE_NODE.replace("</v>", "</w>")),
    "<response/>",
    "",
    None,
]

# Synthetic export files, some deliberately malformed.
EDGE_CASE_FILES = [
    make_export_bytes(
        HEADER,
        *(
            f"2022-10-30;0{time}:00;1;2;3;4"
            for time in "2:30 3:00 3:30 3:00 3:30 4:00".split()
        ),
        "2023-10-29;03:10:00;12.3*;* 1;;12.3*",
        "",
        "2022-03-27;03:30:00;1;1;1;1",
        "2022-02-30;00:00:00;1;1;1;1",
        "2022-2-3;00:00:00;1;1;1;1",
        "2022-02-03;00:00:60;1;1;1;1",
        "2022-02-04;00:00:00;1,5",
        "Σύνολο",
    ),
    make_export_bytes(
        HEADER,
        "2022-10-30;02:30:00;;;;",
        "2022-10-30;03:30:00;5",
        "2022-10-30;03:30:00;6",
        end="\n",
    ),
    make_export_bytes(
        HEADER, "2022-11-01;00:00:00;1;1;1;1", "2022-11-01;01:00:00;1;1;1;1;"
    ),
    make_export_bytes("Time;Date;Υγρασία", "00:00:00;2022-11-02;1") + b"\xff",
    make_export_bytes(HEADER.replace("Date", "date"), "2022-11-03;00:00:00;1;1;1;1"),
    make_export_bytes(HEADER),
    b"",
    None,
]


@pytest.fixture(scope="module")
def tables(data_dir, tmp_path_factory) -> str:
    """Write the sample responses and exports plus the edge cases, and return the directory."""
    rows_by_table = {
        name: [tuple(row.values()) for row in read_rows(data_dir, name)]
        for name in ("feed_measures", "station_responses", "station_exports")
    }
    bodies = enumerate(EDGE_CASE_BODIES)
    rows_by_table["station_responses"] += [
        (n, 1, timestamp_at(n // 2), body) for n, body in bodies
    ]
    rows_by_table["station_responses"].append(
        (99, 2, timestamp_at(), make_response_xml(node(("20230326T03:30:00", 1))))
    )
    rows_by_table["station_exports"] += [
        (n, 1, timestamp_at(), content) for n, content in enumerate(EDGE_CASE_FILES)
    ]
    return write_tables(tmp_path_factory.mktemp("stations"), **rows_by_table)


@pytest.fixture(scope="module")
def values(tables) -> pd.DataFrame:
    catalogue = read_rows(tables, "feed_measures")
    metric_by_node = {
        int(m["raw_key"]): m["metric"]
        for m in catalogue
        if m["feed"].startswith("station")
    }
    parsed_values = by_hand.parse_timestamped_values(
        read_rows(tables, "station_responses")
    )
    return parsed_values.assign(metric=parsed_values.node.map(metric_by_node)).dropna(
        subset="metric"
    )


@pytest.mark.parametrize("job", [streams.stream_station_hourly])
def test_hourly_aggregates_match_reference(spark, tables, values, job):
    assert_same_rows(
        job(spark, tables), by_hand.to_tuples(by_hand.compute_station_hours(values))
    )


@pytest.fixture(scope="module")
def observations(data_dir, sql) -> pd.DataFrame:
    """Return the sample stations' hourly air temperatures and site IDs, without gap filling."""
    parsed_values = by_hand.parse_timestamped_values(
        read_rows(data_dir, "station_responses")
    )
    readings = by_hand.get_latest_valid_readings(parsed_values)
    readings["ts"] = readings.ts.dt.floor("h").dt.tz_localize(None)
    hourly_means = (
        readings.groupby(["device_id", "ts"])[STATION.metrics[2]].mean().dropna()
    )
    sites = sql(
        "SELECT device_id, site_id FROM devices WHERE site_id IS NOT NULL"
    ).to_pandas()
    return hourly_means.rename("observed").reset_index().merge(sites)


def test_forecast_error_by_lead_matches_pairwise_join(
    spark, data_dir, sql, observations
):
    provider_queries = {
        "flat": forecasts_sql.FLAT_FORECAST_ENTRIES,
        "nested": forecasts_sql.NESTED_FORECAST_ENTRIES,
    }
    entries = pd.concat(
        sql(provider_queries[name]).to_pandas().assign(provider=name)
        for name in provider_queries
    )
    pairs = entries.dropna(subset="temp").merge(observations, on=["site_id", "ts"])
    pairs["lead"] = (pairs.ts - pairs.fetched_at.dt.floor("h")) // pd.Timedelta(hours=1)
    errors = (pairs.temp - pairs.observed).groupby([pairs.provider, pairs.lead])
    expected = errors.agg(
        ["count", "mean", lambda error: error.abs().mean()]
    ).reset_index()
    assert_same_rows(
        comparisons.forecast_error_by_lead(spark, data_dir), by_hand.to_tuples(expected)
    )


def test_daily_summary_aggregates_only_hours_with_forecast_and_observation(
    spark, data_dir, sql, tmp_path
):
    hourly = by_hand.compute_station_hours(
        by_hand.parse_timestamped_values(read_rows(data_dir, "station_responses"))
    )
    hourly = hourly.assign(
        ts=hourly.ts.dt.tz_localize(None), wind=hourly.wind_speed_100_hz * 3.6
    )
    sites = sql(
        "SELECT device_id, site_id FROM devices WHERE site_id IS NOT NULL"
    ).to_pandas()
    observed = (
        hourly.merge(sites)
        .groupby(["site_id", "ts"])[["air_temperature", "wind"]]
        .mean()
    )
    forecasts = sql(f"""
        SELECT site_id, 'flat' AS provider, ts, temp, wind_gust * 3.6 AS gust,
               wind_speed * 3.6 AS speed FROM ({forecasts_sql.FLAT_FORECAST_REFRESH})
        UNION ALL SELECT site_id, 'nested', ts, temp, wind_gust, wind_speed
        FROM ({forecasts_sql.NESTED_FORECAST_REFRESH})
    """)
    pairs = forecasts.to_pandas().merge(observed.reset_index())
    aggregations = {
        "ts": "size",
        "air_temperature": ["max", "min"],
        "wind": ["max", "mean"],
    }
    aggregations |= {"temp": ["max", "min"], "gust": "max", "speed": "mean"}
    daily = pairs.groupby(
        ["site_id", "provider", pairs.ts.dt.floor("D").rename("day")]
    ).agg(aggregations)

    result = comparisons.forecast_days_from_feeds(spark, data_dir, str(tmp_path))
    assert_same_rows(result, by_hand.to_tuples(daily.reset_index()))
    exported_df = spark.read.csv(
        f"{tmp_path}/csv/forecast_days/provider=flat", header=True
    )
    assert 0 < exported_df.count() == result.where("provider = 'flat'").count()


def test_mast_station_comparison(spark, data_dir, sql, observations):
    masts = sql(f"""
        SELECT device_id AS mast_id, site_id, date_trunc('hour', ts) AS ts, avg(value) AS value
        FROM ({readings_sql.DEVICE_READINGS}) JOIN devices USING (device_id)
        WHERE metric = 'air_temperature' AND value IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL
    """)
    pairs = masts.to_pandas().merge(observations, on=["site_id", "ts"])
    errors = (pairs.value - pairs.observed).groupby(
        [pairs.mast_id, pairs.device_id, pairs.site_id]
    )
    expected = errors.agg(
        ["count", "mean", lambda e: e.abs().mean(), lambda e: e.abs().max()]
    )
    result = comparisons.mast_station_comparison(spark, data_dir)
    assert_same_rows(result, by_hand.to_tuples(expected.reset_index()))


def test_anomaly_detection_covers_stored_tables_of_all_seven_feeds(
    spark, data_dir, sql
):
    station_hourly = by_hand.compute_station_hours(
        by_hand.parse_timestamped_values(read_rows(data_dir, "station_responses"))
    )
    station_hourly["ts"] = station_hourly.ts.dt.tz_localize(None)
    device_hourly = sql(devices_sql.DEVICE_HOURLY_BACKFILL).to_pandas()
    station_long = station_hourly.melt(["device_id", "ts"], var_name="metric")
    hourly = pd.concat([station_long, device_hourly], ignore_index=True)
    series = hourly.groupby(["device_id", "metric"]).value
    with_thresholds = hourly.assign(
        low=series.transform("min") * 1.01, high=series.transform("max") * 0.99
    )
    result = anomalies.all_feeds_anomalies(spark, data_dir)
    flagged = with_thresholds.query("value < low | value > high")
    assert_same_rows(result, by_hand.to_tuples(flagged[result.columns]))
