"""Unoptimised reference parsers for the station formats, using the standard library and pandas."""

import math
import re
from datetime import UTC, datetime, timedelta
from xml.etree import ElementTree
from zoneinfo import ZoneInfo

import pandas as pd

from sensorframe.feeds import STATION

ATHENS = ZoneInfo("Europe/Athens")
EXPORT_COLUMNS = (
    "AIR TEMPERATURE (°C)",
    "WIND SPEED 100 Hz (m/s)",
    "Precipitation (mm)",
    "Pyranometer (W/m²)",
)


def number(text: str | None) -> float | None:
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    """Convert a pandas DataFrame to row tuples, replacing NaN with None."""
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


def get_candidate_instants(local_time: datetime) -> tuple[datetime, datetime]:
    """Convert an Athens local time to UTC using the offsets before and after a DST transition."""
    return tuple(
        local_time.replace(tzinfo=ATHENS, fold=fold).astimezone(UTC) for fold in (0, 1)
    )


def parse_nodes(body: str | None) -> list[ElementTree.Element]:
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return []
    return root.findall("node") if root.tag == "response" else []


def parse_node_values(node: ElementTree.Element) -> list[tuple[datetime, float | None]]:
    values = []
    for element in node.findall("v"):
        text = element.get("t", "")
        if values and re.fullmatch(r".[0-9]+", text):
            ts = values[-1][0] + timedelta(seconds=int(text[1:]))
        elif not values and (local_time := _parse_time(text, "%Y%m%dT%H:%M:%S")):
            ts = max(get_candidate_instants(local_time))
        else:
            break
        values.append((ts, number(element.text)))
    return values


def parse_timestamped_values(responses: list[dict]) -> pd.DataFrame:
    """Parse all timestamped values, ordered from the oldest fetch to the newest."""
    rows = [
        (
            response["response_id"],
            response["device_id"],
            node_index,
            value_no,
            ts,
            value,
        )
        for response in sorted(
            responses, key=lambda row: (row["fetched_at"], row["response_id"])
        )
        for node_index, node in enumerate(parse_nodes(response["body"]))
        for value_no, (ts, value) in enumerate(parse_node_values(node))
    ]
    columns = ["response_id", "device_id", "node", "value_no", "ts", "value"]
    return pd.DataFrame(rows, columns=columns)


def find_response_errors(responses: list[dict]) -> list[tuple]:
    rows = []
    for response in responses:
        metadata = (
            response["response_id"],
            response["device_id"],
            response["fetched_at"],
        )
        nodes = parse_nodes(response["body"])
        if not nodes:
            rows.append((*metadata, -1, "bad_response", None))
            continue
        rows += [
            (*metadata, node_index, "absent_node", None)
            for node_index in range(len(nodes), 24)
        ]
        for node_index, node in enumerate(nodes[:24]):
            if node.find("v") is None:
                error = node.find("error")
                error_fields = (
                    ("empty_node", None)
                    if error is None
                    else ("node_error", error.get("msg"))
                )
                rows.append((*metadata, node_index, *error_fields))
    return rows


def get_latest_valid_readings(values_pdf: pd.DataFrame) -> pd.DataFrame:
    """Pivot the latest values per device and timestamp by metric, masking out-of-range values."""
    latest_pdf = values_pdf[values_pdf.node < 15].drop_duplicates(
        ["device_id", "node", "ts"], keep="last"
    )
    wide_pdf = latest_pdf.pivot(
        index=["device_id", "ts"], columns="node", values="value"
    )
    wide_pdf = (
        wide_pdf.reindex(columns=range(15))
        .set_axis(STATION.metrics, axis=1)
        .astype(float)
    )
    for metric, (low, high) in STATION.ranges.items():
        if low is not None:
            wide_pdf[metric] = wide_pdf[metric].where(
                wide_pdf[metric].between(low, high)
            )
    return wide_pdf.reset_index()


def compute_station_hours(values_pdf: pd.DataFrame) -> pd.DataFrame:
    hourly_by_device = {
        device_id: device_pdf.set_index("ts").resample("1h").agg(STATION.rules).bfill()
        for device_id, device_pdf in get_latest_valid_readings(values_pdf).groupby(
            "device_id"
        )
    }
    return pd.concat(hourly_by_device, names=["device_id"]).reset_index()


def parse_export(export: dict) -> tuple[list[str], list[dict]]:
    """Parse an export file into its header and records, each with its cells and timestamps."""
    header_line, *data_lines = re.split(
        r"\r?\n", (export["file_bytes"] or b"").decode("cp1253", "replace")
    )
    header, records = header_line.split(";"), []
    if not {"Date", "Time"} <= set(header):
        return header, records
    last_ambiguous_by_day = {}
    standard_time_days = set()
    for text in filter(None, data_lines):
        cells = dict(zip(header, text.split(";")))
        local_time = _parse_time(
            f"{cells.get('Date')} {cells.get('Time')}", "%Y-%m-%d %H:%M:%S"
        )
        ts, status = None, "unreadable"
        if local_time:
            ts_before, ts_after = get_candidate_instants(local_time)
            ts, status = (
                (None, "skipped") if ts_before > ts_after else (ts_before, "plain")
            )
            if ts_before < ts_after:
                day = local_time.date()
                if (
                    day in last_ambiguous_by_day
                    and local_time <= last_ambiguous_by_day[day]
                ):
                    standard_time_days.add(day)
                last_ambiguous_by_day[day] = local_time
                ts = ts_after if day in standard_time_days else ts_before
                status = (
                    "repeated_standard"
                    if day in standard_time_days
                    else "repeated_summer"
                )
        has_extra_fields = text.count(";") >= len(header)
        records.append(
            dict(
                cells=cells,
                local=local_time,
                ts=ts,
                status=status,
                too_long=has_extra_fields,
            )
        )
    return header, records


def build_station_history(exports: list[dict]) -> list[tuple]:
    values_by_key = {}
    for export in sorted(
        exports, key=lambda row: (row["exported_at"], row["export_id"])
    ):
        header, records = parse_export(export)
        if not set(EXPORT_COLUMNS) <= set(header) or any(
            record["too_long"] for record in records
        ):
            continue
        for record in (record for record in records if record["ts"]):
            *other_cells, irradiance = (
                record["cells"].get(column, "") for column in EXPORT_COLUMNS
            )
            values = (
                *map(number, other_cells),
                0.0 if "*" in irradiance else number(irradiance),
            )
            values_by_key[export["device_id"], record["ts"]] = values
    return [(*key, *values) for key, values in values_by_key.items()]


def _parse_time(text: str, time_format: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text, time_format)
    except ValueError:
        return None
    return parsed if parsed.strftime(time_format) == text else None
