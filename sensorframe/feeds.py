"""Feed definitions: each feed's measures, their keys in the raw data, and their valid ranges."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Catalogue rows become columns in the query plan, so treat them as configuration rather than data.
MAX_CATALOGUE_ROWS = 10_000


@dataclass(frozen=True)
class Measure:
    """One measured quantity.

    ``raw_key`` is a payload key (``a.b`` is key ``b`` of the object at ``a``), a channel code or a
    node position. Bounds are inclusive, and ``None`` means unbounded. Hourly aggregation uses the
    sum if ``summed`` is set, and the mean otherwise.
    """

    metric: str
    raw_key: str
    valid_min: float | None = None
    valid_max: float | None = None
    summed: bool = False


@dataclass(frozen=True)
class Feed:
    """A device type. A ``channelled`` feed sends a single signed measure per message."""

    name: str
    measures: tuple[Measure, ...]
    channelled: bool = False

    @property
    def metrics(self) -> list[str]:
        return [measure.metric for measure in self.measures]

    @property
    def rules(self) -> dict[str, str]:
        """The hourly aggregation function for each metric."""
        return {m.metric: "sum" if m.summed else "mean" for m in self.measures}

    @property
    def ranges(self) -> dict[str, tuple[float | None, float | None]]:
        return {m.metric: (m.valid_min, m.valid_max) for m in self.measures}

    @property
    def hours_schema(self) -> str:
        """The DDL schema of the feed's hourly table."""
        metric_columns = "".join(f", `{metric}` double" for metric in self.metrics)
        return f"device_id bigint, ts timestamp{metric_columns}"

    def only(self, *metrics: str) -> "Feed":
        """Return a copy of this feed restricted to the given metrics."""
        selected = tuple(
            measure for measure in self.measures if measure.metric in metrics
        )
        return Feed(self.name, selected, self.channelled)


# Standard feeds, with the keys that the devices send and the measurement ranges of their sensors.
SOIL_PROBE = Feed(
    "soil_probe",
    (
        Measure("soil_bulk_ec", "soil-bulk-ec0-uS/cm", 0, 20000),
        Measure("soil_moisture", "soil-moisture0-%", 0, 100),
        Measure("soil_temperature", "soil-temperature0-C", -40, 60),
    ),
)

SOIL_PROFILE = Feed(
    "soil_profile",
    (
        Measure("soil_moisture5", "soil-moisture5-%", None, 100),
        Measure("soil_moisture15", "soil-moisture15-%", None, 100),
        Measure("soil_moisture25", "soil-moisture25-%", None, 100),
        Measure("soil_temperature5", "soil-temperature5-C"),
        Measure("soil_temperature15", "soil-temperature15-C"),
        Measure("soil_temperature25", "soil-temperature25-C"),
        Measure("soil_salinity5", "soil-salinity5-dS/m"),
        Measure("soil_salinity15", "soil-salinity15-dS/m"),
        Measure("soil_salinity25", "soil-salinity25-dS/m"),
    ),
)

CHLORINE = Feed(
    "chlorine",
    (
        Measure("chlorine", "analogInput.2", 0, 2),
        Measure("temperature_sensor", "temperatureSensor.1", 5, 45),
    ),
)

WATER_SONDE = Feed(
    "water_sonde",
    (
        Measure("conductivity", "Conductivity0-μS/cm", 0, 350000),
        Measure("rdo", "RDO0-mg/l", 0, 60),
        Measure("tss", "TSS0-mg/l", 0, 1500),
        Measure("turbidity", "Turbidity0-NTU", 0, 40),
    ),
)

WATER_CHANNELS = Feed(
    "water_channels",
    (
        Measure("ph", "01", 0, 14),
        Measure("orp", "02", -999, 999),
        Measure("total_coli", "03"),
        Measure("bod", "04", 0, 300),
        Measure("cod", "05", 0, 600),
        Measure("no3", "06", 0, 100),
    ),
    channelled=True,
)

WEATHER_MAST = Feed(
    "weather_mast",
    (
        Measure("air_temperature", "air-temperature0-C", -50, 60),
        Measure("gust_windspeed", "gust-windspeed0-m/s", 0, 30),
        Measure("precipitation", "precipitation0-mm", 0, 400, summed=True),
        Measure("relative_humidity", "relative-humidity0-%", 0, 100),
        Measure("solar_radiation", "solar-radiation0-W/m2", 0, 1750),
        Measure("wind_direction", "wind-direction0-Degrees", 0, 359),
        Measure("windspeed", "windspeed0-m/s", 0, 30),
        Measure("atmospheric_pressure", "atmospheric-pressure0-kPa"),
    ),
)

# Station wind speed has no range check: the anemometer's range starts at 0.8 m/s, and that lower
# bound would discard readings from calm periods.
STATION = Feed(
    "station",
    (
        Measure("wind_speed_100_hz", "0"),
        Measure("rh", "1", 0, 100),
        Measure("air_temperature", "2", -40, 60),
        Measure("leaf_wetness", "3", 0, 10),
        Measure("soil_conductivity_25cm", "4"),
        Measure("soil_conductivity_15cm", "5"),
        Measure("soil_conductivity_5cm", "6"),
        Measure("soil_temperature_25cm", "7"),
        Measure("soil_temperature_15cm", "8"),
        Measure("soil_temperature_5cm", "9"),
        Measure("soil_moisture_25cm", "10", 0, 100),
        Measure("soil_moisture_15cm", "11", 0, 100),
        Measure("soil_moisture_5cm", "12", 0, 100),
        Measure("precipitation", "13", summed=True),
        Measure("pyranometer", "14"),
    ),
)

STATION_HEALTH = "station_health"

STANDARD_FEEDS = (
    SOIL_PROBE,
    SOIL_PROFILE,
    CHLORINE,
    WATER_SONDE,
    WATER_CHANNELS,
    WEATHER_MAST,
    STATION,
)


@dataclass(frozen=True)
class Catalogue:
    """Feed definitions loaded from a table, so measures and ranges can change without a release."""

    feeds: tuple[Feed, ...]

    @classmethod
    def from_table(cls, measures_df: DataFrame) -> "Catalogue":
        """Load a table of one row per feed and measure, with ``feed`` and ``Measure``'s fields."""
        rows = measures_df.take(MAX_CATALOGUE_ROWS + 1)
        if len(rows) > MAX_CATALOGUE_ROWS:
            raise ValueError(
                f"A catalogue may hold at most {MAX_CATALOGUE_ROWS} measures."
            )
        measures_by_feed = defaultdict(dict)
        for row in sorted(rows, key=lambda row: (row.feed, row.metric)):
            measures_by_feed[row.feed][row.metric] = Measure(
                row.metric, row.raw_key, row.valid_min, row.valid_max, row.summed
            )
        return cls(
            tuple(
                Feed(
                    name,
                    tuple(by_metric.values()),
                    channelled=name == WATER_CHANNELS.name,
                )
                for name, by_metric in measures_by_feed.items()
            )
        )

    def feed(self, name: str) -> Feed:
        """Look up a feed by name, returning a feed with no measures if the name is unknown."""
        return next((feed for feed in self.feeds if feed.name == name), Feed(name, ()))

    @property
    def device_feeds(self) -> list[Feed]:
        """The feeds that arrive as JSON messages rather than as station responses."""
        return [
            feed
            for feed in self.feeds
            if feed.name not in (STATION.name, STATION_HEALTH)
        ]
