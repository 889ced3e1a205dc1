"""Single-pass decoding of messages from multiple device feeds."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.feeds import Feed, Measure
from sensorframe.functions.numbers import apply_sign, parse_number, null_if_out_of_range
from sensorframe.functions.times import HOUR
from sensorframe.operators.clean import mask_out_of_range
from sensorframe.operators.columns import (
    add_codegen_barrier,
    make_struct,
    unpivot_measures,
)
from sensorframe.operators.dedup import keep_last
from sensorframe.operators.resample import fill_buckets, roll_up
from sensorframe.operators.series import Series
from sensorframe.sources.documents import as_string, get_json_field, as_number_text
from sensorframe.sources.messages import (
    extract_channel,
    filter_valid_messages,
    with_feed,
)
from sensorframe.workspace import materialize

DEVICE_FEED_KEYS = ["device_id", "feed"]
MESSAGES_PER_TASK = 125_000

_MEASURE_TYPE = (
    "struct<metric: string, raw_key: string, valid_min: double, valid_max: double>"
)


class FeedDecoder:
    """Decodes raw messages into readings and hourly aggregates for several feeds at once.

    Feeds have different measures. One job per feed would rescan the messages, and one row per
    reading would multiply the shuffle volume. Instead, feeds share a few numbered *slot* columns:
    ``mean_0`` holds the first averaged measure of the row's feed. ``wide`` and ``long`` map slots
    back to metric names.

    With ``strict``, a present but non-numeric measure raises an error instead of becoming null.
    With ``signed=False``, channel signs are ignored, to match tables that were built without them.
    """

    def __init__(
        self, feeds: Sequence[Feed], strict: bool = False, signed: bool = True
    ):
        self.feeds = list(feeds)
        self.strict = strict
        self.signed = signed
        self._slots = {feed.name: _assign_slots(feed) for feed in feeds}
        self.slots = sorted({"mean_0"}.union(*self._slots.values()))
        self.rules = {slot: slot.partition("_")[0] for slot in self.slots}

    def decode(self, messages: DataFrame, devices: DataFrame) -> DataFrame:
        """Decode each valid message of these feeds into unvalidated slots. Supports streaming.

        A channel message populates only its channel's slot. If it has no signed value,
        ``has_value`` is false, but it still supersedes earlier messages.
        """
        return self._decode(self._registered(messages, devices))

    def latest(self, messages: DataFrame, devices: DataFrame) -> DataFrame:
        """Decode messages, keeping the last one ingested per device, timestamp and channel.

        Duplicates are rare, so deduplication holds nearly all of a task's rows in memory. To bound
        task size, messages are range-partitioned by device and time before they are decoded and
        deduplicated. This also co-locates each device's rows, so later aggregations shuffle little.
        """
        num_cores = messages.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(num_cores, -(-messages.count() // MESSAGES_PER_TASK))
        registered_df = self._registered(messages, devices)
        return deduplicate_messages(
            self._decode(
                registered_df.repartitionByRange(
                    num_partitions, "device_id", "arrived_at"
                )
            )
        )

    def validate(self, df: DataFrame) -> DataFrame:
        """Set slot values outside their measure's valid range to null."""
        valid_ranges = {
            slot: (
                F.expr(f"measures.{slot}.valid_min"),
                F.expr(f"measures.{slot}.valid_max"),
            )
            for slot in self.slots
        }
        enriched_df = df.withColumn("measures", self._measures)
        return mask_out_of_range(enriched_df, valid_ranges).drop("measures")

    def readings(self, messages: DataFrame, devices: DataFrame) -> DataFrame:
        """Return one row per deduplicated reading, with its raw and range-checked values."""
        long_df = unpivot_measures(
            self.latest(messages, devices),
            [*DEVICE_FEED_KEYS, "ts", "channel"],
            self.slots,
        )
        measure, value = F.col("measure"), F.col("value")
        return (
            long_df.withColumn("measure", self._measures[F.col("metric")])
            .where("measure.raw_key = coalesce(channel, measure.raw_key)")
            .select(
                "feed",
                "device_id",
                "ts",
                "measure.metric",
                value.alias("raw_value"),
                null_if_out_of_range(
                    value, measure["valid_min"], measure["valid_max"]
                ).alias("value"),
                "measure.valid_min",
                "measure.valid_max",
            )
        )

    def hours(self, messages: DataFrame, devices: DataFrame) -> DataFrame:
        """Return validated, gap-filled hourly slots between each device's first and last message."""
        valid_df = self.validate(self.latest(messages, devices).where("has_value"))
        return self.fill(materialize(roll_up(valid_df, DEVICE_FEED_KEYS, self.rules)))

    def fill(self, buckets: DataFrame) -> DataFrame:
        """Fill gaps between hourly buckets and drop hours that still have no values."""
        filled_df = fill_buckets(
            buckets, Series(DEVICE_FEED_KEYS, step=HOUR), self.rules
        )
        mean_slots = [slot for slot, rule in self.rules.items() if rule == "mean"]
        sum_feeds = [feed.name for feed in self.feeds if "sum" in feed.rules.values()]
        return filled_df.where(
            F.col("feed").isin(sum_feeds) | F.coalesce(*mean_slots).isNotNull()
        )

    def metrics_by_slot(self, feed: Feed) -> dict[str, str]:
        """Map each slot used by a feed to its metric name."""
        return {
            slot: measure.metric for slot, measure in self._slots[feed.name].items()
        }

    def wide(
        self, df: DataFrame, feed: Feed, keep: Sequence[str] = ("device_id", "ts")
    ) -> DataFrame:
        """Return one feed's rows in wide format, with one named column per measure."""
        feed_df = df.where(self._is_feed[feed.name]).select(
            *keep, *self._slots[feed.name]
        )
        return feed_df.toDF(*keep, *feed.metrics)

    def long(self, df: DataFrame) -> DataFrame:
        """Unpivot to one row per feed, device, timestamp and ``metric``, keeping null values."""
        return self.name_metrics(
            unpivot_measures(df, ["feed", "device_id", "ts"], self.slots)
        )

    def name_metrics(self, long_df: DataFrame) -> DataFrame:
        """Map slot names in ``metric`` to metric names, dropping slots unused by the row's feed."""
        metric_name = self._measures[F.col("metric")]["metric"]
        return long_df.withColumn("metric", metric_name).where(F.isnotnull("metric"))

    def to_map(self, df: DataFrame) -> DataFrame:
        """Replace the slots with a ``by_metric`` map, which stays readable if the feeds change."""
        maps_by_feed = {
            name: F.map_from_arrays(
                F.lit([m.metric for m in slots.values()]), F.array(*slots)
            )
            for name, slots in self._slots.items()
        }
        by_metric = self._by_feed(
            maps_by_feed, f"map<string, {dict(df.dtypes)[self.slots[0]]}>"
        )
        return df.withColumn("by_metric", by_metric).drop(*self.slots)

    def from_map(self, df: DataFrame) -> DataFrame:
        """Expand the ``by_metric`` map into slot columns. Inverse of ``to_map``."""
        slot_exprs = {
            slot: F.expr(f"by_metric[measures.{slot}.metric]") for slot in self.slots
        }
        enriched_df = df.withColumn("measures", self._measures)
        return enriched_df.withColumns(slot_exprs).drop("by_metric", "measures")

    def _registered(self, messages: DataFrame, devices: DataFrame) -> DataFrame:
        return with_feed(messages, devices.where(F.col("feed").isin(list(self._slots))))

    def _decode(self, registered_df: DataFrame) -> DataFrame:
        extracted_df = self._pick_texts(filter_valid_messages(registered_df))
        return self._to_numbers(add_codegen_barrier(extracted_df, ["device_id", "ts"]))

    def _pick_texts(self, valid_df: DataFrame) -> DataFrame:
        """Extract each payload's slot values, or its channel, sign and value, as strings."""
        channelled_feeds = [feed.name for feed in self.feeds if feed.channelled]
        has_channels = F.col("feed").isin(channelled_feeds)

        def extract_slot(slot: str) -> Column:
            measures = self._in_slot(slot, channelled=False)
            values = {
                name: get_json_field("document", m.raw_key)
                for name, m in measures.items()
            }
            return as_number_text(self._by_feed(values, "variant")).alias(slot)

        return valid_df.select(
            *DEVICE_FEED_KEYS,
            F.col("arrived_at").alias("ts"),
            "seq",
            extract_channel(channelled_feeds).alias("channel"),
            F.when(has_channels, as_string(get_json_field("document", "sign"))).alias(
                "sign"
            ),
            F.when(
                has_channels, as_number_text(get_json_field("document", "value"))
            ).alias("value"),
            *map(extract_slot, self.slots),
        ).where(~has_channels | F.isnotnull("channel"))

    def _to_numbers(self, texts: DataFrame) -> DataFrame:
        """Parse slots as numbers and assign each channel message's signed value to its slot."""
        no_channel = F.isnull("channel")
        sign = F.col("sign") if self.signed else F.lit("+")
        signed_value = apply_sign(parse_number(F.col("value"), self.strict), sign)

        def parse_slot(slot: str) -> Column:
            measures = self._in_slot(slot, channelled=True)
            channel_code = self._by_feed(
                {name: F.lit(m.raw_key) for name, m in measures.items()}
            )
            parsed = F.when(no_channel, parse_number(F.col(slot), self.strict))
            return parsed.when(F.col("channel") == channel_code, F.col("signed")).alias(
                slot
            )

        has_value = (no_channel | F.isnotnull("signed")).alias("has_value")
        return texts.withColumn("signed", signed_value).select(
            *DEVICE_FEED_KEYS,
            "ts",
            "channel",
            "seq",
            has_value,
            *map(parse_slot, self.slots),
        )

    def _in_slot(self, slot: str, channelled: bool) -> dict[str, Measure]:
        """Map feed names to their measure in ``slot``, for feeds matching ``channelled``."""
        feed_names = (feed.name for feed in self.feeds if feed.channelled == channelled)
        return {
            name: self._slots[name][slot]
            for name in feed_names
            if slot in self._slots[name]
        }

    def _by_feed(
        self, exprs_by_feed: Mapping[str, Column], kind: str = "string"
    ) -> Column:
        """Select the expression for each row's feed, defaulting to a null of type ``kind``."""
        cases = [
            F.when(self._is_feed[name], expr) for name, expr in exprs_by_feed.items()
        ]
        return F.coalesce(*cases, F.expr(f"CAST(NULL AS {kind})"))

    @cached_property
    def _is_feed(self) -> dict[str, Column]:
        return {feed.name: F.col("feed") == feed.name for feed in self.feeds}

    @cached_property
    def _measures(self) -> Column:
        """A literal lookup map from slot to measure metadata for each row's feed."""

        def to_struct_literal(measure: Measure) -> Column:
            field_names = ("metric", "raw_key", "valid_min", "valid_max")
            return make_struct(
                **{name: F.lit(getattr(measure, name)) for name in field_names}
            )

        maps_by_feed = {
            name: F.map_from_arrays(
                F.lit(list(slots)), F.array(*map(to_struct_literal, slots.values()))
            )
            for name, slots in self._slots.items()
        }
        return self._by_feed(maps_by_feed, f"map<string, {_MEASURE_TYPE}>")


def deduplicate_messages(decoded_df: DataFrame) -> DataFrame:
    """Keep the decoded message with the highest ``seq`` per device, timestamp and channel."""
    return keep_last(decoded_df, [*DEVICE_FEED_KEYS, "ts", "channel"], ["seq"])


def decode_valid_readings(
    messages: DataFrame, devices: DataFrame, feed: Feed
) -> DataFrame:
    """Return a feed's deduplicated, validated readings in wide format, without resampling."""
    decoder = FeedDecoder([feed])
    return decoder.wide(decoder.validate(decoder.latest(messages, devices)), feed)


def build_feed_hours(messages: DataFrame, devices: DataFrame, feed: Feed) -> DataFrame:
    """Build a feed's validated, gap-filled hourly table."""
    decoder = FeedDecoder([feed])
    return decoder.wide(decoder.hours(messages, devices), feed)


def _assign_slots(feed: Feed) -> dict[str, Measure]:
    slots, rule_counts = {}, Counter()
    for measure, rule in zip(feed.measures, feed.rules.values(), strict=True):
        slots[f"{rule}_{rule_counts[rule]}"] = measure
        rule_counts[rule] += 1
    return slots
