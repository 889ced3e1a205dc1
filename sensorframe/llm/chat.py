"""Convert chat logs to training texts, dropping earlier snapshots of each conversation.

A service that logs the whole history at every request stores a conversation of n turns up to n
times. Training on all of them would weight the opening turns n-fold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.session import configure

UNKNOWN_ROLE = "unknown"
_HASH_COLUMNS = ("hash_high", "hash_low")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.before_role), turn["role"], F.lit(self.before_text)
            )
            return F.concat(header, turn["text"], F.lit(self.after_text))

        return F.array_join(F.transform(turns, render_turn), "")

    def is_spelt_in(self, turns: Column) -> Column:
        """Check whether any role or text contains a start-of-turn or end-of-turn marker."""
        markers = [
            text.strip() for text in (self.before_role, self.after_text) if text.strip()
        ]
        contents = F.concat(turns["role"], turns["text"])
        marker_array = F.lit(markers).cast("array<string>")
        return F.exists(
            contents,
            lambda text: F.exists(marker_array, lambda marker: text.contains(marker)),
        )


def format_chats(log: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Render each conversation in ``(conv_id, turn, role, text)`` that is not a prefix of another.

    Returns ``conv_id``, ``n_turns``, ``n_copies``, the ``turns`` and their rendered ``text``. Only
    the order of the turns matters, not their numbers. Identical conversations are deduplicated to
    the smallest id and counted in ``n_copies``. Texts are not escaped, so a turn containing template
    markers can inject fake turns; ``spells_marker`` flags such conversations for removal or review.

    Rows with a null ``conv_id`` are dropped, and duplicate rows count once. A null text becomes
    empty and a null role becomes ``unknown``. Null turn numbers sort last; ties are broken by role,
    then text. Texts are never truncated, other columns are ignored, and empty input gives no rows.
    """
    configure(log.sparkSession)
    template = template or ChatTemplate()
    conversations = _group_conversations(log)
    prefixes = _compute_prefix_hashes(conversations)
    deduplicated = (
        prefixes.where("is_whole")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    # Hashes are unique on both sides, so a widely shared opening turn cannot skew the join.
    proper_prefixes = prefixes.where("NOT is_whole").select(*_HASH_COLUMNS).distinct()
    maximal = deduplicated.join(proper_prefixes, list(_HASH_COLUMNS), "left_anti")
    return conversations.join(maximal, "conv_id").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        "turns",
        template.render(F.col("turns")).alias("text"),
        template.is_spelt_in(F.col("turns")).alias("spells_marker"),
    )


def _group_conversations(log: DataFrame) -> DataFrame:
    turn = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        F.col("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_set(turn))
    turns = F.transform(sorted_turns, lambda x: x.dropFields("is_unnumbered", "turn"))
    return (
        log.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(turns.alias("turns"))
    )


def _compute_prefix_hashes(conversations: DataFrame) -> DataFrame:
    """Compute a 120-bit hash of every prefix as the running XOR of its (turn, position) digests."""
    digests = F.transform(
        "turns",
        lambda turn, index: F.sha2(F.to_json(turn.withField("position", index)), 256),
    )
    turns = conversations.select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.posexplode(digests).alias("at", "digest"),
    )
    window = (
        Window.partitionBy("conv_id")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def running_xor(start_pos: int) -> Column:
        bits = F.conv(F.substring("digest", start_pos, 15), 16, 10).cast("long")
        return F.bit_xor(bits).over(window)

    return turns.select(
        "conv_id",
        (F.col("at") + 1 == F.col("n_turns")).alias("is_whole"),
        running_xor(1).alias("hash_high"),
        running_xor(16).alias("hash_low"),
    )
