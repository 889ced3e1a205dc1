"""Quality rules that strip per-host boilerplate lines and filter out low-quality documents.

Menus, footers and notices are detected by their document frequency within a host, not by their
wording. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.binding import let
from sensorframe.llm.corpus import apply_text_edits, deduplicate_by_id, text_or_empty
from sensorframe.workspace import (
    as_lookup,
    materialize_and_clean_shuffles,
    materialize,
    broadcast_if_small,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[*#$%&|<>]"
IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D]++(?<![^\x20\x09-\x0D]\x20)"
REPEAT_NGRAM_SIZE = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and quality filtering.

    A line is boilerplate for a host if it appears in more than ``max_line_docs`` of the host's
    distinct texts and in more than ``max_line_share`` of them. A document is rejected if
    boilerplate exceeds ``max_removed_percent`` of its words. It fails the base rules if it has
    fewer than ``min_words`` words, or if over ``max_repeat_percent`` are in repeated 8-grams.
    """

    max_line_docs: int = 5
    max_line_share: float = 0.005
    max_removed_percent: int = 50
    min_words: int = 20
    max_repeat_percent: int = 30

    def fails_base(self, n_words: Column, n_repeat_words: Column) -> Column:
        """Return whether a text is too short or too repetitive."""
        too_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | too_repetitive

    def is_depleted(self, n_words: Column, n_removed_words: Column) -> Column:
        """Return whether boilerplate exceeds ``max_removed_percent`` of a text's words."""
        return 100 * n_removed_words > self.max_removed_percent * n_words


def evaluate_quality(
    docs: DataFrame, rules: QualityRules | None = None, host: str = "source"
) -> DataFrame:
    """Compute quality metrics for each document and flag whether it is ``kept``.

    Returns ``doc_id``, the metrics from ``compute_text_metrics``, ``base_failed``, ``kept``,
    ``n_removed_lines`` and ``n_removed_words``. No text is shuffled.

    Lines are compared after normalizing case and whitespace, and blank lines are never removed.
    Exact duplicate texts count once, leaving them to deduplication. Documents with a null host are
    grouped as one host. Null and empty texts have no words, so they fail. See the package docstring
    for how ids, long texts, extra columns and empty tables are handled.
    """
    docs = deduplicate_by_id(docs)
    rules = rules or QualityRules()
    metrics = docs.select(
        "doc_id", F.inline(F.array(compute_text_metrics(text_or_empty())))
    )
    n_words = F.col("n_words")
    n_removed_words = _count_removed_words(F.col("edit"))
    base_failed = rules.fails_base(n_words, F.col("n_repeat_words"))
    return metrics.join(_find_boilerplate(docs, rules, host), "doc_id", "left").select(
        *metrics.columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~rules.is_depleted(n_words, n_removed_words)).alias("kept"),
        F.coalesce(F.array_size("edit.lines"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules | None = None, host: str = "source"
) -> DataFrame:
    """Return documents that pass ``evaluate_quality``, with all columns and no boilerplate."""
    docs, rules = deduplicate_by_id(docs), rules or QualityRules()

    def should_keep(text: Column, edit: Column) -> Column:
        def passes_rules(words: Column) -> Column:
            n_words = F.size(words).cast("long")
            too_much_boilerplate = rules.is_depleted(
                n_words, _count_removed_words(edit)
            )
            return ~(
                too_much_boilerplate
                | rules.fails_base(n_words, _count_repeated_words(words))
            )

        return let(_extract_words(F.coalesce(text, F.lit(""))), passes_rules)

    def strip_boilerplate(text: Column, edit: Column) -> Column:
        def join_remaining_lines(lines: Column) -> Column:
            indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), edit["lines"]
            )
            return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")

        return let(F.split(text, "\n"), join_remaining_lines)

    return apply_text_edits(
        docs, _find_boilerplate(docs, rules, host), strip_boilerplate, should_keep
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of five counts for a non-null text.

    - ``n_words``: words.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    """
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(_extract_words(text), build_metrics)


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have none, so a cheap hash check runs before the exact comparison.
    """
    count = F.when(F.size(words) <= REPEAT_NGRAM_SIZE, 0)
    count = count.when(
        _has_duplicate_window_hash(words),
        let(_find_repeated_window_starts(words), _count_covered_words),
    )
    return count.otherwise(0).cast("long")


def _has_duplicate_window_hash(windows: Column, width: int = 1) -> Column:
    """Check for duplicate n-gram hashes, built by hashing adjacent windows to double the width."""
    if width == REPEAT_NGRAM_SIZE:
        return F.size(F.array_distinct(windows)) < F.size(windows)
    count = F.size(windows) - width
    halves = F.slice(windows, 1, count), F.slice(windows, width + 1, count)
    combined_hashes = F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))
    return let(
        combined_hashes, lambda hashes: _has_duplicate_window_hash(hashes, 2 * width)
    )


def _find_repeated_window_starts(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        text = F.array_join(F.slice(words, start, REPEAT_NGRAM_SIZE), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_NGRAM_SIZE + 1), build_ngram
    )
    return let(F.sort_array(ngrams), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping_words(start: Column, i: Column) -> Column:
        return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_NGRAM_SIZE))

    return F.aggregate(
        F.transform(starts, count_non_overlapping_words),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _count_removed_words(edit: Column) -> Column:
    return F.coalesce(edit["n_words"], F.lit(0))


def _find_boilerplate(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    """Return an ``edit`` struct for each document that contains boilerplate.

    It holds the indices of the boilerplate ``lines`` and their total word count, ``n_words``.
    """
    lines = materialize(_hash_lines(docs, host))
    host_sizes = lines.groupBy("host").agg(
        F.countDistinct("text_id").alias("host_texts")
    )
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(F.countDistinct("text_id").alias("n_texts"))
        .where(F.col("n_texts") > rules.max_line_docs)
        .join(as_lookup(host_sizes), "host")
        .where(F.col("n_texts") > rules.max_line_share * F.col("host_texts"))
    )
    edit = F.struct(
        F.collect_list("number").alias("lines"), F.sum("n_words").alias("n_words")
    )
    boilerplate_by_doc = lines.join(
        frequent_lines, ["host", "line"], "left_semi"
    ).groupBy("doc_id")
    return broadcast_if_small(
        materialize_and_clean_shuffles(boilerplate_by_doc.agg(edit.alias("edit"))),
        F.size("edit.lines"),
    )


def _hash_lines(docs: DataFrame, host: str) -> DataFrame:
    lines = docs.select(
        "doc_id",
        F.xxhash64(F.col(host).cast("string")).alias("host"),
        F.xxhash64(text_or_empty()).alias("text_id"),
        text_or_empty().alias("text"),
    )
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("number", "raw")
    lines = lines.select("doc_id", "host", "text_id", exploded_lines).where(
        F.col("raw").rlike(WORD_PATTERN)
    )
    normalized = F.lower(F.trim(F.regexp_replace("raw", IRREGULAR_SPACE_PATTERN, " ")))
    n_spaces = F.octet_length("normal") - F.octet_length(
        F.replace("normal", F.lit(" "))
    )
    derived_columns = {"line": F.xxhash64("normal"), "n_words": n_spaces + 1}
    return (
        lines.withColumn("normal", normalized)
        .withColumns(derived_columns)
        .drop("raw", "normal")
    )
