"""Compute exact token counts for any context limit from one histogram of document lengths.

The corpus is tokenized once. Lengths that sum to n tokens have fewer than sqrt(2n) + 1 distinct
values, so all subsequent queries run against a small table.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.encoding import map_encoded
from sensorframe.workspace import materialize


def document_lengths(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each ``doc_id`` with its untruncated ``length`` in tokens (0 if null or empty)."""

    def compute_lengths(
        doc_ids: np.ndarray, _: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": doc_ids, "length": np.diff(offsets)})

    return map_encoded(
        docs, tokenizer_file, compute_lengths, "doc_id long, length long"
    )


def length_histogram(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return one row per distinct ``length`` in tokens, with its ``n_docs`` and cumulative totals.

    ``docs_at_least`` and ``tokens_at_least`` cover documents of this length or longer.
    ``truncated_tokens`` is the token count after truncating every document to this length, and
    ``quantile`` is the fraction of documents that need no truncation. Each row also has
    ``total_docs``, ``total_tokens`` and the next ``shorter`` length, which is null for the shortest.

    Null and empty texts have length 0, and duplicate texts are all counted. See the package
    docstring for how ids, long texts, extra columns and empty tables are handled.
    """
    counts = document_lengths(docs, tokenizer_file).groupBy("length")
    counts = materialize(counts.agg(F.count("*").alias("n_docs")))
    desc_window = Window.orderBy(F.desc("length"))
    cumulative_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_docs = F.sum("n_docs")
    n_tokens = F.sum(F.col("length") * F.col("n_docs"))
    window_columns = {
        "docs_at_least": n_docs.over(cumulative_window),
        "tokens_at_least": n_tokens.over(cumulative_window),
        "total_docs": n_docs.over(full_window),
        "total_tokens": n_tokens.over(full_window),
        "shorter": F.lead("length").over(desc_window),
    }
    derived_columns = {
        "truncated_tokens": _tokens_after_truncation(F.col("length")),
        "quantile": _cumulative_doc_count() / F.col("total_docs"),
    }
    return counts.withColumns(window_columns).withColumns(derived_columns)


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``kept_tokens``, ``lost_tokens`` and ``cut_docs`` for each ``context_limit``.

    Each limit uses the histogram row with the smallest length above it, falling back to the row
    with the maximum length.
    """
    limit = F.col("context_limit")
    length = F.col("length")
    histogram_with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    is_first_above_limit = (length > limit) & F.coalesce(
        F.col("shorter") <= limit, F.lit(True)
    )
    is_fallback_row = (length <= limit) & (F.col("docs_at_least") == F.col("n_docs"))
    kept_tokens = _tokens_after_truncation(F.least(limit, length))
    return histogram_with_limits.where(is_first_above_limit | is_fallback_row).select(
        limit,
        kept_tokens.alias("kept_tokens"),
        (F.col("total_tokens") - kept_tokens).alias("lost_tokens"),
        F.when(is_first_above_limit, F.col("docs_at_least"))
        .otherwise(0)
        .alias("cut_docs"),
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return the nearest-rank ``length`` quantile for each ``share`` of the documents.

    An empty histogram produces no rows.
    """

    def build_target_rank(share: float) -> Column:
        numerator, denominator = (
            Fraction(share).limit_denominator(1_000_000).as_integer_ratio()
        )
        rank = F.expr(
            f"greatest(1, (total_docs * {numerator} + {denominator - 1}) DIV {denominator})"
        )
        return F.struct(F.lit(float(share)).alias("share"), rank.alias("rank"))

    histogram_with_ranks = histogram.select(
        "*", F.inline(F.array(*map(build_target_rank, shares)))
    )
    last_rank = _cumulative_doc_count()
    contains_rank = F.col("rank").between(last_rank - F.col("n_docs") + 1, last_rank)
    return histogram_with_ranks.where(contains_rank).select("share", "length")


def _cumulative_doc_count() -> Column:
    return F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")


def _tokens_after_truncation(limit: Column) -> Column:
    """Return the total token count after truncating every document to ``limit``.

    Only valid if ``limit`` is between the next shorter length and the current row's length.
    """
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("docs_at_least")
    )
