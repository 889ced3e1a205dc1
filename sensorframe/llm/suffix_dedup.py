"""Remove long repeated substrings from a corpus using distributed prefix doubling.

Suffixes are first ranked by their leading bytes. Each pass pairs the rank at a position with the
rank one prefix length ahead, then sorts and reranks the pairs, which doubles the prefix length.
Suffixes with a unique rank are pruned, and iteration stops when none remain or the prefix reaches
the threshold. Finding repeats only requires equal prefixes to share a rank, so ranks are
identifiers and do not reflect lexicographic order.

One row per byte would be dozens of times the size of the corpus. To avoid that, provably unique
suffixes are filtered out up front (``repeat_regions``), and each row run-length encodes positions
with consecutive ranks (``first_ranks``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.binding import let
from sensorframe.llm.corpus import (
    select_text_bytes,
    apply_text_edits,
    find_exact_duplicates,
    deduplicate_by_id,
    skew_safe_join,
)
from sensorframe.llm.first_ranks import rank_seeds
from sensorframe.llm.repeat_regions import merge_intervals, find_candidate_repeats
from sensorframe.workspace import materialize_and_clean_shuffles, broadcast_if_small

# A rank is a block id (``name``) plus an offset below this size, which caps distinct runs per block.
RANK_BLOCK_SIZE = 4096
# Page size, in byte positions, for the range join that pairs runs within a document.
PAGE_BYTES = 256


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, seed_bytes: int = 50
) -> DataFrame:
    """Return the maximal byte ranges ``(doc_id, start, end)`` covered by repeated substrings.

    A substring of ``min_bytes`` UTF-8 bytes is repeated if it also occurs at any other position in
    any document, even an overlapping one. Substrings never cross document boundaries, and every
    occurrence is reported, including the first. The result is exact. Prefix doubling starts from
    ``seed_bytes``.

    Texts that are null, empty or shorter than ``min_bytes`` have no spans. Any other text with an
    exact duplicate is a single span. See the package docstring for how ids, long texts, extra
    columns and empty tables are handled.
    """
    return _spans(deduplicate_by_id(docs), min_bytes, seed_bytes)


def compute_repeat_removals(
    docs: DataFrame, min_bytes: int = 200, seed_bytes: int = 50
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_bytes``, repeated ``spans`` and ``kept`` bytes."""
    docs = deduplicate_by_id(docs)
    texts_with_spans = select_text_bytes(docs).join(
        _collect_spans(_spans(docs, min_bytes, seed_bytes)), "doc_id", "left"
    )
    data, spans = F.col("data"), F.col("edit")
    return texts_with_spans.select(
        "doc_id",
        F.octet_length(data).cast("long").alias("n_bytes"),
        F.coalesce(spans, F.array()).alias("spans"),
        F.coalesce(_bytes_outside_spans(data, spans).cast("binary"), data).alias(
            "kept"
        ),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, seed_bytes: int = 50
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans`` from each text, preserving all columns.

    Spans are expanded to character boundaries so that texts remain valid UTF-8. A document is
    dropped if all of its text is removed.
    """

    def remove_spans(text: Column, spans: Column) -> Column:
        def extract_remaining_text(data: Column) -> Column:
            return _bytes_outside_spans(
                data,
                F.transform(spans, lambda span: _expand_to_char_boundaries(data, span)),
            )

        return let(text.cast("binary"), extract_remaining_text)

    def has_remaining_text(text: Column, spans: Column) -> Column:
        return spans.isNull() | (remove_spans(text, spans) != "")

    docs = deduplicate_by_id(docs)
    return apply_text_edits(
        docs,
        _collect_spans(_spans(docs, min_bytes, seed_bytes)),
        remove_spans,
        has_remaining_text,
    )


def _spans(docs: DataFrame, min_bytes: int, seed_bytes: int) -> DataFrame:
    width = min(seed_bytes, min_bytes)
    if width < 2:
        raise ValueError("min_bytes and seed_bytes must be at least 2.")
    texts = select_text_bytes(docs)
    duplicates = find_exact_duplicates(docs).select("doc_id", "first_id")
    regions = materialize_and_clean_shuffles(
        find_candidate_repeats(texts, min_bytes).join(duplicates, "doc_id", "left")
    )
    # Exact duplicates and periodic regions are repeated in full, so only their originals are ranked.
    span_columns = ["doc_id", "start", "end"]
    known_repeats = regions.where("is_echo OR first_id IS NOT NULL").select(
        *span_columns
    )
    candidates = regions.where(
        "NOT is_echo AND coalesce(first_id, doc_id) = doc_id"
    ).select(*span_columns)

    content = F.expr("substring(data, start + 1, end - start)").alias("data")
    candidate_texts = texts.join(broadcast_if_small(candidates), "doc_id").select(
        "doc_id", "start", content
    )
    ranks = materialize_and_clean_shuffles(
        _split_into_rank_blocks(
            rank_seeds(materialize_and_clean_shuffles(candidate_texts), width)
        )
    )
    while width < min_bytes and not ranks.isEmpty():
        offset = min(width, min_bytes - width)
        pairs = materialize_and_clean_shuffles(_pair_ranks(ranks, offset))
        ranks = materialize_and_clean_shuffles(_rerank(pairs))
        width = width + offset

    end = F.col("start") + F.col("length") + min_bytes - 1
    confirmed_repeats = ranks.select("doc_id", "start", end.alias("end"))
    return merge_intervals(confirmed_repeats.unionByName(known_repeats), ["doc_id"])


def _explode_pages(first_expr: str, last_expr: str, page_size: int) -> Column:
    return F.explode(
        F.expr(
            f"sequence(int(({first_expr}) DIV {page_size}), int(({last_expr}) DIV {page_size}))"
        )
    )


def _split_into_rank_blocks(seeds: DataFrame) -> DataFrame:
    """Split runs of seed ranks so that each has one block id and a starting offset, ``rank``."""
    page = _explode_pages("rank_start", "rank_start + length - 1", RANK_BLOCK_SIZE)
    block_start = F.col("page") * RANK_BLOCK_SIZE
    rank_start = F.col("rank_start")
    low = F.greatest(rank_start, block_start)
    high = F.least(rank_start + F.col("length"), block_start + RANK_BLOCK_SIZE)
    return seeds.withColumn("page", page).select(
        "doc_id",
        (F.col("start") + (low - rank_start)).alias("start"),
        (high - low).alias("length"),
        F.col("rank_doc").alias("name_doc"),
        block_start.alias("name_start"),
        (low - block_start).alias("rank"),
    )


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Return the runs where both a position and the one ``offset`` bytes ahead still have a rank.

    Both ranks increase together along such a run, so its pairs share two block ids and a
    ``rank_gap``.
    """

    def add_pages(shift: int) -> DataFrame:
        first_expr = f"start + {shift}"
        return ranks.withColumn(
            "page", _explode_pages(first_expr, f"{first_expr} + length - 1", PAGE_BYTES)
        )

    current_runs = add_pages(offset)
    next_runs = add_pages(0).toDF(
        "doc_id", *(f"next_{name}" for name in ranks.columns[1:]), "page"
    )
    start = F.col("start")
    shifted_start = F.col("next_start") - offset
    low = F.greatest(start, shifted_start)
    high = F.least(start + F.col("length"), shifted_start + F.col("next_length"))
    overlapping = current_runs.join(next_runs, ["doc_id", "page"]).where(low < high)
    return overlapping.where(
        F.floor((low + offset) / PAGE_BYTES) == F.col("page")
    ).select(
        "doc_id",
        low.alias("position"),
        (high - low).alias("length"),
        (F.col("rank") + (low - start)).alias("rank"),
        "name_doc",
        "name_start",
        "next_name_doc",
        "next_name_start",
        (F.col("next_rank") - F.col("rank") + (start - shifted_start)).alias(
            "rank_gap"
        ),
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort the rank pairs, keep those that repeat, and use their first position as the block id.

    Identical runs are aggregated before the sort and joined back afterwards, where adaptive query
    execution can split skewed partitions. This keeps a widely shared passage from being a hot key.
    """
    keys = ["name_doc", "name_start", "next_name_doc", "next_name_start", "rank_gap"]
    rank_start = F.col("rank")
    rank_end = F.col("rank") + F.col("length")
    distinct_runs = pairs.groupBy(
        *keys, rank_start.alias("start"), rank_end.alias("end")
    ).agg(
        F.count("*").alias("n_runs"),
        F.min(F.struct("doc_id", "position")).alias("name"),
    )
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    overlap_end = F.least("end", F.coalesce(prev_max_end, F.lit(0)))
    reranked_columns = {
        "name": F.first("name").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        "end": F.when(F.col("n_runs") > 1, F.col("end")).otherwise(overlap_end),
    }
    repeated_ranges = merge_intervals(
        distinct_runs.withColumns(reranked_columns).where("start < end"),
        [*keys, "name"],
    )

    low = F.greatest(rank_start, "start")
    high = F.least(rank_end, "end")
    return (
        skew_safe_join(pairs, repeated_ranges, keys)
        .where(low < high)
        .select(
            "doc_id",
            (F.col("position") + (low - rank_start)).alias("start"),
            (high - low).alias("length"),
            F.col("name.doc_id").alias("name_doc"),
            F.col("name.position").alias("name_start"),
            low.alias("rank"),
        )
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Aggregate each document's spans into a sorted array column, ``edit``."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    edits = materialize_and_clean_shuffles(
        spans.groupBy("doc_id").agg(sorted_spans.alias("edit"))
    )
    return broadcast_if_small(edits, 2 * F.size("edit"))


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted spans into a string, which may be invalid UTF-8."""

    def extract_gap(start: Column, end: Column) -> Column:
        return data.substr(start + 1, F.greatest(end - start, F.lit(0))).cast("string")

    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(data))
    return F.array_join(F.zip_with(starts, ends, extract_gap), "")


def _expand_to_char_boundaries(data: Column, span: Column) -> Column:
    def find_boundary(offset: Column, step: int) -> Column:
        def char_start_or_null(position: Column) -> Column:
            byte = data.substr(position + 1, F.lit(1))
            return F.when(~byte.between(F.lit(b"\x80"), F.lit(b"\xbf")), position)

        return F.coalesce(
            *(char_start_or_null(offset + step * distance) for distance in range(4)),
            offset,
        )

    start = find_boundary(span["start"], -1)
    end = find_boundary(span["end"], 1)
    return F.struct(start.alias("start"), end.alias("end"))
