"""Audit how document filters overlap and what each removes at each step of every filter order.

Only the set of filters that a document fails matters, so Spark aggregates the corpus to one cell
per part and failure bitmask. The rows that pass a set of filters do not depend on filter order.
All subsets are enumerated in Gray-code order, toggling one filter at a time, tracking how many
active filters each cell fails, and storing the surviving totals. Every step of every order is then
the difference between two subset totals.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.corpus import deduplicate_by_id, text_digest, text_or_empty
from sensorframe.workspace import materialize_and_clean_shuffles

# With k filters, the result has k * k! rows per part.
MAX_FILTERS = 8

STANDARD_FILTERS = {
    "A": "has fewer than 200 words",
    "B": "has distinct words for less than half of its words",
    "C": "has A-Z for more than 3% of its characters",
    "D": "holds one of # $ % & * |",
    "E": "equals the text of a smaller doc_id",
}


def evaluate_standard_filters(docs: DataFrame, part_col: str = "lang") -> DataFrame:
    """Return each ``doc_id`` with its ``part`` and a failure flag for each of ``STANDARD_FILTERS``.

    Words are split on ASCII whitespace and are case-sensitive. Null text is treated as empty: it
    fails A, and also E if a smaller id has null or empty text. Duplicates are detected across parts
    by text digest, with partial aggregation in each task. See the package docstring for the
    handling of ids, long texts, other columns and empty tables.
    """
    text, words = text_or_empty(), F.col("words")
    tokenized = deduplicate_by_id(docs).select(
        "doc_id",
        F.col(part_col).alias("part"),
        "text",
        F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0).alias("words"),
    )
    n_words = F.size(words).cast("long")
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]"))
    filter_cols = {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * n_words,
        "C": 100 * n_uppercase.cast("long") > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "digest": text_digest(),
    }
    flagged = materialize_and_clean_shuffles(
        tokenized.withColumns(filter_cols).drop("text", "words")
    )
    canonical_ids = flagged.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    joined = flagged.drop("digest").join(canonical_ids, "doc_id", "left")
    return joined.withColumn("E", F.isnull("digest")).drop("digest")


def add_label_flags(
    failures: DataFrame, labels: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Add a flag per label column, true if any ``labels`` row for the ``doc_id`` has a 1 in it."""
    flags = labels.groupBy("doc_id").agg(
        *(F.bool_or(F.col(c) == 1).alias(c) for c in label_cols)
    )
    return (
        failures.drop(*label_cols)
        .join(flags, "doc_id", "left")
        .fillna(False, list(label_cols))
    )


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part_col: Column,
    loss_conditions: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, with the ``filter`` applied.

    ``failures`` maps filter names to failure conditions; ``filter_order`` joins the names with
    ``separator``. The metrics count the rows ``kept`` after the step, those ``removed`` by it, and
    those that fail its filter but were already removed (``redundant``) or fail no other filter
    (``unique_fails``). Each entry in ``loss_conditions`` adds a count of the removed rows that meet
    its condition. ``shapley`` is the total the filter removes across all orders, which equals its
    Shapley value times the number of orders.

    Every row is counted, including duplicates. A null condition is false, and a null part becomes
    the empty string. Steps that remove nothing are included, but an empty input yields no rows.
    """
    filter_names = list(failures)
    loss_conditions = loss_conditions or {}
    if not 0 < len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    metric_cols = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_conditions,
        "shapley",
    ]

    def build_report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = np.array(list(permutations(range(len(filter_names)))))
        ordered_names = np.array(filter_names)[orders]
        steps = {
            "filter_order": np.repeat(
                [separator.join(order) for order in ordered_names], len(filter_names)
            ),
            "step": np.tile(
                np.arange(1, len(filter_names) + 1, dtype=np.int32), len(orders)
            ),
            "filter": ordered_names.ravel(),
        }
        for row in (row for batch in batches for row in batch.to_pylist()):
            cells = np.array(row["cells"], np.int64)
            subset_totals = sum_survivors_by_subset(
                cells[:, 0], cells[:, 1:], len(filter_names)
            )
            metrics = dict(
                zip(
                    metric_cols,
                    _compute_step_counts(subset_totals, orders),
                    strict=True,
                )
            )
            yield pa.record_batch(
                {"part": [row["part"]] * orders.size} | steps | metrics
            )

    mask = sum(
        F.when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(failures.values())
    )
    group_cols = [
        F.coalesce(part_col.cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"),
    ]
    weights = F.array(F.count("*"), *map(F.count_if, loss_conditions.values())).alias(
        "weights"
    )
    parts = df.groupBy(*group_cols).agg(weights).groupBy("part")
    parts = parts.agg(
        F.collect_list(F.concat(F.array("mask"), "weights")).alias("cells")
    )
    schema = ["part string, filter_order string, step int, filter string"]
    return parts.mapInArrow(
        build_report, ", ".join(schema + [f"`{name}` long" for name in metric_cols])
    )


def sum_survivors_by_subset(
    masks: np.ndarray, weights: np.ndarray, n_filters: int
) -> np.ndarray:
    """Sum the ``weights`` of the cells that pass each subset of filters, indexed by bitmask."""
    n_failed = np.zeros(len(masks), np.int64)
    survivors = weights.sum(axis=0)
    active_mask = 0
    subset_totals = np.tile(survivors, (1 << n_filters, 1))
    for i in range(1, 1 << n_filters):
        toggled_bit = i & -i
        active_mask ^= toggled_bit
        affected = masks & toggled_bit > 0
        if active_mask & toggled_bit:
            survivors -= weights[affected & (n_failed == 0)].sum(axis=0)
            n_failed += affected
        else:
            n_failed -= affected
            survivors += weights[affected & (n_failed == 0)].sum(axis=0)
        subset_totals[active_mask] = survivors
    return subset_totals


def _compute_step_counts(
    subset_totals: np.ndarray, orders: np.ndarray
) -> list[np.ndarray]:
    """Compute the ``audit_filters`` metrics for all steps. The first weight is the row count."""
    filter_bit = 1 << orders.ravel()
    applied_mask = np.cumsum(1 << orders, axis=1).ravel()
    survivors = subset_totals[:, 0]
    full_mask = len(subset_totals) - 1
    removed, *losses = (
        subset_totals[applied_mask ^ filter_bit] - subset_totals[applied_mask]
    ).T
    shapley = np.zeros(len(subset_totals), np.int64)
    np.add.at(shapley, filter_bit, removed)
    redundant = survivors[0] - survivors[filter_bit] - removed
    unique_fails = survivors[full_mask ^ filter_bit] - survivors[full_mask]
    return [
        survivors[applied_mask],
        removed,
        redundant,
        unique_fails,
        *losses,
        shapley[filter_bit],
    ]
