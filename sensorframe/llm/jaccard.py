"""Exact Jaccard self-join of documents on word shingles, as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix A, the product A @ A.T contains all pairwise
overlaps. Bounds derived from the set sizes prune the parts that cannot contain a link:

1. Rows with too many shingles that occur in no other document are filtered out.
2. The remaining rows are partitioned into blocks of bounded size, co-locating likely matches.
3. Prefix and length filtering: linked sets share one of their rarest shingles and have similar
   sizes. A row is multiplied only with blocks containing such a set, so a passage quoted by many
   documents adds no work.
4. Each task multiplies two blocks (a tile), discards overlaps below the bound for the two set
   sizes, and returns one row per linked document.

None of these steps introduces false negatives. Exact duplicates enter the product only once. A
large group of distinct near-duplicates spans many blocks, and its tiles are distributed across
the cluster.

Counting the links in such a group requires all its tiles, but finding its connected component does
not. When counts are not needed, a few diagonal tiles connect the group first, and rows are then
multiplied only with blocks containing a row from another component. The work is then linear rather
than quadratic in the group size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.arrays import to_list_array, find_runs, slice_text_batches
from sensorframe.llm.buckets import BucketShuffle, Records
from sensorframe.llm.components import connected_components
from sensorframe.llm.corpus import (
    select_text_bytes,
    find_exact_duplicates,
    deduplicate_by_id,
    skew_safe_join,
    total_bytes,
    exclude_documents,
)
from sensorframe.llm.jaccard_tiles import LINKS_SCHEMA, link_tile
from sensorframe.llm.words import NON_WHITESPACE_ALPHABET, split_words
from sensorframe.workspace import materialize_and_clean_shuffles, broadcast_if_small

BYTES_PER_WORD = 6
BLOCK_ENTRIES = 1 << 19
# Per-row overhead, in entries. Bounds the rows per block, and therefore the cells per tile.
ROW_WEIGHT = 512


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_entries: int = BLOCK_ENTRIES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. Shingles are compared by 64-bit hash. Returns one
    row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and, if ``count_links`` is set, ``n_links`` (the number of directly linked documents).

    A text that is null or has no words is never linked, even to its duplicates. The threshold is
    inclusive. See the package docstring for the handling of ids, long texts, extra columns and
    empty tables.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1.")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    docs = deduplicate_by_id(docs)
    texts = select_text_bytes(docs)
    duplicates = find_exact_duplicates(docs)
    defaults = {
        "first_id": F.coalesce(
            F.when(F.col("n_shingles") > 0, F.col("first_id")), "doc_id"
        ),
        "n_copies": F.coalesce(
            F.when(F.col("n_shingles") > 0, F.col("n_copies")), F.lit(1)
        ),
    }
    doc_stats = _count_shared_shingles(texts, shingle_words).join(
        duplicates, "doc_id", "left"
    )
    doc_stats = materialize_and_clean_shuffles(doc_stats.withColumns(defaults))

    can_link = F.col("n_shared") >= F.greatest(
        _min_overlap("n_shingles", min_similarity), F.lit(1)
    )
    candidates = doc_stats.where(can_link & (F.col("doc_id") == F.col("first_id")))
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id", "n_copies")), "doc_id"
    )
    sets = materialize_and_clean_shuffles(
        _build_shingle_sets(candidate_texts, shingle_words)
    )
    prefixes = materialize_and_clean_shuffles(_build_prefixes(sets, min_similarity))
    find_links = _find_all_links if count_links else _find_spanning_links
    links = find_links(sets, prefixes, min_similarity, block_entries)

    roots = connected_components(links.select("doc_id", "root")).toDF(
        "first_id", "root"
    )
    degrees = links.groupBy("doc_id").sum("n_links").toDF("first_id", "degree")
    classes = skew_safe_join(
        doc_stats, degrees.join(roots, "first_id", "left"), "first_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "first_id").alias("component_id"),
        (F.coalesce("degree", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
    )
    return classes if count_links else classes.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the smallest id in each component of ``near_duplicate_classes``."""
    docs = deduplicate_by_id(docs)
    classes = near_duplicate_classes(docs, count_links=False, **options)
    return exclude_documents(docs, classes.where("doc_id != component_id"))


def _min_overlap(size_col: str, threshold: Fraction) -> Column:
    """Return the minimum overlap for a set of this size, which is also a match's minimum size."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return F.expr(
        f"({numerator} * bigint({size_col}) + {denominator - 1}) DIV {denominator}"
    )


def _build_incidence(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, text index) pairs as two arrays, grouped by shingle."""
    hashes, text_idx = split_words(texts, NON_WHITESPACE_ALPHABET).shingles(
        shingle_words
    )
    codes, shingles = pd.factorize(hashes.view(np.int64))
    pairs = np.sort(codes << 32 | text_idx)
    pairs = pairs[find_runs(pairs)[0]]
    return shingles[pairs >> 32], pairs & 0xFFFFFFFF


def _count_shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's ``n_shingles`` and ``n_shared``, an upper bound on shared shingles.

    Each slice of texts emits at most two documents per shingle and counts it as shared locally
    for the rest, so frequent shingles do not become hot keys. Collisions between truncated
    fingerprints can only increase ``n_shared``.
    """
    count_fields = {
        "doc_id": pa.int64(),
        "n_shingles": pa.int32(),
        "n_shared": pa.int32(),
    }
    n_words = total_bytes(texts) // BYTES_PER_WORD
    by_shingle = BucketShuffle(
        n_words, fingerprint=pa.int32(), holder=pa.int64(), **count_fields
    )
    by_document = BucketShuffle(n_words, **count_fields)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            for chunk in slice_text_batches([batch]):
                ids, (shingles, text_idx) = chunk[
                    "doc_id"
                ].to_numpy(), _build_incidence(chunk["data"], shingle_words)
                is_known_shared = np.zeros(len(shingles), bool)
                is_known_shared[2:] = shingles[2:] == shingles[:-2]
                counts = [
                    np.bincount(idx, minlength=len(ids))
                    for idx in (text_idx, text_idx[is_known_shared])
                ]
                partial_counts.append(np.stack([ids, *counts]))
                pending_shingles = shingles[~is_known_shared]
                pending_ids = ids[text_idx[~is_known_shared]]
                yield by_shingle.pack(
                    pending_shingles,
                    fingerprint=pending_shingles.astype(np.int32),
                    holder=pending_ids,
                )
            columns = np.hstack(partial_counts)
            partial_counts = []
            yield by_shingle.pack(
                columns[0], **dict(zip(count_fields, columns, strict=True))
            )

    def count_shared(records: Records) -> Iterator[pa.RecordBatch]:
        is_shared = pd.Index(records["fingerprint"]).duplicated(keep=False)
        ids, counts = np.unique(records["holder"][is_shared], return_counts=True)
        shared_counts = {
            "doc_id": ids,
            "n_shingles": np.zeros_like(counts),
            "n_shared": counts,
        }
        combined = {
            name: np.append(records[name], shared_counts[name]) for name in count_fields
        }
        yield by_document.pack(combined["doc_id"], **combined)

    def sum_counts(records: Records) -> list[pa.RecordBatch]:
        aggregations = [("n_shingles", "sum"), ("n_shared", "sum")]
        totals = (
            pa.table(records)
            .group_by("doc_id", use_threads=False)
            .aggregate(aggregations)
        )
        return totals.rename_columns(list(count_fields)).to_batches()

    # Sort so that a retried task produces the same slices and emits the same documents per shingle.
    shingle_records = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_shingles, by_shingle.schema
    )
    count_records = by_shingle.reduce(shingle_records, count_shared, by_document.schema)
    return by_document.reduce(
        count_records, sum_counts, "doc_id long, n_shingles long, n_shared long"
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, text_idx = _build_incidence(batch["data"], shingle_words)
            sizes = np.bincount(text_idx, minlength=len(batch))
            sets = to_list_array(shingles[np.argsort(text_idx, kind="stable")], sizes)
            yield batch.select(["doc_id", "n_copies"]).append_column("shingles", sets)

    return texts.mapInArrow(
        shingle_batches, "doc_id long, n_copies long, shingles array<long>"
    )


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each set's ``size`` and ``prefix``: its rarest shingles, enough to overlap any match.

    Shingles unique to one set are the rarest; they count toward the prefix length but are not
    stored. Each token encodes the log of its shingle's frequency in the high bits, so tokens sort
    rarest first. Token collisions only add candidates.
    """
    sized_sets = sets.withColumn("size", F.size("shingles"))
    entries = sized_sets.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    counts = entries.groupBy("shingle").count().where("count > 1")
    frequency_bits = F.shiftleft((F.log2("count") * 256).cast("long"), 48)
    token = frequency_bits + F.shiftrightunsigned("shingle", 16)
    tokens = skew_safe_join(entries, counts, "shingle").select(
        "doc_id", "size", token.alias("token")
    )
    doc_tokens = tokens.repartition("doc_id").groupBy("doc_id", "size")
    doc_tokens = doc_tokens.agg(F.collect_list("token").alias("tokens"))
    prefix_length = F.size("tokens") - _min_overlap("size", threshold) + 1
    prefix = F.slice(F.sort_array("tokens"), 1, prefix_length.cast("int"))
    return doc_tokens.where(prefix_length > 0).select(
        "doc_id", "size", prefix.alias("prefix")
    )


def _find_all_links(
    sets: DataFrame, prefixes: DataFrame, threshold: Fraction, block_entries: int
) -> DataFrame:
    """Multiply every candidate tile, finding each link exactly once."""
    blocks = _assign_blocks(_assign_leaders(prefixes), block_entries).select(
        "doc_id", "block"
    )
    tokens = _explode_prefixes(prefixes.join(blocks, "doc_id"))
    tiles = _find_candidate_tiles(tokens, tokens, threshold).distinct()
    return materialize_and_clean_shuffles(
        _multiply_tiles(sets, materialize_and_clean_shuffles(tiles), threshold)
    )


def _find_spanning_links(
    sets: DataFrame, prefixes: DataFrame, threshold: Fraction, block_entries: int
) -> DataFrame:
    """Find enough links to produce the same connected components as the full set of links."""
    # Compare rows with their leader, and with each other under two assignments to half-size blocks.
    leader_assignments = _assign_leaders(prefixes)
    membership_expr = "array((doc_id, block), (doc_id, second_block AS block), (leader AS doc_id, block))"
    memberships = (
        _assign_blocks(leader_assignments, block_entries // 2)
        .select(F.inline(F.expr(membership_expr)))
        .distinct()
    )
    diagonal_tiles = materialize_and_clean_shuffles(
        memberships.withColumn("other", F.col("block"))
    )
    initial_links = materialize_and_clean_shuffles(
        _multiply_tiles(sets, diagonal_tiles, threshold)
    )

    # Give components that fill a block their own blocks, which co-locates the rows they left out.
    roots = connected_components(initial_links.select("doc_id", "root")).toDF(
        "doc_id", "root"
    )
    rows = leader_assignments.join(roots, "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    rows = skew_safe_join(
        rows, rows.groupBy("root").agg(F.sum("weight").alias("bulk")), "root"
    )
    leader = F.when(F.col("bulk") >= block_entries, F.xxhash64("root")).otherwise(
        F.col("leader")
    )
    blocks = _assign_blocks(
        materialize_and_clean_shuffles(rows.withColumn("leader", leader)), block_entries
    )
    tokens = _explode_prefixes(
        prefixes.join(blocks.select("doc_id", "block", "root", "bulk"), "doc_id")
    )

    # Among components sharing a token, the largest need not be multiplied with itself again.
    largest_root = F.max(F.struct("bulk", "root"))["root"].alias("largest")
    token_stats = tokens.groupBy("token").agg(
        largest_root, (F.min("root") < F.max("root")).alias("is_mixed")
    )
    tokens = materialize_and_clean_shuffles(
        skew_safe_join(tokens, token_stats.where("is_mixed"), "token")
    )
    in_largest = tokens.where("root = largest")
    outside_largest = tokens.where("root != largest")
    tiles = _find_candidate_tiles(outside_largest, tokens, threshold)
    tiles = tiles.union(_find_candidate_tiles(in_largest, outside_largest, threshold))
    additional_links = _multiply_tiles(
        sets, materialize_and_clean_shuffles(tiles.distinct()), threshold
    )
    return materialize_and_clean_shuffles(
        additional_links.unionByName(roots, allowMissingColumns=True)
    )


def _explode_prefixes(prefixes: DataFrame) -> DataFrame:
    return prefixes.withColumn("token", F.explode("prefix")).drop("prefix")


def _assign_leaders(prefixes: DataFrame) -> DataFrame:
    """Compute each row's ``weight`` and ``leader``, the smallest id sharing a token with it."""
    tokens = _explode_prefixes(prefixes).withColumn(
        "weight", F.col("size") + ROW_WEIGHT
    )
    leaders = tokens.groupBy("token").agg(F.min("doc_id").alias("leader"))
    grouped = skew_safe_join(tokens, leaders, "token").groupBy("doc_id", "weight")
    return materialize_and_clean_shuffles(grouped.agg(F.min("leader").alias("leader")))


def _assign_blocks(rows: DataFrame, block_entries: int) -> DataFrame:
    """Assign each row a ``block``, and a ``second_block`` computed with a different salt.

    Rows are partitioned by leader, so most links fall within a block. Each leader's group is
    salted into as many parts as its total weight requires.
    """

    def compute_block(*salt: Column) -> Column:
        part = F.pmod(F.xxhash64("doc_id", *salt), F.col("n_parts"))
        return F.pmod(
            F.pmod(F.xxhash64("leader"), F.lit(n_blocks)) + part, F.lit(n_blocks)
        )

    n_blocks = 1 + 2 * (rows.agg(F.sum("weight")).first()[0] or 0) // block_entries
    part_counts = rows.groupBy("leader").agg(
        F.ceil(F.sum("weight") / block_entries).alias("n_parts")
    )
    block_columns = {"block": compute_block(), "second_block": compute_block(F.lit(1))}
    return skew_safe_join(rows, part_counts, "leader").withColumns(block_columns)


def _find_candidate_tiles(
    tokens: DataFrame, candidate_tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each row's ``block`` with every ``other`` that may contain a match, its own included."""
    size_bounds = candidate_tokens.groupBy("token", F.col("block").alias("other")).agg(
        F.min("size").alias("least_size"), F.max("size").alias("most_size")
    )
    return (
        skew_safe_join(tokens, size_bounds, "token")
        .where(F.col("most_size") >= _min_overlap("size", threshold))
        .where(F.col("size") >= _min_overlap("least_size", threshold))
        .select("doc_id", "block", "other")
    )


def _multiply_tiles(
    sets: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    def multiply(tile: pa.Table) -> pa.Table:
        return link_tile(tile, threshold)

    rows = sets.join(broadcast_if_small(tiles), "doc_id").select(
        *sets.columns,
        F.least("block", "other").alias("left_block"),
        F.greatest("block", "other").alias("right_block"),
        (F.col("block") <= F.col("other")).alias("is_left"),
        (F.col("block") >= F.col("other")).alias("is_right"),
    )
    return rows.groupBy("left_block", "right_block").applyInArrow(
        multiply, LINKS_SCHEMA
    )
