"""Compute exact n-gram counts for a corpus, using a weighted de Bruijn graph per language.

Only the longest n-grams are counted directly from the texts. Each is an edge from its (n-1)-word
prefix to its (n-1)-word suffix, weighted by its count. Every occurrence of a node either starts an
edge or ends a text segment, so a node's count is its outgoing weight plus the number of segments
that end with it. The nodes are in turn the edges of the next lower-order graph, and so on down to
the empty phrase, whose count is the total number of words.

Each step aggregates by the full phrase, first within tasks and then across them, so high-degree
nodes do not cause skew. Phrases are compared bytewise. Propagating a count never changes a phrase's
first word, so the graph is built in sequential waves partitioned by first word, and only one wave's
shuffle files are on disk at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    ranges,
    find_runs,
    slice_text_batches,
)
from sensorframe.llm.buckets import BucketShuffle, CompressedLinesField, Records
from sensorframe.llm.corpus import deduplicate_by_id, text_bytes, total_bytes
from sensorframe.llm.words import hash_strings
from sensorframe.workspace import materialize_and_clean_shuffles

UNKNOWN_LANGUAGE = "und"
SLICE_BYTES = 4 << 20
NUM_WAVES = 3
# A phrase takes about four times the memory of the records that buckets are sized for, and there
# is one phrase per six bytes of text.
RECORDS_PER_BYTE = 4 / 6

# Bytes that end a text segment, and bytes that only end a word.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
_IS_SEGMENT_DELIMITER = bytes(byte in SEGMENT_DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(
    byte not in SEGMENT_DELIMITERS + WORD_DELIMITERS for byte in range(256)
)


@dataclass(frozen=True)
class PhraseGraph:
    """The subgraph of frequent phrases, with its unary paths compacted.

    ``paths`` has the ``lang``, ``words`` and ``count`` of each maximal non-branching path, which
    represents a fixed expression of any length. ``nodes`` has the ``lang``, ``phrase``, ``width``
    and ``count`` of the shorter phrases that are not interior nodes of such a path. ``totals`` has
    the total word count ``n`` for each ``lang``.
    """

    longest: int
    paths: DataFrame
    nodes: DataFrame
    totals: DataFrame

    def phrases(self) -> DataFrame:
        """Return all frequent phrases with the ``nodes`` columns and path length ``path_words``."""
        words = F.col("words")
        n_edges = F.size("words") - self.longest + 1

        def get_phrase_at(index: Column) -> Column:
            """Return a path's edge for an even index, or the node between edges for an odd one."""
            width = self.longest - index % 2
            phrase = F.array_join(
                F.slice(words, F.ceil(index / 2).cast("int") + 1, width), " "
            )
            return F.struct(phrase.alias("phrase"), width.alias("width"))

        exploded = F.inline(
            F.transform(F.sequence(F.lit(0), 2 * n_edges - 2), get_phrase_at)
        )
        path_phrases = self.paths.select(
            "lang", exploded, "count", F.size("words").alias("path_words")
        )
        return path_phrases.unionByName(
            self.nodes.withColumn("path_words", F.col("width"))
        )


def build_graph(
    docs: DataFrame, max_width: int = 4, min_count: int = 30
) -> PhraseGraph:
    """Count phrases of up to ``max_width`` words and keep those seen at least ``min_count`` times.

    Texts are lowercased (A-Z only), then split into segments at ``SEGMENT_DELIMITERS`` and into
    words at spaces and tabs. Phrases never cross segments, and overlapping occurrences all count.
    Rare edges are filtered out only after their counts have been propagated to shorter phrases.

    A null ``lang`` becomes ``und``. Null and empty texts have no words, and duplicate texts all
    count. See the package docstring for the rules on ids, long texts, other columns and empty tables.
    """
    if max_width < 2:
        raise ValueError("An edge needs at least two words.")
    frequent = _count_frequent_phrases(docs, max_width, min_count)
    totals = frequent.where("width = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    edges = frequent.where(F.col("width") == max_width).drop("width")
    nodes = frequent.where(F.col("width").between(1, max_width - 1))
    unary_nodes = materialize_and_clean_shuffles(
        _find_unary_nodes(edges, nodes, max_width)
    )
    junctions = nodes.join(unary_nodes, ["lang", "phrase"], "left_anti")
    return PhraseGraph(
        max_width,
        materialize_and_clean_shuffles(_compact_paths(edges, unary_nodes)),
        junctions,
        totals,
    )


def _count_frequent_phrases(
    docs: DataFrame, max_width: int, min_count: int
) -> DataFrame:
    """Return the ``lang``, ``phrase``, ``width`` and ``count`` of each frequent phrase.

    The empty phrase is returned as partial counts. Within tasks, a phrase is encoded as a line: a
    newline, its language, and each word preceded by a space.
    """
    lang = F.url_encode(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    line_prefix = F.concat(F.lit("\n"), lang).cast("binary")
    texts = deduplicate_by_id(docs).select(
        line_prefix.alias("head"), text_bytes().alias("data")
    )
    n_records = int(total_bytes(texts) * RECORDS_PER_BYTE / NUM_WAVES)
    shuffle = BucketShuffle(n_records, line=CompressedLinesField(), count=pa.int64())

    def combine_and_pack(lines: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        lines, counts = _sum_counts_by_line(lines, counts)
        return shuffle.pack(hash_strings(lines), line=lines, count=counts)

    def extract_phrases(
        wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            lines = _extract_edges_and_suffixes(
                batch["data"], batch["head"], max_width, wave
            )
            yield combine_and_pack(lines, np.ones(len(lines), np.int64))

    def propagate(width: int, records: Records) -> Iterator[pa.RecordBatch]:
        yield combine_and_pack(*_propagate_counts(records, width, min_count))

    def finalize_counts(records: Records) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(_sum_counts_by_line(*_propagate_counts(records, 1, min_count))),
            ["line", "count"],
        )

    def count_wave(wave: int) -> DataFrame:
        packed = texts.mapInArrow(partial(extract_phrases, wave), shuffle.schema)
        for width in range(max_width, 1, -1):
            packed = shuffle.reduce(packed, partial(propagate, width), shuffle.schema)
        parts = F.split(F.substr(F.col("line").cast("string"), F.lit(2)), " ")
        phrase_counts = shuffle.reduce(
            packed, finalize_counts, "line binary, count long"
        ).select(
            F.url_decode(parts[0]).alias("lang"),
            F.array_join(F.slice(parts, 2, F.size(parts)), " ").alias("phrase"),
            (F.size(parts) - 1).alias("width"),
            "count",
        )
        return materialize_and_clean_shuffles(phrase_counts.hint("rebalance"))

    return reduce(DataFrame.unionByName, map(count_wave, range(NUM_WAVES)))


def _extract_edges_and_suffixes(
    texts: pa.Array, line_prefixes: pa.Array, max_width: int, wave: int
) -> pa.Array:
    """Return a line per word in the wave: the edge starting there, or else the segment's suffix."""
    empty = pa.scalar(b"", texts.type)
    newline = pa.scalar(b"\n", texts.type)
    joined, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(empty, texts, newline)
    )
    lowercased = bytearray(joined.tobytes().lower() + b"\n")
    in_word = np.frombuffer(lowercased.translate(_IS_WORD_BYTE), bool)
    segment_ends = np.flatnonzero(
        np.frombuffer(lowercased.translate(_IS_SEGMENT_DELIMITER), bool)
    )

    # Even entries mark the byte before a word, which becomes its leading space; odd ones its end.
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    boundaries[1::2] += 1
    data = np.frombuffer(lowercased, np.uint8)
    starts = boundaries[::2]
    ends = boundaries[1::2]
    data[starts] = ord(" ")
    words_and_gaps = to_binary_array(data, np.append(boundaries, len(data)))
    tokens = pa.concat_arrays([words_and_gaps, line_prefixes.cast("binary")])

    segment_starts, segment_sizes = find_runs(
        np.searchsorted(segment_ends, starts, "right")
    )
    word_indices = np.flatnonzero(
        (ends - starts + data[starts + 1] + data[ends - 1]) % NUM_WAVES == wave
    )
    n_tokens = 1 + np.minimum(
        np.repeat(segment_starts + segment_sizes, segment_sizes)[word_indices]
        - word_indices,
        max_width,
    )
    token_indices = 2 * ranges(word_indices - 1, n_tokens)
    line_offsets = lengths_to_offsets(n_tokens)
    token_indices[line_offsets[:-1]] = (
        len(boundaries)
        + np.searchsorted(text_offsets, starts[word_indices], "right")
        - 1
    )
    line_bytes, token_offsets = flatten_bytes(tokens.take(token_indices))
    return to_binary_array(line_bytes, token_offsets[line_offsets])


def _propagate_counts(
    records: Records, width: int, min_count: int
) -> tuple[pa.Array, np.ndarray]:
    """Finalize the counts of ``width``-word phrases and propagate each to its prefix node.

    Other lines pass through: longer ones are already final, and shorter ones are segment suffixes
    whose counts are completed in a later step.
    """
    lines, counts = _sum_counts_by_line(records["line"], records["count"])
    data, offsets = flatten_bytes(lines)
    spaces = np.flatnonzero(data == ord(" "))
    space_offsets = np.searchsorted(spaces, offsets)
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] = spaces[space_offsets[1:] - 1]

    is_edge = np.diff(space_offsets) == width
    source_nodes = to_binary_array(data, split_offsets).take(
        2 * np.flatnonzero(is_edge)
    )
    keep_mask = ~is_edge | (counts >= min_count)
    output_lines = pa.concat_arrays([source_nodes, lines.filter(keep_mask)])
    return output_lines, np.append(counts[is_edge], counts[keep_mask])


def _sum_counts_by_line(
    lines: pa.Array, counts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    encoded = lines.dictionary_encode()
    sums = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(sums, encoded.indices.to_numpy(), counts)
    return encoded.dictionary, sums


def _find_unary_nodes(edges: DataFrame, nodes: DataFrame, max_width: int) -> DataFrame:
    """Find nodes whose entire count enters by one edge, ``before``, and leaves by one, ``after``."""

    def key_by_endpoint(direction: int, edge_alias: str) -> DataFrame:
        node = F.substring_index("phrase", " ", direction * (max_width - 1))
        return edges.select(
            "lang", node.alias("phrase"), "count", F.col("phrase").alias(edge_alias)
        )

    join_keys = ["lang", "phrase", "count"]
    return nodes.join(key_by_endpoint(-1, "before"), join_keys).join(
        key_by_endpoint(1, "after"), join_keys
    )


def _compact_paths(edges: DataFrame, unary_nodes: DataFrame) -> DataFrame:
    """Merge edges into paths, using pointer doubling to find the ``head`` of each edge's path.

    Every segment has a start, so no cycle is entirely unary and no path is longer than a segment.
    """
    predecessors = unary_nodes.select("lang", F.col("after").alias("phrase"), "before")
    pointers = edges.join(predecessors, ["lang", "phrase"], "left").select(
        *edges.columns,
        F.coalesce("before", "phrase").alias("head"),
        F.isnotnull("before").cast("long").alias("depth"),
        F.isnull("before").alias("has_arrived"),
    )
    pointers = materialize_and_clean_shuffles(pointers)
    while pointers.where("NOT has_arrived").count():
        ancestors = pointers.selectExpr("lang", "phrase AS head", "struct(*) AS ahead")
        pending = pointers.where("NOT has_arrived").join(ancestors, ["lang", "head"])
        jump_exprs = ["ahead.head", "depth + ahead.depth AS depth", "ahead.has_arrived"]
        updated = pointers.where("has_arrived").unionByName(
            pending.selectExpr(*edges.columns, *jump_exprs)
        )
        pointers = materialize_and_clean_shuffles(updated.hint("rebalance"))

    step = F.struct("depth", F.substring_index("phrase", " ", -1).alias("word"))
    paths = pointers.groupBy("lang", "head", "count")
    paths = paths.agg(
        F.sort_array(F.collect_list(F.when(F.col("depth") > 0, step))).alias("steps")
    )
    words = F.concat(F.split("head", " "), F.col("steps.word"))
    return paths.select("lang", words.alias("words"), "count")
