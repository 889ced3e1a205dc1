"""Compressed token store with random access by document or token range.

Documents are encoded in ``doc_id`` order and grouped into shards. Each shard has its own Re-Pair
grammar, so shards are compressed and decoded in parallel. The store is a directory containing two
Parquet tables:

``shards``
    One row per shard. ``rules``, their expansion ``lengths`` and the remaining ``symbols`` are
    bit-packed at the minimum width. ``doc_ids``, ``token_bounds`` and ``symbol_bounds`` index the
    documents. Each task writes one ``part``; ``offset`` is the shard's token offset within it.
``parts``
    One row per ``part``. ``part_start`` is the total token count of all preceding parts.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.llm.arrays import to_binary_array, sliding_uint64_view
from sensorframe.llm.corpus import limit_arrow_batches
from sensorframe.llm.encoding import (
    TOKEN_ID_DTYPE,
    EncodedBatch,
    prepare_for_encoding,
    make_slice_encoder,
)
from sensorframe.llm.grammar import MIN_PAIR_COUNT, Grammar, compress
from sensorframe.session import get_task_count
from sensorframe.workspace import broadcast_if_small

SHARD_TOKENS = 1 << 19
SHARDS_SCHEMA = (
    "part long, offset long, n_tokens long, first_id long, last_id long, doc_ids array<long>, "
    "token_bounds array<long>, symbol_bounds array<long>, n_terminals long, rules binary, "
    "lengths binary, symbols binary"
)
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Readers fetch entire row groups, so limit each row group to a few shards.
PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
    min_pair_count: int = MIN_PAIR_COUNT,
) -> None:
    """Encode each document, append ``end_id``, and write the token ids to a new store at ``path``.

    A shard is closed at the first document boundary at or after ``shard_tokens``, so documents are
    never split. Null or empty text is stored as just ``end_id``, and texts are not deduplicated.
    Empty input produces an empty store. See the package docstring for the rules on ids and other
    columns.
    """
    spark = docs.sparkSession
    encode = make_slice_encoder(spark, tokenizer_file)
    arrow_schema = to_arrow_schema(StructType.fromDDL(SHARDS_SCHEMA))

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        part, offset = None, 0
        for shard in _group_into_shards(encode(batches), end_id, shard_tokens):
            part = shard.doc_ids[0] if part is None else part
            row = {"part": part, "offset": offset} | _compress_shard(
                shard, min_pair_count
            )
            offset += len(shard.ids)
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    texts = prepare_for_encoding(docs).repartitionByRange(
        get_task_count(spark), "doc_id"
    )
    shards = texts.sortWithinPartitions("doc_id").mapInArrow(
        compress_partition, SHARDS_SCHEMA
    )
    shards.write.options(**PARQUET_OPTIONS).parquet(f"{path}/shards")

    part_sizes = (
        spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards").groupBy("part")
    )
    part_sizes = part_sizes.agg(F.sum("n_tokens").alias("n_tokens"))
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(
    spark: SparkSession,
    path: str,
    first_id: int = -(1 << 63),
    last_id: int = (1 << 63) - 1,
) -> DataFrame:
    """Read the documents with ids in ``[first_id, last_id]``, decompressing only their symbols.

    Returns ``doc_id``, ``start`` (global token offset), ``n_tokens`` (including the end token) and
    ``ids`` (token ids as little-endian 32-bit integers).
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _Shard.each(batches):
            start_doc = np.searchsorted(shard.doc_ids, first_id)
            end_doc = max(start_doc, np.searchsorted(shard.doc_ids, last_id, "right"))
            bounds = shard.token_bounds[start_doc : end_doc + 1]
            ids = shard.tokens(bounds[0], bounds[-1])
            columns = {
                "doc_id": shard.doc_ids[start_doc:end_doc],
                "start": shard.start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(
                    ids, (bounds - bounds[0]) * TOKEN_ID_DTYPE.itemsize
                ),
            }
            yield pa.record_batch(columns)

    overlaps = (F.col("last_id") >= first_id) & (F.col("first_id") <= last_id)
    return (
        _read_shards(spark, path).where(overlaps).mapInArrow(decode, DOCUMENTS_SCHEMA)
    )


def read_tokens(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token ids at global offsets ``[start, end)``, ignoring document boundaries.

    Returns one row with ``start`` and ``ids`` for each shard that overlaps the range.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _Shard.each(batches):
            offset = max(start, shard.start)
            ids = shard.tokens(
                offset - shard.start, min(end - shard.start, shard.token_bounds[-1])
            )
            yield pa.record_batch({"start": [offset], "ids": [ids.tobytes()]})

    # Filter on part explicitly so the scan can skip the files of all other parts.
    part_exprs = [
        F.max(F.when(F.col("part_start") <= pos, F.col("part"))) for pos in (start, end)
    ]
    first_part, last_part = spark.read.parquet(f"{path}/parts").agg(*part_exprs).first()
    shards = _read_shards(spark, path).where(
        F.col("part").between(first_part, last_part)
    )
    shard_end = F.col("start") + F.col("n_tokens")
    overlaps = F.greatest("start", F.lit(start)) < F.least(shard_end, F.lit(end))
    return shards.where(overlaps).mapInArrow(decode, "start long, ids binary")


class _Shard:
    """Decoder for a stored shard that begins at the global token offset ``start``."""

    def __init__(self, row: pa.StructScalar):
        self.start = row["start"].as_py()
        self.doc_ids, self.token_bounds, self._symbol_bounds = (
            row[name].values.to_numpy()
            for name in ("doc_ids", "token_bounds", "symbol_bounds")
        )
        rules, lengths = (
            unpack_bits(row[name].as_py()) for name in ("rules", "lengths")
        )
        self._grammar = Grammar(
            row["n_terminals"].as_py(), rules.reshape(-1, 2), lengths
        )
        self._symbols = row["symbols"].as_py()

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Shard"]:
        return (cls(row) for batch in batches for row in batch.to_struct_array())

    def tokens(self, start: int, end: int) -> np.ndarray:
        start_doc = np.searchsorted(self.token_bounds, start, "right") - 1
        end_doc = np.searchsorted(self.token_bounds, end)
        symbols = unpack_bits(self._symbols, *self._symbol_bounds[[start_doc, end_doc]])
        doc_offset = self.token_bounds[start_doc]
        return self._grammar.expand(symbols, start - doc_offset, end - doc_offset)


def pack_bits(values: np.ndarray) -> bytes:
    """Bit-pack values after a header containing the bit width (1 byte) and count (8 bytes)."""
    width = int(values.max(initial=1)).bit_length()
    value_bytes = values.astype("<u4").reshape(-1, 1).view(np.uint8)
    bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    packed = np.packbits(bits, bitorder="little").tobytes()
    return bytes([width]) + values.size.to_bytes(8, "little") + packed + bytes(8)


def unpack_bits(packed: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """Unpack the values at indices ``[start, end)`` from a ``pack_bits`` buffer."""
    width = packed[0]
    count = int.from_bytes(packed[1:9], "little")
    bit_offsets = np.arange(start, count if end is None else end) * width
    return (
        sliding_uint64_view(packed)[9 + (bit_offsets >> 3)].view("<i8")
        >> (bit_offsets & 7)
        & (1 << width) - 1
    )


def _group_into_shards(
    batches: Iterator[EncodedBatch], end_id: int, shard_tokens: int
) -> Iterator[EncodedBatch]:
    """Append ``end_id`` to each document and group whole documents into shards."""
    doc_ids, ids, bounds = (
        np.empty(0, np.int64),
        np.empty(0, TOKEN_ID_DTYPE),
        np.zeros(1, np.int64),
    )
    for batch in batches:
        doc_ids = np.append(doc_ids, batch.doc_ids)
        bounds = np.append(bounds, len(ids) + np.cumsum(np.diff(batch.bounds) + 1))
        ids = np.append(ids, np.insert(batch.ids, batch.bounds[1:], end_id))
        splits = [0]
        while (
            split := np.searchsorted(bounds, bounds[splits[-1]] + shard_tokens)
        ) < len(bounds):
            splits.append(split)
        *full_shards, (doc_ids, ids, bounds) = (
            EncodedBatch(
                doc_ids[a:b], ids[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
            )
            for a, b in pairwise([*splits, len(doc_ids)])
        )
        yield from full_shards
    if len(doc_ids):
        yield EncodedBatch(doc_ids, ids, bounds)


def _compress_shard(shard: EncodedBatch, min_pair_count: int) -> dict[str, object]:
    grammar, symbols, symbol_bounds = compress(shard.ids, shard.bounds, min_pair_count)
    return {
        "n_tokens": len(shard.ids),
        "first_id": shard.doc_ids[0],
        "last_id": shard.doc_ids[-1],
        "doc_ids": shard.doc_ids,
        "token_bounds": shard.bounds,
        "symbol_bounds": symbol_bounds,
        "n_terminals": grammar.n_terminals,
        "rules": pack_bits(grammar.rules),
        "lengths": pack_bits(grammar.lengths),
        "symbols": pack_bits(symbols),
    }


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    shards = (
        limit_arrow_batches(spark).read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")
    )
    parts = broadcast_if_small(spark.read.parquet(f"{path}/parts"))
    return shards.join(parts, "part").withColumn(
        "start", F.col("part_start") + F.col("offset")
    )
