"""Pack encoded documents into training sequences, splitting only those that exceed the context.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed by bin completion.
Each pool is a representative sample of the lengths, so in practice pooling wastes less than one
sequence per pool. Only the pieces' lengths are shuffled to the pools, not their tokens.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from sensorframe.llm.bin_completion import pack_bins
from sensorframe.llm.encoding import TOKEN_ID_DTYPE, map_encoded
from sensorframe.session import get_task_count
from sensorframe.workspace import materialize

CONTEXT_TOKENS = 2048
POOL_PIECES = 8192
STEPS_PER_PIECE = 16


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    context: int = CONTEXT_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Encode each document, append ``end_id``, and split into pieces of at most ``context`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in tokens, and
    its ``ids`` as little-endian 32-bit integers. Only the first piece of a document may be shorter
    than ``context``. A null or empty text yields one piece containing only the end id. See the
    package docstring for how ids, long texts, other columns and empty tables are handled.
    """

    def split_batch(
        doc_ids: np.ndarray, token_ids: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        doc_lengths = np.diff(bounds) + 1
        n_pieces = -(-doc_lengths // context)
        doc_idx = lengths_to_segment_ids(n_pieces)
        piece_idx = ranges(0, n_pieces)
        ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * context
        lengths = np.minimum(ends, context)
        terminated_ids = np.insert(token_ids, bounds[1:], end_id)
        columns = {
            "doc_id": doc_ids[doc_idx],
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(
                terminated_ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            ),
        }
        return pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_encoded(docs, tokenizer_file, split_batch, schema)


def pack_pieces(
    pieces: DataFrame,
    context: int = CONTEXT_TOKENS,
    pool_pieces: int = POOL_PIECES,
    steps_per_piece: float = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` a ``sequence_id`` and an ``offset`` in that sequence.

    A sequence holds at most ``context`` tokens, without gaps. The search in each pool tries up to
    ``steps_per_piece`` bin completions per piece, then falls back to the best solution so far, so
    every piece is always assigned. With ``math.inf`` it runs until the packing is proved optimal,
    which can take exponential time. Each piece also gets its ``pool`` and ``pool_bound``, a lower
    bound on the number of sequences that pool needs. Pieces of equal length are assigned in id
    order, so the result is deterministic.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "descending"), ("piece", "descending")])
        lengths = pool["length"].to_pylist()
        rows_by_length = defaultdict(list)
        for row, length in enumerate(lengths):
            rows_by_length[length].append(row)
        bins, lower_bound = pack_bins(lengths, context, steps_per_piece * len(lengths))
        sequence_ids, offsets, lower_bounds = np.full((3, len(lengths)), lower_bound)
        for bin_idx, sizes in enumerate(bins):
            rows = [rows_by_length[size].pop() for size in sizes]
            sequence_ids[rows], offsets[rows] = bin_idx, lengths_to_offsets(sizes)[:-1]
        sequence_ids += pool["pool"].to_numpy() << 32
        columns = [
            pool["doc_id"],
            pool["piece"],
            sequence_ids,
            offsets,
            pool["pool"],
            lower_bounds,
        ]
        return pa.table(columns, ["doc_id", "piece", *added_columns])

    added_columns = ["sequence_id", "offset", "pool", "pool_bound"]
    pieces = materialize(pieces.drop(*added_columns))
    pool_id = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(1 + pieces.count() // pool_pieces)
    )
    pools = pieces.select("doc_id", "piece", "length", pool_id.alias("pool"))
    pools = pools.repartition(get_task_count(pieces.sparkSession), "pool").groupBy(
        "pool"
    )
    schema = ", ".join(
        ["doc_id long, piece int", *(f"{name} long" for name in added_columns)]
    )
    return pieces.join(pools.applyInArrow(pack_pool, schema), ["doc_id", "piece"])


def summarize_pools(packed_pieces: DataFrame) -> DataFrame:
    """Return ``pool_bound``, ``n_sequences`` and the ``was_stopped`` flag for each ``pool``."""
    pools = packed_pieces.groupBy("pool", "pool_bound")
    summary = pools.agg(F.count_if(F.col("offset") == 0).alias("n_sequences"))
    return summary.withColumn("was_stopped", F.col("n_sequences") > F.col("pool_bound"))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, and list its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
