"""A Bloom filter as a column expression, for map-side membership tests without a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.workspace import materialize

# Setting four bits per key in a single 64-bit cell gives a false positive rate of about 0.5%.
KEYS_PER_CELL = 4
NUM_HASH_BITS = 4
# Cap the filter at 64 MB because it is sent to every executor.
MAX_CELLS = 8 << 20


def bloom_might_contain(keys_df: DataFrame, key: str) -> Column:
    """Return a predicate that tests whether the value of column ``key`` might be in ``keys_df``.

    There are no false negatives. The keys are counted first to size the filter. It reaches its
    maximum size at 33 million keys, after which the false positive rate rises: to 10% at 100
    million keys.
    """
    keys_df = materialize(keys_df.select(key))
    n_cells = min(-(-keys_df.count() // KEYS_PER_CELL), MAX_CELLS)
    if not n_cells:
        return F.lit(False)
    key_hash = F.xxhash64(key)
    cell_index = (F.shiftrightunsigned(key_hash, 6 * NUM_HASH_BITS) % n_cells).cast(
        "int"
    )
    bitmask = F.lit(0)
    for i in range(NUM_HASH_BITS):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    nonzero_cells = keys_df.groupBy(cell_index).agg(F.bit_or(bitmask)).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    # Use a scalar subquery instead of a literal to keep the cells out of the query plan string.
    cells_table = pa.table({"cells": pa.ListArray.from_arrays([0, n_cells], cells)})
    cells_subquery = materialize(
        keys_df.sparkSession.createDataFrame(cells_table)
    ).scalar()
    return bitmask.bitwiseAND(F.bitwise_not(F.get(cells_subquery, cell_index))) == 0
