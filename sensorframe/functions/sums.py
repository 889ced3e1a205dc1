"""Running sums over array columns, computed without a sort or shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.functions.binding import let

CHUNK_SIZE = 16


def running_sum(values: Column, levels: int = 4) -> Column:
    """Return the inclusive prefix sums of an array of doubles.

    Spark can only build such an array by copying it for every element. To limit that cost, each
    chunk is summed separately, offset by the running sum of the preceding chunk totals. With four
    ``levels`` of recursion, the cost is linear up to millions of elements.
    """

    def chunked_running_sum(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(CHUNK_SIZE))
        return let(
            F.transform(starts, lambda start: F.slice(array, start, CHUNK_SIZE)),
            scan_chunks,
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0.0), _plus)
        )
        offsets = running_sum(F.array_prepend(totals, 0.0), levels - 1)
        return F.flatten(
            F.zip_with(chunks, F.slice(offsets, 1, F.size(chunks)), _running_sum_from)
        )

    return (
        let(values, chunked_running_sum)
        if levels > 1
        else _running_sum_from(values, F.lit(0.0))
    )


def _running_sum_from(values: Column, start: Column) -> Column:
    def append_sum(acc: Column, value: Column) -> Column:
        return F.array_append(
            acc, F.coalesce(F.get(acc, F.size(acc) - 1), start) + value
        )

    return F.aggregate(values, F.array().cast("array<double>"), append_sum)


def _plus(total: Column, value: Column) -> Column:
    return total + value
