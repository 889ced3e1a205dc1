"""Choosing one whole row among those that share a key.

These are aggregates rather than windows, so copies collapse before they are shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.membership import bloom_might_contain


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that is greatest in ``order``. Rows that tie must be copies."""
    return _deduplicate_by_order(rows, keys, order, F.max_by)


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that is least in ``order``. Rows that tie must be copies."""
    return _deduplicate_by_order(rows, keys, order, F.min_by)


def drop_duplicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Each row once, where rows that share ``key`` are copies.

    The repeated keys are found from that column alone, and go into a Bloom filter. Only the rows
    that it lets through are shuffled.
    """
    may_repeat = bloom_might_contain(rows.groupBy(key).count().where("count > 1"), key)
    return rows.where(~may_repeat).unionByName(rows.where(may_repeat).distinct())


def _deduplicate_by_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    pick: Callable[..., Column],
) -> DataFrame:
    others = [name for name in rows.columns if name not in keys]
    groups = rows.groupBy(*keys)
    if len(order) == 1:
        # Without structs in its buffer, the aggregate can hash instead of sort.
        chosen = groups.agg(*(pick(name, order[0]) for name in others)).toDF(
            *keys, *others
        )
    else:
        whole_row = pick(F.struct(*others), F.struct(*order))
        chosen = groups.agg(whole_row.alias("_row")).select(*keys, "_row.*")
    return chosen.select(*rows.columns)
