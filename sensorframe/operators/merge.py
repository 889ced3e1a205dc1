"""Operators for upserting batches into keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.dedup import keep_last


def validate_batch_columns(
    batch_cols: Sequence[str], table_cols: Sequence[str], keys: Sequence[str]
) -> None:
    """Raise ``ValueError`` if the batch is missing a key column or has columns not in the table."""
    if missing := [key for key in keys if key not in batch_cols]:
        raise ValueError(f"The batch lacks the key columns {missing}.")
    if unknown := [name for name in batch_cols if name not in table_cols]:
        raise ValueError(f"The table lacks the columns {unknown}.")


def merge_by_key(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the batch into the target. On a match, batch values overwrite even if they are null.

    Columns missing from the batch keep their existing values. Evaluating the result fails if the
    batch has duplicate keys.
    """
    validate_batch_columns(batch_df.columns, target_df.columns, keys)
    union_df = target_df.withColumn("_new", F.lit(False)).unionByName(
        batch_df.withColumn("_new", F.lit(True)), allowMissingColumns=True
    )
    value_cols = [name for name in target_df.columns if name not in keys]
    value_aggs = [
        (F.max_by if name in batch_df.columns else F.min_by)(name, "_new")
        for name in value_cols
    ]
    merged_df = (
        union_df.groupBy(*keys)
        .agg(F.count_if("_new"), *value_aggs)
        .toDF(*keys, "_copies", *value_cols)
    )
    return merged_df.where(_unique_key_assertion(keys)).select(*target_df.columns)


def assert_unique_keys(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the batch unchanged. Evaluating the result fails if the batch has duplicate keys."""
    value_cols = [name for name in batch_df.columns if name not in keys]
    counted_df = batch_df.groupBy(*keys).agg(F.count("*"), *map(F.first, value_cols))
    return (
        counted_df.toDF(*keys, "_copies", *value_cols)
        .where(_unique_key_assertion(keys))
        .select(*batch_df.columns)
    )


def find_batches_with_duplicates(
    staged_df: DataFrame, keys: Sequence[str], batch_id_col: str
) -> DataFrame:
    """Return the batches with duplicate keys, and the number of such keys as ``repeated_keys``."""
    duplicates_df = staged_df.groupBy(batch_id_col, *keys).count().where("count > 1")
    return duplicates_df.groupBy(batch_id_col).agg(F.count("*").alias("repeated_keys"))


def compact_batches(
    staged_df: DataFrame, rejected_df: DataFrame, keys: Sequence[str], batch_id_col: str
) -> DataFrame:
    """Compact the non-rejected batches into one, as if merged in ascending batch ID order."""
    accepted_df = staged_df.join(rejected_df, batch_id_col, "left_anti")
    return keep_last(accepted_df, keys, [batch_id_col]).drop(batch_id_col)


def _unique_key_assertion(keys: Sequence[str]) -> Column:
    message = F.concat(
        F.lit("The batch holds a key twice: "), F.to_json(F.struct(*keys))
    )
    return F.assert_true(F.col("_copies") <= 1, message).isNull()
