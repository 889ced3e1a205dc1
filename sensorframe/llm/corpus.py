"""Text table readers and helpers shared by all document operators."""

from collections.abc import Callable, Sequence
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators.columns import quoted
from sensorframe.session import configure
from sensorframe.workspace import Folder, as_lookup, materialize_and_clean_shuffles

MIN_SPLIT_BYTES = 4 << 20
# The JVM and the Python worker each hold several off-heap copies of a batch, and they retain that
# memory for later tasks.
ARROW_BATCH_BYTES = 4 << 20

_DEDUPLICATED_DFS: WeakSet[DataFrame] = WeakSet()


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning if it is too small to give every core a split."""
    table = Folder(configure(spark), data_dir) / f"{name}.parquet"
    df = spark.read.parquet(table.path)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = table.size() < n_cores * MIN_SPLIT_BYTES
    return df.repartition(n_cores, quoted(df.columns[0])) if is_small else df


def fingerprint_files(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Return a fingerprint of the path, size and modification time of each file in these tables."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def limit_arrow_batches(spark: SparkSession) -> SparkSession:
    """Configure the session and limit its Arrow batches to a few megabytes."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )
    return spark


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def text_digest() -> Column:
    """Return a 128-bit hash of the ``text`` column, to shuffle in place of the full text."""
    return F.unhex(F.substring(F.sha2(text_bytes(), 256), 1, 32))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row for each non-null ``doc_id``.

    Among rows with the same id, the greatest text is kept, with ties broken by the other columns.
    Duplicates are detected from the id column alone, so a table without any is not shuffled, and a
    DataFrame returned by this function is not checked again. Every operator calls this first, so it
    also limits the session's Arrow batch size.
    """
    if docs not in _DEDUPLICATED_DFS:
        limit_arrow_batches(docs.sparkSession)
        docs = _resolve_duplicate_ids(docs.where(F.col("doc_id").isNotNull()))
        _DEDUPLICATED_DFS.add(docs)
    return docs


def _resolve_duplicate_ids(docs: DataFrame) -> DataFrame:
    duplicate_ids = (
        docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return docs
    duplicate_ids = as_lookup(duplicate_ids)
    nested = _nest_as_struct(docs)
    sort_key = F.struct(F.col("row.text"), F.to_json("row"))
    resolved = nested.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id")
    resolved = resolved.agg(F.max_by("row", sort_key).alias("row"))
    return (
        nested.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(resolved)
        .select("row.*")
    )


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select the task input columns: ``doc_id`` and the text's bytes as ``data``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("data")
    )


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``data`` column in bytes."""
    return texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0


def skew_safe_join(
    df: DataFrame, aggregated: DataFrame, on: str | list, how: str = "inner"
) -> DataFrame:
    """Join an aggregate of any size to a DataFrame whose join keys may be skewed.

    AQE splits a skewed partition only if both sides come directly from a shuffle. That is not the
    case for an aggregate until it has been materialized.
    """
    return df.join(materialize_and_clean_shuffles(aggregated).hint("merge"), on, how)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``first_id`` and ``n_copies`` for documents whose text is not unique."""
    digests = materialize_and_clean_shuffles(
        docs.select("doc_id", text_digest().alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")
    )
    return materialize_and_clean_shuffles(
        skew_safe_join(digests, groups.where("n_copies > 1"), "digest").drop("digest")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``."""
    excluded = as_lookup(excluded.select("doc_id"))
    return _nest_as_struct(docs).join(excluded, "doc_id", "left_anti").select("row.*")


def apply_text_edits(
    docs: DataFrame,
    edits: DataFrame,
    apply_edit: Callable[[Column, Column], Column],
    should_keep: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply each ``edit`` in ``edits`` to the text with that ``doc_id``, and update ``n_chars``.

    Both callbacks receive the original text and the edit. ``should_keep`` filters all documents,
    including those without an edit, which are otherwise unchanged.
    """
    row, edit = F.col("row"), F.col("edit")
    df = (
        _nest_as_struct(docs)
        .join(edits, "doc_id", "left")
        .where(should_keep(row["text"], edit))
    )
    df = df.select(
        row, F.when(edit.isNotNull(), apply_edit(row["text"], edit)).alias("new")
    )
    row = row.withField("text", F.coalesce("new", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("new").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return df.select(F.inline(F.array(row)))


def _nest_as_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a ``row`` struct of all columns, to avoid name collisions in joins."""
    return docs.select("doc_id", F.struct("*").alias("row"))
