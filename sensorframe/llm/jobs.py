"""Jobs that run each operator on the full tables in a data directory and report the results.

Reports contain digests instead of texts and token ids, so they are cheap to store and compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.chat import format_chats
from sensorframe.llm.collocations import top_collocations
from sensorframe.llm.corpus import deduplicate_by_id, read_corpus, text_bytes
from sensorframe.llm.de_bruijn import build_graph
from sensorframe.llm.decontamination import find_contamination
from sensorframe.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    evaluate_standard_filters,
    add_label_flags,
)
from sensorframe.llm.jaccard import near_duplicate_classes
from sensorframe.llm.language_model import score_documents
from sensorframe.llm.licenses import scan_licenses
from sensorframe.llm.ngram_filter import train_model
from sensorframe.llm.packing import (
    POOL_PIECES,
    STEPS_PER_PIECE,
    split_into_pieces,
    pack_pieces,
)
from sensorframe.llm.quality import evaluate_quality
from sensorframe.llm.sharding import assign_shards
from sensorframe.llm.suffix_dedup import compute_repeat_removals
from sensorframe.llm.token_counts import length_histogram
from sensorframe.llm.token_store import read_documents, write_token_store
from sensorframe.workspace import resolve_output_dir


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that is a prefix or duplicate of another."""
    return format_chats(read_corpus(spark, data_dir, "conversations")).drop("turns")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and reject short, repetitive or mostly boilerplate documents."""
    return evaluate_quality(read_corpus(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts.

    ``law`` names the balancing metric. When balancing by bytes, adding a shard reassigns all
    documents, so ``grown_shard`` is always null.
    """
    docs = deduplicate_by_id(read_corpus(spark, data_dir))
    checksums = docs.select("doc_id", F.crc32(text_bytes()).alias("text_crc32"))
    return checksums.join(assign_shards(docs, n_shards=n_shards), "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    docs = read_corpus(spark, data_dir)
    benchmark_items = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicate_classes(read_corpus(spark, data_dir))


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Score all documents with an n-gram model trained on 90% of them, holding out the rest."""
    docs = read_corpus(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train_model(docs.where(~is_held_out), order)
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared license, listing all of them if there are several."""
    license_names = F.array_join(F.sort_array(F.array_distinct("notices.license")), ",")
    return (
        scan_licenses(read_corpus(spark, data_dir))
        .withColumn("licenses", license_names)
        .drop("notices")
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count documents by token length, with totals for every context limit."""
    return length_histogram(read_corpus(spark, data_dir), tokenizer_file)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and summarize each document's remaining text."""
    return compute_repeat_removals(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    pool_pieces: int = POOL_PIECES,
    steps_per_piece: float = STEPS_PER_PIECE,
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the placement of each piece.

    ``pool_pieces`` and ``steps_per_piece`` set the search's pool size and step budget, as in
    ``pack_pieces``.
    """
    pieces = split_into_pieces(read_corpus(spark, data_dir), tokenizer_file)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(
        digests, pool_pieces=pool_pieces, steps_per_piece=steps_per_piece
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all token ids to the compressed ``tokens`` store, then read back and checksum them."""
    path = f"{resolve_output_dir(spark, out_dir)}/tokens"
    write_token_store(read_corpus(spark, data_dir), path, tokenizer_file)
    return (
        read_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to four words seen at least 30 times."""
    collocations = top_collocations(build_graph(read_corpus(spark, data_dir)))
    return collocations.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and labelled documents removed per language, for every order of five filters."""
    failures = evaluate_standard_filters(read_corpus(spark, data_dir))
    labelled = add_label_flags(
        failures, read_corpus(spark, data_dir, "labels"), ["quality", "toxic"]
    )
    losses = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    filters = {name: F.col(name) for name in STANDARD_FILTERS}
    return audit_filters(labelled, filters, F.col("part"), losses).drop("filter")
