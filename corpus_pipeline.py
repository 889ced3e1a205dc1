"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages but the last return documents. This module is part of ``sensorframe.llm``.

Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id``, processes texts of any
length without truncation, and returns an empty table for empty input. Other columns pass through
unchanged regardless of name, except that ``n_chars`` is updated when the text is edited.
"""

import hashlib
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.corpus import fingerprint_files, read_corpus
from sensorframe.llm.decontamination import drop_contaminated
from sensorframe.llm.jaccard import drop_near_duplicates
from sensorframe.llm.packing import split_into_pieces, pack_pieces
from sensorframe.llm.quality import apply_quality_rules
from sensorframe.llm.suffix_dedup import remove_repeats
from sensorframe.workspace import Folder, resolve_output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines, and drop documents that are short, repetitive or heavily stripped.

    Null and empty texts count as short. Documents with a null ``source`` are grouped as one host.
    """
    return apply_quality_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Null and empty texts are never treated as duplicates and are retained.
    """
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove remaining long duplicate substrings, and drop documents that become empty as a result.

    Texts that were already null or empty pass through unchanged.
    """
    return remove_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(
    spark: SparkSession, docs: DataFrame, sf_dir: str, **search: float
) -> DataFrame:
    """Tokenize the documents, split them into pieces of token ids, and pack those into sequences.

    A null or empty text yields one piece containing only the end token. Other columns are dropped.
    ``search`` forwards the ``pool_pieces`` and ``steps_per_piece`` options to ``pack_pieces``.
    """
    return pack_pieces(split_into_pieces(docs), **search).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last one.

    Each stage writes ``<name>.parquet`` to ``out_dir``, and the next stage reads it. Reruns reuse
    the output of stages that completed on the same input files. Nothing is ever overwritten: if a
    table is incomplete or stale, the stage writes ``<name>-2.parquet`` instead, and so on.
    """
    output_folder = Folder(spark, resolve_output_dir(spark, out_dir))
    docs = read_corpus(spark, sf_dir)
    lineage = fingerprint_files(spark, sf_dir, ["documents", "benchmark"])
    for name, stage in STAGES:
        success_marker = (
            f"_MADE_FROM_{hashlib.sha256(lineage.encode()).hexdigest()[:32]}"
        )
        for table in chain([name], (f"{name}-{attempt}" for attempt in count(2))):
            target = output_folder / f"{table}.parquet"
            if not output_folder.has(f"{table}.parquet"):
                stage(spark, docs, sf_dir).write.parquet(target.path)
                target.mark(success_marker)
            if target.has(success_marker):
                break
        docs = read_corpus(spark, output_folder.path, table)
        lineage = f"{lineage} {table}"
    return docs
