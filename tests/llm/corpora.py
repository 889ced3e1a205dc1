"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Two words",
    "É é ß İ Σ ς 数据 😀 a b c d e\x85f g\x1ch",
    "nul\x00inside nul\x00 nul",
    "x" * 5000,
    "#*$%&|<> again\nagain\r\nagain\n\n \n\nagain",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row data edit new count size group shard slot start end length rank name block bucket words "
    "n_words kept host line lines score ids offset sequence_id first_id n_copies component_id "
    "part head phrase width digest mask cells A E quality toxic"
).split()


def generate_text(seed: int, n_words: int, n_different: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_different)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def assign_doc_ids(texts: list[str | None]) -> dict[int, str | None]:
    """Assign ids that require 64 bits, include negative values and do not follow input order."""
    return {(i * 7919 % 10007 - 5000) << 33: text for i, text in enumerate(texts)}


def create_documents_df(
    spark: SparkSession, texts: dict, sources: dict | None = None
) -> DataFrame:
    columns = {
        "doc_id": pa.array(list(texts), pa.int64()),
        "text": pa.array(list(texts.values()), pa.string()),
        "source": pa.array(
            [(sources or {}).get(doc_id) for doc_id in texts], pa.string()
        ),
        "n_chars": pa.array(
            [text and len(text) or 0 for text in texts.values()], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def create_noisy_documents_df(
    spark: SparkSession, texts: dict, sources: dict | None = None
) -> DataFrame:
    """Create a documents DataFrame with extra rows and columns that must not affect any result."""
    duplicates = dict(list(texts.items())[-3:])
    null_text_duplicates = dict.fromkeys(duplicates)
    null_id_rows = {None: list(texts.values())[-1]}
    docs = create_documents_df(spark, texts, sources)
    for extra_rows in (duplicates, null_text_duplicates, null_id_rows):
        docs = docs.unionByName(create_documents_df(spark, extra_rows, sources))
    conflicting_exprs = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return docs.selectExpr("n_chars AS `a.b`", "*", *conflicting_exprs)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    result = {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
    assert len(result) == len(rows)
    return result
