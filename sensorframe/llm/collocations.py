"""Extract collocations, such as names, terms and fixed expressions.

A phrase's score is the minimum Dice coefficient over all of its two-way splits. All counts come
from the corpus's de Bruijn graph.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.de_bruijn import PhraseGraph
from sensorframe.session import setting
from sensorframe.workspace import as_lookup, materialize_and_clean_shuffles

# For rank limits up to this threshold, each task shuffles only its local top rows per group.
WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
# Those rows are first ranked within salt buckets, bounding the input to each language's final top-k.
TOP_K_SALT_BUCKETS = 64


def score_collocations(graph: PhraseGraph, absorbed_percent: int = 80) -> DataFrame:
    """Score every frequent phrase of two or more words that is not absorbed by a longer one.

    Returns ``lang``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two parts of its
    lowest-scoring split, that split's ``score``, floor(2,000,000 * a / (l + r)), and ``path_words``,
    the length of the enclosing fixed expression. Ties go to the first split. A phrase is absorbed
    when a longer phrase contains it and has at least ``absorbed_percent`` percent of its count.
    Products use exact decimal arithmetic.
    """
    phrases = materialize_and_clean_shuffles(graph.phrases())
    candidates = _drop_absorbed_phrases(phrases.where("width > 1"), absorbed_percent)
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("width") - 1))
    )
    parts_expr = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - width))"
    parts = splits.select("*", F.posexplode(F.expr(parts_expr)).alias("side", "part"))
    counts = phrases.select("lang", F.col("phrase").alias("part"), "count")

    group_keys = ["lang", "phrase", "a", "path_words"]
    part_counts = parts.join(counts, ["lang", "part"]).repartition("lang", "phrase")
    side_aggs = [F.expr("max(count) FILTER (WHERE side = 0) AS l")]
    side_aggs += [F.expr("max(count) FILTER (WHERE side = 1) AS r")]
    score = F.expr("2000000 * CAST(a AS DECIMAL(20)) DIV (CAST(l AS DECIMAL(20)) + r)")
    scored = (
        part_counts.groupBy(*group_keys, "cut")
        .agg(*side_aggs)
        .withColumn("score", score)
    )
    min_splits = scored.groupBy(*group_keys).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("cut")
    )
    return min_splits.select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "path_words"
    )


def top_collocations(
    graph: PhraseGraph, top_k: int = 2000, absorbed_percent: int = 80
) -> DataFrame:
    """Return each language's top ``score_collocations``, with ``rank`` and its word count ``n``.

    Ties are broken by descending count, then by UTF-8 byte order. A language with no frequent
    phrases has no rows.
    """
    ranked = score_collocations(graph, absorbed_percent)
    for partition_keys in (
        ["lang", F.spark_partition_id() % TOP_K_SALT_BUCKETS],
        ["lang"],
    ):
        window = Window.partitionBy(*partition_keys).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        ranked = ranked.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= top_k
        )
    with setting(ranked.sparkSession, WINDOW_GROUP_LIMIT_CONF, top_k):
        ranked = materialize_and_clean_shuffles(ranked)
    return ranked.withColumn("rank", F.col("rank").cast("long")).join(
        as_lookup(graph.totals), "lang"
    )


def _drop_absorbed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer one with at least ``percent`` percent of their count.

    Checking one-word extensions is enough, since they are at least as frequent as longer ones.
    """
    subphrases = [
        F.expr(f"substring_index(phrase, ' ', {n})") for n in ("width - 1", "1 - width")
    ]
    extension_counts = candidates.select(
        "lang", F.explode(F.array(*subphrases)).alias("phrase"), "count", "width"
    )
    extension_counts = (
        extension_counts.where("width > 2")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    longer_count, phrase_count = (
        F.col(name).cast("decimal(20)") for name in ("longer", "count")
    )
    result = candidates.join(extension_counts, ["lang", "phrase"], "left")
    result = result.where(
        F.isnull("longer") | (100 * longer_count < percent * phrase_count)
    )
    return result.select(
        "lang", "phrase", "width", F.col("count").alias("a"), "path_words"
    )
