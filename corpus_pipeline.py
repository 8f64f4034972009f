"""From crawled documents to a training mixture, one stage after the other.

Each stage takes the documents that the stage before it kept and returns the
documents it keeps, with the same columns; the last one adds how often each
document enters the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.llm.common import stored
from areapanel.llm.decontaminate import benchmark_overlaps
from areapanel.llm.language import identify_language, known_language
from areapanel.llm.mixing import mix_sources
from areapanel.llm.neardup import near_duplicates
from areapanel.llm.repeats import remove_repeated_words
from areapanel.sources.tables import read_table

# Shorter benchmark items, such as a name or a single word, also stand in texts that have nothing to do with them.
SHORTEST_ITEM = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language is recognised: null, without letters, or undecided."""
    found = identify_language(docs, docs).where(known_language(F.col("lang_pred"), F.col("score")))
    return docs.join(found.select("doc_id"), "doc_id", "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of those that repeat an id."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut 20-word passages that occur earlier; drop documents of which nothing is left.

    A text that loses words is rejoined with single spaces; others stay as they are, as do repeated rows.
    """
    keys = ["doc_id", "text_crc32"]
    cut = remove_repeated_words(docs, with_text=True).where("n_removed > 0").select(
        *keys, F.col("kept_text").alias("_kept")).dropDuplicates(keys)
    text = F.coalesce("_kept", "text")
    marked = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    both = marked.join(cut, keys, "left").where("_kept is null or _kept <> ''")
    size = F.when(F.col("_kept").isNotNull(), F.length("_kept").cast(docs.schema["n_chars"].dataType)).otherwise(
        F.col("n_chars"))
    return both.select(*[{"text": text, "n_chars": size}.get(c, F.col(c)).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark of at least ``SHORTEST_ITEM`` words."""
    leaks = benchmark_overlaps(docs, read_table(spark, folder, "benchmark")).where(F.col("item_words") >= SHORTEST_ITEM)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mixture, with the number of copies of each.

    Rows that repeat a doc_id become one row with the copies of all.
    """
    mixed = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(
        F.max("size").alias("size"), F.max("target").alias("target"), F.sum("taken").alias("taken"), F.sum("copies").alias("copies"))
    return docs.select("doc_id", "text", "lang", "source").dropDuplicates(["doc_id"]).join(mixed, "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder, each written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
