"""The corpus operators applied to a folder of tables, one function for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.llm.common import fold_of
from areapanel.llm.decontaminate import benchmark_overlaps
from areapanel.llm.language import identify_language
from areapanel.llm.licenses import scan_licenses
from areapanel.llm.lines import drop_repeated_lines
from areapanel.llm.mixing import mix_sources
from areapanel.llm.neardup import near_duplicates
from areapanel.llm.pages import extract_main_text
from areapanel.llm.perplexity import hold_out, score_texts
from areapanel.llm.ranking import rank_documents
from areapanel.llm.repeats import remove_repeated_bytes
from areapanel.llm.search import top_k_products
from areapanel.llm.wordgraph import remove_repeated_words
from areapanel.sources.tables import read_table


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    return score_texts(read_table(spark, folder, "documents"), hold_out())


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without 20-word passages that occur earlier."""
    return remove_repeated_words(read_table(spark, folder, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without 50-byte strings that earlier documents hold."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    found = identify_language(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and how much of it."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding among all others."""
    return top_k_products(read_table(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter the mixture of all sources."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source", "copies")


def best_documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without lines that at least five documents hold."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
