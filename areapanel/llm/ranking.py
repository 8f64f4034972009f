"""Ranked lexical search: the highest-scoring documents for each query text.

Documents whose length gives the same normaliser ``m`` form a stratum, in
which a term's contribution depends on its frequency ``tf`` alone.  The index
lists the documents of each stratum by term and ``tf``, so each contribution
is worked out once for all of them.  The highest ``tf`` of each term bounds
what a stratum can score; strata are visited from the highest bound down,
until none can reach the places still open.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapanel.llm.common import stored

# Bytes that end a term: all of ASCII but letters and digits.  A-Z become a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# A long text is cut into terms piece by piece, since a list of all its terms is many times its size.
PIECE = 4 << 20
# Queries searched in one pass over the documents; their terms are held by every task.
QUERY_BLOCK = 1_000
# Postings that a task lays out at a time.
POSTINGS = 500_000
# Strata scored together at first; each further step takes twice as many.
FIRST_STRATA = 8
# Share of a document's score that doesn't grow with its length, in percent.
FLAT = 25

COUNTS_SCHEMA = "doc_id long, n long, terms array<int>, tfs array<long>"
HITS_SCHEMA = "query int, doc_id long, score long"


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased terms of a text, in lists of bounded size."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    """How many terms each document has, and how often it holds those of the vocabulary."""
    number = vocabulary.value.get
    for batch in batches:
        sizes, terms, tfs, ends = [], [], [], [0]
        for text in batch["text"]:
            n, found = 0, Counter()
            for piece in terms_of(text.as_py() or b""):
                n += len(piece)
                found.update(map(number, piece))
            found.pop(None, None)
            sizes.append(n)
            terms.extend(found.keys())
            tfs.extend(found.values())
            ends.append(len(terms))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
             pa.ListArray.from_arrays(ends, pa.array(tfs, pa.int64()))], ["doc_id", "n", "terms", "tfs"])


class Strata:
    """The inverted index of some documents: stratum by stratum, term by term, highest ``tf`` first."""

    def __init__(self, docs: np.ndarray, m: np.ndarray, row: np.ndarray, terms: np.ndarray, tfs: np.ndarray) -> None:
        self.docs = docs
        self.m, stratum = np.unique(m, return_inverse=True)
        self.width = int(terms.max(initial=0)) + 1
        key = stratum[row] * self.width + terms
        order = np.lexsort((-tfs, key))
        key, tf, self.row = key[order], tfs[order], row[order]
        new_list = np.diff(key, prepend=-1) != 0
        new_tf = new_list | (np.diff(tf, prepend=-1) != 0)
        first = np.flatnonzero(new_tf)
        impact = 1_000_000_000 * tf[first] // (1000 * tf[first] + 8 * self.m[key[first] // self.width])
        self.impact = impact[np.cumsum(new_tf) - 1]
        self.start = np.flatnonzero(new_list)
        self.keys = key[self.start]
        self.length = np.diff(self.start, append=len(key))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray],
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` highest (scores, doc_ids) of these documents and those of ``best``."""
        held = terms < self.width
        terms, weights = terms[held], weights[held]
        wanted = np.arange(len(self.m))[:, None] * self.width + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        bounds = (np.where(found, self.impact[self.start[at]], 0) * weights).sum(axis=1)
        visits = np.argsort(-bounds, kind="stable")
        done, step = 0, FIRST_STRATA
        while done < len(visits):
            floor = best[0][-1] if len(best[0]) == k else 1
            open_strata = visits[done:done + step]
            open_strata = open_strata[bounds[open_strata] >= floor]
            if not len(open_strata):
                break
            lists, weight = at[open_strata][found[open_strata]], np.broadcast_to(weights, at.shape)[open_strata][found[open_strata]]
            length = self.length[lists]
            posting = np.arange(length.sum()) + np.repeat(self.start[lists] - np.cumsum(length) + length, length)
            scores = np.zeros(len(self.docs), np.int64)
            np.add.at(scores, self.row[posting], self.impact[posting] * np.repeat(weight, length))
            hit = np.flatnonzero(scores >= floor)
            scores, docs = np.concatenate([best[0], scores[hit]]), np.concatenate([best[1], self.docs[hit]])
            top = np.lexsort((docs, -scores))[:k]
            best = scores[top], docs[top]
            done, step = done + step, step * 2
        return best


def search_strata(batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for each query; ``batches`` are ordered by ``m``."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.value)
    for batch in batches:
        docs, m = batch["doc_id"].to_numpy(), batch["m"].to_numpy()
        sizes = batch["terms"].value_lengths().to_numpy()
        terms, tfs = batch["terms"].flatten().to_numpy(), batch["tfs"].flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        first = 0
        while first < len(docs):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + POSTINGS, side="right")) - 1)
            part, held = slice(first, last), slice(ends[first], ends[last])
            index = Strata(docs[part], m[part], np.repeat(np.arange(last - first), sizes[part]),
                           terms[held].astype(np.int64), tfs[held])
            best = [index.search(*query, found, k) for query, found in zip(queries.value, best, strict=True)]
            first = last
    sizes = [len(scores) for scores, _ in best]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(len(best)), sizes), pa.int32()),
         pa.array(np.concatenate([docs for _, docs in best])), pa.array(np.concatenate([scores for scores, _ in best]))],
        ["query", "doc_id", "score"])


def search_block(texts: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    """(query, doc_id, score): at least the ``k`` best documents for each query, numbered from 0."""
    spark = texts.sparkSession
    number = {term: i for i, term in enumerate(dict.fromkeys(term for query in queries for term in query))}
    vocabulary = spark.sparkContext.broadcast(number)
    counts = stored(texts.mapInArrow(lambda b: count_terms(b, vocabulary), COUNTS_SCHEMA), "term-counts").where("n > 0")
    n_docs, n_terms = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by.get(i, 0) + 1))) for i in range(len(number))]
    weighted = spark.sparkContext.broadcast([
        (np.array([number[t] for t in query], np.int64), np.array([n * weight[number[t]] for t, n in query.items()], np.int64))
        for query in queries])
    normaliser = F.expr(f"{FLAT}L + ({100 - FLAT}L * n * {n_docs}L) div {max(n_terms, 1)}L")
    by_length = (counts.where(F.size("terms") > 0).select("doc_id", normaliser.alias("m"), "terms", "tfs")
                 .repartitionByRange("m", "doc_id").sortWithinPartitions("m"))
    return by_length.mapInArrow(lambda b: search_strata(b, weighted, k), HITS_SCHEMA)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII,
    with A-Z in lower case.  A document scores, for each term of the query and
    as often as the term stands there, its weight (rarer terms weigh more)
    times a contribution that grows with the term's frequency in the document
    and shrinks with the document's length.  All but the weight's logarithm is
    integer arithmetic, so results repeat exactly; equal scores rank by doc_id.

    ``docs`` holds (doc_id, text), ``queries`` (item_id, text); other columns
    are ignored.  Documents without text or terms match nothing and don't
    count in any average, nor do rows without doc_id.  Queries without terms
    have no rows.  A query row that is repeated counts once.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                    F.col("text").cast("binary").alias("text"))
    asked = queries.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    found = []
    for block in batched(asked.toLocalIterator(), QUERY_BLOCK):
        terms = [Counter(t for piece in terms_of(bytes(q.text)) for t in piece) for q in block]
        names = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(block)],
                                      f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = search_block(texts, terms, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    nothing = spark.createDataFrame([], queries.select("item_id").schema).selectExpr(
        "item_id", "0 as rank", "0L as doc_id", "0L as score")
    return reduce(DataFrame.unionByName, found, nothing)
