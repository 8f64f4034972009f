"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from areapanel.llm import ranking
from areapanel.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked(texts, queries, k):
    docs = {i: Counter(terms(t)) for i, t in texts if terms(t)}
    n_docs, n_terms = len(docs), sum(c.total() for c in docs.values())
    held = Counter(t for c in docs.values() for t in c)
    out = []
    for item, query in queries:
        scores = []
        for i, c in docs.items():
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(query) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = [f"W{i}" for i in range(80)] + ["é", "É", "naïve", "x\x1fy"]
    out = [None, "", " .!? ", "w1", "w1", "w1", "W1 " * 3000, "Ünder_score"]
    out += [rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randrange(1, 300), weights=range(1, 85))) for _ in range(250)]
    return list(enumerate(out))


QUERIES = [(1, "w1"), (2, "w3 W3 w80 é naïve"), (3, None), (4, "..."), (5, "never seen"), (6, " ".join(f"w{i}" for i in range(80))),
           (7, "w79 w79 w78 x y")]


@pytest.mark.parametrize("postings,first,block", [(500_000, 8, 1000), (200, 1, 2)])
def test_best_documents(spark, texts, monkeypatch, postings, first, block):
    monkeypatch.setattr(ranking, "QUERY_BLOCK", block)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, m int").repartition(3)
    queries = spark.createDataFrame([*QUERIES, QUERIES[0]], "item_id long, text string")

    # Tasks read these settings from the module, so they are handed over with the function.
    def search(batches, queries, k, search_strata=ranking.search_strata):
        ranking.POSTINGS, ranking.FIRST_STRATA = postings, first
        return search_strata(batches, queries, k)

    monkeypatch.setattr(ranking, "search_strata", search)
    assert sorted(map(tuple, rank_documents(docs, queries).collect())) == ranked(texts, QUERIES, 10)


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(ranking, "PIECE", 5)
    text = "Ab, cd-efghijklmnop q  rst é"
    pieces = list(ranking.terms_of(text.encode()))
    assert len(pieces) > 2
    assert [t.decode() for piece in pieces for t in piece] == terms(text)


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    query = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert rank_documents(none, query).collect() == []
    docs = spark.createDataFrame([(None, "word"), (2, "word"), (3, "other")], "doc_id int, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in rank_documents(docs, query).collect()] == [(1, 1, 2)]
    assert rank_documents(docs, query.where("false")).collect() == []
