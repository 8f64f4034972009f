"""Repeated lines against a plain count of all lines, and the line index by itself."""

from __future__ import annotations

import random

import numpy as np
import pytest

from areapanel.llm import lines
from areapanel.llm.lines import LineShard, drop_repeated_lines

OUTER = " \t\n\v\f\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def without_repeats(texts, min_docs, min_chars):
    """(n_lines, n_dropped, most_documents, kept_text) of each text, by a count over all lines."""
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(OUTER).translate(LOWER), set()).add(i)
    out = {}
    for i, text in enumerate(texts):
        all_lines = (text or "").split("\n")
        seen = [(line, line.strip(OUTER).translate(LOWER)) for line in all_lines]
        gone = [len(key) >= min_chars and len(holders[key]) >= min_docs and max(holders[key]) != i for _, key in seen]
        out[i] = (len(all_lines), sum(gone), max([len(holders[k]) for (_, k), g in zip(seen, gone, strict=True) if g], default=0),
                  "\n".join(line for line, g in zip(all_lines, gone, strict=True) if not g))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    common = ["Éa" * 20, "x" * 39, "é" * 39, "Read More About Our Cookies And Your Choices", " " + "y" * 40]
    out = [None, "", "\n", "\n\n", " \t ", "a\n" * 5000]
    for i in range(60):
        mine = [rng.choice(common) for _ in range(rng.randrange(6))] + [f"line {i} {rng.random()} of one text alone"]
        out.append("\n".join(rng.choice(["", "\t", " \r"]) + (x.upper() if x.isascii() and i % 2 else x) + rng.choice(["", "\v "])
                             for x in mine))
    return out


@pytest.mark.parametrize("shard_lines", [1, 1_000_000])
def test_repeated_lines_stay_in_the_last_document(spark, texts, monkeypatch, shard_lines):
    monkeypatch.setattr(lines, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(lines, "HELD_SHARDS", 1)
    docs = spark.createDataFrame([(i, t, i, "b") for i, t in enumerate(texts)], "doc_id long, text string, n_lines int, a string")
    got = {r[0]: tuple(r)[1:] for r in drop_repeated_lines(docs.repartition(3)).collect()}
    assert got == without_repeats(texts, 5, 40)
    assert sum(r[1] for r in got.values()) > 50


def test_odd_rows(spark):
    line = "a line that every one of these documents repeats"
    rows = [(1, line)] * 4 + [(9, line)] * 2 + [(None, line)] * 3
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    # Both rows of the last document keep the line; a row without doc_id is left as it is.
    assert sorted((r.doc_id or 0, r.n_dropped) for r in got) == [(0, 0)] * 3 + [(1, 1)] * 4 + [(9, 0)] * 2
    nothing = spark.createDataFrame([], "doc_id int, text string")
    assert drop_repeated_lines(nothing).collect() == []


def test_index_numbers_lines_without_gaps():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**63, (2, 5000)).astype(np.uint64)
    a[:50] = a[0]  # Equal first words must not keep lines from finding places.
    shard = LineShard.load(tuple(LineShard.build(a, b, np.arange(5000), np.arange(5000) * 2).parts()))
    assert sorted(shard.numbers(a, b)) == list(range(5000))
    counts, last = shard.look_up(a, b)
    assert (counts == np.arange(5000)).all() and (last == np.arange(5000) * 2).all()
    assert not shard.look_up(a + np.uint64(1), b + np.uint64(1))[0].any()
