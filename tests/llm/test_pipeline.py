"""Each stage of the corpus pipeline on made-up documents, with repeated rows, nulls and empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from areapanel.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(pipeline.STAGES)


def words(seed, n, of="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(of, k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_dir(spark, "pipeline-test")
    items = [(1, "Paris"), (2, words("item", 30)), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows], SCHEMA)


def run(spark, folder, stage, rows):
    docs = table(spark, rows)
    out = STAGES[stage](spark, docs, folder)
    if stage != "mixture":
        assert out.columns == docs.columns
    return sorted(out.collect(), key=lambda r: r.doc_id)


@pytest.mark.parametrize("stage", STAGES)
def test_empty_table(spark, folder, stage):
    assert run(spark, folder, stage, []) == []


def test_documents_without_language_go(spark, folder):
    rows = [(i, words(i, 40, "abcde" if i % 2 else "vwxyz"), "left" if i % 2 else "right", "s") for i in range(40)]
    got = run(spark, folder, "language", [*rows, rows[3], (100, None, "left", "s"), (101, "123 !", None, None)])
    assert [r.doc_id for r in got] == sorted([*range(40), 3])


def test_one_of_near_copies_stays(spark, folder):
    text = words("copy", 100)
    rows = [(1, text, None, None), (1, text, None, None), (2, text + " end", "x", "s"), (3, words("other", 50), "x", "s"), (4, None, None, None)]
    assert [r.doc_id for r in run(spark, folder, "near copies", rows)] == [1, 3, 4]


def test_repeated_passage_is_cut_and_repeated_rows_stay(spark, folder):
    passage, own = words("passage", 60), words("own", 30)
    rows = [(1, passage, "x", "s"), (2, f"{own} {passage}", "x", "s"), (2, f"{own} {passage}", "x", "s"), (2, "other text\n with that id", None, None),
            (3, passage, None, None), (4, None, None, None)]
    got = [(r.doc_id, r.text, r.n_chars) for r in run(spark, folder, "repeated passages", rows)]
    want = [(1, passage, len(passage)), *[(2, own, len(own))] * 2, (2, rows[3][1], len(rows[3][1])), (4, None, None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_only_long_benchmark_items_are_leaks(spark, folder):
    rows = [(1, "They met in Paris.", "x", "s"), (2, "so: " + words("item", 30), "x", "s"), (3, None, None, None), (1, "They met in Paris.", "x", "s")]
    assert [r.doc_id for r in run(spark, folder, "benchmark leaks", rows)] == [1, 1, 3]


def test_mixture_has_one_row_for_each_document(spark, folder):
    rows = [(i, words(i, 50), "x", "ab"[i % 2]) for i in range(60)]
    got = run(spark, folder, "mixture", [*rows, *rows[:5], (99, None, None, None)])
    assert len({r.doc_id for r in got}) == len(got)
    assert all(r.taken == r["size"] * r.copies for r in got)
    assert abs(sum(r.taken for r in got) - 1.5 * 50 * 65) <= 100


def test_stages_in_order(spark, folder):
    rows = [(i, words(i, 60, "abcde" if i % 2 else "vwxyz"), "left" if i % 2 else "right", "s") for i in range(30)]
    leak = (50, f"{words('item', 30)} {words(50, 30)}", "left", "s")
    table(spark, [*rows, leak, (51, rows[0][1], "right", "s"), (52, None, None, None)]).write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id for r in pipeline.run(spark, folder).collect()}
    assert got and got <= set(range(30))
