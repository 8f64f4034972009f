"""Keyed upserts and revisions agree with SQL; small hand-made cases pin the rules."""

from __future__ import annotations

import datetime as dt

import pytest

from areapanel.operators import revisions as ops
from areapanel.plans import revisions as q
from tests.oracle import assert_same_rows

CASES = [
    (q.merge_releases_upsert, q.MERGE_RELEASES_UPSERT_SQL),
    (q.apply_revisions, q.APPLY_REVISIONS_SQL),
    (q.revised_panel, q.REVISED_PANEL_SQL),
    (q.revision_impact, q.REVISION_IMPACT_SQL),
    (q.subarea_revision_history, q.SUBAREA_REVISION_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_revision_queries_match_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


def test_keyed_table_has_unique_keys(spark, odd_dir):
    keyed = q.merge_releases_upsert(spark, odd_dir)
    assert keyed.count() == keyed.select("state", "district", "year").distinct().count()


REV_SCHEMA = ("revision_id bigint, published_at timestamp, ingested_at timestamp, state string, "
              "district string, year int, total_ipc_crimes double, change_kind string, note string")


def test_revision_rules(spark):
    t = dt.datetime(2015, 1, 1)
    keyed = spark.createDataFrame(
        [("A", "X", 2001, 10.0, "2001_2012"), ("A", "Y", 2001, 20.0, "2001_2012"), ("A", "Z", 2001, 30.0, "2013")],
        ops.KEYED_SCHEMA)
    d = dt.timedelta
    revs = spark.createDataFrame([
        # A later-arriving revision with an older publication time loses.
        (1, t + d(days=2), t + d(days=2), "a ", "x", 2001, 11.0, "upsert", None),
        (2, t + d(days=1), t + d(days=9), "A", "X", 2001, 99.0, "upsert", None),
        # Equal publication times: the larger id wins; the copy counts once.
        (3, t, t, "A", "Y", 2001, None, "delete", None),
        (4, t, t, "A", "Y", 2001, 21.0, "upsert", None),
        (4, t, t, "A", "Y", 2001, 21.0, "upsert", None),
        # An upsert without a value is ignored; the delete stands.
        (5, t, t, "A", "Z", 2001, None, "delete", None),
        (6, t + d(days=3), t + d(days=3), "A", "Z", 2001, None, "upsert", None),
        # New key inserted; deleting an absent key is a no-op.
        (7, t, t, "B", "W", 2002, 5.0, "upsert", None),
        (8, t, t, "C", "V", 2002, None, "delete", None),
    ], REV_SCHEMA)
    got = {(r.state, r.district, r.year): (r.total_ipc_crimes, r.revision_id)
           for r in ops.apply_revisions(keyed, revs).collect()}
    assert got == {("A", "X", 2001): (11.0, 1), ("A", "Y", 2001): (21.0, 4), ("B", "W", 2002): (5.0, 7)}


def test_history_marks_the_applied_revision(spark, small_dir):
    from pyspark.sql import functions as F

    hist = q.subarea_revision_history(spark, small_dir)
    winners = hist.where("wins").select("state", "district", "year", "revision_id")
    applied = q.revised_table(spark, small_dir).where(F.col("revision_id").isNotNull()).select(
        "state", "district", "year", "revision_id")
    deleted = hist.where("wins AND change_kind = 'delete'").count()
    assert winners.count() == applied.count() + deleted
    assert applied.subtract(winners).count() == 0
