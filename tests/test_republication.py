"""Overtaken revisions and bursts of them: against SQL, across a restart, and small worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from areapanel.operators.republication import backlog, bursts, superseded_revisions
from areapanel.session import fresh_dir
from areapanel.sources.tables import read_table
from areapanel.streaming import revision_log
from areapanel.streaming.revision_log import LOG_SCHEMA
from tests.oracle import assert_same_rows

CASES = [(revision_log.revision_backlog, revision_log.REVISION_BACKLOG_SQL),
         (revision_log.revision_bursts, revision_log.REVISION_BURSTS_SQL)]


def at(day, hour=0, micros=0):
    return dt.datetime(2020, 1, day, hour, 0, 0, micros, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_restart_takes_in_what_landed_since(spark, small_dir, query, sql):
    """The later half lands first and some deliveries are repeated; the last run equals one over the whole feed."""
    folder, root = fresh_dir(spark, "landing"), fresh_dir(spark, "log")
    feed = read_table(spark, small_dir, "ipc_revisions")
    late = F.col("ingested_at") > F.lit("2015-09-01").cast("timestamp")
    read_table(spark, small_dir, "release_calendar").write.parquet(f"{folder}/release_calendar.parquet")
    for part, rows in enumerate([feed.where(late), feed.where(~late), feed.where("revision_id % 5 = 0")]):
        rows.write.parquet(f"{folder}/ipc_revisions-{part}.parquet")
        got = query(spark, folder, root)
    assert_same_rows(got, small_dir, sql)


def test_overtaken_before_release(spark):
    def revision(i, published, ingested, state="s ", kind="upsert", value=1.0):
        return i, published, ingested, state, "D", 2001, value, kind

    rows = [revision(1, at(1), at(1)),                        # Overtaken by 2 before the release of day 5.
            revision(2, at(2), at(2)),                        # Its successor 3 arrives with the release: too late.
            revision(3, at(4), at(5), kind="delete", value=None),
            revision(4, at(3), at(6)),                        # Arrives after the newer 3.
            revision(5, at(9), at(12)),                       # No release follows.
            revision(6, at(9), at(13)),                       # Same publication, larger id: wins over 5.
            revision(7, at(30), at(3), value=None)]           # Ignored.
    calendar = spark.createDataFrame([(at(5),), (at(10),)], "released_at timestamp")
    marked = superseded_revisions(spark.createDataFrame(rows, LOG_SCHEMA), calendar)
    assert {r.revision_id: r.superseded for r in marked.collect()} == {1: True, 2: False, 3: False, 4: True, 5: True, 6: False}
    got = {(r.released_at and r.released_at.day, r.state): (r.n_revisions, r.n_superseded) for r in backlog(marked).collect()}
    assert got == {(5, "S"): (2, 1), (10, "S"): (2, 1), (None, "S"): (2, 1)}
    none = superseded_revisions(spark.createDataFrame(rows[:2], LOG_SCHEMA), calendar.where("false")).collect()
    assert sorted((r.revision_id, r.released_at, r.superseded) for r in none) == [(1, None, True), (2, None, False)]


def test_six_hours_end_a_burst(spark):
    times = [(at(1), "a"), (at(1, 5, 999_999), "A "), (at(1, 11, 999_998), "b"), (at(1, 17, 999_998), "b"), (at(3), "b")]
    rows = [(i, t, t, "s", d, 2001, 1.0, "upsert") for i, (t, d) in enumerate(times)]
    got = bursts(spark.createDataFrame(rows, LOG_SCHEMA)).orderBy("first_published").collect()
    assert [(r.n_revisions, r.n_subareas) for r in got] == [(3, 2), (1, 1), (1, 1)]
    assert bursts(spark.createDataFrame([], LOG_SCHEMA)).collect() == []
