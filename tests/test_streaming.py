"""Streams over landing folders: final tables equal the batch results, also across restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest

from areapanel.streaming import releases as srel
from areapanel.streaming import revisions as srev
from areapanel.sources.tables import RELEASE_TABLES
from tests.oracle import assert_same_rows

CASES = [
    (srel.stream_release_rows, srel.STREAM_RELEASE_ROWS_SQL),
    (srel.stream_panel_totals, srel.STREAM_PANEL_TOTALS_SQL),
    (srev.stream_revision_dedup, srev.STREAM_REVISION_DEDUP_SQL),
    (srev.stream_late_revisions, srev.STREAM_LATE_REVISIONS_SQL),
    (srev.stream_revision_daily_counts, srev.STREAM_REVISION_DAILY_COUNTS_SQL),
    (srev.stream_revisions_upsert, srev.STREAM_REVISIONS_UPSERT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_results_match_batch_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


def _land(src_folder, landing, table):
    shutil.copy(os.path.join(src_folder, f"{table}.parquet"), os.path.join(landing, f"{table}.parquet"))


def test_release_files_landing_across_a_restart(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="areapanel-landing-")
    clean_where = srel.StreamLocations(tempfile.mkdtemp(prefix="areapanel-sclean-"))
    panel_where = srel.StreamLocations(tempfile.mkdtemp(prefix="areapanel-spanel-"))
    tables = list(RELEASE_TABLES.values())
    _land(small_dir, landing, tables[0])
    srel.append_clean_rows(spark, landing, clean_where)
    srel.maintain_panel(spark, landing, panel_where)
    for t in tables[1:]:
        _land(small_dir, landing, t)
    srel.append_clean_rows(spark, landing, clean_where)
    srel.maintain_panel(spark, landing, panel_where)
    srel.append_clean_rows(spark, landing, clean_where)
    assert_same_rows(srel.read_stream_table(spark, clean_where), small_dir, srel.STREAM_RELEASE_ROWS_SQL)
    assert_same_rows(srel.read_stream_table(spark, panel_where, srel.PANEL_SCHEMA), small_dir,
                     srel.STREAM_PANEL_TOTALS_SQL)


REV_SCHEMA = srev.REVISIONS_SCHEMA


def _rev_rows():
    t = dt.datetime(2015, 3, 1)
    d = dt.timedelta
    # Made-up deliveries: (id, published, ingested, state, kind, value).
    return [
        (1, t, t + d(minutes=5), "A", "upsert", 1.0),
        (2, t + d(days=3), t + d(days=3, minutes=1), "A", "upsert", 2.0),
        (3, t + d(days=1), t + d(days=4), "B", "delete", None),      # 2 days behind: late
        (4, t + d(days=2, hours=1), t + d(days=4), "B", "upsert", 4.0),  # same arrival as 3: not late
        (3, t + d(days=1), t + d(days=4), "B", "delete", None),      # a repeat of 3
        (5, t + d(days=2, hours=23), t + d(days=5), " b", "upsert", 5.0),
    ]


def _write_feed(spark, folder, rows, name):
    df = spark.createDataFrame(
        [(i, p, g, s, "X", 2005, v, k, None) for i, p, g, s, k, v in rows], REV_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_watermark_is_exact_across_batches(spark):
    landing = tempfile.mkdtemp(prefix="areapanel-revland-")
    rows = _rev_rows()
    # The file stream matches file names, so land each part as one named file.
    for part, chunk in (("1", rows[:2]), ("2", rows[2:])):
        tmp = tempfile.mkdtemp(prefix="areapanel-revpart-")
        _write_feed(spark, tmp, chunk, "out")
        src = [f for f in os.listdir(os.path.join(tmp, "out")) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(tmp, "out", src), os.path.join(landing, f"ipc_revisions_{part}.parquet"))
    state = srev.RevisionStreamState(tempfile.mkdtemp(prefix="areapanel-revstate-"))
    srev.track_lateness(spark, landing, state)
    late = {r.revision_id: r.watermark for r in srev.read_late(spark, state).collect()}
    assert set(late) == {3}
    assert late[3] == dt.datetime(2015, 3, 3, 0, 0)
    counts = {(r.area_key, str(r.day)): (r.upserts, r.deletes)
              for r in srev.read_daily_counts(spark, state).collect()}
    assert counts == {("A", "2015-03-01"): (1, 0), ("A", "2015-03-04"): (1, 0),
                      ("B", "2015-03-03"): (2, 0)}


def test_stream_upsert_ignores_arrival_order(spark):
    from areapanel.operators import revisions as rev

    t = dt.datetime(2015, 6, 1)
    d = dt.timedelta
    # Made-up keyed table and feed: the second file carries an older revision of key (A, X).
    keyed = spark.createDataFrame([("A", "X", 2005, 10.0, "2001_2012"), ("A", "Y", 2005, 20.0, "2001_2012")],
                                  rev.KEYED_SCHEMA)
    first = [(1, t + d(days=5), t + d(days=5), "A", "X", 2005, 15.0, "upsert", None),
             (2, t, t, "A", "Y", 2005, None, "delete", None)]
    second = [(3, t + d(days=1), t + d(days=9), "A", "X", 2005, 99.0, "upsert", None),
              (1, t + d(days=5), t + d(days=5), "A", "X", 2005, 15.0, "upsert", None),
              (4, t, t + d(days=9), "B", "Z", 2006, 7.0, "upsert", None)]
    landing = tempfile.mkdtemp(prefix="areapanel-upland-")
    for i, chunk in enumerate((first, second), start=1):
        tmp = tempfile.mkdtemp(prefix="areapanel-uppart-")
        spark.createDataFrame(chunk, REV_SCHEMA).coalesce(1).write.parquet(f"{tmp}/out")
        src = [f for f in os.listdir(f"{tmp}/out") if f.endswith(".parquet")][0]
        shutil.copy(f"{tmp}/out/{src}", f"{landing}/ipc_revisions_{i}.parquet")
    state = srev.RevisionStreamState(tempfile.mkdtemp(prefix="areapanel-upstate-"))
    srev.maintain_revised_table(spark, landing, keyed, state)
    srev.maintain_revised_table(spark, landing, keyed, state)
    got = {(r.state, r.district, r.year): (r.total_ipc_crimes, r.revision_id)
           for r in srev.read_parquet(spark, state.table, rev.REVISED_SCHEMA).collect()}
    batch = {(r.state, r.district, r.year): (r.total_ipc_crimes, r.revision_id)
             for r in rev.apply_revisions(keyed, spark.createDataFrame(first + second, REV_SCHEMA)).collect()}
    assert got == batch == {("A", "X", 2005): (15.0, 1), ("B", "Z", 2006): (7.0, 4)}
