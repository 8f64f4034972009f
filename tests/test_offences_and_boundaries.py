"""Offence mixes, restated areas, surges, vintages and CSV releases, against SQL and small worked cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from areapanel.operators import boundaries as ops
from areapanel.operators.offences import offence_cube
from areapanel.operators.prepare import CSV_RELEASE_HEADERS, HeaderCollisionError, normalize_columns
from areapanel.operators.revisions import monthly_vintages
from areapanel.plans import boundaries, jobs, offences, revisions
from areapanel.session import fresh_dir
from areapanel.sources.tables import scan_csv_text
from tests.oracle import assert_same_rows

CASES = [
    (offences.offence_panel, offences.OFFENCE_PANEL_SQL),
    (offences.offence_cube, offences.OFFENCE_CUBE_SQL),
    (boundaries.panel_on_2014_areas, boundaries.PANEL_ON_2014_AREAS_SQL),
    (boundaries.subarea_surges, boundaries.SUBAREA_SURGES_SQL),
    (revisions.yearly_total_vintages, revisions.YEARLY_TOTAL_VINTAGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_subareas_lie_nearest_their_own_cluster(spark, request, which):
    folder = request.getfixturevalue(which)
    from areapanel.operators.offences import OFFENCES, offence_mixes, subarea_offences
    from areapanel.sources.tables import read_releases

    keys = ["area_key", "district_key"]
    found = offences.cluster_subareas_by_offence_mix(spark, folder).toPandas()
    both = offence_mixes(subarea_offences(read_releases(spark, folder))).toPandas().merge(found, on=keys)
    assert len(both) == len(found) > 0
    shares = both[list(OFFENCES)].to_numpy()
    assert np.allclose(shares.sum(axis=1), 1)
    scaled = (shares - shares.mean(axis=0)) / np.where(np.ptp(shares, axis=0) > 0, shares.std(axis=0, ddof=1), 1)
    label = both.cluster.to_numpy()
    assert sorted(set(label)) == list(range(5))
    centres = np.stack([scaled[label == c].mean(axis=0) for c in range(5)])
    nearest = ((scaled[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == label).mean() >= 0.95


def test_cube_tells_subtotals_from_missing_keys(spark):
    cells = [("A", 2001, "theft", 2.0), ("A", 2001, "theft", 1.0), (None, 2001, "theft", 4.0), ("A", None, "arson", 8.0)]
    cube = offence_cube(spark.createDataFrame(cells, "area_key string, year int, offence string, cases double")).collect()
    got = {(r.area_key, r.all_areas, r.year, r.all_years, r.offence): (r.cases, r.n_cells) for r in cube}
    assert len(got) == len(cube) == 3 + (3 + 3 + 2) + (2 + 2 + 2) + 1
    assert got[None, False, None, True, None] == (4.0, 1)
    assert got[None, True, None, False, None] == (8.0, 1)
    assert got["A", False, None, True, None] == (11.0, 3)
    assert got[None, True, None, True, None] == (15.0, 4)


def test_only_unambiguous_subareas_move(spark):
    keyed = spark.createDataFrame(
        [("OLD", "A", 2012, 5.0), ("OLD", "A", 2014, 6.0), ("OLD", "B", 2012, 7.0), ("ELSE", "B", 2012, 1.0),
         ("OLD", "GONE", 2012, 2.0)], "state string, district string, year int, total_ipc_crimes double")
    roster = spark.createDataFrame([("NEW", "A"), ("NEW", "A"), ("NEW", "B"), (None, "GONE")],
                                   "state string, district string")
    moved = {(r.area, r.district, r.year) for r in ops.restate_areas(keyed, roster, 2014).collect() if r.moved}
    assert moved == {("NEW", "A", 2012)}


def test_flat_history_has_no_score(spark):
    rows = [("S", "D", y, 4.0, False) for y in range(2009, 2014)] + [("S", "D", 2014, 9.0, False)]
    got = ops.surges(spark.createDataFrame(rows, boundaries.RESTATED_SCHEMA)).first()
    assert (got.actual, got.expected, got.n_train, got.spread, got.score) == (9.0, 4.0, 5, 0.0, None)


def test_vintages_show_each_months_knowledge(spark):
    keyed = spark.createDataFrame([("S", "D", 2010, 10.0), ("S", "E", 2010, 1.0)],
                                  "state string, district string, year int, total_ipc_crimes double")
    utc = dt.timezone.utc
    feed = [(1, dt.datetime(2020, 1, 5, tzinfo=utc), dt.datetime(2020, 1, 31, 23, tzinfo=utc), "S", "D", 2010, 20.0, "upsert"),
            # Published earlier than revision 1 but delivered later: changes nothing.
            (2, dt.datetime(2020, 1, 1, tzinfo=utc), dt.datetime(2020, 2, 9, tzinfo=utc), "S", "D", 2010, 99.0, "upsert"),
            (3, dt.datetime(2020, 3, 1, tzinfo=utc), dt.datetime(2020, 3, 1, tzinfo=utc), "S", "E", 2010, None, "delete")]
    schema = ("revision_id long, published_at timestamp, ingested_at timestamp, state string, district string, year int, "
              "total_ipc_crimes double, change_kind string")
    got = monthly_vintages(keyed, spark.createDataFrame(feed, schema)).orderBy("month").collect()
    assert [(r.month.month, r.total_crimes, r.n_subareas, r.n_revised) for r in got] == [
        (1, 21.0, 2, 1), (2, 21.0, 2, 1), (3, 20.0, 1, 1)]
    assert monthly_vintages(keyed, spark.createDataFrame([], schema)).count() == 0


def test_csv_releases_keep_names(spark):
    root = fresh_dir(spark, "csv-test")
    # Made-up names with commas, quotes, backslashes and line breaks.
    names = ['A, "B"', "back\\slash\\", "two\nlines", "two\r\nlines", "NULL", "NA", "\\\"x"]

    def put(table, part, header, rows):
        lines = [header] + ['"' + '","'.join(str(v).replace('"', '""') for v in r) + '"' for r in rows]
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}.csv/part-{part}.csv")
        out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(("\n".join(lines) + "\n").encode()))
        out.close()

    older = "STATE/UT,DISTRICT,YEAR,TOTAL IPC CRIMES"
    put("district_ipc_2001_2012", 0, older, [(" S\n", n, 2001, i) for i, n in enumerate(names)])
    put("district_ipc_2001_2012", 1, older, [("S", "second file", 2002, 7), ("", "no total", 2002, "NA")])
    put("district_ipc_2013", 0, "YEAR,DISTRICT,STATE/UT,TOTAL IPC CRIMES", [(2013, "D", "", 8)])
    put("district_ipc_2014", 0, "States/UTs,District,Year,Total Cognizable IPC crimes", [("S", "D", 2014, " 9.5 ")])
    want = {("S", n, 2001, float(i)) for i, n in enumerate(names)} | {
        ("S", "second file", 2002, 7.0), (None, "D", 2013, 8.0), ("S", "D", 2014, 9.5)}
    for _ in range(2):
        assert {tuple(r) for r in jobs.prepare_csv_job(spark, root, f"{root}/clean").collect()} == want

    put("two_names", 0, "STATE/UT,DISTRICT,District,YEAR", [("S", "D", "D", 2001)])
    with pytest.raises(HeaderCollisionError):
        normalize_columns(scan_csv_text(spark, f"{root}/two_names.csv"), CSV_RELEASE_HEADERS)
    put("swapped", 0, "YEAR,DISTRICT", [(2001, "D")])
    put("swapped", 1, "DISTRICT,YEAR", [("D", 2001)])
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv_text(spark, f"{root}/swapped.csv").collect()
