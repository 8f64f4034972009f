"""Level shifts, renamed subareas and reconciled forecasts against searches through all solutions."""

from __future__ import annotations

import math
import statistics
from itertools import combinations

import numpy as np
import pytest

from areapanel.operators.breakpoints import best_cuts, subarea_breakpoints
from areapanel.operators import reconcile
from areapanel.operators.reconcile import reconciled_forecasts
from areapanel.operators.renames import subarea_renames
from areapanel.plans import boundaries, subareas
from tests.oracle import duckdb_rows

ROWS = "area string, district string, year int, total_ipc_crimes double"


def cuts_by_search(z, penalty=0.05):
    """The best cuts of a series, trying all of them."""
    n = len(z)
    best = None
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            runs = [z[a:b] for a, b in zip((0, *cuts), (*cuts, n), strict=True)]
            if min(map(len, runs)) >= 3:
                cost = sum(sum((x - statistics.fmean(r)) ** 2 for x in r) for r in runs) + penalty * k
                if best is None or cost < best[0] - 1e-12:
                    best = (cost, cuts)
    return best[1]


def test_cuts_equal_a_search_through_all():
    rng = np.random.default_rng(4)
    for n in (6, 7, 9, 12, 14):
        z = rng.normal(0, 0.12, (40, n)) + rng.integers(0, 2, (40, n)).cumsum(axis=1) * 0.3
        z[0], z[1], z[2] = 5.0, np.arange(n) % 2, np.minimum(np.arange(n), np.arange(n)[::-1])
        got = best_cuts(z, 3, 0.05)
        assert [tuple(np.flatnonzero(row)) for row in got] == [cuts_by_search(list(row)) for row in z]


def test_breakpoints_of_odd_tables(spark, odd_dir):
    series = {}
    for r in boundaries.restated_subareas(spark, odd_dir).collect():
        if r.total_ipc_crimes > 0:
            series.setdefault((r.area, r.district), []).append((r.year, math.log(r.total_ipc_crimes)))
    want = {}
    for key, points in series.items():
        points.sort()
        if len(points) >= 6:
            growth = statistics.median((b[1] - a[1]) / (b[0] - a[0]) for a, b in zip(points, points[1:], strict=False))
            z = [y - growth * (x - 2001) for x, y in points]
            cuts = cuts_by_search(z)
            for a, at, b in zip((0, *cuts), cuts, (*cuts[1:], len(z)), strict=False):
                want[*key, points[at][0]] = (math.exp(statistics.fmean(z[at:b]) - statistics.fmean(z[a:at])), growth)
    got = {(r.area, r.district, r.year): (r.level_ratio, r.growth) for r in subareas.subarea_breakpoints(spark, odd_dir).collect()}
    assert got.keys() == want.keys() and len(want) > 0
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_doubled_level_is_one_shift(spark):
    figures = [(2001 + i, 100.0 * 1.1**i * (2 if i >= 5 else 1)) for i in range(10)] + [(2011, 0.0)]
    rows = [(a, "D", y, f * k) for a, k in (("A", 1), ("B", 7)) for y, f in figures]
    got = subarea_breakpoints(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.area, r.year) for r in got) == [("A", 2006), ("B", 2006)]
    assert all((r.level_ratio, r.growth) == pytest.approx((2, math.log(1.1))) for r in got)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def renames_by_search(rows, until):
    spans = {}
    for area, district, year in rows:
        first, last = spans.get((area, district), (year, year))
        spans[area, district] = min(first, year), max(last, year)
    gone = {k: last for k, (_, last) in spans.items() if last < until}
    pairs = sorted((edits(d, e) / max(len(d), len(e)), a, d, e) for (a, d), last in gone.items()
                   for (b, e), (first, _) in spans.items() if a == b and first == last + 1)
    out, taken = {}, set()
    for distance, a, d, e in pairs:
        if distance <= 0.5 and (a, d) not in out and (a, gone[a, d], e) not in taken:
            out[a, d] = (gone[a, d], e, 1 - distance)
            taken.add((a, gone[a, d], e))
    return {(*k, *out.get(k, (last, None, None))) for k, last in gone.items()}


def test_renames_take_the_most_similar_first(spark):
    # Made-up names: chains in which a better pair takes the name that another wanted, ties, and no match.
    old = ["NORTH", "NORTHE", "SOUTH", "AB", "AC", "ZZZZ", "ÉÉÉÉ", "KEPT"]
    new = ["NORTHEN", "NORTHEND", "SOUTHE", "AD", "AE", "QQQQQQQQQQ", "ÉÉÉE"]
    rows = [(a, d, y) for a in "PQ" for d in old for y in (2001, 2005)] + [(a, d, 2006) for a in "P" for d in [*new, "KEPT"]]
    rows += [("Q", "NORTHERN", 2007), ("Q", "SOUTHX", 2006), ("P", "LAST", 2014)]
    got = {tuple(r) for r in subarea_renames(spark.createDataFrame(rows, "area string, district string, year int"), 2014).collect()}
    assert got == renames_by_search(rows, 2014)
    assert subarea_renames(spark.createDataFrame([], "area string, district string, year int"), 2014).collect() == []


def test_renames_of_odd_tables(spark, odd_dir):
    rows = duckdb_rows(odd_dir, subareas.RELEASED_SUBAREAS_SQL)
    rows = [tuple(r) for r in rows.itertuples(index=False)]
    got = {tuple(r) for r in subareas.subarea_renames(spark, odd_dir).collect()}
    assert got == renames_by_search(rows, 2014)
    assert any(r[3] for r in got)


def test_forecasts_are_the_nearest_that_add_up(spark):
    rng = np.random.default_rng(8)
    names = [("A", "1"), ("A", "2"), ("A", "3"), ("B", "1"), ("C", "gone"), ("A", "gone")]
    rows = [(*n, y, float(rng.integers(0, 900))) for n in names for y in range(2001, 2015)] + [("B", "2", 2014, 0.0)]
    kept = [n for n in names if n[1] != "gone"] + [("B", "2"), ("B", "never reported")]
    got = reconciled_forecasts(spark.createDataFrame(rows, ROWS), spark.createDataFrame(kept, "area string, district string"), 2015, 2016)
    got = got.where("year = 2015").toPandas().sort_values(["level", "area", "district"], na_position="first").reset_index()
    assert got.level.tolist() == ["area"] * 2 + ["nation"] + ["subarea"] * 5
    parts = got[got.level == "subarea"]
    adds = np.array([(u.level == "nation") | ((parts.area == u.area) & ((u.level == "area") | (parts.district == u.district)))
                     for u in got.itertuples()], float)

    def mean(u):
        figures = {}
        for a, d, y, f in rows:
            if u.level == "nation" or (a == u.area and (u.level == "area" or d == u.district)):
                figures[y] = figures.get(y, 0) + f
        return max(1.0, statistics.fmean(figures.values()))

    weight = 1 / np.sqrt([mean(u) for u in got.itertuples()])
    best = np.linalg.lstsq(adds * weight[:, None], got.base.to_numpy() * weight, rcond=None)[0]
    assert np.allclose(got.forecast, adds @ best)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_written_forecasts_add_up(spark, request, which):
    got = subareas.reconciled_forecasts(spark, request.getfixturevalue(which)).toPandas()
    by_level = {level: rows for level, rows in got.groupby("level")}
    nation = by_level["nation"].set_index("year").forecast
    assert len(nation) == 6
    areas = by_level["area"].set_index(["area", "year"]).forecast.sort_index()
    assert np.allclose(by_level["subarea"].groupby(["area", "year"]).forecast.sum().sort_index(), areas)
    assert np.allclose(areas.groupby("year").sum(), nation.sort_index())


def test_forecasts_deal_out_rows_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(reconcile, "ROWS_PER_TASK", 10)
    rows = spark.range(300).selectExpr("'A' area", "concat('D', id % 100) district", "int(2001 + id % 3) year", "1D total_ipc_crimes")
    dealt = reconcile.dealt_by_subarea(rows).selectExpr("district", "spark_partition_id() part").distinct().collect()
    assert len(dealt) == 100
    assert len({row["part"] for row in dealt}) > 20
