"""Density, neighbours, filled gaps, recovered totals and mergeable counts: against SQL and small worked cases."""

from __future__ import annotations

import math

import pytest

from areapanel.operators.completeness import completed_rows, fill_gaps, filled_panel
from areapanel.operators.spatial import density_grid, neighbour_correlation, with_heat
from areapanel.plans import maps, offences, subareas
from areapanel.session import fresh_dir
from areapanel.sources.sinks import read_parquet
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (maps.hotspot_density_grid, maps.HOTSPOT_DENSITY_GRID_SQL),
    (maps.neighbouring_area_correlation, maps.NEIGHBOURING_AREA_CORRELATION_SQL),
    (subareas.gap_filled_panel, subareas.GAP_FILLED_PANEL_SQL),
    (offences.recover_missing_totals, offences.RECOVER_MISSING_TOTALS_SQL),
    (offences.cross_source_check, offences.CROSS_SOURCE_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_counts_from_summaries_are_close(spark, request, which):
    folder = request.getfixturevalue(which)
    keys = ["state", "from_year", "to_year"]
    got = subareas.mergeable_subarea_counts(spark, folder).toPandas().set_index(keys).sort_index()
    want = duckdb_rows(folder, subareas.SUBAREA_COUNTS_SQL).set_index(keys).sort_index()
    assert got.index.equals(want.index) and (got.n_rows == want.n_rows).all()
    off = (got.approx_subareas / want.n_subareas - 1).abs()
    assert (off <= 0.05).mean() >= 0.95 and off.max() <= 0.15


def test_density_of_one_source(spark):
    markers = spark.createDataFrame([(10.0, 20.0, 3.0), (10.0, 20.0, 5.0)], "lat double, lon double, total double")
    grid = {(r.lat, r.lon): r for r in with_heat(density_grid(markers)).collect()}
    assert len(grid) == 13 * 13 and (7.0, 17.0) in grid and (13.0, 23.0) in grid
    assert grid[10.0, 20.0].density == pytest.approx(8) and grid[10.0, 20.0].heat == 1
    one_degree = 6371 * math.pi / 180
    assert grid[11.0, 20.0].density == pytest.approx(8 * math.exp(-one_degree**2 / (2 * 150**2)))
    assert density_grid(markers.where("false")).collect() == []


def test_neighbours_in_two_camps(spark):
    north = [(2001, f"N{i}", 50.0 + i, 0.0, 10.0) for i in range(5)]
    south = [(2001, f"S{i}", -50.0 - i, 0.0, 2.0) for i in range(5)]
    rows = north + south + [(2002, "N0", 50.0, 0.0, 1.0), (2003, "N0", 50.0, 0.0, 1.0), (2003, "S0", 0.0, 0.0, 1.0)]
    got = neighbour_correlation(spark.createDataFrame(rows, "year int, name string, lat double, lon double, x double"))
    result = {r.year: (r.n_areas, r.moran_i, r.expected) for r in got.collect()}
    assert result[2001] == (10, pytest.approx(1), pytest.approx(-1 / 9))
    assert result[2002] == (1, None, None) and result[2003] == (2, None, -1)


def test_gaps_between_reports_are_filled(spark):
    rows = [("A", "D", 2001, 10.0), ("A", "D", 2004, 40.0), ("A", "E", 2002, 1.0)]
    filled = fill_gaps(spark.createDataFrame(rows, "area string, district string, year int, total_ipc_crimes double"))
    got = {r.year: tuple(r)[2:] for r in filled_panel(filled).collect()}
    assert got == {2001: (10, 0, 10, 1, 0), 2002: (1, 20, 21, 1, 1), 2003: (0, 30, 30, 0, 1), 2004: (40, 0, 40, 1, 0)}


def test_totals_are_summed_only_from_whole_rows(spark, odd_dir):
    counts = ", ".join(f"{o} string" for o in offences.ops.OFFENCES)
    ones = ["1", " 2.0 "] + ["0"] * 13
    rows = [("S", "D", 2014, "7", *ones), ("S", "D", 2014, "NA", *ones), ("S", " ", 2014, None, *ones[1:], "-")]
    release = spark.createDataFrame(rows, f"state_ut string, district string, year int, total_ipc_crimes string, {counts}")
    got = [(r.district, r.total_ipc_crimes, r.origin) for r in completed_rows({"r": release}).collect()]
    assert got == [("D", 7, "reported"), ("D", 3, "summed"), (None, None, None)]
    out = fresh_dir(spark, "completed")
    kept = offences.recover_missing_totals(spark, odd_dir, out).count()
    n_rows = duckdb_rows(odd_dir, """SELECT (SELECT COUNT(*) FROM district_ipc_2001_2012) + (SELECT COUNT(*) FROM district_ipc_2013)
                                            + (SELECT COUNT(*) FROM district_ipc_2014) AS n""").n[0]
    left = read_parquet(spark, f"{out}/quarantine").count()
    assert left > 0 and kept + left == n_rows
