"""Panel, totals and ordering queries agree with their SQL statements."""

from __future__ import annotations

import pytest

from areapanel.plans import maps, panel, report
from tests.oracle import assert_same_rows

CASES = [
    (panel.state_year_panel, panel.STATE_YEAR_PANEL_SQL, False),
    (panel.area_totals, panel.AREA_TOTALS_SQL_QUERY, False),
    (panel.yearly_totals, panel.YEARLY_TOTALS_SQL, True),
    (panel.area_total_extrema, panel.AREA_TOTAL_EXTREMA_SQL, False),
    (panel.overall_stats, panel.OVERALL_STATS_SQL, False),
    (panel.clean_row_count, panel.CLEAN_ROW_COUNT_SQL, False),
    (panel.top_areas_ranked, panel.TOP_AREAS_RANKED_SQL, False),
    (panel.areas_by_total, panel.AREAS_BY_TOTAL_SQL, False),
    (panel.panel_sorted, panel.PANEL_SORTED_SQL, False),
    (panel.preview_rows, panel.PREVIEW_ROWS_SQL, False),
    (panel.training_panel_rows, panel.TRAINING_PANEL_ROWS_SQL, False),
    (panel.area_key_normalization, panel.AREA_KEY_NORMALIZATION_SQL, False),
    (panel.normalized_area_panel, panel.NORMALIZED_AREA_PANEL_SQL, False),
    (maps.gazetteer_matches, maps.GAZETTEER_MATCHES_SQL, False),
    (maps.unmatched_areas, maps.UNMATCHED_AREAS_SQL, False),
    (maps.present_hotspots, maps.PRESENT_HOTSPOTS_SQL, False),
    (maps.markers_normalized_areas, maps.MARKERS_NORMALIZED_AREAS_SQL, False),
    (report.present_summary_report, report.PRESENT_SUMMARY_REPORT_SQL, False),
    (panel.panel_year_over_year, panel.PANEL_YEAR_OVER_YEAR_SQL, False),
    (panel.area_alias_panel, panel.AREA_ALIAS_PANEL_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql, ordered)


def test_report_and_markers_are_written(spark, small_dir):
    import glob
    import tempfile

    from tests.oracle import duckdb_rows

    root = tempfile.mkdtemp(prefix="areapanel-present-")
    lines = report.present_summary_report(spark, small_dir, f"{root}/report")
    text_files = glob.glob(f"{root}/report/text/part-*")
    assert len(text_files) == 1
    with open(text_files[0]) as f:
        assert f.read().splitlines() == duckdb_rows(small_dir, report.PRESENT_SUMMARY_REPORT_SQL).line.tolist()
    assert lines.count() == len(duckdb_rows(small_dir, report.PRESENT_SUMMARY_REPORT_SQL))
    markers = maps.present_hotspots(spark, small_dir, f"{root}/markers")
    assert spark.read.parquet(f"{root}/markers").count() == markers.count() > 0


def test_spacing_aliases_fold_island_spellings(spark):
    from areapanel.operators.aliases import alias_folded_panel, spacing_aliases

    # Made-up rows with two spellings of one area and one unrelated area.
    clean = spark.createDataFrame(
        [("T & F Isles", "d1", 2014, 3.0), ("T&F ISLES", "d2", 2013, 4.0), ("Alpha", "d3", 2013, 1.0)],
        "state string, district string, year int, total_ipc_crimes double")
    al = {r.alias: r.canonical for r in spacing_aliases(clean).collect()}
    assert al == {"T&F ISLES": "T & F ISLES"}
    got = {(r.area_key, r.year): (r.total_crimes, r.n_spellings) for r in alias_folded_panel(clean, spacing_aliases(clean)).collect()}
    assert got == {("T & F ISLES", 2014): (3.0, 1), ("T & F ISLES", 2013): (4.0, 1), ("ALPHA", 2013): (1.0, 1)}


def test_totals_reconcile_on_odd_tables(spark, odd_dir):
    from pyspark.sql import functions as F

    from areapanel.operators import panel as ops
    from areapanel.plans.common import clean_table

    clean = clean_table(spark, odd_dir)
    p = ops.area_year_totals(clean)
    whole = clean.agg(F.sum("total_ipc_crimes")).first()[0]
    assert p.agg(F.sum("total_crimes")).first()[0] == whole
    assert ops.area_totals(p).agg(F.sum("total_crimes")).first()[0] == whole
    null_year = p.where(F.col("year").isNull()).agg(F.sum("total_crimes")).first()[0] or 0.0
    assert ops.yearly_totals(p).agg(F.sum("total_crimes")).first()[0] + null_year == whole
    markers = maps.hotspot_table(spark, odd_dir).collect()
    assert markers and all(0.0 <= m.intensity <= 1.0 and 5.0 <= m.radius <= 20.0 for m in markers)
