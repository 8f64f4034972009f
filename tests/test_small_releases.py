"""Three small CSV releases with differing headers, written by the test, through every stage."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from areapanel.functions.format import format_count
from areapanel.functions.text import normalize_key
from areapanel.operators import hotspots, models, panel
from areapanel.operators.prepare import CSV_RELEASE_HEADERS, clean_rows
from areapanel.operators.report import summary_lines
from areapanel.sources.tables import gazetteer_table, scan_csv

# Made-up releases covering header variants, an extra column, a missing column,
# a null measure, a null area and a case variant of one area.
RELEASES = {
    "old.csv": "STATE/UT,DISTRICT,YEAR,TOTAL IPC CRIMES,EXTRA\n"
               "ALPHA,A1,2011,10,1\nALPHA,A2,2011,20,2\nBETA,B1,2011,,0\nBETA,B1,2012,40,3\n",
    "mid.csv": "YEAR,STATE/UT,TOTAL IPC CRIMES\n2013,ALPHA,50\n2013,GAMMA,5\n",
    "new.csv": "States/UTs,District,Year,Other IPC crimes,Total Cognizable IPC crimes\n"
               "Alpha,A1,2014,7,60\nBETA,B1,2014,9,100\n,X1,2014,0,15\n",
}


@pytest.fixture(scope="module")
def clean(spark):
    folder = tempfile.mkdtemp(prefix="areapanel-csv-")
    for name, text in RELEASES.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    frames = [scan_csv(spark, os.path.join(folder, n)) for n in RELEASES]
    return clean_rows(frames, CSV_RELEASE_HEADERS)


@pytest.fixture(scope="module")
def area_panel(clean):
    return panel.area_year_totals(clean)


def _totals(df, key="state", value="total_crimes"):
    return {r[key]: r[value] for r in df.collect()}


def test_clean_rows(clean):
    rows = clean.collect()
    assert len(rows) == 8
    assert sum(r.district is None for r in rows) == 2


def test_panel_and_totals(area_panel):
    assert area_panel.count() == 7
    assert area_panel.where("state = 'ALPHA' AND year = 2011").first().total_crimes == 30
    assert _totals(panel.area_totals(area_panel)) == {"BETA": 140, "ALPHA": 80, "Alpha": 60, None: 15, "GAMMA": 5}
    assert _totals(panel.yearly_totals(area_panel), "year") == {2011: 30, 2012: 40, 2013: 55, 2014: 175}
    stats = panel.overall_stats(area_panel).first()
    assert (stats.sum_total, stats.max_total, stats.min_total) == (300, 100, 5)
    assert stats.mean_total == pytest.approx(42.857143, abs=1e-6)


def test_ranking_drops_null_area(area_panel):
    top = panel.top_k_areas(panel.area_totals(area_panel), 10).collect()
    assert [r.state for r in top] == ["BETA", "ALPHA", "Alpha", "GAMMA"]
    assert [r.rank for r in top] == [1, 2, 3, 4]


def test_markers_scale_includes_unmapped_areas(spark, area_panel):
    gaz = gazetteer_table(spark, [("ALPHA", 10.0, 70.0), ("BETA", 20.0, 80.0)])
    totals = panel.area_totals(area_panel, keep_null_area=False)
    got = {r.state: r for r in hotspots.hotspot_markers(totals, gaz).collect()}
    assert set(got) == {"BETA", "ALPHA", "Alpha"}
    assert got["BETA"].intensity == 1.0
    assert got["ALPHA"].intensity == pytest.approx(0.555556, abs=1e-6)
    assert got["Alpha"].intensity == pytest.approx(0.407407, abs=1e-6)
    assert got["BETA"].radius == 20.0 and got["BETA"].color == "hsl(0, 100%, 50.00%)"
    assert got["Alpha"].popup == "ALPHA<br>Total Crimes: 60"


def test_scaling_and_trend(area_panel):
    scaled = _totals(models.standard_scale(panel.area_totals(area_panel)), value="scaled")
    want = {"BETA": 1.469809, "ALPHA": 0.367452, "Alpha": 0.0, None: -0.826767, "GAMMA": -1.010493}
    assert scaled == pytest.approx(want, abs=1e-6)
    line = models.pooled_ridge_line(panel.filter_year_range(area_panel))
    assert line.first().slope == pytest.approx(9.279853, abs=1e-6)
    fc = {r.year: r.prediction for r in models.forecast(line).collect()}
    assert fc[2015] == pytest.approx(61.416849, abs=1e-6)
    assert fc[2020] == pytest.approx(107.816115, abs=1e-6)


def test_report_lines(area_panel):
    lines = [r.line for r in summary_lines(area_panel).orderBy("line_no").collect()]
    assert lines[:4] == ["  Total Crimes (2011-2014): 300", "  Average Crimes per Record: 42",
                         "  Maximum Crimes in Single Year-State: 100", "  Minimum Crimes in Single Year-State: 5"]
    assert lines[4] == "  1. BETA: 140"
    assert lines[-1] == "  Year 2014: 175"


def test_edge_cases(spark):
    df = spark.createDataFrame([(1234567.7, "\t alpha \t"), (-2.9, "A")], "v double, name string")
    got = df.select(format_count("v").alias("f"), normalize_key("name").alias("k")).collect()
    assert [r.f for r in got] == ["1,234,567", "-2"]
    assert got[0].k == "ALPHA"
    tied = spark.createDataFrame([("B", 5.0), ("A", 5.0)], "state string, total_crimes double")
    gaz = gazetteer_table(spark, [("A", 0.0, 0.0), ("B", 1.0, 1.0)])
    markers = hotspots.hotspot_markers(tied, gaz).collect()
    assert {(m.intensity, m.radius) for m in markers} == {(0.0, 5.0)}
    assert [r.state for r in panel.top_k_areas(tied).collect()] == ["A", "B"]


def test_position_numbering_at_larger_size(spark):
    n = 200_000
    df = spark.range(n).select(((F.col("id") * 7919) % 1000).alias("k"), F.col("id"))
    numbered = panel.with_position(df, [F.col("k"), F.col("id")], "pos", partitions=7)
    bad = numbered.select(
        "pos", "k", "id",
        F.row_number().over(Window.orderBy("k", "id")).alias("want")
    ).where(F.col("pos") != F.col("want")).count()
    assert bad == 0
    assert numbered.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first() == (1, n, n)
