"""Stage jobs: each writes its table, reads the previous one, and re-runs replace outputs."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from areapanel.operators.prepare import clean_rows
from areapanel.plans import jobs
from areapanel.plans.common import with_clean
from areapanel.plans.models import FORECAST_2015_2020_SQL
from areapanel.plans.panel import STATE_YEAR_PANEL_SQL
from areapanel.plans.report import PRESENT_SUMMARY_REPORT_SQL
from areapanel.sources.tables import read_releases
from tests.oracle import assert_same_rows, duckdb_rows

CLEAN_SQL = with_clean("SELECT state, district, year, total_ipc_crimes FROM clean")


def _root():
    return tempfile.mkdtemp(prefix="areapanel-jobs-")


def test_prepare_releases_writes_clean_table(spark, odd_dir):
    assert_same_rows(jobs.prepare_releases(spark, odd_dir), odd_dir, CLEAN_SQL)


def test_analyse_writes_panel_clusters_and_forecast(spark, small_dir):
    root = _root()
    panel = jobs.analyse_clean_table(spark, small_dir, root)
    assert_same_rows(panel, small_dir, STATE_YEAR_PANEL_SQL)
    outputs = jobs.StageOutputs(root)
    assert_same_rows(jobs.read_forecast(spark, outputs), small_dir, FORECAST_2015_2020_SQL)
    clusters = jobs.read_clusters(spark, outputs)
    assert clusters.count() == panel.select("state").distinct().count()
    assert clusters.select("cluster").distinct().count() == 5


def test_run_all_stages_is_rerunnable(spark, small_dir):
    root = _root()
    first = jobs.run_all_stages(spark, small_dir, root)
    assert_same_rows(first, small_dir, PRESENT_SUMMARY_REPORT_SQL)
    files_before = sorted(os.path.relpath(p, root) for p in glob.glob(f"{root}/*/*") if "part-" not in p)
    again = jobs.run_all_stages(spark, small_dir, root)
    assert_same_rows(again, small_dir, PRESENT_SUMMARY_REPORT_SQL)
    files_after = sorted(os.path.relpath(p, root) for p in glob.glob(f"{root}/*/*") if "part-" not in p)
    # The outputs replaced here are this process's own, so no copies are left.
    assert files_before == files_after
    outputs = jobs.StageOutputs(root)
    assert jobs.read_clean_table(spark, outputs.clean).count() == duckdb_rows(
        small_dir, with_clean("SELECT COUNT(*) AS n FROM clean")).n[0]
    text = [r.value for r in spark.read.text(outputs.report_text).collect()]
    want = duckdb_rows(small_dir, PRESENT_SUMMARY_REPORT_SQL).line.tolist()
    assert text == want
    assert len(glob.glob(f"{outputs.report_text}/part-*")) == 1
    markers = jobs.read_markers(spark, outputs).collect()
    assert markers and all(5.0 <= m.radius <= 20.0 for m in markers)


def test_write_clean_by_year_replaces_only_touched_years(spark, small_dir):
    root = _root() + "/by_year"
    got = jobs.clean_by_year(spark, small_dir, root)
    assert_same_rows(got, small_dir, CLEAN_SQL)
    for path in glob.glob(f"{root}/year=*"):
        year = path.rsplit("=", 1)[1]
        df = spark.read.parquet(path)
        if year == "__HIVE_DEFAULT_PARTITION__":
            continue
        assert df.count() > 0
    stamps = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/year=*/*.parquet")}
    newest = clean_rows([read_releases(spark, small_dir)["2014"]])
    jobs.write_clean_by_year(newest, root)
    for p, t in stamps.items():
        if "year=2014" not in p:
            assert os.path.exists(p) and os.path.getmtime(p) == t
    back = jobs.read_clean_by_year(spark, root)
    assert back.where("year = 2014").count() == newest.where("year = 2014").count()


def test_incremental_refresh_equals_full_panel(spark, odd_dir):
    assert_same_rows(jobs.incremental_panel_refresh(spark, odd_dir), odd_dir, STATE_YEAR_PANEL_SQL)


def test_header_collision_fails(spark):
    from areapanel.operators.prepare import HeaderCollisionError, conform_release
    import pytest
    df = spark.createDataFrame([("A", "B", "x", 2014, 1)], "state_ut string, states_uts string, district string, year int, total_ipc_crimes int")
    with pytest.raises(HeaderCollisionError):
        conform_release(df)


def test_strict_measure_raises(spark):
    from areapanel.operators.prepare import conform_release
    import pytest
    df = spark.createDataFrame([("A", "d", 2014, "n/a")], "states_uts string, district string, year int, total_cognizable_ipc_crimes string")
    assert conform_release(df).where(F.col("total_ipc_crimes").isNull()).count() == 1
    with pytest.raises(Exception, match="not numeric"):
        conform_release(df, strict=True).collect()


def test_command_line_stages(spark, small_dir):
    from areapanel.__main__ import main

    root = _root()
    assert main(["prepare", "--tables", small_dir, "--out", root]) == 0
    assert main(["analyse", "--out", root]) == 0
    assert main(["present", "--tables", small_dir, "--out", root]) == 0
    outputs = jobs.StageOutputs(root)
    assert_same_rows(jobs.stage_tables(spark, outputs)["report"], small_dir, PRESENT_SUMMARY_REPORT_SQL)


def test_command_line_all_stages(spark, small_dir):
    from areapanel.__main__ import main

    root = _root()
    assert main(["all", "--tables", small_dir, "--out", root]) == 0
    outputs = jobs.StageOutputs(root)
    assert_same_rows(jobs.stage_tables(spark, outputs)["report"], small_dir, PRESENT_SUMMARY_REPORT_SQL)
    assert len(glob.glob(f"{outputs.report_text}/part-*")) == 1


def test_refresh_recomputes_only_touched_years_and_can_be_repeated(spark):
    root = _root()
    clean = "state string, district string, year int, total_ipc_crimes double, release string"
    old = [("A", "x", 2012, 1.0, "old"), ("A", "x", 2013, 2.0, "old"), ("A", "y", None, 4.0, "old")]
    jobs.store_release_years(spark.createDataFrame(old, clean), f"{root}/clean")
    # A figure that the rows don't give shows that its year isn't computed again.
    stored = [("A", 2012, 99.0), ("A", 2013, 2.0), ("A", None, 4.0)]
    jobs.sink_parquet_by(spark.createDataFrame(stored, jobs.PANEL_SCHEMA), f"{root}/panel", "year")
    new = spark.createDataFrame([("A", "z", 2013, 5.0, "new"), ("B", "z", None, 1.0, "new")], clean)
    for _ in range(2):
        jobs.refresh_panel_years(f"{root}/panel", f"{root}/clean", new)
        panel = jobs.read_parquet(spark, f"{root}/panel", jobs.PANEL_SCHEMA).select("state", "year", "total_crimes")
        assert {tuple(r) for r in panel.collect()} == {("A", 2012, 99.0), ("A", 2013, 7.0), ("A", None, 4.0), ("B", None, 1.0)}
