"""Physical-plan checks: the plans Spark picks are the ones the operators are designed for."""

from __future__ import annotations

import contextlib
import io

import pytest

from areapanel.plans import maps, models, panel, places, releases, revisions


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _plan(df) -> str:
    return _explain(df, "simple")


def _formatted(df) -> str:
    return _explain(df, "formatted")


QUERIES = [
    panel.state_year_panel, panel.area_totals, panel.top_areas_ranked, panel.normalized_area_panel,
    maps.hotspot_table, models.standardized_area_totals, models.trend_model, models.per_area_forecast,
    places.place_2014_long, places.subtotal_reconciliation, releases.overlapping_release_keys,
    releases.release_validation_summary, revisions.upserted_releases, revisions.revised_table,
    panel.yearly_totals,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udf(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    text = _formatted(panel.state_year_panel(spark, small_dir))
    assert "PushedFilters: [IsNotNull(total_ipc_crimes)]" in text
    assert "ReadSchema: struct<state_ut:string,year:int,total_ipc_crimes:int>" in text


def test_panel_aggregates_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(panel.state_year_panel(spark, small_dir))
    assert "partial_sum" in plan


def test_gazetteer_join_broadcasts(spark, small_dir):
    plan = _plan(maps.hotspot_table(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_uses_a_bounded_sort(spark, small_dir):
    plan = _plan(panel.top_areas_ranked(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_whole_table_merges_use_hash_aggregation(spark, small_dir):
    for df in (revisions.upserted_releases(spark, small_dir), revisions.revised_table(spark, small_dir)):
        plan = _plan(df)
        assert "HashAggregate" in plan
    assert "SortAggregate" not in _plan(revisions.upserted_releases(spark, small_dir))


def test_skewed_area_is_combined_per_task(spark):
    # Made-up rows where one area holds a third of all rows.
    from pyspark.sql import functions as F
    from areapanel.operators.panel import area_year_totals
    rows = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("A"), (F.col("id") % 50).cast("string")))
        .alias("state"), (2001 + F.col("id") % 14).cast("int").alias("year"),
        F.lit(1.0).alias("total_ipc_crimes"))
    got = area_year_totals(rows.repartition(16))
    assert "partial_sum" in _plan(got)
    assert got.where("state = 'HOT'").agg(F.sum("total_crimes")).first()[0] == 10000
