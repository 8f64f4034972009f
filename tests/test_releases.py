"""Release checks agree with SQL; approximate sizing stays within its error bounds."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from areapanel.operators.prepare import validation_summary
from areapanel.plans import releases as q
from areapanel.plans.panel import clean_row_count
from areapanel.plans.common import with_clean
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (q.release_header_mapping, q.RELEASE_HEADER_MAPPING_SQL),
    (q.releases_canonical_union, q.RELEASES_CANONICAL_UNION_SQL),
    (q.rejected_release_rows, q.REJECTED_RELEASE_ROWS_SQL),
    (q.release_validation_summary, q.RELEASE_VALIDATION_SUMMARY_SQL),
    (q.overlapping_release_keys, q.OVERLAPPING_RELEASE_KEYS_SQL),
    (q.subarea_year_gaps, q.SUBAREA_YEAR_GAPS_SQL),
    (q.area_drift_2014, q.AREA_DRIFT_2014_SQL),
    (q.release_quarantine_by_reason, q.RELEASE_QUARANTINE_BY_REASON_SQL),
    (q.offence_sum_mismatches, q.OFFENCE_SUM_MISMATCHES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_release_queries_match_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


def test_rejected_and_kept_account_for_every_row(spark, odd_dir):
    summary = q.release_validation_summary(spark, odd_dir).collect()
    assert all(r.rows_kept + r.rows_missing + r.rows_not_numeric == r.rows_read for r in summary)
    kept = clean_row_count(spark, odd_dir).first().n
    rejected = q.rejected_release_rows(spark, odd_dir).count()
    assert kept + rejected == sum(r.rows_read for r in summary)


def test_approx_subarea_counts_within_bounds(spark, mid_dir):
    got = {r.state: r for r in q.approx_subarea_count_per_area(spark, mid_dir).collect()}
    exact = duckdb_rows(mid_dir, with_clean(
        "SELECT state, COUNT(DISTINCT district) AS n, COUNT(*) AS rows FROM clean "
        "WHERE state IS NOT NULL GROUP BY state"))
    errs = []
    for rec in exact.itertuples():
        g = got[rec.state]
        assert g.n_rows == rec.rows
        errs.append(abs(g.approx_subareas - rec.n) / rec.n)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_rank_within_one_percent(spark, mid_dir):
    got = q.approx_total_quantiles(spark, mid_dir)
    clean = q.clean_table(spark, mid_dir).where(F.col("state").isNotNull())
    joined = clean.join(got, "state").groupBy("state", "p50", "p90", "n_rows").agg(
        F.count(F.when(F.col("total_ipc_crimes") <= F.col("p50"), 1)).alias("le50"),
        F.count(F.when(F.col("total_ipc_crimes") < F.col("p50"), 1)).alias("lt50"),
        F.count(F.when(F.col("total_ipc_crimes") <= F.col("p90"), 1)).alias("le90"),
        F.count(F.when(F.col("total_ipc_crimes") < F.col("p90"), 1)).alias("lt90"),
        F.count(F.lit(1)).alias("n")).collect()
    for r in joined:
        assert r.n == r.n_rows
        slack = 0.01 * r.n + 1
        assert r.lt50 - slack <= 0.5 * r.n <= r.le50 + slack
        assert r.lt90 - slack <= 0.9 * r.n <= r.le90 + slack


def test_repeats_are_counted_without_holding_whole_rows(spark):
    # Made-up rows that differ only in where a value stands; one of them is repeated.
    rows = [("A", None, 2013, 5, None), ("A", None, 2013, None, 5), (None, "A", 2013, 5, None), ("A", None, 2013, 5, None)]
    df = spark.createDataFrame(rows, "state_ut string, district string, year int, murder int, total_ipc_crimes int")
    summary = validation_summary({"2013": df})
    assert summary.first().asDict() == {
        "release": "2013", "rows_read": 4, "rows_kept": 1, "rows_missing": 3, "rows_not_numeric": 0,
        "null_state": 1, "null_district": 3, "null_year": 0, "repeated_rows": 1}
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        summary.explain("simple")
    assert not [line for line in out.getvalue().splitlines() if "HashAggregate(keys=[" in line and "murder" in line.split("]")[0]]
