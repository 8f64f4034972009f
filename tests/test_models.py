"""Scaling, k-means and ridge trend: closed forms, laws and SQL agreement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areapanel.operators import models
from areapanel.plans import models as plans
from tests.oracle import assert_same_rows

SQL_CASES = [
    (plans.standardized_area_totals, plans.STANDARDIZED_AREA_TOTALS_SQL),
    (plans.trend_model, plans.TREND_MODEL_SQL),
    (plans.forecast_2015_2020, plans.FORECAST_2015_2020_SQL),
    (plans.history_and_forecast, plans.HISTORY_AND_FORECAST_SQL),
    (plans.forecast_backtest, plans.FORECAST_BACKTEST_SQL),
    (plans.per_area_forecast, plans.PER_AREA_FORECAST_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_model_queries_match_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


def _values(spark, values, name="total_crimes"):
    return spark.createDataFrame([(f"A{i}", float(v)) for i, v in enumerate(values)], f"state string, {name} double")


def test_standard_scale_small_cases(spark):
    got = [r.scaled for r in models.standard_scale(_values(spark, [1, 2, 3])).orderBy("state").collect()]
    assert got == pytest.approx([-1.0, 0.0, 1.0])
    assert [r.scaled for r in models.standard_scale(_values(spark, [4, 4])).collect()] == [0.0, 0.0]
    assert [r.scaled for r in models.standard_scale(_values(spark, [7])).collect()] == [0.0]


def test_ridge_closed_form_and_mllib_agree(spark):
    train = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, 2.0), (4, 6.0)], "year int, total_crimes double")
    line = models.pooled_ridge_line(train).first()
    assert line.slope == pytest.approx(1.206525, abs=1e-6)
    assert line.intercept == pytest.approx(-0.016314, abs=1e-6)
    fit = models.ridge_fit_mllib(train)
    assert fit.coefficients[0] == pytest.approx(line.slope, rel=1e-6)
    # MLlib was fitted on the year centred at 2000.
    assert fit.intercept - 2000 * fit.coefficients[0] == pytest.approx(line.intercept, abs=1e-5)


def test_ridge_constant_inputs_predict_the_mean(spark):
    flat = spark.createDataFrame([(2001, 5.0), (2002, 5.0)], "year int, total_crimes double")
    line = models.pooled_ridge_line(flat).first()
    assert (line.slope, line.intercept, line.n_train) == (0.0, 5.0, 2)
    one_year = spark.createDataFrame([("A", 2005, 9.0)], "k string, year int, total_crimes double")
    fc = models.forecast(models.ridge_lines(one_year, by=["k"]), 2015, 2016, by=["k"]).collect()
    assert [r.prediction for r in fc] == [9.0, 9.0]


def test_empty_training_set_fails(spark):
    empty = spark.createDataFrame([], "year int, total_crimes double")
    with pytest.raises(Exception, match="empty training set"):
        models.pooled_ridge_line(empty).collect()


def _check_kmeans_laws(rows, k_expected):
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r.cluster, []).append(r.scaled)
    assert sorted(by_cluster) == list(range(k_expected))
    means = {c: sum(v) / len(v) for c, v in by_cluster.items()}
    assert [means[c] for c in sorted(means)] == sorted(means.values())
    for r in rows:
        own = abs(r.scaled - means[r.cluster])
        assert all(own <= abs(r.scaled - m) + 1e-12 for m in means.values())
    ranges = sorted((min(v), max(v)) for v in by_cluster.values())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_kmeans_recovers_separated_groups(spark):
    rows = [(f"S{i}{j}", float(1000 * i + j)) for i in range(5) for j in range(3)]
    df = spark.createDataFrame(rows, "state string, scaled double")
    got = models.kmeans_clusters(df).collect()
    assert all(r.cluster == int(r.state[1]) for r in got)


def test_kmeans_fewer_points_than_k(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 3.0)], "state string, scaled double")
    got = models.kmeans_clusters(df).collect()
    _check_kmeans_laws(got, 3)
    assert len({r.cluster for r in got if r.scaled == 3.0}) == 1


def test_cluster_areas_laws_and_stability(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        a = plans.cluster_areas(spark, folder).collect()
        distinct = len({r.scaled for r in a})
        _check_kmeans_laws(a, min(5, distinct))
        b = plans.cluster_areas(spark, folder).collect()
        assert sorted((r.state or "", r.cluster) for r in a) == sorted((r.state or "", r.cluster) for r in b)


def test_clusters_do_not_depend_on_layout(spark, small_dir):
    scaled = plans.scaled_area_totals(plans.state_panel(spark, small_dir))
    one = models.kmeans_clusters(scaled.coalesce(1)).collect()
    many = models.kmeans_clusters(scaled.repartition(7)).collect()
    assert sorted((r.state or "", r.cluster) for r in one) == sorted((r.state or "", r.cluster) for r in many)


def test_cluster_profiles_laws(spark, small_dir):
    prof = plans.cluster_profiles(spark, small_dir).orderBy("cluster").collect()
    areas = plans.standardized_area_totals(spark, small_dir).count()
    assert sum(p.n_areas for p in prof) == areas
    assert [p.centre for p in prof] == sorted(p.centre for p in prof)
    assert all(a.max_total < b.min_total for a, b in zip(prof, prof[1:]))


def test_markers_with_clusters(spark, small_dir):
    got = plans.markers_with_clusters(spark, small_dir)
    assert got.columns == ["state", "area_key", "lat", "lon", "total", "intensity", "cluster"]
    rows = got.collect()
    assert rows and all(0.0 <= r.intensity <= 1.0 for r in rows)
    ordered = sorted(rows, key=lambda r: r.total)
    assert [r.cluster for r in ordered] == sorted(r.cluster for r in ordered)


def test_unseeded_clusters_have_labels(spark, small_dir):
    got = plans.cluster_areas_unseeded(spark, small_dir)
    assert got.where(F.col("cluster").isNull()).count() == 0
    assert got.select("cluster").distinct().count() <= 5


def test_mllib_scaler_agrees_with_sql_scaling(spark, small_dir):
    totals = plans.scaled_area_totals(plans.state_panel(spark, small_dir))
    ml = models.standard_scale_mllib(totals.drop("scaled"), out="ml")
    for r in totals.join(ml.select("state", "ml"), totals.state.eqNullSafe(ml.state)).collect():
        assert r.scaled == pytest.approx(r.ml, abs=1e-9)


def test_kmeans_fit_and_assign(spark):
    df = spark.createDataFrame([(f"s{i}", float(v)) for i, v in enumerate([0, 0.1, 5, 5.2, 9])],
                               "state string, scaled double")
    model = models.kmeans_fit(df, k=3)
    got = models.kmeans_assign(df, model, out="c").collect()
    groups = {}
    for r in got:
        groups.setdefault(r.c, set()).add(r.state)
    assert sorted(map(sorted, groups.values())) == [["s0", "s1"], ["s2", "s3"], ["s4"]]
