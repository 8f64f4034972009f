"""Model queries: scaled area totals, k-means clusters and the ridge trend.

The clustering input is one row per area, so it is checkpointed to the
shared checkpoint folder before the iterative fit: each k-means pass then
reads a few rows instead of recomputing the clean table, and a lost
executor costs no recomputation from the releases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.operators import hotspots, models
from areapanel.operators import panel as ops
from areapanel.plans.common import PANEL_SQL, clean_table, sql_key, state_panel, with_clean
from areapanel.plans.maps import gazetteer
from areapanel.session import fresh_dir, materialize
from areapanel.sources.sinks import read_parquet, sink_parquet

CLUSTERED_SCHEMA = "state string, total_crimes double, scaled double, cluster int"
FORECAST_SCHEMA = "year int, prediction double"


def scaled_area_totals(panel: DataFrame) -> DataFrame:
    """``(state, total_crimes, scaled)``: one row per raw state, null included."""
    return models.standard_scale(ops.area_totals(panel))


def standardized_area_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score of each area's all-years total, with the sample standard deviation."""
    return scaled_area_totals(state_panel(spark, folder))


STANDARDIZED_AREA_TOTALS_SQL = with_clean(
    """SELECT state, total_crimes,
       CASE WHEN (SELECT stddev_samp(total_crimes) FROM t) IS NULL
              OR (SELECT stddev_samp(total_crimes) FROM t) = 0 THEN 0.0
            ELSE (total_crimes - (SELECT avg(total_crimes) FROM t)) / (SELECT stddev_samp(total_crimes) FROM t)
       END AS scaled
FROM t""",
    PANEL_SQL, "t AS (SELECT state, SUM(total_crimes) AS total_crimes FROM panel GROUP BY state)")


def clustered_areas(panel: DataFrame) -> DataFrame:
    """Five k-means clusters of the scaled area totals, numbered by ascending centre."""
    scaled = materialize(scaled_area_totals(panel))
    return models.kmeans_clusters(scaled).select("state", "total_crimes", "scaled", "cluster")


def cluster_areas(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cluster areas on the scaled total, write the clustered table and return it as written."""
    out = out or fresh_dir(spark, "clustered_areas")
    sink_parquet(clustered_areas(state_panel(spark, folder)), out)
    return read_parquet(spark, out, CLUSTERED_SCHEMA)


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster of one clustering run: size, total range and centre."""
    return models.cluster_profiles(cluster_areas(spark, folder))


def cluster_areas_unseeded(spark: SparkSession, folder: str) -> DataFrame:
    """k-means with MLlib's defaults (no seed, 20 iterations), labels left as the fit returns them."""
    totals = materialize(ops.area_totals(state_panel(spark, folder)))
    return models.kmeans_default_labels(totals).select("state", "total_crimes", "scaled", "cluster")


def markers_with_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspot markers carrying their area's cluster, for colouring the map by cluster."""
    panel = materialize(state_panel(spark, folder))
    clusters = clustered_areas(panel).select("state", "cluster")
    markers = hotspots.hotspot_markers(ops.area_totals(panel, keep_null_area=False), gazetteer(spark, folder))
    return markers.join(clusters, "state").select(
        "state", "area_key", "lat", "lon", "total", "intensity", "cluster")


def training_rows(panel: DataFrame, first: int = 2001, last: int = 2014) -> DataFrame:
    return ops.filter_year_range(panel, first, last)


def trend_model(spark: SparkSession, folder: str) -> DataFrame:
    """One pooled ridge line of area-year total against year over 2001-2014 (the mean area's trend)."""
    return models.pooled_ridge_line(training_rows(state_panel(spark, folder)))


_TREND_CTE = """
tr AS (SELECT CAST(year AS DOUBLE) AS x, total_crimes AS y FROM panel WHERE year BETWEEN {first} AND {last}),
line AS (SELECT CASE WHEN var_pop(x) = 0 OR stddev_pop(y) = 0 THEN 0.0
                     ELSE covar_pop(x, y) / (var_pop(x) * (1 + 0.3 / stddev_pop(y))) END AS slope,
                avg(x) AS mx, avg(y) AS my, CAST(COUNT(*) AS BIGINT) AS n_train FROM tr)"""

TREND_MODEL_SQL = with_clean(
    "SELECT slope, my - slope * mx AS intercept, n_train FROM line",
    PANEL_SQL, _TREND_CTE.format(first=2001, last=2014))


def forecast_table(panel: DataFrame, first: int = 2015, last: int = 2020) -> DataFrame:
    """``(year, prediction)`` of the pooled trend for each year ``first..last``."""
    line = models.pooled_ridge_line(training_rows(panel))
    return models.forecast(line, first, last).select("year", "prediction")


def forecast_2015_2020(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Predict the pooled trend for 2015-2020, write the forecast table and return it as written."""
    out = out or fresh_dir(spark, "forecast_2015_2020")
    sink_parquet(forecast_table(state_panel(spark, folder)), out)
    return read_parquet(spark, out, FORECAST_SCHEMA)


FORECAST_2015_2020_SQL = with_clean(
    "SELECT CAST(year AS INTEGER) AS year, (my - slope * mx) + slope * year AS prediction "
    "FROM (SELECT unnest(range(2015, 2021)) AS year, slope, mx, my FROM line)",
    PANEL_SQL, _TREND_CTE.format(first=2001, last=2014))


def history_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows as (state, year, actual, predicted = actual) plus the six forecast rows."""
    panel = materialize(state_panel(spark, folder))
    return models.actual_and_predicted(panel, forecast_table(panel))


HISTORY_AND_FORECAST_SQL = with_clean(
    """SELECT state, year, total_crimes AS actual, total_crimes AS predicted FROM panel
UNION ALL
SELECT CAST(NULL AS VARCHAR), CAST(year AS INTEGER), CAST(NULL AS DOUBLE), (my - slope * mx) + slope * year
FROM (SELECT unnest(range(2015, 2021)) AS year, slope, mx, my FROM line)""",
    PANEL_SQL, _TREND_CTE.format(first=2001, last=2014))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Score the pooled trend fitted on 2001-2012 against the 2013 and 2014 panel rows."""
    panel = state_panel(spark, folder)
    panel = materialize(panel)
    line = materialize(models.pooled_ridge_line(training_rows(panel, 2001, 2012)))
    slope = line.select("slope").scalar()
    intercept = line.select("intercept").scalar()
    scored = panel.where(F.col("state").isNotNull() & F.col("year").isin(2013, 2014)).select(
        "year", (intercept + slope * F.col("year") - F.col("total_crimes")).alias("error"))
    return scored.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("bias"))


FORECAST_BACKTEST_SQL = with_clean(
    """SELECT year, CAST(COUNT(*) AS BIGINT) AS n, sqrt(avg(power(error, 2))) AS rmse,
       avg(abs(error)) AS mae, avg(error) AS bias
FROM (SELECT year, ((SELECT my - slope * mx FROM line) + (SELECT slope FROM line) * year) - total_crimes AS error
      FROM panel WHERE state IS NOT NULL AND year IN (2013, 2014))
GROUP BY year""",
    PANEL_SQL, _TREND_CTE.format(first=2001, last=2012))


def per_area_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The same ridge trend fitted separately per normalised area key, predicted for 2015-2020.

    All areas are fitted by one grouped aggregation, so the work is spread by
    area instead of looping over areas on the driver.
    """
    normalized = ops.normalized_area_panel(clean_table(spark, folder))
    train = training_rows(normalized.where(F.col("area_key").isNotNull()))
    lines = models.ridge_lines(train, by=["area_key"])
    return models.forecast(lines, 2015, 2020, by=["area_key"]).select("area_key", "year", "prediction", "n_train")


PER_AREA_FORECAST_SQL = with_clean(
    """SELECT area_key, CAST(year AS INTEGER) AS year, (my - slope * mx) + slope * year AS prediction, n_train
FROM (SELECT area_key, unnest(range(2015, 2021)) AS year, slope, mx, my, n_train FROM lines)""",
    f"""np AS (SELECT {sql_key('state')} AS area_key, year, SUM(total_ipc_crimes) AS y FROM clean
       WHERE state IS NOT NULL GROUP BY 1, 2)""",
    """lines AS (SELECT area_key,
       CASE WHEN var_pop(CAST(year AS DOUBLE)) = 0 OR stddev_pop(y) = 0 THEN 0.0
            ELSE covar_pop(CAST(year AS DOUBLE), y) / (var_pop(CAST(year AS DOUBLE)) * (1 + 0.3 / stddev_pop(y)))
       END AS slope, avg(CAST(year AS DOUBLE)) AS mx, avg(y) AS my, CAST(COUNT(*) AS BIGINT) AS n_train
       FROM np WHERE year BETWEEN 2001 AND 2014 GROUP BY area_key)""")
