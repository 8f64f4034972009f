"""History on the areas of 2014: comparable panels for split or renamed areas, and new hotspots within areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areapanel.operators import boundaries as ops
from areapanel.operators.prepare import normalize_columns
from areapanel.operators.revisions import key_columns
from areapanel.plans.revisions import KEYED_CTE, sql_name_key, upserted_releases
from areapanel.session import fresh_dir
from areapanel.sources.sinks import read_parquet, sink_parquet
from areapanel.sources.tables import read_releases

RESTATED_SCHEMA = "area string, district string, year int, total_ipc_crimes double, moved boolean"


def release_roster(spark: SparkSession, folder: str) -> DataFrame:
    """(state, district) of every row of 2014 in the newest release, whatever its figures."""
    newest = normalize_columns(read_releases(spark, folder)["2014"])
    return newest.select(*key_columns()).where("year = 2014").drop("year")


def restated_subareas(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the keyed subarea-year table on the areas of 2014 and return it as written."""
    out = out or fresh_dir(spark, "restated_subareas")
    sink_parquet(ops.restate_areas(upserted_releases(spark, folder), release_roster(spark, folder), 2014), out)
    return read_parquet(spark, out, RESTATED_SCHEMA)


def panel_on_2014_areas(spark: SparkSession, folder: str) -> DataFrame:
    """The area-year panel on the 2014 areas, so that a new area has a comparable history."""
    return ops.restated_panel(restated_subareas(spark, folder))


def subarea_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Each subarea's 2014 figure against its own earlier trend: hotspots that area totals hide."""
    return ops.surges(restated_subareas(spark, folder))


RESTATED_CTE = f"""{KEYED_CTE},
roster AS (SELECT DISTINCT {sql_name_key('states_uts')} AS state, {sql_name_key('district')} AS district FROM district_ipc_2014
           WHERE year = 2014),
was AS (SELECT district, min(state) AS state FROM keyed WHERE year < 2014 GROUP BY 1 HAVING count(DISTINCT state) = 1),
now AS (SELECT district, min(state) AS state FROM roster WHERE district IS NOT NULL
        GROUP BY 1 HAVING count(DISTINCT state) = 1),
restated AS (SELECT CASE WHEN k.year < 2014 AND was.state IS NOT NULL AND now.state IS NOT NULL THEN now.state
                         ELSE k.state END AS area, k.state AS old, k.district, k.year, k.total_ipc_crimes AS y
             FROM keyed k LEFT JOIN was USING (district) LEFT JOIN now USING (district))"""

PANEL_ON_2014_AREAS_SQL = f"""WITH {RESTATED_CTE}
SELECT area, year, SUM(y) AS total_crimes, CAST(COUNT(*) AS BIGINT) AS n_subareas,
       CAST(COUNT(*) FILTER (WHERE area <> old) AS BIGINT) AS n_moved FROM restated GROUP BY area, year"""

SUBAREA_SURGES_SQL = f"""WITH {RESTATED_CTE},
train AS (SELECT * FROM restated WHERE year BETWEEN 2001 AND 2013),
line AS (SELECT area, district, CAST(COUNT(*) AS BIGINT) AS n_train, avg(year) AS mx, avg(y) AS my,
                CASE WHEN min(y) = max(y) THEN 0.0
                     ELSE covar_pop(year, y) / (var_pop(year) * (1 + 0.3 / stddev_pop(y))) END AS slope
         FROM train GROUP BY ALL HAVING COUNT(*) >= 5),
spreads AS (SELECT area, district, CASE WHEN min(y) = max(y) THEN 0.0
                                        ELSE sqrt(avg(power(y - (my + slope * (year - mx)), 2))) END AS spread
            FROM train JOIN line USING (area, district) GROUP BY ALL)
SELECT area, district, y AS actual, my + slope * (2014 - mx) AS expected, n_train, spread,
       CASE WHEN spread <> 0 THEN (y - (my + slope * (2014 - mx))) / spread END AS score
FROM restated JOIN line USING (area, district) JOIN spreads USING (area, district) WHERE year = 2014"""
