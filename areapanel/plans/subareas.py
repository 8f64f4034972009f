"""Subareas over time: shifts in their level, new names, forecasts that add up, and counts over any span of years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.operators import boundaries, breakpoints, completeness, reconcile, renames, sketches
from areapanel.operators.prepare import canonical_release_rows
from areapanel.operators.revisions import key_columns
from areapanel.plans.boundaries import RESTATED_CTE, release_roster, restated_subareas
from areapanel.plans.common import clean_table, with_clean
from areapanel.plans.revisions import sql_name_key, upserted_releases
from areapanel.session import fresh_dir
from areapanel.sources.sinks import read_parquet, sink_parquet
from areapanel.sources.tables import read_releases

FILLED_SCHEMA = "area string, district string, year int, total_ipc_crimes double, estimated boolean"
SUMMARY_SCHEMA = "state string, year int, subareas binary, n_rows bigint"
RECONCILED_SCHEMA = "level string, area string, district string, year int, base double, forecast double"


def subarea_breakpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Years in which a subarea's level shifted for good, as after redrawn boundaries or a new way of recording."""
    return breakpoints.subarea_breakpoints(restated_subareas(spark, folder))


def subarea_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Subareas gone before 2014 with the name they probably go on under, so that their history isn't cut in two."""
    named = canonical_release_rows(read_releases(spark, folder)).select(*key_columns()).dropna().distinct()
    moves = boundaries.moved_subareas(upserted_releases(spark, folder), release_roster(spark, folder), 2014)
    return renames.subarea_renames(boundaries.restate_rows(named, moves, 2014), 2014)


def reconciled_forecasts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write forecasts for 2015-2020 of all subareas, areas and the nation that add up, and return them as written."""
    out = out or fresh_dir(spark, "reconciled_forecasts")
    rows = restated_subareas(spark, folder).where(F.col("year").between(2001, 2014))
    subareas = release_roster(spark, folder).dropna().distinct().withColumnRenamed("state", "area")
    sink_parquet(reconcile.reconciled_forecasts(rows, subareas, 2015, 2020), out)
    return read_parquet(spark, out, RECONCILED_SCHEMA)


def gap_filled_panel(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the subarea years with missing ones estimated, and return area totals that are comparable from year to year."""
    out = out or fresh_dir(spark, "filled_subareas")
    sink_parquet(completeness.fill_gaps(restated_subareas(spark, folder)), out)
    return completeness.filled_panel(read_parquet(spark, out, FILLED_SCHEMA))


def mergeable_subarea_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one mergeable summary per state and year, and answer every span of years from them."""
    out = out or fresh_dir(spark, "subarea_summaries")
    keyed = clean_table(spark, folder).select(*key_columns()).dropna().where(F.col("year").between(2001, 2014))
    sink_parquet(sketches.yearly_summaries(keyed), out)
    return sketches.spans_of_years(read_parquet(spark, out, SUMMARY_SCHEMA), 2001, 2014)


# (area, district, year) of all release rows with a full key, on the areas of 2014.
RELEASED_SUBAREAS_SQL = f"""WITH {RESTATED_CTE},
named AS (SELECT DISTINCT {sql_name_key('state')} AS state, {sql_name_key('district')} AS district, year FROM canon)
SELECT DISTINCT CASE WHEN n.year < 2014 AND was.state <> now.state THEN now.state ELSE n.state END AS area, n.district, n.year
FROM named n LEFT JOIN was USING (district) LEFT JOIN now USING (district)
WHERE n.state IS NOT NULL AND n.district IS NOT NULL AND n.year IS NOT NULL"""

GAP_FILLED_PANEL_SQL = f"""WITH {RESTATED_CTE},
span AS (SELECT area, district, unnest(range(min(year), max(year) + 1)) AS year FROM restated GROUP BY area, district),
filled AS (
  SELECT s.area, s.year, r.y, CASE WHEN r.y IS NULL THEN
           (SELECT arg_max(b.y, b.year) + (arg_min(a.y, a.year) - arg_max(b.y, b.year)) * (s.year - max(b.year))
                   / (min(a.year) - max(b.year))
            FROM restated b, restated a WHERE b.area = s.area AND b.district = s.district AND b.year < s.year
              AND a.area = s.area AND a.district = s.district AND a.year > s.year) END AS estimate
  FROM span s LEFT JOIN restated r ON r.area = s.area AND r.district = s.district AND r.year = s.year)
SELECT area, CAST(year AS INTEGER) AS year, coalesce(SUM(y), 0) AS reported_total, coalesce(SUM(estimate), 0) AS estimated_total,
       coalesce(SUM(y), 0) + coalesce(SUM(estimate), 0) AS total_crimes, CAST(COUNT(y) AS BIGINT) AS n_reported,
       CAST(COUNT(estimate) AS BIGINT) AS n_estimated FROM filled GROUP BY ALL"""

# The exact counts that the summaries approximate.
SUBAREA_COUNTS_SQL = with_clean(
    """SELECT state, f AS from_year, t AS to_year, COUNT(DISTINCT district) AS n_subareas, COUNT(*) AS n_rows
FROM k JOIN (SELECT unnest(range(2001, 2015)) AS f) ON f <= year JOIN (SELECT unnest(range(2001, 2015)) AS t) ON t >= year
WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY ALL""",
    f"k AS (SELECT {sql_name_key('state')} AS state, {sql_name_key('district')} AS district, year FROM clean)")
