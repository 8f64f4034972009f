"""Queries over the clean table and the area-year panel.

Clean rows are every release row with a numeric measure (canonical names,
names stripped of outer white space, case kept, repeats kept).  The panel
sums them per raw (state, year); null state and null year are groups of
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.operators import aliases
from areapanel.operators import panel as ops
from areapanel.session import materialize
from areapanel.plans.common import AREA_TOTALS_SQL, PANEL_SQL, clean_table, sql_key, state_panel, with_clean


def state_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel every later step uses: ``(state, year, total_crimes)``."""
    return state_panel(spark, folder)


STATE_YEAR_PANEL_SQL = with_clean("SELECT state, year, total_crimes FROM panel", PANEL_SQL)


def area_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total per raw area over all years; null area is one row, null years count."""
    return ops.area_totals(state_panel(spark, folder))


AREA_TOTALS_SQL_QUERY = with_clean(
    "SELECT state, SUM(total_crimes) AS total_crimes FROM panel GROUP BY state", PANEL_SQL)


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total per non-null year over all areas (null area included), years ascending."""
    return ops.yearly_totals(state_panel(spark, folder)).orderBy("year")


YEARLY_TOTALS_SQL = with_clean(
    "SELECT year, SUM(total_crimes) AS total_crimes FROM panel WHERE year IS NOT NULL "
    "GROUP BY year ORDER BY year", PANEL_SQL)


def area_total_extrema(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest all-years total over non-null areas."""
    return ops.area_total_extrema(ops.area_totals(state_panel(spark, folder)))


AREA_TOTAL_EXTREMA_SQL = with_clean(
    "SELECT MIN(total_crimes) AS min_total, MAX(total_crimes) AS max_total FROM area_total",
    PANEL_SQL, AREA_TOTALS_SQL)


def overall_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, mean, maximum and minimum over area-year panel rows, null keys included."""
    return ops.overall_stats(state_panel(spark, folder))


OVERALL_STATS_SQL = with_clean(
    "SELECT CAST(COUNT(*) AS BIGINT) AS n_rows, SUM(total_crimes) AS sum_total, "
    "SUM(total_crimes) / COUNT(*) AS mean_total, MAX(total_crimes) AS max_total, "
    "MIN(total_crimes) AS min_total FROM panel", PANEL_SQL)


def clean_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of clean rows, repeats counted."""
    return ops.row_count(clean_table(spark, folder))


CLEAN_ROW_COUNT_SQL = with_clean("SELECT CAST(COUNT(*) AS BIGINT) AS n FROM clean")


def top_areas_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The ten non-null raw areas with the largest totals, ranked 1..10, ties by name."""
    totals = ops.area_totals(state_panel(spark, folder))
    return ops.top_k_areas(totals, 10).select("rank", "state", "total_crimes")


TOP_AREAS_RANKED_SQL = with_clean(
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_crimes DESC, state) AS INTEGER) AS rank, "
    "state, total_crimes FROM area_total ORDER BY total_crimes DESC, state LIMIT 10",
    PANEL_SQL, AREA_TOTALS_SQL)


def areas_by_total(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null raw area, largest total first, with its position."""
    return ops.areas_by_total(ops.area_totals(state_panel(spark, folder)))


AREAS_BY_TOTAL_SQL = with_clean(
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_crimes DESC, state) AS INTEGER) AS position, "
    "state, total_crimes FROM area_total", PANEL_SQL, AREA_TOTALS_SQL)


def panel_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The panel numbered in ascending (state, year) order, nulls first."""
    numbered = ops.sort_panel(state_panel(spark, folder))
    return numbered.select(F.col("position").cast("long"), "state", "year", "total_crimes")


PANEL_SORTED_SQL = with_clean(
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY state NULLS FIRST, year NULLS FIRST) AS BIGINT) "
    "AS position, state, year, total_crimes FROM panel", PANEL_SQL)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten clean rows by (state, district, year, measure), nulls first."""
    return ops.preview_rows(clean_table(spark, folder), ["state", "district", "year", "total_ipc_crimes"], 10)


PREVIEW_ROWS_SQL = with_clean(
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY state NULLS FIRST, district NULLS FIRST, year NULLS FIRST, "
    "total_ipc_crimes NULLS FIRST) AS INTEGER) AS position, state, district, year, total_ipc_crimes "
    "FROM clean ORDER BY position LIMIT 10")


def training_panel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows in the training years 2001-2014, both included."""
    return ops.filter_year_range(state_panel(spark, folder), 2001, 2014)


TRAINING_PANEL_ROWS_SQL = with_clean(
    "SELECT state, year, total_crimes FROM panel WHERE year BETWEEN 2001 AND 2014", PANEL_SQL)


def area_key_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw area spelling with its normalised key and its number of clean rows."""
    return ops.area_key_counts(clean_table(spark, folder))


AREA_KEY_NORMALIZATION_SQL = with_clean(
    f"SELECT state, {sql_key('state')} AS area_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clean "
    "WHERE state IS NOT NULL GROUP BY state")


def normalized_area_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per (normalised area key, year), so case and white space variants merge."""
    return ops.normalized_area_panel(clean_table(spark, folder))


NORMALIZED_AREA_PANEL_SQL = with_clean(
    f"SELECT {sql_key('state')} AS area_key, year, SUM(total_ipc_crimes) AS total_crimes, "
    "CAST(COUNT(DISTINCT state) AS BIGINT) AS n_spellings FROM clean GROUP BY 1, 2")


def panel_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw area and year: change and growth against the previous reported year."""
    return ops.year_over_year(state_panel(spark, folder))


PANEL_YEAR_OVER_YEAR_SQL = with_clean(
    """SELECT state, year, total_crimes, previous_total, total_crimes - previous_total AS change,
       CASE WHEN previous_total <> 0 THEN (total_crimes - previous_total) / previous_total END AS growth
FROM (SELECT state, year, total_crimes,
             CASE WHEN LAG(year) OVER (PARTITION BY state ORDER BY year) = year - 1
                  THEN LAG(total_crimes) OVER (PARTITION BY state ORDER BY year) END AS previous_total
      FROM panel WHERE state IS NOT NULL AND year IS NOT NULL)""", PANEL_SQL)


def area_alias_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Area-year totals with spellings that differ only in white space or case folded into one area.

    The releases are summed per raw area and year first; spellings are found
    and folded in that small panel.
    """
    panel = materialize(state_panel(spark, folder))
    return aliases.alias_folded_panel(panel, aliases.spacing_aliases(panel), value="total_crimes")


AREA_ALIAS_PANEL_SQL = with_clean(
    f"""SELECT coalesce(a.canonical, k.area_key) AS area_key, k.year, SUM(k.total_ipc_crimes) AS total_crimes,
       CAST(COUNT(DISTINCT k.state) AS BIGINT) AS n_spellings
FROM k LEFT JOIN (
  SELECT alias, canonical FROM (
    SELECT alias, MIN(alias) OVER (PARTITION BY regexp_replace(alias, '\\s+', '', 'g')) AS canonical
    FROM (SELECT DISTINCT area_key AS alias FROM k)) WHERE alias <> canonical) a ON k.area_key = a.alias
GROUP BY 1, 2""",
    f"k AS (SELECT *, {sql_key('state')} AS area_key FROM clean WHERE state IS NOT NULL)")
