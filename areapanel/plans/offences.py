"""What drives each area's total: the offence panel, and subareas grouped by their mix of offences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areapanel.operators import completeness, places
from areapanel.operators import offences as ops
from areapanel.plans.common import SQL_DECIMAL_NUMBER, sql_key, sql_strip
from areapanel.session import fresh_dir
from areapanel.sources.sinks import read_parquet, sink_parquet
from areapanel.sources.tables import read_releases, read_table

COMPLETED_SCHEMA = "state string, district string, year int, total_ipc_crimes double, origin string"
COUNTS_SCHEMA = "release string, area_key string, district_key string, year int, offence string, cases double"


def offence_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the long table, one row per release row and counted offence, and return it as written."""
    out = out or fresh_dir(spark, "offence_counts")
    sink_parquet(ops.offence_counts(read_releases(spark, folder)), out)
    return read_parquet(spark, out, COUNTS_SCHEMA)


def offence_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per area, year and offence, with each offence's share of the area's year."""
    return ops.offence_panel(offence_counts(spark, folder))


def offence_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Cases by area, year and offence with all subtotals: one table that reports can be cut from."""
    return ops.offence_cube(ops.offence_counts(read_releases(spark, folder)))


def recover_missing_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean table completed with totals summed from their offences, and apart the rows left without a figure."""
    root = out or fresh_dir(spark, "completed_releases")
    rows = completeness.completed_rows(read_releases(spark, folder))
    sink_parquet(rows.where("origin is null").drop("total_ipc_crimes", "origin"), f"{root}/quarantine")
    sink_parquet(rows.where("origin is not null").drop("release"), f"{root}/clean")
    return read_parquet(spark, f"{root}/clean", COMPLETED_SCHEMA)


def cross_source_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per area, year and offence in the district releases beside those of the place-of-occurrence tables."""
    reported = [places.places_long(read_table(spark, folder, f"place_occurrence_{year}"), area, with_metric,
                                    keep_subtotals=True, keep_total_place=True)
                for year, area, with_metric in ((2013, "state_ut", False), (2014, "states_uts", True))]
    panel = ops.offence_panel(ops.offence_counts(read_releases(spark, folder))).where("area_key is not null and year in (2013, 2014)")
    return places.compare_sources(panel, reported[0].unionByName(reported[1], allowMissingColumns=True))


def cluster_subareas_by_offence_mix(spark: SparkSession, folder: str, profiles: str | None = None) -> DataFrame:
    """Five clusters of subareas with a similar offence mix, whatever their size; writes the cluster profiles too."""
    clustered = ops.cluster_mixes(ops.offence_mixes(ops.subarea_offences(read_releases(spark, folder))))
    sink_parquet(ops.mix_profiles(clustered), profiles or fresh_dir(spark, "offence_mix_profiles"))
    return clustered.select("area_key", "district_key", "total_cases", "cluster")


def _cells(table: str, state: str, renamed: dict[str, str]) -> str:
    rows = []
    for offence in ops.OFFENCES:
        text = sql_strip(f"CAST({renamed.get(offence, offence)} AS VARCHAR)")
        rows.append(f"SELECT nullif({sql_key(state)}, '') AS area_key, year, '{offence}' AS offence, "
                    f"CASE WHEN regexp_matches({text}, {SQL_DECIMAL_NUMBER}) THEN CAST({text} AS DOUBLE) END AS cases "
                    f"FROM {table}")
    return "\nUNION ALL ".join(rows)


_CELLS = "\nUNION ALL ".join([
    _cells("district_ipc_2001_2012", "state_ut", {}), _cells("district_ipc_2013", "state_ut", {}),
    _cells("district_ipc_2014", "states_uts", {new: old for old, new in ops.OFFENCE_HEADERS.items()})])

OFFENCE_PANEL_SQL = f"""WITH cells AS ({_CELLS}),
sums AS (SELECT area_key, year, offence, SUM(cases) AS cases, CAST(COUNT(*) AS BIGINT) AS n_cells
         FROM cells WHERE cases IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN SUM(cases) OVER w <> 0 THEN cases / SUM(cases) OVER w END AS share
FROM sums WINDOW w AS (PARTITION BY area_key, year)"""

OFFENCE_CUBE_SQL = f"""WITH cells AS ({_CELLS})
SELECT area_key, year, offence, GROUPING(area_key) = 1 AS all_areas, GROUPING(year) = 1 AS all_years,
       GROUPING(offence) = 1 AS all_offences, SUM(cases) AS cases, CAST(COUNT(*) AS BIGINT) AS n_cells
FROM cells WHERE cases IS NOT NULL GROUP BY CUBE (area_key, year, offence)"""


def _completed(table: str, state: str, measure: str, renamed: dict[str, str]) -> str:
    """The release rows of a table with their reported total, else the sum of their offences."""
    def number(column: str) -> str:
        text = sql_strip(f"CAST({column} AS VARCHAR)")
        return f"CASE WHEN regexp_matches({text}, {SQL_DECIMAL_NUMBER}) THEN CAST({text} AS DOUBLE) END"

    total = " + ".join(number(renamed.get(o, o)) for o in ops.OFFENCES)
    return (f"SELECT nullif({sql_strip(state)}, '') AS state, nullif({sql_strip('district')}, '') AS district, year, "
            f"{number(measure)} AS reported, {total} AS summed FROM {table}")


_COMPLETED = "\nUNION ALL ".join([
    _completed("district_ipc_2001_2012", "state_ut", "total_ipc_crimes", {}),
    _completed("district_ipc_2013", "state_ut", "total_ipc_crimes", {}),
    _completed("district_ipc_2014", "states_uts", "total_cognizable_ipc_crimes", {new: old for old, new in ops.OFFENCE_HEADERS.items()})])

RECOVER_MISSING_TOTALS_SQL = f"""SELECT state, district, year, coalesce(reported, summed) AS total_ipc_crimes,
       CASE WHEN reported IS NULL THEN 'summed' ELSE 'reported' END AS origin
FROM ({_COMPLETED}) WHERE coalesce(reported, summed) IS NOT NULL"""

_PLACE_TOTALS = "\nUNION ALL ".join(
    f"SELECT {sql_key(area)} AS area_key, year, '{offence}' AS offence, total_{offence}{metric} AS cases FROM {table}"
    for table, area, metric in (("place_occurrence_2013", "state_ut", ""), ("place_occurrence_2014", "states_uts", "_cases_reported"))
    for offence in ("dacoity", "robbery", "burglary", "theft"))

CROSS_SOURCE_CHECK_SQL = f"""WITH d AS (
  SELECT area_key, year, offence, SUM(cases) AS district_cases FROM ({_CELLS})
  WHERE cases IS NOT NULL AND area_key IS NOT NULL AND year IN (2013, 2014)
    AND offence IN ('dacoity', 'robbery', 'burglary', 'theft') GROUP BY ALL),
p AS (SELECT area_key, year, offence, CAST(SUM(cases) AS DOUBLE) AS place_cases FROM ({_PLACE_TOTALS})
      WHERE cases IS NOT NULL AND area_key NOT LIKE 'TOTAL%' GROUP BY ALL)
SELECT area_key, year, offence, district_cases, place_cases, district_cases - place_cases AS difference
FROM d FULL JOIN p USING (area_key, year, offence)"""
