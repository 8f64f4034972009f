"""Load checks of the district releases: header mapping, canonical rows, rejects and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.operators import prepare, quality
from areapanel.plans.common import (
    SQL_DECIMAL_NUMBER, clean_table, sql_key, sql_strip, with_clean,
)
from areapanel.session import fresh_dir
from areapanel.sources.sinks import read_parquet, sink_parquet
from areapanel.sources.tables import RELEASE_TABLES, read_releases

MAPPING_SCHEMA = "release string, position int, source_column string, canonical string, kept boolean"
REJECTED_SCHEMA = "release string, state string, district string, year int, raw_value string, reason string"


def release_header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """How each release column maps to a canonical name; built from the schemas alone."""
    return spark.createDataFrame(prepare.header_mapping(read_releases(spark, folder)), MAPPING_SCHEMA)


def releases_canonical_union(spark: SparkSession, folder: str) -> DataFrame:
    """All release rows under canonical names with typed values and their release, nothing dropped."""
    return prepare.canonical_release_rows(read_releases(spark, folder))


def rejected_release_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine the release rows the clean table drops, with the reason; return the written table."""
    out = out or fresh_dir(spark, "rejected_release_rows")
    sink_parquet(prepare.rejected_rows(read_releases(spark, folder)), out)
    return read_parquet(spark, out, REJECTED_SCHEMA)


def release_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per release: rows read, kept, rejected by reason, null keys and exact repeats."""
    return prepare.validation_summary(read_releases(spark, folder))


def overlapping_release_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Subarea-years reported more than once across or within releases, with their spread."""
    return quality.overlapping_keys(releases_canonical_union(spark, folder), list(RELEASE_TABLES))


def subarea_year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Subareas with missing years between their first and last reported year."""
    return quality.year_gaps(clean_table(spark, folder))


def area_drift_2014(spark: SparkSession, folder: str) -> DataFrame:
    """Subareas whose area changes between 2013 and 2014, such as a newly split area."""
    return quality.area_drift(clean_table(spark, folder), 2013, 2014)


def approx_subarea_count_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct subareas per area, for sizing."""
    return quality.approx_subareas(clean_table(spark, folder))


def approx_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of subarea-year measures per area."""
    return quality.approx_quantiles(clean_table(spark, folder))


_CANON = "CASE column_name " + " ".join(
    f"WHEN '{src}' THEN '{dst}'" for src, dst in prepare.RELEASE_HEADERS.items()) + " END"
_RELEASE_OF = "CASE table_name " + " ".join(
    f"WHEN '{t}' THEN '{r}'" for r, t in RELEASE_TABLES.items()) + " END"

RELEASE_HEADER_MAPPING_SQL = f"""SELECT {_RELEASE_OF} AS release, CAST(ordinal_position AS INTEGER) AS position,
       column_name AS source_column, {_CANON} AS canonical,
       coalesce({_CANON} IN ('state', 'district', 'year', 'total_ipc_crimes'), false) AS kept
FROM information_schema.columns
WHERE table_name IN ('district_ipc_2001_2012', 'district_ipc_2013', 'district_ipc_2014')"""

_MEASURE_2014 = (f"CASE WHEN regexp_matches(coalesce({sql_strip('total_cognizable_ipc_crimes')}, ''), "
                 f"{SQL_DECIMAL_NUMBER}) THEN CAST({sql_strip('total_cognizable_ipc_crimes')} AS DOUBLE) END")

CANONICAL_CTE = f"""canon AS (
  SELECT '2001_2012' AS release, state_ut AS state, district, CAST(year AS INTEGER) AS year,
         CAST(total_ipc_crimes AS DOUBLE) AS total_ipc_crimes,
         CAST(total_ipc_crimes AS VARCHAR) AS raw_value FROM district_ipc_2001_2012
  UNION ALL
  SELECT '2013', state_ut, district, CAST(year AS INTEGER), CAST(total_ipc_crimes AS DOUBLE),
         CAST(total_ipc_crimes AS VARCHAR) FROM district_ipc_2013
  UNION ALL
  SELECT '2014', states_uts, district, CAST(year AS INTEGER), {_MEASURE_2014},
         total_cognizable_ipc_crimes FROM district_ipc_2014)"""

RELEASES_CANONICAL_UNION_SQL = f"""WITH {CANONICAL_CTE}
SELECT release, state, district, year, total_ipc_crimes FROM canon"""

REJECTED_RELEASE_ROWS_SQL = f"""WITH {CANONICAL_CTE}
SELECT release, state, district, year, raw_value,
       CASE WHEN raw_value IS NULL OR {sql_strip('raw_value')} = '' THEN 'missing' ELSE 'not_numeric' END AS reason
FROM canon WHERE total_ipc_crimes IS NULL"""


def _summary(release: str, table: str) -> str:
    return f"""SELECT '{release}' AS release, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(total_ipc_crimes) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) FILTER (WHERE raw_value IS NULL OR {sql_strip('raw_value')} = '') AS BIGINT) AS rows_missing,
       CAST(COUNT(*) FILTER (WHERE NOT (raw_value IS NULL OR {sql_strip('raw_value')} = '')
                                AND total_ipc_crimes IS NULL) AS BIGINT) AS rows_not_numeric,
       CAST(COUNT(*) FILTER (WHERE state IS NULL) AS BIGINT) AS null_state,
       CAST(COUNT(*) FILTER (WHERE district IS NULL) AS BIGINT) AS null_district,
       CAST(COUNT(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_year,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_rows
FROM canon WHERE release = '{release}'"""


RELEASE_VALIDATION_SUMMARY_SQL = f"WITH {CANONICAL_CTE}\n" + "\nUNION ALL\n".join(
    _summary(r, t) for r, t in RELEASE_TABLES.items())

OVERLAPPING_RELEASE_KEYS_SQL = f"""WITH {CANONICAL_CTE},
k AS (SELECT *, {sql_key('state')} AS ks, {sql_key('district')} AS kd FROM canon
      WHERE total_ipc_crimes IS NOT NULL)
SELECT ks AS state, kd AS district, year, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT release) AS BIGINT) AS n_releases, MIN(total_ipc_crimes) AS min_total,
       MAX(total_ipc_crimes) AS max_total,
       CAST(COUNT(*) - COUNT(DISTINCT (release, state, district, total_ipc_crimes)) AS BIGINT) AS exact_repeats
FROM k WHERE ks IS NOT NULL AND kd IS NOT NULL AND year IS NOT NULL
GROUP BY ks, kd, year HAVING COUNT(*) > 1"""

SUBAREA_YEAR_GAPS_SQL = with_clean("""SELECT upper(state) AS state, upper(district) AS district,
       MIN(year) AS first_year, MAX(year) AS last_year, CAST(COUNT(DISTINCT year) AS INTEGER) AS n_years,
       CAST(MAX(year) - MIN(year) + 1 - COUNT(DISTINCT year) AS INTEGER) AS missing
FROM clean WHERE state IS NOT NULL AND district IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2 HAVING MAX(year) - MIN(year) + 1 - COUNT(DISTINCT year) > 0""")

AREA_DRIFT_2014_SQL = with_clean(f"""SELECT district, list_min(a) AS area_2013, list_min(b) AS area_2014, n_rows FROM (
  SELECT {sql_key('district')} AS district,
         list_sort(list_distinct(list({sql_key('state')}) FILTER (WHERE year = 2013 AND state IS NOT NULL))) AS a,
         list_sort(list_distinct(list({sql_key('state')}) FILTER (WHERE year = 2014 AND state IS NOT NULL))) AS b,
         CAST(COUNT(*) AS BIGINT) AS n_rows
  FROM clean WHERE year IN (2013, 2014) GROUP BY 1)
WHERE len(a) > 0 AND len(b) > 0 AND a <> b""")



def release_quarantine_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Per release and reason: rejected rows and distinct raw values, to size the clean-up work."""
    rejected = prepare.rejected_rows(read_releases(spark, folder))
    return rejected.groupBy("release", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("raw_value").alias("distinct_values"))


RELEASE_QUARANTINE_BY_REASON_SQL = f"""WITH {CANONICAL_CTE},
r AS (SELECT release, raw_value,
             CASE WHEN raw_value IS NULL OR {sql_strip('raw_value')} = '' THEN 'missing' ELSE 'not_numeric' END AS reason
      FROM canon WHERE total_ipc_crimes IS NULL)
SELECT release, reason, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT raw_value) AS BIGINT) AS distinct_values
FROM r GROUP BY release, reason"""


def offence_sum_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Release rows whose reported total differs from the sum of their offence counts."""
    return quality.offence_sum_mismatches(read_releases(spark, folder), prepare.RELEASE_HEADERS)


# Offence count columns of the releases, in header order.
OFFENCES_2001_2013 = ("murder", "attempt_to_murder", "rape", "kidnapping_abduction", "dacoity", "robbery",
                      "burglary", "theft", "auto_theft", "riots", "cheating", "arson", "grievous_hurt",
                      "dowry_deaths", "other_ipc_crimes")
OFFENCES_2014 = ("murder", "attempt_to_commit_murder", "rape", "kidnapping_abduction", "dacoity", "robbery",
                 "burglary", "theft", "auto_theft", "riots", "cheating", "arson", "hurt", "dowry_deaths",
                 "other_ipc_crimes")


def _num(col: str) -> str:
    return (f"CASE WHEN regexp_matches(coalesce({sql_strip(col)}, ''), {SQL_DECIMAL_NUMBER}) "
            f"THEN CAST({sql_strip(col)} AS DOUBLE) END")


def _mismatch_branch(release: str, table: str, state: str, total: str, offences: tuple[str, ...], text: bool) -> str:
    parts = " + ".join(_num(c) if text else f"CAST({c} AS DOUBLE)" for c in offences)
    reported = _num(total) if text else f"CAST({total} AS DOUBLE)"
    return (f"SELECT '{release}' AS release, {state} AS state, district, CAST(year AS INTEGER) AS year, "
            f"{reported} AS reported, {parts} AS offence_sum FROM {table}")


OFFENCE_SUM_MISMATCHES_SQL = f"""WITH r AS (
{_mismatch_branch('2001_2012', 'district_ipc_2001_2012', 'state_ut', 'total_ipc_crimes', OFFENCES_2001_2013, False)}
UNION ALL
{_mismatch_branch('2013', 'district_ipc_2013', 'state_ut', 'total_ipc_crimes', OFFENCES_2001_2013, False)}
UNION ALL
{_mismatch_branch('2014', 'district_ipc_2014', 'states_uts', 'total_cognizable_ipc_crimes', OFFENCES_2014, True)})
SELECT release, state, district, year, reported, offence_sum, reported - offence_sum AS difference
FROM r WHERE reported <> offence_sum"""
