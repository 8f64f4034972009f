"""Keyed subarea-year tables: releases upserted in order, then the revisions feed applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areapanel.operators import revisions as ops
from areapanel.operators.lateness import latency_profile
from areapanel.operators.prepare import canonical_release_rows
from areapanel.plans.releases import CANONICAL_CTE
from areapanel.session import fresh_dir
from areapanel.sources.sinks import read_parquet, sink_parquet
from areapanel.sources.tables import RELEASE_TABLES, read_releases, read_table

RELEASE_ORDER = list(RELEASE_TABLES)


def upserted_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table after upserting the releases oldest first (not yet written)."""
    return ops.upsert_releases(canonical_release_rows(read_releases(spark, folder)), RELEASE_ORDER)


def merge_releases_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert each release in turn into a keyed table, write it and return it as written."""
    out = out or fresh_dir(spark, "keyed_releases")
    sink_parquet(upserted_releases(spark, folder), out)
    return read_parquet(spark, out, ops.KEYED_SCHEMA)


def revised_table(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table with the revisions feed applied (not yet written)."""
    return ops.apply_revisions(upserted_releases(spark, folder), read_table(spark, folder, "ipc_revisions"))


def apply_revisions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply the revisions feed to the keyed table, write the result and return it as written."""
    out = out or fresh_dir(spark, "revised_keyed")
    sink_parquet(revised_table(spark, folder), out)
    return read_parquet(spark, out, ops.REVISED_SCHEMA)


def revised_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Area-year totals after the revisions, with keys summed and keys revised."""
    return ops.revised_totals(revised_table(spark, folder))


def revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How much each area's yearly total moved because of the revisions."""
    return ops.revision_impact(upserted_releases(spark, folder), read_table(spark, folder, "ipc_revisions"))


def sql_name_key(col: str) -> str:
    return f"nullif(upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')), '')"


KEYED_CTE = f"""{CANONICAL_CTE},
ranked AS (SELECT {sql_name_key('state')} AS state, {sql_name_key('district')} AS district, year, total_ipc_crimes, release,
                  CASE release WHEN '2001_2012' THEN 0 WHEN '2013' THEN 1 ELSE 2 END AS rk FROM canon
           WHERE total_ipc_crimes IS NOT NULL),
keyed AS (SELECT state, district, year, total_ipc_crimes, release FROM (
            SELECT *, ROW_NUMBER() OVER (PARTITION BY state, district, year
                                         ORDER BY rk DESC, total_ipc_crimes DESC) AS rn
            FROM ranked WHERE state IS NOT NULL AND district IS NOT NULL AND year IS NOT NULL) WHERE rn = 1)"""

MERGE_RELEASES_UPSERT_SQL = f"WITH {KEYED_CTE}\nSELECT state, district, year, total_ipc_crimes, release FROM keyed"

REVISED_CTE = f"""{KEYED_CTE},
rev AS (SELECT DISTINCT ON (revision_id) * FROM ipc_revisions),
usable AS (SELECT {sql_name_key('state')} AS state, {sql_name_key('district')} AS district, year, published_at, revision_id,
                  change_kind, total_ipc_crimes FROM rev
           WHERE NOT (change_kind = 'upsert' AND total_ipc_crimes IS NULL)),
win AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY state, district, year
                                                    ORDER BY published_at DESC, revision_id DESC) AS rn
                       FROM usable) WHERE rn = 1),
revised AS (
  SELECT coalesce(w.state, k.state) AS state, coalesce(w.district, k.district) AS district,
         coalesce(w.year, k.year) AS year,
         CASE WHEN w.revision_id IS NOT NULL THEN w.total_ipc_crimes ELSE k.total_ipc_crimes END AS total_ipc_crimes,
         w.revision_id
  FROM keyed k FULL OUTER JOIN win w ON k.state = w.state AND k.district = w.district AND k.year = w.year
  WHERE w.change_kind IS NULL OR w.change_kind <> 'delete')"""

APPLY_REVISIONS_SQL = f"WITH {REVISED_CTE}\nSELECT state, district, year, total_ipc_crimes, revision_id FROM revised"

REVISED_PANEL_SQL = f"""WITH {REVISED_CTE}
SELECT state, year, SUM(total_ipc_crimes) AS total_crimes, CAST(COUNT(*) AS BIGINT) AS n_subareas,
       CAST(COUNT(revision_id) AS BIGINT) AS n_revised FROM revised GROUP BY state, year"""

REVISION_IMPACT_SQL = f"""WITH {REVISED_CTE},
j AS (SELECT coalesce(k.state, r.state) AS state, coalesce(k.year, r.year) AS year,
             k.total_ipc_crimes AS b, r.total_ipc_crimes AS a, k.state IS NOT NULL AS in_b, r.state IS NOT NULL AS in_a
      FROM keyed k FULL OUTER JOIN revised r ON k.state = r.state AND k.district = r.district AND k.year = r.year)
SELECT state, year, coalesce(SUM(b), 0.0) AS before_total, coalesce(SUM(a), 0.0) AS after_total,
       coalesce(SUM(a), 0.0) - coalesce(SUM(b), 0.0) AS change,
       CAST(COUNT(*) FILTER (WHERE in_b AND NOT in_a) AS BIGINT) AS keys_deleted
FROM j GROUP BY state, year"""


def subarea_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision of each subarea-year in publication order, marking the one that wins."""
    return ops.revision_history(read_table(spark, folder, "ipc_revisions"))


SUBAREA_REVISION_HISTORY_SQL = f"""WITH rev AS (SELECT DISTINCT ON (revision_id) * FROM ipc_revisions),
r AS (SELECT {sql_name_key('state')} AS state, {sql_name_key('district')} AS district, year, revision_id, published_at, change_kind,
             total_ipc_crimes, NOT (change_kind = 'upsert' AND total_ipc_crimes IS NULL) AS usable FROM rev)
SELECT state, district, year, revision_id, published_at, change_kind, total_ipc_crimes,
       CAST(ROW_NUMBER() OVER (PARTITION BY state, district, year ORDER BY published_at, revision_id) AS INTEGER)
         AS revision_no,
       usable AND ROW_NUMBER() OVER (PARTITION BY state, district, year
                                     ORDER BY usable DESC, published_at DESC, revision_id DESC) = 1 AS wins
FROM r"""


def revision_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per area key: delay from publication to arrival of revisions, to size the stream's allowed lateness."""
    return latency_profile(read_table(spark, folder, "ipc_revisions"))


def yearly_total_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly totals as they stood at each month's end while revisions came in, to reproduce earlier reports."""
    return ops.monthly_vintages(upserted_releases(spark, folder), read_table(spark, folder, "ipc_revisions"))


YEARLY_TOTAL_VINTAGES_SQL = f"""WITH {KEYED_CTE},
rev AS (SELECT DISTINCT ON (revision_id) *, ingested_at AT TIME ZONE 'UTC' AS arrived FROM ipc_revisions),
months AS (SELECT unnest(generate_series(date_trunc('month', min(arrived)), date_trunc('month', max(arrived)),
                                         INTERVAL 1 MONTH)) AS month FROM rev),
win AS (SELECT m.month, {sql_name_key('state')} AS state, {sql_name_key('district')} AS district, year, change_kind, total_ipc_crimes
        FROM rev JOIN months m ON arrived < m.month + INTERVAL 1 MONTH
        WHERE NOT (change_kind = 'upsert' AND total_ipc_crimes IS NULL)
        QUALIFY ROW_NUMBER() OVER (PARTITION BY m.month, {sql_name_key('state')}, {sql_name_key('district')}, year
                                   ORDER BY published_at DESC, revision_id DESC) = 1),
base AS (SELECT month, state, district, year, total_ipc_crimes FROM keyed, months),
figures AS (SELECT month, year, 0 AS revised, total_ipc_crimes FROM base b
            WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.month = b.month AND w.state = b.state
                              AND w.district = b.district AND w.year = b.year)
            UNION ALL SELECT month, year, 1, total_ipc_crimes FROM win WHERE change_kind <> 'delete')
SELECT CAST(month AS DATE) AS month, year, SUM(total_ipc_crimes) AS total_crimes, CAST(COUNT(*) AS BIGINT) AS n_subareas,
       CAST(SUM(revised) AS BIGINT) AS n_revised FROM figures GROUP BY ALL"""
