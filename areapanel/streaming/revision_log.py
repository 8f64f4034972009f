"""A log of the revisions stream that holds each revision once, and the reports that need every revision.

Late revisions can change what was reported before, so these reports are
worked out from the whole log after each run instead of from windows that
close.  The log is appended by a stream: its checkpoint knows the landed files
and all revision ids, so a restart neither skips nor repeats a revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areapanel.operators import republication
from areapanel.session import fresh_dir
from areapanel.sources.sinks import read_if_written
from areapanel.sources.tables import read_table
from areapanel.streaming.releases import StreamLocations, run_until_caught_up
from areapanel.streaming.revisions import first_delivery_stream

LOG_SCHEMA = ("revision_id bigint, published_at timestamp, ingested_at timestamp, state string, district string, year int, "
              "total_ipc_crimes double, change_kind string")


def append_revisions(spark: SparkSession, folder: str, where: StreamLocations) -> DataFrame:
    """Append the revisions that have landed since the last run to the log, and return all of it."""
    revisions = first_delivery_stream(spark, folder).drop("note")
    run_until_caught_up(revisions.writeStream.format("parquet").option("path", where.table)
                        .option("checkpointLocation", where.checkpoint))
    log = read_if_written(spark, where.table, LOG_SCHEMA)
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def revision_backlog(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per release and state: revisions waiting for it, and those already overtaken when it came out.

    Run it again with the same ``root`` to take in what has landed since.
    """
    log = append_revisions(spark, folder, StreamLocations(root or fresh_dir(spark, "revision_backlog")))
    return republication.backlog(republication.superseded_revisions(log, read_table(spark, folder, "release_calendar")))


def revision_bursts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bursts of corrections per area: revisions that follow each other in under six hours.

    Run it again with the same ``root`` to take in what has landed since.
    """
    return republication.bursts(append_revisions(spark, folder, StreamLocations(root or fresh_dir(spark, "revision_bursts"))))


def _key(col: str) -> str:
    return f"upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


REVISION_BACKLOG_SQL = f"""WITH rev AS (
  SELECT DISTINCT revision_id, published_at, ingested_at, nullif({_key('state')}, '') AS state,
         nullif({_key('district')}, '') AS district, year,
         (SELECT min(released_at) FROM release_calendar c WHERE c.released_at > r.ingested_at) AS released_at
  FROM ipc_revisions r WHERE NOT (change_kind = 'upsert' AND total_ipc_crimes IS NULL))
SELECT released_at, state, CAST(COUNT(*) AS BIGINT) AS n_revisions,
       CAST(COUNT(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM rev o WHERE o.state IS NOT DISTINCT FROM rev.state AND o.district IS NOT DISTINCT FROM rev.district
           AND o.year IS NOT DISTINCT FROM rev.year AND (o.published_at, o.revision_id) > (rev.published_at, rev.revision_id)
           AND (rev.released_at IS NULL OR o.ingested_at < rev.released_at))) AS BIGINT) AS n_superseded
FROM rev GROUP BY released_at, state"""

REVISION_BURSTS_SQL = f"""WITH rev AS (
  SELECT DISTINCT revision_id, published_at, {_key('state')} AS area_key, {_key('district')} AS district FROM ipc_revisions),
marked AS (SELECT *, coalesce(published_at - lag(published_at) OVER w >= INTERVAL 6 HOUR, true) AS begins
           FROM rev WINDOW w AS (PARTITION BY area_key ORDER BY published_at)),
numbered AS (SELECT *, SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY area_key ORDER BY published_at, begins DESC
                                                          ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT area_key, min(published_at) AS first_published, max(published_at) AS last_published,
       CAST(COUNT(*) AS BIGINT) AS n_revisions, CAST(COUNT(DISTINCT district) AS BIGINT) AS n_subareas
FROM numbered GROUP BY area_key, burst"""
