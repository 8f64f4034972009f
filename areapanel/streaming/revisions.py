"""The revisions feed as a stream: de-duplicated, checked for lateness, counted and applied.

Repeated deliveries are dropped by Spark's streaming de-duplication, whose
state of seen revision ids is kept in the checkpoint across restarts.  The
stateful steps after it run in ``foreachBatch`` and keep their own state as
small tables keyed by batch id under the job's folder: a replayed batch
overwrites exactly what it wrote before, so nothing is applied twice.

Lateness follows the feed delivery by delivery: the watermark before a
delivery is the latest ``published_at`` among deliveries that arrived
strictly earlier, minus one day.  Batches are taken in ``ingested_at``
order; inside a batch the running maximum is computed exactly
(:func:`areapanel.operators.lateness.flag_late`), and the maximum of all
earlier batches is carried in the job's state table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.functions.text import normalize_key
from areapanel.operators import revisions as rev
from areapanel.operators.lateness import flag_late, utc_day
from areapanel.plans.revisions import APPLY_REVISIONS_SQL, upserted_releases
from areapanel.session import fresh_dir
from areapanel.sources.sinks import read_if_written, read_parquet, sink_parquet, sink_parquet_by
from areapanel.streaming.releases import run_until_caught_up
from areapanel.streaming.sources import REVISIONS_SCHEMA, revisions_stream

LATE_SCHEMA = ("revision_id bigint, published_at timestamp, ingested_at timestamp, state string, "
               "district string, year int, change_kind string, watermark timestamp")
COUNTS_SCHEMA = "area_key string, day date, upserts bigint, deletes bigint"
SEEN_SCHEMA = "batch_id bigint, last_arrival bigint, before bigint, through bigint"
WINNERS_SCHEMA = ("state string, district string, year int, change_kind string, total_ipc_crimes double, "
                  "revision_id bigint, published_at timestamp, batch_id bigint")


@dataclass(frozen=True)
class RevisionStreamState:
    """Folders of one revisions-stream job: checkpoint, state tables and outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def seen(self) -> str:
        return f"{self.root}/state/seen_max"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    @property
    def counts(self) -> str:
        return f"{self.root}/state/daily_counts"

    @property
    def winners(self) -> str:
        return f"{self.root}/state/winners"

    @property
    def deduped(self) -> str:
        return f"{self.root}/deduped"

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def base(self) -> str:
        return f"{self.root}/state/base"


def first_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries with repeats of a revision id dropped; seen ids are kept in the checkpoint."""
    return revisions_stream(spark, folder).dropDuplicates(["revision_id"])


def stream_revision_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each revision once, over the whole feed and across a restart."""
    state = RevisionStreamState(root or fresh_dir(spark, "stream_revision_dedup"))
    for _ in range(2):
        writer = (first_delivery_stream(spark, folder).writeStream.format("parquet")
                  .option("path", state.deduped).option("checkpointLocation", state.checkpoint))
        run_until_caught_up(writer)
    return read_parquet(spark, state.deduped, REVISIONS_SCHEMA)


@dataclass(frozen=True)
class Seen:
    """What earlier batches leave behind, in microseconds: the last arrival and two maxima of ``published_at``.

    Deliveries that arrive at the same instant don't see each other, also when
    a batch ends between them: those see ``before``, later ones ``through``.
    """

    last_arrival: int
    before: int | None
    through: int

    def maximum(self) -> Column:
        tied = F.unix_micros("ingested_at") == self.last_arrival
        return F.timestamp_micros(F.when(tied, F.lit(self.before).cast("long")).otherwise(F.lit(self.through)))


def _seen_before(spark: SparkSession, state: RevisionStreamState, batch_id: int) -> Seen | None:
    """The newest record of the batches before ``batch_id``; the table holds one row per batch."""
    seen = read_if_written(spark, state.seen, SEEN_SCHEMA)
    if seen is None:
        return None
    row = seen.where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).first()
    return None if row is None else Seen(row["last_arrival"], row["before"], row["through"])


def _seen_after(batch: DataFrame, seen: Seen | None) -> Seen | None:
    """The record after ``batch``; a delivery older than the last recorded arrival is an error."""
    arrival, published = F.unix_micros("ingested_at"), F.unix_micros("published_at")
    first, last, newest = batch.agg(F.min(arrival), F.max(arrival), F.max(published)).first()
    if last is None:
        return seen
    if seen is not None and first < seen.last_arrival:
        raise ValueError("a delivery arrived before the last one already processed; lateness can't be told")
    before = batch.where(arrival < last).agg(F.max(published)).first()[0]
    if seen is None:
        return Seen(last, before, newest)
    earlier = seen.before if last == seen.last_arrival else max(seen.through, before or seen.through)
    return Seen(last, earlier, max(seen.through, newest))


def process_revision_batch(batch: DataFrame, batch_id: int, state: RevisionStreamState) -> None:
    """Flag late deliveries, store them, count the rest per area and day, and record the watermark state."""
    spark = batch.sparkSession
    seen = _seen_before(spark, state, batch_id)
    flagged = flag_late(batch, carried_max=None if seen is None else seen.maximum())
    flagged = flagged.withColumn("batch_id", F.lit(batch_id).cast("long"))
    flagged = flagged.persist()
    late = flagged.where("late").select(
        "revision_id", "published_at", "ingested_at", "state", "district", "year", "change_kind",
        "watermark", "batch_id")
    sink_parquet_by(late, state.late, "batch_id")
    on_time = flagged.where(~F.col("late"))
    counts = on_time.groupBy(normalize_key("state").alias("area_key"), utc_day("published_at").alias("day")).agg(
        F.count(F.when(F.col("change_kind") == "upsert", 1)).alias("upserts"),
        F.count(F.when(F.col("change_kind") == "delete", 1)).alias("deletes"))
    sink_parquet_by(counts.withColumn("batch_id", F.lit(batch_id).cast("long")), state.counts, "batch_id")
    after = _seen_after(flagged, seen)
    if after is not None:
        sink_parquet_by(spark.createDataFrame([(batch_id, after.last_arrival, after.before, after.through)],
                                              SEEN_SCHEMA), state.seen, "batch_id")
    flagged.unpersist()


def track_lateness(spark: SparkSession, folder: str, state: RevisionStreamState) -> None:
    """Run the lateness stream over every delivery that has landed."""
    writer = (first_delivery_stream(spark, folder).writeStream
              .foreachBatch(lambda df, epoch: process_revision_batch(df, epoch, state))
              .option("checkpointLocation", state.checkpoint))
    run_until_caught_up(writer)


def read_late(spark: SparkSession, state: RevisionStreamState) -> DataFrame:
    late = read_if_written(spark, state.late, LATE_SCHEMA + ", batch_id bigint")
    return spark.createDataFrame([], LATE_SCHEMA) if late is None else late.drop("batch_id")


def read_daily_counts(spark: SparkSession, state: RevisionStreamState) -> DataFrame:
    """Per (area, day) counts over all batches: the sum of each batch's partial counts."""
    partial = read_if_written(spark, state.counts, COUNTS_SCHEMA + ", batch_id bigint")
    if partial is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return partial.groupBy("area_key", "day").agg(
        F.sum("upserts").cast("long").alias("upserts"), F.sum("deletes").cast("long").alias("deletes"))


def stream_late_revisions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Revisions that arrived more than a day behind the stream's watermark, from the side table."""
    state = RevisionStreamState(root or fresh_dir(spark, "stream_late"))
    track_lateness(spark, folder, state)
    track_lateness(spark, folder, state)
    return read_late(spark, state)


def stream_revision_daily_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upserts and deletes per area and publication day, late deliveries discarded."""
    state = RevisionStreamState(root or fresh_dir(spark, "stream_daily"))
    track_lateness(spark, folder, state)
    track_lateness(spark, folder, state)
    return read_daily_counts(spark, state)


def store_batch_winners(batch: DataFrame, batch_id: int, state: RevisionStreamState) -> None:
    """Store this batch's winning revision per key; a replayed batch overwrites its own winners.

    The winner over the whole feed is the maximum of the per-batch winners.
    A maximum depends neither on the order of the batches nor on repeated
    deliveries, so no state of seen revisions is needed.
    """
    winners = rev.winning_revisions(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
    sink_parquet_by(winners, state.winners, "batch_id")


def maintain_revised_table(spark: SparkSession, folder: str, keyed: DataFrame, state: RevisionStreamState) -> None:
    """Take in all landed revisions, then replace the maintained table once.

    The table is the keyed base with the winners over all batches applied, so
    a run that stops between the two steps is made good by the next one.
    """
    base = read_if_written(spark, state.base, rev.KEYED_SCHEMA)
    if base is None:
        sink_parquet(keyed, state.base)
        base = read_parquet(spark, state.base, rev.KEYED_SCHEMA)
    writer = (revisions_stream(spark, folder).writeStream
              .foreachBatch(lambda df, epoch: store_batch_winners(df, epoch, state))
              .option("checkpointLocation", state.checkpoint))
    run_until_caught_up(writer)
    winners = read_if_written(spark, state.winners, WINNERS_SCHEMA)
    if winners is None:
        winners = spark.createDataFrame([], WINNERS_SCHEMA)
    sink_parquet(rev.apply_winners(base, rev.combine_winners(winners.drop("batch_id"))), state.table)


def stream_revisions_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The keyed table maintained from the revisions stream, after a restart; equals the batch result."""
    state = RevisionStreamState(root or fresh_dir(spark, "stream_upsert"))
    base = upserted_releases(spark, folder)
    maintain_revised_table(spark, folder, base, state)
    maintain_revised_table(spark, folder, base, state)
    return read_parquet(spark, state.table, rev.REVISED_SCHEMA).select(*rev.KEY, "total_ipc_crimes", "revision_id")


_FIRST = "d AS (SELECT DISTINCT ON (revision_id) * FROM ipc_revisions)"
_WATERMARK = """inst AS (SELECT ingested_at, MAX(published_at) AS m FROM ipc_revisions GROUP BY ingested_at),
run AS (SELECT ingested_at, MAX(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                            - INTERVAL 1 DAY AS watermark FROM inst),
f AS (SELECT d.*, run.watermark FROM d JOIN run USING (ingested_at))"""

STREAM_REVISION_DEDUP_SQL = f"""WITH {_FIRST}
SELECT revision_id, published_at, ingested_at, state, district, year, total_ipc_crimes, change_kind, note FROM d"""

STREAM_LATE_REVISIONS_SQL = f"""WITH {_FIRST}, {_WATERMARK}
SELECT revision_id, published_at, ingested_at, state, district, year, change_kind, watermark
FROM f WHERE published_at < watermark"""

STREAM_REVISION_DAILY_COUNTS_SQL = f"""WITH {_FIRST}, {_WATERMARK}
SELECT upper(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) AS area_key,
       CAST(timezone('UTC', published_at) AS DATE) AS day,
       CAST(COUNT(*) FILTER (WHERE change_kind = 'upsert') AS BIGINT) AS upserts,
       CAST(COUNT(*) FILTER (WHERE change_kind = 'delete') AS BIGINT) AS deletes
FROM f WHERE NOT coalesce(published_at < watermark, false) GROUP BY 1, 2"""

STREAM_REVISIONS_UPSERT_SQL = APPLY_REVISIONS_SQL
