"""How revisions follow each other: those overtaken before they were released, and bursts of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapanel.functions.text import normalize_key
from areapanel.operators.revisions import KEY, key_columns
from areapanel.session import materialize


def superseded_revisions(revisions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each revision with its next release and whether a winning one arrived before that.

    ``revisions`` holds every revision once; upserts without a value are left
    out.  ``released_at`` is the first release of ``calendar`` after the
    revision arrived, null if there is none.  ``superseded`` tells whether a
    revision that wins over it (later publication, then larger id) had arrived
    by then; without a next release any that wins will do.

    A calendar has a few entries a month, so it enters each row as one sorted
    array.  Only the earliest arrival among the newer revisions of a key
    matters, which a running minimum gives without holding the key's rows.
    """
    releases = calendar.agg(F.sort_array(F.collect_set("released_at"))).scalar()
    usable = revisions.where("not (change_kind = 'upsert' and total_ipc_crimes is null)")
    keyed = usable.select(*key_columns(), "revision_id", "published_at", "ingested_at")
    newer = Window.partitionBy(*KEY).orderBy(F.desc("published_at"), F.desc("revision_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    overtaken = keyed.withColumns({"_newer": F.min("ingested_at").over(newer), "_releases": releases}).withColumn(
        "released_at", F.get(F.filter("_releases", lambda r: r > F.col("ingested_at")), F.lit(0)))
    in_time = F.col("released_at").isNull() | (F.col("_newer") < F.col("released_at"))
    return overtaken.withColumn("superseded", F.col("_newer").isNotNull() & in_time).drop("_newer", "_releases")


def backlog(superseded: DataFrame) -> DataFrame:
    """Per next release and state: how many revisions it had to take in, and how many of them for nothing."""
    return superseded.groupBy("released_at", "state").agg(
        F.count(F.lit(1)).alias("n_revisions"), F.count(F.when(F.col("superseded"), 1)).alias("n_superseded"))


def bursts(revisions: DataFrame, hours: int = 6) -> DataFrame:
    """Longest runs of an area's revisions that follow each other in under ``hours`` hours.

    ``revisions`` holds every revision once.  All revisions of an area within
    one slot of that length belong to one burst, so they are first summed per
    slot, and only the slots are put in order.
    """
    gap = hours * 3_600_000_000
    at = F.unix_micros("published_at")
    slots = materialize(revisions.groupBy(
        normalize_key("state").alias("area_key"), F.floor(at / gap).alias("slot"), normalize_key("district").alias("district")
    ).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n")))
    area = Window.partitionBy("area_key").orderBy("slot")
    ordered = slots.groupBy("area_key", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    begins = F.coalesce(F.col("first") - F.lag("last").over(area) >= gap, F.lit(True))
    burst = ordered.withColumn("begin", F.when(begins, F.col("first"))).select(
        "area_key", "slot", F.max("begin").over(area).alias("burst"))
    return slots.join(burst, ["area_key", "slot"]).groupBy("area_key", "burst").agg(
        F.timestamp_micros(F.min("first")).alias("first_published"), F.timestamp_micros(F.max("last")).alias("last_published"),
        F.sum("n").alias("n_revisions"), F.count_distinct("district").alias("n_subareas")).drop("burst")
