"""Lateness of deliveries against a watermark that follows the feed delivery by delivery.

The watermark before a delivery is the latest event time among all
deliveries that arrived strictly earlier, minus an allowed delay.  That is a
running maximum in arrival order, computed here without collecting the feed
into one task: rows are range-partitioned on arrival time (the layout is
checkpointed so both uses below see the same partitions), each partition
takes a running maximum with a partitioned window, and the maxima of all
earlier partitions (one row per partition) are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.functions.text import normalize_key
from areapanel.session import materialize


def running_max_before(df: DataFrame, order_col: str, value_col: str, out: str,
                       carried: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``value_col`` over rows with a strictly smaller ``order_col``.

    ``carried`` is a maximum from earlier input (say, earlier micro-batches) that
    every row also sees.  Rows with equal ``order_col`` never see each other.
    """
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_micros = F.unix_micros(F.col(order_col))
    laid_out = materialize(df.repartitionByRange(n, F.col(order_col)))
    ranged = laid_out.withColumn("_part", F.spark_partition_id())
    local_w = (Window.partitionBy("_part").orderBy(order_micros)
               .rangeBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local_max", F.max(value_col).over(local_w))
    part_max = ranged.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    before = part_max.select(
        "_part", F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prev_max"))
    joined = local.join(F.broadcast(before), "_part")
    parts = [F.col("_local_max"), F.col("_prev_max")] + ([carried] if carried is not None else [])
    return joined.withColumn(out, F.greatest(*parts)).drop("_part", "_local_max", "_prev_max")


def flag_late(deliveries: DataFrame, event_col: str = "published_at", arrival_col: str = "ingested_at",
              delay: str = "1 day", carried_max: Column | None = None) -> DataFrame:
    """Add ``watermark`` (null before the first delivery) and ``late`` (event time below it)."""
    with_max = running_max_before(deliveries, arrival_col, event_col, "_seen_max", carried_max)
    return (with_max
            .withColumn("watermark", F.col("_seen_max") - F.expr(f"INTERVAL {delay}"))
            .withColumn("late", F.coalesce(F.col(event_col) < F.col("watermark"), F.lit(False)))
            .drop("_seen_max"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def latency_profile(deliveries: DataFrame, area: str = "state", event_col: str = "published_at",
                    arrival_col: str = "ingested_at", key: str = "revision_id",
                    accuracy: int = 10000) -> DataFrame:
    """Per normalised area key: how long revisions took from publication to arrival.

    First deliveries only: repeats of a ``key`` are identical rows, dropped by
    ``distinct``.  ``p50_hours`` and ``p90_hours`` are approximate percentiles (values of real rows, rank error about ``1/accuracy``);
    ``share_over_one_day`` and the counts are exact.  All are partial
    aggregates, so a busy area is combined per task before the shuffle.
    """
    first = deliveries.select(key, area, event_col, arrival_col).distinct()
    hours = (F.unix_micros(F.col(arrival_col)) - F.unix_micros(F.col(event_col))) / F.lit(3_600_000_000.0)
    rows = first.select(normalize_key(area).alias("area_key"), hours.alias("_h"))
    q = F.percentile_approx("_h", [0.5, 0.9], accuracy)
    return rows.groupBy("area_key").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        q.alias("_q"),
        F.avg(F.when(F.col("_h") > 24, 1.0).otherwise(0.0)).alias("share_over_one_day"),
    ).select("area_key", "n_revisions", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
             "share_over_one_day")
