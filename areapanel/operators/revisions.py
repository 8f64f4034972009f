"""Keyed subarea-year tables: upserting releases and applying the revisions feed.

Both are "latest wins per key" problems, solved with one aggregation each
and no join: every candidate row carries a priority, and maxima per key pick
the winner.  Maxima combine on the map side, so a key holding a third of all
rows still sends one partial winner per task through the shuffle.  Where the
whole keyed table flows through (upserting releases, applying winners) the
maxima are fixed-width conditional ones, which Spark runs as hash
aggregation; choosing the winning revision among the revisions feed orders
by (published_at, revision_id) with a ``max`` over a struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.functions.text import normalize_key
from areapanel.operators.lateness import utc_day
from areapanel.session import materialize

KEY = ("state", "district", "year")
KEYED_SCHEMA = "state string, district string, year int, total_ipc_crimes double, release string"
REVISED_SCHEMA = "state string, district string, year int, total_ipc_crimes double, revision_id bigint"


def key_columns(state: str = "state", district: str = "district", year: str = "year") -> list[Column]:
    """The subarea-year key: state and district upper-cased with outer white space removed, and year.

    A name that is empty once stripped counts as missing, as in the clean table.
    """
    def part(name: str) -> Column:
        k = normalize_key(name)
        return F.when(k != "", k)

    return [part(state).alias("state"), part(district).alias("district"), F.col(year).cast("int").alias("year")]


def _non_null_key() -> Column:
    return F.col("state").isNotNull() & F.col("district").isNotNull() & F.col("year").isNotNull()


def upsert_releases(canonical: DataFrame, order: list[str]) -> DataFrame:
    """Apply releases in ``order`` to an empty keyed table: later releases replace earlier figures.

    ``canonical`` holds ``(release, state, district, year, total_ipc_crimes)``.
    Rows with a null key part or no numeric measure are ignored; within one
    release the largest measure wins.  Returns one row per key with the
    release the value came from.

    One hash aggregation per key keeps the latest release rank and, for each
    release, its largest measure; all buffers are fixed-width, so the map
    side combines in a hash table rather than sorting its rows.
    """
    rank = F.coalesce(*[F.when(F.col("release") == r, F.lit(i)) for i, r in enumerate(order)])
    rows = canonical.where(F.col("total_ipc_crimes").isNotNull()).select(
        *key_columns(), F.col("total_ipc_crimes"), rank.alias("_rank"))
    rows = rows.where(_non_null_key() & F.col("_rank").isNotNull())
    per_release = [F.max(F.when(F.col("_rank") == i, F.col("total_ipc_crimes"))).alias(f"_t{i}")
                   for i in range(len(order))]
    best = rows.groupBy(*KEY).agg(F.max("_rank").alias("_best"), *per_release)
    pick = F.col("_best") + 1
    return best.select(
        *KEY,
        F.element_at(F.array(*[F.col(f"_t{i}") for i in range(len(order))]), pick).alias("total_ipc_crimes"),
        F.element_at(F.array(*[F.lit(r) for r in order]), pick).alias("release"))


def first_deliveries(revisions: DataFrame) -> DataFrame:
    """One row per ``revision_id``.

    Repeated deliveries of a revision are identical copies of the whole row,
    so dropping exact repeats keeps each revision once; ``distinct`` runs as a
    hash aggregation that drops copies on the map side, where keeping one row
    per id of differing rows would need a sort-based aggregation.
    """
    return revisions.distinct()


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """The revision that wins per key: latest ``published_at``, ties to the larger ``revision_id``.

    Upserts without a value are ignored entirely, so they neither win nor
    hide an older revision.  Returns ``(state, district, year, change_kind,
    total_ipc_crimes, revision_id, published_at)`` in key form.
    """
    usable = revisions.where(~((F.col("change_kind") == "upsert") & F.col("total_ipc_crimes").isNull()))
    keyed = usable.select(*key_columns(), "published_at", "revision_id", "change_kind", "total_ipc_crimes")
    best = keyed.groupBy(*KEY).agg(
        F.max(F.struct("published_at", "revision_id", "change_kind", "total_ipc_crimes")).alias("_w"))
    return best.select(*KEY, "_w.change_kind", "_w.total_ipc_crimes", "_w.revision_id", "_w.published_at")


def combine_winners(winners: DataFrame) -> DataFrame:
    """Reduce several winner sets (say, one per micro-batch) to the winner per key.

    A maximum is order-independent, so the result is the same whatever order
    the sets arrived in.
    """
    best = winners.groupBy(*KEY).agg(
        F.max(F.struct("published_at", "revision_id", "change_kind", "total_ipc_crimes")).alias("_w"))
    return best.select(*KEY, "_w.change_kind", "_w.total_ipc_crimes", "_w.revision_id", "_w.published_at")


def merge_winners(keyed: DataFrame, winners: DataFrame) -> DataFrame:
    """Per key of a keyed table or of its winning revisions: ``before`` and ``after`` (null where absent), revision_id.

    Table rows and winners (each unique per key) are unioned with a side
    marker and reduced per key by one hash aggregation of fixed-width
    conditional maxima, so the whole merge is one shuffle on the key with a
    map-side combine.
    """
    base = keyed.select(*KEY, F.lit(0).alias("_p"), F.lit(False).alias("_delete"),
                        "total_ipc_crimes", F.lit(None).cast("long").alias("revision_id"))
    rev = winners.select(*KEY, F.lit(1).alias("_p"), (F.col("change_kind") == "delete").alias("_delete"),
                         "total_ipc_crimes", "revision_id")
    side = F.col("_p")
    merged = base.unionByName(rev).groupBy(*KEY).agg(
        F.max("_p").alias("_revised"),
        F.max(F.when(side == 1, F.col("_delete"))).alias("_delete"),
        F.max(F.when(side == 0, F.col("total_ipc_crimes"))).alias("_base_total"),
        F.max(F.when(side == 1, F.col("total_ipc_crimes"))).alias("_rev_total"),
        F.max(F.when(side == 1, F.col("revision_id"))).alias("revision_id"))
    after = F.when(F.col("_revised") == 0, F.col("_base_total")).when(~F.col("_delete"), F.col("_rev_total"))
    return merged.select(*KEY, F.col("_base_total").alias("before"), after.alias("after"), "revision_id")


def apply_winners(keyed: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply winning revisions to a keyed table: upserts set or insert, deletes remove."""
    return merge_winners(keyed, winners).where("after is not null").select(
        *KEY, F.col("after").alias("total_ipc_crimes"), "revision_id")


def apply_revisions(keyed: DataFrame, revisions: DataFrame) -> DataFrame:
    """The keyed table after the revisions feed: latest revision per key wins, deletes remove keys."""
    return apply_winners(keyed, winning_revisions(first_deliveries(revisions)))


def revised_totals(revised: DataFrame) -> DataFrame:
    """Per (state, year) of a revised keyed table: total, keys summed and keys a revision set."""
    return revised.groupBy("state", "year").agg(
        F.sum("total_ipc_crimes").alias("total_crimes"),
        F.count(F.lit(1)).alias("n_subareas"),
        F.count("revision_id").alias("n_revised"))


def revision_impact(keyed: DataFrame, revisions: DataFrame) -> DataFrame:
    """How much the revisions moved each (state, year) total, and how many keys they deleted.

    The merge per key already holds the figure before and after, so both sides
    are summed from one pass over the keyed table.
    """
    merged = merge_winners(keyed, winning_revisions(first_deliveries(revisions)))
    before, after = (F.coalesce(F.sum(c), F.lit(0.0)) for c in ("before", "after"))
    return merged.where("before is not null or after is not null").groupBy("state", "year").agg(
        before.alias("before_total"), after.alias("after_total"), (after - before).alias("change"),
        F.count(F.when(F.col("after").isNull(), 1)).alias("keys_deleted"))


def revision_history(revisions: DataFrame) -> DataFrame:
    """Every first delivery per subarea-year key in publication order, with whether it wins.

    ``revision_no`` numbers a key's revisions by (published_at, revision_id);
    ``wins`` marks the one :func:`apply_revisions` applies (upserts without a
    value never win).  The window is partitioned by key, and a key holds only
    the few revisions it ever received.
    """
    used = ["revision_id", "published_at", "change_kind", "total_ipc_crimes"]
    rows = first_deliveries(revisions.select(*KEY, *used)).select(*key_columns(), *used)
    usable = ~((F.col("change_kind") == "upsert") & F.col("total_ipc_crimes").isNull())
    w = Window.partitionBy(*KEY).orderBy("published_at", "revision_id")
    last_usable = Window.partitionBy(*KEY).orderBy(
        F.when(usable, 1).otherwise(0).desc(), F.col("published_at").desc(), F.col("revision_id").desc())
    return (rows.withColumn("revision_no", F.row_number().over(w).cast("int"))
            .withColumn("wins", usable & (F.row_number().over(last_usable) == 1)))


def monthly_vintages(keyed: DataFrame, revisions: DataFrame) -> DataFrame:
    """Yearly totals as they stood at the end of each month in which revisions were arriving (UTC).

    Returns (month, year, total_crimes, n_subareas, n_revised) for every month
    from the first arrival to the last; an empty feed gives no rows.  The keyed
    table is summed per year as it stands; a revised key then adds only the
    difference it makes in each month in which revisions of it arrived, and
    the differences are added up over the months.  So windows run over the
    revised keys alone, and the keyed table is not repeated for each month.
    """
    feed = first_deliveries(revisions.select("revision_id", "published_at", "ingested_at", *KEY, "change_kind",
                                             "total_ipc_crimes"))
    arrived = F.trunc(utc_day("ingested_at"), "month")
    first, last = (feed.agg(f(arrived)).scalar() for f in (F.min, F.max))
    usable = feed.where("not (change_kind = 'upsert' and total_ipc_crimes is null)")
    latest = F.max(F.struct("published_at", "revision_id", "change_kind", "total_ipc_crimes")).alias("latest")
    changes = usable.select(*key_columns(), arrived.alias("month"), "published_at", "revision_id", "change_kind",
                            "total_ipc_crimes").groupBy(*KEY, "month").agg(latest)
    changes = materialize(changes)
    base = keyed.select(*KEY, F.col("total_ipc_crimes").alias("base"))
    # The revised keys are few, so they are hashed; the keyed table isn't sorted for the join.
    revised = base.join(changes.select(*KEY).distinct().hint("shuffle_hash"), list(KEY), "left_semi")

    in_time = Window.partitionBy(*KEY).orderBy("month")
    so_far = changes.join(revised, list(KEY), "left").select(*KEY, "month", "base", F.max("latest").over(in_time).alias("w"))
    figure = F.when(F.col("w.change_kind") != "delete", F.col("w.total_ipc_crimes"))
    state = so_far.select(
        *KEY, "month", "base", F.coalesce(figure, F.lit(0.0)).alias("total_crimes"),
        figure.isNotNull().cast("long").alias("n_subareas"), figure.isNotNull().cast("long").alias("n_revised"))
    before = {"total_crimes": F.coalesce("base", F.lit(0.0)), "n_subareas": F.col("base").isNotNull().cast("long"),
              "n_revised": F.lit(0).cast("long")}
    sums = list(before)
    steps = state.select("year", "month", *[
        (F.col(c) - F.coalesce(F.lag(c).over(in_time), before[c])).alias(c) for c in sums])
    start = base.groupBy("year").agg(*[F.sum(value).alias(c) for c, value in before.items()]).withColumn("month", first)
    steps = materialize(steps.unionByName(start).groupBy("year", "month").agg(*[F.sum(c).alias(c) for c in sums]))
    months = steps.select("year").distinct().select("year", F.explode(F.sequence(
        first, last, F.expr("interval 1 month"))).alias("month"))
    by_month = Window.partitionBy("year").orderBy("month")
    return months.join(steps, ["year", "month"], "left").select(
        "month", "year", *[F.sum(F.coalesce(c, F.lit(0))).over(by_month).alias(c) for c in sums]).where("n_subareas > 0")
