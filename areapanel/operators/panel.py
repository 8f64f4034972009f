"""The area-year panel and the totals, rankings and orderings built on it.

The panel sums the clean measure per (area, year).  Spark plans every
group-by here as a partial aggregation before the shuffle, so even an area
holding a third of all rows sends only one partial sum per task across the
network; the panel itself has one row per area and year, so it is small
whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.functions.text import normalize_key
from areapanel.session import materialize


def area_year_totals(clean: DataFrame, area: str = "state", year: str = "year",
                     value: str = "total_ipc_crimes", out: str = "total_crimes") -> DataFrame:
    """Sum the measure per area and year; null area and null year each form their own group.

    The sum is taken in the measure's own type (exact for whole counts and
    decimals) and cast to double last.
    """
    return clean.groupBy(area, year).agg(F.sum(value).cast("double").alias(out))


def area_totals(panel: DataFrame, area: str = "state", total: str = "total_crimes",
                keep_null_area: bool = True) -> DataFrame:
    """Sum the panel per area over all years, null years included."""
    df = panel if keep_null_area else panel.where(F.col(area).isNotNull())
    return df.groupBy(area).agg(F.sum(total).alias(total))


def yearly_totals(panel: DataFrame, year: str = "year", total: str = "total_crimes") -> DataFrame:
    """Sum the panel per non-null year over all areas, null area included."""
    return panel.where(F.col(year).isNotNull()).groupBy(year).agg(F.sum(total).alias(total))


def area_total_extrema(totals: DataFrame, area: str = "state", total: str = "total_crimes") -> DataFrame:
    """One row: the smallest and largest area total, null area left out."""
    return totals.where(F.col(area).isNotNull()).agg(
        F.min(total).alias("min_total"), F.max(total).alias("max_total"))


def overall_stats(panel: DataFrame, total: str = "total_crimes") -> DataFrame:
    """One row over all panel rows (null keys included): count, sum, mean, maximum, minimum."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(total).alias("sum_total"),
        (F.sum(total) / F.count(F.lit(1))).alias("mean_total"),
        F.max(total).alias("max_total"),
        F.min(total).alias("min_total"),
    )


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias(name))


def filter_year_range(df: DataFrame, first: int = 2001, last: int = 2014, year: str = "year") -> DataFrame:
    """Keep rows with ``first <= year <= last``; null years drop."""
    return df.where(F.col(year).between(first, last))


def project_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Narrow to the given columns (model inputs or outputs); the scan reads only these."""
    return df.select(*columns)


def sort_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort by the keys, nulls first (a range-partitioned total sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` without moving every row into one task.

    Rows are range-partitioned on the order and sorted within each partition,
    and that layout is checkpointed, so every later read sees the same
    partitions in the same order.  A row's position is its index inside its
    partition plus the row count of all earlier partitions; only one count per
    partition travels to a single task.  Rows equal in every order column get
    distinct, interchangeable positions.
    """
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    part = F.spark_partition_id()
    tagged = laid_out.select(
        "*", part.alias("_range_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_local"))
    sizes = tagged.groupBy("_range_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_range_part")
            .select((F.col("_offset") + F.col("_local") + F.lit(1)).alias(name), *df.columns))


def order_by_total(area: str = "state", total: str = "total_crimes") -> list[Column]:
    """Largest total first, ties by area name in binary string order."""
    return [F.col(total).desc(), F.col(area).asc()]


def sort_by_total(totals: DataFrame, area: str = "state", total: str = "total_crimes") -> DataFrame:
    """Non-null areas, largest total first, ties by area name."""
    return totals.where(F.col(area).isNotNull()).orderBy(*order_by_total(area, total))


def top_k_areas(totals: DataFrame, k: int = 10, area: str = "state", total: str = "total_crimes",
                rank: str = "rank") -> DataFrame:
    """The k largest non-null areas, numbered 1..k; tied areas get distinct ranks by name.

    ``orderBy(...).limit(k)`` plans as a top-k per task and a merge of k rows
    each, so no full sort runs; the numbering window then sees only k rows.
    """
    top = totals.where(F.col(area).isNotNull()).orderBy(*order_by_total(area, total)).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order_by_total(area, total))).cast("int").alias(rank),
        area, total)


def rank_areas(totals: DataFrame, k: int = 10, area: str = "state", total: str = "total_crimes") -> DataFrame:
    """``(rank, area, total)`` of the top ``k`` areas; tied areas get distinct consecutive ranks."""
    return top_k_areas(totals, k, area, total)


def areas_by_total(totals: DataFrame, area: str = "state", total: str = "total_crimes",
                   position: str = "position") -> DataFrame:
    """All non-null areas, largest total first, numbered from 1."""
    ranked = with_position(totals.where(F.col(area).isNotNull()).select(area, total),
                           order_by_total(area, total), position)
    return ranked.select(F.col(position).cast("int").alias(position), area, total)


def sort_panel(panel: DataFrame, area: str = "state", year: str = "year",
               position: str = "position") -> DataFrame:
    """The panel numbered in ascending (area, year) order, nulls first in both."""
    return with_position(panel, [F.col(area).asc_nulls_first(), F.col(year).asc_nulls_first()], position)


def preview_rows(df: DataFrame, order: list[str], n: int = 10, position: str = "position") -> DataFrame:
    """The first ``n`` rows in a fixed ascending order (nulls first), numbered 1..n."""
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias(position), *df.columns)


def area_key_counts(clean: DataFrame, area: str = "state") -> DataFrame:
    """Each distinct non-null raw area spelling with its normalised key and clean row count."""
    return (clean.where(F.col(area).isNotNull()).groupBy(area)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(area, normalize_key(area).alias("area_key"), "n_rows"))


def normalized_area_panel(clean: DataFrame, area: str = "state", year: str = "year",
                          value: str = "total_ipc_crimes") -> DataFrame:
    """Totals per (normalised area key, year) and how many raw spellings each key folds."""
    return (clean.withColumn("area_key", normalize_key(area))
            .groupBy("area_key", year)
            .agg(F.sum(value).cast("double").alias("total_crimes"),
                 F.count_distinct(F.col(area)).alias("n_spellings")))


def year_over_year(panel: DataFrame, area: str = "state", year: str = "year",
                   total: str = "total_crimes") -> DataFrame:
    """Per area and year: the previous reported year's total, the change and the growth rate.

    The window is partitioned by area, so each area's years are ordered in
    its own task.  ``previous_total`` is null when the year before is not
    reported (gaps are not filled); the growth rate is null then and when the
    previous total is 0.
    """
    w = Window.partitionBy(area).orderBy(year)
    prev_year = F.lag(year).over(w)
    prev_total = F.lag(total).over(w)
    consecutive = prev_year == F.col(year) - 1
    rows = panel.where(F.col(area).isNotNull() & F.col(year).isNotNull())
    return rows.select(
        area, year, total,
        F.when(consecutive, prev_total).alias("previous_total")).select(
        "*",
        (F.col(total) - F.col("previous_total")).alias("change"),
        F.when(F.col("previous_total") != 0,
               (F.col(total) - F.col("previous_total")) / F.col("previous_total")).alias("growth"))
