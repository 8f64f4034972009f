"""Figures that releases leave out: totals summed from their offences, and years between two reports."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapanel.functions.text import as_double_measure
from areapanel.operators.offences import OFFENCE_HEADERS, OFFENCES
from areapanel.operators.prepare import KEPT_COLUMNS, MEASURE, RELEASE_HEADERS, conform_release, normalize_columns, union_by_name


def completed_rows(releases: dict[str, DataFrame]) -> DataFrame:
    """Every release row as (release, state, district, year, total_ipc_crimes, origin).

    A numeric total is ``reported``.  Where there is none but all offences are
    numeric, their sum stands in and the row is ``summed``.  Other rows have
    neither total nor origin.
    """
    parts = []
    for release, df in releases.items():
        named = normalize_columns(df, RELEASE_HEADERS | OFFENCE_HEADERS)
        types = {f.name: f.dataType for f in named.schema.fields}
        counts = [as_double_measure(o, types[o]) if o in types else F.lit(None).cast("double") for o in OFFENCES]
        rows = conform_release(named.withColumn("_summed", reduce(add, counts)), {}, keep=("_summed",))
        origin = F.when(F.col(MEASURE).isNotNull(), "reported").when(F.col("_summed").isNotNull(), "summed")
        parts.append(rows.select(F.lit(release).alias("release"), *[c for c in KEPT_COLUMNS if c != MEASURE],
                                 F.coalesce(MEASURE, "_summed").alias(MEASURE), origin.alias("origin")))
    return union_by_name(*parts)


def fill_gaps(restated: DataFrame) -> DataFrame:
    """Subarea years (area, district, year, total_ipc_crimes, estimated) with those between two reports filled in.

    Estimates lie on the straight line between the reports around them; years
    before the first and after the last report stay empty.
    """
    order = Window.partitionBy("area", "district").orderBy("year")
    figure = F.col("total_ipc_crimes")
    following = {"_year": F.lead("year").over(order), "_figure": F.lead(figure).over(order)}
    rows = restated.select("area", "district", "year", figure).withColumns(following)
    gaps = rows.where("_year > year + 1").withColumn("at", F.explode(F.sequence(F.col("year") + 1, F.col("_year") - 1)))
    share = (F.col("at") - F.col("year")) / (F.col("_year") - F.col("year"))
    estimates = gaps.select("area", "district", F.col("at").alias("year"),
                            (figure + (F.col("_figure") - figure) * share).alias("total_ipc_crimes"), F.lit(True).alias("estimated"))
    return rows.drop(*following).withColumn("estimated", F.lit(False)).unionByName(estimates)


def filled_panel(filled: DataFrame) -> DataFrame:
    """Per area and year: reported and estimated totals, both together, and the number of figures in each."""
    sums = {kind: F.coalesce(F.sum(F.when(when, F.col("total_ipc_crimes"))), F.lit(0.0))
            for kind, when in (("reported", ~F.col("estimated")), ("estimated", F.col("estimated")))}
    return filled.groupBy("area", "year").agg(
        sums["reported"].alias("reported_total"), sums["estimated"].alias("estimated_total"),
        (sums["reported"] + sums["estimated"]).alias("total_crimes"),
        F.count(F.when(~F.col("estimated"), 1)).alias("n_reported"), F.count(F.when(F.col("estimated"), 1)).alias("n_estimated"))
