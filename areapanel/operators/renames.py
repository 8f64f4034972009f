"""Subareas that vanish from the releases, linked to the new name they probably go on under."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapanel.session import materialize


def name_pairs(spans: DataFrame, until: int, least: float = 0.5) -> DataFrame:
    """Vanished subareas and those of the same area that appear the year after: (area, last_year, district, new_district, similarity).

    ``spans`` holds (area, district, first_year, last_year).  Similarity is 1
    minus the edit distance over the longer name's length; pairs below
    ``least`` are left out, most of them by their lengths alone.
    """
    gone = spans.where(F.col("last_year") < until).select("area", "district", "last_year")
    new = spans.select("area", F.col("district").alias("new_district"), (F.col("first_year") - 1).alias("last_year"))
    one, other = F.length("district"), F.length("new_district")
    longer = F.greatest(one, other)
    pairs = gone.join(new, ["area", "last_year"]).where(F.least(one, other) >= least * longer)
    similarity = 1 - F.levenshtein("district", "new_district") / longer
    return pairs.select("area", "last_year", "district", "new_district", similarity.alias("similarity")).where(
        F.col("similarity") >= least)


def match_best_first(pairs: DataFrame) -> DataFrame:
    """Take the most similar pair of each area and year first, then the best of names still free, and so on.

    Ties go to the smaller district, then the smaller new_district.  A pair
    that is the best of both its names is always taken, so each round takes
    all of those at once, wherever they lie, and drops the pairs that share a
    name with them; a few rounds settle all names.
    """
    found = None
    pairs = materialize(pairs)
    order = F.struct((-F.col("similarity")).alias("s"), "district", "new_district")
    while not pairs.isEmpty():
        best = [F.min(order).over(Window.partitionBy("area", "last_year", name)) for name in ("district", "new_district")]
        ranked = pairs.select("*", order.alias("_this"), *[b.alias(f"_best{i}") for i, b in enumerate(best)])
        taken = materialize(ranked.where("_this = _best0 and _this = _best1").select(pairs.columns))
        found = taken if found is None else found.unionByName(taken)
        for name in ("district", "new_district"):
            pairs = pairs.join(taken.select("area", "last_year", name), ["area", "last_year", name], "left_anti")
        pairs = materialize(pairs)
    return pairs if found is None else found


def subarea_renames(rows: DataFrame, until: int) -> DataFrame:
    """One row per subarea of ``rows`` (area, district, year) gone before ``until``, with its likely new name.

    ``new_district`` and ``similarity`` are null where no name matches.
    """
    spans = materialize(rows.groupBy("area", "district").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    matched = match_best_first(name_pairs(spans, until))
    gone = spans.where(F.col("last_year") < until).drop("first_year")
    return gone.join(matched, ["area", "district", "last_year"], "left").select(
        "area", "district", "last_year", "new_district", "similarity")
