"""Firearm murder counts: text counts typed, parts checked and summed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.functions.text import whole_number_text
from areapanel.operators.models import ridge_lines


def typed_firearm_murders(df: DataFrame) -> DataFrame:
    """One row per input row with typed counts and whether licensed + unlicensed equals the total.

    A text count is its whole number when the text (outer white space removed)
    is digits only; the token ``NULL``, empty text and null become null.
    """
    licensed = whole_number_text(F.col("victims_of_murder_by_licensed_arms").cast("string"))
    unlicensed = whole_number_text(F.col("victims_of_murder_by_unlicensed_arms").cast("string"))
    typed = df.select(
        F.col("area_name").alias("area"), F.col("year").cast("int").alias("year"),
        F.col("victims_of_murder_by_fire_arms").cast("int").alias("victims"),
        licensed.alias("licensed"), unlicensed.alias("unlicensed"))
    return typed.withColumn("parts_match", (F.col("licensed") + F.col("unlicensed")) == F.col("victims"))


def yearly_firearm_totals(typed: DataFrame) -> DataFrame:
    """Per year: victims, licensed and unlicensed sums, rows, and rows missing a part."""
    missing = F.col("licensed").isNull() | F.col("unlicensed").isNull()
    return typed.groupBy("year").agg(
        F.sum("victims").cast("long").alias("victims"),
        F.sum("licensed").cast("long").alias("licensed"),
        F.sum("unlicensed").cast("long").alias("unlicensed"),
        F.count(F.lit(1)).alias("n_areas"),
        F.count(F.when(missing, 1)).alias("n_missing_parts"))


def licensed_share(typed: DataFrame) -> DataFrame:
    """Per area, over years with both parts known: the share of victims killed with licensed arms."""
    known = typed.where(F.col("licensed").isNotNull() & F.col("unlicensed").isNotNull())
    sums = known.groupBy("area").agg(
        F.count(F.lit(1)).alias("years"),
        F.sum("licensed").cast("long").alias("licensed"),
        F.sum("unlicensed").cast("long").alias("unlicensed"))
    both = F.col("licensed") + F.col("unlicensed")
    return sums.withColumn("licensed_share", F.when(both != 0, F.col("licensed") / both))


def licensed_share_trend(typed: DataFrame, reg_param: float = 0.3) -> DataFrame:
    """Per area: the ridge slope of the yearly licensed-arms share, over years with both parts known.

    One row per area with ``years``, the mean share, and ``slope`` (share
    points per year, the same ridge form as the crime trend); a positive
    slope means a growing share of licensed arms.  One grouped aggregation
    fits every area at once.
    """
    known = typed.where(F.col("licensed").isNotNull() & F.col("unlicensed").isNotNull()
                        & ((F.col("licensed") + F.col("unlicensed")) > 0))
    shares = known.select("area", "year",
                          (F.col("licensed") / (F.col("licensed") + F.col("unlicensed"))).alias("share"))
    lines = ridge_lines(shares, "year", "share", by=["area"], reg_param=reg_param, with_means=True)
    return lines.select("area", F.col("n_train").alias("years"), F.col("mean_y").alias("mean_share"), "slope")
