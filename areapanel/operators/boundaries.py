"""The keyed subarea-year table restated on one release's areas, and subareas that left their own trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.operators.models import REG_PARAM, ridge_slope


def single_areas(rows: DataFrame, out: str) -> DataFrame:
    """(district, ``out``): the area of each district name that occurs under exactly one."""
    return rows.where("state is not null and district is not null").groupBy("district").agg(
        F.min("state").alias(out), F.max("state").alias("_last")).where(F.col(out) == F.col("_last")).drop("_last")


def moved_subareas(keyed: DataFrame, roster: DataFrame, since: int) -> DataFrame:
    """(district, new): subareas whose area in ``roster`` (state, district) differs from the one before ``since``.

    A subarea counts only if its name stands for one area both in the rows
    before ``since`` and in the roster.
    """
    earlier = single_areas(keyed.where(F.col("year") < since), "old")
    return earlier.join(single_areas(roster, "new"), "district").where("old <> new").select("district", "new")


def restate_rows(rows: DataFrame, moves: DataFrame, since: int) -> DataFrame:
    """Rows (state, district, year, ...) with ``area``: the new one for moved subareas before ``since``; and ``moved``."""
    new = F.when(F.col("year") < since, F.col("new"))
    return rows.join(moves, "district", "left").withColumns(
        {"area": F.coalesce(new, "state"), "moved": new.isNotNull()}).drop("state", "new")


def restate_areas(keyed: DataFrame, roster: DataFrame, since: int) -> DataFrame:
    """Move rows before ``since`` to the area that their subarea has in ``roster``; all other rows keep their area.

    Returns (area, district, year, total_ipc_crimes, moved).
    """
    return restate_rows(keyed, moved_subareas(keyed, roster, since), since).select(
        "area", "district", "year", "total_ipc_crimes", "moved")


def restated_panel(restated: DataFrame) -> DataFrame:
    """Per area and year: the total, the subareas summed and how many of them were moved."""
    return restated.groupBy("area", "year").agg(
        F.sum("total_ipc_crimes").alias("total_crimes"), F.count(F.lit(1)).alias("n_subareas"),
        F.count(F.when(F.col("moved"), 1)).alias("n_moved"))


def surges(restated: DataFrame, first: int = 2001, year: int = 2014, min_years: int = 5) -> DataFrame:
    """Score each subarea's figure of ``year`` against the ridge trend of its own years from ``first`` on.

    ``score`` is the distance from the trend in units of ``spread``, the root
    mean square distance of the training years, and null where they are all
    equal.  Subareas with fewer than ``min_years`` training years are left out.
    A subarea has one row a year, so the list of its years stays short.
    """
    trains = F.col("year").between(first, year - 1)
    rows = restated.where(F.col("year").between(first, year)).withColumns({
        "_x": F.when(trains, F.col("year").cast("double")), "_y": F.when(trains, F.col("total_ipc_crimes"))})
    fitted = rows.groupBy("area", "district").agg(
        F.max(F.when(F.col("year") == year, F.col("total_ipc_crimes"))).alias("actual"),
        ridge_slope("_x", "_y", REG_PARAM).alias("_slope"), F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"),
        F.count("_y").alias("n_train"), (F.min("_y") == F.max("_y")).alias("_flat"),
        F.collect_list(F.when(trains, F.struct("_x", "_y"))).alias("_train"))

    def line(x):
        return F.col("_my") + F.col("_slope") * (x - F.col("_mx"))

    squares = F.aggregate("_train", F.lit(0.0), lambda total, p: total + F.pow(p["_y"] - line(p["_x"]), F.lit(2.0)))
    spread = F.when(F.col("_flat"), F.lit(0.0)).otherwise(F.sqrt(squares / F.col("n_train")))
    return fitted.where(F.col("actual").isNotNull() & (F.col("n_train") >= min_years)).select(
        "area", "district", "actual", line(F.lit(float(year))).alias("expected"), "n_train", spread.alias("spread"),
    ).withColumn("score", F.when(F.col("spread") != 0, (F.col("actual") - F.col("expected")) / F.col("spread")))
