"""Forecasts of subareas, areas and the nation, changed as little as possible so that they add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.operators.models import forecast, ridge_lines
from areapanel.session import materialize

# A task sorts and adds up the rows of its subareas in memory, so their number is bounded.
ROWS_PER_TASK = 250_000


def base_forecasts(rows: DataFrame, by: list[str], first: int, last: int) -> DataFrame:
    """(*by, year, base, v): the ridge line of each unit's yearly figures, and their mean, at least 1."""
    lines = ridge_lines(rows.groupBy(*by, "year").agg(F.sum("total_ipc_crimes").alias("total_crimes")), by=by, with_means=True)
    scale = F.greatest("mean_y", F.lit(1.0))
    return forecast(lines.withColumn("v", scale), first, last, [*by, "v"]).select(
        *by, "year", F.col("prediction").alias("base"), "v")


def dealt_by_subarea(rows: DataFrame) -> DataFrame:
    """The rows of each subarea in one partition, in as many partitions as their number calls for."""
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, "area", "district")


def combined(sums: str, spread: str) -> tuple[F.Column, F.Column]:
    """Middle and spread of a unit's own ``base`` and the sum of its parts, the less certain one counting less."""
    weight = 1 / F.col(spread) + 1 / F.col("v")
    return (F.col(sums) / F.col(spread) + F.col("base") / F.col("v")) / weight, 1 / weight


def reconciled_forecasts(rows: DataFrame, subareas: DataFrame, first: int, last: int) -> DataFrame:
    """Forecasts for which areas equal the sum of their subareas and the nation that of its areas.

    ``rows`` holds (area, district, year, total_ipc_crimes), ``subareas`` the
    distinct (area, district) to forecast; areas and the nation have figures
    of all rows.  Of all forecasts that add up, these have the smallest sum of
    (forecast - base)^2 / v over all units, v being the unit's mean figure.

    In a tree that minimum has a closed form: going up, each unit's own
    forecast is averaged with the sum of its parts; going down, what is still
    missing is dealt out in proportion to the spreads.  So it takes one
    aggregation and one join per level, and no matrix over all units.
    """
    own = dealt_by_subarea(rows).join(subareas, ["area", "district"], "left_semi")
    parts = materialize(base_forecasts(own, ["area", "district"], first, last))
    sums = parts.groupBy("area", "year").agg(F.sum("base").alias("sum"), F.sum("v").alias("spread"))
    middle, spread = combined("sum", "spread")
    areas = materialize(base_forecasts(rows, ["area"], first, last).join(sums, ["area", "year"]).withColumns(
        {"middle": middle, "area_spread": spread}))
    sums = areas.groupBy("year").agg(F.sum("middle").alias("middle_sum"), F.sum("area_spread").alias("spread_sum"))
    middle, _ = combined("middle_sum", "spread_sum")
    nation = materialize(base_forecasts(rows, [], first, last).join(sums, "year").withColumn("forecast", middle))

    missing = nation.select("year", ((F.col("forecast") - F.col("middle_sum")) / F.col("spread_sum")).alias("missing"))
    areas = areas.join(missing, "year").withColumn("forecast", F.col("middle") + F.col("area_spread") * F.col("missing"))
    missing = areas.select("area", "year", ((F.col("forecast") - F.col("sum")) / F.col("spread")).alias("missing"))
    parts = parts.join(missing, ["area", "year"]).withColumn("forecast", F.col("base") + F.col("v") * F.col("missing"))

    none = F.lit(None).cast("string")
    levels = {"subarea": parts, "area": areas.withColumn("district", none),
              "nation": nation.withColumns({"area": none, "district": none})}
    named = [df.select(F.lit(level).alias("level"), "area", "district", "year", "base", "forecast") for level, df in levels.items()]
    return named[0].unionByName(named[1]).unionByName(named[2])
