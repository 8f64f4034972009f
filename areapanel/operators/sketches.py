"""Distinct subareas over any span of years, from one small mergeable summary per state and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^13 registers: a standard error near 1% in at most 8 KB per summary.
REGISTERS_LOG2 = 13


def yearly_summaries(keyed: DataFrame) -> DataFrame:
    """(state, year, subareas, n_rows) of rows (state, district, year): a sketch of the distinct districts, and their rows.

    Sketches are built per task and merged, so a large state isn't gathered anywhere.
    """
    return keyed.groupBy("state", "year").agg(
        F.hll_sketch_agg("district", REGISTERS_LOG2).alias("subareas"), F.count(F.lit(1)).alias("n_rows"))


def spans_of_years(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """(state, from_year, to_year, approx_subareas, n_rows) for every span from ``first`` to ``last`` with rows.

    Reads the summaries alone.  A district that reports in several years counts once.
    """
    spans = summaries.where(F.col("year").between(first, last)).select(
        "*", F.explode(F.sequence(F.lit(first), "year")).alias("from_year")).select(
        "*", F.explode(F.sequence("year", F.lit(last))).alias("to_year"))
    return spans.groupBy("state", "from_year", "to_year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("subareas")).alias("approx_subareas"), F.sum("n_rows").alias("n_rows"))
