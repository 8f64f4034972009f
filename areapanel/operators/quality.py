"""Data-quality views of the releases: overlaps, gaps, area drift and sizing estimates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.functions.text import as_double_measure, normalize_key
from areapanel.operators.prepare import KEPT_COLUMNS, MEASURE, normalize_columns, union_by_name


def overlapping_keys(canonical: DataFrame, releases: Sequence[str]) -> DataFrame:
    """Subarea-years reported more than once, within or across releases, with their spread.

    The key is (state, district) normalised, plus year; rows with a null key
    part or no numeric measure are left out.  ``exact_repeats`` counts rows
    that repeat an earlier (release, raw state, raw district, year, value).
    Distinct rows are counted by a first aggregation, which combines repeats
    on the map side, so the per-key step sees each distinct row once.  Almost
    every key is unique, so the ``releases`` that hold it are counted by one
    maximum each instead of a set per key.
    """
    rows = canonical.where(F.col("total_ipc_crimes").isNotNull()).select(
        "release", "state", "district", "year", "total_ipc_crimes",
        normalize_key("state").alias("k_state"), normalize_key("district").alias("k_district"))
    rows = rows.where(F.col("k_state").isNotNull() & F.col("k_district").isNotNull() & F.col("year").isNotNull())
    distinct_rows = rows.groupBy("k_state", "k_district", "year", "release", "state", "district",
                                 "total_ipc_crimes").agg(F.count(F.lit(1)).alias("_n"))
    grouped = distinct_rows.groupBy("k_state", "k_district", "year").agg(
        F.sum("_n").alias("n_rows"),
        reduce(add, [F.max((F.col("release") == r).cast("long")) for r in releases]).alias("n_releases"),
        F.min("total_ipc_crimes").alias("min_total"),
        F.max("total_ipc_crimes").alias("max_total"),
        F.count(F.lit(1)).alias("_distinct"))
    return grouped.where(F.col("n_rows") > 1).select(
        F.col("k_state").alias("state"), F.col("k_district").alias("district"), "year", "n_rows",
        "n_releases", "min_total", "max_total", (F.col("n_rows") - F.col("_distinct")).alias("exact_repeats"))


def year_gaps(clean: DataFrame) -> DataFrame:
    """Subareas with missing years between their first and last reported year."""
    rows = clean.where(F.col("state").isNotNull() & F.col("district").isNotNull() & F.col("year").isNotNull())
    spans = rows.groupBy(F.upper("state").alias("state"), F.upper("district").alias("district")).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").cast("int").alias("n_years"))
    missing = (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("int")
    return spans.withColumn("missing", missing).where(F.col("missing") > 0)


def area_drift(clean: DataFrame, before: int = 2013, after: int = 2014) -> DataFrame:
    """Subareas whose set of area keys differs between two years, with the smallest key of each.

    The sets are built per subarea by one aggregation; a subarea belongs to
    only a few areas, so each set stays small.
    """
    rows = clean.where(F.col("year").isin(before, after)).select(
        "year", normalize_key("district").alias("district"), normalize_key("state").alias("area"))
    sets = rows.groupBy("district").agg(
        F.array_sort(F.collect_set(F.when(F.col("year") == before, F.col("area")))).alias("_a"),
        F.array_sort(F.collect_set(F.when(F.col("year") == after, F.col("area")))).alias("_b"),
        F.count(F.lit(1)).alias("n_rows"))
    return sets.where((F.size("_a") > 0) & (F.size("_b") > 0) & (F.col("_a") != F.col("_b"))).select(
        "district", F.array_min("_a").alias(f"area_{before}"), F.array_min("_b").alias(f"area_{after}"), "n_rows")


def approx_subareas(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per non-null raw area: an approximate distinct count of subareas (HyperLogLog++) and exact rows."""
    return clean.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.approx_count_distinct("district", rsd).alias("approx_subareas"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per non-null raw area: approximate median and 90th percentile of the subarea-year measure."""
    q = F.percentile_approx("total_ipc_crimes", [0.5, 0.9], accuracy)
    return clean.where(F.col("state").isNotNull()).groupBy("state").agg(
        q.alias("_q"), F.count(F.lit(1)).alias("n_rows")).select(
        "state", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"), "n_rows")


def offence_sum_mismatches(releases: dict[str, DataFrame], mapping: dict[str, str]) -> DataFrame:
    """Release rows whose reported total differs from the sum of their offence counts.

    Offence counts are every column a release has besides the four kept ones
    (names may differ between releases); text counts are read as numbers.  Only
    rows where the total and every count are numeric are compared.
    """
    parts = []
    for release, df in releases.items():
        named = normalize_columns(df, mapping)
        types = {f.name: f.dataType for f in named.schema.fields}
        offences = [c for c in named.columns if c not in KEPT_COLUMNS and mapping.get(c, c) not in KEPT_COLUMNS]
        counts = [as_double_measure(c, types[c]) for c in offences]
        total = as_double_measure(MEASURE, types[MEASURE])
        parts.append(named.select(
            F.lit(release).alias("release"), F.col("state").cast("string").alias("state"),
            F.col("district").cast("string").alias("district"), F.col("year").cast("int").alias("year"),
            total.alias("reported"),
            reduce(add, counts, F.lit(0.0)).alias("offence_sum")))  # null if any count is
    rows = union_by_name(*parts)
    return rows.where(F.col("reported") != F.col("offence_sum")).withColumn(
        "difference", F.col("reported") - F.col("offence_sum"))
