"""Wide place-of-occurrence tables turned long, checked and summarised.

The wide tables carry their dimensions in the headers
(``{place}_{offence}`` or ``{place}_{offence}_{metric}``).  Headers are
parsed once from the schema; each row then becomes one row per place and
offence through a generator (``explode`` of an array of structs), which
needs no shuffle.  Row checks (a total column against its parts) are
row-wise expressions, so they too run without moving data.
"""

from __future__ import annotations

import re
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.functions.text import normalize_key

# Metric suffixes of the 2014 headers and the long-table column each fills.
METRICS = {"cases_reported": "cases", "value_of_property_stolen": "value_stolen"}
TOTAL_PLACE = "total"
SUBTOTAL_PREFIX = "TOTAL"
ALL_AREAS_ROW = "TOTAL (ALL AREAS)"
AMOUNT = "decimal(18,2)"


def snake_case_header(name: str) -> str:
    """``RiverOrSea_Robbery_Value of property stolen`` -> ``river_or_sea_robbery_value_of_property_stolen``.

    Camel-case words are split, letters lower-cased and every run of other
    characters (spaces, `` - ``, ``/``) becomes one underscore.
    """
    split = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name.strip())
    return re.sub(r"[^a-z0-9]+", "_", split.lower()).strip("_")


def snake_case_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its snake_case form, so CSV releases match the long-table operators."""
    return df.toDF(*[snake_case_header(c) for c in df.columns])


def parse_place_header(column: str, with_metric: bool) -> tuple[str, str, str | None] | None:
    """``(place, offence, metric)`` of a header, or None for other columns.

    Without a metric the header splits at its last underscore; with one, the
    known metric suffix comes off first.
    """
    metric = None
    stem = column
    if with_metric:
        for suffix in METRICS:
            if column.endswith("_" + suffix):
                metric, stem = suffix, column[: -len(suffix) - 1]
                break
        else:
            return None
    m = re.match(r"^(.+)_([^_]+)$", stem)
    return (m.group(1), m.group(2), metric) if m else None


def place_columns(df: DataFrame, id_cols: tuple[str, ...], with_metric: bool) -> dict[tuple[str, str], dict]:
    """Map ``(place, offence)`` to its metric columns, in header order."""
    out: dict[tuple[str, str], dict] = {}
    for c in df.columns:
        if c in id_cols:
            continue
        parsed = parse_place_header(c, with_metric)
        if parsed is None:
            continue
        place, offence, metric = parsed
        out.setdefault((place, offence), {})[METRICS[metric] if metric else "cases"] = c
    return out


def is_subtotal(name: Column) -> Column:
    """Subtotal rows: the name starts with TOTAL after upper-casing."""
    return F.upper(name).startswith(SUBTOTAL_PREFIX)


def places_long(df: DataFrame, area_col: str, with_metric: bool, keep_subtotals: bool = False,
                keep_total_place: bool = False) -> DataFrame:
    """One row per area row, place and offence: ``state, year, place, offence, cases[, value_stolen]``."""
    groups = place_columns(df, (area_col, "year"), with_metric)
    metrics = ["cases"] + (["value_stolen"] if with_metric else [])
    items = []
    for (place, offence), cols in groups.items():
        if place == TOTAL_PLACE and not keep_total_place:
            continue
        fields = [F.lit(place).alias("place"), F.lit(offence).alias("offence"),
                  F.col(cols["cases"]).cast("int").alias("cases")]
        if with_metric:
            fields.append(F.col(cols["value_stolen"]).cast(AMOUNT).alias("value_stolen"))
        items.append(F.struct(*fields))
    rows = df if keep_subtotals else df.where(~is_subtotal(F.col(area_col)))
    return rows.select(F.col(area_col).alias("state"), "year", F.explode(F.array(*items)).alias("_c")).select(
        "state", "year", "_c.place", "_c.offence", *[f"_c.{m}" for m in metrics])


def compare_sources(panel: DataFrame, places: DataFrame) -> DataFrame:
    """District cases (area_key, year, offence, cases) beside the total place's count of the long place tables.

    Offences that the place tables don't know are left out, as are subtotal
    rows.  A figure that only one side has is kept, without a difference.
    """
    totals = places.where((F.col("place") == TOTAL_PLACE) & F.col("cases").isNotNull()).withColumn(
        "area_key", normalize_key("state")).where(~is_subtotal(F.col("area_key")))
    keys = ["area_key", "year", "offence"]
    known = F.broadcast(places.select("offence").distinct())  # Named by the tables' headers, so a handful.
    district = panel.join(known, "offence").select(*keys, F.col("cases").alias("district_cases"))
    place = totals.groupBy(*keys).agg(F.sum("cases").cast("double").alias("place_cases"))
    return district.join(place, keys, "full").withColumn("difference", F.col("district_cases") - F.col("place_cases"))


def _sum_present(cols: list[Column]) -> Column:
    """Row-wise sum ignoring nulls; null when every part is null."""
    present = F.filter(F.array(*cols), lambda x: x.isNotNull())
    return F.when(F.size(present) > 0,
                  F.aggregate(present, F.lit(0).cast(AMOUNT), lambda acc, x: (acc + x).cast(AMOUNT)))


def total_mismatches(df: DataFrame, area_col: str, with_metric: bool) -> DataFrame:
    """Rows (subtotals included) whose total place differs from the sum of its other places.

    Returns ``(year, state, offence, metric, reported, parts, difference)`` with
    exact decimal amounts; metric is ``cases`` or ``value``.
    """
    groups = place_columns(df, (area_col, "year"), with_metric)
    offences = list(dict.fromkeys(o for (_, o) in groups))
    metric_names = {"cases": "cases"} | ({"value_stolen": "value"} if with_metric else {})
    items = []
    for offence in offences:
        for field, label in metric_names.items():
            total_col = groups.get((TOTAL_PLACE, offence), {}).get(field)
            if total_col is None:
                continue
            parts = [F.col(cols[field]).cast(AMOUNT) for (place, o), cols in groups.items()
                     if o == offence and place != TOTAL_PLACE and field in cols]
            items.append(F.struct(F.lit(offence).alias("offence"), F.lit(label).alias("metric"),
                                  F.col(total_col).cast(AMOUNT).alias("reported"),
                                  _sum_present(parts).alias("parts")))
    checked = df.select("year", F.col(area_col).alias("state"), F.explode(F.array(*items)).alias("_c")).select(
        "year", "state", "_c.offence", "_c.metric", "_c.reported", "_c.parts")
    return checked.where(F.col("reported") != F.col("parts")).withColumn(
        "difference", (F.col("reported") - F.col("parts")).cast(AMOUNT))


def subtotal_check(df: DataFrame, area_col: str) -> DataFrame:
    """Per year and measure column: the all-areas subtotal row against the sum of the detail rows.

    Each row is turned long (one value per measure column, exact decimals),
    then one narrow aggregation per (year, column) takes the subtotal row's
    value and the sum over detail rows.
    """
    measures = [c for c in df.columns if c not in (area_col, "year")]
    name = F.col(area_col)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("measure_column"), F.col(c).cast(AMOUNT).alias("v"))
                                for c in measures]))
    long = df.select("year", (~is_subtotal(name)).alias("_detail"),
                     (F.upper(name) == ALL_AREAS_ROW).alias("_all"), cells.alias("_c"))
    checked = long.groupBy("year", "_c.measure_column").agg(
        F.max(F.when(F.col("_all"), F.col("_c.v"))).alias("subtotal"),
        F.sum(F.when(F.col("_detail"), F.col("_c.v"))).cast(AMOUNT).alias("detail_sum"))
    return checked.withColumn("matches", F.col("subtotal") == F.col("detail_sum"))


def share_by_offence(long: DataFrame) -> DataFrame:
    """Per (year, place, offence): cases summed over areas and the place's share of the offence.

    The share divides by the offence's total over all places of that year, a
    window partitioned by (year, offence), so no single task sees all rows.
    """
    sums = long.groupBy("year", "place", "offence").agg(F.sum("cases").cast("long").alias("cases"))
    offence_total = F.sum("cases").over(Window.partitionBy("year", "offence"))
    return sums.withColumn("share", F.when(offence_total != 0, F.col("cases") / offence_total))


def value_per_case(long: DataFrame) -> DataFrame:
    """Per (place, offence): cases, stolen value and the average value per case (null for no cases)."""
    sums = long.groupBy("place", "offence").agg(
        F.sum("cases").cast("long").alias("cases"),
        F.sum("value_stolen").cast(AMOUNT).alias("value_stolen"))
    return sums.withColumn("value_per_case", F.when(
        F.col("cases") != 0, F.col("value_stolen").cast("double") / F.col("cases")))


def value_without_cases(long: DataFrame) -> DataFrame:
    """Cells that report stolen value but zero cases."""
    return long.where((F.col("cases") == 0) & (F.col("value_stolen") > 0)).select(
        "state", "place", "offence", "value_stolen")


# Place names of the 2013 headers and the 2014 spelling of the same place.
PLACE_VOCABULARY_2013_TO_2014 = {
    "residential_premises": "residence",
    "highways": "highways",
    "river_and_sea": "river_or_sea",
    "railways": "railways",
    "banks": "bank",
    "commercial_establishments": "comm_est",
    "other_places": "other_places",
}


def places_both_years(long_2013: DataFrame, long_2014: DataFrame,
                      vocabulary: dict[str, str] = PLACE_VOCABULARY_2013_TO_2014) -> DataFrame:
    """Both years' long tables under one place vocabulary (the 2014 spelling).

    The vocabulary is a handful of names, applied as a literal map lookup in
    the projection; places a year lacks (``atm`` and ``religious_places`` in
    2013) simply have no rows that year.  ``value_stolen`` is null for 2013.
    """
    lookup = F.create_map(*[F.lit(x) for pair in vocabulary.items() for x in pair])
    older = long_2013.select("state", "year", F.coalesce(lookup[F.col("place")], F.col("place")).alias("place"),
                             "offence", "cases", F.lit(None).cast(AMOUNT).alias("value_stolen"))
    return older.unionByName(long_2014.select("state", "year", "place", "offence", "cases", "value_stolen"))


def share_change(both_years: DataFrame, before: int = 2013, after: int = 2014) -> DataFrame:
    """Per place and offence: the place's share of the offence's cases in two years, and the change.

    Shares come from :func:`share_by_offence`; the two years are pivoted with
    the year values named, so the pivot needs no extra pass to find them.  A
    place one year lacks has a null share that year and a null change.
    """
    shares = share_by_offence(both_years.select("year", "place", "offence", "cases"))
    wide = shares.groupBy("place", "offence").pivot("year", [before, after]).agg(F.first("share"))
    return wide.select(
        "place", "offence",
        F.col(str(before)).alias(f"share_{before}"), F.col(str(after)).alias(f"share_{after}"),
        (F.col(str(after)) - F.col(str(before))).alias("change"))
