"""Queries over the place-of-occurrence tables and the firearm murder table.

Subtotal rows are the rows whose area name starts with TOTAL after
upper-casing; the long tables leave them and the ``total`` place out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areapanel.operators import firearms, places
from areapanel.operators.prepare import union_by_name
from areapanel.plans.common import sql_strip
from areapanel.sources.tables import read_table


def place_2013_long(spark: SparkSession, folder: str) -> DataFrame:
    """The wide 2013 table as one row per area, place and offence."""
    return places.places_long(read_table(spark, folder, "place_occurrence_2013"), "state_ut", False)


def place_2014_long(spark: SparkSession, folder: str) -> DataFrame:
    """The wide 2014 table as one row per area, place and offence, with cases and stolen value."""
    return places.places_long(read_table(spark, folder, "place_occurrence_2014"), "states_uts", True)


def place_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of either year whose reported total place differs from the sum of its places."""
    return union_by_name(
        places.total_mismatches(read_table(spark, folder, "place_occurrence_2013"), "state_ut", False),
        places.total_mismatches(read_table(spark, folder, "place_occurrence_2014"), "states_uts", True))


def subtotal_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each measure column's all-areas subtotal against the sum of the area rows, per year."""
    return union_by_name(
        places.subtotal_check(read_table(spark, folder, "place_occurrence_2013"), "state_ut"),
        places.subtotal_check(read_table(spark, folder, "place_occurrence_2014"), "states_uts"))


def place_share_by_offence(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each place in each offence's cases, per year, over all areas."""
    long = union_by_name(place_2013_long(spark, folder),
                         place_2014_long(spark, folder).drop("value_stolen"))
    return places.share_by_offence(long)


def value_per_case_2014(spark: SparkSession, folder: str) -> DataFrame:
    """Average stolen value per reported case for each 2014 place and offence."""
    return places.value_per_case(place_2014_long(spark, folder))


def value_without_cases_2014(spark: SparkSession, folder: str) -> DataFrame:
    """2014 cells that report stolen value but zero cases."""
    return places.value_without_cases(place_2014_long(spark, folder))


def firearm_murders_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The firearm table with its NULL tokens typed, and a flag for totals that disagree with parts."""
    return firearms.typed_firearm_murders(read_table(spark, folder, "firearm_murders"))


def firearm_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm murder victims per year over all areas."""
    return firearms.yearly_firearm_totals(firearm_murders_typed(spark, folder))


def firearm_licensed_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of firearm victims killed with licensed arms per area, where both parts are known."""
    return firearms.licensed_share(firearm_murders_typed(spark, folder))


_SPLIT = r"'^(.+)_([^_]+)$'"


def _long_2013(keep_subtotals: bool, keep_total: bool) -> str:
    where = [] if keep_subtotals else ["NOT starts_with(upper(state_ut), 'TOTAL')"]
    outer = [] if keep_total else [f"regexp_extract(name, {_SPLIT}, 1) <> 'total'"]
    w = f"WHERE {' AND '.join(where)}" if where else ""
    o = f"WHERE {' AND '.join(outer)}" if outer else ""
    return f"""SELECT state_ut AS state, year, regexp_extract(name, {_SPLIT}, 1) AS place,
       regexp_extract(name, {_SPLIT}, 2) AS offence, CAST(v AS INTEGER) AS cases
FROM (SELECT * FROM place_occurrence_2013 {w})
     UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (state_ut, year)))) {o}"""


def _long_2014(keep_subtotals: bool, keep_total: bool) -> str:
    where = "" if keep_subtotals else "WHERE NOT starts_with(upper(states_uts), 'TOTAL')"
    outer = "" if keep_total else f"WHERE regexp_extract(c.stem, {_SPLIT}, 1) <> 'total'"
    return f"""SELECT c.state, c.year, regexp_extract(c.stem, {_SPLIT}, 1) AS place,
       regexp_extract(c.stem, {_SPLIT}, 2) AS offence, c.cases, s.value_stolen
FROM (SELECT states_uts AS state, year, regexp_replace(name, '_cases_reported$', '') AS stem,
             CAST(v AS INTEGER) AS cases
      FROM (SELECT states_uts, year, COLUMNS('_cases_reported$') FROM place_occurrence_2014 {where})
           UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (states_uts, year))))) c
JOIN (SELECT states_uts AS state, regexp_replace(name, '_value_of_property_stolen$', '') AS stem,
             CAST(v AS DECIMAL(18,2)) AS value_stolen
      FROM (SELECT states_uts, year, COLUMNS('_value_of_property_stolen$') FROM place_occurrence_2014 {where})
           UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (states_uts, year))))) s
  ON c.state = s.state AND c.stem = s.stem {outer}"""


PLACE_2013_LONG_SQL = _long_2013(False, False)
PLACE_2014_LONG_SQL = _long_2014(False, False)

PLACE_TOTAL_MISMATCHES_SQL = f"""WITH l AS (
  SELECT year, state, place, offence, 'cases' AS metric, CAST(cases AS DECIMAL(18,2)) AS amount
  FROM ({_long_2013(True, True)})
  UNION ALL
  SELECT year, state, place, offence, 'cases', CAST(cases AS DECIMAL(18,2)) FROM ({_long_2014(True, True)})
  UNION ALL
  SELECT year, state, place, offence, 'value', value_stolen FROM ({_long_2014(True, True)})),
g AS (SELECT year, state, offence, metric, MAX(CASE WHEN place = 'total' THEN amount END) AS reported,
             CAST(SUM(CASE WHEN place <> 'total' THEN amount END) AS DECIMAL(18,2)) AS parts
      FROM l GROUP BY year, state, offence, metric)
SELECT year, state, offence, metric, reported, parts, CAST(reported - parts AS DECIMAL(18,2)) AS difference
FROM g WHERE reported <> parts"""

SUBTOTAL_RECONCILIATION_SQL = """WITH l AS (
  SELECT st, year, name, v FROM
    (SELECT state_ut AS st, year, COLUMNS(* EXCLUDE (state_ut, year))::DECIMAL(18,2) FROM place_occurrence_2013)
    UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (st, year))))
  UNION ALL
  SELECT st, year, name, v FROM
    (SELECT states_uts AS st, year, COLUMNS(* EXCLUDE (states_uts, year))::DECIMAL(18,2) FROM place_occurrence_2014)
    UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (st, year)))))
SELECT year, name AS measure_column, MAX(CASE WHEN upper(st) = 'TOTAL (ALL AREAS)' THEN v END) AS subtotal,
       CAST(SUM(CASE WHEN NOT starts_with(upper(st), 'TOTAL') THEN v END) AS DECIMAL(18,2)) AS detail_sum,
       MAX(CASE WHEN upper(st) = 'TOTAL (ALL AREAS)' THEN v END)
         = CAST(SUM(CASE WHEN NOT starts_with(upper(st), 'TOTAL') THEN v END) AS DECIMAL(18,2)) AS matches
FROM l GROUP BY year, name"""

PLACE_SHARE_BY_OFFENCE_SQL = f"""WITH l AS (
  SELECT year, place, offence, cases FROM ({_long_2013(False, False)})
  UNION ALL SELECT year, place, offence, cases FROM ({_long_2014(False, False)})),
g AS (SELECT year, place, offence, CAST(SUM(cases) AS BIGINT) AS cases FROM l GROUP BY ALL)
SELECT year, place, offence, cases,
       CASE WHEN SUM(cases) OVER (PARTITION BY year, offence) <> 0
            THEN cases / SUM(cases) OVER (PARTITION BY year, offence) END AS share FROM g"""

VALUE_PER_CASE_2014_SQL = f"""SELECT place, offence, CAST(SUM(cases) AS BIGINT) AS cases,
       CAST(SUM(value_stolen) AS DECIMAL(18,2)) AS value_stolen,
       CASE WHEN SUM(cases) <> 0 THEN CAST(SUM(value_stolen) AS DOUBLE) / SUM(cases) END AS value_per_case
FROM ({_long_2014(False, False)}) GROUP BY place, offence"""

VALUE_WITHOUT_CASES_2014_SQL = f"""SELECT state, place, offence, value_stolen
FROM ({_long_2014(False, False)}) WHERE cases = 0 AND value_stolen > 0"""


def _whole(col: str) -> str:
    s = sql_strip(f"CAST({col} AS VARCHAR)")
    return f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS INTEGER) END"


FIREARM_TYPED_CTE = f"""typed AS (
  SELECT area_name AS area, CAST(year AS INTEGER) AS year,
         CAST(victims_of_murder_by_fire_arms AS INTEGER) AS victims,
         {_whole('victims_of_murder_by_licensed_arms')} AS licensed,
         {_whole('victims_of_murder_by_unlicensed_arms')} AS unlicensed
  FROM firearm_murders)"""

FIREARM_MURDERS_TYPED_SQL = f"""WITH {FIREARM_TYPED_CTE}
SELECT area, year, victims, licensed, unlicensed, (licensed + unlicensed) = victims AS parts_match FROM typed"""

FIREARM_YEARLY_TOTALS_SQL = f"""WITH {FIREARM_TYPED_CTE}
SELECT year, CAST(SUM(victims) AS BIGINT) AS victims, CAST(SUM(licensed) AS BIGINT) AS licensed,
       CAST(SUM(unlicensed) AS BIGINT) AS unlicensed, CAST(COUNT(*) AS BIGINT) AS n_areas,
       CAST(COUNT(*) FILTER (WHERE licensed IS NULL OR unlicensed IS NULL) AS BIGINT) AS n_missing_parts
FROM typed GROUP BY year"""

FIREARM_LICENSED_SHARE_SQL = f"""WITH {FIREARM_TYPED_CTE}
SELECT area, CAST(COUNT(*) AS BIGINT) AS years, CAST(SUM(licensed) AS BIGINT) AS licensed,
       CAST(SUM(unlicensed) AS BIGINT) AS unlicensed,
       CASE WHEN SUM(licensed) + SUM(unlicensed) <> 0
            THEN SUM(licensed) / (SUM(licensed) + SUM(unlicensed)) END AS licensed_share
FROM typed WHERE licensed IS NOT NULL AND unlicensed IS NOT NULL GROUP BY area"""


def place_long_both_years(spark: SparkSession, folder: str) -> DataFrame:
    """The 2013 and 2014 place tables in one long table with 2013 places renamed to the 2014 spelling."""
    return places.places_both_years(place_2013_long(spark, folder), place_2014_long(spark, folder))


_VOCAB = "CASE place " + " ".join(
    f"WHEN '{a}' THEN '{b}'" for a, b in places.PLACE_VOCABULARY_2013_TO_2014.items()) + " ELSE place END"

PLACE_LONG_BOTH_YEARS_SQL = f"""SELECT state, year, {_VOCAB} AS place, offence, cases,
       CAST(NULL AS DECIMAL(18,2)) AS value_stolen FROM ({_long_2013(False, False)})
UNION ALL
SELECT state, year, place, offence, cases, value_stolen FROM ({_long_2014(False, False)})"""


def place_share_change(spark: SparkSession, folder: str) -> DataFrame:
    """How each place's share of each offence's cases moved from 2013 to 2014, on shared place names."""
    return places.share_change(place_long_both_years(spark, folder))


PLACE_SHARE_CHANGE_SQL = f"""WITH l AS ({PLACE_LONG_BOTH_YEARS_SQL}),
g AS (SELECT year, place, offence, SUM(cases) AS cases FROM l GROUP BY ALL),
s AS (SELECT year, place, offence,
             CASE WHEN SUM(cases) OVER (PARTITION BY year, offence) <> 0
                  THEN cases / SUM(cases) OVER (PARTITION BY year, offence) END AS share FROM g),
k AS (SELECT DISTINCT place, offence FROM s)
SELECT k.place, k.offence, a.share AS share_2013, b.share AS share_2014, b.share - a.share AS change
FROM k LEFT JOIN s a ON a.place = k.place AND a.offence = k.offence AND a.year = 2013
       LEFT JOIN s b ON b.place = k.place AND b.offence = k.offence AND b.year = 2014"""


def firearm_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per area: the trend of the licensed-arms share of firearm victims over the years."""
    return firearms.licensed_share_trend(firearm_murders_typed(spark, folder))


FIREARM_SHARE_TREND_SQL = f"""WITH {FIREARM_TYPED_CTE},
s AS (SELECT area, CAST(year AS DOUBLE) AS x, licensed / (licensed + unlicensed) AS y FROM typed
      WHERE licensed IS NOT NULL AND unlicensed IS NOT NULL AND licensed + unlicensed > 0)
SELECT area, CAST(COUNT(*) AS BIGINT) AS years, avg(y) AS mean_share,
       CASE WHEN var_pop(x) = 0 OR stddev_pop(y) = 0 THEN 0.0
            ELSE covar_pop(x, y) / (var_pop(x) * (1 + 0.3 / stddev_pop(y))) END AS slope
FROM s GROUP BY area"""
