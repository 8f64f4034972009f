"""Building blocks shared by the query plans: the clean table and the panel of a table folder.

Each query function takes ``(spark, folder)`` where ``folder`` holds the input
tables as ``<table>.parquet``.  The SQL constants restate the same results
in plain SQL over views named after the tables; tests run them in DuckDB as
an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areapanel.operators.panel import area_year_totals
from areapanel.operators.prepare import clean_rows
from areapanel.sources.tables import read_releases


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean subarea-year table of the three releases in ``folder``."""
    return clean_rows(read_releases(spark, folder))


def state_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The area-year panel ``(state, year, total_crimes)`` of the releases in ``folder``."""
    return area_year_totals(clean_table(spark, folder))


# Outer white space at either end of a text value (DuckDB regular expression).
_WS = r"'^\s+|\s+$'"
# Text holding a decimal number.
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, {_WS}, '', 'g')"


def _name(col: str) -> str:
    return f"nullif({_strip(col)}, '')"


def _key(col: str) -> str:
    return f"upper({_strip(col)})"


CLEAN_ROWS_SQL = f"""
clean AS (
  SELECT {_name('state_ut')} AS state, {_name('district')} AS district,
         CAST(year AS INTEGER) AS year, CAST(total_ipc_crimes AS DOUBLE) AS total_ipc_crimes
  FROM district_ipc_2001_2012 WHERE total_ipc_crimes IS NOT NULL
  UNION ALL
  SELECT {_name('state_ut')}, {_name('district')}, CAST(year AS INTEGER), CAST(total_ipc_crimes AS DOUBLE)
  FROM district_ipc_2013 WHERE total_ipc_crimes IS NOT NULL
  UNION ALL
  SELECT {_name('states_uts')}, {_name('district')}, CAST(year AS INTEGER),
         CAST({_strip('total_cognizable_ipc_crimes')} AS DOUBLE)
  FROM district_ipc_2014
  WHERE regexp_matches(coalesce({_strip('total_cognizable_ipc_crimes')}, ''), {_NUM})
)"""

PANEL_SQL = """
panel AS (SELECT state, year, SUM(total_ipc_crimes) AS total_crimes FROM clean GROUP BY state, year)"""

AREA_TOTALS_SQL = """
area_total AS (SELECT state, SUM(total_crimes) AS total_crimes FROM panel
               WHERE state IS NOT NULL GROUP BY state)"""


def with_clean(body: str, *extra: str) -> str:
    """A full statement: the clean rows, then the given CTEs and ``body``."""
    ctes = ",".join([CLEAN_ROWS_SQL, *extra])
    return f"WITH {ctes}\n{body}"


def sql_key(col: str) -> str:
    """The normalised-key expression in DuckDB SQL."""
    return _key(col)


def sql_strip(col: str) -> str:
    return _strip(col)


SQL_DECIMAL_NUMBER = _NUM
