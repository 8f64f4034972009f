"""The summary report of the panel as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areapanel.operators.report import summary_lines
from areapanel.plans.common import AREA_TOTALS_SQL, PANEL_SQL, state_panel, with_clean
from areapanel.session import fresh_dir
from areapanel.sources.sinks import read_parquet, sink_parquet, sink_text


REPORT_SCHEMA = "line_no int, section string, line string"


def present_summary_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Report lines (period and overall statistics, top ten areas, yearly totals).

    The lines are written as a table and as one text file in line order; the
    table is returned as written.
    """
    root = out or fresh_dir(spark, "report")
    sink_parquet(summary_lines(state_panel(spark, folder)), f"{root}/lines")
    lines = read_parquet(spark, f"{root}/lines", REPORT_SCHEMA)
    sink_text(lines, f"{root}/text")
    return lines


def _fmt(expr: str) -> str:
    return f"format('{{:,}}', CAST(trunc({expr}) AS BIGINT))"


REPORT_LINES_CTE = f"""
stats AS (SELECT SUM(total_crimes) AS s, SUM(total_crimes) / COUNT(*) AS m, MAX(total_crimes) AS mx,
                 MIN(total_crimes) AS mn, MIN(year) AS a, MAX(year) AS b FROM panel),
top AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_crimes DESC, state) AS INTEGER) AS rank, state,
               total_crimes FROM area_total ORDER BY total_crimes DESC, state LIMIT 10),
yearly AS (SELECT year, SUM(total_crimes) AS total_crimes FROM panel WHERE year IS NOT NULL GROUP BY year),
lines AS (
  SELECT 1 AS sec, 1 AS sub, 'overall' AS section,
         '  Total Crimes (' || a || '-' || b || '): ' || {_fmt('s')} AS line FROM stats
  UNION ALL SELECT 1, 2, 'overall', '  Average Crimes per Record: ' || {_fmt('m')} FROM stats
  UNION ALL SELECT 1, 3, 'overall', '  Maximum Crimes in Single Year-State: ' || {_fmt('mx')} FROM stats
  UNION ALL SELECT 1, 4, 'overall', '  Minimum Crimes in Single Year-State: ' || {_fmt('mn')} FROM stats
  UNION ALL SELECT 2, rank, 'top', '  ' || rank || '. ' || state || ': ' || {_fmt('total_crimes')} FROM top
  UNION ALL SELECT 3, year, 'yearly', '  Year ' || year || ': ' || {_fmt('total_crimes')} FROM yearly
)"""

PRESENT_SUMMARY_REPORT_SQL = with_clean(
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY sec, sub) AS INTEGER) AS line_no, section, line FROM lines "
    "ORDER BY line_no", PANEL_SQL, AREA_TOTALS_SQL, REPORT_LINES_CTE)
