"""The summary report as an ordered DataFrame of lines.

The panel (one row per area and year) is checkpointed once, since every
section reads it.  Lines are built with native string formatting and numbered
with :func:`areapanel.operators.panel.with_position`; the only single-task
step is writing the finished lines (a few per area and year) to one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.functions.format import format_count
from areapanel.operators.panel import area_totals, overall_stats, top_k_areas, with_position, yearly_totals
from areapanel.operators.prepare import union_by_name
from areapanel.session import materialize

# Words of the report's data lines; the period and numbers are filled in from the data.
OVERALL_LABELS = (
    "Total Crimes",
    "Average Crimes per Record",
    "Maximum Crimes in Single Year-State",
    "Minimum Crimes in Single Year-State",
)
YEAR_LABEL = "Year"
INDENT = "  "


def summary_lines(panel: DataFrame, area: str = "state", year: str = "year", total: str = "total_crimes",
                  k: int = 10, labels: tuple[str, str, str, str] = OVERALL_LABELS,
                  year_label: str = YEAR_LABEL) -> DataFrame:
    """``(line_no, section, line)``: overall statistics, the top ``k`` areas, then yearly totals.

    Overall statistics run over area-year panel rows (null keys included), and
    the period runs from the smallest to the largest non-null year.  Numbers are
    truncated toward zero and printed with thousands separators.
    """
    panel = materialize(panel)
    first = panel.agg(F.min(year)).scalar()
    last = panel.agg(F.max(year)).scalar()
    stats = overall_stats(panel, total)
    period = F.concat(F.lit("("), first.cast("string"), F.lit("-"), last.cast("string"), F.lit(")"))
    overall_items = [
        F.concat(F.lit(f"{INDENT}{labels[0]} "), period, F.lit(": "), format_count("sum_total")),
        F.concat(F.lit(f"{INDENT}{labels[1]}: "), format_count("mean_total")),
        F.concat(F.lit(f"{INDENT}{labels[2]}: "), format_count("max_total")),
        F.concat(F.lit(f"{INDENT}{labels[3]}: "), format_count("min_total")),
    ]
    overall = stats.select(F.posexplode(F.array(*overall_items)).alias("_sub", "line")).select(
        F.lit(1).alias("_section_order"), F.lit("overall").alias("section"), "_sub", "line")

    top = top_k_areas(area_totals(panel, area, total), k, area, total).select(
        F.lit(2).alias("_section_order"), F.lit("top").alias("section"), F.col("rank").alias("_sub"),
        F.concat(F.lit(INDENT), F.col("rank").cast("string"), F.lit(". "), F.col(area), F.lit(": "),
                 format_count(total)).alias("line"))

    yearly = yearly_totals(panel, year, total).select(
        F.lit(3).alias("_section_order"), F.lit("yearly").alias("section"), F.col(year).alias("_sub"),
        F.concat(F.lit(f"{INDENT}{year_label} "), F.col(year).cast("string"), F.lit(": "),
                 format_count(total)).alias("line"))

    lines = union_by_name(overall, top, yearly)
    numbered = with_position(lines, [F.col("_section_order"), F.col("_sub")], "line_no")
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), "section", "line")


def summary_report(panel: DataFrame, k: int = 10) -> DataFrame:
    """The report lines of a ``(state, year, total_crimes)`` panel, top ``k`` areas included."""
    return summary_lines(panel, k=k)
