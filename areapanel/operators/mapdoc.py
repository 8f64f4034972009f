"""A self-contained map page: one SVG circle per hotspot marker, with its popup as a tooltip.

Each marker's element is built by a column expression on the executors; the
page is the marker lines between a fixed header and footer, numbered with
:func:`areapanel.operators.panel.with_position` and written as one small
text file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.operators.panel import with_position
from areapanel.operators.prepare import union_by_name

WIDTH = 1000.0
HEIGHT = 500.0


def _escape(c: Column) -> Column:
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def marker_element(lat: str = "lat", lon: str = "lon", radius: str = "radius", color: str = "color",
                   popup: str = "popup") -> Column:
    """An SVG circle at the marker's position (equirectangular), filled with its colour."""
    x = (F.col(lon) + F.lit(180.0)) / F.lit(360.0) * F.lit(WIDTH)
    y = (F.lit(90.0) - F.col(lat)) / F.lit(180.0) * F.lit(HEIGHT)
    tooltip = _escape(F.replace(F.col(popup), F.lit("<br>"), F.lit("\n")))
    return F.format_string(
        '<circle cx="%.3f" cy="%.3f" r="%.2f" fill="%s" fill-opacity="0.7" stroke="%s" stroke-width="2">'
        "<title>%s</title></circle>", x, y, F.col(radius), F.col(color), F.col(color), tooltip)


def map_document(markers: DataFrame, title: str = "Hotspot map") -> DataFrame:
    """``(line_no, line)`` of an HTML page drawing every marker, largest totals first."""
    spark = markers.sparkSession
    head = [
        "<!DOCTYPE html>",
        f"<html><head><meta charset=\"utf-8\"><title>{title}</title></head><body>",
        f"<svg xmlns=\"http://www.w3.org/2000/svg\" viewBox=\"0 0 {WIDTH:.0f} {HEIGHT:.0f}\" "
        "style=\"background:#eef3f7;width:100%\">",
    ]
    tail = ["</svg>", "</body></html>"]
    fixed = spark.createDataFrame(
        [(0, float(i), line) for i, line in enumerate(head)] + [(2, float(i), line) for i, line in enumerate(tail)],
        "_section int, _order double, line string")
    circles = markers.select(F.lit(1).alias("_section"), (-F.col("total")).cast("double").alias("_order"),
                             marker_element().alias("line"))
    lines = union_by_name(fixed, circles)
    numbered = with_position(lines, [F.col("_section"), F.col("_order"), F.col("line")], "line_no")
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), "line")
