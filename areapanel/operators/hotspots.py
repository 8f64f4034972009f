"""Map-ready hotspot markers: area totals placed on a gazetteer and styled.

The scale (smallest and largest area total) is taken over all areas before
the gazetteer lookup, so areas the gazetteer lacks still set the colour
range.  The area totals (one row per area) are checkpointed once; the
extrema then enter each row as scalar subqueries over that small table,
which Spark runs once and inlines as constants, so the raw tables are
scanned once and the totals are never joined to themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.functions.format import intensity_color, marker_radius, minmax_intensity, popup_label
from areapanel.functions.text import normalize_key
from areapanel.session import materialize


def gazetteer_join(df: DataFrame, gazetteer: DataFrame, key: str = "area_key",
                   name: str = "name", how: str = "inner") -> DataFrame:
    """Equi-join on the normalised key; ``inner`` drops areas the gazetteer lacks."""
    places = gazetteer.select(F.col(name).alias(key), "lat", "lon")
    return df.join(places, key, how)


def unmatched(df: DataFrame, gazetteer: DataFrame, key: str = "area_key", name: str = "name") -> DataFrame:
    """Rows whose key finds no gazetteer name (an anti-join)."""
    places = gazetteer.select(F.col(name).alias(key))
    return df.join(places, key, "left_anti")


def hotspot_markers(totals: DataFrame, gazetteer: DataFrame, area: str = "state",
                    total: str = "total_crimes", key_col: str | None = "area_key",
                    label: str = "Total Crimes") -> DataFrame:
    """One styled marker per area whose normalised key is in the gazetteer.

    ``totals`` holds one row per area.  Intensity is the min-max scaled total
    over all non-null areas, 0 when they are all equal; radius, colour and
    popup follow from it.  Several raw spellings with one key give one marker each.
    """
    areas = materialize(totals.where(F.col(area).isNotNull()))
    lo = areas.agg(F.min(total)).scalar()
    hi = areas.agg(F.max(total)).scalar()
    keyed = areas.withColumn("area_key", normalize_key(area)) if key_col else areas
    placed = gazetteer_join(keyed, gazetteer)
    intensity = minmax_intensity(total, lo, hi)
    out = placed.select(
        *([area] if area != "area_key" else []), "area_key", "lat", "lon",
        F.col(total).alias("total"), intensity.alias("intensity"))
    return out.select(
        "*",
        marker_radius("intensity").alias("radius"),
        intensity_color("intensity").alias("color"),
        popup_label("area_key", "total", label).alias("popup"),
    )
