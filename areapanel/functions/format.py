"""Presentation expressions: counts with separators and marker styling.

These build the strings a map or a report shows, as native column
expressions rather than Python string formatting on collected rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_count(c: Column | str) -> Column:
    """Truncate toward zero, then print with comma thousands separators: 1234567.7 -> 1,234,567."""
    return F.format_string("%,d", _col(c).cast("long"))


def minmax_intensity(value: Column | str, lo: Column, hi: Column) -> Column:
    """``(value - lo) / (hi - lo)`` in [0, 1]; 0 when every value is equal."""
    v = _col(value)
    return F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo))


def intensity_color(intensity: Column | str) -> Column:
    """White to pure red: ``hsl(0, 100%, L%)`` with ``L = 100 - 50 * intensity``, two decimals."""
    return F.format_string("hsl(0, 100%%, %.2f%%)", F.lit(100.0) - F.lit(50.0) * _col(intensity))


def marker_radius(intensity: Column | str) -> Column:
    """Circle radius ``5 + 15 * intensity``, so it lies in [5, 20]."""
    return F.lit(5.0) + F.lit(15.0) * _col(intensity)


def popup_label(area_key: Column | str, total: Column | str, label: str = "Total Crimes") -> Column:
    """``KEY<br>Total Crimes: n`` with the total truncated toward zero and no separators."""
    return F.concat(_col(area_key), F.lit(f"<br>{label}: "), _col(total).cast("long").cast("string"))
