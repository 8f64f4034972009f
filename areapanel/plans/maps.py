"""Queries that place area totals on the gazetteer for a map.

The gazetteer holds one upper-case name per area with its coordinates; an
area matches when its normalised key (upper case, outer white space
removed) equals a name exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.functions.text import normalize_key
from areapanel.operators import hotspots, spatial
from areapanel.operators.mapdoc import map_document
from areapanel.operators import panel as ops
from areapanel.plans.common import AREA_TOTALS_SQL, PANEL_SQL, clean_table, sql_key, state_panel, with_clean
from areapanel.session import fresh_dir
from areapanel.sources.sinks import read_parquet, sink_parquet, sink_text
from areapanel.sources.tables import read_table


def gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "area_gazetteer")


def _raw_area_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.area_totals(state_panel(spark, folder), keep_null_area=False)


def gazetteer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Area totals with the coordinates of their gazetteer entry; unknown areas drop."""
    keyed = _raw_area_totals(spark, folder).withColumn("area_key", normalize_key("state"))
    return hotspots.gazetteer_join(keyed, gazetteer(spark, folder)).select(
        "state", "area_key", "lat", "lon", "total_crimes")


GAZETTEER_MATCHES_SQL = with_clean(
    f"SELECT t.state, {sql_key('t.state')} AS area_key, g.lat, g.lon, t.total_crimes "
    f"FROM area_total t JOIN area_gazetteer g ON {sql_key('t.state')} = g.name",
    PANEL_SQL, AREA_TOTALS_SQL)


def unmatched_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Areas with no gazetteer entry and their totals: what the map leaves out."""
    keyed = _raw_area_totals(spark, folder).withColumn("area_key", normalize_key("state"))
    return hotspots.unmatched(keyed, gazetteer(spark, folder)).select("state", "area_key", "total_crimes")


UNMATCHED_AREAS_SQL = with_clean(
    f"SELECT t.state, {sql_key('t.state')} AS area_key, t.total_crimes FROM area_total t "
    f"WHERE NOT EXISTS (SELECT 1 FROM area_gazetteer g WHERE g.name = {sql_key('t.state')})",
    PANEL_SQL, AREA_TOTALS_SQL)


MARKER_SCHEMA = ("state string, area_key string, lat double, lon double, total double, intensity double, "
                 "radius double, color string, popup string")


def hotspot_table(spark: SparkSession, folder: str) -> DataFrame:
    """One styled marker per raw area found in the gazetteer (not yet written).

    The colour scale runs from the smallest to the largest total over all
    areas, matched or not.
    """
    return hotspots.hotspot_markers(_raw_area_totals(spark, folder), gazetteer(spark, folder))


def present_hotspots(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the map-ready marker table and return it as written."""
    out = out or fresh_dir(spark, "markers")
    sink_parquet(hotspot_table(spark, folder), out)
    return read_parquet(spark, out, MARKER_SCHEMA)


def _markers_sql(totals_cte: str, key_expr: str, area_cols: str) -> str:
    lo = f"(SELECT MIN(total_crimes) FROM {totals_cte})"
    hi = f"(SELECT MAX(total_crimes) FROM {totals_cte})"
    intensity = f"CASE WHEN {hi} = {lo} THEN 0.0 ELSE (t.total_crimes - {lo}) / ({hi} - {lo}) END"
    return with_clean(
        f"""SELECT {area_cols} g.lat, g.lon, t.total_crimes AS total, {intensity} AS intensity,
       5 + 15 * ({intensity}) AS radius,
       printf('hsl(0, 100%%, %.2f%%)', 100 - 50 * ({intensity})) AS color,
       {key_expr} || '<br>Total Crimes: ' || CAST(CAST(trunc(t.total_crimes) AS BIGINT) AS VARCHAR) AS popup
FROM {totals_cte} t
JOIN area_gazetteer g ON {key_expr} = g.name""",
        PANEL_SQL, AREA_TOTALS_SQL,
        f"""key_total AS (SELECT {sql_key('state')} AS area_key, SUM(total_crimes) AS total_crimes
                       FROM panel WHERE state IS NOT NULL GROUP BY 1)""")


PRESENT_HOTSPOTS_SQL = _markers_sql("area_total", sql_key("t.state"), f"t.state, {sql_key('t.state')} AS area_key,")


def markers_normalized_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Markers after summing area spellings per normalised key, so variants share one marker."""
    panel = state_panel(spark, folder)
    per_key = (panel.where(F.col("state").isNotNull())
               .withColumn("area_key", normalize_key("state"))
               .groupBy("area_key").agg(F.sum("total_crimes").alias("total_crimes")))
    return hotspots.hotspot_markers(per_key, gazetteer(spark, folder), area="area_key", key_col=None)


MARKERS_NORMALIZED_AREAS_SQL = _markers_sql("key_total", "t.area_key", "t.area_key,")


def hotspot_map_document(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The interactive map page (one circle per marker) as one HTML file; returns its lines as written."""
    root = out or fresh_dir(spark, "hotspot_map")
    sink_parquet(map_document(hotspot_table(spark, folder)), f"{root}/lines")
    lines = read_parquet(spark, f"{root}/lines", "line_no int, line string")
    sink_text(lines, f"{root}/page")
    return lines


def hotspot_density_grid(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The heatmap behind the markers: write how heavily crime weighs on each grid point, and return it as written."""
    root = out or fresh_dir(spark, "density_grid")
    sink_parquet(spatial.density_grid(hotspot_table(spark, folder)), f"{root}/density")
    grid = read_parquet(spark, f"{root}/density", "lat double, lon double, density double")
    sink_parquet(spatial.with_heat(grid), f"{root}/heat")
    return read_parquet(spark, f"{root}/heat", "lat double, lon double, density double, heat double")


_DISTANCE = """2 * 6371 * asin(sqrt(least(1, power(sin(radians({b}.lat - {a}.lat) / 2), 2)
  + cos(radians({a}.lat)) * cos(radians({b}.lat)) * power(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""

HOTSPOT_DENSITY_GRID_SQL = with_clean(
    """SELECT lat, lon, density, CASE WHEN max(density) OVER () = 0 THEN 0.0 ELSE density / max(density) OVER () END AS heat
FROM density""",
    PANEL_SQL, AREA_TOTALS_SQL,
    f"""source AS (SELECT g.lat, g.lon, SUM(t.total_crimes) AS w FROM area_total t
                   JOIN area_gazetteer g ON {sql_key('t.state')} = g.name GROUP BY g.name, g.lat, g.lon)""",
    "ticks AS (SELECT unnest(range(-400, 401)) * 0.5::DOUBLE AS v)",
    f"""density AS (SELECT p.lat, p.lon, SUM(w * exp(-power({_DISTANCE.format(a='p', b='s')}, 2) / (2 * 150 * 150))) AS density
      FROM (SELECT a.v AS lat, o.v AS lon FROM ticks a, ticks o,
                   (SELECT min(lat) AS s, max(lat) AS n, min(lon) AS w, max(lon) AS e FROM source)
            WHERE a.v BETWEEN s - 3 AND n + 3 AND o.v BETWEEN w - 3 AND e + 3) p, source s GROUP BY p.lat, p.lon)""")


def neighbouring_area_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """For each year, whether areas with high totals lie next to each other or are scattered over the map."""
    totals = ops.normalized_area_panel(clean_table(spark, folder)).select("area_key", "year", F.col("total_crimes").alias("x"))
    placed = hotspots.gazetteer_join(totals, gazetteer(spark, folder)).withColumnRenamed("area_key", "name")
    return spatial.neighbour_correlation(placed)


NEIGHBOURING_AREA_CORRELATION_SQL = with_clean(
    """SELECT y.year, n_areas, CASE WHEN hi > lo THEN products / (least(4, n_areas - 1) * squares) END AS moran_i,
       CASE WHEN n_areas > 1 THEN -1.0 / (n_areas - 1) END AS expected
FROM (SELECT year, CAST(COUNT(*) AS BIGINT) AS n_areas, SUM(z * z) AS squares, min(x) AS lo, max(x) AS hi FROM placed GROUP BY year) y
LEFT JOIN (SELECT year, SUM(z * other) AS products FROM near WHERE place <= 4 GROUP BY year) p USING (year)""",
    f"np AS (SELECT {sql_key('state')} AS name, year, SUM(total_ipc_crimes) AS x FROM clean WHERE year IS NOT NULL GROUP BY 1, 2)",
    "placed AS (SELECT *, x - avg(x) OVER (PARTITION BY year) AS z FROM np JOIN area_gazetteer USING (name))",
    f"""near AS (SELECT a.year, a.z, b.z AS other, ROW_NUMBER() OVER (PARTITION BY a.year, a.name
                    ORDER BY {_DISTANCE.format(a='a', b='b')}, b.name) AS place
             FROM placed a JOIN placed b ON a.year = b.year AND a.name <> b.name)""")
