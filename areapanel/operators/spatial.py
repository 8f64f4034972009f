"""Crime over the map: a density grid around the areas, and whether high totals lie side by side.

Areas enter by their gazetteer entry, so both stay as small as the gazetteer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.session import materialize

EARTH_KM = 6371.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two points in degrees, on a sphere."""
    lat, lon, other_lat, other_lon = (F.radians(c) for c in (lat, lon, other_lat, other_lon))

    def half_sine(angle: Column) -> Column:
        return F.pow(F.sin(angle / 2), F.lit(2.0))

    chord = half_sine(other_lat - lat) + F.cos(lat) * F.cos(other_lat) * half_sine(other_lon - lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def density_grid(markers: DataFrame, step: float = 0.5, margin: float = 3.0, reach_km: float = 150.0) -> DataFrame:
    """(lat, lon, density): how heavily the totals of ``markers`` (lat, lon, total) weigh on each point of a grid.

    Points are the multiples of ``step`` degrees within ``margin`` degrees of
    the sources.  Each source adds its total, less with distance by a normal
    curve of standard deviation ``reach_km``.  The sources travel with the
    points as one array, so points are spread over all tasks and each is
    finished where it stands.  Without sources there are no points.
    """
    sources = markers.groupBy("lat", "lon").agg(F.sum("total").alias("weight"))

    def ticks(axis: str) -> Column:
        first, last = F.ceil((F.min(axis) - margin) / step), F.floor((F.max(axis) + margin) / step)
        return F.sequence(first, last)

    frame = sources.agg(F.collect_list(F.struct("lat", "lon", "weight")).alias("sources"),
                        ticks("lat").alias("lats"), ticks("lon").alias("lons"))
    rows = frame.select("sources", "lons", F.explode("lats").alias("lat")).repartition("lat")
    points = rows.select("sources", (F.col("lat") * step).alias("lat"), F.explode("lons").alias("lon")).withColumn(
        "lon", F.col("lon") * step)

    def weighed(total: Column, source: Column) -> Column:
        away = distance_km(F.col("lat"), F.col("lon"), source["lat"], source["lon"])
        return total + source["weight"] * F.exp(-away * away / (2 * reach_km**2))

    return points.select("lat", "lon", F.aggregate("sources", F.lit(0.0), weighed).alias("density"))


def with_heat(grid: DataFrame) -> DataFrame:
    """Add ``heat``: the density as a share of the grid's largest, 0 if that is 0.  Give it a stored grid."""
    most = grid.agg(F.max("density")).scalar()
    return grid.withColumn("heat", F.when(most == 0, F.lit(0.0)).otherwise(F.col("density") / most))


def neighbour_correlation(placed: DataFrame, neighbours: int = 4) -> DataFrame:
    """Moran's I of each year of ``placed`` (year, name, lat, lon, x): near 1 if high values lie next to high ones.

    Each area is compared with its ``neighbours`` nearest ones of that year,
    or all if there are fewer; ties go to the smaller name.  ``expected`` is
    the mean if place didn't matter.  ``moran_i`` is null for a single area and
    for equal values.
    """
    year = Window.partitionBy("year")
    areas = materialize(placed.where("year is not null").withColumns({
        "z": F.col("x") - F.avg("x").over(year), "n_areas": F.count(F.lit(1)).over(year),
        "flat": F.min("x").over(year) == F.max("x").over(year)}))
    other = areas.select("year", *[F.col(c).alias(f"other_{c}") for c in ("name", "lat", "lon", "z")])
    pairs = areas.join(other, "year").where("name <> other_name")
    away = distance_km(*[F.col(c) for c in ("lat", "lon", "other_lat", "other_lon")])
    nearest = Window.partitionBy("year", "name").orderBy("away", "other_name")
    near = pairs.withColumn("away", away).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours)
    products = near.groupBy("year").agg(F.sum(F.col("z") * F.col("other_z")).alias("products"))
    years = areas.groupBy("year").agg(F.first("n_areas").alias("n_areas"), F.first("flat").alias("flat"),
                                      F.sum(F.col("z") * F.col("z")).alias("squares"))
    others = F.col("n_areas") - 1
    moran = F.col("products") / (F.least(F.lit(neighbours), others) * F.col("squares"))
    return years.join(products, "year", "left").select(
        "year", "n_areas", F.when(~F.col("flat"), moran).alias("moran_i"), F.when(others > 0, -1 / others).alias("expected"))
