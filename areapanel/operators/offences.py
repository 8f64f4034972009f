"""Offence counts of the wide releases as one long table, their area panel and clusters of similar mix."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.functions.text import as_double_measure
from areapanel.operators.models import CLUSTERS, RESTARTS, SEED, assemble_features
from areapanel.operators.prepare import RELEASE_HEADERS, normalize_columns, union_by_name
from areapanel.operators.revisions import key_columns
from areapanel.session import materialize

# The offence columns, in the order of the oldest release.
OFFENCES = (
    "murder", "attempt_to_murder", "rape", "kidnapping_abduction", "dacoity", "robbery", "burglary", "theft",
    "auto_theft", "riots", "cheating", "arson", "grievous_hurt", "dowry_deaths", "other_ipc_crimes",
)
# Offence headers of the 2014 release that have another name in the older ones.
OFFENCE_HEADERS = {"attempt_to_commit_murder": "attempt_to_murder", "hurt": "grievous_hurt"}


def offence_counts(releases: dict[str, DataFrame]) -> DataFrame:
    """One row per release row and offence with a numeric count: (release, area_key, district_key, year, offence, cases).

    Counts that are missing or not numeric are left out; the rest of their row stays.
    """
    parts = []
    for release, df in releases.items():
        named, counts = named_counts(df)
        cells = F.array(*[F.struct(F.lit(o).alias("offence"), n.alias("cases")) for o, n in counts.items()])
        area, district, year = key_columns()
        parts.append(named.select(F.lit(release).alias("release"), area.alias("area_key"),
                                  district.alias("district_key"), year, F.inline(cells)))
    return union_by_name(*parts).where("cases is not null")


def named_counts(release: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """A release under canonical names, and the count of each offence it has, null unless numeric."""
    named = normalize_columns(release, RELEASE_HEADERS | OFFENCE_HEADERS)
    types = {f.name: f.dataType for f in named.schema.fields}
    return named, {o: as_double_measure(o, types[o]) for o in OFFENCES if o in types}


def subarea_offences(releases: dict[str, DataFrame]) -> DataFrame:
    """Cases of each subarea over all years, in one column per offence: 0 where nothing numeric is reported.

    The releases hold one column per offence already, so each row is added up as it is.
    """
    parts = []
    for df in releases.values():
        named, counts = named_counts(df)
        area, district, _ = key_columns()
        parts.append(named.select(area.alias("area_key"), district.alias("district_key"), *[
            counts.get(o, F.lit(None).cast("double")).alias(o) for o in OFFENCES]))
    rows = union_by_name(*parts).where("area_key is not null and district_key is not null")
    return rows.groupBy("area_key", "district_key").agg(*[F.coalesce(F.sum(o), F.lit(0.0)).alias(o) for o in OFFENCES])


def offence_panel(counts: DataFrame) -> DataFrame:
    """Cases per area, year and offence, with their share of the area's cases of that year."""
    sums = counts.groupBy("area_key", "year", "offence").agg(
        F.sum("cases").alias("cases"), F.count(F.lit(1)).alias("n_cells"))
    total = F.sum("cases").over(Window.partitionBy("area_key", "year"))
    return sums.withColumn("share", F.when(total != 0, F.col("cases") / total))


def offence_cube(counts: DataFrame) -> DataFrame:
    """Cases by area, year and offence with every subtotal up to the grand total.

    A column that a row adds up over is null and has its ``all_`` flag set; a
    key that is null in the data is a group of its own, with the flag unset.
    The cells are summed per area, year and offence first, so that only those
    few sums are multiplied for the eight groupings.
    """
    keys = {"area_key": "all_areas", "year": "all_years", "offence": "all_offences"}
    sums = counts.groupBy(*keys).agg(F.sum("cases").alias("_cases"), F.count(F.lit(1)).alias("_cells"))
    return sums.cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()],
        F.sum("_cases").alias("cases"), F.sum("_cells").alias("n_cells"))


def offence_mixes(sums: DataFrame) -> DataFrame:
    """Per subarea: total_cases and, in one column per offence, its share of them; subareas without cases are left out."""
    total = reduce(add, [F.col(o) for o in OFFENCES])
    return sums.withColumn("total_cases", total).where("total_cases <> 0").select(
        "area_key", "district_key", "total_cases", *[(F.col(o) / F.col("total_cases")).alias(o) for o in OFFENCES])


def cluster_mixes(mixes: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Add ``cluster``: k-means over the shares, each scaled to mean 0 and sample standard deviation 1.

    There are ``k`` clusters, or one per distinct mix if those are fewer.  A
    fit that leaves a cluster empty is repeated with the next seed; if that
    does not help, the job fails.
    """
    mixes = materialize(mixes)
    stats = mixes.agg(*[f(o).alias(f"{name}_{o}") for o in OFFENCES for name, f in (
        ("mean", F.avg), ("sd", F.stddev_samp), ("low", F.min), ("high", F.max))]).first()
    scaled = {f"_{o}": (F.col(o) - F.lit(stats[f"mean_{o}"])) / F.lit(stats[f"sd_{o}"])
              if stats[f"low_{o}"] != stats[f"high_{o}"] else F.lit(0.0) for o in OFFENCES}
    k = min(k, mixes.select(*OFFENCES).distinct().limit(k).count())
    if k < 2:
        return mixes.withColumn("cluster", F.lit(0))
    keys = ["area_key", "district_key"]
    laid_out = mixes.withColumns(scaled).repartition(*keys).sortWithinPartitions(*keys)
    points = materialize(assemble_features(laid_out, list(scaled), "_mix").drop(*scaled))
    for attempt in range(RESTARTS):
        model = KMeans(k=k, seed=seed + attempt, maxIter=200, tol=1e-6, featuresCol="_mix",
                       predictionCol="cluster").fit(points)
        if len(model.summary.clusterSizes) == k and min(model.summary.clusterSizes) > 0:
            return model.transform(points).drop("_mix")
    raise RuntimeError(f"k-means left one of {k} clusters empty for {RESTARTS} seeds")


def mix_profiles(clustered: DataFrame) -> DataFrame:
    """Per cluster: its number of subareas and the mean share of each offence."""
    return clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_subareas"),
                                            *[F.avg(o).alias(o) for o in OFFENCES])
