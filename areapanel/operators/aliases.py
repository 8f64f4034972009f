"""Area spellings folded through an alias table.

An alias table maps a spelling's normalised key to a canonical key.  It is
a dimension (one row per spelling), joined with ``coalesce`` so unknown spellings keep their own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.functions.text import normalize_key


def spacing_aliases(clean: DataFrame, area: str = "state") -> DataFrame:
    """``(alias, canonical)`` for area keys that differ only in inner white space.

    Keys that read the same once all white space is removed (``T & F ISLES``
    and ``T&F ISLES``) fold to the smallest of them; keys without a variant
    map to themselves and are left out.
    """
    keys = clean.where(F.col(area).isNotNull()).select(normalize_key(area).alias("alias")).distinct()
    compact = keys.withColumn("_compact", F.regexp_replace("alias", r"\s+", ""))
    canon = compact.groupBy("_compact").agg(F.min("alias").alias("canonical"))
    return (compact.join(canon, "_compact").where(F.col("alias") != F.col("canonical"))
            .select("alias", "canonical"))


def apply_aliases(df: DataFrame, aliases: DataFrame, key: str = "area_key", out: str = "area_key") -> DataFrame:
    """Replace ``key`` by its canonical key where the alias table names one."""
    table = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = df.join(table, F.col(key) == F.col("_alias"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_canonical"), F.col(key))).drop("_alias", "_canonical")


def alias_folded_panel(clean: DataFrame, aliases: DataFrame, area: str = "state", year: str = "year",
                       value: str = "total_ipc_crimes") -> DataFrame:
    """Totals per (canonical area key, year): spellings folded by key, then by the alias table."""
    keyed = clean.where(F.col(area).isNotNull()).withColumn("area_key", normalize_key(area))
    folded = apply_aliases(keyed, aliases)
    return folded.groupBy("area_key", year).agg(
        F.sum(value).cast("double").alias("total_crimes"),
        F.count_distinct(F.col(area)).alias("n_spellings"))
