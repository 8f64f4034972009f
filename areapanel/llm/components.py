"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id (component_id) of every id in ``links`` (a, b), except of those smallest ids.

    Alternates two steps until nothing changes: larger neighbours of a node
    are linked to its smallest neighbour, then the smaller ones are.  The
    links end as one star for each component, after a number of rounds that
    grows with the logarithm of its width.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, seen = stored(pairs, "links"), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        pairs = stored(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        seen = state
