"""Mix sources to target weights: how often each document enters the training set.

Every source gets a share of the word budget by weight, but no more than a
fixed multiple of what it holds.  A document's fractional number of copies is
then rounded by pivotal sampling: two documents compare their fractions, mass
moves at random from one to the other until one of them is whole, and the
other goes on.  Documents meet largest first, so the words taken stay near
the target.  Each block of documents leaves at most one fraction; those meet
again in a tree of ever fewer blocks, one tree for each source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.llm.common import WORD, stored
from areapanel.operators.panel import with_position

BLOCK_ROWS = 2048
FAN_IN = 256
WHOLE = 1e-9


def source_targets(sizes: DataFrame, budget: float = 1.5, weights: Sequence[float] = (3, 1, 2),
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source: columns source, rank, source_size, source_rows, target.

    ``sizes`` has one row per document (source, size).  Sources in code-point
    order, null last, take ``weights`` in turn.  A source whose share exceeds
    ``most`` times its size stops there, and what is over is shared again by
    weight among the others until none is above.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").cast("long").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    ranked = with_position(per_source, [F.col("source").asc_nulls_last()], "rank")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", turn), "source-sizes")
    room = F.col("source_size") * F.lit(float(most))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = None, -1
    while True:
        full = room <= F.col("weight") * F.lit(rate) if rate is not None else F.lit(False)
        at_cap, open_weight, n = ranked.agg(
            F.sum(F.when(full, room).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.sum(full.cast("long"))).first()
        if not open_weight or n == capped:
            break
        rate, capped = max(0.0, total * budget - at_cap) / open_weight, n
    share = F.least(room, F.col("weight") * F.lit(rate if rate is not None else 0.0))
    return ranked.select("source", "rank", "source_size", "source_rows", share.alias("target"))


def rounding(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda rows: round_block(rows, seed)


def round_block(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Pivotal rounding of one block, largest documents first; at most one small row keeps a fraction."""
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    left, copies = rows["fraction"].to_numpy().copy(), rows["copies"].to_numpy().copy()
    draw = np.random.default_rng([seed, int(rows["rank"].iloc[0]), int(rows["block"].iloc[0]), len(rows)])
    chance = draw.random(len(rows))
    held = -1
    for i in np.flatnonzero(left > 0):
        if held < 0:
            held = i
            continue
        a, b = left[held], left[i]
        if a + b < 1:
            keeps, loses, kept, lost = (held, i, a + b, 0.0) if chance[i] * (a + b) < a else (i, held, a + b, 0.0)
        else:
            # One of the two becomes 1, the other keeps what is over.
            wins = chance[i] * (2 - a - b) < 1 - b
            keeps, loses, kept, lost = (i, held, a + b - 1, 1.0) if wins else (held, i, a + b - 1, 1.0)
        left[keeps], left[loses] = kept, 0.0
        copies[loses] += int(lost)
        held = keeps
        if left[held] < WHOLE or left[held] > 1 - WHOLE:
            copies[held] += int(left[held] > 0.5)
            left[held], held = 0.0, -1
    return rows.assign(fraction=left, copies=copies)


def mix_sources(docs: DataFrame, budget: float = 1.5, weights: Sequence[float] = (3, 1, 2),
                most: int = 2, seed: int = 7) -> DataFrame:
    """Copies of each document (doc_id, text, source) that fill the sources' targets.

    Returns doc_id, size (words), source_size, target, taken (size times
    copies), source and copies.  A null or empty text has size 0; a null
    source is a source of its own; an empty table gives an empty result.
    Equal rows are rounded as separate documents.  The draw depends only on
    ``seed``, ids and sizes, so a rerun takes the same documents.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, budget, weights, most), "source-targets")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    right = targets.withColumnRenamed("source", "_source")
    rows = (sizes.join(right, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("wanted", F.least(wanted, F.lit(float(most))))
            .withColumn("copies", F.floor(F.col("wanted") + WHOLE))
            .withColumn("fraction", F.greatest(F.col("wanted") - F.col("copies"), F.lit(0.0)))
            .withColumn("fraction", F.when(F.col("fraction") < WHOLE, 0.0).otherwise(F.col("fraction")))
            .withColumn("block", F.pmod(F.xxhash64("doc_id"),
                                        F.ceil(F.col("source_rows") / BLOCK_ROWS)).cast("long"))
            .drop("wanted", "source_rows"))
    largest = targets.agg(F.max("source_rows")).first()[0] or 0
    levels = 1 + math.ceil(math.log(max(1, math.ceil(largest / BLOCK_ROWS)), FAN_IN))

    done = None
    for level in range(levels):
        rounded = rows.groupBy("rank", "block").applyInPandas(rounding(seed + level), rows.schema)
        rounded = stored(rounded, f"rounded-{level}")
        settled = rounded.where("fraction = 0")
        done = settled if done is None else done.unionByName(settled)
        rows = rounded.where("fraction > 0").withColumn("block", F.floor(F.col("block") / FAN_IN))
    # What is left of a source at the root of its tree is one fraction: round it by its own chance.
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    last = rows.withColumn("copies", F.col("copies") + (chance < F.col("fraction")).cast("long"))
    return done.unionByName(last).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")
