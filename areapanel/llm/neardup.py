"""Near-duplicate documents by an inverted join of MinHash signatures.

Every document is posted under its signature's (coordinate, value) pairs.
Documents that must agree in at least ``T`` of ``K`` coordinates share one of
their ``K - T + 1`` rarest pairs, so only those are posted, and pairs that no
other document has are skipped.  Documents that meet under a pair and collide
often enough form candidate families; within a family, links are confirmed on
the full sets of shingles.  Long posting lists and large families are cut into
tiles.  One document, the hub, visits all tiles of its group; what it connects
isn't compared again, and only links that connect documents leave a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.llm.common import chunks, mixed, prefix_hashes, small_side, span_hashes, stored, word_spans
from areapanel.llm.components import connected_components
from areapanel.llm.repeats import sequence_prefix

COORDINATES = 32
# Texts with 75 % of their shingles in common collide less often than this once in about a million pairs.
COLLISIONS = 12
TILE = 1024
SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, postings array<long>"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct ``width``-word shingles of each text; shorter texts have one, empty ones none."""
    out = []
    for _, data, offsets in chunks(texts, 1 << 20):
        starts, ends, bounds = word_spans(data, offsets)
        prefix = sequence_prefix(span_hashes(prefix_hashes(data, fold_case=True), starts, ends))
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            at = np.arange(first, max(last - width, first) + 1 if last > first else first)
            out.append(np.unique(span_hashes(prefix, at, np.minimum(at + width, last))))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest value of each non-empty set under each of the hash functions."""
    if not sets:
        return np.zeros((0, COORDINATES), np.uint64)
    joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), COORDINATES), np.uint64)
    for k in range(COORDINATES):
        turn = mixed(np.array([k + 1], np.uint64))[0]
        value = (joined ^ turn) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        out[:, k] = np.minimum.reduceat(value * np.uint64(0xBF58476D1CE4E5B9), starts)
    return out


def joined(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def collisions(payloads: pa.Array) -> np.ndarray:
    """Which documents agree in enough coordinates."""
    rows = np.stack([np.frombuffer(x.as_buffer(), np.uint32) for x in payloads])
    same = np.zeros((len(rows), len(rows)), np.uint8)
    for column in rows.T:
        same += column[:, None] == column
    return same >= COLLISIONS


def confirmed(width: int, percent: int) -> Callable[[pa.Array], np.ndarray]:
    """Which texts have enough shingles in common, by their full sets."""

    def match(texts: pa.Array) -> np.ndarray:
        sets = shingle_sets(texts, width)
        size = np.array([len(s) for s in sets])
        values, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        doc, number = np.repeat(np.arange(len(sets)), size), np.cumsum(times > 1) - 1
        shared = times[at] > 1
        doc, column = doc[shared], number[at][shared]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        doc, column = doc[order], column[order]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            has = np.zeros((len(sets), 4096), np.float32)
            has[doc[a:b], column[a:b] - first] = 1
            common += has @ has.T
        both = np.rint(common).astype(np.int64)
        return 100 * both >= percent * (size[:, None] + size - both)

    return match


def spanning_links(ids: np.ndarray, match: np.ndarray) -> list[tuple[int, int]]:
    """Link every document to the smallest one that it reaches."""
    order = np.argsort(ids, kind="stable")
    ids, match = ids[order], match[np.ix_(order, order)]
    np.fill_diagonal(match, True)
    label = np.arange(len(ids))
    while True:
        new = label[np.where(match, label, len(ids) - 1).min(axis=1)] if len(ids) else label
        new = np.minimum(new, label)
        if (new == label).all():
            return [(int(ids[i]), int(ids[j])) for i, j in enumerate(label) if i != j]
        label = new


def compared(placed: DataFrame, match: Callable[[pa.Array], np.ndarray], rows_per_task: int) -> DataFrame:
    """Links (a, b) that connect the matching documents of each key; ``placed`` has key, doc_id and payload."""
    tasks = placed.count() // rows_per_task + 1

    def compare(table: pa.Table) -> pa.Table:
        keys, ids, payloads = (joined(table.column(c)) for c in ("key", "doc_id", "payload"))
        keys, ids = keys.to_numpy(), ids.to_numpy()
        order = np.argsort(keys, kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] - 1, append=keys[order[-1]] + 1))
        found = set()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                here = order[a:b]
                found.update(spanning_links(ids[here], match(payloads.take(pa.array(here)))))
        a, b = np.array(sorted(found), np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return (placed.withColumn("task", F.pmod("key", F.lit(tasks))).groupBy("task")
            .applyInArrow(compare, "a long, b long"))


def group_sizes(rows: DataFrame) -> DataFrame:
    """Number of rows and smallest document, the hub, of each group."""
    return rows.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("hub"))


def tiles_of(rows: str) -> Column:
    return F.ceil(F.col(rows) / TILE).cast("int")


def linked(rows: DataFrame, match: Callable[[pa.Array], np.ndarray], rows_per_task: int) -> DataFrame:
    """Links (a, b) between documents of the same group that ``match``, enough to connect them.

    ``rows`` are (group, size, hub, doc_id, payload).  A group of more than
    ``TILE`` rows is dealt over tiles, and its hub joins every tile.  Documents
    that reach the hub in their tile are connected already, so only the others
    are compared with the rest of the group.  A large group of near copies thus
    takes work in proportion to its size.
    """
    spread = F.pmod(F.xxhash64("doc_id"), tiles_of("size")).cast("int")
    tiles = F.when(F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), tiles_of("size") - 1)).otherwise(F.array(spread))
    dealt = rows.select("group", "doc_id", "payload", F.explode(tiles).alias("tile"))
    links = stored(compared(dealt.select("doc_id", "payload", F.xxhash64("group", "tile").alias("key")),
                            match, rows_per_task), "tile-links")

    large = rows.where(F.col("size") > TILE)
    reached = links.select(F.col("a").alias("doc_id"), F.col("b").alias("hub"))
    apart = stored(large.where("doc_id <> hub").select("group", "doc_id", "hub").distinct()
                   .join(reached, ["doc_id", "hub"], "left_anti")
                   .select("group", "doc_id", F.lit(True).alias("apart")), "apart-from-hubs")
    if apart.isEmpty():
        return links
    counts = stored(apart.groupBy("group").agg(F.count(F.lit(1)).alias("n_apart")), "apart-counts")
    rest = (large.join(small_side(counts), "group").join(small_side(apart), ["group", "doc_id"], "left")
            .withColumn("n_near", F.greatest(F.lit(1), F.col("size") - F.col("n_apart"))))
    # Tiles of documents apart from the hub come first; each meets every other tile, the rest meet only those.
    far, near, hashed = tiles_of("n_apart"), tiles_of("n_near"), F.xxhash64("doc_id")
    own = F.when(F.col("apart"), F.pmod(hashed, far)).otherwise(far + F.pmod(hashed, near)).cast("int")
    others = F.when(F.col("apart"), F.array_remove(F.sequence(F.lit(0), far + near - 1), own)).otherwise(
        F.sequence(F.lit(0), far - 1))
    met = rest.select("group", "doc_id", "payload", own.alias("own"), F.explode(others).alias("other"))
    key = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("key")
    return links.unionByName(compared(met.select("doc_id", "payload", key), match, rows_per_task))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents (doc_id, text) linked by sharing ``percent`` of their word shingles.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether that is the document itself).  Letters A-Z
    count as a-z.  Texts with fewer than ``width`` words are one shingle; null
    and empty texts have none and are linked with nothing; other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def sign(batches):
        for batch in batches:
            sets = shingle_sets(batch.column("text"), width)
            full = [i for i, s in enumerate(sets) if len(s)]
            values = np.zeros((len(sets), COORDINATES), np.uint64)
            values[full] = signatures([sets[i] for i in full])
            # One number for each coordinate and value.
            posted = mixed(values + np.arange(COORDINATES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            spread = [mixed(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(s, initial=np.uint64(0)).view(np.int64)) for s in spread],
                         pa.int64()),
                pa.array([(v >> np.uint64(32)).astype(np.uint32).tobytes() for v in values], pa.binary()),
                pa.array(list(posted.view(np.int64)), pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "postings"])

    signed = stored(texts.mapInArrow(sign, SIGNED), "signatures")
    # Documents with equal sets are one text from here on.
    same = ["n_shingles", "set_a", "set_b"]
    first = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    grouped = stored(signed.select("doc_id", *same).join(first, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "equal-sets")
    leads = grouped.where("doc_id = first_id and n_shingles > 0").select("doc_id").distinct()
    single = signed.join(leads, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    posts = single.select("doc_id", F.explode("postings").alias("group"))
    common = stored(posts.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-pairs")
    met = posts.join(small_side(common), "group").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("size", "group"))).alias("lists"))
    # The rarest pairs come first; those that no other document has take their places without being posted.
    places = F.greatest(F.lit(0), F.size("lists") - (COLLISIONS - 1))
    rare = met.select("doc_id", F.explode(F.slice("lists", F.lit(1), places)).alias("list"))
    rows = stored(rare.select("list.group", "doc_id").join(single.select("doc_id", "signature"), "doc_id")
                  .withColumnRenamed("signature", "payload"), "postings")
    family = connected_components(linked(rows.join(group_sizes(rows).where("size > 1"), "group"), collisions, 100_000))
    family = stored(family.unionByName(family.select(F.col("component_id").alias("doc_id"), "component_id").distinct()),
                    "families").withColumnRenamed("component_id", "group")

    placed = small_side(stored(family.join(group_sizes(family), "group"), "family-members"))
    members = texts.withColumnRenamed("text", "payload").join(placed, "doc_id")
    links = connected_components(linked(members, confirmed(width, percent), 4000))
    component = F.coalesce("component_id", "first_id")
    return (grouped.join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
