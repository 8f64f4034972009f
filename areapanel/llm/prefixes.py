"""The trie of shared conversation beginnings, with how much each shared turn saves.

Conversations are sorted by their turns, so that those with a common beginning
stand together, and taken in runs.  A run is peeled from its longest
conversations down: conversations that end at a depth join the nodes that
survive from below, each node is finished once, and its last turn is cut off
so that it meets its siblings under their parent.

Only nodes on the path of a run's first or last conversation can go on in
another run.  Those stay open: the run returns the two paths with what it has
gathered for each of their nodes.  The paths of all runs, a small part of the
input, are peeled again in the same way until one run holds them all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from hashlib import blake2b, sha256
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.llm.common import small_side, stored

TURN = 16  # Bytes that stand for a turn in a path.
RUN = 10_000  # Paths that one task can peel together.

PART = pa.struct([("depth", pa.int32()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("n_children", pa.int64()),
                  ("n_leaves", pa.int64()), ("saved_chars", pa.int64())])
# A row is a finished node; or an open path, with what is known of its nodes; or ids of conversations that end at an open node.
PEELED = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_chars", pa.int64()), ("ends_sha256", pa.binary()),
    ("key", pa.binary()), ("parent_key", pa.binary()),
    ("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("parts", pa.list_(PART)), ("ends", pa.binary())])
PEELED_SCHEMA = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
    "ends_sha256 binary, key binary, parent_key binary, path binary, sizes array<long>, parts array<struct<depth:int, "
    "n_convs:long, conv_id:long, n_children:long, n_leaves:long, saved_chars:long>>, ends binary")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]


@dataclass
class Node:
    """What is known of a node so far, without its open children."""

    sizes: list[int]  # Length of the last text at each depth of a path through the node.
    n_convs: int = 0
    conv_id: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved_chars: int = 0
    was_open: bool = False
    ends: list[int] = field(default_factory=list)
    children: list[dict] = field(default_factory=list)  # Finished, but for their parent's id.

    def add(self, n_convs: int, conv_id: int | None, n_children: int, n_leaves: int, saved_chars: int) -> None:
        self.n_convs += n_convs
        self.conv_id = min((x for x in (self.conv_id, conv_id) if x is not None), default=None)
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_chars += saved_chars


def node_key(path: bytes) -> bytes:
    return blake2b(path, digest_size=16).digest()


def ids_text(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def peel(run: list[dict], alone: bool) -> Iterator[dict]:
    """The nodes of a run of paths in ascending order; ``alone`` if no other run can share them."""
    levels: dict[int, dict[bytes, Node]] = defaultdict(dict)
    for row in run:
        path, sizes = row["path"], row["sizes"]
        if row["parts"] is None:
            node = levels[len(sizes)].setdefault(path, Node(sizes))
            node.add(1, row["conv_id"], 0, 0, 0)
            node.ends.append(row["conv_id"])
        for part in row["parts"] or ():
            node = levels[part["depth"]].setdefault(path[:TURN * part["depth"]], Node(sizes))
            node.add(*list(part.values())[1:])
            node.was_open = True
    first, last = run[0], run[-1]
    open_parts: dict[int, list[dict]] = {0: [], 1: []}
    for depth in range(max(levels), -1, -1):
        for path, node in levels.pop(depth, {}).items():
            in_first = first["path"].startswith(path)
            if not alone and (in_first or last["path"].startswith(path)):
                open_parts[0 if in_first else 1].append({
                    "depth": depth, "n_convs": node.n_convs, "conv_id": node.conv_id, "n_children": node.n_children,
                    "n_leaves": node.n_leaves, "saved_chars": node.saved_chars})
                key = node_key(path)
                yield from (child | {"parent_key": key} for child in node.children)
                if node.ends:
                    yield {"key": key, "conv_id": node.ends[0], "ends": ids_text(node.ends)}
                continue
            leaves = node.n_leaves if node.n_children else 1
            saved = node.saved_chars + (node.n_convs - 1) * (node.sizes[depth - 1] if depth else 0)
            yield from (child | {"parent_conv_id": node.conv_id} for child in node.children)
            done = {"conv_id": node.conv_id, "depth": depth, "n_convs": node.n_convs, "n_children": node.n_children,
                    "n_leaves": leaves, "saved_chars": saved, "ends_sha256": sha256(ids_text(node.ends)).digest(),
                    "key": node_key(path) if node.was_open else None}
            if depth:
                parent = levels[depth - 1].setdefault(path[:-TURN], Node(node.sizes))
                parent.add(node.n_convs, node.conv_id, 1, leaves, saved)
                parent.children.append(done)
            else:
                yield done
    for row, parts in zip((first, last), open_parts.values(), strict=True):
        if parts:
            yield {"conv_id": row["conv_id"], "path": row["path"], "sizes": row["sizes"], "parts": parts}


def peel_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel each batch of sorted paths for itself."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pylist(list(peel(batch.to_pylist(), alone=False)), schema=PEELED)


def peel_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel all paths together."""
    run = [row for batch in batches for row in batch.to_pylist()]
    if run:
        yield pa.RecordBatch.from_pylist(list(peel(run, alone=True)), schema=PEELED)


def digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that end at each node; pieces come sorted by node and id and are read one after the other."""
    key, digest = None, None
    for batch in batches:
        keys, digests = [], []
        for row in batch.to_pylist():
            if row["key"] != key:
                if digest:
                    keys.append(key)
                    digests.append(digest.digest())
                key, digest = row["key"], sha256(row["ends"])
            else:
                digest.update(b"," + row["ends"])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.binary())], ["key", "digest"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.digest()])], ["key", "digest"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation as one path, 16 bytes for each turn, with the length of each text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # The role's length keeps its end apart from the start of the text.
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"), "conv_id",
                          F.expr("cast(null as array<struct<depth:int, n_convs:long, conv_id:long, n_children:long, "
                                 "n_leaves:long, saved_chars:long>>)").alias("parts"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), as a trie.

    Conversations are ordered by ``turn``, null first, then by their texts'
    hashes.  A null role or text is empty, rows without conv_id are left out
    and other columns are ignored.  ``conversations`` (conv_id) may name
    further ones, which have no turns.  Without any conversation there are no
    rows.

    Returns one row per node: conv_id (its smallest member), depth, the
    conv_id of its parent (null for the root), n_convs (conversations that
    begin so), n_children, n_leaves (childless nodes under it, or itself),
    saved_chars (characters under it that need not be read again if each node
    is read once) and ends_sha256 (hex digest of the comma-joined ids of the
    conversations that end here; their list may be too long for one row).
    The turns of one conversation, 24 bytes each, must fit in a task.
    """
    paths = conversation_paths(turns, conversations).repartitionByRange("path", "conv_id")
    peeled = [stored(paths.sortWithinPartitions("path", "conv_id").mapInArrow(peel_runs, PEELED_SCHEMA), "prefixes")]
    while (n := (paths := peeled[-1].where("path is not null").select("path", "sizes", "conv_id", "parts")).count()) > RUN:
        paths = paths.repartitionByRange(ceil(n / RUN), "path", "conv_id").sortWithinPartitions("path", "conv_id")
        peeled.append(stored(paths.mapInArrow(peel_runs, PEELED_SCHEMA), "prefixes"))
    peeled.append(stored(paths.coalesce(1).mapInArrow(peel_all, PEELED_SCHEMA), "prefixes"))
    rows = reduce(DataFrame.unionByName, peeled)

    pieces = rows.where("ends is not null").select("key", "conv_id", "ends")
    ends = pieces.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest_ends, "key binary, digest binary")
    nodes = rows.where("path is null and ends is null").select("key", "parent_key", *NODE)
    # Nodes that were open in some run, a few for each run, have a key by which their ends and children find them.
    were_open = stored(nodes.where("key is not null").join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("digest", "ends_sha256")).select(*nodes.columns), "open-prefixes")
    parents = small_side(were_open.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent")))
    nodes = nodes.where("key is null").unionByName(were_open)
    found = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    whole = nodes.where("parent_key is null").select(*NODE).unionByName(found.select(*NODE))
    return whole.withColumn("ends_sha256", F.lower(F.hex("ends_sha256")))
