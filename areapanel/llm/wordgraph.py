"""Find and remove passages of words that occur earlier in the corpus, by a compacted k-mer graph.

Every run of k words is an edge between its first and last k - 1 words, so
repeated text is a path through the graph, and most of such a path has no
branches.  The edges are never all listed:

1. each block of documents joins neighbouring edges into paths.  A path ends
   where the anchor changes, the short run of words in an edge with the
   smallest hash, so the same text is cut at the same places everywhere;
2. Spark brings the paths of all blocks together by anchor and joins the
   findings back to the blocks.  An anchor with one path everywhere does not
   branch: the path stays whole, and all places but the first lose it;
3. only where paths branch are they opened into edges, which are compared and
   joined back in the same way.

A place is a document and a position in it; the smallest place keeps the text.
A block sends each anchor and each edge once, so the rows between stages grow
with the text, and a passage found everywhere has one row for each block.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from areapanel.llm import exchange
from areapanel.llm.repeats import ALONE, BRANCHES, EARLIER, Block, Passages, leads

PATH_ROWS = "block int, anchor long, path long, branches boolean, doc long, place int"
EDGE_ROWS = "block int, anchor long, edge long, doc long, place int"


def path_rows(table: pa.Table, kind: Passages) -> pa.Table:
    """One row for each anchor of a block: its path, whether it branches here, and its first place."""
    block = Block(table, kind)
    anchor, (path, branches, doc, place) = block.path_questions()
    return pa.table({"block": np.full(len(anchor), table.column("block")[0].as_py(), np.int32),
                     "anchor": anchor.view(np.int64), "path": path.view(np.int64), "branches": branches > 0,
                     "doc": doc, "place": place})


def settled(block: Block, found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which paths of a block have an earlier place, and which ones branch."""
    anchors = block.anchor[block.asked]
    answers = np.full(len(anchors), ALONE, np.uint8)
    at = np.searchsorted(anchors, found.column("anchor").to_numpy().view(np.uint64))
    answers[at] = np.where(found.column("branches").to_numpy(), BRANCHES, EARLIER)
    return block.settle_paths(answers)


def edge_rows(table: pa.Table, found: pa.Table, kind: Passages) -> pa.Table:
    """One row for each distinct edge of a block's branching paths, with its first place."""
    block = Block(table, kind)
    _, branching = settled(block, found)
    edges, doc, place, index = block.windows(branching)
    first, _ = leads(edges)
    by_place = np.argsort(block.first)
    path = by_place[np.searchsorted(block.first[by_place], index[first], side="right") - 1]
    return pa.table({"block": np.full(len(first), table.column("block")[0].as_py(), np.int32),
                     "anchor": block.anchor[path].view(np.int64), "edge": edges[first].view(np.int64),
                     "doc": doc[first], "place": place[first]})


def repeated_words(table: pa.Table, found: pa.Table, kind: Passages) -> tuple[Block, np.ndarray]:
    """A block and which of its words are covered by a passage with an earlier place."""
    block = Block(table, kind)
    of_edge = pc.is_valid(found.column("edge"))
    earlier, branching = settled(block, found.filter(pc.invert(of_edge)))
    edges, doc, place, index = block.windows(branching)
    _, lead = leads(edges)
    known = np.isin(edges, found.filter(of_edge).column("edge").to_numpy().view(np.uint64))
    single = index[known | (doc != doc[lead]) | (place != place[lead])]
    return block, block.removed([(block.first[earlier], block.count[earlier]), (single, np.ones(len(single), np.int64))])


def branching_or_repeated(paths: DataFrame) -> DataFrame:
    """The anchors that each block must know of: those that branch, and those whose path has an earlier place."""
    return paths.selectExpr("*", "min(path) over (partition by anchor) as first_path").selectExpr(
        "*", "bool_or(branches or path <> first_path) over (partition by anchor) as forked",
        "min(struct(doc, place)) over (partition by anchor) as source",
    ).where("forked or struct(doc, place) <> source").selectExpr(
        "block", "anchor", "forked as branches", "cast(null as long) as edge")


def repeated_edges(edges: DataFrame) -> DataFrame:
    """The edges of each block that have an earlier place; equal edges also agree in their anchor."""
    return edges.selectExpr("*", "min(struct(doc, place)) over (partition by anchor, edge) as source").where(
        "struct(doc, place) <> source").selectExpr("block", "anchor", "true as branches", "edge")


def kept_words(text: bytes, gone: np.ndarray) -> bytes:
    """The words of a text that stay, joined by one space."""
    words = text.split()
    return b" ".join([words[i] for i in np.flatnonzero(~gone)] if gone.any() else words)


def remove_repeated_words(docs: DataFrame, window: int = 20, with_text: bool = False) -> DataFrame:
    """Remove the words of every ``window``-word passage that occurs earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before it in the
    same document.  Returns doc_id, n_words, n_removed, kept_sha256 of the
    words that stay (joined by one space) and, with ``with_text``, those words
    as ``kept_text``.  Null and empty texts have no words; texts shorter than
    the window stay whole; documents with equal doc_id and text both stay;
    other columns are ignored.  With ``with_text`` there is also text_crc32
    of the text as it was, which tells rows with one doc_id apart.
    """
    kind = Passages(window, max(1, window * 2 // 5), words=True, within=True)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        block, gone = repeated_words(table, found, kind)
        texts, bounds = block.table.column("text"), block.bounds
        kept = [kept_words(text.as_py(), gone[a:b]) for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True)]
        total = np.concatenate([[0], np.cumsum(gone)])
        columns = {"doc_id": block.table.column("doc_id"), "n_words": np.diff(bounds),
                   "n_removed": np.diff(total[bounds]), "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept]}
        if with_text:
            columns["kept_text"] = pa.array([x.decode("utf-8", "replace") for x in kept], pa.string())
            columns["text_crc32"] = pa.array([zlib.crc32(x.as_buffer()) for x in texts], pa.int64())
        return pa.table(columns)

    by_block = exchange.in_blocks(docs)[0].groupBy("block")
    paths = branching_or_repeated(by_block.applyInArrow(lambda table: path_rows(table, kind), PATH_ROWS))
    edges = repeated_edges(by_block.cogroup(paths.groupBy("block")).applyInArrow(
        lambda table, found: edge_rows(table, found, kind), EDGE_ROWS))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    return by_block.cogroup(paths.unionByName(edges).groupBy("block")).applyInArrow(
        remove, schema + ", kept_text string, text_crc32 long" * with_text)
