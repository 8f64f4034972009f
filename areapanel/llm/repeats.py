"""Find and remove passages that occur earlier in the corpus.

A passage is a window of a fixed number of units (words or bytes).  In the
graph whose edges are these windows, most repeated text forms long paths
without branches.  Each window is filed under its anchor, the short run of
units in it with the smallest hash; neighbouring windows with the same anchor
form a path.  Two equal windows have equal anchors, so:

1. paths are compared by anchor.  Where an anchor has one path everywhere,
   only the first source keeps its words and the path is never opened;
2. where paths branch, their windows are compared one by one.

Sources are (document, position) pairs, and the smallest one keeps the text.
Each round is one exchange between blocks of documents and ranges of hashes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from areapanel.llm import exchange
from areapanel.llm.common import (BASE, byte_codes, chunks, grown_powers, mixed, prefix_hashes, span_hashes,
                                  word_spans)

CHUNK = 1 << 20
PATHS, WINDOWS = 1, 2
# Answers about a path: nothing equal elsewhere, an earlier source has all of it, or it branches.
ALONE, EARLIER, BRANCHES = 0, 1, 2
PATH_KINDS = (np.uint64, np.uint64, np.uint8, np.int64, np.int32)
WINDOW_KINDS = (np.uint64, np.int64, np.int32)


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage: ``window`` units, filed under ``anchor`` units."""

    window: int
    anchor: int
    words: bool          # units are words, else bytes
    within: bool         # an earlier place in the same document counts as a source


def smallest_at(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost smallest value in each run of ``width`` values."""
    n, at, span = len(values) - width + 1, np.arange(len(values)), 1
    while span * 2 <= width:
        later = values[span:] < values[:-span]
        at = np.where(later, at[span:], at[:-span])
        values = np.where(later, values[span:], values[:-span])
        span *= 2
    rest = width - span
    later = values[rest:rest + n] < values[:n]
    return np.where(later, at[rest:rest + n], at[:n])


def unit_codes(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each unit and the documents' boundaries in units."""
    if not words:
        return byte_codes(False)[data], offsets
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(prefix_hashes(data), starts, ends), bounds


class Block:
    """The paths of one block of documents, found again the same way in every round."""

    def __init__(self, table: pa.Table, kind: Passages) -> None:
        self.table, self.kind = exchange.documents_of(table), kind
        ids = self.table.column("doc_id").to_numpy()
        self.bounds, self.codes, parts, at = [np.zeros(1, np.int64)], [], [], 0
        for rows, data, offsets in chunks(self.table.column("text"), CHUNK):
            codes, bounds = unit_codes(data, offsets, kind.words)
            parts.append(self.paths(codes, bounds, ids[rows], at))
            self.codes.append(codes)
            self.bounds.append(bounds[1:] + at)
            at += len(codes)
        self.bounds, self.size = np.concatenate(self.bounds), at
        # anchor, path, document, place in the document, first window, number of windows
        found = [np.concatenate(x) for x in zip(*parts, strict=True)]
        order = np.lexsort((found[3], found[2], found[1], found[0]))
        (self.anchor, self.path, self.doc, self.place, self.first, self.count) = (x[order] for x in found)
        new_anchor = np.ones(len(order), bool)
        new_anchor[1:] = self.anchor[1:] != self.anchor[:-1]
        new_path = new_anchor.copy()
        new_path[1:] |= self.path[1:] != self.path[:-1]
        self.asked = np.flatnonzero(new_anchor)
        self.anchor_of = np.cumsum(new_anchor) - 1
        self.branches = np.bincount(self.anchor_of, new_path, minlength=len(self.asked))[:len(self.asked)] > 1
        lead = np.flatnonzero(new_path)[np.cumsum(new_path) - 1] if len(order) else np.zeros(0, np.int64)
        # Within the block, later copies of a path are settled at once.
        self.copies = (self.doc != self.doc[lead]) | (self.place != self.place[lead])

    def paths(self, codes: np.ndarray, bounds: np.ndarray, ids: np.ndarray, at: int) -> list[np.ndarray]:
        window, anchor = self.kind.window, self.kind.anchor
        doc = np.repeat(np.arange(len(ids)), np.diff(bounds))
        if len(codes) < window:
            return [np.zeros(0, k) for k in (np.uint64, np.uint64, np.int64, np.int32, np.int64, np.int64)]
        prefix = sequence_prefix(codes)
        runs = np.arange(len(codes) - anchor + 1)
        short = span_hashes(prefix, runs, runs + anchor)
        starts = np.flatnonzero(doc[:len(doc) - window + 1] == doc[window - 1:])
        least = smallest_at(short, window - anchor + 1)[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (least[1:] != least[:-1]) | (np.diff(starts) > 1)
        head = np.flatnonzero(new)
        count = np.diff(np.append(head, len(starts)))
        first, of = starts[head], doc[starts[head]]
        whole = span_hashes(prefix, first, first + count + window - 1)
        place = (first - bounds[of]) if self.kind.within else np.zeros(len(first))
        # Anchors are the smallest of many hashes; mixed again, they spread evenly over the key ranges.
        return [mixed(short[least[head]]), whole, ids[of],
                place.astype(np.int32), first + at, count]

    def path_questions(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """One question for each anchor: its path, whether it branches within the block, and the first source."""
        path = np.where(self.branches, np.uint64(0), self.path[self.asked])
        return self.anchor[self.asked], [path, self.branches.astype(np.uint8), self.doc[self.asked],
                                         self.place[self.asked]]

    def settle_paths(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each path has an earlier source, and which others to compare by window."""
        answer = answers[self.anchor_of] if len(answers) else np.zeros(len(self.anchor), np.uint8)
        earlier = self.copies | (answer == EARLIER)
        return earlier, ~earlier & (answer == BRANCHES)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hash, document, place and index of the chosen paths' windows, sorted by hash and source."""
        first, count = self.first[chosen], self.count[chosen]
        index = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        place = np.repeat(self.place[chosen].astype(np.int64) - first, count) + index
        doc = np.repeat(self.doc[chosen], count)
        hashes, base = np.zeros(len(index), np.uint64), 0
        for codes in self.codes:
            here = np.flatnonzero((index >= base) & (index < base + len(codes)))
            if len(here):
                start = index[here] - base
                hashes[here] = span_hashes(sequence_prefix(codes), start, start + self.kind.window)
            base += len(codes)
        place = place.astype(np.int32) if self.kind.within else np.zeros(len(index), np.int32)
        order = np.lexsort((place, doc, hashes))
        return hashes[order], doc[order], place[order], index[order]

    def removed(self, marked: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Which units the marked runs of windows (first, count) cover."""
        edge = np.zeros(self.size + 1, np.int64)
        for first, count in marked:
            np.add.at(edge, first, 1)
            np.add.at(edge, first + count + self.kind.window - 1, -1)
        return np.cumsum(edge[:-1]) > 0


def sequence_prefix(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * grown_powers(BASE, len(codes)), out=out[1:])
    return out


def leads(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: where each distinct key starts, and the start of every row's key."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    start = np.flatnonzero(new)
    return start, (start[np.cumsum(new) - 1] if len(keys) else start)


def answer_paths(arrays: list[np.ndarray]) -> list[np.ndarray]:
    anchor, path, open_, doc, place = arrays
    order = np.lexsort((place, doc, path, open_ == 0, anchor))
    a, p, o, d, q = anchor[order], path[order], open_[order] > 0, doc[order], place[order]
    starts, first = leads(a)
    if not len(a):
        return [np.zeros(0, np.uint8)]
    last = np.append(starts[1:], len(a)) - 1
    group = np.searchsorted(starts, first)
    branches = o[first] | (p[last][group] != p[first])
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (p[1:] != p[:-1]) | (o[1:] != o[:-1])
    lead = np.flatnonzero(new)[np.cumsum(new) - 1]
    earlier = ~o & ((d != d[lead]) | (q != q[lead]))
    out = np.empty(len(a), np.uint8)
    out[order] = np.where(earlier, EARLIER, np.where(branches, BRANCHES, ALONE))
    return [out]


def answer_windows(arrays: list[np.ndarray]) -> list[np.ndarray]:
    keys, doc, place = arrays
    order = np.lexsort((place, doc, keys))
    _, lead = leads(keys[order])
    out = np.empty(len(keys), np.uint8)
    out[order] = (doc[order] != doc[order][lead]) | (place[order] != place[order][lead])
    return [out]


def repeated_units(docs: DataFrame, kind: Passages, finish: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
                   schema: str) -> DataFrame:
    """Apply ``finish`` to each block's documents, their boundaries in units and the units to remove."""
    rows, ranges = exchange.in_blocks(docs)

    def ask_paths(table: pa.Table) -> pa.Table:
        block = Block(table, kind)
        return exchange.messages(table.column("block")[0].as_py(), PATHS, *block.path_questions(), ranges)

    def ask_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return exchange.messages(0, WINDOWS, np.zeros(0, np.uint64), [], ranges)
        block = Block(table, kind)
        _, open_ = block.settle_paths(exchange.reply(replies, PATHS, [np.uint8])[0])
        hashes, doc, place, _ = block.windows(open_)
        start, _ = leads(hashes)
        return exchange.messages(table.column("block")[0].as_py(), WINDOWS, hashes[start],
                                 [doc[start], place[start]], ranges)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(table, kind)
        earlier, open_ = block.settle_paths(exchange.reply(replies, PATHS, [np.uint8])[0])
        hashes, doc, place, index = block.windows(open_)
        start, lead = leads(hashes)
        known = np.zeros(len(hashes), bool)
        known[start] = exchange.reply(replies, WINDOWS, [np.uint8])[0] > 0
        single = index[known[lead] | (doc != doc[lead]) | (place != place[lead])]
        gone = block.removed([(block.first[earlier], block.count[earlier]), (single, np.ones(len(single), np.int64))])
        return finish(block.table, block.bounds, gone)

    by_block = rows.groupBy("block")
    paths = exchange.answered(by_block.applyInArrow(ask_paths, exchange.MESSAGES), PATH_KINDS, answer_paths)
    windows = exchange.answered(by_block.cogroup(paths.groupBy("block")).applyInArrow(ask_windows, exchange.MESSAGES),
                                WINDOW_KINDS, answer_windows)
    return by_block.cogroup(paths.unionByName(windows).groupBy("block")).applyInArrow(remove, schema)


def kept_words(table: pa.Table, bounds: np.ndarray, gone: np.ndarray) -> list[bytes]:
    """Each document's words that stay, joined by one space."""
    texts = table.column("text").to_pylist()
    out = []
    for i, text in enumerate(texts):
        drop = gone[bounds[i]:bounds[i + 1]]
        words = text.split()
        out.append(b" ".join(words if not drop.any() else [words[j] for j in np.flatnonzero(~drop)]))
    return out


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

    def finish(table: pa.Table, bounds: np.ndarray, gone: np.ndarray) -> pa.Table:
        kept = kept_words(table, bounds, gone)
        total = np.concatenate([[0], np.cumsum(gone)])
        columns = {"doc_id": table.column("doc_id"), "n_words": np.diff(bounds), "n_removed": np.diff(total[bounds]),
                   "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept]}
        if with_text:
            columns["kept_text"] = pa.array([x.decode("utf-8", "replace") for x in kept], pa.string())
            columns["text_crc32"] = pa.array([zlib.crc32(x.as_buffer()) for x in table.column("text")], pa.int64())
        return pa.table(columns)

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    return repeated_units(docs, kind, finish, schema + ", kept_text string, text_crc32 long" * with_text)


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove the bytes of every ``window``-byte string that also starts in a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_sha256 of the bytes that stay.  Null and empty texts have no bytes;
    shorter texts than the window stay whole; repeats within one document and
    documents with equal doc_id stay; other columns are ignored.
    """
    kind = Passages(window, max(1, window * 2 // 5), words=False, within=False)

    def finish(table: pa.Table, bounds: np.ndarray, gone: np.ndarray) -> pa.Table:
        total = np.concatenate([[0], np.cumsum(gone)])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = bounds[:-1][bounds[:-1] < len(gone)]
        begins[inner] = gone[inner]
        spans = np.concatenate([[0], np.cumsum(begins)])
        texts = table.column("text").to_pylist()
        kept = [np.frombuffer(t, np.uint8)[~gone[bounds[i]:bounds[i + 1]]].tobytes() for i, t in enumerate(texts)]
        return pa.table({"doc_id": table.column("doc_id"), "n_bytes": np.diff(bounds),
                         "n_removed": np.diff(total[bounds]), "n_spans": np.diff(spans[bounds]),
                         "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept]})

    return repeated_units(docs, kind, finish, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                              "kept_sha256 string")
