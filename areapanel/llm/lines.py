"""Drop lines that many documents repeat, such as menus and notices, from all but one of them.

Lines that reach the threshold are filed in shards.  A shard numbers its lines
by a minimal perfect hash, and the number leads into three compact arrays: the
line's fingerprint, in how many documents it stands, and the last of them.
Every document then looks its lines up in these arrays, so that neither lines
nor texts are shuffled to meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.llm.common import SPACES, mixed, stored

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SHARD_LINES = 1_000_000
# Shards that a Python worker keeps in memory between batches; further ones are read again for each batch.
HELD_SHARDS = 8
KEYS_SCHEMA = "a long, b long, doc_id long"
SHARD_SCHEMA = "sizes binary, words binary, ranks binary, prints binary, counts binary, last binary"
KEPT_SCHEMA = "doc_id long, n_lines long, n_dropped long, most_documents long, kept_text binary"


def place(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    return mixed(a ^ mixed(b + np.uint64(level)))


@dataclass(frozen=True)
class LineShard:
    """Line hashes (two words each) numbered without gaps, and what is known of each line.

    On each level a hash that has a place to itself sets the bit there; the
    others go on to the next level.  A line's number is the count of set bits
    before its own.
    """

    sizes: np.ndarray  # Places of each level, a multiple of 64.
    words: np.ndarray  # The bits of all levels.
    ranks: np.ndarray  # Set bits before each word.
    prints: np.ndarray
    counts: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray, counts: np.ndarray, last: np.ndarray) -> LineShard:
        """``(a, b)`` are distinct; ``counts`` and ``last`` belong to them."""
        sizes, bits, rest = [], [np.zeros(0, bool)], np.arange(len(a))
        while len(rest):
            size = 64 * ceil(2 * len(rest) / 64)
            at = (place(a[rest], b[rest], len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            rest = rest[~alone[at]]
        words = np.packbits(np.concatenate(bits), bitorder="little").view(np.uint64)
        set_bits = np.bitwise_count(words).astype(np.int64)
        shard = cls(np.array(sizes, np.int64), words, (np.cumsum(set_bits) - set_bits).astype(np.uint32),
                    np.empty(len(a), np.uint64), np.empty(len(a), np.uint32), np.empty(len(a), np.int64))
        number = shard.numbers(a, b)
        shard.prints[number], shard.last[number] = b, last
        shard.counts[number] = np.minimum(counts, np.iinfo(np.uint32).max)
        return shard

    @classmethod
    def load(cls, parts: tuple[bytes, ...]) -> LineShard:
        kinds = (np.int64, np.uint64, np.uint32, np.uint64, np.uint32, np.int64)
        return cls(*[np.frombuffer(p, kind) for p, kind in zip(parts, kinds, strict=True)])

    def parts(self) -> list[bytes]:
        return [x.tobytes() for x in (self.sizes, self.words, self.ranks, self.prints, self.counts, self.last)]

    def numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each filed line; any number or -1 for others."""
        out, rest, start = np.full(len(a), -1, np.int64), np.arange(len(a)), 0
        for level, size in enumerate(self.sizes):
            at = (place(a[rest], b[rest], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[rest[found]] = (self.ranks[at >> 6] + before)[found]
            rest, start = rest[~found], start + size
        return out

    def look_up(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """In how many documents each line stands (0 if not filed), and the last of them."""
        number = self.numbers(a, b)
        known = (number >= 0) & (self.prints[number] == b)
        return np.where(known, self.counts[number], 0), self.last[number]


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a lower-cased line without outer white space, or None if that has under ``min_chars`` characters."""
    key = line.strip(SPACES)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return blake2b(key, digest_size=16).digest()


def hashes(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def keys_of_documents(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """The distinct line hashes of each document."""
    for batch in batches:
        keys, owners = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            lines = (text.as_py() or b"").translate(LOWER).split(b"\n")
            found = {key for line in lines if (key := line_key(line, min_chars))}
            keys.extend(found)
            owners.extend([doc_id] * len(found))
        a, b = hashes(keys)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                                          pa.array(owners, pa.int64())], ["a", "b", "doc_id"])


def build_shard(lines: pa.Table) -> pa.Table:
    """One row with the arrays of a shard."""
    a, b, last = (lines[c].to_numpy() for c in ("a", "b", "last"))
    parts = LineShard.build(a.view(np.uint64), b.view(np.uint64), lines["n"].to_numpy(), last).parts()
    names = [c.split()[0] for c in SHARD_SCHEMA.split(", ")]
    return pa.table({c: pa.array([p], pa.binary()) for c, p in zip(names, parts, strict=True)})


def shard_of(a: np.ndarray, shards: int) -> np.ndarray:
    return a.view(np.int64) % shards


def look_up(a: np.ndarray, b: np.ndarray, shards: list[Broadcast | None]) -> tuple[np.ndarray, np.ndarray]:
    """What the shards know of each line; one shard at a time is needed in memory."""
    counts, last, home = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64), shard_of(a, len(shards) or 1)
    for i, shard in enumerate(shards):
        mine = np.flatnonzero(home == i)
        if shard is None or not len(mine):
            continue
        counts[mine], last[mine] = LineShard.load(shard.value).look_up(a[mine], b[mine])
        if i >= HELD_SHARDS:
            vars(shard).pop("_value", None)
    return counts, last


def without_repeats(batches: Iterator[pa.RecordBatch], min_chars: int, shards: list[Broadcast | None]) -> Iterator[pa.RecordBatch]:
    """Each document without the lines that the shards know and that another document keeps."""
    for batch in batches:
        ids = batch["doc_id"].to_pylist()
        keys, where, sizes = [], [], []
        for row, text in enumerate(batch["text"]):
            lines = (text.as_py() or b"").translate(LOWER).split(b"\n")
            sizes.append(len(lines))
            if ids[row] is None:
                continue
            for at, line in enumerate(lines):
                if key := line_key(line, min_chars):
                    keys.append(key)
                    where.append((row, at))
        counts, last = look_up(*hashes(keys), shards)
        gone: dict[int, set[int]] = {}
        most = [0] * len(ids)
        for i in np.flatnonzero(counts).tolist():
            row, at = where[i]
            if last[i] != ids[row]:
                gone.setdefault(row, set()).add(at)
                most[row] = max(most[row], int(counts[i]))
        kept = []
        for row, text in enumerate(batch["text"]):
            text = text.as_py() or b""
            if row in gone:
                text = b"\n".join(x for at, x in enumerate(text.split(b"\n")) if at not in gone[row])
            kept.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array([len(gone.get(r, ())) for r in range(len(ids))], pa.int64()),
             pa.array(most, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_lines", "n_dropped", "most_documents", "kept_text"])


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Remove lines of at least ``min_chars`` characters that stand in at least ``min_docs`` documents.

    Lines are compared without outer ASCII white space and with A-Z in lower
    case.  The document with the largest ``doc_id`` that holds a line keeps
    all its copies.  Returns one row for each row of ``docs`` (doc_id, text):
    doc_id, n_lines, n_dropped, most_documents (in how many documents its most
    frequent dropped line stands) and kept_text, the other lines as they were.

    A null or empty text is one empty line.  Each row counts as a document,
    also where a doc_id is repeated; the text of a row without doc_id stays
    whole and isn't counted.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    keys = texts.where("doc_id is not null").mapInArrow(lambda b: keys_of_documents(b, min_chars), KEYS_SCHEMA)
    repeated = stored(keys.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
                      .where(F.col("n") >= min_docs), "repeated-lines")
    n_shards = ceil(repeated.count() / SHARD_LINES)
    built = repeated.groupBy(F.pmod("a", F.lit(max(n_shards, 1))).alias("shard")).applyInArrow(
        lambda key, lines: build_shard(lines).append_column("shard", pa.array([key[0].as_py()], pa.int64())),
        f"{SHARD_SCHEMA}, shard long")
    shards: list[Broadcast | None] = [None] * n_shards
    for row in stored(built, "line-shards").toLocalIterator():
        shards[row.shard] = spark.sparkContext.broadcast(tuple(bytes(x) for x in row[:-1]))
    return texts.mapInArrow(lambda b: without_repeats(b, min_chars, shards), KEPT_SCHEMA).withColumn(
        "kept_text", F.col("kept_text").cast("string"))
