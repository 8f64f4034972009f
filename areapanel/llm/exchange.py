"""Ask the whole corpus about hashed keys, block by block.

Documents are grouped into blocks of a few megabytes.  A block asks about its
own keys, each once however often it occurs, so a key that is common
everywhere is asked at most once per block and no task gathers its
occurrences.  Questions travel as packed numpy arrays to key ranges, are
answered there against all other blocks' questions, and the answers return to
the blocks that asked.  Everything between is a Spark shuffle, so lost
executors only repeat their own blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.llm.common import binary_parts

BLOCK_BYTES = 4 << 20
MESSAGES = "block int, range int, round int, packed binary"

Arrays = list[np.ndarray]


def in_blocks(docs: DataFrame, text: str = "text", key: str = "doc_id", flag: Column | None = None,
              block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Documents by block, compressed, and the number of blocks.

    ``flag`` is a small number kept with each document; documents with
    different flags never share a block.
    """
    flag = F.lit(0) if flag is None else flag
    sizes = docs.groupBy(flag.cast("int").alias("flag")).agg(F.sum(F.octet_length(text)).alias("size")).collect()
    counts = {row["flag"]: max(1, math.ceil((row["size"] or 0) / block_bytes)) for row in sizes}
    total, block = 0, F.lit(None)
    for value, n in sorted(counts.items()):
        block = F.when(flag == value, F.pmod(F.xxhash64(key), F.lit(n)) + total).otherwise(block)
        total += n
    rows = docs.select(block.cast("int").alias("block"), flag.cast("long").alias("flag"),
                       F.col(key).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(pack_documents, "block int, flag long, documents binary"), max(1, total)


def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One compressed row for each block that occurs in a batch: number of documents, ids, lengths, bytes."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        order = np.argsort(blocks, kind="stable")
        blocks, batch = blocks[order], batch.take(pa.array(order))
        ids, (data, offsets) = batch.column("doc_id").to_numpy(), binary_parts(batch.column("text"))
        cuts = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1)) if len(blocks) else np.zeros(1, np.int64)
        parts = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            raw = b"".join([np.array([b - a]).tobytes(), ids[a:b].tobytes(), np.diff(offsets[a:b + 1]).tobytes(),
                            data[offsets[a]:offsets[b]].tobytes()])
            parts.append(np.array([len(raw)]).tobytes() + pa.compress(raw, codec="zstd", asbytes=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks[cuts[:-1]], pa.int32()), batch.column("flag").take(pa.array(cuts[:-1])),
             pa.array(parts, pa.binary())], names=["block", "flag", "documents"])


def documents_of(block: pa.Table) -> pa.Table:
    """A block's documents (doc_id, text) in a fixed order, whatever order the shuffle brought them in."""
    tables = []
    for packed in block.column("documents"):
        buffer = packed.as_buffer()
        raw = pa.decompress(buffer.slice(8), int(np.frombuffer(buffer, np.int64, 1)[0]), codec="zstd")
        n = int(np.frombuffer(raw, np.int64, 1)[0])
        ids, lengths = np.frombuffer(raw, np.int64, 2 * n, 8).reshape(2, n)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        text = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), raw.slice(8 + 16 * n)])
        tables.append(pa.table({"doc_id": pa.array(ids), "text": text}))
    return pa.concat_tables(tables).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    """Arrays of one length as bytes, grouped by significance so that they compress well."""
    return b"".join(np.ascontiguousarray(a).view(np.uint8).reshape(len(a), -1).T.tobytes() for a in arrays)


def unpack(packed: bytes, kinds: Sequence[type]) -> Arrays:
    sizes = [np.dtype(kind).itemsize for kind in kinds]
    n, at, out = len(packed) // sum(sizes), 0, []
    for kind, size in zip(kinds, sizes, strict=True):
        planes = np.frombuffer(packed, np.uint8, n * size, at).reshape(size, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).reshape(n))
        at += n * size
    return out


def messages(block: int, round_: int, keys: np.ndarray, arrays: Arrays, ranges: int) -> pa.Table:
    """One message for each key range that ``keys`` (sorted) fall into, so never more messages than keys."""
    of = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(of, prepend=-1))
    cuts, n = np.append(first, len(keys)), len(first)
    return pa.table([pa.array([block] * n, pa.int32()), pa.array(of[first], pa.int32()), pa.array([round_] * n, pa.int32()),
                     pa.array([pack([x[a:b] for x in (keys, *arrays)]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                              pa.binary())], names=["block", "range", "round", "packed"])


def answered(questions: DataFrame, kinds: Sequence[type], answer: Callable[[Arrays], Arrays],
             totals: Callable[[Arrays], np.ndarray] | None = None) -> DataFrame:
    """Answers to each block's questions, in the order of its keys.

    ``answer`` gets the keys and arrays of one key range from all blocks and
    returns arrays of the same length.  ``totals`` adds a row of numbers for
    the range, under block -1.
    """

    def answer_range(table: pa.Table) -> pa.Table:
        parts = [unpack(x.as_buffer(), kinds) for x in table.column("packed")]
        ends = np.cumsum([0, *(len(p[0]) for p in parts)])
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
        del parts
        replies = answer(columns)
        split = [pack([r[a:b] for r in replies]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        out = table.select(["block", "range", "round"]).append_column("packed", pa.array(split, pa.binary()))
        if totals is None:
            return out
        row = {"block": -1, "range": out.column("range")[0].as_py(), "round": 0, "packed": totals(columns).tobytes()}
        return pa.concat_tables([out, pa.Table.from_pylist([row], schema=out.schema)])

    return questions.groupBy("range").applyInArrow(answer_range, MESSAGES)


def reply(messages_: pa.Table, round_: int, kinds: Sequence[type]) -> Arrays:
    """The answers a block got in one round, in the order of the keys it asked about."""
    rows = sorted((r["range"], r["packed"]) for r in messages_.to_pylist() if r["round"] == round_)
    parts = [unpack(packed, kinds) for _, packed in rows]
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, k) for k in kinds]
