"""Helpers shared by the text operators: stored intermediates, byte chunks and word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.session import fresh_dir

# Words are runs of bytes other than the space and the five ASCII controls 0x09-0x0D.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = bytes([0x20, *range(0x09, 0x0E)])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Unlike a cache, the table survives lost executors, and unlike a
    checkpoint it is compressed and read column by column.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(key: Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key written as text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit code for each byte; with ``fold_case``, A-Z share the codes of a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=8)
def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def grown_powers(base: int, n: int) -> np.ndarray:
    """Powers 0..n-1 of ``base`` modulo 2**64, from a table that doubles as needed."""
    return powers(base, 1 << max(16, int(n - 1).bit_length()))[:n]


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial hash of the bytes; entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(byte_codes(fold_case)[data] * grown_powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    inverse = grown_powers(INVERSE, len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=1)
def space_table() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(SPACES)] = True
    return table


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and how many words precede each document's end.

    ``offsets`` are the document boundaries in ``data``; words never cross them.
    """
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~space_table()[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and its offsets, nulls as empty, without copying."""
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null(b"")
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


def chunks(column: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a binary column into runs of whole documents of about ``limit`` bytes.

    Yields the rows, their bytes and their offsets, so that working arrays
    stay small whatever the batch holds.  One longer document is a run alone.
    """
    data, offsets = binary_parts(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield (slice(first, last), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A side of fixed-width columns: broadcast if it has at most ``most_rows`` rows, else shuffled.

    Give it a stored table, so that counting reads no more than file footers.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
