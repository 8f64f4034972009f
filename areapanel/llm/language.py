"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of n-grams for each language come from one pass over the labelled
texts; the matrix of log-probabilities (n-gram bins by languages) is
broadcast, and documents are scored in batches with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.llm.common import chunks

# Bins of the hashed n-grams; the model holds this many numbers for each language.
BINS = 1 << 15
LONGEST = 3
UNKNOWN = "und"
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
PIECE = 1 << 20


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Lower-case code of each letter's code point, 0 for everything that is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bins of the 1- to 3-grams of letters, with the document of each.

    Every non-letter counts as one word boundary; n-grams start at a letter
    or at the boundary just before one and never cross documents.
    """
    codes = letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    if len(codes) == 0:
        return
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    # Broken UTF-8 may decode to another number of characters; then go document by document.
    if starts[-1] != len(codes):
        for i in range(len(offsets) - 1):
            text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace").encode("utf-8")
            part = np.frombuffer(text, np.uint8)
            for bins, doc in ngrams(part, np.array([0, len(part)])):
                yield bins, doc + i
        return
    doc = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(starts[offsets]))
    value = np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, LONGEST + 1):
        m = len(codes) - n + 1
        if m <= 0:
            break
        value = value[:m] + codes[n - 1:] * np.uint32(MULTIPLIERS[n - 1])
        used = (codes[:m] > 0) if n == 1 else (codes[1:m + 1] > 0) & (doc[:m] == doc[n - 1:])
        mixed = value[used] ^ (value[used] >> np.uint32(15))
        mixed = mixed * np.uint32(0x2C1B3C6D) + np.uint32(n * 0x297A2D39 & 0xFFFFFFFF)
        yield (mixed >> np.uint32(32 - 15)).astype(np.int32), doc[:m][used]


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language in one task, as one row of packed counts a language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        names = sorted(set(langs))
        of = np.array([names.index(x) for x in langs], dtype=np.int64)
        for rows, data, offsets in chunks(batch.column("text"), PIECE):
            here = of[rows]
            for bins, doc in ngrams(data, offsets):
                both = np.bincount(here[doc] * BINS + bins, minlength=len(names) * BINS).reshape(-1, BINS)
                for i in np.unique(here):
                    counts[names[i]] = counts.get(names[i], 0) + both[i]
    if counts:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts)), pa.array([c.astype(np.int64).tobytes() for c in counts.values()], pa.binary())],
            names=["lang", "counts"])


def add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(BINS, dtype=np.int64)
    for packed in rows["counts"]:
        total += np.frombuffer(packed, np.int64)
    return pd.DataFrame({"lang": rows["lang"].iloc[:1], "part": -1, "counts": [total.tobytes()]})


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability of each n-gram bin, from all labelled texts (text, lang)."""
    rows = labelled.where("lang is not null and text is not null").select("lang", F.col("text").cast("binary"))
    packed = rows.mapInArrow(count_ngrams, "lang string, counts binary")
    schema = "lang string, part int, counts binary"
    # Two levels, so that no task adds up the counts of all others for a language.
    packed = packed.withColumn("part", F.pmod(F.xxhash64("counts"), F.lit(32)).cast("int"))
    added = packed.groupBy("lang", "part").applyInPandas(add_counts, schema)
    found = added.groupBy("lang").applyInPandas(add_counts, schema).collect()
    found = sorted((row["lang"], np.frombuffer(row["counts"], np.int64)) for row in found)
    if not found:
        return [], np.zeros((BINS, 0), np.float32)
    counts = np.stack([c for _, c in found], axis=1) + 0.5
    return [name for name, _ in found], np.log(counts / counts.sum(axis=0)).astype(np.float32)


def identify_language(docs: DataFrame, labelled: DataFrame, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Language of each document: ``key``, lang_pred and score (its probability, 0 to 1).

    The whole text is read and nothing but the text.  A text that is null or
    has no letter gets ``und`` and score 0, as does every text when nothing is
    labelled.  Equal texts get equal answers; other columns are ignored.
    """
    names, matrix = fit_languages(labelled)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((names, matrix))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, matrix = shared.value
        labels = np.array([*names, UNKNOWN], dtype=object)
        for batch in batches:
            best = np.full(batch.num_rows, len(names))
            chance = np.zeros(batch.num_rows)
            for rows, data, offsets in chunks(batch.column("text"), PIECE):
                n = len(offsets) - 1
                total, seen = np.zeros((n, len(names))), np.zeros(n)
                for bins, doc in ngrams(data, offsets):
                    seen += np.bincount(doc, minlength=n)
                    for k in range(len(names)):
                        total[:, k] += np.bincount(doc, matrix[bins, k], minlength=n)
                known = np.flatnonzero(seen > 0)
                if names and len(known):
                    odds = np.exp(total[known] - total[known].max(axis=1, keepdims=True))
                    best[known + rows.start] = total[known].argmax(axis=1)
                    chance[known + rows.start] = 1 / odds.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(labels[best], pa.string()), pa.array(chance)],
                names=["key", "lang_pred", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(score, f"key {kind}, lang_pred string, score double")
    return out.withColumnRenamed("key", key)


def known_language(prediction: Column, score: Column, least: float = 0.5) -> Column:
    """Whether a prediction names a language with at least this probability."""
    return (prediction != UNKNOWN) & (score >= least)
