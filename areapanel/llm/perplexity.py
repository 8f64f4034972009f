"""Language-model scores by deleted interpolation.

The model mixes the maximum-likelihood estimates of a word after the word
before it, of the word alone, and a uniform share for any word.  How much each
weighs depends on how often the word before was seen.  The weights come from
expectation-maximisation on texts that were left out of the counts; the final
counts then take in all training texts.  Counts cover the whole corpus and
stay distributed: every block of documents asks for the counts of its own
words and word pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.llm import exchange
from areapanel.llm.common import chunks, fold_of, mixed, prefix_hashes, span_hashes, stored, word_spans

# Documents with this remainder of CRC-32 tune the mixture weights.
TUNING_FOLDS = 8
TRAIN, TUNE, HELD_OUT = 0, 1, 2
KINDS = (np.uint64, np.uint32, np.uint32)
# A block's own counts are small; those of the whole corpus may exceed 32 bits.
TOTALS = (np.int64, np.int64)
# Codes of the end of a text; it also stands before the first word of the next.
END = np.uint64(0x5851F42D4C957F2D)
PAIR = np.uint64(0x9E3779B97F4A7C15)
# Held-out words are summed by probability ratios, rounded to this many steps for each factor of two.
STEPS = 8
NEVER = -100_000
ROUNDS = 200
# Bytes hashed at a time; the tables of powers are as long.
CHUNK = 1 << 18


def tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and ends, A-Z as a-z, and the documents' boundaries among them."""
    parts, lengths = [], []
    for _, data, offsets in chunks(table.column("text"), CHUNK):
        starts, ends, bounds = word_spans(data, offsets)
        codes = span_hashes(prefix_hashes(data, fold_case=True), starts, ends)
        parts.append(np.insert(codes, bounds[1:], END))
        lengths.append(np.diff(bounds) + 1)
    return np.concatenate(parts), np.concatenate([[0], *lengths]).cumsum()


def keys_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each word (odd) and of it with the word before (even)."""
    before = np.concatenate([[END], codes[:-1]])
    return mixed(codes) | np.uint64(1), mixed(before * PAIR + codes) & ~np.uint64(1)


def count_totals(columns: list[np.ndarray]) -> np.ndarray:
    """Of one range of keys: words counted and distinct words, without and with the tuning texts."""
    keys, train, tune = columns
    word = (keys & np.uint64(1)) == 1
    both = train.astype(np.int64) + tune
    return np.array([train[word].sum(), len(np.unique(keys[word & (train > 0)])),
                     both[word].sum(), len(np.unique(keys[word & (both > 0)]))], np.int64)


def add_counts(columns: list[np.ndarray]) -> list[np.ndarray]:
    keys, *counts = columns
    _, at = np.unique(keys, return_inverse=True)
    return [np.bincount(at, c).astype(np.int64)[at] for c in counts]


class Counted:
    """A block's words with the corpus counts of each, of its pair and of the word before."""

    def __init__(self, table: pa.Table, replies: pa.Table, tuned: bool) -> None:
        self.table = exchange.documents_of(table)
        codes, self.bounds = tokens(self.table)
        words, pairs = keys_of(codes)
        keys = np.unique(np.concatenate([words, pairs]))
        train, tune = exchange.reply(replies, table.column("flag")[0].as_py(), TOTALS)
        if tuned:
            train += tune
        self.word, self.pair = (train[np.searchsorted(keys, wanted)] for wanted in (words, pairs))
        end = np.flatnonzero(codes == END)[0]
        self.before = np.concatenate([[self.word[end]], self.word[:-1]])

    def estimates(self, total: int, distinct: int) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
        """Probabilities after the word before and alone, the uniform one, and the frequency bucket."""
        after = self.pair / np.maximum(self.before, 1)
        bucket = np.where(self.before > 0, np.log2(np.maximum(self.before, 1)).astype(np.int64) + 1, 0)
        return after, self.word / max(total, 1), 1 / (distinct + 1), bucket


def mixture_weights(rows: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Weights (after, alone, uniform) of each frequency bucket, from counted probability ratios."""
    weights = np.tile([0.4, 0.5, 0.1], (64, 1))
    weights[0] = [0.0, 0.8, 0.2]
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    for bucket in np.unique(table[:, 0]):
        _, after, alone, n = table[table[:, 0] == bucket].T
        ratio = np.stack([np.where(x == NEVER, 0.0, np.exp2(np.maximum(x, -8000) / STEPS)) for x in (after, alone)]
                         + [np.ones(len(n))], axis=1)
        found = weights[bucket]
        for _ in range(ROUNDS):
            share = ratio * found
            found = (share / share.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) / n.sum()
        # Some weight stays on every part, so that no text becomes impossible.
        weights[bucket] = (found * n.sum() + 1e-3) / (n.sum() + 3e-3)
    weights[0] = [0.0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Base-10 log probability of each document (doc_id, text) under a model of those not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (add-one estimate of single
    words) and score (the model's).  Null and empty texts are one end; equal
    rows are scored alike; with nothing to learn from every token gets
    probability one; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", held_out.cast("boolean").alias("held"))
    tuning = F.pmod(F.shiftright(F.crc32(F.col("doc_id").cast("string").cast("binary")), 8), F.lit(TUNING_FOLDS)) == 0
    flag = F.when(F.col("held"), HELD_OUT).when(tuning, TUNE).otherwise(TRAIN)
    rows, ranges = exchange.in_blocks(docs, flag=flag)

    def ask(table: pa.Table) -> pa.Table:
        codes, _ = tokens(exchange.documents_of(table))
        keys, n = np.unique(np.concatenate(keys_of(codes)), return_counts=True)
        kind, none = table.column("flag")[0].as_py(), np.zeros(len(keys), np.uint32)
        counts = [n.astype(np.uint32) if kind == k else none for k in (TRAIN, TUNE)]
        return exchange.messages(table.column("block")[0].as_py(), kind, keys, counts, ranges)

    asked = rows.groupBy("block").applyInArrow(ask, exchange.MESSAGES)
    counts = stored(exchange.answered(asked, KINDS, add_counts, count_totals), "word-counts")
    sums = np.zeros(4, np.int64)
    for row in counts.where("block = -1").select("packed").toLocalIterator():
        sums += np.frombuffer(row["packed"], np.int64)
    train_total, train_distinct, total, distinct = (int(x) for x in sums)
    replies = counts.where("block >= 0")

    def tune(table: pa.Table, answers: pa.Table) -> pa.Table:
        names = ["bucket", "after", "alone", "n"]
        after, alone, uniform, bucket = Counted(table, answers, False).estimates(train_total, train_distinct)
        steps = [np.where(p > 0, np.rint(np.log2(np.maximum(p, 1e-300) / uniform) * STEPS), NEVER).astype(np.int64)
                 for p in (after, alone)]
        found, n = np.unique(np.stack([bucket, *steps]), axis=1, return_counts=True)
        return pa.table(dict(zip(names, [*found, n], strict=True)))

    kept_back = rows.where(F.col("flag") == TUNE)
    ratios = kept_back.groupBy("block").cogroup(replies.where(F.col("round") == TUNE).groupBy("block")).applyInArrow(
        tune, "bucket long, after long, alone long, n long")
    # Rounded ratios have a bounded number of values, whatever the size of the corpus.
    summed = ratios.groupBy("bucket", "after", "alone").agg(F.sum("n").alias("n")).collect()
    weights = mixture_weights([tuple(row) for row in summed])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Counted(table, answers, True)
        after, alone, uniform, bucket = block.estimates(total, distinct)
        w = weights[bucket]
        model = np.log10(w[:, 0] * after + w[:, 1] * alone + w[:, 2] * uniform) if total else np.zeros(len(after))
        base = np.log10((block.word + 1) / (total + distinct + 1))
        at, n = block.bounds[:-1], len(block.bounds) - 1
        return pa.table({"doc_id": block.table.column("doc_id"),
                         "held_out": np.full(n, table.column("flag")[0].as_py() == HELD_OUT),
                         "n_tokens": np.diff(block.bounds), "n_known": np.add.reduceat((block.word > 0).astype(int), at),
                         "train_tokens": np.full(n, total), "base_score": np.add.reduceat(base, at),
                         "score": np.add.reduceat(model, at)})

    return rows.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double")


def hold_out(key: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training: its CRC-32 has this remainder."""
    return fold_of(F.col(key), folds) == fold
