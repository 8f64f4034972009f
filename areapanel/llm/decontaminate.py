"""Benchmark decontamination by spaced seeds.

A mask looks at some words of a short window and skips the others, so a window
still matches when a skipped word was replaced.  Hashes of the words under
each mask are joined between benchmark items and training texts.  Every hit
fixes how item and text are aligned; the alignment is then compared word by
word.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.llm.common import small_side, stored

# Masks for items of at least so many words.  1: the word is hashed, 0: any word may stand there.  Wherever a quarter
# of an item's words is replaced, or of 20 words of a longer one, at least one mask still lies on equal words only.
MASKS = {6: ("11101", "100111", "1101001"), 3: ("111", "1101", "1011"), 2: ("11",), 1: ("1",)}


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words; anything but letters and digits separates words."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(rows: DataFrame, masks: Sequence[str], place: str) -> DataFrame:
    """One row for each mask and position of ``words``: the seed and its ``place``."""
    shortest = min(map(len, masks))
    n = F.size("words")
    starts = F.when(n >= shortest, F.sequence(F.lit(0), n - shortest))
    at = rows.select("*", F.explode(starts).alias(place))

    def seed(mask: str) -> Column:
        under = [F.get("words", F.col(place) + i) for i, used in enumerate(mask) if used == "1"]
        return F.when(F.col(place) + len(mask) <= n, F.xxhash64(F.lit(int(mask, 2)), *under))

    keys = F.explode(F.array(*[seed(m) for m in masks])).alias("seed")
    return at.select(*[c for c in at.columns if c != "words"], keys).where("seed is not null")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, masks: Mapping[int, Sequence[str]] = MASKS,
                       similarity: float = 0.75, passage: int = 20) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) found in it.

    An item counts as found when, at one alignment, the document repeats at
    least ``similarity`` of the item's words, or of ``passage`` consecutive
    words of a longer item.  Returns doc_id, item_id, matched_words, item_words and
    start_word (where the item would begin, from 0; negative if its beginning
    is cut off), one row per pair with its best alignment.  Null and empty
    texts match nothing; equal rows count once; other columns are ignored.
    A lower ``similarity`` than the default needs ``masks`` of fewer words.
    """
    items = stored(benchmark.where("text is not null").select("item_id", word_hashes(F.col("text")).alias("words"))
                   .distinct(), "benchmark-words")
    fewest = F.coalesce(*[F.when(F.size("words") >= n, n) for n in sorted(masks, reverse=True)])
    sets = items.select(fewest.alias("n")).where("n is not null").distinct().collect()  # a row for each set of masks
    used = [row["n"] for row in sets] or [max(masks)]
    known = stored(reduce(DataFrame.unionByName, [seeds(items.where(fewest == n), masks[n], "item_at") for n in used])
                   .distinct(), "benchmark-seeds")
    texts = docs.where("text is not null").select("doc_id", word_hashes(F.col("text")).alias("words"))
    hits = stored(
        seeds(texts, [m for n in used for m in masks[n]], "doc_at").join(small_side(known), "seed")
        .select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("start_word")).distinct(),
        "benchmark-hits")

    suspects = small_side(stored(hits.select("doc_id").distinct(), "benchmark-suspects"))
    item = items.withColumnRenamed("words", "item")
    aligned = texts.join(suspects, "doc_id", "left_semi").join(hits, "doc_id").join(item, "item_id")
    same = F.filter(F.sequence(F.lit(0), F.size("item") - 1),
                    lambda i: F.get("words", F.when(F.col("start_word") + i >= 0, F.col("start_word") + i))
                    == F.get("item", i))
    least = F.ceil(F.lit(similarity) * F.least(F.size("item"), F.lit(passage))).cast("int")

    def matched(places: Column) -> Column:
        """How many places match, or null if no passage holds enough of them."""
        near = F.zip_with(F.slice(places, least, F.size(places)), places, lambda last, first: last - first < passage)
        return F.when(F.exists(near, lambda x: x), F.size(places))

    # The array of one element has the matching places worked out once for each alignment.
    found = aligned.select("doc_id", "item_id", "start_word", F.size("item").alias("item_words"),
                           F.get(F.transform(F.array(same), matched), F.lit(0)).alias("matched_words"))
    best = found.where("matched_words is not null").groupBy("doc_id", "item_id").agg(
        F.max(F.struct("matched_words", "item_words", (-F.col("start_word")).alias("before"))).alias("best"))
    return best.select("doc_id", "item_id", "best.matched_words", "best.item_words",
                       (-F.col("best.before")).alias("start_word"))
