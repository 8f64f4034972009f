"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from areapanel.llm import exchange, neardup, pages, repeats
from areapanel.llm.decontaminate import benchmark_overlaps
from areapanel.llm.language import identify_language
from areapanel.llm.licenses import scan_licenses
from areapanel.llm.mixing import mix_sources
from areapanel.llm.neardup import near_duplicates
from areapanel.llm.pages import extract_main_text
from areapanel.llm.perplexity import hold_out, score_texts
from areapanel.llm.repeats import remove_repeated_bytes
from areapanel.llm.search import top_k_products
from areapanel.llm.wordgraph import remove_repeated_words

SCHEMA = "doc_id long, text string, lang string, source string, block int, task string"


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(300)]
    base = rng.choices(words, k=120)
    texts = [None, "", " \t ", "one", "One", "!!! 123", " ".join(["same"] * 400), " ".join(base), " ".join(base)]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy[rng.randrange(30):] + rng.choices(words, k=rng.randrange(60))))
    return texts + [" ".join(rng.choices(words, k=rng.randrange(3000))) for _ in range(6)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], [None, "a", "b"][i % 3], 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).checkpoint()


@pytest.fixture(autouse=True)
def many_blocks(monkeypatch):
    monkeypatch.setattr(exchange.in_blocks, "__defaults__", ("text", "doc_id", None, 4096))


def removed(units, size, seen, owner):
    gone = np.zeros(len(units), bool)
    for i in range(len(units) - size + 1):
        gone[i:i + size] |= seen.setdefault(tuple(units[i:i + size]), owner(i)) != owner(i)
    return gone


def test_repeated_words(docs, texts):
    seen, want = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = removed(words, 20, seen, lambda at, i=i: (i, at))
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want[i] = (len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in remove_repeated_words(docs).collect()} == want


def test_repeated_words_where_paths_branch_and_rows_repeat(spark):
    # Made-up texts: a shared middle with different ends, the same row twice, and one passage twice in a text.
    rng = random.Random(8)
    words = [f"v{i}" for i in range(5000)]
    middle, twice = words[:45], words[100:125]
    rows = [(i, " ".join(rng.choices(words, k=9) + middle + rng.choices(words, k=9))) for i in range(6)]
    rows += [(6, " ".join(twice + ["x"] + twice)), (7, " ".join(words[200:260])), (7, " ".join(words[200:260]))]
    got = sorted((r["doc_id"], r["n_removed"]) for r in remove_repeated_words(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect())
    assert got == [(0, 0)] + [(i, 45) for i in range(1, 6)] + [(6, 25), (7, 0), (7, 0)]


def test_repeated_words_of_no_documents(spark):
    assert remove_repeated_words(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_bytes(docs, texts):
    seen, want = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = removed(data, 50, seen, lambda at, i=i: i)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in remove_repeated_bytes(docs).collect()} == want


def test_paths_are_told_apart_by_all_bits_of_their_hashes():
    def block(doc_id):
        text = " ".join(f"w{i}" for i in range(20)).encode()
        row = {"block": pa.array([0], pa.int32()), "flag": pa.array([0]), "doc_id": pa.array([doc_id]),
               "text": pa.array([text])}
        packed = exchange.pack_documents(iter([pa.RecordBatch.from_pydict(row)]))
        return repeats.Block(pa.Table.from_batches(packed), repeats.Passages(20, 8, words=True, within=True))

    def answers(*blocks):
        asked = [(anchor, *rest) for anchor, rest in (b.path_questions() for b in blocks)]
        return repeats.answer_paths([np.concatenate(x) for x in zip(*asked, strict=True)])[0].tolist()

    first, second = block(1), block(2)
    assert answers(first, second) == [repeats.ALONE, repeats.EARLIER]
    second.path = second.path ^ np.uint64(1)  # another text whose hash differs in the last bit only
    assert answers(first, second) == [repeats.BRANCHES, repeats.BRANCHES]


@pytest.mark.parametrize("tile", [5, 1024])
def test_near_duplicates(docs, texts, tile, monkeypatch):
    monkeypatch.setattr(neardup, "TILE", tile)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    want = {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert {r[0]: tuple(r)[1:] for r in near_duplicates(docs).collect()} == want


def test_scores(docs, texts):
    rows = {r["doc_id"]: r for r in score_texts(docs, hold_out()).collect()}
    assert len(rows) == len(texts)
    assert [rows[i]["n_tokens"] for i in rows] == [len((texts[i] or "").split()) + 1 for i in rows]
    assert all(r["score"] <= 0 and r["base_score"] <= 0 for r in rows.values())
    held = [r for r in rows.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_language(spark, docs):
    # Made-up words in two alphabets stand for two languages.
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices("abcde" if i % 2 else "vwxyz", k=4)) for _ in range(20)),
             ["left", "right"][i % 2]) for i in range(40)]
    found = identify_language(docs.unionByName(
        spark.createDataFrame([(100, rows[0][1]), (101, rows[1][1])], "doc_id long, text string"), True),
        spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = {r["doc_id"]: r["lang_pred"] for r in found.collect()}
    assert (got[100], got[101], got[0], got[1], got[5]) == ("left", "right", "und", "und", "und")
    assert {r["lang_pred"] for r in identify_language(docs, docs.limit(0)).collect()} == {"und"}


def test_benchmark_overlaps_allow_replaced_words(spark, texts):
    item = [f"q{i}" for i in range(24)]
    changed = [w if i % 5 else "other" for i, w in enumerate(item)]
    rows = [(1, "a b c " + " ".join(item) + " d"), (2, "x " + " ".join(changed)), (3, texts[-1]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"], r["matched_words"], r["start_word"])
                 for r in benchmark_overlaps(docs, items).collect())
    assert got == [(1, 7, 24, 3), (2, 7, 19, 1)]


def test_benchmark_items_of_any_length(spark):
    rng, items, rows = random.Random(3), [], []
    for n in [*range(1, 21), 30] * 6:
        words = [f"q{len(items)}x{i}" for i in range(n)]
        items.append((len(items), " ".join(words)))
        for i in rng.sample(range(min(n, 20)), min(n, 20) // 4):
            words[i] = "other"
        rows.append((len(rows), " ".join(["before", *words[:20], "after"])))
    found = benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(len(items))]


def test_scattered_words_of_a_long_item_are_no_overlap(spark):
    item = [f"q{i}" for i in range(1000)]
    text = [w if i < 8 or i % 20 == 0 else "other" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(item[500:515]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [(r["doc_id"], r["matched_words"]) for r in benchmark_overlaps(docs, items).collect()] == [(2, 15)]


def test_licenses(spark):
    rows = [(1, "Intro.\nReleased under the MIT License.\nMore"), (2, None), (3, "No permission."),
            (4, "Licensed under the Apache License, Version 2.0 (the License);\n# you may not use this file except in "
                "compliance\n# with the License.\n# You may obtain a copy of the License at\n")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert (1, "MIT", 1) in [(r["doc_id"], r["license"], r["n_matches"]) for r in found]
    assert {r["doc_id"] for r in found} <= {1, 4}


APACHE = """Copyright [yyyy] [name of copyright owner]

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
"""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
MIT = """Copyright <year> <copyright holder>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
UNLICENSE = "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.\n"


def test_published_notices(spark):
    notices = [(APACHE, "Apache-2.0"), (GPL_2, "GPL-2.0-or-later"), (GPL_3, "GPL-3.0-or-later"), (MPL, "MPL-2.0"),
               (MIT, "MIT"), (BSD_2, "BSD-2-Clause"), (BSD_3, "BSD-3-Clause"), (ISC, "ISC"), (UNLICENSE, "Unlicense")]
    texts = [form for text, _ in notices for form in (
        text, "".join(f"# {line}".rstrip() + "\n" for line in text.splitlines()), " ".join(text.split()))]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["n_matches"]) for r in found) == [
        (i, notices[i // 3][1], 1) for i in range(len(texts))]


BSD_OF_A_COMPANY = """Copyright (c) 2001, Example Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""
AGPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""


def test_licence_expressions_holders_and_titles(spark):
    wanted = {
        BSD_OF_A_COMPANY: {"BSD-3-Clause"}, LGPL: {"LGPL-2.1-or-later"}, AGPL: {"AGPL-3.0-or-later"},
        "// SPDX-License-Identifier: BSD-3-Clause\ncode": {"BSD-3-Clause"},
        "/* SPDX-License-Identifier: GPL-2.0-only */\ncode; more": {"GPL-2.0-only"},
        "# SPDX-License-Identifier: (Apache-2.0 OR MIT)": {"Apache-2.0", "MIT"},
        "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 AND ISC\n\nText": {"GPL-2.0-or-later", "ISC"},
        "It is here.\nLicensed under the terms of the MIT license.\nMore": {"MIT"},
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright": {"GPL-3.0"},
        "A licence to speak of. Neither the name of the town nor the river was known.": set(),
    }
    rows = list(enumerate(wanted))
    found = {i: set() for i, _ in rows}
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["doc_id"]].add(r["license"])
    assert {text: found[i] for i, text in rows} == wanted


def test_mixture(docs, texts):
    first, again = (sorted(map(tuple, mix_sources(docs).drop("source").collect())) for _ in range(2))
    assert first == again and len(first) == len(texts)
    sizes = {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert all(size == sizes[i] and 0 <= taken <= 2 * size for i, size, _, _, taken, _ in first)
    targets = {(source, target) for _, _, source, target, _, _ in first}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(t <= 2 * s for s, t in targets)
    assert mix_sources(docs.limit(0)).count() == 0


def test_top_k(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [1.0, None]), (303, [float("nan")] * 8)]
    found = top_k_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") % 50 == 0)
    whole = np.floor(256 * np.array([v for _, v in rows[:301]], np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 301, 50):
        order = [j for j in np.lexsort((np.arange(301), -(whole @ whole[q]))) if j != q][:5]
        want += [(q, rank, int(j), int(whole[j] @ whole[q])) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_main_text(spark):
    # Made-up pages for this test.
    page = ("<html><head><title>T</title><script>var x='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a>"
            "</li></ul></nav><div class='ad'>Buy now</div><article><h1>Title &amp; more</h1><p>First\n  line.</p>"
            "<p>Second line of the text.</p></article><footer>&copy; us</footer></body></html>")
    rows = [(1, "u", page), (2, None, None), (3, "u", "")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Title & more\n\nFirst line.\n\nSecond line of the text."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_main_text_after_icons_and_custom_elements():
    # Made-up page for this test.
    page = ("<nav><svg class='a>b' width='9'/><a href='/'>Home</a></nav><title-bar>Bar</title-bar>"
            "<select-box></select-box><p>First <svg><path d='M0'/><text>drawn</text></svg>line.</p><svg/><p>Second line.</p>")
    assert [text for text, _, _ in pages.blocks_of(page)] == ["Home", "Bar", "First line.", "Second line."]


def test_base_scores_equal_add_one_counts(docs, texts):
    train = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 != 2]
    tokens = [(text or "").lower().encode().split() + [None] for text in texts]
    counts = Counter(word for i in train for word in tokens[i])
    total = counts.total()
    for row in score_texts(docs, hold_out()).collect():
        seen = [counts[word] for word in tokens[row["doc_id"]]]
        want = sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in seen)
        assert (row["train_tokens"], row["n_known"]) == (total, sum(c > 0 for c in seen))
        assert row["base_score"] == pytest.approx(want)


def test_a_block_sends_no_more_messages_than_it_has_keys():
    from areapanel.llm import exchange
    from areapanel.llm.common import mixed

    keys = np.sort(mixed(np.arange(1, 6, dtype=np.uint64)))
    for ranges in (1, 3, 10**9):
        sent = exchange.messages(7, 1, keys, [np.arange(5)], ranges)
        assert len(sent) <= min(5, ranges)
        parts = [exchange.unpack(x.as_buffer(), (np.uint64, np.int64)) for x in sent.column("packed")]
        assert np.concatenate([p[0] for p in parts]).tolist() == keys.tolist()
        assert np.concatenate([p[1] for p in parts]).tolist() == list(range(5))
    assert exchange.messages(7, 1, keys[:0], [np.arange(0)], 3).num_rows == 0
