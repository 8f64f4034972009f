"""Licence scan by sentence rules.

Texts are cut into sentences, each is normalised and looked up among known
licence sentences, and the order of the identifiers found in a document is
matched against ordered rules: a rule that matches uses up its sentences, so a
full licence text isn't reported again by the rule of a short notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Licence identifiers with the names that short notices use for them, normalised.
LICENSE_NAMES = {
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"],
    "MIT": ["mit license", "mit licence", "mit"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "GPL-2.0": ["gnu general public license version 2", "gnu gpl version 2", "gpl v2", "gplv2", "gpl 2 0"],
    "GPL-3.0": ["gnu general public license version 3", "gnu gpl version 3", "gpl v3", "gplv3", "gpl 3 0"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "lgpl v2 1", "lgpl 2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgpl v3", "lgpl 3 0"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agpl v3", "agpl 3 0"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "EPL-2.0": ["eclipse public license version 2 0", "eclipse public license 2 0", "epl 2 0"],
    "ISC": ["isc license"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0 1 0", "cc0"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-ND-4.0": ["cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"],
}

# Beginnings of short notices, normalised; each is followed by a licence name.
NOTICES = ["licensed under", "released under", "distributed under", "available under", "license",
           "licensed under the terms of", "released under the terms of", "distributed under the terms of",
           "available under the terms of"]
# A tag that names licences by identifiers, alone or joined by AND, OR and WITH (which adds an exception to a licence).
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*"
SPDX_ID = r"(?<![\w.+-])(?<!WITH )(?!(?:AND|OR|WITH)\b)[A-Za-z0-9][A-Za-z0-9.+-]*"
SUBJECTS = ["", "this work is", "this file is", "this project is", "this software is", "this program is",
            "this document is", "this code is", "the code is", "this text is"]

# The family of licences that share one notice, with the sentence of it that names them.
GNU_LICENSES = {"gpl": "general", "lgpl": "lesser general", "agpl": "affero general"}
GNU_TERMS = ("you can redistribute it and or modify it under the terms of the gnu {} public license as published by the free "
             "software foundation")
GNU_VERSIONS = [("gpl", "2", "GPL-2.0"), ("gpl", "3", "GPL-3.0"), ("lgpl", "2 1", "LGPL-2.1"), ("lgpl", "3", "LGPL-3.0"),
                ("agpl", "3", "AGPL-3.0")]

# Sentences of full licence texts and headers, normalised, with their identifiers.
SENTENCES = {
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
                  "and the following disclaimer in the documentation and or other materials provided with the "
                  "distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                 "or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee "
                 "is hereby granted provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    # Titles of full licence texts.
    "title:Apache-2.0": "apache license version 2 0 january 2004 http www apache org licenses",
    "title:GPL-2.0": "gnu general public license version 2 june 1991",
    "title:GPL-3.0": "gnu general public license version 3 29 june 2007",
    "title:LGPL-2.1": "gnu lesser general public license version 2 1 february 1999",
    "title:LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "title:AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
    "title:MPL-2.0": "mozilla public license version 2 0",
    # Published notices hold stops and blank lines inside their sentences; these are the parts between them.
    "apache-at": "you may obtain a copy of the license at",
    "apache-url": "http www apache org licenses license 2 0",
    **{f"{key}-terms": GNU_TERMS.format(name) for key, name in GNU_LICENSES.items()},
    **{f"or-later-{version}": f"either version {version} of the license or at your option any later version"
       for version in ("2", "2 1", "3")},
}

# Other wordings of known sentences, normalised.
WORDINGS = {
    "licensed under the apache license version 2 0 the license": "notice:Apache-2.0",
    "https www apache org licenses license 2 0": "apache-url",
    # Without a blank line around the address, the sentence runs on to the next stop.
    **{f"you may obtain a copy of the license at {scheme} www apache org licenses license 2 0 unless required by "
       "applicable law or agreed to in writing software distributed under the license is distributed on an as is "
       "basis without warranties or conditions of any kind either express or implied": "apache-copy"
       for scheme in ("http", "https")},
    # With a comma before the version, the notice is one sentence, with or without a stop after "free software".
    **{f"{start}{GNU_TERMS.format(GNU_LICENSES[key])} either version {version} of the license or at your option any later version":
       f"{key}-{version}-later" for key, version, _ in GNU_VERSIONS
       for start in ("", "this program is free software ", "this library is free software ")},
    # The stop of "v. 2.0" ends the sentence; no other version speaks of a source code form.
    "this source code form is subject to the terms of the mozilla public license v": "mpl-terms",
}

# Rules in order: the licence and the sentences that must follow one another.
RULES = [
    ("Apache-2.0", ["notice:Apache-2.0", "apache-use", "apache-copy"]),
    ("Apache-2.0", ["notice:Apache-2.0", "apache-use", "apache-at", "apache-url"]),
    ("Apache-2.0", ["apache-use", "apache-copy"]),
    ("Apache-2.0", ["apache-use", "apache-at", "apache-url"]),
    ("MIT", ["notice:MIT", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    *[(f"{name}-or-later", ids) for key, version, name in GNU_VERSIONS
      for ids in ([f"{key}-{version}-later"], [f"{key}-terms", f"or-later-{version}"])],
    ("MPL-2.0", ["mpl-terms"]),
    ("Unlicense", ["unlicense-grant"]),
    *[(name, [f"notice:{name}"]) for name in LICENSE_NAMES],
    *[(sentence.removeprefix("title:"), [sentence]) for sentence in SENTENCES if sentence.startswith("title:")],
]


def known_sentences(spark: SparkSession) -> DataFrame:
    """Every known sentence with its identifier; short notices are built from their parts."""
    rows = {text: name for name, text in SENTENCES.items()} | WORDINGS
    for license_id, names in LICENSE_NAMES.items():
        for subject in SUBJECTS:
            for notice in NOTICES:
                for name in names:
                    for the in ("", "the"):
                        rows[" ".join(f"{subject} {notice} {the} {name}".split())] = f"notice:{license_id}"
    return spark.createDataFrame(sorted(rows.items()), "sentence string, sentence_id string")


def sentences(text: Column) -> Column:
    """Sentences in order; one that runs over several lines is followed by each of its lines.

    Licence texts wrap their sentences, while short notices stand on a line of
    their own, with or without a stop before them.  A line without letters and
    digits is a blank one, since notices often stand in comments.  A grant
    begins a sentence even when a copyright line without a stop precedes it,
    and a company's name may end in a stop within the ban on endorsement.
    """
    pieces = F.split(text, r"(?<=[.:;!?])\s++(?!nor\s+the\s+names\b)|\n[^\p{L}\p{N}]*\n|"
                           r"\s+(?=Permission\s+(?:is\s+hereby|to\s+use)\b|Redistribution\s+and\s+use\s)")
    return F.flatten(F.transform(pieces, lambda p: F.when(
        F.contains(p, F.lit("\n")), F.concat(F.array(p), F.split(p, "\n"))).otherwise(F.array(p))))


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def without_holder(sentence: Column) -> Column:
    """Put the general term for the holder whom a licence names in its ban on endorsement."""
    named = F.regexp_replace(sentence, "^neither the names? of .+? nor the names of (its|their|any) contributors",
                             "neither the name of the copyright holder nor the names of its contributors")
    return F.when(F.startswith(sentence, F.lit("neither the name")), named).otherwise(sentence)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in each document (doc_id, text).

    Returns doc_id, license, n_matches (how often its rules matched) and
    first_sentence (number of the first known sentence in the document, from
    0), one row per document and licence.  Identifiers in SPDX tags are
    reported as they stand there, each licence of an expression for itself.
    Null, empty and unlicensed texts give no row; rows with the same doc_id
    are read as one document.
    """
    # Without its colon a tag stays in one sentence with the identifiers.
    text = F.when(F.contains("text", F.lit("SPDX-License-Identifier:")), F.regexp_replace("text", SPDX_TAG, "SPDX-License-Identifier "))
    lines = F.posexplode(sentences(F.coalesce(text, "text")))
    cut = docs.where("text is not null").select("doc_id", lines.alias("at", "raw"))
    known = F.broadcast(known_sentences(docs.sparkSession))  # a fixed table of this module
    spdx = F.regexp_extract("raw", r"SPDX-License-Identifier ([^\n]*)", 1)
    tagged = F.contains("raw", F.lit("SPDX-License-Identifier ")) & ~F.contains("raw", F.lit("\n"))
    sentence = without_holder(normalised(F.col("raw")))
    found = cut.select("doc_id", "at", sentence.alias("sentence"), F.when(tagged, spdx).alias("spdx")).join(known, "sentence", "left")
    mark = F.concat(F.lit("<"), F.col("sentence_id"), F.lit(">"))
    per_doc = found.where("sentence_id is not null or spdx is not null").groupBy("doc_id").agg(
        F.min("at").alias("first_sentence"),
        F.flatten(F.collect_list(F.regexp_extract_all("spdx", F.lit(SPDX_ID), F.lit(0)))).alias("spdx"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("sentence_id").isNotNull(), F.struct("at", mark.alias("id"))))),
                                 lambda x: x["id"]), "").alias("ids"))
    for i, (_, wanted) in enumerate(RULES):
        whole = "".join(f"<{name}>" for name in wanted)
        left = F.replace("ids", F.lit(whole), F.lit("|"))
        hits = ((F.length("ids") - F.length(left)) / F.lit(len(whole) - 1)).cast("long")
        per_doc = per_doc.select("doc_id", "first_sentence", "spdx", left.alias("ids"),
                                 *[f"rule_{j}" for j in range(i)], hits.alias(f"rule_{i}"))
    by_rule = F.array(*[F.struct(F.lit(name).alias("license"), F.col(f"rule_{i}").alias("n")) for i, (name, _) in enumerate(RULES)])
    by_tag = F.transform("spdx", lambda name: F.struct(name.alias("license"), F.lit(1).cast("long").alias("n")))
    counts = F.explode(F.concat(by_rule, by_tag))
    return (per_doc.select("doc_id", "first_sentence", counts.alias("rule")).where("rule.n > 0")
            .groupBy("doc_id", F.col("rule.license").alias("license"))
            .agg(F.sum("rule.n").alias("n_matches"), F.min("first_sentence").alias("first_sentence")))
