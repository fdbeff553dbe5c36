"""License notices in documents.

Texts and templates become runs of two words (shingles).  Every window of four
neighbouring shingles has three MinHash values, and each value is a band of its own.
A notice that stands in a document unchanged has windows equal to the template's, so
at least one band agrees with certainty.  Where a notice was edited, windows that
share two thirds of their shingles still agree in one band with probability 0.96, and
a notice has many windows.  Retrieved templates are then checked exactly: of a
template's shingles, at least 0.8 must stand within a stretch as long as the template,
and with them all words that tell the license and its version from others.  Where
notices of two licenses overlap, the one with more shingles in the text counts.

Everything runs as column expressions, joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast
from panelcast.llm.wordlists import gram_hashes, let, letter_words, over_runs
from panelcast.session import write_table

SHINGLE_WORDS = 2
WINDOW_SHINGLES = 4
CONTAINMENT = 0.8
# Reorderings of the hashes, one per band.
ORDERS = [0x1B873593CC9E2D51, -0x3C6EF372FE94F82B, 0x510E527FADE682D1]

# (license, full name, words that tell it from others)
_NAMES = [
    ("MIT", "MIT License", ["MIT License"]),
    ("ISC", "ISC License", ["ISC License"]),
    ("BSD", "BSD License", ["BSD License"]),
    ("BSD-2-Clause", "BSD 2-Clause License", ["BSD 2-Clause"]),
    ("BSD-3-Clause", "BSD 3-Clause License", ["BSD 3-Clause"]),
    ("Apache-2.0", "Apache License, Version 2.0", ["Apache License", "Version 2.0"]),
    ("Artistic-2.0", "Artistic License 2.0", ["Artistic License 2.0"]),
    ("BSL-1.0", "Boost Software License, Version 1.0", ["Boost Software", "Version 1.0"]),
    ("CDDL-1.0", "Common Development and Distribution License, Version 1.0", ["Common Development", "Version 1.0"]),
    ("CC0-1.0", "CC0 1.0 Universal", ["CC0 1.0"]),
]
_NAMES += [
    (f"{short}{version and '-'}{version}", f"{name}{form}", [telling, f"License{form}"])
    for short, name, telling, versions in [
        ("GPL", "GNU General Public License", "GNU General", ["2.0", "3.0"]),
        ("LGPL", "GNU Lesser General Public License", "GNU Lesser General", ["2.1", "3.0"]),
        ("LGPL", "GNU Library General Public License", "GNU Library General", ["2.0"]),
        ("AGPL", "GNU Affero General Public License", "GNU Affero General", ["3.0"]),
        ("MPL", "Mozilla Public License", "Mozilla Public", ["1.1", "2.0"]),
        ("EPL", "Eclipse Public License", "Eclipse Public", ["1.0", "2.0"]),
    ]
    for version in ["", *versions]
    for form in ([f" version {version.removesuffix('.0')}", f" v{version.removesuffix('.0')}"] if version else [""])
]
_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
_COMMONS = [
    (f"CC-{terms}-{version}", f"{before} {name} {version}", [f"{name} {version}"])
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    for version in ("2.0", "2.5", "3.0", "4.0")
    for before, name in (
        ("Licensed under", f"CC {terms}"),
        ("Licensed under a", f"Creative Commons {'-'.join(_TERMS[t] for t in terms.split('-'))}"),
    )
]
_FREE = "is free software: you can redistribute it and/or modify it under the terms of the GNU"
_PUBLISHED = "General Public License as published by the Free Software Foundation"
_GNU = [
    (f"{short}{version and '-'}{version}", f"{_FREE} {kind}{_PUBLISHED}{either}{said}", [f"GNU {kind}General", *([said] if said else [])])
    for short, kind, versions in [
        ("GPL", "", ["", "2.0", "3.0"]),
        ("LGPL", "Lesser ", ["", "2.1", "3.0"]),
        ("LGPL", "Library ", ["", "2.0"]),
        ("AGPL", "Affero ", ["", "3.0"]),
    ]
    for version in versions
    for either in (["; ", ", either "] if version else [""])
    for said in [version and f"version {version.removesuffix('.0')} of the License"]
]

# (license, wording of a notice of five words or more, phrases that must stand in it unchanged)
NOTICES = [
    *((short, f"{verb} under the {name}", telling) for short, name, telling in _NAMES for verb in ("Licensed", "Released")),
    *((short, f"{verb} under {name}", telling) for short, name, telling in _NAMES[9:10] for verb in ("Licensed", "Released")),
    *_COMMONS,
    *_GNU,
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        [],
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        [],
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        [],
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted. THE SOFTWARE IS PROVIDED",
        ["granted. THE SOFTWARE"],
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        [],
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
        [],
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["v. 2.0"]),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        [],
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain", ["unencumbered software"]),
    ("Unlicense", "This software is released under the Unlicense", ["the Unlicense"]),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
        [],
    ),
]


def bands(shingles: Column) -> Column:
    """Distinct MinHash values of all windows; a shorter text is one window."""

    def minima(order: int) -> Column:
        mixed = F.transform(shingles, lambda x: x.bitwiseXOR(F.lit(order)))
        return F.when(F.size(shingles) < WINDOW_SHINGLES, F.array(F.array_min(mixed))).otherwise(
            let(mixed, lambda m: over_runs(m, WINDOW_SHINGLES, F.least))
        )

    return F.array_distinct(reduce(F.concat, [minima(order) for order in ORDERS]))


def license_notices(
    docs: DataFrame,
    notices: list[tuple[str, str, list[str]]] = NOTICES,
    containment: float = CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document and license found: (id_col, license, containment, first_word).

    `containment` is the best share of a notice's shingles, `first_word` where that
    stretch begins (from 0).  Null texts and texts of one word hold no notice.  Ids must
    be distinct; documents without one are passed over."""
    spark = docs.sparkSession
    templates = spark.createDataFrame(
        list(enumerate(notices)), "notice int, n struct<license:string,wording:string,telling:array<string>>"
    )
    in_order = gram_hashes(letter_words(F.col("n.wording")), SHINGLE_WORDS)
    telling = F.flatten(F.transform("n.telling", lambda t: gram_hashes(letter_words(t), SHINGLE_WORDS)))
    templates = templates.select(
        "notice", "n.license", F.array_distinct(in_order).alias("wanted"), in_order.alias("in_order"), telling.alias("telling")
    )
    templates = write_table(templates.coalesce(1), "license-templates")
    # The templates are constants, so a text is compared with all of them where it lies.
    known = templates.orderBy("notice").select("telling", bands(F.col("in_order")).alias("bands")).collect()
    having: dict[int, list[int]] = {}
    for notice, row in enumerate(known):
        for band in row.bands:
            having.setdefault(band, []).append(notice)
    every_band = F.lit(list(having)).cast("array<long>")
    notices_of = F.map_from_arrays(every_band, F.array(*[F.lit(n).cast("array<int>") for n in having.values()]))
    any_telling = F.lit(sorted({t for row in known for t in row.telling})).cast("array<long>")
    needed = F.array(*[F.array(*map(F.lit, row.telling)).cast("array<long>") for row in known])

    def retrieved(has: Column) -> Column:
        """Notices that share a band with the text and whose telling words all stand in it."""
        found = let(
            F.array_intersect(bands(has), every_band),
            lambda b: F.when(F.size(b) > 0, F.array_distinct(F.flatten(F.transform(b, lambda x: F.element_at(notices_of, x))))),
        )
        return let(
            F.struct(found.alias("notices"), F.array_intersect(has, any_telling).alias("told")),
            lambda x: F.filter(x["notices"], lambda n: F.size(F.array_except(F.get(needed, n), x["told"])) == 0),
        )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    shingles = let(letter_words(F.col("text")), lambda w: gram_hashes(w, SHINGLE_WORDS))
    pairs = let(shingles, lambda has: F.transform(retrieved(has), lambda n: F.struct(n.alias("notice"), has.alias("has"))))
    beside = texts.select("id", F.inline(pairs)).join(bounded_broadcast(templates), "notice")
    starts = F.filter(
        F.transform("has", lambda s, i: F.when(F.array_contains("wanted", s), i)), lambda i: i.isNotNull()
    )

    def stretch(i: Column) -> Column:
        return F.slice("has", i + 1, F.size("in_order"))

    share = F.col("m.shared") / F.col("m.size")
    stretches = F.transform(
        starts,
        lambda i: F.struct(
            i.alias("first"),
            (i + F.size("in_order")).alias("after"),
            F.size(F.array_intersect(stretch(i), "wanted")).alias("shared"),
        ),
    )
    fitting = F.filter(
        F.filter(stretches, lambda m: m["shared"] / F.size("wanted") >= containment),
        lambda m: F.size(F.array_except("telling", stretch(m["first"]))) == 0,
    )
    # Of neighbouring stretches that hold the same notice, the fullest is enough.
    fullest = let(
        fitting,
        lambda all_: F.filter(
            all_,
            lambda m, k: ((k == 0) | (F.get(all_, k - 1)["first"] < m["first"] - 1) | (F.get(all_, k - 1)["shared"] < m["shared"]))
            & F.coalesce((F.get(all_, k + 1)["first"] > m["first"] + 1) | (F.get(all_, k + 1)["shared"] <= m["shared"]), F.lit(True)),
        ),
    )
    matches = F.transform(
        fullest,
        lambda m: F.struct(
            F.col("license").alias("license"), m["first"].alias("first"), m["after"].alias("after"),
            m["shared"].alias("shared"), F.size("wanted").alias("size"),
        ),
    )
    found = beside.select("id", F.explode(matches).alias("m")).groupBy("id").agg(F.collect_list("m").alias("every"))

    def beaten(m: Column) -> Column:
        return F.exists(
            "every",
            lambda o: (o["license"] != m["license"]) & (o["first"] < m["after"]) & (m["first"] < o["after"]) & (o["shared"] > m["shared"]),
        )

    best = found.select("id", F.explode(F.filter("every", lambda m: ~beaten(m))).alias("m"))
    return best.groupBy(F.col("id").alias(id_col), F.col("m.license").alias("license")).agg(
        F.max(share).alias("containment"), (-F.max(F.struct(share.alias("share"), (-F.col("m.first")).alias("back")))["back"]).alias("first_word")
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
