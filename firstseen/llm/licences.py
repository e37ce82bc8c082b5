"""Find licence notices in documents and name their family.

Every line is judged, alone and together with the lines that follow it in its
paragraph, since notices are often wrapped. A softmax regression over word pairs
and triples of known notices gives each family a probability, with a class for
passages that are no notice; it is fitted on the notices below, on other
sentences about licences, and on a bounded sample of the corpus' own lines,
which calibrates the unknown class. A prediction stands only if the passage
also shares enough words with a notice of that family. A passage that lacks all
of `telling_words` can't, so it is not scored.

Everything that touches the documents is built from Spark's own functions; the
model is a small table of word groups and weights that they are joined with.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstseen.llm.samples import bounded_sample
from firstseen.sources.tables import stage

UNKNOWN = "unknown"
LEAST_PROBABILITY = 0.6
LEAST_SHARED_WORDS = 0.5
MOST_LINES = 2000
CUE = "licen"  # lines that speak of a licence are no examples of other text
WRAPPED_LINES = 8  # a notice may go on over so many further lines
WRAPPED_CHARS = 300  # and has at most so many characters on either side of a line's end

# Short notices as licensors word them, by family.
NOTICES: dict[str, tuple[str, ...]] = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "This file is licensed to you under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc": (
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "Released under the GNU General Public License, version 2 or later",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
}
OTHER_SENTENCES = (
    "You need a driving license to rent a car",
    "The terms of the license were discussed in public",
    "This work is subject to change",
    "Under the general rule this file is public",
    "The album was released under the name of the band",
    "MIT is a university in Cambridge",
    "The Apache helicopter was licensed for export",
)
NOT_WORD_OR_END = r"[^\p{L}\p{N}\n]+"
BLANK_LINE = r"(?:^|\n) ?(?:\n|$)"


def plain_words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def word_groups(text: str) -> set[str]:
    words = plain_words(text)
    return {" ".join(words[i : i + n]) for n in (2, 3) for i in range(len(words) - n + 1)}


def telling_words(other: list[str]) -> list[str]:
    """Words of which every passage has one that shares enough words with a notice:
    of each notice, those rarest in `other` lines, one more than such a passage may
    lack."""
    found, seen = set(), Counter(w for line in other for w in set(plain_words(line)))
    for text in (t for texts in NOTICES.values() for t in texts):
        words = sorted(set(plain_words(text)), key=lambda w: (seen[w], -len(w), w))
        found.update(words[: len(words) - math.ceil(LEAST_SHARED_WORDS * len(words)) + 1])
    return sorted(found)


def passages(docs: DataFrame, telling: list[str]) -> DataFrame:
    """Passages with a telling word: every line of each text (`line`, `last_line` is the
    same), and every line with those that follow it in its paragraph, up to
    `last_line`. `words` are its words, `notice` is the text of its lines."""
    plain = F.split(F.regexp_replace(F.lower("text"), NOT_WORD_OR_END, " "), "\n")
    texts = docs.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", "text", plain.alias("plain"))
    lines = texts.select("*", F.posexplode("plain").alias("line", "own"))
    after = F.array_join(F.slice("plain", F.col("line") + 2, WRAPPED_LINES), "\n").substr(1, WRAPPED_CHARS)
    lines = lines.withColumn("after", F.split(after, BLANK_LINE, 2)[0])
    further = F.length("after") - F.length(F.replace("after", F.lit("\n"), F.lit(""))) + 1
    alone = F.struct(F.col("line").alias("last_line"), F.col("own").alias("words"))
    wrapped = F.concat_ws(" ", F.expr(f"right(own, {WRAPPED_CHARS})"), F.translate("after", "\n", " "))
    joined = F.struct((F.col("line") + further).alias("last_line"), wrapped.alias("words"))
    both = F.when((F.trim("own") != "") & (F.col("after") != ""), F.array(alone, joined)).otherwise(F.array(alone))
    found = lines.select("row_no", "doc_id", "text", "line", F.inline(both))
    found = found.withColumn("words", F.array_remove(F.split("words", " "), ""))
    found = found.where(F.arrays_overlap("words", F.array(*map(F.lit, telling))))
    notice = F.array_join(F.slice(F.split("text", "\n"), F.col("line") + 1, F.col("last_line") - F.col("line") + 1), "\n")
    return found.select("row_no", "doc_id", "line", "last_line", notice.alias("notice"), "words")


def each_once(found: DataFrame) -> DataFrame:
    """Notices without those of several lines that a single line of them, or an
    earlier passage, already shows."""
    in_order = Window.partitionBy("row_no", "family").orderBy("line", "last_line")
    before = F.max("last_line").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    single = F.when(F.col("line") == F.col("last_line"), F.col("line"))
    after = F.min(single).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    shown = F.coalesce(before >= F.col("line"), F.lit(False)) | F.coalesce(after <= F.col("last_line"), F.lit(False))
    return found.withColumn("shown", shown).where((F.col("line") == F.col("last_line")) | ~F.col("shown"))


def fit(other: list[str], steps: int = 400) -> tuple[list[str], list[str], np.ndarray]:
    """Families (unknown first), the word groups of the notices, and weights:
    a row per group and a last one for the bias."""
    families = [UNKNOWN, *sorted(NOTICES)]
    rows = [(t, families.index(f)) for f, texts in NOTICES.items() for t in texts]
    groups = sorted(set().union(*(word_groups(t) for t, _ in rows)))
    rows += [(t, 0) for t in (*OTHER_SENTENCES, *other)]
    found = [word_groups(t) for t, _ in rows]
    x = np.array([[g in f for g in groups] + [True] for f in found], float)
    y = np.eye(len(families))[[k for _, k in rows]]
    # A notice counts as much as all other lines together, shared evenly.
    share = np.where(y[:, 0] == 1, 1 / y[:, 0].sum(), 1 / (len(y) - y[:, 0].sum()))[:, None]
    weights = np.zeros((len(groups) + 1, len(families)))
    for _ in range(steps):
        margin = x @ weights
        p = np.exp(margin - margin.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        weights -= 2 * (x.T @ (share * (p - y)) + 1e-4 * weights)
    return families, groups, weights


def find_notices(docs: DataFrame, most_lines: int = MOST_LINES) -> DataFrame:
    """Licence notices: `doc_id`, `line` (from 0, where the passage begins), `family`,
    `probability`, `shared_words` (share of the closest notice's words that are
    there) and `notice`, the passage. Documents without a notice have no row; a null
    text has none; repeated rows repeat their notices; other columns are
    ignored."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    chosen = F.broadcast(bounded_sample(docs.select("doc_id"), "doc_id", most_lines).distinct())  # bounded by `most_lines`
    first = rows.join(chosen, "doc_id").select(F.substring_index(F.ltrim("text"), "\n", 1).substr(1, 1000).alias("line"))
    other = [r.line for r in first.where(~F.lower("line").contains(CUE)).collect()]
    families, groups, weights = fit(other)
    known = [f"weight_{k}" for k in range(len(families))]
    one = spark.range(1)
    group_weights = [
        F.struct(F.lit(g).alias("words"), *[F.lit(float(v)).alias(name) for name, v in zip(known, w, strict=True)])
        for g, w in zip(groups, weights, strict=False)
    ]
    model = one.select(F.inline(F.array(*group_weights)))
    notice_words = [
        F.struct(F.lit(f).alias("family"), F.array(*map(F.lit, sorted(set(plain_words(t))))).alias("known"))
        for f, texts in NOTICES.items()
        for t in texts
    ]
    notices = one.select(F.inline(F.array(*notice_words)))
    lines = stage(passages(rows, telling_words([*OTHER_SENTENCES, *other])).withColumn("passage", F.monotonically_increasing_id()), "licence-passages")
    # Model and notices have as many rows as the constants above.
    places = F.sequence(F.lit(1), F.size("words"))
    pairs_and_triples = F.flatten(F.transform(places, lambda i: F.array(*[F.array_join(F.slice("words", i, n), " ") for n in (2, 3)])))
    margins = (
        lines.select("passage", F.explode(F.array_distinct(pairs_and_triples)).alias("words"))
        .join(F.broadcast(model), "words")
        .groupBy("passage")
        .agg(*[F.exp(F.sum(name) + float(bias)).alias(name) for name, bias in zip(known, weights[-1], strict=True)])
    )
    best = F.greatest(*[F.struct(F.col(name).alias("power"), F.lit(f).alias("family")) for name, f in zip(known, families, strict=True)])
    total = sum((F.col(name) for name in known[1:]), F.col(known[0]))
    named = (
        margins.select("passage", best.alias("best"), total.alias("total"))
        .select("passage", F.col("best.family").alias("family"), (F.col("best.power") / F.col("total")).alias("probability"))
        .where((F.col("family") != UNKNOWN) & (F.col("probability") >= LEAST_PROBABILITY))
    )
    shared = F.size(F.array_intersect("known", "words")) / F.size("known")
    found = (
        lines.join(named, "passage")
        .join(F.broadcast(notices), "family")
        .groupBy("passage", "row_no", "doc_id", "line", "last_line", "family", "probability", "notice")
        .agg(F.max(shared).alias("shared_words"))
        .where(F.col("shared_words") >= LEAST_SHARED_WORDS)
    )
    return each_once(found).select("doc_id", "line", "family", "probability", "shared_words", "notice")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
