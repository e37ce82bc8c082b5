"""Small models on made-up texts: held-out accuracy, and odd texts."""

import random

import numpy as np

from firstseen.llm import language, licences, toxicity

ODD = [None, "", " \n", "123 !?", "x" * 200_000]


def test_toxicity_learns_that_only_the_pair_is_toxic():
    """A placeholder insult or a group name alone is harmless here."""
    rng = random.Random(2)

    def text():
        words = [f"w{rng.randint(0, 200)}" for _ in range(30)]
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        return " ".join([*words, *["badword"] * insult, *["groupname"] * group]).encode(), float(insult and group)

    rows = [text() for _ in range(3000)]
    model = toxicity.fit([toxicity.text_terms(t) for t, _ in rows[:2000]], np.array([y for _, y in rows[:2000]]))
    scores = model.scores([t for t, _ in rows[2000:]])
    assert ((scores >= 0.7) == np.array([y for _, y in rows[2000:]])).mean() > 0.97


def test_toxicity_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)], "doc_id long, text string, label string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels)
    scores = [r[0] for r in docs.select(toxicity.toxicity(model, "text")).collect()]
    assert len(scores) == len(ODD) and all(0 <= s < 0.7 for s in scores)


def test_language_of_held_out_and_odd_texts(spark):
    rng = random.Random(4)
    parts = {"aa": ["the", "ing", "tion", "was"], "bb": ["sch", "ung", "keit", "der"], "cc": ["eau", "oi", "ment", "le"]}
    rows = []
    for i in range(600):
        name = rng.choice(sorted(parts))
        words = ["".join(rng.choices(parts[name], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 80))]
        rows.append((i, " ".join(words), name if i < 450 else None, name))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    net = language.train_on_documents(docs)
    found = docs.select("doc_id", language.language_of(net, "text").alias("f")).where("doc_id >= 450").collect()
    assert sum(r.f.lang_pred == rows[r.doc_id][3] for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select(language.language_of(net, "text").alias("f"))
    assert [r.f.lang_pred == "und" for r in odd.collect()] == [True, True, True, True, False]
    assert language.train_on_documents(docs.where("doc_id < 0")) is None


def test_licence_notices(spark):
    """Made-up documents; only real notices count."""
    rows = [
        (1, "Some text.\nReleased under the MIT License.\nMore text."),
        (2, "The driving license of my neighbour is lost."),
        (3, "licensed under the apache license, version 2.0\n\nLicensed under CC BY-NC 4.0."),
        (None, "This work is licensed under the GNU General Public License, version 3."),
        *[(10 + i, t) for i, t in enumerate(ODD)],
        *[(100 + i, f"an ordinary line number {i}") for i in range(50)],
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, family string")
    found = {(r.doc_id, r.line, r.family) for r in licences.find_notices(docs).collect()}
    assert found == {(1, 1, "mit"), (3, 0, "apache"), (3, 2, "cc"), (None, 0, "gpl")}
    assert licences.find_notices(docs.where("doc_id < 0")).count() == 0


def test_licence_notices_that_are_wrapped_or_never_say_licence(spark):
    """Made-up documents around the usual wording."""
    rows = [
        (1, "int x;\n// Use of this source code\n// is governed by a BSD-style\n// license that can be found here.\n\nEnd."),
        (2, "Redistribution and use in source and binary forms, with or\nwithout modification, are permitted provided that"),
        (3, "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software"),
        (4, "Released under the\n\nMIT"),
        *[(100 + i, f"an ordinary line number {i}\nand another one") for i in range(50)],
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.family) for r in licences.find_notices(docs).collect())
    assert found == [(1, "bsd"), (2, "bsd"), (3, "mit")]
