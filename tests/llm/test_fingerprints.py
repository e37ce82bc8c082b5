"""Fingerprints, edited texts and similar pairs against plain versions."""

import hashlib
import random

from firstseen.llm.fingerprints import compare_with_edits, fingerprint_texts, similar_pairs


def test_edited_texts_and_likeness(spark):
    rng = random.Random(8)
    rows = [(i * 3, " ".join(f"é{rng.randint(0, 99)}" for _ in range(rng.randint(0, 60)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "x"), (503, "a  b\nc")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int").repartition(4)
    found = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(found) == len(rows)
    for (i, text), (after, other) in zip(order, [*order[1:], order[0]], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i].near_next == 1) == (found[i].fingerprint == found[after].fingerprint)
    assert compare_with_edits(docs.where("doc_id < 0")).count() == 0


def test_similar_pairs_equal_all_pairs(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(40):
        words = [f"w{rng.randint(0, 999)}" for _ in range(120)]
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(["new", *words[1:]]))]
    rows += [(900, rows[0][1]), (None, rows[0][1]), (901, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.a, r.b) for r in similar_pairs(docs).collect()} == {(i, i + 1) for i in range(0, 80, 2)}
    prints = {r.doc_id: r.fingerprint for r in fingerprint_texts(docs).collect()}
    assert prints[900] == prints[0] != prints[1]
