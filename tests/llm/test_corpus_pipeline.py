"""Stages of the corpus pipeline on documents with missing and repeated ids."""

import random
from collections import Counter

import corpus_pipeline


def test_rows_with_missing_and_repeated_ids_stay_documents(spark):
    rng = random.Random(3)

    def text(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    twice, nameless, passage = text(60), text(60), text(40)
    rows = [(1, text(80)), (2, twice), (2, twice), (3, text(70)), (3, text(90)), (None, nameless), (None, nameless)]
    rows += [(None, text(50)), (4, text(60) + " " + passage), (None, text(60) + " " + passage)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_copy(spark, docs.repartition(3), "").checkpoint()
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(set(rows))
    cut = corpus_pipeline.cut_repeats(spark, kept, "").checkpoint()
    left = {(r.doc_id, r.text) for r in cut.collect()}
    assert len(left) == 8 and left >= set(rows[:-1]) and sum(passage in t for _, t in left) == 1
    mixed = corpus_pipeline.mix_sources(spark, cut, "")
    # One source is taken as a whole, but for the last block of words.
    assert len({(r.doc_id, r.text) for r in mixed.collect()} & left) >= 7
    assert mixed.where("doc_id is null").count() >= 2


def test_columns_of_any_name_keep_their_values(spark):
    rng = random.Random(4)
    passage = " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))
    rows = [(k, f"\ufffd {k} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) + passage, "web") for k in (1, 2, 3, 3, None)]
    names = ["copy", "left", "row_id", "host", "used", "same", "id", "times"]
    docs = spark.createDataFrame(
        [(*r, len(r[1]), *(f"{c} {k}" for c in names)) for k, r in enumerate(rows)],
        "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{c} string" for c in names),
    )
    out = docs
    for stage in (corpus_pipeline.keep_one_copy, corpus_pipeline.cut_repeats, corpus_pipeline.mix_sources):
        out = stage(spark, out, "")
        assert out.columns == docs.columns
    got = out.collect()
    assert len({r.copy for r in got}) >= 4 and all(r.text.startswith("\ufffd") for r in got)
    own = {tuple(r[c] for c in names) for r in docs.collect()}
    assert all(tuple(r[c] for c in names) in own for r in got)
