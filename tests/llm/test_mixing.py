"""Mixing: targets against an iterative refill, and what the slots take."""

import re
from collections import defaultdict

from firstseen.llm.mixing import WORD, mix_sources, words_taken


def refill(sizes, weights, most):
    """Share all words by weight; fix sources above their limit and reshare."""
    target, open_, left = {}, dict(zip(sorted(sizes), weights * len(sizes), strict=False)), sum(sizes.values())
    while open_:
        level = left / sum(open_.values())
        over = [s for s, w in open_.items() if level * w > most * sizes[s]]
        for s in over or list(open_):
            target[s] = most * sizes[s] if over else level * open_[s]
            left -= target[s]
            del open_[s]
    return target


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (i * 37 % 90), f"s{i % 7}" if i % 3 else "s0") for i in range(2000)]
    rows += [(9000, "only a few words", "tiny"), (9001, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = words_taken(mix_sources(docs, block_words=32)).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    assert len(mix) == len(rows)
    for r in mix:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        assert 0 <= r.taken <= 3 * r.size
    expected = refill(sizes, [5, 2, 1], 3)
    for s in sizes:
        assert abs(target[s] - expected[s]) < 1e-6 * (1 + expected[s])
        assert abs(taken[s] - target[s]) <= 32 * 8


def test_slots_hold_equal_blocks_and_reruns_agree(spark):
    rows = [(i % 50, "é b\x0bc  d\n" * (i % 11), None if i % 4 else "a") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("slot", docs_constant())
    first, again = mix_sources(docs, block_words=16), mix_sources(docs.repartition(5), block_words=16)
    kept = ["doc_id", "size", "slot", "start", "words"]
    assert sorted(map(str, first.select(kept).collect())) == sorted(map(str, again.select(kept).collect()))
    filled = defaultdict(int)
    for r in first.where("slot is not null").collect():
        filled[r.slot] += r.words
    total = sum(len(re.findall(WORD, r[1])) for r in rows)
    assert set(filled) == set(range(-(-total // 16))) and sum(v == 16 for v in filled.values()) >= len(filled) - 2


def docs_constant():
    from pyspark.sql import functions as F

    return F.lit("a column of the same name as the result's")


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
