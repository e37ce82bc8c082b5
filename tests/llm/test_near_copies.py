"""Near-copy classes against all pairs, and the sketch against its formula."""

import random

import numpy as np
from pyspark.sql import functions as F

from firstseen.llm.near_copies import (
    REGISTERS,
    cells_between_classes,
    cells_of_parts,
    joining_links,
    likely_in,
    links_in_cells,
    near_copy_classes,
    prob_minhash,
    shared_buckets,
)
from firstseen.llm.words import U64, mix


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def linked_classes(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and least[a] < least[b]:
                    least[b], changed = least[a], True
    return least


def test_classes_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for base in range(25):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(80, 300))]
        for _ in range(rng.randint(1, 5)):
            copy = list(words)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows) * 3 % 997, " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, "one two"), (1003, "one two"), (1004, "one  three")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, class_id int")
    assert {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()} == linked_classes(rows)


def test_repeated_passages_do_not_hide_a_copy(spark):
    rows = []
    for k in range(12):
        words = [f"w{k}-{i}" for i in range(94)]
        passage = " ".join(words[:28])
        plain = [*words, *(f"a{i}" for i in range(8))]
        # Repeats bring four new shingles where one passage meets the next.
        rows += [(2 * k, " ".join(plain)), (2 * k + 1, " ".join([passage] * 20 + words))]
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == linked_classes(rows) == {i: i // 2 * 2 for i, _ in rows}


def test_registers_estimate_weighted_similarity():
    names = mix(np.arange(3000, dtype=U64))
    weights = 1 + np.arange(3000) % 3
    a, b = slice(0, 2000), slice(1000, 3000)
    agree = []
    for k in range(20):
        shifted = mix(names + U64(k + 1))
        sketch = [prob_minhash(shifted[s], np.zeros(2000, np.int64), weights[s].astype(float), 1) for s in (a, b)]
        agree.append((sketch[0] == sketch[1]).mean())
    assert sketch[0].shape == (1, REGISTERS)
    assert abs(np.mean(agree) - 1 / 3) < 0.05


def test_large_group_is_one_class(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[: i % 190], f"x{i}", *words[i % 190 + 1 :]])) for i in range(1500)]
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("class_id = 0").count() == 1500


def test_classes_of_large_buckets_meet(spark):
    rng = np.random.default_rng(2)
    twins = rng.integers(0, 1 << 16, (1500, REGISTERS)).astype("<u2")
    elements = rng.integers(0, 1 << 62, (1500, 5)).astype(U64)
    elements.sort(axis=1)
    # One bucket: 1,500 texts, their twins far behind, and a class of 1,200.
    twin_of = {i + k * 5000: i for k in range(2) for i in range(1500)} | {10000 + i: 0 for i in range(1200)}
    sets = spark.createDataFrame(
        [(n, twins[i].tobytes(), elements[i].tobytes()) for n, i in twin_of.items()], "node long, sketch binary, elements binary"
    )
    members = spark.createDataFrame([(n, 5, 7, 5) for n in twin_of], "node long, shingles long, band long, parts int")
    classes = spark.createDataFrame([(10000 + i, 10000) for i in range(1200)], "node long, component long")
    links = [(r.a, r.b) for r in links_in_cells(cells_between_classes(members, classes), sets, 0.8).collect()]
    assert all(twin_of[a] == twin_of[b] for a, b in links)
    named = {frozenset(min(n, 10000) for n in link) for link in links}
    assert named >= {frozenset((i, i + 5000)) for i in range(1, 1500)}
    # Text 0, its twin and the class are joined by two links at least.
    assert len({link for link in named if 0 in link or 5000 in link}) >= 2
    # A class meets the rest once for each of its two blocks, so links don't grow with pairs.
    assert len(links) < 1500 + 2 * 3


def test_large_buckets_are_dealt_out(spark):
    rows = [(i, 10, [1, 3]) for i in range(5000)] + [(i, 10, [2, -i]) for i in range(5000, 5900)]
    members = shared_buckets(spark.createDataFrame(rows, "node long, shingles long, bands array<long>"))
    sizes = sorted(r["count"] for r in cells_of_parts(members).groupBy("cell").count().collect())
    # Buckets 1 and 3 hold the same texts, so one of them is enough.
    assert len(sizes) == 6 and sum(sizes) == 5900 and sizes[-1] < 1200


def test_buckets_of_long_texts_are_dealt_out(spark):
    rows = [(i, 1 << 20, [1]) for i in range(40)]
    members = shared_buckets(spark.createDataFrame(rows, "node long, shingles long, bands array<long>"))
    assert {r.parts for r in members.collect()} == {10}


def test_a_group_gives_fewer_links_than_texts():
    rng = np.random.default_rng(3)
    sets = [np.delete(np.arange(100, dtype=U64), rng.integers(0, 100)) for _ in range(300)]
    sketch = np.zeros((300, REGISTERS), "<u2")
    assert len(joining_links(np.arange(300), np.zeros(300), sketch, sets, 0.8)) == 299


def test_link_behind_refused_partners_is_found(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(200):
        copy = list(words)
        for at in rng.sample(range(400), rng.randint(4, 7)):
            copy[at] = f"x{i}-{at}"
        rows.append((i, " ".join(copy)))
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == linked_classes(rows)


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (None, "other words"), (4, "a b c d e f")]
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, found)) == sorted(
        ["Row(doc_id=None, class_id=4)", "Row(doc_id=None, class_id=None)", *["Row(doc_id=4, class_id=4)"] * 2]
    )
    assert near_copy_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filter_keeps_all_nodes_and_few_others(spark):
    nodes = spark.range(0, 40_000, 40).select(F.col("id").alias("node"))
    rows = spark.range(40_000).select(F.col("id").alias("node"), F.lit("text").alias("text"))
    kept = likely_in(rows, nodes, words=1024)
    found = {r["node"] for r in kept.collect()}
    assert found >= set(range(0, 40_000, 40))
    assert kept.columns == rows.columns and len(found) < 2_500
