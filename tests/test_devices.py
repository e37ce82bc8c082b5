"""Phones behind several ids against a plain union-find, on made-up check-ins."""

import random
from collections import Counter, defaultdict

from firstseen.plans.devices import PLACEHOLDER_MIDS, count_physical_phones

PROJECT = "oem string, product string, region string, operator string"


def plain(rows, imei_history, mid_history):
    mids = defaultdict(set)
    for _, _, imei, imei2, mid in rows:
        for x in (imei, imei2):
            if mid is not None:
                mids[x].add(mid)
    none = {None, "", "0"} | {x for x, m in mids.items() if len(m) >= PLACEHOLDER_MIDS}
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for r in rows:
        ids = [x for x in r[2:] if x not in none]
        for x in ids:
            parent[root(x)] = root(ids[0])
    first = {}
    for pt, project, *own in rows:
        for x in own:
            if x not in none:
                key = (root(x), project)
                first[key] = min(first.get(key, pt), pt)
    known = {(root(x), project) for project, *own in [*imei_history, *mid_history] for x in own if x in parent}
    return Counter((pt, *project) for (phone, project), pt in first.items() if (phone, project) not in known)


def test_phones_equal_union_find_whatever_the_slot_order(spark):
    rng = random.Random(8)
    projects = [("a", "p", "eu", "x"), ("a", "p", None, "x"), ("b", "q", "eu", None)]
    rows = []
    for k in range(400):
        ids = [f"i{rng.randint(0, 300)}", rng.choice([f"i{rng.randint(0, 300)}", "", "0", None])]
        if rng.random() < 0.3:
            ids[0] = "000000000000000"  # reported by many phones
        rng.shuffle(ids)
        mid = rng.choice([f"m{k % 250}", f"i{rng.randint(0, 300)}", None, ""])
        rows.append((f"2024-03-{rng.randint(1, 9):02}", rng.choice(projects), *ids, mid))
    rows += rows[:50]
    imei_history = [(rng.choice(projects), f"i{k}", f"i{k + 1}") for k in range(0, 40, 4)]
    mid_history = [(rng.choice(projects), f"m{k}") for k in range(0, 30, 3)] + [(projects[0], None)]
    cleaned = spark.createDataFrame([(pt, *p, *ids) for pt, p, *ids in rows], f"pt string, {PROJECT}, imei string, imei2 string, mid string")
    old_imeis = spark.createDataFrame([(*p, *ids) for p, *ids in imei_history], f"{PROJECT}, imei string, imei2 string")
    old_mids = spark.createDataFrame([(*p, *ids) for p, *ids in mid_history], f"{PROJECT}, mid string")
    got = {tuple(r)[:-1]: r.new_phones for r in count_physical_phones(cleaned, old_imeis, old_mids).collect()}
    assert got == plain(rows, imei_history, mid_history) and len(got) > 10
