"""Connected identities against a union-find over the same rows (rows made
up for the test: a chain that needs several rounds, a shared placeholder,
nulls, empty and '0' ids)."""

from firstseen.plans import identities


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in rows:
        ids = [v for v in row if v not in (None, "", "0")]
        for v in ids:
            parent.setdefault(v, v)
        for v in ids[1:]:
            a, b = find(ids[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for v in parent:
        comps.setdefault(find(v), []).append(v)
    out = {}
    for members in comps.values():
        for v in members:
            out[v] = (min(members), len(members))
    return out


ROWS = [
    ("k1", "k2", "m1"), ("k2", None, "m2"), ("k3", "", "m2"), ("k4", "0", "m3"), ("k5", "k4", None),
    ("z9", "z8", "m9"), ("z8", "z7", "m8"), ("z7", "z6", "m7"), ("z6", "z5", "m6"), ("z5", "z4", "m5"),
    ("PH", None, "p1"), ("PH", None, "p2"), ("PH", None, "p3"), (None, None, None), ("0", "", "solo"),
]


def test_components_match_union_find(spark):
    df = spark.createDataFrame(ROWS, "id1 string, id2 string, id3 string")
    got = {r["id_value"]: (r["component"], r["component_size"])
           for r in identities.link_device_identities(df, ["id1", "id2", "id3"]).collect()}
    assert got == _union_find(ROWS)


def test_added_links_equal_a_full_recompute(spark):
    new = [("k1", "n1", "m3"), ("z4", None, "k5"), ("n2", "n3", None), ("PH", "p1", None), ("a0", None, "p3"), ("a0", None, "p3")]
    ids = ["id1", "id2", "id3"]
    old_rows, new_rows = (spark.createDataFrame(r, "id1 string, id2 string, id3 string") for r in (ROWS, new))
    stored = identities.link_device_identities(old_rows, ids)
    found = {r.id_value: r for r in identities.add_links(stored, new_rows, ids).collect()}
    assert {k: (r.component, r.component_size) for k, r in found.items()} == _union_find(ROWS + new)
    before = _union_find(ROWS)
    assert {k: r.old_component for k, r in found.items()} == {k: before.get(k, (None,))[0] for k in found}
    nothing = identities.add_links(stored, old_rows, ids).where("not component <=> old_component")
    assert nothing.count() == 0


def test_links_between_contracted_groups(spark):
    """A long chain, a star and a lone node, in an order that contracts slowly."""
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)]
    star = [("s50", f"s{i:02}") for i in range(99) if i != 50]
    rows = spark.createDataFrame([*chain, *star, ("x", "x")], "a string, b string")
    found = {r["node"]: r["component"] for r in identities.connected_components(identities.both_ways(rows)).collect()}
    assert found == {n: {"c": "c00", "s": "s00", "x": "x"}[n[0]] for pair in [*chain, *star, ("x", "x")] for n in pair}
