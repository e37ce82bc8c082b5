"""Connected device identities: IMEIs and MIDs that occur together.

Each check-in links its identifiers (the cleaned IMEI, the other IMEI and
the MID); equal text is one node whatever its kind. Most components are a few
identifiers of one phone, so the graph is contracted twice first: every node joins
its least neighbour, and only links between the groups so formed stay. What is
left is small, and solved by minimum-label propagation with pointer jumping:

1. every node takes the least label among itself and its neighbours;
2. every node then takes the label of its label (pointer jumping), which
   halves long chains each round;

until no label changes. Each round is a few shuffles over the edge and label
tables, written to the shared work folder so lineage never grows with the
number of rounds. A node with a huge degree (a placeholder IMEI shared by
many phones) makes one join key large; both sides of every join are written
tables, so adaptive execution sees the size and splits that key over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen.sources.tables import stage


def identifier_edges(rows: DataFrame, id_cols: list[str], excluded: tuple[str, ...] = ("", "0")) -> DataFrame:
    """Undirected edges (both directions) between the identifiers of each row,
    leaving out null and excluded values. A row with ids a, b, c links a-b
    and a-c (b and c are then connected through a), plus each id to itself
    so single ids stay nodes."""
    valid = [F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(excluded)), F.col(c)) for c in id_cols]
    ids = rows.select(F.array(*valid).alias("ids")).select(F.filter("ids", lambda x: x.isNotNull()).alias("ids"))
    ids = ids.where(F.size("ids") > 0)
    hub = F.col("ids")[0]
    pairs = ids.select(hub.alias("a"), F.explode("ids").alias("b")).distinct()
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.distinct()


def both_ways(links: DataFrame) -> DataFrame:
    """Links (a, b) in both directions, and each end with itself."""
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return ends.unionByName(ends.select("a", F.col("a").alias("b"))).distinct()


def connected_components(edges: DataFrame, contractions: int = 2) -> DataFrame:
    """Label every node with the least node of its component.

    `edges` holds (a, b) in both directions, self-loops included for every
    node. Returns (node, component)."""
    edges = stage(edges, "cc-edges")
    if not contractions:
        return propagated_labels(edges)
    # The least node of a component is its own least neighbour, so it names a group.
    groups = stage(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")), "cc-groups")
    links = edges.where("a < b")
    for end in ("a", "b"):
        links = links.join(groups.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}")), end)
    links = links.select(F.least("label_a", "label_b").alias("a"), F.greatest("label_a", "label_b").alias("b"))
    links = stage(links.where("a != b").distinct(), "cc-links")
    if links.isEmpty():
        return groups.select("node", F.col("label").alias("component"))
    joined = connected_components(both_ways(links), contractions - 1).withColumnRenamed("node", "label")
    named = groups.join(joined, "label", "left").select("node", F.coalesce("component", "label").alias("component"))
    return stage(named, "cc-components")


def propagated_labels(edges: DataFrame) -> DataFrame:
    """`connected_components` of written edges by label propagation. Labels only ever
    fall, so the rounds end by themselves."""
    labels = stage(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")), "cc-labels")
    labels = stage(labels.select("node", F.least("node", "label").alias("label")), "cc-labels")
    while True:
        # Least label among neighbours.
        lab = labels.select(F.col("node").alias("a"), F.col("label").alias("la"))
        spread = edges.join(lab, "a").groupBy(F.col("b").alias("node")).agg(F.min("la").alias("cand"))
        merged = stage(
            labels.join(spread, "node", "left").select("node", F.least("label", "cand").alias("label")), "cc-merged"
        )
        # Pointer jumping: a node adopts its label's label.
        parent = merged.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = merged.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        jumped = stage(jumped, "cc-labels")
        changed = (
            jumped.join(labels.select("node", F.col("label").alias("old")), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def link_device_identities(rows: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per identifier: its component (least identifier of the
    component, by code point) and the component's size."""
    comps = connected_components(identifier_edges(rows, id_cols))
    sizes = stage(comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "cc-sizes")
    return comps.join(sizes, "component").select(F.col("node").alias("id_value"), "component", "component_size")


def add_links(stored: DataFrame, rows: DataFrame, id_cols: list[str]) -> DataFrame:
    """Stored identities after the links of further rows, without regrouping.

    `stored` is a result of `link_device_identities`. Returned are all ids with
    `old_component` (null for a new id), `component` and `component_size`.
    Components are searched only among the stored components and new ids that
    `rows` mention; the stored ids are read once, to rename what changed."""
    edges = stage(identifier_edges(rows, id_cols), "new-links")
    ids = edges.select(F.col("a").alias("id_value")).distinct().join(stored, "id_value", "left")
    ids = stage(
        ids.select(
            "id_value",
            F.col("component").isNull().alias("is_new"),
            F.coalesce("component", "id_value").alias("label"),
            F.coalesce("component_size", F.lit(1)).alias("size"),
        ),
        "linked-ids",
    )
    links = edges
    for end in ("a", "b"):
        links = links.join(ids.select(F.col("id_value").alias(end), F.col("label").alias(f"label_{end}")), end)
    joined = connected_components(links.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct())
    joined = joined.select(F.col("node").alias("label"), F.col("component").alias("joined"))
    sizes = ids.select("label", "size").distinct().join(joined, "label").groupBy("joined").agg(F.sum("size").alias("joined_size"))
    joined = stage(joined.join(sizes, "joined"), "joined-identities")
    kept = stored.select("id_value", F.col("component").alias("old_component"), F.col("component").alias("label"), "component_size")
    new = ids.where("is_new").select("id_value", F.lit(None).cast("string").alias("old_component"), "label", F.lit(1).alias("component_size"))
    return (
        kept.unionByName(new)
        .join(joined, "label", "left")
        .select(
            "id_value",
            "old_component",
            F.coalesce("joined", "label").alias("component"),
            F.coalesce("joined_size", "component_size").alias("component_size"),
        )
    )
