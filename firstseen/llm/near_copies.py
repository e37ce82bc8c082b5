"""Near copies of documents by probability MinHash over shingles.

1. Equal texts are one node from the start (grouped by digest).
2. Each text gets a sketch of 64 registers. Every five-word shingle arrives at
   a register again and again as a Poisson process whose rate is its weight;
   the register keeps the first arrival. Two texts agree in a register with
   the probability Jaccard similarity of their weighted shingles. All weights
   are equal, so that this is the similarity that defines a link. Arrivals
   later than the time by which all registers are almost surely filled are
   never drawn, so a long text costs little more than one draw per shingle.
3. Texts that agree in all registers of a band share a bucket. Buckets are found
   from ids and bands alone. Those of one text go, and of buckets with the same
   texts one stays. Only texts in the rest send their shingles on.
4. A bucket is a cell, whose texts meet in one task. Pairs with alike sketches are
   verified on the exact shingle sets, the most alike first, and only links that
   join two classes leave the task: fewer than the cell has texts.
5. A bucket that is too large for a task is dealt out in parts first. Then
   the classes found so far meet block by block: its largest class is only
   compared with the rest, and nothing within a class is compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstseen.llm.words import U64, mix, shingles, slices, text_bytes
from firstseen.plans.identities import both_ways, connected_components
from firstseen.sources.tables import stage

SIMILARITY = 0.8
REGISTERS = 64
BAND_REGISTERS = 4
# A sketch of 64 registers misjudges a similarity of 0.8 by 0.05 (one sigma).
SKETCH_SIMILARITY = 0.6
# What a block of a bucket may hold; a longer single text is a block of its own.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 4 << 20
LINKS_PER_BATCH = 4096
# Bytes of text sketched at once, to bound a task's memory.
SKETCHED_BYTES = 1 << 20
# Words of 64 bits in the filter that keeps other texts out of a shuffle.
FILTER_WORDS = 1 << 18
EMPTY = np.iinfo(np.uint64).max


def distinct_per_text(hashed: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text and their text's number."""
    text = np.repeat(np.arange(len(per_text)), per_text)
    keys = mix(hashed + text.astype(U64) * U64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return hashed[order[first]], text[order[first]]


def prob_minhash(elements: np.ndarray, text: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """Registers (n_texts x REGISTERS, 32 bits) of weighted element sets."""
    registers = np.full(n_texts * REGISTERS, EMPTY, U64)
    rate = np.bincount(text, weights, n_texts)
    horizon = REGISTERS * (np.log(REGISTERS) + 3) / np.maximum(rate, 1e-300)
    missing = np.ones(n_texts, bool)
    while len(elements):
        now, at, w, seed = np.zeros(len(elements)), text, weights, elements
        draw = elements
        while len(draw):
            draw = mix(draw + U64(0xD1B54A32D192ED03))
            now = now - np.log(((draw >> U64(11)).astype(np.float64) + 0.5) / (1 << 53)) / w
            on_time = now <= horizon[at]
            now, at, w, seed, draw = now[on_time], at[on_time], w[on_time], seed[on_time], draw[on_time]
            arrival = now.astype(np.float32).view(np.uint32).astype(U64) << U64(32) | seed >> U64(32)
            np.minimum.at(registers, at * REGISTERS + (draw % U64(REGISTERS)).astype(np.int64), arrival)
        # The few texts with an empty register are drawn again for longer.
        missing = (registers.reshape(n_texts, REGISTERS) == EMPTY).any(axis=1)
        again = missing[text]
        elements, text, weights = elements[again], text[again], weights[again]
        horizon = horizon * 2
    return (registers & U64(0xFFFFFFFF)).astype(np.uint32).reshape(n_texts, REGISTERS)


def sketch_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, each one's text number, and the texts'
    sketches. A shingle weighs the same however often it occurs."""
    elements, text = distinct_per_text(*shingles(texts))
    return elements, text, prob_minhash(elements, text, np.ones(len(elements)), len(texts))


def sketches(docs: DataFrame) -> DataFrame:
    """`doc_id`, the text's `digest`, its number of distinct `shingles` and the
    `bands` of its sketch (64-bit bucket keys)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=SKETCHED_BYTES):
                _, text, registers = sketch_texts(text_bytes(part.column("text")))
                bands = np.zeros((len(registers), REGISTERS // BAND_REGISTERS), U64)
                for k in range(BAND_REGISTERS):
                    bands = mix(bands + registers[:, k::BAND_REGISTERS])
                bands = mix(bands + np.arange(bands.shape[1], dtype=U64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("digest"),
                        pa.array(np.bincount(text, minlength=len(registers))),
                        pa.array(list(bands), pa.list_(pa.int64())),
                    ],
                    ["doc_id", "digest", "shingles", "bands"],
                )

    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", F.md5("text").alias("digest"))
    schema = rows.select("doc_id", "digest").schema.add("shingles", "long").add("bands", T.ArrayType(T.LongType()))
    return rows.mapInArrow(run, schema)


def blocks_for(texts: Column, shingles: Column) -> Column:
    """Blocks that so many texts and shingles need."""
    return F.ceil(F.greatest(texts / BLOCK_TEXTS, shingles / BLOCK_SHINGLES)).cast("int")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """The texts of every bucket with several: `node`, `shingles`, `band`, and the
    `parts` that the bucket needs. `texts` has `node`, `shingles` and `bands`.
    Buckets with the same texts are one."""
    rows = texts.select("node", "shingles", F.explode("bands").alias("band"))
    same = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"members_{k}") for k in range(2)]
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.sum("shingles").alias("total"), *same)
    kept = sizes.where("size > 1").groupBy("size", "total", "members_0", "members_1").agg(F.min("band").alias("band"))
    kept = stage(kept.select("band", blocks_for(F.col("size"), F.col("total")).alias("parts")), "kept-buckets")
    return rows.join(kept, "band").select("node", "shingles", "band", "parts")


def likely_in(rows: DataFrame, nodes: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """The `rows` whose `node` is in `nodes`, and few others, without a shuffle of
    `rows`. Each node sets one bit of a filter with `words` rows at most, which is
    small enough to broadcast however many nodes there are."""
    word, bit = F.pmod(F.xxhash64("node"), F.lit(words)).alias("word"), F.pmod(F.hash("node"), F.lit(64))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = F.broadcast(nodes.groupBy(word).agg(F.bit_or(mask).alias("bits")))
    return rows.join(bits, word == F.col("word")).where(F.col("bits").bitwiseAND(mask) != 0).select(*rows.columns)


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """`node`, `sketch` (16 bits a register) and `elements` (the sorted hashes of
    its shingles, 64 bits each) of the documents whose ids are in `nodes`, and of few
    others, which the join with cells leaves out. Texts are not shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=SKETCHED_BYTES):
                elements, text, registers = sketch_texts(text_bytes(part.column("text")))
                elements = elements[np.lexsort((elements, text))]
                ends = np.cumsum(np.bincount(text, minlength=len(registers)))
                sets = [elements[start:end].tobytes() for start, end in pairwise([0, *ends.tolist()])]
                low = [row.tobytes() for row in registers.astype("<u2")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array(low, pa.binary()), pa.array(sets, pa.binary())], ["node", "sketch", "elements"]
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("node"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return likely_in(rows, nodes).mapInArrow(run, "node long, sketch binary, elements binary")


def cells_of_parts(members: DataFrame) -> DataFrame:
    """Deal each bucket out in its parts: `node`, `class` (the node), `block` (0) and
    `cell`."""
    part = F.xxhash64("band", F.pmod(F.xxhash64("node", "band"), F.col("parts")))
    cell = F.when(F.col("parts") > 1, part).otherwise(F.col("band"))
    return members.select("node", F.col("node").alias("class"), F.lit(0).alias("block"), cell.alias("cell"))


def cells_between_classes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Cells (`node`, `class`, `block`, `cell`) in which every two texts of a bucket that are
    in different classes meet once. A cell holds one block or two. `classes` has
    `node` and `component`; other nodes are alone."""
    members = members.join(classes, "node", "left").select("node", "shingles", "band", F.coalesce("component", "node").alias("class"))
    sizes = members.groupBy("band", "class").agg(F.count(F.lit(1)).alias("size"), F.sum("shingles").alias("total"))
    buckets = sizes.groupBy("band").agg(
        F.max(F.struct("size", "class", "total")).alias("main"),
        F.sum("size").alias("size"),
        F.sum("total").alias("total"),
        F.count(F.lit(1)).alias("classes"),
    )
    mains = blocks_for(F.col("main.size"), F.col("main.total"))
    others = blocks_for(F.col("size") - F.col("main.size"), F.col("total") - F.col("main.total"))
    mixed = buckets.where("classes > 1").select("band", F.col("main.class").alias("main"), mains.alias("mains"), others.alias("others"))
    # Blocks are numbered from 0, those of the largest class last.
    is_main, deal = F.col("class") == F.col("main"), F.xxhash64("node")
    block = F.when(is_main, F.col("others") + F.pmod(deal, F.col("mains"))).otherwise(F.pmod(deal, F.col("others")))
    last = F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains"))
    return (
        members.join(stage(mixed, "mixed-buckets"), "band")
        .select("node", "class", "band", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("met"))
        .select("node", "class", "block", F.xxhash64("band", F.least("block", "met"), F.greatest("block", "met")).alias("cell"))
    )


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two sorted sets, neither of them empty."""
    both = np.count_nonzero(a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b)
    return both / (len(a) + len(b) - both)


def joining_links(
    own: np.ndarray, block: np.ndarray, sketch: np.ndarray, sets: list[np.ndarray], similarity: float
) -> list[tuple[int, int]]:
    """Links between rows that join their classes `own` as far as links do. Where
    there are two blocks, only between them.

    Pairs are verified from the most alike sketches on, and only while their
    classes are still apart."""
    classes, label, members = np.unique(own, return_inverse=True, return_counts=True)
    sizes = np.array([len(x) for x in sets])
    found = []
    # Of two classes, one is not the largest.
    main = label == np.argmax(members)
    one_block = block.min() == block.max()
    for i in np.flatnonzero(~main):
        alike = np.count_nonzero(sketch == sketch[i], axis=1)
        fits = np.minimum(sizes, sizes[i]) >= similarity * np.maximum(sizes, sizes[i])
        once = (main | (np.arange(len(own)) < i)) & (one_block | (block != block[i]))
        j = np.flatnonzero((alike >= SKETCH_SIMILARITY * REGISTERS) & fits & once & (label != label[i]))
        found.append(np.stack([alike[j], np.full(len(j), i), j]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    links = []
    for i, j in pairs[1:, np.argsort(-pairs[0], kind="stable")].T.tolist():
        if label[i] != label[j] and jaccard(sets[i], sets[j]) >= similarity:
            label[label == label[j]] = label[i]
            links.append((i, j))
    return links


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, from rows sorted by cell."""
    held, current = [], None
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else []
        for start, end in pairwise([*starts, len(cell)]):
            if held and cell[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            current = cell[start]
    if held:
        yield pa.Table.from_batches(held)


def links_in_cells(cells: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (`a`, `b`) that join the classes of each cell's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []

        def batch() -> pa.RecordBatch:
            ends = np.array(links, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        for rows in _cells(batches):
            if rows.num_rows > 1:
                node, own, block = (rows.column(c).to_numpy() for c in ("node", "class", "block"))
                sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), "<u2").reshape(-1, REGISTERS)
                elements = [np.frombuffer(x, U64) for x in rows.column("elements").to_pylist()]
                links += [(node[i], node[j]) for i, j in joining_links(own, block, sketch, elements, similarity)]
            if len(links) >= LINKS_PER_BATCH:
                yield batch()
                links = []
        yield batch()

    met = cells.join(sets, "node").select("cell", "node", "class", "block", "sketch", "elements")
    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes (`node`, `component`) after further links between their nodes or
    nodes that were alone."""
    for end in ("a", "b"):
        links = links.join(classes.withColumnRenamed("node", end), end, "left")
        links = links.withColumn(end, F.coalesce("component", end)).drop("component")
    joined = connected_components(both_ways(links)).select(F.col("node").alias("old"), F.col("component").alias("new"))
    alone = joined.select(F.col("old").alias("node"), F.col("old").alias("component")).join(classes, "node", "left_anti")
    classes = classes.unionByName(alone).join(joined, F.col("component") == F.col("old"), "left")
    return classes.select("node", F.coalesce("new", "component").alias("component"))


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of equal and near-equal documents: `doc_id`, `class_id`.

    Texts whose sets of five-word shingles have a Jaccard similarity of at
    least `similarity` are linked (shorter texts have one shingle, their
    words); a class is what links connect, named by its least doc_id. Reads
    `doc_id` (a number) and `text`; other columns are ignored. A null text is
    an empty one, and all empty texts are one class. Repeated rows keep a row
    each. A row without id gets the class of an equal text, or null."""
    signed = stage(sketches(docs), "sketches")
    texts = stage(
        signed.groupBy("digest").agg(
            F.min("doc_id").cast("long").alias("node"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands")
        ),
        "texts",
    )
    members = stage(shared_buckets(texts.where("node is not null")), "shared-buckets")
    sets = stage(shingle_sets(docs, members.select("node").distinct()), "shingle-sets")
    links = stage(links_in_cells(cells_of_parts(members), sets, similarity), "near-links")
    classes = connected_components(both_ways(links))
    large = members.where("parts > 1")
    if not large.isEmpty():
        links = stage(links_in_cells(cells_between_classes(large, classes), sets, similarity), "near-links")
        if not links.isEmpty():
            classes = stage(joined_classes(classes, links), "near-classes")
    named = texts.join(classes, "node", "left").select("digest", F.coalesce("component", "node").alias("class_id"))
    return signed.select("doc_id", "digest").join(named, "digest").select("doc_id", "class_id")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies."""
    return near_copy_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
