"""MinHash fingerprints of documents, and the pairs that share a band.

A fingerprint is the least value of 64 universal hash functions over the text's
five-word shingles, in hex. Two fingerprints agree in about as many places as
the texts share shingles (Jaccard similarity). `similar_pairs` finds pairs of
alike texts: fingerprints are cut into bands, joined in Spark on equal bands,
and each pair is verified on the texts' own shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from firstseen.llm.words import U64, shingles, slices, text_bytes

HASHES = 64
BAND = 4
SIMILARITY = 0.8
BLOCK_DOCS = 1000
MOST_BLOCKS = 16_384  # beyond it blocks grow; they are read row by row
NO_ID = -(1 << 63)

_rng = np.random.default_rng(20240301)
_FACTORS = _rng.integers(0, 1 << 63, HASHES, dtype=U64) * U64(2) + U64(1)
_OFFSETS = _rng.integers(0, 1 << 63, HASHES, dtype=U64)


def signatures(texts: list[bytes]) -> np.ndarray:
    """MinHash values (texts x HASHES, 32 bits): multiply-shift hashes of the
    shingles' low 32 bits, the least of each text."""
    hashed, per_text = shingles(texts)
    starts = np.cumsum(per_text) - per_text
    low = hashed & U64(0xFFFFFFFF)
    out = np.empty((len(texts), HASHES), np.uint32)
    for k in range(HASHES if len(texts) else 0):
        out[:, k] = np.minimum.reduceat(low * _FACTORS[k] + _OFFSETS[k], starts) >> U64(32)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).mean(axis=1)


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """`doc_id` and `fingerprint` of every document; a null text is empty, and
    equal texts have equal fingerprints. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = signatures(text_bytes(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_hex(found))], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, rows.select("doc_id").schema.add("fingerprint", "string"))


def _hex(found: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in found.astype(">u4")]


def jaccard_of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Jaccard similarity of the exact shingle sets of text pairs."""
    for batch in batches:
        for part in slices(batch, "text_a"):
            sets = []
            for column in ("text_a", "text_b"):
                hashed, per_text = shingles(text_bytes(part.column(column)))
                sets.append(np.split(hashed, np.cumsum(per_text)[:-1]))
            likeness = []
            for a, b in zip(*sets, strict=True):
                a, b = np.unique(a), np.unique(b)
                both = len(np.intersect1d(a, b, assume_unique=True))
                likeness.append(both / (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(
                [part.column("a"), part.column("b"), pa.array(likeness, pa.float64())], ["a", "b", "similarity"]
            )


def similar_pairs(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of different texts with a Jaccard similarity of at least
    `similarity`: `a` and `b` (the least doc_id of each text, a < b) and
    `similarity`. Every other document of a text is a copy of its `a` or `b`.
    For corpora without large groups of near copies; those call for classes
    (`near_copies`) instead of pairs."""
    texts = (
        docs.where(F.col("doc_id").isNotNull())
        .groupBy(F.coalesce("text", F.lit("")).alias("text"))
        .agg(F.min("doc_id").cast("long").alias("doc_id"))
    )
    width = 8 * BAND
    bands = F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)), lambda k: F.struct(k.alias("no"), F.col("fingerprint").substr(k * width + 1, F.lit(width)).alias("values")))
    banded = fingerprint_texts(texts).select("doc_id", F.explode(bands).alias("band"))
    pairs = (
        banded.withColumnRenamed("doc_id", "a")
        .join(banded.withColumnRenamed("doc_id", "b"), "band")
        .where("a < b")
        .select("a", "b")
        .distinct()
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    )
    return pairs.mapInArrow(jaccard_of_pairs, "a long, b long, similarity double").where(F.col("similarity") >= similarity)


def in_descending_blocks(docs: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Deal documents into blocks of neighbouring ids, so that a block's rows in
    descending order have each row's next one beside it: columns `id`, `text`,
    `block` and `borrowed`, true for the copy of the following block's first
    document that ends each block (the last block borrows the very first).

    Only ids are looked at to place the borders; each text moves once."""
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"))
    span = ids.agg(F.min(F.when(F.col("id") != NO_ID, F.col("id"))), F.max("id"), F.count(F.lit(1))).first()
    blocks = max(1, min(MOST_BLOCKS, (span[2] or 0) // block_docs))
    # Equal stretches of ids, negated so that blocks follow the order.
    width = max(1, -(-((span[1] or 0) - (span[0] or 0) + 1) // blocks))
    block = F.when(F.col("id") == NO_ID, F.lit(blocks)).otherwise(F.floor((F.lit(span[1] or 0) - F.col("id")) / width))
    heads = ids.select("id", block.alias("block")).groupBy("block").agg(F.max("id").alias("head"))
    order = W.orderBy("block")
    before = F.coalesce(F.lag("block").over(order), F.max("block").over(W.partitionBy()))
    heads = heads.select("head", before.alias("lender"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # One head a block, and there are MOST_BLOCKS at most.
    lent = rows.join(F.broadcast(heads), F.col("id") == F.col("head")).select("id", "text", F.col("lender").alias("block"), F.lit(True).alias("borrowed"))
    return rows.select("id", "text", block.alias("block"), F.lit(False).alias("borrowed")).unionByName(lent.dropDuplicates(["id", "block"]))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with its edited text and with the next document."""
    held = None  # the last row waits for the next one

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        ids, texts, following = [r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows]
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following, strict=True)]
        coded = [[t.encode() for t in x] for x in (texts, edited, following)]
        own, changed, after = (signatures(x) for x in coded)
        columns = [
            pa.array(ids, pa.int64()),
            pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t).hexdigest() for t in coded[1]]),
            pa.array(_hex(own)),
            pa.array(_hex(changed)),
            pa.array(likeness(own, changed)),
            pa.array(likeness(own, after)),
        ]
        return pa.RecordBatch.from_arrays(columns, COMPARED)

    for batch in batches:
        for part in slices(batch, most_bytes=2 << 20):
            rows = []
            for row in zip(*(part.column(c).to_pylist() for c in ("id", "text", "block", "borrowed")), strict=True):
                if held and held[2] == row[2]:
                    rows.append((held[0], held[1], row[1]))
                held = row
            if rows:
                yield compared(rows)


COMPARED = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints react to edits: each document beside a text whose
    second half comes from the next document by descending doc_id (after the
    last, the first), and beside that document. A null text is empty; documents
    without id come last; an empty table gives none."""
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    found = (
        in_descending_blocks(docs)
        .repartition("block")
        .sortWithinPartitions("block", "borrowed", F.desc("id"))
        .mapInArrow(_compare, schema)
    )
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def compared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
