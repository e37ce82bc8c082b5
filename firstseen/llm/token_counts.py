"""Tokens per document of flat token files, found by their end-of-document ids.

Such a file is nothing but ids of equal width, one document after another, each
closed by an end id; it has no index. Files are scanned in blocks, each with one
vectorised search for the end id. A document may begin many blocks before it
ends, so blocks are stitched by a prefix scan over each file's blocks: the ids
and ends before a block and the last end before it turn the places found inside
into document numbers and lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 20


def id_blocks(content: bytes, id_type: str, packed: bool, block_ids: int = BLOCK_IDS) -> Iterator[np.ndarray]:
    """A file's ids block by block; a gzip file is unpacked as it is read."""
    size = block_ids * np.dtype(id_type).itemsize
    if not packed:
        for start in range(0, len(content), size):
            yield np.frombuffer(content[start : start + size], id_type)
        return
    reader, rest = zlib.decompressobj(wbits=31), content
    held = b""
    while rest:
        held += reader.decompress(rest, size - len(held))
        rest = reader.unconsumed_tail
        if reader.eof:  # a file may hold several gzip members
            rest, reader = reader.unused_data, zlib.decompressobj(wbits=31)
        if len(held) == size:
            yield np.frombuffer(held, id_type)
            held = b""
    held += reader.flush()
    if held:
        yield np.frombuffer(held, id_type)


def scan_blocks(spark: SparkSession, path: str, end_id: int, id_type: str = "<u4", block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per block: `file`, `block`, its number of `ids` and the places
    of end ids in it, `ends`. Spark hands a whole file to one task, so files
    may have 2 GB at most; names ending in .gz are gzip files."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                found = [(len(ids), np.flatnonzero(ids == end_id)) for ids in id_blocks(content.as_py(), id_type, name.endswith(".gz"), block_ids)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name] * len(found), pa.string()),
                        pa.array(range(len(found)), pa.int64()),
                        pa.array([n for n, _ in found], pa.int64()),
                        pa.array([e for _, e in found], pa.list_(pa.int64())),
                    ],
                    ["file", "block", "ids", "ends"],
                )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(scan, "file string, block long, ids long, ends array<long>")


def stitch_blocks(blocks: DataFrame) -> DataFrame:
    """`file`, `document` (its number in the file, from 0) and `n_tokens` (with
    the end id) of every document. Ids after a file's last end id are a last
    document of their own; an empty file has none."""
    order = W.partitionBy("file").orderBy("block")
    before = order.rowsBetween(W.unboundedPreceding, -1)
    placed = blocks.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    last = F.lead("block").over(order).isNull()
    placed = placed.withColumn(
        "ends",
        F.when(
            last & (F.col("ids") > 0) & (F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(-1)) != F.col("ids") - 1),
            F.array_append("ends", F.col("ids") - 1),
        ).otherwise(F.col("ends")),
    )
    return (
        placed.withColumn("number", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
        .withColumn("open", F.coalesce(F.max(F.col("start") + F.get("ends", F.size("ends") - 1)).over(before), F.lit(-1)))
        .select("file", "number", (F.col("open") - F.col("start")).alias("open"), "ends", F.posexplode("ends").alias("i", "end"))
        .select(
            "file",
            (F.col("number") + F.col("i")).alias("document"),
            (F.col("end") - F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1))).alias("n_tokens"),
        )
    )


def count_tokens(spark: SparkSession, path: str, end_id: int, id_type: str = "<u4", block_ids: int = BLOCK_IDS) -> DataFrame:
    """Tokens of every document in the token files under `path`."""
    return stitch_blocks(scan_blocks(spark, path, end_id, id_type, block_ids))
