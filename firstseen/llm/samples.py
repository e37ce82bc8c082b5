"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 30


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether crc32 of the id as text leaves `part` modulo `parts`: a split
    into fitted and held-out rows that never changes. False for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most_rows: int, by: str | None = None) -> DataFrame:
    """About `most_rows` rows (of each value of `by`) with the least hashes of
    `key`, without a sort: the share to keep follows from a count."""
    groups = [by] if by else []
    share = rows.groupBy(*groups).agg((F.lit(float(most_rows)) / F.greatest(F.count(F.lit(1)), F.lit(1))).alias("share"))
    hashed = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(SCALE))
    joined = rows.join(share, by) if by else rows.join(share, F.lit(True))
    return joined.where(hashed < F.col("share") * SCALE).drop("share")
