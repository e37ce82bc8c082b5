"""Cleansing operators: lookup corrections and validation rules.

Lookups are joined (broadcast when proven small), never collected to the
driver; rules are native regular-expression columns applied in one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.functions import expressions as X


def load_dictionary(table: DataFrame) -> DataFrame:
    """Turn a two-column table (key, then value, by position) into a lookup.

    Rows with a null key or a null value are discarded; a key listed more
    than once takes its greatest value by code point, so the lookup is the
    same whatever order the rows arrive in.
    """
    key, value = table.columns[:2]
    return (
        table.select(F.col(key).alias("lookup_key"), F.col(value).alias("lookup_value"))
        .where(F.col("lookup_key").isNotNull() & F.col("lookup_value").isNotNull())
        .groupBy("lookup_key")
        .agg(F.max("lookup_value").alias("lookup_value"))
    )


def correct_by_dictionary(
    df: DataFrame,
    dest: str,
    key: str,
    lookup: DataFrame,
) -> DataFrame:
    """Set `dest` to the lookup of `key`, keeping `dest` when the lookup misses.

    `lookup` is a `load_dictionary` result (one row per key), so the left join
    never multiplies rows. A null key never matches.
    """
    tag = f"__dict_{dest}"
    lk = lookup.select(F.col("lookup_key").alias(tag + "_k"), F.col("lookup_value").alias(tag + "_v"))
    joined = df.join(lk, df[key] == lk[tag + "_k"], "left")
    return joined.select(
        *[
            F.coalesce(F.col(tag + "_v"), F.col(c)).alias(c) if c == dest else c
            for c in df.columns
        ]
    )


def clean_by_regex(df: DataFrame, rules: Sequence[tuple[str, str]] = spec.RULES_BEFORE_CARRIER) -> DataFrame:
    """Replace each ruled column by its first match of its pattern, else "0".

    Null gives "0". Rules for columns the frame lacks are skipped.
    """
    by_col = {c: p for c, p in rules if c in df.columns}
    return df.select(
        *[X.first_match_or_missing(c, by_col[c]).alias(c) if c in by_col else c for c in df.columns]
    )


def normalize_carrier(df: DataFrame, column: str = "brands") -> DataFrame:
    """Normalize the SIM-1 network field to a network code (see
    `expressions.normalized_carrier`)."""
    return df.withColumn(column, X.normalized_carrier(column))
