"""Counting, merging and reconciliation of new-device counts.

Aggregations are plain `groupBy().agg()`, which Spark splits into a partial
aggregate before the shuffle and a final one after it, so a skewed dimension
combination costs one row per map task, not one per check-in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.operators.joins import prefixed
from firstseen.operators.schema_ops import with_packed_text


def count_by_dimensions(df: DataFrame, field: str, alias: str, dims: Sequence[str] = spec.DIMENSIONS) -> DataFrame:
    """Count non-null `field` values per combination of the dimensions (null
    is a value of its own)."""
    return df.groupBy(*dims).agg(F.count(F.col(field)).alias(alias))


def count_zero_padded(
    df: DataFrame, field: str, alias: str, other: str, dims: Sequence[str] = spec.DIMENSIONS
) -> DataFrame:
    """`count_by_dimensions` plus a 64-bit zero column standing for the other
    measure, so two such counts can be stacked and summed."""
    return count_by_dimensions(df, field, alias, dims).withColumn(other, F.lit(0).cast("long"))


def merge_counts_union(a: DataFrame, b: DataFrame, dims: Sequence[str] = spec.DIMENSIONS) -> DataFrame:
    """Stack two zero-padded counts and sum both measures per combination.

    Null dimension values group together, and a combination on one side only
    gets 0 for the other measure."""
    return (
        a.select(*dims, "imei_sum", "mid_sum")
        .unionByName(b.select(*dims, "imei_sum", "mid_sum"))
        .groupBy(*dims)
        .agg(F.sum("imei_sum").alias("imei_sum"), F.sum("mid_sum").alias("mid_sum"))
    )


def merge_counts_outer(left: DataFrame, right: DataFrame, dims: Sequence[str] = spec.DIMENSIONS) -> DataFrame:
    """Merge two counts by a full outer join on all dimensions.

    Null never equals null here, so a combination with a null dimension stays
    as two rows, each with a null for the measure of the other side. Each
    output dimension is the left value, else the right one."""
    r = prefixed(right, "__r_")
    cond = None
    for d in dims:
        e = left[d] == r["__r_" + d]
        cond = e if cond is None else cond & e
    joined = left.join(r, cond, "full")
    left_measures = [c for c in left.columns if c not in dims]
    right_measures = [c for c in right.columns if c not in dims]
    return joined.select(
        *[F.coalesce(left[d], r["__r_" + d]).alias(d) for d in dims],
        *[left[m] for m in left_measures],
        *[F.col("__r_" + m).alias(m) for m in right_measures],
    )


def count_new_devices(
    new_by_imei: DataFrame,
    new_by_mid: DataFrame,
    dims: Sequence[str] = spec.DIMENSIONS,
    group_by_day: bool = True,
) -> DataFrame:
    """Per day and dimension combination: new devices by IMEI and by MID.

    The same result as counting each side, zero-padding and merging by union,
    but in one aggregation: both sides are tagged with 0/1 measures, stacked
    and summed, which costs one shuffle instead of three."""
    keys = (["pt"] if group_by_day else []) + list(dims)
    imei = new_by_imei.select(
        *keys,
        F.col("imei2").isNotNull().cast("long").alias("imei_sum"),
        F.lit(0).cast("long").alias("mid_sum"),
    )
    mid = new_by_mid.select(
        *keys,
        F.lit(0).cast("long").alias("imei_sum"),
        F.col("mid").isNotNull().cast("long").alias("mid_sum"),
    )
    sums = ["imei_sum", "mid_sum"]

    def count(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*[c for c in rows.columns if c not in sums]).agg(*[F.sum(c).alias(c) for c in sums])

    return with_packed_text(imei.unionByName(mid), ["pt"], count)


def partition_total(summary: DataFrame, measure: str = "imei_sum", alias: str = "imei_total") -> DataFrame:
    """Sum a summary's measure per day; days without rows do not appear."""
    return summary.groupBy("pt").agg(F.sum(measure).alias(alias))


def day_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day `pt` (text) of an inclusive date range."""
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return spark.range(1).select(F.explode(days).alias("d")).select(F.col("d").cast("string").alias("pt"))


def reconcile_totals(
    new_summary: DataFrame,
    baseline_summary: DataFrame,
    start: str,
    end: str,
    tolerance: int = spec.RECONCILE_TOLERANCE,
) -> DataFrame:
    """Compare each day's new-device total with a baseline system's total.

    One row per day of the range: `diff = new_total - baseline_total`,
    `diff_ratio = diff / baseline_total` (a ratio, null when the baseline is 0
    or either total is missing) and `within_tolerance = diff <= tolerance`
    (falling short is always within). Both totals are one row per day, so the
    joins are on tiny inputs."""
    spark = new_summary.sparkSession
    in_range = (F.col("pt") >= F.lit(start)) & (F.col("pt") <= F.lit(end))
    new = partition_total(new_summary.where(in_range), alias="new_total")
    base = partition_total(baseline_summary.where(in_range), alias="baseline_total")
    days = day_range(spark, start, end)
    joined = days.join(new, "pt", "left").join(base, "pt", "left")
    diff = F.col("new_total") - F.col("baseline_total")
    return joined.select(
        "pt",
        "new_total",
        "baseline_total",
        diff.alias("diff"),
        F.try_divide(diff.cast("double"), F.nullif(F.col("baseline_total"), F.lit(0)).cast("double")).alias(
            "diff_ratio"
        ),
        (diff <= F.lit(tolerance)).alias("within_tolerance"),
    )
