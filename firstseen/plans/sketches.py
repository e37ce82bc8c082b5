"""Distinct devices of any range of days from one small summary per day and project.

A summary is a HyperLogLog sketch. Sketches of several days merge without
counting a device twice, so check-ins are read once, on their own day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.operators.dedup import order_id_pair
from firstseen.sources.tables import overwrite_partitions, read_partitioned

# 2^14 registers: 16 KB at most, and a standard error of 0.8 %.
SKETCH_BITS = 14
SKETCH_TABLE = ", ".join(f"{c} string" for c in spec.PROJECT) + ", sketch binary, pt string"


def store_device_sketches(cleaned: DataFrame, path: str, days: Sequence[str]) -> None:
    """Write the summaries of cleaned check-ins, replacing those of `days`.

    A device is the greater IMEI of its pair; a missing one counts as a device."""
    device = F.coalesce(F.concat(F.lit("="), F.col("imei2")), F.lit(""))
    rows = order_id_pair(cleaned).select("pt", *spec.PROJECT, device.alias("device"))
    sketches = rows.groupBy("pt", *spec.PROJECT).agg(F.hll_sketch_agg("device", SKETCH_BITS).alias("sketch"))
    overwrite_partitions(sketches, path, days)


def active_devices(spark: SparkSession, path: str, start: str, end: str, lengths: Sequence[int] = (7, 30)) -> DataFrame:
    """Estimated distinct devices per project in the ranges of `lengths` days that
    end on each day of `start..end`, from the stored summaries alone. Days
    before `start` count as empty."""
    stored = read_partitioned(spark, path, SKETCH_TABLE).where(F.col("pt").between(start, end))
    ranges = stored.withColumn("days", F.explode(F.array(*map(F.lit, lengths))))
    last = F.least(F.date_add(F.to_date("pt"), F.col("days") - 1), F.to_date(F.lit(end)))
    ranges = ranges.withColumn("pt", F.explode(F.sequence(F.to_date("pt"), last).cast("array<string>")))
    merged = ranges.groupBy("pt", "days", *spec.PROJECT).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("pt", "days", *spec.PROJECT, F.hll_sketch_estimate("sketch").cast("double").alias("approx_devices"))
