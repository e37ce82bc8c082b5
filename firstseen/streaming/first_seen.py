"""Streaming first-seen detection over daily deliveries.

Deliveries land in a folder with one sub-folder per table, each partitioned
by day (`<landing>/<table>/pt=<day>/`), plus a marker file per completed day
in `<landing>/_days/`. The streaming query reads the markers; each
micro-batch processes the days it names as a batch job: it unifies and
cleans those days from the landing tables (partition-pruned reads) and emits
the keys never seen before, against the seed history and every key emitted
by earlier micro-batches.

Emissions are written under their micro-batch id, replacing any earlier
attempt of the same batch, so a stop and restart from the checkpoint never
repeats or loses an emission. The emitted keys are the query's state; they
grow like history does and are matched by a shuffle join, never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firstseen import spec
from firstseen.operators import dedup
from firstseen.plans.unify import cleaned_checkins
from firstseen.sources.tables import Tables, as_tables, read_partitioned

DAYS_FOLDER = "_days"


def emission_ddl(kind: str) -> str:
    ident = "imei2 string" if kind == "imei" else "mid string"
    return f"oem string, product string, region string, operator string, {ident}, first_pt string, batch_id bigint"


def landing_tables(landing: str) -> Tables:
    """The landing folder read as input tables (`<landing>/<table>/pt=<day>`)."""
    return Tables(landing, suffix="")


def emitted_keys(spark: SparkSession, output: str, kind: str) -> DataFrame:
    """Everything a first-seen stream has emitted so far."""
    return read_partitioned(spark, output, emission_ddl(kind))


def unseen_keys(
    spark: SparkSession,
    landing: str,
    days: list[str],
    seed_history: str | Tables | None,
    output: str,
    batch_id: int,
    kind: str = "imei",
) -> DataFrame:
    """The keys first seen on `days` and their days, given what earlier micro-batches
    emitted. Only the columns that decide a key are read."""
    keys = spec.IMEI_KEY if kind == "imei" else spec.MID_KEY
    start, end = days[0], days[-1]
    cleaned = cleaned_checkins(spark, landing_tables(landing), start, end, check_feeds=False).where(
        F.col("pt").isin(days)
    )
    if kind == "imei":
        cleaned = dedup.order_id_pair(cleaned)
    seen = emitted_keys(spark, output, kind).where(F.col("batch_id") < F.lit(batch_id)).select(*keys)
    if seed_history is not None:
        history_name = "imei_history" if kind == "imei" else "mid_history"
        seed = as_tables(seed_history).read(spark, history_name).where(F.col("pt") < F.lit(start)).select(*keys)
        seen = seed.unionByName(seen)
    return dedup.first_seen_keys(cleaned, seen, keys).select(*keys, F.col("pt").alias("first_pt"))


def first_seen_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    seed_history: str | Tables | None = None,
    kind: str = "imei",
    days_per_trigger: int = 1,
) -> StreamingQuery:
    """Start emitting each (project, device id) key the first day it arrives.

    `kind` is "imei" (greater IMEI of the ordered pair) or "mid". Keys with a
    null part never match state, so they are emitted again for every day they
    appear. Runs until the delivered days are processed (`availableNow`)."""
    marks = (
        spark.readStream.schema("pt string")
        .option("maxFilesPerTrigger", days_per_trigger)
        .parquet(f"{landing}/{DAYS_FOLDER}")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        days = sorted({r["pt"] for r in batch.select("pt").distinct().collect()})
        if days:
            new = unseen_keys(spark, landing, days, seed_history, output, batch_id, kind)
            new.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (
        marks.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
