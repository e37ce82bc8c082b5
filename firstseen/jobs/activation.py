"""Runnable jobs: first-seen detection, counting, the daily job, backfills,
catch-up runs, recomputes and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.functions import expressions as X
from firstseen.operators import dedup, metrics, schema_ops
from firstseen.plans import activations
from firstseen.plans.unify import cleaned_checkins
from firstseen.sources import feeds
from firstseen.sources.schemas import DAILY_SUMMARY
from firstseen.sources.tables import Tables, day_filter

DAY = "2024-03-15"
FIRST_DAY = "2024-03-01"
LAST_DAY = "2024-03-30"
SUMMARY_COLUMNS = ["pt"] + [c.split(" ")[0] for c in DAILY_SUMMARY.split(", ") if not c.startswith("pt ")]


def _v5_day(spark: SparkSession, tables: str, day: str) -> DataFrame:
    return Tables(tables).read(spark, "checkin_v5").where(day_filter(day))


def _history(spark: SparkSession, tables: str, name: str, before: str) -> DataFrame:
    return Tables(tables).read(spark, name).where(F.col("pt") < F.lit(before))


def except_rows(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Distinct (project, mid) of a day's generation-5 check-ins absent from MID history."""
    a = _v5_day(spark, tables, day).select(*spec.MID_KEY).distinct()
    b = Tables(tables).read(spark, "mid_history").select(*spec.MID_KEY)
    return dedup.except_rows(a, b)


def dedup_by_key(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """One generation-5 check-in of a day per (project, mid)."""
    return dedup.dedup_by_key(_v5_day(spark, tables, day), spec.MID_KEY)


def exclude_history(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """A day's generation-5 check-ins whose (project, mid) is not in earlier history."""
    return dedup.exclude_history(_v5_day(spark, tables, day), _history(spark, tables, "mid_history", day), spec.MID_KEY)


def first_seen_by_imei(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """A day's cleaned check-ins new by (project, greater IMEI), one per key."""
    cleaned = cleaned_checkins(spark, tables, day)
    return dedup.first_seen_by_imei(cleaned, _history(spark, tables, "imei_history", day))


def first_seen_by_mid(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """A day's cleaned check-ins new by (project, mid), one per key."""
    cleaned = cleaned_checkins(spark, tables, day)
    return dedup.first_seen_by_mid(cleaned, _history(spark, tables, "mid_history", day))


def project_history_keys(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """The IMEI-history rows a day adds."""
    return schema_ops.project_history_keys(first_seen_by_imei(spark, tables, day), "imei")


def activation_detail_layout(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """The activation-detail rows a day adds: one per device new by IMEI."""
    return schema_ops.activation_detail_layout(first_seen_by_imei(spark, tables, day))


def _open_dims(spark: SparkSession, tables: str, day: str) -> DataFrame:
    """Third-party check-ins of a day with the 24 dimension names."""
    return schema_ops.lowercase_columns(feeds.load_open_feed(spark, tables, day))


def count_by_dimensions(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Non-null MIDs per dimension combination of a day's third-party check-ins."""
    return metrics.count_by_dimensions(_open_dims(spark, tables, day), "mid", "mid_sum")


def count_zero_padded(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Non-null IMEIs per dimension combination, with a zero MID measure."""
    return metrics.count_zero_padded(_open_dims(spark, tables, day), "imei2", "imei_sum", "mid_sum")


def merge_counts_union(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """IMEI and MID counts of a day merged by stacking and summing."""
    df = _open_dims(spark, tables, day)
    a = metrics.count_zero_padded(df, "imei2", "imei_sum", "mid_sum")
    b = metrics.count_zero_padded(df, "mid", "mid_sum", "imei_sum")
    return metrics.merge_counts_union(a, b)


def merge_counts_outer(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """IMEI and MID counts of a day merged by a full outer join."""
    df = _open_dims(spark, tables, day)
    a = metrics.count_by_dimensions(df, "imei2", "imei_sum")
    b = metrics.count_by_dimensions(df, "mid", "mid_sum")
    return metrics.merge_counts_outer(a, b)


def summary_layout(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Merged counts of a day in the summary table's layout."""
    merged = merge_counts_union(spark, tables, day).withColumn("pt", F.lit(day))
    return schema_ops.summary_layout(merged)


def partition_total(spark: SparkSession, tables: str) -> DataFrame:
    """The baseline summary's IMEI total per day."""
    return metrics.partition_total(Tables(tables).read(spark, "baseline_summary"))


def _ordered(summary: DataFrame) -> DataFrame:
    return summary.select(*SUMMARY_COLUMNS)


def daily_activations(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """The daily job for one day into a fresh warehouse seeded with the input
    history; returns the day's summary as written."""
    wh = activations.new_warehouse(spark, "daily")
    return _ordered(activations.daily_activations(spark, tables, wh, day, seed_history=tables))


def backfill_activations(
    spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY
) -> DataFrame:
    """Activations of every day of a range into a fresh warehouse; returns
    the summary rows of the range as written."""
    wh = activations.new_warehouse(spark, "backfill")
    return _ordered(activations.run_days(spark, tables, wh, start, end, seed_history=tables))


def reconcile_totals(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Backfill a range, then compare each day's total with the baseline."""
    wh = activations.new_warehouse(spark, "reconcile")
    activations.run_days(spark, tables, wh, start, end, seed_history=tables)
    return activations.reconcile_days(spark, tables, wh, start, end).select(
        "pt", "new_total", "baseline_total", "diff", "diff_ratio", "within_tolerance"
    )


def run_to_date(
    spark: SparkSession,
    tables: str,
    target: str = LAST_DAY,
    finished: str = "2024-03-10",
    first_day: str = FIRST_DAY,
) -> DataFrame:
    """Catch a warehouse up to `target`. The warehouse is first brought to
    `finished` by a backfill from `first_day`, with that day recorded as the
    last one finished, as a running deployment would have it."""
    wh = activations.new_warehouse(spark, "catchup")
    activations.run_days(spark, tables, wh, first_day, finished, seed_history=tables)
    activations.reconcile_days(spark, tables, wh, first_day, finished)
    activations.record_progress(spark, wh, finished)
    return _ordered(activations.run_to_date(spark, tables, wh, target, seed_history=tables))


def recompute_from_day(
    spark: SparkSession,
    tables: str,
    day: str = "2024-03-20",
    first_day: str = FIRST_DAY,
    end: str = LAST_DAY,
) -> DataFrame:
    """Backfill `first_day..end`, then recompute `day..end` as after a
    correction of the feeds of `day`."""
    wh = activations.new_warehouse(spark, "recompute")
    activations.run_days(spark, tables, wh, first_day, end, seed_history=tables)
    return _ordered(activations.recompute_from_day(spark, tables, wh, day, end, seed_history=tables))


def fill_last_seen_columns(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Backfill a range, then fill its stored details with each new device's most
    recent check-in; returns the filled columns per device."""
    wh = activations.new_warehouse(spark, "last-seen")
    activations.run_days(spark, tables, wh, start, end, seed_history=tables)
    detail = activations.fill_last_seen(spark, wh, start, end).where(~X.any_null(spec.IMEI_KEY))
    return detail.select("pt", *spec.IMEI_KEY, *activations.LAST_SEEN_COLUMNS)


def new_device_keys(
    spark: SparkSession, tables: str, start: str, end: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The keys and days new by IMEI and by MID in a range, as lazy plans
    (nothing is written), history taken before `start`."""
    cleaned = dedup.order_id_pair(cleaned_checkins(spark, tables, start, end))
    new_imei = dedup.first_seen_keys(cleaned, _history(spark, tables, "imei_history", start), spec.IMEI_KEY)
    new_mid = dedup.first_seen_keys(cleaned, _history(spark, tables, "mid_history", start), spec.MID_KEY)
    return new_imei, new_mid


def daily_new_devices_by_project(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Per project, the number of devices first seen on a day by IMEI key and
    by MID."""
    new_imei, new_mid = new_device_keys(spark, tables, day)
    keys = ["pt", *spec.PROJECT]
    tagged = new_imei.select(*keys, F.lit(1).cast("long").alias("imei_sum"), F.lit(0).cast("long").alias("mid_sum"))
    tagged = tagged.unionByName(
        new_mid.select(*keys, F.lit(0).cast("long").alias("imei_sum"), F.col("mid").isNotNull().cast("long").alias("mid_sum"))
    )
    counts = tagged.groupBy(*keys).agg(F.sum("imei_sum").alias("imei_sum"), F.sum("mid_sum").alias("mid_sum"))
    return counts.select(
        "pt",
        *spec.PROJECT,
        X.project_code().alias("project_code"),
        F.col("imei_sum").alias("new_imei"),
        F.col("mid_sum").alias("new_mid"),
    )
