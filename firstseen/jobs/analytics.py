"""Runnable jobs: analytics over the activations of a date range."""

from __future__ import annotations

from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.functions import expressions as X
from firstseen.operators.dedup import order_id_pair
from firstseen.plans import analytics, classifier, identities, sketches
from firstseen.plans.activations import days_between
from firstseen.plans.unify import cleaned_checkins
from firstseen.session import shared_work_dir
from firstseen.sources.tables import Tables, stage

FIRST_DAY = "2024-03-01"
LAST_DAY = "2024-03-30"
IDENTIFIERS = ["id1", "id2", "id3"]


def _act(spark: SparkSession, tables: str, start: str, end: str) -> analytics.RangeActivity:
    return analytics.range_activity(spark, tables, start, end)


def new_devices_by_country(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """New devices per day and country."""
    return analytics.new_devices_by_country(_act(spark, tables, start, end))


def daily_activation_trend(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Daily new devices per project with a trailing seven-day sum."""
    return analytics.daily_activation_trend(_act(spark, tables, start, end))


def cumulative_installed_base(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Running number of distinct devices per project."""
    return analytics.cumulative_installed_base(_act(spark, tables, start, end))


def top_products_by_new_devices(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """The five products with the most new devices each day."""
    return analytics.top_products_by_new_devices(_act(spark, tables, start, end))


def activation_retention_7d(
    spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY, last_cohort: str = "2024-03-23"
) -> DataFrame:
    """Share of new devices checking in again within a week."""
    return analytics.activation_retention(_act(spark, tables, start, end), last_cohort)


def firmware_version_adoption(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Devices per firmware version, day and product."""
    return analytics.firmware_version_adoption(_act(spark, tables, start, end))


def test_device_share(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Check-ins and devices flagged as test devices per day and project."""
    return analytics.test_device_share(_act(spark, tables, start, end))


def approx_distinct_devices(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Estimated distinct devices per day and project."""
    return analytics.approx_distinct_devices(_act(spark, tables, start, end))


def approx_first_seen_counts(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """New devices per day and project with a fingerprint history test."""
    return analytics.approx_first_seen_counts(_act(spark, tables, start, end))


def approx_checkin_quantiles(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Percentiles of check-ins per device per day."""
    return analytics.approx_checkin_quantiles(_act(spark, tables, start, end))


def distinct_device_sketches(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Weekly and monthly active devices per project from stored daily summaries."""
    path = f"{shared_work_dir(spark)}/device-sketches-{uuid4().hex[:12]}"
    sketches.store_device_sketches(cleaned_checkins(spark, tables, start, end), path, days_between(start, end))
    return sketches.active_devices(spark, path, start, end)


def _identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """`pt` and the IDENTIFIERS of every check-in: its cleaned IMEI, the other IMEI
    and the MID."""
    t = Tables(tables)
    clean_imei = X.first_match_or_missing("imei", spec.RULES["imei"]).alias("id1")
    rows = None
    for name, other in (("checkin_legacy", "CO4"), ("checkin_v5", "CO4"), ("checkin_open", "imei2")):
        part = t.read(spark, name).select("pt", clean_imei, F.col(other).alias("id2"), F.col("mid").alias("id3"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def link_device_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Connected components of IMEIs and MIDs seen together on any check-in."""
    return identities.link_device_identities(_identifiers(spark, tables), IDENTIFIERS)


def identity_links_update(spark: SparkSession, tables: str, day: str = LAST_DAY) -> DataFrame:
    """Ids whose device identity is new or changed by one day's check-ins."""
    rows = _identifiers(spark, tables)
    stored = stage(identities.link_device_identities(rows.where(F.col("pt") < day), IDENTIFIERS), "identities")
    updated = stage(identities.add_links(stored, rows.where(F.col("pt") == day), IDENTIFIERS), "identities")
    return updated.where(~F.col("component").eqNullSafe(F.col("old_component")))


def test_device_classifier(
    spark: SparkSession,
    tables: str,
    start: str = FIRST_DAY,
    last_training_day: str = "2024-03-20",
    end: str = LAST_DAY,
) -> DataFrame:
    """Train a test-device model on days up to `last_training_day` and score
    every IMEI device key seen on the later days."""
    first_scored = (date.fromisoformat(last_training_day) + timedelta(days=1)).isoformat()
    cleaned = stage(order_id_pair(cleaned_checkins(spark, tables, start, end)), "classifier")
    model = classifier.train(cleaned.where(F.col("pt") <= F.lit(last_training_day)))
    return classifier.score_devices(model, cleaned.where(F.col("pt") >= F.lit(first_scored)))
