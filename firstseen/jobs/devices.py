"""Runnable jobs: what single devices did over all check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstseen.plans import devices
from firstseen.plans.unify import cleaned_checkins
from firstseen.sources.tables import Tables, scan_history_before

FIRST_DAY, LAST_DAY = "2024-03-01", "2024-03-30"


def recover_lost_geography(spark: SparkSession, tables: str) -> DataFrame:
    """Check-ins that the region join loses, placed by their MID's last known
    region."""
    return devices.recover_lost_geography(spark, tables)


def firmware_upgrade_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Moves between firmware versions per product, to see updates arrive."""
    return devices.firmware_upgrade_flow(spark, tables)


def device_activity_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's periods of steady use, broken by more than a week."""
    return devices.device_activity_periods(spark, tables)


def cloned_imei_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """IMEIs in use under two MIDs at once: cloned phones or unstable MIDs."""
    return devices.cloned_imei_overlaps(spark, tables)


def recover_placeholder_imeis(spark: SparkSession, tables: str) -> DataFrame:
    """The IMEI of check-ins that report none or a placeholder, by their MID."""
    return devices.recover_placeholder_imeis(spark, tables)


def parallel_export_report(spark: SparkSession, tables: str) -> DataFrame:
    """Phones made for one sales region but used only in other countries."""
    return devices.parallel_export_report(spark, tables)


def count_physical_phones(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """New phones per day and project, however many IMEIs and MIDs they report."""
    t = Tables(tables)
    history = [scan_history_before(t.read(spark, name), start) for name in ("imei_history", "mid_history")]
    return devices.count_physical_phones(cleaned_checkins(spark, t, start, end), *history)
