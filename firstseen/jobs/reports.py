"""Runnable jobs: data-quality reports and history checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstseen.plans import activations, reports
from firstseen.sources.tables import Tables

DAY = "2024-03-15"
FIRST_DAY = "2024-03-01"
LAST_DAY = "2024-03-30"


def first_seen_index(spark: SparkSession, tables: str) -> DataFrame:
    """IMEI history compacted to one row per device key."""
    return reports.first_seen_index(Tables(tables).read(spark, "imei_history"))


def history_duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Device keys that either history records as new more than once."""
    t = Tables(tables)
    return reports.history_duplicate_keys(t.read(spark, "imei_history"), t.read(spark, "mid_history"))


def summary_history_consistency(
    spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY
) -> DataFrame:
    """Backfill a range, then check per day that summary totals equal the
    keys written to history."""
    wh = activations.new_warehouse(spark, "consistency")
    activations.run_days(spark, tables, wh, start, end, seed_history=tables)
    return reports.summary_history_consistency(
        wh.read(spark, "daily_summary"), wh.read(spark, "imei_history"), wh.read(spark, "mid_history"), start, end
    )


def feed_schema_drift(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Columns each feed carries and whether they survive unification."""
    return reports.feed_schema_drift(spark, tables, day)


def region_match_rate(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Share of check-ins per day and generation that find geography."""
    return reports.region_match_rate(spark, tables, start, end)


def invalid_value_rates(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Share of check-ins per day whose validated value is marked invalid."""
    return reports.invalid_value_rates(spark, tables, start, end)


def duplicate_delivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated deliveries per check-in table and day."""
    return reports.duplicate_delivery_report(spark, tables)


def late_checkin_report(spark: SparkSession, tables: str) -> DataFrame:
    """Check-ins delivered days after their own check time."""
    return reports.late_checkin_report(spark, tables)


def dictionary_misses(spark: SparkSession, tables: str) -> DataFrame:
    """Values the lookups fail to resolve, with their frequency."""
    return reports.dictionary_misses(spark, tables)


def hot_identifier_report(spark: SparkSession, tables: str) -> DataFrame:
    """IMEI values shared by many devices."""
    return reports.hot_identifier_report(spark, tables)


def reconcile_by_project(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Backfill a range, then compare new devices per day and project with the
    baseline summary."""
    wh = activations.new_warehouse(spark, "reconcile-project")
    summary = activations.run_days(spark, tables, wh, start, end, seed_history=tables)
    return reports.reconcile_by_project(summary, Tables(tables).read(spark, "baseline_summary"), start, end)


def mid_reset_report(spark: SparkSession, tables: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """MIDs counted as new that are reset variants of MIDs already counted."""
    from firstseen.plans import analytics

    act = analytics.range_activity(spark, tables, start, end)
    history = Tables(tables).read(spark, "mid_history").where(f"pt < '{start}'")
    return reports.mid_reset_report(act.new_mid, history)


def imei_slot_order_report(spark: SparkSession, tables: str) -> DataFrame:
    """Dual-SIM check-ins per table and day reporting the greater IMEI first."""
    return reports.imei_slot_order_report(spark, tables)
