"""Runnable jobs over a folder of input tables: reading feeds and lookups,
reading and writing day partitions.

Each job takes the session and the folder of tables, plus the day or feed it
works on, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstseen import spec
from firstseen.operators import cleanse
from firstseen.plans import activations
from firstseen.plans.unify import cleaned_checkins
from firstseen.sources import feeds
from firstseen.sources.tables import Tables, scan_history_before as history_before
from firstseen.sources.tables import scan_partition as partition_of

DAY = "2024-03-15"


def scan_daily_feed(spark: SparkSession, tables: str, feed: str = "v4device", day: str = DAY) -> DataFrame:
    """One named check-in feed of one day, declared schema, repeats kept."""
    return feeds.scan_daily_feed(spark, tables, feed, day)


def scan_optional_feeds(
    spark: SparkSession,
    tables: str,
    feed_list: tuple[str, ...] = (*spec.GEN4_FEEDS, "v4deviceInfo_car"),
    day: str = DAY,
) -> DataFrame:
    """The present feeds of a list for one day; fails when none is present."""
    return feeds.scan_optional_feeds(spark, tables, list(feed_list), day)


def load_device_feeds(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Generation-4 feeds of a day, decoded and with repaired types."""
    return feeds.load_device_feeds(spark, tables, spec.GEN4_FEEDS, day)


def load_region_feed(spark: SparkSession, tables: str, feed: str = "v4region", day: str = DAY) -> DataFrame:
    """One generation's geography feed of a day, one row per device key."""
    return feeds.load_region_feed(spark, tables, feed, day).select(
        "pt", "imei", "ip", "mid", *spec.GEOGRAPHY
    )


def load_open_feed(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Third-party check-ins of a day in the decoded layout."""
    return feeds.load_open_feed(spark, tables, day)


def load_dictionary(spark: SparkSession, tables: str, name: str = "carrier_names") -> DataFrame:
    """A lookup table as the key-to-value lookup the cleansing uses."""
    return cleanse.load_dictionary(feeds.read_lookup(spark, tables, name))


def scan_history_before(spark: SparkSession, tables: str, day: str = "2024-02-15") -> DataFrame:
    """IMEI history strictly before a day."""
    return history_before(Tables(tables).read(spark, "imei_history"), day)


def scan_partition(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """One day of the baseline summary."""
    return partition_of(Tables(tables).read(spark, "baseline_summary"), day)


def overwrite_partition(
    spark: SparkSession, tables: str, day: str = DAY, next_day: str = "2024-03-16"
) -> DataFrame:
    """Day-partition overwrite semantics on the cleaned check-ins: write a day,
    rewrite it, write the next day, then write an empty result for the next
    day. The folder read back holds exactly one copy of the first day."""
    wh = activations.new_warehouse(spark, "overwrite")
    first = cleaned_checkins(spark, tables, day)
    wh.write_days(first, "cleaned_checkins", [day])
    wh.write_days(first, "cleaned_checkins", [day])
    second = cleaned_checkins(spark, tables, next_day)
    wh.write_days(second, "cleaned_checkins", [next_day])
    wh.write_days(second.limit(0), "cleaned_checkins", [next_day])
    return wh.read(spark, "cleaned_checkins")
