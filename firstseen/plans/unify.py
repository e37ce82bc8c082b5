"""Unification and cleansing of a day's (or a day range's) check-ins.

Both are lazy DataFrame plans; nothing runs until the caller writes or
collects. Every step carries the day `pt`, so a range of days unifies and
cleans in one pass: region rows are matched within their own day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.operators import cleanse, enrich, schema_ops
from firstseen.sources import feeds
from firstseen.sources.deliveries import DeliveryFolders
from firstseen.sources.tables import Tables, as_tables

REGION = "__region_feed"  # the region feed that belongs to a check-in


def unify_feeds(
    spark: SparkSession,
    tables: str | Tables,
    start: str,
    end: str | None = None,
    check_feeds: bool = True,
    whole_rows: bool = False,
    parts: int | None = None,
) -> DataFrame:
    """All device check-ins of the days with their geography, on shared columns.

    Check-ins of generations 3, 4 and 5 are joined with their own generation's
    region feed on the raw (imei, mid, ip) of the same day, all in one join;
    those without a region row are lost. The third-party feed carries its
    geography and joins nothing. Everything is stacked on the columns that all
    feeds share, cast to common types first. A generation without a feed on a day
    adds no rows; a day without any device feed is an error.

    `whole_rows` is for callers that use all columns: their texts then pass the
    join as one. With `parts`, the join leaves each of so many parts of a day in one
    task, ready to be written by day; it needs `tables.joins_keep_deals`.
    """
    t = as_tables(tables)
    if check_feeds:
        feeds.require_feeds(spark, t, [[*spec.GEN4_FEEDS, *spec.GEN5_FEEDS, *spec.GEN3_FEEDS]], start, end)
    own_region = F.when(F.col("feed").isin(spec.GEN3_FEEDS), spec.REGION_FEED[3]).otherwise(spec.REGION_FEED[4])
    legacy = feeds.scan_optional_feeds(spark, t, [*spec.GEN4_FEEDS, *spec.GEN3_FEEDS], start, end, check=False)
    legacy = schema_ops.decode_device_columns(legacy.withColumn(REGION, own_region).drop("feed"))
    gen5 = feeds.load_device_feeds(spark, t, spec.GEN5_FEEDS, start, end, False).withColumn(REGION, F.lit(spec.REGION_FEED[5]))
    checkins = [schema_ops.coerce_types(schema_ops.align_feed_generation(legacy)), gen5]
    regions = feeds.load_region_feeds(spark, t, REGION, start, end, parts)
    keys = [*spec.REGION_KEYS, REGION]

    def dealt(rows: DataFrame) -> DataFrame:
        return rows if parts is None else schema_ops.deal_by_day(rows, spec.REGION_KEYS, parts)

    def locate(rows: DataFrame) -> DataFrame:
        return enrich.join_device_region(dealt(rows), regions, keys if parts is None else [*keys, schema_ops.PART])

    rows = schema_ops.union_all_common(checkins)
    third_party = schema_ops.coerce_types(feeds.load_open_feed(spark, t, start, end))
    apart = [*keys, "pt"]
    located = schema_ops.with_packed_text(rows, apart, locate) if whole_rows else locate(rows)
    if parts is not None:
        third_party = schema_ops.with_packed_text(third_party, apart, dealt).drop(schema_ops.PART)
    return schema_ops.union_common_columns(located.drop(REGION, schema_ops.PART), third_party)


def unify_deliveries(spark: SparkSession, root: str, days: Sequence[str]) -> DataFrame:
    """`unify_feeds` over the delivery folders `<root>/<day>/<feed>` of `days`.

    Absent feeds add no rows; a day without any check-in feed is an error."""
    folders = DeliveryFolders(root, days)
    folders.require_checkins(spark)
    return unify_feeds(spark, folders, min(days), max(days), check_feeds=False, whole_rows=True)


def clean_checkins(
    unified: DataFrame,
    province_names: DataFrame,
    city_names: DataFrame,
    carrier_names: DataFrame,
) -> DataFrame:
    """Clean unified check-ins; no row is ever dropped.

    In order: English province and city names from the Chinese ones, the SIM-1
    carrier name from the raw network code (each keeping its value on a
    miss); the SIM-2 carrier name from every matching carrier row; the
    validation rules; the SIM-1 network code normalized; the remaining rules;
    and the mixed-case names lower-cased. `imei2` and `mid` are not cleaned.
    The lookups are small, so Spark broadcasts all four joins (its size
    threshold applies) and the cleaning runs in the stage that reads the feeds.
    """
    provinces = cleanse.load_dictionary(province_names)
    cities = cleanse.load_dictionary(city_names)
    carriers = cleanse.load_dictionary(carrier_names)
    df = cleanse.correct_by_dictionary(unified, "province_en", "province_zh", provinces)
    df = cleanse.correct_by_dictionary(df, "city_en", "city_zh", cities)
    df = cleanse.correct_by_dictionary(df, "sim1_carrier", "brands", carriers)
    df = enrich.enrich_sim2_carrier(df, carrier_names)
    df = cleanse.clean_by_regex(df, spec.RULES_BEFORE_CARRIER)
    df = cleanse.normalize_carrier(df, "brands")
    df = cleanse.clean_by_regex(df, spec.RULES_AFTER_CARRIER)
    return schema_ops.lowercase_columns(df)


def cleaned_checkins(
    spark: SparkSession,
    tables: str | Tables,
    start: str,
    end: str | None = None,
    check_feeds: bool = True,
    whole_rows: bool = False,
    parts: int | None = None,
) -> DataFrame:
    """`unify_feeds` followed by `clean_checkins`, lookups read from `tables`."""
    t = as_tables(tables)
    return clean_checkins(
        unify_feeds(spark, t, start, end, check_feeds, whole_rows, parts),
        feeds.read_lookup(spark, t, "province_names"),
        feeds.read_lookup(spark, t, "city_names"),
        feeds.read_lookup(spark, t, "carrier_names"),
    )
