"""Runnable jobs: column decoding, type repair, unification, lookups and
validation rules over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.functions import expressions as X
from firstseen.operators import cleanse, enrich, schema_ops
from firstseen.plans import activations
from firstseen.plans import unify
from firstseen.sources import feeds
from firstseen.sources.tables import Tables, day_filter

DAY = "2024-03-15"


def _v5(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    df = Tables(tables).read(spark, "checkin_v5")
    return df if day is None else df.where(day_filter(day))


def decode_device_columns(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Generation-5 check-ins of a day with spare slots named and no row id."""
    return schema_ops.decode_device_columns(_v5(spark, tables, day))


def align_feed_generation(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Older-generation check-ins of a day with reboot slots named as in generation 5."""
    legacy = Tables(tables).read(spark, "checkin_legacy").where(day_filter(day))
    return schema_ops.align_feed_generation(legacy)


def lowercase_columns(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Decoded generation-5 check-ins with mixed-case names lower-cased."""
    return schema_ops.lowercase_columns(decode_device_columns(spark, tables, day))


def coerce_types(spark: SparkSession, tables: str) -> DataFrame:
    """Every legacy check-in with uptime, check time and flags at one type each."""
    legacy = Tables(tables).read(spark, "checkin_legacy")
    return schema_ops.coerce_types(legacy).select(
        "id", "feed", "pt", "up_time", "last_checktime", "istest_device", "is_push"
    )


def union_common_columns(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Generation-5 and third-party check-ins of a day stacked on shared columns."""
    opened = Tables(tables).read(spark, "checkin_open").where(day_filter(day))
    return schema_ops.union_common_columns(_v5(spark, tables, day), opened)


def join_device_region(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Generation-5 check-ins of a day with their geography (inner join)."""
    regions = feeds.load_region_feed(spark, tables, spec.REGION_FEED[5], day)
    joined = enrich.join_device_region(_v5(spark, tables, day), regions)
    return joined.select("id", "imei", "mid", "ip", *spec.GEOGRAPHY)


def correct_by_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Region rows with English province and city names corrected from the
    Chinese names through the lookups."""
    t = Tables(tables)
    regions = t.read(spark, "device_regions").withColumnRenamed("ctiy_en", "city_en")
    provinces = cleanse.load_dictionary(t.read(spark, "province_names"))
    cities = cleanse.load_dictionary(t.read(spark, "city_names"))
    df = cleanse.correct_by_dictionary(regions, "province_en", "province_zh", provinces)
    df = cleanse.correct_by_dictionary(df, "city_en", "city_zh", cities)
    return df.select("id", "province_zh", "province_en", "city_zh", "city_en")


def _v5_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """Generation-5 check-ins, one row per id (equal ids are repeated deliveries)."""
    return _v5(spark, tables).dropDuplicates(["id"])


def clean_by_regex(spark: SparkSession, tables: str) -> DataFrame:
    """Validation rules on identity, network and text fields, per check-in."""
    ruled = [c for c, _ in spec.RULES_BEFORE_CARRIER + spec.RULES_AFTER_CARRIER]
    df = cleanse.clean_by_regex(_v5_by_id(spark, tables), spec.RULES_BEFORE_CARRIER + spec.RULES_AFTER_CARRIER)
    return df.select("id", *ruled)


def normalize_carrier(spark: SparkSession, tables: str) -> DataFrame:
    """The SIM-1 network field normalized to a network code, per check-in."""
    return cleanse.normalize_carrier(_v5_by_id(spark, tables)).select("id", "brands")


def canonicalize_id_pair(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned IMEI and the other IMEI ordered lesser/greater, per check-in."""
    df = _v5_by_id(spark, tables).select(
        "id", X.first_match_or_missing("imei", spec.RULES["imei"]).alias("imei"), F.col("CO4").alias("imei2")
    )
    from firstseen.operators.dedup import order_id_pair

    return order_id_pair(df)


def enrich_sim2_carrier(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Generation-5 check-ins of a day with the second SIM's carrier name."""
    carriers = Tables(tables).read(spark, "carrier_names")
    return enrich.enrich_sim2_carrier(_v5(spark, tables, day), carriers).select("id", "secondOperator", "sim2_carrier")


def enrich_city(spark: SparkSession, tables: str) -> DataFrame:
    """Region rows with the English city name from the city lookup table."""
    t = Tables(tables)
    regions = t.read(spark, "device_regions")
    return enrich.enrich_city(regions, t.read(spark, "city_names")).select("id", "city_zh", "ctiy_en", "city_en")


def build_project_code(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct project with its project code."""
    return _v5(spark, tables).select(*spec.PROJECT).distinct().withColumn("project_code", X.project_code())


def format_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """Check time as UTC date-time text after the 32-bit float conversion."""
    df = _v5_by_id(spark, tables)
    return df.select("id", X.epoch_seconds_to_text(X.as_float32("last_checktime")).alias("checked_at"))


def label_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Push and test flags as TRUE/FALSE labels, per check-in."""
    df = _v5_by_id(spark, tables)
    return df.select(
        "id", X.flag_label("is_push").alias("is_push_label"), X.flag_label("istest_device").alias("istest_label")
    )


def pad_constant_columns(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """Check-ins of a day with the 37 constant filler columns."""
    return schema_ops.pad_constant_columns(_v5(spark, tables, day).select("id").distinct())


def unify_feeds(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """A day's check-ins of every feed generation with their geography."""
    return unify.unify_feeds(spark, tables, day)


def clean_checkins(spark: SparkSession, tables: str, day: str = DAY) -> DataFrame:
    """A day's cleaned check-ins, written as that day's partition of the
    cleaned table and read back."""
    wh = activations.new_warehouse(spark, "clean")
    wh.write_days(unify.cleaned_checkins(spark, tables, day), "cleaned_checkins", [day])
    return wh.read(spark, "cleaned_checkins").where(day_filter(day))
