"""Enrichment joins: geography for check-ins and carrier and city names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.operators.joins import equal_on, prefixed


def join_device_region(
    checkins: DataFrame,
    regions: DataFrame,
    keys: Sequence[str] = spec.REGION_KEYS,
    with_day: bool = True,
) -> DataFrame:
    """Attach geography to check-ins by an inner join on the raw device keys.

    `regions` must hold one row per key (see `load_region_feed`), so a
    check-in gains at most one geography row; check-ins whose key is absent or
    has a null part are dropped. With `with_day`, the day `pt` is part of the
    key so several days join in one pass. Check-in columns keep their order
    and the region's other columns follow.

    Both sides grow with the traffic, so no broadcast is forced: Spark picks a
    shuffle join on the keys unless the region side is under its broadcast
    size threshold.
    """
    join_keys = list(keys) + (["pt"] if with_day else [])
    extra = [c for c in regions.columns if c not in join_keys and c not in checkins.columns]
    r = prefixed(regions.select(*join_keys, *extra), "__r_")
    joined = checkins.join(r, equal_on(checkins, r, join_keys, "__r_"), "inner")
    return joined.select(*checkins.columns, *[F.col("__r_" + c).alias(c) for c in extra])


def enrich_sim2_carrier(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add the second SIM's carrier name by looking up its network code.

    A left join on every row of the carrier table (nothing deduplicated): a
    code listed twice doubles the check-in, an unmatched or null code gives a
    null `sim2_carrier`.
    """
    c = carriers.select(F.col("mcc_mac").alias("__c_code"), F.col("operator_en").alias("sim2_carrier"))
    joined = df.join(c, df["secondOperator"] == c["__c_code"], "left")
    return joined.select(*df.columns, "sim2_carrier")


def enrich_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the English city name from the city table by a left join on
    `city_zh`; a name listed twice doubles the row, a miss gives null."""
    c = cities.select(F.col("city_zh").alias("__c_zh"), F.col("city_en").alias("city_en"))
    joined = df.join(c, df["city_zh"] == c["__c_zh"], "left")
    return joined.select(*[x for x in df.columns if x != "city_en"], "city_en")
