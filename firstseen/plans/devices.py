"""What single devices did over time: lost and recovered geography, firmware
changes, periods of use, IMEIs in use twice, and phones behind several ids.

A placeholder or a busy relay can give one device key a large share of all rows.
Each plan therefore first reduces a device's rows to one per day, hour or id pair
by an aggregation with a map-side part, and orders only what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.functions import expressions as X
from firstseen.plans.identities import connected_components, identifier_edges
from firstseen.sources.tables import Tables, as_tables, stage

DEVICE = [*spec.PROJECT, "mid"]
PLACEHOLDER_MIDS = 50  # an IMEI seen with so many MIDs is no single phone's
NO_ID = ["", "0"]
STORED_GEOGRAPHY = [
    "continent_en", "continent_zh", "country_en", "country_zh", "province_en", "province_zh", "ctiy_en", "city_zh", "country_type",
]
LEGACY, GEN5, OPEN = "checkin_legacy", "checkin_v5", "checkin_open"


def checkins(spark: SparkSession, tables: str | Tables, columns: list[str], names: tuple[str, ...] = (LEGACY, GEN5, OPEN)) -> DataFrame:
    """Columns of the raw check-ins of several tables, all rows. `feed` names the
    feed also where the table holds only one, `other_imei` is the second slot's
    IMEI, and times are numbers."""
    t = as_tables(tables)
    own = {GEN5: spec.GEN5_FEEDS[0], OPEN: "v4deviceopen"}
    out = None
    for name in names:
        meaning = {
            "feed": F.lit(own[name]) if name in own else F.col("feed"),
            "other_imei": F.col("imei2" if name == OPEN else "CO4"),
            "last_checktime": F.col("last_checktime").cast("double"),
        }
        part = t.read(spark, name).select([meaning.get(c, F.col(c)).alias(c) for c in columns])
        out = part if out is None else out.unionByName(part)
    return out


def is_id(name: str) -> Column:
    """Whether a column holds an id at all."""
    return F.col(name).isNotNull() & ~F.col(name).isin(NO_ID)


def own_region_feed() -> Column:
    """The region feed that belongs to a check-in's feed."""
    found = F.when(F.col("feed").isin(spec.GEN5_FEEDS), spec.REGION_FEED[5]).when(F.col("feed").isin(spec.GEN3_FEEDS), spec.REGION_FEED[3])
    return found.otherwise(spec.REGION_FEED[4])


def recover_lost_geography(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Check-ins without a region row, with the same MID's latest known place.

    Regions are reduced to the last row per MID and day, and check-ins to the
    days their MID asks for, so the search for the latest earlier place orders at
    most one row per MID and day."""
    regions = as_tables(tables).read(spark, "device_regions")
    rows = checkins(spark, tables, ["feed", "id", "pt", "imei", "mid", "ip"], (LEGACY, GEN5))
    rows = rows.withColumn("region_feed", own_region_feed())
    keys = ["pt", *spec.REGION_KEYS]
    known = regions.select(F.col("feed").alias("region_feed"), *keys)
    lost = rows.join(known, ["region_feed", *keys], "left_anti").select("feed", "id", "pt", "mid")
    lost = stage(lost.dropDuplicates(["feed", "id"]), "lost-checkins")
    place = F.struct(F.col("pt").alias("region_pt"), *[F.col(c).alias("city_en" if c == "ctiy_en" else c) for c in STORED_GEOGRAPHY])
    places = regions.where(is_id("mid")).groupBy("mid", "pt").agg(F.max_by(place, "id").alias("place"))
    asked = lost.where(is_id("mid")).select("mid", "pt").distinct()
    until_then = Window.partitionBy("mid").orderBy("pt")
    latest = asked.withColumn("asked", F.lit(True)).join(places, ["mid", "pt"], "full")
    latest = latest.withColumn("place", F.last("place", ignorenulls=True).over(until_then)).where("asked").drop("asked")
    return lost.join(latest, ["mid", "pt"], "left").select("feed", "id", "pt", "mid", "place.*")


def firmware_upgrade_flow(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Per product, how often devices went from one firmware version to another.

    Changes within an hour and changes from one hour with check-ins to the next
    are found apart, so a device's check-ins are never ordered in one piece."""
    rows = checkins(spark, tables, [*DEVICE, "last_checktime", "origin_version"]).dropna(subset=["mid", "last_checktime", "origin_version"])
    rows = rows.distinct().withColumn("hour", F.floor(F.col("last_checktime") / 3600))
    rows = rows.withColumn("at", F.struct("last_checktime", "origin_version"))
    within = Window.partitionBy(*DEVICE, "hour").orderBy("at")
    changes = rows.select(*DEVICE, F.lag("origin_version").over(within).alias("from_version"), F.col("origin_version").alias("to_version"))
    hours = rows.groupBy(*DEVICE, "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    across = Window.partitionBy(*DEVICE).orderBy("hour")
    between = hours.select(
        *DEVICE, F.lag("last.origin_version").over(across).alias("from_version"), F.col("first.origin_version").alias("to_version")
    )
    versions = ["from_version", "to_version"]
    by_device = changes.unionByName(between).where("from_version != to_version").groupBy(*DEVICE, *versions).agg(F.count(F.lit(1)).alias("n"))
    return by_device.groupBy("oem", "product", *versions).agg(F.sum("n").alias("changes"), F.count(F.lit(1)).alias("devices"))


def device_activity_periods(spark: SparkSession, tables: str | Tables, most_days_apart: int = 7) -> DataFrame:
    """Each device's periods of use: runs of active days that are at most
    `most_days_apart` days apart. Only distinct days of a device are ordered."""
    days = checkins(spark, tables, [*DEVICE, "pt"]).where("mid is not null").distinct()
    in_order = Window.partitionBy(*DEVICE).orderBy("pt")
    apart = F.datediff(F.to_date("pt"), F.to_date(F.lag("pt").over(in_order)))
    days = days.withColumn("starts", F.coalesce(apart > most_days_apart, F.lit(True)).cast("int"))
    days = days.withColumn("period", F.sum("starts").over(in_order))
    periods = days.groupBy(*DEVICE, "period").agg(F.min("pt").alias("first_day"), F.max("pt").alias("last_day"), F.count(F.lit(1)).alias("active_days"))
    return periods.drop("period")


def _valid_imeis() -> Column:
    """The distinct valid IMEIs of a row's two slots."""
    slots = [X.first_match_or_missing(c, spec.RULES["imei"]) for c in ("imei", "other_imei")]
    return F.array_remove(F.array_distinct(F.array(*slots)), "0")


def cloned_imei_overlaps(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Pairs of MIDs that use one IMEI at the same time, and when.

    Placeholders go before the join, so an IMEI has fewer than PLACEHOLDER_MIDS
    spans and the pairs of one IMEI stay bounded."""
    rows = checkins(spark, tables, ["imei", "other_imei", "mid", "last_checktime"]).dropna(subset=["mid", "last_checktime"])
    uses = rows.select(F.explode(_valid_imeis()).alias("imei"), "mid", F.col("last_checktime").try_cast("bigint").alias("at"))
    spans = stage(uses.groupBy("imei", "mid").agg(F.min("at").alias("first"), F.max("at").alias("last")), "imei-spans")
    shared = spans.groupBy("imei").count().where(F.col("count").between(2, PLACEHOLDER_MIDS - 1)).select("imei")
    spans = spans.join(shared, "imei")
    a, b = (spans.select("imei", *[F.col(c).alias(f"{c}_{x}") for c in ("mid", "first", "last")]) for x in "ab")
    start, end = F.greatest("first_a", "first_b"), F.least("last_a", "last_b")
    pairs = a.join(b, "imei").where((F.col("mid_a") < F.col("mid_b")) & (start <= end))
    return pairs.select("imei", "mid_a", "mid_b", start.alias("overlap_from"), end.alias("overlap_to"))


def recover_placeholder_imeis(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Check-ins that report no real IMEI, with the greatest real one that the
    same MID reports elsewhere."""
    rows = checkins(spark, tables, ["feed", "id", "pt", "mid", "imei", "other_imei"])
    rows = stage(rows.select("feed", "id", "pt", "mid", _valid_imeis().alias("imeis")), "valid-imeis")
    uses = rows.select("mid", F.explode("imeis").alias("imei")).distinct()
    placeholders = uses.groupBy("imei").agg(F.count("mid").alias("mids")).where(F.col("mids") >= PLACEHOLDER_MIDS).select("imei")
    placeholders = stage(placeholders, "placeholder-imeis")
    of_mid = uses.where("mid is not null").join(placeholders, "imei", "left_anti").groupBy("mid").agg(F.max("imei").alias("imei2"))
    real = rows.select("feed", "id", F.explode("imeis").alias("imei")).join(placeholders, "imei", "left_anti").select("feed", "id")
    without = rows.join(real, ["feed", "id"], "left_anti").dropDuplicates(["feed", "id"])
    return without.join(of_mid, "mid", "left").select("feed", "id", "pt", "mid", "imei2")


def count_physical_phones(cleaned: DataFrame, imei_history: DataFrame, mid_history: DataFrame) -> DataFrame:
    """New phones per day and project, each phone once whatever ids it reports.

    Reads cleaned check-ins and the keys counted before them. Rows that share an
    id, directly or through others, are one phone; IMEIs of PLACEHOLDER_MIDS MIDs
    or more are no ids. A phone is new on its first day in a project, unless one
    of its ids is in that project's history."""
    ids = ["imei", "imei2", "mid"]
    valid = [F.when(is_id(c), F.col(c)).alias(c) for c in ids]
    rows = stage(cleaned.select("pt", *spec.PROJECT, *valid, F.col("mid").alias("raw_mid")).distinct(), "phone-ids")
    uses = rows.where("raw_mid is not null").select("raw_mid", F.explode(F.array("imei", "imei2")).alias("id")).distinct()
    placeholders = stage(uses.groupBy("id").count().where((F.col("count") >= PLACEHOLDER_MIDS) & F.col("id").isNotNull()).select("id"), "placeholders")
    for c in ids:
        shared = placeholders.select(F.col("id").alias("shared"))
        rows = rows.join(shared, F.col(c) == F.col("shared"), "left").withColumn(c, F.when(F.col("shared").isNull(), F.col(c))).drop("shared")
    rows = stage(rows.withColumn("id", F.coalesce(*ids)).where("id is not null"), "phone-rows")
    phones = connected_components(identifier_edges(rows, ids)).withColumnsRenamed({"node": "id", "component": "phone"})
    first = rows.join(phones, "id").groupBy("phone", *spec.PROJECT).agg(F.min("pt").alias("pt"))
    counted = imei_history.select(*spec.PROJECT, F.explode(F.array("imei", "imei2")).alias("id"))
    counted = counted.unionByName(mid_history.select(*spec.PROJECT, F.col("mid").alias("id"))).join(phones, "id")
    known = counted.select(*[F.col(c).alias(f"known_{c}") for c in ("phone", *spec.PROJECT)]).distinct()
    same = F.col("phone") == F.col("known_phone")
    for c in spec.PROJECT:
        same = same & F.col(c).eqNullSafe(F.col(f"known_{c}"))
    new = first.join(known, same, "left_anti")
    return new.groupBy("pt", *spec.PROJECT).agg(F.count(F.lit(1)).alias("new_phones"))


def parallel_export_report(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Devices of a sales region that are only used in other countries.

    A region's home country is the one with most of its devices. A device has few
    countries, so its distinct countries are gathered in one row."""
    keys = ["region_feed", "pt", *spec.REGION_KEYS]
    sold = F.col("region").isNotNull() & F.col("mid").isNotNull()
    rows = checkins(spark, tables, ["feed", "pt", *spec.REGION_KEYS, *spec.PROJECT], (LEGACY, GEN5)).where(sold)
    rows = rows.withColumn("region_feed", own_region_feed()).select(*keys, *spec.PROJECT).distinct()
    regions = as_tables(tables).read(spark, "device_regions").withColumnRenamed("feed", "region_feed")
    located = rows.join(regions.select(*keys, "country_en").distinct(), keys).select(*DEVICE, "country_en")
    open_rows = checkins(spark, tables, [*DEVICE, "country_en"], (OPEN,)).where(sold)
    is_country = F.col("country_en").isNotNull() & ~F.col("country_en").isin("", "unknown")
    places = stage(located.unionByName(open_rows).where(is_country).distinct(), "device-countries")
    homes = places.groupBy("region", "country_en").agg((-F.count(F.lit(1))).alias("rank"))
    homes = homes.groupBy("region").agg(F.min(F.struct("rank", "country_en"))["country_en"].alias("home_country"))
    devices = places.groupBy(*DEVICE).agg(F.collect_set("country_en").alias("countries")).join(homes, "region")
    abroad = F.when(F.array_contains("countries", F.col("home_country")), F.array().cast("array<string>")).otherwise(F.col("countries"))
    # A null country counts every device of the product.
    sales = ["oem", "product", "region"]
    counted = devices.select(*sales, "home_country", F.explode(F.array_append(abroad, F.lit(None))).alias("country_en"))
    counted = counted.groupBy(*sales, "country_en", "home_country").agg(F.count(F.lit(1)).alias("devices"))
    total = F.max(F.when(F.col("country_en").isNull(), F.col("devices"))).over(Window.partitionBy(*sales))
    return counted.withColumn("share", F.col("devices") / total).where("country_en is not null")
