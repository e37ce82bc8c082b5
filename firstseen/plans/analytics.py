"""Analytics over activations of a date range: trends, installed base,
rankings, retention, adoption, test-device shares and approximate counts.

All start from `RangeActivity`: the columns they need of the range's cleaned
check-ins, written once to the shared work folder, and the keys new by IMEI and
by MID with backfill semantics (each key new on its first day in the range unless
history before the range holds it; keys with a null part new every day).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.functions import expressions as X
from firstseen.operators import dedup
from firstseen.plans.unify import cleaned_checkins
from firstseen.sources.tables import Tables, as_tables, stage


ACTIVITY_COLUMNS = ["pt", *spec.PROJECT, "imei2", "mid", "country_en", "origin_version", "istest_device"]


@dataclass
class RangeActivity:
    start: str
    end: str
    cleaned: DataFrame
    new_imei: DataFrame
    new_mid: DataFrame
    imei_history: DataFrame
    mid_history: DataFrame


def range_activity(spark: SparkSession, tables: str | Tables, start: str, end: str) -> RangeActivity:
    """Cleaned check-ins of `start..end` and the keys first seen in it."""
    t = as_tables(tables)
    cleaned = stage(dedup.order_id_pair(cleaned_checkins(spark, t, start, end)).select(*ACTIVITY_COLUMNS), "cleaned")
    imei_history = t.read(spark, "imei_history").where(F.col("pt") < F.lit(start))
    mid_history = t.read(spark, "mid_history").where(F.col("pt") < F.lit(start))
    new_imei = dedup.first_seen_keys(cleaned, imei_history, spec.IMEI_KEY)
    new_mid = dedup.first_seen_keys(cleaned, mid_history, spec.MID_KEY)
    return RangeActivity(start, end, cleaned, new_imei, new_mid, imei_history, mid_history)


def daily_project_counts(act: RangeActivity) -> DataFrame:
    """Per day and project with any new key: new IMEI keys and new MID keys
    with a non-null MID."""
    keys = ["pt", *spec.PROJECT]
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    tagged = act.new_imei.select(*keys, one.alias("new_imei"), zero.alias("new_mid")).unionByName(
        act.new_mid.select(*keys, zero.alias("new_imei"), F.col("mid").isNotNull().cast("long").alias("new_mid"))
    )
    return tagged.groupBy(*keys).agg(F.sum("new_imei").alias("new_imei"), F.sum("new_mid").alias("new_mid"))


def new_devices_by_country(act: RangeActivity) -> DataFrame:
    """New devices by IMEI and MID per day and country of the counted row."""
    rows = act.cleaned.select("pt", *spec.PROJECT, "imei2", "mid", "country_en")
    new_imei = dedup.first_seen(rows, act.imei_history, spec.IMEI_KEY)
    new_mid = dedup.first_seen(rows, act.mid_history, spec.MID_KEY)
    zero = F.lit(0).cast("long")
    tagged = new_imei.select(
        "pt", "country_en", F.col("imei2").isNotNull().cast("long").alias("new_imei"), zero.alias("new_mid")
    )
    tagged = tagged.unionByName(
        new_mid.select("pt", "country_en", zero.alias("new_imei"), F.col("mid").isNotNull().cast("long").alias("new_mid"))
    )
    return tagged.groupBy("pt", "country_en").agg(F.sum("new_imei").alias("new_imei"), F.sum("new_mid").alias("new_mid"))


def daily_activation_trend(act: RangeActivity, window_days: int = 7) -> DataFrame:
    """Per day and project: that day's new keys and the trailing `window_days`
    sum of new IMEI keys. Each day's count is spread to the days whose window
    holds it (at most `window_days` rows per input row), then summed."""
    daily = daily_project_counts(act)
    last = F.to_date(F.lit(act.end))
    spread = daily.select(
        *spec.PROJECT,
        "new_imei",
        "new_mid",
        F.to_date("pt").alias("d"),
        F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("offset"),
    ).withColumn("target", F.date_add("d", F.col("offset")))
    spread = spread.where(F.col("target") <= last)
    today = F.col("offset") == 0
    return spread.groupBy(F.col("target").cast("string").alias("pt"), *spec.PROJECT).agg(
        F.sum(F.when(today, F.col("new_imei")).otherwise(0)).cast("long").alias("new_imei"),
        F.sum(F.when(today, F.col("new_mid")).otherwise(0)).cast("long").alias("new_mid"),
        F.sum("new_imei").cast("long").alias("new_imei_7d"),
    )


def cumulative_installed_base(act: RangeActivity) -> DataFrame:
    """Per day and project: distinct IMEI device keys counted by then (history
    before the range plus keys new on days up to that day). Each key counts
    from its first day; a project has rows from its first counted day on."""
    start = F.lit(act.start)
    before = act.imei_history.select(*spec.IMEI_KEY, start.alias("first_pt"))
    new = act.new_imei.select(*spec.IMEI_KEY, F.col("pt").alias("first_pt"))
    firsts = before.unionByName(new).groupBy(*spec.IMEI_KEY).agg(F.min("first_pt").alias("first_pt"))
    added = firsts.groupBy(*spec.PROJECT, "first_pt").agg(F.count(F.lit(1)).alias("added"))
    starts = added.groupBy(*spec.PROJECT).agg(F.min("first_pt").alias("from_pt"))
    days = starts.select(
        *spec.PROJECT,
        F.explode(F.sequence(F.to_date("from_pt"), F.to_date(F.lit(act.end)))).alias("d"),
    ).select(*spec.PROJECT, F.col("d").cast("string").alias("pt"))
    inc = added.select(*[F.col(c).alias("__a_" + c) for c in spec.PROJECT], F.col("first_pt").alias("__a_pt"), "added")
    cond = days["pt"] == inc["__a_pt"]
    for c in spec.PROJECT:
        cond = cond & days[c].eqNullSafe(inc["__a_" + c])
    joined = days.join(inc, cond, "left").select(
        *spec.PROJECT, "pt", F.coalesce(F.col("added"), F.lit(0)).alias("added")
    )
    w = Window.partitionBy(*spec.PROJECT).orderBy("pt").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("pt", *spec.PROJECT, F.sum("added").over(w).cast("long").alias("installed"))


def top_products_by_new_devices(act: RangeActivity, k: int = 5) -> DataFrame:
    """Per day, the `k` products with the most new IMEI keys (ties by oem then
    product, nulls last)."""
    per = act.new_imei.groupBy("pt", "oem", "product").agg(F.count(F.lit(1)).alias("new_imei"))
    w = Window.partitionBy("pt").orderBy(
        F.col("new_imei").desc(), F.col("oem").asc_nulls_last(), F.col("product").asc_nulls_last()
    )
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("pt", F.col("rank").cast("int"), "oem", "product", "new_imei")


def activation_retention(act: RangeActivity, last_cohort: str, horizon_days: int = 7) -> DataFrame:
    """Per first day and oem: devices first seen that day (keys without null
    parts) and those checking in again within the next `horizon_days` days.

    Sightings are reduced to one row per key and day before the join, so a
    key joins at most one row per day of the range."""
    complete = ~X.any_null(spec.IMEI_KEY)
    cohort = act.new_imei.where(complete & (F.col("pt") <= F.lit(last_cohort))).select(
        *spec.IMEI_KEY, F.col("pt").alias("first_pt")
    )
    seen = act.cleaned.where(complete).select(*spec.IMEI_KEY, F.col("pt").alias("seen_pt")).distinct()
    after = F.datediff(F.to_date("seen_pt"), F.to_date("first_pt"))
    returned = (
        cohort.join(seen, spec.IMEI_KEY, "inner")
        .where((after >= 1) & (after <= horizon_days))
        .select(*spec.IMEI_KEY, "first_pt")
        .distinct()
        .withColumn("__back", F.lit(1))
    )
    flagged = cohort.join(returned, [*spec.IMEI_KEY, "first_pt"], "left")
    out = flagged.groupBy(F.col("first_pt").alias("pt"), "oem").agg(
        F.count(F.lit(1)).alias("new_devices"), F.count("__back").alias("returned_devices")
    )
    return out.withColumn("retention", F.col("returned_devices") / F.col("new_devices"))


def firmware_version_adoption(act: RangeActivity) -> DataFrame:
    """Per day, product and firmware version: distinct devices reporting it
    and their share of the product's devices that day."""
    keys = ["pt", *spec.IMEI_KEY]
    by_version = act.cleaned.select(*keys, "origin_version").distinct()
    devices = by_version.groupBy("pt", "oem", "product", "origin_version").agg(F.count(F.lit(1)).alias("devices"))
    totals = act.cleaned.select(*keys).distinct().groupBy("pt", "oem", "product").agg(F.count(F.lit(1)).alias("total"))
    cond = (devices["pt"] == totals["pt"]) & devices["oem"].eqNullSafe(totals["oem"]) & devices["product"].eqNullSafe(totals["product"])
    return devices.join(totals, cond).select(
        devices["pt"], devices["oem"], devices["product"], "origin_version", "devices",
        (F.col("devices") / F.col("total")).alias("share"),
    )


def test_device_share(act: RangeActivity) -> DataFrame:
    """Per day and project: check-ins and devices, and those flagged as test
    devices (which the activation count includes)."""
    per_key = act.cleaned.groupBy("pt", *spec.IMEI_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("istest_device") == 1).cast("long")).alias("test_rows"),
    )
    return per_key.groupBy("pt", *spec.PROJECT).agg(
        F.sum("rows").cast("long").alias("checkins"),
        F.coalesce(F.sum("test_rows"), F.lit(0)).cast("long").alias("test_checkins"),
        F.count(F.lit(1)).alias("devices"),
        F.sum((F.coalesce(F.col("test_rows"), F.lit(0)) > 0).cast("long")).alias("test_devices"),
    )


def approx_distinct_devices(act: RangeActivity, rsd: float = 0.01) -> DataFrame:
    """Per day and project: HyperLogLog++ estimate of distinct IMEI keys
    (relative standard deviation `rsd`; a null key counts as one value)."""
    return act.cleaned.groupBy("pt", *spec.PROJECT).agg(
        F.approx_count_distinct(F.struct("imei2"), rsd).cast("double").alias("approx_devices")
    )


def approx_first_seen_counts(act: RangeActivity) -> DataFrame:
    """New IMEI keys per day and project with a compact history test.

    History is reduced to 64-bit fingerprints of its keys, and a day's
    candidate keys are tested against them by an anti join on the
    fingerprint alone. A fingerprint collision can only make a new key look
    seen, never a seen key look new, so the count never exceeds the exact one.
    """
    keys = spec.IMEI_KEY
    complete = ~X.any_null(keys)
    fp = F.xxhash64(*[F.col(k) for k in keys]).alias("__fp")
    earliest = dedup.dedup_by_key(act.cleaned.where(complete), keys, [F.col("pt")]).select("pt", *keys, fp)
    seen = act.imei_history.where(complete).select(fp).distinct()
    new_complete = earliest.join(seen, "__fp", "left_anti").drop("__fp")
    new_partial = act.cleaned.where(~complete).select("pt", *keys).distinct()
    new = new_complete.unionByName(new_partial)
    return new.groupBy("pt", *spec.PROJECT).agg(F.count(F.lit(1)).alias("approx_new_imei"))


def approx_checkin_quantiles(act: RangeActivity, accuracy: int = 10000) -> DataFrame:
    """Per day: the exact number of IMEI keys and approximate 50th, 90th and
    99th percentiles of check-ins per key (rank error about 1/accuracy)."""
    per_key = act.cleaned.groupBy("pt", *spec.IMEI_KEY).agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    out = per_key.groupBy("pt").agg(F.count(F.lit(1)).alias("keys"), q.alias("q"))
    return out.select(
        "pt", "keys",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
