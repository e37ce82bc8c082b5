"""Data-quality reports on the feeds, lookups and histories.

Each report is one aggregation over the tables (partial aggregation before
the shuffle), returning small results keyed by day, feed or value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.functions import expressions as X
from firstseen.plans.unify import unify_feeds
from firstseen.sources.tables import Tables, as_tables

CHECKIN_TABLES = ["checkin_legacy", "checkin_v5", "checkin_open"]


def first_seen_index(imei_history: DataFrame) -> DataFrame:
    """One row per IMEI device key of history (nulls equal) with the first and
    last day it was recorded and how many rows record it."""
    return imei_history.groupBy(*spec.IMEI_KEY).agg(
        F.min("pt").alias("first_pt"), F.max("pt").alias("last_pt"), F.count(F.lit(1)).alias("history_rows")
    )


def history_duplicate_keys(imei_history: DataFrame, mid_history: DataFrame) -> DataFrame:
    """Device keys recorded as new more than once, in either history."""

    def dupes(df: DataFrame, kind: str, id_col: str) -> DataFrame:
        return (
            df.groupBy(*spec.PROJECT, F.col(id_col).alias("device_id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("pt").alias("first_pt"), F.max("pt").alias("last_pt"))
            .where(F.col("rows") >= 2)
            .select(F.lit(kind).alias("kind"), *spec.PROJECT, "device_id", "rows", "first_pt", "last_pt")
        )

    return dupes(imei_history, "imei", "imei2").unionByName(dupes(mid_history, "mid", "mid"))


def summary_history_consistency(
    summary: DataFrame, imei_history: DataFrame, mid_history: DataFrame, start: str, end: str
) -> DataFrame:
    """Per day of the range: summary totals against the keys written to
    history that day; a correct run is consistent every day."""
    from firstseen.operators.metrics import day_range

    in_range = (F.col("pt") >= F.lit(start)) & (F.col("pt") <= F.lit(end))
    s = summary.where(in_range).groupBy("pt").agg(
        F.sum("imei_sum").alias("summary_imei"), F.sum("mid_sum").alias("summary_mid")
    )
    hi = imei_history.where(in_range).groupBy("pt").agg(F.count(F.lit(1)).alias("history_imei"))
    hm = mid_history.where(in_range).groupBy("pt").agg(F.count(F.col("mid")).alias("history_mid"))
    days = day_range(summary.sparkSession, start, end)
    joined = days.join(s, "pt", "left").join(hi, "pt", "left").join(hm, "pt", "left")
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ["summary_imei", "history_imei", "summary_mid", "history_mid"]}
    joined = joined.withColumns(cols)
    return joined.select(
        "pt",
        "summary_imei",
        "history_imei",
        "summary_mid",
        "history_mid",
        ((F.col("summary_imei") == F.col("history_imei")) & (F.col("summary_mid") == F.col("history_mid"))).alias(
            "consistent"
        ),
    )


def _decoded_names(columns: list[str]) -> set[str]:
    renames = {**spec.DECODE_RENAMES, **spec.GENERATION_ALIGN_RENAMES, "ctiy_en": "city_en"}
    return {renames.get(c, c).lower() for c in columns}


def feed_schema_drift(spark: SparkSession, tables: str | Tables, day: str) -> DataFrame:
    """Which columns each table's files carry (after slot decoding) and whether
    they survive into the unified table, exposing silent column loss. A column
    counts when any file of the table has it, declared or not."""
    t = as_tables(tables)
    present = {name: _decoded_names(t.stored_columns(spark, name)) for name in [*CHECKIN_TABLES, "device_regions"]}
    survivors = {c.lower() for c in unify_feeds(spark, t, day, check_feeds=False).columns}
    names = sorted(set().union(*present.values()))
    rows = [
        (
            n,
            n in present["checkin_legacy"],
            n in present["checkin_v5"],
            n in present["checkin_open"],
            n in present["device_regions"],
            n in survivors,
        )
        for n in names
    ]
    return spark.createDataFrame(
        rows,
        "column_name string, in_legacy boolean, in_v5 boolean, in_open boolean, in_regions boolean, survives boolean",
    )


def _generation(feed_col: str = "feed"):
    return F.when(F.col(feed_col) == F.lit("v3device"), F.lit(3)).otherwise(F.lit(4))


def region_match_rate(spark: SparkSession, tables: str | Tables, start: str, end: str) -> DataFrame:
    """Per day and feed generation: check-ins, those that find a geography row
    of their generation on the same day, and the share."""
    t = as_tables(tables)
    in_range = (F.col("pt") >= F.lit(start)) & (F.col("pt") <= F.lit(end))
    keys = ["pt", "generation", *spec.REGION_KEYS]
    legacy = (
        t.read(spark, "checkin_legacy")
        .where(in_range & F.col("feed").isin(spec.GEN3_FEEDS + spec.GEN4_FEEDS))
        .select("pt", _generation().alias("generation"), *spec.REGION_KEYS)
    )
    v5 = t.read(spark, "checkin_v5").where(in_range).select("pt", F.lit(5).alias("generation"), *spec.REGION_KEYS)
    checkins = legacy.unionByName(v5)
    gen_of_region = F.when(F.col("feed") == "v3region", 3).when(F.col("feed") == "v4region", 4).when(
        F.col("feed") == "v5region", 5
    )
    regions = (
        t.read(spark, "device_regions")
        .where(in_range)
        .select("pt", gen_of_region.alias("generation"), *spec.REGION_KEYS)
        .where(F.col("generation").isNotNull() & ~X.any_null(spec.REGION_KEYS))
        .distinct()
        .withColumn("__hit", F.lit(1))
    )
    joined = checkins.join(regions, keys, "left")
    counts = joined.groupBy("pt", "generation").agg(
        F.count(F.lit(1)).alias("checkins"), F.count("__hit").alias("matched")
    )
    return counts.select(
        "pt",
        F.col("generation").cast("int").alias("generation"),
        "checkins",
        "matched",
        (F.col("checkins") - F.col("matched")).alias("unmatched"),
        (F.col("matched") / F.col("checkins")).alias("match_rate"),
    )


def _rule_columns(df: DataFrame) -> DataFrame:
    """Day and the 13 validated columns of a check-in table, lower-cased names."""
    cols = [c for c, _ in spec.RULES_BEFORE_CARRIER] + ["brands"] + [c for c, _ in spec.RULES_AFTER_CARRIER]
    return df.select("pt", *[F.col(c).alias(c.lower()) for c in cols])


def invalid_value_rates(spark: SparkSession, tables: str | Tables, start: str, end: str) -> DataFrame:
    """Per day and validated column: rows checked, rows the rules mark
    invalid ('0', nulls included) and the share."""
    t = as_tables(tables)
    in_range = (F.col("pt") >= F.lit(start)) & (F.col("pt") <= F.lit(end))
    rows = None
    for name in CHECKIN_TABLES:
        part = _rule_columns(t.read(spark, name).where(in_range))
        rows = part if rows is None else rows.unionByName(part)
    rules = {c.lower(): p for c, p in spec.RULES_BEFORE_CARRIER + spec.RULES_AFTER_CARRIER}
    flags = []
    for c in [c for c in rows.columns if c != "pt"]:
        cleaned = X.normalized_carrier(c) if c == "brands" else X.first_match_or_missing(c, rules[c])
        flags.append(F.sum((cleaned == F.lit(X.MISSING)).cast("long")).alias(c))
    per_day = rows.groupBy("pt").agg(F.count(F.lit(1)).alias("checked"), *flags)
    names = [c for c in rows.columns if c != "pt"]
    long = per_day.unpivot(["pt", "checked"], names, "column_name", "invalid")
    return long.select(
        "pt", "column_name", "checked", "invalid", (F.col("invalid") / F.col("checked")).alias("invalid_share")
    )


def duplicate_delivery_report(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Per check-in table and day: stored rows, distinct whole rows and the
    number of repeated deliveries.

    Rows are compared by their row id plus a 64-bit fingerprint of all values,
    so only those two columns are shuffled instead of whole rows (which carry
    multi-kilobyte fields); nulls compare equal in the fingerprint."""
    t = as_tables(tables)
    out = None
    for name in CHECKIN_TABLES:
        df = t.read(spark, name)
        ids = ["feed", "id"] if "feed" in df.columns else ["id"]
        fp = df.select("pt", *ids, F.xxhash64(*[F.col(c) for c in df.columns]).alias("__fp"))
        per_row = fp.groupBy("pt", *ids, "__fp").agg(F.count(F.lit(1)).alias("n"))
        part = per_row.groupBy("pt").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        part = part.select(
            F.lit(name).alias("table_name"), "pt", "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def late_checkin_report(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Per check-in table, delivery day and days late: rows whose own check
    time (UTC date) lies that many days before the day they were delivered."""
    t = as_tables(tables)
    out = None
    for name in CHECKIN_TABLES:
        df = t.read(spark, name)
        secs = F.col("last_checktime").try_cast("double")
        late = F.datediff(F.to_date(F.col("pt")), X.epoch_seconds_to_date(secs))
        part = (
            df.select("pt", late.alias("days_late"))
            .where(F.col("days_late") >= 1)
            .groupBy("pt", "days_late")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "pt", F.col("days_late").cast("int"), "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def dictionary_misses(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Values each lookup fails to resolve, with how many rows carry them."""
    t = as_tables(tables)

    def keys(name: str, key: str, value: str | None) -> DataFrame:
        df = t.read(spark, name)
        if value is not None:
            df = df.where(F.col(value).isNotNull())
        return df.where(F.col(key).isNotNull()).select(F.col(key).alias("__k")).distinct()

    def misses(values: DataFrame, lookup: str, known: DataFrame) -> DataFrame:
        v = values.where(F.col("value").isNotNull())
        return (
            v.join(known, v["value"] == known["__k"], "left_anti")
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(lookup).alias("lookup"), "value", "rows")
        )

    def values_of(names: list[str], col: str) -> DataFrame:
        out = None
        for n in names:
            part = t.read(spark, n).select(F.col(col).alias("value"))
            out = part if out is None else out.unionByName(part)
        return out

    places = ["device_regions", "checkin_open"]
    province = misses(values_of(places, "province_zh"), "province", keys("province_names", "province_zh", "province_en"))
    city = misses(values_of(places, "city_zh"), "city", keys("city_names", "city_zh", "city_en"))
    carrier = misses(values_of(CHECKIN_TABLES, "brands"), "carrier", keys("carrier_names", "mcc_mac", "operator_en"))
    sim2 = misses(values_of(CHECKIN_TABLES, "secondOperator"), "sim2", keys("carrier_names", "mcc_mac", None))
    return province.unionByName(city).unionByName(carrier).unionByName(sim2)


def hot_identifier_report(spark: SparkSession, tables: str | Tables, min_mids: int = 50) -> DataFrame:
    """Cleaned IMEI values (other than '0') seen with at least `min_mids`
    distinct MIDs: placeholders that merge many phones into one device."""
    t = as_tables(tables)
    rows = None
    for name in CHECKIN_TABLES:
        part = t.read(spark, name).select(
            X.first_match_or_missing("imei", spec.RULES["imei"]).alias("imei"), "mid", *spec.PROJECT
        )
        rows = part if rows is None else rows.unionByName(part)
    return (
        rows.where(F.col("imei") != F.lit(X.MISSING))
        .groupBy("imei")
        .agg(
            F.countDistinct("mid").alias("distinct_mids"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.struct(*spec.PROJECT)).alias("projects"),
        )
        .where(F.col("distinct_mids") >= min_mids)
    )



def reconcile_by_project(summary: DataFrame, baseline_summary: DataFrame, start: str, end: str) -> DataFrame:
    """Per day and project: new devices by IMEI here and in the baseline
    summary, and their difference, to locate where a day's totals part.
    A project missing on one side counts 0 there."""
    in_range = (F.col("pt") >= F.lit(start)) & (F.col("pt") <= F.lit(end))
    keys = ["pt", *spec.PROJECT]
    ours = summary.where(in_range).groupBy(*keys).agg(F.sum("imei_sum").alias("new_imei"))
    base = baseline_summary.where(in_range).groupBy(*keys).agg(F.sum("imei_sum").alias("baseline_imei"))
    cond = None
    b = base.select(*[F.col(k).alias("__b_" + k) for k in keys], "baseline_imei")
    for k in keys:
        e = ours[k].eqNullSafe(b["__b_" + k])
        cond = e if cond is None else cond & e
    joined = ours.join(b, cond, "full")
    out = joined.select(
        *[F.coalesce(F.col(k), F.col("__b_" + k)).alias(k) for k in keys],
        F.coalesce("new_imei", F.lit(0)).cast("long").alias("new_imei"),
        F.coalesce("baseline_imei", F.lit(0)).cast("long").alias("baseline_imei"),
    )
    return out.withColumn("diff", F.col("new_imei") - F.col("baseline_imei"))


def mid_reset_report(new_mid: DataFrame, mid_history: DataFrame) -> DataFrame:
    """Per day and project: MIDs counted as new that are a reset variant
    (`<mid>r`) of a MID already counted for the project, earlier in history
    or on an earlier or the same day. Such keys inflate the MID count."""
    base_of = F.regexp_extract("mid", "^(.+)r$", 1)
    resets = new_mid.where(F.col("mid").endswith("r") & (F.length("mid") > 1)).select(
        "pt", *spec.PROJECT, "mid", base_of.alias("base_mid")
    )
    counted = mid_history.select(*spec.PROJECT, "mid", F.col("pt").alias("counted_pt")).unionByName(
        new_mid.select(*spec.PROJECT, "mid", F.col("pt").alias("counted_pt"))
    )
    c = counted.select(*[F.col(k).alias("__c_" + k) for k in spec.PROJECT], F.col("mid").alias("__c_mid"), "counted_pt")
    cond = (resets["base_mid"] == c["__c_mid"]) & (c["counted_pt"] <= resets["pt"])
    for k in spec.PROJECT:
        cond = cond & (resets[k] == c["__c_" + k])
    matched = resets.join(c, cond, "left_semi")
    return matched.groupBy("pt", *spec.PROJECT).agg(F.count(F.lit(1)).alias("reset_mids"))


def imei_slot_order_report(spark: SparkSession, tables: str | Tables) -> DataFrame:
    """Per check-in table and day: dual-SIM check-ins (a valid IMEI and a
    non-empty other IMEI that differ) and how many report the greater IMEI in
    slot 1, i.e. in the order the job must undo before counting."""
    t = as_tables(tables)
    out = None
    for name in CHECKIN_TABLES:
        df = t.read(spark, name)
        other = "CO4" if "CO4" in df.columns else "imei2"
        part = slot_order_counts(df, other).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def slot_order_counts(df: DataFrame, other: str) -> DataFrame:
    """Dual-SIM rows per day and those with the greater IMEI in slot 1."""
    first = X.first_match_or_missing("imei", spec.RULES["imei"])
    second = F.col(other)
    dual = (first != F.lit(X.MISSING)) & second.isNotNull() & (second != F.lit("")) & (first != second)
    rows = df.select("pt", dual.alias("dual"), (first > second).alias("swapped")).where("dual")
    counts = rows.groupBy("pt").agg(
        F.count(F.lit(1)).alias("dual_sim_rows"), F.sum(F.col("swapped").cast("long")).alias("swapped_rows")
    )
    return counts.withColumn("swapped_share", F.col("swapped_rows") / F.col("dual_sim_rows"))
