"""The activation job: daily runs, backfills, catch-up runs and recomputes.

A day's job unifies and cleans the check-ins, finds the devices first seen by
IMEI and by MID against history, counts them over the 24 dimensions and
writes five day-partitioned outputs to a `Warehouse`:

    cleaned_checkins   the cleaned check-ins
    imei_history       the day's new (project, imei, imei2) keys
    activation_detail  one row per device new by IMEI, in the detail layout
    mid_history        the day's new (project, mid) keys
    daily_summary      new devices by IMEI and MID per dimension combination

A range of days runs as one pass instead of a loop: each key's first day in
the range is found by one window over the whole range, which gives exactly
the result of running the days in order (see `operators.dedup.first_seen`).
Every write replaces only its own days, the summary is written last, and
each later step reads the written tables back, so a lost executor or a
stopped run never leaves a half-counted day behind: rerunning it replaces it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.functions import expressions as X
from firstseen.operators import dedup, metrics, schema_ops
from firstseen.plans.unify import cleaned_checkins
from firstseen.sources import schemas
from firstseen.sources.tables import Tables, as_tables, joins_keep_deals, note_days, overwrite_partitions, read_partitioned, stage
from firstseen.session import shared_work_dir

CLEANED_DDL = (
    "pt string, oem string, product string, region string, operator string, imei string, "
    "mid string, ip string, mac string, sn string, resolution string, brands string, "
    "language string, sdkversion string, imsi string, province string, provincecode string, "
    "city string, citycode string, origin_version string, release string, appversion string, "
    "platform string, devicetype string, data_version string, sim1_carrier string, "
    "secondoperator string, apntype string, networktype string, devicesinfoext string, "
    "maingid string, secondgid string, sim1_spn string, sim2_spn string, sim2_imsi string, "
    "imei2 string, esn string, gcmid string, co7 string, co8 string, co9 string, "
    "rebootsign string, selfsign string, rebootappversion string, up_time float, "
    "last_checktime float, istest_device int, is_push int, push_time string, "
    "continent_en string, continent_zh string, country_en string, country_zh string, "
    "province_en string, province_zh string, city_en string, city_zh string, "
    "country_type string, sim2_carrier string"
)
RECONCILIATION_DDL = (
    "pt string, new_total bigint, baseline_total bigint, diff bigint, diff_ratio double, "
    "within_tolerance boolean"
)
PROGRESS_DDL = "last_finished string, recorded_at timestamp"


def _detail_ddl() -> str:
    cols = []
    for part in CLEANED_DDL.split(", "):
        name, typ = part.split(" ")
        if name == "mid":
            continue
        if name in ("up_time", "last_checktime", "is_push", "istest_device"):
            typ = "string"
        cols.append(f"{spec.DETAIL_RENAMES.get(name, name)} {typ}")
    cols += [f"{n} string" for n in spec.FILLER_COLUMNS] + ["sim2_mac string"]
    return ", ".join(cols)


DETAIL_DDL = _detail_ddl()


@dataclass
class Warehouse:
    """Output tables of the job under one root folder (shared storage).

    With `history_buckets`, the two history tables are catalog tables over
    their folders, bucketed by the device key: the daily test against
    history then reads history already partitioned by key and shuffles only
    the day's candidate keys, instead of re-shuffling all history on every
    run. The table definitions are (re)created over the folders as needed,
    so the data stays in the warehouse folder whatever the catalog keeps.
    """

    root: str
    fmt: str = "parquet"
    history_buckets: int | None = None
    tables: dict = field(
        default_factory=lambda: {
            "cleaned_checkins": CLEANED_DDL,
            "imei_history": schemas.IMEI_HISTORY,
            "mid_history": schemas.MID_HISTORY,
            "activation_detail": DETAIL_DDL,
            "daily_summary": schemas.DAILY_SUMMARY,
            "reconciliation": RECONCILIATION_DDL,
        }
    )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _bucketed(self, name: str) -> bool:
        return bool(self.history_buckets) and name in HISTORY_KEYS

    def table_name(self, name: str) -> str:
        """Catalog name of a bucketed history table of this warehouse."""
        digest = hashlib.sha1(self.root.encode()).hexdigest()[:12]
        return f"firstseen_{digest}_{name}"

    def _ensure_table(self, spark: SparkSession, name: str) -> str:
        """Define the bucketed table over its folder if the catalog lacks it,
        and register the day partitions already in the folder."""
        table = self.table_name(name)
        if not spark.catalog.tableExists(table):
            keys = ", ".join(HISTORY_KEYS[name])
            spark.sql(
                f"CREATE TABLE {table} ({self.tables[name]}) USING {self.fmt} PARTITIONED BY (pt) "
                f"CLUSTERED BY ({keys}) INTO {self.history_buckets} BUCKETS LOCATION '{self.path(name)}'"
            )
            try:
                spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            except Exception as exc:
                if "does not exist" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
                    raise
        return table

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if self._bucketed(name):
            return spark.table(self._ensure_table(spark, name))
        return read_partitioned(spark, self.path(name), self.tables[name], self.fmt)

    def write_days(self, df: DataFrame, name: str, days: Sequence[str]) -> None:
        if not self._bucketed(name):
            overwrite_partitions(df, self.path(name), days, self.fmt)
            return
        spark = df.sparkSession
        table = self._ensure_table(spark, name)
        days = sorted(set(days))
        cols = [c.split(" ")[0] for c in self.tables[name].split(", ")]
        data_cols = [c for c in cols if c != "pt"]
        rows, written = note_days(df.where(F.col("pt").isin(days)).select(*cols))
        # Table inserts take the overwrite mode from the session, not from
        # write options: switch to dynamic (replace only the days written)
        # for this insert and restore the caller's setting.
        mode_key = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(mode_key, None)
        spark.conf.set(mode_key, "dynamic")
        try:
            rows.write.insertInto(table, overwrite=True)
        finally:
            if previous is None:
                spark.conf.unset(mode_key)
            else:
                spark.conf.set(mode_key, previous)
        # Days that got no rows are cleared afterwards, so a failed insert
        # leaves the table as it was.
        stale = sorted(set(days) - set(written.get["days"]))
        present = spark.table(table).where(F.col("pt").isin(stale)).select("pt").distinct().collect()
        if present:
            view = f"{table}_empty"
            spark.createDataFrame([], df.select(*data_cols).schema).createOrReplaceTempView(view)
            for r in present:
                spark.sql(
                    f"INSERT OVERWRITE TABLE {table} PARTITION (pt = '{r['pt']}') "
                    f"SELECT {', '.join(data_cols)} FROM {view}"
                )


HISTORY_KEYS = {"imei_history": spec.IMEI_KEY, "mid_history": spec.MID_KEY}


def new_warehouse(spark: SparkSession, name: str = "warehouse", history_buckets: int | None = None) -> Warehouse:
    """A fresh warehouse in the cluster's shared work folder."""
    return Warehouse(f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}", history_buckets=history_buckets)


def days_between(start: str, end: str) -> list[str]:
    """Every day of an inclusive range, as `yyyy-MM-dd` text."""
    d0, d1 = date.fromisoformat(start), date.fromisoformat(end)
    if d1 < d0:
        return []
    return [(d0 + timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]


def _history(
    spark: SparkSession, warehouse: Warehouse, seed: Tables | None, name: str, before: str
) -> DataFrame | list[DataFrame]:
    """Keys seen before `before`: the warehouse's own history and the seed
    history table (if any). Only key columns are read. If the warehouse's own table
    is bucketed, they stay apart, since a union would lose its buckets."""
    keys = spec.IMEI_KEY if name == "imei_history" else spec.MID_KEY
    own = warehouse.read(spark, name).where(F.col("pt") < F.lit(before)).select(*keys)
    histories = [own]
    if seed is not None:
        histories.append(seed.read(spark, name).where(F.col("pt") < F.lit(before)).select(*keys))
    return histories if warehouse.history_buckets else reduce(DataFrame.unionByName, histories)


def run_days(
    spark: SparkSession,
    tables: str | Tables,
    warehouse: Warehouse,
    start: str,
    end: str | None = None,
    seed_history: str | Tables | None = None,
    check_feeds: bool = True,
) -> DataFrame:
    """Compute and write activations for every day of `start..end`.

    History is the seed history tables (read-only, e.g. a system's keys from
    before this warehouse existed) plus the warehouse's own history, both
    strictly before `start`. Outputs of every day of the range are replaced,
    and days that end up empty are cleared. Returns the range's summary rows
    as written.
    """
    end = end or start
    days = days_between(start, end)
    t = as_tables(tables)
    seed = as_tables(seed_history) if seed_history is not None else None

    # One shuffle serves the region join and the write by day. A day has enough parts
    # to keep all tasks busy, and at most as many files.
    parts = -(-2 * int(spark.conf.get("spark.sql.shuffle.partitions")) // len(days)) if len(days) > 1 else None
    with joins_keep_deals(spark):
        rows = cleaned_checkins(spark, t, start, end, check_feeds, whole_rows=True, parts=parts)
        overwrite_partitions(rows, warehouse.path("cleaned_checkins"), days, warehouse.fmt, dealt=True)
    cleaned = warehouse.read(spark, "cleaned_checkins").where(F.col("pt").isin(days))

    details = [c for c in cleaned.columns if c != "mid"]
    new_imei = dedup.first_seen_by_imei(cleaned, _history(spark, warehouse, seed, "imei_history", start), details)
    warehouse.write_days(schema_ops.activation_detail_layout(new_imei), "activation_detail", days)
    detail = warehouse.read(spark, "activation_detail").where(F.col("pt").isin(days))
    warehouse.write_days(detail.select(*spec.PROJECT, "imei", "imei2", "pt"), "imei_history", days)

    renamed_dims = [F.col(c).alias(spec.SUMMARY_RENAMES.get(c, c)) for c in spec.DIMENSIONS]
    counted = ["pt", "mid", *spec.DIMENSIONS]
    new_mid = dedup.first_seen_by_mid(cleaned, _history(spark, warehouse, seed, "mid_history", start), counted)
    new_mid = stage(new_mid.select("pt", "mid", *renamed_dims), "new-mid")
    warehouse.write_days(new_mid.select(*spec.PROJECT, "mid", "pt"), "mid_history", days)

    counts = metrics.count_new_devices(detail, new_mid, spec.SUMMARY_DIMENSIONS)
    warehouse.write_days(schema_ops.summary_layout(counts), "daily_summary", days)
    return warehouse.read(spark, "daily_summary").where(F.col("pt").isin(days))


def daily_activations(
    spark: SparkSession,
    tables: str | Tables,
    warehouse: Warehouse,
    day: str,
    seed_history: str | Tables | None = None,
) -> DataFrame:
    """One day's activation job (see `run_days`)."""
    return run_days(spark, tables, warehouse, day, day, seed_history)


def reconcile_days(
    spark: SparkSession,
    tables: str | Tables,
    warehouse: Warehouse,
    start: str,
    end: str,
    tolerance: int = spec.RECONCILE_TOLERANCE,
) -> DataFrame:
    """Compare the warehouse's daily totals with the baseline summary and
    store the comparison as the reconciliation table."""
    t = as_tables(tables)
    rec = metrics.reconcile_totals(
        warehouse.read(spark, "daily_summary"), t.read(spark, "baseline_summary"), start, end, tolerance
    )
    days = days_between(start, end)
    warehouse.write_days(rec, "reconciliation", days)
    return warehouse.read(spark, "reconciliation").where(F.col("pt").isin(days))


def read_progress(spark: SparkSession, warehouse: Warehouse) -> str | None:
    """The last finished day recorded in the warehouse, or None."""
    rows = read_partitioned(spark, warehouse.path("progress"), PROGRESS_DDL, warehouse.fmt).collect()
    return max((r["last_finished"] for r in rows), default=None)


def record_progress(spark: SparkSession, warehouse: Warehouse, day: str) -> None:
    """Record `day` as the last finished day (a one-row table, replaced)."""
    spark.createDataFrame([(day,)], "last_finished string").withColumn(
        "recorded_at", F.current_timestamp()
    ).write.format(warehouse.fmt).mode("overwrite").save(warehouse.path("progress"))


def check_day(text: str | None) -> str:
    """Validate a `yyyy-MM-dd` day argument."""
    if not text:
        raise ValueError("a target day yyyy-MM-dd is required")
    try:
        parsed = date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"malformed day {text!r}; expected yyyy-MM-dd") from exc
    if parsed.isoformat() != text:
        raise ValueError(f"malformed day {text!r}; expected yyyy-MM-dd")
    return text


def run_to_date(
    spark: SparkSession,
    tables: str | Tables,
    warehouse: Warehouse,
    target: str,
    seed_history: str | Tables | None = None,
    first_day: str | None = None,
    days_per_pass: int = 1,
) -> DataFrame:
    """Catch the warehouse up to `target`: every day after the last finished
    one is computed in order, then reconciled, and only then recorded as
    finished. A stopped run resumes after the recorded day; a half-written
    day is recomputed and its outputs replaced. With no record yet, the run
    starts at `first_day`. Returns the summary rows of the days computed.

    After a long outage, `days_per_pass > 1` computes up to that many
    consecutive days in one pass (same results, see `run_days`); the record
    then advances once per pass.
    """
    target = check_day(target)
    finished = read_progress(spark, warehouse)
    if finished is None:
        if first_day is None:
            raise ValueError("no finished day is recorded; pass first_day to start the warehouse")
        start = check_day(first_day)
    else:
        start = (date.fromisoformat(finished) + timedelta(days=1)).isoformat()
    todo = days_between(start, target)
    step = max(1, days_per_pass)
    for i in range(0, len(todo), step):
        chunk = todo[i : i + step]
        run_days(spark, tables, warehouse, chunk[0], chunk[-1], seed_history)
        reconcile_days(spark, tables, warehouse, chunk[0], chunk[-1])
        record_progress(spark, warehouse, chunk[-1])
    if not todo:
        return warehouse.read(spark, "daily_summary").limit(0)
    return warehouse.read(spark, "daily_summary").where(F.col("pt").isin(todo))


def recompute_from_day(
    spark: SparkSession,
    tables: str | Tables,
    warehouse: Warehouse,
    day: str,
    end: str,
    seed_history: str | Tables | None = None,
) -> DataFrame:
    """Recompute `day..end`, and any later finished day, after the feeds of
    `day` were corrected.

    First sightings ripple forward, so every later day is recomputed too, in
    one pass with history strictly before `day`; history of the recomputed
    days is replaced, never appended, and earlier days are untouched. The
    progress record goes back to the day before `day` first and advances only
    after the days are reconciled, so `run_to_date` completes a stopped
    recompute."""
    day, end = check_day(day), check_day(end)
    finished = read_progress(spark, warehouse)
    if finished is not None:
        end = max(end, finished)
        before = (date.fromisoformat(day) - timedelta(days=1)).isoformat()
        record_progress(spark, warehouse, min(before, finished))
    summary = run_days(spark, tables, warehouse, day, end, seed_history)
    reconcile_days(spark, tables, warehouse, day, end)
    if finished is not None:
        record_progress(spark, warehouse, end)
    return summary


LAST_SEEN_COLUMNS = [c for c in spec.FILLER_COLUMNS if c.startswith("last_")]
# The detail table has no column for the SIM's number.
WITHOUT_SOURCE = ["last_sim"]


def last_seen_values(cleaned: DataFrame) -> DataFrame:
    """Per IMEI key without a null part: `seen`, a JSON array of the last_ columns as
    its latest check-in fills them (the greatest check time; no time counts as earliest)."""
    ordered = dedup.order_id_pair(cleaned).where(~X.any_null(spec.IMEI_KEY))
    latest = F.struct(F.col("last_checktime").alias("time"), dedup.row_fingerprint(ordered).alias("tie"))
    rows = schema_ops.activation_detail_layout(ordered.withColumn("latest", latest))
    source = {c: c.removeprefix("last_") for c in LAST_SEEN_COLUMNS} | {"last_time": "last_checktime"}
    values = [F.lit("0").alias(c) if c in WITHOUT_SOURCE else F.col(source[c]).alias(c) for c in LAST_SEEN_COLUMNS]
    return rows.groupBy(*spec.IMEI_KEY).agg(F.max_by(F.to_json(F.array(*values)), "latest").alias("seen"))


def fill_last_seen(spark: SparkSession, warehouse: Warehouse, start: str, end: str) -> DataFrame:
    """Fill the last_ columns of the range's stored activation details from each
    device's latest check-in of the range, and return the details as stored.

    Only these columns change, and only in rows whose key has no null part. The
    filled rows are complete before they replace the stored days, and filling
    again gives the same, so a stopped run is mended by running it again."""
    days = days_between(start, end)
    in_range = F.col("pt").isin(days)
    latest = last_seen_values(warehouse.read(spark, "cleaned_checkins").where(in_range))
    detail = warehouse.read(spark, "activation_detail").where(in_range)
    joined = schema_ops.with_packed_text(detail, [*spec.IMEI_KEY, "pt"], lambda rows: rows.join(latest, spec.IMEI_KEY, "left"))
    seen = {c: F.col("seen")[i] for i, c in enumerate(LAST_SEEN_COLUMNS)}
    filled = joined.withColumn("seen", F.from_json("seen", "array<string>")).select(
        *[F.when(F.col("seen").isNull(), F.col(c)).otherwise(seen[c]).alias(c) if c in seen else F.col(c) for c in detail.columns]
    )
    warehouse.write_days(filled, "activation_detail", days)
    return warehouse.read(spark, "activation_detail").where(in_range)
