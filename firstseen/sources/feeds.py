"""Daily feeds: device check-ins of each generation, region feeds and lookups.

A feed is named as it is delivered (`v4device`, `v5region`, ...). In the
table layout, several feeds of a generation share one table whose `feed`
column names the file a row came in; a feed with its own table has no
`feed` column. `FEED_TABLES` maps each feed to where it lives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.functions import expressions as X
from firstseen.operators import schema_ops
from firstseen.operators.dedup import dedup_by_key, row_fingerprint
from firstseen.sources.tables import Tables, as_tables, day_filter

# feed name -> (table, value of its `feed` column, or None for a table of its own)
FEED_TABLES = {
    "v3device": ("checkin_legacy", "v3device"),
    "v4device": ("checkin_legacy", "v4device"),
    "oldv4device": ("checkin_legacy", "oldv4device"),
    "v4deviceInfo_pad": ("checkin_legacy", "v4deviceInfo_pad"),
    "v4deviceInfoother": ("checkin_legacy", "v4deviceInfoother"),
    "v5device": ("checkin_v5", None),
    "v4deviceopen": ("checkin_open", None),
    "v3region": ("device_regions", "v3region"),
    "v4region": ("device_regions", "v4region"),
    "v5region": ("device_regions", "v5region"),
}


class MissingFeedsError(RuntimeError):
    """Raised when none of a list of feeds was delivered for a day."""


def _table_of(feeds: Sequence[str]) -> tuple[str, list[str | None]]:
    tables = {FEED_TABLES.get(f, ("checkin_legacy", f))[0] for f in feeds}
    if len(tables) != 1:
        raise ValueError(f"feeds {list(feeds)} live in different tables: {sorted(tables)}")
    return tables.pop(), [FEED_TABLES.get(f, ("checkin_legacy", f))[1] for f in feeds]


def scan_daily_feed(
    spark: SparkSession, tables: str | Tables, feed: str, start: str, end: str | None = None
) -> DataFrame:
    """Read one named feed for one day (or a day range) with its declared
    schema; every stored row is kept, repeated deliveries included."""
    t = as_tables(tables)
    table, value = _table_of([feed])
    df = t.read(spark, table).where(day_filter(start, end))
    return df if value[0] is None else df.where(F.col("feed") == F.lit(value[0]))


def scan_optional_feeds(
    spark: SparkSession,
    tables: str | Tables,
    feeds: Sequence[str],
    start: str,
    end: str | None = None,
    check: bool = True,
) -> DataFrame:
    """Read a list of feeds, skipping feeds absent that day.

    Fails with `MissingFeedsError` when a day has none of the listed feeds, so
    a one-feed list makes that feed mandatory. The check reads only the day
    and feed columns and returns at most one row per day and feed.
    """
    t = as_tables(tables)
    table, values = _table_of(feeds)
    df = t.read(spark, table).where(day_filter(start, end))
    if None not in values:
        df = df.where(F.col("feed").isin(values))
    if check:
        require_days(df, start, end, f"none of the feeds {list(feeds)} was delivered")
    return df


def require_feeds(
    spark: SparkSession,
    tables: str | Tables,
    groups: Sequence[Sequence[str]],
    start: str,
    end: str | None = None,
) -> None:
    """Fail with `MissingFeedsError` unless, on every day of the range, each
    group of feeds has at least one feed delivered. One query answers all
    groups: it reads only the day and feed columns and returns at most one
    row per day and feed."""
    from firstseen.operators.metrics import day_range

    t = as_tables(tables)
    end = end or start
    wanted = [f for g in groups for f in g]
    by_table: dict[str, list[tuple[str, str | None]]] = {}
    for f in wanted:
        table, value = FEED_TABLES.get(f, ("checkin_legacy", f))
        by_table.setdefault(table, []).append((f, value))
    present = None
    for table, pairs in by_table.items():
        df = t.read(spark, table).where(day_filter(start, end))
        if any(v is None for _, v in pairs):
            part = df.select("pt", F.lit(pairs[0][0]).alias("feed")).distinct()
        else:
            names = {v: f for f, v in pairs}
            part = df.where(F.col("feed").isin(list(names))).select("pt", "feed").distinct()
        present = part if present is None else present.unionByName(part)
    days = day_range(spark, start, end)
    seen: dict[str, set[str]] = {}
    for r in present.collect():
        seen.setdefault(r["pt"], set()).add(r["feed"])
    for r in days.collect():
        got = seen.get(r["pt"], set())
        for g in groups:
            if not got.intersection(g):
                raise MissingFeedsError(f"none of the feeds {list(g)} was delivered on {r['pt']}")


def require_days(df: DataFrame, start: str, end: str | None, message: str) -> None:
    """Fail unless every day of the range has rows in `df`."""
    from firstseen.operators.metrics import day_range

    end = end or start
    spark = df.sparkSession
    missing = day_range(spark, start, end).join(df.select("pt").distinct(), "pt", "left_anti").collect()
    if missing:
        days = ", ".join(sorted(r["pt"] for r in missing))
        raise MissingFeedsError(f"{message} on {days}")


def load_device_feeds(
    spark: SparkSession,
    tables: str | Tables,
    feeds: Sequence[str],
    start: str,
    end: str | None = None,
    check: bool = True,
) -> DataFrame:
    """One generation's device feeds of a day as one table: the present feeds
    unioned on their shared columns, `feed` and `id` dropped, spare slots
    decoded and the drifting columns coerced to one type each."""
    raw = scan_optional_feeds(spark, tables, feeds, start, end, check)
    decoded = schema_ops.decode_device_columns(schema_ops.drop_present(raw, ["feed"]))
    return schema_ops.coerce_types(decoded)


def load_region_feed(
    spark: SparkSession, tables: str | Tables, feed: str, start: str, end: str | None = None
) -> DataFrame:
    """One generation's geography feed: `ctiy_en` read as `city_en`, unused
    columns dropped, one whole row per (day, imei, ip, mid), nulls equal."""
    df = scan_daily_feed(spark, tables, feed, start, end)
    df = schema_ops.drop_present(df.withColumnRenamed("ctiy_en", "city_en"), spec.REGION_DISCARDED)
    return dedup_by_key(df, ["pt", "imei", "ip", "mid"])


def load_region_feeds(
    spark: SparkSession, tables: str | Tables, feed_column: str, start: str, end: str | None = None, parts: int | None = None
) -> DataFrame:
    """All generations' geography as `load_region_feed` gives each, in one scan;
    `feed_column` names the feed a row came in and is part of its key. With `parts`,
    rows are dealt by day (see `schema_ops.deal_by_day`)."""
    df = as_tables(tables).read(spark, "device_regions").where(day_filter(start, end))
    df = df.where(F.col("feed").isin(list(spec.REGION_FEED.values())))
    df = df.withColumnsRenamed({"ctiy_en": "city_en", "feed": feed_column})
    df = schema_ops.drop_present(df, spec.REGION_DISCARDED)
    keys = ["pt", feed_column, "imei", "ip", "mid"]
    if parts is None:
        return dedup_by_key(df, keys)
    same_row = [row_fingerprint(df)]
    dealt = schema_ops.with_packed_text(df, keys, lambda rows: schema_ops.deal_by_day(rows, spec.REGION_KEYS, parts))
    return dedup_by_key(dealt, [*keys, schema_ops.PART], same_row)


def load_open_feed(spark: SparkSession, tables: str | Tables, start: str, end: str | None = None) -> DataFrame:
    """Third-party check-ins, which carry their geography, in the layout the
    other feeds reach after decoding: `plat` is `sim1_carrier`, `ctiy_en` is
    `city_en`, the reboot slots are named and `push_time` is UTC text."""
    df = scan_daily_feed(spark, tables, "v4deviceopen", start, end)
    df = schema_ops.drop_present(df, spec.OPEN_DISCARDED)
    df = schema_ops.rename_present(df, {"plat": "sim1_carrier", "ctiy_en": "city_en"})
    df = schema_ops.align_feed_generation(df)
    push_type = df.schema["push_time"].dataType.typeName()
    if push_type == "timestamp_ntz":
        df = df.withColumn("push_time", X.timestamp_to_text("push_time"))
    elif push_type == "timestamp":
        df = df.withColumn("push_time", X.timestamp_to_text("push_time", zoned=True))
    else:
        df = df.withColumn("push_time", F.col("push_time").cast("string"))
    return df


def read_lookup(spark: SparkSession, tables: str | Tables, name: str) -> DataFrame:
    """A lookup table as stored (two columns, key then value)."""
    return as_tables(tables).read(spark, name)
