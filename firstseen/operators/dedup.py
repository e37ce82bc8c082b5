"""Set operations, deduplication and first-seen detection.

Hot keys are expected: an invalid IMEI cleans to "0" and a placeholder IMEI is
shared by many phones, so one key of one project may hold a large share of a
day. Deduplication is therefore a `row_number() == 1` window, which Spark
plans as a partial `WindowGroupLimit` before the shuffle: each map task
forwards at most one row per key, and a hot key never reaches its reducer as
more than one row per map task. Keys of history take part in that window as
the earliest rows, so history passes neither the driver nor a join of its own;
only histories given apart (bucketed tables) are matched by left anti joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.functions import expressions as X
from firstseen.operators import schema_ops
from firstseen.operators.joins import equal_on, prefixed


def row_fingerprint(df: DataFrame) -> Column:
    """A 64-bit hash of the whole row, used as a repeatable tie-break: the
    same input keeps the same row whatever its partitioning."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one whole row per key, nulls in the key comparing equal.

    The surviving row is the first by `order_by`, then by a fingerprint of the
    row, so reruns keep the same row.
    """
    return _first_by_key(df, keys, [*(order_by or []), row_fingerprint(df)])


def _first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of `a` that do not occur in `b`; nulls compare equal.
    Columns of `b` are matched to `a` by name."""
    return a.subtract(b.select(*a.columns))


def exclude_history(df: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows whose key equals, column by column, the key of a history
    row. A key with a null part never matches, so such rows are kept. The
    result keeps `df`'s columns and order.

    History grows without bound, so it is never broadcast by hint; only its
    key columns are read, and rows with a null key part are dropped at the
    scan since they cannot match.
    """
    h = history.select(*keys).where(~X.any_null(list(keys)))
    h = prefixed(h, "__h_")
    return df.join(h, equal_on(df, h, list(keys), "__h_"), "left_anti")


def order_id_pair(df: DataFrame, a: str = "imei", b: str = "imei2") -> DataFrame:
    """Order a device's two ids so `a` holds the lesser and `b` the greater,
    compared as text by code point; a null side is skipped, so a device with
    one id gets it in both."""
    return df.withColumns({a: X.lesser_id(a, b), b: X.greater_id(a, b)})


def _own_day(keys: Sequence[str]) -> Column:
    """The day of a row whose key has a null part, else null. Grouping by it
    beside the key keeps such a key apart on every day it appears."""
    return F.when(X.any_null(list(keys)), F.col("pt"))


def _exclude_all(df: DataFrame, histories: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    for part in histories:
        df = exclude_history(df, part, keys)
    return df


def _with_known(rows: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`rows` and the keys of history, which `__known` marks. Keys with a null part
    are left out, since they never match."""
    known = history.select(*keys).where(~X.any_null(list(keys))).withColumn("__known", F.lit(True))
    return rows.withColumn("__known", F.lit(False)).unionByName(known, allowMissingColumns=True)


def first_seen(
    rows: DataFrame,
    history: DataFrame | Sequence[DataFrame],
    keys: Sequence[str],
    order_by: Sequence[Column] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows whose key was never seen before, one per key, over one or more days.

    `rows` carry a day column `pt`; `history` holds keys seen before the first
    of those days, in one table or a list (those of a list are matched one after
    the other, so a bucketed one keeps its layout). A key without nulls is new on
    the first day it appears unless history holds it; a key with a null part
    can never match history or an earlier day, so it is new on every day it
    appears (one row per day). This equals running the day-by-day job in date
    order, each day's history including the keys found new on earlier days.

    With `columns`, only these are returned, and their texts are shuffled as one
    column (see `schema_ops.with_packed_text`), which suits callers that use them all.
    """
    order = [F.col("pt"), *(order_by or [])]
    rows = rows.withColumn("__own_day", _own_day(keys))
    if not isinstance(history, DataFrame):
        new = _exclude_all(dedup_by_key(rows, [*keys, "__own_day"], order).drop("__own_day"), history, keys)
        return new if columns is None else new.select(*columns)
    rows = rows.withColumn("__tie", row_fingerprint(rows))
    order = [F.col("__known").desc(), *order, F.col("__tie")]

    def search(candidates: DataFrame) -> DataFrame:
        earliest = _first_by_key(_with_known(candidates, history, keys), [*keys, "__own_day"], order)
        return earliest.where(~F.col("__known")).drop("__own_day", "__known", "__tie")

    if columns is None or order_by:
        return search(rows) if columns is None else search(rows).select(*columns)
    own = list(dict.fromkeys([*keys, "pt", "__own_day", "__tie"]))
    rows = rows.select(*own, *[c for c in columns if c not in own])
    return schema_ops.with_packed_text(rows, own, search).select(*columns)


def first_seen_keys(rows: DataFrame, history: DataFrame | Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """The keys and days (`pt`) of `first_seen`, for callers that need no other
    column: an aggregation that reads only the key columns and the day."""
    rows = rows.select(*keys, "pt", _own_day(keys).alias("__own_day"))
    if isinstance(history, DataFrame):
        earliest = _with_known(rows, history, keys).groupBy(*keys, "__own_day").agg(F.min("pt").alias("pt"), F.max("__known").alias("__known"))
        return earliest.where(~F.col("__known")).drop("__own_day", "__known")
    return _exclude_all(rows.groupBy(*keys, "__own_day").agg(F.min("pt").alias("pt")).drop("__own_day"), history, keys)


def first_seen_by_imei(cleaned: DataFrame, imei_history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned check-ins whose project and greater IMEI were never seen before.

    The IMEI pair is ordered first, so a device reporting its two IMEIs in
    either slot order is one device. History's lesser IMEI is ignored."""
    return first_seen(order_id_pair(cleaned), imei_history, spec.IMEI_KEY, columns=columns)


def first_seen_by_mid(cleaned: DataFrame, mid_history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned check-ins whose project and MID were never seen before."""
    return first_seen(cleaned, mid_history, spec.MID_KEY, columns=columns)
