"""Column naming, typing and layout operators.

All are projections: Catalyst collapses consecutive ones into a single
`Project`, so chaining them costs nothing at run time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstseen import spec
from firstseen.functions import expressions as X


def rename_present(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns in place; names the frame lacks are ignored."""
    present = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_present(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns by exact name; names the frame lacks are ignored."""
    present = [c for c in names if c in df.columns]
    return df.drop(*present) if present else df


def decode_device_columns(df: DataFrame, renames: Mapping[str, str] = spec.DECODE_RENAMES) -> DataFrame:
    """Give a feed's spare-slot columns their real names and drop its row id."""
    return rename_present(drop_present(df, ["id"]), renames)


def align_feed_generation(df: DataFrame, renames: Mapping[str, str] = spec.GENERATION_ALIGN_RENAMES) -> DataFrame:
    """Map an older feed's spare columns onto the names the newest generation
    carries natively."""
    return rename_present(df, renames)


def lowercase_columns(df: DataFrame, names: Sequence[str] = spec.MIXED_CASE_COLUMNS) -> DataFrame:
    """Lower-case the listed column names; two names becoming equal is an error."""
    wanted = set(names)
    new_names = [c.lower() if c in wanted else c for c in df.columns]
    seen: set[str] = set()
    for n in new_names:
        key = n.lower()
        if key in seen:
            raise ValueError(f"lower-casing column names would merge two columns named {n!r}")
        seen.add(key)
    return df.toDF(*new_names)


def coerce_types(df: DataFrame, types: Mapping[str, str] = spec.COERCED_TYPES) -> DataFrame:
    """Cast columns whose raw type differs by feed to one type each.

    Text that is not a number gives null instead of failing the job."""
    casts = {c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns}
    return df.withColumns(casts) if casts else df


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _aligned(col_name: str, own: T.DataType, other: T.DataType):
    """Expression casting `col_name` of type `own` to the common type with `other`."""
    c = F.col(col_name)
    if own == other:
        return c
    if isinstance(own, _NUMERIC) and isinstance(other, _NUMERIC):
        integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
        if isinstance(own, integral) and isinstance(other, integral):
            return c.cast("long")
        return c.cast("double")
    if isinstance(own, T.TimestampNTZType):
        return X.timestamp_to_text(c)
    if isinstance(own, T.TimestampType):
        return X.timestamp_to_text(c, zoned=True)
    return c.cast("string")


def union_common_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Stack two frames keeping every row but only the columns both have.

    Names match regardless of case; the left frame's names and order are kept.
    Where the two types differ, both sides are cast first to a common type
    (wider number, else text; timestamps as `yyyy-MM-dd HH:mm:ss`).
    """
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    right_by_lower = {c.lower(): c for c in rtypes}
    common = [c for c in ltypes if c.lower() in right_by_lower]
    lsel, rsel = [], []
    for c in common:
        rc = right_by_lower[c.lower()]
        if ltypes[c] == rtypes[rc]:
            lsel.append(c)
            rsel.append(c if rc == c else F.col(rc).alias(c))
        else:
            lsel.append(_aligned(c, ltypes[c], rtypes[rc]).alias(c))
            rsel.append(_aligned(rc, rtypes[rc], ltypes[c]).alias(c))
    return left.select(*lsel).unionByName(right.select(*rsel))


def union_all_common(frames: Sequence[DataFrame]) -> DataFrame:
    """`union_common_columns` over several frames, left to right."""
    out = frames[0]
    for f in frames[1:]:
        out = union_common_columns(out, f)
    return out


PACKED = "__packed_text"
# JSON holds no bare control character, so one can stand for the marks between texts.
BETWEEN, SHORTER = '","', "\x1f"


def with_packed_text(df: DataFrame, apart: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`step` applied to `df` while its text columns, but those `apart`, form one column.

    A shuffled row takes room for each of its columns, so wide rows of short texts
    move in about half the bytes this way. `step` may drop rows and add columns; it
    sees only the columns `apart` and those that hold no text. All packed columns
    are read, whatever the caller uses, so this is for whole rows."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in apart]
    if len(text) < 2:
        return step(df)
    others = [c for c in df.columns if c not in text]
    done = step(df.select(*others, F.replace(F.to_json(F.array(*text)), F.lit(BETWEEN), F.lit(SHORTER)).alias(PACKED)))
    added = [c for c in done.columns if c not in others and c != PACKED]
    values = {c: F.col(PACKED)[i].alias(c) for i, c in enumerate(text)}
    unpacked = done.withColumn(PACKED, F.from_json(F.replace(PACKED, F.lit(SHORTER), F.lit(BETWEEN)), "array<string>"))
    return unpacked.select(*[values.get(c, c) for c in df.columns if c in text or c in done.columns], *added)


PART = "__part_of_day"


def deal_by_day(df: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """Shuffle rows so that each of `parts` parts of a day lies in one task. `keys`
    decide the part, which a further column names."""
    return df.withColumn(PART, F.pmod(F.hash(*keys), F.lit(parts))).repartition("pt", PART)


def pad_constant_columns(df: DataFrame, names: Sequence[str] = spec.FILLER_COLUMNS, value: str = "0") -> DataFrame:
    """Add constant filler columns a target layout requires."""
    return df.withColumns({n: F.lit(value) for n in names})


def project_history_keys(first_seen: DataFrame, kind: str = "imei") -> DataFrame:
    """Narrow newly seen devices to the project and id columns history keeps."""
    ids = ["imei", "imei2"] if kind == "imei" else ["mid"]
    return first_seen.select(*spec.PROJECT, *ids, "pt")


def summary_layout(counts: DataFrame, renames: Mapping[str, str] = spec.SUMMARY_RENAMES) -> DataFrame:
    """Rename count dimensions to the summary table's names and add the project
    code. `counts` holds `pt`, the dimensions, `imei_sum` and `mid_sum`."""
    dims = [c for c in counts.columns if c not in ("pt", "imei_sum", "mid_sum")]
    return counts.select(
        "pt",
        *[F.col(c).alias(renames.get(c, c)) for c in dims],
        "imei_sum",
        "mid_sum",
        X.project_code().alias("project_code"),
    )


def activation_detail_layout(first_seen: DataFrame) -> DataFrame:
    """Layout of the activation-detail table: one row per newly seen device.

    Drops `mid`, renames columns to the detail table's names, copies the SIM-2
    network code to `sim2_mac`, writes `up_time` as text, the check time as UTC
    date-time text and the flags as TRUE/FALSE, and adds the constant fillers.
    """
    converted = {
        "up_time": F.col("up_time").cast("string"),
        "last_checktime": X.epoch_seconds_to_text("last_checktime"),
        "is_push": X.flag_label("is_push"),
        "istest_device": X.flag_label("istest_device"),
    }
    cols = []
    for c in first_seen.columns:
        if c == "mid":
            continue
        name = spec.DETAIL_RENAMES.get(c, c)
        if c in converted:
            cols.append(converted[c].alias(name))
        else:
            cols.append(c if name == c else F.col(c).alias(name))
    fillers = [F.lit("0").alias(n) for n in spec.FILLER_COLUMNS]
    return first_seen.select(*cols, *fillers, F.col("secondoperator").alias("sim2_mac"))
