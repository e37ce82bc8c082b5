"""Column expressions of the cleansing rules.

Every function returns a native Spark `Column`, so the rules run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstseen import spec

MISSING = "0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match_or_missing(c: str | Column, pattern: str) -> Column:
    """The first match of a Java regular expression, or "0" when the value is
    null or does not match."""
    return F.coalesce(F.regexp_substr(_col(c), F.lit(pattern)), F.lit(MISSING))


def carrier_code(
    c: str | Column,
    names: Mapping[str, str] = spec.CARRIER_NAME_CODES,
    max_digits: int = spec.NETWORK_CODE_MAX_DIGITS,
    code_length: int = spec.NETWORK_CODE_LENGTH,
) -> Column:
    """Network code of the SIM-1 network field, before its validation rule.

    Null gives "0"; the leftmost known carrier name gives that carrier's code;
    otherwise a run of only digits longer than `max_digits` is an IMSI and its
    first `code_length` digits are kept; anything else is returned unchanged.
    """
    value = _col(c)
    alternation = "|".join(names)
    code_of = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in names.items()))
    name_hit = F.regexp_substr(value, F.lit(alternation))
    digits = F.regexp_substr(value, F.lit("^[0-9]+$"))
    return (
        F.when(value.isNull(), F.lit(MISSING))
        .when(name_hit.isNotNull(), F.element_at(code_of, name_hit))
        .when(F.length(digits) > max_digits, F.substring(digits, 1, code_length))
        .otherwise(value)
    )


def normalized_carrier(c: str | Column) -> Column:
    """Carrier code followed by the network-field validation rule."""
    return first_match_or_missing(carrier_code(c), spec.BRANDS_PATTERN)


def lesser_id(a: str | Column, b: str | Column) -> Column:
    """Lesser of two ids compared as text by code point; a null side is skipped."""
    return F.least(_col(a), _col(b))


def greater_id(a: str | Column, b: str | Column) -> Column:
    """Greater of two ids compared as text by code point; a null side is skipped."""
    return F.greatest(_col(a), _col(b))


def project_code(cols: Sequence[str] = spec.PROJECT) -> Column:
    """The project columns joined by "_", a null part written as `null`."""
    return F.array_join(F.array(*[F.col(c) for c in cols]), "_", "null")


def as_float32(c: str | Column) -> Column:
    """Nearest 32-bit float; text that is not a number gives null."""
    return _col(c).try_cast("float")


def epoch_seconds_to_text(c: str | Column) -> Column:
    """Epoch seconds as `yyyy-MM-dd HH:mm:ss` in UTC, independent of the
    session time zone. Fractions of a second are cut; null stays null."""
    secs = F.floor(_col(c)).cast("long")
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    sod = F.pmod(secs, F.lit(86400))
    text = F.format_string(
        "%s %02d:%02d:%02d",
        day.cast("string"),
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )
    return F.when(secs.isNotNull(), text)


def epoch_seconds_to_date(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    secs = F.floor(_col(c)).cast("long")
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def timestamp_to_text(c: str | Column, zoned: bool = False) -> Column:
    """A timestamp as `yyyy-MM-dd HH:mm:ss` text in UTC.

    A wall-clock (`timestamp_ntz`) value is written as it is; an instant
    (`zoned=True`, Spark's `timestamp`) is written in UTC whatever the session
    time zone."""
    if zoned:
        return epoch_seconds_to_text(F.unix_seconds(_col(c)))
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def flag_label(c: str | Column) -> Column:
    """0 gives "FALSE"; any other value, null included, gives "TRUE"."""
    return F.when(_col(c) == 0, F.lit("FALSE")).otherwise(F.lit("TRUE"))


def any_null(cols: Sequence[str]) -> Column:
    """True when any of the columns is null."""
    return F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()
