"""Column expressions shared by every job: validity masks, time bins and keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and filters on them reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from perfroll.schemas import METRICS, VALID_HI, VALID_LO

MICROS_PER_SECOND = 1_000_000


def is_valid(c: Column | str, lo: int = VALID_LO, hi: int = VALID_HI) -> Column:
    """True when lo < c < hi (both strict); null input gives null, which filters as false."""
    c = F.col(c) if isinstance(c, str) else c
    return (c > F.lit(lo)) & (c < F.lit(hi))


def mask_range(c: Column | str, lo: int = VALID_LO, hi: int = VALID_HI) -> Column:
    """The value when lo < v < hi, otherwise null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_valid(c, lo, hi), c)


def any_valid(metrics=METRICS, lo: int = VALID_LO, hi: int = VALID_HI) -> Column:
    """True when at least one metric is in range, never null (safe to negate or count)."""
    return reduce(or_, [F.coalesce(is_valid(m, lo, hi), F.lit(False)) for m in metrics])


def keep_any_valid(metrics=METRICS, lo: int = VALID_LO, hi: int = VALID_HI) -> Column:
    """Filter form of ``any_valid``: a plain disjunction of ranges the Parquet scan can push down.

    A null term filters as false, so ``where`` keeps the same rows; do not negate it."""
    return reduce(or_, [is_valid(m, lo, hi) for m in metrics])


def time_bin(c: Column | str, width_seconds: int = 60) -> Column:
    """Start of the epoch-aligned bin of ``width_seconds`` holding the time.

    Integer arithmetic on microseconds with ``pmod`` floors correctly before 1970
    and works for widths that do not divide an hour or a day.
    """
    c = F.col(c) if isinstance(c, str) else c
    us = F.unix_micros(c)
    w = F.lit(int(width_seconds) * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, w))


def time_precision(c: Column | str, digits: int = 0) -> Column:
    """Truncate a time to ``digits`` fractional second digits (0 = whole seconds)."""
    c = F.col(c) if isinstance(c, str) else c
    unit = 10 ** (6 - int(digits))
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit)))


def utc_day(c: Column | str) -> Column:
    """UTC calendar day of a time (the session runs in UTC)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(c)


def null_safe_keys(left, right, keys) -> Column:
    """Join condition matching keys with null equal to null."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in keys])


def hour_part(c: Column | str) -> Column:
    """Folder value of the one-hour time partition of raw tables, e.g. 2026-11-09T12."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd'T'HH")


def day_part(c: Column | str) -> Column:
    """Folder value of the one-day time partition of rollup tables, e.g. 2026-11-09."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd")


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; text after it, or quotes and line breaks that JSON doesn't allow, make it none.

    Spark's JSON functions stop reading where the first value ends, so the text
    is also read inside an array and inside an object, where leftovers show.
    """
    strict = F.from_json(text, "map<string, string>", {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false"}).isNotNull()
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    held = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & listed & held & strict, F.lit(False))


def stripped(text: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
