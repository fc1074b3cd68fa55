"""Declared schemas of the raw tables and the one-minute rollup table."""

from __future__ import annotations

from pyspark.sql import types as T

# The six browser timings, in milliseconds, in the order the tables declare them.
METRICS = ("lcp", "fmp", "fcp", "fp", "tti", "fid")

# Columns naming a series.
SERIES = ("env", "service_name", "city", "page")

# A timing is valid when LO < v < HI, both bounds strict.
VALID_LO = 0
VALID_HI = 3_000_000


def _f(name: str, dtype: T.DataType, nullable: bool = True, role: str = "field") -> T.StructField:
    return T.StructField(name, dtype, nullable, metadata={"role": role})


# Narrow raw timings: 12 columns, append-only, time is the time index.
NARROW = T.StructType(
    [_f("time", T.TimestampType(), False, "timestamp")]
    + [_f("env", T.StringType(), role="tag"), _f("service_name", T.StringType(), role="tag")]
    + [_f("city", T.StringType()), _f("page", T.StringType())]
    + [_f(m, T.LongType()) for m in METRICS]
    + [_f("shard_key", T.LongType())]
)

_WIDE_STRINGS = (
    "span_name", "page", "pageId", "ip", "city", "session", "uid", "user_id", "username", "os",
    "osVs", "browser", "browserVs", "code", "msg", "status_code", "status_text", "originPage",
    "endpoint", "tags", "trace_id",
)

# Wide raw page events as clients send them: 32 columns.
WIDE = T.StructType(
    [_f("time", T.TimestampType(), False, "timestamp")]
    + [_f("env", T.StringType(), role="tag"), _f("service_name", T.StringType(), role="tag")]
    + [_f(c, T.StringType()) for c in _WIDE_STRINGS]
    + [_f("duration", T.IntegerType())]
    + [_f(m, T.LongType()) for m in METRICS]
    + [_f("shard_key", T.LongType())]
)

# One-minute rollup: series, then (state, max, min) per metric, shard_key and the minute.
ROLLUP = T.StructType(
    [_f(c, T.StringType(), role="tag") for c in SERIES]
    + [
        f
        for m in METRICS
        for f in (
            _f(f"{m}_state", T.BinaryType()),
            _f(f"max_{m}", T.LongType()),
            _f(f"min_{m}", T.LongType()),
        )
    ]
    + [_f("shard_key", T.LongType()), _f("time", T.TimestampType(), False, "timestamp")]
)

ROLLUP_KEY = SERIES + ("time",)


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def as_nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every column nullable, as Parquet readers see it."""
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])
