"""Named rollup jobs over the landed telemetry tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfroll.functions.expressions import time_bin, time_precision as _precision
from perfroll.operators import rollup as R
from perfroll.session import use_utc
from perfroll.sources.landed import read_landed
from perfroll.sources.tables import wide_to_narrow


def rollup_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute rollup of the raw timings: states, extremes and max shard key."""
    use_utc(spark)
    return R.metric_rollup(read_landed(spark, data_dir, "page_timings"))


def rollup_1m_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rollup over the wide events; the scan reads only the 12 narrow columns."""
    use_utc(spark)
    return R.metric_rollup(wide_to_narrow(read_landed(spark, data_dir, "page_events")))


def wide_to_narrow_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide events as the narrow 12-column timing source (null-time rows rejected)."""
    use_utc(spark)
    return wide_to_narrow(read_landed(spark, data_dir, "page_events"))


def metric_extrema_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest valid value of each timing per series and minute."""
    use_utc(spark)
    return R.metric_extrema(read_landed(spark, data_dir, "page_timings"))


def sketch_state_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch state and value count of each timing per series and minute, one row per metric."""
    use_utc(spark)
    return R.sketch_states(read_landed(spark, data_dir, "page_timings"))


def mask_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw timings with every out-of-range timing nulled, all rows kept."""
    use_utc(spark)
    return R.mask_metrics(read_landed(spark, data_dir, "page_timings"))


def filter_any_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw timing rows that carry at least one valid timing, unchanged."""
    use_utc(spark)
    return R.filter_any_valid(read_landed(spark, data_dir, "page_timings"))


def time_bin_60s(spark: SparkSession, data_dir: str, width_seconds: int = 60) -> DataFrame:
    """Each raw row's time with the start of its epoch-aligned bin."""
    use_utc(spark)
    pt = read_landed(spark, data_dir, "page_timings")
    return pt.select("time", time_bin("time", width_seconds).alias("bin"))


def time_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's time lowered to whole seconds."""
    use_utc(spark)
    pt = read_landed(spark, data_dir, "page_timings")
    return pt.select("time", _precision("time", 0).alias("time_s"))


DEFAULT_ENVS = ("prod", "staging", "test", "dev", "canary", "qa", "perf", "load", "uat", "sandbox")


def filter_env_in(spark: SparkSession, data_dir: str, values=DEFAULT_ENVS) -> DataFrame:
    """env of wide events whose env is exactly one of the values (an IN list the scan pushes down)."""
    use_utc(spark)
    ev = read_landed(spark, data_dir, "page_events")
    return ev.where(F.col("env").isin(list(values))).select("env")


def filter_env_or(spark: SparkSession, data_dir: str, values=DEFAULT_ENVS) -> DataFrame:
    """The same projection as a chain of equality tests joined by OR."""
    use_utc(spark)
    ev = read_landed(spark, data_dir, "page_events")
    cond = None
    for v in values:
        test = F.col("env") == F.lit(v)
        cond = test if cond is None else (cond | test)
    return ev.where(cond).select("env")
