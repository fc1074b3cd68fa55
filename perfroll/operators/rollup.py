"""The one-minute rollup and its parts.

Plan of ``metric_rollup`` (one scan, one shuffle, no join, no Python):

1. keep rows with at least one valid metric (pushed to the scan), bin the time
   and bring the rows of a series and bin together.  Most series have a row or
   two in a minute, so rows are shuffled as they are: turned into a row per
   metric first, each would carry its series six times;
2. group by (series, bin): of each metric a histogram over the sketch's buckets,
   min and max, and the largest shard_key.  However many rows a busy minute
   has, a task keeps one count for each bucket;
3. collapse each histogram to at most 128 buckets and write the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfroll.functions import sketch as S
from perfroll.functions.expressions import is_valid, keep_any_valid, mask_range, time_bin
from perfroll.schemas import METRICS, ROLLUP, SERIES, names


def mask_metrics(df: DataFrame, metrics=METRICS) -> DataFrame:
    """Every metric outside the valid open range becomes null; rows are kept."""
    return df.select(*[mask_range(c).alias(c) if c in metrics else F.col(c) for c in df.columns])


def filter_any_valid(df: DataFrame, metrics=METRICS) -> DataFrame:
    """Rows with at least one valid metric, unchanged."""
    return df.where(keep_any_valid(metrics))


def gather(df: DataFrame, *keys, in_order: bool = False) -> DataFrame:
    """The rows with equal keys in one partition, for groups of mostly one or two rows.

    Counting such groups before the shuffle saves nothing and holds a whole
    input split in memory.  A set number of partitions isn't merged into few
    large ones, whose groups would not fit either.  With ``in_order`` each
    partition holds a range of the keys, for which the input is read twice."""
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(count, *keys) if in_order else df.repartition(count, *keys)


def metric_values(df: DataFrame, width_seconds: int = 60, metrics=METRICS, dims=SERIES) -> DataFrame:
    """Long form of the valid values: dims, time (bin start), shard_key, metric, v.

    The values of a series and bin are in one partition, so grouping them needs no further shuffle."""
    binned = df.where(keep_any_valid(metrics)).select(
        *dims, time_bin("time", width_seconds).alias("time"), "shard_key", *metrics
    )
    # Unlike unpivot, inline keeps the partitioning known.
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in metrics])
    return gather(binned, *dims, "time").select(*dims, "time", "shard_key", F.inline(pairs)).where(is_valid("v"))


def metric_buckets(df: DataFrame, width_seconds: int = 60, metrics=METRICS, dims=SERIES, by_time: bool = False) -> DataFrame:
    """Per series and bin: max(shard_key) and, of each metric's valid values, number n_, extremes max_ and min_, and buckets b_.

    With ``by_time`` each partition holds a range of time."""
    binned = df.where(keep_any_valid(metrics)).select(
        *dims, time_bin("time", width_seconds).alias("time"), "shard_key", *[mask_range(m).alias(m) for m in metrics]
    )
    gathered = gather(binned, "time", *dims, in_order=True) if by_time else gather(binned, *dims, "time")
    aggs = [F.max("shard_key").alias("shard_key")]
    for m in metrics:
        aggs += [F.count(m).alias(f"n_{m}"), F.max(m).alias(f"max_{m}"), F.min(m).alias(f"min_{m}"), S.bucket_counts(m).alias(f"b_{m}")]
    # Groups are sorted, which is quicker by a number than by several texts.
    return gathered.groupBy(F.xxhash64(*dims, "time").alias("_hash"), *dims, "time").agg(*aggs).drop("_hash")


def metric_extrema(df: DataFrame, width_seconds: int = 60, metrics=METRICS, dims=SERIES) -> DataFrame:
    """Largest and smallest valid value of each metric per series and bin."""
    aggs = []
    for m in metrics:
        aggs += [F.max(mask_range(m)).alias(f"max_{m}"), F.min(mask_range(m)).alias(f"min_{m}")]
    binned = df.where(keep_any_valid(metrics)).select(*dims, time_bin("time", width_seconds).alias("time"), *metrics)
    return (
        gather(binned, *dims, "time")
        .groupBy(*dims, "time")
        .agg(*aggs)
        .select(*dims, *[f"{p}_{m}" for m in metrics for p in ("max", "min")], "time")
    )


def sketch_states(df: DataFrame, width_seconds: int = 60, metrics=METRICS, dims=SERIES) -> DataFrame:
    """One row per series, bin and metric with a valid value: stored state and count n."""
    buckets = metric_buckets(df, width_seconds, metrics, dims)
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"b_{m}").alias("b"), F.col(f"n_{m}").alias("n")) for m in metrics])
    values = buckets.select(*dims, "time", F.inline(cells)).where(F.col("n") > 0)
    return values.select(*dims, "time", "metric", S.stored_state(F.col("b")).alias("state"), "n")


def metric_rollup(df: DataFrame, width_seconds: int = 60, metrics=METRICS, dims=SERIES, by_time: bool = False) -> DataFrame:
    """Per series and bin: state, max and min of each valid metric, and max(shard_key).

    Input needs ``time``, the dims, the metrics and ``shard_key``; other columns are
    pruned by the scan.  Output has the rollup table's 24 columns in order.  With
    ``by_time`` each partition holds a range of time, so that the much wider rows
    can be stored by day without another shuffle.
    """
    buckets = metric_buckets(df, width_seconds, metrics, dims, by_time)
    cols = []
    for m in metrics:
        cols += [S.stored_state(F.col(f"b_{m}")).alias(f"{m}_state"), F.col(f"max_{m}"), F.col(f"min_{m}")]
    out = buckets.select(*dims, *cols, "shard_key", "time")
    if tuple(dims) == SERIES and tuple(metrics) == tuple(METRICS):
        return out.select(*names(ROLLUP))
    return out


def rollup_column_order(dims=SERIES, metrics=METRICS) -> list[str]:
    cols = list(dims)
    for m in metrics:
        cols += [f"{m}_state", f"max_{m}", f"min_{m}"]
    return cols + ["shard_key", "time"]
