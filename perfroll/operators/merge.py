"""Reading and merging stored rollup states.

Merging never collects whole states per group: stored states are exploded
to (group, metric, level, bucket, n), counts are added per (group, metric,
level, bucket) with a partial aggregation before the shuffle, and only then
is one bounded list per (group, metric) lifted to the top level and collapsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfroll.functions import sketch as S
from perfroll.functions.expressions import time_bin
from perfroll.schemas import METRICS, SERIES


def state_columns(metrics=METRICS) -> dict[str, str]:
    return {m: f"{m}_state" for m in metrics}


def unfold_states(rollup: DataFrame, keys=(*SERIES, "time")) -> DataFrame:
    """One row per bucket of every non-null stored state, with the state's total count."""
    keys = list(keys)
    parsed = rollup.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), S.decode_state(c).alias("s"))
                    for m, c in state_columns().items()
                ]
            )
        ).alias("_e"),
    ).where(F.col("_e.s").isNotNull())
    with_total = parsed.select(
        *keys,
        F.col("_e.metric").alias("metric"),
        F.col("_e.s.level").alias("level"),
        S.state_total(F.col("_e.s.buckets")).alias("total"),
        F.col("_e.s.buckets").alias("_b"),
    )
    return with_total.select(
        *keys, "metric", "level", F.inline("_b"), "total"
    ).select(*keys, "metric", "level", F.col("i").alias("bucket"), "n", "total")


def merged_states(rollup: DataFrame, keys: list[str]) -> DataFrame:
    """Merge stored states per (keys, metric): keys, metric, n, state (parsed struct)."""
    buckets = S.explode_states(rollup, keys, state_columns())
    return S.merge_exploded(buckets, [*keys, "metric"])


def coarsen(rollup: DataFrame, keys: list[str], time_expr: Column | None) -> DataFrame:
    """Merge stored rows per ``keys`` (and a coarser time): states, extremes, shard_key.

    Extremes and shard_key travel along with the buckets of the states, so the
    stored rows are read once and nothing is joined."""
    base = rollup if time_expr is None else rollup.withColumn("time", time_expr)
    group = [*keys, "time"]
    cells = [F.struct(F.lit(m).alias("metric"), S.decode_state(c).alias("s"), F.col(f"max_{m}").alias("high"), F.col(f"min_{m}").alias("low")) for m, c in state_columns().items()]
    carried = [F.max("high").alias("high"), F.min("low").alias("low"), F.max("shard_key").alias("shard_key")]
    buckets = base.select(*group, "shard_key", F.inline(F.array(*cells)))
    buckets = buckets.select(*group, "shard_key", "metric", "high", "low", F.col("s.level").alias("level"), F.inline_outer("s.buckets"))
    counted = buckets.groupBy(*group, "metric", "level", "i").agg(F.sum("n").alias("n"), *carried)
    entry = F.when(F.col("i").isNotNull(), F.struct("level", "i", "n"))
    entries = counted.groupBy(*group, "metric").agg(F.collect_list(entry).alias("_e"), *carried)
    lifted, top = S.lift_entries(F.col("_e"))
    kept = [*group, "metric", "high", "low", "shard_key"]
    states = S.finish_states(entries.select(*kept, lifted.alias("_b"), top.alias("_l")), {"state": ("_b", "_l")}, keep=kept)
    states = states.withColumn("state", S.encode_state(F.col("state")))
    wide = [F.max(F.when(F.col("metric") == m, F.col(c))).alias(name) for m in METRICS for c, name in (("state", f"{m}_state"), ("high", f"max_{m}"), ("low", f"min_{m}"))]
    merged = states.groupBy(*group).agg(*wide, F.max("shard_key").alias("shard_key"))
    return merged.select(*keys, *(c for c in merged.columns if c not in group), "time")


def coarsen_time(rollup: DataFrame, width_seconds: int) -> DataFrame:
    """The stored one-minute rollup merged into epoch-aligned bins of ``width_seconds``."""
    return coarsen(rollup, list(SERIES), time_bin("time", width_seconds))


def quantiles_from_states(
    rollup: DataFrame, keys: list[str], quantiles: dict[str, float], extremes: bool = False
) -> DataFrame:
    """Merge states per (keys, metric) and read quantile estimates from the result."""
    states = merged_states(rollup, keys)
    out = S.with_quantiles(states.drop("n"), "state", quantiles)
    out = out.drop("state")
    if extremes:
        ext = (
            rollup.select(
                *keys,
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(m).alias("metric"), F.col(f"max_{m}").alias("mx"), F.col(f"min_{m}").alias("mn"))
                            for m in METRICS
                        ]
                    )
                ).alias("_x"),
            )
            .groupBy(*keys, F.col("_x.metric").alias("metric"))
            .agg(F.max("_x.mx").alias("max_value"), F.min("_x.mn").alias("min_value"))
        )
        from perfroll.functions.expressions import null_safe_keys

        k = [*keys, "metric"]
        j = out.join(ext, null_safe_keys(out, ext, k), "left")
        out = j.select(*[out[c] for c in out.columns], ext["max_value"], ext["min_value"])
    return out
