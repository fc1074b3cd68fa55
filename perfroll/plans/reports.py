"""Named reports over the raw timings, the wide events and the stored rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from perfroll.functions import sketch as S
from perfroll.functions.expressions import any_valid, is_json_object, is_valid, null_safe_keys, time_bin, utc_day
from perfroll.operators import merge as M
from perfroll.operators import quantiles as Q
from perfroll.operators.rollup import gather
from perfroll.schemas import METRICS, ROLLUP_KEY, SERIES, WIDE, names
from perfroll.session import use_utc
from perfroll.sources.landed import read_landed


def _timings(spark, data_dir):
    use_utc(spark)
    return read_landed(spark, data_dir, "page_timings")


def _rollup(spark, data_dir):
    use_utc(spark)
    return read_landed(spark, data_dir, "perf_rollup_1m")


# ------------------------------------------------------------------ data quality


def metric_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per env, service, day and timing: rows, nulls, non-positive, too large and valid values."""
    pt = _timings(spark, data_dir)
    long = pt.select("env", "service_name", utc_day("time").alias("day"), *METRICS).unpivot(
        ["env", "service_name", "day"], list(METRICS), "metric", "v"
    )
    v = F.col("v")
    return long.groupBy("env", "service_name", "day", "metric").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(v <= 0).alias("non_positive"),
        F.count_if(v >= 3_000_000).alias("too_large"),
        F.count_if(is_valid(v)).alias("valid"),
    )


def dropped_rows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the rollup drops (no valid timing) per env, service and day."""
    pt = _timings(spark, data_dir)
    g = pt.groupBy("env", "service_name", utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~any_valid()).alias("dropped")
    )
    return g.withColumn("dropped_share", (F.col("dropped") / F.col("rows")).cast("double"))


def minute_valid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and minute: rows arrived and valid values of each timing."""
    pt = _timings(spark, data_dir).select(*SERIES, time_bin("time", 60).alias("time"), *METRICS)
    return gather(pt, *SERIES, "time").groupBy(*SERIES, "time").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(is_valid(m)).alias(f"n_{m}") for m in METRICS]
    )


def status_code_counts_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide events per env, service, status code and minute, and how many carry an error code."""
    use_utc(spark)
    ev = read_landed(spark, data_dir, "page_events").where(F.col("time").isNotNull())
    return ev.groupBy("env", "service_name", "status_code", time_bin("time", 60).alias("time")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("code").isNotNull() & (F.col("code") != "0")).alias("with_error"),
    )


def raw_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows stored more than once, with their number of copies."""
    pt = _timings(spark, data_dir)
    return gather(pt, *pt.columns).groupBy(*pt.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def page_events_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and the longest text of every wide column, in one pass over the events."""
    use_utc(spark)
    ev = read_landed(spark, data_dir, "page_events")
    aggs = []
    for f in WIDE.fields:
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"nn_{f.name}")]
        if isinstance(f.dataType, T.StringType):
            aggs += [F.max(F.length(c)).alias(f"mx_{f.name}"), F.count_if(c == "").alias(f"em_{f.name}")]
    total = F.count(F.lit(1)).alias("_rows")
    one = ev.agg(total, *aggs)
    entries = []
    for pos, f in enumerate(WIDE.fields):
        is_text = isinstance(f.dataType, T.StringType)
        entries.append(
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(pos).alias("position"),
                F.col(f"nn_{f.name}").alias("non_null"),
                (F.col("_rows") - F.col(f"nn_{f.name}")).alias("nulls"),
                (F.col(f"mx_{f.name}") if is_text else F.lit(None)).cast("int").alias("max_chars"),
                (F.col(f"em_{f.name}") if is_text else F.lit(None)).cast("bigint").alias("empty"),
            )
        )
    return one.select(F.inline(F.array(*entries)))


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series values that differ only by letter case or surrounding spaces, with row counts."""
    pt = _timings(spark, data_dir)
    long = pt.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in SERIES])).alias("_t")
    ).select("_t.column", "_t.value").where(F.col("value").isNotNull())
    counted = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    normed = counted.withColumn("norm", F.lower(F.trim(F.col("value"))))
    w = Window.partitionBy("column", "norm")
    return (
        normed.withColumn("variants", F.count(F.lit(1)).over(w).cast("int"))
        .where(F.col("variants") >= 2)
        .select("column", "value", "norm", "rows", "variants")
    )


# ------------------------------------------------------------------ series and cardinality


def _series_id():
    # Null markers keep ('x', null) and (null, 'x') apart when hashing.
    return F.struct(
        *[x for c in ("city", "page") for x in (F.coalesce(F.col(c), F.lit("")), F.col(c).isNull())]
    )


def series_cardinality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct series, rows and the hottest series' share per env, service and day."""
    pt = _timings(spark, data_dir)
    per_series = pt.groupBy("env", "service_name", utc_day("time").alias("day"), "city", "page").agg(
        F.count(F.lit(1)).alias("c")
    )
    return per_series.groupBy("env", "service_name", "day").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("c").alias("rows"),
        (F.max("c") / F.sum("c")).cast("double").alias("hot_share"),
    )


def series_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% standard error) of distinct series per env and service."""
    pt = _timings(spark, data_dir)
    return pt.groupBy("env", "service_name").agg(
        F.approx_count_distinct(_series_id(), rsd=0.01).cast("bigint").alias("series_est"),
        F.count(F.lit(1)).alias("rows"),
    )


def top_series_by_rows(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k series with the most raw rows and their share of the table (a top-k report)."""
    pt = _timings(spark, data_dir)
    per = pt.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("rows"))
    total = pt.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1))
    order = [F.desc("rows")] + [F.col(c).asc_nulls_first() for c in SERIES]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # The total is one row; an equi-join on a constant key attaches it to the k ranked rows.
    ranked = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return ranked.select(
        "rank", *SERIES, "rows", (F.col("rows") / F.col("_all")).cast("double").alias("share")
    )


def series_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored series: its latest minute, that minute's lcp extremes and its minute count."""
    r = _rollup(spark, data_dir)
    g = r.groupBy(*SERIES).agg(
        F.max_by(F.struct("time", "max_lcp", "min_lcp"), "time").alias("_last"),
        F.count(F.lit(1)).alias("minutes"),
    )
    return g.select(
        *SERIES,
        F.col("_last.time").alias("last_time"),
        F.col("_last.max_lcp").alias("max_lcp"),
        F.col("_last.min_lcp").alias("min_lcp"),
        "minutes",
    )


def sink_minute_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per env, service and day of the stored rollup: series-minutes, series and values counted."""
    r = _rollup(spark, data_dir)
    counts = [
        F.coalesce(S.state_total(S.decode_state(f"{m}_state")["buckets"]), F.lit(0)).alias(f"_n_{m}")
        for m in METRICS
    ]
    base = r.select("env", "service_name", utc_day("time").alias("day"), _series_id().alias("_s"), *counts)
    return base.groupBy("env", "service_name", "day").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count_distinct("_s").alias("series"),
        *[F.sum(f"_n_{m}").cast("bigint").alias(f"n_{m}") for m in METRICS],
    )


# ------------------------------------------------------------------ stored sketch states


def scan_rollup_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bucket of every stored state, with the state's level and total count."""
    r = _rollup(spark, data_dir)
    return M.unfold_states(r).select(
        *SERIES, "time", "metric", F.col("level").cast("int"), F.col("bucket").cast("int"), "n", "total"
    )


def sketch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p50, p90, p95 and p99 estimates and the error bound of every stored state."""
    r = _rollup(spark, data_dir)
    parsed = r.select(
        *SERIES,
        "time",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), S.decode_state(f"{m}_state").alias("s")) for m in METRICS])
        ).alias("_e"),
    ).where(F.col("_e.s").isNotNull())
    flat = parsed.select(*SERIES, "time", F.col("_e.metric").alias("metric"), F.col("_e.s").alias("state"))
    q = S.with_quantiles(flat, "state", {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99})
    return q.select(
        *SERIES, "time", "metric", "n", "level", "p50", "p90", "p95", "p99",
        S.error_bound(F.col("level")).alias("bound"),
    )


def sink_state_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cells that break the state rules, one row per failed check."""
    r = _rollup(spark, data_dir)
    cells = r.select(
        *SERIES,
        "time",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(f"{m}_state").alias("blob"),
                        F.col(f"max_{m}").alias("mx"),
                        F.col(f"min_{m}").alias("mn"),
                    )
                    for m in METRICS
                ]
            )
        ).alias("c"),
    ).select(*SERIES, "time", "c.*")
    text = F.try_validate_utf8(F.col("blob").cast("string"))
    # Columns of their own, so that a state is parsed once and not for every bucket that a check looks at.
    cells = cells.select("*", is_json_object(text).alias("is_object"), S.decode_state(F.when(text.isNotNull(), F.col("blob"))).alias("s"))
    s = F.col("s")
    b = s["buckets"]
    lvl = s["level"]
    present = F.col("blob").isNotNull()
    parsed_ok = present & F.col("is_object") & s.isNotNull()
    checks = {
        "null_mismatch": ~(
            (F.col("blob").isNull() & F.col("mx").isNull() & F.col("mn").isNull())
            | (present & F.col("mx").isNotNull() & F.col("mn").isNotNull())
        ),
        "bad_json": present & ~F.coalesce(parsed_ok, F.lit(False)),
        "bad_header": parsed_ok
        & ~(
            F.coalesce(s["alpha"] == 0.01, F.lit(False))
            & F.coalesce(s["max_buckets"] == 128, F.lit(False))
            & F.coalesce(lvl >= 0, F.lit(False))
        ),
        "bad_buckets": parsed_ok
        & ~F.coalesce(
            (F.size(b) >= 1)
            & (F.size(b) <= 128)
            & F.forall(b, lambda x: x["n"] >= 1)
            & F.forall(
                F.sequence(F.lit(1), F.greatest(F.size(b) - 1, F.lit(1))),
                lambda k: (F.size(b) < 2) | (F.element_at(b, k)["i"] < F.element_at(b, k + 1)["i"]),
            ),
            F.lit(False),
        ),
        "min_gt_max": F.coalesce(F.col("mn") > F.col("mx"), F.lit(False)),
        "extreme_outside": parsed_ok
        & F.coalesce(F.size(b) >= 1, F.lit(False))
        & F.col("mn").isNotNull()
        & F.col("mx").isNotNull()
        & F.coalesce(lvl >= 0, F.lit(False))
        & (
            F.coalesce(S.ceil_halve(S.bucket_index(F.col("mn")), lvl) != F.element_at(b, 1)["i"], F.lit(True))
            | F.coalesce(S.ceil_halve(S.bucket_index(F.col("mx")), lvl) != F.element_at(b, -1)["i"], F.lit(True))
        ),
    }
    flagged = cells.select(
        *SERIES,
        "time",
        "metric",
        F.filter(
            F.array(*[F.when(cond, F.lit(reason)) for reason, cond in checks.items()]), lambda x: x.isNotNull()
        ).alias("_reasons"),
    )
    # A plain explode would have the lists filtered first, and so every check made twice.
    return flagged.select(*SERIES, "time", "metric", F.explode_outer("_reasons").alias("reason")).where("reason is not null")


def _coarse_rollup(spark, data_dir, width):
    return M.coarsen_time(_rollup(spark, data_dir), width).select(*names_rollup())


def names_rollup():
    from perfroll.schemas import ROLLUP

    return names(ROLLUP)


def rollup_1h_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored one-minute rollup merged into one-hour bins."""
    return _coarse_rollup(spark, data_dir, 3600)


def rollup_10m_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored one-minute rollup merged into ten-minute bins."""
    return _coarse_rollup(spark, data_dir, 600)


def page_rollup_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored one-minute rollup merged across cities: one row per page and minute."""
    return M.coarsen(_rollup(spark, data_dir), ["env", "service_name", "page"], None)


def hourly_quantiles_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly p50, p95 and p99 per series and timing from merged stored states."""
    r = _rollup(spark, data_dir).withColumn("time", time_bin("time", 3600))
    out = M.quantiles_from_states(r, [*SERIES, "time"], {"p50": 0.5, "p95": 0.95, "p99": 0.99}, extremes=True)
    return out.select(*SERIES, "time", "metric", "n", "level", "p50", "p95", "p99", "max_value", "min_value")


def service_daily_quantiles_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantiles per env and service from stored states merged across cities, pages, minutes."""
    r = _rollup(spark, data_dir).withColumn("day", utc_day("time"))
    out = M.quantiles_from_states(r, ["env", "service_name", "day"], {"p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99})
    return out.select("env", "service_name", "day", "metric", "n", "level", "p50", "p75", "p95", "p99")


# ------------------------------------------------------------------ quantiles of raw values


def service_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sketch quantiles of each timing per env and service from the raw valid values."""
    pt = _timings(spark, data_dir)
    long = pt.select("env", "service_name", utc_day("time").alias("day"), *METRICS).unpivot(
        ["env", "service_name", "day"], list(METRICS), "metric", "v"
    ).where(is_valid("v"))
    out = Q.raw_quantiles(long, ["env", "service_name", "day", "metric"], {"p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99})
    return out.select("env", "service_name", "day", "metric", "n", "level", "p50", "p75", "p95", "p99")


def _lcp(spark, data_dir):
    pt = _timings(spark, data_dir)
    return pt.where(is_valid("lcp")).withColumn("v", F.col("lcp"))


def slowest_pages_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per env, service and day, the k pages with the highest estimated p95 lcp (a top-k report)."""
    v = _lcp(spark, data_dir).withColumn("day", utc_day("time"))
    per = Q.raw_quantiles(v, ["env", "service_name", "day", "page"], {"p95_lcp": 0.95})
    w = Window.partitionBy("env", "service_name", "day").orderBy(F.desc("p95_lcp"), F.col("page").asc_nulls_last())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("env", "service_name", "day", "rank", "page", "p95_lcp", "n")
    )


def lcp_p75_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's estimated p75 lcp against the day before."""
    v = _lcp(spark, data_dir).withColumn("day", utc_day("time"))
    keys = ["env", "service_name", "page"]
    per = Q.raw_quantiles(v, [*keys, "day"], {"p75": 0.75}).select(*keys, "day", "p75")
    # The previous day's value, under other column names, keyed by the day it is compared on.
    prev = per.select(
        *[F.col(k).alias(f"_prev_{k}") for k in keys],
        F.date_add("day", 1).alias("_prev_day"),
        F.col("p75").alias("prev_p75"),
    )
    cond = None
    for k in [*keys, "day"]:
        c = per[k].eqNullSafe(prev[f"_prev_{k}"])
        cond = c if cond is None else cond & c
    j = per.join(prev, cond, "inner")
    return j.select(*keys, "day", "p75", "prev_p75", (F.col("p75") / F.col("prev_p75")).alias("ratio"))


def exact_percentiles_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p95, p99 and max of valid lcp per series and minute."""
    v = _lcp(spark, data_dir).withColumn("time", time_bin("time", 60))
    out = Q.exact_quantiles(v, [*SERIES, "time"], {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return out.select(*SERIES, "time", "n", "p50", "p95", "p99", F.col("max_v").alias("max_lcp"))


def sketch_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates against exact quantiles per series, minute and timing."""
    return Q.sketch_error_audit(_timings(spark, data_dir))


def page_hourly_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p95 lcp per page and hour within 1% relative error (uncollapsed log buckets)."""
    v = _lcp(spark, data_dir).withColumn("time", time_bin("time", 3600))
    out = Q.fine_quantile(v, ["env", "service_name", "page", "time"], 0.95)
    return out.select("env", "service_name", "page", "time", "n", F.col("estimate").alias("p95"))
