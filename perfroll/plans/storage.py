"""Named jobs on the stored tables: ingest, quarantine, upsert, expiry, compaction, flows.

Each job takes ``(spark, data_dir)`` with the landed tables in ``data_dir``
and works in a fresh folder below the session's ``spark.checkpoint.dir``.  It
returns the resulting table read back, so the answer is the stored state.
"""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from perfroll.functions.expressions import null_safe_keys, time_bin, utc_day
from perfroll.operators.merge import coarsen_time
from perfroll.operators.rollup import metric_rollup
from perfroll.schemas import NARROW, ROLLUP, ROLLUP_KEY, SERIES, WIDE, as_nullable, names
from perfroll.session import new_work_dir, use_utc, written
from perfroll.sources import catalog, store
from perfroll.sources.landed import read_landed, table_path
from perfroll.sources.store import RAW_NARROW, RAW_WIDE, ROLLUP_1M, Layout
from perfroll.sources.tables import insert_partial
from perfroll.streaming.ingest import ingest_batch, read_quarantine

DEFAULT_AS_OF = datetime(2026, 11, 10, 0, 0, 0)
LAYOUTS = {"page_timings": RAW_NARROW, "page_events": RAW_WIDE, "perf_rollup_1m": ROLLUP_1M}


def shard_of(spark: SparkSession, data_dir: str, table: str, key: str = "shard_key"):
    bounds = catalog.shard_bounds(read_landed(spark, data_dir, "partition_rules"))
    return catalog.shard_expression(bounds, table, key)


def policy(spark: SparkSession, data_dir: str, table: str):
    """The typed storage policy row of a table (a one-row lookup in a small catalog)."""
    rows = (
        catalog.retention_policies(read_landed(spark, data_dir, "table_options"))
        .where(F.col("table_name") == table)
        .collect()
    )
    if not rows:
        raise ValueError(f"no options declared for table {table}")
    return rows[0]


def record_options(spark: SparkSession, data_dir: str, table_path: str, table: str) -> None:
    """Keep the table's declared options beside its data."""
    p = policy(spark, data_dir, table)
    fs = store._FS(spark, table_path)
    target = f"{table_path}/_options.json"
    if not fs.exists(target):
        fs.write_text(target, json.dumps(p.asDict()))


def ingest_landed(spark: SparkSession, data_dir: str, name: str, work: str, layout: Layout | None = None) -> tuple[str, str]:
    """Batch ingest of a landed raw table into ``work``; returns (table, quarantine) paths."""
    layout = layout or LAYOUTS[name]
    table, quarantine = f"{work}/{name}", f"{work}/{name}_quarantine"
    shard = shard_of(spark, data_dir, name)

    def publish(rows: DataFrame, key: str) -> None:
        ingest_batch(spark, rows, table, layout, shard, quarantine, key)

    store.append_landed(spark, table_path(data_dir, name), layout.schema, table, publish)
    return table, quarantine


def load_rollup_table(spark: SparkSession, data_dir: str, work: str, layout: Layout = ROLLUP_1M) -> str:
    """Store the existing rollup as a keyed table, laid out by day if not told otherwise; returns its path."""
    sink = f"{work}/perf_rollup_1m"

    def publish(rows: DataFrame, key: str) -> None:
        store.append_batch(spark, store.with_layout(rows, layout), sink, layout, key)

    store.append_landed(spark, table_path(data_dir, "perf_rollup_1m"), ROLLUP_1M.schema, sink, publish)
    return sink


# ------------------------------------------------------------------ ingest


def ingest_page_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed narrow timings to the raw table by hour and shard, repeats kept."""
    use_utc(spark)
    work = new_work_dir(spark, "ingest_page_timings")
    table, _ = ingest_landed(spark, data_dir, "page_timings", work)
    ingest_landed(spark, data_dir, "page_timings", work)  # a re-run on the same landed input adds nothing
    return store.read_table(spark, table, RAW_NARROW)


def ingest_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed wide events to the wide raw table; null-time rows are quarantined."""
    use_utc(spark)
    work = new_work_dir(spark, "ingest_page_events")
    table, _ = ingest_landed(spark, data_dir, "page_events", work)
    record_options(spark, data_dir, table, "page_events")
    return store.read_table(spark, table, RAW_WIDE)


def page_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide events the ingest rejected, with the reason."""
    use_utc(spark)
    work = new_work_dir(spark, "page_events_quarantine")
    _, quarantine = ingest_landed(spark, data_dir, "page_events", work)
    ingest_landed(spark, data_dir, "page_events", work)
    return read_quarantine(spark, quarantine, RAW_WIDE)


PARTIAL_COLUMNS = ("time", "env", "service_name", "lcp")


def insert_partial_rows(spark: SparkSession, data_dir: str, columns=PARTIAL_COLUMNS) -> DataFrame:
    """Insert rows naming only ``columns`` into the wide raw table and read them back."""
    use_utc(spark)
    work = new_work_dir(spark, "insert_partial_rows")
    table = f"{work}/page_events"
    events = read_landed(spark, data_dir, "page_events").where(F.col("time").isNotNull())
    rows = insert_partial(events.select(*columns), WIDE)
    shard = shard_of(spark, data_dir, "page_events")
    store.append_batch(spark, store.with_layout(rows, RAW_WIDE, shard), table, RAW_WIDE, "partial-0")
    return store.read_table(spark, table, RAW_WIDE).select(*names(WIDE))


# ------------------------------------------------------------------ keyed sink


def sink_upsert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a fresh one-minute rollup of the raw timings into the stored rollup table."""
    use_utc(spark)
    work = new_work_dir(spark, "sink_upsert_rollup")
    sink = load_rollup_table(spark, data_dir, work)
    fresh = metric_rollup(read_landed(spark, data_dir, "page_timings"), by_time=True)
    store.upsert(spark, fresh, sink, ROLLUP_1M)
    return store.read_table(spark, sink, ROLLUP_1M)


def rollup_backfill_daily(spark: SparkSession, data_dir: str, stop_after: int | None = None, work: str | None = None) -> DataFrame:
    """Rebuild the rollup from the raw timings one UTC day at a time, resumable.

    Finished days are recorded in the sink's ``_backfill`` folder; a restart skips
    them and continues with the first unfinished day.  ``stop_after`` ends the run
    after that many days (a planned stop)."""
    use_utc(spark)
    work = work or new_work_dir(spark, "rollup_backfill_daily")
    fs = store._FS(spark, work)
    sink = f"{work}/perf_rollup_1m"
    raw = f"{work}/page_timings"
    # Both take only what is new, so a restart also finishes a load that was cut short.
    ingest_landed(spark, data_dir, "page_timings", work)
    load_rollup_table(spark, data_dir, work)
    stored = store.read_table(spark, raw, RAW_NARROW, with_parts=True)
    days = sorted(r.d for r in stored.select(F.substring("time_part", 1, 10).alias("d")).distinct().collect())
    done = 0
    for day in days:
        marker = f"{sink}/_backfill/{day}.done"
        if fs.exists(marker):
            continue
        if stop_after is not None and done >= stop_after:
            break
        rows = stored.where(F.col("time_part").startswith(day)).drop("time_part", "shard_id")
        store.upsert(spark, metric_rollup(rows, by_time=True), sink, ROLLUP_1M)
        fs.write_text(marker, day)
        done += 1
    return store.read_table(spark, sink, ROLLUP_1M)


# ------------------------------------------------------------------ retention and compaction


def expire_page_events(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The wide raw table after its declared retention, as of ``as_of``."""
    use_utc(spark)
    work = new_work_dir(spark, "expire_page_events")
    table, _ = ingest_landed(spark, data_dir, "page_events", work)
    ttl = policy(spark, data_dir, "page_events").ttl_seconds
    store.expire(spark, table, RAW_WIDE, ttl, as_of)
    return store.read_table(spark, table, RAW_WIDE).select(*names(WIDE))


def expire_perf_rollup_1m(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The rollup table after its declared retention, as of ``as_of``."""
    use_utc(spark)
    work = new_work_dir(spark, "expire_perf_rollup_1m")
    sink = load_rollup_table(spark, data_dir, work)
    ttl = policy(spark, data_dir, "perf_rollup_1m").ttl_seconds
    store.expire(spark, sink, ROLLUP_1M, ttl, as_of)
    return store.read_table(spark, sink, ROLLUP_1M)


def expiry_preview(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per table with data and a ttl: cutoff, rows, rows that would expire, oldest kept time."""
    use_utc(spark)
    ttls = {
        r.table_name: r.ttl_seconds
        for r in catalog.retention_policies(read_landed(spark, data_dir, "table_options"))
        .where(F.col("ttl_seconds").isNotNull())
        .collect()
    }
    out = None
    for name in ("page_timings", "page_events", "perf_rollup_1m"):
        if name not in ttls:
            continue
        cutoff = as_of - timedelta(seconds=int(ttls[name]))
        c = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
        rows = read_landed(spark, data_dir, name).where(F.col("time").isNotNull())
        per = rows.agg(
            F.count(F.lit(1)).alias("rows_total"),
            F.sum(F.when(F.col("time") < c, 1).otherwise(0)).cast("bigint").alias("rows_expired"),
            F.min(F.when(F.col("time") >= c, F.col("time"))).alias("oldest_kept"),
        ).select(F.lit(name).alias("table_name"), c.alias("cutoff"), "rows_total", "rows_expired", "oldest_kept")
        out = per if out is None else out.unionByName(per)
    return out


def compact_page_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw timings table after compaction into files of one hour each, read back."""
    use_utc(spark)
    work = new_work_dir(spark, "compact_page_timings")
    table, _ = ingest_landed(spark, data_dir, "page_timings", work)
    p = policy(spark, data_dir, "page_timings")
    store.compact(spark, table, RAW_NARROW, p.max_file_bytes)
    return store.read_table(spark, table, RAW_NARROW).select(*names(NARROW))


def compact_perf_rollup_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup table after compaction into files of one UTC day each, read back."""
    use_utc(spark)
    work = new_work_dir(spark, "compact_perf_rollup_1m")
    sink = load_rollup_table(spark, data_dir, work)
    p = policy(spark, data_dir, "perf_rollup_1m")
    store.compact(spark, sink, ROLLUP_1M, p.max_file_bytes)
    return store.read_table(spark, sink, ROLLUP_1M)


def nightly_table_maintenance(spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 11, 10, 12, 30)) -> DataFrame:
    """Expire and compact all stored tables by their declared options; one row per table and partition."""
    use_utc(spark)
    work = new_work_dir(spark, "nightly_table_maintenance")
    policies = {r.table_name: r for r in retention_policies(spark, data_dir).where(F.col("table_name").isin(*LAYOUTS)).collect()}
    report = None
    for name, usual in LAYOUTS.items():
        p = policies.get(name)
        layout = replace(usual, grain=p and p.window_seconds or 86400)
        table = load_rollup_table(spark, data_dir, work, layout) if usual is ROLLUP_1M else ingest_landed(spark, data_dir, name, work, layout)[0]
        done = store.maintain(spark, table, layout, p and p.ttl_seconds, as_of, p and p.max_file_bytes or 2 * 1024**3)
        done = done.select(F.lit(name).alias("table_name"), "*")
        report = done if report is None else report.unionByName(done)
    return report


def merge_expired_minutes(spark: SparkSession, minutes: str, hours: str, minute_ttl: int | None, hour_ttl: int | None, as_of: datetime) -> None:
    """Turn the minutes of every hour that is wholly past ``minute_ttl`` into a row of the keyed table ``hours``.

    Minutes go only once their hours are stored, so a run that stopped can be
    repeated; a further run finds nothing to do.
    """
    if minute_ttl is not None:
        cutoff = (as_of - timedelta(seconds=minute_ttl)).replace(minute=0, second=0, microsecond=0)
        expired = store.read_table(spark, minutes, ROLLUP_1M).where(F.col("time") < store.instant(cutoff))
        store.upsert(spark, coarsen_time(expired, 3600), hours, ROLLUP_1M)
        store.expire(spark, minutes, ROLLUP_1M, 0, cutoff)
    if hour_ttl is not None:
        store.expire(spark, hours, ROLLUP_1M, hour_ttl, as_of)


def tiered_retention_rollup(spark: SparkSession, data_dir: str, as_of: datetime = datetime(2027, 5, 8, 13, 30)) -> DataFrame:
    """The rollup with minutes past their retention merged into hours, each kept for its declared time."""
    use_utc(spark)
    work = new_work_dir(spark, "tiered_retention_rollup")
    minutes, hours = load_rollup_table(spark, data_dir, work), f"{work}/perf_rollup_1h"
    ttls = [policy(spark, data_dir, name).ttl_seconds for name in ("perf_rollup_1m", "perf_rollup_1h")]
    merge_expired_minutes(spark, minutes, hours, *ttls, as_of)
    tiers = [store.read_table(spark, table, ROLLUP_1M).select(F.lit(width).alias("width"), "*") for width, table in (("1m", minutes), ("1h", hours))]
    return tiers[0].unionByName(tiers[1])


def rebalance_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the raw timings table to shard ranges that hold about equally many rows; returns the new ranges.

    The new rules are kept beside the table in the form of the declared ones.
    The table's partitions are swapped once all their new files are complete.
    """
    use_utc(spark)
    work = new_work_dir(spark, "rebalance_shards")
    table, _ = ingest_landed(spark, data_dir, "page_timings", work)
    shards = read_landed(spark, data_dir, "partition_rules").where(F.col("table_name") == "page_timings").count()
    bounds = written(catalog.balanced_bounds(store.read_table(spark, table, RAW_NARROW), "page_timings", shards), "balanced-bounds")
    if bounds.take(1):
        store.check_idle(spark, table)
        catalog.rule_texts(bounds).write.parquet(f"{work}/partition_rules.parquet")
        rules = catalog.shard_bounds(read_landed(spark, work, "partition_rules"))
        rows = store.read_table(spark, table, RAW_NARROW, with_parts=True).withColumn("shard_id", catalog.shard_expression(rules, "page_timings"))
        order = ["time_part", "shard_id", "time"]
        store.overwrite_partitions(rows.repartitionByRange(*order).sortWithinPartitions(*order), table, RAW_NARROW)
    held = store.read_table(spark, table, RAW_NARROW).groupBy("shard_id").agg(F.count("*").alias("rows"))
    return bounds.join(held, "shard_id").select("shard_id", "lower_bound", "upper_bound", "rows")


def ingest_round(spark: SparkSession, landing: str, table: str, quarantine: str, shard: Column, ledger: str, number: int) -> None:
    """Offer a landing folder to the raw timings table and enter in ``ledger`` what this round (from 1 on) added per day.

    A round that stopped is repeated under its number: the table takes each
    landed file once, and the entry compares it with the round before.
    """
    store.append_landed(spark, landing, NARROW, table, lambda rows, key: ingest_batch(spark, rows, table, RAW_NARROW, shard, quarantine, key))

    def by_day(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(utc_day("time").alias("day")).agg(F.count("*").alias(name))

    landed = by_day(spark.read.schema(as_nullable(NARROW)).parquet(landing).where(F.col("time").isNotNull()), "landed_rows")
    found = landed.join(by_day(store.read_table(spark, table, RAW_NARROW), "stored_rows"), "day", "left").fillna(0, "stored_rows")
    if number > 1:
        found = found.join(spark.read.parquet(f"{ledger}/round={number - 1}").select("day", F.col("stored_rows").alias("earlier")), "day", "left")
    else:
        found = found.withColumn("earlier", F.lit(0))
    appended = F.col("stored_rows") - F.coalesce("earlier", F.lit(0))
    found.select("day", "landed_rows", appended.cast("bigint").alias("appended_rows"), "stored_rows").write.mode("overwrite").parquet(f"{ledger}/round={number}")


# ------------------------------------------------------------------ catalog reports


def retention_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed storage policy row per table from the declared options."""
    return catalog.retention_policies(read_landed(spark, data_dir, "table_options"))


def shard_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric bounds of every range-partition rule."""
    return catalog.shard_bounds(read_landed(spark, data_dir, "partition_rules"))


def shard_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per declared shard of each table, with null-key rows and the share of the table."""
    use_utc(spark)
    bounds = catalog.shard_bounds(read_landed(spark, data_dir, "partition_rules"))
    out = None
    for name in ("page_timings", "page_events", "perf_rollup_1m"):
        rows = read_landed(spark, data_dir, name).where(F.col("time").isNotNull())
        counted = rows.groupBy(catalog.shard_expression(bounds, name).alias("shard_id")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("shard_key").isNull(), 1).otherwise(0)).cast("bigint").alias("null_key_rows"),
        )
        rules = bounds.where(F.col("table_name") == name).select("table_name", "shard_id")
        per = rules.join(counted, "shard_id", "left").select(
            "table_name",
            "shard_id",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("null_key_rows", F.lit(0)).cast("bigint").alias("null_key_rows"),
        )
        out = per if out is None else out.unionByName(per)
    total = F.sum("rows").over(Window.partitionBy("table_name"))
    return out.select(
        "table_name", "shard_id", "rows", "null_key_rows", (F.col("rows") / total).cast("double").alias("share")
    )


# ------------------------------------------------------------------ checks against the raw data


def rollup_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rollup rows that differ from a fresh rollup, over the minutes the raw data covers.

    A series is one list here, equal to another with the same nulls, so that fresh
    rows are compared where they were grouped: only stored ones are shuffled for it."""
    use_utc(spark)
    series = F.array(*SERIES).alias("series")
    raw = read_landed(spark, data_dir, "page_timings")
    fresh = metric_rollup(raw.select("*", series), dims=("series",))
    covered = raw.select(time_bin("time", 60).alias("time")).distinct()
    stored = read_landed(spark, data_dir, "perf_rollup_1m").join(covered, "time", "left_semi")
    value_cols = [c for c in names(ROLLUP) if c not in ROLLUP_KEY]
    f = fresh.select("series", "time", F.struct(*value_cols).alias("fv"))
    s = stored.select(series, "time", F.struct(*value_cols).alias("sv"))
    j = f.join(s, (f["series"] == s["series"]) & (f["time"] == s["time"]), "full_outer")
    status = (
        F.when(s["sv"].isNull(), F.lit("missing_in_sink"))
        .when(f["fv"].isNull(), F.lit("extra_in_sink"))
        .when(~f["fv"].eqNullSafe(s["sv"]), F.lit("different"))
    )
    tags = F.coalesce(f["series"], s["series"])
    found = j.select(*[tags[i].alias(k) for i, k in enumerate(SERIES)], F.coalesce(f["time"], s["time"]).alias("time"), status.alias("status"))
    return found.where(F.col("status").isNotNull())


def sink_shard_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rollup rows whose shard changes when a fresh rollup replaces them."""
    use_utc(spark)
    from perfroll.functions.expressions import any_valid

    raw = read_landed(spark, data_dir, "page_timings").where(any_valid())
    fresh = raw.groupBy(*ROLLUP_KEY[:-1], time_bin("time", 60).alias("time")).agg(
        F.max("shard_key").alias("new_shard_key")
    )
    stored = read_landed(spark, data_dir, "perf_rollup_1m").select(*ROLLUP_KEY, F.col("shard_key").alias("old_shard_key"))
    j = stored.join(fresh, null_safe_keys(stored, fresh, ROLLUP_KEY), "inner").select(
        *[stored[k] for k in ROLLUP_KEY], "old_shard_key", "new_shard_key"
    )
    bounds = catalog.shard_bounds(read_landed(spark, data_dir, "partition_rules"))
    moved = j.select(
        "*",
        catalog.shard_expression(bounds, "perf_rollup_1m", "old_shard_key").alias("old_shard_id"),
        catalog.shard_expression(bounds, "perf_rollup_1m", "new_shard_key").alias("new_shard_id"),
    )
    return moved.where(F.col("old_shard_id") != F.col("new_shard_id")).select(
        *ROLLUP_KEY, "old_shard_key", "new_shard_key", "old_shard_id", "new_shard_id"
    )
