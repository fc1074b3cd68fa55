"""Upkeep of stored tables: expiry, compaction, shard ranges, tiers and repeated ingest.  All rows are made up."""

from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from perfroll.plans import storage
from perfroll.schemas import METRICS, NARROW, ROLLUP, as_nullable, names
from perfroll.session import new_work_dir
from perfroll.sources import catalog, store

HOURLY = replace(storage.LAYOUTS["page_timings"], grain=3600)
NOON = datetime(2026, 11, 9, 12)


def timings(spark, rows):
    """Rows of (time, shard_key)."""
    full = [tuple({"time": t, "env": "prod", "lcp": 100, "shard_key": k}.get(c) for c in names(NARROW)) for t, k in rows]
    return spark.createDataFrame(full, as_nullable(NARROW))


def add(spark, table, rows, key):
    store.append_batch(spark, store.with_layout(timings(spark, rows), HOURLY, F.lit(0)), table, HOURLY, key)


def files(spark, table):
    return {path for path, _ in store._FS(spark, table).list_files(table, ".parquet") if "time_part=" in path}


def test_maintenance_of_partitions(spark):
    table = f"{new_work_dir(spark, 'test')}/timings"
    hour = timedelta(hours=1)
    for key in range(3):
        add(spark, table, [(NOON - 2 * hour, 1), (NOON, 1), (NOON + hour / 2, key), (NOON + hour, key)], f"batch-{key}")
    add(spark, table, [(NOON + 2 * hour, 1)] * 2, "single")
    before = files(spark, table)
    report = store.maintain(spark, table, HOURLY, 3600, NOON + 1.25 * hour, 1 << 30).orderBy("window_start").collect()
    assert [(r.window_start, r.action, r.rows_before, r.rows_after, r.files_before) for r in report] == [
        (NOON - 2 * hour, "dropped", 3, 0, 3),
        (NOON, "trimmed", 6, 3, 3),
        (NOON + hour, "kept", 3, 3, 3),
        (NOON + 2 * hour, "kept", 2, 2, 1),
    ]
    assert [r.files_after for r in report] == [0, 1, 1, 1]
    left = files(spark, table)
    assert len(left) == 3 and len(left & before) == 1
    assert Counter(r.time for r in store.read_table(spark, table, HOURLY).collect()) == {NOON + hour / 2: 3, NOON + hour: 3, NOON + 2 * hour: 2}


def test_files_with_enough_rows_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(store, "MERGED_VALUES", 10 * len(names(NARROW)))
    table = f"{new_work_dir(spark, 'test')}/timings"
    for key in range(2):
        add(spark, table, [(NOON + timedelta(seconds=i), key) for i in range(10)], f"batch-{key}")
    report = store.maintain(spark, table, HOURLY, None, NOON, 1 << 30).collect()
    assert [(r.action, r.rows_after, r.files_before, r.files_after) for r in report] == [("kept", 20, 2, 2)]
    monkeypatch.undo()
    assert store.compact(spark, table, HOURLY, 1 << 30) == 1


def test_merged_files_do_not_share_a_task(spark, monkeypatch):
    """An hour that needs more files than a shuffle has partitions."""
    monkeypatch.setattr(store, "MERGED_VALUES", 10 * len(names(NARROW)))
    table = f"{new_work_dir(spark, 'test')}/timings"
    rows = [(NOON + timedelta(seconds=i), i) for i in range(200)]
    for i in range(0, 200, 8):
        add(spark, table, rows[i : i + 8], f"batch-{i}")
    assert store.compact(spark, table, HOURLY, 1 << 30) == 1
    sizes = [r["count"] for r in store.read_table(spark, table, HOURLY, with_files=True).groupBy("file").count().collect()]
    assert len(sizes) == 20 and max(sizes) <= 20
    assert Counter((r.time, r.shard_key) for r in store.read_table(spark, table, HOURLY).collect()) == Counter(rows)


def test_no_file_above_the_limit(spark):
    table = f"{new_work_dir(spark, 'test')}/timings"
    rows = [(NOON + timedelta(milliseconds=i * i % 3_600_000), i * 7919 % 100_003) for i in range(8000)]
    add(spark, table, rows, "all")
    limit = 20_000
    assert store.partition_files(spark, table, HOURLY).first().largest > limit
    assert store.compact(spark, table, HOURLY, limit) == 1
    assert store.partition_files(spark, table, HOURLY).first().largest <= limit
    assert Counter((r.time, r.shard_key) for r in store.read_table(spark, table, HOURLY).collect()) == Counter(rows)


def test_balanced_bounds(spark):
    keys = [None] * 5 + [7] * 40 + list(range(-20, 20)) + [3, 3, 900]
    rows = timings(spark, [(NOON, k) for k in keys])
    bounds = catalog.balanced_bounds(rows, "t", 6)
    order = lambda k: (k is not None, k or 0)
    slots = {}
    for k in sorted(set(keys), key=order):
        slots.setdefault(6 * sum(order(x) < order(k) for x in keys) // len(keys), k)
    lows = [None, *list(slots.values())[1:]]
    found = bounds.orderBy("shard_id").collect()
    assert [tuple(r)[1:] for r in found] == list(zip(range(len(lows)), lows, [*lows[1:], None], strict=True))
    assert catalog.shard_bounds(catalog.rule_texts(bounds)).orderBy("shard_id").collect() == found
    assert catalog.balanced_bounds(rows.limit(0), "t", 6).collect() == []


def test_old_minutes_become_hours_once(spark, tmp_path):
    minutes, hours = f"{tmp_path}/minutes", f"{tmp_path}/hours"
    state = '{"alpha":0.01,"max_buckets":128,"level":0,"buckets":[{"i":%d,"n":1}]}'
    times = [NOON, NOON + timedelta(minutes=1), NOON + timedelta(minutes=61)]
    given = [{"env": None, "time": t, "lcp_state": (state % i).encode(), "max_lcp": i, "min_lcp": i, "shard_key": i} for i, t in enumerate(times, 1)]
    rows = spark.createDataFrame([tuple(g.get(c) for c in names(ROLLUP)) for g in given], as_nullable(ROLLUP))
    store.upsert(spark, rows, minutes)
    for _ in range(2):
        storage.merge_expired_minutes(spark, minutes, hours, 60, None, NOON + timedelta(minutes=90))
        (merged,) = store.read_table(spark, hours, storage.ROLLUP_1M).collect()
        assert (merged.time, merged.max_lcp, merged.min_lcp, merged.shard_key, merged.env) == (NOON, 2, 1, 2, None)
        assert merged.lcp_state.decode() == (state % 1).replace("}]", '},{"i":2,"n":1}]')
        assert all(merged[f"max_{m}"] is None for m in METRICS[1:])
        assert [r.time for r in store.read_table(spark, minutes, storage.ROLLUP_1M).collect()] == times[2:]


def test_ingest_in_rounds(spark, tmp_path):
    landing, table, ledger = (f"{tmp_path}/{name}" for name in ("landing", "table", "ledger"))

    def offer(number):
        storage.ingest_round(spark, landing, table, f"{table}_quarantine", F.lit(0), ledger, number)
        return {tuple(r)[1:] for r in spark.read.parquet(f"{ledger}/round={number}").orderBy("day").collect()}

    timings(spark, [(NOON, 1), (NOON, 1)]).coalesce(1).write.parquet(landing)
    assert offer(1) == {(2, 2, 2)}
    timings(spark, [(NOON, 2), (NOON + timedelta(days=1), 2)]).coalesce(1).write.mode("append").parquet(landing)
    assert offer(2) == offer(2) == {(3, 1, 3), (1, 1, 1)}
    assert offer(3) == {(3, 0, 3), (1, 0, 1)}
