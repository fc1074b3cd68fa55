"""Landed files are taken once, upserts keep one row per key, parsers read whole texts.  All rows are made up."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from perfroll.plans.storage import LAYOUTS
from perfroll.schemas import NARROW, ROLLUP, WIDE, as_nullable, names
from perfroll.sources import store
from perfroll.streaming.ingest import ingest_batch, read_quarantine

LAYOUT = LAYOUTS["page_timings"]


def timings(spark, times):
    rows = spark.createDataFrame([(t,) for t in times], "time timestamp")
    given = {"time": F.col("time"), "env": F.lit("prod"), "lcp": F.lit(100).cast("bigint"), "shard_key": F.lit(1).cast("bigint")}
    return rows.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in NARROW.fields))


def test_each_landed_file_is_taken_once(spark, tmp_path):
    landing, table = f"{tmp_path}/landing", f"{tmp_path}/table"

    def ingest():
        publish = lambda rows, key: ingest_batch(spark, rows, table, LAYOUT, F.lit(0), f"{table}_quarantine", key)
        return store.append_landed(spark, landing, NARROW, table, publish)

    noon = datetime(2026, 11, 9, 12)
    timings(spark, [noon, noon, None]).coalesce(1).write.parquet(landing)
    assert ingest() == 1 and ingest() == 0
    assert store.read_table(spark, table, LAYOUT).count() == 2
    timings(spark, [noon.replace(hour=15)]).coalesce(1).write.mode("append").parquet(landing)

    def stop(rows, key):
        raise RuntimeError("stopped on purpose")

    with pytest.raises(RuntimeError):
        store.append_landed(spark, landing, NARROW, table, stop)
    timings(spark, [noon.replace(hour=16)]).coalesce(1).write.mode("append").parquet(landing)
    assert ingest() == 2 and ingest() == 0
    assert sorted(r.time.hour for r in store.read_table(spark, table, LAYOUT).collect()) == [12, 12, 15, 16]
    assert read_quarantine(spark, f"{table}_quarantine", LAYOUT).count() == 1


def test_only_new_files_are_read(spark, tmp_path):
    landing, table, read = f"{tmp_path}/landing", f"{tmp_path}/table", []
    publish = lambda rows, key: read.append({f.rsplit("/", 1)[1] for f in rows.inputFiles()})
    files = lambda: {p.name for p in (tmp_path / "landing").rglob("*.parquet")}
    noon = datetime(2026, 11, 9, 12)
    timings(spark, [noon] * 8).repartition(3).write.parquet(landing)
    first = files()
    store.append_landed(spark, landing, NARROW, table, publish)
    timings(spark, [noon]).coalesce(1).write.parquet(f"{landing}/day=2026-11-09")
    store.append_landed(spark, landing, NARROW, table, publish)
    replaced = next((tmp_path / "landing").glob("*.parquet"))
    replaced.with_name(f".{replaced.name}.crc").unlink()  # the old file's checksum
    timings(spark, [noon] * 2).coalesce(1).write.parquet(f"{tmp_path}/other")
    shutil.copy(next((tmp_path / "other").glob("*.parquet")), replaced)
    store.append_landed(spark, landing, NARROW, table, publish)
    assert read == [first, files() - first, {replaced.name}]


def test_missing_column_is_named(spark, tmp_path):
    timings(spark, [datetime(2026, 11, 9)]).drop("lcp").write.parquet(f"{tmp_path}/landing")
    with pytest.raises(ValueError, match="lcp"):
        store.append_landed(spark, f"{tmp_path}/landing", NARROW, f"{tmp_path}/table", lambda rows, key: None)


def test_lookup_skips_files(spark, tmp_path):
    """Sessions are made-up numbers, spread so that no file's range of them rules any out."""
    table, layout = f"{tmp_path}/table", LAYOUTS["page_events"]
    made = spark.range(40_000).select(F.timestamp_seconds(F.col("id") % 20 * 3600).alias("time"), F.sha1(F.col("id").cast("string")).alias("session"))
    rows = made.select(*((F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in WIDE.fields))
    store.append_batch(spark, store.with_layout(rows, layout, F.lit(0)), table, layout, "all")
    wanted = made.where("id in (7, 27, 31)").select("session")
    assert sorted(r.session for r in store.find_rows(spark, table, layout, "session", wanted).collect()) == sorted(r.session for r in wanted.collect())

    found = store.read_table(spark, table, layout).where(F.col("session") == wanted.first().session)
    found.collect()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 3 * 2000


def rollup_rows(spark, rows):
    made = spark.createDataFrame(rows, "env string, time timestamp, shard_key bigint, max_lcp bigint")
    have = set(made.columns)
    return made.select(*((F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name) for f in as_nullable(ROLLUP).fields))


def test_upsert(spark, tmp_path):
    table, layout = f"{tmp_path}/sink", LAYOUTS["perf_rollup_1m"]
    one, two = datetime(2026, 11, 9, 1), datetime(2026, 11, 10, 1)
    store.upsert(spark, rollup_rows(spark, [(None, one, 1, 5), ("a", one, 1, 6), ("a", two, 1, 7)]), table, layout)
    store.upsert(spark, rollup_rows(spark, [(None, one, 9, 50), ("b", one, 1, 60)]), table, layout)
    found = {(r.env, r.time, r.shard_key, r.max_lcp) for r in store.read_table(spark, table, layout).collect()}
    assert found == {(None, one, 9, 50), ("a", one, 1, 6), ("b", one, 1, 60), ("a", two, 1, 7)}
    with pytest.raises(ValueError, match="more than once"):
        store.upsert(spark, rollup_rows(spark, [("a", one, 1, 1), ("a", one, 2, 2)]), table, layout)


def test_upsert_compares_keys_where_their_hashes_meet(spark, tmp_path, monkeypatch):
    """A hash leaves nulls out, so ("a", null) and (null, "a") have the same one."""
    monkeypatch.setattr(store, "STAGED_ROWS", 2)
    table, layout, at = f"{tmp_path}/sink", LAYOUTS["perf_rollup_1m"], datetime(2026, 11, 9, 1)

    def rows(*series):
        made = rollup_rows(spark, [(env, at, 1, value) for env, _, value in series]).coalesce(1)
        services = F.create_map(*[F.lit(x) for _, service, value in series for x in (value, service or "")])
        return made.withColumn("service_name", F.nullif(services[F.col("max_lcp")], F.lit("")))

    new = store.upsert(spark, rows(("a", None, 1), (None, "a", 2), ("b", None, 3), ("c", None, 4), ("d", None, 5)), table, layout)
    assert len(new.inputFiles()) == 3
    shared = store.shared_keys(new, store.read_table(spark, table, layout).where("env = 'b'"), layout.key)
    assert sorted(r.new_rows for r in shared.collect()) == [1, 2]
    exchange = shared._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "env" not in exchange.splitlines()[1]
    store.upsert(spark, rows((None, "b", 6), ("c", None, 7)), table, layout)
    found = {(r.env, r.service_name, r.max_lcp) for r in store.read_table(spark, table, layout).collect()}
    assert found == {("a", None, 1), (None, "a", 2), ("b", None, 3), ("c", None, 7), ("d", None, 5), (None, "b", 6)}
