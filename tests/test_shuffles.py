"""Minutes are grouped after one shuffle of the rows as they are.  All rows are made up."""

import math

import pytest
from pyspark.sql import functions as F

from perfroll.functions import sketch as S
from perfroll.operators import rollup as R
from perfroll.plans import reports, storage
from perfroll.schemas import METRICS, NARROW, ROLLUP
from perfroll.sources.landed import read_landed


@pytest.fixture
def folder(spark, tmp_path):
    """Timings, each landed twice: 150 rows of one minute and a row in each of 20 others; fid is never valid."""
    at = F.timestamp_seconds(F.when(F.col("id") < 150, 0).otherwise(F.col("id") * 60))
    given = {"time": at, "env": F.lit("prod"), "lcp": F.col("id") % 100 + 1, "tti": F.lit(7), "fid": F.lit(0), "shard_key": F.col("id")}
    rows = spark.range(170).select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in NARROW.fields))
    rows.union(rows).write.parquet(f"{tmp_path}/page_timings.parquet")
    return str(tmp_path)


def shuffled(df):
    """What the plan does before each of its shuffles, the last one first."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange ")[1:]


def test_rollup_shuffles_rows_once(spark, folder):
    rollup = R.metric_rollup(read_landed(spark, folder, "page_timings"))
    assert len(shuffled(rollup)) == 1
    busy = rollup.where("time = timestamp_seconds(0)").collect()
    assert [(r.max_lcp, r.min_lcp, r.max_tti, r.fid_state, r.shard_key) for r in busy] == [(100, 1, 7, None, 149)]
    assert b'"buckets":[{"i":98,"n":300}]' in busy[0].tti_state
    assert rollup.count() == 21


def test_timings_of_a_row_are_grouped_together(spark, folder):
    timings = read_landed(spark, folder, "page_timings")
    rollup, states = R.metric_rollup(timings), R.sketch_states(timings)
    grouped = rollup._jdf.queryExecution().optimizedPlan().toString()
    assert grouped.count("Aggregate [") == 1 and "Generate" not in grouped
    assert states._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
    busy = states.where("time = timestamp_seconds(0)").collect()
    assert {r.metric: r.n for r in busy} == {"lcp": 300, "tti": 300}
    wide = rollup.where("time = timestamp_seconds(0)").first()
    assert {r.metric: r.state for r in busy} == {"lcp": wide.lcp_state, "tti": wide.tti_state}


def test_a_bucket_listed_twice_is_added_up(spark):
    buckets = F.expr("array(struct(3, 1L), struct(3, 2L), struct(5, 1L))").cast(S.BUCKETS_TYPE)
    state = spark.range(1).select(S.stored_state(buckets)).first()[0]
    assert bytes(state).endswith(b'"level":0,"buckets":[{"i":3,"n":3},{"i":5,"n":1}]}')


def test_small_groups_are_not_counted_before_the_shuffle(spark, folder):
    counts = reports.minute_valid_counts(spark, folder)
    copies = reports.raw_duplicate_report(spark, folder)
    for df in (counts, copies, R.metric_extrema(read_landed(spark, folder, "page_timings"))):
        assert len(shuffled(df)) == 1 and "Aggregate" not in shuffled(df)[0]
    busy = counts.where("time = timestamp_seconds(0)").first()
    assert (busy.rows, *(busy[f"n_{m}"] for m in METRICS)) == (300, 300, 0, 0, 0, 300, 0)
    assert [r.copies for r in copies.collect()] == [2] * 170


def test_validation_parses_each_state_once(spark, tmp_path):
    good = '{"alpha":0.01,"max_buckets":128,"level":0,"buckets":[{"i":231,"n":1},{"i":266,"n":2}]}'
    given = {"time": F.timestamp_seconds(F.lit(0)), "lcp_state": F.encode(F.lit(good), "UTF-8"), "min_lcp": F.lit(100), "max_lcp": F.lit(203) + F.col("id") * 100}
    rows = spark.range(2).select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ROLLUP.fields))
    rows.write.parquet(f"{tmp_path}/perf_rollup_1m.parquet")
    wrong = reports.sink_state_validation(spark, str(tmp_path))
    assert [(r.metric, r.reason) for r in wrong.collect()] == [("lcp", "extreme_outside")]
    assert wrong._jdf.queryExecution().executedPlan().toString().count("from_json(StructField(alpha") == 1


def test_drift_check_compares_rows_where_they_were_grouped(spark, folder):
    """Stored: the minute of 300 rows, once as it is and once of another city, and a minute with a wrong timing."""
    fresh = R.metric_rollup(read_landed(spark, folder, "page_timings"))
    busy, other = fresh.where("time = timestamp_seconds(0)"), fresh.where("time = timestamp_seconds(9000)")
    stored = busy.union(busy.withColumn("city", F.lit("Oslo"))).union(other.withColumn("max_lcp", F.lit(1).cast("bigint")))
    stored.write.parquet(f"{folder}/perf_rollup_1m.parquet")
    drift = storage.rollup_drift_check(spark, folder)
    found = {(r.city, int(r.time.timestamp())): r.status for r in drift.collect()}
    assert found == {("Oslo", 0): "extra_in_sink", (None, 9000): "different"} | {(None, 60 * i): "missing_in_sink" for i in range(151, 170)}
    plan = storage.rollup_drift_check(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 3  # raw rows, their minutes and stored rows
