"""The one-minute rollup against a brute-force Python rollup on small built rows."""

import json
import math
from datetime import datetime

from pyspark.sql import types as T

from perfroll.operators.rollup import metric_rollup
from perfroll.schemas import METRICS, NARROW

ALPHA = 0.01
MAX_BUCKETS = 128
LOG_GAMMA = 0.020000666706669435  # ln((1 + alpha) / (1 - alpha)) for alpha = 0.01


def brute_state(values):
    """Bucket every value, then halve indices until at most 128 buckets remain."""
    counts = {}
    for v in values:
        i = math.ceil(math.log(v) / LOG_GAMMA)
        counts[i] = counts.get(i, 0) + 1
    level = 0
    while len(counts) > MAX_BUCKETS:
        merged = {}
        for i, n in counts.items():
            j = math.ceil(i / 2)
            merged[j] = merged.get(j, 0) + n
        counts, level = merged, level + 1
    return {"level": level, "buckets": sorted(counts.items())}


def brute_rollup(rows):
    groups = {}
    for r in rows:
        vals = {m: r[m] for m in METRICS if r[m] is not None and 0 < r[m] < 3_000_000}
        if not vals:
            continue
        t = r["time"]
        minute = t.replace(second=0, microsecond=0)
        key = (r["env"], r["service_name"], r["city"], r["page"], minute)
        g = groups.setdefault(key, {"shard_key": None, **{m: [] for m in METRICS}})
        for m, v in vals.items():
            g[m].append(v)
        if r["shard_key"] is not None:
            g["shard_key"] = r["shard_key"] if g["shard_key"] is None else max(g["shard_key"], r["shard_key"])
    return groups


def _row(t, env="prod", svc="web", city="Oslo", page="/", shard=1, **metrics):
    base = {"time": t, "env": env, "service_name": svc, "city": city, "page": page, "shard_key": shard}
    base.update({m: metrics.get(m) for m in METRICS})
    return base


def odd_rows():
    t = datetime(2026, 11, 9, 12, 0, 5)
    rows = [
        _row(t, lcp=100, fmp=200),
        _row(t, lcp=100, fmp=200),  # an exact repeat counts twice
        _row(t.replace(second=59, microsecond=999000), lcp=3_000_000, fcp=1),  # upper bound is invalid
        _row(t.replace(minute=1), env="Prod ", lcp=0, fid=-5, tti=2_999_999),  # text compared exactly
        _row(t, env=None, city=None, lcp=5, shard=None),  # null tags group together
        _row(t, env=None, city=None, fp=7, shard=9),
        _row(t, page="/none", lcp=0, fmp=None),  # no valid metric: dropped
    ]
    # a wide spread of values in one minute forces the bucket count over 128
    rows += [_row(t, page="/wide", lcp=int(1.5**k) + 1, shard=k) for k in range(1, 36)]
    rows += [_row(t, page="/wide", lcp=v, shard=3) for v in range(1, 400, 3)]
    return rows


def test_rollup_matches_brute_force(spark):
    rows = odd_rows()
    df = spark.createDataFrame([tuple(r[f.name] for f in NARROW.fields) for r in rows], T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in NARROW.fields]))
    got = {
        (r["env"], r["service_name"], r["city"], r["page"], r["time"]): r.asDict()
        for r in metric_rollup(df).collect()
    }
    want = brute_rollup(rows)
    assert set(got) == set(want)
    for key, g in want.items():
        out = got[key]
        assert out["shard_key"] == g["shard_key"]
        for m in METRICS:
            if not g[m]:
                assert out[f"{m}_state"] is None and out[f"max_{m}"] is None and out[f"min_{m}"] is None
                continue
            assert out[f"max_{m}"] == max(g[m]) and out[f"min_{m}"] == min(g[m])
            state = json.loads(bytes(out[f"{m}_state"]).decode("utf-8"))
            expect = brute_state(g[m])
            assert state["level"] == expect["level"]
            assert [(b["i"], b["n"]) if isinstance(b, dict) else tuple(b) for b in state["buckets"]] == expect["buckets"]
            assert state["max_buckets"] == MAX_BUCKETS


def test_wide_group_collapses(spark):
    rows = [_row(datetime(2026, 11, 9, 1, 2, 3), lcp=v) for v in range(1, 2_999_999, 997)]
    df = spark.createDataFrame([tuple(r[f.name] for f in NARROW.fields) for r in rows], T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in NARROW.fields]))
    out = metric_rollup(df).collect()
    assert len(out) == 1
    state = json.loads(bytes(out[0]["lcp_state"]).decode("utf-8"))
    assert len(state["buckets"]) <= MAX_BUCKETS
    assert sum(b["n"] if isinstance(b, dict) else b[1] for b in state["buckets"]) == len(rows)
    assert state["level"] == brute_state([r["lcp"] for r in rows])["level"]
