"""Generated load: ticks sent one slice at a time add up to the whole run, once."""

import os
from perfroll.sources.load_source import LoadReader


def catalog(spark):
    """Made-up runs: two of one spec, one with another start, one that names no spec."""
    entries = [("time", "TIMESTAMP(3)", "Timestamp"), ("env", "STRING", "Tag"), ("lcp", "BIGINT", "Field"), ("odd", "DOUBLE", "Field")]
    listed = ",".join('{"name":"%s","type":"%s","semantic":"%s"}' % e for e in entries)
    specs = spark.createDataFrame([(1, "t", '{"table_schema":[%s],"gen_by":["env"]}' % listed)], "spec_id long, table_name string, spec_json string")
    runs = [(1, 1, 0, 0, 0, 3, 10, 25, 6), (2, 1, 7, 1000, 50, 0, 5, 5, 4), (3, 9, 0, 0, 0, 0, 5, 5, 4)]
    return spark.createDataFrame(runs, "run_id long, spec_id long, seed long, start_index long, max_out_of_order_ms long, max_timeline long, rows_per_req long, rps long, ticks long"), specs


def test_rate(monkeypatch):
    reader = LoadReader([{"run_id": 5, "start": 10, "per_tick": 100, "rows": 450}], 1.0, 3)
    clock = iter([50.0, 50.5, 51.2, 58.0, 58.1])
    monkeypatch.setattr("time.time", lambda: next(clock))
    at, spans = reader.initialOffset(), []
    for _ in range(5):
        rows, at = reader.read(at)
        spans += rows
    monkeypatch.setattr("time.time", lambda: 107.5)
    resumed = LoadReader([{"run_id": 5, "start": 10, "per_tick": 100, "rows": 4500}], 1.0, 3, 6, 100.0)
    assert [resumed.read({"5": 610})[1], resumed.read({"5": 810})[1]] == [{"5": 810}, {"5": 810}]
    assert spans == [(5, 10, 109), (5, 110, 209), (5, 210, 459)] and at == {"5": 460}
