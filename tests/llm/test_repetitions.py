"""Periodic runs against a plain search over all starts and periods of made-up texts."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perfroll.llm import repetitions


def plain_runs(words):
    """Every longest stretch with a period, for its smallest period only."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1) if end > start + period else start + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=4), st.integers(1, 7)), max_size=6))
def test_runs_equal_plain_search(parts):
    words = [w for part, times in parts for w in part * times]
    assert repetitions.find_runs(np.array(words, dtype=np.int64)) == plain_runs(words)


def test_long_texts():
    rng = random.Random(3)
    words = [rng.randrange(5000) for _ in range(3000)]
    words[500:1500] = (words[500:537] * 40)[:1000]
    words[2000:2400] = [7] * 400
    assert repetitions.find_runs(np.array(words)) == plain_runs(words)
    assert repetitions.find_runs(np.zeros(300_000, dtype=np.int64)) == [(0, 300_000, 1)]


def test_collapsed_texts(spark):
    rows = [
        (1, "a  b\ta b\na b a b a b end"),
        (2, "A a A a A a"),
        (3, None),
        (4, ""),
        (5, " \n "),
        (6, "x\u00a0y " * 6),
        (7, "no no no no no"),
        (7, "no no no no no"),
        (8, "go " * 100_000 + "on"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("RUNS", F.lit(0))
    found = repetitions.collapse_runs(docs)
    assert [c.lower() for c in found.columns] == ["doc_id", "text", "runs", "collapsed"]
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert found.count() == len(rows)
    assert got == {
        1: ([(0, 10, 2)], "a b end"),
        2: ([], "A a A a A a"),
        3: ([], ""),
        4: ([], ""),
        5: ([], ""),
        6: ([(0, 6, 1)], "x\u00a0y"),
        7: ([], "no no no no no"),
        8: ([(0, 100_000, 1)], "go on"),
    }
    assert repetitions.collapse_runs(docs.limit(0)).count() == 0
