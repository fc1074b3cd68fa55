"""Budgets against a plain top-down division, and what the seeded epochs hold."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from perfroll.llm import mixing


def divide(budget, rooms, weights):
    """What each name gets: full ones first, the rest by weight."""
    given, open_names = {}, set(rooms)
    while open_names:
        part = budget / sum(weights[n] for n in open_names)
        full = {n for n in open_names if rooms[n] <= part * weights[n] * (1 + 1e-12)}
        if not full:
            return given | {n: part * weights[n] for n in open_names}
        given |= {n: rooms[n] for n in full}
        budget -= sum(rooms[n] for n in full)
        open_names -= full
    return given


def test_shortage_goes_to_siblings_first(spark):
    sizes = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 50, ("b", "y"): 40, ("c", "x"): 5000, ("d", "x"): 900}
    weights = {("a",): 2.0, ("a", "x"): 3.0, ("d",): 0.0}
    leaves = spark.createDataFrame([(*k, v) for k, v in sizes.items()], "level0 string, level1 string, size long")
    found = {(r.level0, r.level1): r.budget for r in mixing.leaf_budgets(leaves, ["level0", "level1"], weights, 1200, 2).collect()}
    tops = divide(1200, {"a": 2020, "b": 180, "c": 10000}, {"a": 2, "b": 1, "c": 1})
    wanted = {}
    for top, budget in tops.items():
        rooms = {k[1]: 2 * v for k, v in sizes.items() if k[0] == top}
        part = divide(budget, rooms, {n: weights.get((top, n), 1) for n in rooms})
        wanted |= {(top, n): b for n, b in part.items()}
    assert found == pytest.approx(wanted)
    assert sum(found.values()) == pytest.approx(1200)


def test_epochs(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 3 else "small") for i in range(900)]
    rows += [(900, None, "big"), (901, "", None), (902, "w " * 100_000, "huge"), (903, "null " * 5, None), (4, rows[4][1], "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("EPOCH", F.lit("x")).withColumn("_whole", F.lit("y"))
    mixed = mixing.mix(docs, {"source": F.col("source")}, {("huge",): 0.0}, total=6000, epochs=3)
    tokens, seen = Counter(), defaultdict(set)
    for r in mixed.collect():
        tokens[r.source] += len((r.text or "").split())
        seen[r.source, r.epoch].add(r.doc_id)
    size = Counter()
    for _, t, s in rows:
        size[s] += len((t or "").split())
    assert set(tokens) == {"big", "small", None}
    assert tokens[None] == 3 * size[None]
    rest = 6000 - tokens[None]
    given = divide(rest, {"big": 3 * size["big"], "small": 3 * size["small"]}, {"big": 1, "small": 1})
    for source, budget in given.items():
        assert budget <= tokens[source] < budget + 15
        assert len(seen[source, 0]) >= 300 and sorted(e for s, e in seen if s == source) == list(range(-(-int(budget) // size[source])))
    assert mixed.exceptAll(mixing.mix(docs.repartition(5), {"source": F.col("source")}, {("huge",): 0.0}, total=6000, epochs=3)).count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs, {"source": F.col("source")}, {}).count() == 0
