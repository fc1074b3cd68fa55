"""Near vectors against all pairs of a small made-up table."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from perfroll.llm import vectors


@pytest.mark.parametrize(("block", "leaf"), [(4096, 512), (16, 4)])
def test_same_as_all_pairs(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    monkeypatch.setattr(vectors, "LEAF_ROWS", leaf)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(25, 16))
    made = [(centres[i % 25] + rng.normal(size=16) * 0.12 * (i % 3)).astype(np.float32).tolist() for i in range(300)]
    made += [made[3]] * 20 + [(np.float32(2) * np.float32(made[5])).tolist(), [-x for x in made[5]]]
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [math.nan] * 16, [math.inf] + [0.0] * 15, made[0][:8], [1e-30] * 16, [1e30] * 16]
    rows = [(1000 - i, v) for i, v in enumerate(made + odd)]
    rows.append(rows[3])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit(1)).repartition(3)

    usable = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v in rows]
    links = {i: set() for i in range(len(rows))}
    for i in range(len(rows)):
        for j in range(i):
            if usable[i] and usable[j] and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.float64(rows[i][1]), np.float64(rows[j][1])
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                    links[i].add(j)
                    links[j].add(i)
    smallest = {i: rows[i][0] for i in links}
    for _ in rows:
        new = {i: min([smallest[i], *(smallest[j] for j in links[i])]) for i in links}
        if new == smallest:
            break
        smallest = new
    got = sorted((r.key, r.n_links, r.component) for r in vectors.near_vectors(table).collect())
    assert got == sorted((rows[i][0], len(links[i]), smallest[i]) for i in links)
    assert len(set(smallest.values())) > 20


def test_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
