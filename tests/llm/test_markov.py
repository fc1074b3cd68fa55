"""The hidden Markov model against sums over all state paths, and on held-out made-up texts."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from perfroll.llm import markov


def small_model():
    rng = np.random.default_rng(5)
    return markov.Model(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(4), 3).T)


def paths(sequence, model):
    for states in itertools.product(range(3), repeat=len(sequence)):
        chance = model.first[states[0]] * model.emits[sequence[0], states[0]]
        for a, b, symbol in zip(states, states[1:], sequence[1:], strict=False):
            chance *= model.moves[a, b] * model.emits[symbol, b]
        yield states, chance


def test_likelihood_and_counts_over_all_paths():
    model, sequences = small_model(), [[0, 3, 1, 1, 2], [2], [1, 0, 3]]
    symbols, bounds = np.array(sum(sequences, [])), np.array([0, 5, 6, 9])
    first, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for sequence, got in zip(sequences, markov.log_likelihood(symbols, bounds, model), strict=True):
        total = sum(c for _, c in paths(sequence, model))
        assert math.isclose(got, math.log(total))
        for states, chance in paths(sequence, model):
            first[states[0]] += chance / total
            for a, b in itertools.pairwise(states):
                moves[a, b] += chance / total
            for symbol, state in zip(sequence, states, strict=True):
                emits[symbol, state] += chance / total
    got = markov.expected_counts(symbols, bounds, model)
    assert np.allclose(got.first, first) and np.allclose(got.moves, moves) and np.allclose(got.emits, emits)


def test_texts(spark, monkeypatch):
    monkeypatch.setattr(markov, "KNOWN_WORDS", 30)
    monkeypatch.setattr(markov, "SYMBOLS", 15)
    rng = random.Random(6)
    topics = [[f"{t}{i}" for i in range(25)] for t in "Äbc"]
    rows = [(i, " ".join(rng.choices(topics[i % 3], k=rng.choice([5, 60, 300])))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "new words b1"), (203, "b2\n" * 50_000), (7, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("Score", F.lit(1)).withColumn("row", F.lit(2))
    found = markov.score_texts(docs, F.col("doc_id") % 5 != 2, states=4).collect()
    assert len(found) == len(rows)

    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in rows}
    counts = Counter(w for i, t in rows if i % 5 != 2 for w in tokens[i])
    total = sum(counts.values())
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
    held = [r for r in found if r.doc_id % 5 == 2 and r.doc_id < 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)


def test_states_for_what_comes_late_in_texts(spark):
    rng = random.Random(3)
    # Every text begins with the same 600 words; its topics only show after them.
    start = " ".join(rng.choices("abcdefgh", k=600))
    topics = [[f"{t}{i}" for i in range(20)] for t in "xyz"]
    rows = [(i, " ".join([start, *rng.choices(topics[i % 3], k=300)])) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = markov.score_texts(docs, F.col("doc_id") % 5 != 2, states=6).where("doc_id % 5 = 2").collect()
    # Knowing the topic, a word is three times as likely as by its count alone.
    assert sum(r.score - r.base_score for r in held) > 0.8 * math.log10(3) * 300 * len(held)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = markov.score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0) and row.score < 0
    assert markov.score_texts(docs.limit(0), F.lit(True)).count() == 0
