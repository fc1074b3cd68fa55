"""Toxicity scores on held-out made-up texts, in which toxic ones hold made-up insults with changing endings."""

import random

from pyspark.sql import functions as F

from perfroll.llm import toxicity


def made_up(rng, toxic):
    syllables = ["ta", "ren", "iso", "mu", "kel", "or", "th", "ing", "la", "be"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 120))]
    for _ in range(len(words) // 20 + 1 if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(["Grobnik", "zwurfel", "plixat"]) + rng.choice(syllables))
    return " ".join(words)


def test_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(1200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(2001, None, 1), (2002, "", 0), (2003, "plixat", None), (2004, "ta ren", 7), (None, "plixat", 0)], "doc_id long, text string, toxic int")
    known = labelled.where("doc_id < 800").union(odd)
    model = toxicity.train(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    found = toxicity.score_texts(labelled.where("doc_id >= 800").withColumn("SCORE", F.lit("old")), model)
    assert found.columns == ["doc_id", "text", "toxic", "score"]
    got = found.collect()
    assert len(got) == 400 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.score >= 0.7 for r in got if r.toxic) >= 76
    assert sum(r.score >= 0.7 for r in got if not r.toxic) <= 4

    long = "iso mu " * 200_000
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "... !"), (4, long), (5, "kel or"), (5, "kel or")], "doc_id long, text string")
    scores = toxicity.score_texts(docs, model).collect()
    assert len(scores) == 6 and max(r.score for r in scores) < 0.7
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    labelled = spark.createDataFrame([(1, "a b", 0), (2, "a b c", 1)], "doc_id long, text string, toxic int")
    for examples in (labelled, labelled.limit(0)):
        assert toxicity.train(examples, examples) is None
    assert {r.score for r in toxicity.score_texts(labelled, None).collect()} == {0}


def test_stretches():
    assert list(toxicity.stretches("abcdefgh", {" abcd", "abcde", "defgh"})) == [" abcdefgh"]
    assert list(toxicity.stretches("abcdxxefghi", {" abcd", "efghi"})) == [" abcd", "efghi"]
    assert list(toxicity.stretches("ab", {" abcd"})) == []
