"""Language identification against a plain sum over segmentations, and on held-out made-up texts."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from perfroll.llm import language

PIECES = sorted({bytes([b]) for b in range(256)} | {b" th", b"the", b"he", b" der", b"der", "é".encode()})


def plain(run, chances):
    sums = [1.0] + [0.0] * len(run)
    for end in range(1, len(run) + 1):
        for n in range(1, end + 1):
            sums[end] += sums[end - n] * chances.get(run[end - n : end], 0)
    return sums[-1]


def test_word_scores_sum_all_segmentations():
    rng = np.random.default_rng(1)
    chances = rng.dirichlet(np.ones(len(PIECES)), 2).T
    words = ["the", "thethe", "a", "dérder", "there" * 20]
    got = language.word_scores(pa.array(words, pa.large_string()), language.Segmenter(PIECES), chances)
    for k in range(2):
        table = dict(zip(PIECES, chances[:, k], strict=True))
        for word, score in zip(words, got[:, k], strict=True):
            spaced = (" " + word).encode()
            wanted = sum(math.log(plain(spaced[i : i + 32], table)) for i in range(0, len(spaced), 32))
            assert math.isclose(score, wanted, rel_tol=1e-9)


def test_expected_pieces_are_derivatives():
    """The expected uses of a piece are its probability times the derivative of the log-likelihood."""
    chances = np.random.default_rng(2).dirichlet(np.ones(len(PIECES)), 1).T
    segmenter, words = language.Segmenter(PIECES), pa.array(["the", "thethe", "derthe"], pa.large_string())
    times = np.array([[1.0], [2.0], [3.0]])
    got = language.expected_pieces(words, times, segmenter, chances)
    for piece in (b"the", b"he", b"t", b" th", b"q"):
        more = chances.copy()
        more[PIECES.index(piece)] *= 1 + 1e-6
        change = (language.word_scores(words, segmenter, more) - language.word_scores(words, segmenter, chances)) / 1e-6
        assert math.isclose(got[PIECES.index(piece), 0], float((change * times).sum()), abs_tol=1e-4)


def test_held_out_languages(spark):
    rng = random.Random(4)
    stems = {"en": ["the", "and", "with", "ing", "this"], "de": ["und", "der", "nicht", "ung", "für"], "fr": ["les", "des", "été", "une", "que"]}
    rows = []
    for i in range(300):
        lang = rng.choice(list(stems))
        rows.append((i, " ".join("".join(rng.choices(stems[lang], k=2)) for _ in range(30)), lang))
    rows += [(300, None, "en"), (301, "", "en"), (302, "12 !!", "de"), (303, "the and " * 40_000, None), (304, rows[0][1], None), (304, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("SCORE", F.lit("old"))
    found = language.identify(docs, F.col("doc_id") % 2 == 0).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert sum(by_id[i].lang_pred == rows[i][2] for i in range(300)) >= 297
    assert [(by_id[i].lang_pred, by_id[i].score) for i in (300, 301, 302)] == [("und", 0)] * 3
    assert by_id[303].lang_pred == "en" and by_id[304].lang_pred == rows[0][2]
    assert all(0 <= r.score <= 1 for r in found)

    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(305)) - {300, 301, 302}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "the", None), (2, "..", None)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in language.identify(docs, F.lit(True)).collect()} == {("und", 0)}
    assert [r.doc_id for r in language.keep_identified(docs).collect()] == [1]
    assert language.identify(docs.limit(0), F.lit(True)).count() == 0
