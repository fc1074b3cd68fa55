"""Passages of test items against a plain search over made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from perfroll.llm import contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, size, slack=0):
    """(n_words, hit words, items found) of a text."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        test = words(passage)
        for i in range(max(1, len(test) - size + 1)) if test else []:
            window = test[i : i + size]
            for at in range(len(own) - len(window) + 1):
                if all(w in own[max(0, at + k - slack) : at + k + slack + 1] for k, w in enumerate(window)):
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
    return len(own), len(hit), found


def tables():
    rng = random.Random(3)
    some = lambda n: [rng.choice("the of Straße naïve x1 42 over under red blue".split()) for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([3, 4, 5, 6, 9, 0, 1, 30])] + [(8, None), (9, "--"), (3, "the of the x1"), (2, "rare")]
    docs = []
    for i in range(60):
        text = some(rng.choice([0, 1, 4, 40]))
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text) + 1) : 0] = words(rng.choice(items)[1])
        docs.append((i, ", ".join(text)))
    return [*docs, (60, None), (61, "the " * 3_000), (5, docs[5][1])], items


@pytest.mark.parametrize(("slack", "block"), [(0, 8 << 20), (0, 40), (1, 8 << 20)])
def test_same_as_plain_search(spark, monkeypatch, slack, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    docs, items = tables()
    docs = [d for d in docs if d[0] != 61] if slack else docs
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("given", F.lit("x")).repartition(3)
    found = contamination.find_passages(table, spark.createDataFrame(items, "item_id long, text string"), size=4, slack=slack)
    rows = found.select("given.doc_id", "n_words", contamination.words_in_passages().alias("hit"), "passages").collect()
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in docs)
    texts = dict(docs)
    for r in rows:
        assert (r.n_words, r.hit, {p["item"] for p in r.passages}) == plain(texts[r.doc_id], items, 4, slack), r.doc_id


def test_contaminated_rows_go(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    docs = [(1, passage), (2, "clean"), (3, passage + " x" * 400), (4, None), (5, ""), (6, passage + " x" * 100)]
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("contaminated", F.lit(0))
    assert sorted(r.doc_id for r in contamination.drop_contaminated(table, items).collect()) == [2, 3, 4, 5]
    assert contamination.drop_contaminated(table, items.limit(0)).count() == 6
    assert contamination.drop_contaminated(table.limit(0), items).count() == 0
