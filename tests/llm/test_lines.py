"""Line deduplication against a plain search for repeated runs over made-up texts."""

import random

from pyspark.sql import functions as F

from perfroll.llm import lines


def plain(docs, least):
    """Lines left of each text: those in no run of ``least`` words that stands earlier."""
    split = {i: [(n, x.strip(), len(x.split())) for n, x in enumerate((t or "").split("\n")) if x.split()] for i, t in docs.items()}
    first, left = {}, {}
    for i in sorted(docs):
        own, gone = split[i], set()
        for at in range(len(own)):
            end, words = at, 0
            while end < len(own) and words < least:
                words, end = words + own[end][2], end + 1
            if words < least:
                break
            window = tuple(x for _, x, _ in own[at:end])
            if window in first:
                source, start = first[window]
                low, high = at, end
                while low > 0 and start - (at - low) > 0 and own[low - 1][1] == split[source][start - (at - low) - 1][1]:
                    low -= 1
                while high < len(own) and start + high - at < len(split[source]) and own[high][1] == split[source][start + high - at][1]:
                    high += 1
                gone |= set(range(own[low][0], own[high - 1][0] + 1))
            else:
                first[window] = (i, at)
        left[i] = None if docs[i] is None else "\n".join(x for n, x in enumerate(docs[i].split("\n")) if n not in gone)
    return left


def test_same_as_plain_search(spark):
    rng = random.Random(8)
    some = lambda: " ".join(rng.choice(["ö", "b", "c", "d"]) for _ in range(rng.choice([1, 1, 3, 12])))
    shared = [[some() for _ in range(n)] for n in (1, 3, 8, 20)] + [["only ten words stand in this one line of text"]]
    docs = {}
    for i in range(80):
        rows = []
        for _ in range(rng.randrange(6)):
            rows += rng.choice(shared) if rng.random() < 0.6 else [some(), "", " "]
        docs[i] = "\n".join(rows)
    docs |= {80: None, 81: "", 82: "\n\n", 83: "same\n" * 500, 84: docs[3], 85: "long " * 50_000, 86: "long " * 50_000}
    table = spark.createDataFrame([*docs.items(), (5, docs[5])], "doc_id long, text string").withColumn("ID", F.lit(1)).withColumn("gone", F.lit(2))
    found = lines.drop_repeated_lines(table.repartition(4), least_words=10)
    assert found.columns == [*table.columns, "n_removed"]
    rows = found.collect()
    assert len(rows) == len(docs) + 1
    wanted = plain(docs, 10)
    for r in rows:
        assert r.text == wanted[r.doc_id], r.doc_id
    assert sum(r.n_removed > 0 for r in rows) > 20
    assert wanted[86] == ""


def test_empty_table(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
