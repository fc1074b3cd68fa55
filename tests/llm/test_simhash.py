"""Fingerprints and groups against a plain Python calculation over made-up texts."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from perfroll.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    smallest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= radius and smallest[j] < smallest[i]:
                    smallest[i], changed = smallest[j], True
    return smallest


def texts():
    rng = random.Random(5)
    words = [f"Wörd{i}" for i in range(300)] + ["İx", "a b", "z"]
    made = {}
    for i in range(0, 240, 4):
        base = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 40, 300]))]
        made[i] = " ".join(base)
        made[i + 1] = "\n".join(base)
        base[rng.randrange(len(base))] = "changed"
        made[i + 2] = " ".join(base)
        made[i + 3] = " \t".join([*base, "end"])
    return made | {1000: None, 1001: "", 1002: " \n", 1003: "one " * 200_000}


def test_groups_equal_plain_calculation(spark):
    made = texts()
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string").withColumn("Key", F.lit(1)).repartition(3)
    got = {r["key"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in made.items()}
    assert {i: r["fingerprint"] % 2**64 for i, r in got.items()} == prints
    assert {i: r["component"] for i, r in got.items()} == plain_groups(prints, 3)
    assert len({r["component"] for r in got.values()}) < len(got)


def test_one_row_of_each_group_stays(spark):
    made = texts()
    rows = [*made.items(), *list(made.items())[:8], (None, "quite another text"), (None, "quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ROW", F.lit("x"))
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = plain_groups({i: plain_fingerprint(t) for i, t in made.items()}, 3)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(groups.values()))
    assert kept.where("doc_id is null").count() == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.keep_one_of_each_group(docs).count() == 0
