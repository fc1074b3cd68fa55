"""All stages over a small made-up corpus."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(10)
    stems = {"en": ["the", "and", "with", "ing", "this"], "de": ["und", "der", "nicht", "ung", "für"]}
    some = lambda lang, n: " ".join("".join(rng.choices(stems[lang], k=3)) for _ in range(n))
    benchmark, passage = some("en", 40), some("en", 70)
    rows = [(i, some(lang := ("en", "de")[i % 2], 80), lang, f"s{i % 3}") for i in range(60)]
    rows += [(60, rows[0][1].replace(" ", "  "), "en", "s0"), (61, None, "en", "s0"), (62, "123", "en", "s0"), (63, benchmark, "en", "s1"), (64, rows[1][1], "de", "s1")]
    rows += [(65, f"{passage}\n{some('en', 60)}", "en", "s1"), (66, f"{some('en', 60)}\n{passage}", None, None)]
    docs = spark.createDataFrame([(i, t, a, s, len(t or "")) for i, t, a, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    clean = {i for i in range(67)} - {60, 61, 62, 63, 64}
    assert {r.doc_id for r in mixed} <= clean and len({r.doc_id for r in mixed}) > 40
    for r in mixed:
        assert r.n_chars == len(r.text) and r.lang in ("en", "de")
        assert (passage in r.text) == (r.doc_id == 65)


def test_each_stage_takes_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
