"""Token links and their counts against a plain comparison of all pairs of tokens."""

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perfroll.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts):
    """For each text its columns in order, by comparing every token with every other."""
    one = Tokenizer.from_file(FILES[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    sides = alignment.ByteLevel(FILES[0]).tokens, alignment.Pieces(FILES[1]).tokens
    found, counts = [], Counter()
    for text in texts:
        ids = [one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text)] if text else [[], []]
        if any(b"".join(side[i] for i in own) != f" {text}".encode() for side, own in zip(sides, ids)):
            ids = [[], []]
        spans = []
        for side, own in zip(sides, ids):
            ends = np.cumsum([0, *(len(side[i]) for i in own)]).tolist()
            spans.append(list(zip(own, ends[:-1], ends[1:])))
        links = [(a, b) for a, s, e in spans[0] for b, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        counts.update(links)
        found.append((len(ids[0]), len(ids[1]), len(cuts), links, ";".join(groups)))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(a, b, n, len(links), groups, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for a, b, n, links, groups in found]


def texts():
    rng = random.Random(2)
    words = ["the", "Überraschung", "naïve", "running", "12345", "\n", "  ", "ĝis", "東京都", "🙂", "é", "<|endoftext|>", "<s>", "don't", "\x00"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(60)]
    return [*made, *made[:5], None, "", " ", "a▁b", " x", "the " * 500]


def test_links_equal_plain_comparison(spark, monkeypatch):
    made = texts()
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").withColumn("N_A", F.lit("old")).withColumn("held", F.lit(1)).repartition(3)
    found = alignment.align_texts(docs)
    assert found.columns == ["doc_id", "held", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    got = {r.doc_id: tuple(r)[2:] for r in found.collect()}
    assert [got[i] for i in range(len(made))] == plain_alignment(made)
    assert alignment.align_texts(docs.limit(0)).count() == 0


def test_runs_are_merged_in_any_number():
    rng = np.random.default_rng(1)
    links, wanted = [], Counter()
    for _ in range(150):
        pairs, n = np.unique(rng.integers(0, 400, 60), return_counts=True)
        links.append(alignment.pack_sums(pairs, n))
        wanted.update(dict(zip(pairs.tolist(), n.tolist())))
    while len(links) > 1:
        links = [alignment.merge(links[:7]), *links[7:]]
    assert dict(zip(*(x.tolist() for x in alignment.unpack_sums(links[0])))) == wanted


def test_same_tokens_as_the_vocabulary_file():
    plain = Tokenizer.from_file(FILES[0])
    plain.encode_special_tokens = True
    rng = random.Random(4)
    made = ["".join(chr(rng.choice([rng.randrange(0x300), rng.randrange(0xD7FF), 0x20, 0x0A, 0x3000, 0x1F600])) for _ in range(40)) for _ in range(2000)]
    assert alignment.ByteLevel(FILES[0]).encode(made) == [plain.encode(f" {t}", add_special_tokens=False).ids for t in made]
