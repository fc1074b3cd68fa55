"""Toxic documents by compression distance.

Two zstandard dictionaries are made: one of the words of ordinary texts, one of
the stretches of words which toxic texts repeat and ordinary ones hardly have.
Each window of a text, one word, is compressed with the ordinary dictionary
alone and with both.  A window that gets shorter with the toxic one resembles
toxic text, also where it is a new form of a known stem.  Labelled
texts that the dictionaries were not trained on calibrate how much of that makes
a text toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfroll.llm.tokens import ALPHANUMERIC, add_columns, slices, split_words
from perfroll.llm.work import written

#: Learn from about so many distinct texts of each label at most.
EXAMPLES = 10_000
#: Every so-manieth of them is kept for calibration.
CALIBRATION = 4
#: Letters in a piece of a word; longer stretches are made of overlapping pieces.
PIECE = 5
#: A piece is toxic if that many texts with it are toxic, and it is so many times as frequent there as elsewhere.
LEAST, TIMES = 3, 10
#: Bytes of each dictionary, and words of which it is made, the most frequent ones.
DICTIONARY, WORDS = 64 << 10, 20_000
#: Bytes by which a window must shrink to be a clear sign.
CLEAR = 3
#: Each window is followed by so many bytes that both dictionaries end in, since zstandard stores a block that hardly shrinks as it is.
TAIL = 32


@dataclass(frozen=True)
class Model:
    ordinary: bytes
    toxic: bytes
    #: Of the constant and the measures of a text.
    weights: tuple[float, ...] = (-10.0, 0.0, 0.0, 0.0)


def sample(docs: DataFrame, labels: DataFrame, key: str, text: str, toxic: str) -> DataFrame:
    """About ``EXAMPLES`` distinct texts of each label, chosen by a hash of the text.

    Only keys and hashes are joined with the labels; the few texts chosen are then
    picked out of ``docs``.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).where("text is not null")
    marked = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)").groupBy("key").agg(F.max("toxic").alias("toxic"))
    hashed = texts.select("key", F.xxhash64("text").alias("hash")).join(marked, "key").groupBy("toxic", "hash").agg(F.min("key").alias("key"))
    hashed = written(hashed, "toxicity-labels")
    sizes = {r["toxic"]: r["count"] for r in hashed.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, EXAMPLES / max(1, sizes.get(1, 0)))).otherwise(min(1.0, EXAMPLES / max(1, sizes.get(0, 0))))
    chosen = hashed.where(F.col("hash").bitwiseAND(0xFFFFFF) / F.lit(0x1000000) < share).select("key", "toxic", F.pmod(F.shiftright("hash", 24), F.lit(CALIBRATION)).alias("part"))
    return written(texts.join(F.broadcast(chosen), "key").select("text", "toxic", "part"), "toxicity-examples")


def word_counts(examples: DataFrame) -> DataFrame:
    """In how many toxic texts and in how many others each word occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, first = split_words(part.column("text"), ALPHANUMERIC)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                found = pa.table({"word": words.cast(pa.string()), "text": text}).group_by(["word", "text"]).aggregate([])
                toxic = part.column("toxic").to_numpy()[found.column("text").to_numpy()].astype(np.int64)
                found = pa.table({"word": found.column("word"), "toxic": toxic, "other": 1 - toxic})
                yield from found.group_by("word").aggregate([("toxic", "sum"), ("other", "sum")]).to_batches()

    counted = examples.select("text", "toxic").mapInArrow(run, "word string, toxic_sum bigint, other_sum bigint")
    return counted.groupBy("word").agg(F.sum("toxic_sum").alias("toxic"), F.sum("other_sum").alias("other"))


def stretches(word: str, pieces: set[str]) -> Iterator[str]:
    """The longest parts of a word, the space before it included, that consist of ``pieces``."""
    word, begin, end = f" {word}", 0, 0
    for at in range(len(word) - PIECE + 1):
        if word[at : at + PIECE] in pieces:
            if at >= end:
                if end:
                    yield word[begin:end]
                begin = at
            end = at + PIECE
    if end:
        yield word[begin:end]


def content(found: Counter) -> bytes:
    """A dictionary's content: what is most frequent stands last, where zstandard refers to it at the lowest cost."""
    return "".join(s for s, _ in sorted(found.items(), key=lambda x: (x[1], x[0]))).encode()[-DICTIONARY:]


def train_dictionaries(examples: DataFrame) -> Model | None:
    """The two dictionaries, or None if no stretch is toxic."""
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    words = written(word_counts(examples), "toxicity-words")
    spelt = F.concat(F.lit(" "), "word")
    cut = F.transform(F.sequence(F.lit(1), F.length(spelt) - PIECE + 1), lambda i: F.substr(spelt, i, F.lit(PIECE)))
    cut = words.where(F.length(spelt) >= PIECE).select("word", "toxic", "other", F.explode(F.array_distinct(cut)).alias("piece"))
    rate = (F.sum("toxic") / max(1, sizes.get(1, 0))) / ((F.sum("other") + 1) / max(1, sizes.get(0, 0)))
    toxic = cut.groupBy("piece").agg(F.sum("toxic").alias("n"), rate.alias("rate")).where((F.col("n") >= LEAST) & (F.col("rate") >= TIMES))
    toxic = toxic.orderBy(F.desc("n"), "piece").limit(WORDS)
    pieces = {r["piece"] for r in toxic.collect()}
    holders = cut.join(toxic, "piece", "left_semi").select("word", "toxic").distinct().orderBy(F.desc("toxic"), "word").limit(WORDS).collect()
    found: Counter = Counter()
    for row in holders:
        for part in stretches(row["word"], pieces):
            found[part] += row["toxic"]
    found = Counter({part: n for part, n in found.items() if n >= LEAST})
    if not found:
        return None
    common = words.where("other > 0").orderBy(F.desc("other"), "word").limit(WORDS).collect()
    return Model(content(Counter({f" {r['word']}": r["other"] for r in common})).rjust(TAIL), content(found))


def measure(model: Model):
    """A function from texts to an array with a row for each text.

    A row has the mean gain of the text's windows, the same with only the clear
    gains counted, and the second largest gain.
    """
    tail = model.ordinary[-TAIL:]
    dictionaries = (model.ordinary + tail, model.ordinary + model.toxic + tail)
    settings = zstandard.ZstdCompressionParameters.from_level(12, source_size=64, dict_size=DICTIONARY, min_match=3, write_content_size=False, write_dict_id=False)
    ordinary, both = (zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings) for d in dictionaries)

    @lru_cache(1 << 18)
    def gain(word: str) -> int:
        window = f" {word} ".encode() + tail
        return len(ordinary.compress(window)) - len(both.compress(window))

    def run(texts: pa.Array) -> np.ndarray:
        words, first = split_words(texts, ALPHANUMERIC)
        coded = words.dictionary_encode()
        gains = np.array([gain(w) for w in coded.dictionary.to_pylist()], dtype=float)[coded.indices.to_numpy()] if len(words) else np.zeros(0)
        found = np.zeros((len(texts), 3))
        for row, (start, end) in enumerate(zip(first[:-1], first[1:])):
            if end > start:
                own = gains[start:end]
                found[row] = own.mean(), own[own >= CLEAR].sum() / len(own), np.partition(np.append(own, 0.0), -2)[-2]
        return found

    return run


def chances(measures: np.ndarray, weights) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.column_stack([np.ones(len(measures)), measures]) @ np.asarray(weights), -30, 30)))


def calibrate(model: Model, examples: DataFrame) -> Model:
    """The model with the weights of a logistic regression of the label on the measures."""
    found = add_columns(examples.select("text", "toxic"), "text", lambda texts, m=model: list(measure(m)(texts).T), {"mean": "double", "clear": "double", "second": "double"}, keep_text=False).toPandas()
    x, y = found[["mean", "clear", "second"]].to_numpy(), found["toxic"].to_numpy()
    weights, given = np.zeros(4), np.column_stack([np.ones(len(x)), x])
    for _ in range(30):  # Newton's steps; a light pull to 0 bounds the weights where labels can be told apart perfectly
        p = chances(x, weights)
        pull = np.diag([1e-6, 1e-3, 1e-3, 1e-1])
        step = np.linalg.solve(given.T @ (given * (p * (1 - p))[:, None]) + pull, given.T @ (y - p) - pull @ weights)
        weights = weights + step
    return Model(model.ordinary, model.toxic, tuple(weights))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model | None:
    """A model from the texts of ``docs`` that ``labels`` marks as toxic (1) or not (0), or None if nothing tells toxic texts apart.

    A key marked both ways is toxic; null texts and other marks are ignored.
    """
    examples = sample(docs, labels, key, text, toxic)
    model = train_dictionaries(examples.where("part > 0"))
    return model and calibrate(model, examples.where("part = 0"))


def score_texts(docs: DataFrame, model: Model | None, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the chance (0 to 1) that the whole text is toxic.

    A null or empty text has the score of a text without any sign of toxicity.
    Without a model every score is 0.  Repeated rows each get a result; a column
    named like the new one is replaced.
    """
    if model is None:
        return docs.withColumn(score, F.lit(0.0))
    made: list = []

    def run(texts: pa.Array) -> list:
        if not made:
            made.append(measure(model))
        return [chances(made[0](texts), model.weights)]

    return add_columns(docs, text, run, {score: "double"})
