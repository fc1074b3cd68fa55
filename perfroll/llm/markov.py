"""Scoring texts with a hidden Markov language model.

Latent states emit words; states and emissions are trained by Baum-Welch, each
round summing expected counts over all partitions of the training texts.  The
most frequent words have an emission of their own in every state.  All others
share one symbol, and a word's share of it follows its training count, so every
text has an exact probability however many different words the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfroll.llm.tokens import SPACED, add_columns, slices, split_words
from perfroll.llm.work import free_name, written

#: Words whose counts every task knows, and how many of them have their own emissions.
KNOWN_WORDS, SYMBOLS = 200_000, 30_000
#: Training cuts texts into runs of this many tokens; scoring never does.
RUN_TOKENS = 128
#: The end of a text, as a token.
END = ""


@dataclass
class Model:
    """First-state, transition[from, to] and emission[symbol, state] probabilities.

    For expected counts, ``fit`` is the log-likelihood of what was counted.
    """

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray
    fit: float = 0.0


def by_length(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences from long to short: their indices and starts, and how many are longer than each position."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    alive = len(lengths) - np.cumsum(np.bincount(lengths))[:-1] if len(lengths) else np.zeros(0, dtype=np.int64)
    return order, bounds[:-1][order], alive


def log_likelihood(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """Natural logarithm of each sequence's probability, by the scaled forward recursion."""
    order, starts, alive = by_length(bounds)
    total, now = np.zeros(len(order)), None
    for t, n in enumerate(alive):
        now = (np.broadcast_to(model.first, (n, len(model.first))) if t == 0 else now[:n] @ model.moves) * model.emits[symbols[starts[:n] + t]]
        scale = now.sum(axis=1)
        total[:n] += np.log(scale)
        now /= scale[:, None]
    result = np.empty(len(order))
    result[order] = total
    return result


def expected_counts(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> Model:
    """Baum-Welch counts of first states, transitions and emissions over all sequences."""
    _, starts, alive = by_length(bounds)
    states = len(model.first)
    ones = np.ones((states, 1))
    ahead, seen, scales = [], [], []
    for t, n in enumerate(alive):
        seen.append(model.emits.take(symbols[starts[:n] + t], axis=0))
        now = (model.first if t == 0 else ahead[-1][:n] @ model.moves) * seen[-1]
        scales.append(now @ ones)
        # Dividing both by the scale here saves doing so on the way back.
        share = 1 / scales[-1]
        now *= share
        seen[-1] *= share
        ahead.append(now)
    moves, chosen, weights = np.zeros((states, states)), [], []
    behind = np.ones((0, states))
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        here = np.ones((n, states))
        if len(behind):
            m = len(behind)
            later = behind * seen[t + 1]
            moves += ahead[t][:m].T @ later
            np.matmul(later, model.moves.T, out=here[:m])
        behind = here
        chosen.append(symbols[starts[:n] + t])
        weights.append(ahead[t] * behind)
    emits = np.zeros(model.emits.shape)
    if chosen:
        ids, shares = np.concatenate(chosen), np.concatenate(weights).T.copy()
        for k in range(states):
            emits[:, k] = np.bincount(ids, shares[k], len(emits))
    fit = float(sum(np.log(s).sum(dtype=np.float64) for s in scales))
    return Model(weights[-1].sum(axis=0) if weights else np.zeros(states), moves * model.moves, emits, fit)


def model_from(counts: Model, shares: np.ndarray, prior: float = 50.0) -> Model:
    """Probabilities from expected counts, each state's emissions drawn towards the words' overall shares."""
    first, moves, emits = counts.first + 0.1, counts.moves + 0.1, counts.emits + prior * shares[:, None]
    return Model(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def cut_runs(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All symbols of a list column, and bounds that also cut every ``RUN_TOKENS`` tokens."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    symbols = lists.values.to_numpy()[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    counts = -(-np.diff(bounds) // RUN_TOKENS)
    inside = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * RUN_TOKENS
    return symbols, np.append(np.repeat(bounds[:-1], counts) + inside, len(symbols))


def train(texts: DataFrame, shares: np.ndarray, states: int, least_gain: float = 0.001) -> Model:
    """A model of the ``symbols`` of ``texts``, from random starting values.

    Every round covers all texts.  The last is the one that raises their
    log-likelihood by no more than this share of it, and by no more than the round
    before: early rounds can gain little until the states begin to differ.
    """
    random = np.random.default_rng(7)
    near = np.full((states, states), 0.05 / max(1, states - 1)) + np.eye(states) * 0.95
    emits = shares[:, None] * random.uniform(0.5, 1.5, (len(shares), states))
    model = Model(np.full(states, 1 / states), near / near.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    fit, gain = -np.inf, np.inf
    while True:

        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            fit, first, moves, emits = np.zeros(states), np.zeros(states), np.zeros((states, states)), np.zeros((len(shares), states))
            for batch in batches:
                symbols, bounds = cut_runs(batch.column("symbols"))
                # Few runs at a time, so long texts take no more memory than short ones.
                for at in range(0, len(bounds) - 1, 2000):
                    found = expected_counts(symbols, bounds[at : at + 2001], model)
                    fit[0] += found.fit
                    first += found.first
                    moves += found.moves
                    emits += found.emits
            rows = np.vstack([fit, first, moves, emits])
            kept = np.flatnonzero(rows.any(axis=1))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows[kept].ravel()), states).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(kept), lists], ["place", "n"])

        sums = texts.select("symbols").mapInArrow(count, "place bigint, n array<double>").groupBy("place")
        sums = sums.agg(F.array(*(F.sum(F.col("n")[k]) for k in range(states))).alias("n")).toArrow()
        if not sums.num_rows:
            return model
        rows = np.zeros((2 + states + len(shares), states))
        rows[sums.column("place").to_numpy()] = sums.column("n").combine_chunks().flatten().to_numpy().reshape(-1, states)
        model = model_from(Model(rows[1], rows[2 : 2 + states], rows[2 + states :]), shares)
        before, gain, fit = gain, rows[0, 0] - fit, rows[0, 0]
        if gain <= min(before, least_gain * -fit):
            return model


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of the column ``text``; the end of a text is the word ``""``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                words, _ = split_words(part.column("text"), SPACED)
                found = words.value_counts()
                values = pa.concat_arrays([found.field("values"), pa.array([END], pa.large_string())]).cast(pa.string())
                yield pa.RecordBatch.from_arrays([values, pa.concat_arrays([found.field("counts"), pa.array([part.num_rows])])], ["word", "n"])

    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> pa.Table:
    """The most frequent of ``counts`` (word, n), at most ``most``, from the most frequent on.

    Words are taken by levels of frequency, each about 1.6 % above the next, and
    a level only as a whole, so no task ever sorts them all.
    """
    level = F.floor(F.log("n") * 64)
    total, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return counts.where(level >= least if least is not None else F.lit(False)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])


def score_texts(docs: DataFrame, learn_from: Column, text: str = "text", states: int = 12) -> DataFrame:
    """The rows of ``docs`` without their text, scored by a model of the texts where ``learn_from`` holds.

    New columns, which replace others of their names: ``n_tokens``, ``n_known``
    (tokens that the training texts hold), ``train_tokens``, ``base_score`` and
    ``score``: base-10 logarithms of the text's probability by smoothed word
    counts alone and by the hidden Markov model.  A null text is an empty one:
    just an end.  Repeated rows each get a result.
    """
    training = docs.where(learn_from).select(F.col(text).cast("string").alias("text"))
    counts = written(word_counts(training), "word-counts")
    tokens, types = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    top = frequent_words(counts.where(F.col("word") != END), KNOWN_WORDS)
    ends = counts.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    known_words = pa.array(top.column("word").to_pylist(), pa.large_string())
    known_counts = top.column("n").to_numpy().astype(np.float64)
    own = min(SYMBOLS, len(known_words))
    # Symbols: words with own emissions, then the end of a text, then every other word.
    rare_tokens, rare_types = tokens - ends - known_counts[:own].sum(), max(0, types - own - (ends > 0))
    symbol_counts = np.concatenate([known_counts[:own], [ends, rare_tokens]]) + 1
    rare_share = np.log10(rare_tokens + rare_types + 1)

    def encode(texts: pa.Array) -> list:
        words, bounds = split_words(texts, SPACED)
        coded = words.dictionary_encode()
        ids = pc.fill_null(pc.index_in(coded.dictionary, value_set=known_words), len(known_words)).to_numpy()[coded.indices.to_numpy()]
        ends_at = bounds + np.arange(len(bounds))
        symbols = np.insert(np.where(ids < own, ids, own + 1), bounds[1:], own).astype(np.int32)
        found = ids < len(known_words)
        logs = np.log10(np.append(known_counts, 0) + 1)[ids]
        unknown = np.append(0, np.cumsum(~found))[bounds]

        def sums(values: np.ndarray) -> np.ndarray:
            total = np.append(0, np.cumsum(values))
            return total[bounds[1:]] - total[bounds[:-1]]

        others = pa.ListArray.from_arrays(pa.array(unknown.astype(np.int32)), words.filter(pa.array(~found)).cast(pa.string()))
        return [pa.ListArray.from_arrays(pa.array(ends_at.astype(np.int32)), pa.array(symbols)), others, sums(found).astype(np.int64), sums(logs), sums(np.where(ids >= own, logs, 0.0)), sums(ids >= own).astype(np.int64)]

    fields = {"symbols": "array<int>", "others": "array<string>", "n_found": "bigint", "logs": "double", "rare_logs": "double", "n_rare": "bigint"}
    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c.lower() not in {*results, text.lower()}]
    # Own names for the passed-through columns, so that none can clash.
    given = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("given") if kept else F.lit(0).alias("given"), F.coalesce(learn_from, F.lit(False)).alias("learnt"), F.col(f"`{text}`").alias("text"))
    encoded = written(add_columns(given, "text", encode, fields, 8 << 20, keep_text=False), "encoded-texts")
    model = train(encoded.where("learnt"), symbol_counts / symbol_counts.sum(), states)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("symbols")
            bounds = lists.offsets.to_numpy().astype(np.int64)
            scores = log_likelihood(lists.values.to_numpy()[bounds[0] : bounds[-1]], bounds - bounds[0], model) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*batch.schema.names[:-1], "model"])

    columns = ["row", "given", "n_found", "logs", "rare_logs", "n_rare", F.size("symbols").cast("bigint").alias("n_tokens"), "symbols"]
    rows = encoded.select(*columns)
    scored = rows.mapInArrow(likelihood, rows.drop("symbols").withColumn("model", F.lit(0.0)).schema)
    rare = encoded.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
    log_count = F.log10(F.coalesce("n", F.lit(0)) + 1)
    rare = rare.groupBy("row").agg(F.sum(log_count).alias("other_logs"), F.count("n").alias("other_known"))
    logs, end_known = F.coalesce("other_logs", F.lit(0.0)), int(ends > 0)
    every = float(np.log10(tokens + types + 1))
    return scored.join(rare, "row", "left").select(
        *(F.col("given")[c].alias(c) for c in kept),
        "n_tokens",
        (F.col("n_found") + F.coalesce("other_known", F.lit(0)) + end_known).alias("n_known"),
        F.lit(int(tokens)).cast("bigint").alias("train_tokens"),
        (F.col("logs") + logs + float(np.log10(ends + 1)) - F.col("n_tokens") * every).alias("base_score"),
        (F.col("model") + F.col("rare_logs") + logs - F.col("n_rare") * float(rare_share)).alias("score"),
    )
