"""Language identification by unigram models over a fixed vocabulary of word pieces.

Each language has a probability for every piece.  A word's likelihood is the sum
over all ways to cut it into pieces, found by a forward recursion; a text's is
the product over its words.  Learning counts pieces the same way: expected
counts over all segmentations, summed across partitions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfroll.llm.tokens import SPACED, add_columns, slices, split_words
from perfroll.llm.work import free_name, written

#: Longest piece and longest run of a word, in bytes, that the recursion looks at.
PIECE_BYTES, RUN_BYTES = 12, 32
#: Odd multiplier of the substring hash.
MIX = np.uint64(0x9E3779B97F4A7C15)
UNDETERMINED = "und"


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Lower-case pieces of a sentencepiece model file, a word's start written as a space, and all single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = (model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    pieces = {t.encode() for t in texts if t == t.lower()} | {bytes([b]) for b in range(256)}
    return sorted(p for p in pieces if len(p) <= PIECE_BYTES)


class Segmenter:
    """Finds the vocabulary's pieces in many words at once, by hashes of their beginnings."""

    def __init__(self, pieces: list[bytes]):
        known: dict[int, int] = {}
        for i, piece in enumerate(pieces):
            h = 0
            for byte in piece:
                h = (h + byte + 1) * int(MIX) % 2**64
                known.setdefault(h, len(pieces))
            known[h] = i
        self.hashes = np.array(sorted(known), dtype=np.uint64)
        self.pieces = np.array([known[int(h)] for h in self.hashes], dtype=np.int32)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.hashes >> np.uint64(44)] = True
        self.size = len(pieces)

    def find(self, letters: np.ndarray, lengths: np.ndarray) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """[length - 1][start]: the words that have a piece of that length at that place, and which piece."""
        found, (longest, words) = [], letters.shape
        flat, end = letters.ravel(), lengths * words + np.arange(words)
        at = np.flatnonzero(np.arange(longest)[:, None] < lengths)
        state = np.zeros(len(at), dtype=np.uint64)
        for n in range(min(PIECE_BYTES, longest)):
            state = (state + flat[at + n * words] + np.uint64(1)) * MIX
            alive = np.flatnonzero(self.maybe[state >> np.uint64(44)])
            at, state = at[alive], state[alive]
            place = np.minimum(np.searchsorted(self.hashes, state), len(self.hashes) - 1)
            alive = self.hashes[place] == state
            at, state, ids = at[alive], state[alive], self.pieces[place[alive]]
            whole = ids < self.size
            places, ids = at[whole], ids[whole]
            cuts = np.searchsorted(places, np.arange(longest + 1) * words)
            found.append([(places[i:j] % words, ids[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)])
            longer = at + (n + 1) * words < end[at % words]
            at, state = at[longer], state[longer]
        return found


def runs_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words, each after a space; starts and lengths of their runs; each word's first run."""
    spaced = pc.binary_join_element_wise(*(pa.scalar("", pa.large_string()), words, pa.scalar(" ", pa.large_string())))
    bounds = np.frombuffer(spaced.buffers()[1], dtype=np.int64)[: len(words) + 1]
    data = np.frombuffer(spaced.buffers()[2], dtype=np.uint8)
    sizes = np.diff(bounds)
    counts = -(-sizes // RUN_BYTES)
    first = np.cumsum(counts) - counts
    inside = (np.arange(counts.sum()) - np.repeat(first, counts)) * RUN_BYTES
    return data, np.repeat(bounds[:-1], counts) + inside, np.minimum(np.repeat(sizes, counts) - inside, RUN_BYTES), first


def blocks_of(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, runs: int = 16384) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of about equal length: (their indices, letters[position, run])."""
    order = np.argsort(lengths.astype(np.int16), kind="stable")
    for at in range(0, len(order), runs):
        chosen = order[at : at + runs]
        places = starts[chosen] + np.arange(lengths[chosen[-1]])[:, None]
        yield chosen, data[np.minimum(places, len(data) - 1)].astype(np.uint64)


def forward(found: list, chances: np.ndarray, positions: int, runs: int) -> np.ndarray:
    """sums[i, run, language]: probability of the run's first i bytes over all segmentations."""
    sums = np.zeros((positions + 1, runs, chances.shape[1]))
    sums[0] = 1
    for end in range(1, positions + 1):
        for n in range(1, min(end, len(found)) + 1):
            run, piece = found[n - 1][end - n]
            if len(run):
                sums[end, run] += sums[end - n, run] * chances[piece]
    return sums


def word_scores(words: pa.Array, segmenter: Segmenter, chances: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's likelihood in each language."""
    data, starts, lengths, first = runs_of(words)
    scores = np.empty((len(starts), chances.shape[1]))
    for chosen, letters in blocks_of(data, starts, lengths):
        sums = forward(segmenter.find(letters, lengths[chosen]), chances, *letters.shape)
        scores[chosen] = np.log(sums[lengths[chosen], np.arange(len(chosen))])
    return np.add.reduceat(scores, first) if len(first) else scores


def expected_pieces(words: pa.Array, counts: np.ndarray, segmenter: Segmenter, chances: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece in each language, for words seen ``counts[word, language]`` times."""
    data, starts, lengths, first = runs_of(words)
    counts = np.repeat(counts, np.diff(np.append(first, len(starts))), axis=0)
    total = np.zeros(chances.shape)
    for chosen, letters in blocks_of(data, starts, lengths):
        longest, size = letters.shape
        found = segmenter.find(letters, lengths[chosen])
        ahead = forward(found, chances, longest, size)
        behind = np.zeros_like(ahead)
        behind[lengths[chosen], np.arange(size)] = counts[chosen] / ahead[lengths[chosen], np.arange(size)]
        for start in range(longest - 1, -1, -1):
            for n in range(1, min(longest - start, len(found)) + 1):
                run, piece = found[n - 1][start]
                after = chances[piece] * behind[start + n, run]
                behind[start, run] += after
                np.add.at(total, piece, ahead[start, run] * after)
    return total


def learn(labelled: DataFrame, text: str, lang: str, pieces: list[bytes], sample: int = 1500, rounds: int = 2) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, from about ``sample`` rows of each language.

    The sample is chosen by a hash of the text, so it is the same in every run.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((len(pieces), 0))
    code = F.create_map(*(F.lit(x) for i, name in enumerate(languages) for x in (name, i)))
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, sample / sizes[name]))))
    chosen = rows.where((F.xxhash64("text").bitwiseAND(0xFFFFFF) / F.lit(0x1000000)) < share[F.col("lang")])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = split_words(part.column("text"), SPACED)
                spoken = pa.array(np.repeat(part.column("lang").to_numpy(), np.diff(bounds)))
                table = pa.table({"word": words.cast(pa.string()), "lang": spoken}).group_by(["word", "lang"]).aggregate([([], "count_all")])
                yield from table.select(["word", "lang", "count_all"]).to_batches()

    counted = chosen.select("text", code[F.col("lang")].alias("lang")).mapInArrow(count_words, "word string, lang int, count_all bigint")
    by_language = F.array(*(F.sum(F.when(F.col("lang") == i, F.col("count_all")).otherwise(0)).cast("double") for i in range(len(languages))))
    counted = written(counted.groupBy("word").agg(by_language.alias("counts")), "language-words")
    segmenter = Segmenter(pieces)
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(rounds):

        def count_pieces(batches: Iterator[pa.RecordBatch], chances: np.ndarray = chances) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(pieces), len(languages)))
            for batch in batches:
                counts = batch.column("counts").flatten().to_numpy().reshape(batch.num_rows, -1)
                total += expected_pieces(batch.column("word").cast(pa.large_string()), counts, segmenter, chances)
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])], ["piece", "lang", "n"])

        sums = counted.mapInArrow(count_pieces, "piece bigint, lang bigint, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full((len(pieces), len(languages)), 0.1)
        counts[sums["piece"], sums["lang"]] += sums["n"]
        chances = counts / counts.sum(axis=0)
    return languages, chances


def identify(docs: DataFrame, learn_from: Column, text: str = "text", lang: str = "lang", vocabulary: str | None = None, prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with a predicted language and its score, the language's share (0 to 1) of the text's likelihood over all languages.

    Languages are learnt from the rows where ``learn_from`` holds and both text
    and language are given.  A text that is null or has no letter is ``und``
    with score 0, as is every text if there is nothing to learn from.  Words are
    cut at white space and every 32 bytes.  Repeated rows each get a result;
    columns named like the new ones are replaced.
    """
    pieces = read_vocabulary(vocabulary)
    languages, chances = learn(docs.where(learn_from), text, lang, pieces)
    segmenter, names = Segmenter(pieces), np.array([*languages, UNDETERMINED], dtype=object)

    def predict(texts: pa.Array) -> list:
        words, bounds = split_words(texts, SPACED)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not languages or not len(words):
            return [pa.array([UNDETERMINED] * len(texts), pa.string()), np.zeros(len(texts))]
        coded = words.dictionary_encode()
        by_word = word_scores(coded.dictionary, segmenter, chances)
        sums = np.vstack([np.zeros((1, len(languages))), np.cumsum(by_word[coded.indices.to_numpy()], axis=0)])
        sums = sums[bounds[1:]] - sums[bounds[:-1]]
        shares = np.exp(sums - sums.max(axis=1, keepdims=True))
        best = np.where(lettered, shares.argmax(axis=1), len(languages))
        return [pa.array(names[best], pa.string()), np.where(lettered, shares.max(axis=1) / shares.sum(axis=1), 0.0)]

    return add_columns(docs, text, predict, {prediction: "string", score: "double"}, max_bytes=8 << 20)


def keep_identified(docs: DataFrame, text: str = "text", lang: str = "lang", least: float = 0.5, vocabulary: str | None = None) -> DataFrame:
    """Rows of ``docs`` whose language is found with a score of ``least`` or more; ``lang`` then holds that language.

    Null texts and texts without a letter go.  If no row names a language there
    is nothing to learn from, and every row with a letter stays as it is.
    """
    if not docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).take(1):
        return docs.where(F.col(text).rlike(r"\p{L}"))
    prediction, score = free_name("lang_pred", docs.columns), free_name("score", docs.columns)
    found = identify(docs, F.lit(True), text, lang, vocabulary, prediction, score).where(F.col(score) >= least)
    return found.withColumn(lang, F.col(prediction)).select(*docs.columns)
