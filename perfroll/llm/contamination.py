"""Finding passages of test items in documents, with a positional inverted index.

Documents are indexed in segments of a few megabytes: for every word that the
test items hold, the ascending positions at which it stands.  A passage is found
by shifting the positions of each of its words back by the word's place in the
passage and intersecting these lists, from the rarest word on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfroll.llm.tokens import ALPHANUMERIC, slices, split_words
from perfroll.llm.work import free_name, written

#: Test items are looked up in blocks of about this many bytes; each block's words are known to every task.
BLOCK_BYTES = 8 << 20
#: Candidate positions that a task tests at once.
MOST_STARTS = 1 << 20


def windows_of(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words; windows[i, place] of their numbers (-1 after a short text's end); each window's text."""
    words, bounds = split_words(texts, ALPHANUMERIC)
    coded = words.dictionary_encode()
    counts = np.diff(bounds)
    windows = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), windows)
    starts = bounds[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    places = starts[:, None] + np.arange(size)
    codes = np.append(coded.indices.to_numpy(), 0)
    return coded.dictionary, np.where(places < bounds[1:][owner][:, None], codes[np.minimum(places, len(words))], -1), owner


def build_index(docs: DataFrame, words: pa.Array, gap: int) -> DataFrame:
    """Segments of ``docs`` (given, text): their rows, where each begins, and for each of ``words`` its positions.

    ``gap`` positions are left free after each row.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, bounds = split_words(part.column("text"), ALPHANUMERIC)
                coded = found.dictionary_encode()
                numbers = pc.fill_null(pc.index_in(coded.dictionary, value_set=words), len(words)).to_numpy()[coded.indices.to_numpy()]
                numbers = numbers.astype(np.min_scalar_type(len(words)))
                order = np.argsort(numbers, kind="stable")
                places = (order + gap * np.repeat(np.arange(part.num_rows), np.diff(bounds))[order]).astype(np.int32)
                bounds = bounds + gap * np.arange(len(bounds))
                ends = np.cumsum(np.bincount(numbers, minlength=len(words) + 1))[: len(words)].astype(np.int32)
                held = np.flatnonzero(np.diff(ends, prepend=0))
                columns = [part.column("given"), bounds.astype(np.int32), held.astype(np.int32), ends[held], places[: ends[-1] if len(ends) else 0]]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c) if isinstance(c, np.ndarray) else c) for c in columns], ["given", "bounds", "words", "ends", "places"])

    kind = docs.schema["given"].dataType.simpleString()
    return docs.mapInArrow(index, f"given array<{kind}>, bounds array<int>, words array<int>, ends array<int>, places array<int>")


def intersect(windows: np.ndarray, order: np.ndarray, held: np.ndarray, ends: np.ndarray, places: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, position) wherever all words of a window stand at their places, or up to ``slack`` words off.

    ``order`` lists each window's places from its rarest word on.
    """
    slot = np.full(max(windows.max(initial=0), held.max(initial=0)) + 2, -1)
    slot[held] = np.arange(len(held))
    slots = np.where(windows >= 0, slot[windows], 0)
    chosen = np.flatnonzero((slots >= 0).all(axis=1))
    begins = np.append(0, ends[:-1])
    span = np.int64(places.max(initial=0) + 2 * (windows.shape[1] + slack) + 2)
    keys = np.repeat(np.arange(len(held)), ends - begins) * span + places

    rarest = slots[chosen, order[chosen, 0]]
    counts = ends[rarest] - begins[rarest]
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
    # So many windows at a time that their rarest words stand at about MOST_STARTS positions.
    for some in np.split(np.arange(len(chosen)), np.flatnonzero(np.diff(np.cumsum(counts) // MOST_STARTS)) + 1):
        window = np.repeat(chosen[some], counts[some])
        inside = np.arange(len(window)) - np.repeat(np.cumsum(counts[some]) - counts[some], counts[some])
        at = places[np.repeat(begins[rarest[some]], counts[some]) + inside].astype(np.int64) - order[window, 0]
        if slack:
            window, at = np.repeat(window, 2 * slack + 1), (at[:, None] + np.arange(-slack, slack + 1)).ravel()
        for k in range(1, windows.shape[1]):
            place = order[window, k]
            wanted = slots[window, place] * span + at + place
            near = np.minimum(np.searchsorted(keys, wanted - slack), len(keys) - 1)
            stands = (at >= 0) & (keys[near] >= wanted - slack) & (keys[near] <= wanted + slack)
            kept = stands | (windows[window, place] < 0)
            window, at = window[kept], at[kept]
        found.append((window, at))
    window, at = (np.concatenate(c) for c in zip(*found, strict=True))
    return window, at


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", size: int = 13, slack: int = 0) -> DataFrame:
    """The rows of ``docs`` as ``given`` (a struct of their columns but the text), ``n_words`` and ``passages``.

    ``passages`` holds (item, start, end), in words, for each run of a row's
    words that lies in windows of ``size`` words of that item.  A shorter item
    is one window; one without words is never found.  With ``slack`` over 0,
    each word may stand up to that many words off its place (a proximity match).
    Null texts have no words.  Repeated rows each get a result, repeated items
    count once.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != text.lower()]
    rows = docs.select(F.struct(*others).alias("given") if others else F.struct(F.lit(0).alias("row")).alias("given"), F.col(f"`{text}`").cast("string").alias("text"))
    items = items.select(F.col(item).alias("item"), F.col(item_text).cast("string").alias("text")).where("text is not null")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    if blocks > 1:
        rows = written(rows, "indexed-texts")  # so that every block finds the rows in the same order
    kind = items.schema["item"].dataType.simpleString()
    found = None
    for block in range(blocks):
        tests = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        names = tests.column("item").combine_chunks()
        words, windows, owner = windows_of(tests.column("text").combine_chunks(), size)
        index = written(build_index(rows, words, slack).withColumn("segment", F.monotonically_increasing_id()), "positional-index")
        sums = index.select(F.explode(F.arrays_zip("words", F.transform("ends", lambda e, i: e - F.when(i > 0, F.col("ends")[i - 1]).otherwise(0)).alias("n"))).alias("w"))
        sums = sums.groupBy("w.words").agg(F.sum("w.n").alias("n")).toArrow()
        uses = np.zeros(len(words) + 1)
        uses[sums.column("words").to_numpy()] = sums.column("n").to_numpy()
        uses[-1] = np.inf
        order = np.argsort(uses[windows], axis=1, kind="stable")

        def search(batches: Iterator[pa.RecordBatch], names=names, windows=windows, owner=owner, order=order) -> Iterator[pa.RecordBatch]:
            lengths = (windows >= 0).sum(axis=1)
            for batch in batches:
                for i in range(batch.num_rows):
                    bounds, held, ends, places = (batch.column(c)[i].values.to_numpy() for c in ("bounds", "words", "ends", "places"))
                    window, at = intersect(windows, order, held, ends, places, slack)
                    row = np.searchsorted(bounds, at, side="right") - 1
                    whole = (at >= 0) & (at + lengths[window] <= bounds[np.minimum(row + 1, len(bounds) - 1)] - slack)
                    window, at, row = window[whole], at[whole], row[whole]
                    if not len(at):
                        continue
                    by = np.lexsort([at, owner[window], row])
                    test, at, row, end = owner[window][by], at[by], row[by], (at + lengths[window])[by]
                    new = np.ones(len(at), dtype=bool)
                    new[1:] = (test[1:] != test[:-1]) | (row[1:] != row[:-1]) | (at[1:] > end[:-1])
                    last = np.append(np.flatnonzero(new)[1:], len(new)) - 1
                    start = bounds[row[new]]
                    columns = [np.full(len(last), batch.column("segment")[i].as_py()), row[new], at[new] - start, end[last] - start]
                    yield pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int64)) for c in columns), names.take(pa.array(test[new]))], ["segment", "row", "start", "end", "item"])

        part = index.select("segment", "bounds", "words", "ends", "places").mapInArrow(search, f"segment bigint, row bigint, start bigint, end bigint, item {kind}")
        part = part.groupBy("segment", "row").agg(F.collect_set(F.struct("item", "start", "end")).alias("passages"))
        n_words = F.transform("given", lambda g, i: F.struct(g.alias("given"), (F.col("bounds")[i + 1] - F.col("bounds")[i] - slack).cast("bigint").alias("n_words")))
        every = index.select("segment", F.posexplode(n_words).alias("row", "g")).select("segment", "row", "g.*")
        part = every.join(part, ["segment", "row"], "left")
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        # Every block indexes the rows alike, so a row has the same segment and number in each.
        found = found.groupBy("segment", "row").agg(F.first("given").alias("given"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("passages")).alias("passages"))
    return found.select("given", "n_words", F.coalesce("passages", F.array().cast(f"array<struct<item:{kind},start:bigint,end:bigint>>")).alias("passages"))


def words_in_passages(passages: str = "passages"):
    """Number of a row's words that lie in at least one passage."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))))
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto"))

    def add(total, p):
        new = F.greatest(p["end"] - F.greatest(p["start"], total["upto"]), F.lit(0).cast("bigint"))
        return F.struct((total["n"] + new).alias("n"), F.greatest(total["upto"], p["end"]).alias("upto"))

    return F.aggregate(spans, zero, add, lambda total: total["n"])


def is_contaminated(share: int = 20):
    """Whether at least one word in ``share`` of a row's words lies in a passage."""
    hit = words_in_passages()
    return (hit > 0) & (share * hit >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is contaminated by ``items``; null and empty texts stay."""
    key = F.sha2(F.col(text).cast("string"), 256)
    found = find_passages(docs.select(key.alias("key"), F.col(text).alias("text")), items, "text", item, item_text)
    other = free_name("contaminated", docs.columns)
    return docs.join(found.where(is_contaminated()).select(F.col("given.key").alias(other)).distinct(), key == F.col(other), "left_anti")
