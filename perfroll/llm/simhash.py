"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it.  Fingerprints are compared exactly, tile against tile, with exclusive-or
and bit counts; tiles hold fingerprints with equal bit counts in each 16-bit
quarter, and tiles whose counts differ by more than the radius are never paired,
as each differing bit changes one count by one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfroll.llm.components import components, spanning_links
from perfroll.llm.tokens import SPACED, slices, split_words
from perfroll.llm.work import free_name, written

TILE_ROWS = 2048


def fingerprints_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """64-bit fingerprint of each text, over hashes (XXH64, seed 42) of its runs of words, repeats included.

    A text with fewer words is one run; a text without words has fingerprint zero.
    """
    words, bounds = split_words(texts, SPACED)
    counts = np.diff(bounds)
    runs = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
    last = np.minimum(first + shingle_words, np.repeat(bounds[1:], runs))
    # The words again, each followed by one space, so that a run of words is one slice.
    spaced = pc.binary_join_element_wise(words, *(pa.scalar(s, pa.large_string()) for s in ("", " ")))
    offsets = np.frombuffer(spaced.buffers()[1], dtype=np.int64) if len(words) else np.zeros(1, dtype=np.int64)
    data = spaced.buffers()[2].to_pybytes() if len(words) else b""
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[i:j], 42) for i, j in zip(offsets[first].tolist(), (offsets[last] - 1).tolist(), strict=True)),
        dtype=np.uint64,
        count=len(first),
    )
    result = np.zeros(len(texts), dtype=np.uint64)
    ends = np.cumsum(runs)
    for row in np.flatnonzero(runs):
        own = hashes[ends[row] - runs[row] : ends[row]]
        ones = np.zeros(64, dtype=np.int64)
        for at in range(0, len(own), 65536):
            part = own[at : at + 65536]
            ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        result[row] = np.packbits(2 * ones > len(own)).view(np.uint64)[0]
    return result


def with_fingerprint(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """(key, fingerprint) of each row; the fingerprint's 64 bits are held in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = fingerprints_of(part.column("text"), shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(prints)], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint bigint")


def near_offsets(radius: int) -> list[tuple[int, ...]]:
    """Differences of four bit counts that sum to at most the radius, one of each opposite pair."""
    spread = range(-radius, radius + 1)
    return [o for o in itertools.product(spread, repeat=4) if sum(map(abs, o)) <= radius and o >= (0, 0, 0, 0)]


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other.

    Pairs are found exactly; of those inside one pair of tiles only a spanning
    set is returned, so a large group of near copies gives few rows.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    cells = fingerprints.select("fingerprint").distinct().select("fingerprint", *(q.alias(f"q{i}") for i, q in enumerate(quarters)))
    keys = ["q0", "q1", "q2", "q3"]
    sizes = cells.groupBy(*keys).agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = cells.join(sizes, keys).groupBy(*keys, F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
    tiles = written(tiles.agg(F.collect_list("fingerprint").alias("tile")), "fingerprint-tiles")

    offsets = F.explode(F.array(*(F.array(*map(F.lit, o)) for o in near_offsets(radius))))
    left = tiles.select("*", offsets.alias("o")).select(
        *((F.col(k) + F.col("o")[i]).alias(k) for i, k in enumerate(keys)),
        F.when(F.aggregate("o", F.lit(0), lambda s, x: s + F.abs(x)) == 0, F.col("part")).alias("own_part"),
        F.col("tile").alias("other"),
    )
    pairs = left.join(tiles, keys).where("own_part is null or own_part <= part").select("other", "tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            columns = [(c.offsets.to_numpy(), c.values.to_numpy().view(np.uint64)) for c in batch.columns]
            (at_a, all_a), (at_b, all_b) = columns
            for i in range(batch.num_rows):
                a, b = all_a[at_a[i] : at_a[i + 1]], all_b[at_b[i] : at_b[i + 1]]
                x, y = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
                differ = a[x] != b[y]
                if differ.any():
                    found.append(spanning_links(a[x[differ]].view(np.int64), b[y[differ]].view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(key, fingerprint, component) of every row: groups of rows linked by fingerprints within ``radius`` bits.

    ``component`` is the smallest key of the group, itself included.  Null and
    empty texts share fingerprint zero and so one group.  Rows with a null key
    belong to the group of their text; a group of only such rows has a null
    component.  Repeated rows each get a result; other columns are ignored.
    """
    prints = written(with_fingerprint(docs, key, text, shingle_words), "fingerprints")
    groups = components(fingerprint_links(prints, radius)).toDF("fingerprint", "linked")
    labelled = prints.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("linked", "fingerprint"))
    smallest = labelled.groupBy("group").agg(F.min("key").alias("component"))
    return labelled.join(smallest, "group").select("key", "fingerprint", "component")


def keep_one_of_each_group(docs: DataFrame, text: str = "text", order: str = "doc_id", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest ``order``.

    Rows equal in ``order`` are told apart by their place in the table, so
    repeated rows leave one; rows with a null ``order`` come last.
    """
    row = free_name("row", docs.columns)
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    keyed = numbered.select(F.struct(F.col(order).isNull().alias("n"), F.col(order).alias("o"), F.col(row).alias("r")).alias("key"), F.col(text).alias("text"))
    extra = near_duplicate_groups(keyed, "key", "text", shingle_words, radius).where("key <> component").select(F.col("key.r").alias(row))
    return numbered.join(extra, row, "left_anti").drop(row)
