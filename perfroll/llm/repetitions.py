"""Periodic runs of words in texts, such as a sentence that a broken page or model repeats many times.

A run is a stretch of words with a smallest period (words that far apart are the
same) which spans several periods and cannot be extended.  Runs are found from
common prefixes of the text's suffixes.  Classes of suffixes are united in the
order of falling common prefix, as in Kruskal's algorithm, and each class holds
its positions in order.  When a union makes two positions neighbours that are no
further apart than their common prefix is long, a run begins at the first, with
their distance as its period.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perfroll.llm.tokens import add_columns

#: A run has that many words and that many periods at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Two neighbours a period apart in a run share at least so many words.
SHARED = min(max(LEAST_WORDS - period, (LEAST_PERIODS - 1) * period) for period in range(1, LEAST_WORDS))
#: Odd, so that powers of it mix all bits of a sum of word numbers.
MIXER = np.uint64(0x9E3779B97F4A7C15)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_part(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that lie in a repeated sequence of ``SHARED`` words, and their places; a word of its own at place -1 stands for each gap."""
    size = len(words) - SHARED + 1
    if size < 2:
        return words[:0], words[:0]
    codes = np.zeros(size, dtype=np.uint64)
    for k in range(SHARED):
        codes = codes * MIXER + words[k : k + size].astype(np.uint64)
    order = np.argsort(codes)
    same = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    covered = np.zeros(len(words), dtype=bool)
    for k in range(SHARED if len(same) else 0):
        covered[order[same] + k] = covered[order[same + 1] + k] = True
    places = np.flatnonzero(covered)
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    return np.insert(words[places], gaps, len(words) + np.arange(len(gaps))), np.insert(places, gaps, -1)


def common_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in sorted order, and how many words each has in common with the one before it."""
    size, step = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while True:
        ahead = np.zeros(size, dtype=np.int64)
        ahead[: size - step] = ranks[-1][step:] + 1
        keys = ranks[-1] * (size + 1) + ahead
        order = np.argsort(keys, kind="stable")
        rank = np.empty(size, dtype=np.int64)
        rank[order] = np.cumsum(np.r_[0, keys[order[1:]] != keys[order[:-1]]])
        if rank[order[-1]] == size - 1:
            break
        ranks.append(rank)
        step *= 2
    one, other = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(size - 1, dtype=np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((one < size) & (other < size))
        same = inside[ranks[power][one[inside]] == ranks[power][other[inside]]]
        for array in (one, other, shared):
            array[same] += 1 << power
    return order, np.r_[0, shared]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of each run in a text given by its words' numbers, in order."""
    part, places = repeated_part(words)
    if not len(part):
        return []
    order, shared = common_prefixes(part)
    edges = np.flatnonzero(shared >= SHARED)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent, place = list(range(len(part))), places.tolist()
    members: dict[int, list[int]] = {}
    runs = []

    def find(suffix: int) -> int:
        while parent[suffix] != suffix:
            parent[suffix] = suffix = parent[parent[suffix]]
        return suffix

    def neighbours(first: int, second: int, common: int) -> None:
        period = second - first
        if period + common >= max(LEAST_WORDS, LEAST_PERIODS * period) and (not first or words[first - 1] != words[second - 1]):
            runs.append((first, period + common, period))

    for one, other, common in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist()):
        one, other = find(one), find(other)
        large, small = members.pop(one, None) or [place[one]], members.pop(other, None) or [place[other]]
        if len(large) < len(small):
            large, small = small, large
        at = [bisect_left(large, p) for p in small]
        for k, (p, i) in enumerate(zip(small, at)):
            if i and (not k or small[k - 1] < large[i - 1]):
                neighbours(large[i - 1], p, common)
            if i < len(large) and (k + 1 == len(small) or small[k + 1] > large[i]):
                neighbours(p, large[i], common)
        for p, i in zip(reversed(small), reversed(at)):
            large.insert(i, p)
        parent[other] = one
        members[one] = large
    return sorted((start, length, period) for start, length, period in runs)


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the periodic runs of each whole text, and the text in which only the first period of each run is left.

    Words are what stands between ASCII white space; they are numbered from 0, and
    joined by one space in ``collapsed``.  Runs are ordered by start, then period,
    and may overlap.  A null or empty text has no runs and collapses to an empty
    one.  Repeated rows each get a result; columns named like the new ones are
    replaced.
    """

    def run(texts: pa.Array) -> list:
        found, kept = [], []
        for text in texts.to_pylist():
            words = (text or "").encode().split()
            numbers: dict[bytes, int] = {}
            own = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64))
            found.append([{"start": s, "length": n, "period": p} for s, n, p in own])
            if own:
                stays = np.ones(len(words), dtype=bool)
                for start, length, period in own:
                    stays[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(stays)]
            kept.append(b" ".join(words).decode())
        return [pa.array(found, pa.list_(RUN)), pa.array(kept, pa.string())]

    return add_columns(docs, text, run, {runs: "array<struct<start: bigint, length: bigint, period: bigint>>", collapsed: "string"})
