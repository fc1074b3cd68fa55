"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Each text is encoded twice.  Two tokens are linked where their bytes overlap, and
places where tokens of both sides end cut a text into groups.  How often two token
ids are linked anywhere tells which token of one side best stands for one of the
other.  That count is taken outside memory:

1.  Links are split by the second side's id into a fixed number of parts
    (``PARTS``).  Every few million links, a task writes one sorted, compressed run
    for each part, with the rows that hold each pair of ids.
2.  The runs' counts are merged through a heap, first in slices of a part, so that
    no task reads a whole part, then the slices' sums.  Pairs come out ordered by
    the second side's id, so its most frequent partner is known at its last pair.
3.  Each part's sums meet its runs again, slice by slice, and go back to the rows.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from perfroll.llm.tokens import slices
from perfroll.llm.work import written

#: Parts into which pairs are split by the second side's id.
PARTS = 16
#: Linked pairs (one for each row that holds the pair) after which a task writes runs.
RUN_PAIRS = 2_000_000
#: Runs merged at once.
FAN_IN = 64
#: Bits of a token id, and of a row's place in its run.
ID_BITS, ROW_BITS = 19, 24
#: Where a byte-level vocabulary may begin a new token: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE vocabulary from a ``tokenizers`` file; the strings of special tokens are ordinary text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        letters, special = byte_letters(), {t["content"] for t in found["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in found["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {text}") for text in texts]


class Pieces:
    """A sentencepiece vocabulary, which puts a space before a text itself."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))
        self.tokens = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in names]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Links and groups of the tokens of many texts at a time."""

    def __init__(self, first: str, second: str) -> None:
        self.sides = ByteLevel(first), Pieces(second)
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        a, b = (len(side.tokens) for side in self.sides)
        self.shift = 2 * a
        self.spelt = np.array([f"{i}{end}" for ends, n in ((",|", a), (",;", b)) for i in range(n) for end in ends], dtype=object)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The token ids of all texts in a row, and how many each text has, for both sides; texts that either side changes have none."""
        some = [i for i, text in enumerate(texts) if text]
        ids = [side.encode([texts[i] for i in some]) for side in self.sides]
        sizes = [np.zeros(len(texts), dtype=np.int64) for _ in ids]
        kept: list[list[int]] = [[], []]
        for i, *own in zip(some, *ids):
            whole = f" {texts[i]}".encode()
            if all(b"".join(map(side.tokens.__getitem__, tokens)) == whole for side, tokens in zip(self.sides, own)):
                for k, tokens in enumerate(own):
                    sizes[k][i] = len(tokens)
                    kept[k] += tokens
        return [np.array(k, dtype=np.int64) for k in kept], sizes

    def align(self, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray]:
        """Columns of the texts, and (text, first id, second id) of every link."""
        (a, b), (n_a, n_b) = self.encode(texts)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        # Two tokens overlap in one stretch between neighbouring ends, and each such stretch belongs to one link.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        text = np.repeat(np.arange(len(texts)), n_a)[at_a] if len(a) else at_a
        shared = (ends_a[at_a] == ends) & (ends_b[at_b] == ends) if len(a) else at_a.astype(bool)
        last_a, last_b = at_a[shared], at_b[shared]
        # In the groups' text, the tokens of a side follow those of both sides in earlier groups.
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = 2 * a + np.isin(np.arange(len(a)), last_a, assume_unique=True)
        order[np.arange(len(b)) + (last_a + 1)[group_b]] = self.shift + 2 * b + np.isin(np.arange(len(b)), last_b, assume_unique=True)
        spelt, bounds = self.spelt[order].tolist(), np.append(0, np.cumsum(n_a + n_b)).tolist()
        columns = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.bincount(text[shared], minlength=len(texts)),
            "n_links": np.bincount(text, minlength=len(texts)),
            "groups": ["".join(spelt[s:e])[:-1] for s, e in zip(bounds[:-1], bounds[1:])],
        }
        return columns, np.stack([text, a[at_a], b[at_b]])


def pack(values: np.ndarray, kind: type) -> bytes:
    """Compressed numbers, stored byte plane by byte plane."""
    return zstandard.compress(np.ascontiguousarray(values.astype(kind).view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sums(pairs: np.ndarray, sums: np.ndarray) -> dict[str, bytes]:
    return {"pairs": pack(np.diff(pairs, prepend=0), np.int64), "sums": pack(sums, np.int64)}


def unpack_sums(run: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpack(run["pairs"], np.int64)), unpack(run["sums"], np.int64)


def write_runs(links: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[dict]:
    """One sorted run for each part, of keys (second id, first id, row) and how many links each stands for."""
    keys, times = (np.concatenate(x) for x in zip(*links))
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    pairs, rows = keys >> ROW_BITS, keys & ((1 << ROW_BITS) - 1)
    part = (pairs >> ID_BITS) % PARTS
    for own in range(PARTS):
        mine = np.flatnonzero(part == own)
        if len(mine):
            starts = np.flatnonzero(np.diff(pairs[mine], prepend=-1))
            sizes = np.diff(np.append(starts, len(mine)))
            packed = {"sizes": pack(sizes, np.int32), "rows": pack(rows[mine], np.int32), "times": pack(times[mine], np.int32)}
            yield {"part": own} | pack_sums(pairs[mine][starts], np.add.reduceat(times[mine], starts)) | packed


def merge(runs: list[dict]) -> dict:
    """One run with the sums of all, by a merge of their sorted pairs."""
    if len(runs) == 1:
        return runs[0]

    def entries(run: dict) -> Iterator[tuple[int, int]]:
        pairs, sums = unpack_sums(run)
        for at in range(0, len(pairs), 1 << 14):
            yield from zip(pairs[at : at + (1 << 14)].tolist(), sums[at : at + (1 << 14)].tolist())

    found, total, last = [], [], -1
    for pair, n in heapq.merge(*map(entries, runs)):
        if pair == last:
            total[-1] += n
        else:
            found.append(pair)
            total.append(n)
            last = pair
    return pack_sums(np.array(found, dtype=np.int64), np.array(total, dtype=np.int64))


def as_batch(part: int, run: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([run["pairs"]]), pa.array([run["sums"]])], ["part", "pairs", "sums"])


def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One run for each part among rows that are ordered by part."""
    part, held = None, []
    for batch in batches:
        for run in batch.to_pylist():
            if held and (run["part"] != part or len(held) == FAN_IN):
                held = [merge(held)]
                if run["part"] != part:
                    yield as_batch(part, held[0])
                    held = []
            part = run["part"]
            held.append(run)
    if held:
        yield as_batch(part, merge(held))


def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of each run, its links that are the best of their second id, and the sum of their counts.

    The sums of a part come first, then its runs.
    """
    pairs = sums = best = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for run in batch.to_pylist():
            own, n = unpack_sums(run)
            if run["sizes"] is None:
                pairs, sums = own, n
                starts = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
                best = np.repeat(np.maximum.reduceat(sums, starts), np.diff(np.append(starts, len(sums)))) == sums
                continue
            at = np.repeat(np.searchsorted(pairs, own), unpack(run["sizes"], np.int32))
            rows, times = unpack(run["rows"], np.int32), unpack(run["times"], np.int32).astype(np.int64)
            found = np.zeros((2, int(rows.max()) + 1), dtype=np.int64)
            np.add.at(found[0], rows, times * best[at])
            np.add.at(found[1], rows, times * sums[at])
            held = np.flatnonzero(found[1])
            yield pa.RecordBatch.from_pydict({"row": run["base"] + held, "n_best": found[0][held], "count_sum": found[1][held]})


def align_texts(docs: DataFrame, text: str = "text", first: str | None = None, second: str | None = None, groups: Column | None = None) -> DataFrame:
    """``docs``, without the text, with what its tokens in two vocabularies have to do with each other.

    ``first`` is the file of a byte-level BPE, ``second`` that of a sentencepiece
    model; by default both are taken from the folder that ``TOKENIZER_DIR`` names.
    New columns: ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups``
    (``a1,a2|b1;a3|b2,b3``: the ids of each group), ``n_best`` (links than which the
    second token has no more frequent one in the whole table) and ``count_sum`` (how
    often each link's two ids are linked in the whole table, summed over links).
    ``groups`` can be given as an expression of the column ``groups``, where its
    whole text need not be kept.

    Texts that are null or empty, or that a vocabulary doesn't keep byte for byte,
    have no tokens: their numbers are 0 and their groups empty.  Repeated rows each
    count and each get a result; columns named like new ones are replaced.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = first or os.path.join(folder, "byte_bpe_50k.json"), second or os.path.join(folder, "piece_bpe_32k.model")
    made = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {*made, text.lower()}]
    rows = docs.select(F.struct(*others, F.lit(None).cast("int").alias("_")).alias("others"), F.col(f"`{text}`").cast("string").alias("text"))
    numbers = {"row": "bigint"} | {c: "string" if c == "groups" else "bigint" for c in made[:5]}
    fields = numbers | {"part": "int", "base": "bigint"} | dict.fromkeys(["pairs", "sums", "sizes", "rows", "times"], "binary")
    schema = StructType([StructField("others", rows.schema["others"].dataType), *(StructField(name, DataType.fromDDL(kind)) for name, kind in fields.items())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, links, held = Aligner(*paths), [], 0
        row = base = TaskContext.get().partitionId() << 33
        types = {name: {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind] for name, kind in fields.items()}

        def runs(kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            for run in write_runs(links):
                yield pa.RecordBatch.from_pylist([run | {"base": base}], pa.schema({"others": kind} | types))

        for batch in batches:
            kind = batch.schema.field("others").type
            for part in slices(batch, "text"):
                columns, (text, a, b) = aligner.align(part.column("text").to_pylist())
                columns = {"row": row + np.arange(part.num_rows)} | columns
                nulls = [pa.nulls(part.num_rows, types[name]) for name in types if name not in columns]
                yield pa.RecordBatch.from_arrays([part.column("others"), *(pa.array(columns[c], types[c]) for c in columns), *nulls], ["others", *types])
                links.append(np.unique((b << (ID_BITS + ROW_BITS)) | (a << ROW_BITS) | (row - base + text), return_counts=True))
                held, row = held + len(links[-1][0]), row + part.num_rows
                if held >= RUN_PAIRS or row - base >= 1 << (ROW_BITS - 1):
                    yield from runs(kind)
                    links, held, base = [], 0, row
        if held:
            yield from runs(kind)

    found = rows.mapInArrow(encode, schema)
    found = written(found if groups is None else found.withColumn("groups", groups), "token-links")

    spread = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // PARTS)
    runs = found.where("part is not null").select("part", F.pmod(F.hash("base"), F.lit(spread)).alias("slice"), "base", "pairs", "sums", "sizes", "rows", "times")
    sums = runs.select("part", "slice", "pairs", "sums").repartition(spread * PARTS, "part", "slice")
    for _ in range(2):
        sums = sums.sortWithinPartitions("part").select("part", "pairs", "sums").mapInArrow(merge_parts, "part int, pairs binary, sums binary").repartition(PARTS, "part")
    first_of_part = sums.select("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("slice"), F.lit(-1).cast("bigint").alias("base"), "pairs", "sums")
    met = first_of_part.unionByName(runs, allowMissingColumns=True).repartition(spread * PARTS, "part", "slice").sortWithinPartitions("part", "slice", "base")
    back = met.select("base", "pairs", "sums", "sizes", "rows", "times").mapInArrow(give_back, "row bigint, n_best bigint, count_sum bigint")
    back = back.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    joined = found.where("part is null").select("others", *numbers).join(back, "row", "left")
    return joined.select(*(F.col("others")[c].alias(c) for c in rows.schema["others"].dataType.names[:-1]), *made[:5], *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in made[5:]))
