"""Splitting whole Arrow columns of text into words with numpy.

Word separators are ASCII bytes, so UTF-8 text can be cut byte by byte; letters
A-Z are lower-cased on the way and everything else stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from perfroll.llm.work import free_name

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_bytes(separators) -> np.ndarray:
    """Table telling for each byte whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words between white space: [^\x20\x09-\x0D]+
SPACED = word_bytes([0x20, *range(0x09, 0x0E)])
#: Runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = word_bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts take about ``max_bytes``; one longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    total = np.cumsum(np.asarray(lengths, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def split_words(texts: pa.Array, word: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words begin (one entry more than texts).

    A null or empty text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends_at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or ends_at[-1] == ends_at[0]:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, dtype=np.int64)
    data = LOWER[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends_at[0] : ends_at[-1]]]
    edges = ends_at - ends_at[0]
    inside = word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = edges[:-1][edges[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    cuts = edges[1:][edges[1:] > 0] - 1
    finishes[cuts] = inside[cuts]
    lengths = np.flatnonzero(finishes) + 1 - starts
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return words, np.searchsorted(starts, edges)


def add_columns(df: DataFrame, text: str, compute: Callable[[pa.Array], list], fields: dict[str, str], max_bytes: int = 4 << 20, keep_text: bool = True) -> DataFrame:
    """``df`` with the columns ``fields`` (name to type) that ``compute`` makes from the whole texts of a run of rows.

    Like ``withColumn``, a new column takes the place of one with its name.
    """
    taken = {f.lower() for f in fields} | ({text.lower()} if not keep_text else set())
    kept = [c for c in df.columns if c.lower() not in taken]
    given = free_name("text", kept)
    rows = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias(given))
    new = StructType([StructField(n, DataType.fromDDL(t)) for n, t in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, given, max_bytes):
                made = [pa.array(a) for a in compute(part.column(given))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=[*kept, *fields])

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], *new.fields]))
