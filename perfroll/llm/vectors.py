"""Near-duplicate vectors by an epsilon grid order join.

Vectors of unit length are near in cosine exactly if their distance is small.
They are sorted by cells of a grid, as wide as that distance, along the leading
principal directions, and cut into blocks.  Two blocks, and inside them ever
shorter stretches, are compared only if their bounds along these directions are
near enough; what remains is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfroll.llm.components import components, spanning_links
from perfroll.llm.work import written

#: Vectors in a block, and in the stretches that are compared at once.
BLOCK_ROWS, LEAF_ROWS = 4096, 512
#: Principal directions that bound distances; the first few of them order the grid.
DIRECTIONS, ORDERED = 12, 4


def unit_rows(lists: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column at unit length, in double precision, with zeros up to ``width``."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    values = lists.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]].astype(np.float64)
    sizes = np.diff(bounds)
    rows = np.zeros((len(lists), width))
    inside = np.arange(len(values)) - np.repeat(bounds[:-1] - bounds[0], sizes)
    rows[np.repeat(np.arange(len(lists)), sizes), inside] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Leading eigenvectors, as columns, of the covariance of all ``vectors`` at unit length."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.hstack([unit_rows(batch.column("vector"), width), np.ones((batch.num_rows, 1))])
            total += rows.T @ rows
        lists = pa.ListArray.from_arrays(pa.array(np.arange(width + 2) * (width + 1), pa.int32()), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), lists], ["row", "sums"])

    parts = vectors.select("vector").mapInArrow(moments, "row bigint, sums array<double>").select("row", F.posexplode("sums").alias("col", "n"))
    sums = parts.groupBy("row", "col").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((width + 1, width + 1))
    total[sums.column("row").to_numpy(), sums.column("col").to_numpy()] = sums.column("n").to_numpy()
    mean = total[-1, :-1] / total[-1, -1]
    return np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))[1][:, ::-1][:, :DIRECTIONS]


def near_stretches(a: np.ndarray, b: np.ndarray, reach: float, same: bool) -> Iterator[tuple[int, int, int, int]]:
    """Stretches [i, j) of ``a`` and [k, l) of ``b`` that may hold near rows; each pair once if both are the same."""
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, n = todo.pop()
        gap = np.maximum(a[i:j].min(axis=0) - b[k:n].max(axis=0), b[k:n].min(axis=0) - a[i:j].max(axis=0))
        if (np.maximum(gap, 0) ** 2).sum() > reach**2:
            continue
        if j - i <= LEAF_ROWS and n - k <= LEAF_ROWS:
            yield i, j, k, n
        elif same and (i, j) == (k, n):
            middle = (i + j) // 2
            todo += [(i, middle, i, middle), (i, middle, middle, j), (middle, j, middle, j)]
        elif j - i >= n - k:
            todo += [(i, (i + j) // 2, k, n), ((i + j) // 2, j, k, n)]
        else:
            todo += [(i, j, k, (k + n) // 2), (i, j, (k + n) // 2, n)]


def vector_links(vectors: DataFrame, least: float) -> DataFrame:
    """(a, b, n) for different ``vectors`` (id, copies, vector) with a cosine of at least ``least``.

    Rows with b link two vectors; together they connect what is near, without
    holding every pair.  Rows without b add n to the number of vectors near a.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return vectors.sparkSession.createDataFrame([], "a bigint, b bigint, n bigint")
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-6
    axes = principal_directions(vectors, width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(unit_rows(batch.column("vector"), width) @ axes[:, :ORDERED] / reach).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1) * cells.shape[1], pa.int32()), pa.array(cells.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.select("id", "copies", "vector", F.size("vector").alias("width")).mapInArrow(place, f"id bigint, copies bigint, vector {kind}, width int, cells array<int>")
    ordered = placed.repartitionByRange("width", "cells", "id").sortWithinPartitions("width", "cells", "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for size in np.unique(widths):
                chosen = np.flatnonzero(widths == size)
                for at in range(0, len(chosen), BLOCK_ROWS):
                    part = batch.take(pa.array(chosen[at : at + BLOCK_ROWS]))
                    spots = unit_rows(part.column("vector"), width) @ axes
                    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                    columns = [pa.array([int(size)], pa.int32()), one(pa.array(spots.min(axis=0))), one(pa.array(spots.max(axis=0))), *(one(part.column(c)) for c in ("id", "copies", "vector"))]
                    yield pa.RecordBatch.from_arrays(columns, ["width", "low", "high", "ids", "copies", "vectors"])

    blocks = ordered.mapInArrow(cut, f"width int, low array<double>, high array<double>, ids array<bigint>, copies array<bigint>, vectors array<{kind}>")
    blocks = written(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")

    # Blocks whose bounds are near: first those that share a cell of the first direction, or have adjacent ones.
    bounds = blocks.select("block", "width", "low", "high", F.floor(F.col("low")[0] / reach).alias("from"), F.floor(F.col("high")[0] / reach).alias("to"))
    left = bounds.select(*(F.col(c).alias(f"{c}_a") for c in ("block", "low", "high")), "width", F.explode(F.sequence(F.col("from") - 1, F.col("to") + 1)).alias("cell"))
    right = bounds.select(*(F.col(c).alias(f"{c}_b") for c in ("block", "low", "high")), "width", F.explode(F.sequence("from", "to")).alias("cell"))
    gaps = F.transform(F.arrays_zip("low_a", "high_a", "low_b", "high_b"), lambda x: F.greatest(x["low_a"] - x["high_b"], x["low_b"] - x["high_a"], F.lit(0.0)))
    near = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g) <= reach**2
    pairs = left.join(right, ["width", "cell"]).where(F.col("block_a") <= F.col("block_b")).where(near).select("block_a", "block_b").distinct()
    side = lambda s: blocks.select(*(F.col(c).alias(f"{c}_{s}") for c in ("block", "ids", "copies", "vectors")))
    pairs = pairs.join(side("a"), "block_a").join(side("b"), "block_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (ids_a, ids_b), (copies_a, copies_b) = ([batch.column(f"{c}_{s}")[i].values.to_numpy() for s in "ab"] for c in ("ids", "copies"))
                rows_a, rows_b = (unit_rows(batch.column(f"vectors_{s}")[i].values, width) for s in "ab")
                same = batch.column("block_a")[i].equals(batch.column("block_b")[i])
                near_a, near_b, links = np.zeros(len(ids_a), dtype=np.int64), np.zeros(len(ids_b), dtype=np.int64), []
                for j, k, m, n in near_stretches(rows_a @ axes, rows_b @ axes, reach, same):
                    hits = rows_a[j:k] @ rows_b[m:n].T >= least
                    if same and j == m:
                        np.fill_diagonal(hits, False)
                    if not hits.any():
                        continue
                    near_a[j:k] += hits @ copies_b[m:n]
                    if not (same and j == m):
                        near_b[m:n] += copies_a[j:k] @ hits
                    x, y = np.nonzero(hits)
                    links.append(spanning_links(ids_a[j:k][x], ids_b[m:n][y]))
                for a, b in links:
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], ["a", "b", "n"])
                for ids, n in ((ids_a, near_a), (ids_b, near_b)):
                    some = n > 0
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.nulls(int(some.sum()), pa.int64()), pa.array(n[some])], ["a", "b", "n"])

    return pairs.select("block_a", "ids_a", "copies_a", "vectors_a", "block_b", "ids_b", "copies_b", "vectors_b").mapInArrow(compare, "a bigint, b bigint, n bigint")


def near_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """(key, n_links, component) of every row: how many other rows have a cosine of at least ``least``, and the smallest key reachable.

    Vectors that are null, empty or zero, or hold nulls or non-finite numbers,
    have no links, and vectors of different length none with each other; such a
    row is its own component.  Repeated rows count as further rows.  Rows with a
    null key take part; a component of only such rows is null.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    v = F.col(f"`{vector}`")
    good = v.isNotNull() & ~F.exists(v, bad) & F.exists(v, lambda x: x != 0)
    rows = written(table.select(F.col(f"`{key}`").alias("key"), F.when(good, v).alias("vector")), "vectors")
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("key").alias("smallest"), F.count("*").alias("copies"))
    distinct = written(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    found = written(vector_links(distinct, least), "vector-links")
    near = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = components(found.where("b is not null").select("a", "b")).toDF("id", "linked")
    labelled = distinct.join(near, "id", "left").join(groups, "id", "left").withColumn("group", F.coalesce("linked", "id"))
    smallest = labelled.groupBy("group").agg(F.min("smallest").alias("component"))
    labelled = labelled.join(smallest, "group").select("vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component", F.lit(True).alias("valid"))
    joined = rows.join(labelled, "vector", "left")
    return joined.select("key", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.when(F.col("valid"), F.col("component")).otherwise(F.col("key")).alias("component"))
