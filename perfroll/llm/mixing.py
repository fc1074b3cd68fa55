"""Mixing sources to target weights, over a tree such as domain, language, source.

A budget of tokens is handed down the tree by weight.  A branch that cannot use
its part, even when its texts are repeated, passes the rest to its siblings; only
when all of them are full does it reach the branches beside their parent.  Each
leaf then yields whole epochs of its texts and the beginning of one more, every
epoch in a seeded order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfroll.llm.work import free_name, written

#: Separates the names on a branch's path.
STEP = "\x1f"


def share_out(branches: DataFrame, parent: Sequence[str]) -> DataFrame:
    """``branches`` (parent's columns, name, room, weight, budget of the parent) with ``given``, their part of the budget.

    A branch gets its weight's part, or its room if that is less, and what is
    left goes to the others by weight: all below some level are full.
    """
    family = Window.partitionBy(*parent)
    upto = family.orderBy("level", "name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = branches.withColumn("level", F.col("room") / F.col("weight"))
    rows = rows.withColumn("open_weight", F.greatest(F.sum("weight").over(family) - F.sum("weight").over(upto), F.lit(0.0)))
    rows = rows.withColumn("full", F.sum("room").over(upto) + F.col("level") * F.col("open_weight") <= F.col("budget"))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(family)
    weights = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    given = F.when(F.col("full"), F.col("room")).otherwise(F.greatest(left, F.lit(0.0)) * F.col("weight") / weights)
    return rows.withColumn("given", given).drop("level", "open_weight", "full")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], total: float | None, epochs: int) -> DataFrame:
    """(levels, size, budget) of every leaf of ``leaves`` (levels, size)."""
    table = F.create_map(*(F.lit(x) for path, w in weights.items() for x in (STEP.join(path), float(w)))) if weights else None

    def weight(depth: int) -> Column:
        return F.coalesce(table[F.concat_ws(STEP, *levels[:depth])], F.lit(1.0)) if weights else F.lit(1.0)

    used = leaves.where(F.col("size") > 0).withColumn("room", F.col("size") * float(epochs))
    for depth in range(1, len(levels) + 1):
        used = used.where(weight(depth) > 0)
    used = written(used, "leaf-sizes")
    everything = used.agg(F.sum("size")).first()[0] or 0
    given = used.agg(F.least(F.sum("room"), F.lit(float(everything if total is None else total))).alias("budget"))
    for depth in range(1, len(levels) + 1):
        parent = levels[: depth - 1]
        rooms = used.groupBy(*levels[:depth]).agg(F.sum("room").alias("room")).withColumns({"weight": weight(depth), "name": F.col(levels[depth - 1])})
        rooms = rooms.join(given, list(parent)) if parent else rooms.withColumn("budget", F.lit(float(given.first()[0] or 0)))
        given = share_out(rooms, parent).select(*levels[:depth], F.col("given").alias("budget"))
    return used.join(given, list(levels)).select(*levels, "size", "budget")


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float], total: float | None = None, epochs: int = 4, key: str = "doc_id", text: str = "text", seed: int = 1, epoch: str = "epoch") -> DataFrame:
    """Rows of ``docs``, repeated as the mixture asks, with their ``epoch`` from 0 on.

    ``levels`` names the tree's levels from the top and what decides a row's
    branch; null is the branch ``""``.  ``weights`` are relative to siblings, 1
    where none is given; ``total`` tokens are handed out, as many as the input
    has by default, and no leaf is repeated more than ``epochs`` times.  Tokens
    are words between white space.  Rows stay whole: a leaf's last row is the
    one that reaches its budget, along with rows of the same key.
    """
    names = [f"level{i}" for i in range(len(levels))]
    branch = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values(), strict=True)]
    words = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"\S+")), F.lit(0)).cast("bigint")

    def order(key: Column, epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch.cast("bigint"), key)

    sizes = written(docs.select(*branch, F.col(f"`{key}`").alias("key"), words.alias("n")), "text-sizes")
    budgets = leaf_budgets(sizes.groupBy(*names).agg(F.sum("n").alias("size")), names, weights, total, epochs)
    whole = F.floor(F.col("budget") / F.col("size") + 1e-9)
    budgets = written(budgets.select(*names, whole.alias("whole"), (F.col("budget") - whole * F.col("size")).alias("rest")), "leaf-budgets")

    # Where the last epoch ends: first the slice of the order, then the place in that slice.
    placed = sizes.join(budgets, names).where(F.col("rest") > 0.5).withColumn("place", order(F.col("key"), F.col("whole")))
    placed = placed.withColumn("slice", F.shiftright("place", 50))
    slices = placed.groupBy(*names, "slice").agg(F.sum("n").alias("n"), F.first("rest").alias("rest"))
    before = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    last = slices.where("before < rest and rest <= before + n").select(*names, "slice", "before")
    before = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    ends = placed.join(last, [*names, "slice"]).withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(before), F.lit(0)))
    ends = ends.where("before < rest").groupBy(*names).agg(F.max("place").alias("last"))
    plan = written(budgets.join(ends, names, "left").select(*names, "whole", "last"), "leaf-plans")

    own = {n: free_name(f"_{n}", docs.columns) for n in [*names, "whole", "last"]}
    plan = plan.toDF(*own.values())
    rows = docs.withColumns({own[n]: b for n, b in zip(names, branch, strict=True)}).join(plan, [own[n] for n in names])
    more = F.coalesce(order(F.col(f"`{key}`"), F.col(own["whole"])) <= F.col(own["last"]), F.lit(False)).cast("bigint")
    times = F.col(own["whole"]) + more
    rows = rows.where(times > 0).withColumn(epoch, F.explode(F.sequence(F.lit(0).cast("bigint"), times - 1)))
    return rows.drop(*own.values())
