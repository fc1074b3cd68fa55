"""Removing runs of lines that an earlier document, or the same one, already has.

From every line on, a window takes lines until it holds ``least_words`` words.
Its smallest line hash marks the place of its fingerprint, so whatever two
documents share over that many words, both have the same fingerprints for it.
Each fingerprint is joined to its first place in the corpus, the match is
extended both ways, and the later run goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfroll.llm.work import free_name, written


def identity(key: str, text: str) -> Column:
    """Tells documents apart; rows equal in key and text are one document."""
    return F.struct(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("text"))


def fingerprints(lines: DataFrame, least_words: int) -> DataFrame:
    """(id, at, window): the place of each window's smallest line hash, and a hash of the whole window."""
    before = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    window = Window.partitionBy("id").orderBy("before").rangeBetween(0, least_words - 1)
    rows = lines.select("id", F.posexplode("lines").alias("at", "line")).select("id", "at", "line.hash", "line.words")
    rows = rows.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    rows = rows.select("id", "at", F.collect_list("hash").over(window).alias("hashes"), F.sum("words").over(window).alias("words"))
    place = F.col("at") + F.array_position("hashes", F.array_min("hashes")).cast("int") - 1
    return rows.where(F.col("words") >= least_words).select("id", place.alias("at"), F.xxhash64("hashes").alias("window"))


def repeated_lines(docs: DataFrame, key: str, text: str, least_words: int) -> DataFrame:
    """(id, gone): numbers of the lines of each document that repeat an earlier run."""
    line = F.transform(
        F.split(F.col(f"`{text}`"), "\n"),
        lambda x, i: F.struct(i.alias("line"), F.xxhash64(F.trim(x)).alias("hash"), F.regexp_count(x, F.lit(r"\S+")).alias("words")),
    )
    lines = docs.select(identity(key, text).alias("id"), F.filter(line, lambda x: x["words"] > 0).alias("lines")).where(F.size("lines") > 0)
    lines = written(lines.groupBy("id").agg(F.first("lines").alias("lines")), "line-hashes")

    marks = written(fingerprints(lines, least_words), "line-fingerprints")
    first = marks.groupBy("window").agg(F.min(F.struct("id", "at")).alias("first"))
    later = marks.join(first, "window").where(F.struct("id", "at") != F.col("first"))
    matches = later.groupBy("id", F.col("first.id").alias("source")).agg(F.collect_set(F.struct("at", F.col("first.at").alias("from"))).alias("seeds"))
    matches = matches.join(lines, "id").join(lines.select(F.col("id").alias("source"), F.col("lines.hash").alias("theirs")), "source")

    def run(seed: Column) -> Column:
        """Lines around the seed, both ways, for as long as both documents agree.

        Looking ``least_words`` lines far is enough: longer matches have further seeds.
        """
        shift = seed["from"] - seed["at"]

        def differs(i: Column) -> Column:
            return ~F.get("lines", i)["hash"].eqNullSafe(F.get("theirs", i + shift))

        start = F.greatest(seed["at"] - least_words, -1 - F.least(shift, F.lit(0)))
        end = F.least(seed["at"] + least_words, F.size("lines"))
        low = F.coalesce(F.array_max(F.filter(F.sequence(start, seed["at"]), lambda i: (i < 0) | differs(i))) + 1, start)
        high = F.coalesce(F.array_min(F.filter(F.sequence(seed["at"], end), lambda i: (i >= F.size("lines")) | differs(i))) - 1, end)
        return F.when(low <= high, F.sequence(F.get("lines", low)["line"], F.get("lines", high)["line"])).otherwise(F.array().cast("array<int>"))

    gone = matches.select("id", F.array_distinct(F.flatten(F.transform("seeds", run))).alias("gone"))
    return gone.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50, removed: str = "n_removed") -> DataFrame:
    """``docs`` with later repeats of runs of at least ``least_words`` words cut out of the text.

    Lines are compared without outer spaces; blank ones count for nothing, and
    go only inside a run.  The document with the smallest ``key`` keeps the run;
    in one that repeats itself the first copy stays.  ``removed`` tells how many
    lines went.  Null texts stay null.  Rows equal in key and text are one
    document, so each keeps the same lines.
    """
    own, gone = free_name("id", docs.columns), free_name("gone", docs.columns)
    found = repeated_lines(docs, key, text, least_words).toDF(own, gone)
    parts = F.split(F.col(f"`{text}`"), "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(gone)), lambda i: F.get(parts, i))
    joined = docs.withColumn(own, identity(key, text)).join(found, own, "left")
    cut = F.when(F.col(gone).isNull(), F.col(f"`{text}`")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumns({text: cut, removed: F.coalesce(F.size(gone), F.lit(0))}).drop(own, gone)
