"""A mergeable relative-error quantile sketch built from Spark expressions.

The sketch follows UDDSketch (Epicoco et al., 2020), the collapsing variant of
DDSketch (Masson et al., 2019).  With relative accuracy alpha, values go to
logarithmic buckets of base gamma = (1 + alpha) / (1 - alpha): a value v > 0
lies in bucket ``ceil(ln v / ln gamma)``.  While more than ``max_buckets``
buckets are occupied, every bucket index i becomes ``ceil(i / 2)`` and the
level rises by one, squaring gamma.  A state is

    struct<alpha, max_buckets, level, buckets: array<struct<i, n>>>

with buckets ascending by i, stored as UTF-8 JSON text in a BINARY column:

    {"alpha":0.01,"max_buckets":128,"level":0,"buckets":[{"i":702,"n":1}]}

Nothing here runs per input row.  Values are first counted per bucket by a
grouped aggregation (partial aggregation happens before the shuffle), so a
group hands at most one entry per (level, bucket) to the array functions
below, however many rows it holds.  Valid timings below 3,000,000 ms occupy
at most 747 level-0 buckets, which bounds every collected list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Starting relative accuracy, bucket limit, and ln(gamma) = ln(1.01 / 0.99).
ALPHA = 0.01
MAX_BUCKETS = 128
LN_GAMMA = 0.020000666706669435

BUCKET_TYPE = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("n", T.LongType())])
BUCKETS_TYPE = T.ArrayType(BUCKET_TYPE)
STATE_TYPE = T.StructType(
    [
        T.StructField("alpha", T.DoubleType()),
        T.StructField("max_buckets", T.IntegerType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("buckets", BUCKETS_TYPE),
    ]
)
ENTRY_TYPE = T.StructType(
    [
        T.StructField("level", T.IntegerType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)


def bucket_index(v: Column | str) -> Column:
    """Level-0 bucket of a positive value: ceil(ln v / ln gamma)."""
    v = F.col(v) if isinstance(v, str) else v
    return F.ceil(F.ln(v.cast("double")) / F.lit(LN_GAMMA)).cast("int")


def bucket_counts(v: Column | str) -> Column:
    """Aggregate: the level-0 buckets of the (valid, positive) values with their counts, ascending; null without values.

    A histogram is exact as long as it may have a bin for every distinct value.
    One put together from parts can list a bucket once for each part: see ``add_up``."""
    return F.histogram_numeric(bucket_index(v), F.lit(1_000_000)).cast(BUCKETS_TYPE)


def add_up(buckets: Column) -> Column:
    """Buckets in ascending order, each once."""
    return F.when(F.size(F.array_distinct(buckets["i"])) < F.size(buckets), sum_runs(buckets)).otherwise(buckets)


def ceil_halve(i: Column, k: Column | int) -> Column:
    """ceil(i / 2^k) in integer arithmetic; k halvings in a row give the same."""
    k = F.lit(k) if isinstance(k, int) else k
    return -F.call_function("shiftright", -i, k)


def _bucket(i: Column, n: Column) -> Column:
    return F.struct(i.cast("int").alias("i"), n.cast("long").alias("n"))


def sum_runs(buckets: Column) -> Column:
    """Add up the counts of adjacent buckets with equal index in an array sorted by index."""
    zero = F.struct(
        F.array().cast(BUCKETS_TYPE).alias("done"),
        F.lit(None).cast("int").alias("ci"),
        F.lit(0).cast("long").alias("cn"),
    )

    def close(acc: Column) -> Column:
        return F.when(acc["ci"].isNull(), acc["done"]).otherwise(
            F.array_append(acc["done"], _bucket(acc["ci"], acc["cn"]))
        )

    def step(acc: Column, x: Column) -> Column:
        return F.when(
            F.coalesce(acc["ci"] == x["i"], F.lit(False)),
            F.struct(acc["done"].alias("done"), acc["ci"].alias("ci"), (acc["cn"] + x["n"]).alias("cn")),
        ).otherwise(F.struct(close(acc).alias("done"), x["i"].alias("ci"), x["n"].alias("cn")))

    return F.aggregate(buckets, zero, step, close)


def _occupied_after(buckets: Column, k: Column) -> Column:
    return F.size(F.array_distinct(F.transform(buckets, lambda b: ceil_halve(b["i"], k))))


def extra_levels(buckets: Column, max_buckets: int = MAX_BUCKETS) -> Column:
    """Smallest k >= 0 such that halving every index k times leaves <= max_buckets buckets."""
    search = F.aggregate(
        F.sequence(F.lit(1), F.lit(31)),
        F.lit(0),
        lambda acc, k: F.when(acc > 0, acc)
        .when(_occupied_after(buckets, k) <= max_buckets, k)
        .otherwise(F.lit(0)),
    )
    return F.when(F.size(buckets) <= max_buckets, F.lit(0)).otherwise(search)


def state_struct(level: Column, buckets: Column) -> Column:
    return F.struct(
        F.lit(ALPHA).alias("alpha"),
        F.lit(MAX_BUCKETS).alias("max_buckets"),
        level.cast("int").alias("level"),
        buckets.alias("buckets"),
    )


def encode_state(state: Column) -> Column:
    """The stored form: compact UTF-8 JSON bytes; null state stays null."""
    return F.when(state.isNotNull(), F.encode(F.to_json(state), "UTF-8"))


def stored_state(buckets: Column) -> Column:
    """The stored form of the level-0 buckets that ``bucket_counts`` gives; null stays null.

    Most groups have a single bucket; its text needs neither a collapse nor a JSON writer."""

    def collapse(s: Column) -> Column:
        halved = F.transform(s["b"], lambda x: _bucket(ceil_halve(x["i"], s["k"]), x["n"]))
        return encode_state(state_struct(s["k"], F.when(s["k"] == 0, s["b"]).otherwise(sum_runs(halved))))

    # Each transform names a result, so that it is computed once.
    distinct = F.transform(F.array(buckets), add_up)
    measured = F.transform(distinct, lambda b: F.struct(b.alias("b"), extra_levels(b).alias("k")))
    head = f'{{"alpha":{ALPHA},"max_buckets":{MAX_BUCKETS},"level":0,"buckets":[{{"i":'
    single = F.concat(F.lit(head), buckets[0]["i"], F.lit(',"n":'), buckets[0]["n"], F.lit("}]}")).cast("binary")
    return F.when(F.size(buckets) == 1, single).when(buckets.isNotNull(), F.transform(measured, collapse)[0])


def decode_state(blob: Column | str) -> Column:
    """Parse a stored state; text that is not a state object gives null."""
    blob = F.col(blob) if isinstance(blob, str) else blob
    return F.from_json(F.decode(blob, "UTF-8"), STATE_TYPE)


def finish_states(df: DataFrame, outputs: dict[str, tuple[str, str]], keep: list[str]) -> DataFrame:
    """Collapse collected buckets into states.

    ``outputs`` maps an output state column to (buckets column, level column):
    buckets hold distinct indices in ascending order at that level.  Each step is
    its own projection so the collected arrays are computed once and reused.
    """
    step1 = df.select(
        *keep,
        *[F.col(b).alias(f"_{o}_b") for o, (b, _) in outputs.items()],
        *[F.col(lv).alias(f"_{o}_l") for o, (_, lv) in outputs.items()],
    )
    step2 = step1.select(
        "*", *[extra_levels(F.col(f"_{o}_b")).alias(f"_{o}_k") for o in outputs]
    )
    finals = []
    for o in outputs:
        b, lv, k = F.col(f"_{o}_b"), F.col(f"_{o}_l"), F.col(f"_{o}_k")
        collapsed = F.when(k == 0, b).otherwise(
            sum_runs(F.transform(b, lambda x: _bucket(ceil_halve(x["i"], k), x["n"])))
        )
        finals.append(
            F.when(F.size(b) > 0, state_struct(lv + k, collapsed)).alias(o)
        )
    return step2.select(*keep, *finals)


def lift_entries(entries: Column) -> tuple[Column, Column]:
    """Bring (level, i, n) entries to their highest level and add meeting buckets.

    Returns (buckets ascending by index, level)."""
    top = F.array_max(F.transform(entries, lambda e: e["level"]))
    lifted = F.transform(entries, lambda e: _bucket(ceil_halve(e["i"], top - e["level"]), e["n"]))
    return sum_runs(F.array_sort(lifted)), top


def sketch_by(
    df: DataFrame, keys: list[str], value: str, out: str = "state", copies: str | None = None, least: tuple[str, ...] = ()
) -> DataFrame:
    """Sketch of the (valid, positive) values of ``value`` per group of ``keys``.

    Two aggregations: counts per (group, bucket), whose partial step runs before
    the shuffle, then one bounded list of buckets per group.  Adds ``n``, the
    number of values counted.  Rows with a null value are ignored.  A row counts
    as many times as its column ``copies`` says, once by default.  The smallest
    values of the columns ``least`` come along.
    """
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, bucket_index(value).alias("_i"))
        .agg((F.sum(copies) if copies else F.count(F.lit(1))).alias("_n"), *[F.min(c).alias(c) for c in least])
        .groupBy(*keys)
        .agg(
            F.array_sort(F.collect_list(_bucket(F.col("_i"), F.col("_n")))).alias("_b"),
            F.sum("_n").alias("n"),
            *[F.min(c).alias(c) for c in least],
        )
        .withColumn("_l", F.lit(0))
    )
    return finish_states(counted, {out: ("_b", "_l")}, keep=[*keys, "n", *least])


def explode_states(df: DataFrame, keys: list[str], state_cols: dict[str, str]) -> DataFrame:
    """One row per bucket of each non-null stored state: keys, metric, level, i, n.

    ``state_cols`` maps a metric name to the column holding its stored state.
    """
    stacked = df.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), decode_state(c).alias("s"))
                    for m, c in state_cols.items()
                ]
            )
        ).alias("_e"),
    ).where(F.col("_e.s").isNotNull())
    return stacked.select(
        *keys,
        F.col("_e.metric").alias("metric"),
        F.col("_e.s.level").alias("level"),
        F.inline(F.col("_e.s.buckets")),
    )


def merge_exploded(buckets: DataFrame, keys: list[str], out: str = "state") -> DataFrame:
    """Merge exploded (keys, level, i, n) rows into one state per group.

    Counts are first added per (group, level, bucket) - a partial aggregation
    before the shuffle - so each group collects at most one entry per level and
    bucket, no matter how many states it merges.  Adds ``n`` and ``level``.
    """
    entries = (
        buckets.groupBy(*keys, "level", "i")
        .agg(F.sum("n").alias("n"))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("level", "i", "n")).alias("_e"), F.sum("n").alias("n"))
    )
    lifted, top = lift_entries(F.col("_e"))
    step = entries.select(*keys, "n", lifted.alias("_b"), top.alias("_l"))
    return finish_states(step, {out: ("_b", "_l")}, keep=[*keys, "n"])


def gamma_at(level: Column) -> Column:
    """gamma at a level: exp(2^level * ln gamma)."""
    return F.exp(F.pow(F.lit(2.0), level.cast("double")) * F.lit(LN_GAMMA))


def error_bound(level: Column) -> Column:
    """Relative error an estimate keeps at a level: (g - 1) / (g + 1)."""
    g = gamma_at(level)
    return (g - 1) / (g + 1)


def state_total(buckets: Column) -> Column:
    return F.aggregate(buckets, F.lit(0).cast("long"), lambda a, b: a + b["n"])


def rank_of(q: float, total: Column) -> Column:
    """1-based position floor(1 + q (n - 1)) of quantile q among n sorted values."""
    return F.floor(F.lit(1.0) + F.lit(float(q)) * (total - 1).cast("double"))


def bucket_at_rank(buckets: Column, rank: Column) -> Column:
    """Index of the first bucket, ascending, whose running count reaches ``rank``."""
    zero = F.struct(F.lit(0).cast("long").alias("c"), F.lit(None).cast("int").alias("i"))
    return F.aggregate(
        buckets,
        zero,
        lambda acc, b: F.when(acc["i"].isNotNull(), acc).otherwise(
            F.struct(
                (acc["c"] + b["n"]).alias("c"),
                F.when(acc["c"] + b["n"] >= rank, b["i"]).alias("i"),
            )
        ),
        lambda acc: acc["i"],
    )


def estimate(bucket: Column, level: Column) -> Column:
    """Value estimate of a bucket: 2 g^i / (g + 1) with g at the state's level."""
    g = gamma_at(level)
    return F.lit(2.0) * F.pow(g, bucket.cast("double")) / (g + F.lit(1.0))


def with_quantiles(
    df: DataFrame, state: str, quantiles: dict[str, float], n_col: str = "n", level_col: str = "level"
) -> DataFrame:
    """Add ``n``, ``level`` and one estimate column per named quantile of a state column.

    The state column holds a parsed state struct.  Totals and ranks are
    projected before the bucket search so each is computed once per row.
    """
    s = F.col(state)
    step1 = df.withColumn(n_col, state_total(s["buckets"])).withColumn(level_col, s["level"])
    step2 = step1.select(
        "*", *[rank_of(q, F.col(n_col)).alias(f"_r_{name}") for name, q in quantiles.items()]
    )
    step3 = step2.select(
        "*",
        *[
            estimate(bucket_at_rank(s["buckets"], F.col(f"_r_{name}")), F.col(level_col)).alias(name)
            for name in quantiles
        ],
    )
    return step3.drop(*[f"_r_{name}" for name in quantiles])
