"""Table catalog: declared options, range-partition rules and load-test table specs.

The catalog tables are small and of fixed size, but they are still parsed with
Spark expressions so the same code serves a catalog of any size.  Only
``shard_expression`` collects rows to the driver: it turns one table's
partition rules, a handful of declared ranges, into a CASE expression, so assigning shards costs a few comparisons per row and no
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfroll.functions.expressions import stripped
from perfroll.session import written

# Seconds per duration unit; a month is 30.44 days and a year 365.25 days.
DURATION_UNITS = {
    "s": 1, "sec": 1, "secs": 1, "second": 1, "seconds": 1,
    "m": 60, "min": 60, "mins": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hr": 3600, "hrs": 3600, "hour": 3600, "hours": 3600,
    "d": 86400, "day": 86400, "days": 86400,
    "w": 604800, "week": 604800, "weeks": 604800,
    "month": 2630016, "months": 2630016,
    "y": 31557600, "year": 31557600, "years": 31557600,
}

# Bytes per size unit; K, M and G count in powers of 1024 with or without the "i".
SIZE_UNITS = {
    "b": 1,
    "kb": 1024, "kib": 1024,
    "mb": 1024**2, "mib": 1024**2,
    "gb": 1024**3, "gib": 1024**3,
    "tb": 1024**4, "tib": 1024**4,
}

_NUM_UNIT = r"([0-9]+(?:\.[0-9]+)?)\s*([a-z]+)"


def _unit_map(units: dict[str, int]) -> Column:
    return F.create_map(*[x for k, v in units.items() for x in (F.lit(k), F.lit(v).cast("double"))])


def _fail(table: Column, key: Column, value: Column) -> Column:
    return F.raise_error(
        F.concat(
            F.lit("cannot read option "),
            F.coalesce(key, F.lit("?")),
            F.lit(" of table "),
            F.coalesce(table, F.lit("?")),
            F.lit(": '"),
            F.coalesce(value, F.lit("")),
            F.lit("'"),
        )
    )


def duration_seconds(value: Column, table: Column, key: Column) -> Column:
    """'30d', '7days 12h', '2years' -> seconds (rounded down); 'forever' -> null.

    Text that is not a sequence of number-unit terms fails the job, naming table and option."""
    v = F.lower(stripped(value))
    terms = F.regexp_extract_all(v, F.lit(_NUM_UNIT), 0)
    units = _unit_map(DURATION_UNITS)
    seconds = F.aggregate(
        terms,
        F.lit(0.0),
        lambda acc, t: acc
        + F.regexp_extract(t, _NUM_UNIT, 1).cast("double")
        * F.element_at(units, F.regexp_extract(t, _NUM_UNIT, 2)),
    )
    well_formed = v.rlike(r"^(" + _NUM_UNIT + r"\s*)+$")
    known = F.forall(terms, lambda t: F.map_contains_key(units, F.regexp_extract(t, _NUM_UNIT, 2)))
    return (
        F.when(v == "forever", F.lit(None).cast("bigint"))
        .when(well_formed & known, F.floor(seconds).cast("bigint"))
        .otherwise(_fail(table, key, value).cast("bigint"))
    )


def size_bytes(value: Column, table: Column, key: Column) -> Column:
    """'2GB', '512MiB', '1.5GB' -> bytes in powers of 1024, rounded down."""
    v = F.lower(stripped(value))
    pat = r"^([0-9]+(?:\.[0-9]+)?)\s*([a-z]+)$"
    units = _unit_map(SIZE_UNITS)
    unit = F.regexp_extract(v, pat, 2)
    ok = v.rlike(pat) & F.map_contains_key(units, unit)
    amount = F.regexp_extract(v, pat, 1).cast("decimal(38,6)") * F.element_at(units, unit).cast("decimal(38,0)")
    return F.when(ok, F.floor(amount).cast("bigint")).otherwise(_fail(table, key, value).cast("bigint"))


def boolean_option(value: Column, table: Column, key: Column) -> Column:
    v = F.lower(stripped(value))
    return (
        F.when(value.isNull(), F.lit(None).cast("boolean"))
        .when(v == "true", F.lit(True))
        .when(v == "false", F.lit(False))
        .otherwise(_fail(table, key, value).cast("boolean"))
    )


def retention_policies(options: DataFrame) -> DataFrame:
    """One typed storage policy per table from its declared (table_name, option_key, option_value) rows."""
    o = options.select("table_name", stripped(F.col("option_key")).alias("k"), "option_value")
    wide = o.groupBy("table_name").agg(
        *[
            F.max(F.when(F.col("k") == key, F.col("option_value"))).alias(alias)
            for key, alias in [
                ("append_mode", "_append"),
                ("ttl", "_ttl"),
                ("compaction.twcs.time_window", "_window"),
                ("compaction.twcs.max_output_file_size", "_size"),
                ("compaction.type", "_type"),
            ]
        ]
    )
    t = F.col("table_name")
    return wide.select(
        "table_name",
        F.coalesce(boolean_option(F.col("_append"), t, F.lit("append_mode")), F.lit(False)).alias("append_mode"),
        F.when(F.col("_ttl").isNotNull(), duration_seconds(F.col("_ttl"), t, F.lit("ttl"))).alias("ttl_seconds"),
        F.when(
            F.col("_window").isNotNull(),
            duration_seconds(F.col("_window"), t, F.lit("compaction.twcs.time_window")),
        ).alias("window_seconds"),
        F.when(
            F.col("_size").isNotNull(),
            size_bytes(F.col("_size"), t, F.lit("compaction.twcs.max_output_file_size")),
        ).alias("max_file_bytes"),
        stripped(F.col("_type")).alias("compaction_type"),
    )


_LOWER = r"(?i)shard_key\s*>=\s*(-?[0-9]+)"
_UPPER = r"(?i)shard_key\s*<(?!=)\s*(-?[0-9]+)"


def shard_bounds(rules: DataFrame) -> DataFrame:
    """Rule text -> inclusive lower and exclusive upper bound per shard (null = open)."""

    def bound(pat: str) -> Column:
        got = F.regexp_extract("rule_text", pat, 1)
        return F.when(got != "", got.cast("bigint"))

    return rules.select(
        "table_name",
        F.col("rule_no").cast("int").alias("shard_id"),
        bound(_LOWER).alias("lower_bound"),
        bound(_UPPER).alias("upper_bound"),
    )


def shard_expression(bounds: DataFrame, table: str, key: str = "shard_key") -> Column:
    """CASE expression giving the shard of ``key`` under one table's rules; null key -> 0.

    Collects that table's rules, one row per declared shard, to build the expression."""
    rows = (
        bounds.where(F.col("table_name") == table)
        .select("shard_id", "lower_bound", "upper_bound")
        .collect()
    )
    if not rows:
        raise ValueError(f"no partition rules for table {table}")
    k = F.col(key)
    expr = F.when(k.isNull(), F.lit(0))
    for r in sorted(rows, key=lambda r: r.shard_id):
        cond = F.lit(True)
        if r.lower_bound is not None:
            cond = cond & (k >= F.lit(r.lower_bound))
        if r.upper_bound is not None:
            cond = cond & (k < F.lit(r.upper_bound))
        expr = expr.when(cond, F.lit(int(r.shard_id)))
    return expr.otherwise(
        F.raise_error(F.concat(F.lit(f"no partition rule of {table} holds shard_key "), k.cast("string")))
    ).cast("int")


def balanced_bounds(rows: DataFrame, table: str, shards: int, key: str = "shard_key") -> DataFrame:
    """Bounds, in the form of ``shard_bounds``, of at most ``shards`` ranges of about equally many ``rows``.

    A key with b rows below it, out of N, falls into slot floor(shards * b / N),
    and the keys of one slot form a shard.  Keys are counted first and summed up
    range by range, so no task holds them all.  A null key is below every other.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("n")).repartitionByRange(key).withColumn("part", F.spark_partition_id())
    counts = written(counts, "shard-key-counts")
    upto = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each range, so a single window over them stays small.
    parts = counts.groupBy("part").agg(F.sum("n").alias("n")).select("part", upto(Window.orderBy("part")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    placed = counts.withColumn("below", upto(Window.partitionBy("part").orderBy(key))).join(parts, "part")
    slot = F.expr(f"{int(shards)} * (before + below) div total")
    slots = placed.groupBy(slot.alias("slot")).agg(F.min(key).alias("low"))
    order = Window.orderBy("slot")
    number = F.row_number().over(order) - 1
    return slots.select(
        F.lit(table).alias("table_name"),
        number.cast("int").alias("shard_id"),
        F.when(number > 0, F.col("low")).alias("lower_bound"),
        F.lead("low").over(order).alias("upper_bound"),
    )


def rule_texts(bounds: DataFrame, key: str = "shard_key") -> DataFrame:
    """Bounds as declared rules (table_name, rule_no, rule_text), the inverse of ``shard_bounds``."""
    low, high = (F.concat(F.lit(f"{key} {sign} "), F.col(c).cast("string")) for sign, c in ((">=", "lower_bound"), ("<", "upper_bound")))
    text = F.concat_ws(" AND ", low, high)
    return bounds.select("table_name", F.col("shard_id").alias("rule_no"), F.when(text == "", "true").otherwise(text).alias("rule_text"))
