"""Projections between the declared table shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfroll.schemas import NARROW, WIDE, names


def wide_to_narrow(events: DataFrame) -> DataFrame:
    """The 12 narrow columns of wide events with an event time; others are pruned at the scan."""
    return events.where(F.col("time").isNotNull()).select(*names(NARROW))


def insert_partial(rows: DataFrame, target=WIDE) -> DataFrame:
    """Rows naming only some columns, widened to the target schema with nulls.

    A named column keeps its values (cast to the declared type); an integer
    ``time`` is read as epoch milliseconds.  Rows without time are rejected.
    """
    named = set(rows.columns)
    if "time" not in named:
        raise ValueError("a partial insert must name the time column")
    unknown = named - set(names(target))
    if unknown:
        raise ValueError(f"columns not in the table: {sorted(unknown)}")
    cols = []
    for f in target.fields:
        if f.name not in named:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name == "time" and dict(rows.dtypes)["time"] in ("bigint", "int"):
            cols.append(F.timestamp_millis(F.col("time")).alias("time"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return rows.select(*cols).where(F.col("time").isNotNull())
