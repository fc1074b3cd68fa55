"""Reading landed tables: one Parquet file or folder per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perfroll.schemas import NARROW, ROLLUP, WIDE, as_nullable, names

DECLARED = {"page_timings": NARROW, "page_events": WIDE, "perf_rollup_1m": ROLLUP}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table; the three telemetry tables are read with their declared schema.

    Reading with a given schema skips schema inference and keeps only the
    declared columns, in declared order, so the scan's ReadSchema is exact.
    """
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(as_nullable(schema))
        return reader.parquet(table_path(data_dir, name)).select(*names(schema))
    return reader.parquet(table_path(data_dir, name))
