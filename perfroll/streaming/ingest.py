"""Ingest of landed raw rows into the raw tables, as a batch job or a stream.

Rows without an event time never enter a raw table (its time index is NOT
NULL); they go to a quarantine table with a reason, so the quarantine and the
raw table together hold every landed row exactly as often as it landed.
Each batch is published once under a key fixed by its input (batch job) or by
its micro-batch id (stream), so re-runs, retries and restarts add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perfroll.schemas import as_nullable, names
from perfroll.sources import store
from perfroll.sources.store import Layout


def quarantine_layout(layout: Layout) -> Layout:
    schema = T.StructType(list(as_nullable(layout.schema).fields) + [T.StructField("reason", T.StringType())])
    return Layout(schema, "day", False, (), ())


def quarantine_rows(landed: DataFrame, layout: Layout) -> DataFrame:
    """Landed rows a raw table rejects, with the reason, in the raw schema plus ``reason``."""
    return landed.where(F.col("time").isNull()).select(*names(layout.schema), F.lit("null_time").alias("reason"))


def _quarantine_parts(df: DataFrame) -> DataFrame:
    # Rejected rows have no event time, so they are filed under a fixed partition.
    return df.withColumn("time_part", F.lit("no_time"))


def ingest_batch(
    spark: SparkSession,
    landed: DataFrame,
    table: str,
    layout: Layout,
    shard: Column,
    quarantine: str,
    batch_key: str,
) -> bool:
    """Check, split and append one batch of landed rows; False if the key was already appended."""
    store.check_schema(landed, layout.schema)
    rows = landed.select(*names(layout.schema))
    good = store.with_layout(rows.where(F.col("time").isNotNull()), layout, shard)
    bad = _quarantine_parts(quarantine_rows(rows, layout))
    q_layout = quarantine_layout(layout)
    added = store.append_batch(spark, good, table, layout, batch_key)
    store.append_batch(spark, bad, quarantine, q_layout, batch_key)
    return added


def read_quarantine(spark: SparkSession, quarantine: str, layout: Layout) -> DataFrame:
    q_layout = quarantine_layout(layout)
    schema = T.StructType(list(q_layout.schema.fields) + [T.StructField("time_part", T.StringType())])
    if not store._FS(spark, quarantine).exists(quarantine):
        return spark.createDataFrame([], q_layout.schema)
    return spark.read.schema(schema).parquet(quarantine).select(*names(q_layout.schema))


class StreamingIngest:
    """Checkpointed stream from a landing folder of Parquet files into a raw table."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        landing: str,
        table: str,
        layout: Layout,
        shard: Column,
        quarantine: str,
        checkpoint: str,
        max_files_per_trigger: int | None = None,
    ):
        self.spark, self.name, self.landing, self.table = spark, name, landing, table
        self.layout, self.shard, self.quarantine, self.checkpoint = layout, shard, quarantine, checkpoint
        self.max_files = max_files_per_trigger
        self.query = None

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        ingest_batch(
            self.spark, batch, self.table, self.layout, self.shard, self.quarantine, f"{self.name}-{batch_id:08d}"
        )

    def _writer(self):
        reader = self.spark.readStream.schema(as_nullable(self.layout.schema))
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", int(self.max_files))
        return (
            reader.parquet(self.landing)
            .writeStream.queryName(self.name)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._process)
        )

    def start(self) -> "StreamingIngest":
        self.query = self._writer().start()
        return self

    def flush(self) -> None:
        if self.query is None:
            self.start()
        self.query.processAllAvailable()

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()
            self.query = None

    def run_available(self) -> None:
        """Process everything landed so far from the checkpoint, then stop."""
        q = self._writer().trigger(availableNow=True).start()
        q.awaitTermination()
