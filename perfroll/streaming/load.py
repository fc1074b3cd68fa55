"""Synthetic load as a stream: each run's next rows, one batch for each one-second tick.

The source (``sources.load_source``) tells which indices are due; the rows are
made on the executors.  By default a batch is written to one folder for each run
and batch, which a retry of the same batch replaces.
"""

from __future__ import annotations

import json
import time
from ast import literal_eval
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

from perfroll.session import written
from perfroll.sources import synth
from perfroll.sources.load_source import LoadRuns

LONG = "row_index bigint, column_name string, ts_value timestamp, str_value string, int_value bigint, run_id bigint, batch bigint"


def offsets(reported: str | None) -> dict[str, int]:
    """The next index of each run, from an offset as progress reports spell it."""
    return literal_eval(reported) if reported else {}


class Progress(StreamingQueryListener):
    """What Spark reports of one query's batches: (seconds since the start, next index of each run)."""

    def __init__(self, name: str) -> None:
        self.name, self.began = name, time.time()
        self.batches: list[tuple[float, dict[str, int]]] = []

    def last(self, otherwise: dict[str, int]) -> dict[str, int]:
        """The next indices after the last batch heard of; ``otherwise`` where a resumed query had nothing left to send."""
        return self.batches[-1][1] if self.batches else otherwise

    def onQueryStarted(self, event) -> None:
        if event.name == self.name and not self.batches:
            self.began = time.time()

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.name and event.progress.numInputRows:
            self.batches.append((time.time() - self.began, offsets(event.progress.sources[0].endOffset)))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


class LoadStream:
    """A checkpointed stream of the rows of load runs, whose number in ``runs`` is small.

    ``tick_seconds`` is the time between ticks; 0 sends them without waiting.
    ``ticks_per_batch`` bounds the ticks of a batch, for a stream that has fallen
    behind.  ``emit`` takes each batch's rows and number instead of ``out``.  ``rows``
    makes them from indices; with ``schema`` they are those of a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        runs: DataFrame,
        specs: DataFrame,
        out: str,
        checkpoint: str,
        tick_seconds: float = 1.0,
        ticks_per_batch: int = 1,
        schema=None,
        emit: Callable[[DataFrame, int], None] | None = None,
        rows: Callable[[DataFrame], DataFrame] = synth.long_rows,
    ):
        self.spark, self.name, self.out, self.checkpoint = spark, name, out, checkpoint
        self.tick_seconds, self.per_batch, self.emit = float(tick_seconds), int(ticks_per_batch), emit
        self.rows = rows if schema is None else lambda indices: synth.table_rows(indices, schema)
        self.runs = written(synth.usable_runs(runs, specs), "load-runs")
        rows = self.runs.select("run_id", F.col("start_index").alias("start"), F.col("rows_per_tick").alias("per_tick"), F.col("total_rows").alias("rows")).collect()
        self.sent = [r.asDict() for r in rows]
        self.query = None
        self.clock: dict[str, float] = {}  # ``began`` and ``ticks_sent``, for a stream that is resumed on its old clock
        self.progress = Progress(name)

    def _process(self, spans: DataFrame, batch_id: int) -> None:
        rows = self.rows(synth.indices_of(spans, self.runs))
        if self.emit is not None:
            self.emit(rows, int(batch_id))
            return
        rows = rows.withColumn("batch", F.lit(int(batch_id)))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "batch").parquet(self.out)

    def start(self, until: dict[str, int] | None = None) -> LoadStream:
        """Start or resume; no run gets past its index in ``until``."""
        runs = [r | {"rows": until[str(r["run_id"])] - r["start"]} for r in self.sent] if until else self.sent
        self.spark.dataSource.register(LoadRuns)
        source = self.spark.readStream.format("load_runs").option("runs", json.dumps(runs)).option("tick_seconds", self.tick_seconds)
        self.spark.streams.addListener(self.progress)
        self.query = (
            source.option("ticks_per_batch", self.per_batch)
            .options(**self.clock)
            .load()
            .writeStream.queryName(self.name)
            .option("checkpointLocation", self.checkpoint)
            .trigger(processingTime=f"{int(self.tick_seconds * 1000)} milliseconds")
            .foreachBatch(self._process)
            .start()
        )
        return self

    def next_indices(self) -> dict[str, int]:
        """The index after the last one that is written, for each run."""
        done = self.query.lastProgress if self.query is not None else None
        return (offsets(done["sources"][0]["endOffset"]) if done else None) or self.rows_after(0)

    def rows_after(self, ticks: int) -> dict[str, int]:
        """The next index of each run once that many ticks are sent."""
        return {str(r["run_id"]): r["start"] + min(r["rows"], ticks * r["per_tick"]) for r in self.sent}

    def run_until(self, ticks: int | dict[str, int], poll_seconds: float = 0.1) -> None:
        """Run (or resume) until that many ticks are written in all, or each run's rows up to the index given for it, then stop."""
        wanted = self.rows_after(ticks) if isinstance(ticks, int) else ticks
        if self.query is None or not self.query.isActive:
            self.start(wanted)
        try:
            # The listener hears of a batch a little later than the query itself.
            while any(at < wanted[run] for seen in (self.next_indices(), self.progress.last(self.next_indices())) for run, at in seen.items()):
                if not self.query.isActive:
                    raise RuntimeError(f"load stream {self.name} stopped: {self.query.exception()}")
                time.sleep(poll_seconds)
        finally:
            self.stop()

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()
            self.query = None
            self.spark.streams.removeListener(self.progress)


def read_runs(spark: SparkSession, out: str) -> DataFrame:
    """All rows a load stream has written, in the long form."""
    return spark.read.schema(LONG).parquet(out).select("run_id", "row_index", "column_name", "ts_value", "str_value", "int_value")


def max_ticks(runs: DataFrame) -> int:
    """The number of ticks after which every run has sent all of its rows (a one-row aggregate)."""
    return int(runs.agg(F.coalesce(F.max("ticks"), F.lit(0))).first()[0])
