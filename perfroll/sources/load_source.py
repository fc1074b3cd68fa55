"""A streaming source of load runs: which row indices each run sends next, at the run's rate.

The source hands out ranges of indices; the rows are made from them on the
executors (``synth``).  Its offset holds the next index of every run.  A restart
therefore goes on where the last batch ended, whatever the size of the batches
before and after, and no index is sent twice or left out.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader


class LoadRuns(DataSource):
    """Options: ``runs``, a JSON list of objects with ``run_id``, ``start``, ``per_tick`` and ``rows`` (sent in all);
    ``tick_seconds`` between ticks (0: no waiting); ``ticks_per_batch`` at most; for a resumed stream that keeps
    its old clock, ``began`` (when tick 0 was due, in seconds since 1970) and ``ticks_sent``."""

    @classmethod
    def name(cls) -> str:
        return "load_runs"

    def schema(self) -> str:
        return "run_id bigint, first bigint, last bigint"

    def simpleStreamReader(self, schema) -> LoadReader:
        began = float(self.options["began"]) if "began" in self.options else None
        given = ((kind(self.options.get(name, default))) for name, kind, default in (("tick_seconds", float, 1), ("ticks_per_batch", int, 1), ("ticks_sent", int, 0)))
        return LoadReader(json.loads(self.options["runs"]), *given, began)


class LoadReader(SimpleDataSourceStreamReader):
    def __init__(self, runs: list[dict], tick_seconds: float, ticks_per_batch: int, ticks_sent: int = 0, began: float | None = None) -> None:
        self.runs, self.tick_seconds, self.most = runs, tick_seconds, ticks_per_batch
        self.began, self.sent = began, ticks_sent

    def initialOffset(self) -> dict:
        return {str(run["run_id"]): run["start"] for run in self.runs}

    def due(self) -> int:
        """Ticks to send now.  Unless told otherwise, the clock starts with the first question, after a restart anew."""
        if not self.tick_seconds:
            return self.most
        now = time.time()
        self.began = self.began or now
        return min(self.most, int((now - self.began) / self.tick_seconds) + 1 - self.sent)

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        ticks = max(0, self.due())
        self.sent += ticks
        ends = {str(run["run_id"]): run["start"] + run["rows"] for run in self.runs}
        steps = {str(run["run_id"]): run["per_tick"] * ticks for run in self.runs}
        end = {run: min(ends[run], at + steps[run]) for run, at in start.items()}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(int(run), first, end[run] - 1) for run, first in start.items() if end[run] > first])
