"""Parquet tables: append-only raw tables and keyed rollup tables.

Layout
    A raw table is stored by hour of ``time`` (``time_part=2026-11-09T12/``)
    and, inside each hour, clustered by ``shard_id``: every file holds rows
    sorted by (shard_id, time), so Parquet min/max statistics skip other
    shards, and a sparse hour does not scatter into one tiny file per shard.
    A keyed rollup table is stored by UTC day only (``time_part=2026-11-09/``),
    with files sorted by shard, because a rollup row's shard_key is an
    aggregate and may change when the row is replaced.  Readers name the schema, so nothing is inferred, and filters on
    ``time`` are mirrored onto ``time_part`` so partitions are pruned.

Appends
    ``append_batch`` publishes a batch exactly once under names fixed by its
    batch key: the batch is written to a staging folder inside the table,
    its files are renamed into the partitions as ``part-<key>-<n>.parquet``,
    and a ledger entry ``_batches/<key>`` is written last.  A retry of a key
    with a ledger entry adds nothing; a retry after a crash mid-publish
    finishes the recorded renames instead of writing the batch again.
    Folders starting with ``_`` are invisible to Parquet readers.

Rewrites
    Upserts, compaction and the boundary partition of an expiry replace whole
    partitions with Spark's dynamic partition overwrite: new files are written
    first and swapped in at job commit, and untouched partitions are left as
    they are.  There is no multi-writer transaction; one writer per table.

Expiry
    ``expire`` records a retention cutoff in ``_retention/``, which hides older
    rows from every read, and rewrites the partition holding the cutoff.  The
    files of wholly expired partitions are deleted where the table was made in
    the same run.  This library never deletes anything else, so in older tables
    they stay hidden until the storage's own lifecycle rules free them.

Compaction
    ``compact`` rewrites only the partitions that hold more files than they need.
    Neither it nor ``expire`` runs while a standing flow uses the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from itertools import accumulate

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perfroll.functions.expressions import day_part, hour_part, null_safe_keys, time_bin
from perfroll.operators.rollup import gather
from perfroll.schemas import NARROW, ROLLUP, ROLLUP_KEY, WIDE, as_nullable, names
from perfroll.session import is_own, new_work_dir, written


@dataclass(frozen=True)
class Layout:
    """How a table is stored: schema, time partition grain, shard folders and key."""

    schema: T.StructType
    grain: str | int = "hour"  # the time_part folder: "hour", "day", or a width in seconds
    shard_folders: bool = True  # shard_id is a partition folder (raw tables)
    key: tuple = ()  # primary key of a keyed table, with time
    extra: tuple = field(default_factory=tuple)  # stored extra columns, e.g. ("shard_id",)
    lookups: tuple = ()  # columns by whose single values rows are looked up; files tell which they may hold

    def part_expr(self, c: Column | str = "time") -> Column:
        if isinstance(self.grain, int):
            return F.date_format(time_bin(c, self.grain), "yyyy-MM-dd'T'HH.mm.ss")
        return hour_part(c) if self.grain == "hour" else day_part(c)

    @property
    def write_options(self) -> dict[str, str]:
        """Zstandard, as states are repetitive text, and Bloom filters on the lookup columns, as large as each file's values need."""
        options = {"compression": "zstd"}
        if self.lookups:
            options |= {f"parquet.bloom.filter.enabled#{c}": "true" for c in self.lookups}
            options |= {"parquet.bloom.filter.adaptive.enabled": "true", "parquet.bloom.filter.candidates.number": "10"}
        return options

    @property
    def partition_cols(self) -> list[str]:
        return ["time_part", "shard_id"] if self.shard_folders else ["time_part"]


RAW_NARROW = Layout(NARROW, "hour", False, (), ("shard_id",))
RAW_WIDE = Layout(WIDE, "hour", False, (), ("shard_id",), ("session", "trace_id"))
ROLLUP_1M = Layout(ROLLUP, "day", False, ROLLUP_KEY)


# ---------------------------------------------------------------- file system


class _FS:
    """File access for table folders on any store (local, HDFS, S3, GCS, ABFS).

    Uses ``pyarrow.fs`` so listing and renaming many files costs no JVM round
    trip per file; a batch's renames run on a thread pool, which is what keeps
    publishing thousands of hour-and-shard files cheap on object stores."""

    def __init__(self, spark: SparkSession | None, path: str):
        self.fs, _ = _arrow_fs(path)

    @staticmethod
    def local(p: str) -> str:
        return _arrow_fs(p)[1]

    def exists(self, p: str) -> bool:
        return self.fs.get_file_info(self.local(p)).type != pafs.FileType.NotFound

    def mkdirs(self, p: str) -> None:
        self.fs.create_dir(self.local(p), recursive=True)

    def write_text(self, p: str, text: str) -> None:
        """Readers see the whole file or none."""
        folder, name = self.local(p).rsplit("/", 1)
        self.fs.create_dir(folder, recursive=True)
        hidden = f"{folder}/.{name}-{uuid.uuid4().hex[:8]}"
        with self.fs.open_output_stream(hidden) as out:
            out.write(text.encode("utf-8"))
        self.fs.move(hidden, f"{folder}/{name}")

    def read_text(self, p: str) -> str:
        with self.fs.open_input_stream(self.local(p)) as f:
            return f.read().decode("utf-8")

    def list_files(self, p: str, suffix: str = "") -> list[tuple[str, int]]:
        if not self.exists(p):
            return []
        infos = self.fs.get_file_info(pafs.FileSelector(self.local(p), recursive=True))
        return [(i.path, int(i.size)) for i in infos if i.type == pafs.FileType.File and i.path.endswith(suffix)]

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [i.base_name for i in self.fs.get_file_info(pafs.FileSelector(self.local(p)))]

    def rename(self, src: str, dst: str) -> None:
        ldst = self.local(dst)
        self.fs.create_dir(ldst.rsplit("/", 1)[0], recursive=True)
        self.fs.move(self.local(src), ldst)

    def rename_many(self, moves: list[tuple[str, str]]) -> None:
        """Rename files whose target is missing; safe to repeat after a crash."""
        todo = [(s, d) for s, d in moves if not self.exists(d)]
        for folder in sorted({self.local(d).rsplit("/", 1)[0] for _, d in todo}):
            self.fs.create_dir(folder, recursive=True)
        with ThreadPoolExecutor(max_workers=16) as pool:
            list(pool.map(lambda m: self.fs.move(self.local(m[0]), self.local(m[1])), todo))

    def delete_own(self, p: str) -> None:
        """Remove a folder this process created in the same run (staging only)."""
        self.fs.delete_dir(self.local(p))


def _arrow_fs(path: str):
    """The pyarrow file system of a path and the path inside it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


# ---------------------------------------------------------------- reading


def naive_utc(at: datetime) -> datetime:
    """A time without a zone is UTC already."""
    return at if at.tzinfo is None else at.astimezone(timezone.utc).replace(tzinfo=None)


def instant(utc: datetime) -> Column:
    """A UTC time as a literal, whatever zone the driver's machine is in."""
    return F.lit(utc.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def retention_cutoff(spark: SparkSession, table: str):
    """Latest retention cutoff recorded for a table, or None."""
    fs = _FS(spark, table)
    cuts = [n[: -len(".json")] for n in fs.list_names(f"{table}/_retention") if n.endswith(".json")]
    if not cuts:
        return None
    return max(datetime.fromisoformat(c.replace("_", ":")) for c in cuts)


def read_table(spark: SparkSession, table: str, layout: Layout, with_parts: bool = False, with_files: bool = False) -> DataFrame:
    """Rows of a stored table in the declared schema, expired rows hidden.

    With ``with_parts`` the stored partition columns come along, with
    ``with_files`` also ``file``, the path and size of each row's file."""
    fields = list(as_nullable(layout.schema).fields)
    fields += [T.StructField("shard_id", T.IntegerType())] if "shard_id" in layout.extra else []
    fields += [T.StructField("time_part", T.StringType())]
    if layout.shard_folders and "shard_id" not in layout.extra:
        fields += [T.StructField("shard_id", T.IntegerType())]
    schema = T.StructType(fields)
    if not _FS(spark, table).exists(table):
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(table)
    cut = retention_cutoff(spark, table)
    if cut is not None:
        cut_lit = instant(cut)
        df = df.where((F.col("time_part") >= layout.part_expr(cut_lit)) & (F.col("time") >= cut_lit))
    cols = names(layout.schema) + list(layout.extra)
    if with_parts:
        cols += [c for c in layout.partition_cols if c not in cols]
    if with_files:
        cols.append(F.struct("_metadata.file_path", "_metadata.file_size").alias("file"))
    return df.select(*cols)


#: Up to so many values are looked up in the files' own filters; more are joined.
LOOKUP_VALUES = 10_000


def find_rows(spark: SparkSession, table: str, layout: Layout, column: str, values: DataFrame) -> DataFrame:
    """The stored rows whose ``column`` has one of ``values`` (one column, nulls ignored).

    Files whose Bloom filter or dictionary has none of them are skipped, if
    ``column`` is one of the layout's lookups."""
    values = written(values.toDF("value").where("value is not null").distinct(), "lookup-values")
    rows, few = read_table(spark, table, layout), values.limit(LOOKUP_VALUES + 1).collect()
    if len(few) > LOOKUP_VALUES:
        return rows.join(values, rows[column] == values["value"], "left_semi")
    pushed = "spark.sql.parquet.pushdown.inFilterThreshold"  # above it, only the range of the values is compared
    before = spark.conf.get(pushed)
    spark.conf.set(pushed, str(max(int(before), len(few))))
    try:
        return written(rows.where(F.col(column).isin([r.value for r in few])), "found-rows")
    finally:
        spark.conf.set(pushed, before)


# ---------------------------------------------------------------- appending


def with_layout(df: DataFrame, layout: Layout, shard: Column | None = None) -> DataFrame:
    """Add the stored partition columns (and shard_id when the layout keeps it)."""
    out = df
    if layout.shard_folders or "shard_id" in layout.extra:
        if shard is None and "shard_id" not in df.columns:
            raise ValueError("this layout needs a shard_id expression")
        if shard is not None:
            out = out.withColumn("shard_id", shard)
    return out.withColumn("time_part", layout.part_expr("time"))


def check_schema(df: DataFrame, schema: T.StructType) -> None:
    """Landed columns must carry the declared names and types, in any order."""
    have = dict(df.dtypes)
    missing = [f.name for f in schema.fields if f.name not in have]
    wrong = [
        f"{f.name}: {have[f.name]} (declared {f.dataType.simpleString()})"
        for f in schema.fields
        if f.name in have and have[f.name] != f.dataType.simpleString()
    ]
    if missing or wrong:
        raise ValueError(f"landed data does not match the declared schema; missing {missing}, wrong {wrong}")


def append_batch(spark: SparkSession, df: DataFrame, table: str, layout: Layout, batch_key: str) -> bool:
    """Append ``df`` (with its partition columns) exactly once per ``batch_key``.

    Returns False when the key was already appended."""
    fs = _FS(spark, table)
    ledger = f"{table}/_batches/{batch_key}.json"
    intent = f"{table}/_batches/{batch_key}.intent"
    if fs.exists(ledger):
        return False
    stage = None
    if fs.exists(intent):
        moves = json.loads(fs.read_text(intent))
    else:
        stage = f"{table}/_staging/{batch_key}-{uuid.uuid4().hex[:8]}"
        cols = names(layout.schema) + [c for c in layout.extra if c not in layout.partition_cols]
        # Range-cluster by folder and time so each task writes few folders (one
        # file per folder and task, not one per input split) and a hot hour or
        # shard is still split over several tasks.
        order = [*layout.partition_cols, *(["shard_id"] if "shard_id" in cols else []), "time"]
        out = df.select(*cols, *layout.partition_cols)
        # The hash splits rows that are equal in all of these, such as rows without a time.
        out = out.repartitionByRange(*order, F.xxhash64(*cols)).sortWithinPartitions(*order)
        out.write.options(**layout.write_options).partitionBy(*layout.partition_cols).parquet(stage)
        files = sorted(f for f, _ in fs.list_files(stage, ".parquet"))
        moves = []
        for n, f in enumerate(files):
            rel = f[len(_FS.local(stage)) :].lstrip("/")
            part_dir = rel.rsplit("/", 1)[0] if "/" in rel else ""
            target = f"{table}/{part_dir}/part-{batch_key}-{n:05d}.parquet" if part_dir else f"{table}/part-{batch_key}-{n:05d}.parquet"
            moves.append([f, target])
        fs.write_text(intent, json.dumps(moves))
    fs.rename_many([(src, dst) for src, dst in moves])
    fs.write_text(ledger, json.dumps({"files": [d for _, d in moves]}))
    if stage is not None:
        fs.delete_own(stage)
    return True


def batch_key_of(path: Column | str) -> Column:
    """The key under which a file was appended; empty for files that a rewrite made."""
    return F.regexp_extract(path, r"/part-([^/]+)-\d{5,}\.parquet$", 1)


LANDED_FILE = "path string, size bigint, modified timestamp"


def append_landed(spark: SparkSession, landing: str, schema: T.StructType, table: str, publish: Callable[[DataFrame, str], object]) -> int:
    """Hand every landed Parquet file that ``table`` has not taken yet to ``publish`` (rows, batch key); returns the number of batches.

    Files are told apart by path, size and time of change, so a new or replaced
    file is taken and a known one never again.  A batch's list of files is kept
    beside the table before its rows are published: after a stop, the next call
    first publishes that same batch under the same key.
    """
    fs = _FS(spark, table)
    done = 0

    def paths(key: str) -> list[str]:
        """A batch's files; Spark's own index of a folder holds as much on the driver."""
        return [r.path for r in spark.read.schema(LANDED_FILE).parquet(f"{table}/_landed/{key}").select("path").collect()]

    def take(key: str) -> None:
        publish(spark.read.schema(as_nullable(schema)).parquet(*paths(key)).select(*names(schema)), key)
        fs.write_text(f"{table}/_landed_done/{key}", "")

    known = fs.list_names(f"{table}/_landed")
    listed = [k for k in known if fs.exists(f"{table}/_landed/{k}/_SUCCESS")]
    finished = set(fs.list_names(f"{table}/_landed_done"))
    for key in sorted(set(listed) - finished):
        take(key)
        done += 1
    # Only names, sizes and times are read here, and below only the files that are new.
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing).where(F.col("path").endswith(".parquet"))
    new = found.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
    if listed:
        seen = spark.read.schema(LANDED_FILE).parquet(*(f"{table}/_landed/{k}" for k in listed))
        new = new.join(seen, ["path", "size", "modified"], "left_anti")
    new = written(new, "new-files")
    if new.take(1):
        check_schema(spark.read.option("mergeSchema", "true").parquet(*(r.path for r in new.select("path").collect())), schema)
    key = f"landed-{len(known):06d}-{uuid.uuid4().hex[:8]}"
    new.write.parquet(f"{table}/_landed/{key}")
    if paths(key):
        take(key)
        done += 1
    else:
        fs.write_text(f"{table}/_landed_done/{key}", "")
    return done


# ---------------------------------------------------------------- rewriting


def overwrite_partitions(df: DataFrame, table: str, layout: Layout, max_records: int | None = None) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    cols = names(layout.schema) + [c for c in layout.extra if c not in layout.partition_cols]
    w = (
        df.select(*cols, *layout.partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**layout.write_options)
        .partitionBy(*layout.partition_cols)
    )
    if max_records:
        w = w.option("maxRecordsPerFile", int(max_records))
    w.parquet(table)


def duplicate_keys(df: DataFrame, key) -> DataFrame:
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


#: Rows of one file, and bytes of files read by one task, while rows are merged into a table.
#: A task sorts them; a state's text takes many times the room that it has in a file.
STAGED_ROWS, STAGED_BYTES = 250_000, 32 * 1024**2


def shared_keys(new: DataFrame, old: DataFrame, key) -> DataFrame:
    """Hashes of the keys that several new rows have, or new and old ones: hash, new_rows.

    Only hashes are shuffled.  Different keys can have the same one, so the keys
    themselves still have to be compared, but only where a hash is listed here."""
    hashes = [df.select(F.xxhash64(*key).alias("hash"), F.lit(n).alias("new")) for df, n in ((new, 1), (old, 0))]
    counted = gather(hashes[0].union(hashes[1]), "hash").groupBy("hash").agg(F.sum("new").alias("new_rows"), F.count("*").alias("rows"))
    return counted.where("new_rows > 0 and rows > 1").select("hash", "new_rows")


def upsert(spark: SparkSession, new: DataFrame, table: str, layout: Layout = ROLLUP_1M) -> DataFrame:
    """Replace rows with the same key (nulls equal) and add the others.

    Only the day partitions the new rows touch are read and rewritten; a row whose
    shard changed leaves no stale copy, because shards are not folders here.
    Fails when a key appears twice among the new rows.  Returns the new rows as
    written to the shared work folder, where they are computed once."""
    key = list(layout.key)
    new = written(new, "upsert", maxRecordsPerFile=STAGED_ROWS, **layout.write_options)
    new_parts = with_layout(new, layout)
    held = new_parts.select("time_part", F.col("_metadata.file_path").alias("file")).distinct().groupBy("time_part").agg(F.count("*").alias("files")).collect()
    days = [r.time_part for r in held]
    if not days:
        return new
    old = read_table(spark, table, layout, with_parts=True).where(F.col("time_part").isin(days))
    shared = written(shared_keys(new, old, key), "shared-keys")
    compared = lambda hashes: new.join(hashes, F.xxhash64(*key) == hashes["hash"], "left_semi")
    repeated = shared.where("new_rows > 1")
    if repeated.take(1) and duplicate_keys(compared(repeated), key).take(1):
        raise ValueError("a key appears more than once among the rows to upsert")
    merged = new_parts.select(*old.columns)
    by_day = layout.grain == "day"
    # Files of one or two days each are stored as they are; others would leave a file for each of their days.
    if by_day and sum(r.files for r in held) > len(days) + 2 * len(new.inputFiles()):
        merged = merged.hint("rebalance", "time_part")
    if old.take(1):
        rivals = compared(shared).select(*key)
        kept = old.join(rivals, null_safe_keys(old, rivals, key), "left_anti")
        merged = (kept.hint("rebalance", "time_part") if by_day else kept).unionByName(merged)
    if by_day:
        merged = merged.sortWithinPartitions("time_part", "shard_key", *key)
    read_at_once = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(read_at_once)
    spark.conf.set(read_at_once, str(STAGED_BYTES))
    try:
        overwrite_partitions(merged, table, layout)
    finally:
        spark.conf.set(read_at_once, before)
    return new


#: Tables that each standing flow of this session reads or writes, by the flow's name.
USED_BY_FLOW: dict[str, tuple[str, ...]] = {}


def check_idle(spark: SparkSession, table: str) -> None:
    """Fails if a running flow uses the table: it would read rewritten files as new ones."""
    for query in spark.streams.active:
        if table in USED_BY_FLOW.get(query.name, ()):
            raise RuntimeError(f"stop flow {query.name} before changing the files of {table}")


def expire(spark: SparkSession, table: str, layout: Layout, ttl_seconds: int, as_of: datetime) -> datetime:
    """Apply a retention of ``ttl_seconds`` as of ``as_of``; returns the cutoff.

    Rows with time >= cutoff stay.  The partition holding the cutoff is rewritten
    without its expired rows; older ones are dropped."""
    check_idle(spark, table)
    cutoff = naive_utc(as_of) - timedelta(seconds=int(ttl_seconds))
    cut_lit = instant(cutoff)
    fs = _FS(spark, table)
    if not fs.exists(table):
        return cutoff
    first = spark.range(1).select(layout.part_expr(cut_lit)).first()[0]
    boundary = read_table(spark, table, layout, with_parts=True).where(F.col("time_part") == first)
    keep = boundary.where(F.col("time") >= cut_lit)
    kept = bool(keep.take(1))
    if kept and boundary.where(F.col("time") < cut_lit).take(1):
        overwrite_partitions(keep, table, layout)
    marker = f"{table}/_retention/{cutoff.isoformat().replace(':', '_')}.json"
    if not fs.exists(marker):
        fs.write_text(marker, json.dumps({"cutoff": cutoff.isoformat(), "ttl_seconds": int(ttl_seconds)}))
    if is_own(table):
        for name in fs.list_names(table):
            part = name.removeprefix("time_part=")
            if part != name and (part < first or (part == first and not kept)):
                fs.delete_own(f"{table}/{name}")
    return cutoff


def partition_files(spark: SparkSession, table: str, layout: Layout) -> DataFrame:
    """(time_part, first_time, rows, files, bytes, largest) of every partition with rows."""
    rows = read_table(spark, table, layout, with_parts=True, with_files=True)
    files = rows.groupBy("time_part", "file").agg(F.count("*").alias("rows"), F.min("time").alias("first_time"))
    size = F.col("file.file_size")
    return files.groupBy("time_part").agg(
        F.min("first_time").alias("first_time"),
        F.sum("rows").alias("rows"),
        F.count("*").alias("files"),
        F.sum(size).alias("bytes"),
        F.max(size).alias("largest"),
    )


#: Rows times columns of one merged file: what a task sorts in some hundred MB of memory, however well the file compresses.
MERGED_VALUES = 16_000_000


def compact(spark: SparkSession, table: str, layout: Layout, max_file_bytes: int, target_file_bytes: int = 256 * 1024**2) -> int:
    """Merge the files of each partition that holds more than it needs; returns how many were rewritten.

    Rows are unchanged, and the files of other partitions stay untouched.  A
    partition gets one file for each ``target_file_bytes`` or ``MERGED_VALUES``,
    whichever makes more, filled evenly.  Where
    a file still exceeds ``max_file_bytes``, its partition is written again with
    half the rows to a file.  New files are complete before the old ones go."""
    check_idle(spark, table)
    if not _FS(spark, table).exists(table):
        return 0
    by_values = F.col("rows") * len(layout.schema) / MERGED_VALUES
    needed = F.ceil(F.greatest(F.col("bytes") / min(target_file_bytes, max_file_bytes), by_values))
    wrong, most_rows, last, changed = F.col("files") > needed, None, False, set()
    while True:
        chosen = written(partition_files(spark, table, layout).where(wrong | (F.col("largest") > max_file_bytes)).withColumn("needed", needed), "partition-files")
        parts = {r.time_part: r.needed for r in chosen.select("time_part", "needed").collect()}
        if not parts or last:
            return len(changed)
        changed.update(parts)
        # Every new file has a number and a task of its own; by hash, several could meet in one task.
        first = accumulate(parts.values(), initial=0)
        files = F.broadcast(spark.createDataFrame([(p, n, i) for (p, n), i in zip(parts.items(), first)], "time_part string, needed long, first long"))
        rows = read_table(spark, table, layout, with_parts=True).where(F.col("time_part").isin([*parts]))
        rows = rows.withColumn("place", F.monotonically_increasing_id()).join(files, "time_part")
        number = (F.col("first") + F.pmod("place", "needed")).cast("int")
        order = [c for c in ("time_part", "shard_id") if c in rows.columns] + ["time"]
        overwrite_partitions(rows.repartitionById(sum(parts.values()), number).sortWithinPartitions(*order), table, layout, max_records=most_rows)
        # From here on only files above the limit count.
        wrong, last = F.lit(False), most_rows == 1
        most_rows = max(1, (most_rows or chosen.agg(F.max("rows")).first()[0]) // 2)


def maintain(spark: SparkSession, table: str, layout: Layout, ttl_seconds: int | None, as_of: datetime, max_file_bytes: int) -> DataFrame:
    """Expire and compact a table stored by a width in seconds; tells what became of each partition.

    Returns window_start, action (dropped, trimmed or kept), and the rows and
    files before and after."""
    check_idle(spark, table)

    def state(when: str) -> DataFrame:
        stats = partition_files(spark, table, layout).select("time_part", time_bin("first_time", layout.grain).alias("window_start"), "rows", "files")
        return written(stats.toDF("time_part", f"start_{when}", f"rows_{when}", f"files_{when}"), f"partitions-{when}")

    before = state("before")
    cutoff = None if ttl_seconds is None else instant(expire(spark, table, layout, ttl_seconds, as_of))
    compact(spark, table, layout, max_file_bytes)
    start = F.col("start_before")
    action = F.lit("kept")
    if cutoff is not None:
        end = F.timestamp_micros(F.unix_micros(start) + layout.grain * 1_000_000)
        action = F.when(end <= cutoff, "dropped").when(start < cutoff, "trimmed").otherwise("kept")
    none = F.lit(0).cast("bigint")
    return before.join(state("after"), "time_part", "left").select(
        start.alias("window_start"),
        action.alias("action"),
        "rows_before",
        F.coalesce("rows_after", none).alias("rows_after"),
        "files_before",
        F.coalesce("files_after", none).alias("files_after"),
    )
