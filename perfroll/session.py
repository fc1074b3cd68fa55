"""Session settings and the shared work area.

Jobs that write tables, staging files or stream checkpoints put them below the
folder the cluster names in ``spark.checkpoint.dir``.  That setting is read from
the session.  Only a local-mode session without it gets a fresh folder of its
own, so tests and laptops run without configuration; a cluster session without
it is an error, since a machine-local folder is invisible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Work folders that this process has named; only what lies below them may be removed.
OWN_FOLDERS: set[str] = set()


def use_utc(spark: SparkSession) -> None:
    """All times are UTC; days and hours are UTC days and hours."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="perfroll-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, below the shared checkpoint root."""
    path = f"{checkpoint_root(spark)}/perfroll/{label}-{uuid.uuid4().hex[:12]}"
    OWN_FOLDERS.add(path)
    return path


def is_own(path: str) -> bool:
    """Whether ``path`` lies in a work folder of this run."""
    return any(path.startswith(f"{folder}/") for folder in OWN_FOLDERS)


def written(df: DataFrame, label: str, **options) -> DataFrame:
    """``df`` computed once, written below the shared work folder (with the writer's ``options``) and read back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
