"""Session-level helpers: size-checked broadcasts and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Meant for small dimension-like inputs (a calendar, a table of bins). The
    count is one cheap job; above the bound the join falls back to whatever
    the planner picks, sort-merge or adaptive broadcast.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    On a local master with no folder configured (tests, a laptop), a fresh
    temporary folder is taken and registered as the checkpoint folder. On a
    cluster the setting is required: a machine-local folder would not be
    visible to the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="shelflife-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shelflife/{job}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """The place where ``job`` keeps its tables for one source folder, the same at every run."""
    return f"{shared_dir(spark)}/shelflife/tables/{job}/{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions stored under ``path``, in order. The last finished one is current."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to the end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
