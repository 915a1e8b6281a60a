"""Session settings and shared output locations.

Jobs that write tables take an explicit output path.  When a caller gives
none, a fresh folder is made under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which is also where ``DataFrame.checkpoint`` cuts
lineage.  Only a local-mode session without that setting gets a private temp
folder, so nothing on a cluster lands on a machine-local disk.
"""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "saffron", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from measured sizes (broadcasting a side
    only once its shuffle output is known to be small) and splits skewed
    partitions, which matters for the play log's very active users and very
    popular artists.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up on first use.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local-mode session gets a private temp folder; any other
    master must name a shared folder, because a temp folder on one machine is
    invisible to the rest of the cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="saffron-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run's output."""
    base = checkpoint_root(spark)
    return os.path.join(base, "outputs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(root: str, name: str) -> str:
    """Location of an input table ``name`` stored as Parquet under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()`` but stores columnar files: later
    jobs read only the columns they use, and a lost executor re-reads the
    files instead of recomputing upstream stages.
    """
    path = fresh_output(df.sparkSession, f"materialized/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def prompt_cleaning(spark: SparkSession, every_s: float = 20.0) -> Iterator[None]:
    """Let Spark remove shuffle files it no longer needs while a long iterative job runs.

    Spark removes them once the driver's garbage collector has found their last
    reference gone.  A driver that only schedules tasks seldom collects, so the
    files of all iterations would pile up; this asks for a collection now and then.
    """
    done = threading.Event()

    def collect() -> None:
        while not done.wait(every_s):
            spark.sparkContext._jvm.System.gc()

    thread = threading.Thread(target=collect, daemon=True)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()
