"""Session-level locations: the checkpoint folder and a work folder for job output.

On a cluster both must live on shared storage. The checkpoint folder is read from
the session (``SparkContext.getCheckpointDir`` or ``spark.checkpoint.dir``). Only
a local-mode session with no setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.tillroll.work.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, configuring it if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder on shared storage"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once into the checkpoint folder, for plans that read it several times.

    Unlike a cached table it survives lost executors and holds no executor storage. Spark
    deletes the files once ``df`` is out of use if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is true.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def small_tasks(spark: SparkSession, rows: int, rows_per_task: int = 500_000, file_bytes: int = 16_000_000) -> Iterator[None]:
    """Queries run inside read ``file_bytes`` and shuffle about ``rows_per_task`` of ``rows`` in a task, however large the tables are."""
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"]
    before = [spark.conf.get(key) for key in keys]
    spark.conf.set(keys[0], max(int(before[0]), -(-rows // rows_per_task)))
    spark.conf.set(keys[1], file_bytes)
    try:
        yield
    finally:
        for key, value in zip(keys, before, strict=True):
            spark.conf.set(key, value)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables.

    Uses ``spark.tillroll.work.dir`` when set, else a folder beside the
    checkpoints. Every call returns a new, unused path, so jobs never overwrite
    each other's output.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = checkpoint_root(spark).rstrip("/") + "/work"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas functions).

    Zips the package once per SparkContext and adds it with ``addPyFile``;
    Spark copies it to every executor. Not needed where the package is
    installed on the executors.
    """
    import os
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if getattr(sc, "_tillroll_shipped", False):
        return
    root = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="tillroll-lib-")) / "tillroll.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for path in root.rglob("*"):
            if path.suffix in {".py", ".sql"} and "__pycache__" not in path.parts:
                zf.write(path, os.path.join("tillroll", path.relative_to(root)))
    sc.addPyFile(str(archive))
    sc._tillroll_shipped = True
