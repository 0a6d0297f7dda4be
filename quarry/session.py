"""Session helpers: table access and the shared work folder.

Jobs that write files (exports, checkpoints, streaming sinks) put them under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting names a
shared file system every executor can reach. Only a local-mode session, which is
one machine, gets a temporary folder where the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The SparkContext checkpoint folder is pointed at it as well, so
    ``DataFrame.checkpoint()`` writes reliable checkpoints there. When the
    setting is missing, a local-mode session (one machine) gets a fresh
    temporary folder; any other session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on a file system "
            "that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/quarry/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and cut its lineage.

    Used where a plan is read more than once and must give the same rows each
    time (iterations, positions), and so that lost executors are not replayed
    through the whole history. The rows are persisted while the checkpoint is
    written, so the plan runs once rather than once to count and once to write.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist(blocking=False)
