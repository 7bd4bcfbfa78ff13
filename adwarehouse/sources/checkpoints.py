"""Cutting lineage with reliable checkpoints in the session's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def require_checkpoint_dir(spark: SparkSession) -> None:
    """Reliable checkpoints go to the folder the session names in spark.checkpoint.dir."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running")
        sc.setCheckpointDir(configured)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the checkpoint folder, made by Spark so that every executor sees it."""
    require_checkpoint_dir(spark)
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(sc.getCheckpointDir(), f"{purpose}-{uuid4().hex}")
    files = path.getFileSystem(sc._jsc.hadoopConfiguration())
    files.mkdirs(path)
    return files.makeQualified(path).toString()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the checkpoint folder and return a
    DataFrame reading it back, with no lineage behind it.

    The rows are persisted while the checkpoint is written, so the plan runs
    once instead of once for the count and again for the checkpoint; the
    checkpoint survives the loss of executors.
    """
    require_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
