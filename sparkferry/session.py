"""Session-level helpers: shared work folders and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Jobs that must write intermediate tables (round trips, index stores,
    stream checkpoints) put them below this folder so every executor sees
    them and they survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        # getCheckpointDir() appends a per-application subfolder; use its parent
        return path.rstrip("/").rsplit("/", 1)[0]
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        sc.setCheckpointDir(path)
        return path
    if sc.master.startswith("local"):
        # one machine runs every executor, so a local folder is shared by all of them
        path = tempfile.mkdtemp(prefix="sparkferry-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder every executor "
        "can reach (for example with SparkContext.setCheckpointDir)"
    )


def local_path(path: str) -> str:
    """Turn a ``file:`` URI into a plain path for Python file operations."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Create and return a fresh, uniquely named folder below the shared folder."""
    base = local_path(shared_dir(spark))
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    os.makedirs(path, exist_ok=False)
    from sparkferry.sources.ownership import claim

    claim(path)
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over all cores when it arrives in fewer partitions than that.

    Small inputs (one Parquet row group) come as a single partition; CPU-heavy
    per-row work after them would then run in one task. Large inputs already
    have many partitions and are returned unchanged, with no shuffle added.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps that nothing refers to any more.

    Spark does so once the JVM collects its garbage, which a loop of small
    jobs may not cause for a long time while its files fill the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
