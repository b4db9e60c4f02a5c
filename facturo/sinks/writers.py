"""Where a billing run writes, and how.

Layout under an output root chosen by the caller::

    runs/<run_id>/assignments/      (line, receipt_no, ...) written first
    documents/period=<p>/run_id=<r>/ invoice documents
    outbox/run_id=<r>/              one message per recipient
    rejected/run_id=<r>/            pending orders that were not billed
    ledger/run_id=<r>/              new ledger snapshot

Every sink derives from the run's assignments file, and each run only
replaces its own partitions (dynamic partition overwrite), so a retried run
rewrites the same files and other periods and runs stay intact.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder) on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isFile())


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system scheme, as Spark's file sources report paths."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hadoop_path).toString())


def is_committed(spark: SparkSession, path: str) -> bool:
    """A dataset folder whose write job finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, where lineage is cut and scratch output goes.

    On a cluster it must be set (``spark.checkpoint.dir``) to a shared folder.
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="facturo-checkpoint-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = sc.getCheckpointDir()
    return current


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, so later steps and retries read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for jobs given no output root."""
    return os.path.join(checkpoint_dir(spark), "facturo", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing only the partitions it holds."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p[len("file:"):] if p.startswith("file:") else p
        return os.path.normpath(p)

    return norm(a) == norm(b) or norm(b).startswith(norm(a) + os.sep)
