"""Scratch locations for tables a job writes for itself.

Intermediate and state tables go under the shared folder the cluster names in
``spark.checkpoint.dir`` so that they survive the loss of an executor. A local session
without that setting gets a fresh private folder, which is also registered as the
session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        local_root = tempfile.mkdtemp(prefix="periodcast-")
        sc.setCheckpointDir(local_root)
        return sc.getCheckpointDir() or local_root
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a shared folder for checkpoints and state tables"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint folder for a table called ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/periodcast-{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a scratch table and read from it, for steps that read them several times."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
