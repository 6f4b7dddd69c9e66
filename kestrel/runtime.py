"""Session-level helpers: table loading and shared work folders."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder that "
            "every executor and the driver share (for example on HDFS or object storage)"
        )
    # Single-machine session without a configured folder: a local one is shared
    # by construction, since driver and executors are one process.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession, *names: str) -> str:
    """The folder that always stands for ``names``, under the session's shared
    checkpoint folder.  Nothing is created here."""
    digest = hashlib.sha256("\0".join(names).encode()).hexdigest()[:16]
    return f"{_checkpoint_root(spark).rstrip('/')}/kestrel/{names[0]}-{digest}"


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run, under the session's shared checkpoint folder.

    The folder is new for every call, so a job never writes over the output of
    another run.  Nothing is created here; Spark creates it on the first write.
    """
    root = _checkpoint_root(spark).rstrip("/")
    return f"{root}/kestrel/{purpose}-{uuid.uuid4().hex[:12]}"
