"""Small listings of a folder through the Hadoop FileSystem of the session.

PySpark has no public call to list a folder or test for a file, so these
helpers reach Hadoop's FileSystem through the session's JVM gateway; they use
the session's Hadoop configuration, so HDFS and object-store paths resolve
exactly as they do for Spark's own reads and writes.  Only names, flags and
modification times reach the driver, never file contents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    name: str
    is_dir: bool
    modified_ms: int


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_entries(spark: SparkSession, path: str) -> list[Entry]:
    """Children of ``path``; an absent folder has none."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [
        Entry(st.getPath().getName(), bool(st.isDirectory()), int(st.getModificationTime()))
        for st in fs.listStatus(hpath)
    ]


def modified_ms(spark: SparkSession, path: str) -> int | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    return int(fs.getFileStatus(hpath).getModificationTime())


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents); an existing folder is fine."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
