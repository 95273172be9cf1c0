"""The few file-system operations the jobs need beyond DataFrame I/O.

Existence checks and folder listings go through the Hadoop
file system of the session (so they work on every storage Spark reads:
local disks, HDFS, object stores). This is the only module that reaches the
JVM gateway; everything else reads and writes through DataFrames.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath)) and not fs.getFileStatus(jpath).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if absent)."""
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]
