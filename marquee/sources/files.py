"""Small helpers over the Hadoop file system the session uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def versions(spark: SparkSession, root: str, prefix: str, complete: bool = True) -> list[int]:
    """Numbers N of the folders `prefix` + N under `root`, by default only those written to the end."""
    names = [n for n in list_subdirs(spark, root) if n.startswith(prefix)]
    return sorted(int(n.removeprefix(prefix)) for n in names
                  if not complete or exists(spark, f"{root}/{n}/_SUCCESS"))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))
