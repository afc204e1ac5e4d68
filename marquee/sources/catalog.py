"""The stored catalogue: Parquet partitioned by release year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import CATALOG, CATALOG_COLUMNS
from marquee.sources.files import versions

_VERSION = "version="


def write_catalog(m: DataFrame, path: str, mode: str = "overwrite", rebalance: bool = True) -> None:
    """Store the catalogue partitioned by `release_year`, NULL years included.

    `rebalance` adds an adaptive rebalance on the partition column so that
    each year is written as a few well-sized files instead of one small file
    per task and year.
    """
    out = m.select(*CATALOG_COLUMNS)
    if rebalance:
        out = out.hint("rebalance", "release_year")
    # Overwriting replaces the whole catalogue, whatever the session sets for partitions.
    out.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("release_year").parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored catalogue; `release_year` comes back from the folder names.

    The schema is given so that an empty table or an all-NULL year keeps its types.
    """
    return spark.read.schema(CATALOG).parquet(path).select(*CATALOG_COLUMNS)


def publish_catalog(m: DataFrame, root: str) -> str:
    """Store `m` as the next version of the catalogue under `root`; returns the version's path.

    Earlier versions stay, so readers that have begun are not disturbed and
    `m` may itself be read from the current one.
    """
    root = root.rstrip("/")
    taken = versions(m.sparkSession, root, _VERSION, complete=False)
    path = f"{root}/{_VERSION}{max(taken, default=0) + 1}"
    write_catalog(m, path, mode="errorifexists")
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest version under `root` that was written to the end, if there is one."""
    root = root.rstrip("/")
    done = versions(spark, root, _VERSION)
    return f"{root}/{_VERSION}{done[-1]}" if done else None


def latest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest version under `root` that was written to the end."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no catalogue version under {root}")
    return read_catalog(spark, path)


def default_director(m: DataFrame, value: str = "Unknown") -> DataFrame:
    """Add `director` when absent, otherwise replace its NULLs with `value`."""
    if "director" not in m.columns:
        return m.withColumn("director", F.lit(value))
    return m.withColumn("director", F.coalesce(F.col("director"), F.lit(value)))
