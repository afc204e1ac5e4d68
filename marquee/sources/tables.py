"""Input tables stored as one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas

# Tables whose column order and types the jobs rely on.
_KNOWN = {
    "film_catalog": schemas.CATALOG,
    "film_batches": schemas.FILM_LINES,
    "api_responses": schemas.API_RESPONSES,
    "fetch_requests": schemas.FETCH_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` from `base_dir`, projected to its known columns.

    The projection is by name, so Parquet column pruning and filter pushdown
    still reach the scan.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    schema = _KNOWN.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
