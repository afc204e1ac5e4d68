"""Data-quality profile of the catalogue: how often each column is missing.

One pass over the table computes, for every column, the number of NULLs and
of empty strings; the result is unpivoted to one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import CATALOG_COLUMNS


def catalog_quality(m: DataFrame) -> DataFrame:
    """Per catalogue column: rows, nulls, empty strings (text columns only, else 0) and the missing share."""
    fields = {f.name: f.dataType for f in m.schema.fields}
    cols = [c for c in CATALOG_COLUMNS if c in fields]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        empty = F.col(c) == F.lit("") if isinstance(fields[c], T.StringType) else F.lit(False)
        aggs.append(F.count_if(empty).alias(f"_e{i}"))
    wide = m.agg(*aggs)
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"),
                 F.col(f"_n{i}").alias("nulls"), F.col(f"_e{i}").alias("empty_strings"))
        for i, c in enumerate(cols)])).alias("_c"))
    return long.select(
        F.col("_c.column").alias("column"), F.col("_rows").alias("rows"), F.col("_c.nulls").alias("nulls"),
        F.col("_c.empty_strings").alias("empty_strings"),
        F.when(F.col("_rows") > 0, (F.col("_c.nulls") + F.col("_c.empty_strings")) / F.col("_rows"))
        .alias("missing_share"),
        F.col("_c.position").alias("_position")).orderBy("_position").drop("_position")


def _quality_sql() -> str:
    parts = []
    for i, c in enumerate(CATALOG_COLUMNS):
        quoted = f'"{c}"'
        empty = (f"count(*) FILTER (WHERE CAST({quoted} AS VARCHAR) = '' AND typeof({quoted}) = 'VARCHAR')")
        parts.append(f"SELECT {i} AS pos, '{c}' AS \"column\", count(*) AS rows, "
                     f"count(*) - count({quoted}) AS nulls, {empty} AS empty_strings FROM film_catalog")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT \"column\", rows, nulls, empty_strings, "
            f"CASE WHEN rows > 0 THEN (nulls + empty_strings) / rows END AS missing_share "
            f"FROM ({body}) ORDER BY pos")


# DuckDB statement of the profile, over a view `film_catalog`.
CATALOG_QUALITY_SQL = _quality_sql()
