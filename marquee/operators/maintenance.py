"""Catalogue upkeep: de-duplication, merging new lines, copy detection and the
populated-columns filter.

Film 77-style hot ids (one id landed over and over) are expected, so picking a
survivor per id is an aggregation (`min`/`max` of a struct), which Spark
pre-aggregates on the map side, rather than a window partitioned by id, which
would pull every copy of a hot id into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import CATALOG, CATALOG_COLUMNS


def min_populated(df: DataFrame, n: int = 10, exclude: Sequence[str] = ("id",)) -> DataFrame:
    """Keep rows with at least `n` non-NULL columns besides `exclude`; empty strings count as present."""
    cols = [c for c in df.columns if c not in set(exclude)]
    populated = sum((F.when(F.col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols), F.lit(0))
    return df.filter(populated >= F.lit(n))


def dedupe_films(m: DataFrame, key: str = "id") -> DataFrame:
    """One catalogue row per film id.

    The survivor has the greatest `vote_count`, then the greatest
    `popularity` (NULLs lowest in both); remaining ties go to the row whose
    columns, in table order, sort first with NULLs first.  Exact repeats
    collapse to one row.
    """
    cols = [c for c in m.columns]
    ordered = F.struct(
        F.col("vote_count").isNull().alias("_vc_null"),
        (-F.col("vote_count")).alias("_vc"),
        F.col("popularity").isNull().alias("_pop_null"),
        (-F.col("popularity")).alias("_pop"),
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(cols)],
    )
    best = m.groupBy(key).agg(F.min(ordered).alias("_best"))
    return best.select(*[F.col("_best").getField(f"_c{i}").alias(c) for i, c in enumerate(cols)])


def latest_per_id(rows: DataFrame, key: str = "id", order: Sequence[str] = ("landed_at", "line_id"),
                  columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """For each id, the row with the greatest `order` tuple (latest landing, then highest line id)."""
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       *[F.col(c).alias(f"_c{i}") for i, c in enumerate(columns)])
    best = rows.groupBy(key).agg(F.max(ordered).alias("_best"))
    return best.select(*[F.col("_best").getField(f"_c{i}").alias(c) for i, c in enumerate(columns)],
                       *[F.col("_best").getField(f"_o{i}").alias(c) for i, c in enumerate(order)])


def replace_films(stored: DataFrame, latest: DataFrame, key: str = "id") -> DataFrame:
    """`latest`, which has one row per film, and the stored rows of all other films, unchanged.

    `latest` is read twice, so store it first when it is costly to compute.
    """
    untouched = stored.join(latest.select(key), on=key, how="left_anti")
    return untouched.select(*CATALOG_COLUMNS).unionByName(latest)


def catalog_changes(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """What replacing `stored` by `latest` would change; both have one row per film.

    Returns id, change (`added`, `removed`, `changed` or `same`) and, for changed
    films, the names of the differing columns joined by `|`.  NULLs equal each
    other, text is compared exactly, and doubles may differ by 1e-9 of their size.
    """
    def differs(field: T.StructField) -> Column:
        old, new = F.col("_old")[field.name], F.col("_new")[field.name]
        same = old.eqNullSafe(new)
        if isinstance(field.dataType, T.DoubleType):
            close = F.abs(old - new) <= F.greatest(F.abs(old), F.abs(new)) * 1e-9
            same = same | F.coalesce(close, F.lit(False))
        return ~same

    both = (stored.select("id", F.struct(*CATALOG_COLUMNS).alias("_old"))
            .join(latest.select("id", F.struct(*CATALOG_COLUMNS).alias("_new")), "id", "full_outer"))
    names = F.concat_ws("|", *[F.when(differs(f), F.lit(f.name)) for f in CATALOG.fields])
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(names != "", "changed").otherwise("same"))
    return both.select("id", change.alias("change"), F.when(change == "changed", names).alias("changed_columns"))


def stale_line_copies(lines: DataFrame) -> DataFrame:
    """Landed lines whose text occurs on more than one line.

    Lines are grouped by a SHA-256 digest and byte length of their text, so
    the shuffle carries 40 bytes per line instead of the whole document.
    Returns (first_line_id, copies, batch_files).
    """
    text = F.col("line")
    keyed = lines.filter(F.length(text) > 0).select(
        F.sha2(text, 256).alias("_digest"),
        F.octet_length(text).alias("_bytes"),
        "line_id", "batch_file")
    grouped = keyed.groupBy("_digest", "_bytes").agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("batch_file").alias("batch_files"))
    return grouped.filter(F.col("copies") > 1).select("first_line_id", "copies", "batch_files")


# DuckDB statements of the upkeep queries.
DEDUPE_FILMS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY vote_count DESC NULLS LAST, popularity DESC NULLS LAST,
    title NULLS FIRST, tagline NULLS FIRST, release_date NULLS FIRST, genres NULLS FIRST,
    belongs_to_collection NULLS FIRST, original_language NULLS FIRST, budget_musd NULLS FIRST,
    revenue_musd NULLS FIRST, production_companies NULLS FIRST, production_countries NULLS FIRST,
    vote_count NULLS FIRST, vote_average NULLS FIRST, popularity NULLS FIRST, runtime NULLS FIRST,
    overview NULLS FIRST, spoken_languages NULLS FIRST, poster_path NULLS FIRST, "cast" NULLS FIRST,
    cast_size NULLS FIRST, director NULLS FIRST, crew_size NULLS FIRST, profit NULLS FIRST, roi NULLS FIRST,
    release_year NULLS FIRST) AS _rn
  FROM film_catalog) WHERE _rn = 1
"""

POPULATED_FILMS_SQL = """
SELECT * FROM film_catalog WHERE
  (title IS NOT NULL)::INT + (tagline IS NOT NULL)::INT + (release_date IS NOT NULL)::INT
  + (genres IS NOT NULL)::INT + (belongs_to_collection IS NOT NULL)::INT + (original_language IS NOT NULL)::INT
  + (budget_musd IS NOT NULL)::INT + (revenue_musd IS NOT NULL)::INT + (production_companies IS NOT NULL)::INT
  + (production_countries IS NOT NULL)::INT + (vote_count IS NOT NULL)::INT + (vote_average IS NOT NULL)::INT
  + (popularity IS NOT NULL)::INT + (runtime IS NOT NULL)::INT + (overview IS NOT NULL)::INT
  + (spoken_languages IS NOT NULL)::INT + (poster_path IS NOT NULL)::INT + ("cast" IS NOT NULL)::INT
  + (cast_size IS NOT NULL)::INT + (director IS NOT NULL)::INT + (crew_size IS NOT NULL)::INT
  + (profit IS NOT NULL)::INT + (roi IS NOT NULL)::INT + (release_year IS NOT NULL)::INT >= 10
"""

STALE_LINE_COPIES_SQL = """
SELECT min(line_id) AS first_line_id, count(*) AS copies, count(DISTINCT batch_file) AS batch_files
FROM film_batches WHERE length(line) > 0 GROUP BY line HAVING count(*) > 1
"""
