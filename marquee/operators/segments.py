"""Film figures by genre, decade and film type with every subtotal, for an interactive dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import movie_type
from marquee.functions.text import strip_ws
from marquee.operators.maintenance import DEDUPE_FILMS_SQL
from marquee.schemas import SEP, UNKNOWN_DIRECTOR


def segment_report(films: DataFrame) -> DataFrame:
    """One row per combination of values of every subset of genre, decade and movie_type.

    `films` has one row per film.  `level` names the subset, joined by `|`, and is
    empty for the grand total; a NULL decade inside it stands for films without a year.
    A film counts once under each of its genres, and once where genre is no part of the level.

    The rows are first reduced to one per combination and director.  The subtotals
    and the numbers of different directors then come from these, not from the films.
    """
    genres = F.array_distinct(F.transform(F.split("genres", "\\" + SEP), strip_ws))
    # A film also gets a row outside all genres, from which the levels without genre are made.
    each = F.concat(F.array(F.struct(F.lit(False).alias("by_genre"), F.lit(None).cast("string").alias("genre"))),
                    F.transform(F.coalesce(genres, F.array()), lambda g: F.struct(F.lit(True).alias("by_genre"), g.alias("genre"))))
    rows = films.select(
        F.inline(each), (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"), movie_type().alias("movie_type"),
        F.nullif("director", F.lit(UNKNOWN_DIRECTOR)).alias("director"), "revenue_musd", "vote_average")
    sums = {"films": "films", "revenue": "revenue", "rating": "rating", "rated": "rated"}
    parts = rows.groupBy("by_genre", "genre", "decade", "movie_type", "director").agg(
        F.count(F.lit(1)).alias("films"), F.sum("revenue_musd").alias("revenue"),
        F.sum("vote_average").alias("rating"), F.count("vote_average").alias("rated"))
    always = [F.col(c) for c in ("by_genre", "genre", "director")]
    decade, kind = F.col("decade"), F.col("movie_type")
    cube = parts.groupingSets([[*always, decade, kind], [*always, decade], [*always, kind], always], *always, decade, kind).agg(
        F.grouping("decade").alias("_no_decade"), F.grouping("movie_type").alias("_no_type"), *[F.sum(c).alias(c) for c in sums])
    level = F.concat_ws(SEP, F.when(F.col("by_genre"), "genre"), F.when(F.col("_no_decade") == 0, "decade"), F.when(F.col("_no_type") == 0, "movie_type"))
    return (cube.groupBy(level.alias("level"), "genre", "decade", "movie_type")
            .agg(*[F.sum(c).alias(c) for c in sums], F.count("director").alias("directors"))
            .select("level", "genre", "decade", "movie_type", "films", F.col("revenue").alias("total_revenue_musd"),
                    F.when(F.col("rated") > 0, F.col("rating") / F.col("rated")).alias("mean_rating"), "directors"))


# DuckDB statement of the report, over a view `film_catalog`.
def _level_sql(genre: bool, sets: str) -> str:
    level = "concat_ws('|', " + ("'genre', " if genre else "") + """CASE WHEN grouping(decade) = 0 THEN 'decade' END,
       CASE WHEN grouping(movie_type) = 0 THEN 'movie_type' END)"""
    return f"""SELECT {level} AS level, {'genre' if genre else 'NULL AS genre'}, decade, movie_type, count(*) AS films, sum(revenue_musd) AS total_revenue_musd,
       avg(vote_average) AS mean_rating, count(DISTINCT nullif(director, 'Unknown')) AS directors
  FROM {'by_genre' if genre else 'films'} GROUP BY GROUPING SETS ({sets})"""


SEGMENT_REPORT_SQL = f"""
WITH films AS (SELECT *, CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade,
                      CASE WHEN belongs_to_collection IS NULL THEN 'Standalone' ELSE 'Franchise' END AS movie_type FROM ({DEDUPE_FILMS_SQL})),
by_genre AS (SELECT DISTINCT * FROM (SELECT *, regexp_replace(unnest(string_split(genres, '|')), '^\\s+|\\s+$', '', 'g') AS genre FROM films))
{_level_sql(False, '(decade, movie_type), (decade), (movie_type), ()')}
UNION ALL
{_level_sql(True, '(genre, decade, movie_type), (genre, decade), (genre, movie_type), (genre)')}
"""
