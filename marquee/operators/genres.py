"""The film-by-genre long form and the genre summaries built on it.

Genres are stored as one `|`-joined string per film.  Tokens are split,
stripped of surrounding white space (spaces, tabs, line breaks) and kept with
their case; an empty string yields one empty token and a token repeated
within a row counts each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import strip_ws
from marquee.operators.filters import complete_cases
from marquee.schemas import SEP


def explode_genres(m: DataFrame, carry: Sequence[str] = ("id",), drop_empty: bool = False) -> DataFrame:
    """One row per catalogue row and genre token: carried columns, `position` (0-based), `genre`."""
    tokens = F.split(F.col("genres"), "\\" + SEP)
    rows = m.select(*carry, F.posexplode(tokens).alias("position", "_token"))
    out = rows.select(*carry, F.col("position").cast("int").alias("position"),
                      strip_ws(F.col("_token")).alias("genre"))
    if drop_empty:
        out = out.filter(F.col("genre") != F.lit(""))
    return out


def film_genre_rows(m: DataFrame) -> DataFrame:
    """(id, position, genre) for every catalogue row and genre token."""
    return explode_genres(m, carry=("id",))


def genre_counts(m: DataFrame) -> DataFrame:
    """Token occurrences per genre, most frequent first, then by genre."""
    counts = explode_genres(m, carry=()).groupBy("genre").agg(F.count(F.lit(1)).alias("films"))
    return counts.orderBy(F.col("films").desc(), F.col("genre").asc())


def top_genres(long: DataFrame, n: int) -> DataFrame:
    """The `n` most frequent genres of a long-form table (ties by genre); at most `n` rows."""
    counts = long.groupBy("genre").agg(F.count(F.lit(1)).alias("_occurrences"))
    return counts.orderBy(F.col("_occurrences").desc(), F.col("genre").asc()).limit(n).select("genre")


def keep_top_genres(long: DataFrame, n: int) -> DataFrame:
    """Long-form rows whose genre is among the `n` most frequent.

    The kept-genre list has at most `n` rows, so broadcasting it is safe.
    """
    return long.join(F.broadcast(top_genres(long, n)), on="genre", how="left_semi")


_PERF_COLUMNS = ("vote_average", "revenue_musd", "popularity")


def _performance_rows(m: DataFrame) -> DataFrame:
    rows = complete_cases(m, list(_PERF_COLUMNS))
    return explode_genres(rows, carry=_PERF_COLUMNS)


def genre_performance(m: DataFrame, n: int = 10) -> DataFrame:
    """Rating, revenue and size of the `n` most frequent genres, with a rank for each."""
    per_genre = _performance_rows(m).groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("vote_average").alias("avg_rating"),
        F.avg("revenue_musd").alias("avg_revenue_musd"))
    top = per_genre.orderBy(F.col("films").desc(), F.col("genre").asc()).limit(n)

    def rank(c: str):
        return F.row_number().over(Window.orderBy(F.col(c).desc(), F.col("genre").asc())).cast("int")

    return top.select("genre", "films", "avg_rating", "avg_revenue_musd",
                      rank("films").alias("films_rank"),
                      rank("avg_rating").alias("rating_rank"),
                      rank("avg_revenue_musd").alias("revenue_rank"))


def round2(c):
    """Round to 2 decimals, halves to even, as `rint(x * 100) / 100`."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def genre_stats(m: DataFrame) -> DataFrame:
    """Every genre's size and rounded mean rating, revenue and popularity, richest first."""
    per_genre = _performance_rows(m).groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        round2(F.avg("vote_average")).alias("avg_rating"),
        round2(F.avg("revenue_musd")).alias("avg_revenue_musd"),
        round2(F.avg("popularity")).alias("avg_popularity"))
    return per_genre.orderBy(F.col("avg_revenue_musd").desc(), F.col("genre").asc())


# DuckDB statements of the genre queries, over a view `film_catalog`.
_TOKENS_SQL = """
SELECT f.*, CAST(g.pos - 1 AS INTEGER) AS position,
       regexp_replace(string_split(f.genres, '|')[g.pos], '^\\s+|\\s+$', '', 'g') AS genre
FROM film_catalog f,
     LATERAL (SELECT unnest(generate_series(1, len(string_split(f.genres, '|')))) AS pos) g
"""

FILM_GENRE_ROWS_SQL = f"SELECT id, position, genre FROM ({_TOKENS_SQL})"

GENRE_COUNTS_SQL = f"""
SELECT genre, count(*) AS films FROM ({_TOKENS_SQL}) GROUP BY genre ORDER BY films DESC, genre
"""

_PERF_TOKENS_SQL = (f"SELECT * FROM ({_TOKENS_SQL}) WHERE vote_average IS NOT NULL "
                    "AND revenue_musd IS NOT NULL AND popularity IS NOT NULL")

GENRE_PERFORMANCE_SQL = f"""
WITH g AS (SELECT genre, count(*) AS films, avg(vote_average) AS avg_rating,
                  avg(revenue_musd) AS avg_revenue_musd
           FROM ({_PERF_TOKENS_SQL}) GROUP BY genre ORDER BY films DESC, genre LIMIT 10)
SELECT genre, films, avg_rating, avg_revenue_musd,
       CAST(row_number() OVER (ORDER BY films DESC, genre) AS INTEGER) AS films_rank,
       CAST(row_number() OVER (ORDER BY avg_rating DESC, genre) AS INTEGER) AS rating_rank,
       CAST(row_number() OVER (ORDER BY avg_revenue_musd DESC, genre) AS INTEGER) AS revenue_rank
FROM g
"""

GENRE_STATS_SQL = f"""
SELECT genre, count(*) AS films,
       round_even(avg(vote_average) * 100, 0) / 100 AS avg_rating,
       round_even(avg(revenue_musd) * 100, 0) / 100 AS avg_revenue_musd,
       round_even(avg(popularity) * 100, 0) / 100 AS avg_popularity
FROM ({_PERF_TOKENS_SQL}) GROUP BY genre ORDER BY avg_revenue_musd DESC, genre
"""


def genre_yearly_trends(m: DataFrame) -> DataFrame:
    """Per release year and genre token: films, mean revenue and mean rating (NULL-skipping means).

    Rows without a year are left out; ordered by year, then films descending, then genre.
    """
    rows = explode_genres(m.filter(F.col("release_year").isNotNull()),
                          carry=("release_year", "revenue_musd", "vote_average"))
    agg = rows.groupBy("release_year", "genre").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("revenue_musd").alias("avg_revenue_musd"),
        F.avg("vote_average").alias("avg_rating"))
    return agg.orderBy("release_year", F.col("films").desc(), "genre")


GENRE_YEARLY_TRENDS_SQL = f"""
SELECT release_year, genre, count(*) AS films, avg(revenue_musd) AS avg_revenue_musd,
       avg(vote_average) AS avg_rating
FROM ({_TOKENS_SQL}) WHERE release_year IS NOT NULL
GROUP BY release_year, genre ORDER BY release_year, films DESC, genre
"""


def director_genre_mix(m: DataFrame) -> DataFrame:
    """Per director (NULL counts as Unknown, which is left out) and genre: the films carrying that
    genre and their share of the director's films.  A genre repeated within one film counts once."""
    d = F.coalesce(F.col("director"), F.lit("Unknown"))
    rows = m.withColumn("director", d).filter(F.col("director") != F.lit("Unknown"))
    tokens = F.array_distinct(F.transform(F.split(F.col("genres"), "\\" + SEP), strip_ws))
    long = rows.select("director", F.explode(tokens).alias("genre"))
    per_genre = long.groupBy("director", "genre").agg(F.count(F.lit(1)).alias("films"))
    totals = rows.groupBy("director").agg(F.count(F.lit(1)).alias("_all"))
    return (per_genre.join(totals, "director")
            .select("director", "genre", "films", (F.col("films") / F.col("_all")).alias("share"))
            .orderBy("director", F.col("films").desc(), "genre"))


DIRECTOR_GENRE_MIX_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS _row, * REPLACE (coalesce(director, 'Unknown') AS director)
           FROM film_catalog WHERE coalesce(director, 'Unknown') <> 'Unknown'),
t AS (SELECT DISTINCT r._row, r.director,
             regexp_replace(string_split(r.genres, '|')[g.pos], '^\\s+|\\s+$', '', 'g') AS genre
      FROM r, LATERAL (SELECT unnest(generate_series(1, len(string_split(r.genres, '|')))) AS pos) g),
tot AS (SELECT director, count(*) AS n FROM r GROUP BY director)
SELECT t.director, t.genre, count(*) AS films, count(*) / any_value(tot.n) AS share
FROM t JOIN tot ON t.director = tot.director
GROUP BY t.director, t.genre ORDER BY t.director, films DESC, t.genre
"""
