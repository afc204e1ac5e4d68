"""Distributions behind the charts: rating histogram and centre, box plots of
return by genre and of money and rating by film type, correlation, and the
scatter-plot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import movie_type
from marquee.operators.filters import complete_cases
from marquee.operators.genres import explode_genres, keep_top_genres
from marquee.operators.quantiles import (BOX_COLUMNS, approx_quantiles, box_outliers, box_stats,
                                         interpolated_quantiles)


def trim_outliers(m: DataFrame, col: str = "roi", lo: float = 0.0, hi: float = 20.0) -> DataFrame:
    """Keep rows with lo < col < hi (both bounds exclusive); rows outside are removed, not capped."""
    c = F.col(col)
    return m.filter(c.isNotNull() & (c > F.lit(lo)) & (c < F.lit(hi)))


def _roi_by_top_genre(m: DataFrame, n_genres: int, carry=("roi",)) -> DataFrame:
    long = explode_genres(trim_outliers(m), carry=carry)
    return keep_top_genres(long, n_genres)


def roi_box_by_genre(m: DataFrame, n_genres: int = 8, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Box statistics of return (0 < roi < 20) for the `n_genres` most frequent genres."""
    long = _roi_by_top_genre(m, n_genres)
    return box_stats(long, "roi", keys=("genre",), exact=exact, accuracy=accuracy).select(
        "genre", *BOX_COLUMNS)


def roi_genre_outliers(m: DataFrame, n_genres: int = 8) -> DataFrame:
    """The films drawn beyond the whiskers of the return-by-genre box plot: genre, id, title, roi."""
    long = _roi_by_top_genre(m, n_genres, carry=("id", "title", "roi"))
    return box_outliers(long, "roi", keys=("genre",), carry=("id", "title", "roi"))


BOX_MEASURES = ("revenue_musd", "budget_musd", "vote_average")


def box_by_movie_type(m: DataFrame, exact: bool = True) -> DataFrame:
    """Box statistics of revenue, budget and rating per film type, over films with all three known."""
    rows = complete_cases(m, list(BOX_MEASURES)).withColumn("movie_type", movie_type())
    long = rows.select("movie_type", F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in BOX_MEASURES
    ])).alias("_m")).select("movie_type", "_m.*")
    return box_stats(long, "value", keys=("movie_type", "measure"), exact=exact).select(
        "movie_type", "measure", *BOX_COLUMNS)


def rating_histogram(m: DataFrame, bins: int = 40, col: str = "vote_average") -> DataFrame:
    """Counts of ratings in `bins` equal bins over the observed range, empty bins included.

    Bin i holds lo + i*w <= x < lo + (i+1)*w, and the last bin also holds the
    maximum; a constant column spans its value +/- 0.5.  The bin index is
    computed arithmetically, then moved by one where floating-point rounding
    put a value on the wrong side of an edge.
    """
    x = F.col(col).cast("double")
    rated = m.select(x.alias("x")).filter(F.col("x").isNotNull())
    rng = rated.agg(F.min("x").alias("_mn"), F.max("x").alias("_mx")).filter(F.col("_mn").isNotNull())
    rng = rng.select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - F.lit(0.5)).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + F.lit(0.5)).otherwise(F.col("_mx")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    last = F.lit(bins - 1)

    def edge(i):
        return F.col("_lo") + i.cast("double") * F.col("_w")

    joined = rated.withColumn("_one", F.lit(1)).join(F.broadcast(rng.withColumn("_one", F.lit(1))), "_one")
    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(0)), last)
    binned = joined.withColumn("_g", guess).withColumn(
        "bin",
        F.when(F.col("x") < edge(F.col("_g")), F.col("_g") - 1)
        .when((F.col("_g") < last) & (F.col("x") >= edge(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g")))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("films"))
    spark = m.sparkSession
    grid = (spark.range(bins).select(F.col("id").cast("int").alias("bin")).withColumn("_one", F.lit(1))
            .join(F.broadcast(rng.withColumn("_one", F.lit(1))), "_one"))
    grid = grid.select("bin", edge(F.col("bin")).alias("lo_edge"), edge(F.col("bin") + 1).alias("hi_edge"))
    return (grid.join(counts, "bin", "left")
            .select("bin", "lo_edge", "hi_edge", F.coalesce(F.col("films"), F.lit(0)).cast("long").alias("films"))
            .orderBy("bin"))


def rating_center(m: DataFrame, col: str = "vote_average", exact: bool = True,
                  accuracy: int = 10000) -> DataFrame:
    """Count, mean and median of the non-NULL ratings (NULLs when none).

    The exact median is interpolated (mean of the two middle values for an
    even count); with `exact=False` it is an observed value from a quantile
    sketch with rank error at most n / accuracy.
    """
    x = F.col(col).cast("double")
    base = m.agg(F.count(x).alias("films"), F.avg(x).alias("mean_rating"))
    med = (interpolated_quantiles(m, col, (0.5,)) if exact
           else approx_quantiles(m, col, (0.5,), accuracy=accuracy))
    med_row = med.agg(F.max("_q0_5").alias("median_rating"))
    return (base.withColumn("_one", F.lit(1))
            .join(F.broadcast(med_row.withColumn("_one", F.lit(1))), "_one", "left").drop("_one"))


def popularity_rating_correlation(m: DataFrame) -> DataFrame:
    """Pearson correlation of popularity and rating over rows with both; NULL when undefined."""
    rows = complete_cases(m, ["popularity", "vote_average"])
    p, r = F.col("popularity"), F.col("vote_average")
    agg = rows.agg(F.count(F.lit(1)).alias("films"), F.corr(p, r).alias("_c"),
                   F.var_pop(p).alias("_vp"), F.var_pop(r).alias("_vr"))
    ok = (F.col("films") >= 2) & (F.col("_vp") > 0) & (F.col("_vr") > 0)
    return agg.select("films", F.when(ok, F.col("_c")).alias("correlation"))


def revenue_budget_points(m: DataFrame) -> DataFrame:
    """Scatter table: budget, revenue, year and marker size (votes / 10) of rows with both amounts."""
    rows = complete_cases(m, ["budget_musd", "revenue_musd"])
    return rows.select("id", "budget_musd", "revenue_musd", "release_year",
                       (F.col("vote_count").cast("double") / F.lit(10.0)).alias("marker_size"))


def popularity_rating_points(m: DataFrame) -> DataFrame:
    """Scatter table: popularity and rating of rows with both, plus revenue for colour."""
    rows = complete_cases(m, ["vote_average", "popularity"])
    return rows.select("id", "popularity", "vote_average", "revenue_musd")


# DuckDB statements of the chart distributions, over a view `film_catalog`.
def _box_sql(source: str, keys: str, value: str) -> str:
    return f"""
WITH src AS ({source}),
q AS (SELECT {keys}, count(*) AS n, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
             quantile_cont({value}, 0.75) AS q3 FROM src GROUP BY {keys})
SELECT {', '.join('q.' + k.strip() for k in keys.split(','))}, q.n, q.q1, q.median, q.q3,
       least(q.q1, min(s.{value}) FILTER (WHERE s.{value} >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_lo,
       greatest(q.q3, max(s.{value}) FILTER (WHERE s.{value} <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_hi,
       count(*) FILTER (WHERE s.{value} < q.q1 - 1.5 * (q.q3 - q.q1) OR s.{value} > q.q3 + 1.5 * (q.q3 - q.q1))
         AS n_outliers
FROM q JOIN src s ON {' AND '.join(f's.{k.strip()} = q.{k.strip()}' for k in keys.split(','))}
GROUP BY {', '.join('q.' + k.strip() for k in keys.split(','))}, q.n, q.q1, q.median, q.q3
"""


_ROI_TOKENS_SQL = """
SELECT f.id, f.title, f.roi,
       regexp_replace(string_split(f.genres, '|')[g.pos], '^\\s+|\\s+$', '', 'g') AS genre
FROM film_catalog f,
     LATERAL (SELECT unnest(generate_series(1, len(string_split(f.genres, '|')))) AS pos) g
WHERE f.roi IS NOT NULL AND f.roi > 0 AND f.roi < 20
"""

_TOP_ROI_TOKENS_SQL = f"""
SELECT * FROM ({_ROI_TOKENS_SQL}) WHERE genre IN (
  SELECT genre FROM ({_ROI_TOKENS_SQL}) GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 8)
"""

ROI_BOX_BY_GENRE_SQL = _box_sql(_TOP_ROI_TOKENS_SQL, "genre", "roi")

ROI_GENRE_OUTLIERS_SQL = f"""
WITH src AS ({_TOP_ROI_TOKENS_SQL}),
q AS (SELECT genre, quantile_cont(roi, 0.25) AS q1, quantile_cont(roi, 0.75) AS q3 FROM src GROUP BY genre)
SELECT s.genre, s.id, s.title, s.roi FROM src s JOIN q ON s.genre = q.genre
WHERE s.roi < q.q1 - 1.5 * (q.q3 - q.q1) OR s.roi > q.q3 + 1.5 * (q.q3 - q.q1)
"""

BOX_BY_MOVIE_TYPE_SQL = _box_sql("""
SELECT movie_type, measure, value FROM (
  SELECT CASE WHEN belongs_to_collection IS NOT NULL THEN 'Franchise' ELSE 'Standalone' END AS movie_type,
         revenue_musd, budget_musd, vote_average
  FROM film_catalog
  WHERE revenue_musd IS NOT NULL AND budget_musd IS NOT NULL AND vote_average IS NOT NULL)
UNPIVOT (value FOR measure IN (revenue_musd, budget_musd, vote_average))
""", "movie_type, measure", "value")

RATING_HISTOGRAM_SQL = """
WITH x AS (SELECT vote_average AS v FROM film_catalog WHERE vote_average IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM x HAVING count(*) > 0),
e AS (SELECT lo, (hi - lo) / 40 AS w FROM r),
b AS (SELECT x.v, (SELECT count(*) FROM range(1, 40) t(i) WHERE x.v >= e.lo + t.i * e.w) AS bin FROM x, e)
SELECT CAST(g.i AS INTEGER) AS bin, e.lo + g.i * e.w AS lo_edge, e.lo + (g.i + 1) * e.w AS hi_edge,
       (SELECT count(*) FROM b WHERE b.bin = g.i) AS films
FROM range(0, 40) g(i), e ORDER BY bin
"""

RATING_CENTER_SQL = """
SELECT count(vote_average) AS films, avg(vote_average) AS mean_rating,
       quantile_cont(vote_average, 0.5) AS median_rating FROM film_catalog
"""

POPULARITY_RATING_CORRELATION_SQL = """
SELECT count(*) AS films,
       CASE WHEN count(*) >= 2 AND var_pop(popularity) > 0 AND var_pop(vote_average) > 0
            THEN corr(popularity, vote_average) END AS correlation
FROM film_catalog WHERE popularity IS NOT NULL AND vote_average IS NOT NULL
"""

REVENUE_BUDGET_POINTS_SQL = """
SELECT id, budget_musd, revenue_musd, release_year, CAST(vote_count AS DOUBLE) / 10 AS marker_size
FROM film_catalog WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL
"""

POPULARITY_RATING_POINTS_SQL = """
SELECT id, popularity, vote_average, revenue_musd
FROM film_catalog WHERE vote_average IS NOT NULL AND popularity IS NOT NULL
"""
