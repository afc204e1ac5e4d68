"""Catalogue summaries: headline numbers, franchise and director leaderboards,
yearly trends.

All are grouped aggregations, planned by Spark as a map-side partial
aggregation followed by a final one, so a franchise or director that appears
in a third of all films costs no more than any other group.  Leaderboards
order on totals rounded to 1e-6 so that sums which differ only by
floating-point summation order rank the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import movie_type, parse_release_date
from marquee.functions.text import contains_all
from marquee.operators.filters import complete_cases
from marquee.operators.ordering import top_k
from marquee.operators.quantiles import approx_quantiles, discrete_quantiles, interpolated_quantiles
from marquee.schemas import UNKNOWN_DIRECTOR

MOVIE_TYPES = ("Franchise", "Standalone")


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the single row of `right` to every row of `left` (a broadcast hash join on a constant)."""
    return (left.withColumn("_one", F.lit(1))
            .join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one", "left").drop("_one"))


def general_stats(m: DataFrame) -> DataFrame:
    """Film count and mean budget, revenue and rating; a mean with no values is 0."""
    return m.agg(
        F.count(F.lit(1)).alias("films"),
        F.coalesce(F.avg("budget_musd"), F.lit(0.0)).alias("avg_budget_musd"),
        F.coalesce(F.avg("revenue_musd"), F.lit(0.0)).alias("avg_revenue_musd"),
        F.coalesce(F.avg("vote_average"), F.lit(0.0)).alias("avg_rating"))


def _overview_counts(m: DataFrame) -> DataFrame:
    franchise = F.col("belongs_to_collection").isNotNull()
    return m.agg(
        F.count(F.lit(1)).alias("films"),
        F.min("release_year").cast("int").alias("first_year"),
        F.max("release_year").cast("int").alias("last_year"),
        F.count_if(franchise).alias("franchise_films"),
        F.count_if(~franchise).alias("standalone_films"),
        F.avg("vote_average").alias("avg_rating"))


def _money_long(m: DataFrame) -> DataFrame:
    return m.select(F.explode(F.array(
        F.struct(F.lit("budget").alias("measure"), F.col("budget_musd").alias("value")),
        F.struct(F.lit("revenue").alias("measure"), F.col("revenue_musd").alias("value")))).alias("_m")
    ).select("_m.*")


def _medians_row(q: DataFrame, col: str) -> DataFrame:
    return q.agg(
        F.max(F.when(F.col("measure") == "budget", F.col(col))).alias("median_budget_musd"),
        F.max(F.when(F.col("measure") == "revenue", F.col(col))).alias("median_revenue_musd"))


def catalog_overview(m: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Size, year range, franchise split, mean rating and median budget and revenue.

    Medians are exact and interpolated (the mean of the two middle values for
    an even count); with `exact=False` they are observed values from a
    quantile sketch with rank error at most n / accuracy.
    """
    long = _money_long(m)
    if exact:
        q = interpolated_quantiles(long, "value", (0.5,), keys=("measure",))
    else:
        q = approx_quantiles(long, "value", (0.5,), keys=("measure",), accuracy=accuracy)
    return one_row_join(_overview_counts(m), _medians_row(q, "_q0_5"))


def movie_type_counts(m: DataFrame) -> DataFrame:
    """Films per type, always both `Franchise` and `Standalone` (0 when none)."""
    franchise = F.col("belongs_to_collection").isNotNull()
    counts = m.agg(F.count_if(franchise).alias("Franchise"), F.count_if(~franchise).alias("Standalone"))
    return counts.unpivot([], list(MOVIE_TYPES), "movie_type", "films")


def _typed(m: DataFrame) -> DataFrame:
    return m.withColumn("movie_type", movie_type())


def median_returns(m: DataFrame, exact: bool = True, accuracy: int = 100000) -> DataFrame:
    """Median return per film type: movie_type and median_roi, without types that have no return."""
    if exact:
        med = discrete_quantiles(_typed(m), "roi", (0.5,), keys=("movie_type",))
    else:
        med = approx_quantiles(_typed(m), "roi", (0.5,), keys=("movie_type",), accuracy=accuracy)
    return med.select("movie_type", F.col("_q0_5").alias("median_roi"))


def franchise_vs_standalone(m: DataFrame, exact: bool = True, accuracy: int = 100000) -> DataFrame:
    """Per type present: films, mean revenue, budget, popularity, rating and median return.

    The exact median return is the lower median (an observed value); with
    `exact=False` it comes from a quantile sketch.
    """
    means = _typed(m).groupBy("movie_type").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("revenue_musd").alias("avg_revenue_musd"),
        F.avg("budget_musd").alias("avg_budget_musd"),
        F.avg("popularity").alias("avg_popularity"),
        F.avg("vote_average").alias("avg_rating"))
    return means.join(F.broadcast(median_returns(m, exact, accuracy)), "movie_type", "left").select(
        "movie_type", "films", "avg_revenue_musd", "median_roi", "avg_budget_musd", "avg_popularity",
        "avg_rating")


def franchise_vs_standalone_complete(m: DataFrame) -> DataFrame:
    """Both types over films with known revenue, budget and rating: count and means."""
    rows = complete_cases(m, ["revenue_musd", "budget_musd", "vote_average"])
    franchise = F.col("belongs_to_collection").isNotNull()

    def stats(label: str, cond: Column) -> Column:
        return F.struct(
            F.lit(label).alias("movie_type"),
            F.count_if(cond).alias("films"),
            F.avg(F.when(cond, F.col("revenue_musd"))).alias("avg_revenue_musd"),
            F.avg(F.when(cond, F.col("budget_musd"))).alias("avg_budget_musd"),
            F.avg(F.when(cond, F.col("vote_average"))).alias("avg_rating"),
            F.avg(F.when(cond, F.col("popularity"))).alias("avg_popularity"))

    both = rows.agg(F.array(stats("Franchise", franchise), stats("Standalone", ~franchise)).alias("_t"))
    return both.select(F.explode("_t").alias("_r")).select("_r.*")


def _leaderboard_order(total: str, name: str) -> list[Column]:
    return [F.round(F.col(total), 6).desc_nulls_last(), F.col(name).asc()]


def top_franchises(m: DataFrame, n: int = 10, min_films: int = 2) -> DataFrame:
    """The `n` collections with the most revenue among those with at least `min_films` rows."""
    grouped = (m.filter(F.col("belongs_to_collection").isNotNull())
               .groupBy(F.col("belongs_to_collection").alias("collection"))
               .agg(F.count(F.lit(1)).alias("films"),
                    F.sum("budget_musd").alias("total_budget_musd"),
                    F.avg("budget_musd").alias("mean_budget_musd"),
                    F.sum("revenue_musd").alias("total_revenue_musd"),
                    F.avg("revenue_musd").alias("mean_revenue_musd"),
                    F.avg("vote_average").alias("mean_rating"))
               .filter(F.col("films") >= F.lit(min_films)))
    cols = ["collection", "films", "total_budget_musd", "mean_budget_musd", "total_revenue_musd",
            "mean_revenue_musd", "mean_rating"]
    return top_k(grouped, _leaderboard_order("total_revenue_musd", "collection"), n, cols)


def _directors(m: DataFrame) -> DataFrame:
    d = F.coalesce(F.col("director"), F.lit(UNKNOWN_DIRECTOR))
    return m.withColumn("director", d).filter(F.col("director") != F.lit(UNKNOWN_DIRECTOR))


def top_directors(m: DataFrame, n: int = 10, known_revenue_only: bool = False) -> DataFrame:
    """The `n` directors whose films earned the most (`Unknown` excluded).

    With `known_revenue_only`, films without revenue are removed first, which
    changes the film count and the mean rating as well.
    """
    rows = m.filter(F.col("revenue_musd").isNotNull()) if known_revenue_only else m
    grouped = _directors(rows).groupBy("director").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("revenue_musd").alias("total_revenue_musd"),
        F.avg("vote_average").alias("mean_rating"))
    cols = ["director", "films", "total_revenue_musd", "mean_rating"]
    return top_k(grouped, _leaderboard_order("total_revenue_musd", "director"), n, cols)


def top_directors_with_revenue(m: DataFrame, n: int = 10) -> DataFrame:
    """`top_directors` over films with known revenue only, as the director chart uses."""
    return top_directors(m, n, known_revenue_only=True)


def director_revenue_in_genre(m: DataFrame, genre: str = "Action") -> DataFrame:
    """Total revenue per director (`Unknown` kept) of films whose genres contain `genre`."""
    rows = m.filter(contains_all(F.col("genres"), [genre]))
    d = F.coalesce(F.col("director"), F.lit(UNKNOWN_DIRECTOR)).alias("director")
    grouped = rows.groupBy(d).agg(F.coalesce(F.sum("revenue_musd"), F.lit(0.0)).alias("total_revenue_musd"))
    return grouped.orderBy(F.round("total_revenue_musd", 6).desc(), F.col("director").asc())


def yearly_trends(m: DataFrame) -> DataFrame:
    """Per release year with known revenue and budget: mean revenue, mean budget and their difference."""
    rows = complete_cases(m, ["release_year", "revenue_musd", "budget_musd"])
    per_year = rows.groupBy("release_year").agg(
        F.avg("revenue_musd").alias("avg_revenue_musd"),
        F.avg("budget_musd").alias("avg_budget_musd"))
    return (per_year.withColumn("profit_musd", F.col("avg_revenue_musd") - F.col("avg_budget_musd"))
            .orderBy("release_year"))


def year_partition_counts(m: DataFrame) -> DataFrame:
    """Rows per release year, NULL year included as its own row."""
    return (m.groupBy("release_year").agg(F.count(F.lit(1)).alias("films"))
            .orderBy(F.col("release_year").asc_nulls_first()))


def actor_director_pairs(films: DataFrame, min_films: int = 2) -> DataFrame:
    """Actors and directors who share at least `min_films` films, with the films' total revenue and mean rating.

    `films` has one row per film.  Unknown directors are left out, an actor
    named twice in a cast counts once, and names are compared as stored.
    """
    known = films.filter(F.col("director") != "Unknown")
    credits = known.select("director", "revenue_musd", "vote_average",
                           F.explode(F.array_distinct(F.split("cast", r"\|"))).alias("actor"))
    return (credits.filter(F.col("actor") != "").groupBy("actor", "director").agg(
        F.count(F.lit(1)).alias("films"), F.sum("revenue_musd").alias("total_revenue_musd"),
        F.avg("vote_average").alias("mean_rating")).filter(F.col("films") >= min_films))


# DuckDB statements of the summaries, over a view `film_catalog`.
GENERAL_STATS_SQL = """
SELECT count(*) AS films, coalesce(avg(budget_musd), 0) AS avg_budget_musd,
       coalesce(avg(revenue_musd), 0) AS avg_revenue_musd, coalesce(avg(vote_average), 0) AS avg_rating
FROM film_catalog
"""

CATALOG_OVERVIEW_SQL = """
SELECT count(*) AS films, CAST(min(release_year) AS INTEGER) AS first_year,
       CAST(max(release_year) AS INTEGER) AS last_year,
       count(belongs_to_collection) AS franchise_films, count(*) - count(belongs_to_collection) AS standalone_films,
       avg(vote_average) AS avg_rating, quantile_cont(budget_musd, 0.5) AS median_budget_musd,
       quantile_cont(revenue_musd, 0.5) AS median_revenue_musd
FROM film_catalog
"""

MOVIE_TYPE_COUNTS_SQL = """
SELECT 'Franchise' AS movie_type, count(belongs_to_collection) AS films FROM film_catalog
UNION ALL
SELECT 'Standalone', count(*) - count(belongs_to_collection) FROM film_catalog
"""

FRANCHISE_VS_STANDALONE_SQL = """
SELECT movie_type, count(*) AS films, avg(revenue_musd) AS avg_revenue_musd,
       list_sort(list(roi) FILTER (WHERE roi IS NOT NULL))[greatest(CAST(ceil(count(roi) / 2) AS BIGINT), 1)]
         AS median_roi,
       avg(budget_musd) AS avg_budget_musd, avg(popularity) AS avg_popularity, avg(vote_average) AS avg_rating
FROM (SELECT *, CASE WHEN belongs_to_collection IS NOT NULL THEN 'Franchise' ELSE 'Standalone' END AS movie_type
      FROM film_catalog)
GROUP BY movie_type
"""

FRANCHISE_VS_STANDALONE_COMPLETE_SQL = """
WITH t AS (SELECT * FROM (VALUES ('Franchise'), ('Standalone')) v(movie_type)),
r AS (SELECT CASE WHEN belongs_to_collection IS NOT NULL THEN 'Franchise' ELSE 'Standalone' END AS movie_type, *
      FROM film_catalog
      WHERE revenue_musd IS NOT NULL AND budget_musd IS NOT NULL AND vote_average IS NOT NULL)
SELECT t.movie_type, count(r.movie_type) AS films, avg(revenue_musd) AS avg_revenue_musd,
       avg(budget_musd) AS avg_budget_musd, avg(vote_average) AS avg_rating, avg(popularity) AS avg_popularity
FROM t LEFT JOIN r ON t.movie_type = r.movie_type GROUP BY t.movie_type
"""

TOP_FRANCHISES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY round(total_revenue_musd, 6) DESC NULLS LAST, collection) AS INTEGER)
         AS rank, *
FROM (SELECT belongs_to_collection AS collection, count(*) AS films, sum(budget_musd) AS total_budget_musd,
             avg(budget_musd) AS mean_budget_musd, sum(revenue_musd) AS total_revenue_musd,
             avg(revenue_musd) AS mean_revenue_musd, avg(vote_average) AS mean_rating
      FROM film_catalog WHERE belongs_to_collection IS NOT NULL
      GROUP BY belongs_to_collection HAVING count(*) >= 2)
QUALIFY rank <= 10 ORDER BY rank
"""


def _directors_sql(where: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY round(total_revenue_musd, 6) DESC NULLS LAST, director) AS INTEGER)
         AS rank, *
FROM (SELECT coalesce(director, 'Unknown') AS director, count(*) AS films,
             sum(revenue_musd) AS total_revenue_musd, avg(vote_average) AS mean_rating
      FROM film_catalog WHERE coalesce(director, 'Unknown') <> 'Unknown' {where}
      GROUP BY 1)
QUALIFY rank <= 10 ORDER BY rank
"""


TOP_DIRECTORS_SQL = _directors_sql("")
TOP_DIRECTORS_WITH_REVENUE_SQL = _directors_sql("AND revenue_musd IS NOT NULL")

DIRECTOR_REVENUE_IN_GENRE_SQL = """
SELECT coalesce(director, 'Unknown') AS director, coalesce(sum(revenue_musd), 0) AS total_revenue_musd
FROM film_catalog WHERE contains(genres, 'Action')
GROUP BY 1 ORDER BY total_revenue_musd DESC, director
"""

YEARLY_TRENDS_SQL = """
SELECT release_year, avg(revenue_musd) AS avg_revenue_musd, avg(budget_musd) AS avg_budget_musd,
       avg(revenue_musd) - avg(budget_musd) AS profit_musd
FROM film_catalog
WHERE release_year IS NOT NULL AND revenue_musd IS NOT NULL AND budget_musd IS NOT NULL
GROUP BY release_year ORDER BY release_year
"""

YEAR_PARTITION_COUNTS_SQL = """
SELECT release_year, count(*) AS films FROM film_catalog GROUP BY release_year ORDER BY release_year NULLS FIRST
"""


def franchise_sequel_decay(m: DataFrame) -> DataFrame:
    """Per franchise film its place by release date and its revenue relative to the first film's.

    `m` has one row per film.  Films without a valid release date are left out;
    equal dates go by id.  Places are counted per date first and then within a
    date, so no task numbers a whole franchise."""
    films = m.filter(F.col("belongs_to_collection").isNotNull()).select(
        F.col("belongs_to_collection").alias("collection"), "id", "title", "release_date", "revenue_musd",
        parse_release_date("release_date").alias("_date")).filter(F.col("_date").isNotNull())
    days = films.groupBy("collection", "_date").agg(F.count(F.lit(1)).alias("_n"))
    days = days.select("collection", "_date", (F.sum("_n").over(Window.partitionBy("collection").orderBy("_date")) - F.col("_n")).alias("_before"))
    firsts = films.groupBy("collection").agg(F.min(F.struct("_date", "id", "revenue_musd")).alias("_first"))
    place = F.row_number().over(Window.partitionBy("collection", "_date").orderBy("id"))
    first = F.col("_first.revenue_musd")
    return films.withColumn("_place", place).join(days, ["collection", "_date"]).join(firsts, "collection").select(
        "collection", (F.col("_before") + F.col("_place")).cast("int").alias("film_no"), "id", "title", "release_date", "revenue_musd",
        F.when(first > 0, F.col("revenue_musd") / first).alias("revenue_vs_first"))


def collection_timeline(m: DataFrame) -> DataFrame:
    """Per franchise: films, first and last release year, years spanned, total revenue and revenue
    per year spanned; largest total first (NULL totals last), then by name."""
    rows = m.filter(F.col("belongs_to_collection").isNotNull())
    agg = rows.groupBy(F.col("belongs_to_collection").alias("collection")).agg(
        F.count(F.lit(1)).alias("films"),
        F.min("release_year").cast("int").alias("first_year"),
        F.max("release_year").cast("int").alias("last_year"),
        F.sum("revenue_musd").alias("total_revenue_musd"))
    span = (F.col("last_year") - F.col("first_year") + F.lit(1)).cast("int")
    out = agg.select("collection", "films", "first_year", "last_year", span.alias("span_years"),
                     "total_revenue_musd",
                     (F.col("total_revenue_musd") / span.cast("double")).alias("revenue_per_year_musd"))
    return out.orderBy(F.round(F.col("total_revenue_musd"), 6).desc_nulls_last(), F.col("collection").asc())


COLLECTION_TIMELINE_SQL = """
SELECT collection, films, first_year, last_year, CAST(last_year - first_year + 1 AS INTEGER) AS span_years,
       total_revenue_musd, total_revenue_musd / (last_year - first_year + 1) AS revenue_per_year_musd
FROM (SELECT belongs_to_collection AS collection, count(*) AS films,
             CAST(min(release_year) AS INTEGER) AS first_year, CAST(max(release_year) AS INTEGER) AS last_year,
             sum(revenue_musd) AS total_revenue_musd
      FROM film_catalog WHERE belongs_to_collection IS NOT NULL GROUP BY belongs_to_collection)
ORDER BY round(total_revenue_musd, 6) DESC NULLS LAST, collection
"""
