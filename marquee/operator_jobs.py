"""One job per building-block operator, each run over the whole input tables.

These let every operator of the library be run, timed and checked on its own
against real tables: column functions are applied to the parsed landed
documents (id plus the result), filters return the rows they keep, and the
sources round-trip their data through storage.  Each job takes a Spark
session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import columns as X
from marquee.operators import filters as Fl
from marquee.operators import genres as G
from marquee.operators import ingest as I
from marquee.operators import maintenance as M
from marquee.operators import rankings as R
from marquee.operators.distributions import trim_outliers as _trim_outliers
from marquee.operators.ordering import with_rank as _with_rank
from marquee.plans import cleaning as K
from marquee.session import new_run_dir
from marquee.sources import catalog as C
from marquee.sources import landing as L
from marquee.sources.tables import load_table


def _raw(spark: SparkSession, base: str) -> DataFrame:
    """Every landed line parsed under the raw schema (malformed lines become all-NULL documents)."""
    return L.parse_film_lines(load_table(spark, base, "film_batches"), keep=("line_id",))


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "film_catalog")


# Sources -------------------------------------------------------------------

def read_raw(spark: SparkSession, base: str) -> DataFrame:
    """Land the lines as batch files, then scan the folder under the raw schema."""
    landing = new_run_dir(spark, "landing")
    lines = load_table(spark, base, "film_batches").filter(F.length("line") > 0)
    L.write_landing(lines.select(F.col("line").alias("document")), landing)
    return L.read_raw(spark, landing).select("id", "title", "status", "release_date")


def write_raw_batches(spark: SparkSession, base: str) -> DataFrame:
    """Write the parsed documents as batch files of at most 100 lines and read them back."""
    path = new_run_dir(spark, "raw-batches")
    L.write_raw_batches(_raw(spark, base).drop("line_id"), path)
    return L.read_raw(spark, path).select("id", "title", "status", "release_date")


def write_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Store the catalogue partitioned by release year; return it as stored."""
    path = new_run_dir(spark, "catalog")
    C.write_catalog(_catalog(spark, base), path)
    return C.read_catalog(spark, path)


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Read a stored catalogue back with its partition column; rows per year."""
    path = new_run_dir(spark, "catalog")
    C.write_catalog(_catalog(spark, base), path)
    return C.read_catalog(spark, path).groupBy("release_year").count()


# Filters and projections -------------------------------------------------------

def released_only(spark: SparkSession, base: str) -> DataFrame:
    return K.released_only(_raw(spark, base)).select("line_id", "id", "title", "status")


def require_fields(spark: SparkSession, base: str) -> DataFrame:
    return K.require_fields(_raw(spark, base)).select("line_id", "id", "title", "release_date")


def drop_unused(spark: SparkSession, base: str) -> DataFrame:
    return K.drop_unused(_raw(spark, base))


def project_catalog(spark: SparkSession, base: str) -> DataFrame:
    return K.build_catalog(load_table(spark, base, "film_batches"))


def default_director(spark: SparkSession, base: str) -> DataFrame:
    return C.default_director(_catalog(spark, base)).select("id", "title", "director")


def complete_cases(spark: SparkSession, base: str) -> DataFrame:
    cols = ["revenue_musd", "budget_musd", "vote_average"]
    return Fl.complete_cases(_catalog(spark, base), cols).select("id", "title", *cols)


def at_least(spark: SparkSession, base: str) -> DataFrame:
    return Fl.at_least(_catalog(spark, base), "budget_musd", 10).select("id", "title", "budget_musd")


def trim_outliers(spark: SparkSession, base: str) -> DataFrame:
    return _trim_outliers(_catalog(spark, base)).select("id", "title", "roi")


def match_films(spark: SparkSession, base: str) -> DataFrame:
    m = R.match_films(_catalog(spark, base), genres=R.DEFAULT_SEARCH_GENRES, cast=[R.DEFAULT_SEARCH_ACTOR])
    return m.select("id", "title", "genres", "cast", "director")


def label_movie_type(spark: SparkSession, base: str) -> DataFrame:
    m = _catalog(spark, base)
    return m.select("id", "belongs_to_collection", X.movie_type().alias("movie_type"))


def classify_responses(spark: SparkSession, base: str) -> DataFrame:
    return I.classify_responses(load_table(spark, base, "api_responses"))


def min_populated(spark: SparkSession, base: str) -> DataFrame:
    return M.min_populated(_catalog(spark, base), 10)


# Joins, ranking and sets ---------------------------------------------------------

def attach_credits(spark: SparkSession, base: str) -> DataFrame:
    landed = I.land_films(load_table(spark, base, "fetch_requests"), load_table(spark, base, "api_responses"))
    return I.landed_documents(landed)


def keep_top_genres(spark: SparkSession, base: str) -> DataFrame:
    return G.keep_top_genres(G.explode_genres(_catalog(spark, base), carry=("id",)), 8)


def with_rank(spark: SparkSession, base: str) -> DataFrame:
    m = _catalog(spark, base).filter(F.col("vote_count").isNotNull())
    order = [F.col("vote_count").desc(), F.col("id").asc(), F.col("title").asc_nulls_first()]
    return _with_rank(m.select("id", "title", "vote_count").orderBy(*order).limit(10), order)


def preview(spark: SparkSession, base: str) -> DataFrame:
    return R.preview_films(_catalog(spark, base))


def distinct_ids(spark: SparkSession, base: str) -> DataFrame:
    return I.requested_ids(load_table(spark, base, "fetch_requests"))


def union_batches(spark: SparkSession, base: str) -> DataFrame:
    """Landed documents from the batch lines and from the fetched details bodies, appended by name."""
    from_lines = _raw(spark, base).select("id", "title", "status").withColumn("source", F.lit("batches"))
    details = load_table(spark, base, "api_responses").filter(
        (F.col("endpoint") == "details") & (F.col("status") == 200))
    from_fetch = L.parse_film_lines(details, line_col="body").select("id", "title").withColumn(
        "source", F.lit("responses"))
    return L.union_batches(from_lines, from_fetch)


# Column functions over the parsed documents --------------------------------------

def parse_release_date(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base).select("line_id", "release_date", X.parse_release_date("release_date").alias("date"))


def release_year(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base).select("line_id", "release_date", X.release_year("release_date").alias("release_year"))


def zero_to_null(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base).select("line_id", "budget", X.zero_to_null("budget").alias("budget_known"))


def to_millions(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base).select("line_id", X.to_millions(X.zero_to_null("budget")).alias("budget_musd"))


def profit(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base).select("line_id", X.profit("revenue", "budget").alias("profit"))


def roi(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base).select("line_id", X.roi("revenue", "budget").alias("roi"))


def roi_pct(spark: SparkSession, base: str) -> DataFrame:
    return _catalog(spark, base).select("id", "roi", X.roi_pct("roi").alias("roi_pct"))


def join_names(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base).select("line_id", X.join_names("genres").alias("genres"),
                                    X.join_names("spoken_languages").alias("spoken_languages"))


def cast_names(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base).select("line_id", X.cast_names("credits").alias("cast"))


def credit_size(spark: SparkSession, base: str) -> DataFrame:
    credits = F.col("credits")
    return _raw(spark, base).select("line_id", X.credit_size(credits.getField("cast")).alias("cast_size"),
                                    X.credit_size(credits.getField("crew")).alias("crew_size"))


def explode_genres(spark: SparkSession, base: str) -> DataFrame:
    return G.explode_genres(_catalog(spark, base), carry=("id",))


def first_director(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base).select("line_id", X.first_director(F.col("credits").getField("crew")).alias("director"))


def collection_name(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base).select("line_id", X.collection_name("belongs_to_collection").alias("collection"))




# DuckDB statements of the simpler building blocks, over views named after the input tables.
COMPLETE_CASES_SQL = """
SELECT id, title, revenue_musd, budget_musd, vote_average FROM film_catalog
WHERE revenue_musd IS NOT NULL AND budget_musd IS NOT NULL AND vote_average IS NOT NULL
"""

AT_LEAST_SQL = "SELECT id, title, budget_musd FROM film_catalog WHERE budget_musd >= 10"

TRIM_OUTLIERS_SQL = "SELECT id, title, roi FROM film_catalog WHERE roi > 0 AND roi < 20"

LABEL_MOVIE_TYPE_SQL = """
SELECT id, belongs_to_collection,
       CASE WHEN belongs_to_collection IS NOT NULL THEN 'Franchise' ELSE 'Standalone' END AS movie_type
FROM film_catalog
"""

DISTINCT_IDS_SQL = "SELECT DISTINCT movie_id FROM fetch_requests"

ROI_PCT_SQL = """
SELECT id, roi, CASE WHEN roi IS NOT NULL AND roi <> 0 THEN (roi - 1) * 100 ELSE 0.0 END AS roi_pct
FROM film_catalog
"""

DEFAULT_DIRECTOR_SQL = "SELECT id, title, coalesce(director, 'Unknown') AS director FROM film_catalog"

CLASSIFY_RESPONSES_SQL = """
SELECT response_id, movie_id, endpoint, attempt, status, body, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CASE WHEN status = 200 THEN 'ok' WHEN status = 404 THEN 'not_found'
            WHEN status = 429 AND attempt <= 5 THEN 'retry' WHEN status = 429 THEN 'exhausted'
            ELSE 'error' END AS outcome
FROM api_responses
"""


def _per_line(select: str, where: str = "") -> str:
    """A statement over every landed line, joined to its parsed fields (NULL when not a JSON object)."""
    return (f"SELECT b.line_id, {select} FROM film_batches b "
            f"LEFT JOIN ({K.PARSED_LINES_SQL}) p ON b.line_id = p.line_id {where}")


JOIN_NAMES_SQL = _per_line("coalesce(p.genres, '') AS genres, coalesce(p.spoken_languages, '') AS spoken_languages")
CAST_NAMES_SQL = _per_line('coalesce(p."cast", \'\') AS "cast"')
CREDIT_SIZE_SQL = _per_line("p.cast_size, p.crew_size")
FIRST_DIRECTOR_SQL = _per_line("coalesce(p.director, 'Unknown') AS director")
COLLECTION_NAME_SQL = _per_line("p.belongs_to_collection AS collection")
TO_MILLIONS_SQL = _per_line("p.budget / 1e6 AS budget_musd")
PROFIT_SQL = _per_line("p.revenue - p.budget AS profit")
ROI_SQL = _per_line("CASE WHEN p.budget > 0 THEN p.revenue / p.budget END AS roi")
RELEASED_ONLY_SQL = _per_line("p.id, p.title, p.status", "WHERE p.status = 'Released'")
REQUIRE_FIELDS_SQL = _per_line("p.id, p.title, p.release_date",
                               "WHERE p.id IS NOT NULL AND p.title IS NOT NULL AND p.release_date IS NOT NULL")

WRITE_CATALOG_SQL = "SELECT * FROM film_catalog"
READ_CATALOG_SQL = "SELECT release_year, count(*) AS count FROM film_catalog GROUP BY release_year"
WITH_RANK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY vote_count DESC, id, title NULLS FIRST) AS INTEGER) AS rank,
       id, title, vote_count
FROM film_catalog WHERE vote_count IS NOT NULL
QUALIFY rank <= 10 ORDER BY rank
"""

WRITE_RAW_BATCHES_SQL = (f"SELECT p.id, p.title, p.status, p.release_date FROM film_batches b "
                         f"LEFT JOIN ({K.PARSED_LINES_SQL}) p ON b.line_id = p.line_id")
READ_RAW_SQL = WRITE_RAW_BATCHES_SQL + " WHERE length(b.line) > 0"

MATCH_FILMS_SQL = """
SELECT id, title, genres, "cast", director FROM film_catalog
WHERE contains(genres, 'Science Fiction') AND contains(genres, 'Action') AND contains("cast", 'Mara Quillfeather')
"""
