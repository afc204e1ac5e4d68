"""Ready-made jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the Parquet
tables (`film_catalog`, `film_batches`, `fetch_requests`, `api_responses`)
and returns a DataFrame.  Jobs that store tables write them under a fresh
folder of the session's shared work area (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import distributions as D
from marquee.operators import genres as G
from marquee.operators import ingest as I
from marquee.operators import maintenance as M
from marquee.operators import outages as O
from marquee.operators import predict as P
from marquee.operators import quality as Qu
from marquee.operators import rankings as R
from marquee.operators import search as Se
from marquee.operators import segments as Sg
from marquee.operators import summaries as S
from marquee.plans import charts as C
from marquee.plans import cleaning as K
from marquee.plans import crews as Cr
from marquee.plans import history as H
from marquee.plans import influence as In
from marquee.plans import leaderboards as L
from marquee.plans import linking as Li
from marquee.plans import people as Pe
from marquee.plans import refresh as Ref
from marquee.plans import report as Rep
from marquee.plans import tracing as Tr
from marquee.plans.merge import dated_films, merge_lines, newest_films
from marquee.schemas import CATALOG_COLUMNS
from marquee.session import new_run_dir
from marquee.sources.catalog import latest_catalog, read_catalog, write_catalog
from marquee.sources.landing import read_raw, write_landing
from marquee.sources.tables import load_table
from marquee.streaming import catalog_stream as CS
from marquee.streaming import fetch_stream as FS
from marquee.streaming import snapshot_stream as SS
from marquee.streaming import surge_stream as VS


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "film_catalog")


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "film_batches")


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "fetch_requests")


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "api_responses")


# Fetch job ---------------------------------------------------------------

def land_films(spark: SparkSession, base: str) -> DataFrame:
    """Merge the chosen details and credits bodies per requested film and land them as batch files.

    The bodies (`films`) and the run's request, duplicate and landed counts
    (`counts`) are stored beside the batch files (`batches`).
    """
    run, requests = new_run_dir(spark, "landing"), _requests(spark, base)
    I.land_films(requests, _responses(spark, base)).write.mode("errorifexists").parquet(f"{run}/films")
    landed = spark.read.parquet(f"{run}/films")
    write_landing(I.landed_documents(landed), f"{run}/batches", mode="errorifexists")
    I.landing_counts(requests, landed).write.mode("errorifexists").parquet(f"{run}/counts")
    return landed


def fetch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Final outcome per (movie_id, endpoint): `ok` if any response is ok, else the class of the latest
    attempt; with the number of distinct responses and the last attempt.
    """
    return I.fetch_outcomes(_responses(spark, base))


def resume_ingestion(spark: SparkSession, base: str) -> DataFrame:
    """List films still needing a details fetch and store the list for the next run."""
    pending = I.resume_ingestion(_requests(spark, base), _responses(spark, base))
    path = new_run_dir(spark, "pending-ids")
    pending.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingestion_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row: requests, unique_ids, duplicate_requests and landed (films with a usable details body)."""
    return I.ingestion_summary(_requests(spark, base), _responses(spark, base))


def approx_unique_films(spark: SparkSession, base: str) -> DataFrame:
    """Per request list: exact request count and a HyperLogLog++ estimate of distinct film ids."""
    return I.approx_unique_films(_requests(spark, base))


def fetch_outages(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which the film API kept failing or throttling, to plan repeat runs and tune the load."""
    return O.fetch_outages(_responses(spark, base))


# Cleaning ------------------------------------------------------------------

def build_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Clean the landed lines and store the catalogue partitioned by release year."""
    path = new_run_dir(spark, "catalog")
    write_catalog(K.build_catalog(_lines(spark, base)), path)
    return read_catalog(spark, path)


def catalog_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines with their first reason; the lines and reasons are quarantined."""
    path = new_run_dir(spark, "quarantine")
    K.write_rejects(_lines(spark, base), path)
    return spark.read.parquet(path).drop("line")


def catalog_from_responses(spark: SparkSession, base: str) -> DataFrame:
    """Land documents from the fetch log as batch files, then clean them into a stored catalogue."""
    landed = I.land_films(_requests(spark, base), _responses(spark, base))
    landing = new_run_dir(spark, "landing")
    write_landing(I.landed_documents(landed), landing, mode="errorifexists")
    catalog = new_run_dir(spark, "catalog")
    write_catalog(K.clean_films(read_raw(spark, landing)).select(*CATALOG_COLUMNS), catalog)
    return read_catalog(spark, catalog)


def dedupe_films(spark: SparkSession, base: str) -> DataFrame:
    """One catalogue row per film id."""
    return M.dedupe_films(_catalog(spark, base))


def populated_films(spark: SparkSession, base: str) -> DataFrame:
    """Keep rows with at least `n` non-NULL columns besides `exclude`; empty strings count as present."""
    return M.min_populated(_catalog(spark, base), 10)


def upsert_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Merge the landed lines into the catalogue and publish the merged table as its next version."""
    root = new_run_dir(spark, "catalog-versions")
    merge_lines(_catalog(spark, base), _lines(spark, base), root)
    return latest_catalog(spark, root)


def catalog_changes(spark: SparkSession, base: str) -> DataFrame:
    """Films that the landed lines would add to the stored catalogue, leave out or change, with the columns."""
    latest = M.latest_per_id(dated_films(_lines(spark, base)))
    return M.catalog_changes(M.dedupe_films(_catalog(spark, base)), latest)


def film_history(spark: SparkSession, base: str) -> DataFrame:
    """Every landed version of a film with the period in which it held."""
    return H.film_history(_lines(spark, base))


def films_at_request(spark: SparkSession, base: str) -> DataFrame:
    """Every fetch request with the film's values as they stood when it was made."""
    return H.films_at_request(_requests(spark, base), film_history(spark, base))


def refresh_leaderboards(spark: SparkSession, base: str) -> DataFrame:
    """Merge the landed lines into the catalogue and return the franchise and director boards, with earlier ranks."""
    return L.refresh_leaderboards(_catalog(spark, base), _lines(spark, base), new_run_dir(spark, "catalog-versions"))


def link_films(spark: SparkSession, base: str) -> DataFrame:
    """Match the newest landed films, taken as a source with ids of its own, to the catalogue's films."""
    return Li.link_films(newest_films(_lines(spark, base)), M.dedupe_films(_catalog(spark, base)))


def trace_requests(spark: SparkSession, base: str) -> DataFrame:
    """How far every requested film got from request to stored catalogue, and what stopped it there."""
    return Tr.trace_requests(_requests(spark, base), _responses(spark, base), _lines(spark, base), _catalog(spark, base))


def build_people(spark: SparkSession, base: str) -> DataFrame:
    """Everyone credited in the landed films by person id, with their films and years."""
    return Pe.build_people(_lines(spark, base))


def people_influence(spark: SparkSession, base: str) -> DataFrame:
    """Standing of everyone credited in the network of shared films."""
    return In.people_influence(_lines(spark, base))


def recurring_crews(spark: SparkSession, base: str) -> DataFrame:
    """Groups of three or more people who keep making films together."""
    return Cr.recurring_crews(_lines(spark, base))


def stale_line_copies(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines whose text occurs on more than one line."""
    return M.stale_line_copies(_lines(spark, base))


def year_partition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per release-year partition of the stored catalogue (NULL year as its own row)."""
    return S.year_partition_counts(_catalog(spark, base))


# Report and charts -----------------------------------------------------------

def kpi_report(spark: SparkSession, base: str) -> DataFrame:
    """Build the report from the catalogue and store it."""
    path = new_run_dir(spark, "report")
    Rep.kpi_report(_catalog(spark, base)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def chart_data(spark: SparkSession, base: str) -> DataFrame:
    """Store the chart tables and return one row per table with its row count."""
    return C.chart_data(_catalog(spark, base), new_run_dir(spark, "charts"))


def refresh_all(spark: SparkSession, base: str) -> DataFrame:
    """Run the refresh and return one row per stage."""
    return Ref.refresh_all(_lines(spark, base), new_run_dir(spark, "refresh"))


def film_genre_rows(spark: SparkSession, base: str) -> DataFrame:
    """(id, position, genre) for every catalogue row and genre token."""
    return G.film_genre_rows(_catalog(spark, base))


def preview_films(spark: SparkSession, base: str) -> DataFrame:
    """The first `n` catalogue rows by id, ties by the other columns in table order."""
    return R.preview_films(_catalog(spark, base))


def highest_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Top films by revenue: rank, id, title, revenue_musd, release_year."""
    return R.highest_revenue(_catalog(spark, base))


def highest_profit(spark: SparkSession, base: str) -> DataFrame:
    """Top films by profit in dollars: rank, id, title, profit, budget_musd, revenue_musd."""
    return R.highest_profit(_catalog(spark, base))


def lowest_profit(spark: SparkSession, base: str) -> DataFrame:
    """Films with the lowest profit: rank, id, title, profit, budget_musd."""
    return R.lowest_profit(_catalog(spark, base))


def highest_roi(spark: SparkSession, base: str) -> DataFrame:
    """Top films by return among budgets of at least `min_budget` million."""
    return R.highest_roi(_catalog(spark, base))


def lowest_roi(spark: SparkSession, base: str) -> DataFrame:
    """Lowest return among budgets of at least `min_budget` million."""
    return R.lowest_roi(_catalog(spark, base))


def most_voted(spark: SparkSession, base: str) -> DataFrame:
    """Films with the most votes: rank, id, title, vote_count, vote_average."""
    return R.most_voted(_catalog(spark, base))


def highest_rated(spark: SparkSession, base: str) -> DataFrame:
    """Best-rated films with at least `min_votes` votes; more votes wins a tie."""
    return R.highest_rated(_catalog(spark, base))


def lowest_rated(spark: SparkSession, base: str) -> DataFrame:
    """Worst-rated films with at least `min_votes` votes; fewer votes wins a tie."""
    return R.lowest_rated(_catalog(spark, base))


def most_popular(spark: SparkSession, base: str) -> DataFrame:
    """Most popular films: rank, id, title, popularity, release_year."""
    return R.most_popular(_catalog(spark, base))


def search_genres_actor(spark: SparkSession, base: str) -> DataFrame:
    """Films in every genre featuring the actor, best rated first (NULL ratings last), then by id."""
    return R.search_genres_actor(_catalog(spark, base))


def search_actor_director(spark: SparkSession, base: str) -> DataFrame:
    """Films featuring the actor and directed by the director, shortest first (NULL runtimes first)."""
    return R.search_actor_director(_catalog(spark, base))


def find_films(spark: SparkSession, base: str) -> DataFrame:
    """The general search with its default criteria (none), which lists every film by id."""
    return R.find_films(_catalog(spark, base))


def text_search(spark: SparkSession, base: str, query: str = "harbor storm") -> DataFrame:
    """Index the films' titles and overviews and list those that match the words of `query`, best first."""
    path = new_run_dir(spark, "search-index")
    Se.build_index(M.dedupe_films(_catalog(spark, base)), path)
    return Se.search_index(spark, path, query)


def segment_report(spark: SparkSession, base: str) -> DataFrame:
    """Films, revenue, rating and directors by genre, decade and film type, with every subtotal."""
    return Sg.segment_report(M.dedupe_films(_catalog(spark, base)))


def general_stats(spark: SparkSession, base: str) -> DataFrame:
    """Film count and mean budget, revenue and rating; a mean with no values is 0."""
    return S.general_stats(_catalog(spark, base))


def catalog_overview(spark: SparkSession, base: str) -> DataFrame:
    """Size, year range, franchise split, mean rating and median budget and revenue."""
    return S.catalog_overview(_catalog(spark, base))


def catalog_overview_approx(spark: SparkSession, base: str) -> DataFrame:
    """Size, year range, franchise split, mean rating and median budget and revenue. Sketch-based
    (approximate) variant.
    """
    return S.catalog_overview(_catalog(spark, base), exact=False)


def movie_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Films per type, always both `Franchise` and `Standalone` (0 when none)."""
    return S.movie_type_counts(_catalog(spark, base))


def franchise_vs_standalone(spark: SparkSession, base: str) -> DataFrame:
    """Per type present: films, mean revenue, budget, popularity, rating and median return."""
    return S.franchise_vs_standalone(_catalog(spark, base))


def franchise_vs_standalone_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per type present: films, mean revenue, budget, popularity, rating and median return. Sketch-based
    (approximate) variant.
    """
    return S.franchise_vs_standalone(_catalog(spark, base), exact=False)


def franchise_vs_standalone_complete(spark: SparkSession, base: str) -> DataFrame:
    """Both types over films with known revenue, budget and rating: count and means."""
    return S.franchise_vs_standalone_complete(_catalog(spark, base))


def top_franchises(spark: SparkSession, base: str) -> DataFrame:
    """The `n` collections with the most revenue among those with at least `min_films` rows."""
    return S.top_franchises(_catalog(spark, base))


def top_directors(spark: SparkSession, base: str) -> DataFrame:
    """The `n` directors whose films earned the most (`Unknown` excluded)."""
    return S.top_directors(_catalog(spark, base))


def top_directors_with_revenue(spark: SparkSession, base: str) -> DataFrame:
    """`top_directors` over films with known revenue only, as the director chart uses."""
    return S.top_directors_with_revenue(_catalog(spark, base))


def director_revenue_in_genre(spark: SparkSession, base: str) -> DataFrame:
    """Total revenue per director (`Unknown` kept) of films whose genres contain `genre`."""
    return S.director_revenue_in_genre(_catalog(spark, base))


def yearly_trends(spark: SparkSession, base: str) -> DataFrame:
    """Per release year with known revenue and budget: mean revenue, mean budget and their difference."""
    return S.yearly_trends(_catalog(spark, base))


def genre_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token occurrences per genre, most frequent first, then by genre."""
    return G.genre_counts(_catalog(spark, base))


def genre_performance(spark: SparkSession, base: str) -> DataFrame:
    """Rating, revenue and size of the `n` most frequent genres, with a rank for each."""
    return G.genre_performance(_catalog(spark, base))


def genre_stats(spark: SparkSession, base: str) -> DataFrame:
    """Every genre's size and rounded mean rating, revenue and popularity, richest first."""
    return G.genre_stats(_catalog(spark, base))


def rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Counts of ratings in `bins` equal bins over the observed range, empty bins included."""
    return D.rating_histogram(_catalog(spark, base))


def rating_center(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean and median of the non-NULL ratings (NULLs when none)."""
    return D.rating_center(_catalog(spark, base))


def revenue_budget_points(spark: SparkSession, base: str) -> DataFrame:
    """Scatter table: budget, revenue, year and marker size (votes / 10) of rows with both amounts."""
    return D.revenue_budget_points(_catalog(spark, base))


def popularity_rating_points(spark: SparkSession, base: str) -> DataFrame:
    """Scatter table: popularity and rating of rows with both, plus revenue for colour."""
    return D.popularity_rating_points(_catalog(spark, base))


def roi_box_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Box statistics of return (0 < roi < 20) for the `n_genres` most frequent genres."""
    return D.roi_box_by_genre(_catalog(spark, base))


def roi_box_by_genre_approx(spark: SparkSession, base: str) -> DataFrame:
    """Box statistics of return (0 < roi < 20) for the `n_genres` most frequent genres. Sketch-based
    (approximate) variant.
    """
    return D.roi_box_by_genre(_catalog(spark, base), exact=False)


def roi_genre_outliers(spark: SparkSession, base: str) -> DataFrame:
    """The films drawn beyond the whiskers of the return-by-genre box plot: genre, id, title, roi."""
    return D.roi_genre_outliers(_catalog(spark, base))


def box_by_movie_type(spark: SparkSession, base: str) -> DataFrame:
    """Box statistics of revenue, budget and rating per film type, over films with all three known."""
    return D.box_by_movie_type(_catalog(spark, base))


def popularity_rating_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of popularity and rating over rows with both; NULL when undefined."""
    return D.popularity_rating_correlation(_catalog(spark, base))




def actor_director_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Actors and directors who keep working together: shared films, their total revenue and mean rating."""
    return S.actor_director_pairs(M.dedupe_films(_catalog(spark, base)))


def genre_yearly_trends(spark: SparkSession, base: str) -> DataFrame:
    """Per release year and genre token: films, mean revenue and mean rating (NULL-skipping means)."""
    return G.genre_yearly_trends(_catalog(spark, base))


def franchise_sequel_decay(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of every franchise film relative to the franchise's first, to show how sequels age."""
    return S.franchise_sequel_decay(M.dedupe_films(_catalog(spark, base)))


def collection_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Per franchise: films, first and last release year, years spanned, total revenue and revenue per year
    spanned; largest total first (NULL totals last), then by name.
    """
    return S.collection_timeline(_catalog(spark, base))


def director_genre_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per director (NULL counts as Unknown, which is left out) and genre: the films carrying that genre
    and their share of the director's films. A genre repeated within one film counts once.
    """
    return G.director_genre_mix(_catalog(spark, base))


def catalog_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogue column: rows, nulls, empty strings (text columns only, else 0) and the missing share."""
    return Qu.catalog_quality(_catalog(spark, base))


def fetch_retry_profile(spark: SparkSession, base: str) -> DataFrame:
    """How many attempts film fetches took: per endpoint, final outcome and last attempt, the number of
    (film, endpoint) pairs; the table a retry budget is tuned from.
    """
    return I.fetch_retry_profile(_responses(spark, base))


def predict_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Fit the revenue model on the catalogue and predict every film's revenue."""
    return P.predict_revenue(_catalog(spark, base))


def revenue_model_quality(spark: SparkSession, base: str) -> DataFrame:
    """Error of the revenue model on films it has not seen, by budget band, beside that of the median."""
    return P.revenue_model_quality(M.dedupe_films(_catalog(spark, base)))


# Streaming -------------------------------------------------------------------

def _stream_path(base: str, table: str) -> str:
    """A pattern for one table, which a stream reads whether the table is a file or a folder of files."""
    return f"{base.rstrip('/')}/{table}.{{parquet}}"


def stream_build_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Run the streaming cleaning job over the landed lines until caught up; return the appended rows."""
    run = new_run_dir(spark, "stream-catalog")
    lines = CS.read_line_stream(spark, _stream_path(base, "film_batches"))
    for q in CS.start_catalog_stream(lines, f"{run}/catalog", f"{run}/quarantine", f"{run}/checkpoints"):
        q.awaitTermination()
    return read_catalog(spark, f"{run}/catalog")


def stream_fetch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Run the streaming response counts until caught up; return the current counts."""
    run = new_run_dir(spark, "stream-outcomes")
    responses = FS.read_response_stream(spark, _stream_path(base, "api_responses"))
    FS.start_outcome_stream(responses, f"{run}/counts", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/counts")


def stream_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Run the streaming snapshot job until caught up; return the current snapshot table."""
    run = new_run_dir(spark, "stream-snapshot")
    lines = CS.read_line_stream(spark, _stream_path(base, "film_batches"))
    SS.start_snapshot_stream(lines, f"{run}/snapshot", f"{run}/checkpoint").awaitTermination()
    return SS.current_snapshot(spark, f"{run}/snapshot")


def stream_vote_surges(spark: SparkSession, base: str) -> DataFrame:
    """Watch the votes of the streamed film lines until caught up; return the films that are taking off."""
    run = new_run_dir(spark, "stream-votes")
    lines = CS.read_line_stream(spark, _stream_path(base, "film_batches"))
    VS.watch_votes(lines, f"{run}/votes", f"{run}/checkpoint").awaitTermination()
    return VS.current_surges(spark, f"{run}/votes")
