"""The fetch job as tables.

The fetch log is a table of landed API responses (one row per response, with
the requested film id, endpoint, attempt number, HTTP status and body).  These
operators classify responses, pick the usable body per film and endpoint,
merge details and credits into one film document, and list what a restarted
run still has to fetch.

Choosing "the latest response" is an aggregation with `max_by` over
(attempt, fetched_at, response_id), pre-aggregated map-side, so a film
requested over and over never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.landing import is_json_object, merge_document

OUTCOMES = ("ok", "not_found", "retry", "exhausted", "error")


def classify(status: Column | None = None, attempt: Column | None = None, max_retries: int = 5) -> Column:
    """200 is `ok`; 404 `not_found`; 429 `retry` up to attempt `max_retries`, then `exhausted`;
    any other status, or none (a transport failure), is `error`."""
    status = F.col("status") if status is None else status
    attempt = F.col("attempt") if attempt is None else attempt
    return (F.when(status == 200, F.lit("ok"))
            .when(status == 404, F.lit("not_found"))
            .when((status == 429) & (attempt <= F.lit(max_retries)), F.lit("retry"))
            .when(status == 429, F.lit("exhausted"))
            .otherwise(F.lit("error")))


def classify_responses(resp: DataFrame, max_retries: int = 5) -> DataFrame:
    """Add the `outcome` class of each response."""
    return resp.withColumn("outcome", classify(max_retries=max_retries))


def _latest() -> Column:
    return F.struct(F.col("attempt"), F.col("fetched_at"), F.col("response_id"))


def distinct_responses(resp: DataFrame) -> DataFrame:
    """One row per response id (rows that share a response id are copies).

    The shuffle is keyed on the response id, which spreads evenly even when
    one film dominates the log.
    """
    return resp.dropDuplicates(["response_id"])


def fetch_outcomes(resp: DataFrame, max_retries: int = 5) -> DataFrame:
    """Final outcome per (movie_id, endpoint): `ok` if any response is ok, else the class
    of the latest attempt; with the number of distinct responses and the last attempt."""
    classed = classify_responses(distinct_responses(resp), max_retries)
    agg = classed.groupBy("movie_id", "endpoint").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max("attempt").cast("int").alias("last_attempt"),
        F.max((F.col("outcome") == "ok").cast("int")).alias("_any_ok"),
        F.max_by(F.col("outcome"), _latest()).alias("_last"))
    outcome = F.when(F.col("_any_ok") == 1, F.lit("ok")).otherwise(F.col("_last"))
    return agg.select("movie_id", "endpoint", "responses", "last_attempt", outcome.alias("outcome"))


def requested_ids(requests: DataFrame) -> DataFrame:
    """Distinct requested film ids; repeated requests count once."""
    return requests.select("movie_id").distinct()


def chosen_bodies(resp: DataFrame) -> DataFrame:
    """Per film: the body of the chosen ok details and credits responses (highest attempt,
    then latest fetch, then highest response id), in one aggregation over both endpoints."""
    ok = resp.filter(F.col("status") == 200)

    def pick(endpoint: str) -> Column:
        here = F.col("endpoint") == F.lit(endpoint)
        return F.max_by(F.when(here, F.col("body")), F.when(here, _latest()))

    return ok.groupBy("movie_id").agg(pick("details").alias("details"), pick("credits").alias("credits"))


def land_films(requests: DataFrame, resp: DataFrame) -> DataFrame:
    """One row per requested film whose chosen details body is a JSON object:
    movie_id, details (verbatim) and credits (verbatim when a JSON object, else NULL)."""
    bodies = chosen_bodies(resp).join(requested_ids(requests), "movie_id", "left_semi")
    return bodies.filter(is_json_object(F.col("details"))).select(
        "movie_id", "details",
        F.when(is_json_object(F.col("credits")), F.col("credits")).alias("credits"))


def landed_documents(landed: DataFrame) -> DataFrame:
    """The merged film document of each landed film: details with credits under key `credits`."""
    return landed.select("movie_id", merge_document(F.col("details"), F.col("credits")).alias("document"))


def resume_ingestion(requests: DataFrame, resp: DataFrame, max_retries: int = 5) -> DataFrame:
    """Requested films that still need a details fetch, with the reason.

    A film is settled once a details response for it is ok or not_found.
    Otherwise the reason is `unfetched` (no details response at all) or the
    class of its latest details response.
    """
    details = classify_responses(resp.filter(F.col("endpoint") == "details"), max_retries)
    per_film = details.groupBy("movie_id").agg(
        F.max(F.col("outcome").isin("ok", "not_found").cast("int")).alias("_settled"),
        F.max_by(F.col("outcome"), _latest()).alias("_last"))
    pending = requested_ids(requests).join(per_film, "movie_id", "left")
    return (pending.filter(F.coalesce(F.col("_settled"), F.lit(0)) == 0)
            .select("movie_id", F.coalesce(F.col("_last"), F.lit("unfetched")).alias("reason")))


def ingestion_summary(requests: DataFrame, resp: DataFrame) -> DataFrame:
    """One row: requests, unique_ids, duplicate_requests and landed (films with a usable details body)."""
    return landing_counts(requests, land_films(requests, resp))


def landing_counts(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """The counts of one run, from its requests and the films it landed."""
    req = requests.agg(F.count(F.lit(1)).alias("requests"),
                       F.count_distinct("movie_id").alias("unique_ids"))
    films = landed.agg(F.count(F.lit(1)).alias("landed"))
    both = (req.withColumn("_one", F.lit(1))
            .join(F.broadcast(films.withColumn("_one", F.lit(1))), "_one").drop("_one"))
    return both.select("requests", "unique_ids",
                       (F.col("requests") - F.col("unique_ids")).alias("duplicate_requests"), "landed")


def approx_unique_films(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per request list: exact request count and a HyperLogLog++ estimate of distinct film ids."""
    return requests.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("unique_ids_estimate"))


# DuckDB statements of the fetch-log queries, over views `fetch_requests` and `api_responses`.
_CLASS_SQL = """CASE WHEN status = 200 THEN 'ok' WHEN status = 404 THEN 'not_found'
  WHEN status = 429 AND attempt <= 5 THEN 'retry' WHEN status = 429 THEN 'exhausted' ELSE 'error' END"""

FETCH_OUTCOMES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (response_id) *, {_CLASS_SQL} AS outcome FROM api_responses)
SELECT movie_id, endpoint, count(*) AS responses, CAST(max(attempt) AS INTEGER) AS last_attempt,
       CASE WHEN bool_or(outcome = 'ok') THEN 'ok'
            ELSE arg_max(outcome, (attempt, fetched_at, response_id)) END AS outcome
FROM d GROUP BY movie_id, endpoint
"""

LANDED_SQL = """
WITH ok AS (SELECT * FROM api_responses WHERE status = 200),
det AS (SELECT movie_id, arg_max(body, (attempt, fetched_at, response_id)) AS body FROM ok
        WHERE endpoint = 'details' GROUP BY movie_id),
cre AS (SELECT movie_id, arg_max(body, (attempt, fetched_at, response_id)) AS body FROM ok
        WHERE endpoint = 'credits' GROUP BY movie_id),
landed AS (
  SELECT det.movie_id, det.body AS details,
         CASE WHEN json_valid(cre.body) AND json_type(cre.body) = 'OBJECT' THEN cre.body END AS credits
  FROM det LEFT JOIN cre ON det.movie_id = cre.movie_id
  WHERE det.movie_id IN (SELECT movie_id FROM fetch_requests)
    AND json_valid(det.body) AND json_type(det.body) = 'OBJECT')
"""

LAND_FILMS_SQL = LANDED_SQL + "SELECT movie_id, details, credits FROM landed"

INGESTION_SUMMARY_SQL = LANDED_SQL + """
SELECT (SELECT count(*) FROM fetch_requests) AS requests,
       (SELECT count(DISTINCT movie_id) FROM fetch_requests) AS unique_ids,
       (SELECT count(*) - count(DISTINCT movie_id) FROM fetch_requests) AS duplicate_requests,
       (SELECT count(*) FROM landed) AS landed
"""

RESUME_INGESTION_SQL = f"""
WITH req AS (SELECT DISTINCT movie_id FROM fetch_requests),
d AS (SELECT movie_id, bool_or({_CLASS_SQL} IN ('ok', 'not_found')) AS settled,
             arg_max({_CLASS_SQL}, (attempt, fetched_at, response_id)) AS last
      FROM api_responses WHERE endpoint = 'details' GROUP BY movie_id)
SELECT req.movie_id, coalesce(d.last, 'unfetched') AS reason
FROM req LEFT JOIN d ON req.movie_id = d.movie_id WHERE NOT coalesce(d.settled, false)
"""


def fetch_retry_profile(resp: DataFrame, max_retries: int = 5) -> DataFrame:
    """How many attempts film fetches took: per endpoint, final outcome and last attempt, the number
    of (film, endpoint) pairs; the table a retry budget is tuned from."""
    outcomes = fetch_outcomes(resp, max_retries)
    return (outcomes.groupBy("endpoint", "outcome", "last_attempt").agg(F.count(F.lit(1)).alias("films"))
            .orderBy("endpoint", "outcome", "last_attempt"))


FETCH_RETRY_PROFILE_SQL = f"""
SELECT endpoint, outcome, last_attempt, count(*) AS films FROM ({FETCH_OUTCOMES_SQL})
GROUP BY endpoint, outcome, last_attempt ORDER BY endpoint, outcome, last_attempt
"""
