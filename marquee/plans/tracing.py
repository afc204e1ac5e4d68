"""How far every requested film got on its way into the stored catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ingest import FETCH_OUTCOMES_SQL, LAND_FILMS_SQL, fetch_outcomes, land_films, requested_ids
from marquee.plans.cleaning import BUILD_CATALOG_SQL, CATALOG_REJECTS_SQL, PARSED_LINES_SQL, drop_reason
from marquee.plans.merge import LANDING_ORDER
from marquee.sources.landing import parse_film_lines


def trace_requests(requests: DataFrame, resp: DataFrame, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per requested film: movie_id, the furthest `stage` it reached and the `reason` that stopped it.

    Stages, from the furthest: `stored` in the catalogue, `cleaned` (a landed line
    is accepted), `landed` (lines exist, with the newest one's reason for being dropped),
    `fetched` (a usable details body) and `requested`, with `unfetched`, `unreadable` or the
    outcome of its details.  Films that only wait for the next stage have no reason.
    """
    dropped = drop_reason()
    landed = (parse_film_lines(lines, keep=LANDING_ORDER).filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(dropped.isNull()).alias("cleaned"), F.max_by(dropped, F.when(dropped.isNotNull(), F.struct(*LANDING_ORDER))).alias("dropped")))
    fetched = land_films(requests, resp).select("movie_id", F.lit(True).alias("fetched"))
    outcomes = fetch_outcomes(resp.filter(F.col("endpoint") == "details")).select("movie_id", "outcome")
    kept = stored.select(F.col("id").alias("movie_id")).distinct().withColumn("stored", F.lit(True))
    films = (requested_ids(requests).join(kept, "movie_id", "left").join(landed.withColumnRenamed("id", "movie_id"), "movie_id", "left")
             .join(fetched, "movie_id", "left").join(outcomes, "movie_id", "left"))
    unanswered = F.when(F.col("outcome") == "ok", "unreadable").otherwise(F.coalesce("outcome", F.lit("unfetched")))

    def furthest(landed_value: Column, requested_value: Column, waiting: dict[str, Column]) -> Column:
        return (F.when(F.col("stored"), waiting["stored"]).when(F.col("cleaned"), waiting["cleaned"]).when(F.col("dropped").isNotNull(), landed_value)
                .when(F.col("fetched"), waiting["fetched"]).otherwise(requested_value))

    names = {s: F.lit(s) for s in ("stored", "cleaned", "fetched")}
    return films.select("movie_id", furthest(F.lit("landed"), F.lit("requested"), names).alias("stage"),
                        furthest(F.col("dropped"), unanswered, dict.fromkeys(names, F.lit(None))).alias("reason"))


# DuckDB statement of the trace, over views of all four input tables.
TRACE_REQUESTS_SQL = f"""
WITH asked AS (SELECT DISTINCT movie_id FROM fetch_requests),
rejected AS (SELECT p.id, arg_max(r.reason, (p.landed_at, p.line_id)) AS reason
             FROM ({CATALOG_REJECTS_SQL}) r JOIN ({PARSED_LINES_SQL}) p USING (line_id) WHERE p.id IS NOT NULL GROUP BY p.id),
details AS (SELECT movie_id, outcome FROM ({FETCH_OUTCOMES_SQL}) WHERE endpoint = 'details'),
staged AS (
  SELECT movie_id, rejected.reason AS dropped, outcome,
         CASE WHEN movie_id IN (SELECT id FROM film_catalog) THEN 'stored'
              WHEN movie_id IN (SELECT id FROM ({BUILD_CATALOG_SQL})) THEN 'cleaned'
              WHEN rejected.id IS NOT NULL THEN 'landed'
              WHEN movie_id IN (SELECT movie_id FROM ({LAND_FILMS_SQL})) THEN 'fetched' ELSE 'requested' END AS stage
  FROM asked LEFT JOIN rejected ON movie_id = rejected.id LEFT JOIN details USING (movie_id))
SELECT movie_id, stage, CASE WHEN stage = 'landed' THEN dropped WHEN stage = 'requested' AND outcome = 'ok' THEN 'unreadable'
                             WHEN stage = 'requested' THEN coalesce(outcome, 'unfetched') END AS reason
FROM staged
"""
