"""Periods in which the film API kept failing or throttling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ingest import _CLASS_SQL, classify_responses, distinct_responses
from marquee.operators.timeline import as_of, beside

ANSWERS = ("ok", "not_found")


def fetch_outages(resp: DataFrame, gap: int = 32, max_retries: int = 5) -> DataFrame:
    """One row per outage: started_at, ended_at, failures, films and answers.

    A failure at most `gap` seconds after the one before, of any film and
    endpoint, belongs to the same outage; 32 seconds are the longest wait between two tries.
    `answers` counts the responses that were no failure from the first to the last one: 0 tells a full outage from throttling.
    Responses without a time are left out.

    Time itself is the only key, so the log is handled hour by hour, with one
    row per hour to carry over where the last failure and outage began.
    """
    seen = (classify_responses(distinct_responses(resp), max_retries).filter(F.col("fetched_at").isNotNull())
            .select("fetched_at", "movie_id", F.col("outcome").isin(*ANSWERS).alias("answer")))
    moments = seen.filter(~F.col("answer")).select("fetched_at").distinct()
    wait = F.col("fetched_at") - F.col("previous")
    starts = (beside(moments, "fetched_at", "previous", later=False, keys=(), at="fetched_at", period="hour")
              .filter(F.col("previous").isNull() | (wait > F.make_dt_interval(secs=F.lit(gap)))).select(F.col("fetched_at").alias("started_at")))
    placed = as_of(seen, "fetched_at", starts, "started_at", keys=(), period="hour").filter(F.col("started_at").isNotNull())
    outages = placed.filter(~F.col("answer")).groupBy("started_at").agg(
        F.max("fetched_at").alias("ended_at"), F.count(F.lit(1)).alias("failures"), F.count_distinct("movie_id").alias("films"))
    answers = (placed.filter("answer").join(outages.select("started_at", "ended_at"), "started_at")
               .filter(F.col("fetched_at") <= F.col("ended_at")).groupBy("started_at").agg(F.count(F.lit(1)).alias("answers")))
    return (outages.join(answers, "started_at", "left")
            .select("started_at", "ended_at", "failures", "films", F.coalesce("answers", F.lit(0)).alias("answers")))


# DuckDB statement of the outages, over a view `api_responses`.
FETCH_OUTAGES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (response_id) fetched_at, movie_id, {_CLASS_SQL} IN ('ok', 'not_found') AS answer FROM api_responses),
f AS (SELECT *, fetched_at - lag(fetched_at) OVER (ORDER BY fetched_at) <= INTERVAL 32 SECONDS AS goes_on FROM d WHERE NOT answer),
g AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (ORDER BY fetched_at ROWS UNBOUNDED PRECEDING) AS outage FROM f),
o AS (SELECT min(fetched_at) AS s, max(fetched_at) AS e, count(*) AS failures, count(DISTINCT movie_id) AS films FROM g GROUP BY outage)
SELECT s AT TIME ZONE 'UTC' AS started_at, e AT TIME ZONE 'UTC' AS ended_at, failures, films,
       (SELECT count(*) FROM d WHERE answer AND fetched_at BETWEEN s AND e) AS answers
FROM o
"""
