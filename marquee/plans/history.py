"""Every landed version of a film with the period in which it held, and what held at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.maintenance import latest_per_id
from marquee.operators.timeline import as_of, beside
from marquee.plans.cleaning import BUILT_SQL
from marquee.plans.merge import dated_films
from marquee.schemas import CATALOG_COLUMNS
from marquee.session import new_run_dir


def film_history(lines: DataFrame) -> DataFrame:
    """One row per version: the catalogue columns, valid_from and valid_to (NULL for the newest).

    A film's accepted lines are ordered by landing time; of lines that landed at
    the same time the highest line id counts.  A line that repeats all columns of
    the one before it continues that version, and any other line starts a new
    one.  The cleaned lines are stored first, so each is parsed once.
    """
    cleaned = new_run_dir(lines.sparkSession, "film-versions")
    latest_per_id(dated_films(lines).withColumn("_key", F.struct("id", "landed_at")), key="_key").write.parquet(cleaned)
    content = F.sha2(F.to_json(F.struct(*CATALOG_COLUMNS)), 256)
    rows = (lines.sparkSession.read.parquet(cleaned)
            .withColumn("_content", content))
    starts = beside(rows, "_content", "_before", later=False).filter(~F.col("_content").eqNullSafe(F.col("_before")))
    return beside(starts, "landed_at", "valid_to", later=True).select(
        *CATALOG_COLUMNS, F.col("landed_at").alias("valid_from"), "valid_to")


REQUEST_VALUES = ("valid_from", "title", "vote_count", "vote_average", "popularity")


def films_at_request(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Every fetch request with the film's values as they stood when it was made.

    Tells first fetches (all values NULL) from refreshes, and how old the data
    was.  `history` has the rows of `film_history`, whose periods follow one
    another without a gap, so the version that held is the last to begin.
    """
    versions = history.select(F.col("id").alias("movie_id"), *REQUEST_VALUES)
    return as_of(requests.select("movie_id", "list_name", "requested_at"), "requested_at",
                 versions, "valid_from", keys=("movie_id",))


# DuckDB statement of the values at request time, over views `film_batches` and `fetch_requests`.
FILMS_AT_REQUEST_SQL = f"""
WITH landed AS (SELECT * FROM ({BUILT_SQL}) QUALIFY row_number() OVER (PARTITION BY id, landed_at ORDER BY line_id DESC) = 1),
content AS (SELECT id, landed_at, title, vote_count, vote_average, popularity,
                   row({", ".join(f'"{c}"' for c in CATALOG_COLUMNS)}) AS c FROM landed),
versions AS (SELECT * FROM content QUALIFY c IS DISTINCT FROM lag(c) OVER (PARTITION BY id ORDER BY landed_at))
SELECT r.movie_id, r.list_name, r.requested_at AT TIME ZONE 'UTC' AS requested_at, v.landed_at AT TIME ZONE 'UTC' AS valid_from,
       v.title, v.vote_count, v.vote_average, v.popularity
FROM fetch_requests r ASOF LEFT JOIN versions v ON r.movie_id = v.id AND r.requested_at >= v.landed_at
"""
