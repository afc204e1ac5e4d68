"""The cleaning job: landed film documents to the flat catalogue.

Cleaning is a chain of narrow operators (filter and project) over the parsed
documents, so it runs without a shuffle; only the optional de-duplication
groups by film id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as X
from marquee.operators.ingest import LANDED_SQL
from marquee.operators.maintenance import dedupe_films, min_populated
from marquee.schemas import CATALOG_COLUMNS, UNUSED_RAW_FIELDS
from marquee.sources.landing import is_json_object, parse_film_lines

REQUIRED_FIELDS = ("release_date", "id", "title")


def released_only(raw: DataFrame, status: str = "Released") -> DataFrame:
    """Keep documents whose status equals `status` exactly; NULL status is dropped."""
    return raw.filter(F.col("status") == F.lit(status))


def require_fields(raw: DataFrame, cols: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop documents missing any of `cols`; empty strings pass."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return raw.filter(cond)


def drop_unused(raw: DataFrame, cols: Sequence[str] = UNUSED_RAW_FIELDS) -> DataFrame:
    """Remove raw fields the catalogue never uses."""
    return raw.drop(*cols)


def catalog_columns(keep: Sequence[str] = ()) -> list:
    """The 25 catalogue columns derived from raw document fields, in stored order."""
    return [
        *[F.col(k) for k in keep],
        F.col("id"),
        F.col("title"),
        F.col("tagline"),
        F.col("release_date"),
        X.join_names("genres").alias("genres"),
        X.collection_name("belongs_to_collection").alias("belongs_to_collection"),
        F.col("original_language"),
        X.to_millions(X.zero_to_null("budget")).alias("budget_musd"),
        X.to_millions(X.zero_to_null("revenue")).alias("revenue_musd"),
        X.join_names("production_companies").alias("production_companies"),
        X.join_names("production_countries").alias("production_countries"),
        F.col("vote_count"),
        F.col("vote_average"),
        F.col("popularity"),
        F.col("runtime"),
        F.col("overview"),
        X.join_names("spoken_languages").alias("spoken_languages"),
        F.col("poster_path"),
        X.cast_names("credits").alias("cast"),
        X.credit_size(F.col("credits").getField("cast")).alias("cast_size"),
        X.first_director(F.col("credits").getField("crew")).alias("director"),
        X.credit_size(F.col("credits").getField("crew")).alias("crew_size"),
        X.profit("revenue", "budget").alias("profit"),
        X.roi("revenue", "budget").alias("roi"),
        X.release_year("release_date").alias("release_year"),
    ]


def clean_films(raw: DataFrame, *, status: str = "Released", dedupe: bool = False,
                min_fields: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Raw film documents to catalogue rows.

    Keeps released films with an id, title and release date; derives the
    money, credit, director and year columns.  `dedupe` keeps one row per
    film id and `min_fields` keeps rows with at least that many populated
    columns besides `id`; both are off by default.  `keep` carries extra
    input columns (such as `landed_at`) in front of the catalogue columns.
    """
    kept = require_fields(released_only(drop_unused(raw), status))
    flat = kept.select(*catalog_columns(keep))
    if min_fields is not None:
        flat = min_populated(flat, min_fields)
    if dedupe:
        flat = dedupe_films(flat)
    return flat


def build_catalog(lines: DataFrame, *, dedupe: bool = False, min_fields: int | None = None) -> DataFrame:
    """The cleaning job over a table of landed lines (`line` column), one catalogue row per kept line."""
    return clean_films(parse_film_lines(lines), dedupe=dedupe, min_fields=min_fields).select(*CATALOG_COLUMNS)


REJECT_REASONS = ("malformed", "not_released", "missing_id", "missing_title", "missing_date")


def drop_reason(status: str = "Released") -> Column:
    """Why cleaning drops a parsed document: the first reason that applies, NULL when it is kept."""
    return (F.when(F.col("status").isNull() | (F.col("status") != F.lit(status)), F.lit("not_released"))
            .when(F.col("id").isNull(), F.lit("missing_id"))
            .when(F.col("title").isNull(), F.lit("missing_title"))
            .when(F.col("release_date").isNull(), F.lit("missing_date")))


def reject_lines(lines: DataFrame, status: str = "Released") -> DataFrame:
    """Every non-blank landed line the cleaning job drops, with the first reason that applies.

    Reasons, in order: `malformed` (not one JSON object), `not_released`,
    `missing_id`, `missing_title`, `missing_date`.  The line text is kept for
    quarantine.
    """
    keep = ("line_id", "batch_file", "line_no", "line")
    parsed = parse_film_lines(lines.filter(~F.col("line").rlike(r"^\s*$")), keep=keep)
    reason = F.when(~is_json_object(F.col("line")), F.lit("malformed")).otherwise(drop_reason(status))
    return (parsed.select("line_id", "batch_file", "line_no", reason.alias("reason"), "line")
            .filter(F.col("reason").isNotNull()))


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines as (line_id, batch_file, line_no, reason)."""
    return reject_lines(lines).select("line_id", "batch_file", "line_no", "reason")


def write_rejects(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Quarantine rejected lines, text and reason, as Parquet."""
    reject_lines(lines).write.mode(mode).parquet(path)


# DuckDB statements of the cleaning job and its reject table, over a view `film_batches`.
def _s(path: str) -> str:
    return f"CASE WHEN json_type(line, '{path}') = 'VARCHAR' THEN json_extract_string(line, '{path}') END"


def _i(path: str, sql_type: str = "BIGINT") -> str:
    return (f"CASE WHEN json_type(line, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(line, '{path}') AS {sql_type}) END")


def _d(path: str) -> str:
    return (f"CASE WHEN json_type(line, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(line, '{path}') AS DOUBLE) END")


def _names(path: str) -> str:
    return (f"CASE WHEN json_type(line, '{path}') = 'ARRAY' THEN array_to_string(list_filter("
            f"list_transform(CAST(json_extract(line, '{path}') AS JSON[]), lambda e: "
            f"CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END), "
            f"lambda v: v IS NOT NULL), '|') ELSE '' END")


PARSED_LINES_SQL = f"""
SELECT line_id, batch_file, line_no, landed_at, line,
       {_i('$.id')} AS id, {_s('$.title')} AS title, {_s('$.tagline')} AS tagline,
       {_s('$.release_date')} AS release_date, {_s('$.status')} AS status,
       {_names('$.genres')} AS genres,
       CASE WHEN json_type(line, '$.belongs_to_collection') = 'OBJECT'
            THEN {_s('$.belongs_to_collection.name')} END AS belongs_to_collection,
       {_s('$.original_language')} AS original_language,
       nullif({_i('$.budget')}, 0) AS budget, nullif({_i('$.revenue')}, 0) AS revenue,
       {_names('$.production_companies')} AS production_companies,
       {_names('$.production_countries')} AS production_countries,
       {_i('$.vote_count')} AS vote_count, {_d('$.vote_average')} AS vote_average,
       {_d('$.popularity')} AS popularity, {_i('$.runtime', 'INTEGER')} AS runtime,
       {_s('$.overview')} AS overview, {_names('$.spoken_languages')} AS spoken_languages,
       {_s('$.poster_path')} AS poster_path,
       CASE WHEN json_type(line, '$.credits') = 'OBJECT' THEN {_names('$.credits.cast')} ELSE '' END AS "cast",
       CASE WHEN json_type(line, '$.credits.cast') = 'ARRAY'
            THEN CAST(json_array_length(line, '$.credits.cast') AS INTEGER) END AS cast_size,
       coalesce(CASE WHEN json_type(line, '$.credits.crew') = 'ARRAY' THEN list_filter(
                  CAST(json_extract(line, '$.credits.crew') AS JSON[]),
                  lambda e: json_type(e, '$.job') = 'VARCHAR' AND json_extract_string(e, '$.job') = 'Director')[1]
                END ->> '$.name', 'Unknown') AS director,
       CASE WHEN json_type(line, '$.credits.crew') = 'ARRAY'
            THEN CAST(json_array_length(line, '$.credits.crew') AS INTEGER) END AS crew_size
FROM film_batches
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""

_DATE_PARTS = r"regexp_extract(release_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', ['y', 'm', 'd'])"

_CATALOG_SELECT = """id, title, tagline, release_date, genres, belongs_to_collection, original_language,
       budget / 1e6 AS budget_musd, revenue / 1e6 AS revenue_musd, production_companies, production_countries,
       vote_count, vote_average, popularity, runtime, overview, spoken_languages, poster_path, "cast", cast_size,
       director, crew_size, revenue - budget AS profit,
       CASE WHEN budget > 0 THEN revenue / budget END AS roi,
       CASE WHEN yy >= 1 AND mm BETWEEN 1 AND 12 AND dd >= 1
             AND dd <= day(last_day(make_date(yy, least(greatest(mm, 1), 12), 1))) THEN yy END AS release_year"""

BUILT_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
k AS (SELECT *, {_DATE_PARTS} AS dp FROM p
      WHERE status = 'Released' AND id IS NOT NULL AND title IS NOT NULL AND release_date IS NOT NULL),
y AS (SELECT *, TRY_CAST(dp.y AS INTEGER) AS yy, TRY_CAST(dp.m AS INTEGER) AS mm,
             TRY_CAST(dp.d AS INTEGER) AS dd FROM k)
SELECT {_CATALOG_SELECT}, line_id, landed_at FROM y
"""

_CATALOG_COLUMNS_SQL = ('id, title, tagline, release_date, genres, belongs_to_collection, original_language, '
                        'budget_musd, revenue_musd, production_companies, production_countries, vote_count, '
                        'vote_average, popularity, runtime, overview, spoken_languages, poster_path, "cast", '
                        'cast_size, director, crew_size, profit, roi, release_year')

BUILD_CATALOG_SQL = f"SELECT {_CATALOG_COLUMNS_SQL} FROM ({BUILT_SQL})"

LATEST_SNAPSHOT_SQL = f"""
SELECT {_CATALOG_COLUMNS_SQL}, landed_at AT TIME ZONE 'UTC' AS landed_at FROM ({BUILT_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1
"""

NEWEST_LINES_SQL = f"""
SELECT b.id, b.release_year, l.line FROM ({BUILT_SQL}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1) b
JOIN film_batches l USING (line_id)
"""

UPSERT_CATALOG_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL})
SELECT {_CATALOG_COLUMNS_SQL} FROM film_catalog WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT {_CATALOG_COLUMNS_SQL} FROM latest
"""

CATALOG_REJECTS_SQL = f"""
WITH l AS (SELECT * FROM film_batches WHERE NOT regexp_full_match(line, '\\s*')),
p AS ({PARSED_LINES_SQL.replace('FROM film_batches', 'FROM l')})
SELECT l.line_id, l.batch_file, l.line_no,
       CASE WHEN p.line_id IS NULL THEN 'malformed'
            WHEN p.status IS NULL OR p.status <> 'Released' THEN 'not_released'
            WHEN p.id IS NULL THEN 'missing_id'
            WHEN p.title IS NULL THEN 'missing_title'
            WHEN p.release_date IS NULL THEN 'missing_date' END AS reason
FROM l LEFT JOIN p ON l.line_id = p.line_id
WHERE p.line_id IS NULL OR p.status IS NULL OR p.status <> 'Released' OR p.id IS NULL OR p.title IS NULL
   OR p.release_date IS NULL
"""


def _from_responses_sql() -> str:
    docs = ("SELECT movie_id AS line_id, CAST(NULL AS VARCHAR) AS batch_file, CAST(NULL AS INTEGER) AS line_no, "
            "CAST(NULL AS TIMESTAMPTZ) AS landed_at, CASE WHEN credits IS NULL THEN details "
            "ELSE CAST(json_merge_patch(details, json_object('credits', json(credits))) AS VARCHAR) END AS line "
            "FROM landed")
    built = BUILT_SQL.replace("FROM film_batches", "FROM docs")
    return f"{LANDED_SQL}, docs AS ({docs}) SELECT {_CATALOG_COLUMNS_SQL} FROM ({built})"


CATALOG_FROM_RESPONSES_SQL = _from_responses_sql()
