"""Everyone credited in the landed films, told apart by person id.

Cleaning reduces credits to names, so people who share a name become one; here
they stay apart, and a person who is credited under several names stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.cleaning import NEWEST_LINES_SQL, clean_films
from marquee.plans.merge import LANDING_ORDER
from marquee.sources.landing import parse_film_lines


_ENTRY = "id bigint, name string, job string"


def _entries(role: str) -> Column:
    """The `role` (cast or crew) entries of a film's credits, reduced to what the people table needs."""
    def entry(e: Column) -> Column:
        directed = F.coalesce(e["job"] == "Director", F.lit(False)) if role == "crew" else F.lit(False)
        return F.struct(e["id"].alias("person_id"), e["name"].alias("name"),
                        F.lit(role == "cast").alias("acted"), directed.alias("directed"))

    # One entry that is no object makes the parser give up the whole list; the others are then read one by one.
    texts = F.from_json(F.get_json_object("line", f"$.credits.{role}"), "array<string>")
    return F.coalesce(F.transform(F.col("credits")[role], entry),
                      F.transform(F.transform(texts, lambda t: F.from_json(t, _ENTRY)), entry))


def film_credits(lines: DataFrame) -> DataFrame:
    """One row per film and person credited on it: id, person_id, year, acted, directed and the names given.

    Only the newest accepted line of each film counts, and entries without an
    integer id, or that are no object, are left out."""
    credited = F.flatten(F.array_compact(F.array(_entries("cast"), _entries("crew")))).alias("people")
    films = clean_films(parse_film_lines(lines, keep=(*LANDING_ORDER, "line")), keep=(*LANDING_ORDER, "credits", "line"))
    newest = (films.select("id", *LANDING_ORDER, "release_year", credited)
              .groupBy("id").agg(F.max_by(F.struct("release_year", "people"), F.struct(*LANDING_ORDER)).alias("film")))
    # The films are already grouped by id, so this grouping needs no shuffle.
    return (newest.select("id", "film.release_year", F.inline("film.people")).filter(F.col("person_id").isNotNull())
            .groupBy("id", "person_id")
            .agg(F.max("release_year").alias("year"), F.max("acted").alias("acted"),
                 F.max("directed").alias("directed"), F.collect_list("name").alias("names")))


def build_people(lines: DataFrame) -> DataFrame:
    """One row per credited person: name, films, films acted in, films directed, first and last release year.

    The name is the one on most of the person's entries (ties: the first in
    order), NULL when no entry has one.  Several entries in one film count it once."""
    return credited_people(film_credits(lines))


def credited_people(credits: DataFrame) -> DataFrame:
    """The people table of `build_people` from the rows of `film_credits`.

    A person may be in a large share of all films, so the entries are counted per
    name before they are gathered per person.
    """
    # A film's first name carries the film itself; the others count as names alone.
    once = F.coalesce(F.col("pos"), F.lit(0)) == 0
    per_name = (credits.select("person_id", "year", "acted", "directed", F.posexplode_outer("names").alias("pos", "name"))
                .groupBy("person_id", "name")
                .agg(F.count("name").alias("entries"), F.count_if(once).alias("films"),
                     F.count_if(once & F.col("acted")).alias("films_acted"),
                     F.count_if(once & F.col("directed")).alias("films_directed"),
                     F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    commonest = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("entries"), F.col("name").alias("name"))))
    return (per_name.groupBy("person_id")
            .agg(commonest["name"].alias("name"),
                 *[F.sum(c).alias(c) for c in ("films", "films_acted", "films_directed")],
                 F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")))


# DuckDB statement of the people table, over a view `film_batches`.
def _role_sql(role: str) -> str:
    return (f"SELECT id, release_year, '{role}' AS role, unnest(CASE WHEN json_type(line, '$.credits.{role}') = 'ARRAY' "
            f"THEN CAST(json_extract(line, '$.credits.{role}') AS JSON[]) END) AS e FROM newest")


PEOPLE_SQL = f"""
WITH newest AS ({NEWEST_LINES_SQL}),
entries AS ({_role_sql('cast')} UNION ALL {_role_sql('crew')}),
credited AS (
  SELECT id, release_year, role, e ->> '$.job' AS job, CAST(e ->> '$.id' AS BIGINT) AS person_id, e ->> '$.name' AS name
  FROM entries WHERE json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')),
names AS (
  SELECT person_id, name FROM credited WHERE name IS NOT NULL GROUP BY person_id, name
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, name) = 1)
SELECT person_id, any_value(names.name) AS name, count(DISTINCT id) AS films,
       count(DISTINCT id) FILTER (WHERE role = 'cast') AS films_acted,
       count(DISTINCT id) FILTER (WHERE role = 'crew' AND job = 'Director') AS films_directed,
       min(release_year) AS first_year, max(release_year) AS last_year
FROM credited LEFT JOIN names USING (person_id) GROUP BY person_id
"""
