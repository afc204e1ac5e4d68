"""Rankings and searches over the catalogue.

Every ranking is a preset of `top_k`: rows whose leading sort key is NULL are
dropped, the rows are ordered by the ranking keys, and ties are broken by `id`
and then the other returned columns (ascending, NULLs first) so the answer
never depends on how the table is partitioned.  Repeated ids and repeated rows
are separate rows.  `extra` names further catalogue columns to return.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import roi_pct
from marquee.functions.text import contains_all
from marquee.operators.filters import at_least
from marquee.operators.ordering import tie_break, top_k
from marquee.schemas import CATALOG_COLUMNS

# Default search terms of the report's two searches.
DEFAULT_SEARCH_GENRES = ("Science Fiction", "Action")
DEFAULT_SEARCH_ACTOR = "Mara Quillfeather"
DEFAULT_SEARCH_DIRECTOR = "Oskar Dellavine"


def _ranked(m: DataFrame, key: str, descending: bool, k: int, columns: Sequence[str],
            secondary: Sequence = ()) -> DataFrame:
    lead = F.col(key).desc() if descending else F.col(key).asc()
    order = [lead, *secondary, *tie_break(columns, skip=[key])]
    return top_k(m.filter(F.col(key).isNotNull()), order, k, columns)


def highest_revenue(m: DataFrame, k: int = 5, extra: Sequence[str] = ()) -> DataFrame:
    """Top films by revenue: rank, id, title, revenue_musd, release_year."""
    return _ranked(m, "revenue_musd", True, k, ["id", "title", "revenue_musd", "release_year", *extra])


def highest_profit(m: DataFrame, k: int = 5, extra: Sequence[str] = ()) -> DataFrame:
    """Top films by profit in dollars: rank, id, title, profit, budget_musd, revenue_musd."""
    return _ranked(m, "profit", True, k, ["id", "title", "profit", "budget_musd", "revenue_musd", *extra])


def lowest_profit(m: DataFrame, k: int = 5, extra: Sequence[str] = ()) -> DataFrame:
    """Films with the lowest profit: rank, id, title, profit, budget_musd."""
    return _ranked(m, "profit", False, k, ["id", "title", "profit", "budget_musd", *extra])


def _roi_rows(m: DataFrame, min_budget: float) -> DataFrame:
    return (at_least(m, "budget_musd", float(min_budget)).filter(F.col("roi").isNotNull())
            .withColumn("roi_pct", roi_pct("roi")))


def highest_roi(m: DataFrame, k: int = 5, min_budget: float = 10, extra: Sequence[str] = ()) -> DataFrame:
    """Top films by return among budgets of at least `min_budget` million."""
    return _ranked(_roi_rows(m, min_budget), "roi", True, k, ["id", "title", "roi", "roi_pct", "budget_musd", *extra])


def lowest_roi(m: DataFrame, k: int = 5, min_budget: float = 10, extra: Sequence[str] = ()) -> DataFrame:
    """Lowest return among budgets of at least `min_budget` million."""
    return _ranked(_roi_rows(m, min_budget), "roi", False, k, ["id", "title", "roi", "roi_pct", "budget_musd", *extra])


def most_voted(m: DataFrame, k: int = 5, extra: Sequence[str] = ()) -> DataFrame:
    """Films with the most votes: rank, id, title, vote_count, vote_average."""
    return _ranked(m, "vote_count", True, k, ["id", "title", "vote_count", "vote_average", *extra])


def highest_rated(m: DataFrame, k: int = 5, min_votes: int = 10, extra: Sequence[str] = ()) -> DataFrame:
    """Best-rated films with at least `min_votes` votes; more votes wins a tie."""
    rows = at_least(m, "vote_count", min_votes)
    return _ranked(rows, "vote_average", True, k, ["id", "title", "vote_average", "vote_count", *extra],
                   secondary=[F.col("vote_count").desc()])


def lowest_rated(m: DataFrame, k: int = 5, min_votes: int = 10, extra: Sequence[str] = ()) -> DataFrame:
    """Worst-rated films with at least `min_votes` votes; fewer votes wins a tie."""
    rows = at_least(m, "vote_count", min_votes)
    return _ranked(rows, "vote_average", False, k, ["id", "title", "vote_average", "vote_count", *extra],
                   secondary=[F.col("vote_count").asc()])


def most_popular(m: DataFrame, k: int = 5, extra: Sequence[str] = ()) -> DataFrame:
    """Most popular films: rank, id, title, popularity, release_year."""
    return _ranked(m, "popularity", True, k, ["id", "title", "popularity", "release_year", *extra])


def preview_films(m: DataFrame, n: int = 3) -> DataFrame:
    """The first `n` catalogue rows by id, ties by the other columns in table order."""
    cols = list(CATALOG_COLUMNS)
    return top_k(m, tie_break(cols), n, cols)


def match_films(m: DataFrame, genres: Sequence[str] = (), cast: Sequence[str] = (),
                director: str | None = None) -> DataFrame:
    """Rows whose genres contain every genre and whose cast contains every name.

    Matching is by literal, case-sensitive substring, so a name also matches
    inside a longer name.  A given director must equal the stored director
    exactly; a NULL director never matches.
    """
    cond = contains_all(F.col("genres"), genres) & contains_all(F.col("cast"), cast)
    if director is not None:
        cond = cond & (F.col("director") == F.lit(director))
    return m.filter(F.coalesce(cond, F.lit(False)))


def search_genres_actor(m: DataFrame, genres: Sequence[str] = DEFAULT_SEARCH_GENRES,
                        actor: str = DEFAULT_SEARCH_ACTOR) -> DataFrame:
    """Films in every genre featuring the actor, best rated first (NULL ratings last), then by id."""
    cols = ["id", "title", "vote_average", "release_year", "genres"]
    order = [F.col("vote_average").desc_nulls_last(), *tie_break(cols, skip=["vote_average"])]
    return match_films(m, genres=genres, cast=[actor]).select(*cols).orderBy(*order)


def search_actor_director(m: DataFrame, actor: str = DEFAULT_SEARCH_ACTOR,
                          director: str = DEFAULT_SEARCH_DIRECTOR) -> DataFrame:
    """Films featuring the actor and directed by the director, shortest first (NULL runtimes first)."""
    cols = ["id", "title", "release_year", "runtime", "vote_average"]
    order = [F.col("runtime").asc_nulls_first(), *tie_break(cols, skip=["runtime"])]
    return match_films(m, cast=[actor], director=director).select(*cols).orderBy(*order)


def find_films(m: DataFrame, genres: Sequence[str] = (), cast: Sequence[str] = (),
               director: str | None = None) -> DataFrame:
    """General search by required genres, cast members and director, ordered by id."""
    cols = ["id", "title", "genres", "cast", "director", "vote_average", "release_year"]
    return match_films(m, genres, cast, director).select(*cols).orderBy(*tie_break(cols))


# DuckDB statements of the rankings and searches, over a view `film_catalog`.
def _top_sql(key: str, descending: bool, cols: str, where: str = "", secondary: str = "",
             select_extra: str = "", k: int = 5) -> str:
    direction = "DESC" if descending else "ASC"
    ties = ", ".join(f"{c} ASC NULLS FIRST" for c in cols.split(", ") if c != key)
    order = f"{key} {direction}{secondary}, {ties}"
    cond = f"{key} IS NOT NULL" + (f" AND {where}" if where else "")
    return (f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {cols} "
            f"FROM (SELECT *{select_extra} FROM film_catalog WHERE {cond}) "
            f"QUALIFY rank <= {k} ORDER BY rank")


_ROI_PCT = ", CASE WHEN roi <> 0 THEN (roi - 1) * 100 ELSE 0.0 END AS roi_pct"

HIGHEST_REVENUE_SQL = _top_sql("revenue_musd", True, "id, title, revenue_musd, release_year")
HIGHEST_PROFIT_SQL = _top_sql("profit", True, "id, title, profit, budget_musd, revenue_musd")
LOWEST_PROFIT_SQL = _top_sql("profit", False, "id, title, profit, budget_musd")
HIGHEST_ROI_SQL = _top_sql("roi", True, "id, title, roi, roi_pct, budget_musd", "budget_musd >= 10",
                           select_extra=_ROI_PCT)
LOWEST_ROI_SQL = _top_sql("roi", False, "id, title, roi, roi_pct, budget_musd", "budget_musd >= 10",
                          select_extra=_ROI_PCT)
MOST_VOTED_SQL = _top_sql("vote_count", True, "id, title, vote_count, vote_average")
HIGHEST_RATED_SQL = _top_sql("vote_average", True, "id, title, vote_average, vote_count", "vote_count >= 10",
                             secondary=", vote_count DESC")
LOWEST_RATED_SQL = _top_sql("vote_average", False, "id, title, vote_average, vote_count", "vote_count >= 10",
                            secondary=", vote_count ASC")
MOST_POPULAR_SQL = _top_sql("popularity", True, "id, title, popularity, release_year")

PREVIEW_FILMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id, title NULLS FIRST, tagline NULLS FIRST, release_date NULLS FIRST,
  genres NULLS FIRST, belongs_to_collection NULLS FIRST, original_language NULLS FIRST, budget_musd NULLS FIRST,
  revenue_musd NULLS FIRST, production_companies NULLS FIRST, production_countries NULLS FIRST,
  vote_count NULLS FIRST, vote_average NULLS FIRST, popularity NULLS FIRST, runtime NULLS FIRST,
  overview NULLS FIRST, spoken_languages NULLS FIRST, poster_path NULLS FIRST, "cast" NULLS FIRST,
  cast_size NULLS FIRST, director NULLS FIRST, crew_size NULLS FIRST, profit NULLS FIRST, roi NULLS FIRST,
  release_year NULLS FIRST) AS INTEGER) AS rank, *
FROM film_catalog QUALIFY rank <= 3 ORDER BY rank
"""

SEARCH_GENRES_ACTOR_SQL = """
SELECT id, title, vote_average, release_year, genres FROM film_catalog
WHERE contains(genres, 'Science Fiction') AND contains(genres, 'Action') AND contains("cast", 'Mara Quillfeather')
ORDER BY vote_average DESC NULLS LAST, id
"""

SEARCH_ACTOR_DIRECTOR_SQL = """
SELECT id, title, release_year, runtime, vote_average FROM film_catalog
WHERE contains("cast", 'Mara Quillfeather') AND director = 'Oskar Dellavine'
ORDER BY runtime ASC NULLS FIRST, id
"""

FIND_FILMS_SQL = """
SELECT id, title, genres, "cast", director, vote_average, release_year FROM film_catalog
ORDER BY id, title NULLS FIRST, genres NULLS FIRST, "cast" NULLS FIRST, director NULLS FIRST,
         vote_average NULLS FIRST, release_year NULLS FIRST
"""
