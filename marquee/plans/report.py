"""The seven-section KPI report as one long table.

Each section is one of the catalogue queries; every row of it becomes one row
per metric column: (section, rank, entity, metric, value_num, value_text).
The long form is a plain DataFrame, so any Spark writer can store it and the
report never passes through one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import rankings as R
from marquee.operators import summaries as S
from marquee.operators.ordering import POSITION, sorted_positions, tie_break
from marquee.sources.catalog import default_director

REPORT_COLUMNS = ("section", "rank", "entity", "metric", "value_num", "value_text")


def long_form(df: DataFrame, section: str, entity: str | None, rank: str | None = None,
              skip: Sequence[str] = ("id",)) -> DataFrame:
    """One row per source row and metric column; numbers go to value_num, text to value_text."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    metrics = [c for c in df.columns if c not in {rank, entity, *skip}]
    entries = []
    for c in metrics:
        numeric = isinstance(fields[c], T.NumericType)
        entries.append(F.struct(
            F.lit(c).alias("metric"),
            (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("value_num"),
            (F.lit(None).cast("string") if numeric else F.col(c).cast("string")).alias("value_text")))
    rank_col = F.col(rank).cast("int") if rank else F.lit(None).cast("int")
    entity_col = F.col(entity).cast("string") if entity else F.lit(None).cast("string")
    return (df.select(F.lit(section).alias("section"), rank_col.alias("rank"), entity_col.alias("entity"),
                      F.explode(F.array(*entries)).alias("_m"))
            .select("section", "rank", "entity", "_m.*"))


def _numbered(search: DataFrame, order) -> DataFrame:
    """Number search hits 1.. in search order without gathering them in one task."""
    return sorted_positions(search, order).withColumn("rank", F.col(POSITION).cast("int")).drop(POSITION)


def headline_sections(m: DataFrame) -> DataFrame:
    """The sections general_stats, movie_type_counts and franchise_vs_standalone from one pass over the catalogue.

    All their counts and means are made in one aggregation, beside which only the median returns are read."""
    franchise = F.col("belongs_to_collection").isNotNull()
    groups = {"all": F.lit(True), "Franchise": franchise, "Standalone": ~franchise}
    means = {"avg_revenue_musd": "revenue_musd", "avg_budget_musd": "budget_musd", "avg_popularity": "popularity", "avg_rating": "vote_average"}
    totals = m.agg(*[F.count_if(films).cast("double").alias(f"{g} films") for g, films in groups.items()],
                   *[F.avg(F.when(films, F.col(c))).alias(f"{g} {name}") for g, films in groups.items() for name, c in means.items()])
    middle = S.median_returns(m).agg(*[F.max(F.when(F.col("movie_type") == t, F.col("median_roi"))).alias(f"{t} median_roi") for t in S.MOVIE_TYPES])

    def entry(section: str, group: str, metric: str, value: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), F.lit(None).cast("int").alias("rank"),
                        F.lit(None if group == "all" else group).cast("string").alias("entity"), F.lit(metric).alias("metric"),
                        value.alias("value_num"), F.lit(None).cast("string").alias("value_text"))

    general = [entry("general_stats", "all", c, F.coalesce(f"all {c}", F.lit(0.0))) for c in ("films", *means) if c != "avg_popularity"]
    counts = [entry("movie_type_counts", t, "films", F.col(f"{t} films")) for t in S.MOVIE_TYPES]
    compared = [F.when(F.col(f"{t} films") > 0, entry("franchise_vs_standalone", t, c, F.col(f"{t} {c}")))
                for t in S.MOVIE_TYPES for c in ("films", "median_roi", *means)]
    return S.one_row_join(totals, middle).select(F.inline(F.array_compact(F.array(*general, *counts, *compared))))


def kpi_report(m: DataFrame) -> DataFrame:
    """The report over a catalogue: headline numbers, nine rankings, two searches,
    film-type counts and comparison, franchise and director leaderboards."""
    m = default_director(m)
    parts = [headline_sections(m)]
    for name, fn in (("highest_revenue", R.highest_revenue), ("highest_profit", R.highest_profit),
                     ("lowest_profit", R.lowest_profit), ("highest_roi", R.highest_roi),
                     ("lowest_roi", R.lowest_roi), ("most_voted", R.most_voted),
                     ("highest_rated", R.highest_rated), ("lowest_rated", R.lowest_rated),
                     ("most_popular", R.most_popular)):
        parts.append(long_form(fn(m), name, "title", "rank"))
    ga_cols = ["id", "title", "vote_average", "release_year", "genres"]
    ga = R.match_films(m, genres=R.DEFAULT_SEARCH_GENRES, cast=[R.DEFAULT_SEARCH_ACTOR]).select(*ga_cols)
    ga_order = [F.col("vote_average").desc_nulls_last()] + tie_break(ga_cols, skip=["vote_average"])
    parts.append(long_form(_numbered(ga, ga_order), "search_genres_actor", "title", "rank"))
    ad_cols = ["id", "title", "release_year", "runtime", "vote_average"]
    ad = R.match_films(m, cast=[R.DEFAULT_SEARCH_ACTOR], director=R.DEFAULT_SEARCH_DIRECTOR).select(*ad_cols)
    ad_order = [F.col("runtime").asc_nulls_first()] + tie_break(ad_cols, skip=["runtime"])
    parts.append(long_form(_numbered(ad, ad_order), "search_actor_director", "title", "rank"))
    parts.append(long_form(S.top_franchises(m), "top_franchises", "collection", "rank"))
    parts.append(long_form(S.top_directors(m), "top_directors", "director", "rank"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)



def _report_sql() -> str:
    """The report as DuckDB SQL: each section statement unpivoted to (section, rank, entity, metric, ...)."""
    sections = [
        ("general_stats", S.GENERAL_STATS_SQL, None, None,
         {"films": "n", "avg_budget_musd": "n", "avg_revenue_musd": "n", "avg_rating": "n"}),
    ]
    film_lists = [
        ("highest_revenue", R.HIGHEST_REVENUE_SQL, ["revenue_musd", "release_year"]),
        ("highest_profit", R.HIGHEST_PROFIT_SQL, ["profit", "budget_musd", "revenue_musd"]),
        ("lowest_profit", R.LOWEST_PROFIT_SQL, ["profit", "budget_musd"]),
        ("highest_roi", R.HIGHEST_ROI_SQL, ["roi", "roi_pct", "budget_musd"]),
        ("lowest_roi", R.LOWEST_ROI_SQL, ["roi", "roi_pct", "budget_musd"]),
        ("most_voted", R.MOST_VOTED_SQL, ["vote_count", "vote_average"]),
        ("highest_rated", R.HIGHEST_RATED_SQL, ["vote_average", "vote_count"]),
        ("lowest_rated", R.LOWEST_RATED_SQL, ["vote_average", "vote_count"]),
        ("most_popular", R.MOST_POPULAR_SQL, ["popularity", "release_year"]),
    ]
    for name, sql, metrics in film_lists:
        sections.append((name, sql, "title", "rank", {m: "n" for m in metrics}))
    ga = R.SEARCH_GENRES_ACTOR_SQL.replace(
        "SELECT id, title,", "SELECT CAST(row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id, title, "
        "release_year, genres) AS INTEGER) AS rank, id, title,", 1)
    sections.append(("search_genres_actor", ga, "title", "rank",
                     {"vote_average": "n", "release_year": "n", "genres": "t"}))
    ad = R.SEARCH_ACTOR_DIRECTOR_SQL.replace(
        "SELECT id, title,", "SELECT CAST(row_number() OVER (ORDER BY runtime ASC NULLS FIRST, id, title, "
        "release_year, vote_average) AS INTEGER) AS rank, id, title,", 1)
    sections.append(("search_actor_director", ad, "title", "rank",
                     {"release_year": "n", "runtime": "n", "vote_average": "n"}))
    sections.append(("movie_type_counts", S.MOVIE_TYPE_COUNTS_SQL, "movie_type", None, {"films": "n"}))
    sections.append(("franchise_vs_standalone", S.FRANCHISE_VS_STANDALONE_SQL, "movie_type", None,
                     {c: "n" for c in ("films", "avg_revenue_musd", "median_roi", "avg_budget_musd",
                                       "avg_popularity", "avg_rating")}))
    sections.append(("top_franchises", S.TOP_FRANCHISES_SQL, "collection", "rank",
                     {c: "n" for c in ("films", "total_budget_musd", "mean_budget_musd", "total_revenue_musd",
                                       "mean_revenue_musd", "mean_rating")}))
    sections.append(("top_directors", S.TOP_DIRECTORS_SQL, "director", "rank",
                     {c: "n" for c in ("films", "total_revenue_musd", "mean_rating")}))
    parts = []
    for name, sql, entity, rank, metrics in sections:
        for metric, kind in metrics.items():
            num = f'CAST("{metric}" AS DOUBLE)' if kind == "n" else "CAST(NULL AS DOUBLE)"
            text = f'CAST("{metric}" AS VARCHAR)' if kind == "t" else "CAST(NULL AS VARCHAR)"
            parts.append(
                f"SELECT '{name}' AS section, {f'CAST({rank} AS INTEGER)' if rank else 'CAST(NULL AS INTEGER)'} "
                f"AS rank, {f'CAST({entity} AS VARCHAR)' if entity else 'CAST(NULL AS VARCHAR)'} AS entity, "
                f"'{metric}' AS metric, {num} AS value_num, {text} AS value_text FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


# DuckDB statement of the report, over a view `film_catalog`.
KPI_REPORT_SQL = _report_sql()
