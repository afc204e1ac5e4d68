"""What the catalogue and fetch-log jobs return, stated in DuckDB SQL by job name.

Each statement reads views named after the input tables (film_catalog,
film_batches, fetch_requests, api_responses) and lives beside the operator it
describes.
"""

from __future__ import annotations

from marquee import operator_jobs as OJ
from marquee.operators import distributions as D
from marquee.operators import genres as G
from marquee.operators import ingest as I
from marquee.operators import maintenance as M
from marquee.operators import outages as O
from marquee.operators import quality as Qu
from marquee.operators import rankings as R
from marquee.operators import search as Se
from marquee.operators import segments as Sg
from marquee.operators import summaries as S
from marquee.plans import charts as C
from marquee.plans import cleaning as K
from marquee.plans import history as H
from marquee.plans import leaderboards as L
from marquee.plans import people as Pe
from marquee.plans import refresh as Ref
from marquee.plans import report as Rep
from marquee.plans import tracing as Tr
from marquee.streaming import fetch_stream as FS
from marquee.streaming import surge_stream as VS

STATEMENTS: dict[str, str] = {
    "highest_revenue": R.HIGHEST_REVENUE_SQL,
    "highest_profit": R.HIGHEST_PROFIT_SQL,
    "lowest_profit": R.LOWEST_PROFIT_SQL,
    "highest_roi": R.HIGHEST_ROI_SQL,
    "lowest_roi": R.LOWEST_ROI_SQL,
    "most_voted": R.MOST_VOTED_SQL,
    "highest_rated": R.HIGHEST_RATED_SQL,
    "lowest_rated": R.LOWEST_RATED_SQL,
    "most_popular": R.MOST_POPULAR_SQL,
    "preview_films": R.PREVIEW_FILMS_SQL,
    "search_genres_actor": R.SEARCH_GENRES_ACTOR_SQL,
    "search_actor_director": R.SEARCH_ACTOR_DIRECTOR_SQL,
    "find_films": R.FIND_FILMS_SQL,
    "general_stats": S.GENERAL_STATS_SQL,
    "catalog_overview": S.CATALOG_OVERVIEW_SQL,
    "movie_type_counts": S.MOVIE_TYPE_COUNTS_SQL,
    "franchise_vs_standalone": S.FRANCHISE_VS_STANDALONE_SQL,
    "franchise_vs_standalone_complete": S.FRANCHISE_VS_STANDALONE_COMPLETE_SQL,
    "top_franchises": S.TOP_FRANCHISES_SQL,
    "top_directors": S.TOP_DIRECTORS_SQL,
    "top_directors_with_revenue": S.TOP_DIRECTORS_WITH_REVENUE_SQL,
    "director_revenue_in_genre": S.DIRECTOR_REVENUE_IN_GENRE_SQL,
    "yearly_trends": S.YEARLY_TRENDS_SQL,
    "year_partition_counts": S.YEAR_PARTITION_COUNTS_SQL,
    "film_genre_rows": G.FILM_GENRE_ROWS_SQL,
    "genre_counts": G.GENRE_COUNTS_SQL,
    "genre_performance": G.GENRE_PERFORMANCE_SQL,
    "genre_stats": G.GENRE_STATS_SQL,
    "roi_box_by_genre": D.ROI_BOX_BY_GENRE_SQL,
    "roi_genre_outliers": D.ROI_GENRE_OUTLIERS_SQL,
    "box_by_movie_type": D.BOX_BY_MOVIE_TYPE_SQL,
    "rating_histogram": D.RATING_HISTOGRAM_SQL,
    "rating_center": D.RATING_CENTER_SQL,
    "popularity_rating_correlation": D.POPULARITY_RATING_CORRELATION_SQL,
    "revenue_budget_points": D.REVENUE_BUDGET_POINTS_SQL,
    "popularity_rating_points": D.POPULARITY_RATING_POINTS_SQL,
    "dedupe_films": M.DEDUPE_FILMS_SQL,
    "populated_films": M.POPULATED_FILMS_SQL,
    "stale_line_copies": M.STALE_LINE_COPIES_SQL,
    "fetch_outcomes": I.FETCH_OUTCOMES_SQL,
    "land_films": I.LAND_FILMS_SQL,
    "ingestion_summary": I.INGESTION_SUMMARY_SQL,
    "resume_ingestion": I.RESUME_INGESTION_SQL,
    "genre_yearly_trends": G.GENRE_YEARLY_TRENDS_SQL,
    "catalog_quality": Qu.CATALOG_QUALITY_SQL,
    "fetch_retry_profile": I.FETCH_RETRY_PROFILE_SQL,
    "collection_timeline": S.COLLECTION_TIMELINE_SQL,
    "build_catalog": K.BUILD_CATALOG_SQL,
    "catalog_rejects": K.CATALOG_REJECTS_SQL,
    "build_people": Pe.PEOPLE_SQL,
    "trace_requests": Tr.TRACE_REQUESTS_SQL,
    "stream_vote_surges": VS.VOTE_SURGES_SQL,
    "text_search": Se.TEXT_SEARCH_SQL,
    "segment_report": Sg.SEGMENT_REPORT_SQL,
    "fetch_outages": O.FETCH_OUTAGES_SQL,
    "films_at_request": H.FILMS_AT_REQUEST_SQL,
    "refresh_leaderboards": L.REFRESH_LEADERBOARDS_SQL,
    "stream_build_catalog": K.BUILD_CATALOG_SQL,
    "stream_latest_snapshot": K.LATEST_SNAPSHOT_SQL,
    "upsert_catalog": K.UPSERT_CATALOG_SQL,
    "catalog_from_responses": K.CATALOG_FROM_RESPONSES_SQL,
    "stream_fetch_outcomes": FS.OUTCOME_COUNTS_SQL,
    "chart_data": C.CHART_DATA_SQL,
    "kpi_report": Rep.KPI_REPORT_SQL,
    "refresh_all": Ref.REFRESH_ALL_SQL,
    "complete_cases": OJ.COMPLETE_CASES_SQL,
    "at_least": OJ.AT_LEAST_SQL,
    "trim_outliers": OJ.TRIM_OUTLIERS_SQL,
    "label_movie_type": OJ.LABEL_MOVIE_TYPE_SQL,
    "distinct_ids": OJ.DISTINCT_IDS_SQL,
    "roi_pct": OJ.ROI_PCT_SQL,
    "default_director": OJ.DEFAULT_DIRECTOR_SQL,
    "classify_responses": OJ.CLASSIFY_RESPONSES_SQL,
    "join_names": OJ.JOIN_NAMES_SQL,
    "cast_names": OJ.CAST_NAMES_SQL,
    "credit_size": OJ.CREDIT_SIZE_SQL,
    "first_director": OJ.FIRST_DIRECTOR_SQL,
    "collection_name": OJ.COLLECTION_NAME_SQL,
    "to_millions": OJ.TO_MILLIONS_SQL,
    "profit": OJ.PROFIT_SQL,
    "roi": OJ.ROI_SQL,
    "released_only": OJ.RELEASED_ONLY_SQL,
    "require_fields": OJ.REQUIRE_FIELDS_SQL,
    "explode_genres": G.FILM_GENRE_ROWS_SQL,
    "min_populated": M.POPULATED_FILMS_SQL,
    "project_catalog": K.BUILD_CATALOG_SQL,
    "write_catalog": OJ.WRITE_CATALOG_SQL,
    "read_catalog": OJ.READ_CATALOG_SQL,
    "preview": R.PREVIEW_FILMS_SQL,
    "with_rank": OJ.WITH_RANK_SQL,
    "read_raw": OJ.READ_RAW_SQL,
    "match_films": OJ.MATCH_FILMS_SQL,
    "write_raw_batches": OJ.WRITE_RAW_BATCHES_SQL,
    "director_genre_mix": G.DIRECTOR_GENRE_MIX_SQL,
}

# Queries whose row order is part of the answer.
ORDERED = frozenset({
    "highest_revenue", "highest_profit", "lowest_profit", "highest_roi", "lowest_roi", "most_voted",
    "highest_rated", "lowest_rated", "most_popular", "preview_films", "search_genres_actor",
    "search_actor_director", "find_films", "top_franchises", "top_directors", "top_directors_with_revenue",
    "director_revenue_in_genre", "yearly_trends", "genre_counts", "genre_stats", "rating_histogram",
    "genre_yearly_trends", "catalog_quality", "fetch_retry_profile", "collection_timeline", "director_genre_mix",
    "preview", "with_rank", "text_search",
})
