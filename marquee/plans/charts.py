"""The chart job: the tables the project's charts are drawn from, stored by name.

Each table is computed and written by Spark; only its row count comes back.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import distributions as D
from marquee.operators import genres as G
from marquee.operators import summaries as S
from marquee.session import work_root

CHARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "revenue_budget_points": D.revenue_budget_points,
    "roi_box_by_genre": D.roi_box_by_genre,
    "popularity_rating_points": D.popularity_rating_points,
    "yearly_trends": S.yearly_trends,
    "box_by_movie_type": D.box_by_movie_type,
    "movie_type_counts": S.movie_type_counts,
    "rating_histogram": D.rating_histogram,
    "rating_center": D.rating_center,
    "top_directors_with_revenue": S.top_directors_with_revenue,
    "genre_performance": G.genre_performance,
}


def write_charts(m: DataFrame, out_root: str, mode: str = "overwrite", parallel: int = 4) -> dict[str, str]:
    """Compute and store every chart table under `out_root/<name>`; returns name -> path.

    The tables are independent, so up to `parallel` of them are submitted as
    concurrent Spark jobs; each is still planned and executed by Spark.
    """
    paths = {name: f"{out_root.rstrip('/')}/{name}" for name in CHARTS}
    work_root(m.sparkSession)  # settle the checkpoint folder before jobs start in parallel

    def write(name: str) -> None:
        CHARTS[name](m).write.mode(mode).parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(write, name) for name in CHARTS]:
            future.result()
    return paths


def chart_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(chart, rows) for stored chart tables, counted by Spark from the stored files."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("chart"), "rows") for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chart_data(m: DataFrame, out_root: str) -> DataFrame:
    """Store the chart tables and return one row per table with its row count."""
    return chart_row_counts(m.sparkSession, write_charts(m, out_root))



def _chart_counts_sql() -> str:
    statements = {
        "revenue_budget_points": D.REVENUE_BUDGET_POINTS_SQL, "roi_box_by_genre": D.ROI_BOX_BY_GENRE_SQL,
        "popularity_rating_points": D.POPULARITY_RATING_POINTS_SQL, "yearly_trends": S.YEARLY_TRENDS_SQL,
        "box_by_movie_type": D.BOX_BY_MOVIE_TYPE_SQL, "movie_type_counts": S.MOVIE_TYPE_COUNTS_SQL,
        "rating_histogram": D.RATING_HISTOGRAM_SQL, "rating_center": D.RATING_CENTER_SQL,
        "top_directors_with_revenue": S.TOP_DIRECTORS_WITH_REVENUE_SQL,
        "genre_performance": G.GENRE_PERFORMANCE_SQL,
    }
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS chart, count(*) AS rows FROM ({sql})"
                                 for name, sql in statements.items())


# DuckDB statement of the chart job's row counts, over a view `film_catalog`.
CHART_DATA_SQL = _chart_counts_sql()
