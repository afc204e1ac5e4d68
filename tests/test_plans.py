"""Physical-plan properties: no Python in any query, a shuffle-free cleaning
job, distributed top-k for rankings, pruned scans, and answers that do not
depend on partitioning; plus every catalogue query on an empty catalogue."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import marquee.queries as Q
from marquee.operators import rankings as R
from marquee.operators import summaries as S
from marquee.operators import genres as G
from marquee.operators import distributions as D
from marquee.plans.cleaning import build_catalog
from marquee.schemas import CATALOG
from marquee.sources.tables import load_table
from tests.conftest import data_dir
from tests.duckdb_compare import rows_equal

CATALOG_QUERIES = [
    "highest_revenue", "highest_profit", "lowest_profit", "highest_roi", "lowest_roi", "most_voted",
    "highest_rated", "lowest_rated", "most_popular", "preview_films", "search_genres_actor",
    "search_actor_director", "find_films", "general_stats", "catalog_overview", "catalog_overview_approx",
    "movie_type_counts", "franchise_vs_standalone", "franchise_vs_standalone_approx",
    "franchise_vs_standalone_complete", "top_franchises", "top_directors", "top_directors_with_revenue",
    "director_revenue_in_genre", "yearly_trends", "genre_counts", "genre_performance", "genre_stats",
    "rating_histogram", "rating_center", "revenue_budget_points", "popularity_rating_points",
    "roi_box_by_genre", "roi_box_by_genre_approx", "roi_genre_outliers", "box_by_movie_type",
    "popularity_rating_correlation", "film_genre_rows", "dedupe_films", "populated_films",
    "year_partition_counts", "kpi_report", "genre_yearly_trends", "catalog_quality",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CATALOG_QUERIES + ["fetch_outcomes", "land_films", "resume_ingestion",
                                                    "stale_line_copies", "catalog_rejects"])
def test_no_python_in_plan(spark, name):
    df = getattr(Q, name)(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "ArrowEval" not in plan


def test_cleaning_is_shuffle_free(spark):
    df = build_catalog(load_table(spark, data_dir("sf0.01"), "film_batches"))
    df.collect()
    assert "Exchange" not in _plan(df)


def test_rankings_use_distributed_top_k_and_pruned_scans(spark):
    m = load_table(spark, data_dir("sf0.01"), "film_catalog")
    df = R.highest_revenue(m)
    df.collect()
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "overview" not in scan and "cast" not in scan
    assert "IsNotNull(revenue_musd)" in scan


@pytest.mark.parametrize("fn", [S.top_franchises, S.top_directors, G.genre_stats, D.roi_box_by_genre,
                                R.highest_rated, S.franchise_vs_standalone, D.rating_histogram])
def test_partitioning_changes_nothing(spark, fn):
    m = load_table(spark, data_dir("odd"), "film_catalog")
    a = [tuple(r) for r in fn(m).collect()]
    b = [tuple(r) for r in fn(m.repartition(7, "title")).collect()]
    # Sums may differ in the last bits with summation order; keys and ranks may not.
    ok, why = rows_equal(a, b, ordered=False, tol=1e-9)
    assert ok, why


@pytest.fixture(scope="module")
def empty_base(tmp_path_factory):
    base = tmp_path_factory.mktemp("empty")
    fields = []
    for f in CATALOG.fields:
        t = {"LongType": pa.int64(), "StringType": pa.string(), "DoubleType": pa.float64(),
             "IntegerType": pa.int32()}[type(f.dataType).__name__]
        fields.append(pa.field(f.name, t))
    pq.write_table(pa.Table.from_pylist([], schema=pa.schema(fields)), str(base / "film_catalog.parquet"))
    return str(base)


@pytest.mark.parametrize("name", CATALOG_QUERIES)
def test_empty_catalogue(spark, empty_base, name):
    rows = getattr(Q, name)(spark, empty_base).collect()
    if name == "general_stats":
        assert [tuple(r) for r in rows] == [(0, 0.0, 0.0, 0.0)]
    elif name == "movie_type_counts":
        assert sorted(tuple(r) for r in rows) == [("Franchise", 0), ("Standalone", 0)]
    elif name == "franchise_vs_standalone_complete":
        assert sorted(r["films"] for r in rows) == [0, 0]
    elif name in ("catalog_overview", "catalog_overview_approx", "rating_center",
                  "popularity_rating_correlation"):
        assert len(rows) == 1 and rows[0][0] == 0
    elif name == "catalog_quality":
        assert len(rows) == len(CATALOG.fields) and all(r["rows"] == 0 for r in rows)
    elif name == "kpi_report":
        assert {r["section"] for r in rows} == {"general_stats", "movie_type_counts"}
    else:
        assert rows == []
