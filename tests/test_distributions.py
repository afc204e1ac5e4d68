"""Histogram, rating centre and approximate catalogue queries on hand-made rows."""

import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators.distributions import rating_center, rating_histogram
from marquee.operators.summaries import catalog_overview, franchise_vs_standalone, movie_type_counts
from marquee.operators import ingest
from marquee.schemas import CATALOG
from marquee.sources.tables import load_table
from tests.conftest import data_dir


def _ratings(spark, values):
    rows = [tuple([i] + [None] * 11 + [v] + [None] * 12) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CATALOG)


@pytest.mark.parametrize("values", [
    [round(float(x), 1) for x in np.random.default_rng(3).uniform(1, 10, 500)],
    [5.0, 5.0, 5.0],
    [0.0, 10.0, 3.3, 6.7, 9.9, 0.1],
    [None, 2.5, None, 7.5],
])
def test_histogram_matches_numpy(spark, values):
    got = rating_histogram(_ratings(spark, values)).collect()
    x = np.array([v for v in values if v is not None])
    lo, hi = x.min(), x.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, edges = np.histogram(x, bins=40, range=(lo, hi))
    assert [r["films"] for r in got] == list(counts)
    assert np.allclose([r["lo_edge"] for r in got], edges[:-1])
    assert sum(r["films"] for r in got) == len(x)


def test_histogram_of_nothing_is_empty(spark):
    assert rating_histogram(_ratings(spark, [None, None])).collect() == []


def test_rating_center(spark):
    row = rating_center(_ratings(spark, [1.0, 2.0, 3.0, 10.0, None])).collect()[0]
    assert (row["films"], row["mean_rating"], row["median_rating"]) == (4, 4.0, 2.5)
    empty = rating_center(_ratings(spark, [None])).collect()[0]
    assert (empty["films"], empty["mean_rating"], empty["median_rating"]) == (0, None, None)


def test_movie_types_without_franchises(spark):
    m = _ratings(spark, [1.0, 2.0])
    assert {r["movie_type"]: r["films"] for r in movie_type_counts(m).collect()} == {"Franchise": 0,
                                                                                       "Standalone": 2}
    assert [r["movie_type"] for r in franchise_vs_standalone(m).collect()] == ["Standalone"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_overview_within_rank_error(spark, scale):
    m = load_table(spark, data_dir(scale), "film_catalog")
    approx = catalog_overview(m, exact=False).collect()[0]
    exact = catalog_overview(m).collect()[0]
    for c in ("films", "first_year", "last_year", "franchise_films", "standalone_films"):
        assert approx[c] == exact[c]
    for col, out in (("budget_musd", "median_budget_musd"), ("revenue_musd", "median_revenue_musd")):
        x = np.array(sorted(r[col] for r in m.select(col).collect() if r[col] is not None))
        v = approx[out]
        n = len(x)
        lo = np.searchsorted(x, v, "left") + 1
        hi = np.searchsorted(x, v, "right")
        assert lo - (0.001 * n + 1) <= n / 2 <= hi + (0.001 * n + 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_unique_films_within_five_percent(spark, scale):
    req = load_table(spark, data_dir(scale), "fetch_requests")
    exact = {r["list_name"]: (r["n"], r["d"]) for r in req.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("movie_id").alias("d")).collect()}
    for r in ingest.approx_unique_films(req).collect():
        n, d = exact[r["list_name"]]
        assert r["requests"] == n
        assert abs(r["unique_ids_estimate"] - d) <= 0.05 * d


def test_rating_center_sketch_is_an_observed_value(spark):
    values = [float(v) for v in range(1, 102)]
    row = rating_center(_ratings(spark, values), exact=False).collect()[0]
    assert row["films"] == 101 and row["median_rating"] in values
    assert abs(row["median_rating"] - 51.0) <= 0.001 * 101 + 1


def _rank_error(values, p, v):
    """How far the observed value `v` lies from rank p * n, in ranks."""
    values = sorted(values)
    lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
    assert hi >= lo, "not an observed value"
    return max(lo - p * len(values), p * len(values) - hi, 0)


def test_sketch_variants_stay_within_their_rank_tolerance(spark):
    from marquee.operators import distributions as D
    from marquee.operators import summaries as S
    from marquee.operators.genres import explode_genres

    m = load_table(spark, data_dir("sf0.01"), "film_catalog")
    returns = {}
    for r in explode_genres(D.trim_outliers(m), carry=("roi",)).collect():
        returns.setdefault(r["genre"], []).append(r["roi"])
    boxes = D.roi_box_by_genre(m, exact=False).collect()
    assert len(boxes) == 8
    for b in boxes:
        x = returns[b["genre"]]
        assert b["n"] == len(x)
        for p, column in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_error(x, p, b[column]) <= len(x) / 10000 + 1
    by_type = {True: [], False: []}
    for r in m.filter("roi IS NOT NULL").select("belongs_to_collection", "roi").collect():
        by_type[r["belongs_to_collection"] is not None].append(r["roi"])
    for r in S.franchise_vs_standalone(m, exact=False).collect():
        x = by_type[r["movie_type"] == "Franchise"]
        assert _rank_error(x, 0.5, r["median_roi"]) <= len(x) / 100000 + 1
