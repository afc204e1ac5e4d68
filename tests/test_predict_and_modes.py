"""Held-out accuracy of the revenue model, and identical answers with ANSI mode on or off."""

import statistics

import pytest
from pyspark.sql import functions as F

import marquee.queries as Q
from marquee.operators.predict import FEATURES, _assembled, _fit, fold_weights, holdout_r2, predict_revenue, revenue_features, revenue_model_quality
from marquee.sources.tables import load_table
from tests.conftest import data_dir
from tests.duckdb_compare import rows_equal


def test_revenue_model_beats_the_mean_on_held_out_films(spark):
    m = load_table(spark, data_dir("sf0.1"), "film_catalog")
    pred = predict_revenue(m)
    assert pred.count() == m.count()
    row = holdout_r2(pred).collect()[0]
    assert row["n"] > 100
    assert row["r2"] > 0.2
    splits = {r["id"]: set() for r in pred.select("id").distinct().collect()}
    for r in pred.select("id", "split").collect():
        splits[r["id"]].add(r["split"])
    assert all(len(s) == 1 for s in splits.values())


def test_revenue_model_quality_by_budget_band(spark):
    base = data_dir("sf0.1")
    got = {r["band"]: r for r in Q.revenue_model_quality(spark, base).collect()}
    films = [(r["budget_musd"], r["revenue_musd"]) for r in Q.dedupe_films(spark, base).collect()
             if r["revenue_musd"] is not None]
    middle = statistics.median(v for _, v in films)
    bands = {}
    for budget, revenue in films:
        band = ("unknown" if budget is None else "under_10" if budget < 10
                else "10_to_100" if budget < 100 else "100_up")
        bands.setdefault(band, []).append(revenue)
    assert got.keys() == bands.keys()
    for band, values in bands.items():
        assert got[band]["films"] == len(values)
        assert got[band]["mean_revenue_musd"] == pytest.approx(statistics.fmean(values))
        assert got[band]["baseline_mae_musd"] == pytest.approx(statistics.fmean(abs(v - middle) for v in values))
    assert sum(r["films"] * r["mae_musd"] for r in got.values()) \
        < sum(r["films"] * r["baseline_mae_musd"] for r in got.values())


def test_one_pass_over_the_folds_learns_the_same_models(spark):
    rows = revenue_features(load_table(spark, data_dir("sf0.01"), "film_catalog")).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(3)))
    found = fold_weights(rows, 3, 0.01)
    for k in range(3):
        model = _fit(_assembled(rows.filter(F.col("fold") != k)), 0.01)
        assert len(found[k]) == len(FEATURES) + 1
        assert found[k] == pytest.approx([model.intercept, *model.coefficients], rel=1e-4, abs=1e-6)


def test_revenue_model_quality_of_one_film_and_of_none(spark):
    m = load_table(spark, data_dir("sf0.001"), "film_catalog").filter("revenue_musd > 0").limit(1)
    row = revenue_model_quality(m).collect()
    assert [(r["films"], r["mae_musd"], r["baseline_mae_musd"]) for r in row] == [(1, None, 0.0)]
    assert revenue_model_quality(m.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["build_catalog", "catalog_rejects", "roi_box_by_genre", "rating_histogram",
                                  "franchise_vs_standalone", "top_directors", "fetch_outcomes", "land_films",
                                  "genre_stats", "catalog_overview"])
def test_same_answer_without_ansi_mode(spark, name):
    base = data_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = [tuple(r) for r in getattr(Q, name)(spark, base).collect()]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = [tuple(r) for r in getattr(Q, name)(spark, base).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    ok, why = rows_equal(on, off, ordered=False, tol=1e-9)
    assert ok, why


def test_films_without_genres_are_predicted(spark):
    m = load_table(spark, data_dir("sf0.01"), "film_catalog")
    pred = predict_revenue(m.withColumn("genres", F.when(F.col("id") % 2 == 0, F.col("genres"))))
    assert pred.filter("predicted_revenue_musd IS NULL").count() == 0
