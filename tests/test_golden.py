"""Rankings and comparisons of seven invented films, against answers worked out by hand."""

import pytest

from marquee.operators import rankings as R
from marquee.operators import summaries as S
from marquee.schemas import CATALOG_COLUMNS, CATALOG

# (title, budget, revenue, collection) in whole dollars.
FILMS = [
    ("A", 100_000_000, 900_000_000, "P"),
    ("B", 200_000_000, 1_200_000_000, "Q"),
    ("C", 45_000_000, 135_000_000, None),
    ("D", 120_000_000, 60_000_000, "Q"),
    ("E", 10_000_000, 80_000_000, None),
    ("F", 5_000_000, 100_000_000, None),
    ("G", 300_000_000, 450_000_000, "P"),
]


@pytest.fixture(scope="module")
def films(spark):
    rows = []
    for i, (title, budget, revenue, coll) in enumerate(FILMS, start=1):
        row = dict.fromkeys(CATALOG_COLUMNS)
        row.update(id=i, title=title, release_date="2019-01-01", genres="", cast="", production_companies="",
                   production_countries="", spoken_languages="", belongs_to_collection=coll,
                   budget_musd=budget / 1e6, revenue_musd=revenue / 1e6, profit=revenue - budget,
                   roi=revenue / budget, vote_count=100, vote_average=7.0, popularity=10.0, release_year=2019)
        rows.append(tuple(row[c] for c in CATALOG_COLUMNS))
    return spark.createDataFrame(rows, CATALOG)


def _titles(df):
    return "".join(r["title"] for r in df.collect())


def test_revenue_and_profit_rankings(films):
    assert _titles(R.highest_revenue(films)) == "BAGCF"
    assert _titles(R.highest_profit(films)) == "BAGFC"
    assert _titles(R.lowest_profit(films)) == "DECFG"


def test_roi_rankings_leave_out_small_budgets(films):
    assert _titles(R.highest_roi(films)) == "AEBCG"
    assert _titles(R.lowest_roi(films)) == "DGCBE"
    assert [R.highest_roi(films).first()[c] for c in ("roi", "roi_pct")] == [9.0, 800.0]
    assert [R.lowest_roi(films).first()[c] for c in ("roi", "roi_pct")] == [0.5, -50.0]


def test_standalone_comparison(films):
    alone = S.franchise_vs_standalone(films).filter("movie_type = 'Standalone'").first()
    assert (alone["films"], alone["avg_revenue_musd"], alone["median_roi"], alone["avg_budget_musd"]) == (3, 105, 8, 20)


def test_franchise_totals(films):
    rows = [(r["collection"], r["films"], r["total_budget_musd"], r["mean_budget_musd"], r["total_revenue_musd"],
             r["mean_revenue_musd"]) for r in S.top_franchises(films).collect()]
    assert rows == [("P", 2, 400, 200, 1350, 675), ("Q", 2, 320, 160, 1260, 630)]
