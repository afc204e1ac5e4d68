"""Franchise films in release order, on hand-made rows and on the stored catalogue."""

from marquee import queries as Q
from marquee.operators.predict import predict_revenue
from marquee.operators.summaries import franchise_sequel_decay
from marquee.sources.tables import load_table
from tests.conftest import data_dir


def test_sequels_are_compared_with_the_first_film(spark):
    rows = [(5, "A", "2001-1-2", 40.0), (3, "A", "2000-01-01", 80.0), (2, "A", "2001-01-02", None), (1, "A", "never", 9.0),
            (7, "B", "1999-01-01", 0.0), (8, "B", "1999-01-02", 5.0), (9, None, "1999-01-02", 5.0)]
    films = spark.createDataFrame([(i, c, d, r, "t") for i, c, d, r in rows],
                                  "id long, belongs_to_collection string, release_date string, revenue_musd double, title string")
    found = {(r.collection, r.film_no): (r.id, r.revenue_vs_first) for r in franchise_sequel_decay(films).collect()}
    assert found == {("A", 1): (3, 1.0), ("A", 2): (2, None), ("A", 3): (5, 0.5), ("B", 1): (7, None), ("B", 2): (8, None)}


def test_places_in_a_franchise_have_no_gaps(spark):
    places = {}
    for r in Q.franchise_sequel_decay(spark, data_dir("sf0.01")).collect():
        places.setdefault(r.collection, []).append(r.film_no)
    assert places and all(sorted(p) == list(range(1, len(p) + 1)) for p in places.values())


def test_an_empty_catalogue_has_no_predictions(spark):
    assert predict_revenue(load_table(spark, data_dir("sf0.001"), "film_catalog").limit(0)).collect() == []
