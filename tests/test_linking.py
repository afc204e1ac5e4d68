"""Links between films of two sources: known pairs are found, and comparing all films gives the same links."""

import pytest
from pyspark.sql import functions as F

import marquee.queries as Q
from marquee.plans import linking
from marquee.plans.linking import link_films
from marquee.plans.merge import newest_films
from marquee.schemas import CATALOG
from marquee.sources.tables import load_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    base = data_dir("sf0.1")
    return newest_films(load_table(spark, base, "film_batches")), Q.dedupe_films(spark, base).cache()


def test_known_pairs_are_linked(spark, tables):
    source, catalog = tables
    rows = [tuple(r) for r in link_films(source, catalog).collect()]
    shared = {r["id"] for r in source.select("id").intersect(catalog.select("id")).collect()}
    right = sum(a == b for a, b in rows)
    assert len(shared) > 50 and right >= 0.95 * len(rows) and right >= 0.95 * len(shared)
    assert len({a for a, _ in rows}) == len({b for _, b in rows}) == len(rows)
    # Other ids and poster paths on one side leave the same films linked.
    renumbered = catalog.withColumns({"id": 1_000_003 - F.col("id"), "poster_path": F.lit("x")})
    assert {(a, 1_000_003 - b) for a, b in map(tuple, link_films(source, renumbered).collect())} == set(rows)


def test_comparing_all_films_gives_the_same_links(spark, monkeypatch):
    base = data_dir("odd")
    source, catalog = newest_films(load_table(spark, base, "film_batches")), Q.dedupe_films(spark, base)
    found = set(map(tuple, link_films(source, catalog).collect()))
    monkeypatch.setattr(linking, "_candidates", lambda a, b: a.select("source_id").crossJoin(b.select("catalog_id")))
    assert found and set(map(tuple, link_films(source, catalog).collect())) == found


def _film(film, title, date, cast, director="Unknown"):
    return dict.fromkeys(CATALOG.fieldNames()) | {"id": film, "title": title, "release_date": date, "cast": cast, "director": director, "genres": ""}


def test_films_that_nothing_tells_apart_stay_unlinked(spark):
    source = [_film(1, " The Tide ", "2001-01-01", "Ann|Bob"), _film(2, "Twins", "1999-01-01", "Cy"), _film(3, "", "", "Dee"), _film(4, "Alone", "2010-01-01", "")]
    catalog = [_film(7, "the tide", "2001-01-01", "Ann|Bob"), _film(8, "Twins", "1999-01-01", "Cy"), _film(9, "Twins", "1999-01-01", "Cy"),
               _film(10, "", "", "Dee"), _film(11, "The Tide", "1960-01-01", "Eve|Flo")]
    got = link_films(spark.createDataFrame(source, CATALOG), spark.createDataFrame(catalog, CATALOG))
    assert sorted(map(tuple, got.collect())) == [(1, 7), (3, 10)]
    none = spark.createDataFrame([], CATALOG)
    assert link_films(none, none).collect() == []
