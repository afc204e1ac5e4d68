"""Leaderboards after several merges against a full recount, on made-up catalogue rows and film lines."""

import json
from datetime import datetime

from marquee.plans.leaderboards import board_totals, refresh_leaderboards
from marquee.schemas import CATALOG, FILM_LINES
from marquee.sources.catalog import latest_catalog


def _film(film, revenue, director, collection=None):
    row = dict.fromkeys(CATALOG.fieldNames())
    return row | {"id": film, "title": f"Film {film}", "revenue_musd": revenue, "director": director, "belongs_to_collection": collection,
                  "cast": "", "genres": "", "release_date": ""}


def _lines(spark, films):
    rows = []
    for at, (film, dollars, director, collection) in enumerate(films):
        doc = {"id": film, "title": f"Film {film}", "status": "Released", "release_date": "2020-01-01", "revenue": dollars,
               "belongs_to_collection": {"name": collection}, "credits": {"crew": [{"job": "Director", "name": director}]}}
        rows.append((at, "batch_1.json", at, datetime(2026, 1, 1, 0, at), json.dumps(doc)))
    return spark.createDataFrame(rows, FILM_LINES)


def _recount(catalog):
    return {(r["board"], r["name"]): (r["films"], float(r["revenue"]) if r["films_with_revenue"] else None)
            for r in board_totals(catalog).collect()}


def test_boards_follow_every_merge(spark, scratch):
    stored = spark.createDataFrame([
        _film(1, 0.1, "Ann", "Saga"), _film(2, 0.2, "Ann", "Saga"), _film(2, 0.2, "Ann", "Saga"), _film(3, 50.0, "Bob", "Tale"),
        _film(4, None, "Cy", "Tale"), _film(5, 7.0, None), _film(6, 9.0, "Unknown"), _film(7, 1.0, "Dee", "Once"),
    ], CATALOG)
    steps = [
        [(2, 300_000, "Bob", "Tale"), (7, 1_000_000, "Eve", None), (8, 5_000_000, "Ann", "Saga")],  # moves films between names
        [(8, 5_000_000, "Ann", "Saga"), (3, 0, "Bob", "Tale"), (1, 200_000_000, "Ann", "Saga")],
        [(8, 5_000_000, "Ann", "Saga"), (3, 0, "Bob", "Tale"), (1, 200_000_000, "Ann", "Saga")],  # the same lines again
    ]
    ranks = []
    for step in steps:
        rows = refresh_leaderboards(stored, _lines(spark, step), scratch, n=2).collect()
        stored = latest_catalog(spark, scratch)
        assert {(r["board"], r["name"]): (r["films"], r["total_revenue_musd"]) for r in rows} == _recount(stored)
        ranks.append({(r["board"], r["name"]): (r["rank"], r["previous_rank"]) for r in rows})
    assert ("director", "Dee") not in ranks[0] and ("franchise", "Once") not in ranks[0]
    assert ranks[0][("franchise", "Tale")] == (1, 1) and ranks[0][("franchise", "Saga")] == (2, 2)
    assert ranks[1][("franchise", "Saga")] == (1, 2) and ranks[1][("franchise", "Tale")] == (2, 1)
    assert all(now == before for now, before in ranks[2].values())
    assert {k: v[0] for k, v in ranks[1].items()} == {k: v[0] for k, v in ranks[2].items()}


def test_missing_totals_are_counted_anew(spark, scratch):
    from marquee.sources.catalog import publish_catalog
    publish_catalog(spark.createDataFrame([_film(1, 3.0, "Ann")], CATALOG), scratch)
    rows = refresh_leaderboards(latest_catalog(spark, scratch), _lines(spark, [(2, 4_000_000, "Ann", None)]), scratch).collect()
    assert [tuple(r) for r in rows] == [("director", "Ann", 2, 7.0, 1, 1)]


def test_empty_tables_have_empty_boards(spark, scratch):
    assert refresh_leaderboards(spark.createDataFrame([], CATALOG), spark.createDataFrame([], FILM_LINES), scratch).collect() == []
