"""Fetch-log operators on hand-made responses: response classes, chosen bodies,
merged documents, the resume list and the counts."""

import datetime as dt
import json

from marquee.operators import ingest as I
from marquee.plans.cleaning import build_catalog
from marquee.schemas import API_RESPONSES, FETCH_REQUESTS, FILM_LINES

T0 = dt.datetime(2026, 1, 1)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


DETAILS_1 = json.dumps({"id": 1, "title": "One", "status": "Released", "release_date": "2020-01-02",
                        "budget": 10, "revenue": 30})
DETAILS_1_OLD = json.dumps({"id": 1, "title": "Old", "status": "Released", "release_date": "2020-01-02"})
CREDITS_1 = json.dumps({"id": 1, "cast": [{"name": "A"}], "crew": [{"job": "Director", "name": "D"}]})
DETAILS_2 = json.dumps({"id": 2, "title": "Two", "status": "Released", "release_date": "2021-05-06"})

# Invented responses for the test.
RESPONSES = [
    (1, 1, "details", 1, 429, None, _t(1)),
    (2, 1, "details", 2, 200, DETAILS_1_OLD, _t(2)),
    (3, 1, "details", 3, 200, DETAILS_1, _t(3)),
    (3, 1, "details", 3, 200, DETAILS_1, _t(3)),           # a copy of response 3
    (4, 1, "credits", 1, 200, CREDITS_1, _t(4)),
    (5, 2, "details", 1, 200, DETAILS_2, _t(5)),
    (6, 2, "credits", 1, 200, '{"id": 2, "cast": [', _t(6)),  # truncated body
    (7, 3, "details", 1, 404, '{"success":false}', _t(7)),
    (8, 3, "credits", 1, 404, '{"success":false}', _t(8)),
    *[(10 + a, 4, "details", a, 429, None, _t(10 + a)) for a in range(1, 7)],
    (20, 5, "details", 1, None, None, _t(20)),
    (21, 6, "details", 1, 200, '{"id": 6, "title"', _t(21)),  # truncated details
    (22, 7, "details", 1, 429, None, _t(22)),
    (23, 99, "details", 1, 200, json.dumps({"id": 99}), _t(23)),  # never requested
    (24, 8, "details", 1, 200, "{}", _t(24)),
]
REQUESTS = [(i, "daily_refresh", _t(0)) for i in (1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0)]


def _frames(spark):
    return (spark.createDataFrame(REQUESTS, FETCH_REQUESTS), spark.createDataFrame(RESPONSES, API_RESPONSES))


def test_fetch_outcomes(spark):
    _, resp = _frames(spark)
    got = {(r["movie_id"], r["endpoint"]): (r["responses"], r["last_attempt"], r["outcome"])
           for r in I.fetch_outcomes(resp).collect()}
    assert got[(1, "details")] == (3, 3, "ok")
    assert got[(2, "credits")] == (1, 1, "ok")
    assert got[(3, "details")] == (1, 1, "not_found")
    assert got[(4, "details")] == (6, 6, "exhausted")
    assert got[(5, "details")] == (1, 1, "error")
    assert got[(7, "details")] == (1, 1, "retry")


def test_land_films_and_documents(spark):
    req, resp = _frames(spark)
    landed = {r["movie_id"]: r for r in I.land_films(req, resp).collect()}
    assert sorted(landed) == [1, 2, 8]
    assert landed[1]["details"] == DETAILS_1 and landed[1]["credits"] == CREDITS_1
    assert landed[2]["credits"] is None
    docs = {r["movie_id"]: json.loads(r["document"]) for r in I.landed_documents(I.land_films(req, resp)).collect()}
    assert docs[1]["credits"]["crew"][0]["name"] == "D" and docs[1]["title"] == "One"
    assert "credits" not in docs[2]
    assert docs[8] == {}
    lines = spark.createDataFrame(
        [(i, "b", i, T0, json.dumps(d)) for i, d in docs.items()], FILM_LINES)
    cat = {r["id"]: r for r in build_catalog(lines).collect()}
    assert cat[1]["director"] == "D" and cat[1]["cast"] == "A" and cat[1]["profit"] == 20
    assert cat[2]["director"] == "Unknown" and cat[2]["cast_size"] is None


def test_resume_and_summary(spark):
    req, resp = _frames(spark)
    pending = {r["movie_id"]: r["reason"] for r in I.resume_ingestion(req, resp).collect()}
    assert pending == {4: "exhausted", 5: "error", 7: "retry", 9: "unfetched", 0: "unfetched"}
    s = I.ingestion_summary(req, resp).collect()[0]
    assert tuple(s) == (11, 10, 1, 3)


def test_empty_log_gives_zeros(spark):
    req, resp = _frames(spark)
    s = I.ingestion_summary(req.limit(0), resp.limit(0)).collect()[0]
    assert tuple(s) == (0, 0, 0, 0)


def test_catalog_from_responses_matches_plain_merge_and_rules(spark):
    import marquee.queries as Q
    from tests.cleaning_rules import clean
    from tests.conftest import data_dir
    from tests.duckdb_compare import duck_rows, rows_equal
    from marquee.statements import STATEMENTS

    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        _, landed = duck_rows(base, STATEMENTS["land_films"])
        expected = []
        for _, details, credits in landed:
            doc = json.loads(details)
            if credits is not None:
                doc["credits"] = json.loads(credits)
            row = clean(json.dumps(doc))
            if row is not None:
                expected.append(row)
        got = [tuple(r) for r in Q.catalog_from_responses(spark, base).collect()]
        ok, why = rows_equal(got, expected, ordered=False, tol=1e-12)
        assert ok, why


def test_landing_stores_films_lines_and_counts_of_the_run(spark, scratch):
    import glob

    import marquee.queries as Q

    req, resp = _frames(spark)
    req.write.parquet(f"{scratch}/fetch_requests.parquet")
    resp.write.parquet(f"{scratch}/api_responses.parquet")
    landed = Q.land_films(spark, scratch)
    assert sorted(r["movie_id"] for r in landed.collect()) == [1, 2, 8]
    run = landed.inputFiles()[0].removeprefix("file://").split("/films/")[0]
    assert tuple(spark.read.parquet(f"{run}/counts").collect()[0]) == (11, 10, 1, 3)
    lines = [line for f in glob.glob(f"{run}/batches/part-*") for line in open(f, encoding="utf-8")]
    assert sorted(json.loads(line).get("id", 0) for line in lines) == [0, 1, 2]


def test_bodies_with_text_after_the_object_are_not_landed(spark):
    bodies = [DETAILS_1, DETAILS_1 + "]", DETAILS_1 + "] trailing", DETAILS_1 + "] " + DETAILS_2, DETAILS_1 + "}"]
    resp = spark.createDataFrame([(i, i, "details", 1, 200, b, _t(i)) for i, b in enumerate(bodies)], API_RESPONSES)
    requests = spark.createDataFrame([(i, "manual", T0) for i in range(len(bodies))], FETCH_REQUESTS)
    assert [r["movie_id"] for r in I.land_films(requests, resp).collect()] == [0]
    assert I.ingestion_summary(requests, resp).first()["landed"] == 1
