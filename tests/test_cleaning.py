"""The cleaning job against a plain-Python statement of its rules, on the
landed tables and on hand-written edge rows."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.plans.cleaning import build_catalog, catalog_rejects, clean_films
from marquee.schemas import CATALOG_COLUMNS, FILM_LINES
from marquee.sources.catalog import read_catalog, write_catalog
from marquee.sources.landing import read_raw, write_landing
from marquee.sources.tables import load_table
from tests.conftest import data_dir
from tests.duckdb_compare import rows_equal
from tests.cleaning_rules import clean, reject_reason


def _lines(base):
    return pq.read_table(f"{base}/film_batches.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_build_catalog_matches_plain_rules(spark, scale):
    base = data_dir(scale)
    expected = [r for r in (clean(x["line"]) for x in _lines(base)) if r is not None]
    got = [tuple(r) for r in build_catalog(load_table(spark, base, "film_batches")).collect()]
    ok, why = rows_equal(got, expected, ordered=False, tol=1e-12)
    assert ok, why


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_match_plain_rules(spark, scale):
    base = data_dir(scale)
    lines = _lines(base)
    expected = sorted((x["line_id"], x["batch_file"], x["line_no"], reject_reason(x["line"]))
                      for x in lines if reject_reason(x["line"]) is not None)
    got = sorted(tuple(r) for r in catalog_rejects(load_table(spark, base, "film_batches")).collect())
    assert got == expected
    kept = len([x for x in lines if clean(x["line"]) is not None])
    blank = len([x for x in lines if x["line"].strip() == ""])
    assert kept + len(got) + blank == len(lines)


def _doc(**changes):
    base = {"id": 1, "title": "Base", "status": "Released", "release_date": "2019-04-05", "budget": 100,
            "revenue": 300, "genres": [{"id": 1, "name": "Drama"}], "vote_count": 10, "vote_average": 7.0,
            "credits": {"cast": [{"name": "Ann Leeds"}], "crew": [{"job": "Director", "name": "Dee Rector"}]}}
    base.update(changes)
    return json.dumps(base)


# Made-up film documents for the test, each changing one thing of a valid film.
EDGE_LINES = [
    _doc(id=1),
    _doc(id=2, status="released"),
    _doc(id=3, status=None),
    _doc(id=4, title=""),
    _doc(id=5, title=None),
    _doc(id=6, release_date=""),
    _doc(id=7, release_date="2019-02-30"),
    _doc(id=8, release_date="2019-4-5"),
    _doc(id=9, release_date="2019-04-05T10"),
    _doc(id=10, budget=0, revenue=0),
    _doc(id=11, budget=-5, revenue=10),
    _doc(id=12, budget="100"),
    _doc(id=13, credits=None),
    _doc(id=14, credits={"cast": [], "crew": []}),
    _doc(id=15, credits={"cast": [], "crew": [{"job": "Director", "name": None}, {"job": "Director", "name": "B"}]}),
    _doc(id=16, belongs_to_collection={"id": 1, "name": None}),
    _doc(id=17, genres=None),
    _doc(id=18, unknown_key={"a": [1, 2]}),
    '{"id": 19, "status": "Released", "title": "t',  # truncated on purpose
    _doc(id="20"),
    "",
    "   ",
    _doc(id=21, release_date=None),
    _doc(id=22, credits={"cast": [{"name": "X"}], "crew": [{"job": "Director of Photography", "name": "C"}]}),
]


def _edge_frame(spark):
    rows = [(i + 1, "landing/edge/batch_1.json", i + 1, None, line) for i, line in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, FILM_LINES)


def test_edge_rows(spark):
    got = {r["id"]: r for r in build_catalog(_edge_frame(spark)).collect()}
    expected = [r for r in (clean(x) for x in EDGE_LINES) if r is not None]
    assert sorted(got) == sorted(e[0] for e in expected)
    for e in expected:
        assert tuple(got[e[0]]) == e
    assert got[4]["title"] == ""
    assert got[6]["release_year"] is None and got[7]["release_year"] is None
    assert got[8]["release_year"] == 2019 and got[9]["release_year"] == 2019
    assert got[10]["profit"] is None and got[10]["roi"] is None and got[10]["budget_musd"] is None
    assert got[11]["profit"] == 15 and got[11]["roi"] is None
    assert got[12]["budget_musd"] is None
    assert got[13]["cast"] == "" and got[13]["cast_size"] is None and got[13]["director"] == "Unknown"
    assert got[14]["director"] == "Unknown"
    assert got[15]["director"] == "Unknown"
    assert got[16]["belongs_to_collection"] is None
    assert got[17]["genres"] == ""
    assert got[22]["director"] == "Unknown"
    reasons = {r["line_id"]: r["reason"] for r in catalog_rejects(_edge_frame(spark)).collect()}
    assert reasons == {2: "not_released", 3: "not_released", 5: "missing_title", 19: "malformed",
                       20: "missing_id", 23: "missing_date"}


def test_landing_and_catalog_round_trip(spark, scratch):
    lines = _edge_frame(spark)
    landing = f"{scratch}/landing"
    write_landing(lines.filter(F.length("line") > 0).select(F.col("line").alias("document")), landing,
                  batch_size=5)
    raw = read_raw(spark, landing)
    sizes = [sum(1 for _ in open(f.replace("file://", ""), encoding="utf-8")) for f in raw.inputFiles()]
    assert max(sizes) <= 5 and sum(sizes) == len([x for x in EDGE_LINES if x])
    from_files = clean_films(raw).select(*CATALOG_COLUMNS)
    direct = build_catalog(lines)
    assert sorted(map(tuple, from_files.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    catalog = f"{scratch}/catalog"
    write_catalog(direct, catalog)
    back = read_catalog(spark, catalog)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    assert back.filter(F.col("release_year").isNull()).count() == 2


def test_missing_landing_folder_fails(spark, scratch):
    import os
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(FileNotFoundError):
        read_raw(spark, f"{scratch}/empty")


def test_dedupe_and_min_fields_options(spark):
    lines = _edge_frame(spark).union(_edge_frame(spark))
    assert build_catalog(lines).count() == 2 * build_catalog(_edge_frame(spark)).count()
    deduped = build_catalog(lines, dedupe=True)
    assert deduped.count() == deduped.select("id").distinct().count()
    assert build_catalog(_edge_frame(spark), min_fields=24).count() < build_catalog(_edge_frame(spark)).count()


def test_union_batches_by_name(spark):
    from marquee.sources.landing import union_batches
    a = spark.createDataFrame([(1, "x")], "id long, title string")
    b = spark.createDataFrame([("y", 2, 5.0)], "title string, id long, popularity double")
    rows = sorted(tuple(r) for r in union_batches(a, b, a).collect())
    assert rows == [(1, "x", None), (1, "x", None), (2, "y", 5.0)]


def test_year_counts_survive_the_partitioned_write(spark, scratch):
    from marquee.operators.summaries import year_partition_counts
    m = load_table(spark, data_dir("odd"), "film_catalog")
    write_catalog(m, f"{scratch}/stored")
    stored = read_catalog(spark, f"{scratch}/stored")
    assert [tuple(r) for r in year_partition_counts(stored).collect()] == \
        [tuple(r) for r in year_partition_counts(m).collect()]
    assert stored.filter(F.col("release_year").isNull()).count() == m.filter(F.col("release_year").isNull()).count()


def test_raw_batches_round_trip(spark, scratch):
    from marquee.sources.landing import parse_film_lines, write_raw_batches
    lines = load_table(spark, data_dir("odd"), "film_batches")
    raw = parse_film_lines(lines).filter(F.col("id").isNotNull())
    write_raw_batches(raw, f"{scratch}/raw", batch_size=50)
    back = read_raw(spark, f"{scratch}/raw")
    assert back.count() == raw.count()
    assert sorted(map(str, back.collect())) == sorted(map(str, raw.collect()))
    with pytest.raises(Exception):
        write_raw_batches(raw, f"{scratch}/raw")


def test_only_lines_of_exactly_one_object_are_films(spark):
    film = '{"id": %d, "title": "A", "status": "Released", "release_date": "2020-01-01", "vote_average": "NaN"}'
    lines = [film % 1, film % 2 + film % 3, film % 4 + " trailing", "[" + film % 5 + "]", "{'id': 6}", " " + film % 7 + " ",
             film % 8 + "]", film % 9 + "] trailing", film % 10 + "] " + film % 11, film % 12 + "}", film % 13 + "}} x"]
    table = spark.createDataFrame([(i, "f", i, x) for i, x in enumerate(lines)], "line_id long, batch_file string, line_no int, line string")
    kept = build_catalog(table).select("id", "vote_average").collect()
    assert sorted((r.id, r.vote_average) for r in kept) == [(1, None), (7, None)]
    assert {r.line_id: r.reason for r in catalog_rejects(table).collect()} == dict.fromkeys((1, 2, 3, 4, 6, 7, 8, 9, 10), "malformed")


def test_documents_with_line_breaks_are_landed_as_one_line(spark):
    from marquee.sources.landing import merge_document
    row = spark.createDataFrame([('{"id": 1,\n "title": "A"\r\n}', '{"cast":\n []}')], "details string, credits string")
    text = row.select(merge_document(row.details, row.credits).alias("x")).first().x
    assert "\n" not in text and "\r" not in text
    assert json.loads(text) == {"id": 1, "title": "A", "credits": {"cast": []}}


def test_drop_unused_keeps_every_field_the_catalogue_is_made_from(spark):
    from marquee.plans.cleaning import clean_films, drop_unused
    from marquee.schemas import RAW_FILM, UNUSED_RAW_FIELDS

    raw = spark.createDataFrame([], RAW_FILM)
    kept = drop_unused(raw)
    assert kept.columns == [c for c in raw.columns if c not in UNUSED_RAW_FIELDS]
    assert {"credits", "overview"} <= set(kept.columns)
    assert clean_films(kept).columns == clean_films(raw).columns
