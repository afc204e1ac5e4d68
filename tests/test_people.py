"""The people table on film documents made up for the test."""

import json
from datetime import datetime

from marquee.plans.people import build_people
from marquee.schemas import FILM_LINES


def _line(line_id, film, year, cast=(), crew=(), status="Released"):
    doc = {"id": film, "title": f"Film {film}", "status": status, "release_date": f"{year}-01-02",
           "credits": {"cast": list(cast), "crew": list(crew)}}
    return line_id, "batch_1.json", line_id, datetime(2026, 1, 1, 0, line_id), json.dumps(doc)


def test_people_are_told_apart_by_id(spark):
    ann, ann_b, other = {"id": 1, "name": "Ann"}, {"id": 1, "name": "Ann B"}, {"id": 2, "name": "Ann"}
    odd = [{"id": "3", "name": "Text id"}, {"id": 4.5, "name": "Fraction"}, {"id": None}, {"name": "No id"}, None]
    lines = [
        _line(1, 10, 1990, [{"id": 9, "name": "Left the film"}]),  # replaced by the next line
        _line(2, 10, 1999, [ann, ann_b, *odd], [{**ann_b, "job": "Director"}, {**other, "job": "director"}]),
        _line(3, 11, 2005, [ann], [{**other, "job": "Director"}, {"id": 5, "job": "Director"}]),
        _line(4, 12, 2010, [other], status="Planned"),  # not in the catalogue
        _line(5, 13, "soon", [{"id": 6, "name": "Undated"}]),
        (6, "batch_1.json", 6, datetime(2026, 1, 2), '{"id": 14, "title": "No credits", "status": "Released", "release_date": ""}'),
    ]
    got = {r["person_id"]: tuple(r)[1:] for r in build_people(spark.createDataFrame(lines, FILM_LINES)).collect()}
    assert got == {
        1: ("Ann", 2, 2, 1, 1999, 2005),
        2: ("Ann", 2, 0, 1, 1999, 2005),
        5: (None, 1, 0, 1, 2005, 2005),
        6: ("Undated", 1, 1, 0, None, None),
    }


def test_entries_that_are_no_object_leave_the_others(spark):
    lines = [_line(1, 10, 1990, [{"id": 1, "name": "Ann"}, "Bob", 7, ["x"], {"id": 2, "name": "Cy"}], [{"id": 1, "job": "Director"}, "x"])]
    got = {tuple(r)[:5] for r in build_people(spark.createDataFrame(lines, FILM_LINES)).collect()}
    assert got == {(1, "Ann", 1, 1, 1), (2, "Cy", 1, 1, 0)}


def test_no_lines_no_people(spark):
    assert build_people(spark.createDataFrame([], FILM_LINES)).collect() == []
