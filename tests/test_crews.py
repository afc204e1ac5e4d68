"""Recurring groups against enumerating all intersections of films."""

import pytest

import marquee.queries as Q
from marquee.plans.crews import _met, recurring_crews
from marquee.plans.people import film_credits
from marquee.schemas import FILM_LINES
from marquee.sources.tables import load_table
from tests.conftest import data_dir
from tests.test_people import _line


def _enumerated(films, least, times):
    films, groups = list(films.values()), set()
    new = {a & b for i, a in enumerate(films) for b in films[:i]} if times > 1 else set(films)
    while new:
        groups |= new
        new = {g & f for g in new for f in films} - groups
    counts = {g: sum(g <= f for f in films) for g in groups if len(g) >= least}
    return {"|".join(map(str, sorted(g))): (len(g), n) for g, n in counts.items() if n >= times}


def _films(lines):
    films = {}
    for r in film_credits(lines).collect():
        films.setdefault(r["id"], set()).add(r["person_id"])
    return {k: frozenset(v) for k, v in films.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_equal_all_intersections(spark, scale):
    base = data_dir(scale)
    rows = Q.recurring_crews(spark, base).collect()
    assert {r["person_ids"]: (r["people"], r["films"]) for r in rows} == _enumerated(_films(load_table(spark, base, "film_batches")), 3, 2)
    names = {str(r["person_id"]): r["name"] or "" for r in Q.build_people(spark, base).collect()}
    assert rows and all(r["names"] == "|".join(names[p] for p in r["person_ids"].split("|")) for r in rows)


def test_groups_within_groups(spark):
    # Made-up films of people 1 to 12, with groups that only appear where three films meet.
    casts = [range(1, 9), [1, 2, 3, 4, 5, 9], [1, 2, 3, 6, 7, 10], [2, 3, 4, 11, 12, 1], [8, 9, 10], [8, 9, 10], [4, 5, 11], [12], []]
    lines = spark.createDataFrame([_line(i, i, 2000, [{"id": p, "name": "AB"[p % 2]} for p in cast]) for i, cast in enumerate(casts)], FILM_LINES)
    for least, times in ((3, 2), (2, 2), (3, 3), (4, 2)):
        got = recurring_crews(lines, least, times).collect()
        assert {r["person_ids"]: (r["people"], r["films"]) for r in got} == _enumerated(_films(lines), least, times)
    assert recurring_crews(lines.limit(0)).collect() == []


def test_films_that_share_one_person_are_not_compared(spark):
    # Person 1 is in every film; films 0 and 1 also share two others, all further films nobody.
    films = spark.createDataFrame([(i, [100 * i + 10, *([2, 3] if i < 2 else []), 1, *range(100 * i + 11, 100 * i + 14)]) for i in range(30)],
                                  "film long, others array<long>")
    groups = films.selectExpr("film as group", "others as people")
    for least in (3, 4):
        met = {(r["people"][0] // 100, r["film"]) for r in _met(groups, films, least).filter("group < film").collect()}
        assert met == {(0, 1)}
