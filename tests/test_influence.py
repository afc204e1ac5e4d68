"""Standing in the network of shared films against a dense solution."""

import numpy as np
import pytest

import marquee.queries as Q
from marquee.plans.influence import people_influence
from marquee.plans.people import film_credits
from marquee.schemas import FILM_LINES
from marquee.sources.tables import load_table
from tests.conftest import data_dir
from tests.test_people import _line


def _dense(credits):
    people = sorted({p for _, p in credits})
    films = sorted({f for f, _ in credits})
    on = np.zeros((len(films), len(people)))
    for film, person in credits:
        on[films.index(film), people.index(person)] = 1
    shared = on.T @ on
    np.fill_diagonal(shared, 0)
    sums = shared.sum(axis=1)
    passed = np.where(sums[:, None] > 0, shared / np.maximum(sums, 1)[:, None], 1 / len(people))
    value = np.linalg.solve(np.eye(len(people)) - 0.85 * passed.T, np.full(len(people), 0.15 / len(people)))
    return dict(zip(people, value, strict=True))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_influence_equals_the_dense_solution(spark, scale):
    base = data_dir(scale)
    credits = {(r["id"], r["person_id"]) for r in film_credits(load_table(spark, base, "film_batches")).collect()}
    expected = _dense(credits)
    rows = Q.people_influence(spark, base).collect()
    people = {r["person_id"]: (r["name"], r["films"]) for r in Q.build_people(spark, base).collect()}
    assert {r["person_id"]: (r["name"], r["films"]) for r in rows} == people
    assert {r["person_id"]: r["influence"] for r in rows} == {p: pytest.approx(v, rel=1e-5) for p, v in expected.items()}
    assert sum(r["influence"] for r in rows) == pytest.approx(1)


def test_people_without_partners(spark):
    a, b, c, d = ({"id": i, "name": "X"} for i in range(4))
    lines = [_line(1, 10, 1990, [a, a], [a]), _line(2, 11, 1990, [b]), _line(3, 12, 1990, [c], [d]), _line(4, 13, 1990, [b])]
    for some in (lines, lines[:2], lines[2:3]):
        got = {r["person_id"]: r["influence"] for r in people_influence(spark.createDataFrame(some, FILM_LINES)).collect()}
        credits = {(r["id"], r["person_id"]) for r in film_credits(spark.createDataFrame(some, FILM_LINES)).collect()}
        assert got == {p: pytest.approx(v, rel=1e-5) for p, v in _dense(credits).items()}
    assert people_influence(spark.createDataFrame([], FILM_LINES)).collect() == []
