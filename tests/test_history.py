"""Film versions, catalogue changes and actor-director pairs against plain-Python answers."""

import math

import pytest

import marquee.queries as Q
from marquee.operators.maintenance import catalog_changes
from marquee.plans.merge import dated_films
from marquee.schemas import CATALOG_COLUMNS
from marquee.sources.tables import load_table
from tests.conftest import data_dir

N = len(CATALOG_COLUMNS)


def _key(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_film_history_holds_every_version(spark, scale):
    base = data_dir(scale)
    landed = {}
    rows = dated_films(load_table(spark, base, "film_batches")).select(*CATALOG_COLUMNS, "landed_at", "line_id")
    for r in sorted(rows.collect(), key=lambda r: (r["landed_at"], r["line_id"])):
        landed.setdefault(r["id"], {})[r["landed_at"]] = tuple(r)[:N]
    expected = []
    for versions in landed.values():
        starts = []
        for at, row in versions.items():
            if not starts or starts[-1][0] != row:
                starts.append((row, at))
        ends = [at for _, at in starts[1:]] + [None]
        expected += [(*row, at, end) for (row, at), end in zip(starts, ends)]
    got = [tuple(r) for r in Q.film_history(spark, base).collect()]
    assert len(got) > len(landed)
    assert _key(got) == _key(expected)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def test_catalog_changes_name_the_differing_columns(spark):
    base = data_dir("odd")
    old = {r["id"]: r for r in Q.dedupe_films(spark, base).collect()}
    new = {r["id"]: r for r in Q.stream_latest_snapshot(spark, base).collect()}
    expected = {}
    for i in old.keys() | new.keys():
        if i not in old or i not in new:
            expected[i] = ("added" if i in new else "removed", None)
            continue
        names = "|".join(c for c in CATALOG_COLUMNS if not _same(old[i][c], new[i][c]))
        expected[i] = ("changed", names) if names else ("same", None)
    got = {r["id"]: (r["change"], r["changed_columns"]) for r in Q.catalog_changes(spark, base).collect()}
    assert got == expected
    merged = Q.upsert_catalog(spark, base).dropDuplicates(["id"])
    assert {r["change"] for r in catalog_changes(merged, merged).collect()} == {"same"}


def test_actor_director_pairs_share_films(spark):
    base = data_dir("odd")
    shared = {}
    for r in Q.dedupe_films(spark, base).collect():
        if r["director"] not in (None, "Unknown"):
            for actor in set(r["cast"].split("|")) - {""}:
                shared.setdefault((actor, r["director"]), []).append((r["revenue_musd"], r["vote_average"]))
    got = {(r["actor"], r["director"]): r for r in Q.actor_director_pairs(spark, base).collect()}
    assert got.keys() == {pair for pair, films in shared.items() if len(films) > 1}
    for pair, r in got.items():
        revenue, rating = ([v for v in column if v is not None] for column in zip(*shared[pair]))
        assert r["films"] == len(shared[pair])
        assert r["total_revenue_musd"] == (pytest.approx(sum(revenue)) if revenue else None)
        assert r["mean_rating"] == (pytest.approx(sum(rating) / len(rating)) if rating else None)
