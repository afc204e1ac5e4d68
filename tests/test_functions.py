"""Column functions on hand-made values, and rankings and leaderboards against
a brute-force Python computation on random rows with NULLs, ties and repeats."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import columns as X
from marquee.operators import rankings as R
from marquee.operators import summaries as S
from marquee.schemas import CATALOG, CATALOG_COLUMNS


def test_release_dates(spark):
    rows = [("2019-04-05",), ("2019-4-5",), ("2019-04-05T10:00",), ("2019-02-30",), ("",), (None,),
            ("19-04-05",), ("2020-02-29",), ("2019-13-01",), ("0000-01-01",), ("abcd",)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(X.release_year("d")).collect()]
    assert got == [2019, 2019, 2019, None, None, None, None, 2020, None, None, None]


def test_money_profit_roi(spark):
    rows = [(100, 300), (0, 300), (100, 0), (-5, 10), (None, 10), (3, 3)]
    df = spark.createDataFrame(rows, "budget long, revenue long").select(
        X.to_millions(X.zero_to_null("budget")).alias("b"), X.profit("revenue", "budget").alias("p"),
        X.roi("revenue", "budget").alias("r"))
    got = [tuple(r) for r in df.collect()]
    assert got == [(1e-4, 200, 3.0), (None, None, None), (1e-4, None, None), (-5e-6, 15, None),
                   (None, None, None), (3e-6, 0, 1.0)]


def test_roi_pct(spark):
    df = spark.createDataFrame([(2.5,), (0.0,), (None,), (1.0,)], "roi double")
    assert [r[0] for r in df.select(X.roi_pct("roi")).collect()] == [150.0, 0.0, 0.0, 0.0]


def test_names_and_director(spark):
    df = spark.sql("""
        SELECT array(named_struct('name', 'A'), named_struct('name', CAST(NULL AS STRING)),
                     named_struct('name', 'B')) AS arr,
               CAST(NULL AS array<struct<name:string>>) AS none,
               array(named_struct('job', 'Producer', 'name', 'P'), named_struct('job', 'Director', 'name', 'D1'),
                     named_struct('job', 'Director', 'name', 'D2')) AS crew,
               array(named_struct('job', 'director', 'name', 'x')) AS lower_crew""")
    row = df.select(X.join_names("arr"), X.join_names("none"), X.first_director("crew"),
                    X.first_director("lower_crew"), X.credit_size("none"), X.credit_size("arr")).collect()[0]
    assert tuple(row) == ("A|B", "", "D1", "Unknown", None, 3)


values = st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, 2.0, 7.25, 10.0, 100.0]))
names = st.sampled_from(["A", "B", "C", "D"])


def _catalog(spark, rows):
    out = []
    for i, (rev, rating, votes, director, coll) in enumerate(rows):
        row = dict.fromkeys(CATALOG_COLUMNS)
        row.update(id=i % 7, title=f"T{i % 5}", revenue_musd=rev, vote_average=rating, vote_count=votes,
                   director=director, belongs_to_collection=coll, genres="", cast="",
                   production_companies="", production_countries="", spoken_languages="", release_date="x")
        out.append(tuple(row[c] for c in CATALOG_COLUMNS))
    return spark.createDataFrame(out, CATALOG)


def _key(v):
    return (0,) if v is None else (1, v)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, values, st.one_of(st.none(), st.integers(0, 20)),
                          st.one_of(st.none(), names), st.one_of(st.none(), names)), max_size=25))
def test_rankings_and_leaderboards_match_brute_force(spark, rows):
    m = _catalog(spark, rows)
    films = [(i % 7, f"T{i % 5}", r[0], r[1], r[2], r[3], r[4]) for i, r in enumerate(rows)]
    got = [tuple(x) for x in R.highest_revenue(m, k=5).select("id", "title", "revenue_musd").collect()]
    cand = sorted([(f[0], f[1], f[2]) for f in films if f[2] is not None],
                  key=lambda t: (-t[2], t[0], t[1]))
    assert got == cand[:5]
    got = [tuple(x) for x in R.highest_rated(m, k=5).select("id", "vote_average", "vote_count").collect()]
    cand = sorted([(f[0], f[3], f[4]) for f in films if f[3] is not None and f[4] is not None and f[4] >= 10],
                  key=lambda t: (-t[1], -t[2], t[0]))
    assert got == cand[:5]
    board = {}
    for f in films:
        d = f[5] if f[5] is not None else "Unknown"
        if d == "Unknown":
            continue
        b = board.setdefault(d, [0, None, []])
        b[0] += 1
        if f[2] is not None:
            b[1] = (b[1] or 0.0) + f[2]
        if f[3] is not None:
            b[2].append(f[3])
    expected = sorted(board.items(), key=lambda kv: (kv[1][1] is None, -(kv[1][1] or 0.0), kv[0]))[:10]
    got = S.top_directors(m).collect()
    assert [r["director"] for r in got] == [d for d, _ in expected]
    for r, (_, (n, total, ratings)) in zip(got, expected):
        assert r["films"] == n
        assert (r["total_revenue_musd"] is None) == (total is None)
        if total is not None:
            assert math.isclose(r["total_revenue_musd"], total)
        if ratings:
            assert math.isclose(r["mean_rating"], sum(ratings) / len(ratings))
        else:
            assert r["mean_rating"] is None
    counts = {r["movie_type"]: r["films"] for r in S.movie_type_counts(m).collect()}
    assert counts == {"Franchise": sum(f[6] is not None for f in films),
                      "Standalone": sum(f[6] is None for f in films)}
    assert m.filter(F.col("id").isNull()).count() == 0
