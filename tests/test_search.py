"""Full-text search against a plain scorer, on made-up films."""

import math
import re

from marquee.operators.search import build_index, search_index

FILMS = [(1, "Harbor Storm", "A storm. The STORM hits a harbor-town!"), (2, "Storm", None), (3, "", ""), (4, "École d'été 2019", "storm_front, 2019"),
         (5, "Quiet", "Nothing here"), (6, "storms", "harbour"), (7, "Storm", None), (8, "ÉCOLE", "x" * 50 + " storm" * 300)]


def _expected(query):
    docs = {i: [w.lower() for w in re.findall(r"[^\W_]+", f"{t} {o or ''}")] for i, t, o in FILMS}
    mean, out = sum(map(len, docs.values())) / len(docs), []
    asked = {w.lower() for w in re.findall(r"[^\W_]+", query)}
    for i, words in docs.items():
        score = 0
        for w in asked & set(words):
            d, f = sum(w in x for x in docs.values()), words.count(w)
            score += math.log(1 + (len(docs) - d + 0.5) / (d + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
        if asked & set(words):
            out.append((-round(score, 9), i))
    return [(i, -s) for s, i in sorted(out)]


def test_ranks_equal_a_plain_scorer(spark, scratch):
    build_index(spark.createDataFrame(FILMS, "id long, title string, overview string"), f"{scratch}/index", folders=3)
    for query in ("harbor storm", "Storm storm HARBOR", "école", "ecole", "2019 d", "", " -_!", "absent", "front"):
        found = [(r["id"], round(r["score"], 9)) for r in search_index(spark, f"{scratch}/index", query).collect()]
        assert found == _expected(query), query


def test_a_search_reads_the_folders_of_its_words(spark, scratch):
    build_index(spark.createDataFrame(FILMS, "id long, title string, overview string"), f"{scratch}/index", folders=16)
    plan = search_index(spark, f"{scratch}/index", "storm")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan and "PushedFilters: [IsNotNull(word), EqualTo(word,storm)" in plan


def test_no_films(spark, scratch):
    build_index(spark.createDataFrame([], "id long, title string, overview string"), f"{scratch}/index")
    assert search_index(spark, f"{scratch}/index", "storm").collect() == []
