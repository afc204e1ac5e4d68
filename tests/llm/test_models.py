"""The learned parts of the corpus jobs: against enumeration, brute force and planted signs, and on odd rows."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.language import fit_languages, identify_languages, presence
from marquee.llm.mixing import mix_sources
from marquee.llm.neighbours import learn_router, nearest
from marquee.llm.packing import pack
from marquee.llm.quality import fit_quality, score_quality
from marquee.llm.toxicity import Chain, Words, _buckets, _judged, fit_toxicity, score_toxicity
from marquee.llm.url_filter import Rule, filter_urls

DRAW = np.random.default_rng(5)


def _chain():
    tables = DRAW.normal(0, 1, (4, 1 << 16))
    tables[:, 0] = 0  # no word
    return Chain(*tables, np.ones(1), np.zeros(1), np.array([[0.8, -0.5], [-0.7, 0.9]]))


def test_marginals_match_all_labellings():
    chain, size = _chain(), 6
    pull = DRAW.normal(size=(1, size))
    weights = {states: np.exp((pull[0] * states).sum() + sum(chain.steps[a, b] for a, b in zip(states, states[1:], strict=False)))
               for states in product((0, 1), repeat=size)}
    total = sum(weights.values())
    toxic, pairs = chain.marginals(pull, np.array([size]))
    for t in range(size):
        assert toxic[0, t] == pytest.approx(sum(w for s, w in weights.items() if s[t]) / total)
    assert pairs[0, 2, 1, 0] == pytest.approx(sum(w for s, w in weights.items() if s[2:4] == (1, 0)) / total)


def test_words_are_judged_as_in_one_long_chain():
    chain, sizes = _chain(), [200, 0, 1, 24, 25, 33]
    hashes, stems = DRAW.integers(0, 1 << 62, (2, sum(sizes))).astype(np.uint64)
    bounds, quiet = np.cumsum([0, *sizes]), np.zeros(sum(sizes), bool)
    marginal, evidence = _judged(chain, Words(quiet, quiet, hashes, stems, quiet, bounds))
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last > first:
            pull = chain.pull(_buckets(hashes[None, first:last]), _buckets(stems[None, first:last]), quiet[None, first:last])
            assert np.allclose(marginal[first:last], chain.marginals(pull, np.array([last - first]))[0][0], atol=0.05)
    assert evidence[:, 2].tolist() == sizes


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up texts: every fifth one insults with inflected forms of one made-up word."""
    def text(i):
        words = [f"w{chr(97 + x)}{chr(97 + y)}" for x, y in DRAW.integers(0, 26, (30, 2))]
        return " ".join(words[:20] + ([f"zorgle{chr(97 + i % 26)}{chr(97 + i // 26)}"] if i % 5 == 0 else []) + words[20:])
    return fit_toxicity(spark.createDataFrame([(text(i), int(i % 5 == 0)) for i in range(300)], "text string, label int"))


def test_rare_forms_of_a_toxic_word_are_found(spark, insults):
    rows = [(1, "wab wcd zorgleness wef"), (2, "wab wcd wef"), (3, None), (4, ""), (4, ""), (None, "zorgleful"), (5, "wab wcd " * 50_000 + "zorglesque")]
    docs = spark.createDataFrame([(*r, 0.5, "x") for r in rows], "doc_id long, text string, score double, label string")
    found = [(r.doc_id, r.score, [(s.start, s.end) for s in r.spans]) for r in score_toxicity(docs, insults).collect()]
    assert sorted((i or 0, s) for i, _, s in found) == [
        (0, [(0, 9)]), (1, [(8, 18)]), (2, []), (3, []), (4, []), (4, []), (5, [(400_000, 400_010)])]
    score = {i: s for i, s, _ in found}
    assert score[1] > 0.7 > 0.3 > score[2] and score[3] == score[4] and all(0 <= s <= 1 for s in score.values())
    assert score_toxicity(docs.limit(0), insults).count() == 0


def test_quality_of_odd_rows(spark):
    labelled = [("Plain sentences, one after another. " * (i % 9 + 1) if i % 2 else "$$ 1 !! " * (i % 7 + 1), i % 2) for i in range(100)]
    model = fit_quality(spark.createDataFrame([*labelled, ("no label", None)], "text string, label int"))
    rows = [(1, None), (2, ""), (2, ""), (None, "$$ 1 !! $$ 1 !! "), (3, "Plain sentences, one after another. " * 20_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    found = [(r.doc_id, r.score) for r in score_quality(docs, model).collect()]
    score = dict(found)
    assert len(found) == 5 and score[3] > 0.5 > score[None] and score[1] == score[2]
    assert score_quality(docs.limit(0), model).count() == 0


def test_languages_of_odd_rows(spark):
    spoken = {"aa": "baba dada gaga", "bb": "kiki titi pipi"}
    model = fit_languages(spark.createDataFrame([(f"{t} " * (i + 1), k) for k, t in spoken.items() for i in range(20)] + [("x", None), (None, "aa")], "text string, lang string"))
    rows = [(1, None), (2, ""), (3, "12 !? 34"), (4, "中文"), (5, "gaga baba"), (5, "gaga baba"), (6, "titi pipi " * 30_000), (None, "KIKI")]
    docs = spark.createDataFrame([(*r, "aa") for r in rows], "doc_id long, text string, lang_pred string")
    found = identify_languages(docs, model).collect()
    named = {r.doc_id: r.lang_pred for r in found}
    assert len(found) == 8 and all(0 <= r.score <= 1 for r in found)
    assert named.pop(4) in spoken and named == {1: "und", 2: "und", 3: "und", 5: "aa", 6: "bb", None: "bb"}
    assert identify_languages(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(docs.selectExpr("text", "lang_pred as lang").limit(0))).collect()} == {"und"}
    many = spark.range(10_000).selectExpr("id AS doc_id", "'' AS text")
    assert identify_languages(many, model).filter("lang_pred = 'und'").count() == 10_000


def test_presence_marks_every_document_by_itself():
    data = np.frombuffer(b"abcabc", np.uint8)
    one, other, none = presence(data, np.array([0, 3, 6, 6]))
    assert (one == other).all() and one.sum() == 6 and not none.any()


def test_trees_judge_unseen_hosts_by_their_signs(spark):
    def url(i, host):
        return f"http://h{chr(97 + i % 26)}.{host}/" + (f"{i * 7919}/{i * 104729}?a={i}&b={i}&c={i}" if i % 2 else "about/us")
    pages = [(i, url(i, ("good.test", "bad.test")[i % 2])) for i in range(1000)] + [(i, url(i, f"n{i}.org")) for i in range(1000, 1200)]
    pages += [(1, url(1, "bad.test")), (None, None)]
    table = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, site string, blocked int")
    found = filter_urls(table, [Rule("allow", "good.test", "/"), Rule("block", "bad.test", "/")]).collect()
    assert len(found) == 1202 and sum(r.page_id == 1 for r in found) == 2
    unseen = [r for r in found if r.page_id is not None and r.page_id >= 1000]
    assert all(r.rule is None for r in unseen)
    assert np.mean([(r.verdict == "block") == (r.page_id % 2 == 1) for r in unseen]) >= 0.9  # the commoner verdict is right in half
    assert filter_urls(table.limit(0), [Rule("allow", "good.test", "/")]).count() == 0


def test_learned_parts_find_the_neighbours(spark):
    centres = DRAW.normal(0, 5, (40, 12))
    points = centres[DRAW.integers(0, 40, 3000)] + DRAW.normal(0, 1, (3000, 12))
    _, visits = learn_router(points, 8, 0.95)
    assert visits < 8  # the clusters let a query skip parts
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + rows[:500]], "vec_id long, embedding array<double>, part int")  # some twice
    found = {}
    for r in nearest(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found.keys() == set(range(0, 3000, 50)) and all(len(set(ids)) == 10 for ids in found.values())
    hits = 0
    for query, ids in found.items():
        distance = ((points - points[query]) ** 2).sum(axis=1)
        distance[query] = np.inf
        hits += len({*ids} & {*np.argsort(distance)[:10].tolist()})
    assert hits / (10 * len(found)) >= 0.9
    assert nearest(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_mixing_and_packing_odd_rows(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s"), (2, None, None), (3, "", "t"), (4, "word " * 20_000, "t")]
    docs = spark.createDataFrame([(*r, 7, 8) for r in rows], "doc_id long, text string, source string, _time int, length int")
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and docs.exceptAll(mixed).isEmpty()
    packed = pack(docs).collect()
    assert sum(r.piece == 0 for r in packed) == len(rows)
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:], strict=False)) and sum(n for _, n in own) <= 2048
    assert pack(docs.limit(0)).count() == 0
