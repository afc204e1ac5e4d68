"""Ranked search against a plain scorer over small made-up texts, and its tree against scoring every row."""

import math
import random
import re

import numpy as np
import pytest

from marquee.llm.lexical_search import BallTree, _Best, rank_documents, search_block

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, count):
    held = [(i, _terms(text)) for i, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    out = []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in x for _, x in held) + 1))) for t in set(_terms(text))}
        scores = []
        for i, words in held:
            m = 100 - 50 + (50 * len(words) * n_docs) // n_terms if n_terms else 0
            score = sum(w * ((10**9 * words.count(t)) // (1000 * words.count(t) + 20 * m)) for t, w in weight.items() if t in words)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("pass_terms", [1 << 16, 20])
def test_ranks_equal_a_plain_scorer(spark, pass_terms):
    draw = random.Random(11)
    words = [*"abcdefghij", "Ünder", "É", "é", "x1", "\u0085", "日本", "un der"]
    texts = [None, "", " .,;", "a", "A", "a", "a-b_c[d]", "b\x7fb\x1cb", "z" * 5000 + " a", "a b " * 20000]
    texts += [draw.choice(" ,.\n").join(draw.choices(words, k=draw.randrange(60))) for _ in range(250)]
    docs = [(3 * i - 50, t) for i, t in enumerate(texts)]
    items = [(1, "a b É ünder"), (2, None), (3, "..."), (4, "nowhere"), (5, "A a c d 日本 X1"), (6, "b \u0085 un der"), (7, " ".join(words))]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, size int").repartition(4)
    got = rank_documents(table, spark.createDataFrame(items, "item_id int, text string"), count=20, pass_terms=pass_terms)
    assert sorted(map(tuple, got.collect())) == _expected(docs, items, 20)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, "b c")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "a"), (9, "b"), (None, "a")], "item_id long, text string")
    got = rank_documents(docs, items).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in got) in ([(9, 1, 1), (9, 2, 1), (9, 3, 2)], [(9, 1, 2), (9, 2, 1), (9, 3, 1)])


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, item_id long, text string"), spark.createDataFrame([(1, 1, "a")], "doc_id long, item_id long, text string")
    assert [rank_documents(a, b).count() for a, b in ((none, none), (none, some), (some, none))] == [0, 0, 0]


def test_the_tree_passes_over_subtrees_and_loses_nothing():
    draw = np.random.default_rng(4)
    topic = np.repeat(np.arange(16), 64)  # documents of a topic share its terms
    impacts = draw.integers(0, 3, (1024, 160)) * (np.arange(160) // 10 == topic[:, None]) * 100_000.0
    weights = np.zeros((160, 32))
    for search in range(32):
        weights[draw.choice(10, 4, replace=False) + 10 * (search // 2), search] = draw.integers(1, 9000, 4)
    order = draw.permutation(1024)
    best = _Best(32, 5)
    scored = search_block(order, impacts[order], weights, best, leaf=32)
    assert scored < 0.5
    for search, found in enumerate(best.found):
        scores = impacts @ weights[:, search]
        expected = np.lexsort((np.arange(1024), -scores))[:5]
        assert found.tolist() == [[i, scores[i]] for i in expected if scores[i] > 0]


def test_no_row_lies_outside_its_balls():
    points = np.random.default_rng(6).random((500, 7))
    tree = BallTree(points, leaf=10)
    for centre, radius, rows in zip(tree.centres, tree.radii, tree.rows, strict=True):
        assert np.sqrt(((points[rows] - centre) ** 2).sum(axis=1)).max() <= radius
    assert sorted(np.concatenate([r for r, c in zip(tree.rows, tree.children, strict=True) if not c])) == list(range(500))
