"""Packing, mixing, URL rules, neighbours and the classifiers, on small made-up rows and held-out labels."""

import os
import zlib
from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marquee.llm import queries as Q
from marquee.llm.mixing import mix_sources, mixing_schedule
from marquee.llm.near_dedup import band_count
from marquee.llm.neighbours import nearest
from marquee.llm.packing import Encoder, fullest, pack, sequences
from marquee.llm.quality import encode, fit_quality, score_quality
from marquee.llm.toxicity import fit_toxicity, score_toxicity
from marquee.llm.url_filter import filter_urls
from marquee.sources import load_table
from tests.conftest import data_dir


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


TOKENIZER = Tokenizer.from_file(_file("byte_bpe_50k.json"))
with open(_file("byte_bpe_50k.tiktoken"), "rb") as ranks:
    ENCODER = Encoder(ranks.read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["the", " ", "  ", "\n", "\t", "'s", "12", "!!", "é", "中", "\xa0", "\x1c", "<|endoftext|>"]) | st.text(max_size=4)))
def test_word_by_word_encoding_gives_the_tokenizers_ids(parts):
    text = "".join(parts)
    assert list(array("I", ENCODER.encode(text))) == TOKENIZER.encode(text, add_special_tokens=False).ids


@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), max_size=5), st.integers(0, 30))
def test_fullest_combination_matches_trying_all(counts, room):
    sums = {0}
    for length, copies in counts.items():
        sums = {s + n * length for s in sums for n in range(copies + 1)}
    chosen = fullest(counts, room)
    assert all(n <= counts[length] for length, n in chosen.items())
    assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_packed_sequences_hold_every_token_once(spark):
    texts = ["a b c " * n for n in range(0, 60, 3)] + [None, "", "x"]
    packed = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=32, with_ids=True).cache()
    rows, whole = packed.collect(), {r.sequence_id: r.ids for r in sequences(packed).collect()}
    for i, text in enumerate(texts):
        ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in whole[r.sequence_id][r.offset: r.offset + r.length]] == ids
        assert all(r.length == 32 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start: r.start + r.length], "<u4").tobytes()) for r in own)
    assert sum(map(len, whole.values())) == sum(r.length for r in rows)
    assert len(whole) <= sum(r.length for r in rows) / 32 + 1


def test_mixing_reads_everything_and_evens_the_sources(spark):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 10 else "small" if i % 20 else None) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing_schedule(docs, max_repetition=2.0).cache()
    assert plan.select("doc_id").distinct().count() == 1000
    read = {r.source: (r.times, r.most) for r in plan.groupBy("source").agg(
        (F.count("*") / F.countDistinct("doc_id")).alias("times"), F.max("epoch").alias("most")).collect()}
    assert read["big"] == (1, 0) and 1.8 <= read["small"][0] <= 2 and 1.8 <= read[""][0] <= 2
    mixed = mix_sources(docs, max_repetition=2.0)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().exceptAll(plan.groupBy("doc_id").count()).isEmpty()
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixing_reads_documents_without_words(spark):
    rows = [(i, "w" if i % 50 == 0 else " ", "big" if i % 10 else "small") for i in range(1, 500)] + [(500, "w w " * 20, "big")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    assert mixing_schedule(docs).select("doc_id").distinct().count() == 500
    assert mix_sources(docs).select("doc_id").distinct().count() == 500


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("https://A.Example.com/en/1?x=/", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://x.net/es/a#b://c", "x.net", "/es/a", "net/es/", "block"),
    ("http://x.com?u=/en/", "x.com", "", None, None), ("x.com/en/", "", "", None, None), (None, "", "", None, None)])
def test_longest_fitting_rule_wins(spark, url, host, path, rule, verdict):
    row = filter_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), Q.URL_RULES).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_neighbours_match_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(300, 8)).round(1)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (304, points[0].tolist())]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    points = {i: np.array(p) for i, p in rows if i < 300 or i == 304}
    for query in (0, 100, 200):
        want = sorted((float(np.sqrt(((p - points[query]) ** 2).sum())), i) for i, p in points.items() if i != query)[:10]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == [i for _, i in want]
    assert {r.query_id for r in found} == {0, 100, 200}


def test_classifiers_on_held_out_labels(spark):
    base = data_dir("sf0.1")
    labels = load_table(spark, base, "labels")
    right = F.avg((F.col("predicted") == F.col("label")).cast("int"))
    for job, label, least in ((Q.document_quality, "quality", 0.98), (Q.toxic_documents, "toxic", 0.95)):
        found = job(spark, base).filter("held_out").join(labels.withColumnRenamed(label, "label"), "doc_id").cache()
        assert found.agg(right).first()[0] >= least
        if label == "toxic":
            hits, named, wanted = found.agg(F.sum(F.col("predicted") * F.col("label")), F.sum("predicted"), F.sum("label")).first()
            assert hits / named >= 0.95 and hits / wanted >= 0.85
    found = Q.document_languages(spark, base).filter("held_out").join(load_table(spark, base, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.98


def test_scoring_without_labels_and_with_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "é!"), (3, "a" * 100_000)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string, label int")
    assert {r.score for r in score_quality(docs, fit_quality(none)).collect()} == {1.0}
    assert {r.score for r in score_toxicity(docs, fit_toxicity(none)).collect()} == {0.0}


def test_training_data_has_no_near_copies_from_80_percent_up(spark):
    texts = [" ".join(f"{mark}{i}" for i in range(words)) for mark, words in (("a", 104), ("a", 84), ("b", 104), ("b", 83))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # 80 of 100 shingles are shared by the first two texts, 79 of 100 by the others.
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()) == [0, 2, 3]


@pytest.mark.parametrize("threshold", [70, 80, 85, 99, 100])
def test_bands_find_pairs_at_the_threshold(threshold):
    assert (1 - (threshold / 100) ** 6) ** band_count(threshold) < 1e-6


def test_pipeline_runs_on_odd_tables(spark):
    base = data_dir("odd")
    docs = load_table(spark, base, "documents")
    packed = corpus_pipeline.run(spark, base)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_a_stretch_counts_the_same_in_a_long_text():
    stretch = np.frombuffer(b"Some plain words, said twice. " * 33 + b"The end.. ", np.uint8)
    alone, _ = encode(stretch, np.array([0, 1000]))
    among, counts = encode(np.tile(stretch, 500), np.array([0, 500_000]))
    assert counts.tolist() == [500] and np.allclose(among, alone, atol=0.05)  # the pair of bytes at the cut may differ
