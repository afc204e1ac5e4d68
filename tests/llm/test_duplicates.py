"""Exact copies, near copies and repeated passages against brute force over small made-up texts."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import exact_dedup
from marquee.llm.exact_dedup import digest_state, drop_exact_duplicates, exact_duplicates
from marquee.llm.near_dedup import drop_near_duplicates, near_duplicates
from marquee.llm.repeats import remove_repeats, repeated_strings

SCHEMA = "doc_id long, text string"
ODD = [None, "", "  ", "a", "A", "a b", "b a", "é x", "éx", "x" * 3000, "x" * 3000]


def _table(spark, texts):
    # Columns named like the operators' own must neither clash nor get lost.
    rows = [(i, x, None, "k") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA + ", kept string, digest string").repartition(3)


def _exact(texts):
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return sorted((i, min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_also_when_different_texts_share_a_digest(spark, weak):
    texts = [*ODD, "a\x0bb ", "c", "dd", "e", "a  b"]
    options = {"digest": lambda text: F.length(text).cast("string")} if weak else {}
    assert sorted(map(tuple, exact_duplicates(_table(spark, texts), **options).collect())) == _exact(texts)


def test_only_texts_with_copies_leave_the_scan(spark, scratch, monkeypatch):
    texts, plans, stored = [*ODD, "a  b"], {}, exact_dedup.stored
    _table(spark, texts).write.parquet(f"{scratch}/docs")

    def planned(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(exact_dedup, "stored", planned)
    own, unset = (f"spark.sql.optimizer.runtime.bloomFilter.{name}" for name in ("numBits", "applicationSideScanSizeThreshold"))
    spark.conf.set(own, "4096")
    try:
        found = exact_duplicates(spark.read.parquet(f"{scratch}/docs"))
        assert sorted(map(tuple, found.collect())) == _exact(texts)
        assert (spark.conf.get(own), spark.conf.get(unset, None)) == ("4096", None)
    finally:
        spark.conf.unset(own)
    moving_texts = [plan for plan in plans.values() if re.search(r"Exchange hashpartitioning.*\n(.*\n)*.*FileScan parquet \[[^]]*text#", plan)]
    assert moving_texts and all("might_contain" in plan for plan in moving_texts)


def test_keyed_state_goes_on_with_new_files_and_passes_over_rare_digests(spark, scratch):
    schema, seen = "doc_id long, points int, digest string", []
    for rows in ([(5, 1, "a"), (2, 1, "b"), (3, 1, "c"), (4, 1, "c")], [(1, 1, "a"), (6, 2, "c"), (7, 1, "d")]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/prints")
        found = digest_state(spark, f"{scratch}/prints", schema, f"{scratch}/state", least=2)
        seen.append(sorted((r.digest, r.copies, r.stays.doc_id) for r in found.collect()))
    assert seen == [[("c", 2, 3)], [("a", 2, 1), ("c", 3, 6)]]
    everything = digest_state(spark, f"{scratch}/prints", schema, f"{scratch}/state")
    assert sorted((r.digest, r.copies) for r in everything.collect()) == [("a", 2), ("b", 1), ("c", 3), ("d", 1)]


def _near(texts, threshold=85):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= threshold * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
        if least == before:
            break
    return [(i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, least, strict=True))]


@pytest.mark.parametrize(("block", "anchors"), [(1000, 32), (5, 32), (5, 2), (5, 0)])
def test_near_copies_link_in_chains_and_across_blocks(spark, block, anchors):
    draw, texts = random.Random(3), list(ODD)
    for _ in range(8):
        words = [draw.choice("abcdefgh") * draw.randrange(1, 4) for _ in range(draw.randrange(3, 150))]
        for _ in range(draw.randrange(1, 20)):
            for _ in range(draw.randrange(0, 3)):
                words[draw.randrange(len(words))] = draw.choice("xyz") + str(draw.randrange(9))
            texts.append("\n ".join(words).upper() if draw.random() < 0.3 else " ".join(words))
    assert sorted(map(tuple, near_duplicates(_table(spark, texts), block_docs=block, anchors=anchors).collect())) == _near(texts)


def _without_repeats(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i: i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for i, b in enumerate(raw):
        gone = bytearray(len(b))
        for at in range(len(b) - length + 1):
            if seen[b[at: at + length]] > 1:
                gone[at: at + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        out.append((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("group", [20_000, 2])
def test_every_repeated_string_is_removed_and_nothing_else(spark, group):
    draw = random.Random(3)
    common, texts = "".join(draw.choice("abcd") for _ in range(400)), [*ODD, "a" * 30]
    for _ in range(50):
        text = "".join(draw.choice("abcdé") for _ in range(draw.randrange(0, 60)))
        for _ in range(draw.randrange(0, 3)):
            at = draw.randrange(0, 300)
            text += common[at: at + draw.randrange(5, 60)] + draw.choice("xyz") * draw.randrange(0, 15)
        texts.append(text)
    found = remove_repeats(_table(spark, texts), length=10, group_runs=group)
    assert sorted(map(tuple, found.collect())) == _without_repeats(texts, 10)


def test_dropping_copies_keeps_all_columns_and_takes_empty_tables(spark):
    docs = _table(spark, ["a b c d e f", "A b c d e f", "a b  c d e f", None])
    assert sorted(r.doc_id for r in drop_exact_duplicates(docs).collect()) == [1, 2, 3]
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [0, 3]
    assert drop_near_duplicates(docs).columns == drop_exact_duplicates(docs).columns == docs.columns
    empty = docs.limit(0)
    for operator in (exact_duplicates, near_duplicates, remove_repeats):
        assert operator(empty).count() == 0


def test_rows_with_repeated_or_missing_ids_are_all_returned(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "x"), (None, "a b c"), (None, None)], SCHEMA)
    for operator in (exact_duplicates, near_duplicates, remove_repeats):
        assert operator(docs).count() == 5


def test_one_row_of_each_text_stays_with_repeated_and_missing_ids(spark):
    rows = [(0, "a b"), (1, "ab"), (1, "only here"), (2, "twice"), (2, "twi ce"), (2, "twice"), (None, "c"), (None, "c"), (3, "c"), (None, "d"), (None, None), (4, " ")]
    docs = spark.createDataFrame([(*r, {"k": 1}) for r in rows], SCHEMA + ", more map<string,int>").repartition(3)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in left.collect()) == [
        ("0", "a b"), ("1", "only here"), ("2", "twi ce"), ("4", " "), ("None", "c"), ("None", "d")]
    assert drop_exact_duplicates(docs.union(docs)).count() == 6


@pytest.mark.parametrize("length", [1, 5, 8, 13, 40])
def test_radix_passes_leave_exactly_the_repeated_strings(length):
    draw = np.random.default_rng(length)
    part = draw.integers(0, 3, 90, np.uint8)
    data = np.concatenate([draw.integers(0, 256, 200, np.uint8), part, draw.integers(0, 3, 300, np.uint8), part, np.zeros(60, np.uint8)])
    starts = draw.permutation(len(data) - length + 1)
    strings = [data[s: s + length].tobytes() for s in starts]
    assert repeated_strings(data, starts, length).tolist() == [strings.count(s) > 1 for s in strings]
    assert repeated_strings(data, starts[:0], length).tolist() == []
