"""Lines shared by documents against a plain count over small made-up texts."""

import random
import re

import pytest

from marquee.llm.line_dedup import LineRuns, drop_repeated_lines

SHORT, LONG = "a line of 19 chars.", "a line of 20 chars.."
ODD = [None, "", "\n", " \t\n\n", SHORT, LONG, LONG.upper() + " ", "\v" + LONG + "\r\nother", "É" * 20, "é" * 20, "É" * 20, "É" * 20 + "\n" + "É" * 20,
       "x" * 200_000, "x" * 200_000 + "\ny", "x" * 200_000]


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))


def _expected(rows):
    holders = {}
    for i, text in rows:
        for key in {_key(line) for line in (text or "").split("\n")}:
            holders.setdefault(key, []).append(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(_key(x)) < 20 or len(holders[_key(x)]) < 3 or i == max(holders[_key(x)])]
        out.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 4, 10])
def test_shared_lines_stay_in_one_document(spark, batches):
    draw = random.Random(5)
    common = [f"line number {i} of the common ones" for i in range(30)]
    texts = ODD + ["\n".join(draw.choices([*common, f"a line of its own, {i}", "short"], k=draw.randrange(9))) for i in range(300)]
    rows = [(7 * i - 400, text) for i, text in enumerate(texts)]
    # Columns named like the operator's own must neither clash nor multiply rows.
    docs = spark.createDataFrame([(*r, "k", 9) for r in rows], "doc_id long, text string, key string, n_lines int").repartition(5)
    got = drop_repeated_lines(docs, batches=batches)
    assert got.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in got.collect()) == _expected(rows)


def test_rows_that_share_an_id_or_have_none(spark):
    docs = spark.createDataFrame([(1, LONG), (1, LONG), (2, LONG), (None, LONG), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, drop_repeated_lines(docs).collect()), key=str)
    assert got == [(1, "", 1, 1), (1, "", 1, 1), (2, LONG, 1, 0), (None, LONG, 1, 0), (None, None, 1, 0)]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_runs_are_merged_in_levels_and_hold_each_line_once(spark, scratch):
    runs, seen = LineRuns(spark, f"{scratch}/runs", fanout=2), set()
    for batch in range(7):
        keys = [bytes([k]) for k in range(batch, 3 * batch + 2)]
        found = runs.add(spark.createDataFrame([(batch, k) for k in keys], "doc_id long, key binary")).collect()
        assert {bytes(r.key) for r in found} == seen & set(keys)
        seen |= set(keys)
        held = [bytes(r.key) for r in runs._read(runs.names()).filter("NOT known").collect()]
        assert len(held) == len(seen) and set(held) == seen
    assert runs.names() == ["run-1-4", "run-5-6", "run-7-7"]
