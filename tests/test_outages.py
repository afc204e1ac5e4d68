"""Outages against a sorted scan in Python, on made-up responses."""

import random
from datetime import datetime, timedelta

from marquee.operators.outages import fetch_outages
from marquee.schemas import API_RESPONSES

T0 = datetime(2026, 3, 1, 22)


def _scan(rows, gap):
    rows = sorted({r[0]: (r[6], r[1], r[4] in (200, 404)) for r in rows}.values())
    outages = []
    for at, film, answer in rows:
        if not answer:
            if not outages or at - outages[-1][1] > timedelta(seconds=gap):
                outages.append([at, at, 0, set()])
            outages[-1][1] = at
            outages[-1][2] += 1
            outages[-1][3].add(film)
    return [(s, e, n, len(f), sum(answer and s <= at <= e for at, _, answer in rows)) for s, e, n, f in outages]


def test_outages_equal_a_sorted_scan(spark):
    draw, at, rows = random.Random(2), T0, []
    for i in range(600):
        at += timedelta(seconds=draw.choice([0, 1, 5, 31, 32, 32, 33, 60]))
        rows.append((i, draw.randrange(40), "details", draw.randrange(1, 8), draw.choice([200, 404, 429, 429, 500, None]), None, at))
    # An outage longer than an hour, and one after hours of silence.
    rows += [(1000 + i, 7, "credits", 1, 500, None, at + timedelta(days=1, seconds=30 * i)) for i in range(300)]
    rows += [(2000, 7, "credits", 1, 500, None, at + timedelta(days=3)), *rows[5:9]]
    table = spark.createDataFrame(rows, API_RESPONSES).repartition(5)
    for gap in (32, 0, 3600):
        assert sorted(map(tuple, fetch_outages(table, gap).collect())) == _scan(rows, gap)


def test_a_log_without_failures(spark):
    assert fetch_outages(spark.createDataFrame([(1, 1, "details", 1, 200, "{}", T0)], API_RESPONSES)).collect() == []
    assert fetch_outages(spark.createDataFrame([], API_RESPONSES)).collect() == []
