"""The state at a moment against a nested loop over small made-up rows."""

import random
from datetime import datetime, timedelta

from marquee.operators.timeline import as_of

T0 = datetime(2026, 1, 1)


def test_as_of_equals_a_nested_loop(spark):
    rng = random.Random(3)
    times = [T0 + timedelta(hours=7 * h) for h in range(40)]
    states = [(k, t, f"{k}-{i}") for k in range(5) for i, t in enumerate(rng.sample(times, 8))]
    events = [(rng.choice([*range(7), None]), rng.choice([*times, None]), i) for i in range(300)]
    got = as_of(spark.createDataFrame(events, "id int, at timestamp, n int"), "at",
                spark.createDataFrame([*states, (None, T0, "no key")], "id int, since timestamp, value string"), "since").collect()
    expected = {}
    for k, at, n in events:
        held = [(since, value) for key, since, value in states if at is not None and key == k and since <= at]
        expected[n] = (k, at, n, *max(held, default=(None, None)))
    assert len(got) == len(events) and {r["n"]: tuple(r) for r in got} == expected
    assert any(r["since"] == r["at"] is not None for r in got)


def test_events_and_states_are_never_paired(spark):
    events, states = spark.createDataFrame([], "id int, at timestamp"), spark.createDataFrame([], "id int, since timestamp")
    plan = as_of(events, "at", states, "since")._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
