"""Quantile kernels and box statistics against NumPy, including a group that
holds most rows, ties, single values and repartitioned input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators.ordering import sorted_positions
from marquee.operators.quantiles import (approx_quantiles, box_outliers, box_stats, discrete_quantiles,
                                         interpolated_quantiles)


def _frame(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(v)) for v in rng.lognormal(0, 1, 3000)]
    rows += [("ties", float(v)) for v in [1, 1, 1, 2, 2, 3, 3, 3, 3, 10]]
    rows += [("one", 5.0), ("pair", 1.0), ("pair", 2.0), ("nulls", None), ("nulls", 4.0)]
    rows += [("hot", float(v)) for v in [0.0, -1.0, 50.0, 50.0]]
    return spark.createDataFrame(rows, "g string, v double")


def _groups(df):
    out = {}
    for r in df.collect():
        if r["v"] is not None:
            out.setdefault(r["g"], []).append(r["v"])
    return {k: np.array(sorted(v)) for k, v in out.items()}


def _box(x):
    q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    lo = min(q1, x[x >= q1 - 1.5 * iqr].min())
    hi = max(q3, x[x <= q3 + 1.5 * iqr].max())
    return len(x), q1, med, q3, lo, hi, int(((x < lo) | (x > hi)).sum())


@pytest.mark.parametrize("parts", [1, 7])
def test_interpolated_quantiles_match_numpy(spark, parts):
    df = _frame(spark).repartition(parts)
    got = {r["g"]: r for r in interpolated_quantiles(df, "v", (0.25, 0.5, 0.75, 0.9), ("g",)).collect()}
    for g, x in _groups(df).items():
        expected = np.quantile(x, [0.25, 0.5, 0.75, 0.9])
        row = got[g]
        assert row["n"] == len(x)
        assert np.allclose([row["_q0_25"], row["_q0_5"], row["_q0_75"], row["_q0_9"]], expected, rtol=1e-12)


def test_discrete_median_is_lower_median(spark):
    df = _frame(spark)
    got = {r["g"]: r["_q0_5"] for r in discrete_quantiles(df, "v", (0.5,), ("g",)).collect()}
    for g, x in _groups(df).items():
        assert got[g] == x[int(np.ceil(len(x) / 2)) - 1]
    assert got["pair"] == 1.0


def test_global_quantile_without_keys(spark):
    df = _frame(spark)
    x = np.array(sorted(r["v"] for r in df.collect() if r["v"] is not None))
    row = interpolated_quantiles(df, "v", (0.5,)).collect()[0]
    assert row["n"] == len(x) and row["_q0_5"] == pytest.approx(np.median(x), rel=1e-12)
    empty = df.filter(F.lit(False))
    assert [tuple(r) for r in interpolated_quantiles(empty, "v", (0.5,)).collect()] == [(0, None)]


def test_sorted_positions_are_a_permutation(spark):
    df = _frame(spark).filter(F.col("v").isNotNull()).repartition(5)
    pos = sorted_positions(df, [F.col("v").asc()], ("g",)).collect()
    by_group = {}
    for r in pos:
        by_group.setdefault(r["g"], []).append((r["_pos"], r["v"]))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        values = [v for _, v in items]
        assert values == sorted(values)


def test_box_stats_match_numpy(spark):
    df = _frame(spark)
    got = {r["g"]: r for r in box_stats(df, "v", ("g",)).collect()}
    for g, x in _groups(df).items():
        exp = _box(x)
        r = got[g]
        assert (r["n"], r["n_outliers"]) == (exp[0], exp[6])
        assert np.allclose([r["q1"], r["median"], r["q3"], r["whisker_lo"], r["whisker_hi"]], exp[1:6], rtol=1e-12)
    outliers = box_outliers(df, "v", ("g",), ("v",)).groupBy("g").count().collect()
    assert {r["g"]: r["count"] for r in outliers} == {g: _box(x)[6] for g, x in _groups(df).items() if _box(x)[6]}


def test_approx_quantiles_within_rank_error(spark):
    df = _frame(spark)
    got = {r["g"]: r for r in approx_quantiles(df, "v", (0.25, 0.5, 0.75), ("g",), accuracy=10000).collect()}
    for g, x in _groups(df).items():
        n = len(x)
        for p, c in ((0.25, "_q0_25"), (0.5, "_q0_5"), (0.75, "_q0_75")):
            v = got[g][c]
            assert v in set(x)
            lo = np.searchsorted(x, v, "left") + 1
            hi = np.searchsorted(x, v, "right")
            assert lo - (0.001 * n + 1) <= p * n <= hi + (0.001 * n + 1)


def test_hot_value_is_split_across_tasks(spark):
    rows = [("g", 6.5)] * 4000 + [("g", float(v)) for v in range(100)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    # Small shuffles are merged by adaptive execution; switch that off to see the split.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        pos = sorted_positions(df, [F.col("v").asc()], ("g",))
        sizes = pos.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set(key, before)
    assert max(r["count"] for r in sizes) < 4000
    assert sorted(r["_pos"] for r in pos.collect()) == list(range(1, len(rows) + 1))
    got = interpolated_quantiles(df, "v", (0.25, 0.5, 0.75), ("g",)).collect()[0]
    x = np.array(sorted(v for _, v in rows))
    assert np.allclose([got["_q0_25"], got["_q0_5"], got["_q0_75"]], np.quantile(x, [0.25, 0.5, 0.75]))


@pytest.mark.parametrize("parts", [1, 9])
def test_narrow_ranges_hold_the_wanted_ranks(spark, parts):
    """With a coarse sketch most values are counted as a whole, and the quantiles stay exact."""
    rng = np.random.default_rng(3)
    groups = {"spread": rng.normal(0, 5, 6000), "steps": rng.integers(0, 12, 5001).astype(float),
              "hot": np.concatenate([np.full(3000, 2.5), rng.random(1500)]), "limit": rng.random(100),
              "above": rng.random(101), "sorted": np.arange(4000.0)}
    rows = [(g, float(v)) for g, x in groups.items() for v in x]
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    probs = (0.0, 0.25, 0.5, 0.75, 0.99, 1.0)
    exact = {r["g"]: r for r in interpolated_quantiles(df, "v", probs, ("g",), accuracy=100).collect()}
    lower = {r["g"]: r for r in discrete_quantiles(df, "v", probs, ("g",), accuracy=100).collect()}
    for g, x in groups.items():
        assert exact[g]["n"] == lower[g]["n"] == len(x)
        assert np.allclose(list(exact[g])[2:], np.quantile(x, probs), rtol=1e-12)
        ranks = [max(int(np.ceil(len(x) * p)), 1) - 1 for p in probs]
        assert list(lower[g])[2:] == list(np.sort(x)[ranks])


def test_defining_quantiles_stores_nothing(spark):
    from pathlib import Path

    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    folder = Path(root.removeprefix("file:"))
    before = set(folder.rglob("*"))
    box_stats(_frame(spark), "v", ("g",)).collect()
    assert set(folder.rglob("*")) == before
