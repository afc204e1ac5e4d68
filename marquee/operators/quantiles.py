"""Exact and approximate quantiles and box-plot statistics per group.

Exact quantiles take two passes and store nothing.  A sketch first gives, per
group, a narrow range of values around each wanted rank.  One aggregation then
counts the values inside the ranges one by one and everything between them as
a whole, so the running counts give exact ranks.  No task ever holds a whole
group, unlike Spark's `percentile`, which keeps every distinct value of a group
in one task's memory.  Approximate quantiles use Spark's `percentile_approx`
(a Greenwald-Khanna sketch merged map-side).

Box statistics follow the usual plotting defaults: quartiles by linear
interpolation between order statistics, whiskers at the furthest values
within 1.5 IQR of the box (never inside it), and everything beyond the
whiskers counted as outliers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE = "_v"


def _qname(p: float) -> str:
    return "_q" + str(p).replace(".", "_")


def _values(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, F.col(value).cast("double").alias(VALUE)).filter(F.col(VALUE).isNotNull())


def _with_group(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to each row the columns of its group; `groups` has one row per group, so it is broadcast."""
    if not keys:
        return (rows.withColumn("_one", F.lit(1))
                .join(F.broadcast(groups.withColumn("_one", F.lit(1))), "_one").drop("_one"))
    named = groups.withColumnsRenamed({k: f"_g_{k}" for k in keys})
    on = [rows[k].eqNullSafe(named[f"_g_{k}"]) for k in keys]
    return rows.join(F.broadcast(named), on=on).drop(*[f"_g_{k}" for k in keys])


def _running_counts(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str],
                    accuracy: int) -> DataFrame:
    """Per group the values near each wanted rank as (keys, n, `_at`, `_upto`), where `_upto`
    counts the group's values up to and including `_at`.

    A range reaches four times the sketch's error to each side of its rank, so it
    holds that rank and the next.  A group of at most `accuracy` values, where
    such a range would span less than a rank, is counted value by value.
    """
    vals = _values(df, value, keys)
    margin = 4.0 / accuracy
    edges = [e for p in probs for e in (max(p - margin, 0.0), min(p + margin, 1.0))]
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(VALUE).alias("_min"), F.max(VALUE).alias("_max"),
        F.percentile_approx(VALUE, edges, accuracy).alias("_edges"))
    large = F.col("n") > F.lit(accuracy)
    ranges = sketch.select(*keys, "n", *[
        c for i in range(len(probs)) for c in (
            F.when(large, F.col("_edges")[2 * i]).otherwise(F.col("_min")).alias(f"_lo{i}"),
            F.when(large, F.col("_edges")[2 * i + 1]).otherwise(F.col("_max")).alias(f"_hi{i}"))])
    v = F.col(VALUE)
    inside, below = F.lit(False), [F.lit(None).cast("double")]
    for i in range(len(probs)):
        inside = inside | v.between(F.col(f"_lo{i}"), F.col(f"_hi{i}"))
        below.append(F.when(F.col(f"_hi{i}") < v, F.col(f"_hi{i}")))
    # Values between ranges are counted together, right after the range below them.
    counts = (_with_group(vals, ranges, keys)
              .select(*keys, "n", F.when(inside, v).otherwise(F.greatest(*below, below[0])).alias("_at"),
                      (~inside).alias("_between"))
              .groupBy(*keys, "n", "_at", "_between").agg(F.count(F.lit(1)).alias("_c")))
    upto = Window.partitionBy(*keys).orderBy("_at", "_between").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("_upto", F.sum("_c").over(upto)).filter(~F.col("_between"))


def _at_rank(rank: Column) -> Column:
    return F.min(F.when(F.col("_upto") >= rank, F.col("_at")))


def interpolated_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                           keys: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Exact quantiles by linear interpolation (the p-quantile of sorted x_1..x_n is
    x_j + f (x_{j+1} - x_j), h = (n - 1) p + 1, j = floor(h), f = h - j).

    Returns one row per group with at least one non-NULL value: keys, `n`,
    and one column per probability named `_q0_25` etc.  `accuracy` changes how
    many values are counted one by one, never the answer.
    """
    def place(p: float) -> Column:
        return (F.col("n") - F.lit(1)).cast("double") * F.lit(float(p)) + F.lit(1.0)

    picks = []
    for p in probs:
        j = F.floor(place(p))
        picks += [_at_rank(j).alias(f"{_qname(p)}_lo"), _at_rank(F.least(j + 1, F.col("n"))).alias(f"{_qname(p)}_hi")]
    out = _running_counts(df, value, probs, keys, accuracy).groupBy(*keys).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"), *picks)
    return out.select(*keys, "n", *[
        (F.col(f"{_qname(p)}_lo") + (place(p) - F.floor(place(p)))
         * (F.col(f"{_qname(p)}_hi") - F.col(f"{_qname(p)}_lo"))).alias(_qname(p)) for p in probs])


def discrete_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                       keys: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Exact lower quantiles: the smallest observed value v with at least p * n values <= v."""
    picks = [_at_rank(F.ceil(F.col("n").cast("double") * F.lit(float(p)))).alias(_qname(p)) for p in probs]
    return _running_counts(df, value, probs, keys, accuracy).groupBy(*keys).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"), *picks)


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = (),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (observed values, rank error at most n / accuracy) and exact `n`."""
    v = F.col(value).cast("double")
    agg = df.filter(v.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_qs"))
    return agg.select(*keys, "n", *[F.col("_qs")[i].alias(_qname(p)) for i, p in enumerate(probs)])


BOX_COLUMNS = ("n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def _fences(quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(*keys, "n", F.col("_q0_25").alias("q1"), F.col("_q0_5").alias("median"),
                            F.col("_q0_75").alias("q3")).select(
        "*", (F.col("q1") - F.lit(1.5) * iqr).alias("_lo_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_hi_fence"))


def box_stats(df: DataFrame, value: str, keys: Sequence[str] = (), exact: bool = True,
              accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics of `value` per group: n, q1, median, q3, whiskers and outlier count.

    A value is an outlier exactly when it lies outside the 1.5 IQR fences, so
    whiskers and outlier counts come from one conditional aggregation after a
    broadcast join of the (one row per group) fences.
    """
    probs = (0.25, 0.5, 0.75)
    quart = (interpolated_quantiles(df, value, probs, keys) if exact
             else approx_quantiles(df, value, probs, keys, accuracy))
    fences = _fences(quart, keys)
    x = F.col(VALUE)
    out = _with_group(_values(df, value, keys), fences, keys).groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in ("n", "q1", "median", "q3")],
        F.min(F.when(x >= F.col("_lo_fence"), x)).alias("_in_lo"),
        F.max(F.when(x <= F.col("_hi_fence"), x)).alias("_in_hi"),
        F.count_if((x < F.col("_lo_fence")) | (x > F.col("_hi_fence"))).alias("n_outliers"))
    return out.select(*keys, F.coalesce("n", F.lit(0)).alias("n"), "q1", "median", "q3",
                      F.least("q1", "_in_lo").alias("whisker_lo"),
                      F.greatest("q3", "_in_hi").alias("whisker_hi"), "n_outliers")


def box_outliers(df: DataFrame, value: str, keys: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """The rows drawn as outliers: value outside the 1.5 IQR fences of its group (exact quartiles)."""
    fences = _fences(interpolated_quantiles(df, value, (0.25, 0.5, 0.75), keys), keys)
    rows = _with_group(df.filter(F.col(value).isNotNull()), fences.select(*keys, "_lo_fence", "_hi_fence"), keys)
    x = F.col(value)
    return rows.filter((x < F.col("_lo_fence")) | (x > F.col("_hi_fence"))).select(*keys, *carry)
