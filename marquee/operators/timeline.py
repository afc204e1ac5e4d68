"""Rows compared along time: each row's neighbour, and the state that held at a moment.

Both are windows over one period (such as a day) of a key, joined with one row
per period that carries over what the other periods hold.  A key with a large
share of all rows is so spread over as many tasks as it has periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def beside(rows: DataFrame, value: str, name: str, later: bool, keys: Sequence[str] = ("id",),
           at: str = "landed_at", period: str = "day") -> DataFrame:
    """Add as `name` the `value` of the next (`later`) or previous row of the same `keys`; NULL where there is none.

    `at` and the keys are never NULL, and rows of one key do not share a time.
    """
    def walk(c: str) -> Column:
        return F.col(c).desc() if later else F.col(c).asc()

    nearest = F.min_by if later else F.max_by
    rows = rows.withColumn("_period", F.date_trunc(period, at))
    edges = rows.groupBy(*keys, "_period").agg(nearest(value, at).alias("_edge")).select(
        *keys, "_period", F.lag("_edge").over(Window.partitionBy(*keys).orderBy(walk("_period"))).alias("_other_period"))
    same_period = F.lag(value).over(Window.partitionBy(*keys, "_period").orderBy(walk(at)))
    return (rows.withColumn("_same_period", same_period).join(edges, [*keys, "_period"])
            .withColumn(name, F.coalesce("_same_period", "_other_period")).drop("_same_period", "_other_period", "_period"))


def as_of(events: DataFrame, at: str, states: DataFrame, since: str, keys: Sequence[str] = ("id",),
          period: str = "day") -> DataFrame:
    """Every event with the state that held at its time.

    That is the state of the same `keys` with the latest `since` not after `at`;
    states of one key do not share a time.  Adds the states' other columns, all
    NULL where no state had begun or the event has no time or no key.  Events and
    states are sorted together, so a key's events are never paired with all its
    states.
    """
    added = [c for c in states.columns if c not in keys]
    known = states.dropna(subset=[*keys, since])
    rows = (events.select(*keys, F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"))
            .unionByName(known.select(*keys, F.col(since).alias("_at"), F.struct(*added).alias("_state")),
                         allowMissingColumns=True)
            .withColumn("_period", F.date_trunc(period, "_at")))
    before = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*keys, "_period")
               .agg(F.max_by("_state", F.when(F.col("_state").isNotNull(), F.col("_at"))).alias("_last"))
               .select(*keys, "_period", F.last("_last", ignorenulls=True).over(before).alias("_carried")))
    # A state that begins at the very time of an event comes first.
    so_far = Window.partitionBy(*keys, "_period").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    held = F.coalesce(F.last("_state", ignorenulls=True).over(so_far), F.col("_carried"))
    return (rows.join(carried, [*keys, "_period"], "left").withColumn("_held", held)
            .filter(F.col("_event").isNotNull())
            .select("_event.*", *[F.col("_held")[c].alias(c) for c in added]))
