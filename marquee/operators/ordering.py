"""Ordering kernels: top-k with a rank, and positions in a sort order that
scale past one task.

`row_number()` over a window partitioned by a group sends the whole group to
one task, and over an unpartitioned window sends the whole table there.
`sorted_positions` instead range-partitions on (group, sort keys), so a hot
group is split across many tasks, and derives each row's position from
per-partition counts: one range shuffle plus a tiny aggregate.

The counts and the rows must see the same physical partitions, so the
range-partitioned, tagged rows are written once with a reliable checkpoint
(to the session's checkpoint folder) and both read that copy.  This also
cuts the lineage, so a lost executor never recomputes a different split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_root

POSITION = "_pos"


def sorted_positions(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = ()) -> DataFrame:
    """Add `_pos`, the 1-based position of each row within its `keys` group in `order`.

    Rows that tie on every `order` column get distinct, arbitrary positions
    among themselves.  The broadcast side holds one row per (range partition,
    group) pair, so it is bounded by partitions + groups; use this kernel for
    groupings with a bounded number of groups.
    """
    # A unique last sort key lets the range partitioner split runs of equal
    # keys (one hot value, or many copies of one row) across tasks.
    salted = df.withColumn("_salt", F.monotonically_increasing_id())
    sort = [F.col(k).asc() for k in keys] + list(order) + [F.col("_salt").asc()]
    tagged = (salted.repartitionByRange(*sort)
              .sortWithinPartitions(*sort)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), 33)))
    work_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    stats = tagged.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(F.col("_part").alias("_o_part"), *[F.col(k).alias(f"_k_{k}") for k in keys],
                           F.col("_first").alias("_o_first"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    on = tagged["_part"] == offsets["_o_part"]
    for k in keys:
        on = on & tagged[k].eqNullSafe(offsets[f"_k_{k}"])
    joined = tagged.join(F.broadcast(offsets), on=on, how="inner")
    pos = (F.col("_before") + F.col("_mid") - F.col("_o_first") + F.lit(1)).alias(POSITION)
    return joined.select(*[tagged[c] for c in df.columns], pos)


def with_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number an already limited result from 1 in `order`; ties get distinct numbers.

    The window has no partitioning, so use it only after a limit (or use
    `sorted_positions` for results of any size).
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str],
          rank_col: str = "rank") -> DataFrame:
    """The first `k` rows in `order`, numbered from 1 in `rank_col`.

    Spark plans `orderBy(...).limit(k)` as a distributed top-k
    (TakeOrderedAndProject); the rank window then sees only `k` rows.
    """
    return with_rank(df.select(*columns).orderBy(*order).limit(k), order, rank_col)


def tie_break(columns: Sequence[str], first: str = "id", skip: Sequence[str] = ()) -> list[Column]:
    """Tie-breaking sort keys: `first` ascending, then the other columns ascending, NULLs first."""
    keys = [F.col(first).asc_nulls_first()] if first else []
    return keys + [F.col(c).asc_nulls_first() for c in columns if c != first and c not in set(skip)]
