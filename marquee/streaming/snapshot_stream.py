"""The newest landed snapshot of every film, kept current as lines stream in.

Each micro-batch is cleaned and reduced to its newest row per film by (landed_at,
line_id); rejected lines never enter.  Readers compare the batches by the same
order, so a late line with an older landing time never wins and the stream
itself keeps no state.

The snapshot table is merge-on-read, so a micro-batch costs in proportion to
its changes, not to the table:

* `changes/batch_id=N` holds the rows of micro-batch N; a replayed batch
  overwrites its own folder, so restarts neither lose nor repeat rows.
* `compacted/upto=N` holds the full snapshot as of batch N, which the stream
  writes every so many batches.  Change folders up to N are not read again.
* The current snapshot is the newest row per id over the latest compacted
  version plus the change folders after it (pruned by `batch_id`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.maintenance import latest_per_id
from marquee.plans.merge import dated_films
from marquee.schemas import CATALOG_COLUMNS
from marquee.sources.files import exists, versions

SNAPSHOT_COLUMNS = (*CATALOG_COLUMNS, "landed_at")
_UPTO = "upto="


def latest_snapshots(lines: DataFrame) -> DataFrame:
    """Newest accepted snapshot per film id, as one aggregation."""
    return latest_per_id(dated_films(lines)).select(*SNAPSHOT_COLUMNS, "line_id")


def _compacted(spark: SparkSession, root: str) -> int | None:
    return max(versions(spark, f"{root}/compacted", _UPTO), default=None)


def _snapshot_with_order(spark: SparkSession, root: str) -> tuple[DataFrame | None, int | None]:
    root = root.rstrip("/")
    upto = _compacted(spark, root)
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(f"{root}/compacted/{_UPTO}{upto}"))
    if exists(spark, f"{root}/changes"):
        changes = spark.read.parquet(f"{root}/changes")
        if upto is not None:
            changes = changes.filter(F.col("batch_id") > F.lit(upto))
        parts.append(changes.drop("batch_id"))
    if not parts:
        return None, upto
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return latest_per_id(rows).select(*SNAPSHOT_COLUMNS, "line_id"), upto


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current snapshot table (one row per film id)."""
    snap, _ = _snapshot_with_order(spark, root)
    if snap is None:
        raise FileNotFoundError(f"no snapshot under {root}")
    return snap.select(*SNAPSHOT_COLUMNS)


def compact_snapshot(spark: SparkSession, root: str) -> int:
    """Fold every change folder into a new compacted version; returns the batch id it covers."""
    root = root.rstrip("/")
    batches = versions(spark, f"{root}/changes", "batch_id=")
    if not batches:
        raise FileNotFoundError(f"no change folder under {root}")
    upto = max(batches)
    snap, done = _snapshot_with_order(spark, root)
    if done == upto:  # a replayed batch, or nothing new since the last time
        return upto
    snap.write.mode("overwrite").parquet(f"{root}/compacted/{_UPTO}{upto}")
    return upto


def start_snapshot_stream(lines: DataFrame, snapshot_root: str, checkpoint: str,
                          once: bool = True, compact_every: int = 50) -> StreamingQuery:
    """Keep the merge-on-read snapshot under `snapshot_root` current, folding the changes
    into a compacted version after every `compact_every` micro-batches."""
    root = snapshot_root.rstrip("/")

    def record_changes(batch: DataFrame, batch_id: int) -> None:
        latest_snapshots(batch).write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            compact_snapshot(batch.sparkSession, root)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(record_changes)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()
