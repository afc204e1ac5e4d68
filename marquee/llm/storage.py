"""Intermediate tables in the session's shared folder, and batches that hold whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marquee.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the rows as a Parquet table under the session's checkpoint folder and read them back.

    The files outlive any executor and cut the lineage, so later steps never
    repeat the work."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that never cut a run of equal keys, from batches sorted by a non-null key."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1].as_py()
        start = pc.index(keys, keys[-1]).as_py()
        if start or (rest and rest[-1].column(key)[-1].as_py() != last):
            head = [*rest, batch.slice(0, start)] if start else rest
            yield pa.Table.from_batches(head)
            rest = []
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)
