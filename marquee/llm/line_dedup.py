"""Removes lines that many documents share, keeping them in one.

The documents are taken in batches, those with the largest ids first.  Every
batch reduces its lines to hashes, merges them with the sorted runs of all
batches before it, and adds the hashes that no run holds as a run of its own.
Runs of one level are merged into one of the next when there are enough of
them, so a new batch never meets many.  The first batch with a line also names
the document that keeps it.  Only lines that were met again are counted, and
only their documents are rewritten; every line of the corpus travels as a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.session import new_run_dir
from marquee.sources.files import exists, list_subdirs

#: Batches that a corpus is taken in, and runs of one level that are merged.
BATCHES, FANOUT = 4, 3
_BLANKS = " \t\n\v\f\r"
_RUN = "key binary, keeper long, documents long, known boolean"


def line_key(line: str, min_chars: int) -> bytes | None:
    """Hash of the line without blanks at its ends and with A-Z in lower case; None when that is short."""
    line = line.strip(_BLANKS)
    return blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= min_chars else None  # bytes lower A-Z alone


class LineRuns:
    """Sorted runs of line hashes under a folder, in levels.

    A run is the folder `run-FIRST-LAST`, named for the batches it covers; one
    that was not written to the end does not count.  A merged run replaces those
    it covers, whose folders stay.
    """

    def __init__(self, spark: SparkSession, root: str, fanout: int = FANOUT):
        self.spark, self.root, self.fanout = spark, root, fanout

    def _covers(self, name: str) -> tuple[int, int]:
        first, last = name.removeprefix("run-").split("-")
        return int(first), int(last)

    def names(self) -> list[str]:
        """The runs that hold all lines, oldest first."""
        done, found = 0, []
        for name in sorted(list_subdirs(self.spark, self.root), key=lambda n: (self._covers(n)[0], -self._covers(n)[1])):
            if self._covers(name)[1] > done and exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                found.append(name)
                done = self._covers(name)[1]
        return found

    def _read(self, names: list[str]) -> DataFrame:
        rows = self.spark.createDataFrame([], _RUN)
        for name in names:
            rows = rows.unionByName(self.spark.read.schema(_RUN).parquet(f"{self.root}/{name}"))
        return rows

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        # Lines met before lie in a folder of their own, which readers of the run skip.
        rows.sortWithinPartitions("known", "key").write.partitionBy("known").parquet(f"{self.root}/run-{first}-{last}")

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of (doc_id, key) and return its lines that were met again: key, keeper and documents.

        `documents` counts those that hold the line besides its keeper."""
        batch = lines.groupBy("key").agg(F.max("doc_id").alias("own"), F.count(F.lit(1)).alias("documents"))
        before = self._read(self.names()).filter("NOT known").select("key", "keeper")
        number = 1 + max((self._covers(n)[1] for n in list_subdirs(self.spark, self.root)), default=0)
        self._write(batch.join(before, "key", "left").select(
            "key", F.coalesce("keeper", "own").alias("keeper"), "documents", F.col("keeper").isNotNull().alias("known")), number, number)
        again = self._read([f"run-{number}-{number}"]).filter("known OR documents > 1").select(
            "key", "keeper", (F.col("documents") - F.when(F.col("known"), 0).otherwise(1)).alias("documents"))
        self._compact()
        return again

    def _compact(self) -> None:
        """Merge the newest runs while `fanout` of them are of one level."""
        while True:
            newest = self.names()[-self.fanout:]
            sizes = {last - first for first, last in map(self._covers, newest)}
            if len(newest) < self.fanout or len(sizes) > 1:
                return
            merged = self._read(newest).filter("NOT known").repartition("key")
            self._write(merged, self._covers(newest[0])[0], self._covers(newest[-1])[1])


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = BATCHES) -> DataFrame:
    """`docs` without the lines that at least `min_docs` documents hold, except in the one with the largest doc_id.

    Lines are equal when their texts are, after blanks at both ends are removed
    and A-Z is in lower case; those of fewer than `min_chars` characters always
    stay.  `text` becomes the lines left, joined by line breaks, and n_lines (before) and
    n_dropped are added, in place of columns of these names.  A null or empty
    text is one empty line.  Every row counts as a document, also when rows share
    an id, and rows without an id are returned as they are and not counted."""
    spark = docs.sparkSession
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("doc_id").isNotNull())
    bounds = known.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = sum((F.when(F.col("doc_id") < F.lit(int(b)), 1).otherwise(0) for b in bounds), F.lit(0))

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, keys, batch_of = [], [], []
            for doc, text, number in zip(part["doc_id"].to_pylist(), part["text"], part["batch"].to_pylist(), strict=True):
                found = {line_key(line, min_chars) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [doc] * len(found)
                keys += found
                batch_of += [number] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(batch_of, pa.int32())],
                                             ["doc_id", "key", "batch"])

    lines = stored(known.withColumn("batch", batch).mapInArrow(hashed, "doc_id long, key binary, batch int"), "lines")
    runs = LineRuns(spark, new_run_dir(spark, "line-runs"))
    again = None
    for number in range(batches):
        found = runs.add(lines.filter(F.col("batch") == number).drop("batch"))
        again = found if again is None else again.unionByName(found)
    common = again.groupBy("key").agg(F.max("keeper").alias("keeper"), F.sum("documents").alias("others")).filter(F.col("others") >= min_docs - 1)
    dropped = (lines.join(common, "key").filter(F.col("doc_id") != F.col("keeper"))
               .groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set("key").alias("_keys")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewritten(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, keys, strict=True):
            whole = (text or "").split("\n")
            drop = set() if drop is None else set(map(bytes, drop))
            left = [line for line in whole if line_key(line, min_chars) not in drop] if drop else whole
            rows.append(("\n".join(left) if drop else text, len(whole), len(whole) - len(left)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.join(dropped.hint("merge"), docs["doc_id"] == dropped["_doc_id"], "left")
    return (joined.withColumn("_new", rewritten("text", "_keys"))
            .select(*[docs[c] for c in others], "_new.text", "_new.n_lines", "_new.n_dropped")
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))
