"""The cleaning job as a stream: landed lines in, catalogue rows appended.

Cleaning is row-by-row (no aggregation), so every micro-batch is cleaned on
its own and appended; the final table is the same multiset of rows the batch
job makes, whatever the arrival order.  Rows go to a Parquet file sink
partitioned by release year and rejected lines to a quarantine sink; both
sinks commit through their own checkpoint, which makes them exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.plans.cleaning import build_catalog, reject_lines
from marquee.schemas import CATALOG_COLUMNS, FILM_LINES


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> DataFrame:
    """Landed lines (Parquet files under the folder `source`, optionally only those matching `glob`) as a stream."""
    reader = spark.readStream.schema(FILM_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def start_catalog_stream(lines: DataFrame, catalog_path: str, quarantine_path: str, checkpoint_root: str,
                         once: bool = True) -> list[StreamingQuery]:
    """Start the two streams: cleaned rows to `catalog_path`, rejected lines to `quarantine_path`.

    With `once`, each stream processes what has landed and stops.
    """
    root = checkpoint_root.rstrip("/")
    rows = build_catalog(lines).select(*CATALOG_COLUMNS)
    catalog = _trigger(rows.writeStream.format("parquet").partitionBy("release_year")
                       .option("checkpointLocation", f"{root}/catalog")
                       .outputMode("append"), once).start(catalog_path)
    rejects = _trigger(reject_lines(lines).writeStream.format("parquet")
                       .option("checkpointLocation", f"{root}/quarantine")
                       .outputMode("append"), once).start(quarantine_path)
    return [catalog, rejects]
