"""Running counts of landed API responses by endpoint and outcome class.

A response id counts once however often it arrives: the stream keeps the
ids it has seen in its state store (no watermark, so a late copy is still
recognised).  The counts are a small table (endpoints x classes) rewritten
after every micro-batch, which is idempotent if a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.ingest import classify
from marquee.schemas import API_RESPONSES


def read_response_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(API_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def outcome_counts(responses: DataFrame, max_retries: int = 5) -> DataFrame:
    """(endpoint, outcome, responses) over distinct response ids; works on a stream or a table."""
    distinct = responses.dropDuplicates(["response_id"])
    classed = distinct.withColumn("outcome", classify(max_retries=max_retries))
    return classed.groupBy("endpoint", "outcome").agg(F.count(F.lit(1)).alias("responses"))


def start_outcome_stream(responses: DataFrame, out_path: str, checkpoint: str,
                         once: bool = True) -> StreamingQuery:
    """Keep `out_path` holding the current counts, rewritten after each micro-batch."""

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.select("endpoint", "outcome", "responses").write.mode("overwrite").parquet(out_path)

    writer = (outcome_counts(responses).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write_counts))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


# DuckDB statement of the final counts, over a view `api_responses`.
OUTCOME_COUNTS_SQL = """
SELECT endpoint, outcome, count(*) AS responses FROM (
  SELECT DISTINCT ON (response_id) endpoint,
         CASE WHEN status = 200 THEN 'ok' WHEN status = 404 THEN 'not_found'
              WHEN status = 429 AND attempt <= 5 THEN 'retry' WHEN status = 429 THEN 'exhausted'
              ELSE 'error' END AS outcome
  FROM api_responses)
GROUP BY endpoint, outcome
"""
