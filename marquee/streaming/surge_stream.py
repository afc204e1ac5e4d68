"""Films whose votes jump between two landed snapshots, watched while film lines stream in.

The stream appends every accepted snapshot's votes to a table; its checkpoint
makes that exactly-once, so a restart neither loses nor repeats one.  Alerts are
read from the table: each snapshot is compared with the one before it by landing
time.  A late line so takes its place, and an alert that it disproves is no
longer there the next time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.timeline import beside
from marquee.plans.cleaning import BUILT_SQL
from marquee.plans.merge import dated_films

_VOTES = "id long, landed_at timestamp, line_id long, title string, vote_count long"


def watch_votes(lines: DataFrame, votes: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the votes of every accepted line of the stream `lines` to the table at `votes`."""
    rows = dated_films(lines).select("id", "landed_at", "line_id", "title", "vote_count")
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")).start(votes)


def current_surges(spark: SparkSession, votes: str, growth_percent: int = 10, floor: int = 10) -> DataFrame:
    """The alerts over all lines that have arrived at `votes`."""
    return vote_surges(spark.read.schema(_VOTES).parquet(votes), growth_percent, floor)


def vote_surges(votes: DataFrame, growth_percent: int = 10, floor: int = 10) -> DataFrame:
    """Snapshots whose votes exceed the film's previous ones by `growth_percent` or more, those being at least `floor`.

    Of lines of a film that landed at the same time the highest line id counts;
    after that, snapshots without a vote count are passed over."""
    snapshots = (votes.groupBy("id", "landed_at").agg(F.max_by(F.struct("title", "vote_count"), "line_id").alias("newest"))
                 .select("id", "landed_at", "newest.*").filter(F.col("vote_count").isNotNull())
                 .withColumn("seen", F.struct("landed_at", "vote_count")))
    before, now = F.col("before.vote_count"), F.col("vote_count")
    grown = (now > before) & ((now - before) * 100 >= before * growth_percent)
    return (beside(snapshots, "seen", "before", later=False).filter((before >= floor) & grown)
            .select("id", "landed_at", "title", "vote_count", F.col("before.landed_at").alias("previous_landed_at"),
                    before.alias("previous_vote_count"), (now / before - 1).alias("growth")))


# DuckDB statement of the alerts, over a view `film_batches`.
VOTE_SURGES_SQL = f"""
WITH s AS (SELECT id, title, vote_count, landed_at AT TIME ZONE 'UTC' AS landed_at FROM (
             SELECT * FROM ({BUILT_SQL}) QUALIFY row_number() OVER (PARTITION BY id, landed_at ORDER BY line_id DESC) = 1)
           WHERE vote_count IS NOT NULL),
p AS (SELECT *, lag(landed_at) OVER w AS previous_landed_at, lag(vote_count) OVER w AS previous_vote_count
      FROM s WINDOW w AS (PARTITION BY id ORDER BY landed_at))
SELECT id, landed_at, title, vote_count, previous_landed_at, previous_vote_count, vote_count / previous_vote_count - 1 AS growth
FROM p WHERE previous_vote_count >= 10 AND vote_count > previous_vote_count AND vote_count * 10 >= previous_vote_count * 11
"""
