"""Standing of people in the network of shared films.

Who works much with well-connected people stands high.  People pass their
value on to those they share films with, and a film hands it round: what
someone receives in a film is the film's sum less their own part.  Work so
grows with the credits, never with the pairs of people, although a large film
links everybody on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.people import credited_people, film_credits
from marquee.session import new_run_dir

#: Steps between two stored states, and how little the values may still change, relative to themselves.
STEPS, STILL = 2, 1e-5


def people_influence(lines: DataFrame, damping: float = 0.85) -> DataFrame:
    """Every person of `build_people` with name, films and influence, which sums to 1.

    Of N people, each has (1 - damping) / N plus `damping` times what they
    receive.  People pass on their value in proportion to the films shared;
    those who share none pass it to all N equally.
    """
    spark, run = lines.sparkSession, new_run_dir(lines.sparkSession, "influence")
    film_credits(lines).write.parquet(f"{run}/roles")
    roles = spark.read.parquet(f"{run}/roles")
    credited_people(roles).select("person_id", "name", "films").write.parquet(f"{run}/people")
    people, credits = spark.read.parquet(f"{run}/people"), roles.select("id", "person_id")
    others = credits.join(credits.groupBy("id").agg((F.count(F.lit(1)) - 1).alias("others")), "id")
    links = others.groupBy("person_id").agg(F.sum("others").alias("links"), F.count(F.lit(1)).alias("credits")).filter("links > 0")
    links.write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")
    n, (connected, all_links) = people.count(), links.agg(F.count(F.lit(1)), F.sum("links")).first()
    # Who shares no film receives only what their like pass to everybody, which is the same for all people.
    base = (1 - damping) / max(n, 1) / (1 - damping * (n - connected) / max(n, 1))
    # Without damping everyone would have a value in proportion to their links: a start near the end.
    start = base + damping * F.col("links") / F.lit(all_links or 1)
    values = links.withColumns({"value": start, "before": start})
    step, change, weight = 0, float("inf") if connected else 0.0, 1.0
    while change > STILL:
        for _ in range(STEPS):
            values = _passed_on(values, credits, base, damping, weight)
            step += 1
            weight = 1 / (1 - damping**2 * weight / (2 if step == 1 else 4))
        values.write.parquet(f"{run}/values-{step}")
        values = spark.read.parquet(f"{run}/values-{step}")
        change = values.agg(F.max(F.abs(F.col("value") - F.col("before")) / F.col("value"))).first()[0]
    return (people.join(values.select("person_id", "value"), "person_id", "left")
            .select("person_id", "name", "films", F.coalesce("value", F.lit(base)).alias("influence")))


def _passed_on(values: DataFrame, credits: DataFrame, base: float, damping: float, weight: float) -> DataFrame:
    """The values after everyone has passed theirs on once more.

    Sharing films is mutual, so the steps may overshoot by Chebyshev's `weight`s, which
    need about a third of the steps that plain repetition does."""
    part = F.col("value") / F.col("links")
    films = credits.join(values.select("person_id", part.alias("part")), "person_id").groupBy("id").agg(
        F.sum("part").alias("sum"), F.collect_list("person_id").alias("people"))  # a film's people were one list when it landed
    received = films.select("sum", F.explode("people").alias("person_id")).groupBy("person_id").agg(F.sum("sum").alias("received"))
    plain = base + damping * (F.col("received") - F.col("credits") * part)
    return values.join(received, "person_id").select(
        "person_id", "links", "credits", (weight * (plain - F.col("before")) + F.col("before")).alias("value"), F.col("value").alias("before"))
