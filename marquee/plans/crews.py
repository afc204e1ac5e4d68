"""Groups of people who keep making films together.

A group is what the people of some films have in common, so every group is an
intersection of films.  The first ones come from pairs of films; new groups are
intersected with films again until no other set of people appears.

Films are compared only when they may share enough people.  With everybody in one
order, rarest first, two lists that share k people also share two before the last
k - 2 places of each list.  Few films that share two people share no third, so whole
lists are looked up for little more than the films that form groups, and the people
with the most films rarely bring films together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.people import credited_people, film_credits
from marquee.schemas import SEP
from marquee.session import new_run_dir


def _met(groups: DataFrame, films: DataFrame, least: int) -> DataFrame:
    """Each group's people with the people of every film that may share `least` of them (`people`, `others`, `film`)."""
    seen = min(least, 2)

    def leading(table: DataFrame, key: str, people: str) -> DataFrame:
        places = F.greatest(F.size(people) - (least - seen), F.lit(0))
        return table.select(key, F.explode(F.slice(people, F.lit(1), places)).alias("person"))

    pairs = (leading(groups, "group", "people").join(leading(films, "film", "others"), "person")
             .groupBy("group", "film").agg(F.count(F.lit(1)).alias("seen")).filter(F.col("seen") >= seen).drop("seen"))
    return pairs.join(groups, "group").join(films, "film")


def recurring_crews(lines: DataFrame, min_people: int = 3, min_films: int = 2) -> DataFrame:
    """Groups of at least `min_people` people credited on at least `min_films` films together.

    Cast and crew count alike, and people are told apart by id.  Nobody can be
    added to a group without losing one of its films, so a smaller group has a row
    of its own only if it shares more films.  Returns person_ids in ascending order and
    their names, both joined by `|`, the number of people and of their films.
    """
    spark, run = lines.sparkSession, new_run_dir(lines.sparkSession, "crews")
    film_credits(lines).write.parquet(f"{run}/credits")
    credits = spark.read.parquet(f"{run}/credits")
    often = credits.groupBy("person_id").agg(F.count(F.lit(1)).alias("times"))
    # A film's people were one list when it landed.
    (credits.join(often.filter(F.col("times") >= min_films), "person_id").groupBy(F.col("id").alias("film"))
     .agg(F.array_sort(F.collect_list(F.struct("times", "person_id")))["person_id"].alias("others"))
     .filter(F.size("others") >= min_people).write.parquet(f"{run}/films"))
    films = spark.read.parquet(f"{run}/films")

    def name(people: Column) -> Column:
        return F.concat_ws(SEP, people.cast("array<string>"))

    pairs = _met(films.select(F.col("film").alias("group"), F.col("others").alias("people")), films, min_people).filter("group < film")
    groups, counted, turn = None, [], 0
    while True:
        shared = F.array_intersect("people", "others")
        # A group that shares all its people with a film is held by it; the films of the first turn are no groups yet.
        held = F.size(shared) == F.size("people") if turn else F.lit(False)
        found = (pairs.select(shared.alias("people"), held.alias("held")).filter(F.size("people") >= min_people)
                 .groupBy("people").agg(F.count_if("held").alias("films")).select(name(F.col("people")).alias("group"), "people", "films"))
        known = F.lit(False) if groups is None else F.col("known").isNotNull()
        if groups is not None:
            found = found.join(groups.select("group", F.lit(True).alias("known")), "group", "left")
        found.withColumn("known", known).write.parquet(f"{run}/groups-{turn}")
        found = spark.read.parquet(f"{run}/groups-{turn}")
        counted.append(found.filter(F.col("films") >= max(min_films, 1)))
        new = found.filter("not known").select("group", "people")
        if new.isEmpty():
            break
        groups = new if groups is None else groups.unionByName(new)
        pairs, turn = _met(new, films, min_people), turn + 1

    people = credited_people(credits).select("person_id", F.coalesce("name", F.lit("")).alias("name"))
    listed = F.array_sort(F.collect_list(F.struct("person_id", "name"))).alias("listed")
    return (reduce(DataFrame.unionByName, counted).select("group", "films", F.explode("people").alias("person_id")).join(people, "person_id")
            .groupBy("group", "films").agg(listed)
            .select(name(F.col("listed")["person_id"]).alias("person_ids"), F.concat_ws(SEP, F.col("listed")["name"]).alias("names"),
                    F.size("listed").alias("people"), "films"))
