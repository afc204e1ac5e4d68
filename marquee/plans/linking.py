"""Matches films of two sources that share no ids.

Films that agree on a telling combination, such as title and date or title and
director, are compared field by field.  A link is made where two films are each
other's best match.  Ids never inform a link, and neither do poster paths, which
may hold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import release_year
from marquee.functions.text import strip_ws
from marquee.schemas import SEP, UNKNOWN_DIRECTOR
from marquee.session import new_run_dir

#: A combination that more films of one source share tells too little to compare them all.
COMMON = 30
#: Score from which two films may be the same.
ENOUGH = 4.0

# Combinations that films are compared by, from `_described`.  A film without one of the values has no such combination.
_TELLING = (("title", "release_date", "cast"), ("cast",), ("title", "release_date"), ("title", "director"), ("title", "year", "runtime"),
            ("release_date", "director"), ("lead", "second", "year"), ("title", "lead"))


def _described(films: DataFrame, own: str) -> DataFrame:
    names = F.array_remove(F.array_distinct(F.split("cast", "\\" + SEP)), "")
    return films.select(
        F.col("id").alias(own), F.lower(strip_ws(F.coalesce("title", F.lit("")))).alias("title"), F.coalesce("release_date", F.lit("")).alias("release_date"),
        release_year("release_date").alias("year"), F.nullif("cast", F.lit("")).alias("cast"), names.alias("names"), F.get(names, F.lit(0)).alias("lead"),
        F.get(names, F.lit(1)).alias("second"), F.nullif("director", F.lit(UNKNOWN_DIRECTOR)).alias("director"), "runtime", "overview", "tagline",
        "genres", "original_language", F.nullif("production_companies", F.lit("")).alias("companies"), "budget_musd", "revenue_musd")


def _candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (source_id, catalog_id) that share a telling combination."""
    def keyed(films: DataFrame, own: str) -> DataFrame:
        keys = F.array(*[F.when(F.concat(*[F.col(c).cast("string") for c in fields]).isNotNull(), F.xxhash64(F.lit(i), *fields))
                         for i, fields in enumerate(_TELLING)])
        return films.select(own, F.explode(F.array_compact(keys)).alias("key"))

    left, right = keyed(left, "source_id"), keyed(right, "catalog_id")
    shared = (left.groupBy("key").count().filter(F.col("count") <= COMMON).select("key")
              .join(right.groupBy("key").count().filter(F.col("count") <= COMMON).select("key"), "key"))
    return left.join(shared, "key").join(right, "key").select("source_id", "catalog_id").distinct()


def _score() -> Column:
    """How much the films `a` and `b` agree; fields that one of them lacks say nothing."""
    a, b = F.col("a"), F.col("b")

    def agree(field: str, same: float, other: float | Column = 0.0) -> Column:
        return F.coalesce(F.when(a[field] == b[field], same).otherwise(other), F.lit(0.0))

    longer = F.greatest(F.length(a["title"]), F.length(b["title"]))
    spelling = F.when((a["title"] == "") | (b["title"] == ""), 0.0).when(F.levenshtein(a["title"], b["title"]) <= longer / 5, 2.0).otherwise(-2.0)
    shared = F.size(F.array_intersect(a["names"], b["names"])) / F.size(F.array_union(a["names"], b["names"]))
    people = F.when((F.size(a["names"]) > 0) & (F.size(b["names"]) > 0), 6 * shared - 1).otherwise(0.0)
    details = ("runtime", "overview", "tagline", "genres", "original_language", "companies", "budget_musd", "revenue_musd")
    # Films alike in all three are the same film, whatever else has been changed.
    whole = (a["title"] == b["title"]) & (a["release_date"] == b["release_date"]) & (a["cast"] == b["cast"])
    return (F.when(a["title"] == b["title"], F.when(a["title"] != "", 3.0).otherwise(0.0)).otherwise(spelling)
            + F.when((a["release_date"] == b["release_date"]) & (a["release_date"] != ""), 2.0).otherwise(agree("year", 1.0, -1.0))
            + agree("director", 1.5, -1.5) + people + sum(agree(c, 0.25) for c in details) + F.when(whole, 100.0).otherwise(0.0))


def link_films(source: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs (source_id, catalog_id) of films that both tables describe; both have one row per film.

    Each film has at most one link.  Two films are linked when they agree
    enough and neither agrees as much with any other; films that nothing tells
    apart stay without a link.  After that the films left are matched among
    themselves, until no pair is found.
    """
    spark, run = source.sparkSession, new_run_dir(source.sparkSession, "links")
    for films, own in ((source, "source_id"), (catalog, "catalog_id")):
        _described(films, own).write.parquet(f"{run}/{own}")
    left, right = (spark.read.parquet(f"{run}/{own}") for own in ("source_id", "catalog_id"))
    (_candidates(left, right).join(left.select("source_id", F.struct(*left.columns[1:]).alias("a")), "source_id")
     .join(right.select("catalog_id", F.struct(*right.columns[1:]).alias("b")), "catalog_id")
     .select("source_id", "catalog_id", F.round(_score(), 6).alias("score")).filter(F.col("score") >= ENOUGH).write.parquet(f"{run}/pairs"))
    pairs, turn = spark.read.parquet(f"{run}/pairs"), 0
    links = pairs.select("source_id", "catalog_id").limit(0)
    while True:
        _mutual(pairs).write.parquet(f"{run}/links-{turn}")
        found = spark.read.parquet(f"{run}/links-{turn}")
        if found.isEmpty():
            return links
        links, turn = links.unionByName(found), turn + 1
        pairs = pairs.join(found.select("source_id"), "source_id", "left_anti").join(found.select("catalog_id"), "catalog_id", "left_anti")


def _mutual(pairs: DataFrame) -> DataFrame:
    """The pairs in which each film is the other's only best match."""
    best = pairs.select("source_id", "catalog_id")
    for own, other in (("source_id", "catalog_id"), ("catalog_id", "source_id")):
        # Of equal matches, the one has the largest and the other the smallest id.
        top = pairs.groupBy(own).agg(F.max(F.struct("score", other)).alias("one"), F.max(F.struct("score", (-F.col(other)).alias(other))).alias("two"))
        only = top.filter(F.col("one")[other] == -F.col("two")[other]).select(own, F.col("one")[other].alias(other))
        best = best.join(only, [own, other], "left_semi")
    return best
