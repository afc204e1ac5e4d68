"""Full-text search over film titles and overviews: a stored inverted index and BM25 ranking.

The index holds one row per film and word, in folders by a hash of the word, so
a search reads only the folders of its own words, however large the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.maintenance import DEDUPE_FILMS_SQL

#: How soon repeated words stop adding, and how far long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words(text: Column) -> Column:
    """The longest runs of letters and digits, in lower case; accents are kept."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _folder(word: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(folders)).cast("int")


def build_index(films: DataFrame, path: str, folders: int = 16) -> None:
    """Index the films, one row each, under `path`: `films` (id, title, length), `words` and one row of `totals`."""
    spark = films.sparkSession
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("overview", F.lit("")))
    films.select("id", "title", words(text).alias("words")).withColumn("length", F.size("words")).write.parquet(f"{path}/films")
    stored = spark.read.parquet(f"{path}/films")
    # All words of a film are in one task, so they are counted before the shuffle.
    (stored.select("id", "length", F.explode("words").alias("word")).groupBy("id", "length", "word").agg(F.count(F.lit(1)).alias("times"))
     .withColumn("folder", _folder(F.col("word"), folders)).hint("rebalance", "folder").sortWithinPartitions("folder", "word")
     .write.partitionBy("folder").parquet(f"{path}/words"))
    stored.agg(F.count(F.lit(1)).alias("films"), F.avg("length").alias("mean_length"), F.lit(folders).alias("folders")).write.parquet(f"{path}/totals")


def search_index(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Every film that holds a word of `query`: id, title and BM25 score, best match first, ties by id.

    Order, case and repeats of the query's words do not matter; without a word nothing is found."""
    totals = spark.read.parquet(f"{path}/totals").first()
    asked = spark.range(1).select(F.array_distinct(words(F.lit(query))).alias("w")).select(
        "w", F.transform("w", lambda w: _folder(w, totals["folders"])).alias("folders")).first()
    postings = spark.read.schema("id long, length int, word string, times long, folder int").parquet(f"{path}/words")
    hits = postings.filter(F.col("folder").isin(asked["folders"]) & F.col("word").isin(asked["w"]))
    held = hits.groupBy("word").agg(F.count(F.lit(1)).alias("held"))  # a row per word of the query
    rarity = F.log(1 + (totals["films"] - F.col("held") + 0.5) / (F.col("held") + 0.5))
    long = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(totals["mean_length"])
    score = F.sum(rarity * F.col("times") * (SATURATION + 1) / (F.col("times") + SATURATION * long))
    scores = hits.join(F.broadcast(held), "word").groupBy("id").agg(score.alias("score"))
    # Equal scores may differ in the last digits, by the order in which their parts were added.
    return (spark.read.parquet(f"{path}/films").select("id", "title").join(scores, "id")
            .orderBy(F.round("score", 9).desc(), "id"))


# DuckDB statement of the search for "harbor storm", over a view `film_catalog`.
TEXT_SEARCH_SQL = rf"""
WITH docs AS (SELECT id, title, list_transform(regexp_extract_all(title || ' ' || coalesce(overview, ''), '[\p{{L}}\p{{Nd}}]+'), lambda w: lower(w)) AS w
              FROM ({DEDUPE_FILMS_SQL})),
totals AS (SELECT count(*) AS n, avg(len(w)) AS a FROM docs),
hits AS (SELECT id, title, len(w) AS l, word, len(list_filter(w, lambda x: x = word)) AS f
         FROM docs, (SELECT unnest(['harbor', 'storm']) AS word) WHERE list_contains(w, word)),
held AS (SELECT word, count(*) AS d FROM hits GROUP BY word)
SELECT id, title, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
FROM hits JOIN held USING (word), totals GROUP BY id, title ORDER BY round(score, 9) DESC, id
"""
