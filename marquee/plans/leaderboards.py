"""Franchise and director leaderboards kept current as films are merged into the catalogue.

Each merge changes a few films.  Their old rows are taken out of the stored
totals and their new rows are added, so the catalogue is not counted again.
Revenue is summed as a decimal: what was added can be taken out without a
rounding error, however many merges follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.maintenance import replace_films
from marquee.operators.ordering import top_k
from marquee.plans.cleaning import UPSERT_CATALOG_SQL
from marquee.plans.merge import newest_films
from marquee.schemas import UNKNOWN_DIRECTOR
from marquee.sources.catalog import latest_version, publish_catalog
from marquee.sources.files import versions

_SUMS = ("films", "films_with_revenue", "revenue")


def board_totals(films: DataFrame) -> DataFrame:
    """Films, films with revenue and their revenue, per franchise and per known director (`board`, `name`)."""
    revenue = F.col("revenue_musd").try_cast("decimal(28,9)")
    franchise, director = F.col("belongs_to_collection"), F.nullif("director", F.lit(UNKNOWN_DIRECTOR))
    boards = F.array(F.struct(F.lit("franchise").alias("board"), franchise.alias("name")),
                     F.struct(F.lit("director").alias("board"), director.alias("name")))
    return (films.select(revenue.alias("revenue"), F.inline(boards)).filter(F.col("name").isNotNull())
            .groupBy("board", "name").agg(F.count(F.lit(1)).alias("films"), F.count("revenue").alias("films_with_revenue"),
                                          F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,9)").alias("revenue")))


def change_totals(totals: DataFrame, gone: DataFrame, new: DataFrame) -> DataFrame:
    """`totals` after the catalogue rows `gone` were replaced by `new`; names left without films have no row."""
    taken = board_totals(gone).select("board", "name", *[(-F.col(c)).alias(c) for c in _SUMS])
    return (totals.unionByName(taken).unionByName(board_totals(new)).groupBy("board", "name")
            .agg(*[F.sum(c).alias(c) for c in _SUMS]).filter(F.col("films") > 0)
            .withColumn("revenue", F.col("revenue").cast("decimal(38,9)")))


def _total() -> Column:
    return F.when(F.col("films_with_revenue") > 0, F.col("revenue").cast("double"))


def ranked_names(totals: DataFrame, n: int = 10, min_films: int = 2) -> DataFrame:
    """The `n` franchises, of at least `min_films` films, and the `n` directors that earned the most, with `rank`."""
    def board(name: str, least: int) -> DataFrame:
        rows = totals.filter((F.col("board") == name) & (F.col("films") >= least)).withColumn("total", _total())
        return top_k(rows, [F.round("total", 6).desc_nulls_last(), F.col("name").asc()], n, ["board", "name", "total"])

    return board("franchise", min_films).unionByName(board("director", 1)).select("board", "name", "rank")


def refresh_leaderboards(stored: DataFrame, lines: DataFrame, root: str, n: int = 10) -> DataFrame:
    """Merge `lines` into the catalogue `stored`, publish it under `root`, and return the boards that follow.

    One row per franchise and director of the merged catalogue: board, name,
    films, total_revenue_musd, and its rank among the first `n` after and before
    the merge, NULL outside them.  For a catalogue kept under `root` itself, pass
    `latest_catalog(spark, root)`: the totals stored with it are then carried on.
    They are counted anew where they are missing, as on the first merge or after
    a run that ended between storing the catalogue and its totals.
    """
    spark = stored.sparkSession
    current = latest_version(spark, root)
    before = (_stored_totals(spark, current) if current else None) or _store(board_totals(stored), current or f"{root.rstrip('/')}/first")
    newest = newest_films(lines)
    replaced = stored.join(newest.select("id"), "id", "left_semi")
    changed = change_totals(before, replaced, newest)
    after = _store(changed, publish_catalog(replace_films(stored, newest), root))
    rank, previous = ranked_names(after, n), ranked_names(before, n).withColumnRenamed("rank", "previous_rank")
    # Both ranked tables have 2n rows at most.
    return (after.join(F.broadcast(rank), ["board", "name"], "left").join(F.broadcast(previous), ["board", "name"], "left")
            .select("board", "name", "films", _total().alias("total_revenue_musd"), "rank", "previous_rank"))


def _folder(catalog: str) -> str:
    """Where the totals of a catalogue version lie: beside the versions, under the version's name."""
    root, name = catalog.rsplit("/", 1)
    return f"{root}/leaderboards/{name.replace('=', '-')}"


def _stored_totals(spark: SparkSession, catalog: str) -> DataFrame | None:
    done = versions(spark, _folder(catalog), "totals-")
    return spark.read.parquet(f"{_folder(catalog)}/totals-{done[-1]}") if done else None


def _store(totals: DataFrame, catalog: str) -> DataFrame:
    spark, folder = totals.sparkSession, _folder(catalog)
    path = f"{folder}/totals-{max(versions(spark, folder, 'totals-', complete=False), default=0) + 1}"
    totals.write.parquet(path)
    return spark.read.parquet(path)


# DuckDB statement of the refreshed boards, over views `film_catalog` and `film_batches`.
def _boards_sql(table: str) -> str:
    return f"""SELECT 'franchise' AS board, belongs_to_collection AS name, count(*) AS films, sum(revenue_musd) AS total
      FROM {table} WHERE belongs_to_collection IS NOT NULL GROUP BY belongs_to_collection
    UNION ALL SELECT 'director', director, count(*), sum(revenue_musd) FROM {table} WHERE director <> 'Unknown' GROUP BY director"""


def _ranks_sql(boards: str) -> str:
    return f"""SELECT board, name, row_number() OVER (PARTITION BY board ORDER BY round(total, 6) DESC NULLS LAST, name) AS rank
      FROM {boards} WHERE board = 'director' OR films >= 2 QUALIFY rank <= 10"""


REFRESH_LEADERBOARDS_SQL = f"""
WITH merged AS ({UPSERT_CATALOG_SQL}),
now AS ({_boards_sql('merged')}), earlier AS ({_boards_sql('film_catalog')}),
rank_now AS ({_ranks_sql('now')}), rank_earlier AS ({_ranks_sql('earlier')})
SELECT board, name, films, total AS total_revenue_musd, rank_now.rank AS rank, rank_earlier.rank AS previous_rank
FROM now LEFT JOIN rank_now USING (board, name) LEFT JOIN rank_earlier USING (board, name)
"""
