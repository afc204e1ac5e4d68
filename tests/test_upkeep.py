"""De-duplication, merging new lines, the populated filter and the report's composition."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators import maintenance as M
from marquee.operators import rankings as R
from marquee.operators import summaries as S
from marquee.plans.merge import merge_lines
from marquee.plans.report import kpi_report
from marquee.sources.catalog import latest_catalog, publish_catalog
from marquee.sources.tables import load_table
from tests.conftest import data_dir
from tests.cleaning_rules import clean


def test_merge_replaces_relanded_films_and_is_idempotent(spark, scratch):
    base = data_dir("odd")
    stored = load_table(spark, base, "film_catalog")
    lines = load_table(spark, base, "film_batches")
    root = f"{scratch}/catalog"
    merge_lines(stored, lines, root)
    merged = latest_catalog(spark, root).collect()
    path = merge_lines(latest_catalog(spark, root), lines, root)

    def key(rows):
        return sorted((tuple(r) for r in rows), key=str)

    assert path.endswith("version=2")
    assert key(merged) == key(latest_catalog(spark, root).collect())
    best = {}
    for r in pq.read_table(f"{base}/film_batches.parquet").to_pylist():
        row = clean(r["line"])
        if row is not None and (row[0] not in best or (r["landed_at"], r["line_id"]) > best[row[0]][0]):
            best[row[0]] = ((r["landed_at"], r["line_id"]), row)
    kept = [tuple(r) for r in stored.collect() if r["id"] not in best]
    assert key(merged) == key(kept + [v[1] for v in best.values()])


def test_failed_merge_leaves_the_catalogue_readable(spark, scratch):
    rows = load_table(spark, data_dir("sf0.001"), "film_catalog").limit(20)
    root = f"{scratch}/catalog"
    publish_catalog(rows, root)
    broken = rows.withColumn("title", F.raise_error(F.lit("the merge fails here")).cast("string"))
    with pytest.raises(Exception, match="the merge fails here"):
        publish_catalog(broken, root)
    assert latest_catalog(spark, root).count() == 20
    # An executor lost for good can leave a version without its completion mark.
    publish_catalog(rows.limit(5), root)
    (Path(publish_catalog(rows.limit(3), root)) / "_SUCCESS").unlink()
    assert latest_catalog(spark, root).count() == 5


def test_rankings_return_further_columns(spark):
    m = load_table(spark, data_dir("sf0.001"), "film_catalog")
    plain, wide = R.highest_rated(m), R.highest_rated(m, extra=["budget_musd", "release_year"])
    assert wide.columns == [*plain.columns, "budget_musd", "release_year"]
    assert [r["vote_average"] for r in wide.collect()] == [r["vote_average"] for r in plain.collect()]


def test_dedupe_keeps_most_voted(spark):
    m = load_table(spark, data_dir("odd"), "film_catalog")
    d = M.dedupe_films(m)
    assert d.count() == m.select("id").distinct().count()
    top = m.groupBy("id").agg(F.max("vote_count").alias("vc"))
    joined = d.join(top, "id")
    assert joined.filter(~F.col("vote_count").eqNullSafe(F.col("vc"))).count() == 0


def test_report_sections_repeat_their_queries(spark):
    m = load_table(spark, data_dir("sf0.01"), "film_catalog")
    rep = kpi_report(m).cache()
    sections = {r["section"] for r in rep.select("section").distinct().collect()}
    assert len(sections) == 16
    top = rep.filter((F.col("section") == "highest_revenue") & (F.col("metric") == "revenue_musd"))
    assert [(r["rank"], r["entity"], r["value_num"]) for r in top.orderBy("rank").collect()] == \
        [(r["rank"], r["title"], r["revenue_musd"]) for r in R.highest_revenue(m).collect()]
    fr = rep.filter((F.col("section") == "top_franchises") & (F.col("metric") == "films"))
    assert [(r["rank"], r["entity"], r["value_num"]) for r in fr.orderBy("rank").collect()] == \
        [(r["rank"], r["collection"], float(r["films"])) for r in S.top_franchises(m).collect()]
    ga = rep.filter((F.col("section") == "search_genres_actor") & (F.col("metric") == "genres"))
    assert [r["rank"] for r in ga.orderBy("rank").collect()] == list(range(1, R.search_genres_actor(m).count() + 1))
    gs = rep.filter(F.col("section") == "general_stats")
    assert gs.filter(F.col("rank").isNotNull() | F.col("entity").isNotNull()).count() == 0
    assert gs.count() == 4


def test_find_films_criteria(spark):
    m = load_table(spark, data_dir("sf0.01"), "film_catalog")
    assert R.find_films(m).count() == m.count()
    hits = R.find_films(m, genres=["Action"], cast=[R.DEFAULT_SEARCH_ACTOR], director=R.DEFAULT_SEARCH_DIRECTOR)
    rows = hits.collect()
    assert all("Action" in r["genres"] and R.DEFAULT_SEARCH_ACTOR in r["cast"]
               and r["director"] == R.DEFAULT_SEARCH_DIRECTOR for r in rows)
    brute = [r for r in m.collect() if r["genres"] is not None and "Action" in r["genres"]
             and R.DEFAULT_SEARCH_ACTOR in r["cast"] and r["director"] == R.DEFAULT_SEARCH_DIRECTOR]
    assert sorted(r["id"] for r in rows) == sorted(r["id"] for r in brute)
    assert [r["id"] for r in rows] == sorted(r["id"] for r in rows)


def test_default_director(spark):
    from marquee.sources.catalog import default_director
    m = spark.createDataFrame([(1, None), (2, "D")], "id long, director string")
    assert [r["director"] for r in default_director(m).orderBy("id").collect()] == ["Unknown", "D"]
    no_col = spark.createDataFrame([(1,)], "id long")
    assert default_director(no_col).collect()[0]["director"] == "Unknown"
