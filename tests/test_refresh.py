"""The refresh run records each stage and keeps going after a failure."""

from pyspark.sql import functions as F

from marquee.__main__ import main
from marquee.plans.refresh import refresh_all, run_refresh
from marquee.sources.catalog import read_catalog
from marquee.sources.tables import load_table, table_path
from tests.conftest import data_dir


def test_refresh_on_valid_lines(spark, scratch):
    lines = load_table(spark, data_dir("odd"), "film_batches")
    got = {r["stage"]: (r["status"], r["rows"]) for r in refresh_all(lines, scratch).collect()}
    assert got["catalog"] == ("ok", read_catalog(spark, f"{scratch}/catalog").count())
    assert got["report"] == ("ok", spark.read.parquet(f"{scratch}/report").count())
    assert got["charts"] == ("ok", 10)


def test_refresh_records_failures_and_continues(spark, scratch):
    broken = load_table(spark, data_dir("odd"), "film_batches").select(F.col("line_id").alias("line"))
    results = run_refresh(broken.select(F.lit(None).cast("int").alias("line")), scratch)
    assert [(r.stage, r.status, r.rows) for r in results] == [
        ("catalog", "failed", None), ("report", "failed", None), ("charts", "failed", None)]


def test_command_line_exit_status(spark, scratch):
    assert main(["refresh", table_path(data_dir("odd"), "film_batches"), f"{scratch}/ok"]) == 0
    assert main(["refresh", f"{scratch}/no-such-table", f"{scratch}/bad"]) != 0


def test_command_line_stages(spark, scratch):
    lines = table_path(data_dir("odd"), "film_batches")
    assert main(["clean", lines, f"{scratch}/catalog"]) == 0
    assert main(["report", f"{scratch}/catalog", f"{scratch}/report"]) == 0
    assert main(["charts", f"{scratch}/catalog", f"{scratch}/charts"]) == 0
    assert spark.read.parquet(f"{scratch}/report").count() > 0
    assert spark.read.parquet(f"{scratch}/charts/rating_histogram").count() == 40
    assert main(["report", f"{scratch}/missing", f"{scratch}/r2"]) == 1
    assert main(["bogus", "a", "b"]) == 2


def test_command_line_from_landing_folder(spark, scratch):
    import os
    from pyspark.sql import functions as F
    from marquee.plans.cleaning import build_catalog
    from marquee.sources.landing import write_landing
    lines = load_table(spark, data_dir("odd"), "film_batches")
    write_landing(lines.filter(F.length("line") > 0).select(F.col("line").alias("document")), f"{scratch}/landing")
    assert main(["clean-landing", f"{scratch}/landing", f"{scratch}/catalog"]) == 0
    assert read_catalog(spark, f"{scratch}/catalog").count() == build_catalog(lines).count()
    os.makedirs(f"{scratch}/empty")
    assert main(["clean-landing", f"{scratch}/empty", f"{scratch}/c2"]) == 1
