"""The refresh run: clean landed lines into the stored catalogue, then write
the report and the chart tables from that stored catalogue.

A failed stage is recorded and the next stage still runs, as in the
project's step runner; the caller (or the command line) turns any failure
into a non-zero exit status.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.plans.charts import CHARTS, write_charts
from marquee.plans.cleaning import BUILD_CATALOG_SQL, build_catalog
from marquee.plans.report import KPI_REPORT_SQL, kpi_report
from marquee.sources.catalog import read_catalog, write_catalog

STAGES_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])


@dataclass
class StageResult:
    stage: str
    status: str
    rows: int | None
    error: str | None = None


def run_refresh(lines: DataFrame | Callable[[], DataFrame], out_root: str,
                spark: SparkSession | None = None) -> list[StageResult]:
    """Run the three stages under `out_root` (catalog/, report/, charts/).

    `lines` may be a function returning the landed lines, so that failing to
    read them is recorded as a failed catalogue stage.
    """
    load = lines if callable(lines) else (lambda: lines)
    spark = spark or (lines.sparkSession if isinstance(lines, DataFrame) else SparkSession.active())
    root = out_root.rstrip("/")
    catalog_path, report_path, charts_root = f"{root}/catalog", f"{root}/report", f"{root}/charts"
    results = []

    def stage(name, fn):
        try:
            results.append(StageResult(name, "ok", int(fn())))
        except Exception as exc:  # a failed stage must not stop the next one
            results.append(StageResult(name, "failed", None, f"{type(exc).__name__}: {exc}"))

    def catalog():
        write_catalog(build_catalog(load()), catalog_path)
        return read_catalog(spark, catalog_path).count()

    def report():
        kpi_report(read_catalog(spark, catalog_path)).write.mode("overwrite").parquet(report_path)
        return spark.read.parquet(report_path).count()

    def charts():
        return len(write_charts(read_catalog(spark, catalog_path), charts_root))

    stage("catalog", catalog)
    stage("report", report)
    stage("charts", charts)
    return results


def stage_table(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    """The stage results as a (stage, status, rows) table."""
    return spark.createDataFrame([(r.stage, r.status, r.rows) for r in results], STAGES_SCHEMA)


def refresh_all(lines: DataFrame, out_root: str) -> DataFrame:
    """Run the refresh and return one row per stage."""
    return stage_table(lines.sparkSession, run_refresh(lines, out_root))


def _refresh_sql() -> str:
    return (f"WITH film_catalog AS ({BUILD_CATALOG_SQL})\n"
            "SELECT 'catalog' AS stage, 'ok' AS status, (SELECT count(*) FROM film_catalog) AS rows\n"
            f"UNION ALL SELECT 'report', 'ok', (SELECT count(*) FROM ({KPI_REPORT_SQL}))\n"
            f"UNION ALL SELECT 'charts', 'ok', CAST({len(CHARTS)} AS BIGINT)")


# DuckDB statement of the stage table on valid input: the cleaning statement feeds the report statement.
REFRESH_ALL_SQL = _refresh_sql()
