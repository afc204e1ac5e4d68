"""Command line.

    python -m marquee refresh LINES_PARQUET OUT_DIR    clean, report and chart; exit 1 if a stage failed
    python -m marquee clean   LINES_PARQUET CATALOG_DIR   landed lines to the partitioned catalogue
    python -m marquee clean-landing LANDING_DIR CATALOG_DIR   the same from a folder of NDJSON batch files
    python -m marquee report  CATALOG_DIR   REPORT_DIR    the KPI report of a stored catalogue
    python -m marquee charts  CATALOG_DIR   CHARTS_DIR    the chart tables of a stored catalogue
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from marquee.plans.charts import write_charts
from marquee.plans.cleaning import build_catalog, clean_films
from marquee.plans.refresh import run_refresh
from marquee.plans.report import kpi_report
from marquee.schemas import CATALOG_COLUMNS
from marquee.sources.catalog import read_catalog, write_catalog
from marquee.sources.landing import read_raw

COMMANDS = ("refresh", "clean", "clean-landing", "report", "charts")


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in COMMANDS:
        print(__doc__, file=sys.stderr)
        return 2
    command, source, target = argv
    spark = SparkSession.builder.appName(f"marquee-{command}").getOrCreate()
    if command == "refresh":
        results = run_refresh(lambda: spark.read.parquet(source), target, spark)
        for r in results:
            print(f"{r.stage}\t{r.status}\t{r.rows if r.rows is not None else ''}\t{r.error or ''}")
        return 1 if any(r.status != "ok" for r in results) else 0
    try:
        if command == "clean":
            write_catalog(build_catalog(spark.read.parquet(source)), target)
        elif command == "clean-landing":
            write_catalog(clean_films(read_raw(spark, source)).select(*CATALOG_COLUMNS), target)
        elif command == "report":
            kpi_report(read_catalog(spark, source)).write.mode("overwrite").parquet(target)
        else:
            write_charts(read_catalog(spark, source), target)
    except Exception as exc:  # report the failure as an exit status, like the refresh run
        print(f"{command}\tfailed\t{type(exc).__name__}: {exc}", file=sys.stderr)
        return 1
    print(f"{command}\tok")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
