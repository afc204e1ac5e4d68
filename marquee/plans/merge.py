"""The merge job: newly landed lines into the stored catalogue.

The newest row of each landed film is stored first, so the line text is parsed
once and the stored catalogue is compared with film ids alone.  The merged
table becomes current only when it is completely written: a run that fails
part-way leaves the version before it in place, and merging the same lines
again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.operators.maintenance import latest_per_id, replace_films
from marquee.plans.cleaning import clean_films
from marquee.schemas import CATALOG_COLUMNS
from marquee.session import new_run_dir
from marquee.sources.catalog import publish_catalog
from marquee.sources.landing import parse_film_lines

LANDING_ORDER = ("landed_at", "line_id")


def dated_films(lines: DataFrame) -> DataFrame:
    """Catalogue rows of the landed lines, with each line's landing time and id."""
    return clean_films(parse_film_lines(lines, keep=LANDING_ORDER), keep=LANDING_ORDER)


def newest_films(lines: DataFrame) -> DataFrame:
    """The newest catalogue row of each landed film, stored so that the lines are parsed once."""
    path = new_run_dir(lines.sparkSession, "landed-films")
    latest_per_id(dated_films(lines)).select(*CATALOG_COLUMNS).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def merge_lines(stored: DataFrame, lines: DataFrame, root: str) -> str:
    """Merge `lines` into the catalogue `stored` and publish the result under `root`; returns its path.

    For a catalogue kept under `root` itself, pass `latest_catalog(spark, root)`.
    """
    return publish_catalog(replace_films(stored, newest_films(lines)), root)
