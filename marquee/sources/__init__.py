"""Readers and writers: landed film documents, the stored catalogue and the
project's input tables."""

from marquee.sources.catalog import read_catalog, write_catalog
from marquee.sources.landing import parse_film_lines, read_raw, union_batches, write_landing
from marquee.sources.tables import load_table

__all__ = [
    "read_catalog", "write_catalog", "parse_film_lines", "read_raw", "union_batches", "write_landing", "load_table",
]
