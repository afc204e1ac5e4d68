"""Column-level functions: each takes and returns a Spark `Column`."""

from marquee.functions.columns import (
    cast_names,
    collection_name,
    credit_size,
    first_director,
    join_names,
    movie_type,
    parse_release_date,
    profit,
    release_year,
    roi,
    roi_pct,
    to_millions,
    zero_to_null,
)
from marquee.functions.text import contains_all, strip_ws

__all__ = [
    "cast_names", "collection_name", "credit_size", "first_director", "join_names",
    "movie_type", "parse_release_date", "profit", "release_year", "roi", "roi_pct",
    "to_millions", "zero_to_null", "contains_all", "strip_ws",
]
