"""Scalar, array and struct column functions used by the cleaning job and the
reports.  All are built from Spark built-ins, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schemas import SEP, UNKNOWN_DIRECTOR

# A release date is accepted when it starts with a four-digit year and a one-
# or two-digit month and day joined by hyphens; anything may follow.
_DATE_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_release_date(c: Column | str) -> Column:
    """Date of a landed release-date string, or NULL when it is not a real date.

    `2019-4-5` and `2019-04-05T10:00` are accepted; `2019-02-30`, empty text
    and non-dates give NULL instead of an error.
    """
    prefix = F.regexp_extract(_col(c), _DATE_PREFIX, 1)
    parsed = F.try_to_date(F.nullif(prefix, F.lit("")), "yyyy-M-d")
    # Year 0 is not a calendar year; keep the proleptic calendar from 1 on.
    return F.when(F.year(parsed) >= 1, parsed)


def release_year(c: Column | str) -> Column:
    """Integer year of `parse_release_date`, NULL for a bad date."""
    return F.year(parse_release_date(c)).cast("int")


def zero_to_null(c: Column | str) -> Column:
    """0 means unknown for budget and revenue; negative amounts are kept."""
    return F.nullif(_col(c), F.lit(0))


def to_millions(c: Column | str) -> Column:
    """Whole dollars to millions of dollars, as an unrounded double."""
    return _col(c).cast("double") / F.lit(1e6)


def profit(revenue: Column | str, budget: Column | str) -> Column:
    """Revenue minus budget in whole dollars; NULL when either is unknown."""
    return zero_to_null(revenue) - zero_to_null(budget)


def roi(revenue: Column | str, budget: Column | str) -> Column:
    """Gross multiple revenue / budget; NULL unless both are known and the budget is positive."""
    rev = zero_to_null(revenue)
    bud = zero_to_null(budget)
    return F.when(bud > 0, rev.cast("double") / bud.cast("double"))


def roi_pct(c: Column | str) -> Column:
    """Return in percent, (roi - 1) * 100, but 0 when the multiple is 0 or NULL."""
    r = _col(c)
    return F.when(r.isNotNull() & (r != 0), (r - F.lit(1.0)) * F.lit(100.0)).otherwise(F.lit(0.0))


def join_names(arr: Column | str, field: str = "name") -> Column:
    """Names of an array of structs joined by the separator, in array order.

    NULL names are skipped; a NULL or empty array gives the empty string.
    """
    return F.concat_ws(SEP, _col(arr).getField(field))


def cast_names(credits: Column | str) -> Column:
    """Every cast name of a credits struct, in array order, joined by the separator."""
    return join_names(_col(credits).getField("cast"))


def credit_size(arr: Column | str) -> Column:
    """Number of entries of a cast or crew array; NULL when the array is absent."""
    a = _col(arr)
    return F.when(a.isNotNull(), F.size(a)).cast("int")


def first_director(crew: Column | str, job: str = "Director") -> Column:
    """Name of the first crew entry whose job is exactly `job`.

    A crew without such an entry, or whose first such entry has no name,
    gives `Unknown`; a co-director listed later gets no credit.
    """
    matches = F.filter(_col(crew), lambda m: m.getField("job") == F.lit(job))
    first = F.try_element_at(matches, F.lit(1))
    return F.coalesce(first.getField("name"), F.lit(UNKNOWN_DIRECTOR))


def collection_name(c: Column | str) -> Column:
    """The collection (franchise) name of a collection struct; NULL means standalone."""
    return _col(c).getField("name")


def movie_type(collection: Column | str = "belongs_to_collection") -> Column:
    """`Franchise` when the film belongs to a named collection, else `Standalone`."""
    return F.when(_col(collection).isNotNull(), F.lit("Franchise")).otherwise(F.lit("Standalone"))
