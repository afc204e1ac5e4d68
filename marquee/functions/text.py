"""String helpers shared by the genre and search operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    `trim` only removes spaces, so a regular expression is used instead.
    """
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def contains_all(c: Column, needles: Iterable[str]) -> Column:
    """True when `c` contains every needle as a literal, case-sensitive substring.

    An empty list of needles imposes nothing; otherwise a NULL `c` never matches.
    """
    needles = list(needles)
    if not needles:
        return F.lit(True)
    cond = c.isNotNull()
    for needle in needles:
        cond = cond & c.contains(F.lit(needle))
    return cond
