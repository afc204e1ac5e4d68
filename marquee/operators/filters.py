"""Row filters shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_cases(m: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every named column is not NULL (NaN counts as a value)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return m.filter(cond)


def at_least(m: DataFrame, col: str, minimum: float) -> DataFrame:
    """Inclusive eligibility floor, such as a budget of at least 10 million."""
    return m.filter(F.col(col) >= F.lit(minimum))
