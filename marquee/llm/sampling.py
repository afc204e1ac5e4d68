"""Bounded samples of labelled rows to train a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def class_sample(rows: DataFrame, label: str, key: str, per_class: int, in_all: int | None = None) -> DataFrame:
    """About `per_class` rows of each label and `in_all` together at most, chosen by a hash of the key.

    The choice depends on neither partitions nor order.  Rows without a label
    are left out; the classes are counted first, so a rare one is kept whole."""
    rows = rows.filter(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    if in_all and counts:
        per_class = min(per_class, in_all / len(counts))
    shares = F.create_map(*(F.lit(x) for r in counts for x in (r[label], min(1.0, per_class / r["count"])))) if counts else None
    if shares is None:
        return rows.limit(0)
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(_PARTS)) < _PARTS * F.element_at(shares, F.col(label)))
