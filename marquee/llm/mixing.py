"""Mix the sources of a corpus to temperature-scaled target weights.

A source's natural share of tokens is raised to an exponent between 0 (all
sources equal) and 1 (the corpus as it is) and normalised.  The exponent is
the smallest one that repeats no source more often than allowed and makes the
mix no more even than a target entropy; it is found by bisection.

The budget is the smallest one that leaves no document out: the largest source
is read once and the others up to the repetition limit.  It is spent in
blocks.  Every pass over a source is a new permutation of its documents, cut
where the source's share of the budget ends, and each block of the schedule
takes its share from every source.

Everything is written with DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.storage import stored

MAX_REPETITION = 1.5
BLOCK_TOKENS = 1_000_000
_CUTS = 16


def _source() -> Column:
    """A missing source counts as the source named by the empty text."""
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def _order(epoch: Column) -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), epoch)


def _exponent(sizes: DataFrame, max_repetition: float, target_entropy: float | None) -> float:
    """Bisect the exponent; each pass tries the ends of several equal parts at once."""
    some = sizes.filter("tokens > 0")
    total, most = some.agg(F.sum("tokens"), F.max("tokens")).first()
    if not total:
        return 1.0
    low, high = 0.0, 1.0
    log_share = F.log(F.col("tokens") / F.lit(float(total)))
    for _ in range(7):
        tries = [low + (high - low) * i / _CUTS for i in range(_CUTS + 1)]
        weight = F.exp(F.col("exponent") * log_share)
        rows = some.withColumn("exponent", F.explode(F.array(*map(F.lit, tries)))).groupBy("exponent").agg(
            F.sum(weight).alias("norm"), F.sum(weight * log_share).alias("logs"), F.min("tokens").alias("least")).collect()
        fits = [r.exponent for r in rows
                if (most / r.least) ** (1 - r.exponent) <= max_repetition
                and (target_entropy is None or math.log(r.norm) - r.exponent * r.logs / r.norm <= target_entropy)]
        high = min(fits, default=1.0)
        low = max([t for t in tries if t < high], default=0.0)
        if high == 0:
            break
    return high


def source_weights(sizes: DataFrame, max_repetition: float = MAX_REPETITION, target_entropy: float | None = None) -> DataFrame:
    """Per source of (source, documents, tokens): its share, its weight in the mix and how often it is read."""
    exponent = _exponent(sizes, max_repetition, target_entropy)
    scaled = F.pow("tokens", F.lit(exponent))
    totals = sizes.agg(F.sum("tokens").alias("all_tokens"), F.sum(scaled).alias("norm"), F.max("tokens").alias("most"))
    return sizes.crossJoin(F.broadcast(totals)).select(  # one row
        "source", "documents", "tokens", (F.col("tokens") / F.greatest("all_tokens", F.lit(1))).alias("share"),
        F.when(F.col("tokens") > 0, scaled / F.col("norm")).otherwise(0.0).alias("weight"),
        F.when(F.col("tokens") > 0, F.pow(F.col("most") / F.col("tokens"), F.lit(1 - exponent))).otherwise(1.0).alias("repetition"))


def _sizes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    slim = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _source().alias("source"),
                              F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("words")), "words")
    return slim, stored(slim.groupBy("source").agg(F.count("*").alias("documents"), F.sum("words").alias("tokens")), "sources")


def _scheduled(slim: DataFrame, weights: DataFrame, block_tokens: int) -> DataFrame:
    blocks = weights.agg(F.greatest(F.ceil(F.sum(F.col("tokens") * F.col("repetition")) / block_tokens), F.lit(1)).alias("blocks"))
    reads = slim.join(weights.crossJoin(F.broadcast(blocks)), "source").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.ceil("repetition").cast("int") - 1))).withColumn("place", _order(F.col("epoch")))
    # Running token counts in two steps, so that no source is summed up in one task: over
    # cells of the permutation, about as many as a cell has documents, then inside each cell.
    cells = F.ceil(F.sqrt("documents"))
    reads = reads.withColumn("cell", F.least(F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * cells), cells - 1))
    key = ["source", "epoch", "cell"]
    before = reads.groupBy(*key).agg(F.sum("words").alias("cell_words")).select(
        *key, (F.sum("cell_words").over(Window.partitionBy("source", "epoch").orderBy("cell")) - F.col("cell_words")).alias("before"))
    inside = Window.partitionBy(*key).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    spent = F.col("epoch") + (F.col("before") + F.sum("words").over(inside) - F.col("words")) / F.greatest("tokens", F.lit(1))
    # Documents without words at the end of a permutation come after all of the source is spent.
    return reads.join(before, key).withColumn("spent", spent).filter("epoch = 0 or spent < repetition").withColumn(
        "block", F.least(F.floor(F.col("spent") / F.col("repetition") * F.col("blocks")), F.col("blocks") - 1))


def mixing_schedule(docs: DataFrame, max_repetition: float = MAX_REPETITION, target_entropy: float | None = None,
                    block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every reading of every document: doc_id, source, tokens (words), weight, epoch, block and place.

    Reading the blocks in order, and each by place, gives all sources at their
    weights throughout.  Every document is read at least once.  A missing
    source counts as the source named by the empty text; sources without words
    are read once."""
    slim, sizes = _sizes(docs)
    weights = stored(source_weights(sizes, max_repetition, target_entropy), "weights")
    return _scheduled(slim, weights, block_tokens).select(
        "doc_id", "source", F.col("words").alias("tokens"), "weight", "epoch", "block", "place")


def mix_sources(docs: DataFrame, max_repetition: float = MAX_REPETITION, target_entropy: float | None = None) -> DataFrame:
    """The rows of `docs`, all columns, each as often as `mixing_schedule` reads it.

    A source's last, partial pass ends at one place of its permutation, so only
    that place per source is joined to the texts and no text is shuffled for it.
    Rows that repeat an id are each read that often.  Rows without an id are read in whole passes alone."""
    slim, sizes = _sizes(docs)
    weights = stored(source_weights(sizes, max_repetition, target_entropy), "weights")
    last = _scheduled(slim, weights, BLOCK_TOKENS).filter(F.col("epoch") == F.ceil("repetition") - 1)
    ends = stored(last.groupBy("source", "epoch").agg(F.max(F.struct("place", "doc_id")).alias("end")), "ends").select(
        F.col("source").alias("_source"), F.col("epoch").alias("_epoch"), F.col("end").alias("_end"))
    own = F.struct(_order(ends["_epoch"]).alias("place"), docs["doc_id"].cast("long").alias("doc_id"))
    times = ends["_epoch"] + F.when(own <= ends["_end"], 1).otherwise(0)
    source = F.coalesce(docs["source"].cast("string"), F.lit(""))
    rows = docs.join(ends, source == ends["_source"])
    time = "_" * (1 + max(map(len, docs.columns)))  # longer than the name of any column, so it hides none
    return rows.select(*(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), times)).alias(time)).drop(time)
