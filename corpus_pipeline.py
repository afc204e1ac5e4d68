"""Turn a table of crawled documents into packed training sequences.

`run(spark, sf_dir)` reads `documents` and `labels` below `sf_dir` and applies
the stages in order.  Each stage takes (spark, docs, sf_dir) and its result is
stored before the next one starts, so a lost executor never repeats more than
one stage:

1. quality: drop the documents that the quality classifier rejects
2. exact: of equal texts keep one
3. near: of each group of near duplicates, from 80 % equal shingles up, keep one
4. mix: repeat the documents of small sources up to their target weight
5. pack: cut and pack the tokenised documents into sequences of 2048 tokens
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.exact_dedup import drop_exact_duplicates
from marquee.llm.mixing import mix_sources
from marquee.llm.near_dedup import drop_near_duplicates
from marquee.llm.packing import pack
from marquee.llm.quality import keep_good
from marquee.llm.queries import GOOD_FROM, quality_model
from marquee.llm.storage import stored
from marquee.sources import load_table

#: Percent of equal shingles from which documents are near copies in training data.
NEAR_FROM = 80


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, quality_model(spark, sf_dir, docs), GOOD_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, NEAR_FROM)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs)


STAGES = [("quality", good_documents), ("exact", without_copies), ("near", without_near_copies), ("mix", mixed), ("pack", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every remaining document in the training sequences."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
