"""Ready-made jobs over a folder of tables: each takes (spark, tables_folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, language, lexical_search, line_dedup, mixing, near_dedup, neighbours, packing, quality, repeats, sampling, toxicity, url_filter
from marquee.llm.url_filter import Rule
from marquee.sources import load_table

TOXIC_FROM, GOOD_FROM = 0.7, 0.3
URL_RULES = (
    Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
)


def _fold(parts: int) -> Column:
    """A document's fold, which decides whether its label may be learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _labelled(spark: SparkSession, sf_dir: str, docs: DataFrame, label: str, may_learn: Column, per_class: int) -> DataFrame:
    """Texts and labels of a sample whose size `per_class` bounds, so that it may be broadcast."""
    sample = sampling.class_sample(load_table(spark, sf_dir, "labels").filter(may_learn), label, "doc_id", per_class)
    return docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", F.col(label).alias("label"))), "doc_id").select("text", "label")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, with the offending spans."""
    docs = load_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(_labelled(spark, sf_dir, docs, "toxic", _fold(3) != 1, toxicity.TRAIN_DOCS))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reading schedule that mixes all sources to temperature-scaled weights."""
    return mixing.mixing_schedule(load_table(spark, sf_dir, "documents"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return url_filter.filter_urls(load_table(spark, sf_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack(load_table(spark, sf_dir, "documents"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal text, and which of each stays."""
    return exact_dedup.exact_duplicates(load_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles, and which of each stays."""
    return near_dedup.near_duplicates(load_table(spark, sf_dir, "documents"))


def quality_model(spark: SparkSession, sf_dir: str, docs: DataFrame) -> quality.Attention | float:
    """The quality model, trained on the labelled documents among `docs`."""
    return quality.fit_quality(_labelled(spark, sf_dir, docs, "quality", _fold(5) != 0, quality.TRAIN_DOCS))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs = load_table(spark, sf_dir, "documents")
    return quality.score_quality(docs, quality_model(spark, sf_dir, docs)).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Name the language of every document."""
    docs = load_table(spark, sf_dir, "documents")
    model = language.fit_languages(sampling.class_sample(
        docs.filter(_fold(3) != 1), "lang", "doc_id", language.TRAIN_DOCS, language.TRAIN_DOCS_IN_ALL))
    return language.identify_languages(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    return repeats.remove_repeats(load_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(load_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that three or more share."""
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return line_dedup.drop_repeated_lines(load_table(spark, sf_dir, "documents")).select("doc_id", "n_lines", "n_dropped", kept)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, which may hold or leak it."""
    return lexical_search.rank_documents(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))
