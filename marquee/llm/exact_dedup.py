"""Exact duplicates of texts, found by a stream with keyed state that never expires.

Every text is reduced to a digest of its normalised form.  A structured stream
over the digests keeps one state entry per digest in a disk-backed store:
how many rows had it, and which row stays (its id locates the content).  The
store has no watermark, so a copy is recognised however much later it comes,
and its checkpoint lets a stopped run go on where it was.

A digest is only a hint: all texts that hit an entry are compared byte for byte,
and texts that merely share a digest are told apart.  Only these texts leave the
scan, as a Bloom filter of their digests holds most others back there.

Everything is written with DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.session import new_run_dir

WHITE_SPACE = " \t\n\v\f\r"
#: Memory for the keyed state on each executor; the rest is on disk.
STATE_MB = 200
#: Size of the Bloom filter; with ten bits a key, it lets some 1 % of the other texts pass.
BITS_PER_KEY = 10
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for mark in WHITE_SPACE:
        text = F.replace(text, F.lit(mark), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _stays() -> Column:
    """Of equal texts the longest original stays, then the smallest id."""
    return F.min(F.struct((-F.col("points")).alias("order"), F.col("doc_id")))


@contextmanager
def _filtered_scans(spark: SparkSession, keys: int) -> Iterator[None]:
    """Joins run inside drop rows at the scan by a Bloom filter of the other side's keys.

    Spark has this filter, but by default only uses it for few keys and very large
    scans.  It is sized for `keys` keys, up to Spark's `maxNumBits` (8 MB).  With far
    more keys it lets more rows pass; results are the same with and without it."""
    settings = {f"spark.sql.optimizer.runtime.bloomFilter.{name}": value for name, value in {
        "enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": str(10**18),
        "expectedNumItems": str(keys), "maxNumItems": str(keys), "numBits": str(BITS_PER_KEY * keys)}.items()}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def digest_state(spark: SparkSession, prints: str, schema: str, state: str, least: int = 1) -> DataFrame:
    """Run the stream over the fingerprints landed in folder `prints` since the last call.

    Returns one row per digest that `least` rows or more have: digest, copies, stays.  `state` is the folder
    of the keyed state; with the same folder, later calls take up new files
    only and return the groups over everything seen so far."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    # Every shuffle partition is a store of its own; without this each reserves disk for a large log.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # A new session has the default number of partitions; all stores of an executor share one bounded cache.
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", str(STATE_MB))
    # Otherwise executors keep every store open, and its memory, after the stream has ended.
    session.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    changes = f"{state}/changes"
    groups = (session.readStream.schema(schema).parquet(prints).groupBy("digest")
              .agg(F.count("*").alias("copies"), _stays().alias("stays")))
    query = (groups.writeStream.outputMode("update").trigger(availableNow=True)
             .option("checkpointLocation", f"{state}/checkpoint")
             .foreachBatch(lambda rows, batch: rows.write.mode("overwrite").parquet(f"{changes}/batch={batch}"))
             .start())
    query.awaitTermination()
    # Counts only rise and the order of what stays only falls, so the last entry is the extreme one,
    # and entries below `least` can go before they are grouped.
    return (spark.read.schema("digest string, copies long, stays struct<order: int, doc_id: bigint>").parquet(changes)
            .filter(F.col("copies") >= least).groupBy("digest").agg(F.max("copies").alias("copies"), F.min("stays").alias("stays")))


def exact_duplicates(docs: DataFrame, digest=sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text).

    Texts are equal when they are identical without ASCII white space; a null
    text is an empty one, and all empty texts are equal.  Rows that repeat an
    id and a text are the same document and marked alike.  A missing id comes
    before all others.  `digest` maps the normalised text to the key of the
    state; other columns of `docs` are ignored."""
    spark = docs.sparkSession
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string")
    text = normalised(F.col("text"))
    ids = F.col("doc_id").cast("long").alias("doc_id")
    points = F.char_length(F.coalesce("text", F.lit(""))).alias("points")
    folder = new_run_dir(spark, "exact")
    docs.select(ids, points, digest(text).alias("digest"), *([] if digest is sha256 else [sha256(text).alias("sha256")])).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    # Copies grow with the corpus, so everything is joined with them by a shuffle at every size.
    copied = stored(digest_state(spark, f"{folder}/prints", "doc_id long, points int, digest string", f"{folder}/state", least=2), "copied").hint("merge")

    # A digest is never null; saying so spares Spark a second hash of every text to test it.
    texts = docs.select(ids, points, text.alias("content")).withColumn("digest", F.coalesce(digest(F.col("content")), F.lit("")))
    differing = texts.groupBy("digest").agg(F.count_distinct("content").alias("texts")).filter("texts > 1")
    # The join changes no result: it is there for its filter, which Spark only builds from a selection of rows.
    with _filtered_scans(spark, max(1, copied.count())):
        differing = stored(differing.join(copied.filter("copies > 1"), "digest", "left_semi").select("digest"), "differing")

    sha = F.col("digest") if digest is sha256 else F.col("sha256")
    found = prints.join(copied, "digest", "left")
    if not differing.isEmpty():  # texts that share a digest and differ: group these by their bytes
        apart = texts.join(differing, "digest", "left_semi").groupBy("content").agg(F.count("*").alias("copies"), _stays().alias("stays"))
        found = found.join(differing, "digest", "left_anti").unionByName(
            prints.join(differing, "digest", "left_semi").join(apart.withColumn("sha256", sha256(F.col("content"))).drop("content"), "sha256"))
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id"))  # a single text stays
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), sha.alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, without copies: one row of each text stays.

    Rows are told apart by id and text, so a text stays when another one with
    the same id is a copy.  Of rows that repeat both, one of the longest stays."""
    found = exact_duplicates(docs).filter("group_size > 1").groupBy("doc_id", "text_sha256").agg(
        F.first("kept").alias("kept"), F.count("*").alias("rows"))
    copies = stored(found.filter("not kept or rows > 1").select(
        F.col("doc_id").alias("_copy_id"), F.col("text_sha256").alias("_copy_sha256"), F.col("kept").alias("_kept")), "copies")

    def joined(marks: DataFrame, how: str) -> DataFrame:
        same = docs["doc_id"].cast("long").eqNullSafe(marks["_copy_id"]) & (sha256(normalised(docs["text"])) == marks["_copy_sha256"])
        return docs.join(marks.hint("merge"), same, how)

    left, repeated = joined(copies, "left_anti"), copies.filter("_kept")
    if repeated.isEmpty():
        return left
    row = F.struct(*(docs[c] for c in docs.columns))
    return left.union(joined(repeated, "inner").groupBy("_copy_id", "_copy_sha256").agg(
        F.max_by(row, F.char_length(F.coalesce(docs["text"], F.lit("")))).alias("_row")).select("_row.*"))
