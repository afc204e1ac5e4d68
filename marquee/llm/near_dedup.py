"""Near-duplicate documents by the overlap of their word shingles.

Two documents are linked when the Jaccard similarity of their sets of distinct
five-word shingles reaches a threshold; a group is everything reachable over
links, and its smallest id stays.

1. One pass over the texts computes each document's MinHash samples.  Bands of
   them are the keys under which similar documents meet, and all of them are
   folded into an odd sketch: a bitmap in which every sample flips one bit.
   The population count of two sketches' XOR estimates how many samples
   differ, most precisely where similarity is high.
2. Documents with equal sets are one class; only its smallest id goes on.
3. Classes that meet under a band key, directly or through others, form a
   candidate group.  Only groups of two or more have their shingles fetched.
4. Inside a group, sketches rule out most pairs and the full sets confirm the
   rest.  A class that is already reached is not compared again, so a group of
   n near copies yields n - 1 links and not n * n / 2.
5. A large group is dealt over many tasks in blocks that share some of its
   documents, its anchors.  Near copies of one text all reach these, so one
   pass connects them, however many there are.  Only what stays apart is then
   compared with the whole group, block by block.

There are as many bands as it takes for a pair right at the threshold to share
none with a probability under one in a million; more similar pairs are missed
far less often.  That is 30 bands of 6 samples at 0.85 and 46 at 0.80.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.storage import stored, whole_groups
from marquee.llm.textbytes import RangeHasher, mix, signed, text_blocks

SHINGLE = 5
THRESHOLD = 85  # percent
#: Samples in a band, and the probability that a pair at the threshold may share no band.
ROWS, MISSED = 6, 1e-6
#: Samples folded into a sketch, which are also the fewest taken, and the sketch's bits.
SKETCHED, SKETCH_BITS = 180, 512
#: Shingles and documents of a candidate group that one task compares.
BLOCK_SHINGLES, BLOCK_DOCS = 4_000_000, 1_000
#: Documents of a large group that all its blocks share, about.
ANCHORS = 32

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(11)
_PLACES = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_SALTS = _random.integers(1, 1 << 63, (1, SKETCHED), dtype=np.uint64)


def band_count(threshold: int) -> int:
    """Bands that a pair at the threshold (percent) needs to meet under one of them."""
    all_equal = (min(threshold, 99) / 100) ** ROWS
    return max(SKETCHED // ROWS, math.ceil(math.log(MISSED) / math.log1p(-all_equal)))


@functools.cache
def _hashes(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of the MinHash functions."""
    draw = np.random.default_rng(12).integers
    return draw(1, 1 << 32, (count, 1), dtype=np.uint32) | np.uint32(1), draw(0, 1 << 32, (count, 1), dtype=np.uint32)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each document of a block.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case; a document with fewer than five words has its whole sequence as one
    shingle, one without words has none."""
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begin = solid.copy()
    begin[1:] &= ~solid[:-1] | edge[1:-1]
    end = solid.copy()
    end[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(begin)
    words = RangeHasher(_LOWER[data])(starts, np.flatnonzero(end) + 1)
    firsts = np.searchsorted(starts, bounds)
    count = max(0, len(words) - SHINGLE + 1)
    shingles = np.full(count, SHINGLE, np.uint64)
    for place in range(SHINGLE):
        shingles += words[place: place + count] * _PLACES[place]
    shingles = mix(shingles)
    for first, last in zip(firsts[:-1], firsts[1:], strict=True):
        if last - first >= SHINGLE:
            yield np.unique(shingles[first: last - SHINGLE + 1])
        elif last > first:
            yield mix((words[first:last] * _PLACES[: last - first]).sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first))
        else:
            yield words[:0]


def _samples(shingles: np.ndarray, count: int) -> np.ndarray:
    """MinHash samples of one set: for each hash function, the smallest value."""
    factors, shifts = _hashes(count)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 512):  # a part of the set whose products stay in the processor's cache
        np.minimum(least, (low[at: at + 512] * factors + shifts).min(axis=1), out=least)
    return least


def _fold(samples: np.ndarray) -> np.ndarray:
    """Odd sketches: for each document, every sample flips the bit that its value chooses."""
    bits = (mix(samples.astype(np.uint64) + _SALTS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    bits += np.arange(len(samples))[:, None] * SKETCH_BITS
    flips = np.bincount(bits.ravel(), minlength=len(samples) * SKETCH_BITS).reshape(-1, SKETCH_BITS)
    return np.packbits((flips & 1).astype(bool), axis=1)


def _features(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            sets = list(shingle_sets(data, bounds))
            samples = np.array([_samples(s, n_bands * ROWS) for s in sets]).reshape(len(sets), n_bands * ROWS)
            bands = np.zeros((len(sets), n_bands), np.uint64) + np.arange(n_bands, dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + samples[:, row::ROWS])
            same = [b"".join((mix(s).sum(dtype=np.uint64).tobytes(), mix(s + np.uint64(1)).sum(dtype=np.uint64).tobytes())) for s in sets]
            sketches = _fold(samples[:, :SKETCHED])
            yield pa.record_batch([
                batch.column("doc_id").slice(first, len(sets)), pa.array(np.array([len(s) for s in sets], np.int64)),
                pa.array(same, pa.binary()), pa.array([s.tobytes() for s in sketches], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * n_bands), pa.array(signed(bands.ravel()))),
            ], ["doc_id", "n_shingles", "same", "sketch", "bands"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its set of shingle hashes."""
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            sets = [s.tobytes() for s in shingle_sets(data, bounds)]
            yield pa.record_batch([batch.column("doc_id").slice(first, len(sets)), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _reached(ids: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, threshold: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected in one block of a candidate group."""
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(places, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(values), np.int64)
    # Samples that differ flip two bits each.  The estimate's spread at the threshold is about
    # 0.03, so pairs estimated more than 0.2 below it are let go.
    differing = 2 * SKETCHED * (1 - max(0.0, threshold / 100 - 0.2))
    most = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing)
    left = np.arange(len(ids))
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            one = front.pop()
            apart = np.bitwise_count(sketches[left] ^ sketches[one]).sum(axis=1)
            able = (apart <= most) & (100 * np.minimum(sizes[left], sizes[one]) >= threshold * np.maximum(sizes[left], sizes[one]))
            near = left[able]
            if not len(near):
                continue
            marked[places[one]] = 1
            shared = np.add.reduceat(marked[np.concatenate([places[x] for x in near])], np.cumsum(sizes[near]) - sizes[near])
            marked[places[one]] = 0
            linked = near[100 * shared >= threshold * (sizes[near] + sizes[one] - shared)]
            yield from ((ids[one], ids[x]) for x in linked)
            front.extend(linked)
            left = left[~np.isin(left, linked)]


def _links(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    # Few documents at a time: the work space grows with the shingles of all of them.
    parts = (batch.slice(at, 1_000) for batch in batches for at in range(0, batch.num_rows, 1_000))
    for table in whole_groups(parts, "block"):
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        found = np.array(list(_reached(ids, sets, sketches, threshold)), np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def _compared(docs: DataFrame, dealt: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) within each block of `dealt` (doc_id, sketch, block); only the texts in it are fetched."""
    dealt = stored(dealt, "candidates")
    # The candidates grow with the corpus, so the texts are joined by a shuffle at every size.
    sets = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        dealt.select("doc_id").distinct().hint("merge"), "doc_id").mapInArrow(_with_sets, "doc_id long, shingles binary")
    return stored(sets.join(dealt, "doc_id").repartition("block").sortWithinPartitions("block")
                  .mapInArrow(lambda b: _links(b, threshold), "a long, b long"), "near-links")


def _candidate_links(docs: DataFrame, wanted: DataFrame, threshold: int, block_shingles: int, block_docs: int, anchors: int) -> DataFrame:
    """Links that connect whatever is connected in the groups of `wanted` (doc_id, sketch, n_shingles, component)."""
    def blocks(of: Column) -> Column:
        return F.greatest(F.ceil(F.sum(F.when(of, F.col("n_shingles"))) / block_shingles), F.ceil(F.count_if(of) / block_docs))

    sizes = wanted.groupBy("component").agg(blocks(F.lit(True)).alias("blocks"), F.count("*").alias("size"))
    wanted = stored(wanted.join(sizes, "component"), "groups")
    place = F.xxhash64("doc_id")
    anchor = F.pmod(F.xxhash64("doc_id", F.lit("anchor")), "size") < anchors
    dealt = wanted.withColumn("own", F.explode(
        F.when(anchor, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(F.pmod(place, "blocks")))))
    links = _compared(docs, dealt.select("doc_id", "sketch", F.xxhash64("component", "own").alias("block")), threshold)

    large = wanted.filter("blocks > 1")
    if large.isEmpty():
        return links
    parts = components(links.join(large.select(F.col("doc_id").alias("a")), "a", "left_semi"))
    large = stored(large.join(parts.select(F.col("id").alias("doc_id"), F.col("component").alias("part")), "doc_id", "left")
                   .withColumn("part", F.coalesce("part", "doc_id")), "parts")
    main = large.groupBy("component", "part").count().groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    large = large.join(main, "component").withColumn("apart", F.col("part") != F.col("main"))
    # Blocks of what is apart come first.  Each of them meets every other block; blocks of the main part don't meet.
    sizes = large.groupBy("component").agg(blocks(F.col("apart")).alias("few"), blocks(~F.col("apart")).alias("many")).filter("few > 0")
    apart = large.join(sizes, "component").withColumn(
        "own", F.when(F.col("apart"), F.pmod(place, "few")).otherwise(F.col("few") + F.pmod(place, "many"))).withColumn(
        "other", F.explode(F.expr("filter(sequence(0L, if(apart, few + many, few) - 1), x -> x <> own)")))
    return links.union(_compared(docs, apart.select(
        "doc_id", "sketch", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("block")), threshold))


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD, block_shingles: int = BLOCK_SHINGLES,
                    block_docs: int = BLOCK_DOCS, anchors: int = ANCHORS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable) and kept.

    Reads whole texts of `docs` (doc_id, text); other columns are ignored.  A
    document without words, or with a null text, has no shingles and is linked
    with nothing.  Rows that share an id count as one document: what one of
    them is linked with, all are.  A row without an id stays, with a null
    component."""
    n_bands = band_count(threshold)
    features = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda b: _features(b, n_bands), "doc_id long, n_shingles long, same binary, sketch binary, bands array<long>"), "sketches")
    some = features.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(some.groupBy("same", "n_shingles").agg(F.min("doc_id").alias("one"), F.count("*").alias("n")), "classes")
    members = some.join(classes.filter("n > 1"), ["same", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("one").alias("b"))
    ones = some.join(classes.select("same", "n_shingles", F.col("one").alias("doc_id")), ["same", "n_shingles", "doc_id"], "left_semi")
    keys = ones.select("doc_id", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub < last").select("band", "hub")
    groups = components(keys.join(hubs, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    wanted = ones.select("doc_id", "sketch", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id")
    links = _candidate_links(docs, wanted, threshold, block_shingles, block_docs, anchors)
    groups = components(links.union(members))
    found = features.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The rows of `docs`, all columns, without those that have a near duplicate with a smaller id."""
    dropped = near_duplicates(docs, threshold).filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct().hint("merge")
    return docs.join(dropped, dropped["_dropped"] == docs["doc_id"], "left_anti")
