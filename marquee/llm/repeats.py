"""Remove passages that occur more than once anywhere in a corpus.

A byte is removed when it lies in a string of `length` bytes that also starts
at another place, in the same document or another one.  Only the order of
suffixes through their first `length` bytes matters for that, so the suffixes
are radix sorted from the most significant digit down and never deeper: a
digit pass groups the suffixes by what they share so far, groups of one are
unique and drop out, and the groups left after the last digit are exactly the
repeated strings.

The digits are chosen by content, which lets neighbouring suffixes travel
together instead of one row each:

1. Every window of `length` bytes contains the same anchor wherever it occurs:
   its short substring with the smallest hash.  Consecutive windows with one
   anchor form a run, one row for about 150 windows.  First digit: the anchor.
2. Second digit: all bytes of the run.  Runs that are equal throughout are
   repeated throughout, and one of them stands for all in what follows.
3. Last digits: the bytes of the windows, eight in a pass, compared only between
   different runs with the same anchor.

Counts are aggregated before every shuffle, so copies by the million arrive as
one row per task.  Runs are compared as 64-bit hashes beside an equal anchor hash,
and so are the windows of an anchor with more runs than one task can sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored, whole_groups
from marquee.llm.textbytes import RangeHasher, signed, text_blocks

LENGTH = 400
#: Most different runs with one anchor that are compared in one task; beyond it, window by window.
GROUP_RUNS = 20_000

_RUNS = "doc_id long, text_key int, anchor long, run long, start int, windows int"
_SPANS = "doc_id long, text_key int, start int, size int"


def _documents(docs: DataFrame) -> DataFrame:
    """Id, text and a key that tells rows with a repeated or missing id apart by their text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("text_key"), text.alias("text"))


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    span = max(1, length * 4 // 5)  # anchors that a window chooses from
    gram = length - span + 1
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            if len(data) < length:
                continue
            hasher = RangeHasher(data)
            grams = hasher.windows(gram)
            # The hash above the position: the minimum names the leftmost smallest anchor.
            least = (grams & np.uint64(0xFFFFFFFFF0000000)) | np.arange(len(grams), dtype=np.uint64)
            width = 1
            while width < span:
                step = min(width, span - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            anchors = (least & np.uint64(0xFFFFFFF)).astype(np.int64)
            ends = np.repeat(bounds[1:], np.diff(bounds))[: len(anchors)]
            starts = np.flatnonzero(np.arange(length, length + len(anchors)) <= ends)
            if not len(starts):
                continue
            anchors = anchors[starts]
            new = np.flatnonzero(np.concatenate(([True], (np.diff(anchors) != 0) | (np.diff(starts) != 1))))
            begin, count = starts[new], np.diff(np.append(new, len(starts)))
            rows = np.searchsorted(bounds, begin, "right") - 1
            taken = pa.array(first + rows)
            yield pa.record_batch([
                batch.column("doc_id").take(taken), batch.column("text_key").take(taken),
                pa.array(signed(grams[anchors[new]])), pa.array(signed(hasher(begin, begin + count + length - 1))),
                pa.array((begin - bounds[rows]).astype(np.int32)), pa.array(count.astype(np.int32)),
            ], ["doc_id", "text_key", "anchor", "run", "start", "windows"])


def _windows(table: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the `bytes` column, and of every window in them: start, row and place in its run."""
    column = table.column("bytes")
    pieces = column.to_pylist()
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    counts = sizes - length + 1
    rows = np.repeat(np.arange(len(pieces)), counts)
    places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + places
    return np.frombuffer(b"".join(pieces), np.uint8), starts, rows, places


def _spans(table: pa.Table, rows: np.ndarray, places: np.ndarray, length: int) -> pa.RecordBatch:
    """Stretches of consecutive repeated windows as spans of bytes."""
    new = np.flatnonzero(np.concatenate(([True], (np.diff(rows) != 0) | (np.diff(places) != 1)))) if len(rows) else rows
    count = np.diff(np.append(new, len(rows))) if len(rows) else rows
    taken = pa.array(rows[new])
    start = table.column("start").take(taken).to_numpy() + places[new]
    ids = [table.column(c).take(taken) for c in ("doc_id", "text_key")]
    ids = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in ids]
    return pa.record_batch([*ids, pa.array(start.astype(np.int32)), pa.array((count + length - 1).astype(np.int32))],
                           ["doc_id", "text_key", "start", "size"])


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of `length` bytes at `starts` occur there more than once.

    Radix sort from the first bytes on: every pass splits the groups of equal strings by
    their next bytes and drops the strings that are left alone."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))  # the eight bytes from every place on
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, length, 8):
        digit = eight[starts[order] + depth].astype(np.uint64) >> np.uint64(8 * max(0, depth + 8 - length))
        mixed = np.zeros(len(order) + 1, bool)
        mixed[group[1:][(group[1:] == group[:-1]) & (digit[1:] != digit[:-1])]] = True
        rows = np.flatnonzero(mixed[group])  # groups of equal strings stay as they are
        sorted_rows = rows[np.lexsort((digit[rows], group[rows]))]
        order[rows], digit[rows] = order[sorted_rows], digit[sorted_rows]
        new = np.concatenate([[False], (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])])[: len(order)]
        group = np.cumsum(new)
        several = np.bincount(group, minlength=1)[group] > 1
        order, group = order[several], group[several]
        group = np.cumsum(np.concatenate([[False], group[1:] != group[:-1]])[: len(group)])
    found = np.zeros(len(starts), bool)
    found[order] = True
    return found


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows among runs with one anchor; the batches are sorted by anchor."""
    for table in whole_groups(batches, "anchor"):
        data, starts, rows, places = _windows(table, length)
        repeated = repeated_strings(data, starts, length)
        yield _spans(table, rows[repeated], places[repeated], length)


def _digests(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts, rows, places = _windows(batch, length)
        taken = pa.array(rows)
        start = batch.column("start").take(taken).to_numpy() + places
        yield pa.record_batch([batch.column("doc_id").take(taken), batch.column("text_key").take(taken),
                               pa.array(start.astype(np.int32)), pa.array(np.full(len(rows), length, np.int32)),
                               pa.array(signed(RangeHasher(data)(starts, starts + length)))], ["doc_id", "text_key", "start", "size", "window"])


def repeated_spans(docs: DataFrame, length: int = LENGTH, group_runs: int = GROUP_RUNS) -> DataFrame:
    """Spans of bytes covered by repeated strings: doc_id, text_key, start, size; they may overlap."""
    texts = _documents(docs)
    runs = stored(texts.mapInArrow(lambda b: _runs(b, length), _RUNS), "runs")
    kinds = stored(
        runs.groupBy("anchor", "run").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("one")),
        "run-kinds")
    copied = runs.join(kinds.filter("copies > 1").select("anchor", "run"), ["anchor", "run"], "left_semi")
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("runs")).filter("runs > 1")
    wanted = (kinds.join(shared, "anchor").groupBy("one.doc_id", "one.text_key")
              .agg(F.collect_list(F.struct("anchor", "runs", "one.start", "one.windows")).alias("wanted")))
    texts = texts.alias("t").join(
        wanted.alias("w"), F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.text_key") == F.col("w.text_key")))
    rows = texts.select("t.doc_id", "t.text_key", F.encode("text", "UTF-8").alias("text"), F.explode("wanted").alias("r"))
    rows = stored(rows.select("doc_id", "text_key", "r.anchor", "r.runs", "r.start",
                              F.substring("text", F.col("r.start") + 1, F.col("r.windows") + (length - 1)).alias("bytes")), "run-bytes")
    near = (rows.filter(F.col("runs") <= group_runs).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(lambda b: _compare(b, length), _SPANS))
    windows = rows.filter(F.col("runs") > group_runs).mapInArrow(lambda b: _digests(b, length), _SPANS + ", window long")
    often = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    far = windows.join(often, "window", "left_semi").select("doc_id", "text_key", "start", "size")
    return copied.select("doc_id", "text_key", "start", (F.col("windows") + (length - 1)).alias("size")).union(near).union(far)


def _cut(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            raw, kept, at, removed, count = text.encode(), [], 0, 0, 0
            end = -1
            for span in sorted((s["start"], s["start"] + s["size"]) for s in spans or ()):
                if span[0] > end:  # a gap, so that a new stretch of removed bytes begins
                    kept.append(raw[at: span[0]])
                    count += 1
                    end = span[0]
                removed += max(0, span[1] - end)
                end = at = max(end, span[1])
            kept.append(raw[at:])
            rest = b"".join(kept)
            out.append((len(raw), removed, count, hashlib.sha256(rest).hexdigest(), rest if with_text else None))
        columns = list(zip(*out, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))][: 6 if with_text else 5],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"][: 6 if with_text else 5])


def remove_repeats(docs: DataFrame, length: int = LENGTH, group_runs: int = GROUP_RUNS, with_text: bool = False) -> DataFrame:
    """One row per document: n_bytes, n_removed, n_spans (stretches cut out), kept_sha256 and,
    if asked for, the remaining bytes (they may start or end inside a character).

    Every byte of `docs.text` in a string of `length` bytes that starts
    anywhere else too is removed, judged on the input.  A null text is empty;
    texts shorter than `length` stay whole.  Rows that repeat an id are judged
    each on its own text; equal rows are copies of each other, so a long
    enough text in them goes entirely.  Other columns are ignored."""
    spans = (repeated_spans(docs, length, group_runs).groupBy("doc_id", "text_key")
             .agg(F.collect_set(F.struct("start", "size")).alias("spans")))
    rows = _documents(docs).alias("t").join(
        spans.alias("s"), F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("t.text_key") == F.col("s.text_key")), "left")
    return rows.select("t.doc_id", "text", "spans").mapInArrow(
        lambda b: _cut(b, with_text),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept_bytes binary" if with_text else ""))
