"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces, the first of which
may be shorter.  Pieces are packed by the minimum bin slack rule: a sequence
takes the longest piece left and the combination of other lengths that fills
it best, found by dynamic programming over the set of reachable sums, held as
the bits of one integer.

Only lengths matter to that rule, and there are no more of them than tokens in
a sequence.  So the combinations are chosen from a count per length, each is
used as often as the counts allow before the next is sought, and the pieces
look up their places by their number among the pieces of equal length.  The
work on the driver depends on the sequence length and not on the corpus.
"""

from __future__ import annotations

import os
import zlib
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.storage import stored

SEQUENCE = 2048
END = 0  # the token after each document
#: Pieces of one length that are numbered in one task.
NUMBERED = 2_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"
_REMEMBERED = 300_000


class _Unsplit(Exception):
    """White space that the tokenizer may not treat word by word."""


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit numbers; remembers words.

    A token never reaches from a visible character over a following space, so
    a text whose words are separated by single spaces is encoded word by word."""

    def __init__(self, ranks: bytes):
        super().__init__()
        table = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={_SPECIAL: len(table)})

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplit
        ids = array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        if len(self) < _REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *others = text.split(" ")
        if _SPECIAL not in text and not first[-1:].isspace() and (first or not others):
            try:
                return array("I", self.encoding.encode_ordinary(first)).tobytes() + b"".join(map(self.__getitem__, others))
            except _Unsplit:
                pass
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()


@lru_cache(1)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def _pieces(batches: Iterator[pa.RecordBatch], ranks: bytes, size: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(ranks)
    for batch in batches:
        rows = []
        for i, text in enumerate(batch.column("text").to_pylist()):
            ids = encoder.encode(text or "") + END.to_bytes(4, "little")
            total = len(ids) // 4
            end = start = 0
            piece = 0
            while end < total:
                end = start + ((total - start) % size or size) if not piece else start + size
                part = ids[4 * start: 4 * end]
                rows.append((i, piece, start, end - start, zlib.crc32(part), list(array("I", part)) if with_ids else None))
                start, piece = end, piece + 1
        columns = list(zip(*rows, strict=True)) or [()] * 6
        out = [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:5])]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            out.append(pa.array(columns[5], pa.list_(pa.int32())))
            names.append("ids")
        yield pa.record_batch(out, names)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to `room`."""
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        copies = min(counts[length], room // length)
        if copies:
            steps.append((length, copies, sums))
            grow = 1
            while copies:  # one, two, four ... copies at once
                grow = min(grow, copies)
                sums |= sums << (grow * length) & mask
                copies -= grow
                grow *= 2
            if sums >> room:
                break
    total, chosen = sums.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        used = next(n for n in range(copies + 1) if n * length <= total and before >> (total - n * length) & 1)
        if used:
            chosen[length] = used
            total -= used * length
    return chosen


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first, last, each, sequence, offset) for runs of equal sequences.

    The pieces of a length numbered from `first` up to `last` go, `each` at a
    time, into consecutive sequences from `sequence` on, starting at `offset`."""
    left, taken, places, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    for longest in sorted(counts, reverse=True):
        while left.get(longest):
            left[longest] -= 1
            chosen = fullest({k: n for k, n in left.items() if n and k <= size - longest}, size - longest)
            left[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            times, offset = min(left[k] // n for k, n in chosen.items()), 0
            for length, each in chosen.items():
                places.append((length, taken[length], taken[length] + each * times, each, sequence, offset))
                offset += each * length
                taken[length] += each * times
                left[length] -= each * times
            sequence += times
    return places


def pack(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and its ids if asked for.

    Every document of `docs` is tokenised whole (a null text as an empty one)
    and ends with token 0.  Rows that repeat an id are packed each by itself.
    `tokenizer_dir` holds byte_bpe_50k.tiktoken and defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda b: _pieces(b, ranks, size, with_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    places = docs.sparkSession.createDataFrame(plan(counts, size), "of long, first long, last long, each long, sequence long, at long")
    # Number the pieces of each length: by cells, then inside each cell.
    cells = max(1, -(-max(counts.values(), default=1) // NUMBERED))
    pieces = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(cells)))
    before = pieces.groupBy("length", "cell").count().select(
        "length", "cell", (F.sum("count").over(Window.partitionBy("length").orderBy("cell")) - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "cell").orderBy("doc_id", "piece", "ids_crc32")) - 1
    pieces = pieces.withColumn("number", number).join(before, ["length", "cell"]).withColumn("number", F.col("number") + F.col("before"))
    turn = F.col("number") - F.col("first")
    # A few rows for each length, however large the corpus.
    found = pieces.join(F.broadcast(places), (F.col("length") == F.col("of")) & F.col("number").between(F.col("first"), F.col("last") - 1))
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
                        (F.col("at") + turn % F.col("each") * F.col("length")).alias("offset"), *(["ids"] if with_ids else []))


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences themselves, from `pack(..., with_ids=True)`: sequence_id and ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
