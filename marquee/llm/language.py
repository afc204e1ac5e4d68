"""Language identification with a string kernel.

Two texts are as similar as the sets of letter n-grams that they contain: the
blended spectrum presence kernel, the number of shared n-grams of one to four
bytes over the geometric mean of both counts.  A few landmark documents of
every language approximate the kernel (Nystroem), kernel ridge regression
learns one language against the rest, and a block of documents is scored by
two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.textbytes import text_blocks

#: Documents that the model is trained on, about: of each language, and of all together; landmarks among all of them.
TRAIN_DOCS, TRAIN_DOCS_IN_ALL, LANDMARKS = 300, 3_000, 128
_GRAMS, _BUCKETS, _RIDGE = 4, 1 << 14, 1e-3
_BLOCK_ROWS = 256  # documents scored at a time, each with a number per bucket
UNKNOWN = "und"

# Letters in lower case; every other ASCII byte is a gap between words.
_LETTER = np.where(np.arange(256) >= 128, np.arange(256), 32).astype(np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)


def presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which n-gram buckets each document of a block contains."""
    found = np.zeros((len(bounds) - 1) * _BUCKETS, bool)
    letters = _LETTER[data]
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.int64), np.diff(bounds))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    grams = np.zeros(len(data), np.uint32)
    for size in range(1, _GRAMS + 1):
        count = max(0, len(data) - size + 1)
        grams = grams[:count] * np.uint32(257) + letters[size - 1:]
        bucket = ((grams + np.uint32(size)) * np.uint32(2654435769)) >> np.uint32(18)
        inside = np.arange(size, size + count) <= ends[:count]
        found[(owner[:count] * _BUCKETS + bucket)[inside]] = True
    return found.reshape(-1, _BUCKETS)


def _kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """`rows` and `landmarks` hold 0 or 1 for each bucket."""
    norm = np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(axis=1), 1))
    return rows @ landmarks.T / norm


class Languages(NamedTuple):
    names: list[str]
    landmarks: np.ndarray
    weights: np.ndarray  # from similarities to the landmarks to a score per language

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _kernel(rows.astype(np.float32), self.landmarks) @ self.weights


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text"), _BLOCK_ROWS):
            bits = [b.tobytes() for b in np.packbits(presence(data, bounds), axis=1)]
            yield pa.record_batch([batch.column("lang").slice(first, len(bits)), pa.array(bits, pa.binary())], ["lang", "bits"])


def fit_languages(labelled: DataFrame) -> Languages | None:
    """Train on (text, lang), a bounded sample; None if it has no rows."""
    rows = labelled.filter("lang is not null and text is not null").select("text", "lang").mapInArrow(_packed, "lang string, bits binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, bytes(r.bits)))
    names = sorted({r.lang for r in rows})
    labels = np.array([names.index(r.lang) for r in rows])
    data = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
    draw = np.random.default_rng(3)
    each = max(4, LANDMARKS // len(names))
    chosen = np.concatenate([draw.permutation(np.flatnonzero(labels == k))[:each] for k in range(len(names))])
    landmarks = data[chosen]
    # Ridge regression in the landmarks' span: the penalty is the kernel norm.
    near, own = _kernel(data, landmarks).astype(np.float64), _kernel(landmarks, landmarks).astype(np.float64)
    balance = (1 / np.bincount(labels))[labels] * len(rows) / len(names)
    wanted = (labels[:, None] == np.arange(len(names))).astype(np.float64)
    weights = np.linalg.solve(near.T @ (near * balance[:, None]) + _RIDGE * len(rows) * own + 1e-6 * np.eye(len(own)), near.T @ (wanted * balance[:, None]))
    return Languages(names, landmarks, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: Languages | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document, from its whole text.

    A null text, one without a letter, and every text if nothing was learned
    is `und` with score 0.  Other columns are ignored."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text"), _BLOCK_ROWS):
                size = len(bounds) - 1
                plain = np.cumsum(np.append(0, (_LETTER[data] > 32) & (data < 128)))
                lettered = plain[bounds[1:]] > plain[bounds[:-1]]
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(map(str.isalpha, data[bounds[i]: bounds[i + 1]].tobytes().decode()))
                best, score = np.full(size, UNKNOWN, object), np.zeros(size)
                if model is not None and lettered.any():
                    scores = model.scores(presence(data, bounds))
                    best = np.where(lettered, np.array(model.names, object)[scores.argmax(axis=1)], UNKNOWN)
                    score = np.where(lettered, np.clip(scores.max(axis=1), 0, 1), 0)
                yield pa.record_batch([batch.column("doc_id").slice(first, size), pa.array(best, pa.string()), pa.array(score.astype(np.float64))],
                                      ["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(named, "doc_id long, lang_pred string, score double")
