"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage
is encoded from its bytes, a gated attention network weighs the passages of a
document, and a linear layer scores their weighted mean.  Everything but the
encoding is learned from the labels of a bounded sample of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.textbytes import RangeHasher, text_blocks

#: Documents of each label that the model is trained on, about, and the most passages that one of them is split into.
TRAIN_DOCS, TRAIN_PASSAGES = 2_000, 32
PASSAGE_BYTES = 1_000
_HIDDEN, _GATE, _STEPS = 24, 12, 250

# Kinds of bytes: lower case, upper case, digit, space, line end, sentence mark, comma, shout,
# symbol, other ASCII, first and further bytes of other characters.
_KIND = np.full(256, 9)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" ", b"\n\r\t", b".:;", b",", b"!?", b"#$%&*|<>{}=_~^\\", (),
                                range(192, 256), range(128, 192))):
    _KIND[list(_bytes)] = _kind
_KINDS = 12
FEATURES = _KINDS * _KINDS + 5


def encode(data: np.ndarray, bounds: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a block, and the number of passages of each document.

    A passage is about 1,000 bytes; with `most`, a document of more passages has
    that many longer ones, so the whole text always counts.  The features are the shares of
    each pair of neighbouring kinds of bytes, and how much its words repeat."""
    sizes = np.diff(bounds)
    counts = np.clip(-(-sizes // PASSAGE_BYTES), 1, most)
    owner = np.repeat(np.arange(len(sizes)), counts)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[owner] + order * sizes[owner] // counts[owner]
    lengths = np.diff(np.append(starts, len(data)))
    passage = np.repeat(np.arange(len(starts)), lengths)
    kinds = _KIND[data]
    pairs = kinds * _KINDS + np.append(kinds[1:], 3)[: len(kinds)]
    shares = np.bincount(passage * _KINDS**2 + pairs, minlength=len(starts) * _KINDS**2).reshape(-1, _KINDS**2)
    shares = np.sqrt(shares / np.maximum(lengths, 1)[:, None])

    solid = (kinds != 3) & (kinds != 4)
    begin = np.flatnonzero(solid & ~np.concatenate(([False], solid[:-1])))
    end = np.flatnonzero(solid & ~np.append(solid[1:], False)) + 1
    place = passage[begin] if len(begin) else begin
    words = np.bincount(place, minlength=len(starts))
    hashes = RangeHasher(data)(begin, end)
    again = np.bincount(place[1:][(hashes[1:] == hashes[:-1]) & (place[1:] == place[:-1])], minlength=len(starts))
    keyed = np.sort((hashes >> np.uint64(20)) | (place.astype(np.uint64) << np.uint64(44)))
    distinct = np.bincount((keyed[np.append(True, keyed[1:] != keyed[:-1])[: len(keyed)]] >> np.uint64(44)).astype(np.int64), minlength=len(starts))
    some = np.maximum(words, 1)
    more = np.stack([again / some, distinct / some, np.log1p(words) / 5, np.log1p(lengths / some) / 3, np.log1p(lengths) / 7], axis=1)
    return np.hstack([shares, more]).astype(np.float32), counts


class Attention(NamedTuple):
    """Weights of the encoder, the two halves of the attention gate, and the scorer."""
    mean: np.ndarray
    scale: np.ndarray
    encoder: np.ndarray
    tanh: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    bias: np.ndarray

    def forward(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        x = (features - self.mean) / self.scale
        hidden = np.tanh(x @ self.encoder)
        left, right = np.tanh(hidden @ self.tanh), 1 / (1 + np.exp(-np.clip(hidden @ self.gate, -30, 30)))
        firsts = np.cumsum(counts) - counts
        logits = (left * right) @ self.attend
        logits = np.exp(logits - np.repeat(np.maximum.reduceat(logits, firsts), counts))
        weights = logits / np.repeat(np.add.reduceat(logits, firsts), counts)
        bag = np.add.reduceat(weights[:, None] * hidden, firsts)
        return x, hidden, left, right, weights, bag, 1 / (1 + np.exp(-np.clip(bag @ self.score + self.bias, -30, 30)))


def train(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Attention:
    """Fit the network by gradient descent."""
    draw = np.random.default_rng(5).normal
    mean, scale = features.mean(axis=0), features.std(axis=0) + 0.02
    net = Attention(mean, scale, *(draw(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for s in (
        (features.shape[1], _HIDDEN), (_HIDDEN, _GATE), (_HIDDEN, _GATE), (_GATE,), (_HIDDEN,))), np.zeros(1, np.float32))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net[2:]]
    firsts = np.cumsum(counts) - counts
    for step in range(1, _STEPS + 1):
        x, hidden, left, right, share, bag, out = net.forward(features, counts)
        error = (out - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * net.score, counts, axis=0)
        pull = (to_bag * hidden).sum(axis=1)
        to_logit = share * (pull - np.repeat(np.add.reduceat(share * pull, firsts), counts))
        to_gate = to_logit[:, None] * net.attend
        to_left, to_right = to_gate * right * (1 - left**2), to_gate * left * right * (1 - right)
        to_hidden = (share[:, None] * to_bag + to_left @ net.tanh.T + to_right @ net.gate.T) * (1 - hidden**2)
        slopes = (x.T @ to_hidden, hidden.T @ to_left, hidden.T @ to_right, (left * right).T @ to_logit, bag.T @ error, error.sum(keepdims=True))
        for weight, slope, (first, second) in zip(net[2:], slopes, moments, strict=True):  # Adam
            slope = slope + 1e-4 * weight
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            weight -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return net


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            features, counts = encode(data, bounds, TRAIN_PASSAGES)
            bags = [x.astype(np.float16).tobytes() for x in np.split(features, np.cumsum(counts)[:-1])]
            yield pa.record_batch([batch.column("label").slice(first, len(bags)), pa.array(bags, pa.binary())], ["label", "bag"])


def fit_quality(labelled: DataFrame) -> Attention | float:
    """Train on (text, label 0 or 1), a bounded sample.

    If all labels are alike, that label is every document's score; without any it is 1."""
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).filter("label is not null").mapInArrow(
        _bags, "label int, bag binary").collect()
    rows.sort(key=lambda r: (r.label, bytes(r.bag)))
    labels = np.array([r.label for r in rows])
    if not len(rows) or labels.min() == labels.max():
        return float(labels.max(initial=0)) if len(rows) else 1.0
    bags = [np.frombuffer(r.bag, np.float16).reshape(-1, FEATURES) for r in rows]
    return train(np.concatenate(bags).astype(np.float32), np.array([len(b) for b in bags]), labels)


def keep_good(docs: DataFrame, model: Attention | float, least: float) -> DataFrame:
    """The rows of `docs`, all columns, whose text scores at least `least`.

    The score is computed beside the row, so no text is shuffled."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [np.full(len(bounds) - 1, model) if isinstance(model, float) else model.forward(*encode(data, bounds))[-1]
                 for _, data, bounds in text_blocks(pa.array(texts, pa.string()))]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)
    return docs.filter(score(docs["text"]) >= least)


def score_quality(docs: DataFrame, model: Attention | float) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every document, from its whole text.

    A null text is scored as an empty one; other columns are ignored."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text")):
                size = len(bounds) - 1
                scores = np.full(size, model) if isinstance(model, float) else model.forward(*encode(data, bounds))[-1]
                yield pa.record_batch([batch.column("doc_id").slice(first, size), pa.array(scores.astype(np.float64))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")
