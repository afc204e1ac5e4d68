"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words are, so the words are
labelled first: a word that occurs in far more of the toxic documents than of
the others (by the likelihood ratio of the two shares) is toxic where it
occurs in a toxic document.  So is a word whose beginning is that telling, which
finds inflected forms that are rare by themselves.  Near copies count once there, or every word of a
toxic text that is copied often would look toxic.  On sentences labelled that way a chain with two
states is trained, whose potentials look at a word, its beginning, its neighbours and how the
word is written.  The forward-backward algorithm gives every word of a text
its marginal probability of being toxic.  Words above one half are the
offending spans; their sum and maximum give the document's score through a
logistic curve fitted to the labels of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.textbytes import RangeHasher, mix, signed, text_blocks

#: Documents of each label that the model is trained on, about.
TRAIN_DOCS = 3_000
#: Toxic words and beginnings that label the training sentences, at most; the most telling ones.
SEED_WORDS = 2_000
#: Least likelihood ratio statistic of a toxic word.
_TELLING = 15.0
_CHAIN, _BUCKETS, _STEPS = 32, 1 << 16, 80
#: Words that a chain shares with the next one on either side when texts are judged.
_OVERLAP = 4
#: Training reads so many chains of a document at most, those with the most toxic words first.
_CHAINS_A_DOCUMENT = 3
#: Bytes that count as a word's beginning.
_BEGINNING = 5
#: How often the training sentences must have a word for a potential of its own, and of its neighbours.
_LEAST_SEEN = (3, 30)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


class Words(NamedTuple):
    """Runs of letters in a block: where they are, hashes of their lower-case form and its beginning, and their document."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    stems: np.ndarray
    shouted: np.ndarray
    bounds: np.ndarray  # of the documents, in words


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    lower = _LOWER[data]
    # Capital letters with accents are the byte C3 and one from 80 to 9E; the small ones lie 32 higher.
    lower[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 32
    solid = _WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begin, end = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1] | edge[1:-1]
    end[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    shouted = (lower[ends - 1] != data[ends - 1]) if len(ends) else np.zeros(0, bool)
    hashed = RangeHasher(lower)
    stems = mix(hashed(starts, np.minimum(ends, starts + _BEGINNING)))  # mixed again, so that no word equals a beginning
    return Words(starts, ends, hashed(starts, ends), stems, shouted, np.searchsorted(starts, bounds))


class Chain(NamedTuple):
    """Potentials of the toxic state against the clean one, and of keeping or changing the state."""
    word: np.ndarray
    before: np.ndarray
    after: np.ndarray
    stem: np.ndarray
    shouted: np.ndarray
    bias: np.ndarray
    steps: np.ndarray  # 2 x 2, from and to

    def pull(self, places: np.ndarray, stems: np.ndarray, shouted: np.ndarray) -> np.ndarray:
        """Potential of the toxic state at each word of (chains, words); places and stems are buckets, 0 for none."""
        out = self.word[places] + self.stem[stems] + self.shouted * shouted + self.bias
        out[:, 1:] += self.before[places[:, :-1]]
        out[:, :-1] += self.after[places[:, 1:]]
        return out

    def marginals(self, pull: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the toxic state at every word, and of every pair of neighbouring states.

        Forward and backward messages of all chains at once, scaled to sum to one."""
        chains, size = pull.shape
        inside = np.arange(size) < lengths[:, None]
        emit = np.stack([np.ones_like(pull), np.exp(np.clip(np.where(inside, pull, 0), -30, 30))], axis=2)
        moves = np.exp(self.steps)
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(size):
            if t:
                ahead[:, t] = (ahead[:, t - 1] @ moves) * emit[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(size - 2, -1, -1):
            message = (back[:, t + 1] * emit[:, t + 1]) @ moves.T
            back[:, t] = np.where(inside[:, t + 1, None], message / message.sum(axis=1, keepdims=True), 1)
        both = ahead * back
        toxic = np.where(inside, both[..., 1] / both.sum(axis=2), 0)
        pairs = ahead[:, :-1, :, None] * moves * (emit * back)[:, 1:, None, :]
        pairs = pairs / pairs.sum(axis=(2, 3), keepdims=True) * inside[:, 1:, None, None]
        return toxic, pairs


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(_BUCKETS - 1)).astype(np.int64) + 1


def train_chain(places: np.ndarray, stems: np.ndarray, shouted: np.ndarray, toxic: np.ndarray, lengths: np.ndarray) -> Chain:
    """Maximise the likelihood of the words' labels; every argument has one row per chain."""
    chain = Chain(*(np.zeros(_BUCKETS) for _ in range(4)), np.zeros(1), np.full(1, -3.0), np.zeros((2, 2)))
    grown = [np.full_like(w, 1e-8) for w in chain]
    inside = np.arange(places.shape[1]) < lengths[:, None]
    states = toxic.astype(int)
    kept = inside[:, 1:]
    # Rare words would only be learned by heart, as neighbours above all.
    often = np.bincount(places.ravel(), minlength=_BUCKETS)
    begun = np.bincount(stems.ravel(), minlength=_BUCKETS)
    often[0] = begun[0] = 0  # no word
    rare = (often < _LEAST_SEEN[0], often < _LEAST_SEEN[1], often < _LEAST_SEEN[1], begun < _LEAST_SEEN[0])
    counted = np.bincount((states[:, :-1] * 2 + states[:, 1:])[kept], minlength=4).reshape(2, 2)
    for _ in range(_STEPS):
        found, pairs = chain.marginals(chain.pull(places, stems, shouted), lengths)
        error = np.where(inside, found - toxic, 0)
        slopes = (np.bincount(places.ravel(), error.ravel(), _BUCKETS),
                  np.bincount(places[:, :-1].ravel(), error[:, 1:].ravel(), _BUCKETS),
                  np.bincount(places[:, 1:].ravel(), error[:, :-1].ravel(), _BUCKETS),
                  np.bincount(stems.ravel(), error.ravel(), _BUCKETS),
                  (error * shouted).sum(keepdims=True).ravel(), error.sum(keepdims=True).ravel(), pairs.sum(axis=(0, 1)) - counted)
        for weight, slope, total in zip(chain, slopes, grown, strict=True):  # AdaGrad with a small penalty
            slope = slope + 0.05 * weight
            total += slope**2
            weight -= 0.7 * slope / np.sqrt(total)
        for table, left_out in zip(chain, rare, strict=False):
            table[left_out] = 0
    return chain


class Toxicity(NamedTuple):
    chain: Chain
    curve: np.ndarray

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_curve_inputs(evidence) @ self.curve, -30, 30)))


def _curve_inputs(evidence: np.ndarray) -> np.ndarray:
    """From each document's sum and maximum of marginals and number of words."""
    total, most, count = evidence.T
    return np.stack([np.ones(len(total)), np.log1p(total), most, total / np.sqrt(count + 10)], axis=1)


def _judged(chain: Chain, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Marginal of every word of a block, and (sum, maximum, words) of every document.

    A document's words are read in chains of 32 that overlap, and each word is
    judged where it has neighbours on both sides."""
    sizes = np.diff(found.bounds)
    marginal = np.zeros(len(found.hashes))
    if len(marginal):
        own = _CHAIN - 2 * _OVERLAP
        counts = -(-sizes // own)
        owner = np.repeat(np.arange(len(sizes)), counts)
        start = found.bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * own
        first = np.maximum(start - _OVERLAP, found.bounds[owner])
        lengths = np.minimum(start + own + _OVERLAP, found.bounds[owner + 1]) - first
        at = np.minimum(first[:, None] + np.arange(_CHAIN), len(marginal) - 1)
        inside = np.arange(_CHAIN) < lengths[:, None]
        places, stems = (np.where(inside, _buckets(hashes)[at], 0) for hashes in (found.hashes, found.stems))
        toxic, _ = chain.marginals(chain.pull(places, stems, found.shouted[at] & inside), lengths)
        judged = inside & (at >= start[:, None]) & (at < start[:, None] + own)
        marginal[at[judged]] = toxic[judged]
    sums = np.cumsum(np.append(0, marginal))
    most = np.zeros(len(sizes))
    some = sizes > 0
    if some.any():
        most[some] = np.maximum.reduceat(marginal, found.bounds[:-1][some])
    return marginal, np.stack([sums[found.bounds[1:]] - sums[found.bounds[:-1]], most, sizes], axis=1)


def _origins(found: Words) -> np.ndarray:
    """A key per document that near copies mostly share: the smallest hash of three words in a row."""
    hashes = np.append(found.hashes, np.zeros(2, np.uint64))
    runs = mix(hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7))
    return np.array([runs[a: max(a + 1, b - 2)].min(initial=np.iinfo(np.uint64).max) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)], np.uint64)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word and beginning of every document once, and the word 0 for the document itself."""
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            found = words(data, bounds)
            sets = [np.unique(np.concatenate([found.hashes[a:b], found.stems[a:b], np.zeros(1, np.uint64)]))
                    for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
            rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            yield pa.record_batch([batch.column("label").take(pa.array(first + rows)), pa.array(signed(np.concatenate(sets))),
                                   pa.array(signed(_origins(found)[rows]))], ["label", "word", "origin"])


def _sentences(batches: Iterator[pa.RecordBatch], seeds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A few chains of each document with their labels; those with toxic words first."""
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for first, data, bounds in text_blocks(batch.column("text")):
            found = words(data, bounds)
            seeded = np.isin(found.hashes, seeds) | np.isin(found.stems, seeds)
            out = []
            for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
                starts = sorted(range(a, b, _CHAIN), key=lambda s: (-seeded[s: min(b, s + _CHAIN)].sum(), found.hashes[s]))
                for s in starts[:_CHAINS_A_DOCUMENT]:
                    part = slice(s, min(b, s + _CHAIN))
                    out.append((_buckets(found.hashes[part]).tolist(), _buckets(found.stems[part]).tolist(), found.shouted[part].tolist(), (seeded[part] & (labels[first + i] == 1)).tolist()))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.record_batch([pa.array(c, pa.list_(k)) for c, k in zip(columns, (pa.int32(), pa.int32(), pa.bool_(), pa.bool_()), strict=True)],
                                  ["places", "stems", "shouted", "toxic"])


def _padded(rows: list[list], dtype: type) -> np.ndarray:
    out = np.zeros((len(rows), _CHAIN), dtype)
    for row, values in zip(out, rows, strict=True):
        row[: len(values)] = values
    return out


def _fit_curve(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty."""
    curve = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        spread = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(curve))
        curve = curve - np.linalg.solve(spread, inputs.T @ (chance - labels) + 0.1 * curve)
    return curve


def fit_toxicity(labelled: DataFrame) -> Toxicity | float:
    """Train on (text, label 0 or 1), a bounded sample.

    If all labels are alike, that label is every document's score; without any it is 0."""
    rows = stored(labelled.select("text", F.col("label").cast("int").alias("label")).filter("label is not null"), "labelled")
    kinds = [r.label for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return float(sum(kinds))
    counts = stored(rows.mapInArrow(_distinct_words, "label int, word long, origin long").distinct().groupBy("word").agg(
        F.sum("label").cast("double").alias("bad"), F.sum(1 - F.col("label")).cast("double").alias("good")), "word-counts")
    everything = counts.filter("word = 0").first()
    def surprise(seen, of, share):  # log likelihood of `seen` of `of` documents, against the common share
        return F.when(seen > 0, seen * F.log(seen / of / share)).otherwise(0) + F.when(seen < of, (of - seen) * F.log((1 - seen / of) / (1 - share))).otherwise(0)
    bad, good, n_bad, n_good = F.col("bad"), F.col("good"), F.lit(everything.bad), F.lit(everything.good)
    share = (bad + good) / (n_bad + n_good)
    telling = 2 * (surprise(bad, n_bad, share) + surprise(good, n_good, share))
    seeds = counts.filter("word <> 0").filter((bad >= 3) & (bad / n_bad > 5 * good / n_good)).withColumn("telling", telling).filter(F.col("telling") >= _TELLING)
    seeds = np.array([r.word for r in seeds.orderBy(F.desc("telling"), "word").limit(SEED_WORDS).collect()], np.int64).view(np.uint64)
    chains = rows.mapInArrow(lambda b: _sentences(b, seeds), "places array<int>, stems array<int>, shouted array<boolean>, toxic array<boolean>").collect()
    chains.sort()
    chain = train_chain(_padded([c.places for c in chains], np.int64), _padded([c.stems for c in chains], np.int64),
                        _padded([c.shouted for c in chains], bool), _padded([c.toxic for c in chains], bool), np.array([len(c.places) for c in chains]))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text")):
                _, found = _judged(chain, words(data, bounds))
                yield pa.record_batch([batch.column("label").slice(first, len(found)), *map(pa.array, found.T)], ["label", "total", "most", "words"])
    found = np.array(sorted(tuple(r) for r in rows.mapInArrow(evidence, "label int, total double, most double, words double").collect()))
    return Toxicity(chain, _fit_curve(_curve_inputs(found[:, 1:]), found[:, 0]))


def score_toxicity(docs: DataFrame, model: Toxicity | float) -> DataFrame:
    """doc_id, score (0 to 1, higher: more likely toxic) and the offending spans of every document.

    Reads whole texts.  `spans` has start and end of each toxic word in
    characters.  A null text is scored as an empty one; other columns are ignored."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text")):
                size = len(bounds) - 1
                scores, spans = np.full(size, model if isinstance(model, float) else 0.0), [[] for _ in range(size)]
                if not isinstance(model, float):
                    found = words(data, bounds)
                    marginal, evidence = _judged(model.chain, found)
                    scores = model.score(evidence)
                    hits = np.flatnonzero(marginal >= 0.5)
                    characters = np.cumsum(np.append(0, (data & 0xC0) != 0x80)) if len(hits) else None
                    for hit, doc in zip(hits, np.searchsorted(found.bounds, hits, "right") - 1, strict=True):
                        ends = characters[[found.starts[hit], found.ends[hit]]] - characters[bounds[doc]]
                        spans[doc].append({"start": int(ends[0]), "end": int(ends[1])})
                yield pa.record_batch([batch.column("doc_id").slice(first, size), pa.array(scores), pa.array(spans, kind)], ["doc_id", "score", "spans"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scored, "doc_id long, score double, spans array<struct<start: int, end: int>>")
