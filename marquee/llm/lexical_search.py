"""Ranks documents by the weighted terms they share with search texts, exactly.

A first pass reduces every document to its counts of the searched terms.  Then
each task takes its documents in blocks and puts every block into a ball tree:
a subtree is held by its centre, the distance of its furthest document and the
terms that occur in it.  By the Cauchy-Schwarz inequality no document of a
subtree can score more than the centre's score plus that distance times the
length of the search vector, of which only the subtree's terms count.  The
subtrees are opened from the most promising one on and passed over once that
bound, rounded up, stays below the scores already found; leaves are scored in
whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

#: Terms of the search texts that are looked up in one pass over the documents, about.
PASS_TERMS = 1 << 16
#: Cells (documents by terms) of one block, and documents in a leaf of its tree.
BLOCK_CELLS, LEAF_DOCS = 1 << 22, 64
#: Floating-point sums of the bounds are too small by less than this share of their parts.
_SAFE = 1e-9

# ASCII letters in lower case and digits keep their place; other ASCII characters become blanks, the rest stays.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters and digits and of all characters beyond ASCII, with only A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _counts(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, its number of terms, and which of the numbered terms it holds how often."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, held, often = [], [], []
            for text in part["text"]:
                words = terms(text.as_py())
                found = Counter(map(number.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                held.append(list(found))
                often.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int64()))],
                ["doc_id", "size", "terms", "often"])

    return docs.mapInArrow(count, "doc_id long, size long, terms array<int>, often array<long>")


class BallTree:
    """A tree over the rows of a matrix without negative cells.

    Nodes have a centre, a radius, the columns in use, their rows and, above the
    leaves, two children.  No row lies outside its nodes' radii, rounding included."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF_DOCS):
        self.centres, self.radii, self.used, self.children, self.rows = [], [], [], [], []
        self._add(points, (points**2).sum(axis=1), np.arange(len(points)), leaf)
        self.centres, self.radii, self.used = map(np.array, (self.centres, self.radii, self.used))

    def _add(self, own: np.ndarray, squares: np.ndarray, rows: np.ndarray, leaf: int) -> int:
        here, centre = len(self.rows), own.mean(axis=0)
        away = squares - 2 * own @ centre + centre @ centre
        self.centres.append(centre)
        self.radii.append(np.sqrt(max(away.max(), 0) + _SAFE * (squares.max() + centre @ centre)))
        self.used.append(own.max(axis=0) > 0)
        self.rows.append(rows)
        self.children.append(())
        if len(rows) > leaf:  # halves by which of two rows far from each other is nearer
            one = away.argmax()
            other = (squares - 2 * own @ own[one]).argmax()
            order = np.argsort(own @ (own[other] - own[one]), kind="stable")
            halves = order[: len(rows) // 2], order[len(rows) // 2:]
            self.children[here] = tuple(self._add(own[half], squares[half], rows[half], leaf) for half in halves)
        return here


class _Best:
    """The `count` best documents of each search so far, highest score first, ties by smaller id."""

    def __init__(self, searches: int, count: int):
        self.count = count
        self.least = np.ones(searches)  # a document below this score is not among the best
        self.found = [np.zeros((0, 2), np.int64)] * searches

    def add(self, searches: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in `scores` (documents by searches) of the documents `ids`."""
        good = scores >= self.least[searches]
        for column in np.flatnonzero(good.any(axis=0)):
            search, keep = searches[column], good[:, column]
            rows = np.concatenate([self.found[search], np.stack([ids[keep], scores[keep, column].astype(np.int64)], axis=1)])
            rows = rows[np.lexsort((rows[:, 0], -rows[:, 1]))][: self.count]
            self.found[search] = rows
            if len(rows) == self.count:
                self.least[search] = rows[-1, 1]


def search_block(ids: np.ndarray, impacts: np.ndarray, weights: np.ndarray, best: _Best, leaf: int = LEAF_DOCS) -> float:
    """Bring the block's documents into `best`; returns the share of documents scored, over all searches.

    `impacts` (documents by terms) and `weights` (terms by searches) hold whole numbers whose
    sums of products stay below 2**53, so that floating-point sums are exact."""
    # The bound holds for any scale of the terms; this one lets frequent terms count less in the distances.
    scale = np.sqrt(np.maximum(weights.max(axis=1), 1) / np.sqrt(1 + (impacts > 0).sum(axis=0)))
    tree, scaled = BallTree(impacts * scale, leaf), weights / scale[:, None]
    bounds = tree.centres @ scaled + tree.radii[:, None] * np.sqrt(tree.used @ scaled**2)
    bounds = np.floor(bounds * (1 + _SAFE)) + 1
    for node, children in enumerate(tree.children):
        for child in children:  # a subtree that is passed over takes all its leaves with it
            bounds[child] = np.minimum(bounds[child], bounds[node])
    leaves = np.array([node for node, children in enumerate(tree.children) if not children])
    order, scored = leaves[np.argsort(-bounds[leaves], axis=0, kind="stable")], 0
    for turn in order:  # every search opens its most promising leaf that is left
        going = bounds[turn, np.arange(len(turn))] >= best.least
        if not going.any():
            break
        for node in np.unique(turn[going]):
            searches = np.flatnonzero(going & (turn == node))
            rows, columns = tree.rows[node], np.flatnonzero(tree.used[node])
            best.add(searches, ids[rows], impacts[np.ix_(rows, columns)] @ weights[np.ix_(columns, searches)])
            scored += len(rows) * len(searches)
    return scored / (len(ids) * len(best.found))


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The `count` documents that score highest for each item: item_id, rank, doc_id and score (above 0).

    `docs` has doc_id and text, `items` item_id and text.  A term t weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))), from the N documents with terms and the df that
    hold t.  A document that holds it tf times adds w * (10^9 tf div (1000 tf + 20 m)), where
    m = 50 + 50 n N div L grows with its length n against the mean L / N.  Equal scores go by
    the smaller doc_id.

    Null and empty texts have no terms.  Items that share an id are searched as one, and
    documents that share one are ranked as separate documents; rows without an id
    take no part.  The items are taken in passes of about `pass_terms` terms each,
    so that what every task must know of them is bounded."""
    spark, schema = docs.sparkSession, "item_id long, doc_id long, score long"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("doc_id").isNotNull())
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.col("item_id").isNotNull())
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + characters // (2 * pass_terms)  # a term and the blank after it are two characters at least
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        searches: dict[int, set[bytes]] = {}
        for row in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toLocalIterator():
            searches.setdefault(row.item_id, set()).update(terms(row.text))
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*searches.values())))}
        if vocabulary:
            found = found.unionByName(_search(_counts(docs, vocabulary), searches, vocabulary, count, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def _search(counts: DataFrame, searches: dict[int, set[bytes]], vocabulary: dict[bytes, int], count: int, schema: str) -> DataFrame:
    index = stored(counts, "term-counts")
    n_docs, n_terms = index.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights, names = np.zeros((len(vocabulary), len(searches))), np.array(list(searches), np.int64)
    held = np.zeros(len(vocabulary))
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1)))
    for column, wanted in enumerate(searches.values()):
        rows = [vocabulary[term] for term in wanted]
        weights[rows, column] = weight[rows]
    block = max(LEAF_DOCS, BLOCK_CELLS // len(vocabulary))

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(names), count)
        for part in parts:
            for first in range(0, len(part), block):
                rows = part.slice(first, block)
                columns, lengths = rows["terms"].flatten().to_numpy(), rows["terms"].value_lengths().to_numpy()
                often, size = rows["often"].flatten().to_numpy(), np.repeat(rows["size"].to_numpy(), lengths)
                m = 100 - 50 + (50 * size * n_docs) // n_terms
                impacts = np.zeros((len(rows), len(vocabulary)))
                impacts[np.repeat(np.arange(len(rows)), lengths), columns] = (1_000_000_000 * often) // (1000 * often + 20 * m)
                search_block(rows["doc_id"].to_numpy(), impacts, weights, best)
        rows = np.concatenate(best.found)
        items = np.repeat(names, [len(x) for x in best.found])
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["item_id", "doc_id", "score"])

    return index.filter(F.size("terms") > 0).mapInArrow(search, schema)
