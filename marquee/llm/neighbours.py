"""Approximate nearest neighbours through learned partitions.

On a bounded sample of the vectors a graph links each one to its nearest
neighbours.  The graph is cut into parts of equal size so that few links cross
them, and a small network learns to name the part of a vector.  It then deals
out all vectors, each to its most probable part, and sends every query to
several parts, where the exact distances decide.  How many parts a query needs
is measured on sampled vectors that the network was not trained on: few if the
vectors are clustered, most of them if they are spread evenly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.storage import stored

#: Vectors that the partition is learned from, about: so many for each part, between these bounds.
SAMPLE_A_PART, SAMPLE = 16, (4_096, 16_384)
#: Vectors meant for one part, and the fewest and most parts.
PART_ROWS, PARTS = 2_500, (8, 1_024)
#: Fewer vectors than this are too few to learn from and make one part.
LEAST_SAMPLE = 1_000
#: Share of the true neighbours that the visited parts must hold on the sample.
RECALL = 0.95
#: Vectors and queries that one task compares.
BLOCK = 5_000
_NEIGHBOURS, _HIDDEN, _STEPS = 10, 64, 100
_ROUTED = 1_024  # vectors that the network judges at a time


def usable(vector: Column) -> Column:
    """Whether a vector is there, finite in every component and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """The nearest neighbours of each vector of the sample."""
    squares, out = (vectors**2).sum(axis=1), []
    for at in range(0, len(vectors), 512):
        part = squares - 2 * vectors[at: at + 512] @ vectors.T
        part[np.arange(len(part)), at + np.arange(len(part))] = np.inf
        count = min(_NEIGHBOURS, len(vectors) - 1)
        out.append(np.argpartition(part, count - 1, axis=1)[:, :count])
    return np.concatenate(out)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut the graph into `parts` (a power of two) of nearly equal size with few links across.

    Starts from halves along principal directions and then moves vectors to
    the part that most of their neighbours are in, while there is room."""
    part = np.zeros(len(vectors), int)
    for _ in range(parts.bit_length() - 1):
        halved = part * 2
        for k in np.unique(part):
            rows = np.flatnonzero(part == k)
            centred = vectors[rows] - vectors[rows].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halved[rows[np.argsort(along, kind="stable")[len(rows) // 2:]]] += 1
        part = halved
    sizes = np.bincount(part, minlength=parts)
    low, high = int(0.9 * len(part) / parts), int(np.ceil(1.1 * len(part) / parts))
    linked = [[] for _ in part]
    for one, others in enumerate(graph):
        for other in others:
            linked[one].append(other)
            linked[other].append(one)
    for _ in range(8):
        moved = 0
        for one, others in enumerate(linked):
            seen = np.bincount(part[others], minlength=parts)
            best = int(np.argmax(np.where(sizes < high, seen, -1)))
            if seen[best] > seen[part[one]] and sizes[part[one]] > low:
                sizes[part[one]] -= 1
                sizes[best] += 1
                part[one] = best
                moved += 1
        if not moved:
            break
    return part


def train_router(vectors: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """A network with one hidden layer that gives a vector's probability of each part."""
    draw = np.random.default_rng(2).normal
    centre, scale = vectors.mean(axis=0), vectors.std() + 1e-12
    net = [draw(0, 1 / np.sqrt(a), (a, b)) for a, b in ((vectors.shape[1], _HIDDEN), (_HIDDEN, wanted.shape[1]))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net]
    x = (vectors - centre) / scale
    for step in range(1, _STEPS + 1):
        hidden = np.tanh(x @ net[0])
        chance = _softmax(hidden @ net[1])
        error = (chance - wanted) / len(x)
        slopes = (x.T @ ((error @ net[1].T) * (1 - hidden**2)), hidden.T @ error)
        for weight, slope, (first, second) in zip(net, slopes, moments, strict=True):  # Adam
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            weight -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-10)
    return centre, scale, *net


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _ranked_parts(vectors: np.ndarray, router: tuple[np.ndarray, ...]) -> np.ndarray:
    """The parts of every vector, most probable first."""
    centre, scale, first, second = router
    blocks = (vectors[at: at + _ROUTED] for at in range(0, len(vectors), _ROUTED))
    return np.concatenate([np.argsort(-(np.tanh((b - centre) / scale @ first) @ second), axis=1, kind="stable").astype(np.int32) for b in blocks])


def learn_router(sample: np.ndarray, parts: int, recall: float) -> tuple[tuple[np.ndarray, ...], int]:
    """Cut a sample in random order into parts; the network that names them, and how many parts a query must visit."""
    graph = neighbour_graph(sample)
    part = balanced_parts(sample, graph, parts)
    wanted = np.eye(parts)[part] + np.eye(parts)[part[graph]].sum(axis=1)  # its own part and its neighbours'
    known = len(sample) * 3 // 4
    router = train_router(sample[:known], wanted[:known] / wanted[:known].sum(axis=1, keepdims=True))
    return router, min(parts, parts_to_visit(_ranked_parts(sample, router), graph, np.arange(known, len(sample)), recall))


def parts_to_visit(ranked: np.ndarray, graph: np.ndarray, rows: np.ndarray, recall: float) -> int:
    """The fewest parts, most probable first, that hold `recall` of the neighbours of `rows`."""
    held = ranked[:, 0][graph[rows]]
    depth = (held[:, :, None] == ranked[rows][:, None, :]).argmax(axis=2)
    found = np.cumsum(np.bincount(depth.ravel(), minlength=ranked.shape[1])) / depth.size
    return int(np.searchsorted(found, recall)) + 1


def nearest(vectors: DataFrame, is_query: Column, count: int = 10, recall: float = RECALL) -> DataFrame:
    """The `count` nearest found for each query row: query_id, rank, vec_id and score (Euclidean distance).

    `vectors` has vec_id and embedding.  Every row but the query's own id is a
    candidate; equal distances go by the smaller id.  Rows whose vector is
    missing, zero or has a missing or non-finite component take no part, nor
    do rows whose vector has another length than most.  A repeated vec_id counts
    once, with the smallest distance between any of its vectors and any of the query's."""
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.filter(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    rows = rows.filter(F.size("vector") == sizes["size"])
    router, visits = None, 1
    if sizes["count"] >= LEAST_SAMPLE:
        parts = 1 << int(np.log2(np.clip(sizes["count"] / PART_ROWS, *PARTS)))
        place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
        share = min(1.0, np.clip(SAMPLE_A_PART * parts, *SAMPLE) / sizes["count"])
        sample = rows.filter(place < (1 << 30) * share).dropDuplicates(["vec_id"]).select("vector").orderBy(place, "vec_id").collect()
        if len(sample) >= LEAST_SAMPLE // 2:  # repeated ids may leave fewer
            router, visits = learn_router(np.array([r.vector for r in sample]), parts, recall)

    @F.pandas_udf("array<int>")
    def to_parts(vector: pd.Series, asks: pd.Series) -> pd.Series:
        if router is None or not len(vector):
            return pd.Series([[0]] * len(vector))
        ranked = _ranked_parts(np.stack(vector.to_numpy()), router)
        return pd.Series([own[: visits if asked else 1] for own, asked in zip(ranked, asks, strict=True)])

    dealt = stored(rows.withColumn("parts", to_parts("vector", F.coalesce("asks", F.lit(False)))), "vectors")
    # Blocks of bounded size on both sides; every block of a part's queries meets every block of its vectors.
    held = dealt.select("vec_id", "vector", F.col("parts")[0].alias("part"))
    asked = dealt.filter("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.explode("parts").alias("part"))
    blocks = F.broadcast(held.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("held")).join(
        asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("asked")), "part"))  # one row a part
    held = held.join(blocks, "part").withColumn("a", F.pmod(F.xxhash64("vec_id"), "held")).withColumn("b", F.explode(F.sequence(F.lit(0), F.col("asked") - 1)))
    asked = asked.join(blocks, "part").withColumn("b", F.pmod(F.xxhash64("query_id"), "asked")).withColumn("a", F.explode(F.sequence(F.lit(0), F.col("held") - 1)))

    def compare(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_values("vec_id")
            ids, first = np.unique(candidates["vec_id"].to_numpy(), return_index=True)
            points = np.stack(candidates["vector"].to_numpy())
            for query, vector in zip(queries["query_id"], queries["query"], strict=True):
                distance = np.minimum.reduceat(np.sqrt(((points - vector) ** 2).sum(axis=1)), first)
                distance[ids == query] = np.inf
                best = np.argsort(distance, kind="stable")[:count]
                best = best[np.isfinite(distance[best])]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["part", "a", "b"]
    found = asked.select(*key, "query_id", "query").groupBy(*key).cogroup(held.select(*key, "vec_id", "vector").groupBy(*key)).applyInPandas(
        compare, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
