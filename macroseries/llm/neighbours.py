"""Approximate nearest neighbours by inner product.

Vectors are dealt into shards of bounded size. Each shard gets a hierarchical
navigable small-world graph: layers of ever fewer nodes, each a flat array of
neighbour numbers. Queries walk every shard's graph in numpy batches, and Spark
merges what the shards return. Equal vectors are one node, which carries as many
of its ids as a result can need.

Largest inner product is turned into nearest neighbour by one more dimension
that gives all vectors of a shard the same norm. Tight clusters may have no links
between them, so each walk also starts from the best of some nodes spread over
the layer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries.session import materialise

SHARD_VECTORS = 4096
QUERY_BLOCK = 4096
DEGREE = 32
# Each layer has this many times fewer nodes than the one below.
LAYER_RATIO = 16
BATCH = 512
# Nodes spread over a layer, the best of which are further starts of a walk.
STARTS = 256


@dataclass(frozen=True)
class Graph:
    """``layers[i][n]`` lists the neighbours of node n in layer i, -1 where none.

    The first nodes are in the upper layers too, under the same numbers.
    """

    points: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int, bottom: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Nodes found for each query and their inner products, best first.

        ``width`` nodes are kept in view on the layer ``bottom``. Missing ones
        are -1.
        """
        top = len(self.layers) - 1
        few = self.points[:len(self.layers[top])]
        found = (queries @ few.T).argmax(axis=1)[:, None]
        scores = np.zeros(found.shape)
        for layer in range(top, bottom - 1, -1):
            links = self.layers[layer]
            spread = np.arange(0, len(links), max(1, len(links) // STARTS))
            near = np.argpartition(-(queries @ self.points[spread].T), min(3, len(spread) - 1), axis=1)[:, :4]
            near = spread[near]
            near = np.where((near[:, :, None] == found[:, None, :4]).any(axis=2), -1, near)
            starts = np.hstack([found[:, :4], near])
            found, scores = self._walk(queries, links, starts, width if layer == bottom else starts.shape[1])
        return found, scores

    def _walk(self, queries: np.ndarray, links: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        count = len(queries)
        nodes = np.full((count, width), -1)
        scores = np.full((count, width), -np.inf, dtype=np.float32)
        nodes[:, :entries.shape[1]] = entries
        scores[:, :entries.shape[1]] = np.where(
            entries >= 0, np.einsum("qd,qnd->qn", queries, self.points[entries]), -np.inf)
        done = nodes < 0
        seen = np.zeros((count, len(links) + 1), dtype=bool)  # the last column stands for -1
        seen[np.arange(count)[:, None], nodes] = True
        seen[:, -1] = True
        active = np.arange(count)
        while len(active):
            open_scores = np.where(done[active], -np.inf, scores[active])
            pick = open_scores.argmax(axis=1)
            going = open_scores[np.arange(len(active)), pick] > -np.inf
            active, pick = active[going], pick[going]
            done[active, pick] = True
            near = links[nodes[active, pick]]
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            gained = np.where(fresh, np.matmul(self.points[near], queries[active][:, :, None])[:, :, 0], -np.inf)
            all_scores = np.hstack([scores[active], gained])
            best = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
            take = lambda old, new: np.take_along_axis(np.hstack([old, new]), best, axis=1)
            scores[active] = np.take_along_axis(all_scores, best, axis=1)
            nodes[active] = take(nodes[active], near)
            done[active] = take(done[active], ~fresh)
        order = np.argsort(-scores, axis=1, kind="stable")
        scores = np.take_along_axis(scores, order, axis=1)
        return np.where(scores > -np.inf, np.take_along_axis(nodes, order, axis=1), -1), scores


def _diverse(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` neighbours per node: the best ones first, and none that is
    nearer to one already chosen than to the node. Free places go to the best
    of the others, so that a node in a tight cluster still has enough links."""
    near = np.where((candidates >= 0)[:, :, None], points[candidates], 0)
    score = np.where(candidates >= 0, np.matmul(near, points[nodes][:, :, None])[:, :, 0], -np.inf)
    order = np.argsort(-score, axis=1)
    candidates, score = np.take_along_axis(candidates, order, 1), np.take_along_axis(score, order, 1)
    near = np.take_along_axis(near, order[:, :, None], 1)
    between = np.matmul(near, near.transpose(0, 2, 1))
    chosen = np.zeros(candidates.shape, dtype=bool)
    for j in range(candidates.shape[1]):
        hidden = (chosen & (between[:, j] > score[:, j, None])).any(axis=1)
        chosen[:, j] = ~hidden & (candidates[:, j] >= 0) & (chosen.sum(axis=1) < keep)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(candidates, order, axis=1)


def _link_back(points: np.ndarray, links: np.ndarray, nodes: np.ndarray) -> None:
    """Add each node to its neighbours' lists, which keep their best ``DEGREE``."""
    source = np.repeat(nodes, links.shape[1])
    target = links[nodes].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-np.einsum("nd,nd->n", points[source], points[target]), target))
    source, target = source[order], target[order]
    first = np.flatnonzero(np.diff(target, prepend=-1))
    nth = np.arange(len(target)) - np.repeat(first, np.diff(first, append=len(target)))
    source, target, nth = source[nth < DEGREE], target[nth < DEGREE], nth[nth < DEGREE]
    owners = np.unique(target)
    added = np.full((len(owners), DEGREE), -1)
    added[np.searchsorted(owners, target), nth] = source
    both = np.hstack([links[owners], np.where((added[:, :, None] == links[owners][:, None]).any(axis=2), -1, added)])
    score = np.where(both >= 0, np.matmul(points[both], points[owners][:, :, None])[:, :, 0], -np.inf)
    full = (both >= 0).sum(axis=1) > DEGREE
    best = np.argsort(-score, axis=1)[:, :DEGREE]
    links[owners] = np.take_along_axis(both, best, axis=1)
    if full.any():
        links[owners[full]] = _diverse(points, owners[full], both[full], DEGREE)


def build_graph(points: np.ndarray) -> Graph:
    """Graph over distinct points, given in the order in which they enter.

    Points enter in batches. Each looks for neighbours among those before it,
    by way of the finished layers above, and among its own batch.
    """
    sizes = [len(points)]
    while sizes[-1] > LAYER_RATIO * 4:
        sizes.append(-(-sizes[-1] // LAYER_RATIO))
    layers = [np.full((size, DEGREE), -1) for size in sizes]
    for layer in range(len(sizes) - 1, -1, -1):
        links, start = layers[layer], 0
        # The first batch has all nodes of the layer above, where searches begin.
        first = max([64, *sizes[layer + 1:]])
        while start < sizes[layer]:
            nodes = np.arange(start, min(sizes[layer], start + (min(BATCH, start) or first)))
            own = points[nodes] @ points[nodes].T
            np.fill_diagonal(own, -np.inf)
            count = min(DEGREE, len(nodes) - 1)
            candidates = np.argpartition(-own, count - 1, axis=1)[:, :count] + start if count else np.empty((len(nodes), 0), int)
            if start:
                known = Graph(points, [links[:start], *(x[:start] for x in layers[layer + 1:])])
                candidates = np.hstack([candidates, known.search(points[nodes], 2 * DEGREE)[0]])
            if candidates.shape[1]:
                chosen = _diverse(points, nodes, candidates, DEGREE // 2)
                links[nodes, :chosen.shape[1]] = chosen
                _link_back(points, links, nodes)
            start = nodes[-1] + 1
    return Graph(points, layers)


def even_norms(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more dimension that gives all the largest norm."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def _usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """Rows (id, vector) whose vector is finite and not zero, in double precision."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).alias("id"), F.col(column).cast("array<double>").alias("vector"))
            .dropna().where(sound & F.exists("vector", lambda x: x != 0)))


def build_index(vectors: DataFrame, id_column: str, column: str, copies: int) -> DataFrame:
    """One row per shard: its vectors, their ids and its graph, as flat arrays.

    Of equal vectors the ``copies`` smallest ids are kept, which is all that a
    search for ``copies`` - 1 neighbours can return.
    """
    same = Window.partitionBy("vector").orderBy("id")
    nodes = materialise(
        _usable(vectors, id_column, column).withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= copies)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "nodes")
    shards = max(1, math.ceil(nodes.count() / SHARD_VECTORS))
    # Vectors of different length cannot be compared and never share a shard.
    shard = F.struct(F.size("vector").alias("size"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("part"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(rows["vector"].to_numpy())
        # The longest vectors, which most searches end at, enter first and so
        # are in the upper layers too. Equally long ones enter at random.
        order = np.random.default_rng(0).permutation(len(points))
        order = order[np.argsort(-np.linalg.norm(points[order], axis=1), kind="stable")]
        points, ids = points[order], rows["ids"].to_numpy()[order]
        graph = build_graph(even_norms(points))
        return pd.DataFrame({
            "size": [points.shape[1]], "part": [int(rows["part"].iloc[0])], "points": [points.astype("<f8").tobytes()],
            "ids": [np.concatenate(ids).astype("<i8").tobytes()],
            "copies": [np.array([len(x) for x in ids], dtype="<i4").tobytes()],
            "layers": [[x.astype("<i4").tobytes() for x in graph.layers]]})

    return materialise(
        nodes.select("vector", "ids", shard.alias("s")).select("vector", "ids", "s.*")
        .repartition(4 * shards, "size", "part").groupBy("size", "part").applyInPandas(
            build, "size int, part long, points binary, ids binary, copies binary, layers array<binary>"), "index")


def _search_shard(queries: pd.DataFrame, index: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    if queries.empty or index.empty:
        return pd.DataFrame({"query_id": [], "id": [], "score": []})
    shard = index.iloc[0]
    points = np.frombuffer(shard["points"], dtype="<f8").reshape(-1, shard["size"])
    copies = np.frombuffer(shard["copies"], dtype="<i4")
    ids = np.split(np.frombuffer(shard["ids"], dtype="<i8"), np.cumsum(copies)[:-1])
    graph = Graph(even_norms(points), [np.frombuffer(x, dtype="<i4").reshape(-1, DEGREE) for x in shard["layers"]])
    vectors, owners = np.stack(queries["vector"].to_numpy()), queries["id"].to_numpy()
    out = []
    for start in range(0, len(vectors), BATCH):
        part = vectors[start:start + BATCH]
        found, _ = graph.search(np.pad(part, ((0, 0), (0, 1))).astype(np.float32), width)
        for query, vector, nodes in zip(owners[start:start + BATCH], part, found):
            nodes = nodes[nodes >= 0]
            near = np.concatenate([ids[n] for n in nodes])
            score = np.repeat((points[nodes] * vector).sum(axis=1), copies[nodes])
            near, score = near[near != query], score[near != query]
            best = np.lexsort((near, -score))[:k]
            out.append(pd.DataFrame({"query_id": query, "id": near[best], "score": score[best]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
            column: str = "embedding", width: int = 96) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product per query.

    Returns (query_id, rank, id, score), best first and ties by smaller id; a
    row is not its own neighbour. Scores are exact; ``width`` trades speed for
    how seldom a neighbour is missed. Vectors that are null, zero or hold null
    or non-finite values take no part. Ids should be unique.
    """
    index = build_index(vectors, id_column, column, k + 1)
    asked = materialise(_usable(queries, id_column, column), "queries")
    shards = [(r["size"], r["part"]) for r in index.select("size", "part").collect()]
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    parts = max(1, 4 * len(shards) * blocks)
    targets = F.array(*[F.struct(F.lit(s).alias("size"), F.lit(p).cast("long").alias("part")) for s, p in shards])
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .select("*", F.inline(targets)).where(F.size("vector") == F.col("size")) if shards
             else asked.select("*", F.lit(0).alias("block"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("part")))
    keys = ("size", "part", "block")
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = (asked.repartition(parts, *keys).groupBy(*keys)
             .cogroup(spread.repartition(parts, *keys).groupBy(*keys))
             .applyInPandas(lambda q, i: _search_shard(q, i, k, width), "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
