"""Approximate nearest neighbours by inner product.

The vectors are dealt into shards. Each shard builds a hierarchical navigable
small-world graph: every node is in the lowest layer and in each higher one with a
probability of 1/16, and links to near nodes in different directions, kept as one
flat array per layer. A search walks from the top layer down and then keeps a list of
the best nodes found while it follows their links. Searches run for blocks of queries
at once. The best of all shards are merged.

Largest inner product is turned into smallest distance by one more coordinate, which
gives all stored vectors the same length. Equal vectors are one node.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, store

#: Vectors per shard and queries per search task, on average. Every block of queries visits every
#: shard, so shards are large: with 1000 values a vector, one takes about 300 MB.
SHARD_ROWS, BLOCK_ROWS = 32_000, 4_000
#: Links per node, in the lowest layer twice as many; nodes kept during a search.
LINKS, BEAM = 16, 200
LAYER_SHARE = 16


class Layer:
    """A navigable graph over some of the shard's vectors; unused links are -1."""

    def __init__(self, vectors: np.ndarray, links: int):
        self.vectors, self.links = vectors, np.full((len(vectors), links), -1, np.int32)

    def search(self, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes found from the entry nodes (one row per query) and their inner products, best first."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.vectors) + 1), bool)  # the last column stands for unused links
        seen[:, -1] = True
        nodes = np.full((n, beam), -1, np.int32)
        scores = np.full((n, beam), -np.inf, np.float32)
        nodes[:, : entries.shape[1]] = entries
        scores[:, : entries.shape[1]] = np.einsum("qd,qkd->qk", queries, self.vectors[entries])
        seen[rows, entries] = True
        done = nodes < 0
        active = np.arange(n)
        while len(active):
            # The best few nodes not yet followed, per query.
            waiting = np.where(done[active], -np.inf, scores[active])
            few = np.argpartition(-waiting, 3, axis=1)[:, :4]
            follow = np.take_along_axis(waiting, few, 1) > -np.inf
            going = follow.any(axis=1)
            active, few, follow = active[going], few[going], follow[going]
            if not len(active):
                break
            here = active[:, None]
            done[here, few] |= follow
            found = np.where(follow[:, :, None], self.links[nodes[here, few]], -1).reshape(len(active), -1)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[here, found]] = -1
            seen[here, found] = True
            new = np.einsum("qd,qkd->qk", queries[active], self.vectors[found])
            new[found < 0] = -np.inf
            all_nodes = np.concatenate([nodes[active], found], axis=1)
            all_scores = np.concatenate([scores[active], new], axis=1)
            all_done = np.concatenate([done[active], found < 0], axis=1)
            best = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            nodes[active] = np.take_along_axis(all_nodes, best, 1)
            scores[active] = np.take_along_axis(all_scores, best, 1)
            done[active] = np.take_along_axis(all_done, best, 1)
        order = np.argsort(-scores, axis=1, kind="stable")
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)

    def link(self, new: np.ndarray, near: np.ndarray, scores: np.ndarray) -> None:
        """Link new nodes to those of ``near`` (best first, -1 for none) that lie in different directions, and back."""
        width = self.links.shape[1]
        vectors = self.vectors[near]
        between = np.einsum("qid,qjd->qij", vectors, vectors)
        chosen = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            # A node closer to one already chosen than to the new one is reached through that.
            covered = (chosen & (between[:, k] > scores[:, k, None])).any(axis=1)
            chosen[:, k] = (near[:, k] >= 0) & ~covered & (chosen.sum(axis=1) < width)
        source, column = np.nonzero(chosen)
        pairs = np.stack([new[source], near[source, column]])
        weights = scores[source, column]
        self._add(pairs[0], pairs[1], weights)
        self._add(pairs[1], pairs[0], weights)

    def _add(self, nodes: np.ndarray, others: np.ndarray, weights: np.ndarray) -> None:
        """Add links; where there are too many, the nearest stay."""
        width = self.links.shape[1]
        touched = np.unique(nodes)
        old = self.links[touched]
        old_scores = np.einsum("nd,nkd->nk", self.vectors[touched], self.vectors[old])
        row, column = np.nonzero(old >= 0)
        source = np.concatenate([touched[row], nodes])
        target = np.concatenate([old[row, column], others])
        score = np.concatenate([old_scores[row, column], weights])
        order = np.lexsort((target, -score, source))
        source, target = source[order], target[order]
        repeated = np.zeros(len(source), bool)
        repeated[1:] = (source[1:] == source[:-1]) & (target[1:] == target[:-1])
        source, target = source[~repeated], target[~repeated]
        start = np.flatnonzero(np.r_[True, source[1:] != source[:-1]])
        place = np.arange(len(source)) - np.repeat(start, np.diff(np.r_[start, len(source)]))
        kept = place < width
        self.links[touched] = -1
        self.links[source[kept], place[kept]] = target[kept]


class Graph:
    """A shard's layers, the lowest first. Each layer holds the first nodes of the one below."""

    def __init__(self, vectors: np.ndarray):
        self.layers = []
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LAYER_SHARE:
            sizes.append(math.ceil(sizes[-1] / LAYER_SHARE))
        for depth, size in reversed(list(enumerate(sizes))):
            layer = Layer(vectors[:size], LINKS if depth else 2 * LINKS)
            self._fill(layer, sizes[depth + 1] if depth + 1 < len(sizes) else 0)
            self.layers.insert(0, layer)

    def _fill(self, layer: Layer, above: int) -> None:
        """Insert the nodes in batches; the first batch is the layer above."""
        done = 0
        while done < len(layer.vectors):
            upto = min(len(layer.vectors), above if above and not done else max(2 * done, 64), done + 500)
            new = np.arange(done, upto, dtype=np.int32)
            own = layer.vectors[new] @ layer.vectors[new].T
            np.fill_diagonal(own, -np.inf)
            near, scores = np.broadcast_to(new, own.shape), own
            if done:
                found, their = layer.search(layer.vectors[new], self._entries(layer.vectors[new], done), 3 * LINKS)
                near, scores = np.concatenate([found, near], axis=1), np.concatenate([their, scores], axis=1)
            best = np.argsort(-scores, axis=1, kind="stable")[:, : 3 * LINKS]
            near, scores = np.take_along_axis(near, best, 1), np.take_along_axis(scores, best, 1)
            layer.link(new, np.where(np.isfinite(scores), near, -1), scores)
            done = upto

    def _entries(self, queries: np.ndarray, known: int = 1) -> np.ndarray:
        """Where to enter the next layer below those that exist."""
        entries = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers):
            if len(layer.vectors) <= known:
                entries = layer.search(queries, entries, LINKS)[0][:, :4]
                entries = np.where(entries < 0, entries[:, :1], entries)
        return entries

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The best nodes for each query, best first; -1 where the shard has no more."""
        entries = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers[1:]):
            entries = layer.search(queries, entries, LINKS)[0][:, :4]
            entries = np.where(entries < 0, entries[:, :1], entries)
        return self.layers[0].search(queries, entries, beam)[0]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _build(longest: float):
    """Builds a shard's graph; ``longest`` is the largest length of any vector."""

    def build(shard: pa.Table) -> pa.Table:
        nodes = shard.column("node").to_numpy()
        firsts = shard.column("first_id").to_numpy()
        order = np.random.default_rng(0).permutation(len(nodes))
        exact = _matrix(shard.column("embedding"))[order]
        lift = np.sqrt(np.maximum(longest**2 - (exact.astype(np.float64) ** 2).sum(axis=1), 0))
        lifted = np.concatenate([exact, lift[:, None]], axis=1).astype(np.float32)
        packed = pickle.dumps((nodes[order], firsts[order], exact, Graph(lifted)), 5)
        return pa.table({"width": shard.column("width")[:1], "shard": shard.column("shard")[:1], "graph": pa.array([packed], "binary")})

    return build


def _search(nearest: int):
    """Searches one shard for one block of queries."""

    def search(graphs: pa.Table, queries: pa.Table) -> pa.Table:
        query, found, first = (np.empty(0, np.int64) for _ in range(3))
        scores = np.empty(0)
        if len(graphs) and len(queries):
            nodes, firsts, exact, graph = pickle.loads(graphs.column("graph")[0].as_py())
            vectors, ids = _matrix(queries.column("embedding")), queries.column("query").to_numpy()
            beam, parts = min(max(BEAM, 2 * nearest), max(len(nodes), 5)), []
            for at in range(0, len(ids), 500):
                some = vectors[at : at + 500]
                lifted = np.concatenate([some, np.zeros((len(some), 1))], axis=1).astype(np.float32)
                best = graph.search(lifted, beam)
                score = np.einsum("qd,qkd->qk", some.astype(np.float64), exact[best].astype(np.float64))
                score[best < 0] = -np.inf
                # Of equal scores at the end of the list, the smaller id stays.
                order = np.lexsort((firsts[best], -score), axis=1)[:, :nearest]
                best, score = np.take_along_axis(best, order, 1), np.take_along_axis(score, order, 1)
                row, column = np.nonzero(np.isfinite(score))
                chosen = best[row, column]
                parts.append((ids[at + row], nodes[chosen], firsts[chosen], score[row, column]))
            query, found, first, scores = map(np.concatenate, zip(*parts))
        return pa.table({"query": query, "node": found, "first_id": first, "score": scores})

    return search


def _usable(vectors: DataFrame) -> DataFrame:
    """Each different row with an id and a finite vector that is not zero."""
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.where(usable).select("vec_id", "embedding").distinct()


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``nearest`` rows of ``vectors`` for each query but the query's own.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Rows whose vector is
    null, zero or holds a null or a value that is not finite take no part, nor do rows without an id.
    The score is the inner product in double precision; ties go to the smaller id. Repeated rows count
    once. An id with several vectors is as many rows: each is found, and asks, on its own. Vectors
    are compared with those of the same length only.
    """
    rows = _usable(vectors)
    # Of equal vectors only the smallest ids can be among the nearest: one more than asked for,
    # as one may be the query itself. The limit on the rank applies before the shuffle, too.
    same = Window.partitionBy("embedding")
    members = rows.withColumn("place", F.row_number().over(same.orderBy("vec_id"))).where(F.col("place") <= nearest + 1)
    # Equal vectors are one node with a number of its own, which the stored table keeps.
    numbered = members.withColumn("row", F.monotonically_increasing_id())
    members = store(numbered.withColumn("node", F.min("row").over(same)).drop("row"), "equal-vectors")
    nodes = members.where("place = 1").select("node", F.col("vec_id").alias("first_id"), "embedding")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2))
    n, longest = nodes.agg(F.count(F.lit(1)), F.max(length)).first()
    shards = math.ceil(n / SHARD_ROWS) or 1
    width = F.size("embedding").alias("width")
    sharded = nodes.select("*", width, F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))
    graphs = sharded.groupBy("width", "shard").applyInArrow(_build(float(longest or 0)), "width int, shard int, graph binary")
    graphs = store(graphs, "graphs")

    # Equal queries are searched once. Each block of queries visits every shard.
    asked = store(_usable(queries), "queries")
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("first")).withColumn("query", F.monotonically_increasing_id())
    distinct = store(distinct.drop("first"), "distinct-queries")
    blocks = math.ceil(distinct.count() / BLOCK_ROWS) or 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    visits = distinct.select("*", width, F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"))
    found = (
        graphs.withColumn("block", each(blocks))
        .groupBy("width", "shard", "block")
        .cogroup(visits.withColumn("shard", each(shards)).groupBy("width", "shard", "block"))
        .applyInArrow(_search(nearest + 1), "query long, node long, first_id long, score double")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first_id", "node")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= nearest + 1).drop("place", "first_id")
    # Back from distinct vectors to rows, on both sides. A hash tells rows with the same id apart.
    own = F.xxhash64("embedding").alias("own")
    top = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "own")
    listed = best.join(members.select("node", "vec_id", own), "node").withColumn("place", F.row_number().over(top))
    listed = listed.where(F.col("place") <= nearest + 1)
    lists = listed.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "own", "score"))).alias("list"))
    named = asked.join(distinct, "embedding").select(F.col("vec_id").alias("query_id"), own, "query")
    others = F.filter("list", lambda x: (x["vec_id"] != F.col("query_id")) | (x["own"] != F.col("own")))
    return (
        named.join(lists, "query")
        .select("query_id", F.posexplode(F.slice(others, 1, nearest)).alias("rank", "found"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score")
    )


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
