"""Nearest neighbours by inner product, through a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random direction.  A query
walks all trees with one shared priority queue: it always follows the branch that lies
nearest to it next, in whichever tree, until it has enough leaves.  The candidates of those
leaves are then ranked by exact inner products.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.vectors import comparable, matrix, sample
from ledgerwatch.session import materialise


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the length ``longest``: the nearest of these to
    a query (with a zero there) has the largest inner product."""
    rest = np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(axis=1), 0))
    return np.column_stack([x, rest])


class Forest:
    """Trees of equal depth as arrays: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, x: np.ndarray, trees: int, depth: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.depth, self.inner = depth, 2 ** depth - 1
        self.direction = random.normal(size=(trees, self.inner, x.shape[1]))
        self.cut = np.zeros((trees, self.inner))
        for tree in range(trees):
            members = {0: np.arange(len(x))}
            for node in range(self.inner):
                own = members.pop(node)
                if len(own) > 1:
                    a, b = x[random.choice(own, 2, replace=False)]
                    if (a != b).any():
                        self.direction[tree, node] = a - b
                self.direction[tree, node] /= np.linalg.norm(self.direction[tree, node])
                at = x[own] @ self.direction[tree, node]
                self.cut[tree, node] = np.median(at) if len(own) else 0.0
                above = at > self.cut[tree, node]
                members[2 * node + 1], members[2 * node + 2] = own[~above], own[above]

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        out = np.zeros((len(self.cut), len(x)), np.int64)
        for tree, node in enumerate(out):
            for _ in range(self.depth):
                above = np.einsum("ij,ij->i", x, self.direction[tree, node]) > self.cut[tree, node]
                node[:] = 2 * node + 1 + above
        return out

    def probe(self, query: np.ndarray, wanted: int) -> list[tuple[int, int]]:
        """The ``wanted`` nearest ``(tree, leaf)``, by the distance to the farthest boundary crossed."""
        side = self.direction @ query - self.cut
        queue, found = [(0.0, tree, 0) for tree in range(len(self.cut))], []
        while queue and len(found) < wanted:
            far, tree, node = heapq.heappop(queue)
            while node < self.inner:
                gap = side[tree, node]
                near, other = (2 * node + 2, 2 * node + 1) if gap > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(far, abs(gap)), tree, other))
                node = near
            found.append((tree, node))
        return found


def nearest(embeddings: DataFrame, is_query, top: int = 20, trees: int = 4, leaf_rows: int = 512,
            search_share: float = 0.3, least_leaves: int = 64, sample_rows: int = 20_000, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``top`` nearest rows to each row for which the column ``is_query`` (on ``vec_id``) holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the vectors in double
    precision; ties go to the smaller id.  A row is not its own neighbour, but its copies are.
    Null, zero and non-finite vectors, and rows without id, take no part.

    Trees are fitted on up to ``sample_rows`` vectors; every vector is in every tree.  A query visits
    ``search_share`` of the leaves of one tree, ``least_leaves`` at least, spread over all trees.
    """
    rows = comparable(embeddings, id_col, vector_col)
    kind = rows.schema["vector"].dataType.simpleString()
    # Of equal vectors no more than the first ``top`` ids, and one for the query itself, can be returned.
    order = F.row_number().over(Window.partitionBy("same", "part").orderBy("vec_id"))
    few = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(32))).withColumn("n", order) \
        .filter(F.col("n") <= top + 1)
    unique = materialise(few.groupBy("same").agg(
        F.min("vec_id").alias("vec_id"), F.first("vector").alias("vector"),
        F.slice(F.sort_array(F.collect_list("vec_id")), 1, top + 1).alias("ids")))
    answers = "query_id long, rank int, vec_id long, score double"
    count = unique.count()
    if not count:
        return embeddings.sparkSession.createDataFrame([], answers)
    picked = sample(unique, sample_rows)
    longest = unique.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") ** 2))).first()[0] ** 0.5
    depth = max(0, min(int(np.ceil(np.log2(count / leaf_rows))), 10))
    probes = min(max(int(search_share * 2 ** depth * trees), least_leaves), trees * 2 ** depth)
    forest = Forest(_lifted(picked, longest), trees, depth)
    shared = embeddings.sparkSession.sparkContext.broadcast(forest)

    def index(batches):
        for batch in batches:
            if batch.num_rows:
                leaves = shared.value.leaves(_lifted(matrix(batch.column(1)), longest))
                for tree, leaf in enumerate(leaves):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(leaf), tree)), pa.array(leaf), *batch.columns],
                                                     ["tree", "leaf", "vec_id", "vector"])

    def route(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [shared.value.probe(np.append(q, 0.0), probes) for q in matrix(part.column(1))]
                row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                tree, leaf = np.array([x for f in found for x in f]).T
                yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(leaf), *[c.take(pa.array(row)) for c in part.columns]],
                                                 ["tree", "leaf", "vec_id", "vector"])

    def rank(key, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        if queries.num_rows and candidates.num_rows:
            ids, x = candidates.column("vec_id").to_numpy(), matrix(candidates.column("vector"))
            asked, y = queries.column("vec_id").to_numpy(), matrix(queries.column("vector"))
            for at in range(0, len(asked), 512):
                scores = y[at:at + 512] @ x.T
                best = np.argpartition(-scores, min(top, len(ids) - 1), axis=1)[:, :top + 1]
                edge = np.take_along_axis(scores, best, 1).min(axis=1, keepdims=True)
                row, column = np.nonzero(scores >= edge - 1e-9)
                out[0].append(asked[at + row])
                out[1].append(ids[column])
                out[2].append(np.einsum("ij,ij->i", y[at + row], x[column]))
        return pa.table(dict(zip(("query", "vec_id", "score"), map(np.concatenate, out))))

    row = f"tree long, leaf long, vec_id long, vector {kind}"
    queries = rows.filter(is_query).select("vec_id", "same")
    asked = unique.join(queries.select("same").distinct(), "same", "left_semi").select("vec_id", "vector")
    found = asked.mapInArrow(route, row).groupBy("tree", "leaf") \
        .cogroup(unique.select("vec_id", "vector").mapInArrow(index, row).groupBy("tree", "leaf")) \
        .applyInArrow(rank, "query long, vec_id long, score double").groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= top + 1)
    # Back from vectors to rows: every copy of a vector is a candidate, and every copy of a query asks.
    spread = found.join(unique.select("vec_id", "ids"), "vec_id").select("query", "score", F.explode("ids").alias("vec_id"))
    spread = spread.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= top + 1).drop("n")
    asking = queries.join(unique.select("same", F.col("vec_id").alias("query")), "same").select(F.col("vec_id").alias("query_id"), "query")
    result = asking.join(spread, "query").filter("query_id <> vec_id")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return result.withColumn("rank", place).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
