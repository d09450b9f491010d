"""Exact top-k search of integer vectors through impact-ordered segments of postings.

A posting is one component of one vector, its quantised impact the power of two below its size.
Every block of vectors has an index of one segment per impact.  Queries go through the segments by falling
impact and add up scores.  What is unread can change a score by a known bound only: once
few vectors can still be among the best, those are scored exactly, and nothing else needs reading.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SEGMENTS = 6
_ABSENT = -float(1 << 62)
_EXACT_DOUBLES = 1 << 53


class ImpactIndex:
    """The segments of some vectors, given as a matrix of integers.

    All components of these vectors are postings, so a segment is a matrix too, with zeros in the
    places of other segments' postings."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors)
        self.largest = int(size.max(initial=0))
        bits = self.largest.bit_length()
        # Sizes from each edge up to the one before; the last segment holds the rest, down to 0.
        edges = [1 << max(bits - i, 0) for i in range(_SEGMENTS)] + [0]
        self.segments = [(low - 1, np.where((size >= low) & (size < high), vectors, 0))
                         for high, low in zip(edges, edges[1:]) if high > low]

    def search(self, queries: np.ndarray, own: np.ndarray, top: int, few: int = 512) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each row of ``queries`` the ids and scores of its ``top`` best vectors, without those that
        have its id in ``own``; ties go to the smaller id.

        Reading ends on the proof that for each query at most ``few`` vectors can be among the best."""
        weight = np.abs(queries).sum(axis=1)
        # Doubles are faster, and exact for all sums below 2 ** 53.
        kind = np.float64 if int(weight.max()) * self.largest < _EXACT_DOUBLES else np.int64
        asked = queries.astype(kind)
        score = np.where(own[:, None] == self.ids, kind(_ABSENT), kind(0))
        possible = score == 0
        if len(self.ids) > top:
            for unread, segment in self.segments:
                score += asked @ segment.T.astype(kind)
                # The leaders' least score so far, less what it can still lose, is a bound for the best.
                least = np.partition(score, -top, axis=1)[:, -top] - weight * max(unread, 0)
                possible = (score >= (least - weight * max(unread, 0))[:, None]) & (score > _ABSENT / 2)
                if np.count_nonzero(possible, axis=1).max() <= few:
                    break
        found = []
        for query, row in zip(queries, possible):
            rows = np.flatnonzero(row)
            exact = self.vectors[rows] @ query
            best = np.lexsort((self.ids[rows], -exact))[:top]
            found.append((self.ids[rows[best]], exact[best]))
        return found


def top_scores(embeddings: DataFrame, is_query, top: int = 10, scale: int = 1024, block_rows: int = 16_384,
               id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``top`` highest integer inner products with each row for which the column ``is_query`` (on ``vec_id``) holds.

    A component ``x`` counts as ``floor(scale * x)``; scores must fit 62 bits.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id.  A row is never returned for its own id.

    Vectors that are null, empty or hold null or non-finite components take no part, nor do rows without an id;
    zero vectors do.  Vectors are compared with those of equal length.  An empty table gives no rows; rows
    that repeat an id ask and are found once each.  Every block of about ``block_rows`` vectors
    has an index of its own, which all queries pass through one after another.
    """
    vector = F.col(vector_col)
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = embeddings.filter(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"), F.size(vector).alias("length"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    parts = max(1, -(-rows.count() // block_rows))
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts))
    asked = rows.filter(is_query).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    both = rows.withColumn("block", block).withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
    dealt = both.select("length", "block", "asks", "vec_id", "vector").repartition(parts, "length", "block") \
        .sortWithinPartitions("length", "block", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, index = None, [], None
        for batch in batches:
            length, block, asks, ids = (c.to_numpy(False) for c in batch.columns[:4])
            change = np.flatnonzero((np.diff(length) != 0) | (np.diff(block) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *change.tolist()], [*change.tolist(), len(ids)]):
                if a == b:
                    continue
                if key != (key := (length[a], block[a])):
                    held, index = [], None
                x = batch.column(4).slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                if not asks[a]:
                    held.append((ids[a:b], x))
                    continue
                if held:
                    index, held = ImpactIndex(*(np.concatenate(part) for part in zip(*held))), []
                if index:
                    for at in range(0, b - a, 128):
                        own = ids[a:b][at:at + 128]
                        found, scores = zip(*index.search(x[at:at + 128], own, top))
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.repeat(own, [len(f) for f in found])), pa.array(np.concatenate(found)),
                            pa.array(np.concatenate(scores))], ["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top) \
        .select("query_id", "rank", "vec_id", "score")
