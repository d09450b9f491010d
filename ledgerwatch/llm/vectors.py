"""Embedding tables: which vectors can be compared, and copies told apart from vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector, same)`` of the vectors that have a direction: not null, not zero, every
    component finite.  Equal vectors have equal ``same``, a 128-bit hash."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    same = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), F.reverse("vector")).alias("b"))
    return embeddings.filter(usable & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).withColumn("same", same)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix of doubles, one row per list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """Up to ``rows`` vectors, picked by their hash, so that every run picks the same."""
    picked = vectors.orderBy("same", "vec_id").limit(rows).select("vector").toArrow().column(0)
    return matrix(picked) if len(picked) else np.empty((0, 1))
