"""What text classifiers share: a bounded sample to fit on, and scoring a whole table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(label int, text)`` of up to ``rows`` labelled documents, the same ones on every run.

    Ids are picked by their hash, so the sample favours no part of the table.  Only the
    picked ids travel to the documents.  Null ids and null labels are left out."""
    picked = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull()) \
        .select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("label", "text")


def scored(documents: DataFrame, model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with the ``model``'s score of each text; a column of that name is replaced.

    Null texts score as empty ones."""
    documents = documents.drop(score_col)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text, names = documents.columns.index(text_col), [*documents.columns, score_col]

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch.column(text)))], names)

    return documents.mapInArrow(run, documents.withColumn(score_col, F.lit(0.0)).schema)
