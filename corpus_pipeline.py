"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  ``run`` applies them all and
stores every stage's result as a table in the shared folder, so that a lost executor
never sends a later stage back to the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import ngram_join, packing, quality, toxicity
from ledgerwatch.llm.queries import TOXIC_FROM, training_labels
from ledgerwatch.session import materialise

# A document goes when it is predicted toxic, or when it is more likely poor than not: a stricter
# bound on quality loses good documents and finds no more poor ones.
KEEP_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.fit(docs, training_labels(spark, sf_dir))
    return toxicity.scored(docs, model, score_col="_score").filter(F.col("_score") < TOXIC_FROM).drop("_score")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit(docs, training_labels(spark, sf_dir))
    return quality.scored(docs, model, score_col="_score").filter(F.col("_score") >= KEEP_FROM).drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id."""
    return ngram_join.without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
