"""The language-model data jobs as functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet``, ``pages.parquet``, ``embeddings.parquet`` and
``labels.parquet`` side by side.  Tokenizer files are read from the folder in the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import (context_tree, divergence, impact_index, infilling, ngram_join, packing,
                             projection_forest, quality, sharding, toxicity, trie_bpe, warc)
from ledgerwatch.session import shared_dir

TOXIC_FROM, GOOD_FROM = 0.3, 0.7
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a word-level BPE vocabulary, decode it, and digest both."""
    return trie_bpe.encode_and_decode_digests(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records as read back."""
    folder = shared_dir(spark, "ledgerwatch", "archives", uuid.uuid4().hex)
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).drop("payload", "url")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard that holds each document."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "n_chars")
    return sharding.place(documents, "doc_id", SHARDS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of 1,024 tokens, one row per piece."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"))


def _held_out():
    """A quarter of the documents, whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _scored(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "labels").filter(~_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _scored(toxicity.scored(documents, toxicity.fit(documents, training_labels(spark, data_dir))), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _scored(quality.scored(documents, quality.fit(documents, training_labels(spark, data_dir))), GOOD_FROM)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one, by inner product."""
    return projection_forest.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document under a byte model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return context_tree.score_texts(_table(spark, data_dir, "documents"), held_out)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words: every two of them, and each one's telling terms."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for infilling, with digests of the result and of the text restored from it."""
    rows = infilling.fill_in_middle(_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(infilling.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def top_vector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every hundredth embedding with the others."""
    return impact_index.top_scores(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
