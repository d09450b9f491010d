"""A live account risk score over a sliding seven-day period.

Each micro-batch merges its postings into the deduplicated ledger table (an
insert-only merge, safe to replay) and re-scores every account over the seven days
that end at the latest booking seen so far, with the static dimension, loan register,
weights and house accounts.  Scores are appended with the batch id and the period end;
readers take each account's latest score.  Re-scoring cleans the last months of the ledger again, so
this suits micro-batches of minutes, not seconds.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.config import Period, ScreenConfig
from ledgerwatch.plans.period import decisive_postings
from ledgerwatch.plans.screen import Screening
from ledgerwatch.sources import tables
from ledgerwatch.sources.exports import Inputs

WINDOW = timedelta(days=7)


def score_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str,
                static: Inputs, config: ScreenConfig) -> None:
    tables.merge_postings(spark, state_dir, batch.select(*schemas.POSTINGS.fieldNames()))
    ledger = tables.read_ledger(spark, state_dir)
    latest = ledger.agg(F.max("booked_at")).collect()[0][0]
    if latest is None:
        return
    run = Screening(Inputs(postings=decisive_postings(ledger, latest - WINDOW), loans=static.loans, signups=static.signups,
                           profiles=static.profiles, weights=static.weights,
                           house_accounts=static.house_accounts), config, Period(latest - WINDOW, latest))
    run.account_risk.select("account_id", "risk_score", "risk_level") \
        .withColumn("period_end", F.lit(latest)).withColumn("batch_id", F.lit(batch_id)) \
        .write.mode("append").parquet(f"{state_dir}/account_risk")


def read_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each account's latest live score."""
    scores = spark.read.parquet(f"{state_dir}/account_risk")
    latest = scores.groupBy("account_id").agg(
        F.max_by(F.struct("risk_score", "risk_level", "period_end"), F.col("batch_id")).alias("s"))
    return latest.select("account_id", "s.risk_score", "s.risk_level", "s.period_end")


def run(spark: SparkSession, source_dir: str, state_dir: str, static: Inputs, config: ScreenConfig,
        files_per_batch: int = 1) -> None:
    """Score everything available under ``source_dir`` now, then stop (resumable)."""
    stream = (spark.readStream.schema(schemas.POSTINGS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: score_batch(spark, df, bid, state_dir, static, config))
             .option("checkpointLocation", f"{state_dir}/_stream")
             .trigger(availableNow=True).start())
    query.awaitTermination()
