"""Dashboard views over the scored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.rules import ROW_FLAGS
from ledgerwatch.schemas import TOTAL

LEVELS = ("Critical", "High", "Medium", "Low")


def risk_distribution(account_risk: DataFrame) -> DataFrame:
    """Accounts and their share per risk level; all four levels always present."""
    spark = account_risk.sparkSession
    levels = spark.createDataFrame([(lv, i) for i, lv in enumerate(LEVELS)], "risk_level string, _o int")
    counts = account_risk.groupBy("risk_level").agg(F.count("*").alias("accounts"))
    total = account_risk.agg(F.count("*")).scalar()
    out = levels.join(counts, "risk_level", "left")
    accounts = F.coalesce(F.col("accounts"), F.lit(0)).cast("long")
    share = F.when(total == 0, F.lit(0.0)).otherwise(accounts / total)
    return out.select("risk_level", accounts.alias("accounts"), share.alias("share"), "_o") \
        .orderBy("_o").drop("_o")


def tripped_rules():
    return F.concat_ws(", ", *[F.when(F.col(f), F.lit(f)) for f in ROW_FLAGS])


def high_risk_drilldown(scored_rows: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-scoring period rows (ties by smaller id) with the rules they tripped."""
    top = scored_rows.orderBy(F.col("risk_score").desc(), F.col("txn_id").asc()).limit(k)
    return top.select("txn_id", "account_id", "booked_at", "amount", "risk_score", "risk_level",
                      tripped_rules().alias("rules"))


def risk_trend(scored_rows: DataFrame) -> DataFrame:
    """Rows and value per day and risk level."""
    return scored_rows.groupBy("txn_date", "risk_level").agg(
        F.count("*").alias("txn_count"), F.sum("amount").cast(TOTAL).alias("txn_value"))
