"""The reporting period and the row classes the rules read."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import Period, ScreenConfig
from ledgerwatch.functions import text
from ledgerwatch.functions.timecols import micros, ntz
from ledgerwatch.operators.rules import HISTORICAL_DAYS
from ledgerwatch.schemas import MONEY

LOAN_CATEGORIES = ("salary loan", "staff loan", "business loans")
REPAY_CATEGORY = "loan repayment"

FLOW_COLUMNS = ["txn_id", "is_out", "is_in", "is_loan", "is_repay", "wallet_limit"]


def decisive_postings(postings: DataFrame, start: datetime) -> DataFrame:
    """Those of the raw ``postings`` that decide how accounts score in periods from ``start`` on.

    They are the recent ones, as far back as surges are compared, and all reversal entries.  Of older
    originals it only matters when each account had its latest: they become one posting at that time,
    without amount or narration."""
    recent = F.col("booked_at") >= ntz(start - timedelta(days=HISTORICAL_DAYS + 1))
    older = postings.filter(~recent & ~text.is_noise() & ~text.is_reversal_entry())
    latest = older.groupBy("account_id").agg(F.max("booked_at").alias("booked_at"), F.max("txn_id").alias("txn_id"))
    return postings.filter(recent | text.is_reversal_entry()).unionByName(latest, allowMissingColumns=True)


def history(enriched: DataFrame, period: Period) -> DataFrame:
    """Every row booked at or before the period's end."""
    return enriched.filter(F.col("booked_at") <= ntz(period.end))


def select_period(enriched: DataFrame, period: Period) -> DataFrame:
    """History rows booked at or after the period's start."""
    return enriched.filter(F.col("booked_at").between(ntz(period.start), ntz(period.end)))


def each_period(rows: DataFrame, periods: dict[date, Period]) -> DataFrame:
    """``rows`` once for each of ``periods`` that holds them, with its ``run_date``."""
    days = [F.struct(F.lit(run).alias("run_date"), F.lit((p.start + timedelta(days=i)).date()).alias("txn_date"),
                     ntz(p.start).alias("_start"), ntz(p.end).alias("_end"))
            for run, p in periods.items() for i in range((p.end.date() - p.start.date()).days + 1)]
    table = rows.sparkSession.range(1).select(F.inline(F.array(*days)))
    return rows.join(F.broadcast(table), "txn_date").filter(F.col("booked_at").between(F.col("_start"), F.col("_end"))) \
        .drop("_start", "_end")


def wallet_limit(config: ScreenConfig):
    limit = F.lit(None).cast(MONEY)
    for product, value in reversed(list(config.wallet_limits.items())):
        limit = F.when(F.col("product") == product, F.lit(value).cast(MONEY)).otherwise(limit)
    return limit


def with_flows(df: DataFrame, config: ScreenConfig) -> DataFrame:
    """OUT, IN, LOAN, REPAY, the wallet limit and the time key ``us`` on each row."""
    ok = F.coalesce(F.col("status") == "successful", F.lit(False))
    cat = F.col("category")
    lower = F.lower(cat)
    return df.withColumns({
        "is_out": ok & F.coalesce(cat == "Outflow", F.lit(False)),
        "is_in": ok & F.coalesce(cat == "Inflow", F.lit(False)),
        "is_loan": F.coalesce(lower.isin(*LOAN_CATEGORIES), F.lit(False)),
        "is_repay": F.coalesce(lower == REPAY_CATEGORY, F.lit(False)),
        "wallet_limit": wallet_limit(config),
        "us": micros("booked_at"),
    })


def classify_flows(period_rows: DataFrame, config: ScreenConfig) -> DataFrame:
    return with_flows(period_rows, config).select(*FLOW_COLUMNS)
