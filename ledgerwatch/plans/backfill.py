"""Re-run the daily screen for every day of a date range, resumable after a stop.

The cleaned ledger does not depend on the period, so it is built once, from the postings that can
matter to the dates to run, and shared by every run.  The weeks of neighbouring dates overlap, so dates are run together,
``RUNS_TOGETHER`` at a time: the rules go over the postings once for all of them.  Each run date writes its own partition folder
(``run_date=YYYY-MM-DD``), replacing only that folder, and then a completion marker; on restart, dates with a
marker are skipped, and a date stopped midway is simply written again.  A run leaves its account scores
with all flags, and the flagged postings of the accounts in alert.  Groups of dates are
submitted from a small thread pool so that the scheduler can overlap their stages.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.config import Period
from ledgerwatch.operators.rules import ALL_FLAGS
from ledgerwatch.plans.period import decisive_postings
from ledgerwatch.plans.screen import Screening
from ledgerwatch.session import materialise
from ledgerwatch.sources.tables import _exists

# An account at one of these levels is in alert.
ALERT_LEVELS = ("High", "Critical")

# More dates at a time cost less; after a stop, those of an unfinished group are run again.
RUNS_TOGETHER = 10


def run_dates(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def period_for(run_date: date) -> Period:
    midnight = datetime.combine(run_date, datetime.min.time())
    return Period(midnight - timedelta(days=8), midnight - timedelta(days=1))


def backfill(base: Screening, out_dir: str, first: date, last: date, redo: bool = False,
             workers: int = 4) -> DataFrame:
    """Account scores for every run date in ``[first, last]`` as
    ``(run_date, account_id, risk_score, risk_level)`` and one column per flag."""
    spark = base.inputs.postings.sparkSession

    def done(d: date) -> bool:
        return _exists(spark, f"{out_dir}/_completed/run_date={d.isoformat()}/_SUCCESS")

    def run_together(dates: list[date]) -> None:
        run = shared.for_periods({d: period_for(d) for d in dates})
        store = lambda rows: materialise(rows.hint("rebalance", F.col("run_date")), ("run_date",))
        accounts = store(run.account_risk.select("account_id", "risk_score", "risk_level", *ALL_FLAGS, "run_date"))
        alerted = accounts.filter(F.col("risk_level").isin(*ALERT_LEVELS)).select("run_date", "account_id")
        postings = store(run.flagged.join(alerted, ["run_date", "account_id"], "left_semi")
                         .select("txn_id", "account_id", "amount", "run_date"))
        for d in dates:
            finish(d, accounts, postings)

    def finish(d: date, accounts: DataFrame, postings: DataFrame) -> None:
        for name, rows in (("postings", postings), ("accounts", accounts)):
            rows.filter(F.col("run_date") == F.lit(d)).drop("run_date").write.mode("overwrite").parquet(_part(out_dir, name, d))
        spark.range(1).coalesce(1).select(F.lit(d).alias("run_date"), F.lit(datetime.now()).alias("completed_at")) \
            .write.mode("overwrite").parquet(f"{out_dir}/_completed/run_date={d.isoformat()}")

    todo = [d for d in run_dates(first, last) if redo or not done(d)]
    if todo:
        postings = decisive_postings(base.inputs.postings, period_for(todo[0]).start)
        shared = Screening(replace(base.inputs, postings=postings), base.config, base.period)
        shared.screening_ledger  # build the shared ledger once, before the runs fan out
    with ThreadPoolExecutor(max_workers=workers) as pool:
        list(pool.map(run_together, [todo[i:i + RUNS_TOGETHER] for i in range(0, len(todo), RUNS_TOGETHER)]))
    return _read(spark, out_dir, "accounts", first, last).select("run_date", "account_id", "risk_score", "risk_level", *ALL_FLAGS)


def alert_postings(spark: SparkSession, out_dir: str, first: date, last: date) -> DataFrame:
    """``(run_date, account_id, txn_id, amount)``: what was flagged on accounts in alert, after ``backfill``."""
    return _read(spark, out_dir, "postings", first, last).select("run_date", "account_id", "txn_id", "amount")


def _part(out_dir: str, name: str, d: date) -> str:
    return f"{out_dir}/{name}/run_date={d.isoformat()}"


def _read(spark: SparkSession, out_dir: str, name: str, first: date, last: date) -> DataFrame:
    parts = [_part(out_dir, name, d) for d in run_dates(first, last)]
    return spark.read.option("basePath", f"{out_dir}/{name}").parquet(*parts).withColumn("run_date", F.col("run_date").cast("date"))
