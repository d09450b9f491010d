"""Maintained tables and backfills: idempotent, order-free, restartable."""

import os
import uuid
from datetime import date, datetime

from pyspark.sql import functions as F

from ledgerwatch import jobs
from ledgerwatch.operators.rules import ALL_FLAGS
from ledgerwatch.plans import backfill
from ledgerwatch.plans import flags as flagplans
from ledgerwatch.session import shared_dir


def _fresh(spark, name):
    return shared_dir(spark, "tests", f"{name}-{uuid.uuid4().hex[:8]}")


def _sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_finished_backfill_cleans_no_ledger(spark):
    """The scores of the one finished date are made up."""
    out, day, base = _fresh(spark, "backfill"), date(2026, 6, 10), jobs.screening(spark, _sf001())
    flags = spark.range(1).select(F.lit("A").alias("account_id"), F.lit(1.0).alias("risk_score"), F.lit("Low").alias("risk_level"),
                                  *[F.lit(0).alias(f) for f in ALL_FLAGS])
    flags.write.parquet(f"{out}/accounts/run_date={day}")
    flags.write.parquet(f"{out}/_completed/run_date={day}")
    assert [r["account_id"] for r in backfill.backfill(base, out, day, day).collect()] == ["A"]
    assert "screening_ledger" not in vars(base)


def test_backfill_resumes_without_duplicates(spark):
    out = _fresh(spark, "backfill")
    base = jobs.screening(spark, _sf001())
    first = backfill.backfill(base, out, date(2026, 6, 10), date(2026, 6, 11), workers=2)
    assert first.select("run_date").distinct().count() == 2
    more = backfill.backfill(base, out, date(2026, 6, 10), date(2026, 6, 12), workers=2)
    counts = {r[0]: r[1] for r in more.groupBy("run_date").count().collect()}
    assert sorted(counts) == [date(2026, 6, 10), date(2026, 6, 11), date(2026, 6, 12)]
    assert more.count() == more.select("run_date", "account_id").distinct().count()
    direct = base.for_period(backfill.period_for(date(2026, 6, 12))).account_risk \
        .select("account_id", "risk_score", "risk_level")
    got = more.filter(F.col("run_date") == date(2026, 6, 12)).select(*direct.columns)
    assert sorted(direct.collect()) == sorted(got.collect())


def test_dates_that_run_together_score_as_alone(spark, monkeypatch):
    """The rules go over the postings once for all dates, and each date still has its own week."""
    base, calls = jobs.screening(spark, _sf001()), []
    flag = flagplans.flag_transactions
    monkeypatch.setattr(flagplans, "flag_transactions", lambda ctx: calls.append(ctx) or flag(ctx))
    days = backfill.run_dates(date(2026, 6, 8), date(2026, 6, 14))
    found = backfill.backfill(base, _fresh(spark, "backfill"), days[0], days[-1])
    assert len(calls) == 1
    columns = ["account_id", "risk_score", "risk_level", *ALL_FLAGS]
    for day in (days[0], days[3]):
        alone = base.for_period(backfill.period_for(day)).account_risk.select(*columns)
        assert sorted(found.filter(F.col("run_date") == day).select(*columns).collect()) == sorted(alone.collect())
