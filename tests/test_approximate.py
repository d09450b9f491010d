"""Approximate statistics against their exact counterparts."""

import math

from pyspark.sql import functions as F

from ledgerwatch import jobs


def test_distinct_senders_within_five_percent(spark, sf01):
    approx = {r[0]: r[1] for r in jobs.distinct_senders_approx(spark, sf01).collect()}
    ledger = jobs.clean_ledger(spark, sf01)
    exact = {r[0]: r[1] for r in ledger.filter(
        (F.col("status") == "successful") & (F.col("category") == "Outflow") & F.col("receiver_account").isNotNull()
    ).groupBy("receiver_account").agg(F.count_distinct("account_id")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_surge_percentile_is_an_observed_value_near_the_rank(spark, sf01):
    from ledgerwatch.functions.timecols import us
    from ledgerwatch.operators.rules import DAY
    run = jobs.screening(spark, sf01)
    ctx = run.context
    got = {r["account_id"]: r for r in jobs.surge_percentile_approx(spark, sf01).collect()}
    b = ctx.period.agg(F.min("us").alias("lo"), F.max("us").alias("hi")).collect()[0]
    day = us(DAY)
    n = max((b["hi"] - b["lo"]) // day, 1)
    base = ctx.history.filter(F.col("is_out") & (F.col("us") >= b["hi"] - (n + 90) * day) & (F.col("us") < b["lo"]))
    days = base.groupBy("account_id", "txn_date").agg(F.count("*").alias("c"), F.sum("amount").alias("v")).collect()
    per = {}
    for r in days:
        per.setdefault(r["account_id"], []).append((r["c"], float(r["v"])))
    assert per.keys() == got.keys()
    for acct, vals in per.items():
        for idx, col in ((0, "p99_count"), (1, "p99_value")):
            xs = sorted(v[idx] for v in vals)
            rank = 0.99 * (len(xs) - 1)
            slack = max(1, math.ceil(0.01 * len(xs)))
            ok = [x for i, x in enumerate(xs) if abs(i - rank) <= slack]
            assert got[acct][col] in ok, (acct, col)
