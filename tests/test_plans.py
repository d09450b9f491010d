"""Physical-plan properties of the screening run."""

import re
from dataclasses import replace
from datetime import date, timedelta

from ledgerwatch import jobs
from ledgerwatch.config import Period
from ledgerwatch.operators import rules, timeline
from ledgerwatch.plans.flags import flag_transactions
from ledgerwatch.plans.period import each_period, select_period
from tests.rows import DAY, HOUR, MIN, T0, context, frame, ids, row

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flag_plan_is_jvm_only_and_has_no_pairs(spark, sf01):
    run = jobs.screening(spark, sf01)
    ctx = run.context
    plan = _plan(flag_transactions(ctx))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_cleaning_scan_prunes_columns(spark, sf01):
    plan = _plan(jobs.tag_loans(spark, sf01))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "postings" in line]
    assert scans and all("notes" not in line.split("ReadSchema")[-1] for line in scans)


def test_period_filter_reaches_history_scan(spark, sf01):
    run = jobs.screening(spark, sf01)
    plan = _plan(select_period(run.screening_ledger, run.period))
    assert "GreaterThanOrEqual(booked_at" in plan.split("PushedFilters")[-1]


def test_rule_reads_only_its_columns_of_the_period(spark, sf01):
    plan = _plan(jobs.screening(spark, sf01).rule("odd_hour"))
    assert "ReadSchema: struct<txn_id:bigint,account_id:string,txn_hour:int,is_out:boolean>" in plan
    assert "BatchEvalPython" not in plan


def test_all_rules_together_need_few_shuffles(spark, sf01, monkeypatch):
    """Counts those of the tables stored on the way too."""
    ctx = jobs.screening(spark, sf01).context
    shuffles = lambda df: len(re.findall(r"(?<!Broadcast)(?<!Reused)Exchange [hrS]", _plan(df)))
    stored = []
    for module in (rules, timeline):
        store = module.materialise
        monkeypatch.setattr(module, "materialise", lambda df, store=store: stored.append(shuffles(df)) or store(df))
    assert shuffles(flag_transactions(ctx)) + sum(stored) <= 40


def test_rows_that_no_rule_flags_are_not_dealt_to_the_periods(spark):
    start, week = T0 - DAY, 7 * DAY
    periods = {date(2026, 6, 9 + i): Period(start + i * HOUR, start + i * HOUR + week) for i in range(3)}
    quiet = [row(i, at=10 * i * MIN, amount=10, receiver_account=f"R{i}", receiver_bank="OTHER") for i in range(20)]
    burst = [row(100 + i, at=i * timedelta(seconds=20), amount=2_000_000, account="B") for i in range(6)]
    once, dealt = frame(spark, quiet + burst), set()

    def deal(rows):
        dealt.update(ids(rows))
        return each_period(rows, periods)

    ctx = replace(context(spark, quiet + burst), period=each_period(once, periods), by=("run_date",), rows_once=once, each_period=deal)
    found = flag_transactions(ctx).filter("flag_high_velocity").select("run_date", "txn_id").collect()
    assert sorted(map(tuple, found)) == [(run, r["txn_id"]) for run in periods for r in burst]
    assert dealt == {r["txn_id"] for r in burst}
