"""Windowed rules against brute-force models on random rows with many ties, and their
independence from the time-bucket width used to split busy accounts."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.timecols import us
from ledgerwatch.operators import rules as R
from ledgerwatch.operators import windows as W
from ledgerwatch.plans.flags import flag_transactions
from tests.rows import CONFIG, MIN, T0, context, ids, row

TINY_BUCKETS = replace(CONFIG, min_bucket=timedelta(seconds=1), bucket_factor=1,
                       carried_bucket=timedelta(minutes=7))


def random_rows(seed, n=120):
    rnd = random.Random(seed)
    out = []
    for i in range(1, n + 1):
        cat = rnd.choice(["Outflow", "Outflow", "Inflow", "Salary Loan", "Loan Repayment"])
        out.append(row(i, rnd.randrange(0, 240) * 5 * MIN, rnd.choice([1, 2, 5, 10]) * 1_000_000,
                       category=cat, account=rnd.choice(["A", "B", "C"]),
                       receiver_account=rnd.choice(["R1", "R2", None]),
                       status=rnd.choice(["successful"] * 5 + ["reversed"])))
    return out


def brute_high_velocity(rows, w, threshold, min_amount):
    elig = sorted([r for r in rows if r["status"] == "successful" and r["category"] == "Outflow"
                   and r["amount"] >= min_amount], key=lambda r: (r["booked_at"], r["txn_id"]))
    flagged = []
    for acct in {r["account_id"] for r in elig}:
        mine = [r for r in elig if r["account_id"] == acct]
        for k, r in enumerate(mine):
            win = [x for x in mine[:k + 1] if x["booked_at"] >= r["booked_at"] - w]
            if len(win) > threshold:
                flagged += [x["txn_id"] for x in win]
                break
    return sorted(flagged)


def brute_forward_burst(rows, w, threshold):
    elig = [r for r in rows if r["status"] == "successful" and r["category"] == "Inflow"
            and r["amount"] >= 1_000_000]
    flagged = []
    for acct in {r["account_id"] for r in elig}:
        mine = [r for r in elig if r["account_id"] == acct]
        hits = [r["booked_at"] for r in mine
                if sum(1 for x in mine if r["booked_at"] <= x["booked_at"] <= r["booked_at"] + w) >= threshold]
        if hits:
            a = min(hits)
            flagged += [x["txn_id"] for x in mine if a <= x["booked_at"] <= a + w]
    return sorted(flagged)


def brute_turnover(rows, w, threshold, ratio):
    ok = [r for r in rows if r["status"] == "successful"]
    trig = [r for r in ok if r["category"] == "Inflow" and r["amount"] >= threshold]
    out = set()
    for t in trig:
        fol = [f for f in ok if f["category"] == "Outflow" and f["account_id"] == t["account_id"]
               and t["booked_at"] < f["booked_at"] <= t["booked_at"] + w]
        if fol and sum(f["amount"] for f in fol) >= ratio * t["amount"]:
            out.add(t["txn_id"])
            out.update(f["txn_id"] for f in fol)
    return sorted(out)


def brute_early_repayment(rows):
    ok = [r for r in rows if r["status"] == "successful"]
    out = set()
    for a in (r for r in ok if r["category"] == "Salary Loan"):
        for b in (r for r in ok if r["category"] == "Loan Repayment" and r["account_id"] == a["account_id"]):
            if (a["booked_at"] < b["booked_at"] <= a["booked_at"] + timedelta(days=7)
                    and a["amount"] <= 2 * b["amount"] and b["amount"] <= a["amount"]):
                out |= {a["txn_id"], b["txn_id"]}
    return sorted(out)


def brute_structured_outflow(rows, w, threshold):
    elig = sorted([r for r in rows if r["status"] == "successful" and r["category"] == "Outflow"],
                  key=lambda r: (r["booked_at"], r["txn_id"]))
    flagged = []
    for acct in {r["account_id"] for r in elig}:
        mine = [r for r in elig if r["account_id"] == acct]
        for k, r in enumerate(mine):
            win = [x for x in mine[:k + 1] if x["booked_at"] >= r["booked_at"] - w]
            if sum(x["amount"] for x in win) >= threshold and len({x["receiver_account"] for x in win}) == 1:
                flagged += [x["txn_id"] for x in win]
                break
    return sorted(flagged)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_week_long_windows_against_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [row(i, rnd.randrange(0, 18 * 24 * 4) * 15 * MIN, rnd.choice([0, 0.01, 0.02, 0.04, 1, 3.99, 4, 7.99, 8, 16]),
                category=rnd.choice(["Salary Loan", "Loan Repayment", "Outflow"]), account=rnd.choice(["A", "A", "B"]),
                receiver_account=rnd.choice(["R1", "R1", "R1", None])) for i in range(1, 151)]
    rows += [row(200, timedelta(days=30), 10, category="Salary Loan"),
             row(201, timedelta(days=37), 5, category="Loan Repayment"),
             row(202, timedelta(days=60), 10, category="Salary Loan"),
             row(203, timedelta(days=67, seconds=1), 10, category="Loan Repayment")]
    ctx = context(spark, rows)
    flagged = ids(R.early_repayment(ctx))
    assert flagged == brute_early_repayment(rows)
    assert 200 in flagged and 203 not in flagged
    assert ids(R.structured_outflow(ctx, min_amt=0, max_amt=100, threshold_total=12)) == \
        brute_structured_outflow(rows, timedelta(days=7), 12)


def brute_linked_transfers(rows, w):
    linked = {"A": "I", "B": "I", "C": "I", "D": "J", "E": "J"}
    flagged = set()
    for identity in ("I", "J"):
        mine = sorted((r for r in rows if linked.get(r["account_id"]) == identity), key=lambda r: (r["booked_at"], r["txn_id"]))
        for t in (r for r in mine if r["category"] == "Inflow"):
            spread = [f for f in mine if f["category"] == "Outflow" and linked.get(f["receiver_account"]) == identity
                      and t["booked_at"] < f["booked_at"] <= t["booked_at"] + w]
            if len({f["receiver_account"] for f in spread}) > 1:
                flagged |= {t["txn_id"], *(f["txn_id"] for f in spread)}
                break
    return sorted(flagged)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_linked_transfers_against_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [row(i, rnd.randrange(0, 24) * rnd.choice([1, 10, 60]) * 5 * MIN, category=rnd.choice(["Inflow", "Outflow", "Outflow"]),
                account=rnd.choice("ABCDEF"), receiver_account=rnd.choice(["A", "A", "B", "C", "D", "E", "F", None]))
            for i in range(1, rnd.choice([20, 60, 120]))]
    dims = [(a, None, 2, None, {"A": "I", "B": "I", "C": "I", "D": "J", "E": "J"}.get(a)) for a in "ABCDEF"]
    for config in (CONFIG, TINY_BUCKETS):
        ctx = context(spark, rows, dims=dims, config=config)
        for w in (10 * MIN, timedelta(hours=3)):
            assert ids(R.linked_transfers(ctx, window=w)) == brute_linked_transfers(rows, w)


def test_busy_account_is_spread_over_many_buckets(spark):
    rows = context(spark, [row(i, 10 * i * MIN) for i in range(1008)]).period
    totals = W.frame_totals(rows, ["account_id"], [W.Frame(F.lit(True), -us(timedelta(days=7)), 0, {"n": F.lit(1)})],
                            us(CONFIG.carried_bucket))
    assert totals.agg(F.max("n")).first()[0] == 1008
    assert totals.groupBy(W.BUCKET).count().agg(F.max("count")).first()[0] <= 6


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_against_brute_force(spark, seed):
    rows = random_rows(seed)
    ctx = context(spark, rows)
    w = timedelta(minutes=20)
    assert ids(R.high_velocity(ctx, window=w, threshold=2, min_amount=1)) == brute_high_velocity(rows, w, 2, 1)
    assert ids(R.large_inflow_burst(ctx, window=timedelta(hours=2), threshold=2)) == \
        brute_forward_burst(rows, timedelta(hours=2), 2)
    from decimal import Decimal
    assert ids(R.rapid_turnover(ctx, inflow_threshold=2_000_000, window=w, similarity_ratio=0.9)) == \
        brute_turnover(rows, w, 2_000_000, Decimal("0.9"))


@pytest.mark.parametrize("seed", [4, 5])
def test_bucket_width_does_not_change_results(spark, seed):
    rows = random_rows(seed)
    wide, narrow = context(spark, rows), context(spark, rows, config=TINY_BUCKETS)
    w = timedelta(minutes=30)
    cases = [
        lambda c: R.high_velocity(c, window=w, threshold=2, min_amount=1),
        lambda c: R.structured_outflow(c, min_amt=1, max_amt=10_000_000, threshold_total=6_000_000, window=w),
        lambda c: R.structured_transfers(c, window=w, min_txn_count=2),
        lambda c: R.large_inflow_burst(c, window=w, threshold=2),
        lambda c: R.duplicate_outflow(c, window=w, threshold=2),
        lambda c: R.rapid_turnover(c, inflow_threshold=1, window=w),
        lambda c: R.loan_after_deposit(c, threshold=1, window=w),
        lambda c: R.loan_funnel(c, window=w),
    ]
    for case in cases:
        assert ids(case(wide)) == ids(case(narrow))


def test_rules_flag_the_same_rows_together_and_alone(spark):
    rows = random_rows(7)
    for r in rows:
        r["amount"], r["tier"], r["opened_at"] = r["amount"] * 3, 3, T0
    ctx = context(spark, rows)
    together = flag_transactions(ctx).collect()
    assert len(together) == len(rows)
    fired = set()
    for rule in R.RULES:
        if rule.level == "row":
            alone = ids(rule.run(ctx))
            assert sorted(r["txn_id"] for r in together if r[rule.flag]) == alone, rule.key
            fired |= {rule.key} if alone else set()
    assert len(fired & R.TIMELINE_RULES.keys()) >= 4
