"""Boundary cases of the rules at their default parameters, on hand-built rows."""

from datetime import datetime, timedelta

from ledgerwatch.operators import rules as R
from ledgerwatch.plans import scoring
from tests.rows import DAY, HOUR, MIN, T0, accounts, context, ids, row


def test_round_figure(spark):
    six = [row(i, i * MIN, 100_000) for i in range(1, 7)]
    assert ids(R.round_figure(context(spark, six))) == [1, 2, 3, 4, 5, 6]
    assert ids(R.round_figure(context(spark, six[:5]))) == []
    late = datetime(2026, 6, 2, 23, 57)
    across = [row(i, late + i * MIN, 100_000) for i in range(1, 7)]
    assert ids(R.round_figure(context(spark, across))) == []


def test_tier1_daily_limit(spark):
    rows = [row(1, 0 * MIN, "50000.01", tier=1), row(2, MIN, 10, category="Inflow", tier=1)]
    assert ids(R.tier1_daily_limit(context(spark, rows))) == [1, 2]
    rows = [row(1, 0 * MIN, 50000, tier=1), row(2, MIN, 10, category="Inflow", tier=1)]
    assert ids(R.tier1_daily_limit(context(spark, rows))) == []


def test_odd_hour(spark):
    day = datetime(2026, 6, 3)
    rows = [row(1, day), row(2, day + timedelta(hours=4, minutes=59, seconds=59)),
            row(3, day + 5 * HOUR), row(4, day, status="reversed")]
    assert ids(R.odd_hour(context(spark, rows))) == [1, 2]


def test_dormant_reactivation(spark):
    def run(gap_days, extra=False):
        hist = [row(1, T0 - timedelta(days=gap_days), account="A"), row(2, T0, account="A"),
                row(9, T0 - DAY, account="B")]
        if extra:
            hist.append(row(3, T0 + HOUR, account="A"))
        period = [r for r in hist if r["booked_at"] >= T0 - DAY]
        return accounts(R.dormant_reactivation(context(spark, period, history=hist)))
    # The latest day, taken at midnight, must not precede the period's first booking.
    assert run(181) == ["A"]
    assert run(180) == []
    assert run(181, extra=True) == []


def test_high_velocity(spark):
    spanning = [row(i, (i - 1) * MIN, 1_000_000) for i in range(1, 7)]
    assert ids(R.high_velocity(context(spark, spanning))) == [1, 2, 3, 4, 5, 6]
    assert ids(R.high_velocity(context(spark, spanning[:5]))) == []
    simultaneous = [row(i, 0 * MIN, 1_000_000) for i in range(1, 8)]
    assert ids(R.high_velocity(context(spark, simultaneous))) == [1, 2, 3, 4, 5, 6]
    second = [row(100 + i, 2 * DAY + i * MIN, 1_000_000) for i in range(7)]
    assert ids(R.high_velocity(context(spark, spanning + second))) == [1, 2, 3, 4, 5, 6]


def test_structured_outflow(spark):
    two = [row(1, 0 * MIN, 5_000_000, receiver_account="R1"), row(2, DAY, 5_000_000, receiver_account="R1")]
    assert ids(R.structured_outflow(context(spark, two))) == [1, 2]
    nulls = [row(1, 0 * MIN, 5_000_000), row(2, DAY, 5_000_000)]
    assert ids(R.structured_outflow(context(spark, nulls))) == [1, 2]
    spoiled = two[:1] + [row(3, HOUR, 1_000_000, receiver_account="R2")] + two[1:]
    assert ids(R.structured_outflow(context(spark, spoiled))) == []


def test_structured_transfers(spark):
    three = [row(i, (i - 1) * 30 * MIN, 400_000, receiver_account="R1") for i in range(1, 4)]
    assert ids(R.structured_transfers(context(spark, three))) == [1, 2, 3]
    other = [dict(r, product="Target Savings") for r in three]
    assert ids(R.structured_transfers(context(spark, other))) == []
    unknown = [dict(r, receiver_account=None) for r in three]
    assert ids(R.structured_transfers(context(spark, unknown))) == []


def test_large_inflow_burst(spark):
    five = [row(i, i * HOUR, 1_000_000, category="Inflow") for i in range(1, 6)]
    assert ids(R.large_inflow_burst(context(spark, five))) == [1, 2, 3, 4, 5]
    short = five[:4] + [row(5, 5 * HOUR, "999999.99", category="Inflow")]
    assert ids(R.large_inflow_burst(context(spark, short))) == []


def test_early_repayment(spark):
    loan = row(1, 0 * MIN, 1_000_000, category="Salary Loan")
    half = row(2, 7 * DAY, 500_000, category="Loan Repayment")
    full = row(3, DAY, 1_000_000, category="Loan Repayment")
    assert ids(R.early_repayment(context(spark, [loan, half]))) == [1, 2]
    assert ids(R.early_repayment(context(spark, [loan, full]))) == [1, 3]
    parts = [row(2, DAY, 300_000, category="Loan Repayment"), row(3, 2 * DAY, 300_000, category="Loan Repayment")]
    assert ids(R.early_repayment(context(spark, [loan] + parts))) == []
    over = row(2, DAY, 1_010_000, category="Loan Repayment")
    assert ids(R.early_repayment(context(spark, [loan, over]))) == []


def test_surge_without_history(spark):
    four = [row(i, i * MIN, 3000) for i in range(1, 5)]
    assert ids(R.surge_hybrid(context(spark, four, history=four))) == [1, 2, 3, 4]
    three = [row(i, i * MIN, 4000) for i in range(1, 4)]
    assert ids(R.surge_hybrid(context(spark, three, history=three))) == []


def test_single_txn_limit(spark):
    rows = [row(1, 0 * MIN, "1000000.01"), row(2, MIN, 1_000_000)]
    assert ids(R.single_txn_limit(context(spark, rows))) == [1]


def test_new_account_outflow(spark):
    opened = T0 - DAY
    rows = [row(1, 0 * MIN, 50_000, opened_at=opened), row(2, 0 * MIN, "49999.99", opened_at=opened)]
    assert ids(R.new_account_outflow(context(spark, rows))) == [1]


def test_rapid_turnover(spark):
    rows = [row(1, 0 * MIN, 5_000_000, category="Inflow"), row(2, 5 * MIN, 4_500_000)]
    assert ids(R.rapid_turnover(context(spark, rows))) == [1, 2]
    rows = [row(1, 0 * MIN, 5_000_000, category="Inflow"), row(2, 0 * MIN, 4_500_000)]
    assert ids(R.rapid_turnover(context(spark, rows))) == []


def test_duplicate_outflow(spark):
    rows = [row(i, 0 * MIN, 777, receiver_account="R1") for i in range(1, 4)]
    assert ids(R.duplicate_outflow(context(spark, rows))) == [1, 2, 3]
    rows = [row(i, 0 * MIN, 777) for i in range(1, 4)]
    assert ids(R.duplicate_outflow(context(spark, rows))) == []


def test_third_party_repayment(spark):
    rows = [row(1, 0 * MIN, 10, category="Loan Repayment"),
            row(2, 0 * MIN, 10, category="Loan Repayment", sender_bank="home mfb"),
            row(3, 0 * MIN, 10, category="Loan Repayment", sender_bank="Home MFB Ltd"),
            row(4, 0 * MIN, 10, category="Loan Repayment", sender_bank="OTHER BANK")]
    assert ids(R.third_party_repayment(context(spark, rows))) == [1, 4]


def test_linked_transfers(spark):
    def member(txn_id, at, account, category, receiver=None):
        return row(txn_id, at, 1000, category=category, account=account, identity_id="ID1",
                   receiver_account=receiver)
    dims = [("A", None, 2, "Retail", "ID1"), ("B", None, 2, "Retail", "ID1"), ("C", None, 2, "Retail", "ID1"),
            ("D", None, 2, "Retail", None)]
    trig = member(1, 0 * MIN, "A", "Inflow")
    spread = [member(2, HOUR, "A", "Outflow", "B"), member(3, 2 * HOUR, "A", "Outflow", "C")]
    assert ids(R.linked_transfers(context(spark, [trig] + spread, dims=dims))) == [1, 2, 3]
    same = [member(2, HOUR, "A", "Outflow", "B"), member(3, 2 * HOUR, "A", "Outflow", "B")]
    assert ids(R.linked_transfers(context(spark, [trig] + same, dims=dims))) == []
    loose = [row(1, 0 * MIN, 1000, category="Inflow", account="D"),
             row(2, HOUR, 1000, account="D", receiver_account="B"), row(3, HOUR, 1000, account="D", receiver_account="C")]
    assert ids(R.linked_transfers(context(spark, loose, dims=dims))) == []


def test_rapid_cashout(spark):
    young = dict(tier=3, opened_at=T0 - 5 * DAY)
    rows = [row(1, 0 * MIN, "5000000.01", category="Inflow", **young), row(2, HOUR, 4_500_001, **young)]
    assert ids(R.rapid_cashout(context(spark, rows))) == [1, 2]
    rows = [row(1, 0 * MIN, 5_000_000, category="Inflow", **young), row(2, HOUR, 4_500_000, **young)]
    assert ids(R.rapid_cashout(context(spark, rows))) == []
    rows = [row(1, 0 * MIN, 6_000_000, category="Inflow", sender_account="9999999999", **young),
            row(2, HOUR, 6_000_000, **young)]
    assert ids(R.rapid_cashout(context(spark, rows))) == []


def test_shared_receiver(spark):
    five = [row(i, i * MIN, 100_000, account=f"S{i}", receiver_account="R1", receiver_bank="OTHER BANK")
            for i in range(1, 6)]
    assert ids(R.shared_receiver(context(spark, five))) == [1, 2, 3, 4, 5]
    four = five[:4] + [dict(five[4], account_id="S1")]
    assert ids(R.shared_receiver(context(spark, four))) == []
    # A bank may have any number of own accounts; payments to them don't count.
    own = ["R1", *(f"OWN{i}" for i in range(10_000))]
    assert ids(R.shared_receiver(context(spark, five, own=own))) == []


def test_loan_after_deposit(spark):
    rows = [row(1, 0 * MIN, 1_000_000, category="Inflow"), row(2, DAY, 500, category="Salary Loan")]
    assert ids(R.loan_after_deposit(context(spark, rows))) == [1, 2]
    rows = [row(1, HOUR, 1_000_000, category="Inflow"), row(2, 0 * MIN, 500, category="Salary Loan")]
    assert ids(R.loan_after_deposit(context(spark, rows))) == []


def test_loan_funnel(spark):
    two = [row(1, 0 * MIN, 500, category="Salary Loan", account="B1"),
           row(2, HOUR, 400, account="B1", receiver_account="R1"),
           row(3, 0 * MIN, 500, category="Staff Loan", account="B2"),
           row(4, HOUR, 400, account="B2", receiver_account="R1")]
    assert ids(R.loan_funnel(context(spark, two))) == [2, 4]
    one = [row(1, 0 * MIN, 500, category="Salary Loan", account="B1"),
           row(2, HOUR, 500, category="Salary Loan", account="B1"),
           row(3, 2 * HOUR, 400, account="B1", receiver_account="R1")]
    assert ids(R.loan_funnel(context(spark, one))) == []


def test_risk_levels(spark):
    df = spark.createDataFrame([(5.0,), (10.0,), (30.0,), (4.99,)], "s double")
    got = [r[0] for r in df.select(scoring.risk_level(df.s)).collect()]
    assert got == ["Medium", "High", "Critical", "Low"]


def test_duplicate_weights_fail(spark):
    import pytest
    flagged = spark.createDataFrame([(1, True)], "txn_id bigint, negative_balance_flag boolean")
    weights = spark.createDataFrame([("negative_balance_flag", 1.0), ("negative_balance_flag", 2.0)],
                                    "flag_name string, weight double")
    with pytest.raises(Exception):
        scoring.with_score(flagged, weights, ["negative_balance_flag"], as_bool=True).collect()
    zero = spark.createDataFrame([("negative_balance_flag", 0.0)], "flag_name string, weight double")
    with pytest.raises(Exception):
        scoring.with_score(flagged, zero, ["negative_balance_flag"], as_bool=True).collect()
