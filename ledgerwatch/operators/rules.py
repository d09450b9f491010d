"""The 25 detection rules.

Every rule reads the period rows (with the row classes of ``plans.period.with_flows``)
and, where it says so, the history or the account dimension.  A row rule returns the
flagged period rows as ``(txn_id, account_id)``; an account rule returns
``(account_id)``.  Rules never read each other's flags.

A context may hold several periods at once, which may overlap.  Then each row of ``period`` is of one period, named
by ``run_date``; every rule keeps the periods apart by the columns ``by`` and returns them too.  As a row may be in
many periods, rules that most rows can't concern look for the others before the rows are dealt to the periods.

Plan notes for scale:

* Row predicates are plain column expressions: no shuffle.
* Group thresholds aggregate with map-side combining and flag rows through a semi
  join against the (small) set of qualifying groups.
* Time-window rules partition by ``(key, time bucket)`` (see ``operators.windows``), so
  a busy account or identity is spread over many tasks; "first burst" anchors are a
  ``groupBy`` minimum joined back, never an account-wide window.  Rules on one account's sequence
  of postings share a timeline (``operators.timeline``), also when all rules run.
* Distinct-sender tests use ``min != max`` (two or more) or a two-level ``groupBy``
  (five or more), both of which combine map-side before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import ScreenConfig
from ledgerwatch.functions.timecols import us
from ledgerwatch.operators import timeline
from ledgerwatch.operators import windows as W
from ledgerwatch.operators.timeline import Burst, Sequence
from ledgerwatch.session import materialise

FLAGGED = ["txn_id", "account_id"]
DAY = timedelta(days=1)


@dataclass(frozen=True)
class RuleContext:
    """What the rules read: period rows, history rows, the account dimension, the run
    configuration and the bank's own accounts (``account_no``).  ``period`` and ``history``
    carry the row classes and ``us``.  With several periods, ``rows_once`` has the rows of all of them once, and
    ``each_period`` gives such rows to every period that holds them."""

    period: DataFrame
    history: DataFrame
    dimension: DataFrame
    config: ScreenConfig
    own_accounts: DataFrame | None = None
    by: tuple[str, ...] = ()
    rows_once: DataFrame | None = None
    each_period: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def distinct_own_accounts(self) -> DataFrame:
        return materialise(self.own_accounts.select("account_no").distinct())

    @cached_property
    def bounds(self) -> dict[str, Column]:
        """The period's first and latest booking time and the same as ``us`` (null when it has no rows),
        fetched once for all rules."""
        kind = lambda name: "long" if name.endswith("us") else "timestamp_ntz"
        if not self.by:
            row = self.spans[0]
            return {name: F.lit(row[name]).cast(kind(name)) for name in row.asDict()}
        of_run = lambda name: F.create_map(*[F.lit(v) for row in self.spans for v in (row["run_date"], row[name])]) \
            if self.spans else F.lit(None).cast(f"map<date, {kind(name)}>")
        return {name: F.try_element_at(of_run(name), F.col("run_date")).cast(kind(name))
                for name in ("first", "latest", "first_us", "latest_us")}

    @cached_property
    def spans(self) -> list:
        """The ``bounds`` as rows, one for each period."""
        return self.period.groupBy(*self.by).agg(
            F.min("booked_at").alias("first"), F.max("booked_at").alias("latest"),
            F.min("us").alias("first_us"), F.max("us").alias("latest_us")).collect()


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _dec(x) -> Column:
    return F.lit(Decimal(str(x)))


def _interval(delta: timedelta) -> Column:
    return F.expr(f"INTERVAL {int(delta.total_seconds())} SECONDS")


def _with_own(ctx: RuleContext, df: DataFrame, col: str) -> DataFrame:
    """``df`` with ``<col>_own``: whether ``col`` is one of the bank's own accounts."""
    if ctx.own_accounts is None:
        return df.withColumn(f"{col}_own", F.lit(False))
    own = ctx.distinct_own_accounts.select(F.col("account_no").alias(col), F.lit(True).alias("_house"))
    return df.join(own, col, "left").withColumn(f"{col}_own", F.coalesce("_house", F.lit(False))).drop("_house")


# ===================================================================== row predicates

def negative_balance_expr() -> Column:
    return _false_if_null(F.col("balance") < 0)


def tier1_balance_expr(threshold=300_000) -> Column:
    return _false_if_null((F.col("status") == "successful") & (F.col("tier") == 1)
                          & (F.col("balance") > _dec(threshold)))


def odd_hour_expr(first_hour=0, end_hour=5) -> Column:
    return F.col("is_out") & _false_if_null(
        (F.col("txn_hour") >= first_hour) & (F.col("txn_hour") < end_hour))


def single_txn_limit_expr() -> Column:
    return F.col("is_out") & _false_if_null(F.col("amount") > F.col("wallet_limit"))


def new_account_outflow_expr(hours=24, min_amount=50_000) -> Column:
    return F.col("is_out") & _false_if_null(
        (F.col("amount") >= _dec(min_amount))
        & (F.col("booked_at") <= F.col("opened_at") + _interval(timedelta(hours=hours))))


def third_party_repayment_expr(config: ScreenConfig) -> Column:
    bank = F.lower(F.coalesce(F.col("sender_bank"), F.lit("")))
    return F.col("is_repay") & ~bank.contains(config.own_bank.lower())


def student_withdrawal_expr(min_amount=1_000_000) -> Column:
    line = F.lower(F.trim(F.col("business_line")))
    return F.col("is_out") & _false_if_null((F.col("amount") >= _dec(min_amount)) & (line == "student"))


def _predicate_rule(expr_fn):
    def rule(ctx: RuleContext, **params) -> DataFrame:
        expr = expr_fn(ctx.config, **params) if expr_fn is third_party_repayment_expr else expr_fn(**params)
        return ctx.period.filter(expr).select(*ctx.by, *FLAGGED)
    rule.__doc__ = expr_fn.__doc__
    return rule


negative_balance = _predicate_rule(negative_balance_expr)
tier1_balance = _predicate_rule(tier1_balance_expr)
odd_hour = _predicate_rule(odd_hour_expr)
single_txn_limit = _predicate_rule(single_txn_limit_expr)
new_account_outflow = _predicate_rule(new_account_outflow_expr)
third_party_repayment = _predicate_rule(third_party_repayment_expr)
student_withdrawal = _predicate_rule(student_withdrawal_expr)


# ===================================================================== group thresholds

def round_figure(ctx: RuleContext, threshold=5, min_amount=100_000, unit=1_000) -> DataFrame:
    """Account-days with more than ``threshold`` large round-figure outflows."""
    elig = ctx.period.filter(F.col("is_out") & (F.col("amount") >= _dec(min_amount))
                             & (F.col("amount") % unit == 0))
    keys = [*ctx.by, "account_id", "txn_date"]
    days = elig.groupBy(*keys).count().filter(F.col("count") > threshold)
    return elig.join(days, keys, "left_semi").select(*ctx.by, *FLAGGED)


def tier1_daily_limit(ctx: RuleContext, threshold=50_000) -> DataFrame:
    """Every row of a tier-1 account-day whose successful debits exceed ``threshold``."""
    t1 = ctx.period.filter(F.col("tier") == 1)
    debit = (F.col("status") == "successful") & (F.col("ledger_type") == "debit")
    keys = [*ctx.by, "account_id", "txn_date"]
    days = t1.groupBy(*keys).agg(
        F.sum(F.when(debit, F.col("amount"))).alias("debits")).filter(F.col("debits") > _dec(threshold))
    return t1.join(days, keys, "left_semi").select(*ctx.by, *FLAGGED)


def new_account_inflow(ctx: RuleContext, hours=48, inflow_threshold=50_000_000) -> DataFrame:
    """Inflows within ``hours`` of opening that together reach ``inflow_threshold``."""
    org = ctx.config.own_organisation
    elig = ctx.period.filter(
        F.col("is_in") & _false_if_null(F.col("booked_at") <= F.col("opened_at") + _interval(timedelta(hours=hours)))
        & (F.col("sender_name").isNull() | (F.col("sender_name") != org)))
    keys = [*ctx.by, "account_id"]
    accounts = elig.groupBy(*keys).agg(F.sum("amount").alias("total")) \
        .filter(F.col("total") >= _dec(inflow_threshold))
    return elig.join(accounts, keys, "left_semi").select(*ctx.by, *FLAGGED)


# ===================================================================== bursts

def _on_timeline(ctx: RuleContext, rule) -> DataFrame:
    """The rows that one rule of the account timeline flags."""
    return account_timeline(ctx, {"rule": rule}).select(*ctx.by, *FLAGGED)


def high_velocity_burst(ctx: RuleContext, window=timedelta(minutes=5), threshold=5, min_amount=1_000_000) -> Burst:
    return Burst(F.col("is_out") & (F.col("amount") >= _dec(min_amount)), us(window), {}, lambda of: of("size") > threshold)


def high_velocity(ctx: RuleContext, **params) -> DataFrame:
    """The first burst of more than ``threshold`` large outflows within ``window``."""
    return _on_timeline(ctx, high_velocity_burst(ctx, **params))


def structured_outflow_burst(ctx: RuleContext, min_amt=1_000_000, max_amt=5_000_000, threshold_total=10_000_000,
                             window=timedelta(days=7)) -> Burst:
    return Burst(F.col("is_out") & F.col("amount").between(_dec(min_amt), _dec(max_amt)), us(window),
                 {"total": F.col("amount")}, lambda of: of("total") >= _dec(threshold_total), alike="receiver_account")


def structured_outflow(ctx: RuleContext, **params) -> DataFrame:
    """The first week-long run of mid-sized outflows, all to one receiver, reaching the total."""
    return _on_timeline(ctx, structured_outflow_burst(ctx, **params))


def _first_forward_burst(ctx: RuleContext, elig: DataFrame, keys, reach: int, hit_fn) -> DataFrame:
    """Per group, the rows in [a, a + reach] for ``a`` the earliest hitting time."""
    width = W.bucket_width(ctx.config, 0, reach)
    b = W.with_buckets(elig, width, after=reach)
    return _forward_window(elig, b.withColumn("_hit", hit_fn(b)).filter(F.col(W.OWN) & F.col("_hit")), keys, reach).select(*ctx.by, *FLAGGED)


def _forward_window(elig: DataFrame, hits: DataFrame, keys, reach: int) -> DataFrame:
    anchor = hits.groupBy(*keys).agg(F.min("us").alias("a"))
    return elig.join(anchor, keys).filter(
        F.col("us").between(F.col("a"), F.col("a") + reach))


def _repeated_outflows(ctx: RuleContext, keys, least: int) -> DataFrame:
    """Period outflows to a known receiver.  With several periods, without those whose ``keys`` fewer than ``least``
    share in all periods together."""
    paid = F.col("is_out") & F.col("receiver_account").isNotNull()
    if not ctx.by:
        return ctx.period.filter(paid)
    rows = ctx.rows_once.filter(paid)
    groups = rows.groupBy(*keys).count().filter(F.col("count") >= least)
    return ctx.each_period(rows.join(groups, keys, "left_semi"))


def structured_transfers(ctx: RuleContext, window=timedelta(minutes=60), min_txn_count=3) -> DataFrame:
    """The first hour-long cluster of transfers to one receiver reaching the wallet limit.
    The group's limit is the one of the product on its earliest row."""
    reach = us(window)
    keys = [*ctx.by, "account_id", "receiver_account"]
    elig = _repeated_outflows(ctx, ["account_id", "receiver_account"], min_txn_count) \
        .select(*keys, "txn_id", "us", "amount", "wallet_limit")
    limits = elig.groupBy(*keys).agg(
        F.min(F.struct("us", "txn_id", "wallet_limit")).getField("wallet_limit").alias("group_limit"))
    grouped = elig.join(limits.filter(F.col("group_limit").isNotNull()), keys)

    def hit(b):
        n = W.forward_total(F.lit(1), keys, reach)
        total = W.forward_total(F.col("amount"), keys, reach)
        return (n >= min_txn_count) & (total >= F.col("group_limit"))

    return _first_forward_burst(ctx, grouped, keys, reach, hit)


def large_inflow_spike(ctx: RuleContext, window=timedelta(hours=24), threshold=5) -> Burst:
    return Burst(F.col("is_in") & (F.col("amount") >= F.col("wallet_limit")), us(window), {},
                 lambda of: of("size") >= threshold, forward=True)


def large_inflow_burst(ctx: RuleContext, **params) -> DataFrame:
    """The first day-long burst of ``threshold`` inflows each at least the wallet limit."""
    return _on_timeline(ctx, large_inflow_spike(ctx, **params))


def duplicate_outflow(ctx: RuleContext, window=timedelta(minutes=5), threshold=3) -> DataFrame:
    """Repeated identical outflows (same receiver and amount) within ``window``."""
    reach = us(window)
    keys = [*ctx.by, "account_id", "receiver_account", "amount"]
    elig = _repeated_outflows(ctx, ["account_id", "receiver_account", "amount"], threshold).select(*keys, "txn_id", "us")
    return _first_forward_burst(
        ctx, elig, keys, reach, lambda b: W.forward_total(F.lit(1), keys, reach) >= threshold)


# ===================================================================== sequences

def turnover_sequence(ctx: RuleContext, inflow_threshold=5_000_000, window=timedelta(minutes=5), similarity_ratio=0.9) -> Sequence:
    return Sequence(F.col("is_in") & (F.col("amount") >= _dec(inflow_threshold)), F.col("is_out"), us(window),
                    lambda total, n: (n > 0) & (total >= _dec(similarity_ratio) * F.col("amount")))


def rapid_turnover(ctx: RuleContext, **params) -> DataFrame:
    """Large inflows moved out again within minutes, with the outflows that moved them."""
    return _on_timeline(ctx, turnover_sequence(ctx, **params))


def cashout_sequence(ctx: RuleContext, min_amount=5_000_000, similarity_score=0.9, window=timedelta(hours=24),
                     account_age=timedelta(days=30)) -> Sequence:
    young = (F.col("tier") == 3) & (F.col("opened_at") >= ctx.bounds["latest"] - _interval(account_age))
    return Sequence(young & F.col("is_in") & (F.col("amount") > _dec(min_amount)) & ~F.col("sender_account_own"),
                    young & F.col("is_out") & ~F.col("receiver_account_own"), us(window),
                    lambda total, n: (n > 0) & (total >= _dec(similarity_score) * F.col("amount")))


def rapid_cashout(ctx: RuleContext, **params) -> DataFrame:
    """Big inflows into young tier-3 accounts cashed out within a day."""
    return _on_timeline(ctx, cashout_sequence(ctx, **params))


def deposit_sequence(ctx: RuleContext, threshold=1_000_000, window=timedelta(days=1)) -> Sequence:
    return Sequence(F.col("is_in") & (F.col("amount") >= _dec(threshold)), F.col("is_loan"), us(window), lambda total, n: n > 0)


def loan_after_deposit(ctx: RuleContext, **params) -> DataFrame:
    """Loans taken within a day after a large deposit, with that deposit."""
    return _on_timeline(ctx, deposit_sequence(ctx, **params))


def _amount_band(amount: Column, ratio) -> Column:
    """Number of the band that holds ``amount``; each band ends at its start over ``ratio``."""
    ratio, cents, edges = Fraction(str(ratio)), 1, []
    if not 0 < ratio < 1:
        raise ValueError("the ratio must lie between 0 and 1")
    while cents < 10 ** 20:
        edges.append(F.lit(Decimal(cents) / 100).cast("decimal(20,2)"))
        cents = math.ceil(cents / ratio)
    return F.size(F.filter(F.array(*edges), lambda edge: edge <= amount))


def early_repayment(ctx: RuleContext, days_threshold=7, min_repay_ratio=0.5) -> DataFrame:
    """Loans repaid in large part by one repayment within a week, with those repayments.

    A repayment must lie between ``min_repay_ratio`` of the loan and all of it, so the two are
    in the same band of amounts or in neighbouring ones, and likewise in the same week or the
    next.  In each of these four meetings one bound on the amounts and one on the times always
    holds.  What is left is one comparison each, written here so that a loan and a repayment
    match when the loan comes ``at`` an earlier place with at least the repayment's ``size``.
    A running extreme answers that without pairing them."""
    reach = us(timedelta(days=days_threshold))
    rows = ctx.period.filter((F.col("is_loan") | F.col("is_repay")) & F.col("account_id").isNotNull()) \
        .select(*ctx.by, "account_id", "txn_id", "us", "amount", "is_loan")
    loan, amount, t = F.col("is_loan"), F.col("amount"), F.col("us")
    band, week = _amount_band(amount, min_repay_ratio), F.floor(t / reach)
    size = lambda cell, near, x: F.struct(cell.alias("band"), F.lit(near).alias("near"),
                                          x.cast("decimal(38,10)").alias("size"))
    place = lambda cell, near, x: F.struct(cell.alias("week"), F.lit(near).alias("near"), x.alias("at"))
    rows = rows.withColumn("_a", F.explode(F.array(
        size(band, False, amount),
        size(F.when(loan, band - 1).otherwise(band), True,
             -F.when(loan, _dec(min_repay_ratio) * amount).otherwise(amount))))) \
        .withColumn("_t", F.explode(F.array(
            place(week, False, t),
            place(F.when(loan, week).otherwise(week - 1), True, F.when(loan, -t).otherwise(reach + 1 - t)))))
    meeting = W.Window.partitionBy(*ctx.by, "account_id", "_a.band", "_a.near", "_t.week", "_t.near")
    before = meeting.orderBy(F.col("_t.at")).rangeBetween(W.Window.unboundedPreceding, -1)
    after = meeting.orderBy(F.col("_t.at").desc()).rangeBetween(W.Window.unboundedPreceding, -1)
    return rows.withColumns({"_loan": F.max(F.when(loan, F.col("_a.size"))).over(before),
                             "_repayment": F.min(F.when(~loan, F.col("_a.size"))).over(after)}) \
        .filter(F.when(loan, F.col("_repayment") <= F.col("_a.size")).otherwise(F.col("_loan") >= F.col("_a.size"))) \
        .select(*ctx.by, *FLAGGED).distinct()


# ===================================================================== across accounts

def linked_members(dimension: DataFrame) -> DataFrame:
    """``(account_id, identity_id)`` of accounts whose identity is held by 2+ accounts."""
    dim = dimension.filter(F.col("identity_id").isNotNull()).select("account_id", "identity_id")
    shared = dim.groupBy("identity_id").agg(F.min("account_id").alias("lo"), F.max("account_id").alias("hi")) \
        .filter(F.col("lo") != F.col("hi")).select("identity_id")
    return dim.join(shared, "identity_id", "left_semi").select("account_id", "identity_id")


def linked_identity(ctx: RuleContext) -> DataFrame:
    """Accounts sharing a national identity number with another account."""
    return linked_members(ctx.dimension).select("account_id").distinct()


def linked_transfers(ctx: RuleContext, window=timedelta(days=1)) -> DataFrame:
    """Money entering one account of an identity and spread within a day to 2+ accounts
    of that identity; per identity, the first such inflow and its followers.

    Money reaches two receivers within ``(t, t + w]`` exactly when two neighbouring followers, in (time, id)
    order within the identity, lie in that time and pay different members.  So each follower that
    pays another member than the one before it is noted at the earlier one's time, and an inflow at
    ``t`` needs the earliest such note after ``t``.  Both steps hand extremes from hour to hour, so
    that no pairs are built and a busy identity is spread over many tasks."""
    reach, width, keys = us(window), us(ctx.config.carried_bucket), [*ctx.by, "identity_id"]
    members = linked_members(ctx.dimension)
    recv = members.select(F.col("account_id").alias("receiver_account"), "identity_id")
    rows = ctx.period.filter(F.col("category").isin("Inflow", "Outflow")) \
        .select(*ctx.by, "account_id", "txn_id", "us", "receiver_account", "category").join(members, "account_id")
    followers = materialise(rows.filter(F.col("category") == "Outflow").join(recv, ["receiver_account", "identity_id"])
                            .select(*keys, "account_id", "txn_id", "us", "receiver_account"))
    before = W.extremes(followers, keys, {"_before": F.struct("us", "txn_id", "receiver_account")}, width, in_order=True)
    notes = before.filter(F.col("_before.receiver_account") != F.col("receiver_account")).select(
        *keys, F.lit(None).cast("string").alias("account_id"), F.lit(None).cast("long").alias("txn_id"),
        F.col("_before.us").alias("us"), F.col("us").alias("_second"))
    triggers = rows.filter(F.col("category") == "Inflow").select(
        *keys, "account_id", "txn_id", "us", F.lit(None).cast("long").alias("_second"))
    both = materialise(triggers.unionByName(notes))
    qualifying = W.extremes(both, keys, {"_spread": F.col("_second")}, width, later=True).filter(F.col("txn_id").isNotNull() & (F.col("_spread") <= F.col("us") + reach))
    anchor = qualifying.groupBy(*keys).agg(F.min(F.struct("us", "txn_id", "account_id")).alias("a"))
    columns = [*keys, *FLAGGED, "us", "is_trigger"]
    timed = followers.withColumn("is_trigger", F.lit(False)).select(*columns).unionByName(
        both.filter("txn_id is not null").withColumn("is_trigger", F.lit(True)).select(*columns))
    after = (F.col("us") > F.col("a.us")) & (F.col("us") <= F.col("a.us") + reach)
    return timed.join(anchor, keys).filter(
        F.when(F.col("is_trigger"), F.col("txn_id") == F.col("a.txn_id")).otherwise(after)).select(*ctx.by, *FLAGGED)


def shared_receiver(ctx: RuleContext, min_wallets=5, min_amount=100_000) -> DataFrame:
    """Sizeable payments to an outside receiver that ``min_wallets`` distinct accounts pay."""
    cfg = ctx.config
    elig = ctx.period.filter(
        F.col("is_out") & (F.col("amount") >= _dec(min_amount))
        & F.col("receiver_bank").isNotNull() & (F.col("receiver_bank") != cfg.own_bank)
        & F.col("receiver_account").isNotNull())
    elig = _with_own(ctx, elig, "receiver_account").filter(~F.col("receiver_account_own"))
    keys = [*ctx.by, "receiver_account"]
    popular = elig.select(*keys, "account_id").distinct().groupBy(*keys).count().filter(F.col("count") >= min_wallets)
    return elig.join(popular, keys, "left_semi").select(*ctx.by, *FLAGGED)


def borrowed_outflow_sequence(ctx: RuleContext, window=timedelta(days=7)) -> Sequence:
    """Outflows to an outside receiver after a loan: what ``loan_funnel`` looks at."""
    outside = F.col("receiver_bank").isNull() | (F.col("receiver_bank") != ctx.config.own_bank)
    return Sequence(F.col("is_loan"), F.col("is_out") & F.col("receiver_account").isNotNull() & outside
                    & ~F.col("receiver_account_own"), us(window))


def converging(outflows: DataFrame, by=()) -> DataFrame:
    """Those of ``outflows`` whose receiver two or more accounts pay."""
    keys = [*by, "receiver_account"]
    receivers = outflows.groupBy(*keys).agg(F.min("account_id").alias("lo"), F.max("account_id").alias("hi"))
    return outflows.join(receivers.filter("lo <> hi"), keys, "left_semi")


def loan_funnel(ctx: RuleContext, **params) -> DataFrame:
    """Post-loan outflows from two or more borrowers converging on one outside receiver."""
    rule = {"rule": borrowed_outflow_sequence(ctx, **params)}
    return converging(account_timeline(ctx, rule, keep=("receiver_account",)), ctx.by).select(*ctx.by, *FLAGGED)


# What describes each rule that is evaluated on the account timeline, by the rule's key.
TIMELINE_RULES = {
    "high_velocity": high_velocity_burst,
    "structured_outflow": structured_outflow_burst,
    "large_inflow_burst": large_inflow_spike,
    "rapid_turnover": turnover_sequence,
    "rapid_cashout": cashout_sequence,
    "loan_after_deposit": deposit_sequence,
    "loan_funnel": borrowed_outflow_sequence,
}


def account_timeline(ctx: RuleContext, rules: dict, keep=()) -> DataFrame:
    """``(txn_id, account_id, rule)`` for the given timeline rules over the period."""
    width = us(ctx.config.carried_bucket)
    rows = _with_own(ctx, _with_own(ctx, ctx.rows_once if ctx.by else ctx.period, "sender_account"), "receiver_account")
    if ctx.by:
        # An account is young for longest in the run that ends first, so no run misses a row that this one leaves out.
        ends_first = min(ctx.spans, key=lambda row: row["latest"])["run_date"] if ctx.spans else None
        rows = timeline.concerned(rows.withColumn("run_date", F.lit(ends_first).cast("date")), rules, width)
        rows = ctx.each_period(materialise(rows.drop("run_date", "notes")))
    return timeline.flagged(rows, rules, width, keep, ctx.by)


def timeline_rules(ctx: RuleContext) -> DataFrame:
    """``(txn_id, account_id, rule)`` for all of ``TIMELINE_RULES``, found together."""
    found = materialise(account_timeline(ctx, {key: rule(ctx) for key, rule in TIMELINE_RULES.items()}, ("receiver_account",)))
    funnel = F.col("rule") == "loan_funnel"
    return found.filter(~funnel).unionByName(converging(found.filter(funnel), ctx.by)).select(*ctx.by, *FLAGGED, "rule")


# ===================================================================== against history

def dormant_reactivation(ctx: RuleContext, threshold=180) -> DataFrame:
    """Accounts whose two latest history rows are more than ``threshold`` days apart,
    the latest on or after the period's first booking.

    Only dates matter, and the latest lies in the period.  Of the days before it only each account's latest can
    count, so the long history collapses to one row per account before it is shuffled."""
    first = F.lit(min((row["first"] for row in ctx.spans if row["first"]), default=None)).cast("date")
    recent = ctx.history.filter(F.col("txn_date") >= first).select("account_id", "txn_date").distinct()
    before = ctx.history.filter(F.col("txn_date") < first).groupBy("account_id").agg(F.max("txn_date").alias("txn_date"))
    earlier = F.lag("txn_date").over(W.Window.partitionBy("account_id").orderBy("txn_date"))
    ends = recent.unionByName(before).withColumn("_earlier", earlier).filter(F.datediff("txn_date", "_earlier") > threshold)
    days = ctx.period.groupBy(*ctx.by, "account_id", "txn_date").count()
    latest = days.groupBy(*ctx.by, "account_id").agg(F.max(F.struct("txn_date", "count")).alias("d")) \
        .select(*ctx.by, "account_id", "d.*").filter("count = 1")
    return latest.filter(_false_if_null(F.col("txn_date").cast("timestamp_ntz") >= ctx.bounds["first"])) \
        .join(ends, ["account_id", "txn_date"], "left_semi").select(*ctx.by, "account_id")


# How far before the period surges are compared.
HISTORICAL_DAYS = 90
SURGE_METHODS = ("multiplier", "zscore", "percentile", "hybrid")


def surge_days(ctx: RuleContext, method="hybrid", historical_days=HISTORICAL_DAYS, multiplier=10,
               z_threshold=4, percentile=0.99, min_amount=10_000) -> DataFrame:
    """Recent account-days whose outflow count and value surge above the account's own
    baseline, with the baseline statistics used."""
    if method not in SURGE_METHODS:
        raise ValueError(f"unknown surge method {method!r}; expected one of {SURGE_METHODS}")
    day = us(DAY)
    lo, hi = ctx.bounds["first_us"], ctx.bounds["latest_us"]
    n = F.greatest(F.floor((hi - lo) / day), F.lit(1))
    in_base = (F.col("us") >= hi - (n + historical_days) * day) & (F.col("us") < lo)
    keys = [*ctx.by, "account_id"]
    recent = ctx.period.filter(F.col("is_out")).groupBy(*keys, "txn_date").agg(
        F.count("*").alias("c"), F.sum("amount").alias("v"))
    base = ctx.history.filter(F.col("is_out"))
    if ctx.by:
        # Between two cuts a row is in the same baselines as its neighbours: so the history is summed once for all periods.
        span = lambda row: max((row["latest_us"] - row["first_us"]) // day, 1) + historical_days
        cuts = sorted({at for row in ctx.spans for at in (row["first_us"], row["latest_us"] - span(row) * day)})
        piece = sum(((F.col("us") >= at).cast("int") for at in cuts), F.lit(0))
        pieces = base.groupBy("account_id", "txn_date", piece.alias("_piece")).agg(
            F.count("*").alias("c"), F.sum("amount").alias("v"), F.min("us").alias("us"))
        asked = recent.filter(F.col("v") > _dec(min_amount)).select(*keys).distinct()
        base_days = pieces.join(asked, "account_id").filter(in_base).groupBy(*keys, "txn_date").agg(
            F.sum("c").alias("c"), F.sum("v").alias("v"))
    else:
        base_days = base.filter(in_base).groupBy("account_id", "txn_date").agg(
            F.count("*").alias("c"), F.sum("amount").alias("v"))
    stats = base_days.groupBy(*keys).agg(
        F.count("*").alias("days"), F.sum("c").alias("sum_c"), F.sum("v").alias("sum_v"),
        F.avg("c").alias("mean_c"), F.stddev_samp("c").alias("sd_c"),
        F.avg(F.col("v").cast("double")).alias("mean_v"),
        F.stddev_samp(F.col("v").cast("double")).alias("sd_v"),
        F.percentile("c", percentile).alias("p_c"),
        F.percentile(F.col("v").cast("double"), percentile).alias("p_v"))
    r = recent.join(stats, keys, "left")
    n = F.coalesce(F.col("days"), F.lit(0))
    c, v = F.col("c"), F.col("v")
    mult = F.when(n == 0, (c > 0) & (v > 0)).otherwise(
        (c * n > multiplier * F.col("sum_c")) & (v * n > multiplier * F.col("sum_v")))

    def sd(col):
        s = F.coalesce(F.col(col), F.lit(0.0))
        return F.when(s == 0, F.lit(1.0)).otherwise(s)

    z = (((c - F.coalesce(F.col("mean_c"), F.lit(0.0))) / sd("sd_c") >= z_threshold)
         & ((v.cast("double") - F.coalesce(F.col("mean_v"), F.lit(0.0))) / sd("sd_v") >= z_threshold))
    pct = (c >= F.coalesce(F.col("p_c"), F.lit(0.0))) & (v.cast("double") >= F.coalesce(F.col("p_v"), F.lit(0.0)))
    test = {"multiplier": mult, "zscore": z, "percentile": pct, "hybrid": mult & z}[method]
    return r.filter(_false_if_null(test & (v > _dec(min_amount)))).select(*keys, "txn_date")


def surge(ctx: RuleContext, method="hybrid", **params) -> DataFrame:
    """Every ``Outflow`` period row (reversed ones included) of a surging account-day."""
    days = surge_days(ctx, method, **params)
    return ctx.period.filter(F.col("category") == "Outflow") \
        .join(days, [*ctx.by, "account_id", "txn_date"], "left_semi").select(*ctx.by, *FLAGGED)


def surge_multiplier(ctx, **p):
    return surge(ctx, "multiplier", **p)


def surge_zscore(ctx, **p):
    return surge(ctx, "zscore", **p)


def surge_percentile(ctx, **p):
    return surge(ctx, "percentile", **p)


def surge_hybrid(ctx, **p):
    return surge(ctx, "hybrid", **p)


# ===================================================================== registry

@dataclass(frozen=True)
class Rule:
    key: str
    flag: str
    level: str  # "row" or "account"
    run: object
    predicate: object = None  # column expression factory for row predicates


def _pred(fn, cfg_arg=False):
    return (lambda cfg: fn(cfg)) if cfg_arg else (lambda cfg: fn())


# In the order of the account report's columns.
RULES = (
    Rule("negative_balance", "negative_balance_flag", "row", negative_balance, _pred(negative_balance_expr)),
    Rule("round_figure", "round_figure_flag", "row", round_figure),
    Rule("tier1_daily_limit", "tier1_daily_limit_flag", "row", tier1_daily_limit),
    Rule("tier1_balance", "tier1_balance_limit_flag", "row", tier1_balance, _pred(tier1_balance_expr)),
    Rule("odd_hour", "flag_odd_hour", "row", odd_hour, _pred(odd_hour_expr)),
    Rule("dormant_reactivation", "dormant_activity_flag", "account", dormant_reactivation),
    Rule("high_velocity", "flag_high_velocity", "row", high_velocity),
    Rule("structured_outflow", "weekly_flag_structuring", "row", structured_outflow),
    Rule("structured_transfers", "flag_structured_transfer", "row", structured_transfers),
    Rule("large_inflow_burst", "flag_high_value_spike_inflows", "row", large_inflow_burst),
    Rule("early_repayment", "flag_early_repayment", "row", early_repayment),
    Rule("linked_identity", "linked_bvn_flag", "account", linked_identity),
    Rule("surge_hybrid", "flag_txn_surge", "row", surge_hybrid),
    Rule("single_txn_limit", "single_trans_flag", "row", single_txn_limit, _pred(single_txn_limit_expr)),
    Rule("new_account_inflow", "flag_early_50m_inflow", "row", new_account_inflow),
    Rule("new_account_outflow", "new_account_outflow_flag", "row", new_account_outflow,
         _pred(new_account_outflow_expr)),
    Rule("rapid_turnover", "flag_rapid_turnover", "row", rapid_turnover),
    Rule("duplicate_outflow", "flag_duplicate_debit", "row", duplicate_outflow),
    Rule("third_party_repayment", "flag_third_party_repayment", "row", third_party_repayment,
         _pred(third_party_repayment_expr, cfg_arg=True)),
    Rule("linked_transfers", "flag_structured_linked_outflow", "row", linked_transfers),
    Rule("rapid_cashout", "flag_suspicious_rapid_cashout", "row", rapid_cashout),
    Rule("student_withdrawal", "flag_high_student_withdrawal", "row", student_withdrawal,
         _pred(student_withdrawal_expr)),
    Rule("shared_receiver", "flag_shared_receiver", "row", shared_receiver),
    Rule("loan_after_deposit", "flag_loan_after_deposit", "row", loan_after_deposit),
    Rule("loan_funnel", "flag_structured_loan_withdrawal", "row", loan_funnel),
)

RULES_BY_KEY = {r.key: r for r in RULES}
ALL_FLAGS = [r.flag for r in RULES]
ROW_FLAGS = [r.flag for r in RULES if r.level == "row"]
ACCOUNT_FLAGS = [r.flag for r in RULES if r.level == "account"]
