"""Flags on period rows, their roll-up to accounts, and the per-rule summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.rules import (ALL_FLAGS, ROW_FLAGS, RULES, TIMELINE_RULES, RuleContext,
                                         timeline_rules)
from ledgerwatch.schemas import TOTAL
from ledgerwatch.session import materialise


def flag_transactions(ctx: RuleContext) -> DataFrame:
    """Every period row with one boolean per row-level rule; of several periods, only rows that a rule may have flagged.

    Row predicates are evaluated as columns in place.  The rules on an account's timeline are
    found together.  The other rules each yield the ids they flag; those id sets are unioned, folded to one row per flagged id with a
    ``bool_or`` per rule, and left-joined to the period rows once."""
    period = ctx.period
    predicates = {r.flag: r.predicate(ctx.config) for r in RULES if r.level == "row" and r.predicate}
    derived = [r for r in RULES if r.level == "row" and not r.predicate]
    alone = [r.run(ctx).select(*ctx.by, "txn_id", F.lit(r.key).alias("rule")) for r in derived if r.key not in TIMELINE_RULES]
    hits = reduce(DataFrame.unionByName, alone, timeline_rules(ctx).select(*ctx.by, "txn_id", "rule")).groupBy(*ctx.by, "txn_id").agg(
        *[F.bool_or(F.col("rule") == r.key).alias(r.flag) for r in derived])
    if ctx.by:
        # Most rows aren't flagged in any period: they go before each row is dealt to its periods.
        hits = materialise(hits)
        ids = hits.select("txn_id", F.lit(True).alias("_hit")).distinct()
        rows = ctx.rows_once.join(ids, "txn_id", "left").filter(reduce(Column.__or__, predicates.values(), F.col("_hit").isNotNull()))
        period = ctx.each_period(rows.drop("_hit"))
    out = period.withColumns(predicates).join(hits, [*ctx.by, "txn_id"], "left")
    return out.withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in ROW_FLAGS if f not in predicates})


def account_rollup(flagged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """An account is flagged by a rule when any of its period rows is."""
    return flagged.groupBy(*by, "account_id").agg(*[F.bool_or(f).alias(f) for f in ROW_FLAGS])


def account_flag_matrix(ctx: RuleContext, rollup: DataFrame, account_flags: dict, runs: tuple = ()) -> DataFrame:
    """Every account of the dimension with its attributes and all 25 flags as 0/1.

    ``account_flags`` maps each account-level flag name to the DataFrame of accounts it
    flags.  With several periods, ``runs`` has their run dates, and each account has a row for each."""
    dim = ctx.dimension.select("account_id", "opened_at", "tier",
                               F.lower(F.trim("business_line")).alias("business_line"), "identity_id")
    if ctx.by:
        dim = dim.withColumn("run_date", F.explode(F.array(*map(F.lit, runs))))
    keys = [*ctx.by, "account_id"]
    out = dim.join(rollup, keys, "left")
    for flag, accounts in account_flags.items():
        on = [key for key in keys if key in accounts.columns]  # some flags don't depend on the period
        out = out.join(accounts.select(*on).distinct().withColumn(flag, F.lit(True)), on, "left")
    cols = [F.coalesce(F.col(f), F.lit(False)).cast("int").alias(f) for f in ALL_FLAGS]
    return out.select(*keys, "opened_at", "tier", "business_line", "identity_id", *cols)


def flag_summary(flagged: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per flag: accounts flagged, rows flagged and their total amount (null row figures
    for the account-level flags).  Both sides are one-row aggregates, unpivoted to one
    row per flag and joined on the flag name."""
    accounts = matrix.agg(*[F.sum(f).cast("long").alias(f) for f in ALL_FLAGS])
    accounts = accounts.selectExpr(
        f"stack({len(ALL_FLAGS)}, {', '.join(f"'{f}', {f}" for f in ALL_FLAGS)}) as (flag_name, accounts_flagged)")
    rows = flagged.agg(*[F.count_if(F.col(f)).alias(f"c_{f}") for f in ROW_FLAGS],
                       *[F.coalesce(F.sum(F.when(F.col(f), F.col("amount"))), F.lit(0)).cast(TOTAL).alias(f"v_{f}")
                         for f in ROW_FLAGS])
    rows = rows.selectExpr(
        f"stack({len(ROW_FLAGS)}, {', '.join(f"'{f}', c_{f}, v_{f}" for f in ROW_FLAGS)}) "
        "as (flag_name, txn_count, txn_value)")
    return accounts.join(rows, "flag_name", "left").select(
        "flag_name", F.coalesce("accounts_flagged", F.lit(0)).cast("long").alias("accounts_flagged"),
        "txn_count", "txn_value")


def summary_report(weights: DataFrame, summary: DataFrame) -> DataFrame:
    """The weight table with each flag's counts (nulls for names that are no flag)."""
    return weights.select("flag_name", "weight", "description").join(summary, "flag_name", "left")
