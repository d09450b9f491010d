"""Audits and analyses over the ledger: reversal audit, data quality, daily flows,
counterparty edges, rule co-occurrence, linked-account networks and approximate
statistics for very large ledgers."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import ScreenConfig
from ledgerwatch.functions import text
from ledgerwatch.operators import cleaning
from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.rules import ALL_FLAGS, RuleContext
from ledgerwatch.schemas import TOTAL
from ledgerwatch.session import materialise


def reversal_audit(postings: DataFrame, config: ScreenConfig | None = None) -> DataFrame:
    """Every reversal entry with its class and how many originals it reverses (0 marks
    an unmatched reversal)."""
    nf = materialise(cleaning.drop_noise(postings))
    classes = cleaning._classified(nf)
    originals = cleaning._originals(nf)
    key = ["account_id", "booked_at", "abs_amount"]
    per_key = cleaning._abs_key(originals).groupBy(*key).agg(F.count("*").alias("n_adj"))
    adj = cleaning._abs_key(classes.filter(F.col("reversal_class") == "adjustment")) \
        .join(per_key, key, "left").select("txn_id", "n_adj")
    named = cleaning._system_reversals(nf).select("txn_id", text.reversal_id().alias("named_id"))
    existing = originals.select(F.col("txn_id").alias("named_id")).distinct().withColumn("_hit", F.lit(1))
    system = named.join(existing, "named_id", "left").select("txn_id", F.coalesce("_hit", F.lit(0)).alias("n_sys"))
    free = classes.filter(F.col("reversal_class") == "free_text").select("txn_id", text.reversal_token().alias("token"))
    per_token = cleaning.token_pairs(originals, cleaning._reversal_tokens(nf, config), config) \
        .groupBy("token").agg(F.count_distinct("txn_id").alias("n_tok"))
    free = free.join(per_token, "token", "left").select("txn_id", "n_tok")
    out = classes.select("txn_id", "account_id", "reversal_class") \
        .join(adj, "txn_id", "left").join(system, "txn_id", "left").join(free, "txn_id", "left")
    count = F.when(F.col("reversal_class") == "adjustment", F.col("n_adj")) \
        .when(F.col("reversal_class") == "system", F.col("n_sys")).otherwise(F.col("n_tok"))
    return out.select("txn_id", "account_id", "reversal_class",
                      F.coalesce(count, F.lit(0)).cast("long").alias("reversed_count"))


def ledger_quality(postings: DataFrame, loans: DataFrame, signups: DataFrame, profiles: DataFrame,
                   ledger: DataFrame, dimension: DataFrame) -> DataFrame:
    """Counts of eight data-quality defects in the raw exports, one row per check."""
    distinct_postings = postings.dropDuplicates(["txn_id"])
    originals = cleaning.drop_reversal_entries(postings)
    fields = F.size(F.split(text.without_backslashes("notes"), r"\|", -1))
    posting_ids = postings.select("txn_id").distinct()
    accounts = signups.select("account_id").distinct()
    checks = [
        ("repeated_postings", postings.agg((F.count("*") - F.count_distinct("txn_id")).alias("rows"))),
        ("null_notes", distinct_postings.agg(F.count_if(F.col("notes").isNull()).alias("rows"))),
        ("short_narration", originals.agg(F.count_if(F.col("notes").isNotNull() & (fields < 14)).alias("rows"))),
        ("unknown_account", distinct_postings.join(accounts, "account_id", "left_anti").agg(F.count("*").alias("rows"))),
        ("orphan_loans", loans.join(posting_ids, "txn_id", "left_anti")
         .agg(F.count_distinct("loan_id").alias("rows"))),
        ("repeated_signups", signups.agg((F.count("*") - F.count_distinct("account_id")).alias("rows"))),
        ("missing_profile", accounts.join(profiles.select("account_id"), "account_id", "left_anti")
         .agg(F.count("*").alias("rows"))),
        ("before_opening", ledger.join(dimension.select("account_id", "opened_at"), "account_id")
         .agg(F.count_if(F.col("booked_at") < F.col("opened_at")).alias("rows"))),
    ]
    parts = [df.select(F.lit(name).alias("check"), F.col("rows").cast("long").alias("rows")) for name, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_account_flows(ledger: DataFrame) -> DataFrame:
    """Daily inflow and outflow counts and totals per account over successful rows."""
    ok = ledger.filter(F.col("status") == "successful")
    credit, debit = F.col("ledger_type") == "credit", F.col("ledger_type") == "debit"
    return ok.groupBy("account_id", "txn_date").agg(
        F.count_if(credit).alias("in_count"),
        F.coalesce(F.sum(F.when(credit, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("in_value"),
        F.count_if(debit).alias("out_count"),
        F.coalesce(F.sum(F.when(debit, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("out_value"))


def counterparty_edges(ctx: RuleContext) -> DataFrame:
    """Sender-to-receiver money-flow edges of the period's outflows."""
    out = ctx.period.filter(F.col("is_out") & F.col("receiver_account").isNotNull() & (F.col("receiver_account") != ""))
    edges = out.groupBy("account_id", "receiver_account").agg(
        F.count("*").alias("txn_count"), F.sum("amount").cast(TOTAL).alias("total"),
        F.min("booked_at").alias("first_at"), F.max("booked_at").alias("last_at"))
    known = ctx.dimension.select(F.col("account_id").alias("receiver_account")).distinct() \
        .withColumn("internal", F.lit(True))
    return edges.join(known, "receiver_account", "left").select(
        "account_id", "receiver_account", "txn_count", "total", "first_at", "last_at",
        F.coalesce("internal", F.lit(False)).alias("internal"))


def rule_cooccurrence(matrix: DataFrame) -> DataFrame:
    """Accounts flagged by both rules of every unordered pair of the 25 flags."""
    pairs = [tuple(sorted(p, key=lambda s: s.encode())) for p in combinations(ALL_FLAGS, 2)]
    counts = matrix.agg(*[F.sum(F.col(a) * F.col(b)).cast("long").alias(f"p{i}") for i, (a, b) in enumerate(pairs)])
    entries = ", ".join(f"'{a}', '{b}', coalesce(p{i}, 0)" for i, (a, b) in enumerate(pairs))
    return counts.selectExpr(f"stack({len(pairs)}, {entries}) as (flag_a, flag_b, accounts)")


def distinct_senders_approx(ledger: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Estimated distinct paying accounts per receiver.

    The sketch is merged map-side, so a receiver paid by millions never gathers its
    senders in one task, and it holds a few senders exactly, so it stays small for the
    many receivers that have few."""
    paid = ledger.filter((F.col("status") == "successful") & (F.col("category") == "Outflow")
                         & F.col("receiver_account").isNotNull())
    return paid.groupBy("receiver_account").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_registers)).cast("double").alias("approx_senders"))


def surge_percentile_approx(ctx: RuleContext, historical_days=90, percentile=0.99,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate per-account percentile of baseline daily outflow count and value
    (a mergeable quantile sketch instead of sorting every account's days)."""
    from ledgerwatch.operators.rules import DAY
    from ledgerwatch.functions.timecols import us
    day = us(DAY)
    lo = ctx.period.agg(F.min("us")).scalar()
    hi = ctx.period.agg(F.max("us")).scalar()
    n = F.greatest(F.floor((hi - lo) / day), F.lit(1))
    base = ctx.history.filter(F.col("is_out") & (F.col("us") >= hi - (n + historical_days) * day) & (F.col("us") < lo))
    days = base.groupBy("account_id", "txn_date").agg(F.count("*").alias("c"), F.sum("amount").alias("v"))
    return days.groupBy("account_id").agg(
        F.percentile_approx("c", percentile, accuracy).cast("double").alias("p99_count"),
        F.percentile_approx(F.col("v").cast("double"), percentile, accuracy).alias("p99_value"))


def linked_account_networks(dimension: DataFrame, ledger: DataFrame) -> DataFrame:
    """Connected components of accounts linked by a shared identity or by a successful
    transfer between them, at any number of hops.

    Identity groups are joined as stars onto their least account (no pairs inside a
    group); an account without links is a network of its own."""
    nodes = dimension.select("account_id").distinct()
    ident = dimension.filter(F.col("identity_id").isNotNull()).select("account_id", "identity_id")
    star = ident.groupBy("identity_id").agg(F.min("account_id").alias("hub"))
    id_edges = ident.join(star, "identity_id").select(F.col("account_id").alias("a"), F.col("hub").alias("b"))
    moved = ledger.filter((F.col("status") == "successful") & F.col("receiver_account").isNotNull()) \
        .select(F.col("account_id").alias("a"), F.col("receiver_account").alias("b")).distinct()
    moved = moved.join(nodes.select(F.col("account_id").alias("a")), "a", "left_semi") \
        .join(nodes.select(F.col("account_id").alias("b")), "b", "left_semi")
    linked = connected_components(id_edges.unionByName(moved))
    labels = nodes.join(linked.withColumnRenamed("node", "account_id"), "account_id", "left") \
        .select("account_id", F.coalesce("component", "account_id").alias("network_id"))
    sizes = labels.groupBy("network_id").agg(F.count("*").alias("network_size"))
    return labels.join(sizes, "network_id").select("account_id", "network_id", "network_size")
