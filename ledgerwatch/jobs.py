"""The job catalogue: every named query as a function of ``(spark, data_dir)``.

``data_dir`` holds the bank's exports side by side as ``postings.parquet``,
``loans.parquet``, ``signups.parquet``, ``profiles.parquet``, ``weights.parquet`` and
``house_accounts.parquet``.  Jobs that screen a period use ``REPORTING_WEEK`` unless
given another; jobs that write use the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.config import Period, ScreenConfig
from ledgerwatch.operators import cleaning
from ledgerwatch.operators.rules import ROW_FLAGS
from ledgerwatch.plans import analytics, anomaly, backfill, cases, learning, tracing
from ledgerwatch.plans import period as periodplans
from ledgerwatch.plans.screen import Screening, read_report, write_reports as _write_reports, screen as _screen
from ledgerwatch.session import shared_dir
from ledgerwatch.sources import tables
from ledgerwatch.sources.exports import load_inputs, read_export, scan_folder as read_folder

# The institution whose exports these jobs screen: its name as written in narrations
# and its registered organisation name.  Own accounts come from house_accounts.
INSTITUTION = ScreenConfig(own_bank="KESTREL MFB", own_organisation="KESTREL MICROFINANCE LTD")

# The reporting period the catalogue's period jobs screen, and the run date it belongs to.
REPORTING_WEEK = Period.of("2026-06-01 00:00:00", "2026-06-08 00:00:00")
RUN_DATE = date(2026, 6, 8)


def _inputs(spark, data_dir, names=None):
    return load_inputs(spark, data_dir, names)


def screening(spark: SparkSession, data_dir: str, period: Period = REPORTING_WEEK,
              config: ScreenConfig = INSTITUTION) -> Screening:
    return Screening(_inputs(spark, data_dir), config, period)


# ------------------------------------------------------------------ cleaning

def tag_loans(spark, data_dir):
    i = _inputs(spark, data_dir, ["postings", "loans"])
    return cleaning.tag_loans(i.postings, i.loans)


def account_dimension(spark, data_dir):
    i = _inputs(spark, data_dir, ["signups", "profiles"])
    return cleaning.account_dimension(i.signups, i.profiles)


def _postings(spark, data_dir):
    return _inputs(spark, data_dir, ["postings"]).postings


def drop_noise(spark, data_dir):
    return cleaning.drop_noise(_postings(spark, data_dir))


def classify_reversals(spark, data_dir):
    return cleaning.classify_reversals(_postings(spark, data_dir))


def drop_reversal_entries(spark, data_dir):
    return cleaning.drop_reversal_entries(_postings(spark, data_dir))


def match_adjustments(spark, data_dir):
    return cleaning.match_adjustments(_postings(spark, data_dir))


def system_reversals(spark, data_dir):
    return cleaning.system_reversals(_postings(spark, data_dir))


def match_reversal_ids(spark, data_dir):
    return cleaning.match_reversal_ids(_postings(spark, data_dir))


def reversal_tokens(spark, data_dir):
    return cleaning.reversal_tokens(_postings(spark, data_dir), INSTITUTION)


def resolve_status(spark, data_dir):
    return cleaning.resolve_status(_postings(spark, data_dir), INSTITUTION)


def categorize(spark, data_dir):
    i = _inputs(spark, data_dir, ["postings", "loans"])
    return cleaning.categorize(i.postings, i.loans)


def parse_narration(spark, data_dir):
    return cleaning.parse_narration(_postings(spark, data_dir))


def clean_ledger(spark, data_dir):
    i = _inputs(spark, data_dir, ["postings", "loans"])
    return cleaning.clean_ledger(i.postings, i.loans, INSTITUTION)


def enrich_ledger(spark, data_dir):
    return screening(spark, data_dir).enriched


def select_period(spark, data_dir):
    return screening(spark, data_dir).period_rows.select(*cleaning.ENRICHED_COLUMNS)


def classify_flows(spark, data_dir):
    return screening(spark, data_dir).period_rows.select(*periodplans.FLOW_COLUMNS)


# ------------------------------------------------------------------ rules

def _rule(key):
    def job(spark, data_dir):
        return screening(spark, data_dir).rule(key)
    job.__name__ = key
    job.__doc__ = f"Rows or accounts flagged by the {key.replace('_', ' ')} rule over the reporting week."
    return job


negative_balance = _rule("negative_balance")
tier1_balance = _rule("tier1_balance")
odd_hour = _rule("odd_hour")
single_txn_limit = _rule("single_txn_limit")
new_account_outflow = _rule("new_account_outflow")
third_party_repayment = _rule("third_party_repayment")
student_withdrawal = _rule("student_withdrawal")
round_figure = _rule("round_figure")
tier1_daily_limit = _rule("tier1_daily_limit")
new_account_inflow = _rule("new_account_inflow")
high_velocity = _rule("high_velocity")
structured_outflow = _rule("structured_outflow")
structured_transfers = _rule("structured_transfers")
large_inflow_burst = _rule("large_inflow_burst")
duplicate_outflow = _rule("duplicate_outflow")
early_repayment = _rule("early_repayment")
rapid_turnover = _rule("rapid_turnover")
rapid_cashout = _rule("rapid_cashout")
loan_after_deposit = _rule("loan_after_deposit")
linked_identity = _rule("linked_identity")
linked_transfers = _rule("linked_transfers")
shared_receiver = _rule("shared_receiver")
loan_funnel = _rule("loan_funnel")
dormant_reactivation = _rule("dormant_reactivation")
surge_multiplier = _rule("surge_multiplier")
surge_zscore = _rule("surge_zscore")
surge_percentile = _rule("surge_percentile")
surge_hybrid = _rule("surge_hybrid")


# ------------------------------------------------------------------ roll-up and scoring

def flag_transactions(spark, data_dir):
    return screening(spark, data_dir).flagged.select("txn_id", "account_id", *ROW_FLAGS)


def account_rollup(spark, data_dir):
    return screening(spark, data_dir).rollup


def account_flag_matrix(spark, data_dir):
    return screening(spark, data_dir).matrix


def flag_summary(spark, data_dir):
    return screening(spark, data_dir).summary


def summary_report(spark, data_dir):
    return screening(spark, data_dir).summary_report()


def transaction_risk(spark, data_dir):
    return screening(spark, data_dir).transaction_risk()


def account_risk(spark, data_dir):
    return screening(spark, data_dir).account_risk


def risk_distribution(spark, data_dir):
    return screening(spark, data_dir).risk_distribution()


def high_risk_drilldown(spark, data_dir):
    return screening(spark, data_dir).high_risk_drilldown(100)


def risk_trend(spark, data_dir):
    return screening(spark, data_dir).risk_trend()


# ------------------------------------------------------------------ runs that write

def screen(spark, data_dir):
    """The daily screen for the reporting week; returns the account report as written."""
    return _screen(_inputs(spark, data_dir), INSTITUTION, _table_dir(spark, "reports", data_dir), REPORTING_WEEK, RUN_DATE)


def write_reports(spark, data_dir):
    """Write the three reports for the reporting week and read the transaction report back."""
    run = screening(spark, data_dir)
    folder = _table_dir(spark, "reports", data_dir)
    _write_reports(run, folder, RUN_DATE)
    return read_report(spark, folder, "transactions", RUN_DATE)


# ------------------------------------------------------------------ audits and analyses

def reversal_audit(spark, data_dir):
    return analytics.reversal_audit(_postings(spark, data_dir), INSTITUTION)


def ledger_quality(spark, data_dir):
    i = _inputs(spark, data_dir, ["postings", "loans", "signups", "profiles"])
    ledger = cleaning.clean_ledger(i.postings, i.loans, INSTITUTION)
    dim = cleaning.account_dimension(i.signups, i.profiles)
    return analytics.ledger_quality(i.postings, i.loans, i.signups, i.profiles, ledger, dim)


def daily_account_flows(spark, data_dir):
    return analytics.daily_account_flows(clean_ledger(spark, data_dir))


def counterparty_edges(spark, data_dir):
    return analytics.counterparty_edges(screening(spark, data_dir).context)


def rule_cooccurrence(spark, data_dir):
    return analytics.rule_cooccurrence(screening(spark, data_dir).matrix)


def linked_account_networks(spark, data_dir):
    i = _inputs(spark, data_dir, ["postings", "loans", "signups", "profiles"])
    ledger = cleaning.clean_ledger(i.postings, i.loans, INSTITUTION)
    return analytics.linked_account_networks(cleaning.account_dimension(i.signups, i.profiles), ledger)


def distinct_senders_approx(spark, data_dir):
    return analytics.distinct_senders_approx(clean_ledger(spark, data_dir))


def surge_percentile_approx(spark, data_dir):
    return analytics.surge_percentile_approx(screening(spark, data_dir).context)


def _case_outcomes(spark, data_dir):
    """Investigated cases, each once, with ``outcome`` as ``confirmed``, ``cleared`` or null."""
    cases = read_export(spark, f"{data_dir}/case_outcomes.parquet", "case_outcomes")
    return cases.withColumn("outcome", F.lower(F.trim("outcome"))).dropDuplicates(["case_id"])


def trace_funds(spark, data_dir):
    """Where the money of accounts with a confirmed case went, over any number of transfers."""
    sources = _case_outcomes(spark, data_dir).filter("outcome = 'confirmed'").select("account_id")
    return tracing.trace_funds(clean_ledger(spark, data_dir), sources, account_dimension(spark, data_dir))


# ------------------------------------------------------------------ maintained tables and backfills

def _table_dir(spark, kind: str, data_dir: str) -> str:
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return shared_dir(spark, "ledgerwatch", kind, key)


def ingest_ledger(spark, data_dir):
    """Merge the postings and loan exports into the deduplicated ledger table."""
    i = _inputs(spark, data_dir, ["postings", "loans"])
    table = _table_dir(spark, "tables", data_dir)
    tables.merge_postings(spark, table, i.postings)
    tables.merge_loans(spark, table, i.loans)
    return tables.read_ledger(spark, table)


def upsert_accounts(spark, data_dir):
    """Upsert the account dimension built from the sign-up and profile exports."""
    table = _table_dir(spark, "tables", data_dir)
    tables.upsert_accounts(spark, table, account_dimension(spark, data_dir))
    return tables.read_accounts(spark, table)


BACKFILL_FIRST, BACKFILL_LAST = date(2026, 6, 1), date(2026, 6, 30)


def _runs(spark, data_dir):
    """The June runs with all flags; dates that are finished are not run again."""
    folder = _table_dir(spark, "daily-runs", data_dir)
    return folder, backfill.backfill(screening(spark, data_dir), folder, BACKFILL_FIRST, BACKFILL_LAST)


def backfill_screen(spark, data_dir):
    """Account scores for every run date of June 2026, each screening the week before it."""
    return _runs(spark, data_dir)[1].select("run_date", "account_id", "risk_score", "risk_level")


def case_queue(spark, data_dir):
    """The June runs as investigation cases, one for each stretch of days on which an account is in alert."""
    folder, runs = _runs(spark, data_dir)
    book = _table_dir(spark, "case-book", data_dir)
    cases.add_runs(spark, book, runs)
    return cases.case_queue(spark, book, backfill.alert_postings(spark, folder, BACKFILL_FIRST, BACKFILL_LAST), BACKFILL_LAST)


def risk_level_changes(spark, data_dir):
    """Accounts whose risk level changed from one June run to the next."""
    return cases.risk_level_changes(_runs(spark, data_dir)[1])


def rule_effectiveness(spark, data_dir):
    """How each rule's alerts in June held up under investigation."""
    weights = _inputs(spark, data_dir, ["weights"]).weights
    return cases.rule_effectiveness(_runs(spark, data_dir)[1], _case_outcomes(spark, data_dir), weights)


def learned_rule_weights(spark, data_dir):
    """The weight that each rule earned in the cases of June, beside the one set by hand."""
    found = learning.decided_cases(_runs(spark, data_dir)[1], _case_outcomes(spark, data_dir))
    return learning.learn_weights(found, _inputs(spark, data_dir, ["weights"]).weights)


def scan_folder(spark, folder):
    """Every postings file anywhere under ``folder`` as one table."""
    return read_folder(spark, folder, "postings")


def account_anomaly_model(spark, data_dir):
    """Peer-relative anomaly score of every account with successful postings."""
    i = _inputs(spark, data_dir, ["postings", "loans", "signups", "profiles"])
    ledger = cleaning.clean_ledger(i.postings, i.loans, INSTITUTION)
    return anomaly.account_anomaly(ledger, cleaning.account_dimension(i.signups, i.profiles))
