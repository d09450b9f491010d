"""Hand-built period rows for rule tests.

Every row, account and counterparty here is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from ledgerwatch.config import ScreenConfig
from ledgerwatch.operators.rules import RuleContext
from ledgerwatch.plans.period import with_flows

CONFIG = ScreenConfig(own_bank="HOME MFB", own_organisation="HOME MICROFINANCE LTD")
OWN_ACCOUNTS = ("9999999999",)

T0 = datetime(2026, 6, 2, 10, 0, 0)

LEDGER_SCHEMA = (
    "txn_id bigint, account_id string, booked_at timestamp_ntz, balance decimal(20,2), notes string, "
    "channel string, product string, status string, category string, ledger_type string, "
    "amount decimal(20,2), txn_date date, txn_hour int, receiver_account string, receiver_name string, "
    "receiver_bank string, sender_account string, sender_name string, sender_bank string, "
    "narration_time string, opened_at timestamp_ntz, tier int, business_line string, identity_id string")

DIM_SCHEMA = "account_id string, opened_at timestamp_ntz, tier int, business_line string, identity_id string"

_DEBITS = {"Outflow", "Loan Repayment", "Airtime"}


def row(txn_id, at=T0, amount=1000, category="Outflow", account="A", status="successful", **kw):
    at = at if isinstance(at, datetime) else T0 + at
    r = dict(txn_id=txn_id, account_id=account, booked_at=at, balance=Decimal("100.00"), notes=None,
             channel="Mobile App", product="Everyday Wallet", status=status, category=category,
             ledger_type="debit" if category in _DEBITS else "credit", amount=Decimal(str(amount)),
             txn_date=at.date(), txn_hour=at.hour, receiver_account=None, receiver_name=None,
             receiver_bank=None, sender_account=None, sender_name=None, sender_bank=None,
             narration_time=None, opened_at=datetime(2020, 1, 1), tier=2, business_line="Retail",
             identity_id=None)
    for k, v in kw.items():
        r[k] = Decimal(str(v)) if k == "balance" and v is not None else v
    return r


def frame(spark, rows):
    names = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]
    return with_flows(spark.createDataFrame([tuple(r[n] for n in names) for r in rows], LEDGER_SCHEMA), CONFIG)


def context(spark, rows, history=None, dims=None, config=CONFIG, own=OWN_ACCOUNTS):
    period = frame(spark, rows)
    hist = frame(spark, history if history is not None else rows)
    if dims is None:
        seen = {}
        for r in rows:
            seen.setdefault(r["account_id"], (r["account_id"], r["opened_at"], r["tier"], r["business_line"],
                                              r["identity_id"]))
        dims = list(seen.values())
    return RuleContext(period, hist, spark.createDataFrame(dims, DIM_SCHEMA), config,
                       spark.createDataFrame([(a,) for a in own], "account_no string"))


def ids(df):
    return sorted(r["txn_id"] for r in df.collect())


def accounts(df):
    return sorted(r["account_id"] for r in df.collect())


MIN = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
