"""Reversal resolution on a stream gives the batch answer in whatever order postings arrive.

The postings are made up for the tests."""

import uuid
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerwatch import schemas
from ledgerwatch.plans.period import decisive_postings
from ledgerwatch.session import shared_dir

MORNING, NOON = datetime(2026, 3, 2, 9), datetime(2026, 3, 2, 12)


def _posting(txn_id, at, amount, notes, txn_type="Transfer"):
    values = dict(txn_id=txn_id, account_id="A", booked_at=at, signed_amount=Decimal(amount), notes=notes,
                  txn_type=txn_type)
    return tuple(values.get(name) for name in schemas.POSTINGS.fieldNames())


POSTINGS = {
    "voided": _posting(1, MORNING, "-50.00", "to a friend"),
    "reversal": _posting(2, NOON, "70.00", "RVSL_ETRN_1"),
    # Has the reversal's key, so that reversal no longer counts.
    "adjustment": _posting(3, NOON, "-70.00", "correction", "Transfer Adjustment"),
    "named": _posting(4, MORNING, "-20.00", "to a shop"),
    "other reversal": _posting(5, NOON, "20.00", "RVSL_ETRN_4"),
}


def test_only_deciding_postings_are_screened(spark):
    """Old originals shrink to one per account, at its latest time; old reversal entries and recent postings stay."""
    old = datetime(2025, 1, 2, 9)
    rows = [_posting(1, old, "-5.00", "to a shop"), _posting(2, old + timedelta(days=3), "-6.00", "to a friend"),
            _posting(3, old + timedelta(days=5), "5.00", "RVSL_ETRN_1"), _posting(4, MORNING, "-7.00", "to a shop")]
    kept = decisive_postings(spark.createDataFrame(rows, schemas.POSTINGS), MORNING)
    assert kept.columns == schemas.POSTINGS.fieldNames()
    assert sorted((r["txn_id"], r["booked_at"], r["notes"]) for r in kept.collect()) == [
        (2, old + timedelta(days=3), None), (3, old + timedelta(days=5), "RVSL_ETRN_1"), (4, MORNING, "to a shop")]
