"""The peer-relative anomaly score singles out an account unlike its peers."""

from datetime import datetime, timedelta

from ledgerwatch.plans.anomaly import account_anomaly
from tests.rows import DIM_SCHEMA, frame, row


def test_outlier_scores_highest(spark):
    # Made-up accounts: ten alike, one moving far more money at night.
    rows, n = [], 0
    for a in range(10):
        for d in range(5):
            n += 1
            rows.append(row(n, datetime(2026, 6, 1 + d, 12), 1000 + a, account=f"N{a}"))
    for d in range(5):
        for k in range(20):
            n += 1
            rows.append(row(n, datetime(2026, 6, 1 + d, 2) + timedelta(minutes=k), 900_000, account="X"))
    ledger = frame(spark, rows)
    dims = spark.createDataFrame([(f"N{a}", None, 2, "Retail", None) for a in range(10)]
                                 + [("X", None, 2, "Retail", None)], DIM_SCHEMA)
    out = {r["account_id"]: r for r in account_anomaly(ledger, dims).collect()}
    assert len(out) == 11
    assert max(out, key=lambda k: out[k]["anomaly_score"]) == "X"
    assert all(r["anomaly_score"] >= 0 for r in out.values())
