"""Cases out of daily runs, whatever the order in which the runs are entered.  All runs are made up for the test."""

import random
import uuid
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerwatch.operators.rules import ALL_FLAGS
from ledgerwatch.plans import cases
from ledgerwatch.session import shared_dir

FIRST = date(2026, 6, 1)
SCHEMA = "run_date date, account_id string, risk_score double, risk_level string, " + ", ".join(f"{f} int" for f in ALL_FLAGS)


def random_runs(seed, days=9):
    rnd = random.Random(seed)
    return [(FIRST + timedelta(days=d), a, float(rnd.randrange(50)), rnd.choice(["High", "Critical", "High", "Low"]),
             *(int(rnd.random() < 0.1) for _ in ALL_FLAGS)) for d in range(days) for a in "ABCD" if rnd.random() < 0.9]


def brute_cases(runs, postings, latest):
    alerts = {(r[1], r[0]): r for r in runs if r[3] != "Low"}
    found = []
    for account, day in sorted(alerts):
        if (account, day - timedelta(days=1)) in alerts:
            continue
        stretch = [day]
        while (account, stretch[-1] + timedelta(days=1)) in alerts:
            stretch.append(stretch[-1] + timedelta(days=1))
        rows = [alerts[account, d] for d in stretch]
        names = [f for i, f in enumerate(ALL_FLAGS) if any(r[4 + i] for r in rows)]
        hit = {p[2]: p[3] for p in postings if p[1] == account and p[0] in stretch}
        found.append((account, day, stretch[-1], stretch[-1] == latest, max(r[2] for r in rows), ", ".join(names), len(hit),
                      sum(hit.values(), Decimal(0))))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_cases_do_not_depend_on_how_runs_are_entered(spark, seed):
    runs, rnd = random_runs(seed), random.Random(seed)
    postings = [(FIRST + timedelta(days=rnd.randrange(9)), rnd.choice("ABCD"), t := rnd.randrange(20), Decimal(t)) for _ in range(60)]
    rows = spark.createDataFrame(postings, "run_date date, account_id string, txn_id long, amount decimal(20,2)")
    latest = FIRST + timedelta(days=8)
    dates = [[d] for d in range(9)]
    rnd.shuffle(dates)
    for steps in ([range(9)], [[0, 3, 4], [1, 8], *dates[:3], [2, 5, 6, 7], [3]]):
        book = shared_dir(spark, "tests", f"cases-{uuid.uuid4().hex}")
        for step in steps:
            some = [r for r in runs if (r[0] - FIRST).days in step]
            cases.add_runs(spark, book, spark.createDataFrame(some, SCHEMA))
        found = cases.case_queue(spark, book, rows, latest).collect()
        assert sorted(map(tuple, found)) == brute_cases(runs, postings, latest)


def test_changes_and_effectiveness(spark):
    runs = random_runs(3)
    frame = spark.createDataFrame(runs, SCHEMA)
    level = {(r[1], r[0]): r for r in runs}
    want = [(d, a, b[3], r[3], b[2], r[2]) for (a, d), r in level.items()
            if (b := level.get((a, d - timedelta(days=1)))) and b[3] != r[3]]
    assert sorted(map(tuple, cases.risk_level_changes(frame).collect())) == sorted(want)
    rnd = random.Random(4)
    outcomes = [(rnd.choice("ABCDE"), FIRST + timedelta(days=rnd.randrange(9)), rnd.choice(["confirmed", "cleared", None]))
                for _ in range(60)]
    found = cases.rule_effectiveness(frame, spark.createDataFrame(outcomes, "account_id string, run_date date, outcome string"),
                                     spark.createDataFrame([(ALL_FLAGS[0], 0.5)], "flag_name string, weight double")).collect()
    want = []
    for i, flag in enumerate(ALL_FLAGS):
        hit = [(o, sum(level[a, d][4:])) for a, d, o in outcomes if o and (a, d) in level and level[a, d][4 + i]]
        yes, no = sum(o == "confirmed" for o, _ in hit), sum(o == "cleared" for o, _ in hit)
        want.append((flag, None if i else 0.5, sum(r[4 + i] for r in runs), yes, no, yes / (yes + no) if hit else None,
                     sum(o == "confirmed" and n == 1 for o, n in hit)))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
