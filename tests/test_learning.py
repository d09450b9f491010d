"""Learned rule weights.  All cases are made up for the test."""

import math
import random

import pytest

from ledgerwatch.operators.rules import ALL_FLAGS
from ledgerwatch.plans import learning

SCHEMA = "account_id string, confirmed double, " + ", ".join(f"{f} int" for f in ALL_FLAGS)
TELLING = {ALL_FLAGS[2]: 2.5, ALL_FLAGS[9]: 1.5}  # the other flags say nothing, and one speaks against a case
MISLEADING = ALL_FLAGS[5]


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame([(f, float(1 + i % 5), "") for i, f in enumerate(ALL_FLAGS[:-1])] + [("no_such_rule", 50.0, "")],
                                 "flag_name string, weight double, description string")


def made_up_cases(spark, n, seed):
    rnd, rows = random.Random(seed), []
    for i in range(n):
        flags = {f: int(rnd.random() < 0.3) for f in ALL_FLAGS}
        odds = sum(w * flags[f] for f, w in TELLING.items()) - 1.5 - 1.5 * flags[MISLEADING]
        rows.append((f"A{i}", float(rnd.random() < 1 / (1 + math.exp(-odds))), *flags.values()))
    return spark.createDataFrame(rows, SCHEMA)


def test_learned_weights_rank_new_cases_better(spark, weights):
    known = made_up_cases(spark, 1500, 1)
    learned = learning.learn_weights(known, weights)
    found = {r["flag_name"]: r["weight"] for r in learned.collect()}
    assert list(found) == list(ALL_FLAGS) and min(found.values()) >= 0
    assert sorted(found, key=found.get)[-2:] == sorted(TELLING, key=TELLING.get)
    assert math.isclose(sum(found.values()), sum(1 + i % 5 for i in range(24)))
    unmixed = learning.learn_weights(known, weights, prior_cases=0)
    assert unmixed.filter(unmixed["flag_name"] == MISLEADING).first()["weight"] == 0
    new = made_up_cases(spark, 1500, 2)
    assert learning.ranking_quality(new, learned) > learning.ranking_quality(new, weights) + 0.05


def test_weights_stay_while_nothing_can_be_learned(spark, weights):
    cases = made_up_cases(spark, 50, 3)
    for some in (cases.limit(0), cases.filter("confirmed = 1")):
        assert all(r["weight"] == (r["set_by_hand"] or 0) for r in learning.learn_weights(some, weights).collect())


def test_cases_take_the_flags_of_their_run(spark):
    flags = ", ".join(f"{int(i == 3)} as {f}" for i, f in enumerate(ALL_FLAGS))
    runs = spark.sql(f"select date'2026-06-02' as run_date, 'A' as account_id, {flags}")
    outcomes = spark.sql("""select * from values ('A', date'2026-06-02', 'confirmed'), ('A', date'2026-06-02', 'cleared'),
        ('A', date'2026-06-02', null), ('A', date'2026-06-03', 'cleared'), ('B', date'2026-06-02', 'cleared')
        as t(account_id, run_date, outcome)""")
    found = learning.decided_cases(runs, outcomes).select("account_id", "confirmed", ALL_FLAGS[2], ALL_FLAGS[3])
    assert sorted(map(tuple, found.collect())) == [("A", 0.0, 0, 1), ("A", 1.0, 0, 1)]
