"""Money trails against brute force on random transfers with cycles and equal times.  All accounts are made up."""

import random

import pytest

from ledgerwatch.plans import tracing
from ledgerwatch.plans.tracing_sql import TRACED_FUNDS_SQL
from tests.compare import assert_same, data_dir, duck
from tests.rows import MIN, T0, frame, row


def brute(rows, sources):
    moves = [r for r in rows if r["status"] == "successful" and r["category"] == "Outflow"
             and r["receiver_account"] not in (None, "", r["account_id"])]
    trails = {(i, 1) for i, m in enumerate(moves) if m["account_id"] in sources}
    new = trails
    while new:
        new = {(j, hops + 1) for i, hops in new for j, m in enumerate(moves)
               if m["account_id"] == moves[i]["receiver_account"] and m["booked_at"] > moves[i]["booked_at"]} - trails
        trails |= new
    found = {}
    for i, hops in trails:
        at, least, ends = found.setdefault(moves[i]["receiver_account"], (moves[i]["booked_at"], hops, set()))
        found[moves[i]["receiver_account"]] = min(at, moves[i]["booked_at"]), min(least, hops), ends | {i}
    return sorted((a, at, hops, sum(moves[i]["amount"] for i in ends), a in "ABCDEF")
                  for a, (at, hops, ends) in found.items() if a not in sources)


@pytest.mark.parametrize("seed", range(5))
def test_trails_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    names = "ABCDEFGHIJKL"
    rows = [row(i, rnd.randrange(12) * MIN, rnd.randrange(1, 99), account=rnd.choice(names), receiver_account=rnd.choice([*names, None, ""]),
                status=rnd.choice(["successful"] * 5 + ["reversed"]), category=rnd.choice(["Outflow"] * 5 + ["Airtime"]))
            for i in range(30)]
    sources = spark.createDataFrame([("A",), ("B",), ("A",), ("nobody",)], "account_id string")
    dimension = spark.createDataFrame([(a,) for a in "ABCDEF"], "account_id string")
    found = tracing.trace_funds(frame(spark, rows), sources, dimension)
    assert sorted(map(tuple, found.collect())) == brute(rows, {"A", "B"})
    assert tracing.trace_funds(frame(spark, rows), sources.limit(0), dimension).count() == 0


def test_job_matches_reference_sql(spark):
    from ledgerwatch import jobs
    folder = data_dir("sf0.001")
    con = duck(folder)
    con.execute(f"CREATE VIEW case_outcomes AS SELECT * FROM read_parquet('{folder}/case_outcomes.parquet')")
    assert assert_same(jobs.trace_funds(spark, folder), con, TRACED_FUNDS_SQL) > 0
