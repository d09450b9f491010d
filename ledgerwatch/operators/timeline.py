"""Many rules about an account's sequence of postings, evaluated together.

The rules describe what they look for; ``flagged`` puts the rows that concern any of them on one
timeline per account.  All their windows are then totals on it, which need one exchange and one sort, however
many rules there are.  Timelines are cut into hourly buckets, so that a busy account is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators import windows as W
from ledgerwatch.session import materialise

Named = Callable[[str], Column]


@dataclass(frozen=True)
class Burst:
    """The first window of ``reach`` in which an account's ``rows`` reach a limit; flags the rows in it.

    ``values`` are summed over each window, and ``hit`` decides from the sums and from ``size``, the number of
    rows.  A window ends at a row, in (time, id) order, or with ``forward`` begins at one.  With ``alike`` (not
    for forward windows) all rows of the window must agree in that column."""

    rows: Column
    reach: int
    values: dict[str, Column]
    hit: Callable[[Named], Column]
    forward: bool = False
    alike: str | None = None


@dataclass(frozen=True)
class Sequence:
    """Rows that follow a ``trigger`` within ``reach``; flags them, and the triggers that fire.

    ``fires`` decides from the sum and number of the followers' amounts.  Without it every
    trigger counts, and only followers are flagged."""

    trigger: Column
    follower: Column
    reach: int
    fires: Callable[[Column, Column], Column] | None = None


def _holds(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def concerned(rows: DataFrame, rules: dict[str, Burst | Sequence], width: int) -> DataFrame:
    """Those of ``rows`` that any of ``rules`` may flag or count, whatever part of the time is looked at.

    Most rows could follow something but don't; without them timelines are short."""
    bursts = [_holds(rule.rows) for rule in rules.values() if isinstance(rule, Burst)]
    sequences = {f"_{key}_seen": rule for key, rule in rules.items() if isinstance(rule, Sequence)}
    triggers = [_holds(rule.trigger) for rule in sequences.values()]
    followers = [_holds(rule.follower) for rule in sequences.values()]
    rows = rows.filter(reduce(Column.__or__, bursts + triggers + followers))
    if not sequences:
        return rows
    seen = {name: F.when(_holds(rule.trigger), F.col("us")) for name, rule in sequences.items()}
    follow = [_holds(rule.follower) & _holds(F.col(name) >= F.col("us") - rule.reach) for name, rule in sequences.items()]
    return W.extremes(rows, ["account_id"], seen, width).filter(reduce(Column.__or__, bursts + triggers + follow)).drop(*seen)


def flagged(rows: DataFrame, rules: dict[str, Burst | Sequence], width: int, keep: tuple[str, ...] = (),
            by: tuple[str, ...] = ()) -> DataFrame:
    """``(txn_id, account_id, rule)`` of the rows that each of ``rules`` flags, with the columns ``keep``.

    ``rows`` has ``txn_id``, ``account_id``, ``us`` and ``amount``; buckets are ``width`` long.  Rows that differ in
    the columns ``by`` are on different timelines."""
    keys = [*by, "account_id"]
    marks, frames = {}, []
    for key, rule in rules.items():
        if isinstance(rule, Burst):
            marks[f"{key}_row"] = _holds(rule.rows)
            values = {f"{key}_{name}": value for name, value in (rule.values | {"size": F.lit(1)}).items()}
            marks |= values
            reach = (0, rule.reach) if rule.forward else (-rule.reach, 0)
            frames.append(W.Frame(F.col(f"{key}_row"), *reach, {name: F.col(name) for name in values},
                                  in_order=not rule.forward))
        else:
            marks |= {f"{key}_trigger": _holds(rule.trigger), f"{key}_follower": _holds(rule.follower)}
            if rule.fires:
                frames.append(W.Frame(F.col(f"{key}_follower"), 1, rule.reach,
                                      {f"{key}_sum": F.col("amount"), f"{key}_count": F.lit(1)}))
    marked = [F.col(name) for name in marks if name.endswith(("_row", "_trigger", "_follower"))]
    alike = {rule.alike for rule in rules.values() if isinstance(rule, Burst) and rule.alike}
    line = rows.select(*keys, "txn_id", "us", "amount", *sorted({*keep, *alike}),
                       *[value.alias(name) for name, value in marks.items()]).filter(reduce(Column.__or__, marked))
    line = materialise(W.frame_totals(line, keys, frames, width) if frames else line)

    last, firsts, tests = {}, [], {}
    t, here = F.col("us"), F.struct("us", "txn_id")
    for key, rule in rules.items():
        if isinstance(rule, Sequence):
            fires = F.col(f"{key}_trigger")
            if rule.fires:
                fires = fires & _holds(rule.fires(F.col(f"{key}_sum"), F.col(f"{key}_count")))
            last[f"{key}_last"] = F.when(fires, t)
            followed = F.col(f"{key}_follower") & _holds(F.col(f"{key}_last") >= t - rule.reach)
            tests[key] = (fires | followed) if rule.fires else followed
        else:
            first = F.col(f"{key}_first")
            inside = t.between(first["us"], first["us"] + rule.reach) if rule.forward else \
                (t >= first["us"] - rule.reach) & (here <= first)
            tests[key] = F.col(f"{key}_row") & _holds(inside)
            hits = line.filter(f"{key}_row").withColumn("_hit", rule.hit(lambda name, key=key: F.col(f"{key}_{name}")))
            if rule.alike:
                same = W.Frame(F.lit(True), -rule.reach, 0, {"_same": F.lit(1)}, in_order=True)
                hits = W.frame_totals(hits.select(*keys, "txn_id", "us", rule.alike, "_hit", f"{key}_size"),
                                      [*keys, rule.alike], [same], width).filter(F.col("_same") == F.col(f"{key}_size"))
            firsts.append(hits.filter("_hit").select(*keys, F.lit(key).alias("rule"), here.alias("at")))
    if last:
        line = W.extremes(line, keys, last, width)
    if firsts:
        first = reduce(DataFrame.unionByName, firsts).groupBy(*keys).agg(*[
            F.min(F.when(F.col("rule") == key, F.col("at"))).alias(f"{key}_first")
            for key, rule in rules.items() if isinstance(rule, Burst)])
        line = line.join(first, keys, "left")
    found = F.filter(F.array(*[F.when(test, F.lit(key)) for key, test in tests.items()]), lambda key: key.isNotNull())
    return line.select(*by, "txn_id", "account_id", *keep, F.explode(found).alias("rule"))
