"""Building blocks for time-window rules that stay balanced on busy keys.

A rule that looks ``before`` back and ``after`` ahead of each row needs, for the rows
of one key, only the rows within that reach.  Rows are therefore partitioned by
``(key, bucket)``, where a bucket is a fixed slice of booking time, and each row is
copied into the neighbouring bucket whose own rows' frames reach it.  A merchant
account that holds a large share of all postings is split across as many tasks as
its time span has buckets, while the frames of every row in its own bucket stay
exact.

Counts and sums over a time frame are differences of two frames that start at the
partition's first row (``unboundedPreceding``); Spark evaluates those incrementally,
in one pass, instead of re-aggregating a sliding frame for every row.

Where a window spans days, buckets as long as the window would leave a busy account in a few
tasks.  ``frame_totals`` keeps its buckets short whatever the window: rows enter and leave
the running total, and each bucket starts from what the earlier ones carry over.
``extremes`` does the same for values that have no sum.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.config import ScreenConfig
from ledgerwatch.functions.timecols import us

BUCKET = "_bucket"
OWN = "_own"


def bucket_width(config: ScreenConfig, before: int, after: int) -> int:
    reach = before + after
    return max(us(config.min_bucket), config.bucket_factor * reach, 1)


def with_buckets(df: DataFrame, width: int, before: int = 0, after: int = 0,
                 time_col: str = "us") -> DataFrame:
    """Each row in its own bucket (``_own`` true) plus, as context (``_own`` false), in
    the next bucket when within ``before`` of its start and in the previous bucket when
    within ``after`` of its end.  Needs ``before`` and ``after`` not above ``width``."""
    assert before <= width and after <= width
    t = F.col(time_col)
    b = F.floor(t / F.lit(width)).cast("long")
    copies = F.array(
        F.struct(b.alias("b"), F.lit(True).alias("own")),
        F.when(t >= (b + 1) * width - before, F.struct((b + 1).alias("b"), F.lit(False).alias("own"))),
        F.when(t < b * width + after, F.struct((b - 1).alias("b"), F.lit(False).alias("own"))),
    )
    out = df.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
    return out.withColumn(BUCKET, F.col("_copy.b")).withColumn(OWN, F.col("_copy.own")).drop("_copy")


def by_time(keys, order=("us",)) -> Window:
    return Window.partitionBy(*keys, BUCKET).orderBy(*order)


def running(keys, order=("us", "txn_id")) -> Window:
    """Rows from the partition start up to the current row, in (time, id) order."""
    return by_time(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def upto(keys, offset: int) -> Window:
    """Rows with time at most current time + ``offset`` (offset may be negative)."""
    return by_time(keys).rangeBetween(Window.unboundedPreceding, offset)


def trailing_total(value: Column, keys, reach: int) -> Column:
    """Sum of ``value`` over rows ordered at or before the current row in (time, id)
    order with time at least current time - ``reach``."""
    older = F.sum(value).over(upto(keys, -(reach + 1)))
    return F.sum(value).over(running(keys)) - F.coalesce(older, F.lit(0))


def forward_total(value: Column, keys, reach: int) -> Column:
    """Sum of ``value`` over rows with time in [t, t + reach] (ties included)."""
    before = F.sum(value).over(upto(keys, -1))
    return F.sum(value).over(upto(keys, reach)) - F.coalesce(before, F.lit(0))


@dataclass(frozen=True)
class Frame:
    """Sums of ``values`` over the rows for which ``rows`` holds and whose time lies in [us + first, us + last].

    With ``in_order`` (and ``last`` 0), of the rows at the current time only those up to the
    current ``txn_id`` count."""

    rows: Column
    first: int
    last: int
    values: dict[str, Column]
    in_order: bool = False


def frame_totals(rows: DataFrame, keys, frames: list[Frame], width: int) -> DataFrame:
    """``rows`` with a column per value of ``frames``: its sum over the frame's rows of the same ``keys``.

    A row adds its values to the running totals at the first time whose frame holds it, and
    takes them away after the last.  Only one total per value, key and bucket crosses buckets, and
    all frames share one exchange and one sort."""
    t = F.col("us")
    event = lambda at, own, frame, sign: F.struct(at.alias("at"), F.lit(own).alias("own"), F.lit(frame).alias("frame"),
                                                  F.lit(sign).alias("sign"))
    events, moved = [event(t, True, -1, 0)], {}
    at, own = F.col("_event.at"), F.col("_event.own")
    for i, frame in enumerate(frames):
        counts = F.col(f"_counts_{i}")
        rows = rows.withColumn(f"_counts_{i}", F.coalesce(frame.rows, F.lit(False)))
        events.append(F.when(counts, event(t - frame.first + 1, False, i, -1)))
        if not frame.in_order:
            events.append(F.when(counts, event(t - frame.last, False, i, 1)))
        for name, value in frame.values.items():
            moves = F.when(F.col("_event.frame") == i, F.col(f"_value_{name}") * F.col("_event.sign"))
            if frame.in_order:
                moves = moves.when(own & counts, F.col(f"_value_{name}"))
            rows, moved[name] = rows.withColumn(f"_value_{name}", value), F.coalesce(moves, F.lit(0))
    spare = [c for c in rows.columns if c.startswith(("_counts_", "_value_"))]
    moves = rows.withColumn("_event", F.explode(F.filter(F.array(*events), lambda e: e.isNotNull()))) \
        .withColumns({"_key": F.struct(*keys), BUCKET: F.floor(at / F.lit(width)).cast("long"), **moved}).drop(*spare)
    earlier = Window.partitionBy("_key").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = moves.groupBy("_key", BUCKET).agg(*[F.sum(name).alias(name) for name in moved]).select(
        "_key", BUCKET, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_carried_{name}") for name in moved])
    so_far = Window.partitionBy("_key", BUCKET).orderBy(at, own, "txn_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moves.join(carried, ["_key", BUCKET]) \
        .withColumns({name: F.sum(name).over(so_far) + F.col(f"_carried_{name}") for name in moved}) \
        .filter(own).drop("_key", "_event", *[f"_carried_{name}" for name in moved])


def extremes(rows: DataFrame, keys, values: dict[str, Column], width: int, later: bool = False,
             in_order: bool = False) -> DataFrame:
    """``rows`` with a column per entry of ``values``: its largest value over all earlier rows of the same
    ``keys``, or with ``later`` its smallest over all later ones.

    Rows at the current time don't count; with ``in_order`` they do, by ``txn_id``.  Extremes can't be
    taken away again as sums can, so each bucket's own extreme is handed on to the buckets after it."""
    pick, better = (F.min, F.least) if later else (F.max, F.greatest)
    turn = (lambda c: F.col(c).desc()) if later else F.col
    rows = rows.withColumns({BUCKET: F.floor(F.col("us") / F.lit(width)).cast("long"), **values})
    before = Window.partitionBy(*keys).orderBy(turn(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, BUCKET).agg(*[pick(name).alias(name) for name in values]).select(
        *keys, BUCKET, *[pick(name).over(before).alias(f"_carried_{name}") for name in values])
    within = Window.partitionBy(*keys, BUCKET)
    within = within.orderBy(turn("us"), turn("txn_id")).rowsBetween(Window.unboundedPreceding, -1) if in_order else \
        within.orderBy(turn("us")).rangeBetween(Window.unboundedPreceding, -1)
    return rows.join(carried, [*keys, BUCKET]) \
        .withColumns({name: better(pick(name).over(within), F.col(f"_carried_{name}")) for name in values}) \
        .drop(BUCKET, *[f"_carried_{name}" for name in values])
