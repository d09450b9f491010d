"""Follow money from account to account, along transfers in the order of their time.

Money that reached an account can leave it only by later transfers, so it is enough to know when
each account was first reached.  The search goes one transfer further per round.  A transfer is passed
on once at most: when its account is reached earlier than before, only transfers between the two times
are new.  Each round shuffles no more than the accounts it reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.timecols import micros
from ledgerwatch.schemas import TOTAL
from ledgerwatch.session import materialise

_ALWAYS, _NEVER = -(1 << 62), 1 << 62


def transfers(ledger: DataFrame) -> DataFrame:
    """Successful outflows of the cleaned ledger to another, named account."""
    receiver = F.col("receiver_account")
    return ledger.filter((F.col("status") == "successful") & (F.col("category") == "Outflow")
                         & (receiver != "") & (receiver != F.col("account_id"))) \
        .select("account_id", "receiver_account", "booked_at", micros("booked_at").alias("us"), "amount")


def first_reached(moves: DataFrame, sources: DataFrame) -> DataFrame:
    """``(account_id, at, hops)`` of every account that money from ``sources`` (``account_id``) reaches: the
    earliest time (as ``us``; before all times for sources) and the fewest transfers."""
    reached = materialise(sources.select("account_id").distinct().select(
        "account_id", F.lit(_ALWAYS).alias("at"), F.lit(0).alias("hops")))
    front, hops = reached.select("account_id", "at", F.lit(_NEVER).alias("until")), 0
    while not front.isEmpty():
        hops += 1
        # What left an account after its former first time has been passed on already.
        arrivals = moves.join(front, "account_id").filter((F.col("us") > F.col("at")) & (F.col("us") <= F.col("until"))) \
            .groupBy(F.col("receiver_account").alias("account_id")).agg(F.min("us").alias("new"))
        earlier = F.col("new") < F.coalesce("at", F.lit(_NEVER))
        reached = materialise(reached.join(arrivals, "account_id", "full").select(
            "account_id", F.when(earlier, F.col("new")).otherwise(F.col("at")).alias("at"),
            F.coalesce("hops", F.lit(hops)).alias("hops"),
            F.when(earlier, F.coalesce("at", F.lit(_NEVER))).alias("until")))
        front = reached.filter("until is not null").select("account_id", "at", "until")
        reached = reached.select("account_id", "at", "hops")
    return reached


def trace_funds(ledger: DataFrame, sources: DataFrame, dimension: DataFrame) -> DataFrame:
    """Where the money of ``sources`` (``account_id``) went, over any number of transfers in rising time.

    One row per account reached that is no source itself: when money first reached it, over how many
    transfers at least, the total of all transfers that may have carried it there, and whether it
    is one of the bank's accounts."""
    moves = materialise(transfers(ledger))
    reached = first_reached(moves, sources)
    carried = moves.join(reached, "account_id").filter(F.col("us") > F.col("at")).groupBy("receiver_account").agg(
        F.min("booked_at").alias("reached_at"), F.sum("amount").cast(TOTAL).alias("suspect_value"))
    ends = reached.filter("hops > 0").select(F.col("account_id").alias("receiver_account"), F.col("hops").cast("int").alias("hops"))
    known = dimension.select(F.col("account_id").alias("receiver_account")).distinct().withColumn("_known", F.lit(True))
    return carried.join(ends, "receiver_account").join(known, "receiver_account", "left").select(
        "receiver_account", "reached_at", "hops", "suspect_value", F.coalesce("_known", F.lit(False)).alias("internal"))
