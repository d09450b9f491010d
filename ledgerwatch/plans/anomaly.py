"""Peer-relative anomaly score for accounts, beyond the fixed rules.

Each account's flows over the successful cleaned ledger are summarised into a few
features (log-scaled totals, counts, activity and night-time share).  Peers are the
accounts with the same tier and business line.  Each feature becomes a z-score within
the peer group (a deviation of 0 counts as 1), and the score is the root-mean-square z.
The largest deviation is reported as the reason.  Only ``groupBy`` aggregates and a
join to the per-peer statistics (one row per peer group) are involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("log_in_value", "log_out_value", "log_in_count", "log_out_count", "log_active_days",
            "log_max_daily_out", "night_out_share")


def account_features(ledger: DataFrame) -> DataFrame:
    ok = ledger.filter(F.col("status") == "successful")
    credit, debit = F.col("ledger_type") == "credit", F.col("ledger_type") == "debit"
    daily = ok.groupBy("account_id", "txn_date").agg(
        F.sum(F.when(debit, F.col("amount")).otherwise(F.lit(0))).alias("day_out"))
    per_day = daily.groupBy("account_id").agg(F.count("*").alias("active_days"), F.max("day_out").alias("max_out"))
    totals = ok.groupBy("account_id").agg(
        F.sum(F.when(credit, F.col("amount")).otherwise(F.lit(0))).alias("in_value"),
        F.sum(F.when(debit, F.col("amount")).otherwise(F.lit(0))).alias("out_value"),
        F.count_if(credit).alias("in_count"), F.count_if(debit).alias("out_count"),
        F.count_if(debit & (F.col("txn_hour") < 5)).alias("night_out"))
    f = totals.join(per_day, "account_id")
    def log(c):
        return F.log1p(F.col(c).cast("double"))
    return f.select(
        "account_id", log("in_value").alias("log_in_value"), log("out_value").alias("log_out_value"),
        log("in_count").alias("log_in_count"), log("out_count").alias("log_out_count"),
        log("active_days").alias("log_active_days"), log("max_out").alias("log_max_daily_out"),
        F.when(F.col("out_count") > 0, F.col("night_out") / F.col("out_count")).otherwise(F.lit(0.0))
        .alias("night_out_share"))


def account_anomaly(ledger: DataFrame, dimension: DataFrame) -> DataFrame:
    """``account_id, peer_group, anomaly_score, top_feature, top_z`` for every account
    with at least one successful posting."""
    feats = account_features(ledger)
    peer = F.concat_ws("/", F.coalesce(F.col("tier").cast("string"), F.lit("unknown")),
                       F.coalesce(F.lower(F.trim("business_line")), F.lit("unknown")))
    feats = feats.join(dimension.select("account_id", peer.alias("peer_group")), "account_id", "left") \
        .withColumn("peer_group", F.coalesce("peer_group", F.lit("unknown/unknown")))
    stats = feats.groupBy("peer_group").agg(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_samp(c).alias(f"s_{c}") for c in FEATURES])
    scored = feats.join(stats, "peer_group")
    z = {}
    for c in FEATURES:
        sd = F.coalesce(F.col(f"s_{c}"), F.lit(0.0))
        z[c] = (F.col(c) - F.col(f"m_{c}")) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    scored = scored.select("account_id", "peer_group", *[z[c].alias(f"z_{c}") for c in FEATURES])
    squares = sum((F.col(f"z_{c}") * F.col(f"z_{c}") for c in FEATURES[1:]), F.col(f"z_{FEATURES[0]}") ** 2)
    top = F.greatest(*[F.struct(F.abs(F.col(f"z_{c}")).alias("a"), F.lit(c).alias("f"), F.col(f"z_{c}").alias("z"))
                       for c in FEATURES])
    return scored.select("account_id", "peer_group",
                         F.sqrt(squares / len(FEATURES)).alias("anomaly_score"),
                         top.getField("f").alias("top_feature"), top.getField("z").alias("top_z"))
