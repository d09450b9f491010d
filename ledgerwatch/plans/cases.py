"""Investigation cases out of the daily screening runs.

Daily runs overlap, so an alert that goes on would turn up every day.  A case is a longest stretch of
consecutive run dates on which one account is in alert.  The case book keeps each account's stretches:
new run dates extend them, open new ones or join two, in whatever order they come, and a date
that is added again changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.rules import ALL_FLAGS
from ledgerwatch.plans.backfill import ALERT_LEVELS
from ledgerwatch.schemas import TOTAL
from ledgerwatch.sources.tables import _exists

_CASE = "struct<opened_on:date,last_alert_on:date,peak_score:double,rules:array<string>>"


def _joined(cases):
    """An array of stretches in the order of their start, with those that touch or overlap made one."""
    def add(done, new):
        last = F.element_at(done, -1)
        longer = F.struct(last["opened_on"].alias("opened_on"),
                          F.greatest(last["last_alert_on"], new["last_alert_on"]).alias("last_alert_on"),
                          F.greatest(last["peak_score"], new["peak_score"]).alias("peak_score"),
                          F.array_union(last["rules"], new["rules"]).alias("rules"))
        touches = (F.size(done) > 0) & (new["opened_on"] <= F.date_add(F.try_element_at(done, F.lit(-1))["last_alert_on"], 1))
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))) \
            .otherwise(F.concat(done, F.array(new)))
    return F.aggregate(F.array_sort(cases), F.array().cast(f"array<{_CASE}>"), add)


def read_book(spark: SparkSession, book_dir: str) -> DataFrame:
    """``(account_id, cases)``: each account's latest entry in the case book."""
    if not _exists(spark, book_dir):
        return spark.createDataFrame([], f"account_id string, cases array<{_CASE}>")
    entries = spark.read.schema(f"account_id string, cases array<{_CASE}>, version bigint").parquet(book_dir)
    return entries.groupBy("account_id").agg(F.max_by("cases", "version").alias("cases"))


def add_runs(spark: SparkSession, book_dir: str, runs: DataFrame) -> None:
    """Enter the account scores of one or more run dates (as of ``backfill``) into the case book.

    Only accounts in alert on these dates get a new entry."""
    rules = F.filter(F.array(*[F.when(F.col(f) == 1, F.lit(f)) for f in ALL_FLAGS]), lambda f: f.isNotNull())
    day = F.struct(F.col("run_date").alias("opened_on"), F.col("run_date").alias("last_alert_on"),
                   F.col("risk_score").alias("peak_score"), rules.alias("rules"))
    new = runs.filter(F.col("risk_level").isin(*ALERT_LEVELS)).groupBy("account_id").agg(F.collect_list(day).alias("new"))
    known = F.coalesce("cases", F.array().cast(f"array<{_CASE}>"))
    new.join(read_book(spark, book_dir), "account_id", "left") \
        .select("account_id", _joined(F.concat(known, "new")).alias("cases"), F.lit(time.time_ns()).alias("version")) \
        .write.mode("append").parquet(book_dir)


def case_queue(spark: SparkSession, book_dir: str, postings: DataFrame, latest) -> DataFrame:
    """One row per case, with the distinct ``postings`` (as of ``alert_postings``) flagged during it.

    A case is open if its account was in alert on ``latest``, the last run date."""
    cases = read_book(spark, book_dir).select("account_id", F.inline("cases"))
    flagged = postings.join(cases.select("account_id", "opened_on", "last_alert_on"), "account_id") \
        .filter(F.col("run_date").between(F.col("opened_on"), F.col("last_alert_on"))) \
        .groupBy("account_id", "opened_on", "txn_id").agg(F.first("amount").alias("amount")) \
        .groupBy("account_id", "opened_on").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    named = F.filter(F.array(*map(F.lit, ALL_FLAGS)), lambda f: F.array_contains("rules", f))
    return cases.join(flagged, ["account_id", "opened_on"], "left").select(
        "account_id", "opened_on", "last_alert_on", (F.col("last_alert_on") == F.lit(latest)).alias("is_open"), "peak_score",
        F.array_join(named, ", ").alias("rules"), F.coalesce("n", F.lit(0)).cast("long").alias("txn_count"),
        F.coalesce("total", F.lit(0)).cast(TOTAL).alias("txn_value"))


def risk_level_changes(runs: DataFrame) -> DataFrame:
    """Accounts whose risk level differs from that of the day before, with both days' scores."""
    before = runs.select(F.date_add("run_date", 1).alias("run_date"), "account_id", F.col("risk_level").alias("previous_level"),
                         F.col("risk_score").alias("previous_score"))
    return runs.join(before, ["run_date", "account_id"]).filter("risk_level <> previous_level").select(
        "run_date", "account_id", "previous_level", "risk_level", "previous_score", "risk_score")


def rule_effectiveness(runs: DataFrame, outcomes: DataFrame, weights: DataFrame) -> DataFrame:
    """How each rule's alerts held up: the decided cases (``account_id``, ``run_date``, ``outcome``) that it had flagged.

    ``confirmed_alone`` counts the confirmed cases that no other rule would have raised."""
    flags = ", ".join(f"'{f}', {f}" for f in ALL_FLAGS)
    per_flag = f"stack({len(ALL_FLAGS)}, {flags}) as (flag_name, flag)"
    alerts = runs.agg(*[F.sum(f).alias(f) for f in ALL_FLAGS]).selectExpr(per_flag).withColumnRenamed("flag", "alerts")
    raised = sum((F.col(f) for f in ALL_FLAGS), F.lit(0))
    decided = outcomes.filter(F.col("outcome").isin("confirmed", "cleared")).join(runs, ["account_id", "run_date"]) \
        .withColumn("raised", raised).selectExpr("outcome", "raised", per_flag).filter("flag = 1")
    counted = decided.groupBy("flag_name").agg(
        F.count_if(F.col("outcome") == "confirmed").alias("confirmed"), F.count_if(F.col("outcome") == "cleared").alias("cleared"),
        F.count_if((F.col("outcome") == "confirmed") & (F.col("raised") == 1)).alias("confirmed_alone"))
    return alerts.join(counted, "flag_name", "left").join(weights.select("flag_name", "weight"), "flag_name", "left") \
        .na.fill(0, ["alerts", "confirmed", "cleared", "confirmed_alone"]) \
        .withColumn("precision", F.try_divide("confirmed", F.col("confirmed") + F.col("cleared"))) \
        .select("flag_name", "weight", "alerts", "confirmed", "cleared", "precision", "confirmed_alone")
