"""ledgerwatch: screen a bank ledger for fraud and money-laundering patterns on Spark.

The package turns raw core-banking exports (postings, loans, sign-ups, profiles) into a
cleaned ledger, evaluates 25 detection rules over a reporting period, and scores
transactions and accounts with a weighted risk model.  Every step is a lazy
``DataFrame -> DataFrame`` transformation so that Catalyst can prune, push down and
plan the whole run as one job.
"""

from ledgerwatch.config import ScreenConfig, Period

__all__ = ["ScreenConfig", "Period"]
