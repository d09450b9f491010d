"""The daily screening run: raw exports in, scored reports out.

``Screening`` builds every intermediate result lazily and only once, so that rules and
reports that share an input share its plan (and its stored data).  The cleaned,
enriched ledger, the reporting period's rows and the flagged period are each written once per run.
"""

from __future__ import annotations

import logging
import time
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import Period, ScreenConfig
from ledgerwatch.operators import cleaning, rules
from ledgerwatch.operators.rules import ALL_FLAGS, ROW_FLAGS, RULES, RuleContext
from ledgerwatch.plans import flags as flagplans
from ledgerwatch.plans import period as periodplans
from ledgerwatch.plans import reports, scoring
from ledgerwatch.session import materialise
from ledgerwatch.sources.exports import Inputs

log = logging.getLogger("ledgerwatch")

TRANSACTION_REPORT_DROPS = ("txn_date", "txn_hour", "opened_at", "tier")


class Screening:
    """One screening run over ``inputs`` for ``period``, or several at once: then ``periods`` has each one's period by
    its run date, ``period`` spans them all, and the results carry ``run_date``."""

    def __init__(self, inputs: Inputs, config: ScreenConfig, period: Period, base: "Screening | None" = None,
                 periods: dict[date, Period] | None = None):
        self.periods = periods
        self.inputs = inputs
        self.config = config
        self.period = period
        if base is not None:
            # The cleaned ledger does not depend on the period: share it between runs.
            self.__dict__["dimension"] = base.dimension
            self.__dict__["screening_ledger"] = base.screening_ledger

    def for_period(self, period: Period) -> "Screening":
        """Another run over the same inputs and cleaned ledger, for ``period``."""
        return Screening(self.inputs, self.config, period, base=self)

    def for_periods(self, periods: dict[date, Period]) -> "Screening":
        """Runs for all of ``periods`` together, over the same inputs and cleaned ledger."""
        whole = Period(min(p.start for p in periods.values()), max(p.end for p in periods.values()))
        return Screening(self.inputs, self.config, whole, base=self, periods=periods)

    # ------------------------------------------------------------ ledger
    @cached_property
    def dimension(self) -> DataFrame:
        """The account dimension, materialised once: the ledger, the cross-account rules
        and the account report all read it."""
        return materialise(cleaning.account_dimension(self.inputs.signups, self.inputs.profiles))

    @cached_property
    def ledger(self) -> DataFrame:
        return cleaning.clean_ledger(self.inputs.postings, self.inputs.loans, self.config)

    @cached_property
    def screening_ledger(self) -> DataFrame:
        """Enriched ledger with the rules' extra attributes and row classes.

        Materialised once per run as a reliable checkpoint in the shared checkpoint
        folder: every rule then plans from a small leaf instead of re-analysing the
        cleaning lineage, and a lost executor does not send the run back to the raw
        exports."""
        df = cleaning.screening_ledger(self.ledger, self.dimension)
        return materialise(periodplans.with_flows(df, self.config))

    @cached_property
    def enriched(self) -> DataFrame:
        return self.screening_ledger.select(*cleaning.ENRICHED_COLUMNS)

    @cached_property
    def rows_once(self) -> DataFrame:
        """The reporting period's rows, written once so that no rule scans the history; of several periods, each row once."""
        return materialise(periodplans.select_period(self.screening_ledger, self.period))

    @cached_property
    def period_rows(self) -> DataFrame:
        return self._each_period(self.rows_once)

    def _each_period(self, rows: DataFrame) -> DataFrame:
        return periodplans.each_period(rows, self.periods) if self.periods else rows

    @cached_property
    def context(self) -> RuleContext:
        return RuleContext(
            period=self.period_rows,
            history=periodplans.history(self.screening_ledger, self.period),
            dimension=self.dimension,
            config=self.config,
            own_accounts=self.inputs.house_accounts,
            by=("run_date",) if self.periods else (),
            rows_once=self.rows_once,
            each_period=self._each_period)

    # ------------------------------------------------------------ rules
    def rule(self, key: str, **params) -> DataFrame:
        """Run one rule (or a surge variant) by its key."""
        return getattr(rules, key)(self.context, **params)

    @cached_property
    def flagged(self) -> DataFrame:
        """Period rows with the 23 row flags, written once for all reports.  Of several periods only the flagged rows
        are kept, without what they are about."""
        rows = flagplans.flag_transactions(self.context)
        if self.periods:
            rows = rows.filter(F.greatest(*ROW_FLAGS)).select("run_date", "txn_id", "account_id", "amount", *ROW_FLAGS)
        return materialise(rows)

    @cached_property
    def rollup(self) -> DataFrame:
        return flagplans.account_rollup(self.flagged, self.context.by)

    @cached_property
    def matrix(self) -> DataFrame:
        """Every account with its 25 flags, written once for the account report and the summary."""
        account_level = {r.flag: r.run(self.context) for r in RULES if r.level == "account"}
        return materialise(flagplans.account_flag_matrix(self.context, self.rollup, account_level, tuple(self.periods or ())))

    @cached_property
    def summary(self) -> DataFrame:
        return flagplans.flag_summary(self.flagged, self.matrix)

    def summary_report(self) -> DataFrame:
        return flagplans.summary_report(self.inputs.weights, self.summary)

    # ------------------------------------------------------------ scores
    @cached_property
    def scored_rows(self) -> DataFrame:
        return scoring.with_score(self.flagged, self.inputs.weights, ROW_FLAGS, as_bool=True,
                                  levels=self.config.risk_levels)

    def transaction_risk(self) -> DataFrame:
        return self.scored_rows.select("txn_id", "account_id", "risk_score", "risk_level")

    @cached_property
    def account_risk(self) -> DataFrame:
        return scoring.with_score(self.matrix, self.inputs.weights, ALL_FLAGS, as_bool=False,
                                  levels=self.config.risk_levels)

    def transaction_report(self) -> DataFrame:
        cols = [c for c in cleaning.LEDGER_COLUMNS if c not in TRANSACTION_REPORT_DROPS]
        return self.scored_rows.select(*cols, *ROW_FLAGS, "risk_score", "risk_level")

    def risk_distribution(self) -> DataFrame:
        return reports.risk_distribution(self.account_risk)

    def high_risk_drilldown(self, k: int = 100) -> DataFrame:
        return reports.high_risk_drilldown(self.scored_rows, k)

    def risk_trend(self) -> DataFrame:
        return reports.risk_trend(self.scored_rows)


REPORTS = ("transactions", "accounts", "summary")


def write_reports(run: Screening, out_dir: str, run_date: date) -> None:
    """Write the transaction, account and summary reports of ``run_date``.

    Each report is a dataset partitioned by ``run_date``.  A rerun replaces its own date's
    folder, also when the new report is shorter or empty, and leaves other dates alone."""
    for name, df in zip(REPORTS, (run.transaction_report(), run.account_risk, run.summary_report())):
        df.write.mode("overwrite").parquet(report_path(out_dir, name, run_date))


def report_path(out_dir: str, name: str, run_date: date) -> str:
    return f"{out_dir.rstrip('/')}/{name}/run_date={run_date.isoformat()}"


def read_report(spark, out_dir: str, name: str, run_date: date) -> DataFrame:
    """One report as written for ``run_date``; ``name`` is one of ``REPORTS``."""
    return spark.read.parquet(report_path(out_dir, name, run_date))


def screen(inputs: Inputs, config: ScreenConfig, out_dir: str, period: Period | None = None,
           run_date: date | None = None) -> DataFrame:
    """Run the whole screen for ``period`` (default: eight days ago to one day ago), write
    the three reports under ``run_date`` and return the account report as written."""
    started = time.time()
    period = period or Period.trailing_week()
    run_date = run_date or period.end.date()
    run = Screening(inputs, config, period)
    write_reports(run, out_dir, run_date)
    spark = run.flagged.sparkSession
    counts = read_report(spark, out_dir, "summary", run_date).select("flag_name", "accounts_flagged", "txn_count")
    for row in counts.collect():
        log.info("rule %s: %s accounts, %s rows", row["flag_name"], row["accounts_flagged"], row["txn_count"])
    log.info("screen for %s finished in %.1f s", run_date, time.time() - started)
    return read_report(spark, out_dir, "accounts", run_date)
