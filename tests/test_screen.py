"""What a screening run leaves behind: its reports, and no tables of its own."""

import glob
import uuid
from datetime import date

from ledgerwatch import jobs, session
from ledgerwatch.config import Period
from ledgerwatch.plans.screen import read_report, screen
from tests.compare import data_dir


def test_a_rerun_replaces_its_own_date_alone(spark):
    folder = session.shared_dir(spark, "tests", f"reports-{uuid.uuid4().hex}")
    inputs = jobs.screening(spark, data_dir("sf0.001")).inputs
    count = lambda name, day: read_report(spark, folder, name, day).count()
    first, second = date(2026, 6, 8), date(2026, 6, 9)
    for day in (first, second):
        accounts = screen(inputs, jobs.INSTITUTION, folder, jobs.REPORTING_WEEK, day)
        assert accounts.count() == inputs.signups.select("account_id").distinct().count()
    rows = count("transactions", first)
    assert rows > 0 and count("summary", first) == inputs.weights.count()
    shorter = Period.of("2026-06-01 00:00:00", "2026-06-02 00:00:00")
    screen(inputs, jobs.INSTITUTION, folder, shorter, first)
    assert 0 < count("transactions", first) < rows
    screen(inputs, jobs.INSTITUTION, folder, Period.of("2030-01-01 00:00:00", "2030-01-02 00:00:00"), first)
    assert count("transactions", first) == 0 and count("transactions", second) == rows


def test_run_tables_are_removed(spark):
    stored = session.materialise(spark.range(3).toDF("n"))
    part = stored.inputFiles()[0].removeprefix("file:")
    assert stored.count() == 3 and glob.glob(part)
    session.remove_run_tables()
    assert not glob.glob(part)
    assert session.materialise(spark.range(4).toDF("n")).count() == 4
