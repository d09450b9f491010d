"""Every catalogue job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from ledgerwatch import jobs
from ledgerwatch.operators import cleaning_sql, rules_sql
from ledgerwatch.plans import analytics_sql, reports_sql
from tests.compare import assert_same, duck

CASES = {
    "tag_loans": cleaning_sql.TAGGED_LOANS_SQL,
    "account_dimension": cleaning_sql.ACCOUNT_DIMENSION_SQL,
    "drop_noise": cleaning_sql.NOISE_FREE_POSTINGS_SQL,
    "classify_reversals": cleaning_sql.REVERSAL_CLASSES_SQL,
    "drop_reversal_entries": cleaning_sql.ORIGINAL_POSTINGS_SQL,
    "match_adjustments": cleaning_sql.ADJUSTMENT_MATCHES_SQL,
    "system_reversals": cleaning_sql.SYSTEM_REVERSALS_SQL,
    "match_reversal_ids": cleaning_sql.REVERSAL_ID_MATCHES_SQL,
    "reversal_tokens": cleaning_sql.REVERSAL_TOKENS_SQL,
    "resolve_status": cleaning_sql.POSTING_STATUS_SQL,
    "categorize": cleaning_sql.POSTING_CATEGORIES_SQL,
    "parse_narration": cleaning_sql.PARSED_NARRATIONS_SQL,
    "clean_ledger": cleaning_sql.CLEAN_LEDGER_SQL,
    "enrich_ledger": cleaning_sql.ENRICHED_LEDGER_SQL,
    "select_period": rules_sql.PERIOD_ROWS_SQL,
    "classify_flows": rules_sql.PERIOD_FLOWS_SQL,
    **rules_sql.RULE_SQL,
    **reports_sql.REPORT_SQL,
    **analytics_sql.ANALYTICS_SQL,
}


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", list(CASES))
def test_job_matches_reference_sql(spark, sf01, con, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same(df, con, CASES[name], name)


def test_cleaning_on_odd_rows(spark, con):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(jobs.clean_ledger(spark, odd), duck(odd), cleaning_sql.CLEAN_LEDGER_SQL, "clean_ledger odd")
