"""Reference SQL (DuckDB dialect) for the maintained ledger table."""

INGESTED_LEDGER_SQL = """
SELECT DISTINCT txn_id, entry_id, account_id, booked_at, signed_amount, balance, notes, txn_type, channel, product,
       internal_transfer
FROM postings
WHERE txn_id IS NOT NULL AND account_id IS NOT NULL AND booked_at IS NOT NULL AND signed_amount IS NOT NULL"""
