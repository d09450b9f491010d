"""Reference SQL of the money trail (DuckDB dialect)."""

from ledgerwatch.operators.cleaning_sql import NOISE_FREE_CTE

TRACED_FUNDS_SQL = "WITH RECURSIVE " + NOISE_FREE_CTE.strip() + """,
sources AS (SELECT DISTINCT account_id FROM case_outcomes WHERE lower(trim(outcome)) = 'confirmed'),
moves AS MATERIALIZED (
  SELECT txn_id, account_id, receiver_account, booked_at, amount FROM clean
  WHERE status = 'successful' AND category = 'Outflow' AND receiver_account <> '' AND receiver_account <> account_id
),
trails AS (
  SELECT m.*, 1 AS hops FROM moves m SEMI JOIN sources USING (account_id)
  UNION
  SELECT m.*, t.hops + 1 FROM trails t JOIN moves m ON m.account_id = t.receiver_account AND m.booked_at > t.booked_at
),
ends AS (SELECT txn_id, receiver_account, booked_at, amount, min(hops) AS hops FROM trails GROUP BY ALL)
SELECT receiver_account, min(booked_at) AS reached_at, min(hops) AS hops, sum(amount) AS suspect_value,
  receiver_account IN (SELECT account_id FROM dim) AS internal
FROM ends WHERE receiver_account NOT IN (SELECT account_id FROM sources) GROUP BY receiver_account
"""
