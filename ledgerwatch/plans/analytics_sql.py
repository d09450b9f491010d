"""Reference SQL (DuckDB dialect) for the exact audits and analyses."""

from itertools import combinations

from ledgerwatch.operators.cleaning_sql import NOISE_FREE_CTE
from ledgerwatch.operators.rules import ALL_FLAGS
from ledgerwatch.plans.reports_sql import REPORT_CTE


def _with(body: str) -> str:
    return "WITH " + NOISE_FREE_CTE.strip() + body


REVERSAL_AUDIT_SQL = _with(""",
ftok AS (SELECT c.txn_id, t.token FROM cls c JOIN (
           SELECT txn_id, token FROM (SELECT c2.txn_id, CASE
             WHEN contains(notes, 'RVSL\\') THEN CASE WHEN strpos(notes, 'REP-') > 0 THEN split_part(split_part(substr(notes, strpos(notes, 'REP-') + 4), '\\|', 1), 'REP-', 1) END
             WHEN contains(notes, 'RVSL -') OR contains(notes, 'RVSL-') THEN CASE WHEN strpos(notes, 'ETRN_') > 0 THEN split_part(split_part(substr(notes, strpos(notes, 'ETRN_') + 5), '_', 1), 'ETRN_', 1) END
             WHEN contains(notes, 'Reversal: ') THEN split_part(split_part(substr(notes, strpos(notes, 'Reversal: ') + 10), chr(10), 1), 'Reversal: ', 1)
             WHEN contains(notes, 'Reversal ') THEN split_part(split_part(substr(notes, strpos(notes, 'Reversal ') + 9), chr(9), 1), 'Reversal ', 1)
             END AS token FROM cls c2 WHERE c2.reversal_class = 'free_text') x WHERE token IS NOT NULL AND token <> '') t
         ON t.txn_id = c.txn_id)
SELECT c.txn_id, c.account_id, c.reversal_class,
  CAST(CASE c.reversal_class
    WHEN 'adjustment' THEN (SELECT count(*) FROM orig o WHERE o.account_id = c.account_id AND o.booked_at = c.booked_at
                            AND abs(o.signed_amount) = abs(c.signed_amount))
    WHEN 'system' THEN CASE WHEN EXISTS (SELECT 1 FROM named n JOIN sysrev s ON s.txn_id = n.reversal_txn_id
                                         WHERE n.reversal_txn_id = c.txn_id AND n.named_id IN (SELECT txn_id FROM orig))
                            THEN 1 ELSE 0 END
    ELSE coalesce((SELECT count(*) FROM orig o, ftok f WHERE f.txn_id = c.txn_id AND contains(o.notes, f.token)), 0)
  END AS BIGINT) AS reversed_count
FROM cls c WHERE c.reversal_class IS NOT NULL""")

LEDGER_QUALITY_SQL = _with(""",
dp AS (SELECT DISTINCT * FROM postings)
SELECT 'repeated_postings' AS "check", (SELECT count(*) FROM postings) - (SELECT count(DISTINCT txn_id) FROM postings) AS rows
UNION ALL SELECT 'null_notes', (SELECT count(*) FROM dp WHERE notes IS NULL)
UNION ALL SELECT 'short_narration', (SELECT count(*) FROM orig WHERE notes IS NOT NULL AND len(string_split(replace(notes, '\\', ''), '|')) < 14)
UNION ALL SELECT 'unknown_account', (SELECT count(*) FROM dp WHERE account_id NOT IN (SELECT account_id FROM signups))
UNION ALL SELECT 'orphan_loans', (SELECT count(DISTINCT loan_id) FROM loans WHERE txn_id NOT IN (SELECT txn_id FROM postings))
UNION ALL SELECT 'repeated_signups', (SELECT count(*) FROM signups) - (SELECT count(DISTINCT account_id) FROM signups)
UNION ALL SELECT 'missing_profile', (SELECT count(DISTINCT account_id) FROM signups WHERE account_id NOT IN (SELECT account_id FROM profiles))
UNION ALL SELECT 'before_opening', (SELECT count(*) FROM clean c JOIN dim d USING (account_id) WHERE c.booked_at < d.opened_at)""")

DAILY_ACCOUNT_FLOWS_SQL = _with("""
SELECT account_id, txn_date,
  count(*) FILTER (WHERE ledger_type = 'credit') AS in_count,
  CAST(coalesce(sum(amount) FILTER (WHERE ledger_type = 'credit'), 0) AS DECIMAL(30,2)) AS in_value,
  count(*) FILTER (WHERE ledger_type = 'debit') AS out_count,
  CAST(coalesce(sum(amount) FILTER (WHERE ledger_type = 'debit'), 0) AS DECIMAL(30,2)) AS out_value
FROM clean WHERE status = 'successful' GROUP BY account_id, txn_date""")

COUNTERPARTY_EDGES_SQL = "WITH " + REPORT_CTE + """
SELECT account_id, receiver_account, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(30,2)) AS total,
       min(booked_at) AS first_at, max(booked_at) AS last_at,
       receiver_account IN (SELECT account_id FROM dim) AS internal
FROM per WHERE is_out AND receiver_account IS NOT NULL AND receiver_account <> ''
GROUP BY account_id, receiver_account"""

_PAIRS = [tuple(sorted(p, key=lambda s: s.encode())) for p in combinations(ALL_FLAGS, 2)]
RULE_COOCCURRENCE_SQL = "WITH " + REPORT_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{a}' AS flag_a, '{b}' AS flag_b, (SELECT count(*) FROM matrix WHERE {a} = 1 AND {b} = 1) AS accounts"
    for a, b in _PAIRS)

LINKED_ACCOUNT_NETWORKS_SQL = "WITH RECURSIVE " + NOISE_FREE_CTE.strip() + """,
links AS (
  SELECT a.account_id AS src, b.account_id AS dst FROM dim a JOIN dim b ON a.identity_id = b.identity_id
  WHERE a.identity_id IS NOT NULL
  UNION SELECT account_id, receiver_account FROM clean
  WHERE status = 'successful' AND account_id IN (SELECT account_id FROM dim)
    AND receiver_account IN (SELECT account_id FROM dim)
),
und AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links UNION SELECT account_id, account_id FROM dim),
reach(src, dst) AS (SELECT src, dst FROM und UNION SELECT r.src, u.dst FROM reach r JOIN und u ON u.src = r.dst)
SELECT src AS account_id, min(dst) AS network_id, count(DISTINCT dst) AS network_size FROM reach GROUP BY src"""

ANALYTICS_SQL = {
    "reversal_audit": REVERSAL_AUDIT_SQL,
    "ledger_quality": LEDGER_QUALITY_SQL,
    "daily_account_flows": DAILY_ACCOUNT_FLOWS_SQL,
    "counterparty_edges": COUNTERPARTY_EDGES_SQL,
    "rule_cooccurrence": RULE_COOCCURRENCE_SQL,
    "linked_account_networks": LINKED_ACCOUNT_NETWORKS_SQL,
}
