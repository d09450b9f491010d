"""Reference SQL (DuckDB dialect) for the flagged period, roll-ups, scores and views,
composed from the per-rule reference queries."""

from ledgerwatch.operators.rules import ALL_FLAGS, ROW_FLAGS, RULES
from ledgerwatch.operators.rules_sql import RULE_SQL, SCREEN_CTE, as_cte

_RULE_CTES = ",\n".join(f"r_{r.key} AS ({as_cte(RULE_SQL[r.key])})" for r in RULES)

_FLAG_COLS = ",\n  ".join(
    f"p.txn_id IN (SELECT txn_id FROM r_{r.key}) AS {r.flag}" for r in RULES if r.level == "row")

_ROLLUP_COLS = ",\n  ".join(f"bool_or({f}) AS {f}" for f in ROW_FLAGS)


def _matrix_col(rule) -> str:
    if rule.level == "account":
        return f"CAST(d.account_id IN (SELECT account_id FROM r_{rule.key}) AS INTEGER) AS {rule.flag}"
    return f"CAST(coalesce(u.{rule.flag}, false) AS INTEGER) AS {rule.flag}"


_MATRIX_COLS = ",\n  ".join(_matrix_col(r) for r in RULES)

REPORT_CTE = SCREEN_CTE + ",\n" + _RULE_CTES + f""",
flagged AS (SELECT p.*,
  {_FLAG_COLS}
  FROM per p),
rollup AS (SELECT account_id,
  {_ROLLUP_COLS}
  FROM flagged GROUP BY account_id),
matrix AS (SELECT d.account_id, d.opened_at, d.tier, lower(trim(d.business_line)) AS business_line, d.identity_id,
  {_MATRIX_COLS}
  FROM dim d LEFT JOIN rollup u ON u.account_id = d.account_id),
wsum AS (SELECT sum(weight) AS total FROM weights),
scored_rows AS (SELECT f.*, 100.0 * ({" + ".join(
    f"CASE WHEN {f} THEN coalesce((SELECT sum(weight) FROM weights WHERE flag_name = '{f}'), 0) ELSE 0 END"
    for f in ROW_FLAGS)}) / (SELECT total FROM wsum) AS risk_score FROM flagged f),
scored_accounts AS (SELECT m.*, 100.0 * ({" + ".join(
    f"CASE WHEN {f} = 1 THEN coalesce((SELECT sum(weight) FROM weights WHERE flag_name = '{f}'), 0) ELSE 0 END"
    for f in ALL_FLAGS)}) / (SELECT total FROM wsum) AS risk_score FROM matrix m),
lvl_rows AS (SELECT *, CASE WHEN risk_score >= 30 THEN 'Critical' WHEN risk_score >= 10 THEN 'High'
                            WHEN risk_score >= 5 THEN 'Medium' ELSE 'Low' END AS risk_level FROM scored_rows),
lvl_accounts AS (SELECT *, CASE WHEN risk_score >= 30 THEN 'Critical' WHEN risk_score >= 10 THEN 'High'
                                WHEN risk_score >= 5 THEN 'Medium' ELSE 'Low' END AS risk_level FROM scored_accounts),
summary AS (
  {" UNION ALL ".join(
    (f"SELECT '{r.flag}' AS flag_name, (SELECT sum({r.flag}) FROM matrix) AS accounts_flagged, "
     f"CAST(NULL AS BIGINT) AS txn_count, CAST(NULL AS DECIMAL(30,2)) AS txn_value")
    if r.level == "account" else
    (f"SELECT '{r.flag}' AS flag_name, (SELECT sum({r.flag}) FROM matrix) AS accounts_flagged, "
     f"(SELECT count(*) FROM flagged WHERE {r.flag}) AS txn_count, "
     f"(SELECT coalesce(sum(amount), 0) FROM flagged WHERE {r.flag}) AS txn_value")
    for r in RULES)}
)
"""


def _with(body: str) -> str:
    return "WITH " + REPORT_CTE + body


FLAGGED_ROWS_SQL = _with(f"SELECT txn_id, account_id, {', '.join(ROW_FLAGS)} FROM flagged")
ACCOUNT_ROLLUP_SQL = _with("SELECT * FROM rollup")
ACCOUNT_FLAG_MATRIX_SQL = _with("SELECT * FROM matrix")
FLAG_SUMMARY_SQL = _with("SELECT * FROM summary")
SUMMARY_REPORT_SQL = _with("""
SELECT w.flag_name, w.weight, w.description, s.accounts_flagged, s.txn_count, s.txn_value
FROM weights w LEFT JOIN summary s ON s.flag_name = w.flag_name""")
TRANSACTION_RISK_SQL = _with("SELECT txn_id, account_id, risk_score, risk_level FROM lvl_rows")
ACCOUNT_RISK_SQL = _with("SELECT * EXCLUDE (risk_score, risk_level), risk_score, risk_level FROM lvl_accounts")
RISK_DISTRIBUTION_SQL = _with("""
SELECT l.risk_level, count(a.account_id) AS accounts,
       CASE WHEN (SELECT count(*) FROM lvl_accounts) = 0 THEN 0.0
            ELSE count(a.account_id) / (SELECT count(*) FROM lvl_accounts) END AS share
FROM (VALUES ('Critical'), ('High'), ('Medium'), ('Low')) l(risk_level)
LEFT JOIN lvl_accounts a ON a.risk_level = l.risk_level GROUP BY l.risk_level""")
HIGH_RISK_DRILLDOWN_SQL = _with(f"""
SELECT txn_id, account_id, booked_at, amount, risk_score, risk_level,
       concat_ws(', ', {", ".join(f"CASE WHEN {f} THEN '{f}' END" for f in ROW_FLAGS)}) AS rules
FROM lvl_rows ORDER BY risk_score DESC, txn_id ASC LIMIT 100""")
RISK_TREND_SQL = _with("""
SELECT txn_date, risk_level, count(*) AS txn_count, sum(amount) AS txn_value FROM lvl_rows GROUP BY ALL""")
TRANSACTION_REPORT_SQL = _with(f"""
SELECT txn_id, account_id, booked_at, balance, notes, channel, product, status, category, ledger_type, amount,
       receiver_account, receiver_name, receiver_bank, sender_account, sender_name, sender_bank, narration_time,
       {', '.join(ROW_FLAGS)}, risk_score, risk_level FROM lvl_rows""")

REPORT_SQL = {
    "flag_transactions": FLAGGED_ROWS_SQL,
    "account_rollup": ACCOUNT_ROLLUP_SQL,
    "account_flag_matrix": ACCOUNT_FLAG_MATRIX_SQL,
    "flag_summary": FLAG_SUMMARY_SQL,
    "summary_report": SUMMARY_REPORT_SQL,
    "transaction_risk": TRANSACTION_RISK_SQL,
    "account_risk": ACCOUNT_RISK_SQL,
    "risk_distribution": RISK_DISTRIBUTION_SQL,
    "high_risk_drilldown": HIGH_RISK_DRILLDOWN_SQL,
    "risk_trend": RISK_TREND_SQL,
    "screen": ACCOUNT_RISK_SQL,
    "write_reports": TRANSACTION_REPORT_SQL,
}
