"""Reference SQL (DuckDB dialect) for the 25 rules, written as brute-force self-joins
and correlated subqueries so that it is independent of the windowed formulation.

The reporting period is 2026-06-01 00:00:00 to 2026-06-08 00:00:00; the institution is
``KESTREL MFB`` / ``KESTREL MICROFINANCE LTD`` with own accounts from
``house_accounts``."""

from ledgerwatch.operators.cleaning_sql import NOISE_FREE_CTE

PERIOD_START = "2026-06-01 00:00:00"
PERIOD_END = "2026-06-08 00:00:00"
OWN_BANK = "KESTREL MFB"
OWN_ORG = "KESTREL MICROFINANCE LTD"

MIN = 60_000_000
HOUR = 60 * MIN
DAY = 24 * HOUR

SCREEN_CTE = NOISE_FREE_CTE.strip() + f""",
flows AS (
  SELECT e.*, d.business_line, d.identity_id,
    coalesce(e.status = 'successful' AND e.category = 'Outflow', false) AS is_out,
    coalesce(e.status = 'successful' AND e.category = 'Inflow', false) AS is_in,
    coalesce(lower(e.category) IN ('salary loan', 'staff loan', 'business loans'), false) AS is_loan,
    coalesce(lower(e.category) = 'loan repayment', false) AS is_repay,
    CAST(CASE e.product WHEN 'Everyday Wallet' THEN 1000000.00 WHEN 'Trader Wallet' THEN 10000000.00 END AS DECIMAL(20,2)) AS wallet_limit,
    epoch_us(e.booked_at) AS us
  FROM enriched e LEFT JOIN dim d ON d.account_id = e.account_id
),
hist AS (SELECT * FROM flows WHERE booked_at <= TIMESTAMP '{PERIOD_END}'),
per AS (SELECT * FROM hist WHERE booked_at >= TIMESTAMP '{PERIOD_START}'),
own AS (SELECT account_no FROM house_accounts)
"""


BODIES = {}


def _with(body: str) -> str:
    return "WITH " + SCREEN_CTE + body


def as_cte(sql: str) -> str:
    """A rule's query as a self-contained subquery over the screen CTEs."""
    body = sql[len("WITH " + SCREEN_CTE):]
    body = body.strip()
    return ("WITH " + body.lstrip(",").strip()) if body.startswith(",") else body


NEGATIVE_BALANCE_SQL = _with("SELECT txn_id, account_id FROM per WHERE balance < 0")

TIER1_BALANCE_SQL = _with(
    "SELECT txn_id, account_id FROM per WHERE status = 'successful' AND tier = 1 AND balance > 300000")

ODD_HOUR_SQL = _with("SELECT txn_id, account_id FROM per WHERE is_out AND txn_hour >= 0 AND txn_hour < 5")

SINGLE_TXN_LIMIT_SQL = _with("SELECT txn_id, account_id FROM per WHERE is_out AND amount > wallet_limit")

NEW_ACCOUNT_OUTFLOW_SQL = _with("""
SELECT txn_id, account_id FROM per
WHERE is_out AND amount >= 50000 AND booked_at <= opened_at + INTERVAL 24 HOUR""")

THIRD_PARTY_REPAYMENT_SQL = _with(f"""
SELECT txn_id, account_id FROM per
WHERE is_repay AND NOT contains(lower(coalesce(sender_bank, '')), lower('{OWN_BANK}'))""")

STUDENT_WITHDRAWAL_SQL = _with("""
SELECT txn_id, account_id FROM per
WHERE is_out AND amount >= 1000000 AND lower(trim(business_line)) = 'student'""")

ROUND_FIGURE_SQL = _with(""",
e AS (SELECT * FROM per WHERE is_out AND amount >= 100000 AND amount % 1000 = 0)
SELECT txn_id, account_id FROM e
WHERE (SELECT count(*) FROM e e2 WHERE e2.account_id = e.account_id AND e2.txn_date = e.txn_date) > 5""")

TIER1_DAILY_LIMIT_SQL = _with(""",
t1 AS (SELECT * FROM per WHERE tier = 1)
SELECT txn_id, account_id FROM t1
WHERE (SELECT sum(amount) FROM t1 x WHERE x.account_id = t1.account_id AND x.txn_date = t1.txn_date
       AND x.status = 'successful' AND x.ledger_type = 'debit') > 50000""")

NEW_ACCOUNT_INFLOW_SQL = _with(f""",
e AS (SELECT * FROM per WHERE is_in AND booked_at <= opened_at + INTERVAL 48 HOUR
      AND (sender_name IS NULL OR sender_name <> '{OWN_ORG}'))
SELECT txn_id, account_id FROM e
WHERE (SELECT sum(amount) FROM e x WHERE x.account_id = e.account_id) >= 50000000""")

HIGH_VELOCITY_SQL = _with(f""",
e AS (SELECT * FROM per WHERE is_out AND amount >= 1000000),
hits AS (
  SELECT r.account_id, r.us, r.txn_id FROM e r
  WHERE (SELECT count(*) FROM e x WHERE x.account_id = r.account_id AND x.us >= r.us - {5 * MIN}
         AND (x.us < r.us OR (x.us = r.us AND x.txn_id <= r.txn_id))) > 5
),
anchor AS (SELECT account_id, arg_min(us, (us, txn_id)) AS a_us, arg_min(txn_id, (us, txn_id)) AS a_id
           FROM hits GROUP BY account_id)
SELECT e.txn_id, e.account_id FROM e JOIN anchor a ON a.account_id = e.account_id
WHERE e.us >= a.a_us - {5 * MIN} AND (e.us < a.a_us OR (e.us = a.a_us AND e.txn_id <= a.a_id))""")

STRUCTURED_OUTFLOW_SQL = _with(f""",
e AS (SELECT * FROM per WHERE is_out AND amount BETWEEN 1000000 AND 5000000),
win AS (
  SELECT r.account_id, r.us, r.txn_id, x.amount, x.receiver_account AS xr, r.receiver_account AS rr
  FROM e r JOIN e x ON x.account_id = r.account_id AND x.us >= r.us - {7 * DAY}
   AND (x.us < r.us OR (x.us = r.us AND x.txn_id <= r.txn_id))
),
hits AS (
  SELECT account_id, us, txn_id FROM win GROUP BY account_id, us, txn_id
  HAVING sum(amount) >= 10000000 AND bool_and(xr IS NOT DISTINCT FROM rr)
),
anchor AS (SELECT account_id, arg_min(us, (us, txn_id)) AS a_us, arg_min(txn_id, (us, txn_id)) AS a_id
           FROM hits GROUP BY account_id)
SELECT e.txn_id, e.account_id FROM e JOIN anchor a ON a.account_id = e.account_id
WHERE e.us >= a.a_us - {7 * DAY} AND (e.us < a.a_us OR (e.us = a.a_us AND e.txn_id <= a.a_id))""")

STRUCTURED_TRANSFERS_SQL = _with(f""",
e AS (SELECT * FROM per WHERE is_out AND receiver_account IS NOT NULL),
lim AS (SELECT account_id, receiver_account, arg_min(wallet_limit, (us, txn_id)) AS glimit
        FROM e GROUP BY account_id, receiver_account),
hits AS (
  SELECT r.account_id, r.receiver_account, r.us FROM e r JOIN lim l USING (account_id, receiver_account)
  WHERE l.glimit IS NOT NULL
    AND (SELECT count(*) FROM e x WHERE x.account_id = r.account_id AND x.receiver_account = r.receiver_account
         AND x.us BETWEEN r.us AND r.us + {60 * MIN}) >= 3
    AND (SELECT sum(amount) FROM e x WHERE x.account_id = r.account_id AND x.receiver_account = r.receiver_account
         AND x.us BETWEEN r.us AND r.us + {60 * MIN}) >= l.glimit
),
anchor AS (SELECT account_id, receiver_account, min(us) AS a FROM hits GROUP BY ALL)
SELECT e.txn_id, e.account_id FROM e JOIN anchor a USING (account_id, receiver_account)
WHERE e.us BETWEEN a.a AND a.a + {60 * MIN}""")

LARGE_INFLOW_BURST_SQL = _with(f""",
e AS (SELECT * FROM per WHERE is_in AND amount >= wallet_limit),
hits AS (SELECT r.account_id, r.us FROM e r
         WHERE (SELECT count(*) FROM e x WHERE x.account_id = r.account_id AND x.us BETWEEN r.us AND r.us + {DAY}) >= 5),
anchor AS (SELECT account_id, min(us) AS a FROM hits GROUP BY ALL)
SELECT e.txn_id, e.account_id FROM e JOIN anchor a USING (account_id) WHERE e.us BETWEEN a.a AND a.a + {DAY}""")

DUPLICATE_OUTFLOW_SQL = _with(f""",
e AS (SELECT * FROM per WHERE is_out AND receiver_account IS NOT NULL),
hits AS (SELECT r.account_id, r.receiver_account, r.amount, r.us FROM e r
         WHERE (SELECT count(*) FROM e x WHERE x.account_id = r.account_id AND x.receiver_account = r.receiver_account
                AND x.amount = r.amount AND x.us BETWEEN r.us AND r.us + {5 * MIN}) >= 3),
anchor AS (SELECT account_id, receiver_account, amount, min(us) AS a FROM hits GROUP BY ALL)
SELECT e.txn_id, e.account_id FROM e JOIN anchor a USING (account_id, receiver_account, amount)
WHERE e.us BETWEEN a.a AND a.a + {5 * MIN}""")

EARLY_REPAYMENT_SQL = _with(f""",
pairs AS (
  SELECT l.txn_id AS loan_id, r.txn_id AS repay_id, l.account_id FROM per l JOIN per r ON r.account_id = l.account_id
  WHERE l.is_loan AND r.is_repay AND r.us > l.us AND r.us <= l.us + {7 * DAY}
    AND r.amount >= 0.5 * l.amount AND r.amount <= l.amount
)
SELECT loan_id AS txn_id, account_id FROM pairs UNION SELECT repay_id, account_id FROM pairs""")


def _sequence(trigger: str, follower: str, reach: int, fires: str, rows: str = "per") -> str:
    return f""",
src AS (SELECT * FROM {rows}),
trig AS (SELECT * FROM src WHERE {trigger}),
fol AS (SELECT * FROM src WHERE {follower}),
links AS (SELECT t.txn_id AS t_id, t.amount AS t_amount, f.txn_id AS f_id, f.amount AS f_amount, t.account_id
          FROM trig t JOIN fol f ON f.account_id = t.account_id AND f.us > t.us AND f.us <= t.us + {reach}),
firing AS (
  SELECT t.txn_id, t.account_id FROM trig t
  WHERE (SELECT {fires} FROM links l WHERE l.t_id = t.txn_id)
)
SELECT txn_id, account_id FROM firing
UNION
SELECT l.f_id, l.account_id FROM links l WHERE l.t_id IN (SELECT txn_id FROM firing)"""


RAPID_TURNOVER_SQL = _with(_sequence(
    "is_in AND amount >= 5000000", "is_out", 5 * MIN,
    "count(*) > 0 AND coalesce(sum(f_amount), 0) >= 0.9 * any_value(t_amount)"))

RAPID_CASHOUT_SQL = _with(""",
young AS (SELECT * FROM per WHERE tier = 3
          AND opened_at >= (SELECT max(booked_at) FROM per) - INTERVAL 30 DAY)""" + _sequence(
    "is_in AND amount > 5000000 AND (sender_account IS NULL OR sender_account NOT IN (SELECT account_no FROM own))",
    "is_out AND (receiver_account IS NULL OR receiver_account NOT IN (SELECT account_no FROM own))",
    DAY, "coalesce(sum(f_amount), 0) >= 0.9 * any_value(t_amount)", rows="young"))

LOAN_AFTER_DEPOSIT_SQL = _with(_sequence("is_in AND amount >= 1000000", "is_loan", DAY, "count(*) > 0"))

LINKED_IDENTITY_SQL = _with("""
SELECT account_id FROM dim
WHERE identity_id IS NOT NULL
  AND (SELECT count(DISTINCT d2.account_id) FROM dim d2 WHERE d2.identity_id = dim.identity_id) > 1""")

LINKED_TRANSFERS_SQL = _with(f""",
members AS (SELECT account_id, identity_id FROM dim WHERE identity_id IS NOT NULL
            AND (SELECT count(DISTINCT d2.account_id) FROM dim d2 WHERE d2.identity_id = dim.identity_id) > 1),
trig AS (SELECT p.txn_id, p.account_id, p.us, m.identity_id FROM per p JOIN members m USING (account_id)
         WHERE p.category = 'Inflow'),
fol AS (SELECT p.txn_id, p.account_id, p.us, p.receiver_account, m.identity_id
        FROM per p JOIN members m USING (account_id) JOIN members r ON r.account_id = p.receiver_account
        WHERE p.category = 'Outflow' AND r.identity_id = m.identity_id),
qual AS (SELECT t.* FROM trig t
         WHERE (SELECT count(DISTINCT f.receiver_account) FROM fol f WHERE f.identity_id = t.identity_id
                AND f.us > t.us AND f.us <= t.us + {DAY}) >= 2),
first_q AS (SELECT identity_id, arg_min(txn_id, (us, txn_id)) AS txn_id, arg_min(account_id, (us, txn_id)) AS account_id,
                   min(us) AS us FROM qual GROUP BY identity_id)
SELECT txn_id, account_id FROM first_q
UNION
SELECT f.txn_id, f.account_id FROM fol f JOIN first_q q USING (identity_id) WHERE f.us > q.us AND f.us <= q.us + {DAY}""")

SHARED_RECEIVER_SQL = _with(f""",
e AS (SELECT * FROM per WHERE is_out AND amount >= 100000 AND receiver_bank IS NOT NULL AND receiver_bank <> '{OWN_BANK}'
      AND receiver_account IS NOT NULL AND receiver_account NOT IN (SELECT account_no FROM own))
SELECT txn_id, account_id FROM e
WHERE (SELECT count(DISTINCT x.account_id) FROM e x WHERE x.receiver_account = e.receiver_account) >= 5""")

LOAN_FUNNEL_SQL = _with(f""",
e AS (SELECT o.* FROM per o WHERE o.is_out AND o.receiver_account IS NOT NULL
      AND o.receiver_account NOT IN (SELECT account_no FROM own)
      AND (o.receiver_bank IS NULL OR o.receiver_bank <> '{OWN_BANK}')
      AND EXISTS (SELECT 1 FROM per l WHERE l.is_loan AND l.account_id = o.account_id
                  AND o.us > l.us AND o.us <= l.us + {7 * DAY}))
SELECT txn_id, account_id FROM e
WHERE (SELECT count(DISTINCT x.account_id) FROM e x WHERE x.receiver_account = e.receiver_account) >= 2""")

DORMANT_REACTIVATION_SQL = _with(""",
ranked AS (SELECT account_id, txn_date,
                  row_number() OVER (PARTITION BY account_id ORDER BY booked_at DESC, txn_id DESC) AS rn FROM hist),
two AS (SELECT account_id, max(CASE WHEN rn = 1 THEN txn_date END) AS d1, max(CASE WHEN rn = 2 THEN txn_date END) AS d2
        FROM ranked WHERE rn <= 2 GROUP BY account_id)
SELECT account_id FROM two
WHERE d2 IS NOT NULL AND date_diff('day', d2, d1) > 180 AND CAST(d1 AS TIMESTAMP) >= (SELECT min(booked_at) FROM per)""")


def _surge(test: str) -> str:
    return _with(f""",
b AS (SELECT min(us) AS lo, max(us) AS hi, greatest(floor((max(us) - min(us)) / {DAY}), 1) AS n FROM per),
base AS (SELECT h.account_id, h.txn_date, count(*) AS c, sum(h.amount) AS v FROM hist h, b
         WHERE h.is_out AND h.us >= b.hi - (90 + b.n) * {DAY} AND h.us < b.lo GROUP BY ALL),
stats AS (SELECT account_id, avg(c) AS mc, stddev_samp(c) AS sc, avg(CAST(v AS DOUBLE)) AS mv,
                 stddev_samp(CAST(v AS DOUBLE)) AS sv,
                 quantile_cont(c, 0.99) AS pc, quantile_cont(CAST(v AS DOUBLE), 0.99) AS pv
          FROM base GROUP BY account_id),
recent AS (SELECT account_id, txn_date, count(*) AS c, sum(amount) AS v FROM per WHERE is_out GROUP BY ALL),
j AS (SELECT r.account_id, r.txn_date, r.c, CAST(r.v AS DOUBLE) AS v,
             coalesce(s.mc, 0) AS mc, coalesce(s.mv, 0) AS mv,
             CASE WHEN coalesce(s.sc, 0) = 0 THEN 1 ELSE s.sc END AS sc,
             CASE WHEN coalesce(s.sv, 0) = 0 THEN 1 ELSE s.sv END AS sv,
             coalesce(s.pc, 0) AS pc, coalesce(s.pv, 0) AS pv
      FROM recent r LEFT JOIN stats s USING (account_id)),
surging AS (SELECT account_id, txn_date FROM j WHERE v > 10000 AND ({test}))
SELECT p.txn_id, p.account_id FROM per p JOIN surging s USING (account_id, txn_date) WHERE p.category = 'Outflow'""")


_MULT = "c > 10 * mc AND v > 10 * mv"
_Z = "(c - mc) / sc >= 4 AND (v - mv) / sv >= 4"
SURGE_MULTIPLIER_SQL = _surge(_MULT)
SURGE_ZSCORE_SQL = _surge(_Z)
SURGE_PERCENTILE_SQL = _surge("c >= pc AND v >= pv")
SURGE_HYBRID_SQL = _surge(f"{_MULT} AND {_Z}")

PERIOD_ROWS_SQL = _with("""
SELECT txn_id, account_id, booked_at, balance, notes, channel, product, status, category, ledger_type, amount,
       txn_date, txn_hour, receiver_account, receiver_name, receiver_bank, sender_account, sender_name,
       sender_bank, narration_time, opened_at, tier FROM per""")

PERIOD_FLOWS_SQL = _with("SELECT txn_id, is_out, is_in, is_loan, is_repay, wallet_limit FROM per")

RULE_SQL = {
    "negative_balance": NEGATIVE_BALANCE_SQL,
    "tier1_balance": TIER1_BALANCE_SQL,
    "odd_hour": ODD_HOUR_SQL,
    "single_txn_limit": SINGLE_TXN_LIMIT_SQL,
    "new_account_outflow": NEW_ACCOUNT_OUTFLOW_SQL,
    "third_party_repayment": THIRD_PARTY_REPAYMENT_SQL,
    "student_withdrawal": STUDENT_WITHDRAWAL_SQL,
    "round_figure": ROUND_FIGURE_SQL,
    "tier1_daily_limit": TIER1_DAILY_LIMIT_SQL,
    "new_account_inflow": NEW_ACCOUNT_INFLOW_SQL,
    "high_velocity": HIGH_VELOCITY_SQL,
    "structured_outflow": STRUCTURED_OUTFLOW_SQL,
    "structured_transfers": STRUCTURED_TRANSFERS_SQL,
    "large_inflow_burst": LARGE_INFLOW_BURST_SQL,
    "duplicate_outflow": DUPLICATE_OUTFLOW_SQL,
    "early_repayment": EARLY_REPAYMENT_SQL,
    "rapid_turnover": RAPID_TURNOVER_SQL,
    "rapid_cashout": RAPID_CASHOUT_SQL,
    "loan_after_deposit": LOAN_AFTER_DEPOSIT_SQL,
    "linked_identity": LINKED_IDENTITY_SQL,
    "linked_transfers": LINKED_TRANSFERS_SQL,
    "shared_receiver": SHARED_RECEIVER_SQL,
    "loan_funnel": LOAN_FUNNEL_SQL,
    "dormant_reactivation": DORMANT_REACTIVATION_SQL,
    "surge_multiplier": SURGE_MULTIPLIER_SQL,
    "surge_zscore": SURGE_ZSCORE_SQL,
    "surge_percentile": SURGE_PERCENTILE_SQL,
    "surge_hybrid": SURGE_HYBRID_SQL,
}
