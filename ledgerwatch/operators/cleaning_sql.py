"""Reference SQL (DuckDB dialect) for the cleaning steps, used by the tests as an
independent statement of what each step returns.  Tables are read as views named
``postings``, ``loans``, ``signups`` and ``profiles``."""

NOISE_FREE_CTE = r"""
nf AS (
  SELECT DISTINCT txn_id, account_id, booked_at, signed_amount, balance, notes, txn_type, channel, product
  FROM postings
  WHERE NOT (
       contains(lower(coalesce(notes, '')), lower('Fee\'))
    OR contains(lower(coalesce(notes, '')), lower('VAT\'))
    OR contains(lower(coalesce(notes, '')), lower('Small Balance'))
    OR contains(lower(coalesce(notes, '')), lower('AMF +'))
    OR contains(lower(coalesce(notes, '')), lower('bank ch'))
    OR contains(lower(coalesce(notes, '')), lower('BranchSweep'))
    OR contains(lower(coalesce(notes, '')), lower('CHARGES ON CLIENT WITHDRAWAL'))
    OR lower(trim(coalesce(txn_type, ''))) = 'branch changed'
    OR lower(trim(coalesce(channel, ''))) IN ('stamp duties', 'pos transaction receivable'))
),
cls AS (
  SELECT *, CASE
    WHEN contains(lower(coalesce(txn_type, '')), 'adjustment') THEN 'adjustment'
    WHEN contains(lower(coalesce(notes, '')), 'rvsl_') OR contains(lower(coalesce(notes, '')), 'rvslbp_') THEN 'system'
    WHEN contains(lower(coalesce(notes, '')), 'rvsl\') OR contains(lower(coalesce(notes, '')), 'rvsl-')
      OR contains(lower(coalesce(notes, '')), 'rvsl -') OR contains(lower(coalesce(notes, '')), 'revers') THEN 'free_text'
    END AS reversal_class
  FROM nf
),
orig AS (
  SELECT * FROM nf
  WHERE NOT contains(lower(coalesce(txn_type, '')), 'adjustment')
    AND NOT contains(lower(coalesce(notes, '')), 'rvsl')
    AND NOT contains(lower(coalesce(notes, '')), 'revers')
),
adj AS (
  SELECT DISTINCT account_id, booked_at, abs(signed_amount) AS abs_amount FROM cls WHERE reversal_class = 'adjustment'
),
m_adj AS (
  SELECT o.txn_id, o.account_id FROM orig o
  WHERE EXISTS (SELECT 1 FROM adj a WHERE a.account_id = o.account_id AND a.booked_at = o.booked_at
                AND a.abs_amount = abs(o.signed_amount))
),
sysrev AS (
  SELECT c.txn_id, c.account_id, c.notes,
    CASE WHEN -c.signed_amount > 0 THEN
           CASE WHEN contains(coalesce(c.notes, ''), 'LOANDIS') THEN 'Nano'
                WHEN contains(coalesce(c.notes, ''), 'PSCRDBP') THEN 'POS' ELSE 'Inflow' END
         WHEN -c.signed_amount < 0 THEN
           CASE WHEN contains(coalesce(c.notes, ''), 'Repayment') THEN 'Loan Repayment'
                WHEN contains(coalesce(c.notes, ''), 'ATPRCH') THEN 'Airtime'
                WHEN contains(coalesce(c.notes, ''), 'DTPRCH') THEN 'Data'
                WHEN contains(coalesce(c.notes, ''), 'CTVPRCH') THEN 'Cable TV'
                WHEN contains(coalesce(c.notes, ''), 'ETPRCH') THEN 'Electricity' ELSE 'Outflow' END
    END AS category
  FROM cls c
  WHERE c.reversal_class = 'system'
    AND NOT EXISTS (SELECT 1 FROM adj a WHERE a.account_id = c.account_id AND a.booked_at = c.booked_at
                    AND a.abs_amount = abs(c.signed_amount))
),
named AS (
  SELECT TRY_CAST(NULLIF(CASE WHEN contains(notes, 'RVSL_') THEN regexp_extract(notes, 'RVSL_[A-Z]+_([0-9]+)', 1)
                              ELSE regexp_extract(notes, 'RVSLBP_[A-Z]+_([0-9]+)', 1) END, '') AS BIGINT) AS named_id,
         txn_id AS reversal_txn_id
  FROM sysrev
),
m_id AS (
  SELECT o.txn_id, o.account_id, min(n.reversal_txn_id) AS reversal_txn_id
  FROM orig o JOIN named n ON n.named_id = o.txn_id GROUP BY o.txn_id, o.account_id
),
tok_raw AS (
  SELECT CASE
    WHEN contains(notes, 'RVSL\') THEN
      CASE WHEN strpos(notes, 'REP-') > 0 THEN split_part(split_part(substr(notes, strpos(notes, 'REP-') + 4), '\|', 1), 'REP-', 1) END
    WHEN contains(notes, 'RVSL -') OR contains(notes, 'RVSL-') THEN
      CASE WHEN strpos(notes, 'ETRN_') > 0 THEN split_part(split_part(substr(notes, strpos(notes, 'ETRN_') + 5), '_', 1), 'ETRN_', 1) END
    WHEN contains(notes, 'Reversal: ') THEN
      split_part(split_part(substr(notes, strpos(notes, 'Reversal: ') + 10), chr(10), 1), 'Reversal: ', 1)
    WHEN contains(notes, 'Reversal ') THEN
      split_part(split_part(substr(notes, strpos(notes, 'Reversal ') + 9), chr(9), 1), 'Reversal ', 1)
    END AS token
  FROM cls WHERE reversal_class = 'free_text'
),
toks AS (SELECT DISTINCT token FROM tok_raw WHERE token IS NOT NULL AND token <> ''),
m_tok AS (
  SELECT o.txn_id FROM orig o WHERE o.notes IS NOT NULL AND EXISTS (SELECT 1 FROM toks t WHERE contains(o.notes, t.token))
),
rev_ids AS (
  SELECT txn_id FROM m_adj UNION SELECT txn_id FROM m_id UNION SELECT txn_id FROM m_tok
),
loan_cat AS (SELECT txn_id, min(loan_category) AS loan_category FROM loans GROUP BY txn_id),
ledger AS (
  SELECT o.txn_id, o.account_id, o.booked_at, o.balance,
    replace(o.notes, '\', '') AS notes, o.channel, o.product,
    CASE WHEN o.txn_id IN (SELECT txn_id FROM rev_ids) THEN 'reversed' ELSE 'successful' END AS status,
    coalesce(l.loan_category,
      CASE WHEN o.signed_amount > 0 THEN
             CASE WHEN contains(coalesce(o.notes, ''), 'LOANDIS') THEN 'Nano'
                  WHEN contains(coalesce(o.notes, ''), 'PSCRDBP') THEN 'POS' ELSE 'Inflow' END
           WHEN o.signed_amount < 0 THEN
             CASE WHEN contains(coalesce(o.notes, ''), 'Repayment') THEN 'Loan Repayment'
                  WHEN contains(coalesce(o.notes, ''), 'ATPRCH') THEN 'Airtime'
                  WHEN contains(coalesce(o.notes, ''), 'DTPRCH') THEN 'Data'
                  WHEN contains(coalesce(o.notes, ''), 'CTVPRCH') THEN 'Cable TV'
                  WHEN contains(coalesce(o.notes, ''), 'ETPRCH') THEN 'Electricity' ELSE 'Outflow' END
      END) AS category,
    CASE WHEN o.signed_amount < 0 THEN 'debit' ELSE 'credit' END AS ledger_type,
    abs(o.signed_amount) AS amount,
    CAST(o.booked_at AS DATE) AS txn_date,
    CAST(hour(o.booked_at) AS INTEGER) AS txn_hour,
    string_split(replace(o.notes, '\', ''), '|') AS parts
  FROM orig o LEFT JOIN loan_cat l ON l.txn_id = o.txn_id
),
clean AS (
  SELECT txn_id, account_id, booked_at, balance, notes, channel, product, status, category, ledger_type,
    amount, txn_date, txn_hour,
    CASE WHEN len(parts) >= 14 THEN parts[1] END AS receiver_account,
    CASE WHEN len(parts) >= 14 THEN parts[2] END AS receiver_name,
    CASE WHEN len(parts) >= 14 THEN parts[3] END AS receiver_bank,
    CASE WHEN len(parts) >= 14 THEN parts[4] END AS sender_account,
    CASE WHEN len(parts) >= 14 THEN parts[5] END AS sender_name,
    CASE WHEN len(parts) >= 14 THEN parts[6] END AS sender_bank,
    CASE WHEN len(parts) >= 14 THEN parts[11] END AS narration_time
  FROM ledger
),
dim AS (
  SELECT s.account_id,
    CASE WHEN regexp_full_match(s.opened_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(s.opened_at, 'T', ' ') AS TIMESTAMP) END AS opened_at,
    p.tier, p.business_line, p.identity_id
  FROM (SELECT DISTINCT account_id, opened_at FROM signups) s LEFT JOIN profiles p ON p.account_id = s.account_id
),
enriched AS (
  SELECT c.*, d.opened_at, d.tier FROM clean c LEFT JOIN dim d ON d.account_id = c.account_id
)
"""


def _with(body: str) -> str:
    return "WITH " + NOISE_FREE_CTE.strip() + "\n" + body


TAGGED_LOANS_SQL = _with("""
SELECT p.txn_id, p.account_id, l.loan_category
FROM (SELECT DISTINCT txn_id, account_id FROM postings) p LEFT JOIN loan_cat l ON l.txn_id = p.txn_id
""")

ACCOUNT_DIMENSION_SQL = _with("SELECT * FROM dim")

NOISE_FREE_POSTINGS_SQL = _with("SELECT * FROM nf")

REVERSAL_CLASSES_SQL = _with(
    "SELECT txn_id, account_id, reversal_class FROM cls WHERE reversal_class IS NOT NULL")

ORIGINAL_POSTINGS_SQL = _with("SELECT * FROM orig")

ADJUSTMENT_MATCHES_SQL = _with("SELECT * FROM m_adj")

SYSTEM_REVERSALS_SQL = _with("SELECT * FROM sysrev")

REVERSAL_ID_MATCHES_SQL = _with("SELECT * FROM m_id")

REVERSAL_TOKENS_SQL = _with("SELECT token FROM toks")

POSTING_STATUS_SQL = _with("SELECT txn_id, account_id, status FROM ledger")

POSTING_CATEGORIES_SQL = _with("SELECT txn_id, account_id, category FROM ledger")

PARSED_NARRATIONS_SQL = _with("""
SELECT txn_id, notes, receiver_account, receiver_name, receiver_bank, sender_account, sender_name,
       sender_bank, narration_time FROM clean
""")

CLEAN_LEDGER_SQL = _with("SELECT * FROM clean")

ENRICHED_LEDGER_SQL = _with("SELECT * FROM enriched")
