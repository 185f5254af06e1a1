"""Reference SQL (DuckDB dialect) for account-level and allocation jobs and the recent
cycle reports."""

from ledgerflow.plans.lending.accounts import INSTALMENT_TERMS, PAYMENT_PARTS
from ledgerflow.plans.lending.collections import CYCLE_BUCKETS, SCORE_BANDS, SCORE_TOP_BAND
from ledgerflow.plans.lending.collections_sql import CYCLE_STATUS_CTE, DAILY_PAYMENTS_CTE

_TERMS = " ".join(f"WHEN s.overdraft BETWEEN {lo} AND {hi} THEN {t}" for lo, hi, t in INSTALMENT_TERMS)

CONVERSION_ACCOUNTS_SQL = f"""
WITH ag AS (SELECT DISTINCT account, day, overdraft, aging_bucket FROM aging_daily)
SELECT c.account AS card_account, o.account, o.customer_id, o.open_date,
       s.overdraft AS card_overdraft, s.aging_bucket AS card_bucket,
       CASE {_TERMS} END AS term
FROM accounts c JOIN accounts o ON o.customer_id = c.customer_id AND o.account <> c.account
LEFT JOIN ag s ON s.account = c.account AND s.day = o.open_date - 1
WHERE c.conversion_date IS NOT NULL AND o.status <> 'ACSTTRAN'"""

_PARTS = " + ".join(f"coalesce({p}, 0)" for p in PAYMENT_PARTS)

PAYMENTS_QUARANTINE_SQL = f"""
WITH p AS (SELECT *, COUNT(*) OVER (PARTITION BY payment_id) AS repeats FROM payments)
SELECT DISTINCT payment_id, account, day, amount,
  CASE WHEN is_successful IS NULL THEN 'null_success'
       WHEN amount <> {_PARTS} THEN 'parts_mismatch'
       WHEN posting_date - day > 7 THEN 'late_posting' END AS bad_reason,
  repeats
FROM p"""

ACCOUNT_STATE_UPSERT_SQL = """
WITH a AS (SELECT DISTINCT * FROM aging_daily)
SELECT account, day AS last_day, aging_bucket, outstanding_principal, overdraft, days_past_due
FROM a WHERE (account, day) IN (SELECT account, MAX(day) FROM a GROUP BY account)"""

CALLS_PAGE_SQL = """
SELECT call_id, account, call_date, action_code FROM collection_calls
ORDER BY call_date NULLS FIRST, call_id NULLS FIRST, account NULLS FIRST,
         action_code NULLS FIRST, collector NULLS FIRST
LIMIT 50 OFFSET 100"""

ALLOCATION_PAYMENTS_SQL = f"""WITH {DAILY_PAYMENTS_CTE},
al AS (
  SELECT month, account, feed, team, start_date, end_date, MIN(aging_bucket) AS aging_bucket
  FROM allocations GROUP BY month, account, feed, team, start_date, end_date
)
SELECT al.month, al.account, al.feed, al.team, al.start_date, al.end_date,
  CASE WHEN al.aging_bucket = 'WO' THEN 'WO' ELSE substring(al.aging_bucket, 1, 1) END AS debt_group,
  CAST(coalesce(SUM(d.total_payment), 0) AS DECIMAL(28,2)) AS collected, COUNT(d.day) AS payment_days
FROM al LEFT JOIN daily d ON d.account = al.account AND d.day BETWEEN al.start_date AND al.end_date
GROUP BY ALL"""

ALLOCATION_COUNTS_SQL = """
WITH a AS (SELECT month, feed, upper(trim(team)) AS team_key, account FROM allocations),
t AS (SELECT month, feed, team_key, COUNT(DISTINCT account) AS accounts FROM a GROUP BY ALL),
m AS (SELECT month, COUNT(DISTINCT account) AS month_accounts FROM a GROUP BY month)
SELECT t.*, m.month_accounts, CAST(t.accounts AS DOUBLE) / m.month_accounts AS share
FROM t JOIN m USING (month)"""

ALLOCATION_PRIORITY_UNION_SQL = """
WITH p AS (SELECT month, account, feed, team, start_date, end_date, aging_bucket FROM allocations
           WHERE feed IN ('FIELD', 'LEGAL')),
f AS (SELECT month, account, feed, team, start_date, end_date, aging_bucket FROM allocations
      WHERE feed IN ('CALL', 'HARDCALL'))
SELECT * FROM p
UNION
SELECT * FROM f WHERE (month, account) NOT IN (SELECT month, account FROM p)"""


def _bucket_list() -> str:
    return ", ".join(f"'{b}'" for b in CYCLE_BUCKETS)


def cycle_base_cte(as_of: str = "2024-04-01", lo: str = "2024-02-01") -> str:
    """Recent cycles with their buckets, principal and payment outcome."""
    return CYCLE_STATUS_CTE + f""",
ag AS (SELECT DISTINCT account, day, aging_bucket, outstanding_principal FROM aging_daily
       WHERE aging_bucket IN ({_bucket_list()})),
inv AS (
  SELECT DISTINCT invoice_id, account, invoice_date, due_date, min_amount_due, total_amount_due,
         coalesce(is_mad_paid, FALSE) AS is_mad_paid, coalesce(is_tad_paid, FALSE) AS is_tad_paid
  FROM invoices WHERE invoice_date BETWEEN DATE '{lo}' AND DATE '{as_of}'
),
base AS (
  SELECT i.invoice_id, i.account, i.invoice_date, i.due_date,
         CAST(i.invoice_date + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS cycle_end,
         i.min_amount_due AS mad, i.total_amount_due AS tad, b0.aging_bucket AS bucket,
         bp.outstanding_principal AS principal_prev_day, bn.aging_bucket AS bucket_next_month,
         coalesce(a.restructure_approved_date <= DATE '{as_of}' AND DATE '{as_of}' <= a.restructure_end_date, false) AS is_restructured,
         i.is_mad_paid, i.is_tad_paid
  FROM inv i
  LEFT JOIN accounts a ON a.account = i.account
  JOIN ag b0 ON b0.account = i.account AND b0.day = i.invoice_date
  LEFT JOIN ag bp ON bp.account = i.account AND bp.day = i.invoice_date - 1
  LEFT JOIN ag bn ON bn.account = i.account AND bn.day = CAST(i.invoice_date + INTERVAL 1 MONTH AS DATE)
  WHERE a.write_off_date IS NULL OR a.write_off_date > i.invoice_date
),
seg AS (
  SELECT base.*, s.paid_date, s.status,
    CASE WHEN bucket = '1a1' AND principal_prev_day = 0 AND base.mad = 0 THEN 'A0'
         WHEN bucket = '1a1' AND principal_prev_day > 0 AND base.mad = 0 THEN 'SKIP_MAD'
         WHEN bucket = '1a1' AND base.mad > 0 AND s.paid_date <= base.due_date THEN 'AUTO_PAID'
         ELSE 'AR_ALLOCATION' END AS segment,
    CASE WHEN bucket = '1a1' THEN 'M1' WHEN bucket = '1a2' THEN 'M2'
         WHEN bucket IN ('1a3', '1a4') THEN 'M3-M4' END AS "group"
  FROM base LEFT JOIN status s ON s.invoice_id = base.invoice_id
)"""


INVOICE_CYCLE_BASE_SQL = f"""WITH {cycle_base_cte()}
SELECT invoice_id, account, invoice_date, due_date, cycle_end, mad, tad, bucket, principal_prev_day,
       bucket_next_month, is_restructured FROM base"""

CYCLE_RISK_SEGMENT_SQL = f"""WITH {cycle_base_cte()}
SELECT invoice_id, account, segment, "group" FROM seg"""

CYCLE_ROLLBACK_FLAGS_SQL = f"""WITH {cycle_base_cte()},
st AS (SELECT *, coalesce(status = 'COVERED', FALSE) OR is_mad_paid OR is_tad_paid AS settled FROM seg)
SELECT invoice_id, CAST(settled AS INTEGER) AS settled,
  CAST(settled OR segment IN ('SKIP_MAD', 'AUTO_PAID') OR coalesce(bucket_next_month = '1a1', FALSE) AS INTEGER) AS rb_ac,
  CAST(segment = 'AR_ALLOCATION' AND settled AS INTEGER) AS rb_ar,
  CAST(CASE WHEN settled OR segment IN ('SKIP_MAD', 'AUTO_PAID') OR coalesce(bucket_next_month = '1a1', FALSE)
            THEN coalesce(principal_prev_day, 0) ELSE 0 END AS DECIMAL(18,2)) AS rb_os
FROM st"""

_BANDS = " ".join(f"WHEN a.score < {b} THEN '{n}'" for b, n in SCORE_BANDS)

CYCLE_SCORE_VINTAGE_SQL = f"""WITH {cycle_base_cte()}
SELECT b.invoice_id,
  CASE WHEN a.score IS NULL THEN NULL {_BANDS} ELSE '{SCORE_TOP_BAND}' END AS score_band,
  CAST((year(b.invoice_date) * 12 + month(b.invoice_date)) - (year(a.open_date) * 12 + month(a.open_date)) AS INTEGER) AS mob,
  b.invoice_date < DATE '2024-02-29' AS is_mature,
  a.open_date >= DATE '2023-01-01' AS is_new_customer
FROM base b LEFT JOIN accounts a ON a.account = b.account"""
