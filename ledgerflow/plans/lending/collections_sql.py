"""Reference SQL (DuckDB dialect) for the collections reports.

Each statement reads the stored tables as views under their own names and states the
same result as the Spark plan in plain set-based SQL; the test suite runs both and
compares them row for row.
"""

from ledgerflow.plans.lending.collections import EXCLUDED_MERCHANTS

_EXCLUDED = ", ".join(f"'{m}'" for m in EXCLUDED_MERCHANTS)

# Eligible payments summed per account and day.
DAILY_PAYMENTS_CTE = f"""
daily AS (
  SELECT account, day,
    CAST(SUM(amount) AS DECIMAL(28,2)) AS total_payment,
    CAST(SUM(COALESCE(overdraft,0) + COALESCE(overdue,0) + COALESCE(write_off_principal,0))
         AS DECIMAL(28,2)) AS principal_payment,
    CAST(SUM(COALESCE(interest,0) + COALESCE(overdue_interest,0) + COALESCE(write_off_interest,0))
         AS DECIMAL(28,2)) AS interest_payment,
    CAST(SUM(COALESCE(fees,0) + COALESCE(write_off_fee,0)) AS DECIMAL(28,2)) AS fee_payment,
    COUNT(*) AS payment_count
  FROM (SELECT DISTINCT * FROM payments
        WHERE is_successful AND merchant IS NOT NULL AND merchant NOT IN ({_EXCLUDED})) p
  GROUP BY account, day
)"""

DAILY_PAYMENT_SPLIT_SQL = f"WITH {DAILY_PAYMENTS_CTE}\nSELECT * FROM daily"

# Per-cycle payment outcome, built on the daily totals.
CYCLE_STATUS_CTE = DAILY_PAYMENTS_CTE + """,
cyc AS (
  SELECT invoice_id, account, invoice_date, due_date,
         CAST(invoice_date + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS cycle_end,
         min_amount_due AS mad
  FROM (SELECT DISTINCT invoice_id, account, invoice_date, due_date, min_amount_due FROM invoices) i
),
m AS (
  SELECT c.invoice_id, d.day, d.total_payment, c.mad
  FROM cyc c JOIN daily d ON d.account = c.account AND d.day BETWEEN c.invoice_date AND c.cycle_end
),
cov AS (SELECT invoice_id, MIN(day) AS paid_date FROM m WHERE total_payment >= mad GROUP BY invoice_id),
sh AS (SELECT invoice_id, MAX(day) AS short_day FROM m
       WHERE total_payment > 0 AND total_payment < mad GROUP BY invoice_id),
anyp AS (SELECT invoice_id, BOOL_OR(total_payment > 0) AS any_paid FROM m GROUP BY invoice_id),
status AS (
  SELECT c.invoice_id, c.account, c.invoice_date, c.cycle_end, c.mad,
         cov.paid_date, mp.total_payment AS paid_amount, ms.total_payment AS short_amount,
         CAST(cov.paid_date - c.due_date AS INTEGER) AS days_to_pay,
         CASE WHEN cov.paid_date IS NOT NULL THEN 'COVERED'
              WHEN COALESCE(anyp.any_paid, FALSE) THEN 'PARTLY_PAID' ELSE 'UNPAID' END AS status
  FROM cyc c
  LEFT JOIN cov ON cov.invoice_id = c.invoice_id
  LEFT JOIN m mp ON mp.invoice_id = c.invoice_id AND mp.day = cov.paid_date
  LEFT JOIN sh ON sh.invoice_id = c.invoice_id
  LEFT JOIN m ms ON ms.invoice_id = c.invoice_id AND ms.day = sh.short_day
  LEFT JOIN anyp ON anyp.invoice_id = c.invoice_id
)"""

CYCLE_PAYMENT_STATUS_SQL = f"WITH {CYCLE_STATUS_CTE}\nSELECT * FROM status"

CYCLE_STATUS_BY_MONTH_SQL = f"""WITH {CYCLE_STATUS_CTE}
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       COUNT(*) AS cycles,
       COUNT(*) FILTER (WHERE status = 'COVERED') AS covered,
       COUNT(*) FILTER (WHERE status = 'PARTLY_PAID') AS partly_paid,
       COUNT(*) FILTER (WHERE status = 'UNPAID') AS unpaid
FROM status GROUP BY 1"""

# Promise calls per cycle.
PROMISE_CTE = CYCLE_STATUS_CTE + """,
calls_d AS (
  SELECT account, CAST(call_date AS DATE) AS call_day, COUNT(*) AS calls
  FROM (SELECT DISTINCT * FROM collection_calls WHERE upper(action_code) LIKE '%PTP%') c
  GROUP BY 1, 2
),
pm AS (
  SELECT s.invoice_id, s.account, s.invoice_date, s.paid_date, k.call_day, k.calls
  FROM status s JOIN calls_d k ON k.account = s.account
   AND k.call_day BETWEEN s.invoice_date AND s.cycle_end
)"""

PROMISE_TO_PAY_SQL = f"""WITH {PROMISE_CTE}
SELECT invoice_id, account, MIN(call_day) AS first_ptp_date, MAX(call_day) AS last_ptp_date,
       SUM(calls) AS ptp_calls,
       CASE WHEN MAX(paid_date) IS NOT NULL AND MAX(paid_date) >= MAX(call_day) THEN 1 END AS kept
FROM pm GROUP BY invoice_id, account"""

PTP_MONTHLY_SQL = f"""WITH {PROMISE_CTE}
SELECT CAST(date_trunc('month', pm.invoice_date) AS DATE) AS invoice_month, a.product,
       SUM(pm.calls) AS ptp_calls
FROM pm JOIN accounts a ON a.account = pm.account GROUP BY 1, 2"""

LATEST_BUCKET_SQL = """
WITH ag AS (SELECT DISTINCT account, aging_bucket, days_past_due FROM aging_daily
            WHERE day = (SELECT MAX(day) FROM aging_daily))
SELECT a.account, (SELECT MAX(day) FROM aging_daily) AS latest, ag.aging_bucket AS bucket,
       ag.days_past_due
FROM accounts a LEFT JOIN ag ON ag.account = a.account"""

ACCOUNT_COLLECTIONS_SUMMARY_SQL = f"""WITH {PROMISE_CTE},
ptp AS (SELECT account, SUM(calls) AS n FROM pm GROUP BY account),
cy AS (SELECT account, COUNT(*) AS cycles, COUNT(*) FILTER (WHERE status = 'COVERED') AS covered
       FROM status GROUP BY account),
co AS (SELECT account, SUM(total_payment) AS collected FROM daily GROUP BY account),
wb AS (SELECT account, MAX(list_position(['1a1','1a2','1a3','1a4','2a','3a','WO'], aging_bucket)) AS r
       FROM aging_daily GROUP BY account)
SELECT a.account, COALESCE(cy.cycles, 0) AS cycles, COALESCE(cy.covered, 0) AS covered,
       CAST(COALESCE(co.collected, 0) AS DECIMAL(28,2)) AS collected,
       ['1a1','1a2','1a3','1a4','2a','3a','WO'][wb.r] AS worst_bucket,
       COALESCE(ptp.n, 0) AS ptp_calls
FROM accounts a LEFT JOIN cy USING (account) LEFT JOIN co USING (account)
LEFT JOIN wb USING (account) LEFT JOIN ptp USING (account)"""
