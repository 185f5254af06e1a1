"""Reference SQL (DuckDB dialect) for the collections allocation flags and the instalment
term schedule."""

from ledgerflow.plans.lending.accounts import INSTALMENT_TERMS
from ledgerflow.plans.lending.accounts_sql import cycle_base_cte
from ledgerflow.plans.lending.collections import EXCLUDED_MERCHANTS

_TERMS = " ".join(f"WHEN s.overdraft BETWEEN {lo} AND {hi} THEN {t}" for lo, hi, t in INSTALMENT_TERMS)

CYCLE_ALLOCATION_FLAGS_SQL = f"""WITH {cycle_base_cte()},
st AS (SELECT *, coalesce(status = 'COVERED', FALSE) OR is_mad_paid OR is_tad_paid AS settled FROM seg),
al AS (
  SELECT month AS invoice_month, account,
         MAX(CASE WHEN aging_bucket = '1a1' THEN 1 WHEN aging_bucket = '1a2' THEN 2
                  WHEN aging_bucket IN ('1a3', '1a4') THEN 3 END) AS r
  FROM allocations WHERE upper(trim(feed)) = 'CALL' AND aging_bucket IN ('1a1', '1a2', '1a3', '1a4')
  GROUP BY 1, 2
),
hc AS (SELECT DISTINCT month AS invoice_month, account FROM allocations WHERE upper(trim(feed)) = 'HARDCALL'),
cd AS (SELECT account, CAST(call_date AS DATE) AS d, COUNT(*) AS n FROM (SELECT DISTINCT * FROM collection_calls) GROUP BY 1, 2),
cc AS (
  SELECT st.invoice_id, SUM(cd.n) AS n FROM st JOIN cd ON cd.account = st.account
   AND cd.d BETWEEN st.invoice_date AND st.cycle_end GROUP BY 1
)
SELECT st.invoice_id, st.account, CAST(date_trunc('month', st.invoice_date) AS DATE) AS invoice_month,
  ['M1', 'M2', 'M3-M4'][al.r] AS collection_group,
  CAST(al.r IS NOT NULL AS INTEGER) AS ar_collections,
  CAST(al.r IS NOT NULL AND st.settled AS INTEGER) AS rb_collections,
  CASE WHEN al.r IS NOT NULL THEN 'COLLECTION_ALLOCATED' ELSE 'NO_ALLOCATE' END AS collection_allocation_flag,
  CAST(hc.account IS NOT NULL AS INTEGER) AS hard_call,
  CAST(coalesce(cc.n, 0) AS BIGINT) AS calls_in_cycle
FROM st
LEFT JOIN al ON al.invoice_month = date_trunc('month', st.invoice_date) AND al.account = st.account
LEFT JOIN hc ON hc.invoice_month = date_trunc('month', st.invoice_date) AND hc.account = st.account
LEFT JOIN cc ON cc.invoice_id = st.invoice_id"""


def _billing(y: str, m: str, d: str) -> str:
    first = f"make_date({y}, {m}, 1)"
    return f"least(CAST({first} + ({d} - 1) * INTERVAL 1 DAY AS DATE), last_day({first}))"


INSTALMENT_SCHEDULE_CTE = f"""
WITH ag AS (SELECT DISTINCT account, day, overdraft, aging_bucket FROM aging_daily),
conv AS (
  SELECT c.account AS card_account, o.account AS loan_account, o.customer_id, o.open_date AS loan_open_date,
         c.billing_day, s.overdraft AS balance, s.aging_bucket AS bucket_at_conversion,
         CASE {_TERMS} END AS term_count
  FROM accounts c JOIN accounts o ON o.customer_id = c.customer_id AND o.account <> c.account
  LEFT JOIN ag s ON s.account = c.account AND s.day = o.open_date - 1
  WHERE c.conversion_date IS NOT NULL AND o.status <> 'ACSTTRAN' AND o.product = 'INSTALMENT'
),
inv AS (SELECT DISTINCT invoice_id, account, invoice_date, due_date, min_amount_due FROM invoices),
t AS (
  SELECT conv.*, inv.invoice_id, inv.invoice_date, inv.due_date, inv.min_amount_due AS mad,
         row_number() OVER (PARTITION BY conv.loan_account ORDER BY inv.invoice_date, inv.invoice_id) AS term_no
  FROM conv JOIN inv ON inv.account = conv.loan_account
),
f AS (SELECT *, first_value(mad) OVER (PARTITION BY loan_account ORDER BY term_no) AS first_mad FROM t),
sched AS (
SELECT card_account, loan_account, customer_id, loan_open_date, balance, term_count, bucket_at_conversion, term_no,
  invoice_id, invoice_date, due_date,
  CASE WHEN billing_day IS NOT NULL
        AND invoice_date <> {_billing('year(invoice_date)', 'month(invoice_date)', 'billing_day')}
        AND loan_open_date < {_billing('year(loan_open_date)', 'month(loan_open_date)', 'billing_day')}
       THEN {_billing('year(loan_open_date)', 'month(loan_open_date)', 'billing_day')}
       ELSE invoice_date END AS scheduled_date,
  mad,
  CAST(CASE WHEN term_no = 1 AND coalesce(mad, 0) = 0 THEN CAST(balance / term_count AS DECIMAL(18,2)) ELSE mad END
       AS DECIMAL(18,2)) AS committed_amount
FROM f
)"""

INSTALMENT_SCHEDULE_SQL = INSTALMENT_SCHEDULE_CTE + "\nSELECT * FROM sched"

_EXCLUDED = ", ".join(f"'{m}'" for m in EXCLUDED_MERCHANTS)

# Per term: successful payments (channel recorded or not) inside the term's cycle.
INSTALMENT_STATUS_CTE = INSTALMENT_SCHEDULE_CTE + f""",
pay AS (
  SELECT account, day, SUM(amount) AS total
  FROM (SELECT DISTINCT * FROM payments
        WHERE is_successful AND (merchant IS NULL OR merchant NOT IN ({_EXCLUDED})))
  GROUP BY 1, 2
),
terms AS (SELECT *, CAST(scheduled_date + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS term_end FROM sched),
paid AS (
  SELECT tm.invoice_id, SUM(p.total) AS paid, MAX(p.day) AS last_payment_date
  FROM terms tm JOIN pay p ON p.account = tm.loan_account AND p.day BETWEEN tm.scheduled_date AND tm.term_end
  GROUP BY 1
),
j AS (
  SELECT terms.*, CAST(coalesce(paid.paid, 0) AS DECIMAL(28,2)) AS paid, paid.last_payment_date,
         CAST(paid.last_payment_date - terms.invoice_date AS INTEGER) AS days_past_due
  FROM terms LEFT JOIN paid ON paid.invoice_id = terms.invoice_id
)"""

INSTALMENT_PAYMENT_STATUS_SQL = INSTALMENT_STATUS_CTE + """
SELECT *, CASE WHEN paid >= round(committed_amount, 0) THEN 'FULL' WHEN paid > 0 THEN 'PARTIAL' ELSE 'UNPAID' END
          AS payment_status,
  CAST(coalesce(days_past_due >= 1, FALSE) AS INTEGER) AS dpd_1,
  CAST(coalesce(days_past_due >= 5, FALSE) AS INTEGER) AS dpd_5,
  CAST(coalesce(days_past_due >= 10, FALSE) AS INTEGER) AS dpd_10,
  CAST(coalesce(days_past_due >= 30, FALSE) AS INTEGER) AS dpd_30
FROM j"""

# Per converted card: paid so far over the converted balance, roll-back, worst loan DPD.
CONVERSION_RECOVERY_SQL = INSTALMENT_STATUS_CTE + """,
now AS (SELECT DISTINCT account, aging_bucket FROM aging_daily WHERE day = (SELECT MAX(day) FROM aging_daily)),
worst AS (SELECT account, MAX(days_past_due) AS worst_dpd FROM aging_daily GROUP BY account),
card AS (
  SELECT conv.card_account, conv.loan_account, conv.balance, now.aging_bucket AS card_bucket_now,
         coalesce(SUM(j.paid), 0) AS paid
  FROM conv LEFT JOIN j ON j.card_account = conv.card_account AND j.loan_account = conv.loan_account
  LEFT JOIN now ON now.account = conv.card_account
  GROUP BY 1, 2, 3, 4
),
r AS (
  SELECT card.*, worst.worst_dpd,
         CASE WHEN coalesce(balance, 0) = 0 THEN NULL ELSE CAST(paid AS DOUBLE) / CAST(balance AS DOUBLE) END AS ratio
  FROM card LEFT JOIN worst ON worst.account = card.loan_account
)
SELECT card_account, loan_account, balance, CAST(paid AS DECIMAL(28,2)) AS paid, round(ratio, 4) AS recovery_ratio,
  CAST(coalesce(ratio >= 1, FALSE) AS INTEGER) AS full_recovery,
  CAST(coalesce(ratio >= 1, FALSE) AND card_bucket_now = '1a1' AS INTEGER) AS rolled_back,
  worst_dpd,
  CAST(coalesce(worst_dpd >= 1, FALSE) AS INTEGER) AS worst_dpd_1,
  CAST(coalesce(worst_dpd >= 10, FALSE) AS INTEGER) AS worst_dpd_10,
  CAST(coalesce(worst_dpd >= 30, FALSE) AS INTEGER) AS worst_dpd_30
FROM r"""
