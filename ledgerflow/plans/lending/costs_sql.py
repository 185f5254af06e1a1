"""Reference SQL (DuckDB dialect) for the book and sub-book of every allocation."""

from ledgerflow.plans.lending.costs import INDUE_SPLIT_MONTH

_GROUP = ("CASE WHEN aging_bucket = '1a1' THEN 'M1' WHEN aging_bucket = '1a2' THEN 'M2' "
          "WHEN aging_bucket IN ('1a3', '1a4') THEN 'M3-M4' END")

NORMALIZE_BOOKS_SQL = f"""
WITH a AS (
  SELECT *, upper(trim(feed)) AS f, upper(trim(team)) AS t, upper(trim(region)) AS r, {_GROUP} AS grp
  FROM allocations
)
SELECT month, account, feed, start_date, end_date, team, region, aging_bucket, total_amount_due, principal,
  CASE WHEN t LIKE 'INDUE%' AND month <= DATE '{INDUE_SPLIT_MONTH}' THEN 'M1-M4'
       WHEN t LIKE 'INDUE%' THEN grp
       WHEN f = 'LEGAL' THEN 'LEGAL'
       WHEN f = 'FIELD' THEN 'FIELD'
       WHEN t LIKE 'CIC%' THEN 'CIC'
       WHEN t LIKE 'TCC%' OR t LIKE 'EARLY CALL%' THEN 'EARLY CALL'
       WHEN t LIKE 'LATE CALL%' THEN 'LATE CALL'
       WHEN f = 'HARDCALL' THEN 'HARD CALL' END AS book,
  CASE WHEN f = 'FIELD' THEN 'REGION ' || CAST(coalesce(TRY_CAST(regexp_extract(t, 'REGION\\s*(\\d+)', 1) AS INTEGER), 1) AS VARCHAR)
       WHEN f = 'LEGAL' THEN CASE WHEN t LIKE '%AGENCY%' THEN 'AGENCY' ELSE 'LEGAL CALL' END
       WHEN t LIKE 'INDUE%' THEN grp
       WHEN t LIKE 'CIC%' THEN 'CIC'
       WHEN f = 'HARDCALL' THEN CASE WHEN r IN ('EARLY', 'LATE') THEN r WHEN aging_bucket < '3a' THEN 'EARLY' ELSE 'LATE' END
       ELSE 'HARD CALL' END AS sub_book
FROM a"""
