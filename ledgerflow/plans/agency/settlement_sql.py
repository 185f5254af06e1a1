"""Reference SQL (DuckDB dialect) for commission status, bonus bases, contract checks and
snapshot utilities."""

from ledgerflow.plans.agency.agency_sql import _in, _py2
from ledgerflow.plans.agency.bonuses import (EXCLUDED_FROM_COMMISSION, PERSISTENCY_RATES,
                                             QUARTERLY_RATES)
from ledgerflow.plans.agency.contracts import (EXCLUDED_CONTRACT_TYPES, REDUCED_COMPONENT,
                                               SPECIAL_AREA)
from ledgerflow.plans.agency.production import CANCELLED, NOT_COMMISSIONABLE
from ledgerflow.plans.agency.snapshots import FYP_PIVOT_CUTOFFS


def _tiers(expr: str, tiers) -> str:
    whens = " ".join(f"WHEN {expr} >= {b} THEN {r}" for b, r in sorted(tiers, reverse=True))
    return f"CASE {whens} ELSE 0.0 END"


COMMISSION_STATUS_SQL = f"""
WITH ag AS (SELECT DISTINCT ON (cutoff, agent) cutoff, agent, status AS agent_status FROM agents),
c AS (
  SELECT c.*, CASE
      WHEN receipt_date IS NOT NULL AND freelook_days <= 21 THEN 1
      WHEN receipt_date IS NULL THEN 2
      WHEN policy_status = 'FL' AND agent_status = 'ACTIVE' THEN 3
      WHEN policy_status <> 'FL' AND agent_status = 'TERMINATED' THEN 4
      WHEN policy_status <> 'FL' AND agent_status = 'ACTIVE' AND freelook_days > 21 THEN 5 END AS status
  FROM commissions c JOIN ag USING (cutoff, agent)
  WHERE policy_status NOT IN ({_in(NOT_COMMISSIONABLE)})
),
k AS (SELECT *, MIN(cutoff) OVER (PARTITION BY policy, status) AS first_cutoff FROM c WHERE status IS NOT NULL)
SELECT cutoff, agent, policy, applied_date, status,
       CAST(CASE WHEN status IN (3, 5) THEN fyc ELSE 0 END AS DECIMAL(18,2)) AS fyc_paid,
       CAST(CASE WHEN status IN (3, 5) THEN ryc ELSE 0 END AS DECIMAL(18,2)) AS ryc_paid
FROM k WHERE status IN (1, 2) OR cutoff = first_cutoff"""

PERSISTENCY_BONUS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (cutoff, agent) * FROM renewals),
py AS (SELECT cutoff, agent, {_py2('SUM(actual_premium)', 'SUM(expected_premium)')} AS py2
       FROM r GROUP BY cutoff, agent),
ry AS (
  SELECT cutoff, agent,
    CAST(coalesce(SUM(ryc) FILTER (WHERE policy_status IS NULL
                                   OR policy_status NOT IN ({_in(EXCLUDED_FROM_COMMISSION)})), 0)
         AS DECIMAL(38,2)) AS ryc
  FROM commissions WHERE cutoff = last_day(cutoff) GROUP BY cutoff, agent
),
j AS (SELECT ry.*, py.py2, CASE WHEN py.py2 IS NULL THEN 0.0 ELSE {_tiers('py.py2', PERSISTENCY_RATES)} END AS rate
      FROM ry LEFT JOIN py USING (cutoff, agent))
SELECT cutoff, agent, ryc, py2, rate, CAST(ryc * CAST(rate AS DECIMAL(4,2)) AS DECIMAL(38,4)) AS bonus FROM j"""


def quarterly_bonus_sql(start: str = "2024-01-01", last_month: str = "2024-03-01",
                        end: str = "2024-03-31") -> str:
    return f"""
WITH pc AS (SELECT MAX(cutoff) AS c FROM premiums WHERE cutoff BETWEEN DATE '{last_month}' AND DATE '{end}'),
cc AS (SELECT MAX(cutoff) AS c FROM commissions WHERE cutoff BETWEEN DATE '{last_month}' AND DATE '{end}'),
pr AS (
  SELECT servicing_agent AS agent, SUM(fyp + 0.1 * coalesce(topup, 0)) AS production
  FROM premiums, pc
  WHERE cutoff = pc.c AND applied_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND (policy_status IS NULL OR policy_status NOT IN ({_in(CANCELLED)}))
    AND cutoff - ack_date > 21 AND servicing_agent IS NOT NULL
  GROUP BY servicing_agent
),
fy AS (
  SELECT agent, SUM(fyc) AS fyc FROM commissions, cc
  WHERE cutoff = cc.c AND applied_date BETWEEN DATE '{start}' AND DATE '{end}' AND freelook_days >= 21
    AND (policy_status IS NULL OR policy_status NOT IN ({_in(EXCLUDED_FROM_COMMISSION)}))
  GROUP BY agent
),
j AS (
  SELECT coalesce(pr.agent, fy.agent) AS agent,
         CAST(coalesce(pr.production, 0) AS DECIMAL(38,2)) AS production,
         CAST(coalesce(fy.fyc, 0) AS DECIMAL(38,2)) AS fyc
  FROM pr FULL JOIN fy ON fy.agent = pr.agent
)
SELECT DATE '{start}' AS quarter_start, agent, production,
       {_tiers('production', QUARTERLY_RATES)} AS rate, fyc,
       CAST(fyc * CAST({_tiers('production', QUARTERLY_RATES)} AS DECIMAL(4,2)) AS DECIMAL(38,4)) AS bonus
FROM j"""


QUARTERLY_BONUS_SQL = quarterly_bonus_sql()

REFERRAL_BONUS_BASE_SQL = f"""
WITH ag AS (SELECT DISTINCT ON (cutoff, agent) * FROM agents WHERE cutoff = last_day(cutoff) AND status = 'ACTIVE'),
pairs AS (
  SELECT r.cutoff, r.introducer, r.agent AS recruit, r.appointed_date
  FROM ag r WHERE r.introducer IS NOT NULL
    AND EXISTS (SELECT 1 FROM ag i WHERE i.cutoff = r.cutoff AND i.agent = r.introducer)
),
fy AS (
  SELECT cutoff, agent, SUM(fyc) AS fyc FROM commissions
  WHERE cutoff = last_day(cutoff) AND fyc <> 0 AND freelook_days > 21
    AND (policy_status IS NULL OR policy_status NOT IN ({_in(EXCLUDED_FROM_COMMISSION)}))
    AND greatest(receipt_date, applied_date + 22) BETWEEN date_trunc('month', cutoff) AND cutoff
  GROUP BY cutoff, agent
)
SELECT p.cutoff, p.introducer, p.recruit,
  CAST((year(p.cutoff) * 12 + month(p.cutoff))
       - (year(p.appointed_date) * 12 + month(p.appointed_date) + CASE WHEN day(p.appointed_date) > 10 THEN 1 ELSE 0 END)
       + 1 AS INTEGER) AS service_months,
  CAST(coalesce(fy.fyc, 0) AS DECIMAL(38,2)) AS fyc
FROM pairs p LEFT JOIN fy ON fy.cutoff = p.cutoff AND fy.agent = p.recruit"""

INITIAL_PREMIUM_SQL = f"""
SELECT cutoff, agent, policy, CAST(SUM(premium_after_discount) AS DECIMAL(38,2)) AS ip,
  CAST(SUM(CASE WHEN component_code = '{REDUCED_COMPONENT}' THEN premium_after_discount * 0.1
                ELSE premium_after_discount END) AS DECIMAL(38,2)) AS bonus_ip
FROM (SELECT DISTINCT * FROM policy_components
      WHERE cutoff = last_day(cutoff) AND policy_status = 'IF'
        AND date_trunc('month', issue_date) = date_trunc('month', cutoff)
        AND contract_type NOT IN ({_in(EXCLUDED_CONTRACT_TYPES)}))
GROUP BY cutoff, agent, policy"""

CROSS_SALE_CHECK_SQL = f"""
WITH ag AS (SELECT DISTINCT ON (cutoff, agent) * FROM agents),
s AS (SELECT DISTINCT cutoff, agent, policy, owner_id_card, proposal_date FROM policy_components
      WHERE cutoff = last_day(cutoff)),
b AS (
  SELECT s.cutoff, s.policy, s.agent, x.agent AS buyer,
         starts_with(x.agent, '6999') OR coalesce(starts_with(x.name, 'DUMMY'), FALSE) AS buyer_dummy
  FROM s LEFT JOIN ag x ON x.cutoff = s.cutoff AND x.id_card = s.owner_id_card AND x.status = 'ACTIVE'
   AND x.area <> '{SPECIAL_AREA}' AND x.appointed_date <= s.proposal_date
),
g AS (
  SELECT cutoff, policy, agent, coalesce(bool_or(buyer = agent), FALSE) AS self_owned,
         coalesce(bool_or(buyer IS NOT NULL AND NOT buyer_dummy), FALSE) AS real_buyer
  FROM b GROUP BY cutoff, policy, agent
)
SELECT g.cutoff, g.policy, g.agent,
  CASE WHEN self_owned THEN 'SELF_OWNER'
       WHEN real_buyer AND NOT (starts_with(g.agent, '6999') OR coalesce(starts_with(a.name, 'DUMMY'), FALSE))
       THEN 'CROSS_SALE' ELSE 'NONE' END AS label
FROM g LEFT JOIN ag a ON a.cutoff = g.cutoff AND a.agent = g.agent"""

AGENTS_NOT_SERVING_SQL = """
WITH ag AS (SELECT DISTINCT cutoff, agent FROM agents)
SELECT a.cutoff, a.agent FROM ag a
WHERE a.agent NOT IN (SELECT p.servicing_agent FROM premiums p WHERE p.cutoff = a.cutoff)"""

AGENT_FYP_PIVOT_SQL = "SELECT servicing_agent, " + ", ".join(
    f"CAST(coalesce(SUM(fyp) FILTER (WHERE cutoff = DATE '{c}'), 0) AS DECIMAL(38,2)) AS m{c.year}_{c.month:02d}"
    for c in FYP_PIVOT_CUTOFFS) + f"""
FROM premiums WHERE servicing_agent IS NOT NULL
  AND cutoff IN ({", ".join(f"DATE '{c}'" for c in FYP_PIVOT_CUTOFFS)})
GROUP BY servicing_agent"""

SPLIT_BY_PERIOD_SQL = "SELECT cutoff, policy, product_code, fyp FROM premiums"
