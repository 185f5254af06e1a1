"""Reference SQL (DuckDB dialect) for the agency structure and production reports.

The hierarchy is walked here with a recursive CTE that tracks the visited path, which
states the same ancestors as the doubling walk used by the Spark plan.
"""

from ledgerflow.plans.agency.production import (ALWAYS_NEGATIVE, BASE_PRODUCTS, CANCELLED,
                                                CANCELLED_SINCE_PREVIOUS)
from ledgerflow.plans.agency.structure import (EARLY_PERIOD_STARTS, FC_ALIASES, IN_HOUSE_AREAS,
                                               LEADER_GRADES)


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


_PERIOD_CASES = " ".join(f"WHEN cutoff = DATE '{c}' THEN DATE '{s}'" for c, s in EARLY_PERIOD_STARTS)

# Snapshot agents, reporting edges and folded grades.
AGENTS_CTE = f"""
ag AS (SELECT DISTINCT ON (cutoff, agent) * FROM agents),
edges AS (
  SELECT cutoff, agent,
    CASE WHEN trim(parent_supervisor_code) <> '' AND trim(parent_supervisor_label) <> ''
         THEN parent_supervisor_code
         WHEN trim(supervisor_code) <> '' THEN supervisor_code END AS superior,
    CASE WHEN trim(parent_supervisor_code) <> '' AND trim(parent_supervisor_label) <> ''
         THEN parent_supervisor_label
         WHEN trim(supervisor_label) <> '' THEN supervisor_label END AS label
  FROM ag
),
gr AS (SELECT cutoff, agent, CASE WHEN grade IN ({_in(FC_ALIASES)}) THEN 'FC' ELSE grade END AS grade
       FROM ag)"""

REPORTING_EDGES_SQL = f"""WITH {AGENTS_CTE}
SELECT cutoff, agent, superior, substring(label, 1, 2) AS superior_grade,
       CASE WHEN len(string_split(label, '-')) >= 2 THEN string_split(label, '-')[2] END AS superior_name
FROM edges"""

BUSINESS_CALENDAR_SQL = f"""
SELECT cutoff, CASE {_PERIOD_CASES} ELSE CAST(date_trunc('month', cutoff) AS DATE) END AS period_start,
       CAST(date_trunc('quarter', cutoff) AS DATE) AS quarter_start,
       cutoff = last_day(cutoff) AS is_month_end
FROM (SELECT DISTINCT cutoff FROM agents)"""

# Ancestors by a recursive walk that refuses to revisit a node.
ANCESTORS_CTE = AGENTS_CTE + """,
walk AS (
  WITH RECURSIVE w(cutoff, agent, ancestor, depth, path) AS (
    SELECT cutoff, agent, superior, 1, [agent, superior] FROM edges
    WHERE superior IS NOT NULL AND superior <> agent
    UNION ALL
    SELECT w.cutoff, w.agent, e.superior, w.depth + 1, list_append(w.path, e.superior)
    FROM w JOIN edges e ON e.cutoff = w.cutoff AND e.agent = w.ancestor
    WHERE e.superior IS NOT NULL AND NOT list_contains(w.path, e.superior) AND w.depth < 13
  )
  SELECT cutoff, agent, ancestor, MIN(depth) AS depth FROM w GROUP BY cutoff, agent, ancestor
)"""

HIERARCHY_ANCESTORS_SQL = f"WITH {ANCESTORS_CTE}\nSELECT * FROM walk"

_NEAREST = ",\n".join(
    f"arg_min(w.ancestor, w.depth) FILTER (WHERE a.grade = '{g}') AS n_{g.lower()}"
    for g in LEADER_GRADES)

MANAGERS_CTE = ANCESTORS_CTE + f""",
near AS (
  SELECT w.cutoff, w.agent, {_NEAREST}
  FROM walk w JOIN gr a ON a.cutoff = w.cutoff AND a.agent = w.ancestor
  GROUP BY w.cutoff, w.agent
),
nm0 AS (
  SELECT g.cutoff, g.agent, g.grade,
    {", ".join(f"CASE WHEN g.grade = '{x}' THEN g.agent ELSE near.n_{x.lower()} END AS {x.lower()}"
               for x in LEADER_GRADES)}
  FROM gr g LEFT JOIN near ON near.cutoff = g.cutoff AND near.agent = g.agent
),
nm AS (
  SELECT *, CASE WHEN grade IN ({_in(LEADER_GRADES)}) THEN agent ELSE coalesce(fm, dm, rm, gm) END
         AS direct_leader
  FROM nm0
)"""

NEAREST_MANAGERS_SQL = f"WITH {MANAGERS_CTE}\nSELECT * FROM nm"

INDIRECT_WHOLE_GROUP_SQL = f"""WITH {MANAGERS_CTE}
SELECT nm.cutoff, nm.agent, nm.direct_leader,
       CASE WHEN sg.grade = lg.grade THEN e.superior END AS indirect_manager,
       coalesce(CASE WHEN sg.grade = lg.grade THEN e.superior END, nm.direct_leader) AS whole_group
FROM nm
LEFT JOIN edges e ON e.cutoff = nm.cutoff AND e.agent = nm.direct_leader
LEFT JOIN gr lg ON lg.cutoff = nm.cutoff AND lg.agent = nm.direct_leader
LEFT JOIN gr sg ON sg.cutoff = nm.cutoff AND sg.agent = e.superior"""

def segment_case(t: str = "") -> str:
    """The agent segment rule over columns of table alias ``t``."""
    return f"""CASE WHEN starts_with({t}name, 'DUMMY') THEN 'AL Trainee'
  WHEN contains({t}license_no, 'TAPSU') THEN 'Agent Trainee'
  WHEN contains({t}sfc, 'S') THEN 'SFC'
  WHEN {t}area IN ({_in(IN_HOUSE_AREAS)}) THEN 'In-house'
  WHEN {t}grade IN ({_in(LEADER_GRADES)}) THEN 'AL' ELSE 'FC' END"""


AGENT_SEGMENT_SQL = f"""WITH {AGENTS_CTE}
SELECT cutoff, agent, {segment_case()} AS segment,
       CAST(cutoff - appointed_date AS INTEGER) AS tenure_days,
       CASE WHEN cutoff - appointed_date < 30 THEN 30 WHEN cutoff - appointed_date < 60 THEN 60
            WHEN cutoff - appointed_date < 90 THEN 90 END AS rookie_band
FROM ag"""

AGENT_PREVIOUS_STATUS_SQL = f"""WITH {AGENTS_CTE},
cut AS (SELECT DISTINCT cutoff FROM ag),
prev AS (
  SELECT c.cutoff, (SELECT MAX(d.cutoff) FROM cut d
                    WHERE date_trunc('month', d.cutoff) = date_trunc('month', c.cutoff) - INTERVAL 1 MONTH)
         AS prev_cutoff
  FROM cut c WHERE c.cutoff = last_day(c.cutoff)
)
SELECT a.cutoff, a.agent, a.status, p.status AS previous_status
FROM ag a LEFT JOIN prev USING (cutoff) LEFT JOIN ag p ON p.cutoff = prev.prev_cutoff AND p.agent = a.agent"""

PREMIUM_PERIOD_SQL = """
SELECT cutoff, policy, product_code, transaction_name,
  coalesce(CASE WHEN policy_status = 'FL' OR ack_date IS NULL OR (applied_date + 1) - ack_date < 22
                THEN issued_date ELSE applied_date END, applied_date) AS period_date
FROM premiums"""

# Case count per (cutoff, policy).
COUNTS_CTE = f"""
pcut AS (SELECT DISTINCT cutoff FROM premiums),
pprev AS (
  SELECT c.cutoff, (SELECT MAX(d.cutoff) FROM pcut d
                    WHERE date_trunc('month', d.cutoff) = date_trunc('month', c.cutoff) - INTERVAL 1 MONTH)
         AS prev_cutoff
  FROM pcut c
),
seen AS (SELECT DISTINCT cutoff, policy FROM premiums),
scored AS (
  SELECT p.cutoff, p.policy,
    CASE WHEN (s.policy IS NOT NULL AND p.policy_status IN ({_in(CANCELLED_SINCE_PREVIOUS)}))
              OR p.policy_status IN ({_in(ALWAYS_NEGATIVE)}) THEN -1
         WHEN p.transaction_name = 'Contract Issue' THEN 1
         WHEN p.transaction_name = 'Freelook Cancellation' THEN -1 ELSE 0 END AS score
  FROM premiums p LEFT JOIN pprev v ON v.cutoff = p.cutoff
  LEFT JOIN seen s ON s.cutoff = v.prev_cutoff AND s.policy = p.policy
),
counts AS (SELECT cutoff, policy, SUM(DISTINCT score) AS case_count FROM scored GROUP BY cutoff, policy),
icc AS (
  SELECT x.cutoff, x.issuing_agent,
         COUNT(*) FILTER (WHERE c.case_count > 0) AS positive,
         COUNT(*) FILTER (WHERE c.case_count < 0) AS negative,
         COUNT(*) FILTER (WHERE c.case_count > 0) - COUNT(*) FILTER (WHERE c.case_count < 0) AS net
  FROM (SELECT DISTINCT cutoff, issuing_agent, policy FROM premiums) x
  JOIN counts c ON c.cutoff = x.cutoff AND c.policy = x.policy
  GROUP BY x.cutoff, x.issuing_agent
)"""

INDIVIDUAL_CASE_COUNT_SQL = f"WITH {COUNTS_CTE}\nSELECT * FROM icc"

FYP_CTE = COUNTS_CTE + """,
fy AS (
  SELECT p.cutoff, p.servicing_agent,
    CAST(coalesce(SUM(p.fyp + 0.1 * coalesce(p.topup, 0)) FILTER (WHERE NOT coalesce(c.case_count < 0, FALSE)), 0)
         AS DECIMAL(38,2)) AS fyp_plus,
    CAST(coalesce(SUM(p.fyp + 0.1 * coalesce(p.topup, 0)) FILTER (WHERE coalesce(c.case_count < 0, FALSE)), 0)
         AS DECIMAL(38,2)) AS fyp_minus,
    CAST(coalesce(SUM(p.ryp), 0) AS DECIMAL(38,2)) AS ryp
  FROM premiums p LEFT JOIN counts c ON c.cutoff = p.cutoff AND c.policy = p.policy
  WHERE p.servicing_agent IS NOT NULL
  GROUP BY p.cutoff, p.servicing_agent
)"""

FIRST_YEAR_PREMIUM_SQL = f"WITH {FYP_CTE}\nSELECT * FROM fy"

AFYP_CTE = FYP_CTE + """,
comp AS (SELECT * FROM policy_components WHERE cutoff = last_day(cutoff)),
ap AS (SELECT cutoff, policy, SUM(abs(coalesce(afyp, 0))) AS afyp_abs FROM comp GROUP BY cutoff, policy),
tp AS (SELECT cutoff, policy, SUM(coalesce(topup, 0)) AS topup FROM premiums GROUP BY cutoff, policy),
pol AS (
  SELECT ap.cutoff, ap.policy,
    CASE WHEN c.case_count > 0 THEN ap.afyp_abs + 0.1 * coalesce(tp.topup, 0)
         WHEN c.case_count < 0 THEN -(ap.afyp_abs + 0.1 * coalesce(tp.topup, 0)) ELSE 0 END AS v
  FROM ap LEFT JOIN tp ON tp.cutoff = ap.cutoff AND tp.policy = ap.policy
  LEFT JOIN counts c ON c.cutoff = ap.cutoff AND c.policy = ap.policy
),
afy AS (
  SELECT x.cutoff, x.agent, CAST(coalesce(SUM(pol.v), 0) AS DECIMAL(38,2)) AS afyp
  FROM (SELECT DISTINCT cutoff, agent, policy FROM comp) x
  LEFT JOIN pol ON pol.cutoff = x.cutoff AND pol.policy = x.policy
  GROUP BY x.cutoff, x.agent
)"""

ANNUALIZED_PREMIUM_SQL = f"WITH {AFYP_CTE}\nSELECT * FROM afy"


def _py2(actual: str, expected: str) -> str:
    return (f"round_even(least(CASE WHEN coalesce({expected}, 0) = 0 THEN 0.0 "
            f"ELSE CAST(coalesce({actual}, 0) AS DOUBLE) / CAST({expected} AS DOUBLE) END, 1.0), 4)")


PERSISTENCY_SQL = f"""
SELECT cutoff, agent, {_py2('SUM(actual_premium)', 'SUM(expected_premium)')} AS py2
FROM (SELECT DISTINCT ON (cutoff, agent) * FROM renewals) GROUP BY cutoff, agent"""

RIDER_CTE = COUNTS_CTE + f""",
rr AS (
  SELECT cutoff, issuing_agent,
    COUNT(*) FILTER (WHERE product_code IN ({_in(BASE_PRODUCTS)})) AS base,
    COUNT(*) FILTER (WHERE product_code NOT IN ({_in(BASE_PRODUCTS)})) AS riders
  FROM (SELECT DISTINCT p.cutoff, p.issuing_agent, p.policy, p.product_code FROM premiums p
        JOIN counts c ON c.cutoff = p.cutoff AND c.policy = p.policy AND c.case_count > 0)
  GROUP BY cutoff, issuing_agent
  HAVING base > 0
)"""

RIDER_RATIO_SQL = f"""WITH {RIDER_CTE}
SELECT *, round(CAST(riders AS DOUBLE) / base, 2) AS ratio FROM rr"""

# Team membership with the members' attributes and the cutoff's business period.
TEAM_CTE = MANAGERS_CTE + f""",
mem AS (
  SELECT cutoff, leader, agent AS member FROM (
    SELECT cutoff, agent, fm AS leader FROM nm UNION ALL SELECT cutoff, agent, dm FROM nm
    UNION ALL SELECT cutoff, agent, rm FROM nm UNION ALL SELECT cutoff, agent, gm FROM nm)
  WHERE leader IS NOT NULL
),
mrow AS (
  SELECT m.cutoff, m.leader, m.member, a.status, a.grade, a.appointed_date, a.terminated_date,
         {segment_case("a.")} AS segment,
         CASE {_PERIOD_CASES.replace("cutoff", "m.cutoff")} ELSE CAST(date_trunc('month', m.cutoff) AS DATE) END
         AS period_start
  FROM mem m JOIN ag a ON a.cutoff = m.cutoff AND a.agent = m.member
),
mp AS (
  SELECT cutoff, leader, COUNT(*) AS members,
    COUNT(*) FILTER (WHERE status = 'ACTIVE' AND segment = 'AL') AS al,
    COUNT(*) FILTER (WHERE status = 'ACTIVE' AND segment = 'FC') AS fc,
    COUNT(*) FILTER (WHERE status = 'ACTIVE' AND segment = 'SFC') AS sfc,
    COUNT(*) FILTER (WHERE status = 'ACTIVE' AND segment = 'In-house') AS in_house,
    COUNT(*) FILTER (WHERE status = 'ACTIVE' AND segment = 'Agent Trainee') AS agent_trainee,
    COUNT(*) FILTER (WHERE status = 'ACTIVE' AND segment = 'AL Trainee') AS al_trainee,
    COUNT(*) FILTER (WHERE status = 'ACTIVE' AND segment IN ('AL', 'FC')) AS manpower
  FROM mrow GROUP BY cutoff, leader
)"""

TEAM_MANPOWER_SQL = f"WITH {TEAM_CTE}\nSELECT * FROM mp"

TEAM_ATTRITION_SQL = f"""WITH {TEAM_CTE},
lv AS (
  SELECT cutoff, leader,
    COUNT(*) FILTER (WHERE terminated_date BETWEEN period_start AND cutoff AND segment = 'AL') AS leaver_al,
    COUNT(*) FILTER (WHERE terminated_date BETWEEN period_start AND cutoff AND segment = 'FC') AS leaver_fc
  FROM mrow GROUP BY cutoff, leader
)
SELECT lv.cutoff, lv.leader, leaver_al, leaver_fc, leaver_al + leaver_fc AS leavers,
  CASE WHEN mp.manpower + leaver_al + leaver_fc = 0 THEN 0.0
       ELSE round(CAST(leaver_al + leaver_fc AS DOUBLE) / (mp.manpower + leaver_al + leaver_fc), 4) END AS rate
FROM lv JOIN mp ON mp.cutoff = lv.cutoff AND mp.leader = lv.leader"""

TEAM_RECRUITMENT_SQL = f"""WITH {TEAM_CTE}, {COUNTS_CTE},
rc AS (
  SELECT r.cutoff, r.leader,
    COUNT(*) FILTER (WHERE r.member <> r.leader AND r.appointed_date BETWEEN r.period_start AND r.cutoff) AS recruits,
    COUNT(*) FILTER (WHERE r.member <> r.leader AND r.appointed_date BETWEEN r.period_start AND r.cutoff
                     AND r.grade IN ({_in(LEADER_GRADES)})) AS leader_recruits,
    COUNT(*) FILTER (WHERE r.member <> r.leader AND r.appointed_date BETWEEN r.period_start AND r.cutoff
                     AND coalesce(i.net, 0) > 0) AS active_recruits
  FROM mrow r LEFT JOIN icc i ON i.cutoff = r.cutoff AND i.issuing_agent = r.member
  GROUP BY r.cutoff, r.leader
)
SELECT *, CASE WHEN recruits = 0 THEN 0.0 ELSE round(CAST(active_recruits AS DOUBLE) / recruits, 4) END
       AS active_ratio
FROM rc"""

TEAM_PERSISTENCY_SQL = f"""WITH {TEAM_CTE},
ren AS (SELECT DISTINCT ON (cutoff, agent) * FROM renewals),
tp AS (
  SELECT m.cutoff, m.leader, SUM(r.actual_premium) AS a, SUM(r.expected_premium) AS e
  FROM (SELECT DISTINCT cutoff, leader, member FROM mem) m
  LEFT JOIN ren r ON r.cutoff = m.cutoff AND r.agent = m.member
  GROUP BY m.cutoff, m.leader
)
SELECT cutoff, leader, {_py2('a', 'e')} AS py2 FROM tp"""

TEAM_PRODUCTION_SQL = f"""WITH {TEAM_CTE}, {AFYP_CTE},
rr AS (
  SELECT cutoff, issuing_agent,
    COUNT(*) FILTER (WHERE product_code IN ({_in(BASE_PRODUCTS)})) AS base,
    COUNT(*) FILTER (WHERE product_code NOT IN ({_in(BASE_PRODUCTS)})) AS riders
  FROM (SELECT DISTINCT p.cutoff, p.issuing_agent, p.policy, p.product_code FROM premiums p
        JOIN counts c ON c.cutoff = p.cutoff AND c.policy = p.policy AND c.case_count > 0)
  GROUP BY cutoff, issuing_agent HAVING base > 0
),
tm AS (
  SELECT r.cutoff, r.leader,
    CAST(coalesce(SUM(i.net), 0) AS BIGINT) AS cc,
    CAST(coalesce(SUM(rr.base), 0) AS BIGINT) AS base,
    CAST(coalesce(SUM(rr.riders), 0) AS BIGINT) AS riders,
    CAST(coalesce(SUM(afy.afyp), 0) AS DECIMAL(38,2)) AS afyp,
    CAST(coalesce(SUM(fy.fyp_plus + fy.fyp_minus), 0) AS DECIMAL(38,2)) AS fyp,
    COUNT(*) FILTER (WHERE coalesce(i.net, 0) > 0) AS active
  FROM mrow r
  LEFT JOIN icc i ON i.cutoff = r.cutoff AND i.issuing_agent = r.member
  LEFT JOIN rr ON rr.cutoff = r.cutoff AND rr.issuing_agent = r.member
  LEFT JOIN afy ON afy.cutoff = r.cutoff AND afy.agent = r.member
  LEFT JOIN fy ON fy.cutoff = r.cutoff AND fy.servicing_agent = r.member
  GROUP BY r.cutoff, r.leader
)
SELECT tm.*,
  CASE WHEN tm.base = 0 THEN 0.0 ELSE round(CAST(tm.riders AS DOUBLE) / tm.base, 4) END AS rider_ratio,
  CASE WHEN mp.manpower = 0 THEN 0.0 ELSE round(CAST(tm.active AS DOUBLE) / mp.manpower, 4) END AS active_ratio,
  CASE WHEN tm.cc = 0 THEN 0.0 ELSE round(CAST(tm.afyp AS DOUBLE) / tm.cc, 2) END AS case_size,
  CASE WHEN tm.active = 0 THEN 0.0 ELSE round(CAST(tm.cc AS DOUBLE) / tm.active, 2) END AS cases_per_active
FROM tm JOIN mp ON mp.cutoff = tm.cutoff AND mp.leader = tm.leader"""
