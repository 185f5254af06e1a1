"""Agency structure and production reports against reference SQL over the stored tables."""

from __future__ import annotations

import pytest

from ledgerflow.jobs import agency
from ledgerflow.plans.agency import agency_sql as ref
from tests.helpers import assert_same_rows, run_sql

CASES = [
    (agency.business_calendar, ref.BUSINESS_CALENDAR_SQL),
    (agency.reporting_edges, ref.REPORTING_EDGES_SQL),
    (agency.hierarchy_ancestors, ref.HIERARCHY_ANCESTORS_SQL),
    (agency.nearest_managers, ref.NEAREST_MANAGERS_SQL),
    (agency.indirect_whole_group, ref.INDIRECT_WHOLE_GROUP_SQL),
    (agency.agent_segment, ref.AGENT_SEGMENT_SQL),
    (agency.agent_previous_status, ref.AGENT_PREVIOUS_STATUS_SQL),
    (agency.premium_period, ref.PREMIUM_PERIOD_SQL),
    (agency.individual_case_count, ref.INDIVIDUAL_CASE_COUNT_SQL),
    (agency.first_year_premium, ref.FIRST_YEAR_PREMIUM_SQL),
    (agency.annualized_premium, ref.ANNUALIZED_PREMIUM_SQL),
    (agency.persistency, ref.PERSISTENCY_SQL),
    (agency.rider_ratio, ref.RIDER_RATIO_SQL),
    (agency.team_manpower, ref.TEAM_MANPOWER_SQL),
    (agency.team_recruitment, ref.TEAM_RECRUITMENT_SQL),
    (agency.team_attrition, ref.TEAM_ATTRITION_SQL),
    (agency.team_persistency, ref.TEAM_PERSISTENCY_SQL),
    (agency.team_production, ref.TEAM_PRODUCTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), run_sql(tables_dir, sql))
