"""Commission status, bonus bases, contract checks and snapshot utilities against
reference SQL over the stored tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from ledgerflow.jobs import agency
from ledgerflow.plans.agency import commission
from ledgerflow.plans.agency import settlement_sql as ref
from ledgerflow.sources.tables import if_stored
from tests.helpers import assert_same_rows, run_sql

CASES = [
    (agency.commission_status, ref.COMMISSION_STATUS_SQL),
    (agency.persistency_bonus, ref.PERSISTENCY_BONUS_SQL),
    (agency.quarterly_bonus, ref.QUARTERLY_BONUS_SQL),
    (agency.referral_bonus_base, ref.REFERRAL_BONUS_BASE_SQL),
    (agency.initial_premium, ref.INITIAL_PREMIUM_SQL),
    (agency.cross_sale_check, ref.CROSS_SALE_CHECK_SQL),
    (agency.agents_not_serving, ref.AGENTS_NOT_SERVING_SQL),
    (agency.agent_fyp_pivot, ref.AGENT_FYP_PIVOT_SQL),
    (agency.split_by_period, ref.SPLIT_BY_PERIOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), run_sql(tables_dir, sql))


def test_pending_commissions_wait_for_the_second_cutoff(spark):
    rows = [("2024-01-15", "p1", "A"), ("2024-01-15", "p2", "B"), ("2024-01-31", "p2", "A"),
            ("2024-02-15", "p3", "B"), ("2024-02-15", "p4", "A")]
    marks = spark.createDataFrame(rows, "cutoff string, policy string, mark string").selectExpr(
        "date(cutoff) cutoff", "policy", "mark", "date(cutoff) calculation_period", "date(cutoff) receipt_date")
    found = commission.commission_carry_forward(marks)
    assert sorted((str(r.cutoff), r.policy, r.mark) for r in found.collect()) == [
        ("2024-01-15", "p1", "A"), ("2024-01-31", "p2", "A"), ("2024-02-15", "p3", "B"), ("2024-02-15", "p4", "A")]


def test_only_a_missing_path_counts_as_not_stored(spark, tmp_path):
    assert if_stored(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    with pytest.raises(AnalysisException):
        if_stored(lambda: spark.range(1).select("absent"))
