"""Invariants over the stored tables: unique grain, plan shape, partition independence."""

from __future__ import annotations

import pytest

from ledgerflow.jobs import agency, lending


PLAN_CHECKED = [lending.cycle_rollback_flags, lending.account_collections_summary, lending.indue_monitor, lending.overdue_monitor,
                lending.allocation_payments, agency.team_kpi, agency.individual_kpi, agency.commission_carry_forward,
                agency.rookie_progress, agency.cross_sale_check]


@pytest.mark.parametrize("job", PLAN_CHECKED, ids=[j.__name__ for j in PLAN_CHECKED])
def test_plans_have_no_cartesian_product_or_python(spark, tables_dir, job):
    plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


@pytest.mark.parametrize("job", [lending.cycle_payment_status, agency.team_production, lending.allocation_payments],
                         ids=["cycle_payment_status", "team_production", "allocation_payments"])
def test_results_do_not_depend_on_partition_count(spark, tables_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in job(spark, tables_dir).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
