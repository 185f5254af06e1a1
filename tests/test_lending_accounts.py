"""Account-level lending jobs, allocations and recent-cycle reports against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import lending
from ledgerflow.plans.lending import accounts
from ledgerflow.plans.lending import accounts_sql as ref
from ledgerflow.plans.lending import mart_sql as mart_ref
from ledgerflow.sources.tables import read_table
from tests.helpers import assert_same_rows, run_sql

CASES = [
    (lending.conversion_accounts, ref.CONVERSION_ACCOUNTS_SQL),
    (lending.payments_quarantine, ref.PAYMENTS_QUARANTINE_SQL),
    (lending.account_state_upsert, ref.ACCOUNT_STATE_UPSERT_SQL),
    (lending.calls_page, ref.CALLS_PAGE_SQL),
    (lending.allocation_payments, ref.ALLOCATION_PAYMENTS_SQL),
    (lending.allocation_counts, ref.ALLOCATION_COUNTS_SQL),
    (lending.allocation_priority_union, ref.ALLOCATION_PRIORITY_UNION_SQL),
    (lending.invoice_cycle_base, ref.INVOICE_CYCLE_BASE_SQL),
    (lending.cycle_risk_segment, ref.CYCLE_RISK_SEGMENT_SQL),
    (lending.cycle_rollback_flags, ref.CYCLE_ROLLBACK_FLAGS_SQL),
    (lending.cycle_score_vintage, ref.CYCLE_SCORE_VINTAGE_SQL),
    (lending.cycle_allocation_flags, mart_ref.CYCLE_ALLOCATION_FLAGS_SQL),
    (lending.instalment_schedule, mart_ref.INSTALMENT_SCHEDULE_SQL),
    (lending.instalment_payment_status, mart_ref.INSTALMENT_PAYMENT_STATUS_SQL),
    (lending.conversion_recovery, mart_ref.CONVERSION_RECOVERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), run_sql(tables_dir, sql))


def test_state_upsert_is_idempotent_and_batch_independent(spark, tables_dir):
    aging = read_table(spark, tables_dir, "aging_daily")
    all_at_once = accounts.upsert_state(None, aging)
    first = aging.where(F.col("day") < "2024-01-01")
    second = aging.where(F.col("day") >= "2024-01-01")
    staged = accounts.upsert_state(accounts.upsert_state(None, first), second)
    rerun = accounts.upsert_state(staged, second)
    expected = sorted(all_at_once.collect())
    assert sorted(staged.collect()) == expected
    assert sorted(rerun.collect()) == expected


def test_term_bands_at_bounds(spark):
    rows = [(1_999_999.99,), (2_000_000.0,), (5_000_000.0,), (5_000_000.01,), (100_000_000.0,),
            (100_000_000.01,), (None,)]
    df = spark.createDataFrame(rows, "v double")
    from ledgerflow.functions.tiers import band_closed_ranges

    got = [r[0] for r in df.select(band_closed_ranges(F.col("v"), accounts.INSTALMENT_TERMS)).collect()]
    assert got == [None, 3, 3, 6, 36, None, None]
