"""Collections reports against reference SQL over the stored tables."""

from __future__ import annotations

import pytest

from ledgerflow.jobs import lending
from ledgerflow.plans.lending import collections_sql as ref
from tests.helpers import assert_same_rows, run_sql

CASES = [
    (lending.daily_payment_split, ref.DAILY_PAYMENT_SPLIT_SQL),
    (lending.cycle_payment_status, ref.CYCLE_PAYMENT_STATUS_SQL),
    (lending.cycle_status_by_month, ref.CYCLE_STATUS_BY_MONTH_SQL),
    (lending.promise_to_pay, ref.PROMISE_TO_PAY_SQL),
    (lending.ptp_monthly, ref.PTP_MONTHLY_SQL),
    (lending.latest_bucket, ref.LATEST_BUCKET_SQL),
    (lending.account_collections_summary, ref.ACCOUNT_COLLECTIONS_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), run_sql(tables_dir, sql))


def test_status_counts_add_up(spark, tables_dir):
    by_month = lending.cycle_status_by_month(spark, tables_dir).toPandas()
    assert (by_month.covered + by_month.partly_paid + by_month.unpaid == by_month.cycles).all()
