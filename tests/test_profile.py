"""Column profile against reference SQL, and exact order statistics against sorting."""

from __future__ import annotations

import numpy as np

from ledgerflow.jobs.tables_profile import profile_table
from ledgerflow.operators.profile import order_statistics
from ledgerflow.operators.profile_sql import PROFILE_PAYMENTS_SQL
from tests.helpers import assert_same_rows, run_sql


def test_profile_matches_reference_sql(spark, tables_dir):
    assert_same_rows(profile_table(spark, tables_dir), run_sql(tables_dir, PROFILE_PAYMENTS_SQL))


def test_order_statistics_with_heavy_repeats(spark):
    rng = np.random.default_rng(3)
    a = np.concatenate([np.zeros(500), rng.normal(size=300)])
    b = rng.integers(0, 5, size=77).astype(float)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b]
    df = spark.createDataFrame(rows, "column string, value double").repartition(5)
    wanted = {"a": [0, 1, 400, 799], "b": [0, 38, 76]}
    got = {(r.column, r.rank): r.value for r in order_statistics(df, wanted).collect()}
    sa, sb = np.sort(a), np.sort(b)
    assert got == {**{("a", r): sa[r] for r in wanted["a"]}, **{("b", r): sb[r] for r in wanted["b"]}}
