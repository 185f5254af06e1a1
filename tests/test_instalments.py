"""Repayment plans, roll rates, cure report and restructuring flags on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.plans.lending import collections, instalments, mart

D = dt.date
AGING = "account string, day date, aging_bucket string, outstanding_principal int, days_past_due int"


def test_overdue_recovery(spark):
    plans = [("a", 1, 100, 100), ("a", 2, 100, 150), ("a", 2, 100, 150), ("b", 1, 100, None), ("b", 2, 100, 50), ("c", 1, 0, 30), ("d", 1, 10, None)]
    states = [("a", D(2024, 1, 1), "2a", 1, 12), ("a", D(2024, 1, 9), "1a1", 1, 0), ("b", D(2024, 1, 9), "1a1", 1, 30), ("x", D(2024, 1, 9), None, 1, 99)]
    got = instalments.overdue_recovery(spark.createDataFrame(plans, "account string, term int, committed_amount int, amount_paid int"),
                                       spark.createDataFrame(states, AGING))
    assert sorted(map(tuple, got.collect())) == [
        ("a", 250, 200, 1.25, 1, 0, 1, 12, 1, 1, 0), ("b", 50, 200, 0.25, 0, 1, 0, 30, 1, 1, 1),
        ("c", 30, 0, None, 0, 0, 0, None, 0, 0, 0), ("d", 0, 10, 0, 0, 0, 0, None, 0, 0, 0)]


def test_roll_rates(spark):
    """February closes on its last stored day; nothing is stored in April, so March has no rows."""
    rows = [("a", D(2024, 1, 31), "1a1", 10, 0), ("b", D(2024, 1, 31), "1a1", 30, 0), ("c", D(2024, 1, 31), None, 0, 0), ("a", D(2024, 1, 30), "2a", 99, 0),
            ("a", D(2024, 2, 27), "1a2", 10, 0), ("a", D(2024, 2, 27), "1a2", 10, 0), ("c", D(2024, 2, 26), "1a1", 5, 0), ("a", D(2024, 3, 5), "1a1", 1, 0), ("a", D(2024, 5, 5), "1a1", 1, 0)]
    got = collections.bucket_roll_rates(spark.createDataFrame(rows, AGING)).collect()
    assert sorted(map(tuple, got)) == [
        (D(2024, 1, 1), "1a1", "1a2", 1, 10, 0.5, 0.25), (D(2024, 1, 1), "1a1", "GONE", 1, 30, 0.5, 0.75),
        (D(2024, 1, 1), "UNKNOWN", "GONE", 1, 0, 1.0, None), (D(2024, 2, 1), "1a2", "1a1", 1, 10, 1.0, 1.0)]


def test_cure_report_groups_add_up(spark, tables_dir):
    rows = [(D(2024, 1, 1), g, s, i % 2, i % 3 == 0, 0, None if i == 4 else 10 * i, 5 * (i % 2)) for i, (g, s) in enumerate([("M1", "A0"), ("M1", "AR"), ("M2", "AR")] * 4)]
    table = spark.createDataFrame([(*r[:4], int(r[4]), *r[5:]) for r in rows], "invoice_month date, `group` string, segment string, rb_ac int, ar_collections int, "
                                  "rb_collections int, principal_prev_day int, rb_os int")
    got = {(r.group, r.segment): r for r in mart.collections_cure_report(table).collect()}
    whole = got.pop(("ALL", "ALL"))
    assert len(got) == 3 and whole.invoice_month == "2024-01"
    for c in ("cycles", "cured", "allocated", "settled_allocated", "principal", "cured_principal"):
        assert whole[c] == sum(r[c] for r in got.values())
    assert (whole.cycles, whole.cure_rate) == (12, 0.5) and abs(whole.principal_cure_rate - 30 / 620) < 1e-12


def test_restructuring_flag_is_never_null(spark):
    days = [(None, None), (D(2024, 3, 1), None), (D(2024, 3, 1), D(2024, 5, 1)), (D(2024, 3, 1), D(2024, 3, 20))]
    accounts = spark.createDataFrame([(str(i), None, *d) for i, d in enumerate(days)],
                                     "account string, write_off_date date, restructure_approved_date date, restructure_end_date date")
    invoices = spark.createDataFrame([(i, str(i), D(2024, 3, 5), D(2024, 3, 9), 1, 1, None, None) for i in range(4)], "invoice_id long, account string, invoice_date date, "
                                     "due_date date, min_amount_due int, total_amount_due int, is_mad_paid boolean, is_tad_paid boolean")
    aging = accounts.select("account", F.lit(D(2024, 3, 5)).alias("day"), F.lit("1a1").alias("aging_bucket"), F.lit(1).alias("outstanding_principal"))
    got = collections.invoice_cycle_base(invoices, aging, accounts).collect()
    assert {r.account: r.is_restructured for r in got} == {"0": False, "1": False, "2": True, "3": False}


def test_overdue_terms_carry_their_own_payments(spark):
    """An early payment has no days past due; the team's allocation must end within the term."""
    terms = [("a", D(2024, 1, 2), t, 3, d, 100, 300, paid, on) for t, d, paid, on in [
        (1, D(2024, 1, 10), 100, D(2024, 1, 8)), (2, D(2024, 2, 10), 40, D(2024, 2, 21)), (3, D(2024, 3, 10), None, None)]]
    plans = spark.createDataFrame(terms + terms[:1], "account string, approved_date date, term int, total_terms int, committed_date date, "
                                  "committed_amount int, outstanding_principal int, amount_paid int, payment_date date")
    aging = spark.createDataFrame([("a", D(2024, 1, 2), "2a", 1, 40), ("a", D(2024, 1, 3), "3a", 1, 40)], AGING)
    teams = spark.createDataFrame([("a", "One", D(2024, 2, 9)), ("a", "Two ", D(2024, 2, 10)), ("a", "Three", D(2024, 3, 1))], "account string, team string, end_date date")
    calls = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 10, 9), "ptp")], "call_id long, account string, call_date timestamp, action_code string")
    got = {r.term_no: r for r in instalments.overdue_monitor(plans, aging, teams, calls).collect()}
    assert [(r.payment_status, r.days_past_due, r.dpd_10, r.allocated_team, r.bucket_at_approval, r.ptp_calls) for _, r in sorted(got.items())] == [
        ("FULL", None, 0, "One", "2a", 1), ("PARTIAL", 11, 1, "Two", "2a", None), ("UNPAID", None, 0, None, "2a", None)]
