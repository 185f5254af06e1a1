"""Commission marks, welcome calls and director targets on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.plans.agency import commission, directors

D = dt.date
MID, END = D(2024, 3, 15), D(2024, 3, 31)


def test_tenure_runs_from_trainee_appointment_to_first_cutoff(spark):
    def agent(code, trainee, cutoff):
        return cutoff, code, "ACTIVE", D(2020, 1, 1), trainee, None

    agents = spark.createDataFrame(
        [agent(code, day, cutoff) for code, day in (("old", D(2023, 1, 14)), ("new", D(2023, 1, 20))) for cutoff in (MID, END)],
        "cutoff date, agent string, status string, appointed_date date, trainee_appointed_date date, terminated_date date")
    lines = spark.createDataFrame(
        [(END, code, f"P-{code}", "IF", D(2024, 3, 20), D(2024, 3, 18), D(2024, 3, 25), 100.0, 10.0, 0.0) for code in ("old", "new")],
        "cutoff date, agent string, policy string, policy_status string, issued_date date, applied_date date, "
        "receipt_date date, premium double, fyc double, ryc double")
    premiums = spark.createDataFrame([(END, f"P-{code}", D(2024, 3, 25)) for code in ("old", "new")],
                                     "cutoff date, policy string, ack_date date")
    renewals = spark.createDataFrame([(END, code, 9.0, 10.0) for code in ("old", "new")],
                                     "cutoff date, agent string, actual_premium double, expected_premium double")
    got = commission.commission_cutoff_status(lines, agents, premiums, renewals)
    # Fourteen months after 20 January 2023 lie between the two cutoffs: too late for early pay.
    assert {r.agent: (r.days, r.mark) for r in got.collect()} == {"old": (7, "A"), "new": (7, "B")}


def test_welcome_calls_of_all_cutoffs(spark):
    failed = commission.WELCOME_CALL_FAILED
    policies = spark.createDataFrame([(MID, "P1", "a", MID, failed), (END, "P2", "a", END, failed + " "), (END, "P3", "a", END, None)],
                                     "cutoff date, policy string, agent string, call_date date, result string")
    agents = spark.createDataFrame([(MID, "b", MID, failed)], "cutoff date, agent string, call_date date, result string")
    got = commission.welcome_call_results(policies, agents).collect()
    assert sorted((r.cutoff, r.sheet, r.policy or "", r.outcome) for r in got) == [
        (MID, "AGENT", "", "Fail"), (MID, "POLICY", "P1", "Fail"), (END, "POLICY", "P2", "Success"), (END, "POLICY", "P3", "Success")]


def test_new_directors_targets_are_raised(spark):
    rows = [("ZD", D(2023, 8, 16)), ("ZD", D(2023, 9, 16)), ("ZD", D(2024, 3, 15)), ("ZD", D(2024, 3, 16)), ("SZD", D(2023, 9, 16)), ("ZD", None)]
    df = spark.createDataFrame(rows, "grade string, appointed date")
    target = directors.join_date_target(F.col("grade"), F.lit(1), F.col("appointed"), D(2024, 3, 1))
    assert [r[0] for r in df.select(target).collect()] == [100_000_001, 150_000_001, 50_000_001, 1, 1, 1]
