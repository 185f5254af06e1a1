"""Agent payouts, recruitment ranks and conversion outcomes, on small made-up rows and as sums of their sources."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.dates import is_month_end
from ledgerflow.jobs import agency, lending
from ledgerflow.plans.agency import bonuses, directors
from ledgerflow.plans.lending import instalments

D = dt.date
MID, END, FEB = D(2024, 3, 15), D(2024, 3, 31), D(2024, 2, 29)


def test_payout_adds_the_parts_of_a_month(spark):
    statuses = spark.createDataFrame(
        [(MID, "a", 10, 1), (END, "a", 5, None), (END, "a", 5, None), (END, None, 99, 0), (FEB, "b", 0, 0)],
        "cutoff date, agent string, fyc_paid int, ryc_paid int")
    persistency = spark.createDataFrame([(END, "a", Decimal("0.25")), (END, "c", None)], "cutoff date, agent string, bonus decimal(38,4)")
    quarterly = spark.createDataFrame([(D(2024, 1, 1), "a", 100), (D(2023, 10, 1), "a", 7)], "quarter_start date, agent string, bonus int")
    rookies = spark.createDataFrame([(MID, "a", 1000), (END, "a", None), (FEB, "b", 1000)], "cutoff date, agent string, award int")
    got = {(r.month, r.agent): tuple(r)[2:] for r in bonuses.agent_payout(statuses, persistency, quarterly, rookies).collect()}
    assert got == {(D(2024, 3, 1), "a"): (21, Decimal("0.25"), 100, 0, Decimal("121.25")), (D(2024, 3, 1), "c"): (0, 0, 0, 0, 0),
                   (D(2024, 2, 1), "b"): (0, 0, 0, 1000, 1000), (D(2023, 12, 1), "a"): (0, 0, 7, 0, 7)}
    none = bonuses.agent_payout(*(t.limit(0) for t in (statuses, persistency, quarterly, rookies)))
    assert none.isEmpty()


def test_payout_loses_no_money(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    paid = agency.agent_payout(spark, tables_dir).cache()
    assert paid.groupBy("month", "agent").count().where("count > 1").isEmpty()

    def total(rows, column):
        return rows.where("agent IS NOT NULL").agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]

    status = agency.commission_status(spark, tables_dir)
    rookies = agency.rookie_bonus(spark, tables_dir).where(is_month_end("cutoff"))
    assert total(paid, "commission") == total(status, "fyc_paid") + total(status, "ryc_paid") > 0
    assert total(paid, "persistency_bonus") == total(agency.persistency_bonus(spark, tables_dir), "bonus")
    assert total(paid, "rookie_bonus") == total(rookies, "award")
    quarter = agency.quarterly_bonus(spark, tables_dir)
    assert total(paid.where("month = '2024-03-01'"), "quarterly_bonus") == total(quarter, "bonus")
    assert paid.where("total <> commission + persistency_bonus + quarterly_bonus + rookie_bonus").isEmpty()


def test_directors_rank_within_quarter_and_grade(spark):
    jan, feb, apr = D(2024, 1, 1), D(2024, 2, 1), D(2024, 4, 1)
    recruitment = spark.createDataFrame(
        [(jan, "d1", 2, 0, 5, 1), (feb, "d1", 1, 1, 5, 1), (jan, "d2", 3, 0, 1, 2), (jan, "d3", 3, 0, 1, 2), (jan, "d4", 9, 0, 9, 9),
         (jan, "d5", 9, 0, 9, 9), (jan, "d6", 0, 0, 0, 0), (apr, "d1", 1, 0, 0, 0)],
        "month date, director string, recruits int, leavers int, cases int, active_agents int")
    listed = spark.createDataFrame(
        [(jan, "d1", "Old", "ZD", "ACTIVE"), (feb, "d1", "New", "SZD", "ACTIVE"), (jan, "d2", "B", "SZD", "ACTIVE"), (jan, "d3", "C", "SZD", "ACTIVE"),
         (jan, "d4", "D", "SZD", "ACTIVE"), (feb, "d4", "D", "SZD", "TERMINATED"), (jan, "d6", "F", "ASZD", "ACTIVE"), (apr, "d1", "New", "SZD", "ACTIVE")],
        "month date, director string, name string, grade string, status string")
    top = directors.top_recruiting_directors(recruitment, listed, k=2).collect()
    assert sorted(tuple(r)[:6] for r in top) == [
        (jan, "ASZD", 1, "d6", "F", 0), (jan, "SZD", 1, "d1", "New", 3), (jan, "SZD", 2, "d2", "B", 3), (apr, "SZD", 1, "d1", "New", 1)]
    # d1 leads by cases and d2 comes before d3 by code; d4 has left and d5 is not listed.
    third = directors.top_recruiting_directors(recruitment, listed).where("rank = 3").collect()
    assert [(r.director, r.recruits, r.leavers, r.cases, r.active_agents) for r in third] == [("d3", 3, 0, 1, 2)]


def test_ranked_recruits_equal_the_monthly_reports(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    top = agency.top_recruiting_directors(spark, tables_dir, k=10_000).where("quarter_start = '2024-01-01'")
    months = [agency.director_recruitment(spark, tables_dir, D(2024, m, 1)) for m in (1, 2, 3)]
    monthly = months[0].unionByName(months[1]).unionByName(months[2]).groupBy("director").agg(
        *[F.sum(c).alias(f"sum_{c}") for c in ("recruits", "leavers", "cases", "active_agents")])
    both = top.join(monthly, "director", "left")
    assert both.count() > 0
    assert both.where("NOT (recruits <=> sum_recruits AND leavers <=> sum_leavers AND cases <=> sum_cases AND active_agents <=> sum_active_agents)").isEmpty()


def test_conversion_recovery_is_a_ratio_of_sums(spark):
    indue = spark.createDataFrame(
        [("c1", 100, 100, 1.0, 1, 1, 0, 0, 0), ("c1", 300, 20, 0.0667, 0, 0, 1, 1, 0), ("c2", None, 50, None, 0, 0, 1, 0, 0)],
        "card_account string, balance int, paid int, recovery_ratio double, full_recovery int, rolled_back int, "
        "worst_dpd_1 int, worst_dpd_10 int, worst_dpd_30 int")
    overdue = spark.createDataFrame(
        [("p1", 0, 0, None, 0, 0, 0, 0, 0, 0)],
        "account string, paid_total int, committed_total int, recovery double, full_paid int, any_paid int, rolled_back int, "
        "dpd_1_ever int, dpd_10_ever int, dpd_30_ever int")
    accounts = spark.createDataFrame([("c1", D(2024, 1, 9)), ("c2", D(2024, 2, 9))], "account string, conversion_date date")
    plans = spark.createDataFrame([("p1", D(2024, 2, 1)), ("p1", D(2024, 1, 31))], "account string, approved_date date")
    got = sorted(tuple(r) for r in instalments.conversion_report(indue, overdue, accounts, plans).collect())
    assert got == [("INDUE", "2024-01", 2, 1, 1, 1, 1, 1, 0, 120, 400, 0.3), ("INDUE", "2024-02", 1, 0, 0, 0, 1, 0, 0, 50, 0, None),
                   ("OVERDUE", "2024-01", 1, 0, 0, 0, 0, 0, 0, 0, 0, None)]


def test_every_conversion_counts_once(spark, tables_dir):
    counted = {r.program: r.n for r in lending.conversion_report(spark, tables_dir).groupBy("program").agg(F.sum("conversions").alias("n")).collect()}
    assert counted == {"INDUE": lending.conversion_recovery(spark, tables_dir).count(), "OVERDUE": lending.overdue_recovery(spark, tables_dir).count()}
