"""Insurance-agency report entry points: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.agency import bonuses, commission, contracts, directors, snapshots, teams
from ledgerflow.plans.agency import production as prod
from ledgerflow.plans.agency import structure as st
from ledgerflow.session import materialize, scratch_path
from ledgerflow.sources.tables import read_sheet, read_table, read_tables, tables

#: Month that the director reports cover unless another is asked for.
REPORT_MONTH = dt.date(2024, 3, 1)


def business_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.business_calendar(tables(spark, tables_dir)("agents"))


def reporting_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.reporting_edges(tables(spark, tables_dir)("agents"))


def hierarchy_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.hierarchy_ancestors(st.grade_paths(tables(spark, tables_dir)("agents")))


def nearest_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    agents = tables(spark, tables_dir)("agents")
    return st.nearest_managers(agents, st.grade_paths(agents))


def indirect_whole_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    agents = tables(spark, tables_dir)("agents")
    return st.indirect_whole_group(agents, st.nearest_managers(agents, st.grade_paths(agents)))


def agent_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.agent_segment(tables(spark, tables_dir)("agents"))


def agent_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    agents = tables(spark, tables_dir)("agents")
    return st.agent_structure(agents, st.grade_paths(agents))


def agent_previous_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.agent_previous_status(tables(spark, tables_dir)("agents"))


def premium_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prod.premium_period(tables(spark, tables_dir)("premiums"))


def individual_case_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prod.individual_case_count(tables(spark, tables_dir)("premiums"))


def first_year_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prod.first_year_premium(tables(spark, tables_dir)("premiums"))


def annualized_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return prod.annualized_premium(t("policy_components"), t("premiums"))


def persistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prod.persistency(tables(spark, tables_dir)("renewals"))


def rider_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prod.rider_ratio(tables(spark, tables_dir)("premiums"))


def individual_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return teams.individual_kpi(t("agents"), t("premiums"), t("policy_components"), t("renewals"))


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    agents = tables(spark, tables_dir)("agents")
    return teams.member_rows(agents, st.grade_paths(agents))


def team_manpower(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.team_manpower(_members(spark, tables_dir))


def team_recruitment(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases = prod.individual_case_count(tables(spark, tables_dir)("premiums"))
    return teams.team_recruitment(_members(spark, tables_dir), cases)


def team_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.team_attrition(_members(spark, tables_dir))


def team_persistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.team_persistency(_members(spark, tables_dir),
                                  tables(spark, tables_dir)("renewals"))


def team_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    measures = teams.agent_measures(t("agents"), t("premiums"), t("policy_components"),
                                    t("renewals"))
    return teams.team_production(_members(spark, tables_dir), measures)


def team_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    agents = t("agents")
    return teams.team_kpi(agents, t("premiums"), t("policy_components"), t("renewals"),
                          st.grade_paths(agents))


def commission_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return commission.commission_status(t("commissions"), t("agents")).select(
        "cutoff", "agent", "policy", "applied_date", "status", "fyc_paid", "ryc_paid")


def commission_cutoff_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return commission.commission_cutoff_status(t("commissions"), t("agents"), t("premiums"),
                                               t("renewals"))


def commission_carry_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commission.commission_carry_forward(commission_cutoff_status(spark, tables_dir))


def persistency_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return bonuses.persistency_bonus(t("commissions"), t("renewals"))


def quarterly_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return bonuses.quarterly_bonus(t("premiums"), t("commissions"))


def referral_bonus_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return bonuses.referral_bonus_base(t("agents"), t("commissions"))


def rookie_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return bonuses.rookie_progress(t("agents"), t("premiums"))


def rookie_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonuses.rookie_bonus(rookie_progress(spark, tables_dir))


def agent_payout(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return bonuses.agent_payout(
        commission_status(spark, tables_dir), persistency_bonus(spark, tables_dir),
        bonuses.quarterly_bonus(t("premiums"), t("commissions"), quarter=None), rookie_bonus(spark, tables_dir))


def initial_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.initial_premium(tables(spark, tables_dir)("policy_components"))


def cross_sale_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return contracts.cross_sale_check(t("policy_components"), t("agents"))


def agents_not_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return snapshots.agents_not_serving(t("agents"), t("premiums"))


def agent_fyp_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.agent_fyp_pivot(tables(spark, tables_dir)("premiums"))


def split_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write premiums to one folder per cutoff under the shared scratch folder and read
    the written outputs back."""
    path = scratch_path(spark, "premiums_by_cutoff")
    premiums = tables(spark, tables_dir)("premiums").select("cutoff", "policy", "product_code", "fyp")
    snapshots.write_by_period(premiums, path)
    back = spark.read.option("basePath", path).parquet(path)
    return back.select(F.col("cutoff").cast("date").alias("cutoff"), "policy", "product_code", "fyp")


def _agency_sheet(spark: SparkSession, tables_dir: str, sheet: str) -> DataFrame:
    return read_sheet(spark, tables_dir, "agency_sheets", sheet)


def welcome_call_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    policies = _agency_sheet(spark, tables_dir, "policy_welcome_calls").select(
        "cutoff", F.col("contract_number").alias("policy"), F.col("agent_code").alias("agent"),
        F.col("date_of_latest_call").alias("call_date"), F.col("final_result").alias("result"))
    people = _agency_sheet(spark, tables_dir, "agent_welcome_calls").select(
        "cutoff", F.col("agent_number").alias("agent"), F.col("latest_call").alias("call_date"), F.col("call_result").alias("result"))
    return commission.welcome_call_results(policies, people)


def commission_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return commission.commission_statement(commission.commission_status(t("commissions"), t("agents")),
                                           welcome_call_results(spark, tables_dir))


def _month_end_agents(spark: SparkSession, tables_dir: str, month: dt.date | None = None) -> DataFrame:
    """Month-end agents with their nearest managers and the directors above their units."""
    end = F.last_day("cutoff") if month is None else F.last_day(F.lit(month))
    agents = st.snapshot_agents(read_table(spark, tables_dir, "agents").where(F.col("cutoff") == end))
    managers = st.nearest_managers(agents, st.grade_paths(agents)).select("cutoff", "agent", "dm", "rm", "gm")
    return directors.with_director_lines(agents.join(managers, ["cutoff", "agent"]), _agency_sheet(spark, tables_dir, "directors"))


def _directors(spark: SparkSession, tables_dir: str, month: dt.date) -> DataFrame:
    return _agency_sheet(spark, tables_dir, "directors").where(F.col("month") == F.lit(month)).select(
        "director", "name", "grade", "status", "appointed_date", *directors.DIRECTOR_LEVELS)


def big_contract_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Big contracts of every month-end cutoff."""
    t = tables(spark, tables_dir)
    lines = materialize(_month_end_agents(spark, tables_dir))
    named = _agency_sheet(spark, tables_dir, "directors").select(F.last_day("month").alias("cutoff"), "director", "grade", "name")
    return directors.big_contract_detail(
        contracts.initial_premium(t("policy_components")), contracts.cross_sale_check(t("policy_components"), t("agents")),
        directors.counted_transfers(_agency_sheet(spark, tables_dir, "policy_transfers"), lines), lines, named)


def big_contract_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directors.big_contract_summary(big_contract_detail(spark, tables_dir))


def _recruitment(spark: SparkSession, tables_dir: str, month_end: Column) -> DataFrame:
    """Recruitment of the months whose last day is ``month_end``, read from their last cutoffs."""
    agents, premiums = (t.where(F.col("cutoff") == month_end) for t in read_tables(spark, tables_dir, "agents", "premiums"))
    lines = directors.with_director_lines(st.snapshot_agents(agents), _agency_sheet(spark, tables_dir, "directors"))
    return directors.director_recruitment(lines, premiums)


def director_recruitment(spark: SparkSession, tables_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return _recruitment(spark, tables_dir, F.last_day(F.lit(month)))


def top_recruiting_directors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ranks in every stored quarter."""
    return directors.top_recruiting_directors(_recruitment(spark, tables_dir, F.last_day("cutoff")),
                                              _agency_sheet(spark, tables_dir, "directors"), k)


def director_headcount(spark: SparkSession, tables_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return directors.director_headcount(_month_end_agents(spark, tables_dir, month), _directors(spark, tables_dir, month))


def _production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _agency_sheet(spark, tables_dir, "director_production").withColumn("month_end", F.last_day("month"))


def referral_credit(spark: SparkSession, tables_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    referrals = _agency_sheet(spark, tables_dir, "director_referrals").select(
        "introducer", "recruit", *[(F.upper(F.trim(c)) == "Y").alias(c) for c in ("is_from_dm", "is_promotion")])
    return directors.referral_credit(referrals, _directors(spark, tables_dir, month), _production(spark, tables_dir), month)


def promotion_scorecard(spark: SparkSession, tables_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    """The target is the sum of the stored monthly ones over the six months up to ``month``."""
    production = _production(spark, tables_dir)
    in_window = F.col("month").between(F.add_months(F.lit(month), -5), F.lit(month))
    targets = production.where(in_window).groupBy("director").agg(F.coalesce(F.sum("target_fyp"), F.lit(0)).alias("base_target"))
    persistency_now = production.where(F.col("month") == F.lit(month)).select("director", F.col("persistency").alias("py2"))
    return directors.promotion_scorecard(
        _directors(spark, tables_dir, month).join(targets, "director", "left"), production, persistency_now,
        director_headcount(spark, tables_dir, month), referral_credit(spark, tables_dir, month), month)
