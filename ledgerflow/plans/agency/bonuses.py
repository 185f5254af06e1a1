"""Agent bonus bases: persistency, quarterly production, referrals and rookies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import is_month_end, month_start, quarter_start, service_months, service_start_month
from ledgerflow.functions.tiers import band_at_least
from ledgerflow.plans.agency.production import (CANCELLED, NOT_COMMISSIONABLE, persistency,
                                                premium_value)
from ledgerflow.plans.agency.structure import snapshot_agents

# Persistency bonus rate by PY2 (lower bound, inclusive).
PERSISTENCY_RATES = ((0.7, 0.30), (0.8, 0.35), (0.9, 0.50))
# Quarterly bonus rate by the quarter's first-year premium (lower bound, inclusive).
QUARTERLY_RATES = ((40_000_000, 0.05), (80_000_000, 0.10), (100_000_000, 0.15),
                   (125_000_000, 0.20))
DEFAULT_QUARTER = dt.date(2024, 1, 1)
# Rookie programme: monthly targets and the month-one award.
ROOKIE_FYP_TARGET = 24_000_000
ROOKIE_CASE_TARGET = 2
ROOKIE_MONTH_ONE_AWARD = 1_000_000
FREELOOK_DAYS = 21
EXCLUDED_FROM_COMMISSION = CANCELLED + NOT_COMMISSIONABLE


def _not_in(c: Column, values) -> Column:
    """NOT IN that keeps NULLs, as a filter on optional status text."""
    return F.coalesce(~c.isin(*values), F.lit(True))


def persistency_bonus(commissions: DataFrame, renewals: DataFrame) -> DataFrame:
    """Period renewal commission times a rate set by the agent's PY2, per month-end cutoff."""
    c = commissions.where(is_month_end("cutoff"))
    eligible = _not_in(F.col("policy_status"), EXCLUDED_FROM_COMMISSION)
    ryc = c.groupBy("cutoff", "agent").agg(
        F.coalesce(F.sum(F.when(eligible, F.col("ryc"))), F.lit(0)).cast("decimal(38,2)").alias("ryc"))
    py2 = persistency(renewals)
    j = ryc.join(py2, ["cutoff", "agent"], "left")
    rate = F.when(F.col("py2").isNull(), F.lit(0.0)).otherwise(
        band_at_least(F.col("py2"), PERSISTENCY_RATES, 0.0)).cast("double")
    j = j.withColumn("rate", rate)
    return j.select("cutoff", "agent", "ryc", "py2", "rate",
                    (F.col("ryc") * F.col("rate").cast("decimal(4,2)")).cast("decimal(38,4)")
                    .alias("bonus"))


def _closing_rows(rows: DataFrame, quarter: dt.date | None) -> DataFrame:
    """Rows of each quarter's last cutoff, if its last month has one, applied within the quarter."""
    ends = rows.withColumn("quarter_start", quarter_start("cutoff")).where(F.month("cutoff") % 3 == 0)
    if quarter is not None:
        start = dt.date(quarter.year, 3 * ((quarter.month - 1) // 3) + 1, 1)
        ends = ends.where((F.col("quarter_start") == F.lit(start)) & F.col("cutoff").between(F.lit(start), F.last_day(F.add_months(F.lit(start), 2))))
    last = ends.groupBy("quarter_start").agg(F.max("cutoff").alias("cutoff"))  # one row a quarter
    return ends.join(F.broadcast(last), ["quarter_start", "cutoff"]).where(quarter_start("applied_date") == F.col("quarter_start"))


def quarterly_bonus(premiums: DataFrame, commissions: DataFrame,
                    quarter: dt.date | None = DEFAULT_QUARTER) -> DataFrame:
    """Quarter's first-year commission times a rate set by the quarter's first-year
    premium; both read at the last cutoff of the quarter's last month. Without a
    ``quarter``, every stored quarter is reported."""
    p = _closing_rows(premiums, quarter).where(
        _not_in(F.col("policy_status"), CANCELLED)
        & (F.datediff(F.col("cutoff"), F.col("ack_date")) > FREELOOK_DAYS)
        & F.col("servicing_agent").isNotNull())
    prod = p.groupBy("quarter_start", F.col("servicing_agent").alias("agent")).agg(
        F.sum(premium_value(F.col("fyp"), F.col("topup"))).alias("production"))
    c = _closing_rows(commissions, quarter).where(
        (F.col("freelook_days") >= FREELOOK_DAYS) & _not_in(F.col("policy_status"), EXCLUDED_FROM_COMMISSION))
    fyc = c.groupBy("quarter_start", "agent").agg(F.sum("fyc").alias("fyc"))
    j = prod.join(fyc, ["quarter_start", "agent"], "full")
    production = F.coalesce("production", F.lit(0)).cast("decimal(38,2)")
    fyc_total = F.coalesce("fyc", F.lit(0)).cast("decimal(38,2)")
    rate = band_at_least(production, QUARTERLY_RATES, 0.0).cast("double")
    j = j.select("quarter_start", "agent", production.alias("production"), rate.alias("rate"), fyc_total.alias("fyc"))
    return j.withColumn("bonus", (F.col("fyc") * F.col("rate").cast("decimal(4,2)"))
                        .cast("decimal(38,4)"))


def referral_bonus_base(agents: DataFrame, commissions: DataFrame) -> DataFrame:
    """Active introducer and recruit pairs at month-end cutoffs with the recruit's
    service months and qualifying first-year commission (no rate applied)."""
    a = snapshot_agents(agents).where(is_month_end("cutoff") & (F.col("status") == "ACTIVE"))
    recruits = a.where(F.col("introducer").isNotNull()).select(
        "cutoff", F.col("introducer"), F.col("agent").alias("recruit"), "appointed_date")
    introducers = a.select("cutoff", F.col("agent").alias("introducer"))
    pairs = recruits.join(introducers, ["cutoff", "introducer"], "left_semi")
    counted = F.greatest(F.col("receipt_date"), F.date_add("applied_date", FREELOOK_DAYS + 1))
    c = commissions.where(
        is_month_end("cutoff") & (F.col("fyc") != 0) & (F.col("freelook_days") > FREELOOK_DAYS)
        & _not_in(F.col("policy_status"), EXCLUDED_FROM_COMMISSION)
        & counted.between(month_start("cutoff"), F.col("cutoff")))
    fyc = c.groupBy("cutoff", F.col("agent").alias("recruit")).agg(F.sum("fyc").alias("fyc"))
    j = pairs.join(fyc, ["cutoff", "recruit"], "left")
    return j.select("cutoff", "introducer", "recruit",
                    service_months("appointed_date", "cutoff").cast("int").alias("service_months"),
                    F.coalesce("fyc", F.lit(0)).cast("decimal(38,2)").alias("fyc"))


def _month_bucket(d: Column, cutoff: Column, earlier_to_first: bool) -> Column:
    """1, 2 or 3 for the month of ``d`` being T-2, T-1 or T (T = cutoff month); earlier
    months go to T-2 when ``earlier_to_first``, else NULL."""
    diff = (F.year(cutoff) * 12 + F.month(cutoff)) - (F.year(d) * 12 + F.month(d))
    b = F.when(diff == 0, 3).when(diff == 1, 2).when(diff == 2, 1)
    return b.when(diff > 2, 1) if earlier_to_first else b


def premium_history(premiums: DataFrame, cutoffs: DataFrame, months: int) -> DataFrame:
    """What was known at each cutoff of the premiums of its month and the ``months`` before.

    Snapshots hold only recent transactions, so every earlier one is taken from the latest
    snapshot that still has it, and the policy's status from its latest of all. Copies count once.
    """
    seen = premiums.distinct().withColumnRenamed("cutoff", "snapshot").withColumn("__month", month_start("snapshot"))
    span = F.sequence(F.add_months(month_start("cutoff"), -months), month_start("cutoff"), F.expr("interval 1 month"))
    wanted = cutoffs.select("cutoff").distinct().select("cutoff", F.explode(span).alias("__month"))
    known = seen.join(F.broadcast(wanted), "__month").where(F.col("snapshot") <= F.col("cutoff"))
    line = Window.partitionBy("cutoff", "policy", "product_code", "transaction_name", "applied_date")
    status = F.max(F.struct("snapshot", "policy_status")).over(Window.partitionBy("cutoff", "policy"))
    return (known.withColumns({"__last": F.max("snapshot").over(line), "policy_status": status["policy_status"]})
            .where(F.col("snapshot") == F.col("__last")).drop("__month", "__last", "snapshot"))


def rookie_progress(agents: DataFrame, premiums: DataFrame) -> DataFrame:
    """Progress of agents in their first three service months against the monthly
    premium and case targets, cumulative for catch-up.

    Non-cancelled first-year premium and issued cases since appointment are placed in
    months T-2, T-1 and T three ways: by applied date (earlier months count in T-2), by
    acknowledgement date, and, for business past the free-look days, by applied date.
    """
    a = snapshot_agents(agents)
    start = service_start_month("appointed_date")
    months_in = (F.year("cutoff") * 12 + F.month("cutoff")) - (F.year(start) * 12 + F.month(start))
    rookies = a.select("cutoff", "agent", "appointed_date", (months_in + 1).alias("rookie_month")) \
        .where(F.col("rookie_month").between(1, 3))
    # Service may start up to a month after the appointment, so three earlier months can count.
    premiums = premium_history(premiums, a.select("cutoff"), months=3)
    p = premiums.where(_not_in(F.col("policy_status"), CANCELLED)) \
        .withColumnRenamed("servicing_agent", "agent")
    fyp = p.join(rookies, ["cutoff", "agent"]).where(
        F.col("applied_date").between(F.col("appointed_date"), F.col("cutoff")))
    v = premium_value(F.col("fyp"), F.col("topup"))
    by_app = _month_bucket(F.col("applied_date"), F.col("cutoff"), True)
    by_ack = _month_bucket(F.col("ack_date"), F.col("cutoff"), False)
    passed = F.col("freelook_days") > FREELOOK_DAYS
    fyp_aggs = fyp.groupBy("cutoff", "agent").agg(
        *[F.sum(F.when(by_app == i, v)).alias(f"fyp_m{i}") for i in (1, 2, 3)],
        F.sum(F.when(by_ack.isNotNull(), v)).alias("fyp_ack_accum"),
        F.sum(F.when(passed & (by_app == 3), v)).alias("fyp_passed_t"),
        F.sum(F.when(passed, v)).alias("fyp_passed_accum"))
    cases = premiums.where((F.trim("transaction_name") == "Contract Issue")
                           & _not_in(F.col("policy_status"), CANCELLED)) \
        .select("cutoff", F.col("issuing_agent").alias("agent"), "policy", "applied_date",
                "ack_date", "freelook_days").distinct() \
        .join(rookies, ["cutoff", "agent"]) \
        .where(F.col("applied_date").between(F.col("appointed_date"), F.col("cutoff")))
    cc_aggs = cases.groupBy("cutoff", "agent").agg(
        *[F.count_if(by_app == i).alias(f"cc_m{i}") for i in (1, 2, 3)],
        F.count_if(by_ack.isNotNull()).alias("cc_ack_accum"),
        F.count_if(passed & (by_app == 3)).alias("cc_passed_t"),
        F.count_if(passed).alias("cc_passed_accum"))
    j = rookies.join(fyp_aggs, ["cutoff", "agent"], "left").join(cc_aggs, ["cutoff", "agent"], "left")
    j = j.fillna(0, subset=[c for c in j.columns if c.startswith(("fyp_", "cc_"))])
    dec = "decimal(38,2)"
    return j.select(
        "cutoff", "agent", "appointed_date", F.col("rookie_month").cast("int").alias("rookie_month"),
        F.lit(ROOKIE_FYP_TARGET).cast(dec).alias("fyp_target"),
        F.lit(ROOKIE_CASE_TARGET).alias("cc_target"),
        (F.col("rookie_month") * ROOKIE_FYP_TARGET).cast(dec).alias("fyp_target_catchup"),
        (F.col("rookie_month") * ROOKIE_CASE_TARGET).alias("cc_target_catchup"),
        F.col("fyp_m3").cast(dec).alias("fyp_month"),
        (F.col("fyp_m1") + F.col("fyp_m2") + F.col("fyp_m3")).cast(dec).alias("fyp_accum"),
        F.col("fyp_ack_accum").cast(dec).alias("fyp_ack_accum"),
        F.col("fyp_passed_t").cast(dec).alias("fyp_passed_month"),
        F.col("fyp_passed_accum").cast(dec).alias("fyp_passed_accum"),
        F.col("cc_m3").alias("cc_month"),
        (F.col("cc_m1") + F.col("cc_m2") + F.col("cc_m3")).alias("cc_accum"),
        "cc_ack_accum", F.col("cc_passed_t").alias("cc_passed_month"), "cc_passed_accum")


def rookie_bonus(progress: DataFrame, month_two_award: float | None = None,
                 month_three_award: float | None = None) -> DataFrame:
    """Month one pays the fixed award when the month's premium and case targets are both
    met; months two and three report catch-up eligibility on cumulative results. Their
    award amounts are parameters and stay NULL when not given."""
    month_met = (F.col("fyp_month") >= F.col("fyp_target")) & (F.col("cc_month") >= F.col("cc_target"))
    catchup = (F.col("fyp_accum") >= F.col("fyp_target_catchup")) \
        & (F.col("cc_accum") >= F.col("cc_target_catchup"))
    rm = F.col("rookie_month")
    eligible = F.when(rm == 1, month_met).otherwise(catchup)
    award = (F.when((rm == 1) & month_met, F.lit(ROOKIE_MONTH_ONE_AWARD))
             .when((rm == 1), F.lit(0))
             .when((rm == 2) & catchup, F.lit(month_two_award))
             .when((rm == 3) & catchup, F.lit(month_three_award))
             .when(rm.isin(2, 3), F.lit(0)))
    return progress.select("cutoff", "agent", "rookie_month", "fyp_month", "cc_month",
                           "fyp_accum", "cc_accum", month_met.alias("month_targets_met"),
                           catchup.alias("catchup_targets_met"), eligible.alias("eligible"),
                           award.cast("decimal(18,2)").alias("award"))


def agent_payout(statuses: DataFrame, persistency_bonuses: DataFrame, quarterly_bonuses: DataFrame,
                 rookie_bonuses: DataFrame) -> DataFrame:
    """What each agent is paid per month: commission and the three bonuses, with their total.

    Commission of all the month's cutoffs counts; persistency and rookie bonuses count at the
    month's last day, a quarterly bonus in the quarter's last month. Parts without a row or an
    amount are 0. Rows that name no agent cannot be paid out and are left out.
    """
    def part(name: str, rows: DataFrame, day: Column, *amounts: str) -> DataFrame:
        amount = sum((F.coalesce(c, F.lit(0)).cast("decimal(28,4)") for c in amounts[1:]),
                     F.coalesce(amounts[0], F.lit(0)).cast("decimal(28,4)"))
        return rows.where(F.col("agent").isNotNull()).select(
            month_start(day).alias("month"), "agent", F.lit(name).alias("part"), amount.cast("decimal(28,4)").alias("amount"))

    cutoff = F.col("cutoff")
    parts = (part("commission", statuses, cutoff, "fyc_paid", "ryc_paid")
             .unionByName(part("persistency_bonus", persistency_bonuses.where(is_month_end(cutoff)), cutoff, "bonus"))
             .unionByName(part("quarterly_bonus", quarterly_bonuses, F.add_months("quarter_start", 2), "bonus"))
             .unionByName(part("rookie_bonus", rookie_bonuses.where(is_month_end(cutoff)), cutoff, "award")))

    def total(name: str, places: int = 4) -> Column:
        return F.sum(F.when(F.col("part") == name, F.col("amount")).otherwise(F.lit(0))).cast(f"decimal(38,{places})").alias(name)

    return parts.groupBy("month", "agent").agg(
        total("commission", 2), total("persistency_bonus"), total("quarterly_bonus"), total("rookie_bonus"),
        F.sum("amount").cast("decimal(38,4)").alias("total"))
