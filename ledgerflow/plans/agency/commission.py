"""Commission payment status, statements and the two-cutoff monthly settlement.

Two rule sets exist side by side: the per-row payment status (1 to 6) used for agent
statements, and the cutoff marks (A to E) used for the monthly settlement, where a
policy marked paid, lapsed or cancelled at the mid-month cutoff is settled then and the
others are re-evaluated at month end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start
from ledgerflow.plans.agency.production import NOT_COMMISSIONABLE
from ledgerflow.plans.agency.structure import snapshot_agents

# The welcome-call outcome that fails a policy; any other text, even a variant
# spelling, counts as a successful call.
WELCOME_CALL_FAILED = "Unsuccessful"
FREELOOK_DAYS = 21
# Tenure (months) after which good persistency lets commission be paid before the
# free-look period has run.
EARLY_PAY_TENURE_MONTHS = 14
EARLY_PAY_MIN_PY2 = 0.5


def commission_status(commissions: DataFrame, agents: DataFrame) -> DataFrame:
    """Payment status of each commission row (repeats kept).

    1 acknowledged within the free-look days; 2 not acknowledged; 3 free-look cancelled
    with the agent active; 4 agent terminated; 5 agent active past free-look. Statuses
    1 and 2 are reported at every cutoff, 3 to 5 only at the policy's first cutoff with
    that status; only 3 and 5 carry money.
    """
    a = snapshot_agents(agents).select("cutoff", "agent", F.col("status").alias("agent_status"))
    c = commissions.where(~F.col("policy_status").isin(*NOT_COMMISSIONABLE)) \
        .join(a, ["cutoff", "agent"])
    fl = F.col("policy_status") == "FL"
    active = F.col("agent_status") == "ACTIVE"
    status = (F.when(F.col("receipt_date").isNotNull() & (F.col("freelook_days") <= FREELOOK_DAYS), 1)
              .when(F.col("receipt_date").isNull(), 2)
              .when(fl & active, 3)
              .when(~fl & (F.col("agent_status") == "TERMINATED"), 4)
              .when(~fl & active & (F.col("freelook_days") > FREELOOK_DAYS), 5))
    c = c.withColumn("status", status).where(F.col("status").isNotNull())
    first_seen = F.min("cutoff").over(Window.partitionBy("policy", "status"))
    c = c.withColumn("first_cutoff", first_seen)
    c = c.where(F.col("status").isin(1, 2) | (F.col("cutoff") == F.col("first_cutoff")))
    paid = F.col("status").isin(3, 5)
    return c.select(
        "cutoff", "agent", "policy", "applied_date", "issued_date", "receipt_date",
        "freelook_days", "premium", "fyc", "ryc", F.col("status").cast("int").alias("status"),
        F.when(paid, F.col("fyc")).otherwise(F.lit(0)).cast("decimal(18,2)").alias("fyc_paid"),
        F.when(paid, F.col("ryc")).otherwise(F.lit(0)).cast("decimal(18,2)").alias("ryc_paid"))


def welcome_call_results(policy_sheet: DataFrame, agent_sheet: DataFrame) -> DataFrame:
    """Agent and policy welcome-call sheets of all cutoffs as one table.

    Sheets carry (cutoff, policy, agent, call_date, result) and (cutoff, agent, call_date,
    result). A call fails only on the exact unsuccessful label.
    """
    failed = F.col("result").eqNullSafe(F.lit(WELCOME_CALL_FAILED))
    sheets = [policy_sheet.select(F.lit("POLICY").alias("sheet"), "policy", "agent", "call_date", "result", "cutoff"),
              agent_sheet.select(F.lit("AGENT").alias("sheet"), F.lit(None).cast("string").alias("policy"), "agent",
                                 "call_date", "result", "cutoff")]
    return sheets[0].unionByName(sheets[1]).select(
        "sheet", "policy", "agent", "call_date", "result", F.when(failed, "Fail").otherwise("Success").alias("outcome"), "cutoff")


def commission_statement(status: DataFrame, calls: DataFrame | None = None) -> DataFrame:
    """Statement per agent, policy, cutoff, applied and issue date.

    Sums premium and commission, labels the line FYC or RYC, and gives calculation,
    closing and (statuses 3 and 5) payment periods. A failed policy welcome call at the
    cutoff relabels status 5 as 6 without changing the money.
    """
    keys = ["agent", "policy", "cutoff", "applied_date", "issued_date"]
    g = status.groupBy(*keys).agg(
        F.sum("premium").alias("premium"), F.sum("fyc").alias("fyc"), F.sum("ryc").alias("ryc"),
        F.sum("fyc_paid").alias("fyc_paid"), F.sum("ryc_paid").alias("ryc_paid"),
        F.max("status").alias("status"), F.max("freelook_days").alias("freelook_days"),
        F.max("receipt_date").alias("receipt_date"))
    if calls is not None:
        failed = calls.where((F.col("sheet") == "POLICY") & (F.col("outcome") == "Fail")) \
            .select("cutoff", "policy").distinct().withColumn("call_failed", F.lit(True))
        g = g.join(failed, ["cutoff", "policy"], "left")
    else:
        g = g.withColumn("call_failed", F.lit(None).cast("boolean"))
    failed_call = F.coalesce(F.col("call_failed"), F.lit(False))
    return g.select(
        *keys, "premium", "receipt_date", "freelook_days", "fyc", "ryc", "fyc_paid", "ryc_paid",
        (F.col("fyc_paid") + F.col("ryc_paid")).alias("total_paid"),
        F.when(F.col("fyc") != 0, "FYC").when(F.col("ryc") != 0, "RYC").otherwise("")
        .alias("commission_type"),
        "status",
        F.when((F.col("status") == 5) & failed_call, 6).otherwise(F.col("status"))
        .alias("final_status"),
        F.col("cutoff").alias("calculation_period"), F.col("cutoff").alias("closing_period"),
        F.when(F.col("status").isin(3, 5), F.col("cutoff")).alias("payment_period"))


def commission_cutoff_status(commissions: DataFrame, agents: DataFrame, premiums: DataFrame,
                             renewals: DataFrame) -> DataFrame:
    """Mark (A to E) of each commissionable policy line at every cutoff.

    Lines are commissions applied from the first of the cutoff's month to the cutoff,
    not surrendered or transferred, with non-zero commission, summed per policy line.
    days = cutoff - acknowledgement receipt + 1. A: pay (agent active, not cancelled in
    free-look, acknowledged, and past 21 days or tenure over 14 months with PY2 over
    0.5; tenure runs from the trainee appointment to the month's first cutoff); B: within the free-look days; C: no receipt yet; E: cancelled in free-look;
    D: agent terminated after the free-look days. Paid now on A, or E past 21 days.
    """
    c = commissions.where(~F.col("policy_status").isin(*NOT_COMMISSIONABLE)
                          & F.col("applied_date").between(month_start("cutoff"), F.col("cutoff")))
    days = (F.datediff("cutoff", "receipt_date") + 1).alias("days")
    lines = c.groupBy("cutoff", "agent", "policy", "policy_status", "issued_date",
                      "applied_date", "receipt_date", days).agg(
        F.sum("premium").alias("premium"), F.sum("fyc").alias("fyc"), F.sum("ryc").alias("ryc"))
    lines = lines.withColumn("total", F.col("fyc") + F.col("ryc")).where(F.col("total") != 0)
    a = snapshot_agents(agents).select("cutoff", "agent", "trainee_appointed_date", "terminated_date")
    month = month_start("cutoff").alias("month")
    cutoffs = agents.select("cutoff", month).distinct()
    first = cutoffs.join(cutoffs.groupBy("month").agg(F.min("cutoff").alias("first_cutoff")), "month").drop("month")
    r = renewals.dropDuplicates(["cutoff", "agent"]).groupBy("cutoff", "agent").agg(
        F.try_divide(F.sum("actual_premium"), F.sum("expected_premium")).alias("py2_uncapped"))
    acked = premiums.where(F.col("ack_date").isNotNull()).select("cutoff", "policy").distinct() \
        .withColumn("acknowledged", F.lit(True))
    j = lines.join(a, ["cutoff", "agent"]).join(first, "cutoff").join(r, ["cutoff", "agent"], "left") \
        .join(acked, ["cutoff", "policy"], "left")
    active = F.col("terminated_date").isNull()
    not_fl = F.col("policy_status") != "FL"
    ack = F.coalesce(F.col("acknowledged"), F.lit(False))
    long_tenure = F.add_months("trainee_appointed_date", EARLY_PAY_TENURE_MONTHS) < F.col("first_cutoff")
    pay = active & not_fl & ack & (
        ((F.col("days") > FREELOOK_DAYS) & F.col("receipt_date").isNotNull())
        | (long_tenure & (F.col("py2_uncapped") > EARLY_PAY_MIN_PY2)))
    mark = (F.when(pay, "A")
            .when((F.col("days") <= FREELOOK_DAYS) & active & not_fl, "B")
            .when(F.col("receipt_date").isNull() & active & not_fl, "C")
            .when((F.col("policy_status") == "FL") & active, "E")
            .when((F.col("days") > FREELOOK_DAYS) & ~active, "D"))
    j = j.withColumn("mark", mark)
    paid = (F.col("mark") == "A") | ((F.col("mark") == "E") & (F.col("days") > FREELOOK_DAYS))
    return j.select(
        "cutoff", "agent", "policy", "policy_status", "issued_date", "applied_date",
        "receipt_date", "days", "premium", "fyc", "ryc", "total", "mark",
        F.col("cutoff").alias("calculation_period"),
        F.when(paid, F.col("cutoff")).alias("payment_period"),
        F.col("cutoff").alias("closing_period"))


def commission_carry_forward(marks: DataFrame) -> DataFrame:
    """Merge each month's two cutoffs into the month's settlement.

    First-cutoff lines marked A, D or E are settled at the first cutoff; every other
    policy is taken from the month's second cutoff, or stays as it is until there is one. A policy pending (B or C) at the
    first cutoff whose mark then changed keeps the first calculation period.
    """
    month = month_start("cutoff")
    rank = F.dense_rank().over(Window.partitionBy(month).orderBy("cutoff"))
    cut = marks.select("cutoff").distinct().select("cutoff", month.alias("month"),
                                                   rank.alias("pri"))
    m = marks.join(F.broadcast(cut), "cutoff")
    first = m.where(F.col("pri") == 1)
    second = m.where(F.col("pri") == 2)
    settled = first.where(F.col("mark").isin("A", "D", "E"))
    settled_keys = settled.select("month", "policy").distinct()
    pending = first.where(F.col("mark").isin("B", "C")).groupBy("month", "policy").agg(
        F.collect_set("mark").alias("first_marks"),
        F.min("calculation_period").alias("first_period"))
    rest = second.join(settled_keys, ["month", "policy"], "left_anti") \
        .join(pending, ["month", "policy"], "left")
    changed = F.col("first_period").isNotNull() & F.col("mark").isNotNull() \
        & ~F.array_contains(F.col("first_marks"), F.col("mark"))
    rest = rest.withColumn("calculation_period",
                           F.when(changed, F.col("first_period")).otherwise(F.col("calculation_period")))
    waiting = first.join(F.broadcast(cut.where("pri = 2").select("month")), "month", "left_anti") \
        .join(settled_keys, ["month", "policy"], "left_anti")
    cols = [c for c in marks.columns]
    out = settled.select(*cols).unionByName(rest.select(*cols)).unionByName(waiting.select(*cols)).distinct()
    return out.withColumn("mark", F.coalesce(
        F.col("mark"), F.when(F.col("receipt_date").isNull(), F.lit("C"))))
