"""Individual production measures per agent and snapshot cutoff.

A policy's case count decides the sign of its premium: cancellations count against the
issuing agent, new contracts for them. Policy-level values are computed once per
(cutoff, policy) and then attributed to agents, so a policy with many product rows is
one group, never a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import is_month_end
from ledgerflow.operators.dedup import dedupe_by_key
from ledgerflow.plans.agency.structure import previous_month_end_cutoffs

# Policy statuses that mean the policy was cancelled.
CANCELLED = ("FL", "CF", "DC", "NT", "WD", "PO")
# Statuses that count against a policy seen in the previous snapshot.
CANCELLED_SINCE_PREVIOUS = CANCELLED + ("DH",)
# Statuses that always count against a policy.
ALWAYS_NEGATIVE = ("CF", "DC", "NT", "PO", "WD")
# Statuses excluded from commission (surrendered, transferred).
NOT_COMMISSIONABLE = ("SU", "TR")
# Base (non-rider) product codes.
BASE_PRODUCTS = (
    "EC01", "EC02", "EE01", "EE02", "EE03", "EE04", "EN03", "EN04", "EN05", "EN06", "EN07",
    "ES01", "TL01", "UL01", "UL02", "UL03", "UL04", "UL05", "UL06", "UL81", "UL82", "UL83",
)
TOPUP_SHARE = "0.1"


def premium_value(fyp: Column, topup: Column) -> Column:
    """First-year premium plus a tenth of top-ups (a missing top-up is 0)."""
    return fyp + F.lit(TOPUP_SHARE).cast("decimal(2,1)") * F.coalesce(topup, F.lit(0))


def premium_period(premiums: DataFrame) -> DataFrame:
    """Business date each premium transaction counts on: the issue date for free-look
    cancellations, unacknowledged policies or an acknowledgement less than 22 days
    before application; else the applied date."""
    gap = F.datediff(F.date_add("applied_date", 1), "ack_date")
    use_issue = (F.col("policy_status") == "FL") | F.col("ack_date").isNull() | (gap < 22)
    period = F.coalesce(F.when(use_issue, F.col("issued_date")).otherwise(F.col("applied_date")),
                        F.col("applied_date"))
    return premiums.select("cutoff", "policy", "product_code", "transaction_name",
                           period.alias("period_date"))


def policy_case_counts(premiums: DataFrame) -> DataFrame:
    """Case count per (cutoff, policy): the sum of the distinct row scores.

    A row scores -1 if the policy was in the previous month's last snapshot and is now
    cancelled or DH, or if its status always counts against it; otherwise +1 for a
    contract issue, -1 for a free-look cancellation and 0 for anything else.
    """
    prev = previous_month_end_cutoffs(premiums, month_end_only=False)
    seen = premiums.select(F.col("cutoff").alias("prev_cutoff"), "policy").distinct() \
        .withColumn("in_previous", F.lit(True))
    p = premiums.select("cutoff", "policy", "policy_status", "transaction_name") \
        .join(F.broadcast(prev), "cutoff", "left") \
        .join(seen, ["prev_cutoff", "policy"], "left")
    in_prev = F.coalesce(F.col("in_previous"), F.lit(False))
    score = (F.when((in_prev & F.col("policy_status").isin(*CANCELLED_SINCE_PREVIOUS))
                    | F.col("policy_status").isin(*ALWAYS_NEGATIVE), -1)
             .when(F.col("transaction_name") == "Contract Issue", 1)
             .when(F.col("transaction_name") == "Freelook Cancellation", -1)
             .otherwise(0))
    return p.groupBy("cutoff", "policy").agg(F.sum_distinct(score).cast("int").alias("case_count"))


def individual_case_count(premiums: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Net new cases per issuing agent and cutoff."""
    counts = counts if counts is not None else policy_case_counts(premiums)
    pairs = premiums.select("cutoff", "issuing_agent", "policy").distinct()
    j = pairs.join(counts, ["cutoff", "policy"])
    g = j.groupBy("cutoff", "issuing_agent").agg(
        F.count_if(F.col("case_count") > 0).alias("positive"),
        F.count_if(F.col("case_count") < 0).alias("negative"))
    return g.withColumn("net", F.col("positive") - F.col("negative"))


def first_year_premium(premiums: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Signed first-year premium (plus a tenth of top-ups) and renewal premium per
    servicing agent; every delivered row counts."""
    counts = counts if counts is not None else policy_case_counts(premiums)
    p = premiums.where(F.col("servicing_agent").isNotNull()) \
        .join(counts, ["cutoff", "policy"], "left")
    v = premium_value(F.col("fyp"), F.col("topup"))
    neg = F.coalesce(F.col("case_count") < 0, F.lit(False))
    dec = "decimal(38,2)"
    return p.groupBy("cutoff", "servicing_agent").agg(
        F.coalesce(F.sum(F.when(~neg, v)), F.lit(0)).cast(dec).alias("fyp_plus"),
        F.coalesce(F.sum(F.when(neg, v)), F.lit(0)).cast(dec).alias("fyp_minus"),
        F.coalesce(F.sum("ryp"), F.lit(0)).cast(dec).alias("ryp"))


def annualized_premium(components: DataFrame, premiums: DataFrame,
                       counts: DataFrame | None = None) -> DataFrame:
    """Annualised first-year premium per agent at month-end cutoffs, signed by the
    policy's case count."""
    counts = counts if counts is not None else policy_case_counts(premiums)
    comp = components.where(is_month_end("cutoff"))
    afyp = comp.groupBy("cutoff", "policy").agg(
        F.sum(F.abs(F.coalesce("afyp", F.lit(0)))).alias("afyp_abs"))
    topup = premiums.where(is_month_end("cutoff")).groupBy("cutoff", "policy").agg(
        F.sum(F.coalesce("topup", F.lit(0))).alias("topup"))
    pol = afyp.join(topup, ["cutoff", "policy"], "left").join(counts, ["cutoff", "policy"], "left")
    base = F.col("afyp_abs") + F.lit(TOPUP_SHARE).cast("decimal(2,1)") * F.coalesce("topup", F.lit(0))
    signed = (F.when(F.col("case_count") > 0, base).when(F.col("case_count") < 0, -base)
              .otherwise(F.lit(0)))
    pol = pol.select("cutoff", "policy", signed.alias("afyp_policy"))
    pairs = comp.select("cutoff", "agent", "policy").distinct()
    return pairs.join(pol, ["cutoff", "policy"], "left").groupBy("cutoff", "agent").agg(
        F.coalesce(F.sum("afyp_policy"), F.lit(0)).cast("decimal(38,2)").alias("afyp"))


def persistency_ratio(actual: Column, expected: Column) -> Column:
    """actual / expected, 0 when nothing is expected, capped at 1, half-even to 4 places."""
    ratio = F.when(F.coalesce(expected, F.lit(0)) == 0, F.lit(0.0)) \
        .otherwise(F.coalesce(actual, F.lit(0)).cast("double") / expected.cast("double"))
    capped = F.when(ratio > 1, F.lit(1.0)).otherwise(ratio)
    return F.bround(capped, 4)


def persistency(renewals: DataFrame) -> DataFrame:
    """Second-year persistency (PY2) per agent and cutoff."""
    r = dedupe_by_key(renewals, ["cutoff", "agent"])
    g = r.groupBy("cutoff", "agent").agg(F.sum("actual_premium").alias("a"),
                                         F.sum("expected_premium").alias("e"))
    return g.select("cutoff", "agent", persistency_ratio(F.col("a"), F.col("e")).alias("py2"))


def rider_ratio(premiums: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Base and rider products of positive-count policies per issuing agent."""
    counts = counts if counts is not None else policy_case_counts(premiums)
    pos = counts.where(F.col("case_count") > 0).select("cutoff", "policy")
    pairs = premiums.select("cutoff", "issuing_agent", "policy", "product_code").distinct() \
        .join(pos, ["cutoff", "policy"], "left_semi")
    is_base = F.col("product_code").isin(*BASE_PRODUCTS)
    g = pairs.groupBy("cutoff", "issuing_agent").agg(
        F.count_if(is_base).alias("base"), F.count_if(~is_base).alias("riders"))
    return g.where(F.col("base") > 0).withColumn(
        "ratio", F.round(F.col("riders") / F.col("base"), 2).cast("double"))
