"""Contract-level checks on month-end sales feeds: initial premium and cross-sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import is_month_end, month_start
from ledgerflow.plans.agency.structure import snapshot_agents

# Contract types outside the initial-premium bonus.
EXCLUDED_CONTRACT_TYPES = ("UL3", "UL4")
# Component whose premium counts at a tenth towards bonuses.
REDUCED_COMPONENT = "UL81"
REDUCED_SHARE = "0.1"
# Area whose agents are not counted as buyers in cross-sale checks.
SPECIAL_AREA = "SEP"
DUMMY_CODE_PREFIX = "6999"
DUMMY_NAME_PREFIX = "DUMMY"


def initial_premium(components: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Initial premium of in-force policies issued in the cutoff's month, per agent and
    policy; ``cutoff`` None runs every month-end cutoff."""
    c = components.where(is_month_end("cutoff"))
    if cutoff is not None:
        c = c.where(F.col("cutoff") == F.lit(cutoff))
    c = c.where((F.col("policy_status") == "IF")
                & (month_start("issue_date") == month_start("cutoff"))
                & ~F.col("contract_type").isin(*EXCLUDED_CONTRACT_TYPES)).distinct()
    p = F.col("premium_after_discount")
    bonus = F.when(F.col("component_code") == REDUCED_COMPONENT,
                   p * F.lit(REDUCED_SHARE).cast("decimal(2,1)")).otherwise(p)
    return c.groupBy("cutoff", "agent", "policy").agg(
        F.sum(p).cast("decimal(38,2)").alias("ip"),
        F.sum(bonus).cast("decimal(38,2)").alias("bonus_ip"))


def is_dummy(code: Column, name: Column) -> Column:
    return code.startswith(DUMMY_CODE_PREFIX) | F.coalesce(name.startswith(DUMMY_NAME_PREFIX),
                                                           F.lit(False))


def cross_sale_check(components: DataFrame, agents: DataFrame) -> DataFrame:
    """Label each policy SELF_OWNER, CROSS_SALE or NONE at every month-end cutoff.

    A buyer agent is an active agent outside the special area, appointed by the
    proposal date, whose id card is the policy owner's.
    """
    sales = components.where(is_month_end("cutoff")).select(
        "cutoff", "agent", "policy", "owner_id_card", "proposal_date").distinct()
    a = snapshot_agents(agents)
    buyers = a.where((F.col("status") == "ACTIVE") & (F.col("area") != SPECIAL_AREA)).select(
        F.col("cutoff").alias("b_cutoff"), F.col("id_card").alias("b_card"),
        F.col("agent").alias("buyer"), F.col("name").alias("buyer_name"),
        F.col("appointed_date").alias("buyer_appointed"))
    cond = [F.col("cutoff") == F.col("b_cutoff"), F.col("owner_id_card") == F.col("b_card"),
            F.col("buyer_appointed") <= F.col("proposal_date")]
    j = sales.join(buyers, cond, "left")
    g = j.groupBy("cutoff", "policy", "agent").agg(
        F.max(F.col("buyer") == F.col("agent")).alias("self_owned"),
        F.max(F.col("buyer").isNotNull() & ~is_dummy(F.col("buyer"), F.col("buyer_name")))
        .alias("real_buyer"))
    seller = a.select("cutoff", "agent", F.col("name").alias("seller_name"))
    g = g.join(seller, ["cutoff", "agent"], "left")
    label = (F.when(F.coalesce("self_owned", F.lit(False)), "SELF_OWNER")
             .when(F.coalesce("real_buyer", F.lit(False))
                   & ~is_dummy(F.col("agent"), F.col("seller_name")), "CROSS_SALE")
             .otherwise("NONE"))
    return g.select("cutoff", "policy", "agent", label.alias("label"))
