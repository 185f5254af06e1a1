"""Individual KPI rows and team roll-ups.

A team is every agent whose FM, DM, RM or GM names the leader, the leader included.
Member facts are joined once per (cutoff, agent); each team measure is then a single
group-by over (cutoff, leader) with a map-side partial step, so the largest trees (the
top leaders) never gather their members into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import is_month_end
from ledgerflow.plans.agency import production as prod
from ledgerflow.plans.agency import structure as st
from ledgerflow.session import materialize


def _ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded, 0 on a zero or missing divisor."""
    return F.when(F.coalesce(den, F.lit(0)) == 0, F.lit(0.0)) \
        .otherwise(F.round(num.cast("double") / den.cast("double"), places))


def agent_measures(agents: DataFrame, premiums: DataFrame, components: DataFrame,
                   renewals: DataFrame) -> DataFrame:
    """Per (cutoff, agent): case counts, products, premiums and persistency inputs; gaps 0."""
    counts = materialize(prod.policy_case_counts(premiums))
    cc = prod.individual_case_count(premiums, counts).withColumnRenamed("issuing_agent", "agent")
    rider = prod.rider_ratio(premiums, counts).withColumnRenamed("issuing_agent", "agent") \
        .withColumnRenamed("ratio", "rider_ratio")
    fyp = prod.first_year_premium(premiums, counts).withColumnRenamed("servicing_agent", "agent")
    afyp = afyp_split(components, premiums, counts)
    ren = renewals.dropDuplicates(["cutoff", "agent"]).groupBy("cutoff", "agent").agg(
        F.sum("actual_premium").alias("actual_premium"),
        F.sum("expected_premium").alias("expected_premium"))
    a = st.snapshot_agents(agents).select("cutoff", "agent")
    for part in (cc, rider, fyp, afyp, ren):
        a = a.join(part, ["cutoff", "agent"], "left")
    zero = {c: 0 for c in ("positive", "negative", "net", "base", "riders", "rider_ratio",
                           "fyp_plus", "fyp_minus", "ryp", "afyp_plus", "afyp_minus")}
    return a.fillna(zero)


def afyp_split(components: DataFrame, premiums: DataFrame, counts: DataFrame) -> DataFrame:
    """Annualised premium per agent split into its positive and negative policies."""
    comp = components.where(is_month_end("cutoff"))
    afyp = comp.groupBy("cutoff", "policy").agg(
        F.sum(F.abs(F.coalesce("afyp", F.lit(0)))).alias("afyp_abs"))
    topup = premiums.groupBy("cutoff", "policy").agg(
        F.sum(F.coalesce("topup", F.lit(0))).alias("topup"))
    pol = afyp.join(topup, ["cutoff", "policy"], "left").join(counts, ["cutoff", "policy"], "left")
    base = F.col("afyp_abs") + F.lit(prod.TOPUP_SHARE).cast("decimal(2,1)") * F.coalesce("topup", F.lit(0))
    pol = pol.select("cutoff", "policy",
                     F.when(F.col("case_count") > 0, base).alias("plus"),
                     F.when(F.col("case_count") < 0, -base).alias("minus"))
    pairs = comp.select("cutoff", "agent", "policy").distinct()
    dec = "decimal(38,2)"
    return pairs.join(pol, ["cutoff", "policy"], "left").groupBy("cutoff", "agent").agg(
        F.coalesce(F.sum("plus"), F.lit(0)).cast(dec).alias("afyp_plus"),
        F.coalesce(F.sum("minus"), F.lit(0)).cast(dec).alias("afyp_minus"))


def individual_kpi(agents: DataFrame, premiums: DataFrame, components: DataFrame,
                   renewals: DataFrame) -> DataFrame:
    """One 24-column KPI row per agent and cutoff; absent measures are 0."""
    m = agent_measures(agents, premiums, components, renewals)
    seg = st.agent_segment(agents)
    a = st.snapshot_agents(agents).select("cutoff", "agent", "name", "grade", "status",
                                          "appointed_date")
    j = a.join(seg, ["cutoff", "agent"], "left").join(m, ["cutoff", "agent"], "left")
    afyp = F.col("afyp_plus") + F.col("afyp_minus")
    return j.select(
        "cutoff", "agent", "name", "grade",
        "status", "appointed_date", "segment", "rookie_band",
        prod.persistency_ratio(F.col("actual_premium"), F.col("expected_premium")).alias("py2"),
        F.col("positive").alias("cc_positive"), F.col("negative").alias("cc_negative"),
        F.col("net").alias("cc"), "base", "riders", "rider_ratio",
        (F.col("net") > 0).cast("int").alias("active"),
        "afyp_plus", "afyp_minus", afyp.cast("decimal(38,2)").alias("afyp"),
        "fyp_plus", "fyp_minus",
        (F.col("fyp_plus") + F.col("fyp_minus")).cast("decimal(38,2)").alias("fyp"), "ryp",
        F.abs(_ratio(afyp, F.col("net"), 2)).alias("case_size"),
    )


def member_rows(agents: DataFrame, paths: DataFrame) -> DataFrame:
    """(cutoff, leader, member) with the member's segment, status, grade and dates, and
    the cutoff's business period start."""
    managers = st.nearest_managers(agents, paths)
    members = st.team_members(managers)
    attrs = st.snapshot_agents(agents).select(
        "cutoff", F.col("agent").alias("member"), "status", "grade", "appointed_date",
        "terminated_date", st.segment_expr().alias("segment"),
        st.period_start(F.col("cutoff")).alias("period_start"))
    return members.join(attrs, ["cutoff", "member"], "left")


def _manpower_aggs() -> list[Column]:
    active = F.col("status") == "ACTIVE"
    seg = F.col("segment")
    counts = {"al": "AL", "fc": "FC", "sfc": "SFC", "in_house": "In-house",
              "agent_trainee": "Agent Trainee", "al_trainee": "AL Trainee"}
    return [F.count(F.lit(1)).alias("members")] + [
        F.count_if(active & (seg == v)).alias(k) for k, v in counts.items()]


def team_manpower(members: DataFrame) -> DataFrame:
    g = members.groupBy("cutoff", "leader").agg(*_manpower_aggs())
    return g.withColumn("manpower", F.col("al") + F.col("fc"))


def team_recruitment(members: DataFrame, cases: DataFrame) -> DataFrame:
    """Members (leader excluded) appointed in the business period, how many are active."""
    net = cases.select("cutoff", F.col("issuing_agent").alias("member"), "net")
    m = members.join(net, ["cutoff", "member"], "left")
    recruit = (F.col("member") != F.col("leader")) \
        & F.col("appointed_date").between(F.col("period_start"), F.col("cutoff"))
    g = m.groupBy("cutoff", "leader").agg(
        F.count_if(recruit).alias("recruits"),
        F.count_if(recruit & F.col("grade").isin(*st.LEADER_GRADES)).alias("leader_recruits"),
        F.count_if(recruit & (F.coalesce("net", F.lit(0)) > 0)).alias("active_recruits"))
    return g.withColumn("active_ratio", _ratio(F.col("active_recruits"), F.col("recruits"), 4))


def team_attrition(members: DataFrame) -> DataFrame:
    """Leaders and plain agents who left in the business period and the attrition rate."""
    left = F.col("terminated_date").between(F.col("period_start"), F.col("cutoff"))
    g = members.groupBy("cutoff", "leader").agg(
        F.count_if(left & (F.col("segment") == "AL")).alias("leaver_al"),
        F.count_if(left & (F.col("segment") == "FC")).alias("leaver_fc"),
        *_manpower_aggs())
    g = g.withColumn("leavers", F.col("leaver_al") + F.col("leaver_fc")) \
        .withColumn("manpower", F.col("al") + F.col("fc"))
    return g.select("cutoff", "leader", "leaver_al", "leaver_fc", "leavers",
                    _ratio(F.col("leavers"), F.col("manpower") + F.col("leavers"), 4).alias("rate"))


def team_persistency(members: DataFrame, renewals: DataFrame) -> DataFrame:
    """Team PY2 as a ratio of the members' summed premiums, not an average of ratios."""
    r = renewals.dropDuplicates(["cutoff", "agent"]).select(
        "cutoff", F.col("agent").alias("member"), "actual_premium", "expected_premium")
    g = members.select("cutoff", "leader", "member").join(r, ["cutoff", "member"]) \
        .groupBy("cutoff", "leader").agg(F.sum("actual_premium").alias("a"),
                                         F.sum("expected_premium").alias("e"))
    all_leaders = members.select("cutoff", "leader").distinct()
    return all_leaders.join(g, ["cutoff", "leader"], "left").select(
        "cutoff", "leader", prod.persistency_ratio(F.col("a"), F.col("e")).alias("py2"))


def team_production(members: DataFrame, measures: DataFrame) -> DataFrame:
    """Team sums of cases, products and premiums with production ratios."""
    meas = measures.select(
        "cutoff", F.col("agent").alias("member"), "net", "base", "riders",
        (F.col("afyp_plus") + F.col("afyp_minus")).alias("afyp"),
        (F.col("fyp_plus") + F.col("fyp_minus")).alias("fyp"))
    m = members.join(meas, ["cutoff", "member"], "left")
    active = F.col("status") == "ACTIVE"
    g = m.groupBy("cutoff", "leader").agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast("bigint").alias("cc"),
        F.coalesce(F.sum("base"), F.lit(0)).cast("bigint").alias("base"),
        F.coalesce(F.sum("riders"), F.lit(0)).cast("bigint").alias("riders"),
        F.coalesce(F.sum("afyp"), F.lit(0)).cast("decimal(38,2)").alias("afyp"),
        F.coalesce(F.sum("fyp"), F.lit(0)).cast("decimal(38,2)").alias("fyp"),
        F.count_if(F.coalesce("net", F.lit(0)) > 0).alias("active"),
        F.count_if(active & F.col("segment").isin("AL", "FC")).alias("manpower"))
    return g.select(
        "cutoff", "leader", "cc", "base", "riders", "afyp", "fyp", "active",
        _ratio(F.col("riders"), F.col("base"), 4).alias("rider_ratio"),
        _ratio(F.col("active"), F.col("manpower"), 4).alias("active_ratio"),
        _ratio(F.col("afyp"), F.col("cc"), 2).alias("case_size"),
        _ratio(F.col("cc"), F.col("active"), 2).alias("cases_per_active"))


def team_kpi(agents: DataFrame, premiums: DataFrame, components: DataFrame,
             renewals: DataFrame, paths: DataFrame) -> DataFrame:
    """The 45-column team KPI report: one row per leader and cutoff."""
    members = member_rows(agents, paths)
    measures = agent_measures(agents, premiums, components, renewals)
    m = members.join(measures.withColumnRenamed("agent", "member"), ["cutoff", "member"], "left")
    active = F.col("status") == "ACTIVE"
    recruit = (F.col("member") != F.col("leader")) \
        & F.col("appointed_date").between(F.col("period_start"), F.col("cutoff"))
    left = F.col("terminated_date").between(F.col("period_start"), F.col("cutoff"))
    g = m.groupBy("cutoff", "leader").agg(
        *[F.count_if(F.col("grade") == gr).alias(gr.lower()) for gr in ("GM", "RM", "DM", "FM")],
        *_manpower_aggs()[1:],
        *[F.count_if(recruit & (F.col("grade") == gr)).alias(f"recruit_{gr.lower()}")
          for gr in ("RM", "DM", "FM")],
        F.count_if(recruit & F.col("grade").isin(*st.LEADER_GRADES)).alias("recruit_al"),
        F.count_if(recruit & ~F.col("grade").isin(*st.LEADER_GRADES)).alias("recruit_fc"),
        F.count_if(recruit).alias("recruit_total"),
        F.count_if(recruit & (F.coalesce("net", F.lit(0)) > 0)).alias("recruit_active"),
        F.count_if(left & (F.col("segment") == "AL")).alias("al_ter"),
        F.count_if(left & (F.col("segment") == "FC")).alias("fc_ter"),
        F.coalesce(F.sum("positive"), F.lit(0)).alias("cc_positive"),
        F.coalesce(F.sum("negative"), F.lit(0)).alias("cc_negative"),
        F.coalesce(F.sum("net"), F.lit(0)).alias("cc"),
        F.coalesce(F.sum("base"), F.lit(0)).alias("base"),
        F.coalesce(F.sum("riders"), F.lit(0)).alias("riders"),
        F.count_if(F.coalesce("net", F.lit(0)) > 0).alias("active_agents"),
        F.coalesce(F.sum("afyp_plus"), F.lit(0)).cast("decimal(38,2)").alias("afyp_plus"),
        F.coalesce(F.sum("afyp_minus"), F.lit(0)).cast("decimal(38,2)").alias("afyp_minus"),
        F.coalesce(F.sum("fyp_plus"), F.lit(0)).cast("decimal(38,2)").alias("fyp_plus"),
        F.coalesce(F.sum("fyp_minus"), F.lit(0)).cast("decimal(38,2)").alias("fyp_minus"),
        F.sum("actual_premium").alias("_actual"), F.sum("expected_premium").alias("_expected"))
    g = g.withColumn("manpower", F.col("al") + F.col("fc")) \
        .withColumn("total_ter", F.col("al_ter") + F.col("fc_ter")) \
        .withColumn("afyp", (F.col("afyp_plus") + F.col("afyp_minus")).cast("decimal(38,2)")) \
        .withColumn("fyp", (F.col("fyp_plus") + F.col("fyp_minus")).cast("decimal(38,2)"))
    leader = st.snapshot_agents(agents).select(
        "cutoff", F.col("agent").alias("leader"), F.col("name").alias("leader_name"),
        F.col("grade").alias("leader_grade"), F.col("status").alias("leader_status"),
        F.col("appointed_date").alias("leader_appointed_date"))
    out = g.join(leader, ["cutoff", "leader"], "left")
    return out.select(
        "cutoff", "leader", "leader_name",
        "leader_grade", "leader_status", "leader_appointed_date",
        prod.persistency_ratio(F.col("_actual"), F.col("_expected")).alias("py2"),
        "gm", "rm", "dm", "fm", "al", "fc", "manpower", "al_trainee", "agent_trainee", "sfc",
        "recruit_rm", "recruit_dm", "recruit_fm", "recruit_al", "recruit_fc", "recruit_total",
        "recruit_active",
        _ratio(F.col("recruit_active"), F.col("recruit_total"), 4).alias("recruit_active_ratio"),
        "al_ter", "fc_ter", "total_ter",
        _ratio(F.col("total_ter"), F.col("manpower") + F.col("total_ter"), 4).alias("ter_rate"),
        "cc_positive", "cc_negative", "cc", "base", "riders",
        _ratio(F.col("riders"), F.col("base"), 4).alias("rider_ratio"),
        "active_agents", _ratio(F.col("active_agents"), F.col("manpower"), 4).alias("activity_ratio"),
        "afyp_plus", "afyp_minus", "afyp", "fyp_plus", "fyp_minus", "fyp",
        _ratio(F.col("afyp"), F.col("cc"), 2).alias("case_size"),
        _ratio(F.col("cc"), F.col("active_agents"), 2).alias("cases_per_active"),
    )
