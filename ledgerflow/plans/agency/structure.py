"""Agency structure: calendar, reporting lines, managers, segments and teams.

Every table here is keyed by snapshot cutoff, so a backfill over many cutoffs is one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import is_month_end, month_start, quarter_start
from ledgerflow.functions.text import blank_to_null, split_piece
from ledgerflow.operators.dedup import dedupe_by_key
from ledgerflow.operators.hierarchy import ancestor_paths, explode_ancestors

# Snapshot cutoffs whose business period starts before the first of the month
# (cutoff, period start).
EARLY_PERIOD_STARTS = (
    (dt.date(2022, 2, 28), dt.date(2022, 1, 28)),
    (dt.date(2022, 4, 29), dt.date(2022, 3, 31)),
    (dt.date(2022, 5, 31), dt.date(2022, 4, 30)),
    (dt.date(2023, 5, 31), dt.date(2023, 4, 30)),
    (dt.date(2024, 2, 29), dt.date(2024, 1, 27)),
)

# Leader grades from lowest to highest.
LEADER_GRADES = ("FM", "DM", "RM", "GM")
# Plain-agent grades reported as FC.
FC_ALIASES = ("AM", "IS", "IG", "ID", "EA", "PA")
# Areas staffed in-house.
IN_HOUSE_AREAS = ("DR1", "HO1")
MAX_DEPTH = 13


def snapshot_agents(agents: DataFrame) -> DataFrame:
    """One row per (cutoff, agent); delivered copies removed."""
    return dedupe_by_key(agents, ["cutoff", "agent"])


def period_start(cutoff: Column) -> Column:
    expr = None
    for c, start in EARLY_PERIOD_STARTS:
        cond = cutoff == F.lit(c)
        expr = F.when(cond, F.lit(start)) if expr is None else expr.when(cond, F.lit(start))
    return expr.otherwise(month_start(cutoff))


def business_calendar(agents: DataFrame) -> DataFrame:
    """Business period and quarter start of every snapshot cutoff."""
    c = agents.select("cutoff").distinct()
    return c.select("cutoff", period_start(F.col("cutoff")).alias("period_start"),
                    quarter_start("cutoff").alias("quarter_start"),
                    is_month_end("cutoff").alias("is_month_end"))


def fold_grade(grade: Column) -> Column:
    return F.when(grade.isin(*FC_ALIASES), F.lit("FC")).otherwise(grade)


def reporting_edges(agents: DataFrame) -> DataFrame:
    """Each agent's immediate superior: the formal parent line when both its code and
    label are present, else the supervisor; grade and name are read from the label."""
    a = snapshot_agents(agents)
    pc, pl = blank_to_null("parent_supervisor_code"), blank_to_null("parent_supervisor_label")
    sc, sl = blank_to_null("supervisor_code"), blank_to_null("supervisor_label")
    use_parent = pc.isNotNull() & pl.isNotNull()
    label = F.when(use_parent, pl).otherwise(sl)
    return a.select(
        "cutoff", "agent",
        F.when(use_parent, pc).otherwise(sc).alias("superior"),
        F.substring(label, 1, 2).alias("superior_grade"),
        split_piece(label, "-", 2).alias("superior_name"),
    )


def grade_paths(agents: DataFrame) -> DataFrame:
    """Ancestor path of every agent with a superior; elements carry the folded grade."""
    edges = reporting_edges(agents).where(F.col("superior").isNotNull()) \
        .select("cutoff", "agent", "superior")
    attrs = snapshot_agents(agents).select("cutoff", "agent",
                                           fold_grade(F.col("grade")).alias("grade"))
    return ancestor_paths(edges, attrs, ["cutoff"], carry=["grade"], max_depth=MAX_DEPTH)


def hierarchy_ancestors(paths: DataFrame) -> DataFrame:
    return explode_ancestors(paths, ["cutoff"]).select("cutoff", "agent", "ancestor", "depth")


def nearest_managers(agents: DataFrame, paths: DataFrame) -> DataFrame:
    """Nearest FM, DM, RM and GM of each agent (itself when of that grade) and its direct
    leader, read off the ancestor path without further joins."""
    a = snapshot_agents(agents).select("cutoff", "agent", fold_grade(F.col("grade")).alias("grade"))
    j = a.join(paths, ["cutoff", "agent"], "left")
    cols = {}
    for g in LEADER_GRADES:
        nearest = F.try_element_at(F.filter(F.col("path"), lambda x: x["grade"] == g), F.lit(1))
        cols[g.lower()] = F.when(F.col("grade") == g, F.col("agent")).otherwise(nearest["code"])
    out = j.select("cutoff", "agent", "grade", *[v.alias(k) for k, v in cols.items()])
    return out.withColumn(
        "direct_leader",
        F.when(F.col("grade").isin(*LEADER_GRADES), F.col("agent"))
        .otherwise(F.coalesce("fm", "dm", "rm", "gm")))


def indirect_whole_group(agents: DataFrame, managers: DataFrame) -> DataFrame:
    """Indirect manager: the direct leader's own superior when it holds the same grade
    (one hop); whole group is the indirect manager, else the direct leader."""
    edges = reporting_edges(agents).select("cutoff", F.col("agent").alias("direct_leader"),
                                           F.col("superior").alias("leader_superior"))
    grades = snapshot_agents(agents).select(
        "cutoff", F.col("agent").alias("leader_superior"),
        fold_grade(F.col("grade")).alias("superior_grade"))
    m = managers.select("cutoff", "agent", "direct_leader")
    leader_grade = managers.select("cutoff", F.col("agent").alias("direct_leader"),
                                   F.col("grade").alias("leader_grade"))
    j = m.join(edges, ["cutoff", "direct_leader"], "left") \
        .join(leader_grade, ["cutoff", "direct_leader"], "left") \
        .join(grades, ["cutoff", "leader_superior"], "left")
    indirect = F.when(F.col("superior_grade") == F.col("leader_grade"), F.col("leader_superior"))
    return j.select("cutoff", "agent", "direct_leader", indirect.alias("indirect_manager"),
                    F.coalesce(indirect, F.col("direct_leader")).alias("whole_group"))


def segment_expr() -> Column:
    return (F.when(F.col("name").startswith("DUMMY"), "AL Trainee")
            .when(F.col("license_no").contains("TAPSU"), "Agent Trainee")
            .when(F.col("sfc").contains("S"), "SFC")
            .when(F.col("area").isin(*IN_HOUSE_AREAS), "In-house")
            .when(F.col("grade").isin(*LEADER_GRADES), "AL")
            .otherwise("FC"))


def agent_segment(agents: DataFrame) -> DataFrame:
    """Reporting segment (first rule that matches) and rookie band by tenure."""
    a = snapshot_agents(agents)
    tenure = F.datediff("cutoff", "appointed_date")
    band = F.when(tenure < 30, 30).when(tenure < 60, 60).when(tenure < 90, 90)
    return a.select("cutoff", "agent", segment_expr().alias("segment"),
                    tenure.cast("int").alias("tenure_days"), band.cast("int").alias("rookie_band"))


def previous_month_end_cutoffs(cutoffs: DataFrame, month_end_only: bool = True) -> DataFrame:
    """For every (month-end) cutoff, the last cutoff of the previous month.

    ``cutoffs`` holds snapshot dates: at most a few distinct ones per calendar month, so
    the result is tiny and safe to broadcast.
    """
    c = cutoffs.select("cutoff").distinct()
    last = c.groupBy(month_start("cutoff").alias("month")).agg(F.max("cutoff").alias("prev_cutoff"))
    cur = c.where(is_month_end("cutoff")) if month_end_only else c
    cur = cur.select("cutoff", F.add_months(month_start("cutoff"), -1).alias("month"))
    return cur.join(F.broadcast(last), "month").select("cutoff", "prev_cutoff")


def agent_previous_status(agents: DataFrame) -> DataFrame:
    """Each agent's status at the previous month's last cutoff (month-end cutoffs only)."""
    a = snapshot_agents(agents).select("cutoff", "agent", "status")
    prev = previous_month_end_cutoffs(a)
    earlier = a.select(F.col("cutoff").alias("prev_cutoff"), "agent",
                       F.col("status").alias("previous_status"))
    return a.join(F.broadcast(prev), "cutoff", "left") \
        .join(earlier, ["prev_cutoff", "agent"], "left") \
        .select("cutoff", "agent", "status", "previous_status")


def team_members(managers: DataFrame) -> DataFrame:
    """(cutoff, leader, member): every agent whose FM, DM, RM or GM names the leader,
    the leader included. Each leader holds one grade, so it fills one column only and a
    member appears once per leader."""
    m = managers.select("cutoff", F.col("agent").alias("member"),
                        F.explode(F.array(*[F.col(g.lower()) for g in LEADER_GRADES]))
                        .alias("leader"))
    return m.where(F.col("leader").isNotNull())


def manager_columns(agents: DataFrame, managers: DataFrame) -> DataFrame:
    """Code and name of every agent's manager of each leader grade, of that manager's own superior
    of the same grade (the indirect manager), and of the higher of the two (the whole group).

    The four managers of an agent become rows, so that one join finds all names.
    """
    people = snapshot_agents(agents).select("cutoff", "agent", "name", fold_grade(F.col("grade")).alias("grade"))
    above = (reporting_edges(agents).select("cutoff", "agent", "superior").join(
        people.select("cutoff", F.col("agent").alias("superior"), F.col("name").alias("indirect_name"), F.col("grade").alias("indirect_grade")),
        ["cutoff", "superior"]))
    leaders = people.join(above, ["cutoff", "agent"], "left").select(
        "cutoff", F.col("agent").alias("code"), "name",
        *[F.when(F.col("indirect_grade") == F.col("grade"), F.col(c)).alias(n) for c, n in (("superior", "indirect"), ("indirect_name", "indirect_name"))])
    slots = [F.struct(F.lit(g).alias("slot"), F.col(g.lower()).alias("code")) for g in LEADER_GRADES]
    slots.append(F.struct(F.lit("DIRECT").alias("slot"), F.col("direct_leader").alias("code")))
    named = (managers.select("cutoff", "agent", F.explode(F.array(*slots)).alias("s")).select("cutoff", "agent", "s.*")
             .where(F.col("code").isNotNull()).join(leaders, ["cutoff", "code"], "left"))

    def of(slot: str, value: Column, name: str) -> Column:
        return F.max(F.when(F.col("slot") == slot, value)).alias(name)

    columns = []
    for grade in reversed(LEADER_GRADES):
        for kind, code, name in (("whole", F.coalesce("indirect", "code"), F.coalesce("indirect_name", "name")),
                                 ("indirect", F.col("indirect"), F.col("indirect_name")), ("", F.col("code"), F.col("name"))):
            prefix = "_".join(filter(None, (grade.lower(), kind)))
            columns += [of(grade, code, f"{prefix}_code"), of(grade, name, f"{prefix}_name")]
    columns += [of("DIRECT", F.col("code"), "direct_leader_code"), of("DIRECT", F.col("name"), "direct_leader_name")]
    return named.groupBy("cutoff", "agent").agg(*columns)


def agent_structure(agents: DataFrame, paths: DataFrame) -> DataFrame:
    """The stored structure table: 45 columns per agent and cutoff.

    Unit and area, for each leader grade the whole-group, indirect and nearest manager, the direct
    leader, the superior line, and the agent's own attributes and segment. Leaders head their own
    teams; without a manager of some grade its six columns are NULL.
    """
    a = snapshot_agents(agents).withColumn("parent_supervisor", blank_to_null("parent_supervisor_code"))
    managers = manager_columns(agents, nearest_managers(agents, paths))
    keys = ["cutoff", "agent"]
    out = (a.join(managers, keys, "left").join(reporting_edges(agents), keys, "left").join(agent_segment(agents), keys, "left"))
    return out.select(
        "area", "sales_unit", *[c for c in managers.columns if c not in keys], "superior", "superior_grade",
        "parent_supervisor", "agent", "name", "grade", "status", "segment", "rookie_band", "id_card", "license_no", "introducer",
        "appointed_date", "trainee_appointed_date", "terminated_date", F.col("grade").isin(*LEADER_GRADES).alias("is_leader"), "cutoff")
