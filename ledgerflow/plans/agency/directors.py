"""Director reports: big contracts, recruitment and headcount roll-ups, referral credits
and the promotion scorecard.

Agents carry one column per director level (``zd``, ``szd``, ...) naming the director
of that level above them. A roll-up stacks the level columns into one (level, director)
pair per agent and level, removes repeats so each unit counts once per director, and
aggregates once with a map-side partial step, instead of one pass per level.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import is_month_end, month_start, quarter_start
from ledgerflow.functions.tiers import band_at_least
from ledgerflow.plans.agency.contracts import is_dummy
from ledgerflow.plans.agency.production import CANCELLED, premium_value

# Director levels from the lowest up.
DIRECTOR_LEVELS = ("zd", "szd", "rad", "rd", "srd", "tad", "td")
# Areas left out of director recruitment reports.
EXCLUDED_AREAS = ("ACB", "DSR", "DR1", "TTU")
TRAINEE_LICENCE_PREFIX = "TAPSU"
BIG_CONTRACT_MIN = 40_000_000
# Big-contract bonus by countable initial premium (lower bound, inclusive).
BIG_CONTRACT_BONUS = ((40_000_000, 1_000_000), (100_000_000, 2_000_000))
# Grades whose own-grade subordinate count excludes the director themself.
SELF_EXCLUDED_GRADES = ("SZD", "RD", "SRD")


def level_columns(df: DataFrame) -> list[str]:
    return [c for c in DIRECTOR_LEVELS if c in df.columns]


def stack_levels(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per input row and director level that names a director:
    ``keep`` columns plus (level, director)."""
    levels = level_columns(df)
    pairs = F.explode(F.array(*[F.struct(F.lit(l).alias("level"), F.col(l).alias("director")) for l in levels]))
    s = df.select(*keep, pairs.alias("p")).select(*keep, "p.level", "p.director")
    return s.where(F.col("director").isNotNull())


def countable_agents(agency: DataFrame) -> DataFrame:
    """Agents counted in director reports: no dummies, trainees or excluded areas."""
    trainee = F.upper(F.col("license_no")).startswith(TRAINEE_LICENCE_PREFIX)
    return agency.where(~is_dummy(F.col("agent"), F.col("name")) & ~trainee
                        & ~F.coalesce(F.col("area").isin(*EXCLUDED_AREAS), F.lit(False)))


def monthly_cases(premiums: DataFrame) -> DataFrame:
    """Per agent and month-end cutoff: +1 per in-force policy issued in the month, -1 per
    cancelled policy collected in the month but not issued in it."""
    issued = month_start("issued_date") == month_start("cutoff")
    collected = month_start("collected_date") == month_start("cutoff")
    p = premiums.where(is_month_end("cutoff")).select(
        "cutoff", "issuing_agent", "policy", "policy_status", issued.alias("issued"), collected.alias("collected")).distinct()
    score = (F.when((F.col("policy_status") == "IF") & F.col("issued"), 1)
             .when(F.col("policy_status").isin(*CANCELLED) & F.col("collected") & ~F.col("issued"), -1))
    return p.groupBy("cutoff", F.col("issuing_agent").alias("agent"), "policy").agg(F.max(score).alias("s")) \
        .groupBy("cutoff", "agent").agg(F.coalesce(F.sum("s"), F.lit(0)).alias("cases"))


def director_recruitment(agency: DataFrame, premiums: DataFrame) -> DataFrame:
    """Per month, director and level: net cases, active agents (cases > 0), recruits
    appointed and leavers terminated in the month; each agent counts once per director.
    ``agency`` holds the month-end agents of the months to report."""
    a = countable_agents(agency).join(monthly_cases(premiums), ["cutoff", "agent"], "left")
    s = stack_levels(a, ["month", "agent", "status", "appointed_date", "terminated_date", "cases"]).dropDuplicates(
        ["month", "level", "director", "agent"])
    return s.groupBy("month", "level", "director").agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"),
        F.count_if((F.col("status") == "ACTIVE") & (F.coalesce("cases", F.lit(0)) > 0)).alias("active_agents"),
        F.count_if(month_start("appointed_date") == F.col("month")).alias("recruits"),
        F.count_if(month_start("terminated_date") == F.col("month")).alias("leavers")) \
        .select("level", "director", "cases", "active_agents", "recruits", "leavers", "month")


def top_recruiting_directors(recruitment: DataFrame, directors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directors with most recruits per quarter and grade, the quarter's months added up.

    More active agents, then more cases, then the lower code decide between equal recruits. Grade
    and name are those of the director's latest listed month of the quarter; directors who are not
    listed in it, or are terminated by then, take no rank.
    """
    measures = ("recruits", "leavers", "cases", "active_agents")
    sums = recruitment.groupBy(quarter_start("month").alias("quarter_start"), "director").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in measures])
    listed = directors.groupBy(quarter_start("month").alias("quarter_start"), "director").agg(
        F.max_by(F.struct("grade", "name", "status"), "month").alias("last"))
    ranked = Window.partitionBy("quarter_start", "grade").orderBy(
        F.desc("recruits"), F.desc("active_agents"), F.desc("cases"), "director")
    return (sums.join(listed, ["quarter_start", "director"]).where(F.col("last.status") != "TERMINATED")
            .select("*", "last.grade", "last.name").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("quarter_start", "grade", "rank", "director", "name", *measures))


def director_headcount(agency: DataFrame, directors: DataFrame) -> DataFrame:
    """Month-end headcount per director: FMs with no DM, RM or GM above them, DMs, and
    subordinate directors by grade (less the director themself in their own grade's
    count for SZD, RD and SRD). Only agents and directors in post count."""
    active = agency.where(F.col("status") == "ACTIVE")
    lone_fm = (F.col("grade") == "FM") & F.col("dm").isNull() & F.col("rm").isNull() & F.col("gm").isNull()
    s = stack_levels(active.select("*", lone_fm.alias("lone_fm")), ["agent", "grade", "lone_fm"]) \
        .dropDuplicates(["level", "director", "agent"])
    agents = s.groupBy("director").agg(F.count_if("lone_fm").alias("lone_fms"),
                                       F.count_if(F.col("grade") == "DM").alias("dms"))
    d = directors.where(F.col("status") == "ACTIVE")
    grades = [g.upper() for g in DIRECTOR_LEVELS]
    units = stack_levels(d.withColumnRenamed("director", "unit"), ["unit", "grade"]).dropDuplicates(
        ["director", "unit"])
    subs = units.groupBy("director").agg(
        *[F.count_if(F.col("grade") == g).alias(f"sub_{g.lower()}") for g in grades])
    own = d.select("director", F.col("grade").alias("own_grade"))
    out = own.join(agents, "director", "left").join(subs, "director", "left").fillna(0)
    for g in grades:
        if g in SELF_EXCLUDED_GRADES:
            c = f"sub_{g.lower()}"
            out = out.withColumn(c, F.when(F.col("own_grade") == g, F.greatest(F.col(c) - 1, F.lit(0)))
                                 .otherwise(F.col(c)))
    return out


def with_director_lines(agency: DataFrame, directors: DataFrame) -> DataFrame:
    """Agents with the directors above them at every level, those of their sales unit in the
    cutoff's month. Units without a director leave the levels NULL."""
    lines = directors.select("month", F.col("director").alias("sales_unit"), *DIRECTOR_LEVELS)
    return agency.withColumn("month", month_start("cutoff")).join(lines, ["month", "sales_unit"], "left")


def counted_transfers(transfers: DataFrame, agency: DataFrame) -> DataFrame:
    """Moved policies per cutoff, except moves to an agent who rose from trainee and was appointed
    no earlier than the old agent started with the policy."""
    a = agency.select("cutoff", F.col("agent").alias("current_agent"), "appointed_date", "trainee_appointed_date")
    risen = (F.col("appointed_date") != F.col("trainee_appointed_date")) & (F.col("appointed_date") >= F.col("old_start_date"))
    moves = transfers.select("policy", "current_agent", "old_start_date", "current_start_date")
    return (moves.join(a, "current_agent").where(F.col("current_start_date") <= F.col("cutoff"))
            .where(~F.coalesce(risen, F.lit(False))).select("cutoff", "policy").distinct())


def big_contract_detail(initial: DataFrame, labels: DataFrame, transfers: DataFrame, agency: DataFrame,
                        directors: DataFrame) -> DataFrame:
    """Policies with initial premium of 40 million or more, sold by an agent not
    terminated under a director whose grade contains ZD. Countable premium (UL81 at a
    tenth) is 0 for cross-sales, self-purchases and transfers; the bonus is tiered on it."""
    big = initial.where(F.col("ip") >= BIG_CONTRACT_MIN)
    a = agency.where(F.col("status") != "TERMINATED").select("cutoff", "agent", "name", *level_columns(agency))
    j = big.join(a, ["cutoff", "agent"]).join(labels.select("cutoff", "policy", "label"), ["cutoff", "policy"], "left") \
        .join(transfers.withColumn("transferred", F.lit(True)), ["cutoff", "policy"], "left")
    zd = directors.select("cutoff", F.col("director").alias("zd"), F.col("grade").alias("zd_grade"),
                          F.col("name").alias("zd_name"))
    j = j.join(zd, ["cutoff", "zd"]).where(F.col("zd_grade").contains("ZD"))
    excluded = F.coalesce(F.col("label").isin("CROSS_SALE", "SELF_OWNER"), F.lit(False)) | \
        F.coalesce(F.col("transferred"), F.lit(False))
    countable = F.when(excluded, F.lit(0)).otherwise(F.col("bonus_ip")).cast("decimal(38,2)")
    j = j.withColumn("countable_ip", countable)
    return j.select("cutoff", "policy", "agent", "name", "ip", "bonus_ip", F.col("label").alias("cross_sale_label"),
                    F.coalesce("transferred", F.lit(False)).alias("transferred"), "countable_ip",
                    band_at_least(F.col("countable_ip"), BIG_CONTRACT_BONUS, 0).cast("decimal(18,2)").alias("bonus"),
                    "zd", "zd_name", *[c for c in level_columns(agency) if c != "zd"])


def big_contract_summary(detail: DataFrame) -> DataFrame:
    """Per director: big-policy count, countable premium and bonus over policies whose
    countable premium reaches 40 million, with the reporting line."""
    q = detail.where(F.col("countable_ip") >= BIG_CONTRACT_MIN)
    line = [c for c in DIRECTOR_LEVELS if c in detail.columns and c != "zd"]
    return q.groupBy("cutoff", "zd", "zd_name", *line).agg(
        F.count(F.lit(1)).alias("policies"), F.sum("countable_ip").alias("countable_ip"),
        F.sum("bonus").alias("bonus"))


def referral_credit(referrals: DataFrame, directors: DataFrame, production: DataFrame,
                    report_month: dt.date) -> DataFrame:
    """Credit introducing directors with a share of each recruit's six-month first-year
    premium: 100% or 50% by the introducer and recruit grades and promotion path. The
    recruit must be active and in post for at most 18 months (12 when flagged as a
    promotion or unflagged)."""
    end = F.last_day(F.lit(report_month))
    start = F.add_months(F.lit(report_month), -5)
    six = production.where(F.col("month_end").between(start, end)).groupBy("director").agg(
        F.sum("fyp").alias("six_month_fyp"))
    d = directors.select("director", "grade", "status", "appointed_date")
    r = (referrals.join(d.select(F.col("director").alias("introducer"), F.col("grade").alias("intro_grade")), "introducer")
         .join(d.select(F.col("director").alias("recruit"), F.col("grade").alias("recruit_grade"),
                        F.col("status").alias("recruit_status"), F.col("appointed_date").alias("recruit_since")), "recruit")
         .join(six.withColumnRenamed("director", "recruit"), "recruit", "left"))
    ig, rg = F.col("intro_grade"), F.col("recruit_grade")
    share = (F.when(ig.isin("SZD", "ASZD") & rg.isin("ZD", "AZD"),
                    F.when(F.coalesce("is_from_dm", F.lit(False)), 1.0).otherwise(0.5))
             .when((ig == rg) & ig.isin("SZD", "RAD", "RD"), 0.5)
             .when((ig == "ASZD") & (rg == "ASZD"), F.when(F.coalesce("is_promotion", F.lit(False)), 1.0).otherwise(0.5)))
    window = F.when(F.coalesce("is_promotion", F.lit(True)), 12).otherwise(18)
    eligible = (F.col("recruit_status") == "ACTIVE") & (F.add_months("recruit_since", window) >= F.lit(report_month))
    return r.where(share.isNotNull() & eligible).select(
        "introducer", "recruit", "intro_grade", "recruit_grade", share.alias("share"),
        F.coalesce("six_month_fyp", F.lit(0)).alias("six_month_fyp"),
        (F.coalesce("six_month_fyp", F.lit(0)) * share).cast("decimal(38,2)").alias("credit"))


# Added to the six-month target of a new ZD by appointment date, relative to the report
# month M: from the 16th of M-7 to the 15th of M-6, to the 15th of M-1, to the 15th of M.
NEW_ZD_TARGETS = ((100_000_000, -7, -6), (150_000_000, -6, -1), (50_000_000, -1, 0))


def join_date_target(grade: Column, target: Column, appointed: Column, report_month: dt.date) -> Column:
    """A director's own target, raised for a ZD appointed shortly before the report month."""
    m, added = F.lit(report_month), F.lit(0)
    for more, lo, hi in NEW_ZD_TARGETS:
        recent = appointed.between(F.date_add(F.add_months(m, lo), 15), F.date_add(F.add_months(m, hi), 14))
        added = F.when((grade == "ZD") & recent, F.lit(more)).otherwise(added)
    return target + added


def promotion_scorecard(directors: DataFrame, production: DataFrame, py2: DataFrame, headcount: DataFrame,
                        credits: DataFrame, report_month: dt.date) -> DataFrame:
    """Per active director: six-month first-year premium, join-date target (from the
    director's own ``base_target``) and attainment, active agents, persistency, headcounts and referral credits."""
    end = F.last_day(F.lit(report_month))
    six = production.where(F.col("month_end").between(F.add_months(F.lit(report_month), -5), end)) \
        .groupBy("director").agg(F.sum("fyp").alias("six_month_fyp"))
    act = production.where(F.col("month_end") == end).select("director", "active_agents")
    cr = credits.groupBy(F.col("introducer").alias("director")).agg(F.sum("credit").alias("referral_credit"))
    d = directors.where(F.col("status") == "ACTIVE")
    j = (d.join(six, "director", "left").join(act, "director", "left").join(py2, "director", "left")
         .join(headcount.drop("own_grade"), "director", "left").join(cr, "director", "left"))
    target = join_date_target(F.col("grade"), F.col("base_target"), F.col("appointed_date"), report_month)
    own = F.coalesce("six_month_fyp", F.lit(0))
    return j.select("director", "name", "grade", "appointed_date", own.cast("decimal(38,2)").alias("six_month_fyp"),
                    target.alias("target"), F.round(F.try_divide(own.cast("double"), target.cast("double")), 4).alias("attainment"),
                    F.coalesce("active_agents", F.lit(0)).alias("active_agents"), "py2",
                    *[c for c in headcount.columns if c not in ("director", "own_grade")],
                    F.coalesce("referral_credit", F.lit(0)).cast("decimal(38,2)").alias("referral_credit"))
