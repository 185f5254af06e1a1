"""Collection cost model: books, bonus pools, staff and operating cost per worked
account, bonus shares and the per-account profit table.

Rate tables (bonus sheets, payroll, operating costs) hold a few rows per month and team, so
their totals are small and broadcast; the account-level tables are joined on (month, team) or
(month, account) and aggregated with map-side partial steps. Sheets name teams by their own
books: LEGAL CALL and AGENCY for the legal book, EARLY CALL and LATE CALL for hard calls, and
a region for field teams. ``team_of`` gives allocations and sheets the same names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import code_key
from ledgerflow.operators.intervals import join_interval
from ledgerflow.plans.lending.allocations import debt_group
from ledgerflow.plans.lending.collections import delinquency_group

# In-due teams form one book up to this month and one book per delinquency group after it.
INDUE_SPLIT_MONTH = dt.date(2023, 11, 1)
INDUE_TEAMS = ("M1", "M2", "M3-M4", "M1-M4")
LEGAL_TEAMS = ("LEGAL CALL", "AGENCY")
HARD_CALL_TEAMS = ("CIC", "EARLY CALL", "LATE CALL")
MESSAGED_TEAMS = ("M1", "M1-M4")
MESSAGE_COSTS = ("SMS", "TTS")
# Lines of the payroll and cost sheets that belong to no single team.
BACK_OFFICE = ("BOM", "OPERATING", "SKIPS", "QC")
HARD_CALL_MANAGER, HARD_CALL_POOL, SHARED_COSTS = "HC MANAGER", "HARD CALL", "OPERATION"
# Sub-books of M1 accounts that no team works: self-paying ones, and the rest.
SELF_PAYING, UNWORKED = "M1 AA", "M1 AR"
ROLES = ("COLLECTOR", "MANAGER", "TEAM LEADER")
DEBT_GROUPS = ("1", "2", "3", "WO")
# Rank of a written-off account among the numbered debt groups of the credit bureau.
WRITTEN_OFF_RANK = 5
MONEY = "decimal(28,2)"


def book_of(feed: Column, team: Column, region: Column, bucket: Column, month: Column) -> tuple[Column, Column]:
    """(book, sub_book) of an allocation by ordered rules on the feed, the team label (case
    and padding ignored), the field/hard-call region, the bucket and the month."""
    f, t, r = code_key(feed), code_key(team), code_key(region)
    group = delinquency_group(bucket)
    indue = t.like("INDUE%")
    book = (F.when(indue & (month <= F.lit(INDUE_SPLIT_MONTH)), F.lit("M1-M4"))
            .when(indue, group)
            .when(f == "LEGAL", F.lit("LEGAL"))
            .when(f == "FIELD", F.lit("FIELD"))
            .when(t.like("CIC%"), F.lit("CIC"))
            .when(t.like("TCC%") | t.like("EARLY CALL%"), F.lit("EARLY CALL"))
            .when(t.like("LATE CALL%"), F.lit("LATE CALL"))
            .when(f == "HARDCALL", F.lit("HARD CALL")))
    hard_region = (F.when(r.isin("EARLY", "LATE"), r)
                   .when(bucket < F.lit("3a"), F.lit("EARLY")).otherwise(F.lit("LATE")))
    field_region = F.coalesce(F.regexp_extract(t, r"REGION\s*(\d+)", 1).try_cast("int"), F.lit(1))
    sub = (F.when(f == "FIELD", F.concat(F.lit("REGION "), field_region.cast("string")))
           .when(f == "LEGAL", F.when(t.like("%AGENCY%"), F.lit("AGENCY")).otherwise(F.lit("LEGAL CALL")))
           .when(indue, group)
           .when(t.like("CIC%"), F.lit("CIC"))
           .when(f == "HARDCALL", hard_region)
           .otherwise(F.lit("HARD CALL")))
    return book, sub


def normalize_books(allocations: DataFrame) -> DataFrame:
    """Allocations with their book and sub-book."""
    book, sub = book_of(F.col("feed"), F.col("team"), F.col("region"), F.col("aging_bucket"), F.col("month"))
    return allocations.select("*", book.alias("book"), sub.alias("sub_book"))


def allocation_base(allocations: DataFrame, cycles: DataFrame) -> DataFrame:
    """One row per month, account, book and sub-book: every allocation, and the month's M1
    accounts that no feed holds.

    ``cycles`` are classified billing cycles. Of those in group M1, all but segment A0 count as
    sub-book 'M1 AR' if they need collecting, else 'M1 AA'. Feeds overlap and repeat rows, so
    each key keeps the span, the last-sorting bucket and the largest amounts of its rows.
    """
    keys = ["month", "account", "book", "sub_book"]
    given = normalize_books(allocations).select(
        *keys, "start_date", "end_date", "aging_bucket", "total_amount_due", "principal")
    own = cycles.where((F.col("group") == "M1") & (F.col("segment") != "A0")).select(
        F.trunc("invoice_date", "month").alias("month"), "account", F.lit("M1").alias("book"),
        F.when(F.col("segment") == "AR_ALLOCATION", UNWORKED).otherwise(SELF_PAYING).alias("sub_book"),
        F.col("invoice_date").alias("start_date"), F.col("cycle_end").alias("end_date"), F.col("bucket").alias("aging_bucket"),
        F.col("tad").alias("total_amount_due"), F.col("mad").alias("principal"))
    rows = given.unionByName(own.join(allocations.select("month", "account").distinct(), ["month", "account"], "left_anti"))
    one = rows.groupBy(*keys).agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.max("aging_bucket").alias("aging_bucket"),
        F.max("total_amount_due").alias("total_amount_due"), F.max("principal").alias("principal"))
    return one.select(*keys, "start_date", "end_date", "aging_bucket", debt_group(F.col("aging_bucket")).alias("debt_group"),
                      "total_amount_due", "principal", _is_worked().alias("is_worked"))


def _is_worked() -> Column:
    return ~F.coalesce(F.col("sub_book").isin(SELF_PAYING, UNWORKED), F.lit(False))


def team_of(book: Column, sub_book: Column) -> Column:
    """The team that a book and sub-book stand for in the cost sheets, regions apart."""
    return (F.when((book == "LEGAL") & sub_book.isin(*LEGAL_TEAMS), sub_book)
            .when((book == "HARD CALL") & sub_book.isin("EARLY", "LATE"), F.concat(sub_book, F.lit(" CALL")))
            .otherwise(book))


def with_team(df: DataFrame) -> DataFrame:
    """Add ``team`` and ``unit``: a field team's region, any other team as a whole."""
    df = df.withColumn("team", team_of(code_key("book"), code_key("sub_book")))
    region = F.when((F.col("team") == "FIELD") & (F.trim("sub_book") != ""), code_key("sub_book"))
    return df.withColumn("unit", F.coalesce(region, F.col("team")))


def worked_accounts(base: DataFrame) -> DataFrame:
    """Per month and unit the accounts that a team works, with the month's number of all accounts."""
    worked = with_team(base.where("is_worked")).groupBy("month", "team", "unit").agg(F.count_distinct("account").alias("worked_accounts"))
    every = base.groupBy("month").agg(F.count_distinct("account").alias("month_accounts"))
    return worked.join(F.broadcast(every), "month")


def collected_per_allocation(base: DataFrame, daily: DataFrame) -> DataFrame:
    """``base`` with the eligible payments made inside each row's span."""
    keys = ["month", "account", "book", "sub_book"]
    paid = join_interval(base.select(*keys, "start_date", "end_date"), daily.select("account", "day", "total_payment"),
                         ["account"], "start_date", "end_date", "day")
    sums = paid.groupBy(*keys).agg(F.sum("total_payment").alias("collected"))
    same = [F.col(f"b.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    return base.alias("b").join(sums.alias("s"), same, "left").select(
        "b.*", F.coalesce("s.collected", F.lit(0)).cast(MONEY).alias("collected"))


def _role() -> Column:
    """Roles of the bonus sheet; TEAMLEADER and TEAM LEADER are one."""
    role = code_key("role")
    return F.when(F.replace(role, F.lit(" "), F.lit("")) == "TEAMLEADER", "TEAM LEADER").otherwise(role)


def team_bonus_pool(bonuses: DataFrame, allowances: DataFrame, group_bonuses: DataFrame) -> DataFrame:
    """Per month, book, sub-book and role: headcount and bonus_total, and each debt group's pool.

    The total is bonus and contest, for collectors with their allowances. Collectors also share
    a pool per debt group; in-due and CIC teams have none, so group 1 gets all their money.
    """
    keys = ["month", "book", "sub_book"]
    allowed = allowances.groupBy(*keys).agg(F.sum("allowance").alias("allowance"))
    pools = group_bonuses.groupBy(*keys).pivot("debt_group", list(DEBT_GROUPS)).agg(F.sum("bonus"))
    people = bonuses.groupBy(*keys, _role().alias("role")).agg(
        F.count_distinct("collector").alias("headcount"),
        F.sum(F.coalesce("bonus", F.lit(0)) + F.coalesce("contest", F.lit(0))).alias("earned"))
    collects = F.col("role") == "COLLECTOR"
    total = F.col("earned") + F.when(collects, F.coalesce("allowance", F.lit(0))).otherwise(0)
    one_pool = F.col("book").isin(*INDUE_TEAMS, "CIC")
    of_group = [F.when(collects, F.when(one_pool, total if g == "1" else F.lit(None)).otherwise(F.col(g)))
                .cast(MONEY).alias(f"pool_{g.lower()}") for g in DEBT_GROUPS]
    return (people.join(F.broadcast(allowed), keys, "left").join(F.broadcast(pools), keys, "left")
            .select(*keys, "role", "headcount", total.cast(MONEY).alias("bonus_total"), *of_group))


def staff_cost_per_account(staff_costs: DataFrame, bonuses: DataFrame, counts: DataFrame) -> DataFrame:
    """Staff cost per worked account and month of every unit.

    Direct cost is a team's payroll over its worked accounts. The back office is spread over all
    collectors, then over the accounts of each collector's team, where the in-due teams share one
    divisor and the legal teams another. Headcount comes from the bonus sheet, else from payroll.
    The hard-call manager is spread over the accounts of CIC, early and late calls.
    """
    payroll = staff_costs.withColumn("team", code_key("book")).groupBy("month", "team").agg(
        F.sum("cost").alias("salaries"), F.sum("headcount").alias("paid_heads"))
    heads = with_team(bonuses.where(_role() == "COLLECTOR")).groupBy("month", "team").agg(F.count_distinct("collector").alias("heads"))
    month = payroll.groupBy("month").agg(F.sum(F.when(F.col("team").isin(*BACK_OFFICE), F.col("salaries"))).alias("back_office"),
                                         F.sum(F.when(F.col("team") == HARD_CALL_MANAGER, F.col("salaries"))).alias("manager"))
    all_heads = heads.groupBy("month").agg(F.sum("heads").alias("all_heads"))
    shares_office = (F.when(F.col("team").isin(*INDUE_TEAMS), "IN DUE").when(F.col("team").isin(*LEGAL_TEAMS), "LEGAL")
                     .otherwise(F.col("team")))
    teams = counts.groupBy("month", "team").agg(F.sum("worked_accounts").alias("worked")).withColumn("office", shares_office)
    offices = teams.groupBy("month", "office").agg(F.sum("worked").alias("office_worked"))
    hard = F.col("team").isin(*HARD_CALL_TEAMS)
    called = teams.where(hard).groupBy("month").agg(F.sum("worked").alias("called"))
    j = teams.join(F.broadcast(offices), ["month", "office"])
    for rates, on in ((payroll, ["month", "team"]), (heads, ["month", "team"]), (month, "month"), (all_heads, "month"), (called, "month")):
        j = j.join(F.broadcast(rates), on, "left")
    j = j.withColumn("headcount", F.coalesce("heads", "paid_heads", F.lit(0)))
    office = F.try_divide(F.col("back_office").cast("double") * F.col("headcount"), F.col("all_heads") * F.col("office_worked"))
    costs = j.select("month", "team", "headcount", F.try_divide(F.col("salaries").cast("double"), F.col("worked")).alias("direct_cost"),
                     office.alias("overhead_cost"), F.when(hard, F.try_divide(F.col("manager").cast("double"), F.col("called"))).alias("manager_cost"))
    return counts.join(F.broadcast(costs), ["month", "team"])


def operating_cost_per_account(operating: DataFrame, staff: DataFrame) -> DataFrame:
    """Operating cost per worked account and month of every unit, from its staff cost rows.

    A unit bears its own costs, a share of the common ones by headcount, the staff overhead, and
    in hard calls a part of their pool and manager. Text messages and recorded calls of M1 are
    spread over all accounts of the month. A missing part counts as 0, but a field region
    without costs of its own has no total.
    """
    op = with_team(operating)
    message = F.col("team").isin(*MESSAGED_TEAMS) & F.col("cost_type").isin(*MESSAGE_COSTS)

    def per_month(name: str, which: Column) -> Column:
        return F.sum(F.when(which, F.col("cost"))).cast("double").alias(name)

    own = op.where(~message).groupBy("month", "unit").agg(F.sum("cost").cast("double").alias("own_total"))
    month = op.groupBy("month").agg(per_month("messages", message), per_month("common", F.col("team") == SHARED_COSTS),
                                    per_month("pool", F.col("team") == HARD_CALL_POOL))
    hard = F.col("team").isin(*HARD_CALL_TEAMS)
    team = staff.groupBy("month", "team").agg(F.max("headcount").alias("heads"), F.sum("worked_accounts").alias("team_worked"))
    sums = team.groupBy("month").agg(F.sum("heads").alias("all_heads"), F.sum(F.when(hard, F.col("team_worked"))).alias("called"))
    j = (staff.join(F.broadcast(own), ["month", "unit"], "left").join(F.broadcast(month), "month", "left")
         .join(F.broadcast(team.drop("heads")), ["month", "team"]).join(F.broadcast(sums), "month"))
    parts = {"team_cost": F.try_divide("own_total", "worked_accounts"),
             "common_cost": F.try_divide(F.col("common") * F.col("headcount"), F.col("all_heads") * F.col("team_worked")),
             "messaging_cost": F.try_divide("messages", "month_accounts"),
             "pool_cost": F.when(hard, F.try_divide("pool", "called"))}
    j = j.withColumns(parts)
    total = sum((F.coalesce(c, F.lit(0.0)) for c in ("common_cost", "overhead_cost", "pool_cost", "manager_cost")),
                F.when(F.col("team") == "FIELD", F.col("team_cost")).otherwise(F.coalesce("team_cost", F.lit(0.0))))
    total += F.when(F.col("team").isin(*MESSAGED_TEAMS), F.coalesce("messaging_cost", F.lit(0.0))).otherwise(0.0)
    return j.select("month", "team", "unit", "worked_accounts", "team_cost", "common_cost", "overhead_cost", "messaging_cost",
                    "pool_cost", "manager_cost", total.alias("operating_cost"))


def bonus_pro_rata(collected: DataFrame, pools: DataFrame) -> DataFrame:
    """Share every bonus pool over its unit's worked accounts in proportion to their payments.

    The collectors' pool is shared within the unit and once more within its debt groups; managers
    and team leaders have a pool each. Accounts that no team works get 0, and so does everyone
    where nothing was collected.
    """
    keys = ["month", "unit"]
    by_unit = with_team(pools).groupBy(*keys).agg(
        *[F.sum(F.when(F.col("role") == r, F.col("bonus_total"))).alias(r) for r in ROLES],
        *[F.sum(f"pool_{g.lower()}").alias(g) for g in DEBT_GROUPS])
    accounts = with_team(collected)
    paid = accounts.where("is_worked").groupBy(*keys, "debt_group").agg(F.sum("collected").alias("group_paid"))
    unit_paid = paid.groupBy(*keys).agg(F.sum("group_paid").alias("unit_paid"))
    group_pool = F.coalesce(*[F.when(F.col("debt_group") == g, F.col(g)) for g in DEBT_GROUPS])

    def share(pool: Column, of: str) -> Column:
        part = F.try_divide(pool.cast("double") * F.col("collected"), F.col(of).cast("double"))
        return F.when(F.col("is_worked"), F.coalesce(part, F.lit(0.0))).otherwise(0.0)

    j = (accounts.join(F.broadcast(by_unit), keys, "left").join(F.broadcast(paid), [*keys, "debt_group"], "left")
         .join(F.broadcast(unit_paid), keys, "left"))
    return j.select(*collected.columns, share(F.col("COLLECTOR"), "unit_paid").alias("collector_bonus"),
                    share(group_pool, "group_paid").alias("collector_group_bonus"),
                    share(F.col("MANAGER"), "unit_paid").alias("manager_bonus"),
                    share(F.col("TEAM LEADER"), "unit_paid").alias("team_lead_bonus"))


def account_profit_table(shares: DataFrame, staff: DataFrame, operating: DataFrame, bureau: DataFrame, cycles: DataFrame) -> DataFrame:
    """One row per month, account, book and sub-book with collections, bonus shares and costs.

    ``rolled_back`` tells whether a cycle of the month was cured. ``worst_debt_group`` is the worse
    of the account's own group and the credit bureau's, written-off accounts counting as 5.
    Accounts that no team works bear only the messaging cost.
    """
    keys = ["month", "unit"]
    cured = cycles.groupBy(F.trunc("invoice_date", "month").alias("month"), "account").agg(F.max("rb_ac").alias("cured"))
    rated = bureau.groupBy("month", "account").agg(F.max(F.col("debt_group").cast("int")).alias("bureau_group"))
    people = staff.select(*keys, sum((F.coalesce(c, F.lit(0.0)) for c in ("direct_cost", "overhead_cost", "manager_cost")), F.lit(0.0)).alias("staff"))
    messages = operating.groupBy("month").agg(F.max("messaging_cost").alias("message"))
    j = (with_team(shares).join(F.broadcast(people), keys, "left")
         .join(F.broadcast(operating.select(*keys, "operating_cost")), keys, "left").join(F.broadcast(messages), "month", "left")
         .join(rated, ["month", "account"], "left").join(cured, ["month", "account"], "left"))
    own = F.when(F.col("debt_group") == "WO", WRITTEN_OFF_RANK).otherwise(F.col("debt_group").try_cast("int"))
    return j.select(
        "month", "account", "book", "sub_book", "debt_group", "collected",
        "collector_bonus", "collector_group_bonus", "manager_bonus", "team_lead_bonus",
        F.when(F.col("is_worked"), F.col("staff")).otherwise(0.0).alias("staff_cost"),
        F.when(F.col("is_worked"), F.col("operating_cost")).otherwise(F.coalesce("message", F.lit(0.0))).alias("operating_cost"),
        F.coalesce("cured", F.lit(0)).cast("int").alias("rolled_back"), F.greatest(own, "bureau_group").alias("worst_debt_group"))


def book_cost_report(profit: DataFrame) -> DataFrame:
    """What collecting cost per month, book and sub-book, also for each unit of money collected.

    The debt-group shares split the collectors' money a second time, so they are left out.
    """
    def total(*parts: str) -> Column:
        return F.sum(sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(0.0)))

    g = profit.groupBy("month", "book", "sub_book").agg(
        F.count("*").alias("accounts"), F.count_if(F.col("rolled_back") == 1).alias("cured"),
        F.sum("collected").cast("decimal(38,2)").alias("collected"),
        total("collector_bonus", "manager_bonus", "team_lead_bonus").alias("bonus_cost"),
        total("staff_cost").alias("staff_cost"), total("operating_cost").alias("operating_cost"))
    cost = F.col("bonus_cost") + F.col("staff_cost") + F.col("operating_cost")
    return g.withColumn("cost_ratio", F.try_divide(cost, F.col("collected").cast("double")))
