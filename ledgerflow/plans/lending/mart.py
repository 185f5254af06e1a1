"""The collections mart: recent billing cycles with payment outcome, collections
allocation, holds, scores and vintages, refreshed over a trailing window.

The stored mart is partitioned by invoice month. A refresh writes only the months of its
window and leaves the files of earlier months alone; readers see the table before or after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start
from ledgerflow.functions.text import code_key
from ledgerflow.operators.intervals import join_interval
from ledgerflow.operators.sinks import partition_values, replace_partitions
from ledgerflow.plans.lending import collections as col
from ledgerflow.session import materialize

HARD_CALL_FEED = "HARDCALL"
CALL_FEED = "CALL"
GROUP_RANK = {"M1": 1, "M2": 2, "M3-M4": 3}


def cycle_allocation_flags(cycles: DataFrame, allocations: DataFrame, calls: DataFrame) -> DataFrame:
    """Per recent cycle: the collections group it was allocated to in its invoice month
    (the most delinquent when several), whether it was then settled, whether the
    account was in hard call that month, and the calls made during the cycle."""
    group = col.delinquency_group(F.col("aging_bucket"))
    rank = F.array_position(F.array(*[F.lit(g) for g in GROUP_RANK]), group)
    alloc = allocations.where(code_key("feed") == CALL_FEED).where(rank > 0).groupBy(
        F.col("month").alias("invoice_month"), "account").agg(F.max(rank).alias("group_rank"))
    hard = allocations.where(code_key("feed") == HARD_CALL_FEED).select(
        F.col("month").alias("invoice_month"), "account").distinct().withColumn("hard_call", F.lit(True))
    calls_by_day = calls.dropDuplicates(["call_id"]).groupBy(
        "account", F.to_date("call_date").alias("call_day")).agg(F.count(F.lit(1)).alias("calls"))
    spans = cycles.select("invoice_id", "account", "invoice_date", "cycle_end")
    in_cycle = join_interval(spans, calls_by_day, ["account"], "invoice_date", "cycle_end", "call_day") \
        .groupBy("invoice_id").agg(F.sum("calls").alias("calls_in_cycle"))
    c = cycles.withColumn("invoice_month", month_start("invoice_date")) \
        .join(alloc, ["invoice_month", "account"], "left") \
        .join(hard, ["invoice_month", "account"], "left") \
        .join(in_cycle, "invoice_id", "left")
    groups = F.array(*[F.lit(g) for g in GROUP_RANK])
    allocated = F.col("group_rank").isNotNull()
    return c.select(
        "invoice_id", "account", "invoice_month",
        F.when(allocated, F.element_at(groups, F.col("group_rank").cast("int"))).alias("collection_group"),
        allocated.cast("int").alias("ar_collections"),
        (allocated & (F.col("settled") == 1)).cast("int").alias("rb_collections"),
        F.when(allocated, "COLLECTION_ALLOCATED").otherwise("NO_ALLOCATE").alias("collection_allocation_flag"),
        F.coalesce("hard_call", F.lit(False)).cast("int").alias("hard_call"),
        F.coalesce("calls_in_cycle", F.lit(0)).cast("bigint").alias("calls_in_cycle"))


def cycle_hold_flag(cycles: DataFrame, holds: DataFrame, accounts: DataFrame,
                    as_of: dt.date = col.DEFAULT_AS_OF) -> DataFrame:
    """Whether each cycle's invoice date falls inside a collections hold of its account,
    whatever the hold's action. An open hold ends at the account's restructuring end,
    else at ``as_of``. Several holds give one row; any hold counts."""
    h = holds.join(accounts.select("account", "restructure_end_date"), "account", "left").select(
        "account", F.col("start_date").alias("hold_start"),
        F.coalesce("end_date", "restructure_end_date", F.lit(as_of)).alias("hold_end"))
    spans = cycles.select("invoice_id", "account", "invoice_date")
    days = spans.select("account", F.col("invoice_date").alias("day")).distinct()
    held_days = join_interval(h, days, ["account"], "hold_start", "hold_end", "day") \
        .select("account", F.col("day").alias("invoice_date")).distinct().withColumn("held", F.lit(True))
    out = spans.join(held_days, ["account", "invoice_date"], "left")
    return out.select("invoice_id", "account", "invoice_date",
                      F.coalesce("held", F.lit(False)).cast("int").alias("hold"))


MART_COLUMNS = (
    "invoice_month", "account", "invoice_id", "invoice_date", "due_date", "cycle_end", "exceed_limit",
    "open_date", "mob", "card_type", "region", "mad", "tad", "is_mad_paid", "is_tad_paid", "bucket",
    "bucket_next_month", "principal_prev_day", "paid_date", "paid_amount", "principal_payment",
    "interest_payment", "fee_payment", "rb", "rb_collections", "rb_ac", "rb_ar", "rb_os", "any_paid",
    "days_to_pay", "group", "segment", "ar", "ar_collections", "a0_flag", "collection_group", "hold",
    "first_paid_date", "is_mature", "days_to_first_payment", "collection_allocation_flag", "hard_call",
    "score", "score_type", "score_band", "is_restructured", "customer_group", "calls_in_cycle",
)


def collections_mart(invoices: DataFrame, aging: DataFrame, accounts: DataFrame, payments: DataFrame,
                     allocations: DataFrame, calls: DataFrame, holds: DataFrame,
                     as_of: dt.date = col.DEFAULT_AS_OF, daily: DataFrame | None = None) -> DataFrame:
    """The 48-column mart of recent billing cycles (invoice month to customer group).
    ``daily`` takes daily payment totals already computed (they do not depend on
    ``as_of``), so successive refreshes can share them."""
    daily = daily if daily is not None else materialize(col.daily_payment_split(payments))
    cycles = materialize(col.classified_cycles_from_daily(invoices, aging, accounts, daily, as_of))
    flags = cycle_allocation_flags(cycles, allocations, calls).drop("account", "invoice_month")
    hold = cycle_hold_flag(cycles, holds, accounts, as_of).select("invoice_id", "hold")
    vintage = col.cycle_score_vintage(cycles, accounts, as_of)
    paid_day = daily.select("account", F.col("day").alias("paid_date"), "principal_payment",
                            "interest_payment", "fee_payment")
    spans = cycles.select("invoice_id", "account", "invoice_date", "cycle_end")
    first_paid = join_interval(spans, daily.where(F.col("total_payment") > 0).select("account", "day"),
                               ["account"], "invoice_date", "cycle_end", "day") \
        .groupBy("invoice_id").agg(F.min("day").alias("first_paid_date"))
    acc = accounts.select("account", "open_date", "score", "score_type",
                          code_key("card_type").alias("card_type"),
                          F.coalesce(code_key("region"), F.lit("UNKNOWN")).alias("region"))
    m = (cycles.join(flags, "invoice_id", "left").join(hold, "invoice_id", "left")
         .join(vintage, "invoice_id", "left").join(first_paid, "invoice_id", "left")
         .join(paid_day, ["account", "paid_date"], "left").join(acc, "account", "left"))
    inv = invoices.dropDuplicates(["invoice_id"]).select("invoice_id", "exceed_limit")
    m = m.join(inv, "invoice_id", "left")
    covered = F.col("paid_date").isNotNull()
    out = m.select(
        month_start("invoice_date").alias("invoice_month"), "account", "invoice_id", "invoice_date",
        "due_date", "cycle_end", "exceed_limit", "open_date", "mob", "card_type", "region", "mad", "tad",
        "is_mad_paid", "is_tad_paid", "bucket", "bucket_next_month", "principal_prev_day", "paid_date",
        "paid_amount", "principal_payment", "interest_payment", "fee_payment",
        covered.cast("int").alias("rb"), "rb_collections", "rb_ac", "rb_ar", "rb_os",
        (~covered & (F.col("status") == "PARTLY_PAID")).cast("int").alias("any_paid"),
        "days_to_pay", "group", "segment",
        (F.col("segment") == "AR_ALLOCATION").cast("int").alias("ar"), "ar_collections",
        (F.col("segment") == "A0").cast("int").alias("a0_flag"), "collection_group",
        F.coalesce("hold", F.lit(0)).alias("hold"), "first_paid_date", "is_mature",
        F.datediff("first_paid_date", "due_date").alias("days_to_first_payment"),
        "collection_allocation_flag", "hard_call", "score",
        F.coalesce(F.when(F.trim("score_type") != "", F.col("score_type")), F.lit("No Score")).alias("score_type"),
        "score_band", "is_restructured",
        F.when(F.col("is_new_customer"), "New customer").otherwise("Existing customer").alias("customer_group"),
        "calls_in_cycle")
    return out.select(*MART_COLUMNS)


def refresh_window(rows: DataFrame, table_root: str, start: dt.date) -> int:
    """Replace the stored mart's months from ``start``'s on by ``rows``, which cover them whole.

    Months before the window stay as they are, files included; months inside it that have no
    rows any more go. Returns the table's new version.
    """
    first = start.replace(day=1)
    stale = [v for v in partition_values(rows.sparkSession, table_root) if v >= first.isoformat()]
    return replace_partitions(rows.where(F.col("invoice_month") >= F.lit(first)), table_root, "invoice_month", stale)


def collections_cure_report(mart: DataFrame) -> DataFrame:
    """Cured cycles and principal per invoice month, delinquency group and segment, with totals.

    One pass gives both levels; a month's total has ALL as group and segment. Rates are ratios
    of sums, so they hold for any set of rows added up.
    """
    cycles = mart.select(
        F.date_format("invoice_month", "yyyy-MM").alias("invoice_month"), "group", "segment", "rb_ac", "ar_collections",
        "rb_collections", F.coalesce("principal_prev_day", F.lit(0)).alias("owed"), "rb_os")
    g = cycles.groupingSets([["invoice_month", "group", "segment"], ["invoice_month"]], "invoice_month", "group", "segment").agg(
        F.grouping("segment").alias("total"), F.count("*").alias("cycles"), F.count_if(F.col("rb_ac") == 1).alias("cured"),
        F.count_if(F.col("ar_collections") == 1).alias("allocated"), F.count_if(F.col("rb_collections") == 1).alias("settled_allocated"),
        F.sum("owed").cast("decimal(38,2)").alias("principal"), F.sum("rb_os").cast("decimal(38,2)").alias("cured_principal"))
    named = [F.when(F.col("total") == 1, "ALL").otherwise(F.col(c)).alias(c) for c in ("group", "segment")]
    return g.select(
        "invoice_month", *named, "cycles", "cured", "allocated", "settled_allocated",
        (F.col("cured") / F.col("cycles")).alias("cure_rate"),
        F.try_divide(F.col("cured_principal").cast("double"), F.col("principal").cast("double")).alias("principal_cure_rate"),
        "principal", "cured_principal")
