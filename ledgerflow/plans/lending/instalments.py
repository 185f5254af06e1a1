"""Instalment conversion monitoring: cards converted to instalment loans, their term
schedule, payments against each term, promises to pay, and recovery.

A converted card is paired with the customer's instalment loan. Terms are the loan's
invoices in date order; each term's cycle is its scheduled date to one month later less
a day, and payments are matched from the daily totals (one row per account and day) by
the month-bucketed interval join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import cycle_end, month_start
from ledgerflow.operators.intervals import join_interval
from ledgerflow.plans.lending import accounts as acct
from ledgerflow.plans.lending import collections as col
from ledgerflow.session import materialize

INSTALMENT_PRODUCT = "INSTALMENT"
DPD_FLAGS = (1, 5, 10, 30)
RECOVERY_DPD_FLAGS = (1, 10, 30)


def conversions(accounts: DataFrame, aging: DataFrame) -> DataFrame:
    """Converted cards with their instalment loan, the card balance and bucket the day
    before the loan opened, the term count and the card's billing day."""
    pairs = acct.conversion_accounts(accounts, aging)
    loans = accounts.where(F.col("product") == INSTALMENT_PRODUCT).select("account")
    cards = accounts.select(F.col("account").alias("card_account"), "billing_day", "conversion_date")
    return pairs.join(loans, "account", "left_semi").join(cards, "card_account", "left").select(
        "card_account", F.col("account").alias("loan_account"), "customer_id",
        F.col("open_date").alias("loan_open_date"), "conversion_date", "billing_day",
        F.col("card_overdraft").alias("balance"), F.col("card_bucket").alias("bucket_at_conversion"),
        F.col("term").alias("term_count"))


def _billing_date(year, month, day) -> F.Column:
    """The billing day in a month, clamped to the month's last day."""
    first = F.make_date(year, month, F.lit(1))
    return F.least(F.date_add(first, day - 1), F.last_day(first))


def instalment_schedule(accounts: DataFrame, aging: DataFrame, invoices: DataFrame) -> DataFrame:
    """The loan's invoices numbered into terms, with the scheduled date and committed
    amount. An invoice off the card's billing day, for a loan opened before that day of
    its opening month, is scheduled on that day of the opening month. The commitment is
    the invoice's minimum due; only a first term whose minimum is 0 takes balance / term count."""
    conv = conversions(accounts, aging)
    inv = invoices.dropDuplicates(["invoice_id"]).select(
        F.col("account").alias("loan_account"), "invoice_id", "invoice_date", "due_date",
        F.col("min_amount_due").alias("mad"))
    j = conv.join(inv, "loan_account")
    term_no = F.row_number().over(Window.partitionBy("loan_account").orderBy("invoice_date", "invoice_id"))
    j = j.withColumn("term_no", term_no)
    open_billing = _billing_date(F.year("loan_open_date"), F.month("loan_open_date"), F.col("billing_day"))
    billing_this_month = _billing_date(F.year("invoice_date"), F.month("invoice_date"), F.col("billing_day"))
    off_cycle = F.col("billing_day").isNotNull() & (F.col("invoice_date") != billing_this_month)
    scheduled = F.when(off_cycle & (F.col("loan_open_date") < open_billing), open_billing) \
        .otherwise(F.col("invoice_date"))
    per_term = F.try_divide(F.col("balance"), F.col("term_count")).cast("decimal(18,2)")
    committed = F.when((F.col("term_no") == 1) & (F.coalesce("mad", F.lit(0)) == 0), per_term).otherwise(F.col("mad"))
    return j.select("card_account", "loan_account", "customer_id", "loan_open_date", "balance",
                    "term_count", "bucket_at_conversion", "term_no", "invoice_id", "invoice_date",
                    "due_date", scheduled.alias("scheduled_date"), "mad",
                    committed.cast("decimal(18,2)").alias("committed_amount"))


def instalment_payment_status(schedule: DataFrame, payments: DataFrame) -> DataFrame:
    """Per term: the cycle's successful payments (channel recorded or not), full when at
    least the rounded commitment, partial when above 0; days past due = last payment
    date - invoice date, flagged at 1, 5, 10 and 30."""
    daily = col.daily_payment_split(payments, allow_null_merchant=True).select(
        F.col("account").alias("loan_account"), "day", "total_payment")
    terms = schedule.withColumn("term_end", cycle_end("scheduled_date"))
    m = join_interval(terms.select("invoice_id", "loan_account", "scheduled_date", "term_end"), daily,
                      ["loan_account"], "scheduled_date", "term_end", "day", how="left")
    paid = m.groupBy("invoice_id").agg(F.coalesce(F.sum("total_payment"), F.lit(0)).alias("paid"),
                                       F.max("day").alias("last_payment_date"))
    j = terms.join(paid, "invoice_id", "left")
    full = F.col("paid") >= F.round("committed_amount", 0)
    dpd = F.datediff("last_payment_date", "invoice_date")
    return j.select(
        *schedule.columns, "term_end", F.col("paid").cast("decimal(28,2)").alias("paid"),
        "last_payment_date",
        F.when(full, "FULL").when(F.col("paid") > 0, "PARTIAL").otherwise("UNPAID").alias("payment_status"),
        dpd.alias("days_past_due"),
        *[F.coalesce(dpd >= d, F.lit(False)).cast("int").alias(f"dpd_{d}") for d in DPD_FLAGS])


def term_promises(status: DataFrame, calls: DataFrame) -> DataFrame:
    """Promise calls on the card within each term's cycle; kept when the commitment was
    paid in full no earlier than the last promise."""
    spans = status.select("invoice_id", F.col("card_account").alias("account"),
                          F.col("scheduled_date").alias("invoice_date"), F.col("term_end").alias("cycle_end"),
                          "payment_status", "last_payment_date")
    m = join_interval(spans, col.promise_calls_by_day(calls), ["account"], "invoice_date", "cycle_end", "call_day")
    g = m.groupBy("invoice_id", "payment_status", "last_payment_date").agg(
        F.min("call_day").alias("first_ptp_date"), F.max("call_day").alias("last_ptp_date"),
        F.sum("calls").cast("bigint").alias("ptp_calls"))
    kept = F.when((F.col("payment_status") == "FULL") & (F.col("last_payment_date") >= F.col("last_ptp_date")), 1)
    return g.select("invoice_id", "first_ptp_date", "last_ptp_date", "ptp_calls", kept.cast("int").alias("ptp_kept"))


def _latest_buckets(aging: DataFrame) -> DataFrame:
    latest = aging.select(F.max("day")).scalar()
    return aging.where(F.col("day") == latest).dropDuplicates(["account", "day"]).select(
        "account", F.col("aging_bucket").alias("current_bucket"))


def _last_team(spans: DataFrame, allocations: DataFrame, account_col: str, start: str, end: str) -> DataFrame:
    """The team name sorting last among the account's allocations overlapping a span."""
    al = allocations.select(F.col("account").alias(account_col), F.col("start_date").alias("a_start"),
                            F.col("end_date").alias("a_end"), F.trim("team").alias("team"))
    j = spans.join(al, account_col).where((F.col("a_start") <= F.col(end)) & (F.col("a_end") >= F.col(start)))
    return j.groupBy("invoice_id").agg(F.max("team").alias("allocated_team"))


def indue_monitor(accounts: DataFrame, aging: DataFrame, invoices: DataFrame, payments: DataFrame,
                  allocations: DataFrame, calls: DataFrame, as_of: dt.date = col.DEFAULT_AS_OF) -> DataFrame:
    """One row per converted card and loan invoice, conversions not yet billed included,
    with schedule, payments, promises, current card and loan buckets and the allocated
    team sorting last during the cycle; stamped the day before ``as_of``."""
    status = materialize(instalment_payment_status(instalment_schedule(accounts, aging, invoices), payments))
    prom = term_promises(status, calls)
    team = _last_team(status.select("invoice_id", "card_account", "scheduled_date", "term_end"),
                      allocations, "card_account", "scheduled_date", "term_end")
    conv = conversions(accounts, aging)
    rows = conv.join(status.drop("customer_id", "loan_open_date", "balance", "term_count", "bucket_at_conversion"),
                     ["card_account", "loan_account"], "left")
    cur = _latest_buckets(aging)
    rows = rows.join(prom, "invoice_id", "left").join(team, "invoice_id", "left") \
        .join(cur.select(F.col("account").alias("card_account"), F.col("current_bucket").alias("card_bucket_now")),
              "card_account", "left") \
        .join(cur.select(F.col("account").alias("loan_account"), F.col("current_bucket").alias("loan_bucket_now")),
              "loan_account", "left")
    return rows.withColumn("report_date", F.date_sub(F.lit(as_of), 1))


def overdue_monitor(schedules: DataFrame, aging: DataFrame, allocations: DataFrame, calls: DataFrame,
                    as_of: dt.date = col.DEFAULT_AS_OF) -> DataFrame:
    """The in-due layout for plans agreed on overdue cards, one row per account and term.

    ``schedules`` carry their own payments, which may come before or after the term's month.
    A term runs from its committed date to a day before the next month's. Days past due count
    from the committed date, early payments as NULL. Added are promises to pay, the card's bucket
    on the approval day, and the team whose allocation ends within the term (the last by name).
    """
    terms = schedules.dropDuplicates(["account", "term"]).select(
        "account", "approved_date", F.col("term").alias("term_no"), F.col("total_terms").alias("term_count"),
        F.col("committed_date").alias("term_start"), cycle_end("committed_date").alias("term_end"), "committed_amount",
        "outstanding_principal", F.coalesce("amount_paid", F.lit(0)).cast("decimal(28,2)").alias("paid"),
        F.col("payment_date").alias("last_payment_date"), F.concat_ws("-", "account", "term").alias("invoice_id"))
    late = F.datediff("last_payment_date", "term_start")
    full = (F.col("paid") > 0) & (F.col("paid") >= F.round("committed_amount", 0))
    terms = materialize(terms.withColumns({
        "payment_status": F.when(full, "FULL").when(F.col("paid") > 0, "PARTIAL").otherwise("UNPAID"),
        "days_past_due": F.when(late >= 0, late)}))
    plans = terms.select("account", "approved_date").distinct()
    approved = (aging.join(plans, (F.col("day") == F.col("approved_date")) & (aging["account"] == plans["account"]))
                .select(aging["account"], "approved_date", F.col("aging_bucket").alias("bucket_at_approval")).distinct())
    spans = terms.select("invoice_id", F.col("account").alias("card_account"), F.col("term_start").alias("scheduled_date"),
                         "term_end", "payment_status", "last_payment_date")
    ends = allocations.select("account", F.col("end_date").alias("ended"), F.trim("team").alias("team")).distinct()
    team = (join_interval(terms.select("invoice_id", "account", "term_start", "term_end"), ends, ["account"], "term_start", "term_end", "ended")
            .groupBy("invoice_id").agg(F.max("team").alias("allocated_team")))
    flags = [F.coalesce(F.col("days_past_due") >= d, F.lit(False)).cast("int").alias(f"dpd_{d}") for d in DPD_FLAGS]
    return (terms.join(approved, ["account", "approved_date"], "left").join(term_promises(spans, calls), "invoice_id", "left")
            .join(team, "invoice_id", "left").select("*", *flags, F.date_sub(F.lit(as_of), 1).alias("report_date")))


def overdue_recovery(schedules: DataFrame, aging: DataFrame) -> DataFrame:
    """How much of its agreed plan each card has paid, whether it is current again, and its worst arrears.

    All terms count, also those not yet due. ``recovery`` is NULL where nothing was committed, and
    ``worst_dpd`` where the card has no delinquency states; flags are then 0.
    """
    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)").alias(f"{column.split('_')[0]}_total")

    paid = (schedules.dropDuplicates(["account", "term"]).select("account", F.col("amount_paid").alias("paid_amount"), "committed_amount")
            .groupBy("account").agg(total("paid_amount"), total("committed_amount")))
    latest = aging.select(F.max("day")).scalar()
    states = aging.join(paid.select("account"), "account", "left_semi").groupBy("account").agg(
        F.max("days_past_due").cast("int").alias("worst_dpd"),
        F.max((F.col("day") == latest) & (F.coalesce("aging_bucket", F.lit("")) == "1a1")).alias("current"))
    recovery = F.try_divide(F.col("paid_total").cast("double"), F.col("committed_total").cast("double"))
    full = F.coalesce(F.col("recovery") >= 1, F.lit(False))
    part = F.coalesce((F.col("paid_total") > 0) & (F.col("recovery") < 1), F.lit(False))
    return paid.join(states, "account", "left").withColumn("recovery", recovery).select(
        "account", "paid_total", "committed_total", "recovery", full.cast("int").alias("full_paid"), part.cast("int").alias("any_paid"),
        (full & F.coalesce("current", F.lit(False))).cast("int").alias("rolled_back"), "worst_dpd",
        *[F.coalesce(F.col("worst_dpd") >= d, F.lit(False)).cast("int").alias(f"dpd_{d}_ever") for d in RECOVERY_DPD_FLAGS])


def conversion_recovery(monitor: DataFrame, aging: DataFrame) -> DataFrame:
    """Per converted card: paid so far / converted balance, full recovery at 1 or more,
    roll-back when fully recovered and the card is now current (1a1), and the loan's
    worst-ever days past due flagged at 1, 10 and 30."""
    per_card = monitor.groupBy("card_account", "loan_account", "balance", "card_bucket_now").agg(
        F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"))
    worst = aging.groupBy(F.col("account").alias("loan_account")).agg(F.max("days_past_due").alias("worst_dpd"))
    j = per_card.join(worst, "loan_account", "left")
    ratio = F.when(F.coalesce("balance", F.lit(0)) == 0, F.lit(None)).otherwise(
        F.col("paid").cast("double") / F.col("balance").cast("double"))
    full = F.coalesce(ratio >= 1, F.lit(False))
    return j.select("card_account", "loan_account", "balance", F.col("paid").cast("decimal(28,2)").alias("paid"),
                    F.round(ratio, 4).alias("recovery_ratio"), full.cast("int").alias("full_recovery"),
                    (full & (F.col("card_bucket_now") == "1a1")).cast("int").alias("rolled_back"),
                    "worst_dpd", *[F.coalesce(F.col("worst_dpd") >= d, F.lit(False)).cast("int").alias(f"worst_dpd_{d}")
                                   for d in RECOVERY_DPD_FLAGS])


def conversion_report(indue: DataFrame, overdue: DataFrame, accounts: DataFrame, schedules: DataFrame) -> DataFrame:
    """Outcome of debt conversion per program and month of conversion.

    ``indue`` and ``overdue`` are the recoveries of the two programs. Cards converted while in due
    count in the month of their conversion, agreed overdue plans in that of their earliest approval.
    ``recovery`` divides the sums, so large debts weigh more; it is NULL where nothing was owed.
    """
    flags = ("full_paid", "any_paid", "rolled_back", *[f"dpd_{d}_ever" for d in RECOVERY_DPD_FLAGS])
    converted = accounts.select(F.col("account").alias("card_account"), F.col("conversion_date").alias("converted"))
    part = (F.col("paid") > 0) & (F.col("recovery_ratio").isNotNull()) & (F.col("full_recovery") == 0)
    cards = indue.join(converted, "card_account", "left").select(
        F.lit("INDUE").alias("program"), "converted", F.col("full_recovery").alias("full_paid"),
        F.coalesce(part, F.lit(False)).cast("int").alias("any_paid"), "rolled_back",
        *[F.col(f"worst_dpd_{d}").alias(f"dpd_{d}_ever") for d in RECOVERY_DPD_FLAGS],
        F.col("paid").alias("paid_total"), F.col("balance").alias("owed_total"))
    approved = schedules.groupBy("account").agg(F.min("approved_date").alias("converted"))
    plans = overdue.join(approved, "account", "left").select(
        F.lit("OVERDUE").alias("program"), "converted", *flags, "paid_total", F.col("committed_total").alias("owed_total"))
    sums = cards.unionByName(plans).groupBy("program", F.date_format("converted", "yyyy-MM").alias("converted_month")).agg(
        F.count("*").alias("conversions"), *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in flags],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("paid_total", "owed_total")])
    return sums.withColumn("recovery", F.try_divide(F.col("paid_total").cast("double"), F.col("owed_total").cast("double")))
