"""Collections reporting on billing cycles.

The grain is one billing cycle (invoice). A cycle runs from the invoice date to one
calendar month later less a day. Payments are first reduced to one row per account and
day, which is what makes the later interval joins cheap for busy accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import cycle_end, month_index, month_start
from ledgerflow.functions.tiers import band_below
from ledgerflow.operators.dedup import dedupe_by_key
from ledgerflow.operators.intervals import join_interval
from ledgerflow.operators.snapshots import join_offset_snapshot

# Payment channels whose rows are adjustments, write-offs or internal transfers rather
# than customer repayments. Compared exactly: case and spaces count.
EXCLUDED_MERCHANTS = (
    "ADJUST", "HUYBH", "KMMTRT", "CSC", "MGM", "MEGASALE", "RLPF", "RILF", "NAPAS",
    "NAPASECOM", "writeoff", "BOITHUONGBH", "CFCADJ", "MRKMOBIFONE",
)

# Delinquency buckets from current to written off, in order of severity.
BUCKET_ORDER = ("1a1", "1a2", "1a3", "1a4", "2a", "3a", "WO")
# Buckets a collections cycle is built from.
CYCLE_BUCKETS = ("1a1", "1a2", "1a3", "1a4")

# Score bands: (upper bound, exclusive; band) and the band from the last bound up.
SCORE_BANDS = ((745, "R5"), (832, "R4"), (919, "R3"), (1006, "R2"))
SCORE_TOP_BAND = "R1"

DEFAULT_AS_OF = dt.date(2024, 4, 1)
NEW_CUSTOMER_SINCE = dt.date(2023, 1, 1)


def _d(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def eligible_payments(payments: DataFrame, allow_null_merchant: bool = False) -> DataFrame:
    """Successful customer repayments through eligible channels, one row per payment.
    With ``allow_null_merchant`` a payment with no channel recorded is kept too."""
    channel_ok = ~F.col("merchant").isin(*EXCLUDED_MERCHANTS)
    channel_ok = (F.col("merchant").isNull() | channel_ok) if allow_null_merchant \
        else (F.col("merchant").isNotNull() & channel_ok)
    p = payments.where((F.col("is_successful") == F.lit(True)) & channel_ok)
    return dedupe_by_key(p, ["payment_id"])


def daily_payment_split(payments: DataFrame, allow_null_merchant: bool = False) -> DataFrame:
    """Daily repayment totals per account, split into principal, interest and fees.

    Copies of a payment count once; rows are filtered before the de-duplication shuffle,
    and the daily sum has a map-side partial step, so a busy account is reduced to one row
    per day before any exchange on the account key.
    """
    p = eligible_payments(payments, allow_null_merchant)
    dec = "decimal(28,2)"
    return p.groupBy("account", "day").agg(
        F.sum("amount").cast(dec).alias("total_payment"),
        F.sum(_d("overdraft") + _d("overdue") + _d("write_off_principal")).cast(dec)
        .alias("principal_payment"),
        F.sum(_d("interest") + _d("overdue_interest") + _d("write_off_interest")).cast(dec)
        .alias("interest_payment"),
        F.sum(_d("fees") + _d("write_off_fee")).cast(dec).alias("fee_payment"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def billing_cycles(invoices: DataFrame) -> DataFrame:
    """One row per invoice with its cycle bounds and minimum amount due."""
    inv = dedupe_by_key(invoices, ["invoice_id"])
    return inv.select(
        "invoice_id", "account", "invoice_date", "due_date",
        cycle_end("invoice_date").alias("cycle_end"),
        F.col("min_amount_due").alias("mad"),
    )


def cycle_payment_status(invoices: DataFrame, daily: DataFrame) -> DataFrame:
    """Whether and when a single day's payments covered each cycle's minimum amount due.

    A day covers when its own total reaches the MAD (no running total). The first such
    day is the paid date; the last positive day below the MAD gives the short amount.
    """
    cycles = billing_cycles(invoices)
    days = daily.select("account", "day", "total_payment")
    m = join_interval(cycles, days, ["account"], "invoice_date", "cycle_end", "day", how="left")
    covered = F.col("total_payment") >= F.col("mad")
    short = (F.col("total_payment") > 0) & (F.col("total_payment") < F.col("mad"))
    agg = m.groupBy(*cycles.columns).agg(
        F.min(F.when(covered, F.struct("day", "total_payment"))).alias("first_cover"),
        F.max(F.when(short, F.struct("day", "total_payment"))).alias("last_short"),
        F.max(F.col("total_payment") > 0).alias("any_paid"),
    )
    return agg.select(
        "invoice_id", "account", "invoice_date", "cycle_end", "mad",
        F.col("first_cover.day").alias("paid_date"),
        F.col("first_cover.total_payment").alias("paid_amount"),
        F.col("last_short.total_payment").alias("short_amount"),
        F.datediff(F.col("first_cover.day"), F.col("due_date")).alias("days_to_pay"),
        F.when(F.col("first_cover").isNotNull(), "COVERED")
        .when(F.coalesce(F.col("any_paid"), F.lit(False)), "PARTLY_PAID")
        .otherwise("UNPAID").alias("status"),
    )


def cycle_status_by_month(status: DataFrame) -> DataFrame:
    """Cycles per invoice month by payment outcome."""
    return status.groupBy(month_start("invoice_date").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.count_if(F.col("status") == "COVERED").alias("covered"),
        F.count_if(F.col("status") == "PARTLY_PAID").alias("partly_paid"),
        F.count_if(F.col("status") == "UNPAID").alias("unpaid"),
    )


def recent_cycle_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Invoice dates a recent-cycles report covers: from the first of the month two
    months before ``as_of`` up to ``as_of``."""
    first = as_of.replace(day=1)
    y, m = first.year, first.month - 2
    while m < 1:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1), as_of


def _cycle_base_full(invoices: DataFrame, aging: DataFrame, accounts: DataFrame,
                     as_of: dt.date) -> DataFrame:
    lo, hi = recent_cycle_window(as_of)
    inv = dedupe_by_key(
        invoices.where(F.col("invoice_date").between(F.lit(lo), F.lit(hi))), ["invoice_id"])
    inv = inv.select(
        "invoice_id", "account", "invoice_date", "due_date",
        cycle_end("invoice_date").alias("cycle_end"),
        F.col("min_amount_due").alias("mad"), F.col("total_amount_due").alias("tad"),
        F.coalesce("is_mad_paid", F.lit(False)).alias("is_mad_paid"),
        F.coalesce("is_tad_paid", F.lit(False)).alias("is_tad_paid"))
    acc = accounts.select("account", "write_off_date", "restructure_approved_date",
                          "restructure_end_date")
    inv = inv.join(acc, "account", "left").where(
        F.col("write_off_date").isNull() | (F.col("write_off_date") > F.col("invoice_date")))
    inv = inv.select(
        *[c for c in inv.columns if c not in
          ("write_off_date", "restructure_approved_date", "restructure_end_date")],
        F.coalesce((F.col("restructure_approved_date") <= F.lit(as_of))
                   & (F.lit(as_of) <= F.col("restructure_end_date")), F.lit(False)).alias("is_restructured"))
    days = F.col("day").between(F.date_sub(F.lit(lo), 1), F.add_months(F.lit(hi), 1))
    states = dedupe_by_key(aging.where(F.col("aging_bucket").isin(*CYCLE_BUCKETS) & days),
                           ["account", "day"])
    out = join_offset_snapshot(
        inv, states, ["account"], "day",
        {"on": F.col("invoice_date"), "prev": F.date_sub("invoice_date", 1),
         "next": F.add_months("invoice_date", 1)},
        ["aging_bucket", "outstanding_principal"], required="on")
    return out.select(
        "invoice_id", "account", "invoice_date", "due_date", "cycle_end", "mad", "tad",
        F.col("on_aging_bucket").alias("bucket"),
        F.col("prev_outstanding_principal").alias("principal_prev_day"),
        F.col("next_aging_bucket").alias("bucket_next_month"),
        "is_restructured", "is_mad_paid", "is_tad_paid")


CYCLE_BASE_COLUMNS = ("invoice_id", "account", "invoice_date", "due_date", "cycle_end", "mad",
                      "tad", "bucket", "principal_prev_day", "bucket_next_month",
                      "is_restructured")


def invoice_cycle_base(invoices: DataFrame, aging: DataFrame, accounts: DataFrame,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recent cycles of live accounts with the bucket at billing, the principal the day
    before, the bucket a month on and whether a restructuring runs at ``as_of``."""
    return _cycle_base_full(invoices, aging, accounts, as_of).select(*CYCLE_BASE_COLUMNS)


def segment_expr(bucket: Column, principal: Column, mad: Column, paid: Column,
                 due: Column) -> Column:
    in_m1 = bucket == "1a1"
    return (F.when(in_m1 & (principal == 0) & (mad == 0), "A0")
            .when(in_m1 & (principal > 0) & (mad == 0), "SKIP_MAD")
            .when(in_m1 & (mad > 0) & (paid <= due), "AUTO_PAID")
            .otherwise("AR_ALLOCATION"))


def delinquency_group(bucket: Column) -> Column:
    return (F.when(bucket == "1a1", "M1").when(bucket == "1a2", "M2")
            .when(bucket.isin("1a3", "1a4"), "M3-M4"))


def classified_cycles(invoices: DataFrame, aging: DataFrame, accounts: DataFrame,
                      payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recent cycles with payment outcome, segment, group and roll-back flags."""
    return classified_cycles_from_daily(invoices, aging, accounts, daily_payment_split(payments), as_of)


def classified_cycles_from_daily(invoices: DataFrame, aging: DataFrame, accounts: DataFrame,
                                 daily: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """``classified_cycles`` from daily payment totals already computed."""
    base = _cycle_base_full(invoices, aging, accounts, as_of)
    status = cycle_payment_status(invoices, daily).select(
        "invoice_id", "paid_date", "paid_amount", "short_amount", "days_to_pay", "status")
    c = base.join(status, "invoice_id", "left")
    c = c.withColumn("segment", segment_expr(F.col("bucket"), F.col("principal_prev_day"),
                                             F.col("mad"), F.col("paid_date"),
                                             F.col("due_date")))
    c = c.withColumn("group", delinquency_group(F.col("bucket")))
    settled = (F.coalesce(F.col("status") == "COVERED", F.lit(False))
               | F.col("is_mad_paid") | F.col("is_tad_paid"))
    rb_ac = (settled | F.col("segment").isin("SKIP_MAD", "AUTO_PAID")
             | F.coalesce(F.col("bucket_next_month") == "1a1", F.lit(False)))
    rb_ar = (F.col("segment") == "AR_ALLOCATION") & settled
    return c.select(
        "*",
        settled.cast("int").alias("settled"),
        rb_ac.cast("int").alias("rb_ac"),
        rb_ar.cast("int").alias("rb_ar"),
        F.when(rb_ac, F.coalesce("principal_prev_day", F.lit(0)))
        .otherwise(F.lit(0)).cast("decimal(18,2)").alias("rb_os"),
    )


def cycle_risk_segment(cycles: DataFrame) -> DataFrame:
    return cycles.select("invoice_id", "account", "segment", "group")


def cycle_rollback_flags(cycles: DataFrame) -> DataFrame:
    return cycles.select("invoice_id", "settled", "rb_ac", "rb_ar", "rb_os")


def cycle_score_vintage(base: DataFrame, accounts: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Score band, months on book, maturity and new-customer flag per recent cycle."""
    acc = accounts.select("account", "score", "open_date")
    mature_before = F.date_sub(F.add_months(F.lit(as_of), -1), 1)
    return base.join(acc, "account", "left").select(
        "invoice_id",
        band_below(F.col("score"), SCORE_BANDS, SCORE_TOP_BAND).alias("score_band"),
        (month_index("invoice_date") - month_index("open_date")).cast("int").alias("mob"),
        (F.col("invoice_date") < mature_before).alias("is_mature"),
        (F.col("open_date") >= F.lit(NEW_CUSTOMER_SINCE)).alias("is_new_customer"),
    )


def promise_calls_by_day(calls: DataFrame) -> DataFrame:
    """Promise-to-pay calls per account and call day (action code containing PTP in any
    case), copies of a call counted once."""
    c = dedupe_by_key(
        calls.where(F.upper(F.col("action_code")).contains("PTP")), ["call_id"])
    return c.groupBy("account", F.to_date("call_date").alias("call_day")).agg(
        F.count(F.lit(1)).alias("calls"))


def promise_matches(status: DataFrame, calls: DataFrame) -> DataFrame:
    """Each cycle paired with the days of promise calls falling in it."""
    cycles = status.select("invoice_id", "account", "invoice_date", "cycle_end", "paid_date")
    return join_interval(cycles, promise_calls_by_day(calls), ["account"], "invoice_date",
                         "cycle_end", "call_day")


def promise_to_pay(status: DataFrame, calls: DataFrame) -> DataFrame:
    """Promise calls per cycle and whether the promise was kept."""
    m = promise_matches(status, calls)
    g = m.groupBy("invoice_id", "account", "paid_date").agg(
        F.min("call_day").alias("first_ptp_date"),
        F.max("call_day").alias("last_ptp_date"),
        F.sum("calls").cast("bigint").alias("ptp_calls"))
    return g.select(
        "invoice_id", "account", "first_ptp_date", "last_ptp_date", "ptp_calls",
        F.when(F.col("paid_date").isNotNull() & (F.col("paid_date") >= F.col("last_ptp_date")),
               F.lit(1)).cast("int").alias("kept"))


def ptp_monthly(status: DataFrame, calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Promise calls (not accounts) per invoice month and product."""
    m = promise_matches(status, calls)
    per_account = m.groupBy(month_start("invoice_date").alias("invoice_month"), "account") \
        .agg(F.sum("calls").alias("calls"))
    return per_account.join(accounts.select("account", "product"), "account") \
        .groupBy("invoice_month", "product").agg(F.sum("calls").cast("bigint").alias("ptp_calls"))


def latest_bucket(accounts: DataFrame, aging: DataFrame) -> DataFrame:
    """Each account's bucket on the table's overall latest day, not its own latest."""
    latest = aging.select(F.max("day")).scalar()
    on_latest = dedupe_by_key(aging.where(F.col("day") == latest), ["account", "day"]) \
        .select("account", F.col("aging_bucket").alias("bucket"), "days_past_due")
    return accounts.select("account").join(on_latest, "account", "left").select(
        "account", latest.alias("latest"), "bucket", "days_past_due")


def bucket_rank(c: Column) -> Column:
    return F.array_position(F.array(*[F.lit(b) for b in BUCKET_ORDER]), c)


def account_collections_summary(accounts: DataFrame, status: DataFrame, daily: DataFrame,
                                aging: DataFrame, promises: DataFrame) -> DataFrame:
    """Per account over the whole span: cycles, covered cycles, collections, worst bucket
    and promise calls. Each measure is aggregated per account before the joins."""
    cyc = status.groupBy("account").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.count_if(F.col("status") == "COVERED").alias("covered"))
    col = daily.groupBy("account").agg(F.sum("total_payment").alias("collected"))
    rank = bucket_rank(F.col("aging_bucket"))
    worst = aging.where(rank > 0).groupBy("account").agg(F.max(rank).alias("worst_rank"))
    ptp = promises.groupBy("account").agg(F.sum("ptp_calls").alias("ptp_calls"))
    out = accounts.select("account")
    for part in (cyc, col, worst, ptp):
        out = out.join(part, "account", "left")
    buckets = F.array(*[F.lit(b) for b in BUCKET_ORDER])
    return out.select(
        "account",
        F.coalesce("cycles", F.lit(0)).cast("bigint").alias("cycles"),
        F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"),
        F.coalesce("collected", F.lit(0)).cast("decimal(28,2)").alias("collected"),
        F.when(F.col("worst_rank").isNotNull(), F.element_at(buckets, F.col("worst_rank").cast("int")))
        .alias("worst_bucket"),
        F.coalesce("ptp_calls", F.lit(0)).cast("bigint").alias("ptp_calls"),
    )


def bucket_roll_rates(aging: DataFrame) -> DataFrame:
    """How accounts and principal move between delinquency buckets from month end to month end.

    A month closes on its last day with any state. Accounts without a state on the next closing
    day are GONE, and a missing bucket is UNKNOWN. Rates are shares of all that started in the
    same bucket; a month followed by one without states has no rows.
    """
    closing = aging.groupBy(F.trunc("day", "month").alias("month")).agg(F.max("day").alias("day"))
    states = aging.join(F.broadcast(closing), "day").dropDuplicates(["account", "day"]).select(
        "account", "month", F.coalesce("aging_bucket", F.lit("UNKNOWN")).alias("bucket"), "outstanding_principal")
    followed = closing.select(F.add_months("month", -1).alias("month"))
    later = states.select("account", F.add_months("month", -1).alias("month"), F.col("bucket").alias("to_bucket"))
    moved = (states.join(F.broadcast(followed), "month").join(later, ["account", "month"], "left")
             .groupBy("month", F.col("bucket").alias("from_bucket"), F.coalesce("to_bucket", F.lit("GONE")).alias("to_bucket"))
             .agg(F.count("*").alias("accounts"), F.sum("outstanding_principal").cast("decimal(38,2)").alias("principal")))
    start = Window.partitionBy("month", "from_bucket")

    def share(column: str) -> Column:
        return F.try_divide(F.col(column).cast("double"), F.sum(column).over(start).cast("double"))

    return moved.select("*", share("accounts").alias("account_rate"), share("principal").alias("principal_rate"))
