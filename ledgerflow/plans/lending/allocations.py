"""Collections allocations: accounts handed to collection teams per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import code_key
from ledgerflow.operators.intervals import join_interval

ALLOCATION_KEY = ("month", "account", "feed", "team", "start_date", "end_date")
# Feeds that take precedence over call feeds for the same account and month.
PRIMARY_FEEDS = ("FIELD", "LEGAL")
FALLBACK_FEEDS = ("CALL", "HARDCALL")


def debt_group(bucket) -> F.Column:
    """WO for written-off, else the bucket's first character."""
    return F.when(bucket == "WO", F.lit("WO")).otherwise(F.substring(bucket, 1, 1))


def allocation_payments(allocations: DataFrame, daily: DataFrame) -> DataFrame:
    """Eligible payments collected inside each allocation period.

    Daily totals are already one row per account and day, so each day counts once per
    allocation and balances are never multiplied by payment days.
    """
    spans = allocations.select(*ALLOCATION_KEY, "aging_bucket").distinct() \
        .groupBy(*ALLOCATION_KEY).agg(F.min("aging_bucket").alias("aging_bucket"))
    m = join_interval(spans, daily.select("account", "day", "total_payment"), ["account"],
                      "start_date", "end_date", "day", how="left")
    g = m.groupBy(*ALLOCATION_KEY, "aging_bucket").agg(
        F.coalesce(F.sum("total_payment"), F.lit(0)).cast("decimal(28,2)").alias("collected"),
        F.count("day").alias("payment_days"))
    return g.select(*ALLOCATION_KEY, debt_group(F.col("aging_bucket")).alias("debt_group"),
                    "collected", "payment_days")


def allocation_counts(allocations: DataFrame) -> DataFrame:
    """Distinct accounts per month, feed and team, with the month's total and the share.

    The month totals hold one row per month, a bound set by the calendar, so they are
    broadcast back.
    """
    a = allocations.select("month", "feed", code_key("team").alias("team_key"), "account")
    per_team = a.distinct().groupBy("month", "feed", "team_key").agg(
        F.count(F.lit(1)).alias("accounts"))
    per_month = a.select("month", "account").distinct().groupBy("month").agg(
        F.count(F.lit(1)).alias("month_accounts"))
    j = per_team.join(F.broadcast(per_month), "month")
    return j.withColumn("share", F.col("accounts").cast("double") / F.col("month_accounts"))


def allocation_priority_union(allocations: DataFrame) -> DataFrame:
    """One allocation level per account and month: field and legal feeds where present,
    else the call feeds."""
    cols = ["month", "account", "feed", "team", "start_date", "end_date", "aging_bucket"]
    primary = allocations.where(F.col("feed").isin(*PRIMARY_FEEDS)).select(*cols)
    fallback = allocations.where(F.col("feed").isin(*FALLBACK_FEEDS)).select(*cols)
    keys = primary.select("month", "account").distinct()
    rest = fallback.join(keys, ["month", "account"], "left_anti")
    return primary.unionByName(rest).distinct()
