"""Account-level lending jobs: conversion pairs, current-state upserts, payment
validation and paged call listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tiers import band_closed_ranges
from ledgerflow.operators.dedup import dedupe_by_key

# Instalment term (months) by the card balance at conversion: (low, high, term), both
# bounds inclusive, first match wins.
INSTALMENT_TERMS = (
    (2_000_000, 5_000_000, 3),
    (5_000_000, 10_000_000, 6),
    (10_000_000, 20_000_000, 12),
    (20_000_000, 30_000_000, 18),
    (30_000_000, 40_000_000, 24),
    (40_000_000, 50_000_000, 30),
    (50_000_000, 100_000_000, 36),
)
TRANSFERRED_STATUS = "ACSTTRAN"
# Parts of a payment that add up to its amount.
PAYMENT_PARTS = ("overdraft", "overdue", "write_off_principal", "interest", "overdue_interest",
                 "write_off_interest", "fees", "write_off_fee")
LATE_POSTING_DAYS = 7


def conversion_accounts(accounts: DataFrame, aging: DataFrame) -> DataFrame:
    """Each converted card paired with the customer's other live accounts, with the card's
    balance and bucket the day before that account opened and the instalment term."""
    cards = accounts.where(F.col("conversion_date").isNotNull()).select(
        F.col("account").alias("card_account"), "customer_id")
    others = accounts.where(F.col("status") != TRANSFERRED_STATUS).select(
        "account", "customer_id", "open_date")
    pairs = cards.join(others, "customer_id").where(F.col("card_account") != F.col("account"))
    states = dedupe_by_key(aging, ["account", "day"]).select(
        F.col("account").alias("card_account"), F.col("day").alias("state_day"),
        F.col("overdraft").alias("card_overdraft"), F.col("aging_bucket").alias("card_bucket"))
    j = pairs.withColumn("state_day", F.date_sub("open_date", 1)) \
        .join(states, ["card_account", "state_day"], "left")
    return j.select("card_account", "account", "customer_id", "open_date", "card_overdraft",
                    "card_bucket",
                    band_closed_ranges(F.col("card_overdraft"), INSTALMENT_TERMS).cast("int")
                    .alias("term"))


STATE_COLUMNS = ("aging_bucket", "outstanding_principal", "overdraft", "days_past_due")


def latest_state(rows: DataFrame, key: str = "account", day: str = "day",
                 columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """The row of each key's latest day. ``max_by`` aggregates with a map-side partial
    step, so an account with many days never lands whole in one task."""
    g = rows.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(day)).alias("s"),
                              F.max(day).alias("last_day"))
    return g.select(key, "last_day", *[F.col(f"s.{c}").alias(c) for c in columns])


def upsert_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of daily states into the current-state table: accounts in the batch
    take their latest batch row when it is not older than the stored one; new accounts
    are inserted. Re-running a batch, or merging batches in day order, gives the same
    table."""
    incoming = latest_state(batch)
    if state is None:
        return incoming
    both = state.unionByName(incoming)
    return latest_state(both.withColumnRenamed("last_day", "day"))


def validate_payments(payments: DataFrame) -> DataFrame:
    """One row per payment id with the number of delivered copies and the first rule it
    breaks: NULL success flag, parts not adding up to the amount, or posting more than
    a week after processing. Good rows have a NULL reason."""
    cols = [c for c in payments.columns if c != "payment_id"]
    g = payments.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("repeats"),
        *[F.first(c, ignorenulls=False).alias(c) for c in cols])
    parts = None
    for p in PAYMENT_PARTS:
        term = F.coalesce(F.col(p), F.lit(0))
        parts = term if parts is None else parts + term
    reason = (F.when(F.col("is_successful").isNull(), "null_success")
              .when(F.col("amount") != parts, "parts_mismatch")
              .when(F.datediff("posting_date", "day") > LATE_POSTING_DAYS, "late_posting"))
    return g.withColumn("bad_reason", reason)


def write_validated_payments(validated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Good rows to the clean payments table, bad rows with their reason to quarantine."""
    validated.where(F.col("bad_reason").isNull()).drop("bad_reason") \
        .write.mode("errorifexists").parquet(clean_path)
    validated.where(F.col("bad_reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)


def page_rows(df: DataFrame, order: Sequence[str], skip: int, size: int) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + size`` in a total order. Spark keeps only the top
    ``skip + size`` rows per partition (no full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).offset(skip).limit(size)


def calls_page(calls: DataFrame, skip: int = 100, size: int = 50) -> DataFrame:
    order = ["call_date", "call_id", "account", "action_code", "collector"]
    return page_rows(calls, order, skip, size).select(
        "call_id", "account", F.col("call_date").cast("timestamp").alias("call_date"), "action_code")
