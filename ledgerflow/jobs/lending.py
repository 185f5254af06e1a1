"""Lending report entry points: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.sinks import read_current
from ledgerflow.plans.lending import accounts, allocations, costs, instalments, mart
from ledgerflow.plans.lending import collections as col
from ledgerflow.session import materialize, scratch_path
from ledgerflow.sources.tables import read_sheet, read_table, tables


def daily_payment_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return col.daily_payment_split(read_table(spark, tables_dir, "payments"))


def cycle_payment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = col.daily_payment_split(read_table(spark, tables_dir, "payments"))
    return col.cycle_payment_status(read_table(spark, tables_dir, "invoices"), daily)


def cycle_status_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return col.cycle_status_by_month(cycle_payment_status(spark, tables_dir))


def invoice_cycle_base(spark: SparkSession, tables_dir: str,
                       as_of: dt.date = col.DEFAULT_AS_OF) -> DataFrame:
    t = tables(spark, tables_dir)
    return col.invoice_cycle_base(t("invoices"), t("aging_daily"), t("accounts"), as_of)


def _classified(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    t = tables(spark, tables_dir)
    return col.classified_cycles(t("invoices"), t("aging_daily"), t("accounts"),
                                 t("payments"), as_of)


def cycle_risk_segment(spark: SparkSession, tables_dir: str,
                       as_of: dt.date = col.DEFAULT_AS_OF) -> DataFrame:
    return col.cycle_risk_segment(_classified(spark, tables_dir, as_of))


def cycle_rollback_flags(spark: SparkSession, tables_dir: str,
                         as_of: dt.date = col.DEFAULT_AS_OF) -> DataFrame:
    return col.cycle_rollback_flags(_classified(spark, tables_dir, as_of))


def cycle_score_vintage(spark: SparkSession, tables_dir: str,
                        as_of: dt.date = col.DEFAULT_AS_OF) -> DataFrame:
    base = invoice_cycle_base(spark, tables_dir, as_of)
    return col.cycle_score_vintage(base, read_table(spark, tables_dir, "accounts"), as_of)


def promise_to_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return col.promise_to_pay(cycle_payment_status(spark, tables_dir),
                              read_table(spark, tables_dir, "collection_calls"))


def ptp_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return col.ptp_monthly(cycle_payment_status(spark, tables_dir),
                           read_table(spark, tables_dir, "collection_calls"),
                           read_table(spark, tables_dir, "accounts"))


def latest_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return col.latest_bucket(read_table(spark, tables_dir, "accounts"),
                             read_table(spark, tables_dir, "aging_daily"))


def account_collections_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    daily = col.daily_payment_split(t("payments"))
    status = col.cycle_payment_status(t("invoices"), daily)
    promises = col.promise_to_pay(status, t("collection_calls"))
    return col.account_collections_summary(t("accounts"), status, daily, t("aging_daily"),
                                           promises)


def conversion_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return accounts.conversion_accounts(t("accounts"), t("aging_daily"))


def payments_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate payments, write good rows to a clean table and bad rows to a quarantine
    table under the shared scratch folder, and return both as written."""
    validated = accounts.validate_payments(tables(spark, tables_dir)("payments"))
    root = scratch_path(spark, "payments")
    clean, quarantine = f"{root}/clean", f"{root}/quarantine"
    accounts.write_validated_payments(validated, clean, quarantine)
    cols = ["payment_id", "account", "day", "amount", "bad_reason", "repeats"]
    good = spark.read.parquet(clean).withColumn("bad_reason", F.lit(None).cast("string"))
    return good.select(*cols).unionByName(spark.read.parquet(quarantine).select(*cols))


def account_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the daily delinquency states month by month, in day order, into a stored
    current-state table; each merged version is written before the next batch reads it."""
    aging = tables(spark, tables_dir)("aging_daily")
    months = [r[0] for r in aging.select(F.trunc("day", "month").alias("m")).distinct()
              .orderBy("m").collect()]
    root = scratch_path(spark, "account_state")
    state = None
    for i, m in enumerate(months):
        batch = aging.where((F.col("day") >= F.lit(m)) & (F.col("day") < F.add_months(F.lit(m), 1)))
        merged = accounts.upsert_state(state, batch)
        path = f"{root}/version={i:04d}"
        merged.write.mode("errorifexists").parquet(path)
        state = spark.read.parquet(path)
    cols = ["account", "last_day", *accounts.STATE_COLUMNS]
    if state is None:
        return accounts.latest_state(aging).select(*cols)
    return state.select(*cols)


def calls_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.calls_page(tables(spark, tables_dir)("collection_calls"))


def allocation_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return allocations.allocation_payments(t("allocations"), col.daily_payment_split(t("payments")))


def allocation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.allocation_counts(tables(spark, tables_dir)("allocations"))


def allocation_priority_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.allocation_priority_union(tables(spark, tables_dir)("allocations"))


def normalize_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.normalize_books(tables(spark, tables_dir)("allocations"))


def cycle_allocation_flags(spark: SparkSession, tables_dir: str,
                           as_of: dt.date = col.DEFAULT_AS_OF) -> DataFrame:
    t = tables(spark, tables_dir)
    cycles = col.classified_cycles(t("invoices"), t("aging_daily"), t("accounts"), t("payments"), as_of)
    return mart.cycle_allocation_flags(cycles, t("allocations"), t("collection_calls"))


def instalment_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return instalments.instalment_schedule(t("accounts"), t("aging_daily"), t("invoices"))


def instalment_payment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return instalments.instalment_payment_status(instalment_schedule(spark, tables_dir), t("payments"))


def indue_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return instalments.indue_monitor(t("accounts"), t("aging_daily"), t("invoices"), t("payments"),
                                     t("allocations"), t("collection_calls"))


def overdue_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    schedules = read_sheet(spark, tables_dir, "account_sheets", "repayment_schedules")
    return instalments.overdue_monitor(schedules, t("aging_daily"), t("allocations"), t("collection_calls"))


def overdue_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return instalments.overdue_recovery(read_sheet(spark, tables_dir, "account_sheets", "repayment_schedules"),
                                        read_table(spark, tables_dir, "aging_daily"))


def conversion_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return instalments.conversion_recovery(indue_monitor(spark, tables_dir),
                                           tables(spark, tables_dir)("aging_daily"))


def conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return instalments.conversion_report(
        conversion_recovery(spark, tables_dir), overdue_recovery(spark, tables_dir), read_table(spark, tables_dir, "accounts"),
        read_sheet(spark, tables_dir, "account_sheets", "repayment_schedules"))


def bucket_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return col.bucket_roll_rates(read_table(spark, tables_dir, "aging_daily"))


def cycle_hold_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    holds = read_sheet(spark, tables_dir, "account_sheets", "holds")
    return mart.cycle_hold_flag(invoice_cycle_base(spark, tables_dir), holds, t("accounts"))


def collections_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the mart as of 2024-03-01, refresh its window a month later, and return the stored table."""
    t = tables(spark, tables_dir)
    holds = read_sheet(spark, tables_dir, "account_sheets", "holds")
    root = scratch_path(spark, "collections_mart")
    daily = materialize(col.daily_payment_split(t("payments")))
    for as_of in (dt.date(2024, 3, 1), col.DEFAULT_AS_OF):
        rows = mart.collections_mart(t("invoices"), t("aging_daily"), t("accounts"), t("payments"), t("allocations"),
                                     t("collection_calls"), holds, as_of, daily=daily)
        mart.refresh_window(rows, root, col.recent_cycle_window(as_of)[0])
    return read_current(spark, root).select(*mart.MART_COLUMNS)


def collections_cure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.collections_cure_report(collections_mart(spark, tables_dir))


def _cost_sheet(spark: SparkSession, tables_dir: str, sheet: str) -> DataFrame:
    return read_sheet(spark, tables_dir, "cost_sheets", sheet)


def _allocation_base(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    cycles = materialize(_classified(spark, tables_dir, col.DEFAULT_AS_OF))
    return costs.allocation_base(read_table(spark, tables_dir, "allocations"), cycles), cycles


def allocation_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _allocation_base(spark, tables_dir)[0]


def team_bonus_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.team_bonus_pool(*[_cost_sheet(spark, tables_dir, s) for s in ("collector_bonuses", "allowances", "debt_group_bonuses")])


def _staff_cost(spark: SparkSession, tables_dir: str, base: DataFrame) -> DataFrame:
    return costs.staff_cost_per_account(_cost_sheet(spark, tables_dir, "staff_costs"),
                                        _cost_sheet(spark, tables_dir, "collector_bonuses"), costs.worked_accounts(base))


def staff_cost_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staff_cost(spark, tables_dir, materialize(allocation_base(spark, tables_dir)))


def operating_cost_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    staff = materialize(staff_cost_per_account(spark, tables_dir))
    return costs.operating_cost_per_account(_cost_sheet(spark, tables_dir, "operating_costs"), staff)


def _bonus_shares(spark: SparkSession, tables_dir: str, base: DataFrame) -> DataFrame:
    daily = col.daily_payment_split(read_table(spark, tables_dir, "payments"))
    return costs.bonus_pro_rata(materialize(costs.collected_per_allocation(base, daily)), team_bonus_pool(spark, tables_dir))


def bonus_pro_rata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bonus_shares(spark, tables_dir, materialize(allocation_base(spark, tables_dir)))


def account_profit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, cycles = _allocation_base(spark, tables_dir)
    base = materialize(base)
    staff = materialize(_staff_cost(spark, tables_dir, base))
    operating = costs.operating_cost_per_account(_cost_sheet(spark, tables_dir, "operating_costs"), staff)
    return costs.account_profit_table(_bonus_shares(spark, tables_dir, base), staff, materialize(operating),
                                      read_sheet(spark, tables_dir, "account_sheets", "bureau_monthly"), cycles)


def book_cost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.book_cost_report(account_profit_table(spark, tables_dir))
