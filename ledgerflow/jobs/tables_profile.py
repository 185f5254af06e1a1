"""Table profiling entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.profile import profile_table as profile
from ledgerflow.sources.tables import tables


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column profile of the payments table."""
    return profile(tables(spark, tables_dir)("payments"))
