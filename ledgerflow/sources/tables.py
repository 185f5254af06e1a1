"""Readers for the stored Parquet tables.

Every table lives at ``<tables_dir>/<name>.parquet``. Reading through these helpers keeps
projection and filters lazy, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def read_sheet(spark: SparkSession, tables_dir: str, name: str, sheet: str) -> DataFrame:
    """One of the sheets that a stored table holds side by side."""
    return read_table(spark, tables_dir, name).where(F.col("sheet") == sheet).drop("sheet")


def tables(spark: SparkSession, tables_dir: str):
    """A reader bound to one folder: ``t = tables(spark, d); t("payments")``."""
    import functools

    return functools.partial(read_table, spark, tables_dir)


def if_stored(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
