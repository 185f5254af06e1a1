"""Numeric parsing, unit conversion and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import col_of

# Conversion factors used by the file ETL jobs.
INCH_TO_METRE = 0.0254
POUND_TO_KILOGRAM = 0.45359237
MILLION_TO_BILLION = 0.001


def parse_number(c: str | Column) -> Column:
    """A number written with thousands separators ('1,234.5'); a dash or other text gives
    NULL."""
    return F.regexp_replace(F.trim(col_of(c)), ",", "").try_cast("double")


def convert_units(c: str | Column, factor: float, scale: int = 2) -> Column:
    """Multiply by a conversion factor and round half up to ``scale`` places."""
    return F.round(col_of(c).cast("double") * F.lit(factor), scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL on a zero or NULL divisor (never an error)."""
    return F.try_divide(col_of(num), col_of(den))
