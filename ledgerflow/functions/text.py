"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL, empty or all-whitespace text; the text unchanged otherwise."""
    c = col_of(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def sentinels_to_null(c: str | Column, tokens: tuple[str, ...] = ("?", "None")) -> Column:
    """NULL for blanks and for sentinel spellings of a missing value such as '?' or 'None'."""
    c = col_of(c)
    trimmed = F.trim(c)
    return F.when((trimmed == "") | trimmed.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def code_key(c: str | Column) -> Column:
    """Upper-case with outer spaces removed: the comparison key for hand-typed codes."""
    return F.upper(F.trim(col_of(c)))


def split_piece(c: str | Column, sep: str, n: int) -> Column:
    """The n-th (1-based) piece of text split on a literal separator, NULL when absent."""
    import re

    return F.try_element_at(F.split(col_of(c), re.escape(sep)), F.lit(n))


def strip_controls(c: str | Column) -> Column:
    """Remove tabs, carriage returns and newlines, then outer spaces."""
    return F.trim(F.regexp_replace(col_of(c), r"[\t\r\n]", ""))
