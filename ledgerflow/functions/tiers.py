"""Map numbers to tiers from a tier list, with explicit bound rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import col_of


def band_below(c: str | Column, tiers: Sequence[tuple[Any, Any]], top: Any) -> Column:
    """First tier whose bound the value is strictly below, else ``top``; NULL stays NULL.

    ``tiers`` is ``[(bound, label), ...]`` in ascending bound order.
    """
    c = col_of(c)
    expr = None
    for bound, label in tiers:
        cond = c < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.when(c.isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit(top)))
    return expr


def band_at_least(c: str | Column, tiers: Sequence[tuple[Any, Any]], default: Any) -> Column:
    """Highest tier whose bound the value reaches (>=), else ``default``.

    ``tiers`` is ``[(bound, label), ...]``; they are tested from the highest bound down, so
    the highest tier met wins whatever order they are given in.
    """
    c = col_of(c)
    expr = None
    for bound, label in sorted(tiers, key=lambda t: t[0], reverse=True):
        cond = c >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def band_closed_ranges(c: str | Column, ranges: Sequence[tuple[Any, Any, Any]]) -> Column:
    """First ``(low, high, label)`` with ``low <= value <= high``; NULL when none fits."""
    c = col_of(c)
    expr = None
    for low, high, label in ranges:
        cond = c.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
