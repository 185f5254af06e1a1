"""Joins of dated events to closed date intervals of the same key.

Spark has no range join. An equi-join on the key alone pairs every interval of a busy
account with every event of it. Instead each interval is expanded to the calendar months
it touches and each event gets its own month, so the equi-join key is (key, month) and
the ``between`` residual only checks a month's worth of candidates. Events should be
pre-aggregated to one row per key and day before they reach this join, which bounds the
candidates per interval by the interval's length in days, however hot the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET = "__month_bucket"


def month_buckets(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per interval and calendar month it touches; an interval that is reversed or
    lacks an end touches none and keeps one row without a month."""
    first, last = F.trunc(F.col(start), "month"), F.trunc(F.col(end), "month")
    months = F.when(F.col(start) <= F.col(end), F.sequence(first, F.greatest(first, last), F.expr("interval 1 month")))
    return df.withColumn(BUCKET, F.explode_outer(months))


def join_interval(spans: DataFrame, events: DataFrame, keys: Sequence[str], start: str,
                  end: str, event_date: str, how: str = "inner") -> DataFrame:
    """Pair each span with the events of the same key dated in ``[start, end]``.

    ``events`` carries the key columns under the same names as ``spans``; they are not
    repeated in the output. With ``how='left'`` a span without events appears once per
    month it touches, with NULL event columns, so callers aggregate per span afterwards.
    """
    ev_cols = [c for c in events.columns if c not in keys]
    s = month_buckets(spans, start, end).alias("s")
    e = events.withColumn(BUCKET, F.trunc(F.col(event_date), "month")).alias("e")
    cond = [F.col(f"s.{k}") == F.col(f"e.{k}") for k in keys]
    cond.append(F.col(f"s.{BUCKET}") == F.col(f"e.{BUCKET}"))
    cond.append(F.col(f"e.{event_date}").between(F.col(f"s.{start}"), F.col(f"s.{end}")))
    out = s.join(e, cond, how)
    return out.select([F.col(f"s.{c}") for c in spans.columns] + [F.col(f"e.{c}") for c in ev_cols])
