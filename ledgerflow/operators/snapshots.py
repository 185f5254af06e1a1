"""Joins of facts to daily or periodic snapshot tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAG = "__offset_tag"
_DAY = "__offset_day"


def join_offset_snapshot(facts: DataFrame, daily: DataFrame, keys: Sequence[str],
                         day_col: str, offsets: Mapping[str, Column],
                         values: Sequence[str], required: str | None = None) -> DataFrame:
    """Attach a daily table's values on several shifted days of each fact in one join.

    ``offsets`` maps a tag to the day expression to look up (for example the invoice day,
    the day before, and a month later). Each fact row becomes one probe per tag, all
    probes meet ``daily`` in a single equi-join on ``keys`` and day, and a group-by over
    the fact's own columns folds them back into columns named ``<tag>_<value>``; a day
    with no row gives NULL. ``daily`` must be unique on ``keys`` and ``day_col``.
    With ``required`` naming a tag, facts with no row on that tag's day are dropped.
    """
    fact_cols = facts.columns
    probes = facts.withColumn(
        "__probe",
        F.explode(F.array(*[F.struct(F.lit(t).alias(_TAG), d.cast("date").alias(_DAY))
                            for t, d in offsets.items()])))
    probes = probes.select(*fact_cols, F.col(f"__probe.{_TAG}").alias(_TAG),
                           F.col(f"__probe.{_DAY}").alias(_DAY))
    d = daily.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                     F.col(day_col).alias("__k_day"), *values)
    cond = [F.col(k) == F.col(f"__k_{k}") for k in keys] + [F.col(_DAY) == F.col("__k_day")]
    joined = probes.join(d, cond, "left")
    aggs = []
    for tag in offsets:
        for v in values:
            aggs.append(F.max(F.when(F.col(_TAG) == tag, F.col(v))).alias(f"{tag}_{v}"))
    if required:
        aggs.append(F.max(F.when(F.col(_TAG) == required, F.col("__k_day").isNotNull()))
                    .alias("__found"))
    out = joined.groupBy(*fact_cols).agg(*aggs)
    if required:
        out = out.where(F.col("__found")).drop("__found")
    return out


def latest_value_day(df: DataFrame, day_col: str) -> Column:
    """The table's overall latest day as a scalar subquery column."""
    return df.select(F.max(day_col)).scalar()
