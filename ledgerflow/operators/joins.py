"""Join shapes the reports use beyond plain equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import code_key
from ledgerflow.operators.intervals import BUCKET, month_buckets


def join_validity_window(facts: DataFrame, checks: DataFrame, keys: Sequence[str], fact_date: str,
                         check_date: str, months: int = 1) -> DataFrame:
    """Attach every check made within ``months`` before the fact (check_date <= fact_date
    <= check_date + months), not just the latest; facts without one keep NULLs. The
    window is cut into calendar months, of which a fact's date lies in just one."""
    spans = month_buckets(checks.withColumn("__valid_to", F.add_months(F.col(check_date), months)), check_date, "__valid_to")
    f, c = facts.withColumn(BUCKET, F.trunc(fact_date, "month")).alias("f"), spans.alias("c")
    valid = F.col(f"f.{fact_date}").between(F.col(f"c.{check_date}"), F.col("c.__valid_to"))
    same = [F.col(f"f.{k}") == F.col(f"c.{k}") for k in [*keys, BUCKET]]
    return f.join(c, [*same, valid], "left").select(
        *[F.col(f"f.{x}") for x in facts.columns], *[F.col(f"c.{x}") for x in checks.columns if x not in keys])


def join_case_insensitive(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                          how: str = "inner") -> DataFrame:
    """Join on keys compared without case or outer spaces (accents still count)."""
    lk, rk = "__lk", "__rk"
    return left.withColumn(lk, code_key(left_key)).join(
        right.withColumn(rk, code_key(right_key)), F.col(lk) == F.col(rk), how).drop(lk, rk)


def union_with_priority(primary: DataFrame, fallback: DataFrame, key: Sequence[str]) -> DataFrame:
    """Primary rows, plus fallback rows only for keys the primary lacks."""
    keys = primary.select(*key).distinct()
    return primary.unionByName(fallback.join(keys, list(key), "left_anti"))
