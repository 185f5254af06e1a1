"""Repeatable train/test splits keyed on a row id and a seed.

Membership is a pure function of (id, seed) through Spark's xxhash64, so it is the same
on any cluster and partitioning, and adding rows never moves existing ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_SPACE = 1 << 20
# Rows per (label, hash range) group when ranking within a label; the number of hash
# ranges grows with the table so no group becomes large.
ROWS_PER_RANK_GROUP = 20_000


def row_hash(id_col: str, seed: int) -> Column:
    """A 64-bit hash of (id, seed)."""
    return F.xxhash64(F.col(id_col).cast("long"), F.lit(seed).cast("long"))


def split_hash(id_col: str, seed: int) -> Column:
    """A uniform value in [0, HASH_SPACE) from (id, seed)."""
    return F.pmod(row_hash(id_col, seed), F.lit(HASH_SPACE))


def train_test_split(df: DataFrame, id_col: str, seed: int = 0,
                     test_share: float = 0.25) -> DataFrame:
    """Adds ``is_test``: about ``test_share`` of rows, chosen by hash threshold."""
    return df.withColumn("is_test", split_hash(id_col, seed) < F.lit(int(test_share * HASH_SPACE)))


def stratified_split(df: DataFrame, id_col: str, label_col: str, seed: int = 0,
                     test_share: float = 0.25) -> DataFrame:
    """Adds ``is_test`` with exactly round-half-up(test_share * n_label) test rows per label:
    the rows with the smallest (hash, id) within their label.

    The per-label rank is exact without a window over a whole label: the hash's top bits
    cut each label into ordered ranges sized from the table (about 20,000 rows each), rows
    are ranked inside (label, range), and each range's offset comes from the small table
    of range counts.
    """
    n = df.count()
    bits = min(40, max(1, math.ceil(math.log2(max(n, 1) / ROWS_PER_RANK_GROUP + 1))))
    h = df.withColumn("__h", row_hash(id_col, seed)).withColumn("__b", F.shiftright("__h", 64 - bits))
    counts = h.groupBy(label_col, "__b").agg(F.count(F.lit(1)).alias("__n"))
    by_label = Window.partitionBy(label_col).orderBy("__b") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        F.col(label_col).alias("__l"), F.col("__b").alias("__ob"),
        (F.sum("__n").over(by_label) - F.col("__n")).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(label_col)).alias("__label_n"))
    # A NULL label is a group of its own, so the join is NULL-safe.
    cond = F.col(label_col).eqNullSafe(F.col("__l")) & (F.col("__b") == F.col("__ob"))
    ranked = h.join(offsets, cond).drop("__l", "__ob").withColumn(
        "__rank",
        F.col("__offset") + F.row_number().over(
            Window.partitionBy(label_col, "__b").orderBy("__h", id_col)))
    quota = F.floor(F.col("__label_n") * F.lit(test_share) + F.lit(0.5))
    return ranked.withColumn("is_test", F.col("__rank") <= quota) \
        .drop("__h", "__b", "__offset", "__label_n", "__rank")
