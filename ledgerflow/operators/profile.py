"""Column profiles: counts, moments, exact quartiles and text modes.

Exact quartiles need order statistics. A percentile aggregate would gather every value of
a column into one task, so order statistics are found in a distributed way instead:
values are compressed to (value, count) pairs (a map-side step, so a hot value such as
0 is one row), range-partitioned by (column, value) and checkpointed so the partitioning
is stable, then the small table of per-partition counts gives each partition its rank
offset, and one pass over the partitions picks the values at the wanted ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) rows for non-NULL values of the given numeric columns."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("cv"))
    return stacked.select("cv.column", "cv.value").where(F.col("value").isNotNull())


def order_statistics(values: DataFrame, wanted: dict[str, list[int]]) -> DataFrame:
    """Values at the given 0-based ranks of each column's ascending order.

    ``values`` holds (column string, value double); ``wanted`` maps a column to ranks.
    Returns (column, rank, value).
    """
    spark = values.sparkSession
    counted = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    checkpoint_dir(spark)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    ranged = counted.repartitionByRange(int(parts), "column", "value") \
        .sortWithinPartitions("column", "value").checkpoint(eager=True)
    sizes = ranged.groupBy(F.spark_partition_id().alias("pid"), "column") \
        .agg(F.sum("n").alias("n")).collect()
    offsets: dict[tuple[int, str], int] = {}
    running: dict[str, int] = {}
    for row in sorted(sizes, key=lambda r: r.pid):
        offsets[(row.pid, row.column)] = running.get(row.column, 0)
        running[row.column] = running.get(row.column, 0) + row.n
    want = {c: sorted(set(r)) for c, r in wanted.items()}

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        part = pd.concat(frames, ignore_index=True)
        out = []
        for column, g in part.groupby("column", sort=False):
            ranks = want.get(column)
            if not ranks:
                continue
            g = g.sort_values("value", kind="mergesort")
            end = g["n"].cumsum().to_numpy() + offsets.get((pid, column), 0)
            start = end - g["n"].to_numpy()
            vals = g["value"].to_numpy()
            for r in ranks:
                hit = (start <= r) & (r < end)
                if hit.any():
                    out.append((column, r, float(vals[hit.argmax()])))
        if out:
            yield pd.DataFrame(out, columns=["column", "rank", "value"])

    schema = "column string, rank long, value double"
    return ranged.mapInPandas(pick, schema)


def _quantile_ranks(n: int) -> list[int]:
    ranks = []
    for p in QUARTILES:
        h = (n - 1) * p
        ranks += [math.floor(h), math.ceil(h)]
    return ranks


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type, non-NULL count; mean, sample deviation, extremes and
    exact quartiles (linear interpolation) for numbers; distinct count, mode (ties to the
    smallest) and its frequency for text. Repeated rows count each time."""
    spark = df.sparkSession
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NUMERIC)]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(f.name).alias(f"nn_{i}") for i, f in enumerate(fields)]
    for c in numeric:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"mean_{c}"), F.stddev_samp(v).alias(f"std_{c}"),
                 F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    for c in text:
        aggs.append(F.count_distinct(c).alias(f"distinct_{c}"))
    stats = df.agg(*aggs).collect()[0]

    position = {f.name: i for i, f in enumerate(fields)}
    non_null = {c: int(stats[f"nn_{i}"]) for c, i in position.items()}
    quart: dict[str, list[float | None]] = {c: [None, None, None] for c in numeric}
    wanted = {c: _quantile_ranks(non_null[c]) for c in numeric if non_null[c]}
    if wanted:
        picked = {(r.column, r.rank): r.value
                  for r in order_statistics(_long_values(df, list(wanted)), wanted).collect()}
        for c in wanted:
            n = non_null[c]
            vals = []
            for p in QUARTILES:
                h = (n - 1) * p
                lo, hi = picked[(c, math.floor(h))], picked[(c, math.ceil(h))]
                vals.append(lo + (h - math.floor(h)) * (hi - lo))
            quart[c] = vals

    modes: dict[str, tuple[str, int]] = {}
    if text:
        tv = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in text])).alias("cv")) \
            .select("cv.column", "cv.value").where(F.col("value").isNotNull())
        vc = tv.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        top = vc.groupBy("column").agg(F.max("n").alias("top"))
        mode = vc.join(F.broadcast(top), "column").where(F.col("n") == F.col("top")) \
            .groupBy("column").agg(F.min("value").alias("mode"), F.first("n").alias("n"))
        modes = {r.column: (r.mode, r.n) for r in mode.collect()}

    rows = []
    for i, f in enumerate(fields):
        c = f.name
        is_num, is_text = c in numeric, c in text
        q = quart.get(c, [None, None, None])
        rows.append((
            c, f.dataType.simpleString(), non_null[c],
            stats[f"mean_{c}"] if is_num else None, stats[f"std_{c}"] if is_num else None,
            stats[f"min_{c}"] if is_num else None, q[0], q[1], q[2],
            stats[f"max_{c}"] if is_num else None,
            int(stats[f"distinct_{c}"]) if is_text else None,
            modes.get(c, (None, None))[0] if is_text else None,
            modes.get(c, (None, None))[1] if is_text else None,
        ))
    schema = ("column string, type string, non_null bigint, mean double, std double, min double, "
              "q1 double, median double, q3 double, max double, distinct bigint, mode string, "
              "mode_count bigint")
    return spark.createDataFrame(rows, schema)
