"""Positions of rows in one total order over a whole table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow.session import materialize

SPREAD = 64


def running_start(df: DataFrame, order: list[str], weight: str | None, name: str) -> DataFrame:
    """Add ``name``: the summed weights of all rows that come before this one.

    Rows are range-partitioned and sorted by ``order``; only one total per partition
    reaches the driver. Without ``weight`` every row weighs 1, so ``name`` is a gapless
    row number from 0. Rows equal in all of ``order`` are spread over partitions and take
    any order among themselves, so name enough columns to tell different rows apart.
    NULLs sort first; a NULL weight counts as 0. A column called ``name`` is replaced.
    """
    df = df.drop(name)
    amount = F.lit(1) if weight is None else F.coalesce(F.col(weight), F.lit(0))
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD))
    keyed = df.withColumns({"__amount": amount.cast("long"), "__spread": spread})
    ranged = keyed.repartitionByRange(*[F.col(c) for c in order], "__spread")
    placed = materialize(ranged.sortWithinPartitions(*order, "__spread").drop("__spread")
                         .withColumn("__part", F.spark_partition_id()))
    totals = dict(placed.groupBy("__part").agg(F.sum("__amount")).collect())
    starts, before = {}, 0
    for part in sorted(totals):
        starts[part] = before
        before += totals[part]

    def add_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            amounts = batch.column("__amount").to_numpy()
            base = starts[batch.column("__part")[0].as_py()] + so_far
            first = pa.array(base + np.cumsum(amounts) - amounts, pa.int64())
            so_far += int(amounts.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], first], names=fields)

    schema = StructType([*df.schema.fields, StructField(name, LongType())])
    fields = schema.names
    return placed.mapInArrow(add_starts, schema)
