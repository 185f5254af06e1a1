"""Reproducible shuffles into shards whose layout can be computed without a lookup.

Row numbers pass through a keyed Feistel network, a permutation of the numbers below a
power of four; results beyond the table's size are sent through again (cycle walking)
until they fall inside it, which leaves a permutation of exactly the table's row numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.order import running_start

ROUNDS = 4


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """64-bit finalizer that makes each output bit depend on every input bit."""
    x = half ^ np.uint64(key)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _network(numbers: np.ndarray, bits: int, keys: list[int], back: bool) -> np.ndarray:
    mask, width = np.uint64((1 << bits) - 1), np.uint64(bits)
    left, right = numbers >> width, numbers & mask
    for key in reversed(keys) if back else keys:
        if back:
            left, right = right ^ (_mixed(left, key) & mask), left
        else:
            left, right = right, left ^ (_mixed(right, key) & mask)
    return left << width | right


def permute(numbers: np.ndarray, size: int, seed: int, back: bool = False) -> np.ndarray:
    """Send row numbers below ``size`` to their shuffled positions, or ``back`` again."""
    bits = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    keys = [int(k) for k in np.random.default_rng(seed).integers(0, 2**63, ROUNDS)]
    out = _network(np.asarray(numbers, dtype=np.uint64), bits, keys, back)
    while (outside := out >= np.uint64(size)).any():
        out[outside] = _network(out[outside], bits, keys, back)
    return out.astype(np.int64)


def locate(row_number: int, size: int, shards: int, seed: int) -> tuple[int, int]:
    """The shard and the slot within it that hold a row."""
    at = int(permute(np.array([row_number]), size, seed)[0])
    return at % shards, at // shards


def row_at(shard: int, slot: int, size: int, shards: int, seed: int) -> int:
    """The number of the row that a slot of a shard holds."""
    return int(permute(np.array([slot * shards + shard]), size, seed, back=True)[0])


def shuffle_into_shards(df: DataFrame, order: list[str], shards: int, seed: int = 17) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Row numbers follow ``order``, so the same table always gives the same layout, however
    it is partitioned. Shard sizes differ by one row at most, and slots are gapless from 0
    within a shard. NULL keys sort first, repeated rows take neighbouring row numbers, an
    empty table stays empty, and input columns of the three names are replaced.
    """
    numbered = running_start(df.drop("shard", "slot"), order, None, "row_number")
    size = df.count()

    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(permute(rows.to_numpy(), size, seed))

    at = F.pandas_udf(place, "long")(F.col("row_number"))
    return (numbered.withColumn("__at", at)
            .withColumns({"shard": F.pmod("__at", F.lit(shards)).cast("int"),
                          "slot": F.floor(F.col("__at") / F.lit(shards)).cast("long")})
            .drop("__at"))
