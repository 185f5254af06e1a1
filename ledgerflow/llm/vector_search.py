"""Approximate nearest neighbours by cosine with multiprobe p-stable hashing.

Unit vectors are projected on a few random normal directions per table and cut into cells.
A query does not only look into its own bucket: buckets are visited in the order of the
estimated chance that a near vector fell there, until the chances of all tables add up to
the wanted recall. All members of visited buckets are then ranked by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

#: Tables, directions in each, width of a cell, and cells on either side of 0.
TABLES, DIRECTIONS, WIDTH, SIDE = 2, 3, 1.5, 2
#: Least cosine of the neighbours to find, and the chance to find one of that cosine.
NEAR, RECALL = 0.3, 0.98
#: Rows of candidates and of queries that meet in one task.
BLOCK = 8192


def _usable(vector: str, size: int) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def _projected(vectors: np.ndarray) -> np.ndarray:
    """Positions of unit vectors (rows, TABLES, DIRECTIONS) on all random directions."""
    normal = np.random.default_rng(23).standard_normal((vectors.shape[1], TABLES * DIRECTIONS))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit @ normal).reshape(-1, TABLES, DIRECTIONS)


def _bucket(cells: np.ndarray) -> np.ndarray:
    return (cells * (2 * SIDE) ** np.arange(DIRECTIONS)).sum(-1)


def _visited(places: np.ndarray, rest: bool) -> list[int]:
    """Buckets of one table to visit for a query, most promising first, or the rest of them.

    A vector at cosine NEAR lies, along each direction, normally around NEAR times the
    query's place. The outer cells are open, so the cells of a direction share all chances.
    """
    spread = math.sqrt(1 - NEAR**2)
    edges = [-math.inf, *(WIDTH * c for c in range(1 - SIDE, SIDE)), math.inf]
    below = [[0.5 * (1 + math.erf((e - NEAR * x) / spread / math.sqrt(2))) for e in edges] for x in places]
    chances = np.array([math.prod(c) for c in product(*(np.diff(b) for b in below[::-1]))])
    order = np.argsort(-chances, kind="stable")
    enough = np.searchsorted(np.cumsum(chances[order]), 1 - (1 - RECALL) ** (1 / TABLES)) + 1
    return (order[enough:] if rest else order[:enough]).tolist()


def _hashed(vectors: DataFrame, queries: bool, rest: bool = False) -> DataFrame:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if not len(batch):
                yield pd.Series([], dtype=object)
                continue
            places = _projected(np.stack(batch.to_numpy()).astype(np.float64))
            if queries:
                buckets = [[b * TABLES + t for t in range(TABLES) for b in _visited(row[t], rest)] for row in places]
            else:
                cells = np.clip(np.floor(places / WIDTH).astype(int) + SIDE, 0, 2 * SIDE - 1)
                buckets = (_bucket(cells) * TABLES + np.arange(TABLES)).tolist()
            yield pd.Series(buckets)

    return vectors.withColumn("bucket", F.explode(F.pandas_udf(run, "array<int>")("vector")))


def _blocks(rows: DataFrame) -> tuple[Column, dict[int, int]]:
    """Number of blocks of BLOCK rows that each bucket needs; there are few buckets."""
    counts = {r[0]: -(-r[1] // BLOCK) for r in rows.groupBy("bucket").count().collect()}
    chosen = F.lit(1)
    for n in sorted(set(counts.values()) - {1}):
        chosen = F.when(F.col("bucket").isin([b for b, m in counts.items() if m == n]), n).otherwise(chosen)
    return chosen, counts


def _ranked_in_buckets(members: DataFrame, asking: DataFrame, k: int, kind: str) -> DataFrame:
    """The best ``k`` members of each visited bucket, or block of one, for every query."""
    (member_blocks, _), (query_blocks, _) = _blocks(members), _blocks(asking)
    spread = F.pmod(F.xxhash64("row"), member_blocks).cast("int")
    own = F.pmod(F.xxhash64("row"), query_blocks).cast("int")
    cells = ["bucket", "part", "turn"]
    left = members.withColumn("part", spread).withColumn("turn", F.explode(F.sequence(F.lit(0), query_blocks - 1)))
    right = asking.withColumn("turn", own).withColumn("part", F.explode(F.sequence(F.lit(0), member_blocks - 1)))
    # Both sides stem from one table; new column identities keep the optimizer from mixing them up.
    right = right.select(*[F.col(c).alias(c) for c in right.columns])

    def rank(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        best = []
        if len(found) and len(asked):
            found = found.sort_values(["id", "row"])
            ids, at = found["id"].to_numpy(), found["row"].to_numpy()
            there = np.stack(found["vector"].to_numpy())
            lengths = np.sqrt((there * there).sum(1))
            for row, name, q in zip(asked["row"], asked["id"], asked["vector"]):
                rough = np.where(at == row, -np.inf, there @ q / lengths)
                least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                some = np.flatnonzero((rough >= least - 1e-12) & (at != row))
                exact = (there[some] * q).sum(1) / (lengths[some] * np.sqrt((q * q).sum()))
                for i in np.argsort(-exact, kind="stable")[:k]:
                    best.append((row, name, at[some[i]], ids[some[i]], exact[i]))
        return pd.DataFrame(best, columns=["query", "query_id", "row", "vec_id", "score"])

    near = left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInPandas(
        rank, f"query bigint, query_id {kind}, row bigint, vec_id {kind}, score double")
    return near.dropDuplicates(["query", "row"])


def nearest_vectors(vectors: DataFrame, key: str, vector: str, is_query: Column, size: int, k: int = 5) -> DataFrame:
    """The ``k`` vectors nearest by cosine to each query, among all rows but its own.

    Returns query_id, rank from 1, vec_id and score; equal scores rank by the smaller key.
    Vectors that are NULL, zero, of another length than ``size``, or hold NULL or non-finite
    parts neither ask nor answer. Repeated rows are rows of their own. Blocks of queries meet
    blocks of a bucket's members, so no bucket is collected in one task, however large. Queries
    whose buckets hold fewer than ``k`` others visit all buckets, so that only tables with too
    few rows give fewer ranks; an empty table gives an empty result.
    """
    rows = materialize(
        vectors.where(_usable(vector, size))
        .select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"),
                F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    members = materialize(_hashed(rows.drop("asks"), queries=False))
    queries, kind = rows.where("asks").drop("asks"), vectors.schema[key].dataType.simpleString()
    near = materialize(_ranked_in_buckets(members, materialize(_hashed(queries, queries=True)), k, kind))
    served = near.groupBy("query").count().where(F.col("count") >= k).select(F.col("query").alias("row"))
    short = materialize(_hashed(queries.join(served, "row", "left_anti"), queries=True, rest=True))
    if not short.isEmpty():
        near = near.unionAll(_ranked_in_buckets(members, short, k, kind)).dropDuplicates(["query", "row"])
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return (near.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
