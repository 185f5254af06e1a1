"""Exact k-nearest-neighbour search by blocked distance join.

Queries are cut into large blocks. A task holds one block and reads training rows past it,
keeping only the k best of each query, so no query-training pairs are stored and a training
row is sent once per block of queries. If there are few blocks, the training rows are cut too,
and a final group per query keeps the overall k best. Distances are squared Euclidean in
float64 over the whole vector, ties broken by the smaller training id. The work is quadratic
by nature; blocks keep every task's memory bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Queries that a task holds at most; least rows worth a block of their own; tasks to aim at.
QUERY_BLOCK_ROWS, TRAIN_BLOCK_ROWS, TASKS = 32768, 512, 32
#: Queries measured together, which bounds a task's memory even if all distances tie.
QUERIES_AT_ONCE = 64
#: Relative rounding error allowed for in estimated distances.
ROUNDING = 1e-12

NEIGHBOUR_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("train_id", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("target", T.DoubleType()),
])


class _Nearest:
    """The k nearest training rows seen so far for each query of a block."""

    def __init__(self, ids: np.ndarray, vecs: np.ndarray, k: int, self_first: bool):
        self.ids, self.vecs, self.k, self.self_first = ids, vecs, k, self_first
        self.norms = np.einsum("ij,ij->i", vecs, vecs)
        self.distance = np.full((len(ids), k), np.inf)
        self.train_id, self.target = np.zeros((len(ids), k), np.int64), np.zeros((len(ids), k))

    def meet(self, t_ids: np.ndarray, t_vecs: np.ndarray, t_target: np.ndarray) -> None:
        """Compare all queries with more training rows.

        A matrix product estimates all distances; every row within rounding of the k-th best
        is then measured exactly, so the estimate only saves work.
        """
        k, t_norms = self.k, np.einsum("ij,ij->i", t_vecs, t_vecs)
        for at in range(0, len(self.ids), QUERIES_AT_ONCE):
            part = slice(at, at + QUERIES_AT_ONCE)
            ids, vecs, norms, reach = self.ids[part], self.vecs[part], self.norms[part, None], self.distance[part, -1:]
            estimate = t_norms - 2 * vecs @ t_vecs.T
            estimate += norms
            if np.isinf(reach).any() and len(t_ids) > k:
                reach = np.minimum(reach, np.partition(estimate, k - 1, axis=1)[:, k - 1:k])
            row, col = np.nonzero(estimate <= reach + ROUNDING * (norms + t_norms.max()))
            exact = np.sum((t_vecs[col] - vecs[row]) ** 2, axis=1)
            old_row, old = np.nonzero(np.isfinite(self.distance[part]))
            row = np.concatenate([old_row, row])
            distance = np.concatenate([self.distance[part][old_row, old], exact])
            train_id = np.concatenate([self.train_id[part][old_row, old], t_ids[col]])
            target = np.concatenate([self.target[part][old_row, old], t_target[col]])
            not_self = (train_id != ids[row]) if self.self_first else np.zeros(len(row), bool)
            order = np.lexsort((train_id, not_self, distance, row))
            row = row[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            row, place, order = row[place < k], place[place < k], order[place < k]
            for kept, new in ((self.distance, distance), (self.train_id, train_id), (self.target, target)):
                kept[part][row, place] = new[order]

    def found(self) -> Iterator[pa.RecordBatch]:
        row, place = np.nonzero(np.isfinite(self.distance))
        for at in range(0, len(row), 10_000):
            r, p = row[at:at + 10_000], place[at:at + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[r]), pa.array((p + 1).astype(np.int32)), pa.array(self.train_id[r, p]),
                 pa.array(self.distance[r, p]), pa.array(self.target[r, p])], names=NEIGHBOUR_SCHEMA.names)


def measurable(vec_col: str, dimensions: int) -> Column:
    """Whether a vector has ``dimensions`` values, all of them finite; never NULL."""
    finite = F.forall(vec_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vec_col) == dimensions) & finite, F.lit(False))


def block_counts(queries: int, train: int) -> tuple[int, int]:
    """Blocks of queries and of training rows; every row is sent once to each block of the other side.

    There are just enough to keep the tasks busy, until blocks of queries reach their full size.
    """
    q_blocks = max(math.ceil(queries / QUERY_BLOCK_ROWS), min(4, math.ceil(queries / TRAIN_BLOCK_ROWS)), 1)
    return q_blocks, max(1, min(math.ceil(train / TRAIN_BLOCK_ROWS), math.ceil(TASKS / q_blocks)))


def nearest_neighbours(queries: DataFrame, train: DataFrame, k: int, dimensions: int, id_col: str = "id",
                       vec_col: str = "features", target_col: str = "target",
                       self_first: bool = False) -> DataFrame:
    """The k nearest training rows of every query row.

    ``queries``: (id, features array). ``train``: (id, features array, target).
    Returns (query_id, rank 1..k, train_id, distance, target). With ``self_first`` a
    query row that is also a training row is its own first neighbour. Rows whose vector
    is not :func:`measurable` with ``dimensions`` values have no neighbours and are none
    (training rows also need a target).
    """
    usable = measurable(vec_col, dimensions)
    train = train.where(usable & F.col(target_col).isNotNull())
    queries = queries.where(usable)
    n_q = queries.count()
    n_t = train.count()
    q_blocks, t_blocks = block_counts(n_q, n_t)

    def rows(df: DataFrame, target: Column, blocks: int, copies: int, block: str, copy: str) -> DataFrame:
        single = df.schema[vec_col].dataType == T.ArrayType(T.FloatType())
        return df.select(F.col(id_col).cast("long").alias("id"), (F.col(vec_col) if single else F.col(vec_col).cast("array<double>")).alias("v"),
                         target.cast("double").alias("target"), F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias(block),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(copy))

    # Each query row goes to every training block of its query block; each training row
    # to every query block. In a task, the queries of a pair of blocks come first.
    q = rows(queries, F.lit(None), q_blocks, t_blocks, "qb", "tb").withColumn("trains", F.lit(False))
    t = rows(train, F.col(target_col), t_blocks, q_blocks, "tb", "qb").withColumn("trains", F.lit(True))
    dealt = (q.unionByName(t).select((F.col("qb") * t_blocks + F.col("tb")).alias("at"), "trains", "id", "v", "target")
             .repartition(2 * q_blocks * t_blocks, "at").sortWithinPartitions("at", "trains"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting, nearest = None, [], None
        for batch in batches:
            at, trains, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("at", "trains", "id"))
            vecs = batch.column("v").flatten().to_numpy().reshape(-1, dimensions).astype(np.float64)
            target = batch.column("target").to_numpy(zero_copy_only=False)
            turns = np.flatnonzero((at[1:] != at[:-1]) | (trains[1:] != trains[:-1])) + 1
            for first, end in zip([0, *turns], [*turns, len(at)]):
                if first == end:
                    continue
                if at[first] != here:
                    if nearest:
                        yield from nearest.found()
                    here, waiting, nearest = at[first], [], None
                if not trains[first]:
                    waiting.append((ids[first:end], vecs[first:end]))
                    continue
                if waiting:
                    nearest = _Nearest(*(np.concatenate(x) for x in zip(*waiting)), k, self_first)
                    waiting = []
                if nearest:
                    nearest.meet(ids[first:end], vecs[first:end], target[first:end])
        if nearest:
            yield from nearest.found()

    cand = dealt.mapInArrow(search, NEIGHBOUR_SCHEMA)
    if t_blocks == 1:
        return cand
    not_self = (F.col("train_id") != F.col("query_id")) if self_first else F.lit(False)
    best = cand.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct(F.col("distance"), not_self.alias("ns"), F.col("train_id"), F.col("target")))),
        1, k).alias("nn"))
    return best.select("query_id", F.posexplode("nn").alias("pos", "n")).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("n.train_id").alias("train_id"),
        F.col("n.distance").alias("distance"), F.col("n.target").alias("target"))


def vote(neighbours: DataFrame, k: int | None = None) -> DataFrame:
    """Majority label among the first k neighbours (all when k is None); ties go to the
    smallest label. Returns (query_id, prediction)."""
    n = neighbours if k is None else neighbours.where(F.col("rank") <= k)
    counts = n.groupBy("query_id", "target").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("query_id").agg(F.max(F.struct(F.col("c"), (-F.col("target")).alias("neg")))
                                          .alias("b"))
    return best.select("query_id", (-F.col("b.neg")).alias("prediction"))


def vote_for_each_k(neighbours: DataFrame, ks: list[int]) -> DataFrame:
    """Majority vote for several k at once: (query_id, k, prediction)."""
    ks_col = F.explode(F.array(*[F.lit(x) for x in ks])).alias("k")
    n = neighbours.select("query_id", "rank", "target", ks_col).where(F.col("rank") <= F.col("k"))
    counts = n.groupBy("query_id", "k", "target").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("query_id", "k").agg(
        F.max(F.struct(F.col("c"), (-F.col("target")).alias("neg"))).alias("b"))
    return best.select("query_id", "k", (-F.col("b.neg")).alias("prediction"))
