"""Splits, exact nearest neighbours and histograms: brute force, invariants and SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from ledgerflow.operators import neighbors, splits


def brute_force(test: pd.DataFrame, train: pd.DataFrame, k: int, self_first: bool = False):
    tv = np.vstack(train.embedding.to_numpy()).astype(np.float64)
    ids = train.vec_id.to_numpy()
    out = {}
    for qid, qv in zip(test.vec_id, test.embedding):
        d = np.sum((tv - np.asarray(qv, dtype=np.float64)) ** 2, axis=1)
        not_self = ids != qid if self_first else np.zeros(len(ids), dtype=bool)
        order = np.lexsort((ids, not_self, d))[:k]
        out[qid] = train.label.to_numpy()[order]
    return out


def majority(labels) -> int:
    values, counts = np.unique(labels, return_counts=True)
    return int(values[counts == counts.max()].min())


def test_hash_split_is_stable_when_rows_are_added(spark):
    small = spark.range(0, 400).withColumnRenamed("id", "vec_id")
    large = spark.range(0, 4000).withColumnRenamed("id", "vec_id")
    a = {r.vec_id: r.is_test for r in splits.train_test_split(small, "vec_id").collect()}
    b = {r.vec_id: r.is_test for r in splits.train_test_split(large, "vec_id").collect()}
    assert all(b[i] == v for i, v in a.items())
    share = sum(b.values()) / len(b)
    assert 0.20 <= share <= 0.30


def test_blocked_search_matches_single_block(spark, monkeypatch):
    rng = np.random.default_rng(7)
    # Made-up vectors, with exact duplicates to exercise distance ties.
    vecs = rng.integers(0, 3, size=(300, 4)).astype(float).tolist()
    rows = [(i, v, float(i % 3)) for i, v in enumerate(vecs)]
    df = spark.createDataFrame(rows, "id long, features array<double>, target double")
    one = sorted(neighbors.nearest_neighbours(df, df, 4, 4).collect())
    monkeypatch.setattr(neighbors, "TRAIN_BLOCK_ROWS", 37)
    monkeypatch.setattr(neighbors, "QUERY_BLOCK_ROWS", 53)
    many = sorted(neighbors.nearest_neighbours(df, df, 4, 4).collect())
    assert one == many


def test_rows_are_sent_to_few_blocks():
    """Ten times the rows go to as many blocks as before, and to few on very large tables."""
    assert neighbors.block_counts(10_000, 10_000) == neighbors.block_counts(100_000, 100_000) == (4, 8)
    assert neighbors.block_counts(600_000, 600_000) == (19, 2)


def test_vectors_of_another_length_leave_the_others_alone(spark):
    df = spark.createDataFrame(
        [(1, [0.0, 0.0], 1.0), (2, [1.0, 0.0], 2.0), (3, [0.0] * 9, 3.0), (4, None, 4.0), (5, [float("nan"), 0.0], 5.0),
         (6, [None, 1.0], 6.0), (7, [], 7.0)], "id long, features array<double>, target double")
    found = sorted(tuple(r) for r in neighbors.nearest_neighbours(df, df, 2, 2).collect())
    assert found == [(1, 1, 1, 0.0, 1.0), (1, 2, 2, 1.0, 2.0), (2, 1, 2, 0.0, 2.0), (2, 2, 1, 1.0, 1.0)]
    assert neighbors.nearest_neighbours(df, df.limit(0), 2, 2).count() == 0
