"""Draw documents whose words are spread like those of a target collection.

Features (runs of words) are hashed into buckets. A bucket's gain says how much more often
the target uses it than the corpus; a document's weight is the mean gain of its features.
The sum behind that mean is taken over bit planes: plane k of a document holds one bit per
bucket, set where bit k of the bucket's count is. Gains are kept in the same way, in two's
complement. An AND of two planes and a population count then add up all buckets at once,
and the sums, scaled by powers of two, are exact integers.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.order import running_start
from ledgerflow.session import materialize

BUCKETS = 10_000
#: Gains are kept in thousandths.
SCALE = 1000
#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20
#: Lower-cases A-Z and blanks every other ASCII byte that is neither a digit nor a letter.
_WORDS_ONLY = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def _words(text: bytes) -> Iterator[list[bytes]]:
    at = 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and _WORDS_ONLY[text[end]] != 0x20:
            end += 1
        yield text[at:end].translate(_WORDS_ONLY).split()
        at = end


def bucket_counts(text: bytes | None, longest: int = 1) -> np.ndarray:
    """How many features of a UTF-8 text, runs of 1 to ``longest`` words, fall into each bucket."""
    counts, before = np.zeros(BUCKETS, np.int64), []
    for words in _words(text or b""):
        found = Counter(words)
        joined = before + words
        for n in range(2, longest + 1):
            first = max(len(before) - n + 1, 0)
            found.update(b" ".join(joined[i:i + n]) for i in range(first, len(joined) - n + 1))
        before = joined[len(joined) - longest + 1:] if 1 < longest <= len(joined) else joined if longest > 1 else []
        at = np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % BUCKETS
        np.add.at(counts, at, np.fromiter(found.values(), np.int64, len(found)))
    return counts


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bits 0 to ``planes`` - 1 of every value, each as one row of 64-bit words."""
    bits = (values >> np.arange(planes)[:, None]) & 1
    packed = np.packbits(bits.astype(bool), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class GainPlanes:
    """The gains of all buckets as bit planes, the last one negative."""

    def __init__(self, gains: np.ndarray):
        size = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self.planes = bit_planes(gains, size)
        self.worth = 1 << np.arange(size)
        self.worth[-1] *= -1

    def total(self, counts: np.ndarray) -> int:
        """The sum over all buckets of count times gain."""
        held = bit_planes(counts, int(counts.max(initial=0)).bit_length())
        shared = np.bitwise_count(held[:, None] & self.planes).sum(2, dtype=np.int64)
        return int((1 << np.arange(len(held))) @ shared @ self.worth)


def total_counts(docs: DataFrame, text: str, longest: int = 1) -> np.ndarray:
    """Features of a whole table per bucket; every task sends one sum per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += bucket_counts(value.as_py(), longest)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    summed = np.zeros(BUCKETS, np.int64)
    found = docs.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        summed[bucket] = n
    return summed


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Floored thousandths of the log ratio of smoothed shares, target over corpus."""
    s_all, t_all = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def weigh_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """``key``, n_features and weight: the floored mean gain of a document's features.

    A NULL text and one without words have no features and weigh 0. Each row is weighed by
    itself, so repeated rows weigh the same. Other columns are not read.
    """
    gains = GainPlanes(bucket_gains(total_counts(docs, text, longest), total_counts(target, text, longest)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for value in batch.column(1):
                counts = bucket_counts(value.as_py(), longest)
                sizes.append(int(counts.sum()))
                weights.append(gains.total(counts) // max(sizes[-1], 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                                             names=[key, "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("binary").alias("__text")).mapInArrow(
        weigh, f"`{key}` {kind}, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int, least_features: int, seed: int,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents without replacement, in proportion to their weights.

    A document's score is its weight plus Gumbel noise that its key and ``seed`` fix, so the
    highest scores are such a draw. Only documents of ``least_features`` features or more can be
    drawn. Returns every row's ``key``, n_features, weight, score and rank, from 1 for the
    highest score; equal scores go by the smaller key, and rows not drawn have no rank. A NULL
    key counts as an empty one for the noise. An empty table gives an empty result; an empty
    target prefers rare words.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = (materialize(weigh_documents(docs, target, key, text)).withColumn("score", F.col("weight") + noise)
              .withColumns({"__small": F.col("n_features") < least_features, "__low": -F.col("score")}))
    placed = running_start(scored, ["__small", "__low", key], None, "__place")
    fit = placed.agg(F.count_if(~F.col("__small"))).first()[0]
    rank = F.when(F.col("__place") < fit * percent // 100, F.col("__place") + 1)
    return placed.select(key, "n_features", "weight", "score", rank.alias("rank"))
