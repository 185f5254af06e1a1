"""Fixed-length training sequences whose neighbouring documents are alike.

Each document's hashed bag of tokens is projected to a few dimensions. Sorting by position
on a Hilbert curve through that space puts similar documents next to each other, and the
sorted documents are cut into full sequences, so only the very last one can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.order import running_start
from ledgerflow.llm.tokens import cut_points, encoder
from ledgerflow.session import scratch_path

DIMENSIONS, BITS, HASHED = 4, 12, 4096
END_ID = 1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer cells (rows by dimensions).

    Works down from the top bit: where a cell lies in its cube decides how the axes are
    reflected and exchanged in the smaller cube below; the Gray-coded bits are then read
    across the axes.
    """
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(axes):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip = np.where(x[-1] & q, flip ^ (q - 1), flip)
        q >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def _directions(vocabulary: int) -> np.ndarray:
    """The projected direction of every token id: ids hash to HASHED coordinates."""
    coordinates = np.random.default_rng(5).standard_normal((HASHED, DIMENSIONS)).astype(np.float32)
    return coordinates[np.arange(vocabulary, dtype=np.int64) * 2654435761 % 2**32 % HASHED]


def encode_documents(docs: DataFrame, key: str, tokenizer: str, text: str = "text") -> DataFrame:
    """Token ids (ending in END_ID) and projected vector of every document.

    Returns ``key``, ids (binary, little-endian), id_width, doc_tokens and the projection
    p0, p1, ... of the mean token vector. A NULL or empty text has END_ID alone.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer)
        end = np.array([END_ID], ids_of.kind).tobytes()
        directions = _directions(ids_of.vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                ids = [ids_of(x.as_py()) + end for x in batch.column(1)]
                flat = np.frombuffer(b"".join(ids), ids_of.kind)
                counts = np.array([len(x) for x in ids]) // ids_of.kind.itemsize
                starts = np.cumsum(counts) - counts
                means = np.add.reduceat(directions[flat], starts) / counts[:, None]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.binary()), pa.array(np.full(len(ids), ids_of.kind.itemsize), pa.int32()),
                     pa.array(counts, pa.int64()), *(pa.array(m, pa.float64()) for m in means.T.astype(np.float64))],
                    names=names)

    columns = {"ids": "binary", "id_width": "int", "doc_tokens": "bigint"} | {
        f"p{i}": "double" for i in range(DIMENSIONS)}
    names = ["doc", *columns]
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("doc"), F.col(text)).mapInArrow(
        encode, f"doc {kind}, " + ", ".join(f"{c} {t}" for c, t in columns.items()))


def pack_documents(docs: DataFrame, key: str, tokenizer: str, size: int = 2048, text: str = "text") -> DataFrame:
    """Cut all documents, in curve order, into sequences of ``size`` tokens.

    Returns one row per piece: ``key``, start (tokens of its document before it), length,
    ids (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id and offset within
    the sequence. Every token lies in exactly one piece and all sequences but the last are
    full, so none needs padding. Equal documents are neighbours; repeated keys are packed
    once per row; an empty table gives no piece. Columns other than ``key`` and ``text`` are
    not read. The encoded texts are stored once under the shared scratch folder.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "packing")
    encode_documents(docs, key, tokenizer, text).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    axes = [f"p{i}" for i in range(DIMENSIONS)]
    stats = stored.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in axes for f in (F.avg, F.stddev_pop)]).first()

    def along_curve(batches: Iterator) -> Iterator:
        for part in batches:
            cells = []
            for c in axes:
                scaled = (part[c].to_numpy() - (stats[f"avg_{c}"] or 0)) / (stats[f"stddev_pop_{c}"] or 1)
                cells.append(np.clip((scaled + 3) / 6 * 2**BITS, 0, 2**BITS - 1))
            part["curve"] = hilbert_keys(np.array(cells).T.reshape(-1, len(axes)), BITS)
            yield part[["row", "doc_tokens", "p0", "curve"]]

    keyed = stored.select("row", "doc_tokens", *axes).mapInPandas(
        along_curve, "row bigint, doc_tokens bigint, p0 double, curve bigint")
    placed = running_start(keyed, ["curve", "p0", "doc_tokens", "row"], "doc_tokens", "begin").select("row", "begin")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                from_row, rows = [], []
                for i, (ids, width, begin) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)))):
                    wide = np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()
                    for a, b in cut_points(begin, len(wide) // 4, size):
                        from_row.append(i)
                        rows.append((a - begin, b - a, wide[4 * (a - begin):4 * (b - begin)], len(wide) // 4,
                                     a // size, a % size))
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(from_row, pa.int64())),
                     *(pa.array(v, k) for v, k in zip(zip(*rows), kinds))], names=pieces)

    pieces = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[key].dataType.simpleString()
    return (stored.select("row", "doc", "ids", "id_width").join(placed, "row")
            .select("doc", "ids", "id_width", "begin")
            .mapInArrow(cut, f"`{key}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                             "sequence_id bigint, offset bigint"))
