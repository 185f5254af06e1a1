"""Frequent word runs that belong together, counted on a dictionary of text chunks.

Texts are cut where their own words say so: a chunk starts wherever the hash of the next few
words meets a condition, so passages that occur often give the same chunks each time. A chunk
also holds the words after its end that a run starting inside may reach, and counts only the
runs that start before that overlap; every run of a text is therefore counted in one chunk.
The distinct chunks and their frequencies replace the texts in all counts.

Runs grow a word at a time. A run can only be frequent if its first and its last words are, so
each pass counts hashes of the runs whose shorter parts passed before. Frequent hashes go into
one bit map of fixed size, which may let a rare run through but never loses a frequent
one; the last pass counts the words themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.shingles import hashed_words, mixed
from ledgerflow.session import materialize, scratch_path

#: One in how many words starts a chunk, and how many words decide it.
CHUNK, TRIGGER = 24, 4
#: Bits of the map of frequent runs, 64 to a word.
MAP_BITS = 1 << 26
#: Bytes of text whose chunks are counted before they leave a task.
BLOCK = 1 << 21
#: Parts in which a group's best rows are found before they meet.
PARTS = 64
_STOPS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z and leaves spaces between words and line feeds between pieces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _STOPS + b"\t",
                         b"abcdefghijklmnopqrstuvwxyz" + b"\n" * len(_STOPS) + b" ")
_IS_GAP = np.isin(np.arange(256), [0x20, 0x0A])
_GROWTH = np.uint64(0x9E3779B97F4A7C15)


def _piece_of(data: bytes, first: np.ndarray) -> np.ndarray:
    """Number of the piece that each word lies in."""
    return np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 0x0A), first)


def _run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the run of ``n`` words that starts at each word."""
    runs = words
    for k in range(1, n):
        runs = mixed(runs[:-1] * _GROWTH + words[k:])
    return runs


def _slices(data: bytes, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The parts of ``data`` between two lists of positions, as one array of strings."""
    size = end - first
    ends = np.cumsum(size)
    at = np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    body = np.frombuffer(data, np.uint8)[at]
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(body)])


def cut_chunks(text: bytes, longest: int) -> tuple[pa.Array, np.ndarray]:
    """Chunks of one lower-cased text, and how many of each one's words start runs of its own."""
    first, end, words = hashed_words(text, _IS_GAP)
    if not len(words):
        return pa.array([], pa.large_binary()), np.zeros(0, np.int64)
    starts = np.flatnonzero(_run_hashes(words, TRIGGER) % np.uint64(CHUNK) == 0)
    starts = np.concatenate([[0], starts[starts > 0]])
    stops = np.append(starts[1:], len(words))
    piece = _piece_of(text, first)
    last_of_piece = np.searchsorted(piece, piece[stops - 1], "right")
    reach = np.minimum(stops + longest - 1, last_of_piece)
    return _slices(text, first[starts], end[reach - 1]), stops - starts


def chunk_dictionary(docs: DataFrame, text: str, group: Column, longest: int) -> DataFrame:
    """Distinct chunks per group: ``chunk`` with a line end, ``own`` (words that start runs) and ``times``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, chunks, own, size = [], [], [], 0
            for at, value in enumerate(batch.column(1)):
                plain = (value.as_py() or b"").translate(_PLAIN)
                while b"  " in plain:
                    plain = plain.replace(b"  ", b" ")
                found, starts = cut_chunks(plain, longest)
                groups.append(np.full(len(found), at))
                chunks.append(found)
                own.append(starts)
                size += len(plain)
                if size >= BLOCK or at == batch.num_rows - 1:
                    table = pa.table({"grp": batch.column(0).take(pa.array(np.concatenate(groups))),
                                      "chunk": pa.chunked_array(chunks), "own": np.concatenate(own)})
                    summed = table.group_by(["grp", "chunk", "own"]).aggregate([([], "count_all")])
                    yield from _batches(summed, ["grp", "chunk", "own", "times"])
                    groups, chunks, own, size = [], [], [], 0

    found = docs.select(group.alias("grp"), F.col(text).cast("binary")).mapInArrow(
        cut, "grp string, chunk binary, own long, times long")
    counted = found.groupBy("grp", "chunk", "own").agg(F.sum("times").alias("times"))
    return counted.select("grp", F.concat("chunk", F.lit(b"\n")).alias("chunk"), "own", "times")


def _batches(table: pa.Table, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches with names and the plain binary type that Spark expects."""
    plain = [c.cast(pa.binary()) if pa.types.is_large_binary(c.type) else c for c in table.columns]
    return iter(pa.table(plain, names=names).to_batches(max_chunksize=50_000))


class _Runs:
    """The words of many chunks, with the weight of the runs that start at each."""

    def __init__(self, batch: pa.RecordBatch):
        """Take a batch of a dictionary, whose chunks lie behind one another, each with a line end."""
        self.groups, chunks, own, times = batch.columns[:4]
        begins = np.frombuffer(chunks.buffers()[1], np.int32)[chunks.offset:chunks.offset + len(chunks) + 1]
        self.data = chunks.buffers()[2][begins[0]:begins[-1]].to_pybytes()
        self.first, self.end, words = hashed_words(self.data, _IS_GAP)
        self.piece = _piece_of(self.data, self.first)
        heads = np.searchsorted(self.first, begins - begins[0])
        self.chunk = np.repeat(np.arange(len(chunks)), np.diff(heads))
        counted = np.arange(len(words)) - heads[self.chunk] < own.to_numpy()[self.chunk]
        self.weight = np.where(counted, times.to_numpy()[self.chunk], 0)
        names = self.groups.dictionary_encode()
        seeds = np.array([zlib.crc32(g.encode()) for g in names.dictionary.to_pylist()], np.uint64)
        self.words = mixed(words + seeds[names.indices.to_numpy()][self.chunk] * _GROWTH)

    def hopeful(self, n: int, frequent: np.ndarray) -> np.ndarray:
        """Words where a run of ``n`` words in one piece counts and has frequent shorter parts."""
        runs = max(len(self.words) - n + 1, 0)
        wanted = (self.weight[:runs] > 0) & (self.piece[:runs] == self.piece[n - 1:n - 1 + runs])
        if n > 1:
            shorter = _in_map(frequent, _run_hashes(self.words, n - 1))
            wanted &= shorter[:-1] & shorter[1:]
        return np.flatnonzero(wanted)

    def spelt(self, n: int, at: np.ndarray) -> pa.Table:
        """Group, words, size and count of the runs of ``n`` words at these places."""
        runs = pa.table({"grp": self.groups.take(pa.array(self.chunk[at])), "times": self.weight[at],
                         "phrase": _slices(self.data, self.first[at], self.end[at + n - 1]), "size": np.full(len(at), n)})
        return runs.group_by(["grp", "phrase", "size"]).aggregate([("times", "sum")])


def _in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(64 * len(bits))
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _with_frequent(chunks: DataFrame, n: int, bits: np.ndarray, least: int) -> np.ndarray:
    """The map with the runs of ``n`` words whose hashes occur ``least`` times or more."""
    shared = chunks.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = _Runs(batch)
            at = runs.hopeful(n, shared.value)
            found, row = np.unique(_run_hashes(runs.words, n)[at], return_inverse=True)
            times = np.zeros(len(found), np.int64)
            np.add.at(times, row, runs.weight[at])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["run", "times"])

    frequent = (chunks.mapInArrow(count, "run long, times long").groupBy("run").agg(F.sum("times").alias("times"))
                .where(F.col("times") >= least).withColumn("place", F.pmod("run", F.lit(64 * len(bits))).cast("int")))
    words = (frequent.groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, place & 63))").alias("bits")).toPandas())
    added = bits.copy()
    added[words["word"].to_numpy(np.int64)] |= words["bits"].to_numpy(np.int64).view(np.uint64)
    return added


def phrase_counts(chunks: DataFrame, longest: int, least: int) -> DataFrame:
    """Exact counts of all runs of 1 to ``longest`` words that occur ``least`` times in a group.

    Takes a chunk dictionary and returns grp, phrase, size (its words) and times.
    """
    bits = np.zeros(MAP_BITS // 64, np.uint64)
    for n in range(1, longest):
        bits = _with_frequent(chunks, n, bits, least)
    shared = chunks.sparkSession.sparkContext.broadcast(bits)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _Runs(batch) if batch.num_rows else None
            for n in range(1, longest + 1 if runs else 1):
                at = runs.hopeful(n, shared.value)
                if n < longest:
                    at = at[_in_map(shared.value, _run_hashes(runs.words, n)[at])]
                yield from _batches(runs.spelt(n, at), ["grp", "phrase", "size", "times"])

    return (chunks.mapInArrow(spell, "grp string, phrase binary, size long, times long")
            .groupBy("grp", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("times").alias("times"))
            .where(F.col("times") >= least))


def collocations(docs: DataFrame, group: Column, text: str = "text", longest: int = 5, least: int = 100,
                 share: int = 100, top: int = 2000) -> DataFrame:
    """The word runs of each group that occur together far more often than their parts would.

    Candidates are runs of 2 to ``longest`` words inside a piece of text (between . , ; : ! ?
    and line ends) that occur ``least`` times in their group. Cutting one in two gives a score,
    floor(1000 * a * n / (l * r)) with the counts of the run and its parts and all words of the
    group; its weakest cut counts, the first of equal ones. A candidate goes if a longer one
    holds it and occurs at least ``share`` percent as often. Returns grp, rank, phrase, a, l, r,
    n and score for the ``top`` of each group by score, count and phrase.

    A NULL or empty text has no words. Repeated rows count each time. Other columns are not
    read, and an empty table gives an empty result.
    """
    path = scratch_path(docs.sparkSession, "chunks")
    chunk_dictionary(docs, text, group, longest).write.parquet(path)
    chunks = docs.sparkSession.read.parquet(path)
    words = chunks.groupBy("grp").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    counted = materialize(phrase_counts(chunks, longest, least))
    runs = counted.where("size > 1")

    shorter = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    inside = (runs.where("size > 2").select("grp", F.explode(shorter).alias("phrase"), "times")
              .groupBy("grp", "phrase").agg(F.max("times").alias("longer")))
    kept = (runs.join(inside, ["grp", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("times"))))

    cuts = kept.select("grp", "phrase", F.col("times").alias("a"), "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    parts = [counted.select("grp", F.col("phrase").alias(p), F.col("times").alias(p[0])) for p in ("left", "right")]
    scored = (cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                                "right": F.expr("substring_index(phrase, ' ', k - size)")})
              .join(parts[0], ["grp", "left"]).join(parts[1], ["grp", "right"]).join(F.broadcast(words), "grp")
              .withColumns({c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "n")})
              .withColumn("score", F.expr("(1000 * a * n) div (l * r)")))
    weakest = (scored.groupBy("grp", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
               .select("grp", "phrase", "cut.*"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    near_top = weakest.withColumn("rank", F.row_number().over(Window.partitionBy("grp", part).orderBy(*order)))
    ranked = (near_top.where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order))))
    return ranked.where(F.col("rank") <= top).select(
        "grp", "rank", "phrase", *[F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")])
