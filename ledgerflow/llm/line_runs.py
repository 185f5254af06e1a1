"""Delete later copies of line runs that a corpus has already had.

Lines become numbers, and the suffixes of all line sequences are ordered by distributed
prefix doubling: after k rounds, suffixes with one rank are those whose first 2 ** k lines
are equal, an interval of the suffix array with that common prefix. A run of any length in
between is the overlap of two such prefixes, so its first occurrence is a grouped minimum.
Ordering stops at the depth that the shortest run worth deleting can have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.order import running_start
from ledgerflow.session import materialize

#: Bits of a position that number the lines of one document.
LINE_BITS = 28
_WORDS = r"[^\x20\x09-\x0D]"


def _text_lines(text: str) -> Column:
    """The lines with a word; only they are numbered."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORDS))


def _repeated_stretches(lines: DataFrame) -> DataFrame:
    """Per document, its longest stretches of lines that all occur elsewhere too."""
    often = lines.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    by_doc = Window.partitionBy("doc", "checksum").orderBy("line")
    return (lines.join(often, "hash").withColumn("stretch", F.col("line") - F.row_number().over(by_doc))
            .groupBy("doc", "checksum", "stretch")
            .agg(F.sort_array(F.collect_list(F.struct("line", "hash", "words"))).alias("lines"))
            .select("doc", "checksum", F.col("lines")[0]["line"].alias("first"), F.size("lines").alias("n"),
                    F.aggregate("lines", F.lit(0), lambda a, x: a + x["words"]).alias("words"),
                    F.xxhash64("lines.hash").alias("print_a"), F.hash("lines.hash", F.lit(7)).alias("print_b"),
                    F.transform("lines", lambda x: F.struct(x["hash"].alias("hash"), x["words"].alias("words"))).alias("lines")))


def _order_suffixes(suffixes: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Add ranks r0, r1, ...: rk orders suffixes by their first 2 ** k lines."""
    along = Window.partitionBy("stretch").orderBy("i")
    level = 0
    while True:
        ahead = F.lit(0) if level == 0 else F.coalesce(F.lead(f"r{level - 1}", 1 << level - 1).over(along), F.lit(-1))
        before = "hash" if level == 0 else f"r{level - 1}"
        paired = suffixes.withColumn("__one", F.col(before)).withColumn("__two", ahead.cast("long"))
        pairs = paired.groupBy("__one", "__two").agg(F.count("*").alias("n"))
        ranks = running_start(pairs, ["__one", "__two"], "n", f"r{level}").drop("n")
        suffixes = materialize(paired.join(ranks, ["__one", "__two"]).drop("__one", "__two"))
        if 2 << level > depth:
            return suffixes, level
        level += 1


def repeated_runs(docs: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """Runs of lines that occurred earlier: doc, checksum of its text, and ``spans``.

    Documents come in the order of their keys. A span (first, end) numbers lines with a word.
    Spans of one document may overlap; together they cover exactly the lines that lie in a
    run of ``min_words`` words or more with an earlier copy, in any document.
    """
    lines = (docs.where(F.length(text) > 0)
             .select(F.col(key).alias("doc"), F.xxhash64(text).alias("checksum"), F.posexplode(_text_lines(text)).alias("line", "body"))
             .select("doc", "checksum", "line", F.xxhash64("body").alias("hash"),
                     F.size(F.array_remove(F.split("body", r"[\x20\x09-\x0D]+"), "")).alias("words"))
             .distinct())
    stretches = _repeated_stretches(materialize(lines)).where(F.col("words") >= min_words)
    numbered = materialize(running_start(materialize(stretches), ["doc", "checksum", "first"], None, "at")
                           .withColumn("at", F.shiftleft("at", LINE_BITS)))
    same = ["print_a", "print_b", "n", "words"]
    firsts = numbered.groupBy(*same).agg(F.min("at").alias("at"))
    whole_copies = (numbered.join(firsts.withColumnRenamed("at", "original"), same).where("at > original")
                    .select("doc", "checksum", "first", (F.col("first") + F.col("n")).alias("end")))
    fresh = materialize(numbered.join(firsts.select("at"), "at"))
    suffixes = (fresh.select(F.col("at").alias("stretch"), F.posexplode("lines").alias("i", "line"))
                .select("stretch", "i", "line.hash", "line.words"))
    suffixes, top = _order_suffixes(suffixes, min_words)
    columns = ["i", "words", *[f"r{k}" for k in range(top + 1)]]

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for stretch, rows in zip(batch["stretch"], batch["rows"]):
                table = np.array([[r[c] for c in columns] for r in rows], np.int64)
                before = np.concatenate([[0], np.cumsum(table[:, 1])])
                ends = np.searchsorted(before, before[:-1] + min_words)
                starts = np.searchsorted(before, before[1:] - min_words, "right") - 1
                spans = {(s, e) for s, e in enumerate(ends) if e < len(before)} | {
                    (s, e + 1) for e, s in enumerate(starts) if s >= 0}
                for s, e in spans:
                    k = int(e - s).bit_length() - 1
                    found.append((stretch, s, e, table[s, 2 + k], table[e - (1 << k), 2 + k]))
            yield pd.DataFrame(found, columns=["stretch", "s", "e", "head", "tail"]).astype("int64")

    runs = materialize(
        suffixes.groupBy("stretch").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("rows"))
        .mapInPandas(windows, "stretch bigint, s bigint, e bigint, head bigint, tail bigint")
        .withColumn("length", F.col("e") - F.col("s")).withColumn("at", F.col("stretch") + F.col("s")))
    alike = ["length", "head", "tail"]
    earliest = runs.groupBy(*alike).agg(F.min("at").alias("original"))
    copied = (runs.join(earliest, alike).where("at > original")
              .join(fresh.select(F.col("at").alias("stretch"), "doc", "checksum", "first"), "stretch")
              .select("doc", "checksum", (F.col("first") + F.col("s")).alias("first"), (F.col("first") + F.col("e")).alias("end")))
    return (whole_copies.unionByName(copied).groupBy("doc", "checksum")
            .agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans")))


def _without(text: str, spans: list) -> str:
    """Drop the spanned lines, and blank lines between two dropped ones."""
    gone = {n for first, end in spans for n in range(first, end)}
    kept, number, dropping = [], -1, False
    for line in text.split("\n"):
        blank = not line.strip(" \t\n\v\f\r")
        if not blank:
            number += 1
            dropping = number in gone
        if not dropping:
            kept.append(line)
    return "\n".join(kept)


def drop_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 20) -> DataFrame:
    """Delete every line that lies in a later copy of a run of ``min_words`` words or more.

    Adds ``lines_dropped`` and changes ``text``; all rows and other columns stay. The first
    copy, by ``key``, keeps its lines. Repeated rows count as one document. NULL and empty
    texts are left as they are, and copies within one document count as well.
    """
    spans = repeated_runs(docs, key, text, min_words).withColumnsRenamed({"doc": "__doc", "checksum": "__sum", "spans": "__spans"})

    def rewrite(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, cuts in batches:
            yield pd.Series([t if c is None else _without(t, [(x["first"], x["end"]) for x in c])
                             for t, c in zip(texts, cuts)], dtype=object)

    joined = docs.drop("lines_dropped").join(
        spans, F.col(key).eqNullSafe(F.col("__doc")) & (F.xxhash64(text) == F.col("__sum")), "left")
    # Not deterministic for the planner: else a filter on the new text would cut every text a second time.
    cut = F.pandas_udf(rewrite, "string").asNondeterministic()(F.col(text), F.col("__spans"))
    dropped = F.size(F.array_distinct(F.flatten(F.transform(
        "__spans", lambda s: F.sequence(s["first"], s["end"] - 1)))))
    return (joined.withColumn("lines_dropped", F.when(F.col("__spans").isNull(), 0).otherwise(dropped))
            .withColumn(text, F.when(F.col("__spans").isNull(), F.col(text)).otherwise(cut))
            .drop("__doc", "__sum", "__spans"))
