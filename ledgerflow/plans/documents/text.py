"""Text jobs on whole documents: paragraphs, nested-document matching and projection.

Everything here runs inside each row with Spark's array functions, so a document never
leaves its task and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outer white space: Unicode white space plus the ASCII file, group, record and unit
# separators, the same set Python's str.strip removes.
_STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def text_paragraphs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Paragraphs of each document: maximal runs of non-empty lines (lines stripped of
    outer white space), joined with one space, numbered from 1 in text order, with
    their line and character counts."""
    lines = F.transform(F.split(F.col(text_col), "\n", -1), lambda x: F.regexp_replace(x, _STRIP, ""))
    joined = F.array_join(lines, "\n")
    pieces = F.transform(F.split(joined, "\n{2,}", -1), lambda p: F.regexp_replace(p, "^\n+|\n+$", ""))
    paras = F.filter(pieces, lambda p: p != "")
    p = documents.where(F.col(text_col).isNotNull()).select(
        id_col, F.posexplode(paras).alias("pos", "para"))
    text = F.regexp_replace("para", "\n", " ")
    return p.select(
        F.col(id_col), (F.col("pos") + 1).cast("int").alias("paragraph"), text.alias("text"),
        F.size(F.split("para", "\n", -1)).cast("int").alias("lines"),
        F.length(text).cast("int").alias("chars"))


def grade_matches(docs: DataFrame, low: int = 80, high: int = 100) -> DataFrame:
    """For documents with an array of graded entries: whether one and the same entry has
    low < score < high, versus each bound met by any (possibly different) entries."""
    g = F.col("grades")
    same = F.exists(g, lambda x: (x["score"] > low) & (x["score"] < high))
    any_ = F.exists(g, lambda x: x["score"] > low) & F.exists(g, lambda x: x["score"] < high)
    return docs.select("*", same.alias("same_element"), any_.alias("any_element"))


def project_nested(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Keep only the named fields, where they are: ``address.zipcode`` leaves an ``address`` with
    only its ``zipcode``.

    A structure that is NULL stays NULL, one whose kept fields are NULL does not become so, and
    Parquet scans read nothing but the kept fields. Columns come in the order of ``paths``.
    """
    return df.select(*_kept_fields([p.split(".") for p in paths], []))


def _kept_fields(paths: list[list[str]], above: list[str]) -> list[Column]:
    inner: dict[str, list[list[str]]] = {}
    for name, *rest in paths:
        inner.setdefault(name, []).append(rest)
    found = []
    for name, below in inner.items():
        whole = F.col(".".join(f"`{part}`" for part in [*above, name]))
        if [] in below:
            found.append(whole.alias(name))
        else:
            found.append(F.when(whole.isNotNull(), F.struct(*_kept_fields(below, [*above, name]))).alias(name))
    return found
