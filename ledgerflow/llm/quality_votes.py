"""Text quality from rules that vote, weighed by accuracies learned without labels.

Each rule votes good (1), bad (-1) or abstains (0). Expectation-maximisation over the
counts of vote patterns estimates how often each rule is right, and a text's posterior
probability of being good, with every vote weighed by its rule's accuracy, decides.
Everything that touches texts is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

SPACE = r"[\x20\x09-\x0D]"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
STEPS = 200


def _repeated_words() -> Column:
    """Words in three-word windows that a text has twice or more.

    Window hashes are sorted with their positions, so equal windows become neighbours;
    the union of the repeated windows' words is then counted in one pass.
    """
    marked = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    alone = F.size(F.array_distinct("__windows")) == F.size("__windows")
    return F.when(alone, F.array().cast("array<struct<h:bigint,i:int>>")).otherwise(marked)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by counts over the whole text; words are what SPACE separates.

    n_words, word_chars (code points in words), n_symbols, n_lines and n_dup_lines (lines
    with a word; equal to an earlier one), n_repeat_words, n_capitals and n_other (neither
    letters nor white space). All for NULL or empty texts. Input columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    staged = (docs.withColumn("__text", body)
              .withColumn("__words", F.array_remove(F.split("__text", f"{SPACE}+"), ""))
              .withColumn("__lines", F.filter(F.split("__text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))))
    counted = staged.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.regexp_count("__text", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_capitals": F.regexp_count("__text", F.lit(r"\p{Lu}")).cast("long"),
        "n_other": F.length(F.regexp_replace("__text", r"[\p{L}\s]+", "")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.when(F.size("__words") < 3, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(2), F.greatest(F.size("__words") - 1, F.lit(2))), lambda i: F.xxhash64(
                F.get("__words", i - 2), F.get("__words", i - 1), F.get("__words", i)))),
    }).drop("__text", "__words", "__lines", text)
    sorted_windows = counted.withColumn("__sorted", _repeated_words()).drop("__windows")
    twice = F.filter("__sorted", lambda x, k: (x["h"] == F.get("__sorted", k - 1)["h"])
                     | (x["h"] == F.get("__sorted", k + 1)["h"]))
    starts = sorted_windows.withColumn("__starts", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("__sorted")
    covered = F.aggregate(
        "__starts", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda a, p: F.struct(p.alias("last"), (a["words"] + F.least(F.lit(3), p - a["last"])).alias("words")))
    return starts.withColumn("n_repeat_words", covered["words"].cast("long")).drop("__starts")


def rule_votes() -> dict[str, tuple[Column, float]]:
    """Each rule's vote, from the columns of :func:`text_measures`, and its accuracy at first sight.

    A defect is strong evidence, its absence none; so only ordinary lettering votes good.
    """
    words, signs = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("word_chars"), F.lit(0))
    lines, other = F.nullif(F.col("n_lines"), F.lit(0)), F.col("n_other") / F.nullif(F.col("word_chars"), F.lit(0))

    def defect(found: Column) -> tuple[Column, float]:
        return F.when(found, -1).otherwise(0), 0.95

    return {
        "lettering": (F.when(other <= 0.1, 1).when(other >= 0.3, -1).otherwise(0), 0.7),
        "symbols": defect(F.col("n_symbols") / words >= 0.2),
        "repetition": defect(F.col("n_repeat_words") / words >= 0.4),
        "repeated_lines": defect(F.col("n_dup_lines") / lines >= 0.4),
        "capitals": defect(F.col("n_capitals") / signs >= 0.4),
        "length": defect(F.col("n_words") < 10),
    }


def learn_accuracies(patterns: list[tuple[tuple[int, ...], int]], first: list[float]) -> list[float]:
    """How often each rule is right when it votes, by expectation-maximisation.

    ``patterns`` pairs each combination of votes with its number of texts. A rule's first
    accuracy counts like a tenth of its votes, and every rule stays better than a coin.
    """
    right = list(first)
    for _ in range(STEPS):
        correct, cast = [0.0] * len(right), [0] * len(right)
        for votes, n in patterns:
            good = 1 / (1 + math.exp(-sum(v * math.log(a / (1 - a)) for v, a in zip(votes, right))))
            for r, v in enumerate(votes):
                cast[r] += n * abs(v)
                correct[r] += n * (good if v > 0 else 1 - good if v < 0 else 0)
        before, right = right, [
            min(max((c + (0.1 * n + 1) * a) / (1.1 * n + 1), 0.55), 0.99) for c, n, a in zip(correct, cast, first)]
        if max(abs(x - y) for x, y in zip(before, right)) < 1e-9:
            break
    return right


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add measures, ``votes``, ``quality`` (0 to 1), ``base_failed`` and ``kept``.

    ``text`` is dropped; join on the documents' key to filter. Texts that fail the base
    rules (too few words, or mostly repeated ones) are never kept; others are kept if they
    are as probably good as bad or better. NULL and empty texts fail; an empty table stays empty.
    Only the counts of vote patterns, at most 3 ** 6, reach the driver.
    """
    votes = rule_votes()
    measured = text_measures(docs.drop("votes", "quality", "base_failed", "kept"), text)
    voted = materialize(measured.withColumn("votes", F.array(*[vote for vote, _ in votes.values()])))
    patterns = [(tuple(r["votes"]), r["n"]) for r in voted.groupBy("votes").agg(F.count("*").alias("n")).collect()]
    right = learn_accuracies(patterns, [first for _, first in votes.values()])
    odds = F.lit(0.0)
    for i, accuracy in enumerate(right):
        odds = odds + F.get("votes", F.lit(i)) * math.log(accuracy / (1 - accuracy))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (voted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
