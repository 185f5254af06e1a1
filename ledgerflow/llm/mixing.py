"""Mix a corpus to target shares of domains that no document belongs to entirely.

A classifier fitted on labelled texts gives every document a probability of each domain.
Each document then gets a rate, how often it should be seen, such that the expected tokens
of every domain match its target. The rates solve a least-squares problem with one
nonnegative unknown per document by projected gradient steps; a step needs only the summed
tokens of the domains, so documents never leave their executors.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

#: Range of word hashes, and labelled texts that reach the driver (about, per domain).
FEATURES, SAMPLE_TEXTS = 1 << 24, 1500
#: Standard deviations above chance from which a word tells a domain.
SURPRISE = 5.0
TRAINING_STEPS, MIXING_STEPS, CLOSE = 300, 40, 1e-6
#: Words remembered with their features on each worker.
REMEMBERED = 100_000
_SIGNS = re.compile(r"[^\w\s]+")


class DomainClassifier:
    """Multinomial logistic regression on the presence of telling words.

    Words are hashed; those whose documents are spread over the domains as chance has it are
    left out, so a few telling words count as much in a long text as in a short one.
    """

    def __init__(self, domains: list[str]):
        self.domains = domains
        self.row_of: dict[int, int] = {}
        self.weights = np.zeros((1, len(domains)))
        self.bias = np.zeros(len(domains))
        self._hashes: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_hashes": {}}

    def _hash(self, word: str) -> int:
        at = self._hashes.get(word)
        if at is None:
            if len(self._hashes) >= REMEMBERED:
                self._hashes = {}
            signs = "".join(_SIGNS.findall(word.strip(".,")))
            shouted = "A" if word.isupper() and len(word) > 1 else ""
            at = zlib.crc32((signs + shouted or word.strip(".,").lower()).encode()) % FEATURES
            at = self._hashes[word] = self.row_of.get(at, 0) if self.row_of else at
        return at

    def fit(self, texts: list[str], labels: np.ndarray) -> "DomainClassifier":
        """Choose telling words, then descend the gradient; domains keep their shares."""
        found = [np.fromiter({self._hash(w) for w in t.split()}, np.int64) for t in texts]
        text, at = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
        names, column = np.unique(at, return_inverse=True)
        share = np.bincount(labels, minlength=len(self.domains)) / len(labels)
        seen = np.stack([np.bincount(column, labels[text] == k, len(names)) for k in range(len(share))], 1)
        expected = seen.sum(1, keepdims=True) * share
        telling = (((seen - expected) / np.sqrt(expected + 1)) > SURPRISE).any(1)
        row = np.where(telling, np.cumsum(telling), 0)[column]
        x = np.zeros((len(texts), telling.sum() + 1))
        x[text, row] = 1
        x[:, 0] = 0
        wanted = np.eye(len(share))[labels]
        self.weights, self.bias = np.zeros((x.shape[1], len(share))), np.log(share)
        moments = np.full(self.weights.shape, 1e-6)
        for _ in range(TRAINING_STEPS):
            error = (self._chances(x @ self.weights + self.bias) - wanted) / len(texts)
            slope = x.T @ error + 1e-5 * self.weights
            moments += slope**2
            self.weights -= 0.2 * slope / np.sqrt(moments)
            self.bias -= 0.5 * error.sum(0)
        self.row_of = {int(n): i + 1 for i, n in enumerate(names[telling])} or {-1: 0}
        self._hashes = {}
        return self

    @staticmethod
    def _chances(scores: np.ndarray) -> np.ndarray:
        e = np.exp(scores - scores.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    def __call__(self, text: str) -> tuple[np.ndarray, int]:
        """Probability of each domain, and the text's number of words."""
        words = text.split()
        rows = set(map(self._hash, set(words))) - {0}
        return self._chances(self.weights[list(rows)].sum(0) + self.bias), len(words)


def train_classifier(labelled: DataFrame, text: str, domain: str, order: Column) -> DomainClassifier | None:
    """Fit on a sample of rows with a text and a domain; None if there are none.

    ``order`` is a hash of the row from 0 up to 1. All domains are sampled at one rate, so
    they keep their shares; what reaches the driver is bounded by their number.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(domain).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(domain).count().collect()}
    if not counts:
        return None
    bound = SAMPLE_TEXTS * len(counts)
    rows = known.where(order < bound / sum(counts.values())).select(text, domain).orderBy(order).limit(2 * bound).collect()
    domains = sorted(counts)
    return DomainClassifier(domains).fit([r[0] for r in rows], np.array([domains.index(r[1]) for r in rows], int))


def domain_posteriors(docs: DataFrame, model: DomainClassifier, text: str = "text") -> DataFrame:
    """Add ``posteriors`` (an array in the order of ``model.domains``) and ``n_tokens``.

    A NULL or empty text has no tokens and the probabilities of a text without words.
    """
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model(t or "") for t in batch]
            yield pd.DataFrame({"p": [p.astype(float) for p, _ in found], "n": [n for _, n in found]})

    both = F.pandas_udf(classify, "p array<double>, n bigint")(F.col(text))
    return (docs.withColumn("__found", both)
            .withColumns({"posteriors": F.col("__found.p"), "n_tokens": F.col("__found.n")}).drop("__found"))


def mixing_rates(docs: DataFrame, domains: list[str], targets: dict[str, float], size: float = 1.0) -> DataFrame:
    """Add ``rate`` to documents that have ``posteriors`` and ``n_tokens``.

    ``targets`` gives domains their shares of the mixed tokens, relative to each other; a
    domain not named gets none. The mix has ``size`` times the tokens of the corpus. Rates
    start at 1, so the least needed change is made. Steps are scaled by the domains' second
    moments, which makes them exact wherever no rate is held at zero. Without tokens every
    rate is 1; an empty table stays empty; a ``rate`` column is replaced.
    """
    kept = materialize(docs.drop("rate"))
    p = [F.get("posteriors", F.lit(i)) for i in range(len(domains))]
    tokens = F.col("n_tokens")
    sums = kept.agg(*[F.sum(tokens * a) for a in p], *[F.sum(tokens * a * b) for a in p for b in p]).first()
    have, moments = np.split(np.array([x or 0.0 for x in sums]), [len(p)])
    if have.sum() <= 0:
        return kept.withColumn("rate", F.lit(1.0))
    solve = np.linalg.pinv(moments.reshape(len(p), len(p)), rcond=1e-9)
    share = np.array([targets.get(d, 0.0) for d in domains])
    wanted = share / share.sum() * have.sum() * size
    rate = F.lit(1.0)
    for step in range(1, MIXING_STEPS + 1):
        missing = wanted - have
        if np.abs(missing).max() <= CLOSE * wanted.sum():
            break
        for chance, pull in zip(p, solve @ missing):
            rate = rate + chance * float(pull)
        rate = F.greatest(F.lit(0.0), rate)
        if step % 4 == 0:
            kept = materialize(kept.withColumn("rate", rate))
            rate = F.col("rate")
        have = np.array(kept.agg(*[F.sum(tokens * a * rate) for a in p]).first(), float)
    return kept.withColumn("rate", rate)


def whole_copies(rate: Column, draw: Column) -> Column:
    """Copies of a document: its rate rounded up or down by ``draw`` (0 up to 1), so that the mean is the rate."""
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")
