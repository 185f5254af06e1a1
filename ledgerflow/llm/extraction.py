"""Main text of web pages: a linear-chain conditional random field over their text blocks.

A page's blocks are labelled together: features of each block speak for or against article
text, and neighbouring blocks tend to share a label. The field is trained by gradient
ascent on the likelihood of labelled pages and decoded with the Viterbi algorithm.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.page_blocks import FEATURES, describe, leaf_blocks
from ledgerflow.llm.training_pages import labelled_page

PAGES, STEPS, PENALTY = 700, 250, 1e-4


class BlockField:
    """Weights of features for label 1 against 0, and of each pair of neighbouring labels."""

    def __init__(self, features: int = FEATURES):
        self.weights = np.zeros(features)
        self.pairs = np.zeros((2, 2))

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]]) -> "BlockField":
        """Learn from pages given as features (blocks, features) and labels (blocks)."""
        longest = max(len(y) for _, y in pages)
        x = np.zeros((len(pages), longest, len(self.weights)))
        y = np.zeros((len(pages), longest), int)
        real = np.zeros((len(pages), longest), bool)
        for i, (features, labels) in enumerate(pages):
            x[i, :len(labels)], y[i, :len(labels)], real[i, :len(labels)] = features, labels, True
        both = real[:, 1:]
        seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
        moments = [np.zeros(len(self.weights) + 4) for _ in range(2)]
        for step in range(1, STEPS + 1):
            single, pair = self._chances(x @ self.weights, real)
            slope = np.concatenate([np.einsum("pbf,pb->f", x, (y - single) * real), (seen - pair).ravel()]) / real.sum()
            held = np.concatenate([self.weights, self.pairs.ravel()])
            slope -= PENALTY * held
            moments[0] += 0.1 * (slope - moments[0])
            moments[1] += 0.01 * (slope**2 - moments[1])
            held += 0.1 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
            self.weights, self.pairs = held[:-4], held[-4:].reshape(2, 2)
        return self

    def _chances(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: chance of label 1 per block, and expected counts of label pairs."""
        emitted = np.exp(np.stack([np.zeros_like(scores), np.clip(scores, -30, 30)], 2))
        step = np.exp(self.pairs)
        ahead, back = np.empty_like(emitted), np.ones_like(emitted)
        ahead[:, 0] = emitted[:, 0]
        ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
        for t in range(1, scores.shape[1]):
            ahead[:, t] = (ahead[:, t - 1] @ step) * emitted[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        for t in range(scores.shape[1] - 2, -1, -1):
            further = (emitted[:, t + 1] * back[:, t + 1]) @ step.T
            back[:, t] = np.where(real[:, t + 1, None], further / further.sum(1, keepdims=True), 1)
        single = ahead * back
        pair = ahead[:, :-1, :, None] * step * (emitted * back)[:, 1:, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        return single[..., 1] / single.sum(2), (pair * real[:, 1:, None, None]).sum((0, 1))

    def decode(self, features: np.ndarray) -> list[int]:
        """The most probable labels of all blocks together."""
        (p00, p01), (p10, p11) = self.pairs.tolist()
        best0 = best1 = 0.0
        came: list[tuple[int, int]] = []
        for i, score in enumerate((features @ self.weights).tolist()):
            if i:
                from0, from1 = best1 + p10 > best0 + p00, best1 + p11 > best0 + p01
                came.append((int(from0), int(from1)))
                best0, best1 = max(best0 + p00, best1 + p10), max(best0 + p01, best1 + p11)
            best1 += score
        labels = [int(best1 > best0)] if len(features) else []
        for back in reversed(came):
            labels.append(back[labels[-1]])
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        """Article blocks joined by an empty line; empty if there are none."""
        blocks = leaf_blocks(page or "")
        return "\n\n".join(b.text for b, label in zip(blocks, self.decode(describe(blocks))) if label)


def training_set(pages: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of generated pages; blocks find their labels by their text."""
    rng, out = random.Random(seed), []
    for _ in range(pages):
        parts = labelled_page(rng)
        labels = {" ".join(text.split()): label for text, label in parts if label is not None}
        blocks = leaf_blocks("".join(text for text, _ in parts))
        out.append((describe(blocks), np.array([labels[b.text] for b in blocks])))
    return out


def extract_articles(pages: DataFrame, html: str = "html", field: BlockField | None = None) -> DataFrame:
    """Replace ``html`` by ``text``, the page's article, and ``n_chars``, its code points.

    Without a trained ``field``, one is trained on generated pages. NULL and empty pages and
    pages without an article have an empty text; nothing is cut from long ones. Rows are
    kept one for one, and other columns named text or n_chars are replaced.
    """
    field = field or BlockField().fit(training_set(PAGES, 1))

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(field.main_text, na_action=None)

    found = pages.withColumn("__article", F.pandas_udf(extract, "string")(F.coalesce(html, F.lit("")))).drop(html, "text", "n_chars")
    return found.withColumnRenamed("__article", "text").withColumn("n_chars", F.length("text").cast("long"))
