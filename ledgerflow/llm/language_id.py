"""Language of whole texts from a bidirectional gated recurrent network over their bytes.

Texts are read in windows of bytes; in each, one recurrent layer runs forwards and one
backwards, and every position gets a probability of each language from both states. The
mean over all positions of a text decides. Training is backpropagation through time in
numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import forget_encoders

#: Units in each direction; bytes in a window; windows that run side by side.
UNITS, WINDOW, LANES = 8, 64, 2048
#: Labelled texts to learn from, per language (about), and training steps.
SAMPLE_TEXTS, STEPS, BATCH = 600, 500, 256
UNKNOWN = "und"
#: Share of labelled texts that may score under the bound for text in no known language.
DOUBTED = 0.001
_LETTER = regex.compile(r"\p{L}")


def _layer(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Per byte the input to all gates (update, reset, candidate), and recurrent weights."""
    return {"inputs": rng.normal(0, 0.3, (3 * UNITS, 256)).astype(np.float32),
            "gates": rng.normal(0, 0.3, (2 * UNITS, UNITS)).astype(np.float32),
            "candidate": rng.normal(0, 0.3, (UNITS, UNITS)).astype(np.float32)}


def _states(layer: dict[str, np.ndarray], steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (steps, units, lanes) of a layer over bytes (steps, lanes).

    Gate weights are halved on entry, since a sigmoid is a hyperbolic tangent of half its
    argument. ``trace`` gets what the backward pass needs.
    """
    h = np.zeros((UNITS, steps.shape[1]), np.float32)
    out = np.empty((len(steps), *h.shape), np.float32)
    two = 2 * UNITS
    inputs = layer["inputs"].copy()
    inputs[:two] *= 0.5
    gates = layer["gates"] * np.float32(0.5)
    for t, byte in enumerate(steps):
        x = np.take(inputs, byte, axis=1)
        g = gates @ h
        g += x[:two]
        np.tanh(g, out=g)
        g += 1
        g *= 0.5
        update, reset = g[:UNITS], g[UNITS:]
        kept = reset * h
        c = layer["candidate"] @ kept
        c += x[two:]
        np.tanh(c, out=c)
        if trace is not None:
            trace.append((byte, h, update, reset, kept, c))
        h = h + update * (c - h)
        out[t] = h
    return out


def _gradients(layer: dict[str, np.ndarray], trace: list, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time; ``wanted`` is the loss's slope at each state."""
    slopes = {k: np.zeros_like(v) for k, v in layer.items()}
    carried = np.zeros_like(wanted[0])
    for t in range(len(trace) - 1, -1, -1):
        byte, h, update, reset, kept, c = trace[t]
        d = wanted[t] + carried
        d_c = d * update * (1 - c * c)
        d_kept = layer["candidate"].T @ d_c
        d_gates = np.concatenate([d * (c - h) * update * (1 - update), d_kept * h * reset * (1 - reset)])
        carried = d * (1 - update) + d_kept * reset + layer["gates"].T @ d_gates
        slopes["candidate"] += d_c @ kept.T
        slopes["gates"] += d_gates @ h.T
        for row, values in enumerate(np.concatenate([d_gates, d_c])):
            slopes["inputs"][row] += np.bincount(byte, values, 256)
    return slopes


class LanguageModel:
    """The trained network; ``languages`` are the labels it can answer."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.seen = np.ones(256, bool)
        self.ahead, self.back = _layer(rng), _layer(rng)
        self.head = {"weights": rng.normal(0, 0.3, (len(languages), 2 * UNITS)).astype(np.float32),
                     "bias": np.zeros((len(languages), 1), np.float32)}

    def positions(self, steps: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities (steps, languages, lanes) at every byte, and the states."""
        ahead, back = traces or (None, None)
        states = np.concatenate([_states(self.ahead, steps, ahead), _states(self.back, steps[::-1], back)[::-1]], 1)
        scores = self.head["weights"] @ states
        scores += self.head["bias"]
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores, states

    def fit(self, windows: np.ndarray, labels: np.ndarray, seed: int = 4) -> None:
        """Learn from windows (lanes, WINDOW) of bytes and their language numbers, with Adam."""
        rng = np.random.default_rng(seed)
        self.seen = np.bincount(windows.ravel(), minlength=256) > 0
        parts = (self.ahead, self.back, self.head)
        moments = [{k: [np.zeros_like(v), np.zeros_like(v)] for k, v in part.items()} for part in parts]
        for step in range(1, STEPS + 1):
            pick = rng.integers(0, len(windows), BATCH)
            traces: tuple[list, list] = ([], [])
            chances, states = self.positions(np.ascontiguousarray(windows[pick].T), traces)
            error = chances
            error[:, labels[pick], np.arange(BATCH)] -= 1
            error /= error.shape[0] * BATCH
            wanted = self.head["weights"].T @ error
            slopes = (_gradients(self.ahead, traces[0], wanted[:, :UNITS]),
                      _gradients(self.back, traces[1], wanted[::-1, UNITS:]),
                      {"weights": np.einsum("tlb,tub->lu", error, states), "bias": error.sum((0, 2))[:, None]})
            rate = 0.02 * (1 - 0.9 * step / STEPS)
            for part, slope, moment in zip(parts, slopes, moments):
                for k, g in slope.items():
                    first, second = moment[k]
                    first += 0.1 * (g - first)
                    second += 0.01 * (g * g - second)
                    part[k] -= (rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities (texts, languages) over all bytes of each non-empty text."""
        counts = np.array([len(t) for t in texts])
        windows = -(-counts // WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        padded = np.frombuffer(b"".join(t.ljust(n * WINDOW, b" ") for t, n in zip(texts, windows)), np.uint8)
        padded = padded.reshape(-1, WINDOW)
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(padded), LANES):
            chances, _ = self.positions(np.ascontiguousarray(padded[at:at + LANES].T))
            for k, part in enumerate(chances.sum(0)):
                sums[:, k] += np.bincount(owner[at:at + LANES], part, len(texts))
        return sums / sums.sum(1, keepdims=True)


def train(labelled: DataFrame, text: str, lang: str, order: Column) -> LanguageModel | None:
    """Fit a model on a sample of labelled texts; None if no text has a language.

    ``order`` is a hash of the row, from 0 up to 1. About SAMPLE_TEXTS texts of each
    language are drawn by it, from anywhere in the table, and up to four windows from all
    over each text are learned from, so what reaches the driver is bounded.
    """
    known = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col(lang) == name, SAMPLE_TEXTS / n).otherwise(share)
    body = F.encode(text, "UTF-8")
    room = F.greatest(F.octet_length(body) - WINDOW, F.lit(0))
    windows = F.array(*[F.substring(body, (room * q + 1).cast("int"), F.lit(WINDOW)) for q in (0.05, 0.35, 0.65, 0.95)])
    rows = known.where(order < share).select(lang, windows.alias("windows")).orderBy(order).limit(
        2 * SAMPLE_TEXTS * len(counts)).collect()
    languages = sorted(counts)
    number = {name: i for i, name in enumerate(languages)}
    cut = [(number[r[0]], bytes(w).ljust(WINDOW, b" ")) for r in rows for w in r["windows"]]
    by_language = [[w for k, w in cut if k == i] for i in range(len(languages))]
    even = [(i, w) for i, own in enumerate(by_language) for w in (own * (4 * SAMPLE_TEXTS // max(len(own), 1) + 1))[:4 * SAMPLE_TEXTS]]
    model = LanguageModel(languages)
    model.fit(np.frombuffer(b"".join(w for _, w in even), np.uint8).reshape(-1, WINDOW), np.array([i for i, _ in even]))
    return model


def least_score(scored: DataFrame, text: str, lang: str) -> float:
    """The score that nearly all labelled texts of the whole table reach.

    ``scored`` comes from :func:`label_languages` with a bound of 0. Texts shorter than a
    window are left out.
    """
    known = scored.where(F.col(lang).isNotNull() & (F.octet_length(text) >= WINDOW))
    return known.agg(F.percentile_approx("score", DOUBTED, 100_000)).first()[0] or 0.0


def label_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text", least: float | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its mean probability over the whole text.

    A NULL text, one without a letter, and every text where no model could be trained is
    UNKNOWN with score 0. Rows stay as they are otherwise, repeated ones included, and input
    columns of the two names are replaced.

    With a bound ``least``, bytes that the model never learned from lower the score in
    proportion, and a text that stays under the bound is UNKNOWN too, unless it is shorter
    than a window and so says too little.
    """
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_encoders()
        for batch in batches:
            names, scores = [UNKNOWN] * len(batch), [0.0] * len(batch)
            read = [i for i, t in enumerate(batch) if model and t and _LETTER.search(t)]
            for at in range(0, len(read), 256):
                some = read[at:at + 256]
                bodies = [batch.iloc[i].encode() for i in some]
                chances = model.pooled(bodies)
                for i, body, best, row in zip(some, bodies, chances.argmax(1), chances):
                    names[i], scores[i] = model.languages[best], float(min(row[best], 1.0))
                    if least is not None:
                        scores[i] *= float(model.seen[np.frombuffer(body, np.uint8)].mean())
                        if scores[i] < least and len(body) >= WINDOW:
                            names[i] = UNKNOWN
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    found = F.pandas_udf(label, "lang_pred string, score double")(F.col(text))
    return (docs.drop("lang_pred", "score").withColumn("__label", found)
            .withColumns({"lang_pred": F.col("__label.lang_pred"), "score": F.col("__label.score")}).drop("__label"))
