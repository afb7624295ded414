"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. The field scores a line by its own features and those of the
lines before and after it, and neighbouring labels by how well they go together. Forward and
backward passes give each line's probability of being good; a document's quality is the mean of
these, weighted by line length, put on the scale of the labels by a logistic fit.

Training needs labels of documents only. Lines start with their document's label; after a first
fit, lines of bad documents that look good are relabelled and the field is fitted again. It uses
at most ``TRAINING_DOCUMENTS`` labelled documents of at most ``TRAINING_LINES`` lines each; scoring
reads every document whole.

Defined cases: NULL text counts as empty, which is one line of no length; documents without a
label, or with a NULL one, are scored but never learnt from; with labels of one kind only, or none,
every document scores 0.5 and is kept; repeated rows score alike; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAINING_DOCUMENTS = 3000
TRAINING_LINES = 300
STEPS = 150

# Kinds of bytes: lower-case and non-ASCII letters, capitals, digits, spaces, sentence marks, symbols.
_KINDS = np.full(256, 5, dtype=np.uint8)
_KINDS[128:] = 0
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b".,;:?'\"()-")):
    _KINDS[list(_chars)] = _kind


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line of ``text`` with those of its neighbours, and the lines' lengths."""
    lines = (text or "").split("\n")
    raw = np.frombuffer((text or "").encode("utf-8", "replace") + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    kinds = _KINDS[raw]
    kinds[ends] = 255
    length = (ends - starts).astype(float)
    per = np.maximum(length, 1)
    own = [np.log1p(length), length == 0]
    own += [np.add.reduceat(kinds == kind, starts, dtype=np.int64) / per for kind in range(1, 6)]
    again, words = [], []
    for line in lines:
        tokens = line.split()
        again.append(sum(map(eq, tokens, tokens[1:])) / (len(tokens) or 1))
        words.append(len(tokens))
    own += [np.array(again), np.log1p(length / np.maximum(words, 1))]
    own = np.stack(own, axis=1).astype(float)
    edge = np.zeros((1, own.shape[1]))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]), length


@dataclass
class Chains:
    """Lines of many documents end to end, longest document first."""

    features: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, documents: list[tuple[np.ndarray, np.ndarray]]) -> Chains:
        sizes = np.array([len(lengths) for _, lengths in documents])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        return cls(
            np.vstack([documents[n][0] for n in order]),
            np.concatenate([documents[n][1] for n in order]),
            np.concatenate([[0], np.cumsum(sizes)[:-1]]),
            sizes,
            order,
        )


@dataclass
class LineField:
    """Fitted field: feature scaling, weights (bias last), and bonuses for staying bad or good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def passes(self, chains: Chains) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of good: from the line alone, from all up to it, and from all after it."""
        own = (chains.features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        forward, backward = own.copy(), np.zeros_like(own)
        bad, good = self.stay
        longest = chains.sizes[0]
        live = np.searchsorted(-chains.sizes, -np.arange(1, longest + 1), side="right")
        for step in range(1, longest):
            at = chains.starts[: live[step]] + step
            before = forward[at - 1]
            forward[at] += np.logaddexp(good + before, 0) - np.logaddexp(before, bad)
        for step in range(longest - 1, 0, -1):
            at = chains.starts[: live[step]] + step
            after = own[at] + backward[at]
            backward[at - 1] = np.logaddexp(good + after, 0) - np.logaddexp(after, bad)
        return own, forward, backward

    def quality(self, chains: Chains) -> np.ndarray:
        """Length-weighted mean probability of good lines per document, in the order given."""
        _, forward, backward = self.passes(chains)
        weight = np.maximum(chains.lengths, 1)
        good = np.add.reduceat(_sigmoid(forward + backward) * weight, chains.starts) / np.add.reduceat(weight, chains.starts)
        out = np.empty_like(good)
        out[chains.order] = good
        return out

    def score(self, chains: Chains) -> np.ndarray:
        return _sigmoid(self.slope * self.quality(chains) + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam with the gradient of the quantity to lower."""
    x, first, second = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for n in range(1, steps + 1):
        g = gradient(x)
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        x = x - rate * first / (1 - 0.9**n) / (np.sqrt(second / (1 - 0.99**n)) + 1e-9)
    return x


def fit_field(documents: list[tuple[np.ndarray, np.ndarray]], good: list[bool], steps: int = STEPS) -> LineField:
    """Fit the field to documents (see ``line_features``) of which ``good`` tells the quality."""
    chains = Chains.of(documents)
    label = np.array(good, dtype=float)[chains.order]
    lines = np.repeat(label, chains.sizes)
    mean, scale = chains.features.mean(axis=0), chains.features.std(axis=0) + 1e-3
    inputs = np.hstack([(chains.features - mean) / scale, np.ones((len(lines), 1))])
    later = np.ones(len(lines), dtype=bool)
    later[chains.starts] = False
    later = np.flatnonzero(later)
    field = LineField(mean, scale, np.zeros(inputs.shape[1]), np.zeros(2))

    def gradient(x: np.ndarray) -> np.ndarray:
        field.weights, field.stay = x[:-2], x[-2:]
        own, forward, backward = field.passes(chains)
        push = inputs.T @ (_sigmoid(forward + backward) - lines)
        # Expected against observed pairs of neighbours that are both bad, or both good.
        before, after = forward[later - 1], own[later] + backward[later]
        both = field.stay[1] + before + after
        total = np.logaddexp(np.logaddexp(field.stay[0], both), np.logaddexp(before, after))
        a, b = lines[later - 1], lines[later]
        pairs = [(np.exp(field.stay[0] - total) - (1 - a) * (1 - b)).sum(), (np.exp(both - total) - a * b).sum()]
        return np.concatenate([push, pairs]) / len(lines) + 1e-3 * x

    x = _ascend(gradient, np.zeros(inputs.shape[1] + 2), steps, 0.1)
    field.weights, field.stay = x[:-2], x[-2:]
    _, forward, backward = field.passes(chains)
    lines = np.where((lines == 0) & (forward + backward > 0), 1.0, lines)
    x = _ascend(gradient, x, steps // 2, 0.05)
    field.weights, field.stay = x[:-2], x[-2:]
    quality, truth = field.quality(chains), np.array(good, dtype=float)
    balance = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))

    def logistic(x: np.ndarray) -> np.ndarray:
        miss = balance * (_sigmoid(x[0] * quality + x[1]) - truth)
        return np.array([(miss * quality).mean(), miss.mean()]) + 1e-4 * x

    field.slope, field.offset = _ascend(logistic, np.array([4.0, -2.0]), 500, 0.1)
    return field


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, lines: int = TRAINING_LINES) -> LineField | None:
    """Learn from ``labels`` (``doc_id``, ``quality``); None if they lack good or bad documents."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    )
    # At most ``documents`` ids, whatever the size of the table.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.where(F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) < lines).select("doc_id", "text", "quality")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [line_features(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "good": batch["quality"] == 1, "features": [x.astype("f4").tobytes() for x, _ in found], "lengths": [n.astype("f4").tobytes() for _, n in found]}
            )

    sample = rows.mapInPandas(features, "doc_id long, good boolean, features binary, lengths binary").toPandas().sort_values(["doc_id", "features"])
    if sample["good"].nunique() < 2:
        return None
    lengths = [np.frombuffer(n, "f4").astype(float) for n in sample["lengths"]]
    inputs = [np.frombuffer(x, "f4").reshape(len(n), -1).astype(float) for x, n in zip(sample["features"], lengths, strict=True)]
    return fit_field(list(zip(inputs, lengths, strict=True)), sample["good"].tolist())


def quality_score(text: Column, field: LineField | None) -> Column:
    """The score (0 to 1) of whole texts; higher is better."""

    @F.pandas_udf(T.DoubleType())
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if field is None or not len(texts):
                yield pd.Series(np.full(len(texts), 0.5))
                continue
            out = [field.score(Chains.of([line_features(t) for t in texts.iloc[at : at + 256]])) for at in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate(out))

    return scores(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a score of at least 0.5, all columns kept as they are."""
    return docs.where(quality_score(docs["text"], train(docs, labels)) >= 0.5)
