"""The language of texts, from the family of languages down to the language.

A text is its share of short runs of letters: one to three bytes, in lower case, hashed to a fixed number
of features. Languages whose texts are alike on average are merged into families, about as many as the
square root of their number. A text is first given to a family and then to a language within it. Both
choices are votes of linear support vector machines, one for every two families, or every two languages of
a family. So close relatives are told apart by what differs between them, not by what sets them off from all.

Training uses about ``TRAINING_TEXTS`` different texts, equally many of each language; prediction reads
every text whole.

Defined cases: a NULL text, or one without a letter, is ``und``; texts with a NULL language are predicted
but never learnt from; repeated rows are predicted alike and learnt once; a single known language is always
the answer; without any, all texts are ``und``; an empty table gives an empty result; other columns are
never read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm.words import portions
from loomkit.session import stage_table

TRAINING_TEXTS = 4000
FEATURES = 4096
COST = 10.0
ROUNDS = 20
UNKNOWN = "und"
# Small letters as they are, capitals as small letters, parts of other letters kept; all else is a space.
_LETTERS = np.zeros(256, dtype=np.uint32)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def letter_runs(texts: Sequence[str]) -> np.ndarray:
    """One row of unit length per text: square roots of how often it has each feature."""
    parts = [text.encode("utf-8", "replace") for text in texts]
    raw = _LETTERS[np.frombuffer(b"  ".join([b"", *parts, b""]), dtype=np.uint8)]
    text = np.repeat(np.arange(len(parts)), [len(part) + 2 for part in parts]) * FEATURES
    counts = np.zeros(len(parts) * FEATURES)
    code = np.zeros(len(text), dtype=np.uint32)
    for size in range(3):
        code = code * np.uint32(257) + raw[size : size + len(text)] + np.uint32(1)
        feature = (code * np.uint32(2654435761)) >> np.uint32(20)
        # Runs begin with a letter or the space before a word.
        counts += np.bincount(text + feature, raw[size : size + len(text)] > 0, minlength=len(counts))
    rows = np.sqrt(counts.reshape(-1, FEATURES))
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)


def fit_machine(rows: np.ndarray, first: np.ndarray, cost: float = COST, rounds: int = ROUNDS) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine that is positive for the ``first`` rows.

    Coordinate ascent on the dual: every step sets one row's multiplier to its best value.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    side = np.where(first, 1.0, -1.0)
    norms = (rows * rows).sum(axis=1)
    held, weights, rng = np.zeros(len(rows)), np.zeros(rows.shape[1]), np.random.default_rng(1)
    for _ in range(rounds):
        for n in rng.permutation(len(rows)):
            better = min(max(held[n] + (1 - side[n] * (weights @ rows[n])) / norms[n], 0.0), cost)
            weights += (better - held[n]) * side[n] * rows[n]
            held[n] = better
    return weights


@dataclass
class Duels:
    """A choice among ``count`` classes by one machine for every two of them."""

    count: int
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, label: np.ndarray, count: int) -> Duels:
        machines = [fit_machine(rows[own], label[own] == a) for a, b in combinations(range(count), 2) for own in [(label == a) | (label == b)]]
        return cls(count, np.array(machines).reshape(-1, rows.shape[1] + 1))

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the class with the most votes, the clearer one in a tie, and its mean chance in its duels."""
        if self.count == 1:
            return np.zeros(len(rows), np.int64), np.ones(len(rows))
        chance = 1 / (1 + np.exp(-4 * (rows @ self.weights[:, :-1].T + self.weights[:, -1])))
        votes, sums = np.zeros((len(rows), self.count)), np.zeros((len(rows), self.count))
        for n, (a, b) in enumerate(combinations(range(self.count), 2)):
            votes[:, a] += chance[:, n] >= 0.5
            votes[:, b] += chance[:, n] < 0.5
            sums[:, a] += chance[:, n]
            sums[:, b] += 1 - chance[:, n]
        mean = sums / (self.count - 1)
        best = np.argmax(votes + mean / 2, axis=1)
        return best, mean[np.arange(len(rows)), best]


def group_families(rows: np.ndarray, label: np.ndarray, count: int) -> list[list[int]]:
    """Merge the most similar groups of ``count`` languages until about the square root of them are left."""
    centres = np.stack([rows[label == n].mean(axis=0) for n in range(count)])
    alike = centres @ centres.T / np.sqrt(np.outer((centres**2).sum(axis=1), (centres**2).sum(axis=1)))
    families = [[n] for n in range(count)]
    while len(families) > np.ceil(np.sqrt(count)):
        a, b = max(combinations(range(len(families)), 2), key=lambda pair: alike[np.ix_(families[pair[0]], families[pair[1]])].mean())
        families[a] += families.pop(b)
    return [sorted(family) for family in families]


@dataclass
class LanguageTree:
    """Fitted languages, their families, the choice of a family, and that within each."""

    languages: list[str]
    families: list[list[int]]
    family: Duels
    within: list[Duels]

    @classmethod
    def fit(cls, rows: np.ndarray, languages: Sequence[str]) -> LanguageTree:
        names, label = np.unique(np.array(languages, dtype=object), return_inverse=True)
        families = group_families(rows, label, len(names))
        of = np.array([next(n for n, family in enumerate(families) if language in family) for language in range(len(names))])
        own = [np.isin(label, family) for family in families]
        within = [Duels.fit(rows[held], np.searchsorted(family, label[held]), len(family)) for family, held in zip(families, own, strict=True)]
        return cls(names.tolist(), families, Duels.fit(rows, of[label], len(families)), within)

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = letter_runs(texts)
        family, score = self.family.choose(rows)
        language = np.empty(len(rows), dtype=object)
        for n in np.unique(family):
            own = np.flatnonzero(family == n)
            chosen, chance = self.within[n].choose(rows[own])
            language[own] = [self.languages[self.families[n][c]] for c in chosen]
            score[own] *= chance
        return language, score


def train(docs: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageTree | None:
    """Learn from the ``lang`` and ``text`` of ``docs``; None if no text with a letter has a language."""
    known = docs.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text")
    counts = stage_table(known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")), "language-texts")
    share = texts / max(counts.count(), 1) / F.col("n")
    # Copies of a text share their hash, so they are picked together and then count once.
    picked = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) < share * (1 << 30)
    sample = known.join(counts, "lang").where(picked).select("lang", "text").distinct().toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "text"])
    rows = [letter_runs(sample["text"].iloc[part].tolist()) for part in portions(sample["text"].tolist())]
    return LanguageTree.fit(np.vstack(rows), sample["lang"].tolist())


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predicted_language(text: Column, tree: LanguageTree | None) -> Column:
    """``lang`` and ``score`` (0 to 1) of whole texts."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, score = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            own = np.flatnonzero(batch.notna())
            texts = batch.iloc[own].tolist()
            for part in portions(texts) if tree else ():
                lang[own[part]], score[own[part]] = tree.predict(texts[part])
            yield pd.DataFrame({"lang": lang, "score": score})

    return predict(F.when(has_letter(text), text))
