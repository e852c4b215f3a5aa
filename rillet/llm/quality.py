"""Text quality from an additive model of lookup tables.

The model is a generalised additive model with pairwise interactions: every
feature, and a few pairs of features, has a table of contributions by bin, and
a text's score is their sum through the logistic function.  The tables are
learnt by boosting shallow trees on one feature or pair after the other, round
by round.  Features describe the form of a text (signs, capitals, repetition,
word and line lengths), so they work in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import labelled_sample, small_batches, texts_of

FEATURES = ["words", "word_length", "capitals", "digits", "stops", "signs", "vowels", "distinct", "stutter", "line_words", "common_sign", "other_bytes"]
BINS = 32
PAIR_BINS = 8


def _marks(characters: str) -> np.ndarray:
    found = np.zeros(256)
    found[np.frombuffer(characters.encode(), np.uint8)] = 1
    return found


LETTERS = "abcdefghijklmnopqrstuvwxyz"
SPACES = " \t\n\v\f\r"
STOPS = ".,;:'\"?()-"
SIGNS = "!#$%&*+/<=>@[]\\^_`{|}~"
KINDS = np.column_stack([_marks(x) for x in (LETTERS.upper(), "0123456789", STOPS, SIGNS, "aeiouyAEIOUY", LETTERS + LETTERS.upper(), SPACES, "\n")])


def features(text: str) -> list[float]:
    """The form of a text in numbers, the same for any of its rows; zeros for an empty text."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    count = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    capitals, digits, stops, signs, vowels, letters, spaces, lines = count @ KINDS
    ink = max(count.sum() - spaces, 1)
    return [
        np.log(len(words)),
        ink / len(words),
        capitals / max(letters, 1),
        digits / ink,
        stops / ink,
        signs / ink,
        vowels / max(letters, 1),
        np.log(len(set(words))) / np.log(len(words) + 1),
        sum(map(eq, words, words[1:])) / len(words),
        np.log1p(len(words) / (lines + 1)),
        (count * KINDS[:, 3]).max() / ink,
        count[128:].sum() / ink,
    ]


@dataclass
class QualityModel:
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=lambda: [np.zeros(0)] * len(FEATURES))
    tables: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), BINS)))
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: np.ndarray = field(default_factory=lambda: np.zeros((0, PAIR_BINS, PAIR_BINS)))

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Scores of rows of features: one table look-up for each feature and pair, added up."""
        bins = self.bins(x)
        total = self.base + self.tables[np.arange(len(FEATURES)), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))

    def score(self, text: Column) -> Column:
        """The chance, 0 to 1, that a text is of good quality; null counts as an empty text."""
        model = self

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                x = np.array([features(t) for t in texts_of(texts)]).reshape(-1, len(FEATURES))
                yield pa.array(model.predict(x))

        return F.arrow_udf(run, "double")(text)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> QualityModel:
    """Fit on at most ``rows`` documents whose ``quality`` label (1 good, 0 bad) is known.

    Without labelled documents every text scores a half.
    """
    small_batches(docs.sparkSession)
    sample = labelled_sample(docs, labels, "quality", rows)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([features(t) for t in texts_of(texts)], pa.list_(pa.float64()))

    table = sample.select("key", "label", F.arrow_udf(run, "array<double>")("text").alias("x")).toArrow()
    if not table.num_rows:
        return QualityModel()
    order = np.argsort(table["key"].to_numpy(), kind="stable")
    return boost(np.array(table["x"].to_pylist())[order], table["label"].to_numpy()[order] > 0)


def boost(x: np.ndarray, good: np.ndarray, rounds: int = 300, pair_rounds: int = 100, most_pairs: int = 6, rate: float = 0.1) -> QualityModel:
    """Learn the tables: each round gives every feature in turn a tree of up to
    four leaves on what the others leave unexplained, then the pairs that
    explain most of the rest are boosted the same way."""
    good = good.astype(float)
    share = np.clip(good.mean(), 0.001, 0.999)
    model = QualityModel(float(np.log(share / (1 - share))))
    model.edges = [np.unique(np.quantile(x[:, f], np.arange(1, BINS) / BINS)) for f in range(len(FEATURES))]
    bins = model.bins(x)
    total = np.full(len(x), model.base)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, good - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(rounds):
        for f in range(len(FEATURES)):
            step = rate * tree(*sums(bins[:, f], BINS))
            model.tables[f] += step
            total += step[bins[:, f]]

    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i in range(len(FEATURES)) for j in range(i)}
    gain = {}
    for pair, at in cells.items():
        g, h = sums(at, PAIR_BINS**2)
        gain[pair] = (g * g / (h + 1)).sum()
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:most_pairs]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(pair_rounds):
        for k, pair in enumerate(model.pairs):
            g, h = (s.reshape(PAIR_BINS, PAIR_BINS) for s in sums(cells[pair], PAIR_BINS**2))
            step = rate * quarters(g, h)
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


def tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over the bins of one feature: the value of each bin's leaf."""
    whole = np.full(len(g), g.sum() / (h.sum() + 1))
    if not depth or len(g) < 2:
        return whole
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1)
    cut = int(gain.argmax()) + 1
    return np.concatenate([tree(g[:cut], h[:cut], depth - 1), tree(g[cut:], h[cut:], depth - 1)])


def quarters(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree over the cells of two features: the best cut of each, and four leaves."""
    best, found = -1.0, np.zeros_like(g)
    sum_g, sum_h = (np.pad(s.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for s in (g, h))
    n = len(g)
    for i in range(1, n):
        for j in range(1, n):
            parts = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, n)) for c, d in ((0, j), (j, n))]
            values = []
            for r, c in parts:
                of = [s[r.stop, c.stop] - s[r.start, c.stop] - s[r.stop, c.start] + s[r.start, c.start] for s in (sum_g, sum_h)]
                values.append((of[0], of[1] + 1))
            gain = sum(a * a / b for a, b in values)
            if gain > best:
                best = gain
                for (r, c), (a, b) in zip(parts, values):
                    found[r, c] = a / b
    return found
