"""Graded toxicity of texts from a cumulative-link ordinal regression.

A text's severity is one of the grades 0 (clean) to 3 (severe).  One weight per
feature is shared by all grades; ordered thresholds turn the weighted sum into
the chance that the severity reaches each grade, and the chances add up to the
expected severity.  Features are sparse: how often a text has the words and
word beginnings that mark toxic texts, per thousand words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import labelled_sample, small_batches, stored, texts_of

GRADES = 3
WORD = re.compile(r"[^\W\d_]+")
# Lengths of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5)
REMEMBERED = 500_000


def features(chunk: str) -> list[str]:
    """Features of a string without white space: its words, and their beginnings marked by a dash."""
    words = WORD.findall(chunk.lower())
    return [f for w in words for f in (w, *(w[:n] + "-" for n in BEGINNINGS if len(w) >= n))]


class Marks(dict):
    """The indices of the known features in each string, remembered."""

    def __init__(self, index: dict[str, int]):
        self.index = index

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        self[chunk] = found = tuple(i for f in features(chunk) if (i := self.index.get(f)) is not None)
        return found

    def of(self, text: str) -> dict[int, float]:
        """Feature values of a text: log(1 + times per thousand words)."""
        chunks = text.split()
        counts = Counter(i for found in filter(None, map(self.__getitem__, chunks)) for i in found)
        return {i: float(np.log1p(1000 * n / len(chunks))) for i, n in counts.items()}


@dataclass
class SeverityModel:
    names: list[str]
    weights: np.ndarray
    thresholds: np.ndarray
    # The chance from which a text counts as toxic: twice what 999 of 1000 clean
    # documents of the sample stay below, but a half at most.
    cutoff: float = 0.5

    def chances(self, values: dict[int, float]) -> np.ndarray:
        """The chances that a text's severity reaches grade 1, 2, ..."""
        total = sum(self.weights[i] * x for i, x in values.items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - total, -50, 50)))

    def score(self, text: Column) -> Column:
        """A struct: severity (expected grade, 0 to 3), toxic_chance (of grade 1
        or more) and toxic (whether that reaches the cutoff).

        Reads whole texts; null, empty and wordless texts have no features.
        """
        model = self

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            marks = Marks({name: i for i, name in enumerate(model.names)})
            for texts in batches:
                chances = np.array([model.chances(marks.of(t)) for t in texts_of(texts)]).reshape(-1, GRADES)
                first = chances[:, 0]
                yield pa.StructArray.from_arrays([pa.array(chances.sum(axis=1)), pa.array(first), pa.array(first >= model.cutoff)], ["severity", "toxic_chance", "toxic"])

        return F.arrow_udf(run, "severity double, toxic_chance double, toxic boolean")(text)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 20_000, most_features: int = 400, least: int = 5) -> SeverityModel:
    """Fit the model on at most ``rows`` documents whose ``toxic`` label is known.

    Features are what at least ``least`` toxic documents have and clean ones
    hardly ever.  Labels only tell toxic from clean; the grades of toxic
    documents are the thirds of how much of their text such features make up.
    Without toxic documents in the sample, every text counts as clean.
    """
    small_batches(docs.sparkSession)
    sample = stored(labelled_sample(docs, labels, "toxic", rows).select("text", "label"), "sample")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents have each feature."""
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in texts_of(batch.column("text")):
                counts.update({f for chunk in set(text.split()) for f in features(chunk)})
        names = list(counts)
        for at in range(0, len(names), 50_000):
            part = names[at : at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([counts[n] for n in part], pa.int64())], ["name", "n"])

    toxic = sample.where("label > 0").mapInArrow(spread, "name string, n long").groupBy("name").agg(F.sum("n").alias("n"))
    common = {r.name: r.n for r in toxic.where(F.col("n") >= least).orderBy(F.desc("n"), "name").limit(50 * most_features).collect()}
    index = {name: i for i, name in enumerate(common)}

    def clean_spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, marks = np.zeros(len(index), np.int64), Marks(index)
        for batch in batches:
            for text in texts_of(batch.column("text")):
                counts[list({i for chunk in set(text.split()) for i in marks[chunk]})] += 1
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])

    clean = dict(sample.where("label = 0").mapInArrow(clean_spread, "at long, n long").groupBy("at").agg(F.sum("n")).collect())
    odds = {name: n / (clean.get(index[name], 0) + 0.5) for name, n in common.items()}
    names = sorted((n for n in common if odds[n] >= 3), key=lambda n: (-common[n] * np.log(odds[n]), n))[:most_features]
    if not names:
        return SeverityModel([], np.zeros(0), np.full(GRADES, 50.0))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Marks({name: i for i, name in enumerate(names)})
        for batch in batches:
            found = [marks.of(t) for t in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([list(f) for f in found], pa.list_(pa.int32())), pa.array([list(f.values()) for f in found], pa.list_(pa.float64()))], ["label", "at", "value"])

    # The sample's few values, bounded by rows x most_features.
    table = sample.mapInArrow(values, "label int, at array<int>, value array<double>").toArrow()
    x = np.zeros((table.num_rows, len(names)))
    for i, (at, value) in enumerate(zip(table["at"].to_pylist(), table["value"].to_pylist())):
        x[i, at] = value
    toxic = table["label"].to_numpy() > 0
    model = SeverityModel(names, *fit_ordinal(x, grades(x, toxic)))
    if not toxic.all():
        first = 1 / (1 + np.exp(np.clip(model.thresholds[0] - x[~toxic] @ model.weights, -50, 50)))
        model.cutoff = min(0.5, 2 * float(np.quantile(first, 0.999)))
    return model


def grades(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """0 for clean rows; toxic ones from 1 by the thirds of their features' total."""
    total = np.expm1(x).sum(axis=1)
    cuts = np.quantile(total[toxic], np.arange(1, GRADES) / GRADES)
    return np.where(toxic, 1 + np.searchsorted(cuts, total), 0)


def fit_ordinal(x: np.ndarray, grade: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that make the grades likeliest (Adam on the whole sample)."""
    # Clean rows without features are all alike: one row stands for them.
    plain = (grade == 0) & ~x.any(axis=1)
    x, grade = np.vstack([x[~plain], np.zeros((1, x.shape[1]))]), np.append(grade[~plain], 0)
    share = np.append(np.ones(len(x) - 1), plain.sum()) / len(plain)
    # Parameters: weights, the first threshold, logs of the steps to the next ones.
    p = np.zeros(x.shape[1] + GRADES)
    p[-GRADES] = 2
    speed, size = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        w, gaps = p[: -GRADES], np.exp(p[len(p) - GRADES + 1 :])
        cuts = p[-GRADES] + np.concatenate([[0], np.cumsum(gaps)])
        above = 1 / (1 + np.exp(np.clip(cuts - (x @ w)[:, None], -50, 50)))
        # The chance of a grade is the difference of two neighbouring chances.
        padded = np.column_stack([np.ones(len(x)), above, np.zeros(len(x))])
        rows = np.arange(len(x))
        upper, lower = padded[rows, grade], padded[rows, grade + 1]
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.zeros_like(above)
        has = grade > 0
        slope[rows[has], grade[has] - 1] += (upper * (1 - upper) / chance)[has]
        has = grade < GRADES
        slope[rows[has], grade[has]] -= (lower * (1 - lower) / chance)[has]
        slope *= share[:, None]
        by_cut = slope.sum(axis=0)
        ahead = np.cumsum(by_cut[::-1])[::-1]
        g = np.concatenate([-(slope.sum(axis=1) @ x) + penalty * w, [ahead[0]], ahead[1:] * gaps])
        speed, size = 0.9 * speed + 0.1 * g, 0.999 * size + 0.001 * g * g
        p -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return p[:-GRADES], p[-GRADES] + np.concatenate([[0], np.cumsum(np.exp(p[len(p) - GRADES + 1 :]))])
