"""The language of a text, by character language models with Kneser-Ney smoothing.

Each language has an interpolated model of the next character after the three
before it.  Characters are letters in lower case, folded into 64 symbols of
which one stands for all that lies between words; so a language has at most
64^4 runs of four symbols and its model stays small, however large the corpus.
The runs of all texts with a known language are counted.

The models of all languages share sorted arrays: one search finds a run, and a
row beside it holds its cost in every language.  Runs that no text had are
priced by the next shorter model, from a full table.

A text gets the language with the lowest cost a character.  How high that cost
may be is learned for each language on texts that the model has not seen: a
text above it is ``foreign``, most likely of a language that nobody taught.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import small_batches, stored, texts_of

BITS = 6
SYMBOLS = 1 << BITS
ORDER = 4
# Characters handled at once, also of a long text.
SLICE = 1 << 20
# Nats a character by which one language must beat another to be e times as likely.
SHARPNESS = 0.05
# Share of unseen texts of its own language that a language may call foreign.
FOREIGN = 0.001
# Letters beyond which a text's cost no longer gets steadier.
STEADY = 400
UNKNOWN = "und"


@cache
def symbols() -> np.ndarray:
    """The symbol of each code point: 1 to 26 for a to z, up to 63 for other letters, 0 for the rest."""
    table = np.zeros(0x33480, np.uint8)  # no letters lie beyond
    for code in range(len(table) - 1):
        if chr(code).isalpha():
            lower = ord(chr(code).lower()[0])
            table[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower % (SYMBOLS - 27)
    return table


def runs(text: str) -> Iterator[np.ndarray]:
    """The four-symbol runs of a text as numbers, in slices; none without letters.

    There is one gap between words, whatever lies there, and none before the first.
    """
    last, before = np.zeros(1, np.int32), np.zeros(ORDER - 1, np.int32)
    for start in range(0, len(text), SLICE):
        codes = np.frombuffer(text[start : start + SLICE].encode("utf-32-le", "surrogatepass"), np.uint32)
        found = np.concatenate([last, symbols().take(codes, mode="clip")], dtype=np.int32)
        last = found[-1:]
        found = np.concatenate([before, found[1:][(found[1:] > 0) | (found[:-1] > 0)]])
        before = found[-(ORDER - 1) :]
        if len(found) >= ORDER:
            yield found[:-3] << 3 * BITS | found[1:-2] << 2 * BITS | found[2:-1] << BITS | found[3:]


@dataclass
class LanguageModel:
    """Costs (negative logarithms) in each language: ``cost4`` of the runs
    ``keys``, ``cost3`` of all runs of three, ``back`` to price unseen runs.
    ``usual`` is what texts of a language cost, ``limit`` how far above that its
    texts may lie; short texts vary more, so their distance counts less."""

    languages: list[str]
    keys: np.ndarray
    cost4: np.ndarray
    cost3: np.ndarray
    back: np.ndarray
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None

    def costs(self, text: str) -> tuple[np.ndarray, int]:
        """The cost a character in each language, and the number of characters; 0 without letters."""
        total, length = np.zeros(len(self.languages)), 0
        for found in runs(text):
            at = np.searchsorted(self.keys, found)
            at[at == len(self.keys)] = 0
            known = self.keys[at] == found
            rare = found[~known]
            total += self.cost4[at[known]].sum(axis=0, dtype=float) + self.cost3[rare & SYMBOLS**3 - 1].sum(axis=0, dtype=float) + self.back[rare >> BITS].sum(axis=0, dtype=float)
            length += len(found)
        return total / max(length, 1), length

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, score and whether the text is foreign to all languages."""
        costs, length = self.costs(text) if self.languages else (np.zeros(0), 0)
        if not length:
            return UNKNOWN, 0.0, False
        best = int(costs.argmin())
        score = 1 / np.exp((costs[best] - costs) / SHARPNESS).sum()
        foreign = (costs[best] - self.usual[best]) * min(length, STEADY) ** 0.5 > self.limit[best]
        return self.languages[best], float(score), bool(foreign)

    def identify(self, text: Column) -> Column:
        """A struct of ``language``, ``score`` (0 to 1) and ``foreign`` for each text.

        The language is ``und``, with score 0, for null and for texts without a letter.
        """
        model, kind = self, pa.struct([("language", pa.string()), ("score", pa.float64()), ("foreign", pa.bool_())])

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = [model.predict(t) for t in texts_of(texts)]
                yield pa.array([dict(zip(("language", "score", "foreign"), f)) for f in found], kind)

        return F.arrow_udf(run, "struct<language: string, score: double, foreign: boolean>")(text)


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the runs of texts (language, half, text) of a partition."""
    counts: dict[tuple[str, int], list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

    def add(of: tuple[str, int], found: list[np.ndarray]) -> None:
        parts = counts.setdefault(of, [])
        parts.append(np.unique(np.concatenate(found), return_counts=True))
        if len(parts) > 8:
            counts[of] = [merged(parts)]

    for batch in batches:
        waiting: dict[tuple[str, int], list[np.ndarray]] = {}
        for language, half, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts_of(batch.column(2))):
            found = waiting.setdefault((language, half), [])
            for part in runs(text):
                found.append(part)
                if sum(map(len, found)) > SLICE:
                    add((language, half), found)
                    found.clear()
        for of, found in waiting.items():
            if found:
                add(of, found)
    for (language, half), parts in counts.items():
        keys, numbers = merged(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(keys), pa.string()), pa.array(np.full(len(keys), half), pa.int32()), pa.array(keys, pa.int32()), pa.array(numbers, pa.int64())],
            ["language", "half", "run", "number"],
        )


def smoothed(keys: np.ndarray, numbers: np.ndarray, languages: list[str], of: np.ndarray) -> LanguageModel:
    """The models from the numbers of runs, given by key and by index of language."""
    shared = np.unique(keys)
    size = len(languages)
    cost4 = np.zeros((len(shared), size), np.float32)
    cost3, back = np.zeros((SYMBOLS**3, size), np.float32), np.zeros((SYMBOLS**3, size), np.float32)
    for i in range(size):
        runs4, count4 = keys[of == i], numbers[of == i].astype(float)
        lower = np.full(SYMBOLS, 1 / SYMBOLS)
        for order in range(1, ORDER):
            # A shorter run counts once for each symbol that comes before it.
            longer = np.unique(runs4 & SYMBOLS ** (order + 1) - 1)
            counts = np.bincount(longer & SYMBOLS**order - 1, minlength=SYMBOLS**order).astype(float)
            cut = discount(counts)
            table = counts.reshape(-1, SYMBOLS)
            total = table.sum(axis=1, keepdims=True)
            left = np.where(total > 0, cut * (table > 0).sum(axis=1, keepdims=True) / np.maximum(total, 1), 1)
            lower = (np.maximum(table - cut, 0) / np.maximum(total, 1) + left * np.resize(lower, table.shape)).ravel()
        cost3[:, i] = -np.log(lower)
        cut = discount(count4)
        total = np.bincount(runs4 >> BITS, count4, SYMBOLS**3)
        kinds = np.bincount(runs4 >> BITS, minlength=SYMBOLS**3)
        left = np.where(total > 0, cut * kinds / np.maximum(total, 1), 1)
        back[:, i] = -np.log(left)
        own = np.zeros(len(shared))
        own[np.searchsorted(shared, runs4)] = np.maximum(count4 - cut, 0)
        before = shared >> BITS
        cost4[:, i] = -np.log(own / np.maximum(total[before], 1) + left[before] * lower[shared & SYMBOLS**3 - 1])
    return LanguageModel(languages, shared, cost4, cost3, back)


def discount(counts: np.ndarray) -> float:
    """What to take from each count for the unseen, from how many runs came once and twice."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(once / (once + 2 * twice)) if once and twice else 0.5


def fit(docs: DataFrame, language: str = "lang", text: str = "text") -> LanguageModel:
    """Learn from every text whose language is given.

    Null texts and languages teach nothing.  Texts are dealt to two halves by
    their hash; each half is priced by a model of the other to learn what texts
    of a language usually cost, and the final model has both.  Without any
    texts, all texts are ``und``.
    """
    small_batches(docs.sparkSession)
    half = F.pmod(F.xxhash64(text), F.lit(2)).cast("int")
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(F.col(language).cast("string").alias("language"), half.alias("half"), F.col(text).alias("text"))
    counts = known.mapInArrow(count_runs, "language string, half int, run int, number long")
    # At most SYMBOLS^4 rows for each language.
    numbers = (F.sum(F.when(F.col("half") == h, F.col("number")).otherwise(0)).alias(f"half{h}") for h in (0, 1))
    table = counts.groupBy("language", "run").agg(*numbers).toArrow()
    if not table.num_rows:
        return LanguageModel([], np.zeros(0, np.int32), *(np.zeros((0, 0)),) * 3)
    names = table["language"].combine_chunks().dictionary_encode()
    languages, of = names.dictionary.to_pylist(), names.indices.to_numpy()
    keys, halves = table["run"].to_numpy(), [table[f"half{h}"].to_numpy() for h in (0, 1)]
    unseen = [smoothed(keys[n > 0], n[n > 0], languages, of[n > 0]) for n in reversed(halves)]

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each text costs in its own language, by the model of the other half."""
        for batch in batches:
            found = []
            for name, h, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts_of(batch.column(2))):
                costs, length = unseen[h].costs(text)
                if length:
                    found.append((name, costs[languages.index(name)], length))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, f)) for f in found], schema)

    schema = pa.schema([("language", pa.string()), ("cost", pa.float64()), ("length", pa.int64())])
    priced = stored(known.mapInArrow(price, "language string, cost double, length long"), "priced")
    # A row for each language.
    usual = priced.groupBy("language").agg((F.sum(F.col("cost") * F.col("length")) / F.sum("length")).alias("usual"))
    above = (F.col("cost") - F.col("usual")) * F.sqrt(F.least("length", F.lit(STEADY)))
    limits = priced.join(F.broadcast(usual), "language").groupBy("language").agg(F.first("usual").alias("usual"), F.percentile_approx(above, 1 - FOREIGN, 10_000).alias("limit"))
    found = {r.language: r for r in limits.collect()}
    model = smoothed(keys, sum(halves), languages, of)
    model.usual, model.limit = (np.array([found[name][c] for name in languages]) for c in ("usual", "limit"))
    return model
