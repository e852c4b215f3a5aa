"""Credentials and random-looking strings in texts.

Three patterns find credentials by their form: assignments to names such as
``password`` or ``api_key``, access keys that start with AKIA, and long
hexadecimal strings.  A battery of randomness tests finds more: a string whose
characters fit the smallest alphabet that explains them is tested for uniform
use of the alphabet (chi-squared), for runs above and below its middle, and for
correlation between neighbours.  Each statistic is compared with what ordinary
words of that length would give, and a false-discovery rule over all strings of
the corpus, which gives long strings more of the allowance than short ones,
decides which are flagged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import lists, small_batches, texts_of

KINDS = ("assign", "access", "hex", "random")
NAMES = re.compile("password|passwd|secret|token|api_?key", re.A | re.I)
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
STRING = re.compile(r"[A-Za-z0-9+/_-]{20,}=*")

# Alphabets from small to large; a string's encoding is the first that has all its characters.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER.upper() + "234567", DIGITS + LOWER, DIGITS + LOWER.upper(), LOWER.upper() + LOWER + DIGITS + "+/", LOWER.upper() + LOWER + DIGITS + "-_", LOWER.upper() + LOWER + DIGITS + "+/-_"]
# Per cent of each letter, a to z, in English text.
LETTERS = [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074]
# Share of neighbours of different kinds (small, capital, digit, sign) in names such as getUserName.
JOINED = 0.3
EVIDENCE_BINS = 400


def battery(text: str) -> float:
    """Evidence that a string is random rather than words: -log10 of the chance
    that words of its length look as random.  0 for digits or letters of one
    case alone, where serial numbers and long words can't be told from keys."""
    text = text.rstrip("=")
    if text.isdigit() or (text.isalpha() and (text.islower() or text.isupper() or text[1:].islower())):
        return 0.0
    alphabet = next((a for a in ENCODINGS if not set(text) - set(a)), ENCODINGS[-1])
    size, n = len(alphabet), len(text)
    at = np.array([alphabet.index(c) for c in text])
    counts = np.bincount(at, minlength=size)
    uniform = (counts**2).sum() * size / n - n
    # What words give: letters by their frequency, only those that the alphabet has.
    share = np.array([LETTERS[ord(c.lower()) - 97] * (c.islower() or alphabet.isupper()) if c.isalpha() else 0.3 for c in alphabet])
    share = share / share.sum()
    excess = size * (share**2).sum() - 1
    expected, spread = size - 1 + (n - 1) * excess, math.sqrt(2 * (size - 1) + 4 * n * excess)
    scores = [(expected - uniform) / spread]
    # Kinds of characters change more often in random strings than in names joined from words.
    high = at >= size // 2
    kinds = np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in text])
    changes = int((kinds[1:] != kinds[:-1]).sum())
    scores.append((changes / (n - 1) - JOINED) / math.sqrt(JOINED * (1 - JOINED) / (n - 1)))
    # Random strings must also pass as random: neither too few runs nor neighbours that go together.
    runs = abs(int((high[1:] != high[:-1]).sum()) - (n - 1) / 2) / math.sqrt((n - 1) / 4)
    steps = at - at.mean()
    serial = abs((steps[1:] * steps[:-1]).sum() / max((steps**2).sum(), 1e-9)) * math.sqrt(n)
    if max(runs, serial) > 4:
        return 0.0
    return -math.log10(max(math.erfc(sum(scores) / 2) / 2, 1e-30))


def weighted(evidence: float, length: int) -> int:
    """The evidence's bin after a bonus for length: a string of twice the length
    gets twice the allowance of false discoveries."""
    return min(int(10 * max(evidence + math.log10(length / 40), 0)), EVIDENCE_BINS - 1) if evidence else 0


def least_evidence(docs: DataFrame, text: str = "text", false_share: float = 0.001) -> int:
    """The bin of weighted evidence from which strings of the corpus are flagged.

    The Benjamini-Hochberg rule over all strings of all documents, from counts
    by bin; at most ``false_share`` of the flagged strings are words.
    """
    small_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(EVIDENCE_BINS, np.int64)
        for batch in batches:
            for value in texts_of(batch.column(0)):
                for m in STRING.finditer(value):
                    found[weighted(battery(m[0]), len(m[0]))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(EVIDENCE_BINS)), pa.array(found)], ["bin", "n"])

    counts = np.zeros(EVIDENCE_BINS, np.int64)
    for at, n in docs.select(text).mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n")).collect():
        counts[at] = n
    reached = np.cumsum(counts[::-1])[::-1]
    chance = 10.0 ** (-np.arange(EVIDENCE_BINS) / 10)
    good = (reached > 0) & (chance * counts.sum() <= false_share * reached)
    return int(good.argmax()) if good.any() else EVIDENCE_BINS


def spans(text: str, least: int = EVIDENCE_BINS) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets in a text, in order; kind is a place in KINDS.

    Positions count code points, and end is exclusive.  Random strings that
    overlap what a pattern found aren't given again.
    """
    found = []
    if NAMES.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if least < EVIDENCE_BINS:
        known = list(found)
        for m in STRING.finditer(text):
            if not any(a < m.end() and m.start() < b for a, _, b in known) and weighted(battery(m[0]), len(m[0])) >= least:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def find(text: Column, least: int) -> Column:
    """The secrets of a text as an array of structs (start, kind, end), in order;
    none for null or empty texts.  ``least`` comes from :func:`least_evidence`."""

    def run(texts: pa.Array) -> pa.Array:
        rows = [spans(t, least) for t in texts_of(texts)]
        flat = [s for r in rows for s in r]
        start, kind, end = zip(*flat) if flat else ((), (), ())
        values = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array([KINDS[k] for k in kind], pa.string()), pa.array(end, pa.int64())], ["start", "kind", "end"])
        return lists(values, [len(r) for r in rows], values.type)

    return F.arrow_udf(run, "array<struct<start: long, kind: string, end: long>>")(text)


def redact(text: Column, least: int, mask: str = "[SECRET]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mask``; null stays null."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([None if not t.is_valid else masked(t.as_py(), least, mask) for t in texts], pa.string())

    return F.arrow_udf(run, "string")(text)


def masked(text: str, least: int, mask: str) -> str:
    parts, at = [], 0
    for start, _, end in spans(text, least):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])
