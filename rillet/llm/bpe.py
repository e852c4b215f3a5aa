"""Byte-pair encoding and decoding of text columns.

The tokenizer is a JSON file of the ``tokenizers`` library with word ends: a
BPE model whose base symbols are bytes, with lower-casing and splitting at
white space, letters, digits and signs.  The result equals that library's.

Encoding speculates and verifies.  For each word that a worker hasn't seen,
greedy longest match proposes tokens.  A token sequence is the BPE result
exactly if every two neighbours are: no merge across their border would have
run before the merges that made them.  That test runs over all neighbours of
all new words at once, as array operations.  Only words that fail are merged
step by step.
"""

from __future__ import annotations

import gc
import heapq
import json
import re
import unicodedata
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import lists, small_batches, texts_of

WORD_END = "</w>"
NEVER = np.iinfo(np.int64).max
# Distinct white-space separated strings that a worker remembers.
REMEMBERED = 1_000_000
# Symbols up to which words are merged side by side.
LONG_WORD = 60
# Characters that Python splits at but the tokenizer keeps.
NOT_SPACE = re.compile("[\x1c-\x1f]")
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Bpe:
    """A BPE vocabulary with word ends, ready to encode and decode."""

    def __init__(self, text: str):
        import regex

        spec = json.loads(text)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
        self.letters = byte_letters()
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.names = np.full(size, "", object)
        for name, i in (vocab | self.special).items():
            self.names[i] = name
        # made: the rank of the merge that makes a token, -1 for base symbols.
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made = np.full(size, -1)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        a, b = (np.array([vocab[p[side]] for p in pairs], np.int64) for side in (0, 1))
        made = np.array([vocab[x + y] for x, y in pairs], np.int64)
        self.left[made], self.right[made], self.made[made] = a, b, np.arange(len(pairs))
        self.size, self.result = size, made
        keys = a * size + b
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merges = {(x, y): (rank, z) for rank, (x, y, z) in enumerate(zip(a.tolist(), b.tolist(), made.tolist()))}
        whole = self.compatible(a, b, np.arange(len(pairs)))
        usable = np.ones(size, bool)
        usable[made] = whole
        self.tokens = {name: i for name, i in vocab.items() if usable[i]}
        # Tokens that end a word, by their letters.
        self.last = {name.removesuffix(WORD_END): i for name, i in self.tokens.items() if name.endswith(WORD_END)}
        # The longest token by its first three letters.
        self.reach: dict[str, int] = {}
        for name in self.tokens:
            name = name.removesuffix(WORD_END)
            self.reach[name[:3]] = max(len(name), self.reach.get(name[:3], 0))
        self.seen: dict[str, bytes] = {}

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of merging each a with its b, NEVER where no merge does."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until=NEVER) -> np.ndarray:
        """Whether a token a before a token b stays so, up to merge ``until``.

        Goes back in time from the finished pair: of the two symbols at the
        border, the one made later is taken apart first.  A merge across the
        border counts if it ranks before the merges that used up the symbols;
        at equal rank the merge further left runs first.
        """
        good = np.ones(len(a), bool)
        x, y = a.astype(np.int64), b.astype(np.int64)
        x_used, y_used = (np.broadcast_to(np.asarray(until, np.int64), len(a)).copy() for _ in range(2))
        live = np.arange(len(a))
        while len(live):
            across = self.rank(x[live], y[live])
            bad = (across < x_used[live]) & (across <= y_used[live])
            good[live[bad]] = False
            live = live[~bad & ((self.made[x[live]] >= 0) | (self.made[y[live]] >= 0))]
            later = self.made[x[live]] > self.made[y[live]]
            i, j = live[later], live[~later]
            x_used[i], x[i] = self.made[x[i]], self.right[x[i]]
            y_used[j], y[j] = self.made[y[j]], self.left[y[j]]
        return good

    def propose(self, word: str) -> list[int]:
        """Tokens of a word, each the longest that matches."""
        found, at, last, tokens, ends, reaches = [], 0, len(word) - 1, self.tokens, self.last, self.reach
        while at < last:
            reach = reaches.get(word[at : at + 3], 2)
            end = last + 1
            if end - at > reach or (token := ends.get(word[at:])) is None:
                # a token without word end can't take the last symbol
                end = min(last, at + reach)
                while (token := tokens.get(word[at:end])) is None:
                    end -= 1
            found.append(token)
            at = end
        return found if at > last else [*found, ends[word[last]]]

    def merge(self, words: list[str]) -> list[list[int]]:
        """Tokens of words by running their merges in order of rank, one in every word at a time."""
        ids = np.fromiter((t for w in words for t in (*(self.tokens[c] for c in w[:-1]), self.last[w[-1]])), np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        found: list[list[int]] = [[] for _ in words]

        def ranks(at: np.ndarray) -> np.ndarray:
            """Ranks of merging the symbols at these places with the next of their word."""
            after = np.minimum(at + 1, len(ids) - 1)
            return np.where((after > at) & (word[after] == word[at]), self.rank(ids[at], ids[after]), NEVER)

        rank = ranks(np.arange(len(ids)))
        while len(ids):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, start)
            size = np.diff(np.append(start, len(ids)))
            done = np.repeat(best == NEVER, size)
            if done.any():
                for w, i, n in zip(word[start].tolist(), start.tolist(), np.where(best == NEVER, size, 0).tolist()):
                    if n:
                        found[w] = ids[i : i + n].tolist()
                ids, word, rank = ids[~done], word[~done], rank[~done]
                continue
            # The leftmost pair of the lowest rank in each word becomes one symbol.
            at = np.flatnonzero(rank == np.repeat(best, size))
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])]
            ids[at] = self.result[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, word, rank = ids[keep], word[keep], rank[keep]
            at = at - np.arange(len(at))
            rank[at] = ranks(at)
            before = at[at > 0] - 1
            rank[before] = ranks(before)
        return found

    def merge_long(self, word: str) -> list[int]:
        """The same for one word with a heap, where a scan for each merge won't do."""
        ids = [self.tokens[c] for c in word[:-1]] + [self.tokens[word[-1] + WORD_END]]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(self.merges[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(heap)
        while heap:
            (_, made), i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (p := (ids[k], ids[after[k]])) in self.merges:
                    heapq.heappush(heap, (self.merges[p], k, p))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of words (without white space, split and lower-cased)."""
        words = ["".join([self.letters[b] for b in w.encode()]) for w in words]
        found = [self.propose(w) for w in words]
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        word = np.repeat(np.arange(len(found)), [len(f) for f in found])
        inside = np.flatnonzero(word[1:] == word[:-1])
        good = self.compatible(flat[inside], flat[inside + 1])
        failed = np.unique(word[inside[~good]]).tolist()
        short = [i for i in failed if len(words[i]) <= LONG_WORD]
        for i, tokens in zip(short, self.merge([words[i] for i in short])):
            found[i] = tokens
        for i in set(failed).difference(short):
            found[i] = self.merge_long(words[i])
        return found

    def learn(self, chunks: list[str]) -> None:
        """Remember the tokens of strings without white space."""
        # This makes very many lists and no cycles, so looking for cycles only takes time.
        collects = gc.isenabled()
        gc.disable()
        try:
            self._learn(chunks)
        finally:
            if collects:
                gc.enable()

    def _learn(self, chunks: list[str]) -> None:
        distinct = set(chunks)
        if len(self.seen) + len(distinct) > REMEMBERED:
            self.seen.clear()
        chunks = distinct.difference(self.seen)
        pieces = {c: [c] if c.isalpha() else self.pieces.findall(c) for c in chunks}
        words = [*{w for p in pieces.values() for w in p}]
        found = self.encode_words(words) if words else []
        flat = np.fromiter(chain.from_iterable(found), np.int32).tobytes()
        ends = list(accumulate(4 * len(f) for f in found))
        tokens = {w: flat[a:b] for w, a, b in zip(words, [0, *ends], ends)}
        for c, p in pieces.items():
            self.seen[c] = tokens[c] if p == [c] else b"".join([tokens[w] for w in p])

    def chunks(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return text.split() if not NOT_SPACE.search(text) else [c for c in SPACE.split(text) if c]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts as 32-bit integers; their new words are learnt together."""
        plain = [None if self.has_special(t) else self.chunks(t) for t in texts]
        self.learn([c for chunks in plain if chunks for c in chunks])
        return [self.encode(t) if chunks is None else self.join(chunks) for t, chunks in zip(texts, plain)]

    def has_special(self, text: str) -> bool:
        return bool(self.split_special and "<" in text and self.split_special.search(text))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers."""
        if self.has_special(text):
            parts = self.split_special.split(text)
            return b"".join(np.int32(self.special[p]).tobytes() if i % 2 else self.encode(p) for i, p in enumerate(parts))
        return self.join(self.chunks(text))

    def join(self, chunks: list[str]) -> bytes:
        try:
            return b"".join(map(self.seen.__getitem__, chunks))
        except KeyError:
            self.learn(chunks)
            return b"".join(map(self.seen.__getitem__, chunks))

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.names[ids].tolist())


_READY: dict[int, Bpe] = {}


def _ready(source: Broadcast) -> Bpe:
    """The vocabulary, built once in each worker process."""
    text = source.value
    key = hash(text)
    if key not in _READY:
        _READY.clear()
        _READY[key] = Bpe(text)
    return _READY[key]


class Tokenizer:
    """Column functions over one vocabulary file.

    ``path`` is read on the driver and the file's text, a few megabytes
    whatever the input, is broadcast.
    """

    def __init__(self, spark: SparkSession, path: str):
        small_batches(spark)
        with open(path, encoding="utf-8") as file:
            self.source = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text as an array of integers; none for null or empty texts.

        Texts may have any length.  Strings of the special tokens in a text
        become those tokens.
        """
        source = self.source

        def run(texts: pa.Array) -> pa.Array:
            bpe = _ready(source)
            rows = bpe.encode_all(list(texts_of(texts)))
            return lists(np.frombuffer(b"".join(rows), np.int32), [len(r) // 4 for r in rows], pa.int32())

        return F.arrow_udf(run, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """The tokens of an array of ids, word ends included, joined by one
        space; the empty text for null or no ids."""
        source = self.source

        def run(rows: pa.Array) -> pa.Array:
            bpe = _ready(source)
            return pa.array([bpe.decode(r.values.to_numpy(zero_copy_only=False)) if r.is_valid and len(r) else "" for r in rows], pa.string())

        return F.arrow_udf(run, "string")(ids)
