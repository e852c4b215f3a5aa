"""Token sequences written in training order, as files of fixed-size records.

Documents are tokenised and packed into sequences of equal length.  A keyed
permutation gives every sequence its slot in the training order: a Feistel
network over the smallest power of four that holds all sequences, walked along
its cycle until it lands within their number.  So the order is random yet needs
no sort, and any slot can be worked out alone.  Each file holds a range of
slots, and a record's place follows from its slot, so a reader can start or
resume anywhere and read on.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import small_batches, stored, texts_of
from rillet.session import new_work_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4


def slots(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each sequence: a permutation of 0 .. count - 1 that ``key`` chooses."""
    half = max((max(count - 1, 1).bit_length() + 1) // 2, 1)
    low = np.uint64((1 << half) - 1)
    found = index.astype(np.uint64)
    todo = np.arange(len(found))
    while len(todo):
        left, right = found[todo] >> np.uint64(half), found[todo] & low
        for i in range(ROUNDS):
            salt = np.uint64((key * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03) % (1 << 64))
            x = (right + salt) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x ^ (x >> np.uint64(32))) & low)
        found[todo] = left << np.uint64(half) | right
        todo = todo[found[todo] >= count]
    return found.astype(np.int64)


def packed(docs: DataFrame, ranks: str, length: int, key: str, text: str) -> DataFrame:
    """(part, at, doc_ids, n_tokens, tokens): sequences of ``length`` tokens.

    The documents of a task follow one another, each closed by the token after
    the vocabulary's last; only a task's last sequence is filled up with it.
    Tokens are 16-bit integers, low byte first.
    """
    small_batches(docs.sparkSession)
    with open(ranks, encoding="ascii") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        known = {base64.b64decode(a): int(b) for a, b in map(str.split, source.value.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        close = max(known.values()) + 1
        if close >= 1 << 16:
            raise ValueError("the vocabulary doesn't fit 16-bit tokens")
        part, at = TaskContext.get().partitionId(), 0
        rest, owners = np.zeros(0, np.uint16), np.zeros(0, np.int64)

        def cut(tokens: np.ndarray, rows: np.ndarray, keys: list, sizes: np.ndarray) -> pa.RecordBatch:
            count = len(tokens) // length
            first = np.arange(count) * length
            ids = []
            for r in rows.reshape(count, length):
                ids.append([keys[i] for i in np.unique(r[r >= 0]).tolist()])
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, part)), pa.array(at + np.arange(count)), pa.array(ids, pa.list_(pa.int64())), pa.array(sizes, pa.int32()), pa.array([tokens[i : i + length].tobytes() for i in first], pa.binary())],
                ["part", "at", "doc_ids", "n_tokens", "tokens"],
            )

        keys: list = []
        for batch in batches:
            keys = [keys[i] for i in sorted(set(owners.tolist()))]
            owners = np.unique(owners, return_inverse=True)[1]
            found = [np.append(coder.encode_to_numpy(t, disallowed_special=()).astype(np.uint16), np.uint16(close)) for t in texts_of(batch.column(1))]
            tokens = np.concatenate([rest, *found])
            rows = np.concatenate([owners, np.repeat(len(keys) + np.arange(len(found)), [len(f) for f in found])]).astype(np.int64)
            keys += batch.column(0).to_pylist()
            whole = len(tokens) // length * length
            if whole:
                yield cut(tokens[:whole], rows[:whole], keys, np.full(whole // length, length))
                at += whole // length
            rest, owners = tokens[whole:], rows[whole:]
        if len(rest):
            fill = length - len(rest)
            yield cut(np.append(rest, np.full(fill, close, np.uint16)), np.append(owners, np.full(fill, -1)), keys, np.array([len(rest)]))

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(pack, "part long, at long, doc_ids array<long>, n_tokens int, tokens binary")


def write_shards(docs: DataFrame, ranks: str, folder: str | None = None, length: int = 2048, per_shard: int = 4096, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the documents' tokens as shards in training order and return their index.

    ``ranks`` is a vocabulary file with a base64 token and its rank in each
    line.  ``folder`` is a new folder that all executors reach (a URI of a
    local, HDFS, S3 or GCS folder), by default under the checkpoint folder.
    File ``shard-N.bin`` holds the slots from N x per_shard on, ``length``
    16-bit tokens each.  Returns (slot, shard, offset in bytes, n_tokens before
    the filling, doc_ids, file).  Null and empty texts take one closing token.
    A task that is run again writes the same bytes under its own name first.
    """
    spark = docs.sparkSession
    folder = (folder or new_work_dir(spark, "shards")).rstrip("/")
    sequences = stored(packed(docs, ranks, length, key, text), "sequences", compression="zstd", **{"parquet.compression.codec.zstd.level": "9"})
    # One row for each task that packed, not for each sequence.
    counts = sorted(sequences.groupBy("part").count().collect())
    starts = np.cumsum([0, *(c for _, c in counts)])
    count = int(starts[-1])
    first = spark.createDataFrame([(part, int(start)) for (part, _), start in zip(counts, starts)], "part long, start long")
    slot = F.arrow_udf(lambda index: pa.array(slots(index.to_numpy(), count, seed)), "long")
    # Tokens are compressed on their way to the shards.
    small = F.arrow_udf(lambda tokens: pa.array([pa.Codec("zstd", 3).compress(t.as_buffer(), asbytes=True) for t in tokens], pa.binary()), "binary")
    placed = sequences.join(F.broadcast(first), "part").withColumn("slot", slot(F.col("start") + F.col("at"))).withColumn("tokens", small("tokens"))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard)).select("shard", "slot", "n_tokens", "doc_ids", "tokens")
    size = 2 * length

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a task's shards, whose records come in order of their slots."""
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        attempt = TaskContext.get().taskAttemptId()
        file, shard, codec = None, None, pa.Codec("zstd")

        def finish() -> None:
            file.close()
            store.move(f"{base}/.{attempt}-{shard}", f"{base}/shard-{shard:06d}.bin")

        for batch in batches:
            numbers = batch.column("shard").to_numpy()
            for number in np.unique(numbers).tolist():
                if number != shard:
                    if file:
                        finish()
                    shard = number
                    file = store.open_output_stream(f"{base}/.{attempt}-{shard}")
                for tokens in batch.column("tokens").filter(pa.array(numbers == number)):
                    file.write(codec.decompress(tokens.as_buffer(), size))
            slot = batch.column("slot").to_numpy()
            names = pa.array([f"{folder}/shard-{n:06d}.bin" for n in numbers.tolist()])
            yield pa.RecordBatch.from_arrays([batch.column("slot"), batch.column("shard"), pa.array(slot % per_shard * size), batch.column("n_tokens"), batch.column("doc_ids"), names], ["slot", "shard", "offset", "n_tokens", "doc_ids", "file"])
        if file:
            finish()

    shards = -(-count // per_shard) or 1
    ordered = placed.repartition(shards, "shard").sortWithinPartitions("slot")
    return stored(ordered.mapInArrow(write, "slot long, shard long, offset long, n_tokens int, doc_ids array<long>, file string"), "shard-index")
