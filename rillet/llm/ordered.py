"""Each document beside the next one in key order, without a global sort in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import small_batches, texts_of

# Characters of text in one range of keys, and ranges at most: the driver sees their bounds.
RANGE, RANGES = 16_000_000, 100_000
NO_KEY = -(1 << 63)


def codec() -> pa.Codec:
    return pa.Codec("zstd", 1)


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, next_text) with next_text from the document of the next smaller key.

    The last document is followed by the first.  Null texts count as empty,
    rows with a null key come last, and rows with equal keys are in the order
    of their texts' hashes.  Keys are cut into ranges of bounded size; the
    first rows of a range also go to the range before it.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn("at", F.coalesce("key", F.lit(NO_KEY)))
    size = rows.agg(F.sum(F.length("text") + 100)).first()[0] or 0
    ranges = min(int(size // RANGE) + 1, RANGES)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(rows.agg(F.percentile_approx("at", shares, 100 * ranges)).first()[0] or [])) if shares else []
    cuts = np.array(cuts, np.int64)
    # Ranges from the largest keys down.
    place = F.arrow_udf(lambda at: pa.array(len(cuts) - np.searchsorted(cuts, at.to_numpy()), pa.int64()), "long")
    rows = rows.withColumn("range", place("at") if len(cuts) else F.lit(0).cast("long"))
    heads = {r["range"]: r.head for r in rows.groupBy("range").agg(F.max("at").alias("head")).collect()}
    there = sorted(heads)
    before = [(r, heads[r], there[i - 1]) for i, r in enumerate(there)]
    # One row for each range.
    before = docs.sparkSession.createDataFrame(before, "range long, head long, before long")
    rows = rows.join(F.broadcast(before), "range")
    lent = F.when(F.col("at") == F.col("head"), F.array(F.struct(F.col("before").alias("range"), F.lit(True).alias("guest"))))
    homes = F.concat(F.array(F.struct("range", F.lit(False).alias("guest"))), F.coalesce(lent, F.array().cast("array<struct<range: long, guest: boolean>>")))
    # Texts are compressed on their way; rows with equal keys are in the order of their texts' hashes.
    small = F.arrow_udf(lambda texts: pa.array([codec().compress(t.encode("utf-8", "surrogatepass"), asbytes=True) for t in texts_of(texts)], pa.binary()), "binary")
    rows = rows.select("key", "at", F.xxhash64("text").alias("tie"), F.octet_length("text").alias("size"), small("text").alias("text"), F.explode(homes).alias("home"))
    rows = rows.select("home.*", "key", "at", "tie", "size", "text").repartition(len(there) or 1, "range").sortWithinPartitions("range", "guest", F.desc("at"), "tie")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pair each row with the one after it; guests only follow."""
        last = None
        for batch in batches:
            texts = [codec().decompress(t.as_buffer(), n, asbytes=True) for t, n in zip(batch.column(3), batch.column(4).to_pylist())]
            batch = pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.binary()).cast(pa.string())], ["range", "guest", "key", "text"])
            if last is not None:
                batch = pa.concat_batches([last, batch])
            last = batch.slice(batch.num_rows - 1)
            ranges, guest = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            good = pa.array(~guest[:-1] & (ranges[1:] == ranges[:-1]))
            this, after = batch.slice(0, batch.num_rows - 1), batch.column(3).slice(1)
            yield pa.RecordBatch.from_arrays([this.column(2).filter(good), this.column(3).filter(good), after.filter(good)], ["key", "text", "next_text"])

    found = rows.select("range", "guest", "key", "text", "size").mapInArrow(follow, "key long, text string, next_text string")
    return found.withColumnRenamed("key", key)
