"""Dropping repeated deliveries of topic records, with the seen positions kept as ranges.

Topic positions are nearly contiguous, so the positions that a stream has seen
are a few ranges of offsets, however many records they stand for.  State grows
with the number of gaps, not with the topic: nothing has to be forgotten, and a
first delivery counts however late it comes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Offsets whose ranges are kept together; a partition's backlog is read by one task for each stretch.
STRETCH = 1 << 16
STATE = "starts array<bigint>, ends array<bigint>"


def unseen(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for the first row of each offset that lies in none of the ranges [start, end]."""
    first = np.zeros(len(offsets), bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    if not len(starts):
        return first
    at = np.searchsorted(starts, offsets, side="right") - 1
    return first & ((at < 0) | (offsets > ends[at]))


def with_offsets(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with further offsets (each new to them) taken in; neighbouring ranges become one."""
    order = np.argsort(np.concatenate([starts, offsets]), kind="stable")
    starts, ends = (np.concatenate([side, offsets])[order] for side in (starts, ends))
    apart = np.flatnonzero(starts[1:] > ends[:-1] + 1) + 1
    return starts[np.concatenate([[0], apart])], ends[np.concatenate([apart - 1, [len(ends) - 1]])]


def _step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ((), ())))
    for rows in frames:
        offsets = rows["offset"].to_numpy(np.int64)
        new = unseen(offsets, starts, ends)
        if new.any():
            starts, ends = with_offsets(offsets[new], starts, ends)
            yield rows[new].drop(columns="stretch")
    state.update((starts.tolist(), ends.tolist()))


def first_deliveries(records: DataFrame, partition: Sequence[str] = ("topic", "partition")) -> DataFrame:
    """The rows of a record stream whose ``offset`` has not been seen in its ``partition`` before.

    Works across micro-batches and restarts.  Offsets must not be null.  In a
    batch table, one row of each position stays.
    """
    if not records.isStreaming:
        return records.dropDuplicates([*partition, "offset"])
    keyed = records.withColumn("stretch", F.floor(F.col("offset") / STRETCH))
    groups = keyed.groupBy(*partition, "stretch")
    return groups.applyInPandasWithState(_step, records.schema, STATE, "append", GroupStateTimeout.NoTimeout)
