"""Enrichment joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def enrich(facts: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``facts`` with ``dim`` on ``on``.

    No side is forced: Spark broadcasts one whose size in bytes is under
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both and
    splits partitions of hot keys.
    """
    return facts.join(dim, list(on), how)
