"""Streaming keyed deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_key(stream: DataFrame, keys: Sequence[str], stamp: str = "processed_timestamp") -> DataFrame:
    """Keep the first row seen per key across micro-batches and restarts,
    stamped with its processing time. Which row is "first" depends on
    arrival order (within a batch Spark keeps one arbitrary row); the seen
    keys stay in state forever. Use ``latest_by_key`` in batch for a
    deterministic choice."""
    return stream.dropDuplicates(list(keys)).withColumn(stamp, F.current_timestamp())


def within_watermark(stream: DataFrame, keys: Sequence[str], event_time: str, lateness: str) -> DataFrame:
    """Drop repeats of a key arriving within ``lateness`` of the first
    copy's event time; state for a key expires once the watermark passes
    it, so memory stays bounded. Rows later than the watermark are dropped
    by Spark -- this trades completeness for bounded state."""
    return stream.withWatermark(event_time, lateness).dropDuplicatesWithinWatermark(list(keys))
