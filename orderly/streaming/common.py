"""Starting streams and storing micro-batches with their expectation counts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderly.functions.quality import Rule, expect, violation_metrics
from orderly.sources.metrics import record_metrics
from orderly.sources.storage import TableStore

BATCH = "batch_id"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream of appended files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available from the checkpoint on, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def append_batch(rows: DataFrame, batch_id: int, sink: TableStore) -> bool:
    """Store one micro-batch as partition ``batch_id`` of ``sink``; False if it
    was stored before a stop. Rows are written aside and appear in one step."""
    target = f"{BATCH}={batch_id}"
    if sink.names(target):
        return False
    aside = f"_written/{uuid.uuid4().hex}"
    sink.write(rows, aside)
    sink.publish(aside, target)
    return True


def append_with_expectations(
    pairs: DataFrame,
    batch_id: int,
    rules: Sequence[Rule],
    finish: Callable[[DataFrame], DataFrame],
    sink: TableStore,
    metrics: TableStore,
    table: str,
) -> None:
    """Store one micro-batch: its rows that pass the drop rules, after
    ``finish``, as partition ``batch_id`` of ``sink``, and its violation counts.

    Counts replace earlier ones of the batch. Spark commits the batch only
    afterwards, so a stop at any moment makes it run again without losing or
    repeating rows or counts.
    """
    observed = Observation()
    if append_batch(finish(expect(pairs, rules, observed)), batch_id, sink):
        counts = observed.get
    else:  # only the counts may be missing
        counts = pairs.agg(*violation_metrics(rules)).first().asDict()
    record_metrics(metrics, table, str(batch_id), rules, counts)


def read_batches(sink: TableStore) -> DataFrame:
    """All rows of the stored micro-batches."""
    return sink.spark.read.parquet(sink.root).drop(BATCH)
