"""Distributed global ranking and quantile groups.

A window without ``partitionBy`` sorts the whole input in one task. Here
the input is range-partitioned and sorted by Spark; each row's position is
its partition's offset (from a table with one row per partition, a proven
size bound, so it is broadcast) plus its index within the partition.
The sorted rows are checkpointed to the shared folder first so positions
are computed from one fixed materialization.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderly.session import shared_dir

_PID = "__pid"
_MID = "__mid"


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based position in the total order ``order_by``; the order
    must be total (end it with a unique column) for a deterministic result.
    Also adds ``<name>_total`` = the number of rows."""
    shared_dir(df.sparkSession)  # make sure a checkpoint folder exists
    ordered = (
        df.orderBy(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first")
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_part.select(
        _PID,
        "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(everything).alias("__total"),
    )
    return (
        ordered.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("__offset") + F.col(_MID) - F.col("__first") + 1).cast("long"))
        .withColumn(f"{name}_total", F.col("__total").cast("long"))
        .drop(_PID, _MID, "__first", "__offset", "__total")
    )


def ntile_of(position: Column, total: Column, n: int) -> Column:
    """Group (1..n) of a 1-based position when ``total`` rows are split into
    n groups whose sizes differ by at most one, earlier groups larger --
    the same split as SQL ``ntile``."""
    size = F.floor(total / n)
    extra = total % n  # the first `extra` groups have size + 1 rows
    big_rows = extra * (size + 1)
    return F.when(position <= big_rows, F.floor((position - 1) / (size + 1)) + 1).otherwise(
        extra + F.floor((position - big_rows - 1) / size) + 1
    ).cast("int")


def ntile_scores(df: DataFrame, order_by: Sequence[Column], n: int, name: str) -> DataFrame:
    """Add ``name`` = the ntile group of each row in the total order."""
    ranked = global_row_number(df, order_by, "__pos")
    return ranked.withColumn(name, ntile_of(F.col("__pos"), F.col("__pos_total"), n)).drop(
        "__pos", "__pos_total"
    )
