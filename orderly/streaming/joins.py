"""Time-bounded stream-stream join of order headers and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.plans.silver import HEADER_FACT_COLUMNS, LINE_FACT_COLUMNS


def time_bounded_order_join(
    header_stream: DataFrame,
    line_stream: DataFrame,
    bound: str = "400 days",
    lateness: str = "30 days",
    time_column: str = "modifieddate",
) -> DataFrame:
    """Header-line pairs on salesorderid whose line was modified within
    ``bound`` of its header (either side first). With watermarks on both
    sides Spark can expire join state once no future row can match, so
    state stays bounded -- unlike the unbounded fact join, pairs further
    apart than the bound, or rows later than the watermark, are not
    emitted."""
    h = header_stream.select(*HEADER_FACT_COLUMNS, F.col(time_column).alias("header_time")).withWatermark(
        "header_time", lateness
    )
    d = (
        line_stream.select(*LINE_FACT_COLUMNS, F.col(time_column).alias("line_time"))
        .withColumnRenamed("salesorderid", "line_salesorderid")
        .withWatermark("line_time", lateness)
    )
    cond = (
        (F.col("salesorderid") == F.col("line_salesorderid"))
        & (F.col("line_time") >= F.col("header_time") - F.expr(f"INTERVAL {bound}"))
        & (F.col("line_time") <= F.col("header_time") + F.expr(f"INTERVAL {bound}"))
    )
    return h.join(d, cond, "inner").drop("line_salesorderid")
