"""Frequent values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(
    df: DataFrame, column: str, support: float = 0.01, error: float = 0.005, name: str = "approx_count"
) -> DataFrame:
    """Values occurring in at least ``support`` of the non-NULL rows.

    Guarantees, with n the number of non-NULL values: every value with at
    least ``support * n`` rows is reported; none with fewer than
    ``(support - error) * n``. The counts are exact: a grouped count combines
    map-side and spills, so a sketch would save nothing.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name)).scalar()
    return counts.where(F.col(name) >= F.lit(support) * total).select(column, name)
