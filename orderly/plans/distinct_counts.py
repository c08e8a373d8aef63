"""Distinct orders and customers that add up.

Exact distinct counts of days or regions can't be added: a customer who orders
twice would count twice. A theta sketch of the ids can be united with others and
intersected, and never takes more than a fixed size. One row per day and region
is stored; counts for any period or overlap come from these rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the ids a sketch keeps; 8,192 give a standard error of about 1.1%.
LOG_ENTRIES = 13


def daily_summaries(lines: DataFrame) -> DataFrame:
    """One row per ``order_day`` and ``ship_countryregion`` (NULL is a region)
    with sketches of the order and customer ids. Repeated lines change nothing."""
    return lines.groupBy("order_day", "ship_countryregion").agg(
        F.theta_sketch_agg("salesorderid", F.lit(LOG_ENTRIES)).alias("orders"),
        F.theta_sketch_agg("customerid", F.lit(LOG_ENTRIES)).alias("customers"),
    )


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")


def monthly_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimated distinct orders and customers per month and region, and over
    all regions; ``customers_again`` also ordered there in the month before."""
    united = [F.theta_union_agg(c, F.lit(LOG_ENTRIES)).alias(c) for c in ("orders", "customers")]
    month = F.trunc("order_day", "month").alias("order_month")
    regions = summaries.groupBy(month, "ship_countryregion").agg(*united).withColumn("all_regions", F.lit(False))
    total = summaries.groupBy(month).agg(*united).withColumn("all_regions", F.lit(True))
    months = regions.unionByName(total, allowMissingColumns=True)
    before = months.select(
        F.add_months("order_month", 1).alias("next"), F.col("all_regions").alias("all"),
        F.col("ship_countryregion").alias("region"), F.col("customers").alias("earlier"),
    )
    same = (
        (F.col("order_month") == F.col("next")) & (F.col("all_regions") == F.col("all"))
        & F.col("ship_countryregion").eqNullSafe(F.col("region"))
    )
    return months.join(before, same, "left").select(
        "order_month", "all_regions", "ship_countryregion", _estimate(F.col("orders")).alias("orders"),
        _estimate(F.col("customers")).alias("customers"),
        _estimate(F.theta_intersection("customers", "earlier")).alias("customers_again"),
    )
