"""Revenue as it was reported at every month-end close.

Two time axes meet here: when an order was placed, and when a row became known.
Each order and each line has a version that counts from the month in which it
became known until a later one replaces it. Where the two overlap they form a
fact: its money is added in the month it appeared and taken back in the month it
went. Running sums of these signed changes give every close, so no close is
computed anew and later rows can't alter an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderly.functions.dates import utc_month
from orderly.functions.quality import all_pass
from orderly.plans.gold import MONEY
from orderly.plans.silver import ORDER_FACT_RULES

CANCELLED = 6


def known_versions(rows: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The version of each ``key`` that counts at each close: ``known_from`` is
    the month it became the greatest by ``order_by``, ``known_to`` the month a
    greater one did (null: never). Rows without a modifieddate are never known.
    """
    version = F.struct(*order_by, *[c for c in columns if c not in order_by])
    monthly = (
        rows.where(F.col("modifieddate").isNotNull())
        .groupBy(key, utc_month(F.col("modifieddate")).alias("known_from")).agg(F.max(version).alias("version"))
    )
    # At most one row a key and month is left to order.
    by_month = Window.partitionBy(key).orderBy("known_from")
    earlier = F.max("version").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    return (
        monthly.withColumn("earlier", earlier).where("earlier is null or version > earlier")
        .withColumn("known_to", F.lead("known_from").over(by_month))
        .select(key, "known_from", "known_to", *[F.col(f"version.{c}").alias(c) for c in columns if c != key])
    )


def monthly_revenue_as_reported(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Revenue of every order month at every close from the first that knew a
    sale of it, the part of orders then cancelled, and the change since the
    close before. Closes are the months in which any row was modified. Takes
    clean headers and lines; copies change nothing."""
    headers = known_versions(
        header, "salesorderid", ["revisionnumber", "modifieddate", "rowguid"],
        ["customerid", "orderdate", "totaldue", "status"],
    ).withColumnsRenamed({"known_from": "header_from", "known_to": "header_to"})
    lines = known_versions(
        detail, "salesorderdetailid", ["modifieddate", "rowguid"],
        ["salesorderid", "productid", "orderqty", "unitprice", "linetotal"],
    ).where(all_pass(ORDER_FACT_RULES))
    start, end = F.greatest("header_from", "known_from"), F.least("header_to", "known_to")  # least skips nulls
    facts = headers.join(lines, "salesorderid").select(
        utc_month(F.col("orderdate")).alias("order_month"), start.alias("start"), end.alias("end"), "linetotal",
        F.when(F.col("status") == CANCELLED, F.col("linetotal")).otherwise(0).alias("cancelled"),
    ).where("end is null or start < end")
    changes = (
        facts.select("order_month", F.inline(F.array(
            F.struct(F.col("start").alias("close_month"), F.col("linetotal").alias("revenue"), "cancelled"),
            F.struct(F.col("end").alias("close_month"), (-F.col("linetotal")).alias("revenue"),
                     (-F.col("cancelled")).alias("cancelled")),
        )))
        .where("close_month is not null")
        .groupBy("order_month", "close_month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("cancelled").alias("cancelled"))
    )
    # From here on there is at most one row per pair of months.
    closes = header.select("modifieddate").union(detail.select("modifieddate")).select(
        utc_month(F.col("modifieddate")).alias("close_month")
    ).where("close_month is not null").distinct()
    first = changes.groupBy("order_month").agg(F.min("close_month").alias("first"))
    upto = Window.partitionBy("order_month").orderBy("close_month")
    return (
        first.join(closes, F.col("close_month") >= F.col("first")).join(changes, ["order_month", "close_month"], "left")
        .select(
            "order_month", "close_month",
            F.coalesce(F.sum("revenue").over(upto), F.lit(0)).cast(MONEY).alias("revenue"),
            F.coalesce(F.sum("cancelled").over(upto), F.lit(0)).cast(MONEY).alias("cancelled_revenue"),
            F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("change"),
        )
    )
