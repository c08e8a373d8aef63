"""Data audits: referential gaps, reconciliation mismatches, key
collisions, column and duplicate profiles, expectation reports and
ingest marks. Each audit is a few joins or one aggregate pass per table;
profiles of many columns are computed in a single ``agg`` per table and
unpivoted afterwards, never one job per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderly.functions.quality import Rule, quality_report
from orderly.plans.gold import MONEY
from orderly.plans.silver import CUSTOMER_RULES, ORDER_FACT_RULES, order_line_pairs
from orderly.sources.bronze import CURSOR_COLUMN


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_order_lines(clean_detail: DataFrame, clean_header: DataFrame) -> DataFrame:
    """Line rows whose salesorderid matches no header (an anti join)."""
    headers = clean_header.select(F.col("salesorderid").alias("__h_id"))
    return clean_detail.join(
        headers, clean_detail["salesorderid"] == F.col("__h_id"), "left_anti"
    ).select("salesorderid", "salesorderdetailid", "productid", "linetotal", "modifieddate")


def orders_without_lines(clean_header: DataFrame, clean_detail: DataFrame) -> DataFrame:
    """Header orders that no line references, with their row count and latest revision."""
    lines = clean_detail.select(F.col("salesorderid").alias("__d_id"))
    return (
        clean_header.join(lines, clean_header["salesorderid"] == F.col("__d_id"), "left_anti")
        .groupBy("salesorderid")
        .agg(F.count(F.lit(1)).alias("header_rows"), F.max("revisionnumber").alias("latest_revision"))
    )


def lines_unknown_product(clean_detail: DataFrame, clean_product: DataFrame) -> DataFrame:
    """Non-NULL product ids of lines missing from the product table, with lines and revenue."""
    products = clean_product.select(F.col("productid").alias("__p_id"))
    return (
        clean_detail.where(F.col("productid").isNotNull())
        .join(products, F.col("productid") == F.col("__p_id"), "left_anti")
        .groupBy("productid")
        .agg(F.count(F.lit(1)).alias("line_rows"), F.sum("linetotal").cast(MONEY).alias("line_revenue"))
    )


def orders_unknown_customer(clean_header: DataFrame, clean_customer: DataFrame) -> DataFrame:
    """Distinct (order, customer) pairs whose customer id no customer row carries."""
    customers = clean_customer.select(F.col("customerid").alias("__c_id"))
    return (
        clean_header.where(F.col("customerid").isNotNull())
        .join(customers, F.col("customerid") == F.col("__c_id"), "left_anti")
        .select("salesorderid", "customerid")
        .distinct()
    )


def customers_without_address(
    clean_customer: DataFrame, clean_bridge: DataFrame, clean_address: DataFrame
) -> DataFrame:
    """Customers with no bridge row to an existing address, with their bridge row count."""
    customers = clean_customer.where(F.col("customerid").isNotNull()).select("customerid").distinct()
    addresses = clean_address.select(F.col("addressid").alias("__a_id"))
    usable = (
        clean_bridge.join(addresses, F.col("addressid") == F.col("__a_id"), "left_semi")
        .select(F.col("customerid").alias("__u_id"))
    )
    bridge_rows = clean_bridge.groupBy(F.col("customerid").alias("__b_id")).agg(
        F.count(F.lit(1)).alias("bridge_rows")
    )
    lacking = customers.join(usable, F.col("customerid") == F.col("__u_id"), "left_anti")
    return lacking.join(bridge_rows, F.col("customerid") == F.col("__b_id"), "left").select(
        "customerid", F.coalesce(F.col("bridge_rows"), F.lit(0)).cast("long").alias("bridge_rows")
    )


def composite_key_collisions(fact: DataFrame) -> DataFrame:
    """Fact surrogate keys carried by two or more fact rows."""
    return (
        fact.groupBy("order_product_sk")
        .agg(
            F.min("salesorderid").alias("salesorderid"),
            F.min("productid").alias("productid"),
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_distinct("linetotal").alias("distinct_linetotals"),
        )
        .where(F.col("fact_rows") >= 2)
    )


def order_subtotal_mismatch(clean_header: DataFrame, clean_detail: DataFrame, tolerance: str = "0.005") -> DataFrame:
    """(order, subtotal) pairs whose subtotal differs from the sum of line
    totals by more than the tolerance."""
    headers = clean_header.select("salesorderid", "subtotal").distinct()
    lines = clean_detail.groupBy(F.col("salesorderid").alias("__d_id")).agg(
        F.sum("linetotal").alias("__total"), F.count(F.lit(1)).alias("__rows")
    )
    joined = headers.join(lines, F.col("salesorderid") == F.col("__d_id"), "left")
    lines_total = F.coalesce(F.col("__total"), F.lit(0).cast(MONEY)).cast(MONEY)
    out = joined.select(
        "salesorderid",
        "subtotal",
        lines_total.alias("lines_total"),
        (F.col("subtotal") - lines_total).cast("decimal(29,4)").alias("difference"),
        F.coalesce(F.col("__rows"), F.lit(0)).cast("long").alias("line_rows"),
    )
    return out.where(F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(10,4)"))


def linetotal_mismatch(clean_detail: DataFrame) -> DataFrame:
    """Lines whose stored total differs at all from quantity x price x (1 - discount), computed exactly."""
    expected = (
        F.col("orderqty") * F.col("unitprice") * (F.lit(1).cast("decimal(1,0)") - F.col("unitpricediscount"))
    ).cast("decimal(18,4)")
    rows = clean_detail.where(F.col("unitprice").isNotNull()).withColumn("expected_linetotal", expected)
    return rows.where(~F.col("linetotal").eqNullSafe(F.col("expected_linetotal"))).select(
        "salesorderdetailid", "salesorderid", "orderqty", "unitprice", "unitpricediscount",
        "linetotal", "expected_linetotal",
        (F.col("linetotal") - F.col("expected_linetotal")).cast("decimal(19,4)").alias("difference"),
    )


def customer_quality_report(clean_customer: DataFrame) -> DataFrame:
    """Per customer rule: violations, input rows and rows passing every drop rule."""
    return quality_report(clean_customer, CUSTOMER_RULES)


def order_fact_quality_report(clean_header: DataFrame, clean_detail: DataFrame) -> DataFrame:
    """Per fact rule: violations over the joined pairs, joined rows and kept rows."""
    pairs = order_line_pairs(clean_header, clean_detail)
    return quality_report(pairs, ORDER_FACT_RULES, "joined_rows", "kept_rows")


# -- bronze profiles -----------------------------------------------------------------

def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL, empty, blank and padded counts of every column of every table,
    one aggregate pass per table."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__total")]
        entries = []
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if isinstance(field.dataType, T.StringType):
                aggs += [
                    F.count_if(c == F.lit("")).alias(f"e{i}"),
                    F.count_if((c != F.lit("")) & (F.btrim(c, F.lit(" ")) == F.lit(""))).alias(f"b{i}"),
                    F.count_if(c.startswith(" ") | c.endswith(" ")).alias(f"p{i}"),
                ]
                e, b, p = F.col(f"e{i}"), F.col(f"b{i}"), F.col(f"p{i}")
            else:
                e = b = p = F.lit(None).cast("long")
            entries.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.col(f"n{i}").alias("null_count"),
                    e.alias("empty_count"),
                    b.alias("blank_count"),
                    p.alias("padded_count"),
                )
            )
        summary = df.agg(*aggs)
        frames.append(
            summary.select(
                F.lit(name).alias("table_name"),
                F.col("__total").alias("total_rows"),
                F.inline(F.array(*entries)),
            ).select(
                "table_name", "column_name", "total_rows", "null_count", "empty_count",
                "blank_count", "padded_count",
            )
        )
    return _union(frames)


def entity_duplicate_profile(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per table: rows, distinct rows, rows with a NULL key part, distinct
    complete keys and keys with two or more distinct rows."""
    frames = []
    for name, df in tables.items():
        key_cols = list(keys[name])
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key_cols])
        raw = df.agg(
            F.count(F.lit(1)).alias("total_rows"), F.count_if(null_key).alias("null_key_rows")
        )
        distinct_rows = df.distinct()
        per_key = (
            distinct_rows.where(~null_key)
            .groupBy(*key_cols)
            .agg(F.count(F.lit(1)).alias("__versions"))
            .agg(
                F.count(F.lit(1)).alias("key_values"),
                F.count_if(F.col("__versions") >= 2).alias("versioned_keys"),
            )
        )
        n_distinct = distinct_rows.agg(F.count(F.lit(1)).alias("distinct_rows"))
        raw_row = raw.select(F.struct("*")).scalar()
        key_row = per_key.select(F.struct("*")).scalar()
        frames.append(
            df.sparkSession.range(1).select(
                F.lit(name).alias("table_name"),
                raw_row["total_rows"].alias("total_rows"),
                n_distinct.scalar().alias("distinct_rows"),
                raw_row["null_key_rows"].alias("null_key_rows"),
                key_row["key_values"].alias("key_values"),
                key_row["versioned_keys"].alias("versioned_keys"),
            )
        )
    return _union(frames)


# Rules by which the customer history leaves rows out.
HISTORY_KEY_RULES = (
    Rule("customerid_not_null", "customerid IS NOT NULL"),
    Rule("modifieddate_not_null", "modifieddate IS NOT NULL"),
)


def rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that fail any rule, with all their columns and ``reasons``: the
    names of every failed rule in alphabetical order. NULL counts as failed."""
    failed = F.array(*[F.when(r.fails(), F.lit(r.name)) for r in sorted(rules, key=lambda r: r.name)])
    return df.withColumn("reasons", F.array_compact(failed)).where(F.size("reasons") > 0)


def rejected_order_lines(clean_detail: DataFrame, headers: DataFrame) -> DataFrame:
    """Order lines that never reach the narrow fact: they fail one of its
    rules or no header has their order id."""
    known = headers.select(F.col("salesorderid").alias("__h_id")).distinct()
    lines = clean_detail.join(known, clean_detail["salesorderid"] == F.col("__h_id"), "left")
    header_missing = Rule("header_missing", "salesorderid IS NULL OR __h_id IS NOT NULL")
    return rejected_rows(lines, [*ORDER_FACT_RULES, header_missing]).drop("__h_id")


def high_water_marks(tables: Mapping[str, DataFrame], cursor: str = CURSOR_COLUMN) -> DataFrame:
    """Per table: greatest cursor value, rows a cursor load never picks up
    (NULL cursor) and all rows."""
    frames = [
        df.agg(
            F.max(cursor).alias("high_water_mark"),
            F.count_if(F.col(cursor).isNull()).alias("null_cursor_rows"),
            F.count(F.lit(1)).alias("total_rows"),
        ).select(F.lit(name).alias("table_name"), "high_water_mark", "null_cursor_rows", "total_rows")
        for name, df in tables.items()
    ]
    return _union(frames)
