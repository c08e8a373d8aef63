"""Silver tables: cleaned entities, refined customers, type-2 histories,
the customer-address and product dimensions and the two order-line facts.

Joins are equi-joins on natural keys (NULL never matches) and name no
physical strategy: adaptive execution picks broadcast or sort-merge from
runtime sizes and splits skewed partitions. Facts are header-line pairs, so
header revisions repeat lines unless the ``*_latest`` variants are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderly.functions.cleaning import AUDIT_COLUMN, generic_clean
from orderly.functions.keys import composite_key, mask_pii, sha256_text
from orderly.functions.quality import DROP, WARN, Rule, business_rules, expect
from orderly.operators.dedupe import latest_by_key
from orderly.operators.history import current_versions, scd2_history

# Columns that describe a copy rather than the entity; dropped before joins.
METADATA_COLUMNS = ("rowguid", "modifieddate", AUDIT_COLUMN)

# Expectations of the refined customer table.
CUSTOMER_RULES = (
    Rule("customerid_not_null", "customerid IS NOT NULL", DROP),
    Rule("email_present", "emailaddress IS NOT NULL", WARN),
)

# Drop expectations of the narrow order-line fact.
ORDER_FACT_RULES = (
    Rule("valid_orderqty", "orderqty > 0", DROP),
    Rule("valid_unitprice", "unitprice >= 0", DROP),
    Rule("valid_linetotal", "linetotal >= 0", DROP),
    Rule("salesorderid_not_null", "salesorderid IS NOT NULL", DROP),
    Rule("productid_not_null", "productid IS NOT NULL", DROP),
)

# Silent business rules of the wide order-line fact.
ORDERS_FACT_PREDICATES = ("orderqty > 0", "unitprice >= 0", "totaldue >= 0")

# Customer columns compared (left to right, NULL lowest) when two versions
# share one modifieddate.
CUSTOMER_TIE_COLUMNS = (
    "title", "firstname", "middlename", "lastname", "companyname",
    "emailaddress", "phone", "rowguid",
)

# Columns of the narrow fact, in output order.
NARROW_FACT_COLUMNS = (
    "salesorderid", "productid", "customerid", "orderdate", "orderqty",
    "unitprice", "unitpricediscount", "linetotal", "totaldue",
)

HEADER_FACT_COLUMNS = ("salesorderid", "customerid", "orderdate", "totaldue")
LINE_FACT_COLUMNS = ("salesorderid", "productid", "orderqty", "unitprice", "unitpricediscount", "linetotal")


def drop_metadata(df: DataFrame) -> DataFrame:
    """Drop the copy metadata (rowguid, modifieddate, audit timestamp)."""
    return df.drop(*METADATA_COLUMNS)


def clean_entity(bronze: DataFrame, processed_at: Column | None = None, keep_copies: bool = False) -> DataFrame:
    """The shared bronze-to-silver recipe (see ``generic_clean``)."""
    return generic_clean(bronze, processed_at=processed_at, keep_copies=keep_copies)


# -- customers ---------------------------------------------------------------

def refine_customers(clean_customer: DataFrame) -> DataFrame:
    """Hash the phone and add ``customer_sk``; no rows are removed."""
    masked = mask_pii(clean_customer, ["phone"])
    return masked.withColumn("customer_sk", sha256_text(F.col("customerid")))


def customer_refined(clean_customer: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Drop rows without a customer id, warn on missing email (counts go to
    ``observation``), hash the phone and add the surrogate key."""
    return refine_customers(expect(clean_customer, CUSTOMER_RULES, observation))


# The history drops refined customers without a key or a sequence value.
HISTORY_RULE = Rule("customer_history_key_and_sequence", "customerid IS NOT NULL AND modifieddate IS NOT NULL")


def history_counts() -> list[Column]:
    """Aggregates to observe on the history's input: rows it will drop."""
    return [F.count_if(~HISTORY_RULE.passes()).alias(HISTORY_RULE.name)]


def customer_history(refined: DataFrame) -> DataFrame:
    """Type-2 history of refined customers by customerid and modifieddate."""
    return scd2_history(
        refined,
        keys=["customerid"],
        sequence="modifieddate",
        tie_columns=[*CUSTOMER_TIE_COLUMNS, "customer_sk"],
        exclude=[AUDIT_COLUMN],
    )


def customer_current(history: DataFrame) -> DataFrame:
    """The current version of every customer."""
    return current_versions(history)


def latest_customer_versions(clean_customer: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Batch keyed deduplication: the latest row per customerid (greatest
    modifieddate, NULL lowest; ties by the remaining columns), stamped with
    ``processed_timestamp``."""
    rows = clean_customer.where(F.col("customerid").isNotNull()).drop(AUDIT_COLUMN)
    latest = latest_by_key(rows, ["customerid"], ["modifieddate", *CUSTOMER_TIE_COLUMNS])
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return latest.withColumn("processed_timestamp", stamp.cast("timestamp"))


def customer_address(clean_customer: DataFrame, clean_bridge: DataFrame, clean_address: DataFrame) -> DataFrame:
    """Every customer row with each address it uses through the bridge;
    customers without one keep NULL address columns (one-to-many: customer
    versions and multiple addresses multiply rows)."""
    bridge = drop_metadata(clean_bridge).select(
        F.col("customerid").alias("__b_customerid"), "addressid", "addresstype"
    )
    address = drop_metadata(clean_address).withColumnRenamed("addressid", "__a_addressid")
    address_cols = [c for c in address.columns if c != "__a_addressid"]
    joined = clean_customer.join(
        bridge, clean_customer["customerid"] == F.col("__b_customerid"), "left"
    ).join(address, F.col("addressid") == F.col("__a_addressid"), "left")
    return joined.select(*clean_customer.columns, "addressid", "addresstype", *address_cols)


# -- products ------------------------------------------------------------------

def product_dim(clean_product: DataFrame, clean_category: DataFrame) -> DataFrame:
    """Each product row with its direct category's parent and name
    (``category_name``); unknown or NULL categories give NULLs. A category
    with two names yields two rows. The category table is a bounded
    dimension, so the join is a broadcast in practice."""
    category = drop_metadata(clean_category).select(
        F.col("productcategoryid").alias("__c_id"),
        "parentproductcategoryid",
        F.col("name").alias("category_name"),
    )
    joined = clean_product.join(
        category, clean_product["productcategoryid"] == F.col("__c_id"), "left"
    )
    return joined.select(*clean_product.columns, "parentproductcategoryid", "category_name")


def product_price_history(clean_product: DataFrame) -> DataFrame:
    """Type-2 history of list prices by productid and modifieddate."""
    rows = clean_product.select(
        "productid", "modifieddate", "listprice", "standardcost", "name", "rowguid",
        "productcategoryid",
    )
    hist = scd2_history(
        rows,
        keys=["productid"],
        sequence="modifieddate",
        tie_columns=["listprice", "standardcost", "name", "rowguid"],
    )
    return hist.select(
        "productid", "listprice", "standardcost", "productcategoryid", "valid_from", "valid_to",
        "is_current",
    )


# -- orders --------------------------------------------------------------------

def latest_order_revision(clean_header: DataFrame) -> DataFrame:
    """One header per order: greatest revisionnumber, then modifieddate,
    then rowguid (remaining columns decide full ties)."""
    return latest_by_key(
        clean_header,
        ["salesorderid"],
        ["revisionnumber", "modifieddate", "rowguid"],
        exclude_from_ties=[AUDIT_COLUMN],
    )


def latest_order_lines(clean_detail: DataFrame) -> DataFrame:
    """One row per salesorderdetailid: greatest modifieddate, then rowguid."""
    return latest_by_key(
        clean_detail,
        ["salesorderdetailid"],
        ["modifieddate", "rowguid"],
        exclude_from_ties=[AUDIT_COLUMN],
    )


def order_line_pairs(
    header: DataFrame, detail: DataFrame, extra_header_columns: Sequence[str] = (),
    extra_line_columns: Sequence[str] = (),
) -> DataFrame:
    """Header-line pairs on salesorderid with the narrow fact's columns,
    before any rule. Only the needed columns are carried into the join."""
    h = header.select(*HEADER_FACT_COLUMNS, *extra_header_columns)
    d = detail.select(*LINE_FACT_COLUMNS, *extra_line_columns).withColumnRenamed("salesorderid", "__d_salesorderid")
    joined = h.join(d, h["salesorderid"] == F.col("__d_salesorderid"), "inner")
    return joined.select(*NARROW_FACT_COLUMNS, *extra_header_columns, *extra_line_columns)


def with_order_product_key(df: DataFrame) -> DataFrame:
    """Add ``order_product_sk`` from (salesorderid, productid)."""
    return df.withColumn("order_product_sk", composite_key(["salesorderid", "productid"]))


def order_product_fact(
    clean_header: DataFrame,
    clean_detail: DataFrame,
    observation: Observation | str | None = None,
    extra_header_columns: Sequence[str] = (),
    extra_line_columns: Sequence[str] = (),
) -> DataFrame:
    """Narrow fact: header-line pairs passing the five drop expectations
    (violations counted into ``observation``), with the composite key."""
    pairs = order_line_pairs(clean_header, clean_detail, extra_header_columns, extra_line_columns)
    kept = expect(pairs, ORDER_FACT_RULES, observation)
    return with_order_product_key(kept).select(
        *NARROW_FACT_COLUMNS, "order_product_sk", *extra_header_columns, *extra_line_columns
    )


def order_product_fact_latest(
    clean_header: DataFrame, clean_detail: DataFrame, extra_header_columns: Sequence[str] = (),
    extra_line_columns: Sequence[str] = (),
) -> DataFrame:
    """The narrow fact without revision double counting: latest header per
    order joined to one row per order line. Only columns that the fact has or
    that tell which row is latest are shuffled."""
    header = dict.fromkeys([*HEADER_FACT_COLUMNS, *extra_header_columns, "revisionnumber", "modifieddate", "rowguid"])
    line = dict.fromkeys([*LINE_FACT_COLUMNS, *extra_line_columns, "salesorderdetailid", "modifieddate", "rowguid"])
    return order_product_fact(
        latest_order_revision(clean_header.select(*header)),
        latest_order_lines(clean_detail.select(*line)),
        extra_header_columns=extra_header_columns,
        extra_line_columns=extra_line_columns,
    )


def order_rows(clean_header: DataFrame, clean_detail: DataFrame) -> DataFrame:
    """Header-line pairs with all header columns (without metadata) and all
    line columns, before any rule."""
    header = drop_metadata(clean_header)
    detail = clean_detail.withColumnRenamed("salesorderid", "__d_salesorderid")
    joined = header.join(detail, header["salesorderid"] == F.col("__d_salesorderid"), "inner")
    return joined.drop("__d_salesorderid")


def wide_fact_rows(pairs: DataFrame) -> DataFrame:
    """The pairs that pass the three business rules, with ``order_fact_sk``."""
    kept = business_rules(pairs, ORDERS_FACT_PREDICATES)
    return kept.withColumn("order_fact_sk", composite_key(["salesorderid", "productid"]))


def orders_fact(clean_header: DataFrame, clean_detail: DataFrame) -> DataFrame:
    """Wide fact: every kept header-line pair with all its columns."""
    return wide_fact_rows(order_rows(clean_header, clean_detail))


ADDRESS_COLUMNS = ("addressline1", "addressline2", "city", "stateprovince", "countryregion", "postalcode")


def customer_address_current(current_customers: DataFrame, clean_bridge: DataFrame, clean_address: DataFrame) -> DataFrame:
    """One row per current customer and address it uses: the customer's
    current version, the latest bridge row per (customer, address) and the
    latest row of each address (ties by the remaining columns); customers
    without a usable bridge row keep NULL address columns."""
    bridge = latest_by_key(
        clean_bridge.where(F.col("customerid").isNotNull() & F.col("addressid").isNotNull())
        .select("customerid", "addressid", "modifieddate", "addresstype", "rowguid"),
        ["customerid", "addressid"],
        ["modifieddate", "addresstype", "rowguid"],
    ).select(F.col("customerid").alias("__b_customerid"), "addressid", "addresstype")
    address = latest_by_key(
        clean_address.where(F.col("addressid").isNotNull())
        .select("addressid", "modifieddate", *ADDRESS_COLUMNS, "rowguid"),
        ["addressid"],
        ["modifieddate", *ADDRESS_COLUMNS, "rowguid"],
    ).select(F.col("addressid").alias("__a_addressid"), *ADDRESS_COLUMNS)
    customers = current_customers.select(
        "customerid", "title", "firstname", "middlename", "lastname", "companyname", "emailaddress", "customer_sk"
    )
    joined = customers.join(bridge, customers["customerid"] == F.col("__b_customerid"), "left").join(
        address, F.col("addressid") == F.col("__a_addressid"), "left"
    )
    return joined.select(*customers.columns, "addressid", "addresstype", *ADDRESS_COLUMNS)
