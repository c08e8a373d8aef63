"""Gold KPI tables over the narrow order-line fact.

Revenue is always the exact decimal sum of ``linetotal`` (never
recomputed), quantity the sum of ``orderqty`` and orders the exact number
of distinct ``salesorderid``; ``totaldue`` repeats on every line of an
order and is never summed.

Where a join multiplies fact lines (customer versions, several addresses),
the fact is first reduced to one row per (join key, order) so the shuffle
into the join carries orders, not lines; distinct order counts stay exact
because the order id survives the reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.functions.dates import utc_date
from orderly.operators.dedupe import latest_by_key

MONEY = "decimal(28,4)"
WIDE_MONEY = "decimal(38,4)"


def revenue(col: str = "linetotal") -> Column:
    """Exact decimal revenue: the sum of line totals."""
    return F.sum(col).cast(MONEY)


def quantity(col: str = "orderqty") -> Column:
    """Units sold: the sum of order quantities."""
    return F.sum(col).cast("bigint")


def orders(col: str = "salesorderid") -> Column:
    """Exact number of distinct orders."""
    return F.count_distinct(col)


def average(total: Column, count: Column) -> Column:
    """Money / count as DOUBLE (the decimal sum is cast first)."""
    return F.try_divide(total.cast("double"), count)


def per_order(fact: DataFrame, *keys: str) -> DataFrame:
    """Fact reduced to one row per (keys, order) with revenue ``rev`` and
    quantity ``qty``: the map-side-combinable pre-aggregate of joins that
    repeat lines."""
    return fact.groupBy(*keys, "salesorderid").agg(
        F.sum("linetotal").alias("rev"), F.sum("orderqty").alias("qty")
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per raw orderdate timestamp (not truncated)."""
    return fact.groupBy("orderdate").agg(
        revenue().alias("daily_revenue"),
        quantity().alias("total_quantity_sold"),
        orders().alias("total_orders"),
    )


def daily_sales_by_day(fact: DataFrame) -> DataFrame:
    """Per UTC calendar day of orderdate."""
    return fact.groupBy(utc_date(F.col("orderdate")).alias("order_day")).agg(
        revenue().alias("daily_revenue"),
        quantity().alias("total_quantity_sold"),
        orders().alias("total_orders"),
    )


def sales_by_product(fact: DataFrame) -> DataFrame:
    """Per productid; the revenue column keeps its historical name."""
    return fact.groupBy("productid").agg(
        revenue().alias("category_revenue"),
        quantity().alias("total_quantity_sold"),
        orders().alias("total_orders"),
    )


def customer_totals(fact: DataFrame) -> DataFrame:
    """Revenue, quantity, orders and average order value per customer id."""
    totals = fact.groupBy("customerid").agg(
        revenue().alias("total_revenue"),
        quantity().alias("total_quantity"),
        orders().alias("total_orders"),
    )
    return totals.withColumn("avg_order_value", average(F.col("total_revenue"), F.col("total_orders")))


def with_customer_name(df: DataFrame) -> DataFrame:
    """first || ' ' || last; NULL if either part is NULL; not trimmed."""
    return df.withColumn("customer_name", F.concat(F.col("firstname"), F.lit(" "), F.col("lastname")))


PROFILE_COLUMNS = (
    "customerid", "total_revenue", "total_quantity", "total_orders", "avg_order_value",
    "firstname", "lastname", "emailaddress", "customer_name",
)


def customer_sales_profile(fact: DataFrame, refined_customers: DataFrame) -> DataFrame:
    """Lifetime KPIs per customer (NULL customer is one group), then each
    refined version's name and email: k versions give k rows."""
    attrs = refined_customers.select(
        F.col("customerid").alias("__c_id"), "firstname", "lastname", "emailaddress"
    )
    totals = customer_totals(fact)
    joined = totals.join(attrs, totals["customerid"] == F.col("__c_id"), "left")
    return with_customer_name(joined).select(*PROFILE_COLUMNS)


def customer_sales_profile_latest(fact_latest: DataFrame, current_customers: DataFrame) -> DataFrame:
    """One row per customer from the revision-free fact, named from the
    current history version."""
    return customer_sales_profile(fact_latest, current_customers)


REGION = ("countryregion", "stateprovince", "city")


def revenue_by_region(fact: DataFrame, customer_address: DataFrame) -> DataFrame:
    """Fact lines joined to every customer-address row of their customer;
    revenue counts once per matching row, so totals may exceed the fact."""
    regions = customer_address.select(F.col("customerid").alias("__c_id"), *REGION)
    orders_ = per_order(fact, "customerid")
    joined = orders_.join(regions, orders_["customerid"] == F.col("__c_id"), "left")
    return joined.groupBy(*REGION).agg(
        F.sum("rev").cast(MONEY).alias("total_revenue"), orders().alias("total_orders")
    )


def primary_regions(clean_bridge: DataFrame, clean_address: DataFrame) -> DataFrame:
    """One region per customer: its lowest existing addressid, described by
    that address's latest row (ties: greatest region tuple)."""
    address = latest_by_key(
        clean_address.select("addressid", "modifieddate", *REGION),
        ["addressid"],
        ["modifieddate", *REGION],
    )
    existing = address.select(F.col("addressid").alias("__a_id"))
    primary = (
        clean_bridge.select("customerid", "addressid")
        .where(F.col("customerid").isNotNull())
        .join(existing, F.col("addressid") == F.col("__a_id"), "left_semi")
        .groupBy("customerid")
        .agg(F.min("addressid").alias("addressid"))
    )
    return primary.join(address, "addressid").select("customerid", *REGION)


def map_primary_region(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Each fact row with its customer's primary region (one row per
    customer on the right, so lines are never repeated)."""
    r = regions.select(F.col("customerid").alias("__r_id"), *REGION)
    return fact.join(r, fact["customerid"] == F.col("__r_id"), "left").drop("__r_id")


def revenue_by_region_primary_address(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Regional revenue with every line counted once, under its customer's primary region."""
    mapped = map_primary_region(per_order(fact, "customerid"), regions)
    return mapped.groupBy(*REGION).agg(
        F.sum("rev").cast(MONEY).alias("total_revenue"), orders().alias("total_orders")
    )


def revenue_by_region_rollup(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """(country, state, city), (country, state), (country) and grand-total
    rows; ``grouping_id`` tells rolled-up NULLs from real NULL values."""
    mapped = map_primary_region(per_order(fact, "customerid"), regions)
    rolled = mapped.rollup(*REGION).agg(
        F.sum("rev").cast(MONEY).alias("total_revenue"),
        orders().alias("total_orders"),
        F.grouping_id().alias("__gid"),
    )
    level = (
        F.when(F.col("__gid") == 0, 3)
        .when(F.col("__gid") == 1, 2)
        .when(F.col("__gid") == 3, 1)
        .otherwise(0)
        .cast("int")
    )
    return rolled.select(level.alias("level"), *REGION, "total_revenue", "total_orders")


def with_category(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Fact lines with each ``productcategoryid`` and ``category_name`` of
    their product. Lines are not summed per (product, order) first: an order
    rarely has a product twice, so that would only keep all of them in memory
    once more."""
    dim = categories.select(F.col("productid").alias("__p_id"), "productcategoryid", "category_name")
    return fact.join(dim, fact["productid"] == F.col("__p_id"), "left")


def sales_by_category(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Fact lines joined to every product_dim row of their product (price
    versions and renamed categories repeat lines), summed by direct
    category id and name; unknown products form the NULL group."""
    return with_category(fact, product_dim).groupBy("productcategoryid", "category_name").agg(
        revenue().alias("category_revenue"),
        quantity().alias("total_quantity_sold"),
        orders().alias("total_orders"),
    )


def revenue_reconciliation(
    fact: DataFrame,
    daily: DataFrame,
    by_product: DataFrame,
    by_category: DataFrame,
    by_region: DataFrame,
    by_customer: DataFrame,
) -> DataFrame:
    """One row comparing the fact's revenue with every gold table's; each
    figure is a scalar subquery over an already-aggregated table."""
    spark = fact.sparkSession

    def total(df: DataFrame, col: str) -> Column:
        return df.agg(F.sum(col).cast(WIDE_MONEY)).scalar()

    fact_revenue = total(fact, "linetotal")
    region_total = total(by_region, "total_revenue")
    return spark.range(1).select(
        fact_revenue.alias("fact_revenue"),
        total(daily, "daily_revenue").alias("daily_total"),
        total(by_product, "category_revenue").alias("product_total"),
        total(by_category, "category_revenue").alias("category_total"),
        region_total.alias("region_total"),
        total(by_customer, "total_revenue").alias("customer_total"),
        (region_total - fact_revenue).cast(WIDE_MONEY).alias("region_overcount"),
    )


def _latest(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """The latest row of every non-NULL key; ties by the columns in order."""
    known = rows.where(F.col(key).isNotNull()).select(key, "modifieddate", *columns, "rowguid")
    return latest_by_key(known, [key], ["modifieddate", *columns, "rowguid"])


def sales_mart(
    lines: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame, paths: DataFrame,
    addresses: DataFrame,
) -> DataFrame:
    """One flat row per revision-free order line, with its customer's company,
    its product, category and top category, and the region it ships to.

    ``lines`` is the revision-free fact with the order's status, online flag
    and ship-to address and the line id. Every lookup has one row per key, so
    no line repeats; an unknown or NULL id gives NULLs.
    """
    company = customers.select(F.col("customerid").alias("_customer"), "companyname")
    product = _latest(products, "productid", "name", "productcategoryid").select(
        F.col("productid").alias("_product"), F.col("name").alias("product_name"), "productcategoryid"
    )
    names = _latest(categories, "productcategoryid", "name")
    category = names.select(F.col("productcategoryid").alias("_category"), F.col("name").alias("category_name"))
    top = paths.select(F.col("productcategoryid").alias("_node"), "root_id").join(
        names.select(F.col("productcategoryid").alias("root_id"), F.col("name").alias("top_category_name")), "root_id"
    )
    region = ("countryregion", "stateprovince", "city")
    address = _latest(addresses, "addressid", *region).select(
        F.col("addressid").alias("_address"), *[F.col(c).alias(f"ship_{c}") for c in region]
    )
    return (
        lines.join(company, F.col("customerid") == F.col("_customer"), "left")
        .join(product, F.col("productid") == F.col("_product"), "left")
        .join(category, F.col("productcategoryid") == F.col("_category"), "left")
        .join(top, F.col("productcategoryid") == F.col("_node"), "left")
        .join(address, F.col("shiptoaddressid") == F.col("_address"), "left")
        .select(
            "salesorderdetailid", "salesorderid", utc_date(F.col("orderdate")).alias("order_day"), "status",
            "onlineorderflag", "customerid", "companyname", "productid", "product_name", "productcategoryid",
            "category_name", "top_category_name", "ship_countryregion", "ship_stateprovince", "ship_city",
            "orderqty", "unitprice", "unitpricediscount", "linetotal",
        )
    )
