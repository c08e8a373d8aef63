"""Analytical reports beyond the core gold tables: monthly and category
views, top products, shipping delays, cohorts, RFM segmentation, history
analyses, hierarchy roll-ups, households and approximate aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderly.functions.dates import months_between_dates, utc_date, utc_instant, utc_month
from orderly.operators.components import bipartite_components
from orderly.operators.dedupe import latest_by_key
from orderly.operators.hierarchy import walk_to_root
from orderly.operators.history import as_of_join, versions_as_of
from orderly.operators.ranking import ntile_scores
from orderly.operators.sketches import heavy_hitters
from orderly.plans.gold import average, orders, quantity, revenue, with_category


def monthly_revenue_by_category(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Per UTC month and direct category (fact joined to every product_dim
    row of the product, as in sales by category)."""
    monthly = fact.withColumn("order_month", utc_month(F.col("orderdate")))
    return with_category(monthly, product_dim).groupBy("order_month", "productcategoryid", "category_name").agg(
        revenue().alias("revenue"),
        quantity().alias("quantity"),
        orders().alias("orders"),
    )


def top_products_per_category(fact: DataFrame, product_dim: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest revenue in each category (ties by
    productid). Revenue is aggregated per product first, so the ranking
    window sees one row per (category, product); Spark additionally keeps
    only the top k per category before that window's shuffle."""
    by_product = fact.groupBy("productid").agg(revenue().alias("revenue"))
    membership = product_dim.select("productid", "productcategoryid").distinct()
    scored = by_product.join(membership, "productid")
    w = Window.partitionBy("productcategoryid").orderBy(F.col("revenue").desc(), F.col("productid"))
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "productcategoryid", F.col("rank").cast("int"), "productid", "revenue"
    )


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with ``lift``: how much
    more often than by chance. ``baskets`` has one row per (salesorderid,
    productid) and is read several times, so pass a stored table.

    Pairs form within one order only, and counts combine before they are
    shuffled, so a product in very many orders is never gathered in one task.
    """
    left = baskets.select("salesorderid", F.col("productid").alias("product_a"))
    right = baskets.select("salesorderid", F.col("productid").alias("product_b"))
    pairs = (
        left.join(right, "salesorderid").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    per_product = baskets.groupBy("productid").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("salesorderid").cast("double").alias("n")).scalar()
    return (
        pairs.join(per_product.select(F.col("productid").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(per_product.select(F.col("productid").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def ship_delay_by_method(latest_headers: DataFrame) -> DataFrame:
    """Days from the UTC order date to the parsed ship date, per shipping
    method as stored; unparseable ship dates are excluded."""
    shipped = latest_headers.where(F.col("shipdate").isNotNull()).withColumn(
        "delay", F.datediff(F.col("shipdate"), utc_date(F.col("orderdate")))
    )
    return shipped.groupBy("shipmethod").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delay").cast("double").alias("avg_delay_days"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def monthly_order_value(fact_latest: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average order value per UTC month."""
    monthly = fact_latest.groupBy(utc_month(F.col("orderdate")).alias("order_month")).agg(
        revenue().alias("revenue"), orders().alias("orders")
    )
    return monthly.withColumn("avg_order_value", average(F.col("revenue"), F.col("orders")))


def customer_first_order_cohorts(latest_headers: DataFrame) -> DataFrame:
    """Customers by month of first (non-cancelled) order, and how many of
    each cohort ordered in every later month."""
    active = latest_headers.where(F.col("customerid").isNotNull() & (F.col("status") != 6)).select(
        "customerid", utc_month(F.col("orderdate")).alias("month")
    )
    months = active.distinct()
    cohort = months.groupBy("customerid").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = months.join(cohort, "customerid").withColumn(
        "months_since", months_between_dates(F.col("month"), F.col("cohort_month")).cast("int")
    )
    counts = activity.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def online_vs_reseller_sales(fact_latest_with_flag: DataFrame) -> DataFrame:
    """Per UTC year and online flag; expects the fact built with the
    header's ``onlineorderflag``."""
    return fact_latest_with_flag.groupBy(
        F.year(utc_date(F.col("orderdate"))).cast("int").alias("order_year"), "onlineorderflag"
    ).agg(
        revenue().alias("revenue"),
        orders().alias("orders"),
        F.count_distinct("customerid").alias("customers"),
    )


def discount_summary_by_product(fact: DataFrame) -> DataFrame:
    """List revenue, discount given and stored net revenue per product."""
    gross_line = F.col("orderqty") * F.col("unitprice")
    return fact.groupBy("productid").agg(
        F.sum(gross_line).cast("decimal(38,4)").alias("gross"),
        F.sum(gross_line * F.col("unitpricediscount")).cast("decimal(38,4)").alias("discount"),
        revenue().alias("net"),
        F.count_if(F.col("unitpricediscount") > 0).alias("discounted_lines"),
    )


RFM_AS_OF = dt.date(2026, 1, 1)


def customer_rfm_scores(fact_latest: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintiles (5 = best) per customer.
    The three rankings are global sorts done by ``ntile_scores`` without a
    single-task window."""
    measures = (
        fact_latest.where(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(
            F.max(utc_date(F.col("orderdate"))).alias("__last"),
            orders().alias("frequency"),
            revenue().alias("monetary"),
        )
        .withColumn("recency_days", F.datediff(F.lit(as_of), F.col("__last")).cast("int"))
        .drop("__last")
    )
    cid = F.col("customerid")
    scored = ntile_scores(measures, [F.col("recency_days").desc(), cid], 5, "r_score")
    scored = ntile_scores(scored, [F.col("frequency"), cid], 5, "f_score")
    scored = ntile_scores(scored, [F.col("monetary"), cid], 5, "m_score")
    return scored.select(
        "customerid", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


# -- customer history analyses ------------------------------------------------

def customer_version_counts(history: DataFrame) -> DataFrame:
    """Per customer: versions, first and last change and distinct non-NULL emails."""
    return history.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_seen"),
        F.max("valid_from").alias("last_change"),
        F.count_distinct("emailaddress").alias("email_versions"),
    )


def customer_email_changes(history: DataFrame) -> DataFrame:
    """Email changes between consecutive versions. Consecutive versions are
    linked by the history's own interval end (``valid_to`` = the next
    version's ``valid_from``), an equi-join on (customer, instant) that no
    hot customer can skew, instead of a per-customer window."""
    prev = history.where(F.col("valid_to").isNotNull()).select(
        F.col("customerid").alias("__p_id"),
        F.col("valid_to").alias("__p_to"),
        F.col("emailaddress").alias("old_email"),
    )
    nxt = history.select("customerid", "valid_from", F.col("emailaddress").alias("new_email"))
    pairs = nxt.join(
        prev,
        (nxt["customerid"] == F.col("__p_id")) & (nxt["valid_from"] == F.col("__p_to")),
        "inner",
    )
    return pairs.where(~F.col("old_email").eqNullSafe(F.col("new_email"))).select(
        "customerid", F.col("valid_from").alias("changed_at"), "old_email", "new_email"
    )


CUSTOMER_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def customer_as_of(history: DataFrame, instant: dt.datetime = CUSTOMER_AS_OF) -> DataFrame:
    """The history versions valid at ``instant``."""
    return versions_as_of(history, utc_instant(instant))


def order_fact_customer_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with the customer version valid at its order time."""
    return as_of_join(
        fact, history, "customerid", "orderdate", "customerid",
        ["customer_sk", "emailaddress", "companyname"],
    )


# -- hierarchy and graph ---------------------------------------------------------

def category_paths(clean_category: DataFrame) -> DataFrame:
    """Root, depth and root-to-node id path of every category."""
    return walk_to_root(clean_category, "productcategoryid", "parentproductcategoryid")


def revenue_by_top_category(fact_latest: DataFrame, product_dim: DataFrame, paths: DataFrame) -> DataFrame:
    """Revenue rolled up to each top-level category. A product whose
    versions sit under different roots counts once under each."""
    roots = paths.select(F.col("productcategoryid").alias("__cat"), F.col("root_id"))
    product_roots = (
        product_dim.select("productid", "productcategoryid")
        .join(roots, F.col("productcategoryid") == F.col("__cat"), "left")
        .select(F.col("productid").alias("__p_id"), F.col("root_id").cast("int").alias("root_category_id"))
        .distinct()
    )
    joined = fact_latest.join(product_roots, fact_latest["productid"] == F.col("__p_id"), "left")
    return joined.groupBy("root_category_id").agg(revenue().alias("revenue"), orders().alias("orders"))


def shared_address_households(clean_bridge: DataFrame) -> DataFrame:
    """Customers linked through shared addresses, as connected components."""
    comps = bipartite_components(clean_bridge, "customerid", "addressid")
    return comps.select(
        "customerid",
        F.col("component").alias("household_id"),
        F.col("component_size").cast("long").alias("household_size"),
    )


# -- approximate aggregates --------------------------------------------------------

def approx_daily_distinct_customers(clean_header: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per UTC day."""
    return (
        clean_header.where(F.col("customerid").isNotNull())
        .groupBy(utc_date(F.col("orderdate")).alias("order_day"))
        .agg(F.approx_count_distinct("customerid", rsd).cast("long").alias("approx_customers"))
    )


def approx_order_value_percentiles(latest_headers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of order totals per UTC month; every value
    returned is an actual total of that month (rank error 1/accuracy)."""
    pct = F.percentile_approx(
        F.col("totaldue").cast("double"), F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy
    )
    monthly = latest_headers.groupBy(utc_month(F.col("orderdate")).alias("order_month")).agg(
        pct.alias("__p")
    )
    return monthly.select(
        "order_month",
        F.col("__p")[0].alias("p50"),
        F.col("__p")[1].alias("p90"),
        F.col("__p")[2].alias("p99"),
    )


def approx_product_heavy_hitters(clean_detail: DataFrame) -> DataFrame:
    """Products with at least 1% of order lines; the counts are exact."""
    return heavy_hitters(clean_detail, "productid", support=0.01, error=0.005, name="approx_lines")


# -- revision-free and point-in-time views -----------------------------------------------

def daily_sales_latest(fact_latest: DataFrame) -> DataFrame:
    """Daily KPIs per UTC day from the revision-free fact, so revenue adds
    up to what the latest order revisions say."""
    return fact_latest.groupBy(utc_date(F.col("orderdate")).alias("order_day")).agg(
        revenue().alias("daily_revenue"),
        F.sum("orderqty").cast("bigint").alias("total_quantity_sold"),
        orders().alias("total_orders"),
    )


def product_price_as_of_order(fact_latest: DataFrame, price_history: DataFrame) -> DataFrame:
    """Each revision-free order line with the list price valid when the
    order was placed, and how far the charged unit price is below it
    (NULL when the order predates the product's first version)."""
    priced = as_of_join(fact_latest, price_history, "productid", "orderdate", "productid", ["listprice"])
    return priced.select(
        "salesorderid", "productid", "orderdate", "unitprice", "listprice",
        (F.col("listprice") - F.col("unitprice")).alias("price_gap"),
    )


def current_product_categories(clean_product: DataFrame, clean_category: DataFrame) -> DataFrame:
    """One row per product: its current category id and that category's
    current name (latest rows; ties as in the price history)."""
    products = latest_by_key(
        clean_product.where(F.col("productid").isNotNull()).select(
            "productid", "modifieddate", "listprice", "standardcost", "name", "rowguid", "productcategoryid"
        ),
        ["productid"],
        ["modifieddate", "listprice", "standardcost", "name", "rowguid"],
    )
    names = latest_by_key(
        clean_category.where(F.col("productcategoryid").isNotNull()).select(
            "productcategoryid", "modifieddate", "name", "rowguid"
        ),
        ["productcategoryid"],
        ["modifieddate", "name", "rowguid"],
    ).select(F.col("productcategoryid").alias("__c_id"), F.col("name").alias("category_name"))
    return products.join(names, F.col("productcategoryid") == F.col("__c_id"), "left").select(
        "productid", "productcategoryid", "category_name"
    )


def category_revenue_latest(fact_latest: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per current category: one category per product, so the
    totals add up exactly to the revision-free fact's revenue."""
    return with_category(fact_latest, categories).groupBy("productcategoryid", "category_name").agg(
        revenue().alias("revenue"),
        quantity().alias("quantity"),
        orders().alias("orders"),
    )
