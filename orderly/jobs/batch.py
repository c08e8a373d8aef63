"""Batch jobs over a bronze folder, one per dataset or report.

Jobs that own a dataset write it (silver tables as ``silver_*``, gold
tables as ``gold_*``) and return the stored table; report jobs return their
plan. Expectation counts are observed while the dataset is written -- no
extra pass -- and stored in ``expectation_metrics`` keyed by
(table, batch, rule), so a re-run overwrites rather than adds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderly.functions.cleaning import cast_columns as cast_columns_step
from orderly.functions.cleaning import fill_nulls as fill_nulls_step
from orderly.functions.cleaning import trim_strings as trim_strings_step
from orderly.functions.dates import freshness_flag as freshness_flag_step
from orderly.functions.keys import mask_pii
from orderly.functions.quality import Rule, require_foreign_key as require_fk_step
from orderly.functions.quality import require_parent_key as require_parent_step
from orderly.functions.quality import row_filter as row_filter_step
from orderly.jobs.model import SalesModel
from orderly.plans import analytics, audits, distinct_counts, gold, restatements, silver
from orderly.sources.bronze import NATURAL_KEYS
from orderly.sources.metrics import record_metrics
from orderly.sources.storage import TableStore

def _store(spark: SparkSession) -> TableStore:
    return TableStore.in_session(spark)


def write_with_expectations(
    store: TableStore, table: str, plan_with_observation, rules: list[Rule], batch: str = "full"
) -> DataFrame:
    """Write a dataset whose plan observes expectation counts, then record
    the counts observed during that same write."""
    obs = Observation(f"{table}_expectations")
    stored = store.write(plan_with_observation(obs), table)
    record_metrics(store, table, batch, rules, obs.get)
    return stored


# -- cleaning --------------------------------------------------------------------

def _clean(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    model = SalesModel(spark, source_dir)
    return _store(spark).write(model.clean(entity), f"silver_{entity}")


def clean_customer(spark, source_dir):
    """Cleaned customers (all versions kept), written as silver_customer."""
    return _clean(spark, source_dir, "customer")


def clean_address(spark, source_dir):
    """Cleaned addresses, written as silver_address."""
    return _clean(spark, source_dir, "address")


def clean_customeraddress(spark, source_dir):
    """Cleaned customer-address bridge rows, written as silver_customeraddress."""
    return _clean(spark, source_dir, "customeraddress")


def clean_product(spark, source_dir):
    """Cleaned products (price versions kept), written as silver_product."""
    return _clean(spark, source_dir, "product")


def clean_productcategory(spark, source_dir):
    """Cleaned product categories, written as silver_productcategory."""
    return _clean(spark, source_dir, "productcategory")


def clean_orderheader(spark, source_dir):
    """Cleaned order headers with the text ship date parsed, written as silver_orderheader."""
    return _clean(spark, source_dir, "orderheader")


def clean_orderdetail(spark, source_dir):
    """Cleaned order lines, written as silver_orderdetail."""
    return _clean(spark, source_dir, "orderdetail")


# -- silver ----------------------------------------------------------------------

def customer_refined(spark, source_dir):
    """Refined customers (no NULL ids, hashed phone, surrogate key) with rule counts stored."""
    model = SalesModel(spark, source_dir)
    return write_with_expectations(
        _store(spark),
        "silver_customer_refined",
        lambda obs: silver.customer_refined(model.clean("customer"), obs),
        list(silver.CUSTOMER_RULES),
    )


# Rows the customer history drops: no key or no sequence value.
HISTORY_RULES = [silver.HISTORY_RULE]


def customer_history(spark, source_dir):
    """Type-2 history of refined customers, written as silver_customer_scd; dropped rows counted."""
    model = SalesModel(spark, source_dir)

    def plan(obs):
        return silver.customer_history(model.customer_refined.observe(obs, *silver.history_counts()))

    return write_with_expectations(_store(spark), "silver_customer_scd", plan, HISTORY_RULES)


def customer_address(spark, source_dir):
    """Customers with every address they use, written as silver_customer_address."""
    return _store(spark).write(SalesModel(spark, source_dir).customer_address, "silver_customer_address")


def product_dim(spark, source_dir):
    """Products with their direct category, written as silver_product_dim."""
    return _store(spark).write(SalesModel(spark, source_dir).product_dim, "silver_product_dim")


def orders_fact(spark, source_dir):
    """Wide header-line fact under three business rules, written as silver_orders_fact."""
    return _store(spark).write(SalesModel(spark, source_dir).orders_fact, "silver_orders_fact")


def order_product_fact(spark, source_dir):
    """Narrow header-line fact under five drop rules, with violations stored per rule."""
    model = SalesModel(spark, source_dir)
    return write_with_expectations(
        _store(spark),
        "silver_order_product_fact",
        lambda obs: silver.order_product_fact(model.clean("orderheader"), model.clean("orderdetail"), obs),
        list(silver.ORDER_FACT_RULES),
    )


def latest_order_revision(spark, source_dir):
    """One header per order: its latest revision."""
    return SalesModel(spark, source_dir).latest_headers


def order_product_fact_latest(spark, source_dir):
    """The narrow fact from latest headers and one row per order line."""
    return SalesModel(spark, source_dir).order_product_fact_latest


def product_price_history(spark, source_dir):
    """Type-2 history of product list prices."""
    return silver.product_price_history(SalesModel(spark, source_dir).clean("product"))


def customer_current(spark, source_dir):
    """The current version of every customer."""
    return SalesModel(spark, source_dir).customer_current


def customer_as_of(spark, source_dir):
    """The customer versions valid on 2024-07-01 (point-in-time dimension)."""
    return analytics.customer_as_of(SalesModel(spark, source_dir).customer_history)


def dedupe_latest_by_key(spark, source_dir):
    """The latest row per customer, stamped with the processing time."""
    return silver.latest_customer_versions(SalesModel(spark, source_dir).versions("customer"))


# -- gold ------------------------------------------------------------------------

def daily_sales(spark, source_dir):
    """Revenue, quantity and orders per raw order timestamp (gold_daily_sales)."""
    return _store(spark).write(SalesModel(spark, source_dir).daily_sales, "gold_daily_sales")


def sales_by_product(spark, source_dir):
    """Revenue, quantity and orders per product (gold_sales_by_category)."""
    return _store(spark).write(SalesModel(spark, source_dir).sales_by_product, "gold_sales_by_category")


def customer_sales_profile(spark, source_dir):
    """Lifetime KPIs per customer with name and email of each refined version."""
    return _store(spark).write(
        SalesModel(spark, source_dir).customer_sales_profile, "gold_customer_sales_profile"
    )


def revenue_by_region(spark, source_dir):
    """Revenue and orders per country, state and city over all customer addresses."""
    return _store(spark).write(SalesModel(spark, source_dir).revenue_by_region, "gold_revenue_by_region")


def sales_by_category(spark, source_dir):
    """Revenue, quantity and orders per direct product category."""
    return _store(spark).write(
        SalesModel(spark, source_dir).sales_by_category, "gold_sales_by_product_category"
    )


def daily_sales_by_day(spark, source_dir):
    """Daily KPIs per UTC calendar day."""
    return gold.daily_sales_by_day(SalesModel(spark, source_dir).order_product_fact)


def revenue_by_region_primary_address(spark, source_dir):
    """Regional revenue with each customer mapped to one primary address."""
    m = SalesModel(spark, source_dir)
    return gold.revenue_by_region_primary_address(m.order_product_fact, m.primary_regions)


def revenue_by_region_rollup(spark, source_dir):
    """Primary-address regional revenue with state, country and grand-total subtotals."""
    m = SalesModel(spark, source_dir)
    return gold.revenue_by_region_rollup(m.order_product_fact, m.primary_regions)


def customer_sales_profile_latest(spark, source_dir):
    """One profile row per customer from the revision-free fact and current names."""
    m = SalesModel(spark, source_dir)
    return gold.customer_sales_profile_latest(m.order_product_fact_latest, m.customer_current)


def revenue_reconciliation(spark, source_dir):
    """Fact revenue against every gold table's total, exposing the regional overcount."""
    m = SalesModel(spark, source_dir)
    # Every gold table is built from the same fact and dimensions; store
    # them once instead of recomputing them under each total.
    m.materialize(_store(spark), "order_product_fact", "customer_refined", "customer_address", "product_dim")
    return gold.revenue_reconciliation(
        m.order_product_fact, m.daily_sales, m.sales_by_product, m.sales_by_category,
        m.revenue_by_region, m.customer_sales_profile,
    )


# -- analytics ---------------------------------------------------------------------

def monthly_revenue_by_category(spark, source_dir):
    """Revenue, quantity and orders per UTC month and direct category."""
    m = SalesModel(spark, source_dir)
    return analytics.monthly_revenue_by_category(m.order_product_fact, m.product_dim)


def top_products_per_category(spark, source_dir):
    """The five products with the highest revenue in each category."""
    m = SalesModel(spark, source_dir)
    return analytics.top_products_per_category(m.order_product_fact, m.product_dim)


def products_bought_together(spark, source_dir):
    """Product pairs that share an order in the revision-free fact, with counts and lift."""
    fact = SalesModel(spark, source_dir).order_product_fact_latest
    baskets = _store(spark).write(fact.select("salesorderid", "productid").distinct(), "order_baskets")
    return analytics.products_bought_together(baskets)


def ship_delay_by_method(spark, source_dir):
    """Days from order to shipment per shipping method (latest revisions)."""
    return analytics.ship_delay_by_method(SalesModel(spark, source_dir).latest_headers)


def monthly_order_value(spark, source_dir):
    """Monthly revenue, orders and average order value from the revision-free fact."""
    return analytics.monthly_order_value(SalesModel(spark, source_dir).order_product_fact_latest)


def customer_first_order_cohorts(spark, source_dir):
    """Customers per first-order month and how many order again in later months."""
    return analytics.customer_first_order_cohorts(SalesModel(spark, source_dir).latest_headers)


def online_vs_reseller_sales(spark, source_dir):
    """Revenue, orders and customers per year, online versus offline."""
    m = SalesModel(spark, source_dir)
    fact = silver.order_product_fact_latest(
        m.versions("orderheader"), m.versions("orderdetail"), extra_header_columns=["onlineorderflag"]
    )
    return analytics.online_vs_reseller_sales(fact)


def discount_summary_by_product(spark, source_dir):
    """List revenue, discount given and stored net revenue per product."""
    return analytics.discount_summary_by_product(SalesModel(spark, source_dir).order_product_fact)


def customer_rfm_scores(spark, source_dir):
    """Recency, frequency and monetary quintile scores per customer."""
    return analytics.customer_rfm_scores(SalesModel(spark, source_dir).order_product_fact_latest)


def customer_version_counts(spark, source_dir):
    """Versions, first and last change and distinct emails per customer."""
    return analytics.customer_version_counts(SalesModel(spark, source_dir).customer_history)


def customer_email_changes(spark, source_dir):
    """Every email change between consecutive customer versions."""
    return analytics.customer_email_changes(SalesModel(spark, source_dir).customer_history)


def order_fact_customer_as_of(spark, source_dir):
    """Fact lines with the customer version valid at order time."""
    m = SalesModel(spark, source_dir)
    return analytics.order_fact_customer_as_of(m.order_product_fact, m.customer_history)


def category_paths(spark, source_dir):
    """Root, depth and id path of every product category."""
    return SalesModel(spark, source_dir).category_paths


def revenue_by_top_category(spark, source_dir):
    """Revision-free revenue rolled up to top-level categories."""
    m = SalesModel(spark, source_dir)
    return analytics.revenue_by_top_category(m.order_product_fact_latest, m.product_dim, m.category_paths)


def shared_address_households(spark, source_dir):
    """Households: customers connected through shared addresses."""
    return analytics.shared_address_households(SalesModel(spark, source_dir).clean("customeraddress"))


def approx_daily_distinct_customers(spark, source_dir):
    """Approximate distinct ordering customers per UTC day."""
    return analytics.approx_daily_distinct_customers(SalesModel(spark, source_dir).clean("orderheader"))


def approx_order_value_percentiles(spark, source_dir):
    """Approximate p50/p90/p99 of order totals per UTC month."""
    return analytics.approx_order_value_percentiles(SalesModel(spark, source_dir).latest_headers)


def approx_product_heavy_hitters(spark, source_dir):
    """Products with at least 1% of order lines; the counts are exact."""
    return analytics.approx_product_heavy_hitters(SalesModel(spark, source_dir).clean("orderdetail"))


# -- row operators on cleaned tables --------------------------------------------------

# Example cast map for cleaned order lines.
ORDER_LINE_CASTS = {
    "orderqty": "int",
    "unitprice": "double",
    "linetotal": "double",
    "salesorderdetailid": "string",
}

# Example defaults for missing product attributes.
PRODUCT_DEFAULTS = {"color": "NA", "size": "NA", "weight": 0.0, "productcategoryid": 0}

# Example caller predicate: shipped online orders.
SHIPPED_ONLINE = "status = 5 AND onlineorderflag"

FRESHNESS_AS_OF = dt.date(2025, 12, 31)

# Example salt for hashing personal fields in shared tables.
PII_SALT = "rotating-salt-01"


def cast_columns(spark, source_dir):
    """Cleaned order lines with selected columns cast in place."""
    return cast_columns_step(SalesModel(spark, source_dir).clean("orderdetail"), ORDER_LINE_CASTS)


def fill_nulls(spark, source_dir):
    """Cleaned products with missing attributes set to defaults."""
    return fill_nulls_step(SalesModel(spark, source_dir).clean("product"), PRODUCT_DEFAULTS)


def row_filter(spark, source_dir):
    """Cleaned headers of shipped online orders (a caller's SQL predicate)."""
    return row_filter_step(SalesModel(spark, source_dir).clean("orderheader"), SHIPPED_ONLINE)


def require_foreign_key(spark, source_dir):
    """Cleaned order lines with a non-NULL product key."""
    return require_fk_step(SalesModel(spark, source_dir).clean("orderdetail"), "productid")


def require_parent_key(spark, source_dir):
    """Cleaned order lines whose product exists."""
    m = SalesModel(spark, source_dir)
    return require_parent_step(m.clean("orderdetail"), m.versions("product"), "productid")


def freshness_flag(spark, source_dir):
    """Cleaned headers flagged when ordered within 7 days of 2025-12-31."""
    headers = SalesModel(spark, source_dir).clean("orderheader")
    flagged = freshness_flag_step(headers, "orderdate", threshold_days=7, as_of=FRESHNESS_AS_OF)
    return flagged.select("salesorderid", "revisionnumber", "orderdate", "is_fresh")


def trim_strings(spark, source_dir):
    """Cleaned customers with leading and trailing spaces removed."""
    return trim_strings_step(SalesModel(spark, source_dir).clean("customer"))


def mask_pii_salted(spark, source_dir):
    """Customer-address rows with phone and email replaced by salted hashes."""
    rows = SalesModel(spark, source_dir).customer_address
    return mask_pii(rows, ["phone", "emailaddress"], salt=PII_SALT)


# -- audits ---------------------------------------------------------------------------

def orphan_order_lines(spark, source_dir):
    """Cleaned order lines whose header never arrived."""
    m = SalesModel(spark, source_dir)
    return audits.orphan_order_lines(m.clean("orderdetail"), m.versions("orderheader"))


def orders_without_lines(spark, source_dir):
    """Orders with headers but no order line."""
    m = SalesModel(spark, source_dir)
    return audits.orders_without_lines(m.clean("orderheader"), m.clean("orderdetail"))


def lines_unknown_product(spark, source_dir):
    """Products referenced by lines but missing from the product table."""
    m = SalesModel(spark, source_dir)
    return audits.lines_unknown_product(m.clean("orderdetail"), m.versions("product"))


def orders_unknown_customer(spark, source_dir):
    """Orders pointing at a customer id no customer row carries."""
    m = SalesModel(spark, source_dir)
    return audits.orders_unknown_customer(m.versions("orderheader"), m.versions("customer"))


def customers_without_address(spark, source_dir):
    """Customers without a bridge row to an existing address."""
    m = SalesModel(spark, source_dir)
    return audits.customers_without_address(
        m.clean("customer"), m.clean("customeraddress"), m.clean("address")
    )


def composite_key_collisions(spark, source_dir):
    """Narrow-fact surrogate keys shared by several fact rows."""
    return audits.composite_key_collisions(SalesModel(spark, source_dir).order_product_fact)


def column_null_profile(spark, source_dir):
    """NULL, empty, blank and padded counts of every bronze column."""
    return audits.column_null_profile(SalesModel(spark, source_dir).bronze_tables())


def entity_duplicate_profile(spark, source_dir):
    """Exact duplicates, key versions and keyless rows per bronze table."""
    m = SalesModel(spark, source_dir)
    keys = {f"bronze_{e}": k for e, k in NATURAL_KEYS.items()}
    return audits.entity_duplicate_profile(m.bronze_tables(), keys)


def order_subtotal_mismatch(spark, source_dir):
    """Orders whose header subtotal disagrees with their lines."""
    m = SalesModel(spark, source_dir)
    return audits.order_subtotal_mismatch(m.clean("orderheader"), m.clean("orderdetail"))


def linetotal_mismatch(spark, source_dir):
    """Order lines whose stored total differs from quantity x price x (1 - discount)."""
    return audits.linetotal_mismatch(SalesModel(spark, source_dir).clean("orderdetail"))


def customer_quality_report(spark, source_dir):
    """Violations of the refined-customer rules, with rows in and out."""
    return audits.customer_quality_report(SalesModel(spark, source_dir).clean("customer"))


def order_fact_quality_report(spark, source_dir):
    """Violations of the narrow-fact rules over the joined rows, with rows in and out."""
    m = SalesModel(spark, source_dir)
    return audits.order_fact_quality_report(m.clean("orderheader"), m.clean("orderdetail"))


def bronze_high_water_marks(spark, source_dir):
    """Incremental-load mark, NULL-cursor rows and all rows per bronze table."""
    return audits.high_water_marks(SalesModel(spark, source_dir).bronze_tables())


def rejected_rows_quarantine(spark, source_dir):
    """Lines and customers that silver leaves out, with every reason. The
    whole rows are stored as quarantine_orderdetail and quarantine_customer."""
    m, store = SalesModel(spark, source_dir), _store(spark)
    rejected = {
        "orderdetail": audits.rejected_order_lines(m.clean("orderdetail"), m.versions("orderheader")),
        "customer": audits.rejected_rows(m.clean("customer"), audits.HISTORY_KEY_RULES),
    }
    lines, customers = (
        store.write(rows, f"quarantine_{entity}").select(
            F.lit(f"bronze_{entity}").alias("table_name"), "rowguid", "modifieddate", "reasons"
        )
        for entity, rows in rejected.items()
    )
    return lines.unionByName(customers)


# -- revision-free and point-in-time views ----------------------------------------------

def daily_sales_latest(spark, source_dir):
    """Daily KPIs per UTC day from the revision-free fact."""
    return analytics.daily_sales_latest(SalesModel(spark, source_dir).order_product_fact_latest)


def monthly_revenue_as_reported(spark, source_dir):
    """Revenue of each order month as it stood at every month-end close."""
    m = SalesModel(spark, source_dir)
    return restatements.monthly_revenue_as_reported(m.versions("orderheader"), m.versions("orderdetail"))


def product_price_as_of_order(spark, source_dir):
    """Revision-free order lines with the list price valid at order time."""
    m = SalesModel(spark, source_dir)
    return analytics.product_price_as_of_order(
        m.order_product_fact_latest, silver.product_price_history(m.clean("product"))
    )


def category_revenue_latest(spark, source_dir):
    """Revenue per current product category, adding up to the revision-free fact."""
    m = SalesModel(spark, source_dir)
    categories = analytics.current_product_categories(m.versions("product"), m.versions("productcategory"))
    return analytics.category_revenue_latest(m.order_product_fact_latest, categories)


def sales_mart(spark, source_dir):
    """Flat reporting table of revision-free order lines, written as gold_sales_mart."""
    return _store(spark).write(SalesModel(spark, source_dir).sales_mart, "gold_sales_mart")


def distinct_counts_from_daily_summaries(spark, source_dir):
    """Distinct orders and customers per month and region, from daily summaries
    written as gold_daily_distinct_summaries."""
    summaries = distinct_counts.daily_summaries(SalesModel(spark, source_dir).sales_mart)
    return distinct_counts.monthly_distinct_counts(_store(spark).write(summaries, "gold_daily_distinct_summaries"))


def region_revenue_current(spark, source_dir):
    """Regional revenue of the revision-free fact, once per current address of its customer."""
    return gold.revenue_by_region(
        SalesModel(spark, source_dir).order_product_fact_latest, customer_address_current(spark, source_dir)
    )


def customer_address_current(spark, source_dir):
    """Current customers with the latest rows of the addresses they use."""
    m = SalesModel(spark, source_dir)
    return silver.customer_address_current(m.customer_current, m.versions("customeraddress"), m.versions("address"))
