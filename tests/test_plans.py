"""Physical plans: work stays in the JVM, filters reach the scan, and the
shuffles are the ones the semantics need."""

import pytest
from pyspark.sql import functions as F

from orderly.jobs import batch
from orderly.jobs.model import SalesModel
from orderly.plans import analytics, gold, silver

from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")

# Jobs whose plans must not leave the JVM.
JVM_ONLY = [
    "clean_orderheader", "order_product_fact", "orders_fact", "customer_history", "customer_address",
    "product_dim", "daily_sales", "sales_by_product", "customer_sales_profile", "revenue_by_region",
    "sales_by_category", "revenue_by_region_rollup", "customer_sales_profile_latest",
    "monthly_revenue_by_category", "top_products_per_category", "order_fact_customer_as_of",
    "customer_email_changes", "approx_daily_distinct_customers", "approx_order_value_percentiles",
    "column_null_profile", "linetotal_mismatch", "mask_pii_salted",
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, name):
    plan = plan_of(getattr(batch, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_heavy_hitters_need_no_python(spark):
    from orderly.operators.sketches import heavy_hitters

    df = SalesModel(spark, data_dir("sf0.001")).clean("orderdetail")
    plan = plan_of(heavy_hitters(df, "productid"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_of(batch.top_products_per_category(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_filters_and_columns_reach_the_scan(spark):
    model = SalesModel(spark, data_dir("sf0.001"))
    shipped = batch.row_filter(spark, data_dir("sf0.001"))
    assert "PushedFilters" in plan_of(shipped)
    lines = model.bronze("orderdetail").where(F.col("ProductID") == 703).select("SalesOrderID")
    plan = plan_of(lines)
    assert "EqualTo(ProductID,703)" in plan
    assert "ReadSchema: struct<SalesOrderID:bigint,ProductID:bigint>" in plan


def test_latest_rows_need_one_shuffle(spark):
    plan = plan_of(batch.latest_order_revision(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def lines_and_products(spark):
    lines = spark.sql("""SELECT id % 5 AS salesorderid, id AS productid, timestamp '2025-01-01' AS orderdate,
        CAST(2 AS decimal(19,4)) AS linetotal, 1 AS orderqty FROM range(10)""")
    products = spark.sql("""SELECT id AS productid, CAST(id % 2 AS int) AS productcategoryid,
        concat('c', id % 2) AS category_name FROM range(9)""")
    return lines, products


def aggregations(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [")


def test_sales_by_category_keeps_lines_in_one_aggregation(spark):
    lines, products = lines_and_products(spark)
    found = gold.sales_by_category(lines, products)
    assert aggregations(found) == 1
    assert sorted((tuple(r)[1:] for r in found.collect()), key=str) == [
        ('c0', 10, 5, 5), ('c1', 8, 4, 4), (None, 2, 1, 1)
    ]


def test_monthly_revenue_by_category_keeps_lines_in_one_aggregation(spark):
    lines, products = lines_and_products(spark)
    found = analytics.monthly_revenue_by_category(lines, products)
    assert aggregations(found) == 1
    assert sorted((tuple(r)[2:] for r in found.collect()), key=str) == [
        ('c0', 10, 5, 5), ('c1', 8, 4, 4), (None, 2, 1, 1)
    ]


def test_category_revenue_latest_keeps_lines_in_one_aggregation(spark):
    lines, products = lines_and_products(spark)
    found = analytics.category_revenue_latest(lines, products)
    assert aggregations(found) == 1
    assert sorted((tuple(r)[1:] for r in found.collect()), key=str) == [
        ('c0', 10, 5, 5), ('c1', 8, 4, 4), (None, 2, 1, 1)
    ]


def test_revenue_by_top_category_keeps_lines_in_one_aggregation(spark):
    lines, products = lines_and_products(spark)
    paths = spark.sql("SELECT CAST(id AS int) AS productcategoryid, 7 AS root_id FROM range(2)")
    found = analytics.revenue_by_top_category(lines, products, paths)
    assert aggregations(found) == 2  # one of them for the products
    assert sorted(map(tuple, found.collect()), key=str) == [(7, 18, 5), (None, 2, 1)]


def test_latest_fact_shuffles_only_columns_it_needs(spark):
    headers = spark.sql("""SELECT id AS salesorderid, id AS customerid, timestamp '2025-01-01' AS orderdate, 5 AS totaldue,
        r AS revisionnumber, timestamp '2025-01-01' AS modifieddate, 'g' AS rowguid, uuid() AS comment
        FROM range(3) CROSS JOIN (SELECT explode(sequence(1, 2)) AS r)""")
    lines = spark.sql("""SELECT id AS salesorderid, id AS salesorderdetailid, id AS productid, 1 AS orderqty, 2 AS unitprice,
        0 AS unitpricediscount, 2 AS linetotal, timestamp '2025-01-01' AS modifieddate, 'g' AS rowguid FROM range(3)""")
    found = silver.order_product_fact_latest(headers, lines)
    assert "comment" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.salesorderid for r in found.collect()) == [0, 1, 2]
