"""Totals that must agree between tables, on a small scale folder and the
odd-rows copy."""

import pytest
from pyspark.sql import functions as F

from orderly.jobs import batch

from conftest import data_dir


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revenue_laws(spark, folder):
    path = data_dir(folder)
    fact = total(batch.order_product_fact(spark, path), "linetotal")
    latest = total(batch.order_product_fact_latest(spark, path), "linetotal")
    assert total(batch.daily_sales(spark, path), "daily_revenue") == fact
    assert total(batch.daily_sales_by_day(spark, path), "daily_revenue") == fact
    assert total(batch.sales_by_product(spark, path), "category_revenue") == fact
    assert total(batch.revenue_by_region_primary_address(spark, path), "total_revenue") == fact
    assert total(batch.revenue_by_region(spark, path), "total_revenue") >= fact
    assert latest <= fact
    assert total(batch.daily_sales_latest(spark, path), "daily_revenue") == latest
    assert total(batch.category_revenue_latest(spark, path), "revenue") == latest
    assert total(batch.revenue_by_top_category(spark, path), "revenue") >= latest
    rollup = batch.revenue_by_region_rollup(spark, path).where(F.col("level") == 0).first()
    assert rollup.total_revenue == fact


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cleaning_keeps_distinct_rows(spark, folder):
    path = data_dir(folder)
    for entity in ("customer", "orderheader", "orderdetail", "product"):
        raw = spark.read.parquet(f"{path}/bronze_{entity}.parquet")
        assert getattr(batch, f"clean_{entity}")(spark, path).count() == raw.distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_referential_audit_laws(spark, folder):
    path = data_dir(folder)
    fk = batch.require_foreign_key(spark, path).count()
    parent = batch.require_parent_key(spark, path).count()
    unknown = total(batch.lines_unknown_product(spark, path), "line_rows")
    assert parent == fk - unknown
    history = batch.customer_history(spark, path)
    assert history.where("is_current").count() == history.select("customerid").distinct().count()
