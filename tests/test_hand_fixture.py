"""A hand-made sales data set small enough to check every table by hand.

All names, e-mail addresses and phone numbers are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderly.plans import gold, silver

JAN1 = dt.datetime(2024, 1, 1)
FEB1 = dt.datetime(2024, 2, 1)


def _ts(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


@pytest.fixture(scope="module")
def tables(spark):
    stamp = F.lit(dt.datetime(2024, 6, 1))

    def clean(rows, schema):
        return silver.clean_entity(spark.createDataFrame(rows, schema), stamp)

    customer = clean(
        [
            (1, None, "Ana", None, "Ray", None, "ana@example.com", "555-0101", "g", JAN1),
            (1, None, "Ana", None, "Ray", None, "ana@example.com", "555-0101", "g", JAN1),
            (2, None, "Bo", None, "Lin", None, "", "555-0102", "g", JAN1),
            (2, None, "Bo", None, "Lin", None, "bo@example.com", "555-0102", "g", FEB1),
            (3, None, "Cy", None, None, None, "cy@example.com", None, "g", JAN1),
            (None, None, "Di", None, "Fox", None, "di@example.com", "555-0104", "g", JAN1),
        ],
        "CustomerID bigint, Title string, FirstName string, MiddleName string, LastName string, "
        "CompanyName string, EmailAddress string, Phone string, rowguid string, ModifiedDate timestamp",
    )
    bridge = clean([(1, 10, "Home", "g", JAN1), (1, 11, "Shipping", "g", JAN1), (2, 12, "Home", "g", JAN1)],
                   "CustomerID bigint, AddressID bigint, AddressType string, rowguid string, ModifiedDate timestamp")
    address = clean(
        [(10, "Austin", "TX", "US", "g", JAN1), (11, "Dallas", "TX", "US", "g", JAN1),
         (12, "Toronto", "ON", "CA", "g", JAN1)],
        "AddressID bigint, City string, StateProvince string, CountryRegion string, rowguid string, "
        "ModifiedDate timestamp",
    )
    product = clean([(100, "Road", 1, "g", JAN1), (101, "Trail", 1, "g", JAN1), (102, "Bell", None, "g", JAN1)],
                    "ProductID bigint, Name string, ProductCategoryID int, rowguid string, ModifiedDate timestamp")
    category = clean([(1, None, "Bikes", "g", JAN1)],
                     "ProductCategoryID int, ParentProductCategoryID int, Name string, rowguid string, "
                     "ModifiedDate timestamp")
    header = clean(
        [(1, 1, _ts(1), D(55)), (2, 2, _ts(1), D(11)), (3, 3, _ts(1, 9, 30), D(-1)),
         (4, 1, _ts(2), D(22)), (5, 9, _ts(2), D(0)), (6, 1, _ts(3), D(5))],
        "SalesOrderID bigint, CustomerID bigint, OrderDate timestamp, TotalDue decimal(12,2)",
    )
    detail = clean(
        [(1, 100, 2, D(10), D(0), D(20)), (1, 101, 1, D(30), D(0), D(30)), (2, 100, 1, D(10), D(0), D(10)),
         (2, 101, 0, D(30), D(0), D(0)), (3, 102, 1, D(5), D(0), D(5)), (4, 100, 2, D(10), D(0), D(20)),
         (4, None, 1, D(2), D(0), D(2)), (4, 101, 1, D(30), D(0), D(-30)), (4, 102, 1, None, D(0), D(5)),
         (5, 102, 1, D(0), D(0), D(0)), (7, 100, 1, D(10), D(0), D(10))],
        "SalesOrderID bigint, ProductID bigint, OrderQty smallint, UnitPrice decimal(12,2), "
        "UnitPriceDiscount decimal(3,2), LineTotal decimal(18,4)",
    )
    refined = silver.customer_refined(customer)
    return {
        "customer": customer, "refined": refined, "bridge": bridge, "address": address,
        "product": product, "category": category, "header": header, "detail": detail,
        "customer_address": silver.customer_address(customer, bridge, address),
        "product_dim": silver.product_dim(product, category),
        "fact": silver.order_product_fact(header, detail),
    }


def test_silver_row_counts(tables):
    assert tables["customer"].count() == 5
    assert tables["refined"].count() == 4
    assert tables["customer_address"].count() == 6
    assert tables["product_dim"].count() == 3


def test_facts(tables):
    wide = sorted((r.salesorderid, r.productid or -1) for r in silver.orders_fact(tables["header"], tables["detail"]).collect())
    assert wide == [(1, 100), (1, 101), (2, 100), (4, -1), (4, 100), (4, 101), (5, 102)]
    narrow = tables["fact"].collect()
    assert sorted((r.salesorderid, r.productid) for r in narrow) == [(1, 100), (1, 101), (2, 100), (3, 102), (4, 100), (5, 102)]
    assert sum(r.linetotal for r in narrow) == 85


def test_fact_violation_counts(tables):
    obs = Observation("hand_fact")
    silver.order_product_fact(tables["header"], tables["detail"], obs).collect()
    counts = obs.get
    assert counts["input_rows"] == 10
    assert counts["salesorderid_not_null"] == 0
    for rule in ("valid_orderqty", "valid_unitprice", "valid_linetotal", "productid_not_null"):
        assert counts[rule] == 1


def test_daily_sales_by_raw_timestamp(tables):
    got = sorted((r.orderdate, r.daily_revenue, r.total_quantity_sold, r.total_orders)
                 for r in gold.daily_sales(tables["fact"]).collect())
    assert got == [(_ts(1), 60, 4, 2), (_ts(1, 9, 30), 5, 1, 1), (_ts(2), 20, 3, 2)]


def test_sales_by_product(tables):
    got = sorted(tuple(r) for r in gold.sales_by_product(tables["fact"]).collect())
    assert got == [(100, 50, 5, 3), (101, 30, 1, 1), (102, 5, 2, 2)]


def test_customer_profile_repeats_versions(tables):
    rows = gold.customer_sales_profile(tables["fact"], tables["refined"]).collect()
    got = sorted(
        [(r.customerid, r.total_revenue, r.total_quantity, r.total_orders, r.avg_order_value, r.customer_name,
          r.emailaddress) for r in rows],
        key=repr,
    )
    assert got == sorted([
        (1, 70, 5, 2, 35.0, "Ana Ray", "ana@example.com"),
        (2, 10, 1, 1, 10.0, "Bo Lin", None),
        (2, 10, 1, 1, 10.0, "Bo Lin", "bo@example.com"),
        (3, 5, 1, 1, 5.0, None, "cy@example.com"),
        (9, 0, 1, 1, 0.0, None, None),
    ], key=repr)


def test_revenue_by_region_overcounts(tables):
    got = {(r.countryregion, r.stateprovince, r.city): (r.total_revenue, r.total_orders)
           for r in gold.revenue_by_region(tables["fact"], tables["customer_address"]).collect()}
    assert got == {
        ("US", "TX", "Austin"): (70, 2), ("US", "TX", "Dallas"): (70, 2),
        ("CA", "ON", "Toronto"): (20, 1), (None, None, None): (5, 2),
    }
    assert sum(v[0] for v in got.values()) == 165


def test_sales_by_category(tables):
    got = sorted(
        (r.productcategoryid or -1, r.category_name, r.category_revenue, r.total_quantity_sold, r.total_orders)
        for r in gold.sales_by_category(tables["fact"], tables["product_dim"]).collect()
    )
    assert got == [(-1, None, 5, 2, 2), (1, "Bikes", 80, 6, 3)]


def test_primary_address_counts_each_line_once(tables):
    regions = gold.primary_regions(tables["bridge"], tables["address"])
    got = {(r.countryregion, r.stateprovince, r.city): r.total_revenue
           for r in gold.revenue_by_region_primary_address(tables["fact"], regions).collect()}
    assert got == {("US", "TX", "Austin"): 70, ("CA", "ON", "Toronto"): 10, (None, None, None): 5}
    rolled = {r.level: r.total_revenue for r in gold.revenue_by_region_rollup(tables["fact"], regions).collect()
              if r.level == 0}
    assert rolled == {0: 85}
