"""The sales model: every silver and gold table of one bronze folder as a
lazily built DataFrame plan."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from orderly.plans import analytics, gold, silver
from orderly.sources.bronze import ENTITIES, BronzeSource
from orderly.sources.storage import TableStore


class SalesModel:
    """Lazy plans over the bronze tables of ``source_dir``.

    Nothing runs until an action; each table is defined once and reused by
    the tables built on it.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, processed_at: Column | None = None,
        modified_before: dt.datetime | None = None,
    ):
        self.spark = spark
        self.source = BronzeSource(spark, source_dir, modified_before)
        self.processed_at = processed_at
        self._clean: dict[str, DataFrame] = {}

    def materialize(self, store: TableStore, *names: str) -> None:
        """Write the named tables once and let every later plan of this
        model read the stored copy: shared inputs are computed once and
        lineage stays short. Call before touching dependent tables."""
        for name in names:
            plan = getattr(self, name)
            self.__dict__[name] = store.write(plan, f"_model_{name}")

    def bronze(self, entity: str) -> DataFrame:
        return self.source.table(entity)

    def bronze_tables(self) -> dict[str, DataFrame]:
        return {f"bronze_{e}": self.bronze(e) for e in ENTITIES}

    def clean(self, entity: str) -> DataFrame:
        if entity not in self._clean:
            self._clean[entity] = silver.clean_entity(self.bronze(entity), self.processed_at)
        return self._clean[entity]

    def versions(self, entity: str) -> DataFrame:
        """Cleaned rows with exact copies left in, for plans that copies
        cannot change: latest rows, and keys looked up in a parent table."""
        return silver.clean_entity(self.bronze(entity), self.processed_at, keep_copies=True)

    # customers
    @cached_property
    def customer_refined(self) -> DataFrame:
        return silver.customer_refined(self.clean("customer"))

    @cached_property
    def customer_history(self) -> DataFrame:
        return silver.customer_history(self.customer_refined)

    @cached_property
    def customer_current(self) -> DataFrame:
        return silver.customer_current(self.customer_history)

    @cached_property
    def customer_address(self) -> DataFrame:
        return silver.customer_address(
            self.clean("customer"), self.clean("customeraddress"), self.clean("address")
        )

    # products
    @cached_property
    def product_dim(self) -> DataFrame:
        return silver.product_dim(self.clean("product"), self.clean("productcategory"))

    @cached_property
    def category_paths(self) -> DataFrame:
        return analytics.category_paths(self.clean("productcategory"))

    # orders
    @cached_property
    def latest_headers(self) -> DataFrame:
        return silver.latest_order_revision(self.versions("orderheader"))

    @cached_property
    def order_product_fact(self) -> DataFrame:
        return silver.order_product_fact(self.clean("orderheader"), self.clean("orderdetail"))

    @cached_property
    def order_product_fact_latest(self) -> DataFrame:
        return silver.order_product_fact_latest(self.versions("orderheader"), self.versions("orderdetail"))

    @cached_property
    def orders_fact(self) -> DataFrame:
        return silver.orders_fact(self.clean("orderheader"), self.clean("orderdetail"))

    @cached_property
    def primary_regions(self) -> DataFrame:
        return gold.primary_regions(self.clean("customeraddress"), self.clean("address"))

    # gold
    @cached_property
    def daily_sales(self) -> DataFrame:
        return gold.daily_sales(self.order_product_fact)

    @cached_property
    def sales_by_product(self) -> DataFrame:
        return gold.sales_by_product(self.order_product_fact)

    @cached_property
    def customer_sales_profile(self) -> DataFrame:
        return gold.customer_sales_profile(self.order_product_fact, self.customer_refined)

    @cached_property
    def revenue_by_region(self) -> DataFrame:
        return gold.revenue_by_region(self.order_product_fact, self.customer_address)

    @cached_property
    def sales_by_category(self) -> DataFrame:
        return gold.sales_by_category(self.order_product_fact, self.product_dim)

    @cached_property
    def sales_mart(self) -> DataFrame:
        lines = silver.order_product_fact_latest(
            self.versions("orderheader"), self.versions("orderdetail"),
            extra_header_columns=["status", "onlineorderflag", "shiptoaddressid"],
            extra_line_columns=["salesorderdetailid"],
        )
        return gold.sales_mart(
            lines, self.customer_current, self.versions("product"), self.versions("productcategory"),
            self.category_paths, self.versions("address"),
        )


class StoredSalesModel(SalesModel):
    """The sales model over the datasets a full refresh stored: cleaned
    entities, refined customers, history, dimensions and the narrow fact
    are read from ``store`` instead of being recomputed from bronze, so a
    report costs only its own joins and aggregates."""

    # Model table -> stored dataset written by the refresh.
    STORED = {
        "customer_refined": "silver_customer_refined",
        "customer_history": "silver_customer_scd",
        "customer_address": "silver_customer_address",
        "product_dim": "silver_product_dim",
        "orders_fact": "silver_orders_fact",
        "order_product_fact": "silver_order_product_fact",
    }

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark = spark
        self.store = store
        self.processed_at = None
        self._clean = {}
        for name, table in self.STORED.items():
            if store.exists(table):
                self.__dict__[name] = store.read(table)

    def bronze(self, entity: str) -> DataFrame:
        return self.store.read(f"bronze_{entity}")

    def clean(self, entity: str) -> DataFrame:
        if entity not in self._clean:
            self._clean[entity] = self.store.read(f"silver_{entity}")
        return self._clean[entity]

    def versions(self, entity: str) -> DataFrame:
        return self.clean(entity)
