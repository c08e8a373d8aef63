"""Reference SQL (DuckDB dialect) for the bronze load and the full
refresh: the row count each dataset must have; see ``plans.silver_sql``."""

from orderly.plans.gold_sql import GOLD_CTES

_ENTITIES = (
    "productcategory", "product", "customer", "address", "customeraddress", "orderheader", "orderdetail",
)

BRONZE_INITIAL_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT 'bronze_{e}' AS table_name, count(*) AS rows_loaded FROM bronze_{e}" for e in _ENTITIES
)

_DATASETS = {
    **{f"clean_{e}": f"clean_{e}" for e in _ENTITIES},
    "customer_refined": "customer_refined",
    "customer_history": "customer_history",
    "customer_address": "customer_address",
    "product_dim": "product_dim",
    "orders_fact": """(SELECT 1 FROM clean_orderheader h JOIN clean_orderdetail d ON h.salesorderid = d.salesorderid
       WHERE coalesce(d.orderqty > 0, false) AND coalesce(d.unitprice >= 0, false)
         AND coalesce(h.totaldue >= 0, false))""",
    "order_product_fact": "order_product_fact",
    "daily_sales": "daily_sales",
    "sales_by_product": "sales_by_product",
    "customer_sales_profile": "customer_sales_profile",
    "revenue_by_region": "revenue_by_region",
    "sales_by_category": "sales_by_category",
    **{f"bronze_{e}": f"bronze_{e}" for e in _ENTITIES},
}

MEDALLION_FULL_REFRESH_SQL = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, count(*) AS rows FROM {source}" for name, source in _DATASETS.items()
)
