"""Reference SQL (DuckDB dialect) for the gold tables; see ``silver_sql``."""

from orderly.plans.silver_sql import SILVER_CTES

# Each customer's primary region: lowest existing addressid, described by
# that address's latest row.
PRIMARY_REGION_CTE = """
address_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT addressid, countryregion, stateprovince, city,
           row_number() OVER (PARTITION BY addressid ORDER BY modifieddate DESC NULLS LAST,
             countryregion DESC NULLS LAST, stateprovince DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM clean_address) WHERE rn = 1),
primary_address AS (
  SELECT b.customerid, min(b.addressid) AS addressid
  FROM clean_customeraddress b
  WHERE b.customerid IS NOT NULL AND b.addressid IN (SELECT addressid FROM address_latest)
  GROUP BY b.customerid),
primary_region AS (
  SELECT p.customerid, a.countryregion, a.stateprovince, a.city
  FROM primary_address p JOIN address_latest a ON p.addressid = a.addressid),
fact_primary_region AS (
  SELECT f.*, r.countryregion, r.stateprovince, r.city
  FROM order_product_fact f LEFT JOIN primary_region r ON f.customerid = r.customerid)
"""

GOLD_CTES = SILVER_CTES + "," + PRIMARY_REGION_CTE + """,
daily_sales AS (
  SELECT orderdate, CAST(sum(linetotal) AS DECIMAL(28,4)) AS daily_revenue,
         CAST(sum(orderqty) AS BIGINT) AS total_quantity_sold, count(DISTINCT salesorderid) AS total_orders
  FROM order_product_fact GROUP BY orderdate),
sales_by_product AS (
  SELECT productid, CAST(sum(linetotal) AS DECIMAL(28,4)) AS category_revenue,
         CAST(sum(orderqty) AS BIGINT) AS total_quantity_sold, count(DISTINCT salesorderid) AS total_orders
  FROM order_product_fact GROUP BY productid),
customer_sales_profile AS (
  SELECT t.*, c.firstname, c.lastname, c.emailaddress, c.firstname || ' ' || c.lastname AS customer_name
  FROM (SELECT customerid, CAST(sum(linetotal) AS DECIMAL(28,4)) AS total_revenue,
               CAST(sum(orderqty) AS BIGINT) AS total_quantity, count(DISTINCT salesorderid) AS total_orders,
               CAST(sum(linetotal) AS DOUBLE) / count(DISTINCT salesorderid) AS avg_order_value
        FROM order_product_fact GROUP BY customerid) t
  LEFT JOIN customer_refined c ON t.customerid = c.customerid),
revenue_by_region AS (
  SELECT a.countryregion, a.stateprovince, a.city, CAST(sum(f.linetotal) AS DECIMAL(28,4)) AS total_revenue,
         count(DISTINCT f.salesorderid) AS total_orders
  FROM order_product_fact f LEFT JOIN customer_address a ON f.customerid = a.customerid
  GROUP BY a.countryregion, a.stateprovince, a.city),
sales_by_category AS (
  SELECT p.productcategoryid, p.category_name, CAST(sum(f.linetotal) AS DECIMAL(28,4)) AS category_revenue,
         CAST(sum(f.orderqty) AS BIGINT) AS total_quantity_sold, count(DISTINCT f.salesorderid) AS total_orders
  FROM order_product_fact f LEFT JOIN product_dim p ON f.productid = p.productid
  GROUP BY p.productcategoryid, p.category_name)
"""


def _with(body: str) -> str:
    return f"WITH {GOLD_CTES}\n{body}"


DAILY_SALES_SQL = _with("SELECT * FROM daily_sales")
SALES_BY_PRODUCT_SQL = _with("SELECT * FROM sales_by_product")
CUSTOMER_SALES_PROFILE_SQL = _with("SELECT * FROM customer_sales_profile")
REVENUE_BY_REGION_SQL = _with("SELECT * FROM revenue_by_region")
SALES_BY_CATEGORY_SQL = _with("SELECT * FROM sales_by_category")

DAILY_SALES_BY_DAY_SQL = _with("""
SELECT CAST(timezone('UTC', orderdate) AS DATE) AS order_day, CAST(sum(linetotal) AS DECIMAL(28,4)) AS daily_revenue,
       CAST(sum(orderqty) AS BIGINT) AS total_quantity_sold, count(DISTINCT salesorderid) AS total_orders
FROM order_product_fact GROUP BY 1""")

REVENUE_BY_REGION_PRIMARY_ADDRESS_SQL = _with("""
SELECT countryregion, stateprovince, city, CAST(sum(linetotal) AS DECIMAL(28,4)) AS total_revenue,
       count(DISTINCT salesorderid) AS total_orders
FROM fact_primary_region GROUP BY countryregion, stateprovince, city""")

REVENUE_BY_REGION_ROLLUP_SQL = _with("""
SELECT CAST(CASE grouping(countryregion, stateprovince, city) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       countryregion, stateprovince, city, CAST(sum(linetotal) AS DECIMAL(28,4)) AS total_revenue,
       count(DISTINCT salesorderid) AS total_orders
FROM fact_primary_region GROUP BY ROLLUP (countryregion, stateprovince, city)""")

CUSTOMER_SALES_PROFILE_LATEST_SQL = _with("""
SELECT t.*, c.firstname, c.lastname, c.emailaddress, c.firstname || ' ' || c.lastname AS customer_name
FROM (SELECT customerid, CAST(sum(linetotal) AS DECIMAL(28,4)) AS total_revenue,
             CAST(sum(orderqty) AS BIGINT) AS total_quantity, count(DISTINCT salesorderid) AS total_orders,
             CAST(sum(linetotal) AS DOUBLE) / count(DISTINCT salesorderid) AS avg_order_value
      FROM order_product_fact_latest GROUP BY customerid) t
LEFT JOIN customer_current c ON t.customerid = c.customerid""")

REVENUE_RECONCILIATION_SQL = _with("""
SELECT CAST((SELECT sum(linetotal) FROM order_product_fact) AS DECIMAL(38,4)) AS fact_revenue,
       CAST((SELECT sum(daily_revenue) FROM daily_sales) AS DECIMAL(38,4)) AS daily_total,
       CAST((SELECT sum(category_revenue) FROM sales_by_product) AS DECIMAL(38,4)) AS product_total,
       CAST((SELECT sum(category_revenue) FROM sales_by_category) AS DECIMAL(38,4)) AS category_total,
       CAST((SELECT sum(total_revenue) FROM revenue_by_region) AS DECIMAL(38,4)) AS region_total,
       CAST((SELECT sum(total_revenue) FROM customer_sales_profile) AS DECIMAL(38,4)) AS customer_total,
       CAST((SELECT sum(total_revenue) FROM revenue_by_region) - (SELECT sum(linetotal) FROM order_product_fact)
            AS DECIMAL(38,4)) AS region_overcount""")
