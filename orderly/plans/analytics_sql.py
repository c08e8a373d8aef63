"""Reference SQL (DuckDB dialect) for the analytical reports with an exact
answer; see ``silver_sql``. The approximate reports have none: their
tests check the stated error bounds against exact counts instead."""

from orderly.plans.gold_sql import GOLD_CTES
from orderly.plans.silver_sql import CUSTOMER_ADDRESS_CURRENT_SQL


def _with(body: str) -> str:
    return f"WITH {GOLD_CTES}\n{body}"


MONTHLY_REVENUE_BY_CATEGORY_SQL = _with("""
SELECT CAST(date_trunc('month', timezone('UTC', f.orderdate)) AS DATE) AS order_month,
       p.productcategoryid, p.category_name, CAST(sum(f.linetotal) AS DECIMAL(28,4)) AS revenue,
       CAST(sum(f.orderqty) AS BIGINT) AS quantity, count(DISTINCT f.salesorderid) AS orders
FROM order_product_fact f LEFT JOIN product_dim p ON f.productid = p.productid
GROUP BY 1, 2, 3""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _with("""
SELECT productcategoryid, CAST(rank AS INTEGER) AS rank, productid, revenue FROM (
  SELECT m.productcategoryid, r.productid, r.revenue,
         row_number() OVER (PARTITION BY m.productcategoryid ORDER BY r.revenue DESC, r.productid) AS rank
  FROM (SELECT productid, CAST(sum(linetotal) AS DECIMAL(28,4)) AS revenue
        FROM order_product_fact GROUP BY productid) r
  JOIN (SELECT DISTINCT productid, productcategoryid FROM product_dim) m ON r.productid = m.productid)
WHERE rank <= 5""")

def _latest(table: str, key: str, ties: str) -> str:
    """The latest row of every key of a cleaned table."""
    return f"""(SELECT * FROM clean_{table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER (
      PARTITION BY {key} ORDER BY modifieddate DESC NULLS LAST, {ties}, rowguid DESC NULLS LAST) = 1)"""


PRODUCTS_BOUGHT_TOGETHER_SQL = _with("""
, baskets AS (SELECT DISTINCT salesorderid, productid FROM order_product_fact_latest),
per_product AS (SELECT productid, count(*) AS orders FROM baskets GROUP BY productid),
product_pairs AS (
  SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.salesorderid = b.salesorderid AND a.productid < b.productid GROUP BY 1, 2)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b,
       CAST(p.orders_together AS DOUBLE) * (SELECT count(DISTINCT salesorderid) FROM baskets)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM product_pairs p JOIN per_product a ON p.product_a = a.productid JOIN per_product b ON p.product_b = b.productid""")

SHIP_DELAY_BY_METHOD_SQL = _with("""
SELECT shipmethod, count(*) AS orders,
       avg(date_diff('day', CAST(timezone('UTC', orderdate) AS DATE), shipdate)) AS avg_delay_days,
       CAST(max(date_diff('day', CAST(timezone('UTC', orderdate) AS DATE), shipdate)) AS INTEGER) AS max_delay_days
FROM latest_order_revision WHERE shipdate IS NOT NULL GROUP BY shipmethod""")

MONTHLY_ORDER_VALUE_SQL = _with("""
SELECT CAST(date_trunc('month', timezone('UTC', orderdate)) AS DATE) AS order_month,
       CAST(sum(linetotal) AS DECIMAL(28,4)) AS revenue, count(DISTINCT salesorderid) AS orders,
       CAST(sum(linetotal) AS DOUBLE) / count(DISTINCT salesorderid) AS avg_order_value
FROM order_product_fact_latest GROUP BY 1""")

CUSTOMER_FIRST_ORDER_COHORTS_SQL = _with("""
, months AS (
  SELECT DISTINCT customerid, CAST(date_trunc('month', timezone('UTC', orderdate)) AS DATE) AS month
  FROM latest_order_revision WHERE customerid IS NOT NULL AND status <> 6),
cohort AS (SELECT customerid, min(month) AS cohort_month FROM months GROUP BY customerid),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(m.month) * 12 + month(m.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM months m JOIN cohort c ON m.customerid = c.customerid JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2""")

ONLINE_VS_RESELLER_SALES_SQL = _with("""
SELECT CAST(year(timezone('UTC', orderdate)) AS INTEGER) AS order_year, onlineorderflag,
       CAST(sum(linetotal) AS DECIMAL(28,4)) AS revenue, count(DISTINCT salesorderid) AS orders,
       count(DISTINCT customerid) AS customers
FROM order_product_fact_latest GROUP BY 1, 2""")

DISCOUNT_SUMMARY_BY_PRODUCT_SQL = _with("""
SELECT productid, CAST(sum(orderqty * unitprice) AS DECIMAL(38,4)) AS gross,
       CAST(sum(orderqty * unitprice * unitpricediscount) AS DECIMAL(38,4)) AS discount,
       CAST(sum(linetotal) AS DECIMAL(28,4)) AS net, count(*) FILTER (WHERE unitpricediscount > 0) AS discounted_lines
FROM order_product_fact GROUP BY productid""")

CUSTOMER_RFM_SCORES_SQL = _with("""
, measures AS (
  SELECT customerid,
         CAST(date_diff('day', max(CAST(timezone('UTC', orderdate) AS DATE)), DATE '2026-01-01') AS INTEGER) AS recency_days,
         count(DISTINCT salesorderid) AS frequency, CAST(sum(linetotal) AS DECIMAL(28,4)) AS monetary
  FROM order_product_fact_latest WHERE customerid IS NOT NULL GROUP BY customerid)
SELECT customerid, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customerid) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customerid) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customerid) AS INTEGER) AS m_score
FROM measures""")

CUSTOMER_VERSION_COUNTS_SQL = _with("""
SELECT customerid, count(*) AS versions, min(valid_from) AS first_seen, max(valid_from) AS last_change,
       count(DISTINCT emailaddress) AS email_versions
FROM customer_history GROUP BY customerid""")

CUSTOMER_EMAIL_CHANGES_SQL = _with("""
SELECT customerid, valid_from AS changed_at, old_email, emailaddress AS new_email FROM (
  SELECT *, lag(emailaddress) OVER (PARTITION BY customerid ORDER BY valid_from) AS old_email,
         row_number() OVER (PARTITION BY customerid ORDER BY valid_from) AS n
  FROM customer_history)
WHERE n > 1 AND old_email IS DISTINCT FROM emailaddress""")

ORDER_FACT_CUSTOMER_AS_OF_SQL = _with("""
SELECT f.*, h.customer_sk, h.emailaddress, h.companyname
FROM order_product_fact f LEFT JOIN customer_history h
  ON f.customerid = h.customerid AND h.valid_from <= f.orderdate
 AND (h.valid_to IS NULL OR f.orderdate < h.valid_to)""")

# Root, depth and path by recursive descent from the roots; a category with
# several parent rows, or whose chain never reaches a root, gets NULLs.
CATEGORY_PATHS_CTE = """
category_pairs AS (SELECT DISTINCT productcategoryid AS id, parentproductcategoryid AS parent FROM clean_productcategory),
category_nodes AS (
  SELECT id, CASE WHEN count(*) = 1 THEN max(parent) END AS parent, count(*) = 1 AS single
  FROM category_pairs WHERE id IS NOT NULL GROUP BY id),
category_walk AS (
  WITH RECURSIVE walk(id, root_id, depth, id_path) AS (
    SELECT id, id, 0, CAST(id AS VARCHAR) FROM category_nodes WHERE single AND parent IS NULL
    UNION ALL
    SELECT n.id, w.root_id, w.depth + 1, w.id_path || '/' || CAST(n.id AS VARCHAR)
    FROM category_nodes n JOIN walk w ON n.parent = w.id
    WHERE n.single AND w.depth < 1000)
  SELECT * FROM walk),
category_paths AS (
  SELECT n.id AS productcategoryid, w.root_id, CAST(w.depth AS INTEGER) AS depth, w.id_path
  FROM category_nodes n LEFT JOIN category_walk w ON n.id = w.id)
"""

CATEGORY_PATHS_SQL = _with("," + CATEGORY_PATHS_CTE + "SELECT * FROM category_paths")

REVENUE_BY_TOP_CATEGORY_SQL = _with("," + CATEGORY_PATHS_CTE + """,
product_roots AS (
  SELECT DISTINCT p.productid, c.root_id AS root_category_id
  FROM product_dim p LEFT JOIN category_paths c ON p.productcategoryid = c.productcategoryid)
SELECT CAST(r.root_category_id AS INTEGER) AS root_category_id, CAST(sum(f.linetotal) AS DECIMAL(28,4)) AS revenue,
       count(DISTINCT f.salesorderid) AS orders
FROM order_product_fact_latest f LEFT JOIN product_roots r ON f.productid = r.productid
GROUP BY 1""")

SALES_MART_SQL = _with("," + CATEGORY_PATHS_CTE + f""",
category_names AS {_latest("productcategory", "productcategoryid", "name DESC NULLS LAST")}
SELECT d.salesorderdetailid, h.salesorderid, CAST(timezone('UTC', h.orderdate) AS DATE) AS order_day, h.status,
       h.onlineorderflag, h.customerid, c.companyname, d.productid, p.name AS product_name, p.productcategoryid,
       g.name AS category_name, t.name AS top_category_name, a.countryregion AS ship_countryregion,
       a.stateprovince AS ship_stateprovince, a.city AS ship_city, d.orderqty, d.unitprice, d.unitpricediscount,
       d.linetotal
FROM latest_order_revision h JOIN latest_order_lines d ON h.salesorderid = d.salesorderid
LEFT JOIN customer_current c ON h.customerid = c.customerid
LEFT JOIN {_latest("product", "productid", "name DESC NULLS LAST, productcategoryid DESC NULLS LAST")} p
  ON d.productid = p.productid
LEFT JOIN category_names g ON p.productcategoryid = g.productcategoryid
LEFT JOIN category_paths w ON p.productcategoryid = w.productcategoryid
LEFT JOIN category_names t ON w.root_id = t.productcategoryid
LEFT JOIN {_latest("address", "addressid", "countryregion DESC NULLS LAST, stateprovince DESC NULLS LAST, city DESC NULLS LAST")} a
  ON h.shiptoaddressid = a.addressid
WHERE d.orderqty > 0 AND d.unitprice >= 0 AND d.linetotal >= 0 AND d.productid IS NOT NULL""")

SHARED_ADDRESS_HOUSEHOLDS_SQL = _with("""
, pairs AS (SELECT DISTINCT customerid, addressid FROM clean_customeraddress
            WHERE customerid IS NOT NULL AND addressid IS NOT NULL),
links AS (
  SELECT a.customerid AS src, b.customerid AS dst FROM pairs a JOIN pairs b ON a.addressid = b.addressid),
reach AS (
  WITH RECURSIVE r(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM r JOIN links l ON r.dst = l.src)
  SELECT * FROM r),
comp AS (SELECT src AS customerid, min(dst) AS household_id FROM reach GROUP BY src)
SELECT customerid, household_id, count(*) OVER (PARTITION BY household_id) AS household_size FROM comp
""")

DAILY_SALES_LATEST_SQL = _with("""
SELECT CAST(timezone('UTC', orderdate) AS DATE) AS order_day, CAST(sum(linetotal) AS DECIMAL(28,4)) AS daily_revenue,
       CAST(sum(orderqty) AS BIGINT) AS total_quantity_sold, count(DISTINCT salesorderid) AS total_orders
FROM order_product_fact_latest GROUP BY 1""")

PRODUCT_PRICE_AS_OF_ORDER_SQL = _with("""
, price_history AS (
  SELECT productid, listprice, modifieddate AS valid_from,
         lead(modifieddate) OVER (PARTITION BY productid ORDER BY modifieddate) AS valid_to
  FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY productid, modifieddate ORDER BY
               listprice DESC NULLS LAST, standardcost DESC NULLS LAST, name DESC NULLS LAST,
               rowguid DESC NULLS LAST) AS rn
      FROM clean_product WHERE productid IS NOT NULL AND modifieddate IS NOT NULL) WHERE rn = 1))
SELECT f.salesorderid, f.productid, f.orderdate, f.unitprice, p.listprice, p.listprice - f.unitprice AS price_gap
FROM order_product_fact_latest f LEFT JOIN price_history p
  ON f.productid = p.productid AND p.valid_from <= f.orderdate AND (p.valid_to IS NULL OR f.orderdate < p.valid_to)""")

CATEGORY_REVENUE_LATEST_SQL = _with("""
, current_product AS (
  SELECT productid, productcategoryid FROM (
    SELECT *, row_number() OVER (PARTITION BY productid ORDER BY modifieddate DESC NULLS LAST,
             listprice DESC NULLS LAST, standardcost DESC NULLS LAST, name DESC NULLS LAST,
             rowguid DESC NULLS LAST) AS rn
    FROM clean_product WHERE productid IS NOT NULL) WHERE rn = 1),
current_category AS (
  SELECT productcategoryid, name AS category_name FROM (
    SELECT *, row_number() OVER (PARTITION BY productcategoryid ORDER BY modifieddate DESC NULLS LAST,
             name DESC NULLS LAST, rowguid DESC NULLS LAST) AS rn
    FROM clean_productcategory WHERE productcategoryid IS NOT NULL) WHERE rn = 1)
SELECT p.productcategoryid, c.category_name, CAST(sum(f.linetotal) AS DECIMAL(28,4)) AS revenue,
       CAST(sum(f.orderqty) AS BIGINT) AS quantity, count(DISTINCT f.salesorderid) AS orders
FROM order_product_fact_latest f
LEFT JOIN current_product p ON f.productid = p.productid
LEFT JOIN current_category c ON p.productcategoryid = c.productcategoryid
GROUP BY 1, 2""")

REGION_REVENUE_CURRENT_SQL = _with(f"""
, used_address AS ({CUSTOMER_ADDRESS_CURRENT_SQL})
SELECT a.countryregion, a.stateprovince, a.city, CAST(sum(f.linetotal) AS DECIMAL(28,4)) AS total_revenue,
       count(DISTINCT f.salesorderid) AS total_orders
FROM order_product_fact_latest f LEFT JOIN used_address a ON f.customerid = a.customerid GROUP BY 1, 2, 3""")
