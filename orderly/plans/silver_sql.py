"""Reference SQL (DuckDB dialect) for the silver tables.

Each statement reads the bronze tables registered as views under their own
names (``bronze_customer``, ...) and states what the matching plan in
``orderly.plans.silver`` returns; the tests run both and compare. The
building blocks are common table expressions shared by the statements
here and in the gold, analytics and audit SQL modules.
"""

# Cleaned entities: distinct rows, '' to NULL, date text parsed, run time.
CLEAN_TABLES_CTE = """
clean_productcategory AS (
  SELECT productcategoryid, parentproductcategoryid, NULLIF(name, '') AS name,
         NULLIF(rowguid, '') AS rowguid, modifieddate, current_timestamp AS silver_processed_ts
  FROM (SELECT DISTINCT * FROM bronze_productcategory)),
clean_product AS (
  SELECT productid, NULLIF(name, '') AS name, NULLIF(productnumber, '') AS productnumber,
         NULLIF(color, '') AS color, standardcost, listprice, NULLIF(size, '') AS size, weight,
         productcategoryid, sellstartdate, sellenddate, NULLIF(rowguid, '') AS rowguid,
         modifieddate, current_timestamp AS silver_processed_ts
  FROM (SELECT DISTINCT * FROM bronze_product)),
clean_customer AS (
  SELECT customerid, NULLIF(title, '') AS title, NULLIF(firstname, '') AS firstname,
         NULLIF(middlename, '') AS middlename, NULLIF(lastname, '') AS lastname,
         NULLIF(companyname, '') AS companyname, NULLIF(emailaddress, '') AS emailaddress,
         NULLIF(phone, '') AS phone, NULLIF(rowguid, '') AS rowguid, modifieddate,
         current_timestamp AS silver_processed_ts
  FROM (SELECT DISTINCT * FROM bronze_customer)),
clean_address AS (
  SELECT addressid, NULLIF(addressline1, '') AS addressline1, NULLIF(addressline2, '') AS addressline2,
         NULLIF(city, '') AS city, NULLIF(stateprovince, '') AS stateprovince,
         NULLIF(countryregion, '') AS countryregion, NULLIF(postalcode, '') AS postalcode,
         NULLIF(rowguid, '') AS rowguid, modifieddate, current_timestamp AS silver_processed_ts
  FROM (SELECT DISTINCT * FROM bronze_address)),
clean_customeraddress AS (
  SELECT customerid, addressid, NULLIF(addresstype, '') AS addresstype, NULLIF(rowguid, '') AS rowguid,
         modifieddate, current_timestamp AS silver_processed_ts
  FROM (SELECT DISTINCT * FROM bronze_customeraddress)),
clean_orderheader AS (
  SELECT salesorderid, revisionnumber, orderdate, duedate,
         CASE WHEN regexp_full_match(shipdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN CAST(try_strptime(substr(shipdate, 1, 10), '%Y-%m-%d') AS DATE) END AS shipdate,
         status, onlineorderflag, NULLIF(salesordernumber, '') AS salesordernumber,
         NULLIF(purchaseordernumber, '') AS purchaseordernumber, NULLIF(accountnumber, '') AS accountnumber,
         customerid, shiptoaddressid, billtoaddressid, NULLIF(shipmethod, '') AS shipmethod,
         subtotal, taxamt, freight, totaldue, NULLIF(comment, '') AS comment,
         NULLIF(rowguid, '') AS rowguid, modifieddate, current_timestamp AS silver_processed_ts
  FROM (SELECT DISTINCT * FROM bronze_orderheader)),
clean_orderdetail AS (
  SELECT salesorderid, salesorderdetailid, orderqty, productid, unitprice, unitpricediscount,
         linetotal, NULLIF(rowguid, '') AS rowguid, modifieddate, current_timestamp AS silver_processed_ts
  FROM (SELECT DISTINCT * FROM bronze_orderdetail))
"""

# Refined customers, their type-2 history and the current versions.
CUSTOMER_CTE = """
customer_refined AS (
  SELECT customerid, title, firstname, middlename, lastname, companyname, emailaddress,
         sha256(phone) AS phone, rowguid, modifieddate, silver_processed_ts,
         sha256(CAST(customerid AS VARCHAR)) AS customer_sk
  FROM clean_customer WHERE customerid IS NOT NULL),
customer_versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customerid, title, firstname, middlename, lastname, companyname, emailaddress, phone,
           rowguid, modifieddate, customer_sk,
           row_number() OVER (PARTITION BY customerid, modifieddate ORDER BY
             title DESC NULLS LAST, firstname DESC NULLS LAST, middlename DESC NULLS LAST,
             lastname DESC NULLS LAST, companyname DESC NULLS LAST, emailaddress DESC NULLS LAST,
             phone DESC NULLS LAST, rowguid DESC NULLS LAST, customer_sk DESC NULLS LAST) AS rn
    FROM customer_refined WHERE modifieddate IS NOT NULL) WHERE rn = 1),
customer_history AS (
  SELECT *, valid_to IS NULL AS is_current FROM (
    SELECT *, modifieddate AS valid_from,
           lead(modifieddate) OVER (PARTITION BY customerid ORDER BY modifieddate) AS valid_to
    FROM customer_versions)),
customer_current AS (
  SELECT * EXCLUDE (valid_to, is_current) FROM customer_history WHERE is_current)
"""

# Latest header revision per order and latest row per order line.
LATEST_ORDERS_CTE = """
latest_order_revision AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY salesorderid ORDER BY revisionnumber DESC NULLS LAST,
             modifieddate DESC NULLS LAST, rowguid DESC NULLS LAST) AS rn
    FROM clean_orderheader) WHERE rn = 1),
latest_order_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY salesorderdetailid ORDER BY modifieddate DESC NULLS LAST,
             rowguid DESC NULLS LAST) AS rn
    FROM clean_orderdetail) WHERE rn = 1)
"""

# Header-line pairs and the two narrow facts (all revisions / latest only).
ORDER_FACT_CTE = """
order_line_pairs AS (
  SELECT h.salesorderid, d.productid, h.customerid, h.orderdate, d.orderqty, d.unitprice,
         d.unitpricediscount, d.linetotal, h.totaldue
  FROM clean_orderheader h JOIN clean_orderdetail d ON h.salesorderid = d.salesorderid),
order_product_fact AS (
  SELECT *, sha256(concat_ws('||', CAST(salesorderid AS VARCHAR), CAST(productid AS VARCHAR))) AS order_product_sk
  FROM order_line_pairs
  WHERE coalesce(orderqty > 0, false) AND coalesce(unitprice >= 0, false)
    AND coalesce(linetotal >= 0, false) AND salesorderid IS NOT NULL AND productid IS NOT NULL),
order_product_fact_latest AS (
  SELECT h.salesorderid, d.productid, h.customerid, h.orderdate, d.orderqty, d.unitprice,
         d.unitpricediscount, d.linetotal, h.totaldue,
         sha256(concat_ws('||', CAST(h.salesorderid AS VARCHAR), CAST(d.productid AS VARCHAR))) AS order_product_sk,
         h.onlineorderflag
  FROM latest_order_revision h JOIN latest_order_lines d ON h.salesorderid = d.salesorderid
  WHERE coalesce(d.orderqty > 0, false) AND coalesce(d.unitprice >= 0, false)
    AND coalesce(d.linetotal >= 0, false) AND h.salesorderid IS NOT NULL AND d.productid IS NOT NULL)
"""

# Customer-address rows and the product dimension.
DIMENSIONS_CTE = """
customer_address AS (
  SELECT c.*, b.addressid, b.addresstype, a.addressline1, a.addressline2, a.city, a.stateprovince,
         a.countryregion, a.postalcode
  FROM clean_customer c
  LEFT JOIN clean_customeraddress b ON c.customerid = b.customerid
  LEFT JOIN clean_address a ON b.addressid = a.addressid),
product_dim AS (
  SELECT p.*, c.parentproductcategoryid, c.name AS category_name
  FROM clean_product p LEFT JOIN clean_productcategory c ON p.productcategoryid = c.productcategoryid)
"""

SILVER_CTES = ",".join([CLEAN_TABLES_CTE, CUSTOMER_CTE, LATEST_ORDERS_CTE, ORDER_FACT_CTE, DIMENSIONS_CTE])


def _with(body: str) -> str:
    return f"WITH {SILVER_CTES}\n{body}"


CLEAN_PRODUCTCATEGORY_SQL = _with("SELECT * FROM clean_productcategory")
CLEAN_PRODUCT_SQL = _with("SELECT * FROM clean_product")
CLEAN_CUSTOMER_SQL = _with("SELECT * FROM clean_customer")
CLEAN_ADDRESS_SQL = _with("SELECT * FROM clean_address")
CLEAN_CUSTOMERADDRESS_SQL = _with("SELECT * FROM clean_customeraddress")
CLEAN_ORDERHEADER_SQL = _with("SELECT * FROM clean_orderheader")
CLEAN_ORDERDETAIL_SQL = _with("SELECT * FROM clean_orderdetail")

CUSTOMER_REFINED_SQL = _with("SELECT * FROM customer_refined")
CUSTOMER_HISTORY_SQL = _with("SELECT * FROM customer_history")
CUSTOMER_CURRENT_SQL = _with("SELECT * FROM customer_current")
CUSTOMER_AS_OF_SQL = _with("""
SELECT * EXCLUDE (is_current) FROM customer_history
WHERE valid_from <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2024-07-01 00:00:00+00' < valid_to)""")

CUSTOMER_ADDRESS_SQL = _with("SELECT * FROM customer_address")
PRODUCT_DIM_SQL = _with("SELECT * FROM product_dim")

ORDERS_FACT_SQL = _with("""
SELECT h.* EXCLUDE (rowguid, modifieddate, silver_processed_ts),
       d.salesorderdetailid, d.orderqty, d.productid, d.unitprice, d.unitpricediscount, d.linetotal,
       d.rowguid, d.modifieddate, d.silver_processed_ts,
       sha256(concat_ws('||', CAST(h.salesorderid AS VARCHAR), CAST(d.productid AS VARCHAR))) AS order_fact_sk
FROM clean_orderheader h JOIN clean_orderdetail d ON h.salesorderid = d.salesorderid
WHERE coalesce(d.orderqty > 0, false) AND coalesce(d.unitprice >= 0, false) AND coalesce(h.totaldue >= 0, false)""")

ORDER_PRODUCT_FACT_SQL = _with("SELECT * FROM order_product_fact")
ORDER_PRODUCT_FACT_LATEST_SQL = _with("SELECT * EXCLUDE (onlineorderflag) FROM order_product_fact_latest")
LATEST_ORDER_REVISION_SQL = _with("SELECT * FROM latest_order_revision")

PRODUCT_PRICE_HISTORY_SQL = _with("""
SELECT productid, listprice, standardcost, productcategoryid, valid_from, valid_to, valid_to IS NULL AS is_current
FROM (
  SELECT *, modifieddate AS valid_from,
         lead(modifieddate) OVER (PARTITION BY productid ORDER BY modifieddate) AS valid_to
  FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY productid, modifieddate ORDER BY
               listprice DESC NULLS LAST, standardcost DESC NULLS LAST, name DESC NULLS LAST,
               rowguid DESC NULLS LAST) AS rn
      FROM clean_product WHERE productid IS NOT NULL AND modifieddate IS NOT NULL) WHERE rn = 1))""")

DEDUPE_LATEST_BY_KEY_SQL = _with("""
SELECT * EXCLUDE (rn, silver_processed_ts), current_timestamp AS processed_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY modifieddate DESC NULLS LAST,
           title DESC NULLS LAST, firstname DESC NULLS LAST, middlename DESC NULLS LAST,
           lastname DESC NULLS LAST, companyname DESC NULLS LAST, emailaddress DESC NULLS LAST,
           phone DESC NULLS LAST, rowguid DESC NULLS LAST) AS rn
  FROM clean_customer WHERE customerid IS NOT NULL) WHERE rn = 1""")

CAST_COLUMNS_SQL = _with("""
SELECT salesorderid, CAST(salesorderdetailid AS VARCHAR) AS salesorderdetailid, CAST(orderqty AS INTEGER) AS orderqty,
       productid, CAST(unitprice AS DOUBLE) AS unitprice, unitpricediscount, CAST(linetotal AS DOUBLE) AS linetotal,
       rowguid, modifieddate, silver_processed_ts
FROM clean_orderdetail""")

FILL_NULLS_SQL = _with("""
SELECT productid, name, productnumber, coalesce(color, 'NA') AS color, standardcost, listprice,
       coalesce(size, 'NA') AS size, CASE WHEN weight IS NULL OR isnan(weight) THEN 0.0 ELSE weight END AS weight,
       coalesce(productcategoryid, 0) AS productcategoryid, sellstartdate, sellenddate, rowguid, modifieddate,
       silver_processed_ts
FROM clean_product""")

ROW_FILTER_SQL = _with("SELECT * FROM clean_orderheader WHERE status = 5 AND onlineorderflag")
REQUIRE_FOREIGN_KEY_SQL = _with("SELECT * FROM clean_orderdetail WHERE productid IS NOT NULL")
REQUIRE_PARENT_KEY_SQL = _with("""
SELECT * FROM clean_orderdetail d
WHERE EXISTS (SELECT 1 FROM clean_product p WHERE p.productid = d.productid)""")

FRESHNESS_FLAG_SQL = _with("""
SELECT salesorderid, revisionnumber, orderdate,
       date_diff('day', CAST(timezone('UTC', orderdate) AS DATE), DATE '2025-12-31') <= 7 AS is_fresh
FROM clean_orderheader""")

TRIM_STRINGS_SQL = _with("""
SELECT customerid, trim(title, ' ') AS title, trim(firstname, ' ') AS firstname,
       trim(middlename, ' ') AS middlename, trim(lastname, ' ') AS lastname,
       trim(companyname, ' ') AS companyname, trim(emailaddress, ' ') AS emailaddress,
       trim(phone, ' ') AS phone, trim(rowguid, ' ') AS rowguid, modifieddate, silver_processed_ts
FROM clean_customer""")

MASK_PII_SALTED_SQL = _with("""
SELECT * REPLACE (sha256('rotating-salt-01' || emailaddress) AS emailaddress,
                  sha256('rotating-salt-01' || phone) AS phone)
FROM customer_address""")

CUSTOMER_ADDRESS_CURRENT_SQL = _with("""
, bridge_latest AS (
  SELECT customerid, addressid, addresstype FROM (
    SELECT *, row_number() OVER (PARTITION BY customerid, addressid ORDER BY modifieddate DESC NULLS LAST,
             addresstype DESC NULLS LAST, rowguid DESC NULLS LAST) AS rn
    FROM clean_customeraddress WHERE customerid IS NOT NULL AND addressid IS NOT NULL) WHERE rn = 1),
address_current AS (
  SELECT addressid, addressline1, addressline2, city, stateprovince, countryregion, postalcode FROM (
    SELECT *, row_number() OVER (PARTITION BY addressid ORDER BY modifieddate DESC NULLS LAST,
             addressline1 DESC NULLS LAST, addressline2 DESC NULLS LAST, city DESC NULLS LAST,
             stateprovince DESC NULLS LAST, countryregion DESC NULLS LAST, postalcode DESC NULLS LAST,
             rowguid DESC NULLS LAST) AS rn
    FROM clean_address WHERE addressid IS NOT NULL) WHERE rn = 1)
SELECT c.customerid, c.title, c.firstname, c.middlename, c.lastname, c.companyname, c.emailaddress, c.customer_sk,
       b.addressid, b.addresstype, a.addressline1, a.addressline2, a.city, a.stateprovince, a.countryregion,
       a.postalcode
FROM customer_current c
LEFT JOIN bridge_latest b ON c.customerid = b.customerid
LEFT JOIN address_current a ON b.addressid = a.addressid""")
