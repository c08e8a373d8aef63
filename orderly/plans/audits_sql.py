"""Reference SQL (DuckDB dialect) for the audits; see ``silver_sql``."""

from orderly.plans.silver_sql import SILVER_CTES


def _with(body: str) -> str:
    return f"WITH {SILVER_CTES}\n{body}"


REJECTED_ROWS_QUARANTINE_SQL = _with("""
SELECT table_name, rowguid, modifieddate, list_sort(list_filter(failed, lambda x: x IS NOT NULL)) AS reasons FROM (
  SELECT 'bronze_orderdetail' AS table_name, rowguid, modifieddate, [
    CASE WHEN coalesce(orderqty > 0, false) THEN NULL ELSE 'valid_orderqty' END,
    CASE WHEN coalesce(unitprice >= 0, false) THEN NULL ELSE 'valid_unitprice' END,
    CASE WHEN coalesce(linetotal >= 0, false) THEN NULL ELSE 'valid_linetotal' END,
    CASE WHEN salesorderid IS NULL THEN 'salesorderid_not_null' END,
    CASE WHEN productid IS NULL THEN 'productid_not_null' END,
    CASE WHEN salesorderid IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM clean_orderheader h WHERE h.salesorderid = d.salesorderid) THEN 'header_missing' END] AS failed
  FROM clean_orderdetail d
  UNION ALL
  SELECT 'bronze_customer', rowguid, modifieddate, [
    CASE WHEN customerid IS NULL THEN 'customerid_not_null' END,
    CASE WHEN modifieddate IS NULL THEN 'modifieddate_not_null' END]
  FROM clean_customer)
WHERE len(list_filter(failed, lambda x: x IS NOT NULL)) > 0""")

ORPHAN_ORDER_LINES_SQL = _with("""
SELECT salesorderid, salesorderdetailid, productid, linetotal, modifieddate FROM clean_orderdetail d
WHERE NOT EXISTS (SELECT 1 FROM clean_orderheader h WHERE h.salesorderid = d.salesorderid)""")

ORDERS_WITHOUT_LINES_SQL = _with("""
SELECT salesorderid, count(*) AS header_rows, max(revisionnumber) AS latest_revision FROM clean_orderheader h
WHERE NOT EXISTS (SELECT 1 FROM clean_orderdetail d WHERE h.salesorderid = d.salesorderid)
GROUP BY salesorderid""")

LINES_UNKNOWN_PRODUCT_SQL = _with("""
SELECT productid, count(*) AS line_rows, CAST(sum(linetotal) AS DECIMAL(28,4)) AS line_revenue
FROM clean_orderdetail d
WHERE productid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_product p WHERE p.productid = d.productid)
GROUP BY productid""")

ORDERS_UNKNOWN_CUSTOMER_SQL = _with("""
SELECT DISTINCT salesorderid, customerid FROM clean_orderheader h
WHERE customerid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_customer c WHERE c.customerid = h.customerid)""")

CUSTOMERS_WITHOUT_ADDRESS_SQL = _with("""
SELECT c.customerid, (SELECT count(*) FROM clean_customeraddress b WHERE b.customerid = c.customerid) AS bridge_rows
FROM (SELECT DISTINCT customerid FROM clean_customer WHERE customerid IS NOT NULL) c
WHERE NOT EXISTS (
  SELECT 1 FROM clean_customeraddress b JOIN clean_address a ON a.addressid = b.addressid
  WHERE b.customerid = c.customerid)""")

COMPOSITE_KEY_COLLISIONS_SQL = _with("""
SELECT order_product_sk, min(salesorderid) AS salesorderid, min(productid) AS productid, count(*) AS fact_rows,
       count(DISTINCT linetotal) AS distinct_linetotals
FROM order_product_fact GROUP BY order_product_sk HAVING count(*) >= 2""")

ORDER_SUBTOTAL_MISMATCH_SQL = _with("""
SELECT * FROM (
  SELECT h.salesorderid, h.subtotal, CAST(coalesce(l.total, 0) AS DECIMAL(28,4)) AS lines_total,
         CAST(h.subtotal - coalesce(l.total, 0) AS DECIMAL(29,4)) AS difference,
         coalesce(l.n, 0) AS line_rows
  FROM (SELECT DISTINCT salesorderid, subtotal FROM clean_orderheader) h
  LEFT JOIN (SELECT salesorderid, sum(linetotal) AS total, count(*) AS n FROM clean_orderdetail GROUP BY salesorderid) l
    ON h.salesorderid = l.salesorderid)
WHERE abs(difference) > 0.005""")

LINETOTAL_MISMATCH_SQL = _with("""
SELECT salesorderdetailid, salesorderid, orderqty, unitprice, unitpricediscount, linetotal, expected_linetotal,
       CAST(linetotal - expected_linetotal AS DECIMAL(19,4)) AS difference
FROM (SELECT *, CAST(orderqty * unitprice * (1 - unitpricediscount) AS DECIMAL(18,4)) AS expected_linetotal
      FROM clean_orderdetail WHERE unitprice IS NOT NULL)
WHERE linetotal IS DISTINCT FROM expected_linetotal""")

CUSTOMER_QUALITY_REPORT_SQL = _with("""
SELECT rule, action, violations, input_rows, output_rows FROM (
  SELECT count(*) AS input_rows,
         count(*) FILTER (WHERE customerid IS NULL) AS v_id,
         count(*) FILTER (WHERE emailaddress IS NULL) AS v_email,
         count(*) FILTER (WHERE customerid IS NOT NULL) AS output_rows
  FROM clean_customer) s,
LATERAL (VALUES ('customerid_not_null', 'drop', s.v_id), ('email_present', 'warn', s.v_email)) r(rule, action, violations)""")

ORDER_FACT_QUALITY_REPORT_SQL = _with("""
SELECT rule, 'drop' AS action, violations, joined_rows, kept_rows FROM (
  SELECT count(*) AS joined_rows,
         count(*) FILTER (WHERE NOT coalesce(orderqty > 0, false)) AS v1,
         count(*) FILTER (WHERE NOT coalesce(unitprice >= 0, false)) AS v2,
         count(*) FILTER (WHERE NOT coalesce(linetotal >= 0, false)) AS v3,
         count(*) FILTER (WHERE salesorderid IS NULL) AS v4,
         count(*) FILTER (WHERE productid IS NULL) AS v5,
         (SELECT count(*) FROM order_product_fact) AS kept_rows
  FROM order_line_pairs) s,
LATERAL (VALUES ('valid_orderqty', s.v1), ('valid_unitprice', s.v2), ('valid_linetotal', s.v3),
                ('salesorderid_not_null', s.v4), ('productid_not_null', s.v5)) r(rule, violations)""")

BRONZE_HIGH_WATER_MARKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max(modifieddate) AS high_water_mark, "
    f"count(*) FILTER (WHERE modifieddate IS NULL) AS null_cursor_rows, count(*) AS total_rows FROM {t}"
    for t in (
        "bronze_productcategory", "bronze_product", "bronze_customer", "bronze_address",
        "bronze_customeraddress", "bronze_orderheader", "bronze_orderdetail",
    )
)

# Natural key of each bronze table, as in ``orderly.sources.bronze``.
_KEYS = {
    "bronze_productcategory": ["ProductCategoryID"],
    "bronze_product": ["ProductID"],
    "bronze_customer": ["CustomerID"],
    "bronze_address": ["AddressID"],
    "bronze_customeraddress": ["CustomerID", "AddressID"],
    "bronze_orderheader": ["SalesOrderID"],
    "bronze_orderdetail": ["SalesOrderDetailID"],
}


def _duplicate_profile(table: str, keys: list[str]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    no_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name,
  (SELECT count(*) FROM {table}) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM {table} WHERE {any_null}) AS null_key_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {table} WHERE {no_null})) AS key_values,
  (SELECT count(*) FROM (SELECT {key_list} FROM (SELECT DISTINCT * FROM {table}) WHERE {no_null}
                         GROUP BY {key_list} HAVING count(*) >= 2)) AS versioned_keys"""


ENTITY_DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(_duplicate_profile(t, k) for t, k in _KEYS.items())

# Columns of the bronze tables, as (name, is_text), in source order.
BRONZE_COLUMNS = {
    "bronze_productcategory": [
        ("ProductCategoryID", False), ("ParentProductCategoryID", False), ("Name", True),
        ("rowguid", True), ("ModifiedDate", False)],
    "bronze_product": [
        ("ProductID", False), ("Name", True), ("ProductNumber", True), ("Color", True),
        ("StandardCost", False), ("ListPrice", False), ("Size", True), ("Weight", False),
        ("ProductCategoryID", False), ("SellStartDate", False), ("SellEndDate", False),
        ("rowguid", True), ("ModifiedDate", False)],
    "bronze_customer": [
        ("CustomerID", False), ("Title", True), ("FirstName", True), ("MiddleName", True),
        ("LastName", True), ("CompanyName", True), ("EmailAddress", True), ("Phone", True),
        ("rowguid", True), ("ModifiedDate", False)],
    "bronze_address": [
        ("AddressID", False), ("AddressLine1", True), ("AddressLine2", True), ("City", True),
        ("StateProvince", True), ("CountryRegion", True), ("PostalCode", True), ("rowguid", True),
        ("ModifiedDate", False)],
    "bronze_customeraddress": [
        ("CustomerID", False), ("AddressID", False), ("AddressType", True), ("rowguid", True),
        ("ModifiedDate", False)],
    "bronze_orderheader": [
        ("SalesOrderID", False), ("RevisionNumber", False), ("OrderDate", False), ("DueDate", False),
        ("ShipDate", True), ("Status", False), ("OnlineOrderFlag", False), ("SalesOrderNumber", True),
        ("PurchaseOrderNumber", True), ("AccountNumber", True), ("CustomerID", False),
        ("ShipToAddressID", False), ("BillToAddressID", False), ("ShipMethod", True),
        ("SubTotal", False), ("TaxAmt", False), ("Freight", False), ("TotalDue", False),
        ("Comment", True), ("rowguid", True), ("ModifiedDate", False)],
    "bronze_orderdetail": [
        ("SalesOrderID", False), ("SalesOrderDetailID", False), ("OrderQty", False),
        ("ProductID", False), ("UnitPrice", False), ("UnitPriceDiscount", False),
        ("LineTotal", False), ("rowguid", True), ("ModifiedDate", False)],
}


def _column_profile(table: str, column: str, is_text: bool) -> str:
    if is_text:
        text = (
            f"count(*) FILTER (WHERE \"{column}\" = '') AS empty_count, "
            f"count(*) FILTER (WHERE \"{column}\" <> '' AND trim(\"{column}\", ' ') = '') AS blank_count, "
            f"count(*) FILTER (WHERE starts_with(\"{column}\", ' ') OR ends_with(\"{column}\", ' ')) AS padded_count"
        )
    else:
        text = "CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS blank_count, CAST(NULL AS BIGINT) AS padded_count"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows, "
        f"count(*) FILTER (WHERE \"{column}\" IS NULL) AS null_count, {text} FROM {table}"
    )


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _column_profile(t, c, text) for t, cols in BRONZE_COLUMNS.items() for c, text in cols
)
