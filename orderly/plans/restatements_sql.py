"""Reference SQL (DuckDB dialect) for revenue as reported: every close computed
anew from the rows known by then."""

MONTHLY_REVENUE_AS_REPORTED_SQL = """
WITH header AS (SELECT *, date_trunc('month', timezone('UTC', ModifiedDate)) AS known FROM bronze_orderheader),
line AS (SELECT *, date_trunc('month', timezone('UTC', ModifiedDate)) AS known FROM bronze_orderdetail),
closes AS (SELECT DISTINCT known AS close_month FROM (SELECT known FROM header UNION ALL SELECT known FROM line)
           WHERE known IS NOT NULL),
h AS (SELECT * FROM closes JOIN header ON known <= close_month QUALIFY row_number() OVER (
        PARTITION BY close_month, SalesOrderID ORDER BY RevisionNumber DESC, ModifiedDate DESC, rowguid DESC) = 1),
d AS (SELECT * FROM closes JOIN line ON known <= close_month QUALIFY row_number() OVER (
        PARTITION BY close_month, SalesOrderDetailID ORDER BY ModifiedDate DESC, rowguid DESC) = 1),
sums AS (
  SELECT date_trunc('month', timezone('UTC', OrderDate)) AS order_month, h.close_month, sum(LineTotal) AS revenue,
         sum(CASE WHEN Status = 6 THEN LineTotal ELSE 0 END) AS cancelled
  FROM h JOIN d ON h.SalesOrderID = d.SalesOrderID AND h.close_month = d.close_month
  WHERE OrderQty > 0 AND UnitPrice >= 0 AND LineTotal >= 0 AND ProductID IS NOT NULL
  GROUP BY ALL),
filled AS (
  SELECT f.order_month, c.close_month, coalesce(revenue, 0) AS revenue, coalesce(cancelled, 0) AS cancelled
  FROM (SELECT order_month, min(close_month) AS first FROM sums GROUP BY 1) f
  JOIN closes c ON c.close_month >= f.first
  LEFT JOIN sums s ON s.order_month = f.order_month AND s.close_month = c.close_month)
SELECT CAST(order_month AS DATE) AS order_month, CAST(close_month AS DATE) AS close_month,
       CAST(revenue AS DECIMAL(28,4)) AS revenue, CAST(cancelled AS DECIMAL(28,4)) AS cancelled_revenue,
       CAST(revenue - coalesce(lag(revenue) OVER (PARTITION BY order_month ORDER BY close_month), 0)
            AS DECIMAL(28,4)) AS change
FROM filled
"""
