"""Relational queries over the order tables, ``fn(spark, data_dir, ...)``."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import relational as rel
from cartwheel.session import scratch_path
from cartwheel.sources.tables import read_table


def product_line_summary(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "products")
    return (rel.group_summary(p, "productLine", "MSRP", "msrp", "products")
            .select("productLine", "products", "max_msrp", "min_msrp", "sum_msrp", "avg_msrp"))


def customers_per_product_line(spark: SparkSession, base: str) -> DataFrame:
    return rel.customers_per_line(read_table(spark, base, "order_lines"),
                                  read_table(spark, base, "order_headers"),
                                  read_table(spark, base, "products"))


def revenue_by_customer_and_line(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return rel.revenue_by_customer_and_line(read_table(spark, base, "order_lines"),
                                            read_table(spark, base, "order_headers"),
                                            read_table(spark, base, "products"),
                                            read_table(spark, base, "shop_customers"), k)


def buyers_of_top_products(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return rel.buyers_of_top_products(read_table(spark, base, "order_lines"),
                                      read_table(spark, base, "order_headers"),
                                      read_table(spark, base, "products"),
                                      read_table(spark, base, "shop_customers"), n)


def order_line_match(spark: SparkSession, base: str) -> DataFrame:
    return rel.order_line_match(read_table(spark, base, "order_headers"),
                                read_table(spark, base, "order_lines"))


# An analyst's question in plain SQL: monthly sales and buyers per country,
# written with common table expressions over the four order tables.
MONTHLY_COUNTRY_SALES_SQL_TEXT = """
WITH known_lines AS (
  SELECT o.orderNumber, o.customerNumber, o.orderDate,
         d.quantityOrdered * d.priceEach AS amount
  FROM {order_lines} d
  JOIN {order_headers} o ON d.orderNumber = o.orderNumber
  JOIN {products} p ON d.productCode = p.productCode
),
by_month AS (
  SELECT c.country, date_trunc('MONTH', k.orderDate) AS month,
         SUM(k.amount) AS total_sales,
         COUNT(DISTINCT k.orderNumber) AS orders,
         COUNT(DISTINCT k.customerNumber) AS buyers
  FROM known_lines k JOIN {shop_customers} c ON k.customerNumber = c.customerNumber
  GROUP BY c.country, date_trunc('MONTH', k.orderDate)
)
SELECT country, CAST(month AS DATE) AS month, total_sales, orders, buyers FROM by_month
"""


def ad_hoc_sql_over_tables(spark: SparkSession, base: str,
                           sql_text: str = MONTHLY_COUNTRY_SALES_SQL_TEXT) -> DataFrame:
    frames = {n: read_table(spark, base, n)
              for n in ("shop_customers", "products", "order_headers", "order_lines")}
    return rel.sql_over_frames(spark, sql_text, frames)


def product_line_edits(spark: SparkSession, base: str, inserts=(), updates=(), deletes=(),
                       output_root: str | None = None) -> DataFrame:
    """Apply the statements and write the result as a new version folder.

    The source table is never modified: each call writes
    ``output_root/version=<utc millis>-<id>/`` plus a ``failed`` folder listing
    rejected statements, and returns the new version as read back.
    """
    table = read_table(spark, base, "product_lines")
    result, failed = rel.apply_statements(table, "productLine", inserts, updates, deletes, spark)
    root = output_root or scratch_path(spark, "product_lines")
    version = f"{root.rstrip('/')}/version={int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    result.write.mode("errorifexists").parquet(f"{version}/table")
    failed.write.mode("errorifexists").parquet(f"{version}/failed")
    return spark.read.parquet(f"{version}/table")


PRODUCT_LINE_SUMMARY_SQL = """
SELECT productLine, COUNT(*) AS products, MAX(MSRP) AS max_msrp, MIN(MSRP) AS min_msrp,
       CAST(SUM(MSRP) AS DECIMAL(20,2)) AS sum_msrp,
       CAST(SUM(MSRP) AS DOUBLE) / COUNT(*) AS avg_msrp
FROM products GROUP BY productLine
"""

CUSTOMERS_PER_PRODUCT_LINE_SQL = """
SELECT p.productLine, COUNT(DISTINCT o.customerNumber) AS customers, COUNT(*) AS lines
FROM order_lines d
JOIN order_headers o ON d.orderNumber = o.orderNumber
JOIN products p ON d.productCode = p.productCode
GROUP BY p.productLine
"""

REVENUE_BY_CUSTOMER_AND_LINE_SQL = """
WITH r AS (
  SELECT o.customerNumber, p.productLine,
         CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(31,2)) AS revenue
  FROM order_lines d
  JOIN order_headers o ON d.orderNumber = o.orderNumber
  JOIN products p ON d.productCode = p.productCode
  JOIN shop_customers c ON o.customerNumber = c.customerNumber
  GROUP BY 1, 2
), top AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, customerNumber, productLine) AS rank FROM r
)
SELECT CAST(t.rank AS INTEGER) AS rank, t.customerNumber, c.customerName, t.productLine, t.revenue
FROM top t LEFT JOIN shop_customers c ON t.customerNumber = c.customerNumber
WHERE t.rank <= 10
"""

BUYERS_OF_TOP_PRODUCTS_SQL = """
WITH rev AS (
  SELECT d.productCode, SUM(d.quantityOrdered * d.priceEach) AS revenue
  FROM order_lines d JOIN products p ON d.productCode = p.productCode
  GROUP BY d.productCode
), top AS (
  SELECT productCode FROM rev ORDER BY revenue DESC, productCode LIMIT 10
)
SELECT DISTINCT c.customerNumber, c.customerName, d.productCode
FROM order_lines d
JOIN top t ON d.productCode = t.productCode
JOIN order_headers o ON d.orderNumber = o.orderNumber
JOIN shop_customers c ON o.customerNumber = c.customerNumber
"""

ORDER_LINE_MATCH_SQL = """
SELECT o.orderNumber, 'order_only' AS side, CAST(0 AS BIGINT) AS lines
FROM (SELECT DISTINCT orderNumber FROM order_headers) o
WHERE o.orderNumber NOT IN (SELECT orderNumber FROM order_lines WHERE orderNumber IS NOT NULL)
UNION ALL
SELECT d.orderNumber, 'line_only', COUNT(*)
FROM order_lines d
WHERE d.orderNumber NOT IN (SELECT orderNumber FROM order_headers WHERE orderNumber IS NOT NULL)
GROUP BY d.orderNumber
"""
