"""Rule checks on the order tables: declared NOT NULL, length and key rules, and
the declared foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import quality as q
from cartwheel.sources.tables import read_table

# Declared rules of the customer table: required columns and VARCHAR sizes.
CUSTOMER_NOT_NULL = ["customerNumber", "customerName", "contactLastName", "contactFirstName",
                     "phone", "addressLine1", "city", "country"]
CUSTOMER_MAX_LENGTHS = {"customerName": 50, "contactLastName": 50, "contactFirstName": 50,
                        "phone": 50, "addressLine1": 50, "addressLine2": 50, "city": 50,
                        "state": 50, "country": 50, "postalCode": 15}


def customer_constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "shop_customers")
    return q.rule_violations(c, ["customerNumber"], CUSTOMER_NOT_NULL, CUSTOMER_MAX_LENGTHS,
                             ["customerNumber"])


def order_line_key_violations(spark: SparkSession, base: str) -> DataFrame:
    return q.key_violations(read_table(spark, base, "order_lines"), ["orderNumber", "productCode"])


def foreign_key_orphans(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table(spark, base, "order_lines")
    orders = read_table(spark, base, "order_headers")
    products = read_table(spark, base, "products")
    plines = read_table(spark, base, "product_lines")
    customers = read_table(spark, base, "shop_customers")
    parts = [
        q.orphans(lines, "orderNumber", orders, "orderNumber", "order_lines.orderNumber"),
        q.orphans(lines, "productCode", products, "productCode", "order_lines.productCode"),
        q.orphans(orders, "customerNumber", customers, "customerNumber", "order_headers.customerNumber"),
        q.orphans(products, "productLine", plines, "productLine", "products.productLine"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CUSTOMER_CONSTRAINT_VIOLATIONS_SQL = """
WITH checks AS (
  SELECT customerNumber, 'not_null:customerNumber' AS rule FROM shop_customers WHERE customerNumber IS NULL
  UNION ALL SELECT customerNumber, 'not_null:customerName' FROM shop_customers WHERE customerName IS NULL
  UNION ALL SELECT customerNumber, 'not_null:contactLastName' FROM shop_customers WHERE contactLastName IS NULL
  UNION ALL SELECT customerNumber, 'not_null:contactFirstName' FROM shop_customers WHERE contactFirstName IS NULL
  UNION ALL SELECT customerNumber, 'not_null:phone' FROM shop_customers WHERE phone IS NULL
  UNION ALL SELECT customerNumber, 'not_null:addressLine1' FROM shop_customers WHERE addressLine1 IS NULL
  UNION ALL SELECT customerNumber, 'not_null:city' FROM shop_customers WHERE city IS NULL
  UNION ALL SELECT customerNumber, 'not_null:country' FROM shop_customers WHERE country IS NULL
  UNION ALL SELECT customerNumber, 'length:customerName' FROM shop_customers WHERE length(customerName) > 50
  UNION ALL SELECT customerNumber, 'length:contactLastName' FROM shop_customers WHERE length(contactLastName) > 50
  UNION ALL SELECT customerNumber, 'length:contactFirstName' FROM shop_customers WHERE length(contactFirstName) > 50
  UNION ALL SELECT customerNumber, 'length:phone' FROM shop_customers WHERE length(phone) > 50
  UNION ALL SELECT customerNumber, 'length:addressLine1' FROM shop_customers WHERE length(addressLine1) > 50
  UNION ALL SELECT customerNumber, 'length:addressLine2' FROM shop_customers WHERE length(addressLine2) > 50
  UNION ALL SELECT customerNumber, 'length:city' FROM shop_customers WHERE length(city) > 50
  UNION ALL SELECT customerNumber, 'length:state' FROM shop_customers WHERE length(state) > 50
  UNION ALL SELECT customerNumber, 'length:country' FROM shop_customers WHERE length(country) > 50
  UNION ALL SELECT customerNumber, 'length:postalCode' FROM shop_customers WHERE length(postalCode) > 15
  UNION ALL SELECT customerNumber, 'duplicate_key' FROM shop_customers
    WHERE customerNumber IN (SELECT customerNumber FROM shop_customers GROUP BY 1 HAVING COUNT(*) > 1)
)
SELECT customerNumber, rule FROM checks
"""

ORDER_LINE_KEY_VIOLATIONS_SQL = """
SELECT orderNumber, productCode, COUNT(*) AS rows,
       COUNT(DISTINCT (orderNumber, productCode, quantityOrdered, priceEach, orderLineNumber)) AS distinct_rows
FROM order_lines GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'order_lines.orderNumber' AS reference, CAST(orderNumber AS VARCHAR) AS value, COUNT(*) AS rows
FROM order_lines WHERE orderNumber IS NOT NULL
  AND orderNumber NOT IN (SELECT orderNumber FROM order_headers WHERE orderNumber IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'order_lines.productCode', productCode, COUNT(*)
FROM order_lines WHERE productCode IS NOT NULL
  AND productCode NOT IN (SELECT productCode FROM products WHERE productCode IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'order_headers.customerNumber', CAST(customerNumber AS VARCHAR), COUNT(*)
FROM order_headers WHERE customerNumber IS NOT NULL
  AND customerNumber NOT IN (SELECT customerNumber FROM shop_customers WHERE customerNumber IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'products.productLine', productLine, COUNT(*)
FROM products WHERE productLine IS NOT NULL
  AND productLine NOT IN (SELECT productLine FROM product_lines WHERE productLine IS NOT NULL) GROUP BY 1, 2
"""
