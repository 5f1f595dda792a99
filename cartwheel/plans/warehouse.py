"""Sales warehouse queries and the star-schema job, each ``fn(spark, data_dir, ...)``.

``data_dir`` holds the raw tables (``shop_customers``, ``products``,
``product_lines``, ``order_headers``, ``order_lines``) as Parquet.  The SQL
constants state the same results in plain SQL over tables of those names; the
tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import warehouse as wh
from cartwheel.session import checkpoint_root, scratch_path
from cartwheel.sources.tables import read_table


def _inputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {
        "customers": read_table(spark, base, "shop_customers"),
        "products": read_table(spark, base, "products"),
        "product_lines": read_table(spark, base, "product_lines"),
        "orders": read_table(spark, base, "order_headers"),
        "lines": read_table(spark, base, "order_lines"),
    }


def dim_customers(spark: SparkSession, base: str) -> DataFrame:
    return wh.dim_customers(read_table(spark, base, "shop_customers"))


def dim_products(spark: SparkSession, base: str) -> DataFrame:
    return wh.dim_products(read_table(spark, base, "products"),
                           read_table(spark, base, "product_lines"))


def dim_locations(spark: SparkSession, base: str) -> DataFrame:
    return wh.dim_locations(read_table(spark, base, "shop_customers"))


def fact_orders(spark: SparkSession, base: str) -> DataFrame:
    t = _inputs(spark, base)
    return wh.fact_orders(t["orders"], t["lines"], t["products"], t["customers"])


def sales_by_country(spark: SparkSession, base: str) -> DataFrame:
    t = _inputs(spark, base)
    return wh.sales_by_country(t["orders"], t["lines"], t["customers"])


def sales_by_country_legacy(spark: SparkSession, base: str) -> DataFrame:
    t = _inputs(spark, base)
    return wh.sales_by_country_legacy(t["orders"], t["lines"], t["customers"])


def top_countries_by_sales(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return wh.top_countries_by_sales(sales_by_country(spark, base), n)


def sales_detail(spark: SparkSession, base: str) -> DataFrame:
    t = _inputs(spark, base)
    return wh.sales_detail(t["orders"], t["lines"], t["products"], t["customers"])


def sales_by_line_and_country(spark: SparkSession, base: str) -> DataFrame:
    t = _inputs(spark, base)
    return wh.sales_by_line_and_country(t["orders"], t["lines"], t["products"], t["customers"])


def top_products_in_range(spark: SparkSession, base: str, start_date=None, end_date=None,
                          country: str = "ALL", product_line: str = "ALL",
                          top_n: int = 5) -> DataFrame:
    t = _inputs(spark, base)
    return wh.top_products_in_range(t["orders"], t["lines"], t["products"], t["customers"],
                                    start_date, end_date, country, product_line, top_n)


def report_date_bounds(spark: SparkSession, base: str) -> DataFrame:
    return wh.date_bounds(read_table(spark, base, "order_headers"))


def report_filter_values(spark: SparkSession, base: str) -> DataFrame:
    return wh.filter_values(read_table(spark, base, "shop_customers"),
                            read_table(spark, base, "products"))


def star_schema_job(spark: SparkSession, base: str, database: str = "default",
                    output_dir: str | None = None) -> DataFrame:
    """Build the four star tables from one read of the inputs and write them.

    Each table is written as Snappy Parquet and registered as ``database.name``;
    a rerun overwrites the earlier table.  The tables are external at
    ``output_dir/name``; without ``output_dir`` a new folder below the shared
    checkpoint root is used, so no run depends on leftovers of another.
    Returns a manifest of (table_name, row_count) read back from the written data.
    """
    t = _inputs(spark, base)
    built = {
        "dim_customers": wh.dim_customers(t["customers"]),
        "dim_products": wh.dim_products(t["products"], t["product_lines"]),
        "dim_locations": wh.dim_locations(t["customers"]),
        "fact_orders": wh.fact_orders(t["orders"], t["lines"], t["products"], t["customers"]),
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    out = output_dir or scratch_path(spark, "star_schema")
    rows = []
    for name, df in built.items():
        w = (df.write.mode("overwrite").format("parquet").option("compression", "snappy")
             .option("path", f"{out.rstrip('/')}/{name}"))
        w.saveAsTable(f"`{database}`.`{name}`")
        rows.append((name, spark.table(f"`{database}`.`{name}`").count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _write_fact(fact: DataFrame, path: str, orders_per_folder: int) -> None:
    """Replace the folders that ``fact`` has rows for.  An order never leaves its folder."""
    folder = F.floor(F.col("orderNumber") / orders_per_folder)
    (fact.withColumn("order_block", folder).hint("rebalance", "order_block").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("order_block").parquet(path))


def refresh_fact(spark: SparkSession, t: dict[str, DataFrame], path: str, orders_per_folder: int = 100_000) -> None:
    """Bring the order fact at ``path`` up to date with the order tables ``t``.

    Only orders that are new or whose header changed are joined again, and only the
    folders that hold them are written; without such orders nothing is.
    """
    checkpoint_root(spark)
    fact = spark.read.parquet(path)
    stale = wh.changed_orders(fact, t["orders"]).filter("change != 'same'").select("orderNumber").checkpoint()
    if stale.isEmpty():
        return
    folders = stale.select(F.floor(F.col("orderNumber") / orders_per_folder).alias("order_block")).distinct()
    kept = fact.join(folders, "order_block", "left_semi").join(stale, "orderNumber", "left_anti").drop("order_block")
    fresh = wh.fact_orders(t["orders"].join(stale, "orderNumber", "left_semi"), t["lines"], t["products"], t["customers"])
    # Written elsewhere first: these folders are read and replaced.
    _write_fact(kept.unionByName(fresh).checkpoint(), path, orders_per_folder)


def fact_orders_refresh(spark: SparkSession, base: str, cut: str = "2024-12-31", output_dir: str | None = None) -> DataFrame:
    """Load the order fact as the tables stood at the end of day ``cut``, then refresh it.

    Orders placed later were unknown then, and those shipped later were in process.
    Returns every order with its change, its rows in the refreshed fact and their total.
    """
    t = _inputs(spark, base)
    shipped_later = F.coalesce(F.col("shippedDate") > F.lit(cut).cast("date"), F.lit(False))
    earlier = (t["orders"].filter(F.col("orderDate") <= F.lit(cut).cast("date"))
               .withColumns({"status": F.when(shipped_later, "In Process").otherwise(F.col("status")),
                             "shippedDate": F.when(~shipped_later, F.col("shippedDate"))}))
    path = output_dir or scratch_path(spark, "fact_orders")
    _write_fact(wh.fact_orders(earlier, t["lines"], t["products"], t["customers"]), path, 100_000)
    changes = wh.changed_orders(spark.read.parquet(path), t["orders"]).checkpoint()
    refresh_fact(spark, t, path)
    totals = (spark.read.parquet(path).groupBy("orderNumber")
              .agg(F.count("*").alias("fact_rows"), F.sum("orderAmount").cast("decimal(31,2)").alias("order_total")))
    return changes.join(totals, "orderNumber")


# --- SQL statements of the same results -------------------------------------------

DIM_CUSTOMERS_SQL = """
SELECT customerNumber, customerName, contactLastName, contactFirstName, phone,
       addressLine1, addressLine2, creditLimit
FROM shop_customers
"""

DIM_PRODUCTS_SQL = """
SELECT p.productCode, p.productName, p.productLine, p.productScale, p.productVendor,
       p.productDescription, l.textDescription AS productLineDescription
FROM products p LEFT JOIN product_lines l ON p.productLine = l.productLine
"""

DIM_LOCATIONS_SQL = """
SELECT DISTINCT postalCode, city, state, country FROM shop_customers
"""

FACT_ORDERS_SQL = """
SELECT d.orderLineNumber, o.orderNumber, o.customerNumber, c.postalCode, d.productCode,
       o.orderDate, o.requiredDate, o.shippedDate, o.status, o.comments,
       d.quantityOrdered, d.priceEach,
       CAST(d.quantityOrdered * d.priceEach AS DECIMAL(21,2)) AS orderAmount,
       p.buyPrice, p.MSRP
FROM order_headers o
LEFT JOIN order_lines d ON o.orderNumber = d.orderNumber
LEFT JOIN products p ON d.productCode = p.productCode
LEFT JOIN shop_customers c ON o.customerNumber = c.customerNumber
"""

SALES_BY_COUNTRY_SQL = """
SELECT c.country, CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(31,2)) AS total_sales
FROM order_lines d
JOIN order_headers o ON d.orderNumber = o.orderNumber
JOIN shop_customers c ON o.customerNumber = c.customerNumber
GROUP BY c.country
"""

SALES_BY_COUNTRY_LEGACY_SQL = """
WITH loc AS (SELECT DISTINCT postalCode, city, state, country FROM shop_customers),
fact AS (
  SELECT c.postalCode, d.quantityOrdered * d.priceEach AS amount
  FROM order_lines d
  JOIN order_headers o ON d.orderNumber = o.orderNumber
  JOIN shop_customers c ON o.customerNumber = c.customerNumber
  JOIN loc l1 ON c.postalCode = l1.postalCode
)
SELECT l2.country, CAST(SUM(f.amount) AS DECIMAL(38,2)) AS total_sales
FROM fact f JOIN loc l2 ON f.postalCode = l2.postalCode
GROUP BY l2.country
"""

TOP_COUNTRIES_BY_SALES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC, country) AS INTEGER) AS rank,
       country, total_sales
FROM ({SALES_BY_COUNTRY_SQL}) s
ORDER BY total_sales DESC, country
LIMIT 10
"""

SALES_DETAIL_SQL = """
SELECT o.orderDate, p.productLine, p.productName, c.country,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(31,2)) AS total_sales
FROM order_lines d
JOIN order_headers o ON d.orderNumber = o.orderNumber
JOIN shop_customers c ON o.customerNumber = c.customerNumber
JOIN products p ON d.productCode = p.productCode
GROUP BY 1, 2, 3, 4
"""

SALES_BY_LINE_AND_COUNTRY_SQL = """
SELECT p.productLine, c.country,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(31,2)) AS total_sales
FROM order_lines d
JOIN order_headers o ON d.orderNumber = o.orderNumber
JOIN shop_customers c ON o.customerNumber = c.customerNumber
JOIN products p ON d.productCode = p.productCode
GROUP BY 1, 2
"""

TOP_PRODUCTS_IN_RANGE_SQL = """
WITH s AS (
  SELECT p.productName, CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(31,2)) AS total_sales
  FROM order_lines d
  JOIN order_headers o ON d.orderNumber = o.orderNumber
  JOIN shop_customers c ON o.customerNumber = c.customerNumber
  JOIN products p ON d.productCode = p.productCode
  GROUP BY p.productName
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC, productName) AS INTEGER) AS rank,
       productName, total_sales
FROM s ORDER BY total_sales DESC, productName LIMIT 5
"""

REPORT_DATE_BOUNDS_SQL = """
SELECT MIN(orderDate) AS first_order_date, MAX(orderDate) AS last_order_date,
       COUNT(*) AS orders
FROM order_headers
"""

REPORT_FILTER_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'country' AS kind, country AS value FROM shop_customers WHERE country IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'product_line' AS kind, productLine AS value FROM products WHERE productLine IS NOT NULL
)
SELECT kind, CAST(ROW_NUMBER() OVER (PARTITION BY kind ORDER BY value) AS INTEGER) AS position, value
FROM v
"""

FACT_ORDERS_REFRESH_SQL = """
SELECT o.orderNumber,
       CASE WHEN o.orderDate > DATE '2024-12-31' THEN 'new' WHEN o.shippedDate > DATE '2024-12-31' THEN 'changed'
            ELSE 'same' END AS change,
       GREATEST(COUNT(d.orderNumber), 1) AS fact_rows,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(31,2)) AS order_total
FROM order_headers o LEFT JOIN order_lines d ON o.orderNumber = d.orderNumber
GROUP BY o.orderNumber, o.orderDate, o.shippedDate
"""
