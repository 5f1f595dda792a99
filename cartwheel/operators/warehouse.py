"""Sales star schema and the sales reports built on it.

Inputs are the raw order tables: customers, products, product lines, order
headers and order lines.  Text keys are used byte for byte (no trimming or case
folding), money stays exact decimal, and every join is an equi-join that
Catalyst plans; dimension sides are broadcast only after a size check.

Shape of the big joins: order lines are reduced by their join key first
(map-side partial aggregation), so the shuffle moves one row per order or per
(order, product) instead of one per line, and the order-header join reuses the
hash partitioning of that aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.joins import top_k

CUSTOMER_DIM_COLUMNS = ["customerNumber", "customerName", "contactLastName", "contactFirstName",
                        "phone", "addressLine1", "addressLine2", "creditLimit"]
LOCATION_COLUMNS = ["postalCode", "city", "state", "country"]


def line_amount(quantity: str = "quantityOrdered", price: str = "priceEach") -> Column:
    """quantity * unit price, exact: int x decimal(10,2) -> decimal(21,2)."""
    return F.col(quantity) * F.col(price)


def dim_customers(customers: DataFrame) -> DataFrame:
    return customers.select(*CUSTOMER_DIM_COLUMNS)


def dim_products(products: DataFrame, product_lines: DataFrame) -> DataFrame:
    lines = product_lines.select("productLine", F.col("textDescription").alias("productLineDescription"))
    return (products.join(lines, "productLine", "left")
            .select("productCode", "productName", "productLine", "productScale", "productVendor",
                    "productDescription", "productLineDescription"))


def dim_locations(customers: DataFrame) -> DataFrame:
    """Distinct (postalCode, city, state, country); distinct treats nulls as equal."""
    return customers.select(*LOCATION_COLUMNS).distinct()


def fact_orders(orders: DataFrame, lines: DataFrame, products: DataFrame,
                customers: DataFrame) -> DataFrame:
    """One row per (order, line); an order without lines keeps one row of null measures."""
    o = orders.select("orderNumber", "customerNumber", "orderDate", "requiredDate", "shippedDate",
                      "status", "comments")
    l = lines.select("orderNumber", "orderLineNumber", "productCode", "quantityOrdered", "priceEach")
    p = products.select("productCode", "buyPrice", "MSRP")
    c = customers.select("customerNumber", "postalCode")
    return (o.join(l, "orderNumber", "left")
            .join(p, "productCode", "left")
            .join(c, "customerNumber", "left")
            .select("orderLineNumber", "orderNumber", "customerNumber", "postalCode", "productCode",
                    "orderDate", "requiredDate", "shippedDate", "status", "comments",
                    "quantityOrdered", "priceEach", line_amount().alias("orderAmount"),
                    "buyPrice", "MSRP"))


ORDER_COLUMNS = ["customerNumber", "orderDate", "requiredDate", "shippedDate", "status", "comments"]


def changed_orders(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with its ``change`` since the fact was written: new, changed or same."""
    known = fact.select("orderNumber", F.struct(*ORDER_COLUMNS).alias("_before")).dropDuplicates(["orderNumber"])
    change = (F.when(F.col("_before").isNull(), "new")
              .when(F.col("_before").eqNullSafe(F.struct(*ORDER_COLUMNS)), "same").otherwise("changed"))
    return orders.join(known, "orderNumber", "left").select("orderNumber", change.alias("change"))


def _order_totals(lines: DataFrame) -> DataFrame:
    """Sum of line amounts per order (partial aggregation before any shuffle)."""
    return lines.groupBy("orderNumber").agg(F.sum(line_amount()).alias("amount"))


def sales_by_country(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line of an existing order of an existing customer counts once for
    that customer's country."""
    per_order = _order_totals(lines).join(orders.select("orderNumber", "customerNumber"), "orderNumber")
    per_customer = per_order.groupBy("customerNumber").agg(F.sum("amount").alias("amount"))
    c = customers.select("customerNumber", "country")
    return (per_customer.join(c, "customerNumber")
            .groupBy("country").agg(F.sum("amount").cast("decimal(31,2)").alias("total_sales")))


def sales_by_country_legacy(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """The original report's figure: locations are joined on postal code alone,
    once into the fact and once into the report.

    For a postal code p with k(p) locations, n(p, c) of them in country c, and
    S(p) the sales of customers at p, country c receives sum_p S(p) * k(p) * n(p, c).
    Sales are reduced to one row per postal code before meeting the location
    counts, so no line is ever multiplied out into rows.
    """
    per_order = _order_totals(lines).join(orders.select("orderNumber", "customerNumber"), "orderNumber")
    per_customer = per_order.groupBy("customerNumber").agg(F.sum("amount").alias("amount"))
    c = customers.select("customerNumber", "postalCode").filter(F.col("postalCode").isNotNull())
    per_code = (per_customer.join(c, "customerNumber")
                .groupBy("postalCode").agg(F.sum("amount").alias("amount")))
    locs = dim_locations(customers).filter(F.col("postalCode").isNotNull())
    n_pc = locs.groupBy("postalCode", "country").agg(F.count(F.lit(1)).alias("n"))
    k_p = locs.groupBy("postalCode").agg(F.count(F.lit(1)).alias("k"))
    weights = n_pc.join(k_p, "postalCode").select(
        "postalCode", "country", (F.col("n") * F.col("k")).cast("decimal(20,0)").alias("w"))
    return (per_code.join(weights, "postalCode")
            .groupBy("country")
            .agg(F.sum(F.col("amount") * F.col("w")).cast("decimal(38,2)").alias("total_sales")))


def top_countries_by_sales(sales: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_k(sales, n, [F.col("total_sales").desc(), F.col("country").asc()])
    return ranked.select("rank", "country", "total_sales")


def _known_lines(orders: DataFrame, lines: DataFrame, products: DataFrame,
                 customers: DataFrame, order_cols: list[str], product_cols: list[str],
                 customer_cols: list[str]) -> DataFrame:
    """Lines whose order, customer and product all exist, with requested attributes."""
    o = orders.select("orderNumber", "customerNumber", *order_cols)
    p = products.select("productCode", *product_cols)
    c = customers.select("customerNumber", *customer_cols)
    l = lines.select("orderNumber", "productCode", line_amount().alias("amount"))
    return l.join(p, "productCode").join(o, "orderNumber").join(c, "customerNumber")


def sales_detail(orders: DataFrame, lines: DataFrame, products: DataFrame,
                 customers: DataFrame) -> DataFrame:
    """Sales by (orderDate, productLine, productName, country): the dashboard base."""
    # Reduce lines to (order, product) first: the header join then moves one row
    # per pair, and a hot product is already collapsed map-side.
    l = (lines.groupBy("orderNumber", "productCode")
         .agg(F.sum(line_amount()).alias("amount")))
    o = orders.select("orderNumber", "customerNumber", "orderDate")
    p = products.select("productCode", "productLine", "productName")
    c = customers.select("customerNumber", "country")
    return (l.join(o, "orderNumber").join(p, "productCode").join(c, "customerNumber")
            .groupBy("orderDate", "productLine", "productName", "country")
            .agg(F.sum("amount").cast("decimal(31,2)").alias("total_sales")))


def regroup_sales(detail: DataFrame, keys: list[str]) -> DataFrame:
    """Sum a sales table again at a coarser grain."""
    return detail.groupBy(*keys).agg(F.sum("total_sales").cast("decimal(31,2)").alias("total_sales"))


def sales_by_line_and_country(orders: DataFrame, lines: DataFrame, products: DataFrame,
                              customers: DataFrame) -> DataFrame:
    l = (lines.groupBy("orderNumber", "productCode")
         .agg(F.sum(line_amount()).alias("amount")))
    o = orders.select("orderNumber", "customerNumber")
    p = products.select("productCode", "productLine")
    c = customers.select("customerNumber", "country")
    return (l.join(o, "orderNumber").join(p, "productCode").join(c, "customerNumber")
            .groupBy("productLine", "country")
            .agg(F.sum("amount").cast("decimal(31,2)").alias("total_sales")))


def date_bounds(orders: DataFrame) -> DataFrame:
    return orders.agg(F.min("orderDate").alias("first_order_date"),
                      F.max("orderDate").alias("last_order_date"),
                      F.count(F.lit(1)).alias("orders"))


def top_products_in_range(orders: DataFrame, lines: DataFrame, products: DataFrame,
                          customers: DataFrame, start_date=None, end_date=None,
                          country: str = "ALL", product_line: str = "ALL",
                          top_n: int = 5) -> DataFrame:
    """Top N product names by sales, with optional date, country and line filters.

    Filters on orders, products and customers are applied to those inputs, so
    they reach the Parquet scans; lines are then semi-filtered by the joins.
    """
    if not 1 <= int(top_n) <= 10:
        raise ValueError("top_n must be between 1 and 10")
    o = orders.select("orderNumber", "customerNumber", "orderDate")
    if start_date is None or end_date is None:
        b = date_bounds(orders).first()
        start_date = b["first_order_date"] if start_date is None else start_date
        end_date = b["last_order_date"] if end_date is None else end_date
    o = o.filter(F.col("orderDate").between(F.lit(start_date).cast("date"),
                                            F.lit(end_date).cast("date")))
    p = products.select("productCode", "productLine", "productName")
    if product_line != "ALL":
        p = p.filter(F.col("productLine") == F.lit(product_line))
    c = customers.select("customerNumber", "country")
    if country != "ALL":
        c = c.filter(F.col("country") == F.lit(country))
    l = (lines.groupBy("orderNumber", "productCode").agg(F.sum(line_amount()).alias("amount")))
    sales = (l.join(o, "orderNumber").join(p, "productCode")
             .join(c.select("customerNumber"), "customerNumber")
             .groupBy("productName").agg(F.sum("amount").cast("decimal(31,2)").alias("total_sales")))
    ranked = top_k(sales, int(top_n), [F.col("total_sales").desc(), F.col("productName").asc()])
    return ranked.select("rank", "productName", "total_sales")


def filter_values(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sorted distinct report filter values: countries and product lines."""
    from pyspark.sql import Window
    vals = (customers.select(F.lit("country").alias("kind"), F.col("country").alias("value"))
            .filter(F.col("value").isNotNull()).distinct()
            .unionByName(products.select(F.lit("product_line").alias("kind"),
                                         F.col("productLine").alias("value"))
                         .filter(F.col("value").isNotNull()).distinct()))
    w = Window.partitionBy("kind").orderBy("value")
    return vals.select("kind", F.row_number().over(w).cast("int").alias("position"), "value")
