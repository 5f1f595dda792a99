"""Customer profiles from several fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.warehouse import line_amount


def profiles(customers: DataFrame, orders: DataFrame, lines: DataFrame, ratings: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per customer with what they ordered, rated and browsed.

    Every fact table is reduced to one row per customer before it meets the others, so no
    row of one multiplies those of another, and a customer with very many rows is
    added up before the shuffle.  Counts and sums are 0 where a customer has no rows;
    the last order date and the mean rating are null.
    """
    amounts = lines.groupBy("orderNumber").agg(F.sum(line_amount()).alias("amount"))
    ordered = (orders.select("orderNumber", "customerNumber", "orderDate").join(amounts, "orderNumber", "left")
               .groupBy("customerNumber").agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"),
                                              F.max("orderDate").alias("last_order_date")))
    rated = ratings.groupBy("customerNumber").agg(F.count("productRating").alias("ratings"),
                                                  F.avg("productRating").alias("mean_rating"))
    browsed = (sessions.groupBy(F.col("customer_number").alias("customerNumber"))
               .agg(F.count("*").alias("sessions"), F.sum("overall_in_shopping_cart").alias("cart_quantity")))
    joined = customers.select("customerNumber")
    for facts in (ordered, rated, browsed):
        joined = joined.join(facts, "customerNumber", "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return joined.select("customerNumber", zero("orders"), F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)").alias("revenue"),
                         "last_order_date", zero("ratings"), "mean_rating", zero("sessions"), zero("cart_quantity"))
