"""Which browsing session led to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.sessions import products_shown
from cartwheel.operators.warehouse import line_amount


def credited_sessions(sessions: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row for each product of an order whose customer had seen it in a session before.

    Credit goes to the customer's last session up to the order's day that shows the product.
    Only the last session of each day can win, so sessions are reduced to one row per
    customer, product and day while they are shuffled.  Those rows and the purchases are then
    sorted together, and each purchase takes the session just before it: a
    customer with very many of both costs their sum, not their product.
    """
    shown = (sessions.filter(F.col("customer_number").isNotNull())
             .select(F.col("customer_number").alias("customerNumber"), F.to_date("arrival_ts").alias("day"), "arrival_ts",
                     "sequence_number", "shard_id", F.explode(products_shown(F.col("browse_history"))).alias("p"))
             .groupBy("customerNumber", F.col("p.product_code").alias("productCode"), "day")
             .agg(F.max(F.struct("arrival_ts", "sequence_number", "shard_id", "p.in_cart")).alias("session")))
    sales = lines.groupBy("orderNumber", "productCode").agg(F.sum(line_amount()).cast("decimal(31,2)").alias("sales"))
    bought = sales.join(orders.select("orderNumber", "customerNumber", F.col("orderDate").alias("day")), "orderNumber")
    # On one day, sessions come before purchases.
    in_order = (Window.partitionBy("customerNumber", "productCode").orderBy("day", F.col("orderNumber").isNotNull())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (shown.unionByName(bought, allowMissingColumns=True)
            .withColumn("session", F.last("session", ignorenulls=True).over(in_order))
            .filter("orderNumber is not null and session is not null")
            .select("orderNumber", "productCode", "session.shard_id", "session.sequence_number",
                    F.date_diff("day", F.to_date("session.arrival_ts")).alias("days_between"), "session.in_cart", "sales"))
