"""Relational questions over the order tables: grouped summaries, many-to-many
counts, top-k pairs, outer matches, SQL text over named frames and statement
edits of a small table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.operators.joins import top_k
from cartwheel.operators.warehouse import line_amount


def group_summary(df: DataFrame, key: str, value: str, prefix: str, count_name: str) -> DataFrame:
    """count, max, min, sum and mean of ``value`` per ``key``."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.max(value).alias(f"max_{prefix}"),
                 F.min(value).alias(f"min_{prefix}"),
                 F.sum(value).alias(f"sum_{prefix}"))
            .withColumn(f"avg_{prefix}",
                        F.col(f"sum_{prefix}").cast("double") / F.col(count_name).cast("double")))


def customers_per_line(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct customers and linked line rows per product line.

    Two-phase: lines are counted per (order, product), joined to the order and
    product, counted per (line, customer), and only then per line; the distinct
    count never needs a set of customers in one place.
    """
    pairs = lines.groupBy("orderNumber", "productCode").agg(F.count(F.lit(1)).alias("n"))
    linked = (pairs.join(orders.select("orderNumber", "customerNumber"), "orderNumber")
              .join(products.select("productCode", "productLine"), "productCode"))
    per_cust = linked.groupBy("productLine", "customerNumber").agg(F.sum("n").alias("n"))
    return per_cust.groupBy("productLine").agg(F.count(F.lit(1)).alias("customers"),
                                               F.sum("n").cast("bigint").alias("lines"))


def revenue_by_customer_and_line(lines: DataFrame, orders: DataFrame, products: DataFrame,
                                 customers: DataFrame, k: int = 10) -> DataFrame:
    per_pair = (lines.groupBy("orderNumber", "productCode").agg(F.sum(line_amount()).alias("amount"))
                .join(orders.select("orderNumber", "customerNumber"), "orderNumber")
                .join(products.select("productCode", "productLine"), "productCode")
                .join(customers.select("customerNumber"), "customerNumber")
                .groupBy("customerNumber", "productLine")
                .agg(F.sum("amount").cast("decimal(31,2)").alias("revenue")))
    best = top_k(per_pair, k, [F.col("revenue").desc(), F.col("customerNumber").asc(),
                               F.col("productLine").asc()])
    # Only k rows remain; the name lookup is a join against them.
    names = customers.select("customerNumber", "customerName")
    return (best.join(names, "customerNumber", "left")
            .select("rank", "customerNumber", "customerName", "productLine", "revenue"))


def buyers_of_top_products(lines: DataFrame, orders: DataFrame, products: DataFrame,
                           customers: DataFrame, n: int = 10) -> DataFrame:
    revenue = (lines.join(products.select("productCode"), "productCode")
               .groupBy("productCode").agg(F.sum(line_amount()).alias("revenue")))
    top = top_k(revenue, n, [F.col("revenue").desc(), F.col("productCode").asc()]).select("productCode")
    # ``top`` holds at most n rows, so broadcasting it is bounded by construction.
    hits = (lines.join(F.broadcast(top), "productCode", "left_semi")
            .select("orderNumber", "productCode").distinct())
    return (hits.join(orders.select("orderNumber", "customerNumber"), "orderNumber")
            .join(customers.select("customerNumber", "customerName"), "customerNumber")
            .select("customerNumber", "customerName", "productCode").distinct())


def order_line_match(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order numbers present on one side only, found with one full outer join of
    per-order line counts and order keys (both shuffled once on orderNumber)."""
    counts = lines.groupBy("orderNumber").agg(F.count(F.lit(1)).alias("lines"))
    keys = orders.select("orderNumber", F.lit(True).alias("_o")).distinct()
    m = counts.join(keys, "orderNumber", "full")
    return (m.filter(F.col("lines").isNull() | F.col("_o").isNull())
            .select("orderNumber",
                    F.when(F.col("_o").isNull(), F.lit("line_only")).otherwise(F.lit("order_only")).alias("side"),
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")))


def sql_over_frames(spark: SparkSession, sql_text: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Run SQL text whose ``{name}`` placeholders stand for the given DataFrames.

    Spark binds the frames for this one statement only, so no temporary views
    are left behind for later statements to pick up by accident.
    """
    return spark.sql(sql_text, **frames)


def apply_statements(table: DataFrame, key: str, inserts=(), updates=(), deletes=(),
                     spark: SparkSession | None = None) -> tuple[DataFrame, DataFrame]:
    """Inserts, then updates, then deletes, in the order given.

    * inserts: dicts of column -> text; unnamed columns stay null; an insert whose
      key is already present (in the table or an earlier insert) fails.
    * updates: (column, value, match): set column to value where key equals
      match exactly, or on every row when match is None.
    * deletes: key values whose rows are removed; None removes nothing.

    Returns (result, failures) where failures lists rejected statements.
    """
    spark = spark or table.sparkSession
    schema: StructType = table.schema
    result = table
    failures = []
    if inserts:
        rows = []
        for i, ins in enumerate(inserts):
            rows.append(tuple([i] + [None if ins.get(f.name) is None else str(ins[f.name])
                                     for f in schema.fields]))
        text_schema = "_stmt int, " + ", ".join(f"`{f.name}` string" for f in schema.fields)
        new = spark.createDataFrame(rows, text_schema)
        new = new.select("_stmt", *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                                    for f in schema.fields])
        # Only the statement list (a parameter, not table data) is inspected here.
        seen = set()
        dup_stmts = set()
        for i, ins in enumerate(inserts):
            k = ins.get(key)
            if k in seen:
                dup_stmts.add(i)
            seen.add(k)
        existing = table.select(key).join(new.select(key), key, "left_semi").distinct()
        clash = new.join(existing, key, "left_semi").select("_stmt")
        bad = clash.unionByName(spark.createDataFrame([(i,) for i in sorted(dup_stmts)], "_stmt int")).distinct()
        good = new.join(bad, "_stmt", "left_anti").drop("_stmt")
        failures.append(bad.select(F.lit("insert").alias("statement"), F.col("_stmt").alias("index"),
                                   F.lit("key exists").alias("reason")))
        result = result.unionByName(good)
    for col, value, match in updates:
        dtype = schema[col].dataType
        newval = F.lit(value).cast(dtype) if value is not None else F.lit(None).cast(dtype)
        cond = F.lit(True) if match is None else (F.col(key) == F.lit(match))
        result = result.withColumn(col, F.when(F.coalesce(cond, F.lit(False)), newval).otherwise(F.col(col)))
    dels = [d for d in deletes if d is not None]
    if dels:
        result = result.filter(~F.coalesce(F.col(key).isin(dels), F.lit(False)))
    fail_schema = "statement string, index int, reason string"
    fails = failures[0] if failures else spark.createDataFrame([], fail_schema)
    return result.select(*schema.fieldNames()), fails
