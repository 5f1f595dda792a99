"""Reading the raw Parquet tables of a data folder (one file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Whole-table Parquet scan.  Callers select columns and filter right after, so
    Catalyst prunes the read schema and pushes predicates into the scan."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


def discover_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Register partition folders added under a table's location since it was
    written, and report columns the files hold that the table does not.

    New partitions are added to the catalog (``recoverPartitions``); a changed
    file schema is only reported (column, type), never applied.
    """
    from pyspark.sql import functions as F

    spark.catalog.recoverPartitions(table)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(F.col("col_name") == "Location").first()
    known = {f.name for f in spark.table(table).schema.fields}
    files = spark.read.option("mergeSchema", "true").parquet(location["data_type"]).schema
    extra = [(f.name, f.dataType.simpleString()) for f in files.fields if f.name not in known]
    return spark.createDataFrame(extra, "column string, type string")


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """Whole-table JDBC read, split into ``partitions`` range queries on a
    numeric ``partition_column`` so executors read in parallel; without one the
    table is read by a single task."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
