"""The fields found in JSON texts, with the types of their values."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructType

# What a parsed value is called; integers and other numbers are told apart by how they are written.
_TYPES = {str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null", list: "array", dict: "object"}


def _fields(text: str) -> list[tuple[str, str]]:
    """Every path and type of one JSON object, each once."""
    # Only the type of a number counts, so long ones aren't read.
    found, waiting = set(), [("", json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0.5))]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, _TYPES[type(v)]) for p, v in inner)
        waiting += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return sorted(found)


@pandas_udf(ArrayType(StructType().add("path", StringType()).add("type", StringType())))
def fields(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [{"path": p, "type": kind} for p, kind in _fields(t)])


def crawl(records: DataFrame, text: str, seen: str) -> DataFrame:
    """One row per path and type: how many records hold it and when it was first ``seen``.

    ``text`` names a column of JSON objects; rows where it is null add nothing."""
    return (records.filter(F.col(text).isNotNull()).select(F.col(seen).alias("seen"), F.explode(fields(text)).alias("f"))
            .groupBy("f.path", "f.type").agg(F.count("*").alias("records"), F.min("seen").alias("first_seen")))


def register(found: DataFrame, table: str, output_dir: str) -> DataFrame:
    """Keep the fields of the first crawl as a catalog table; return what differs from it.

    ``found`` is a finished crawl.  Later crawls leave the table as it is: fields that are new
    or gone are appended to ``output_dir``/changes with the time of the crawl.
    """
    spark = found.sparkSession
    if not spark.catalog.tableExists(table):
        found.write.option("path", f"{output_dir}/schema").saveAsTable(table)
    known, now = spark.table(table).select("path", "type"), found.select("path", "type")
    changes = (now.exceptAll(known).withColumn("change", F.lit("new"))
               .unionByName(known.exceptAll(now).withColumn("change", F.lit("gone")))
               .withColumn("crawled_at", F.current_timestamp()))
    changes.write.mode("append").parquet(f"{output_dir}/changes")
    return spark.read.parquet(f"{output_dir}/changes")
