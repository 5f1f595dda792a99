"""JSON documents and sparse item tables on files.

* ``read_json_documents``: one JSON object per line, or (``multi_line``) one
  pretty-printed object or array per file.  Without a schema Spark infers the
  union of all attributes, so items with different attributes share one
  table and an absent attribute reads as null.  ``exact_numbers`` infers
  decimals instead of doubles, so '19.99' stays 19.99.
* ``write_json_documents``: JSON lines, nulls kept when asked.
* ``append_documents``: bag union of documents whose fields differ.
* ``floats_to_decimal``: every float or double column to an exact decimal by
  way of its text, the way a document store wants numbers; rows that don't fit apart.
* ``typed_documents``: rows as typed JSON objects with exact numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from cartwheel.functions.documents import typed_row


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str | None = None,
                        multi_line: bool = False, exact_numbers: bool = True) -> DataFrame:
    reader = spark.read.option("multiLine", multi_line).option("prefersDecimal", exact_numbers)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_documents(df: DataFrame, path: str, keep_nulls: bool = False, partition_by=()) -> None:
    w = df.write.mode("overwrite").option("ignoreNullFields", not keep_nulls)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def append_documents(*frames: DataFrame) -> DataFrame:
    """Union by column name; a column missing on one side is null there; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _floats(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (FloatType, DoubleType))]


def _split(df: DataFrame, fits: Column) -> tuple[DataFrame, DataFrame]:
    return df.filter(fits), df.filter(~fits)


def floats_to_decimal(df: DataFrame, precision: int = 38, scale: int = 10) -> tuple[DataFrame, DataFrame]:
    """Top-level float and double columns as ``decimal(precision, scale)``, through their
    text (0.1 stays 0.1, not 0.1000000000000000055...).

    Returns the converted rows, and unchanged those with a number that doesn't fit:
    too many digits on either side of the point, NaN or an infinity.
    """
    exact = {c: F.col(f"`{c}`").cast("string").try_cast(f"decimal({precision},{scale})") for c in _floats(df)}
    kinds = {c: df.schema[c].dataType for c in exact}
    fits = reduce(lambda a, b: a & b, [F.col(f"`{c}`").eqNullSafe(d.cast(kinds[c])) for c, d in exact.items()], F.lit(True))
    good, rejected = _split(df, fits)
    return good.withColumns(exact), rejected


def typed_documents(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Each row as a typed document: ``item_key`` with the key columns and ``item`` with all.

    Returns the documents, and unchanged the rows that hold NaN or an infinity.
    """
    finite = [F.col(f"`{c}`").isNull() | ~(F.isnan(f"`{c}`") | (F.abs(f"`{c}`") == float("inf"))) for c in _floats(df)]
    good, rejected = _split(df, reduce(lambda a, b: a & b, finite, F.lit(True)))
    return good.select(typed_row(df.select(*key).schema).alias("item_key"), typed_row(df.schema).alias("item")), rejected
