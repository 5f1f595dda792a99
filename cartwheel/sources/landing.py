"""Landing-bucket inventory from an object version listing.

The listing has one row per object version: key, version_id, is_latest,
last_modified, size, is_delete_marker, etag.  Everything here is one grouped
aggregation per key (partial aggregation map-side), so a key with very many
versions never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_objects(versions: DataFrame) -> DataFrame:
    """Latest version of every key that has one, with the key's version count."""
    return _latest_rows(versions).drop("etag")


def _latest_rows(versions: DataFrame) -> DataFrame:
    v = versions.select("key", "version_id", "is_latest", "last_modified", "size",
                        "is_delete_marker", "etag")
    latest = F.struct("version_id", "last_modified", "size", "is_delete_marker", "etag")
    # Among rows flagged latest, a deterministic pick (newest, then version id).
    order = F.when(F.col("is_latest"), F.struct("last_modified", "version_id"))
    agg = (v.groupBy("key")
           .agg(F.count(F.lit(1)).alias("versions"),
                F.max_by(latest, order).alias("l"),
                F.max(F.col("is_latest").cast("int")).alias("has_latest")))
    return (agg.filter(F.col("has_latest") == 1)
            .select("key", "l.version_id", "l.last_modified", "l.size", "l.is_delete_marker",
                    "l.etag", "versions"))


def live_objects(versions: DataFrame, prefix: str = "") -> DataFrame:
    """Keys whose latest row is not a delete marker, optionally under a prefix.

    The prefix test is applied to the listing before aggregation, so it reaches
    the Parquet scan as a pushed StringStartsWith filter.
    """
    v = versions
    if prefix:
        v = v.filter(F.col("key").startswith(prefix))
    return _latest_rows(v).filter(~F.col("is_delete_marker"))


def prefix_inventory(versions: DataFrame, prefix: str = "landing/") -> DataFrame:
    return live_objects(versions, prefix).select("key", "size", "last_modified", "etag")


_SEGMENT = r"(?:^|/){name}=(-?[0-9]+)/"


def hour_partitions(versions: DataFrame, root: str = "landing/sessions/") -> DataFrame:
    """Hour partition folders (``year=/month=/day=/hour=`` segments) under a root,
    with the number and bytes of live objects directly inside each folder."""
    live = live_objects(versions, root)
    folder = F.regexp_extract(F.col("key"), r"^(.*/)", 1)
    parts = {n: F.regexp_extract(F.col("folder"), _SEGMENT.format(name=n), 1)
             for n in ("year", "month", "day", "hour")}
    f = live.select(folder.alias("folder"), "size").filter(F.col("folder") != "")
    for n, e in parts.items():
        f = f.withColumn(n, e)
    f = f.filter(" AND ".join(f"{n} != ''" for n in parts))
    for n in parts:
        f = f.withColumn(n, F.col(n).cast("int"))
    return (f.groupBy("folder", "year", "month", "day", "hour")
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes")))
