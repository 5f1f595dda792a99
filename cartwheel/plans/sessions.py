"""Session-stream queries, ``fn(spark, data_dir, ...)``.

The batch queries run the same transforms as the streaming job over the
whole ``session_records`` table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.sessions import json_text
from cartwheel.operators import json_fields
from cartwheel.operators import sessions as ops
from cartwheel.operators.attribution import credited_sessions
from cartwheel.operators.profiles import profiles
from cartwheel.session import checkpoint_root, scratch_path, use_utc
from cartwheel.sources.tables import read_table, table_path
from cartwheel.streaming import demand
from cartwheel.streaming import sessions as stream


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return ops.decode(ops.distinct_records(read_table(spark, base, "session_records")))


def session_decode(spark: SparkSession, base: str) -> DataFrame:
    return ops.decoded_sessions(_decoded(spark, base))


def session_enrich(spark: SparkSession, base: str) -> DataFrame:
    return ops.enrich(_decoded(spark, base)).select(*ops.ENRICHED_COLUMNS)


def session_route(spark: SparkSession, base: str, home: str = "USA") -> DataFrame:
    return (ops.with_route(ops.enrich(_decoded(spark, base)), home)
            .select("shard_id", "sequence_number", "session_id", "route"))


def session_rejects(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return ops.distinct_rejects(read_table(spark, base, "session_records"))


def session_hourly_delivery(spark: SparkSession, base: str, home: str = "USA") -> DataFrame:
    return ops.hourly_delivery(_decoded(spark, base), home)


def session_publish(spark: SparkSession, base: str, home: str = "USA") -> DataFrame:
    return ops.publish(ops.enrich(_decoded(spark, base)), home)


def pick_history_item(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return ops.pick_history_item(ops.enrich(_decoded(spark, base)), seed)


def session_stream_job(spark: SparkSession, base: str, output_dir: str | None = None,
                       checkpoint_dir: str | None = None, home: str = "USA") -> DataFrame:
    """Run the streaming job over everything available and return what it delivered.

    Rerunning with the same folders resumes from the checkpoint: nothing is
    delivered twice and nothing is skipped.
    """
    checkpoint_root(spark)
    out = output_dir or scratch_path(spark, "session_delivery")
    ckpt = checkpoint_dir or f"{out}/_checkpoints"
    stream.run_until_caught_up(spark, table_path(base, "session_records"), out, ckpt, home)
    return stream.read_delivered(spark, out)


def session_product_demand(spark: SparkSession, base: str, output_dir: str | None = None,
                           checkpoint_dir: str | None = None) -> DataFrame:
    """Hourly demand for each product, from a stream over everything available.

    Rerunning with the same folders adds only records that are new.
    """
    out = output_dir or scratch_path(spark, "product_demand")
    ckpt = checkpoint_dir or f"{out}/_checkpoints"
    demand.start_demand_job(spark, table_path(base, "session_records"), out, ckpt).awaitTermination()
    return demand.read_demand(spark, out)


def customer_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer: orders, ratings and browsing sessions."""
    return profiles(read_table(spark, base, "shop_customers"), read_table(spark, base, "order_headers"),
                    read_table(spark, base, "order_lines"), read_table(spark, base, "product_ratings"),
                    ops.enrich(_decoded(spark, base)))


def purchase_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each purchased product with the session that showed it last before the order."""
    return credited_sessions(ops.enrich(_decoded(spark, base)), read_table(spark, base, "order_headers"),
                             read_table(spark, base, "order_lines"))


def session_schema_crawl(spark: SparkSession, base: str, table: str = "session_fields", output_dir: str | None = None) -> DataFrame:
    """Fields and types of the landed records.

    The first crawl registers them as ``table``; later ones log what differs from it."""
    use_utc(spark)
    records = ops.distinct_records(read_table(spark, base, "session_records"))
    found = json_fields.crawl(records.select("arrival_ts", json_text(F.col("data")).alias("text")), "text", "arrival_ts")
    out = output_dir or scratch_path(spark, "session_fields")
    found = found.checkpoint()
    json_fields.register(found, table, out)
    return found


def normalize_payloads(batch: pd.DataFrame) -> pd.DataFrame:
    """Example record function: unwrap base64 payloads so every record is plain
    JSON text; other records pass through unchanged."""
    import base64
    import binascii

    def one(x: str) -> str:
        if x is None or x.lstrip().startswith("{"):
            return x
        try:
            return base64.b64decode(x, validate=True).decode("utf-8")
        except (binascii.Error, UnicodeDecodeError, ValueError):
            return x
    return batch.assign(data=batch["data"].map(one))


def record_transform(records: DataFrame, fn=normalize_payloads) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of (recordId, data) records.

    ``fn`` takes and returns a pandas DataFrame with the same rows; every output
    record carries result 'Ok'.  A function that drops or adds rows fails the
    task, since delivery expects exactly one output per input.
    """
    def run(batches):
        for b in batches:
            out = fn(b[["recordId", "data"]].copy())
            if len(out) != len(b):
                raise ValueError("record function must return one record per input")
            yield pd.DataFrame({"recordId": out["recordId"].values, "result": "Ok",
                                "data": out["data"].values})
    return records.mapInPandas(run, "recordId string, result string, data string")


def record_transform_hook(spark: SparkSession, base: str, fn=normalize_payloads) -> DataFrame:
    recs = read_table(spark, base, "session_records").select(
        F.concat_ws(":", "shard_id", "sequence_number").alias("recordId"), "data")
    return record_transform(recs, fn)


