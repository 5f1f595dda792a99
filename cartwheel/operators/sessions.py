"""Session-stream transforms shared by the batch queries and the streaming job.

Pipeline: distinct records -> decode -> classify (valid or a reject reason)
-> enrich -> route.  Each function is a projection over its input, so the
same plan runs on a static table or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import sessions as fs

RECORD_KEY = ["shard_id", "sequence_number"]
DECODED_COLUMNS = ["shard_id", "sequence_number", "arrival_ts", "session_id", "customer_number",
                   "city", "country", "credit_limit", "browse_history"]
ENRICHED_COLUMNS = ["shard_id", "sequence_number", "session_id", "customer_number", "city", "country",
                    "credit_limit", "browse_history", "processing_timestamp",
                    "overall_product_quantity", "overall_in_shopping_cart", "total_different_products"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (shard_id, sequence_number); replays are identical copies."""
    return records.dropDuplicates(RECORD_KEY)


def judge(records: DataFrame) -> DataFrame:
    """Adds ``json`` (the JSON object as a variant, or null) and ``reason`` (null for a
    valid session, else why it is rejected).

    Each record is parsed once: a later filter is never merged into an exploded column,
    while it would repeat the parsing in place of each mention of a plain one."""
    d = records.select("*", F.explode(F.array(fs.json_object(F.col("data")))).alias("json"))
    reason = (F.when(F.col("json").isNull(), F.lit("undecodable"))
              .when(fs.missing_required(F.col("json")), F.lit("missing_field"))
              .when(fs.bad_quantity(fs.quantities(F.col("json"))), F.lit("bad_quantity")))
    return d.select("*", F.explode(F.array(reason)).alias("reason"))


def decode(records: DataFrame) -> DataFrame:
    """Judged records with the typed ``s`` struct, also computed once."""
    return judge(records).select("*", F.explode(F.array(fs.parse_session(F.col("json")))).alias("s"))


def decoded_sessions(decoded: DataFrame) -> DataFrame:
    return (decoded.filter(F.col("json").isNotNull())
            .select("shard_id", "sequence_number", "arrival_ts", "s.*")
            .select(*DECODED_COLUMNS))


def enrich(decoded: DataFrame, now=None) -> DataFrame:
    """Valid sessions with processing time and the three history counts."""
    v = decoded.filter(F.col("reason").isNull())
    h = F.col("s.browse_history")
    return v.select(
        "shard_id", "sequence_number", "arrival_ts", "data", "json", "s.*",
        (now if now is not None else F.current_timestamp()).alias("processing_timestamp"),
        fs.total_quantity(h).alias("overall_product_quantity"),
        fs.cart_quantity(h).alias("overall_in_shopping_cart"),
        fs.product_count(h).alias("total_different_products"))


def rejects(decoded: DataFrame, *more: str) -> DataFrame:
    return (decoded.filter(F.col("reason").isNotNull())
            .select("shard_id", "sequence_number", "reason", "data", *more))


def distinct_rejects(records: DataFrame) -> DataFrame:
    """The rejects among raw records, replays once.

    Records are judged before replays are dropped, so only rejected payloads are shuffled."""
    d = judge(records)
    data = F.when(F.col("reason").isNotNull(), F.col("data")).alias("data")
    return rejects(distinct_records(d.select(*RECORD_KEY, "reason", data)))


def with_route(enriched: DataFrame, home: str = "USA") -> DataFrame:
    return enriched.withColumn("route", fs.route(F.col("country"), home))


def publish(enriched: DataFrame, home: str = "USA") -> DataFrame:
    """Messages for the destination streams: key = session id, value = the whole
    decoded object (unknown fields included, nulls kept) plus the processing
    time as ISO-8601 text and the three counts."""
    added = ["processing_timestamp", *fs.COUNT_FIELDS]
    original = F.map_filter(F.try_variant_get(F.col("json"), "$", "map<string,variant>"),
                            lambda k, v: ~k.isin(*added))
    extra = F.create_map(
        F.lit("processing_timestamp"),
        F.parse_json(F.concat(F.lit('"'), fs.iso_timestamp(F.col("processing_timestamp")), F.lit('"'))),
        *[x for c in fs.COUNT_FIELDS for x in (F.lit(c), F.parse_json(F.col(c).cast("string")))])
    value = F.to_json(F.map_concat(original, extra), {"ignoreNullFields": "false"})
    return enriched.select("shard_id", "sequence_number", F.col("session_id").alias("message_key"),
                           fs.route(F.col("country"), home).alias("route"), value.alias("value"))


def picked_product_code(seed: int = 42):
    """One browsed product code per session, chosen by a hash of the session id
    and the seed, so a replayed or re-ordered record picks the same one; null
    for an empty history."""
    h = F.col("browse_history")
    n = F.size(h)
    item = F.when(n > 0, F.get(h, fs.pick_index(F.col("session_id"), n, seed).cast("int")))
    return item["product_code"]


def pick_history_item(enriched: DataFrame, seed: int = 42) -> DataFrame:
    return enriched.select("shard_id", "sequence_number", "session_id",
                           picked_product_code(seed).alias("product_code"))


DEMAND = ["sessions", "quantity", "cart_quantity"]


def product_demand(enriched: DataFrame) -> DataFrame:
    """Per arrival hour (UTC) and browsed product: sessions that name it, and the
    quantities browsed and put in the cart."""
    return (enriched.select(F.date_trunc("hour", "arrival_ts").alias("hour"),
                            F.explode(fs.product_entries(F.col("browse_history"))).alias("e"))
            .select("hour", "e.*").groupBy("hour", "product_code").agg(*[F.sum(c).alias(c) for c in DEMAND]))


def hourly_delivery(decoded: DataFrame, home: str = "USA") -> DataFrame:
    """Delivered records per destination and arrival hour (UTC); rejects count
    under 'errors'."""
    dest = (F.when(F.col("reason").isNotNull(), F.lit("errors"))
            .otherwise(fs.route(F.col("s.country"), home)))
    return (decoded.select(dest.alias("route"), F.date_trunc("hour", "arrival_ts").alias("delivery_hour"))
            .groupBy("route", "delivery_hour").agg(F.count(F.lit(1)).alias("records")))
