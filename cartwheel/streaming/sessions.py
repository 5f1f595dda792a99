"""Restartable Structured Streaming job for the session stream.

read stream (earliest first) -> drop replayed records -> decode -> enrich ->
route -> JSON files per route and arrival hour; rejects with their raw payload
go to an ``errors`` folder.

One query writes both.  Each micro-batch is decoded once, kept on disk while its
sessions and rejects are written, and has ``batch_id=N`` folders of its own: a batch
that is repeated after a failure overwrites them, so a stop at any point followed by a
restart neither loses nor repeats a record.  Replays are removed with
``dropDuplicates`` on (shard_id, sequence_number) held in the state store; no watermark
is applied, because a late record (arrival time before earlier ones) must still be
delivered.  The state therefore grows with the number of distinct records; the RocksDB
state store keeps it on local disk of the executors and in the checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators import sessions as ops
from cartwheel.session import use_utc

RECORD_SCHEMA = ("shard_id string, sequence_number string, partition_key string, "
                 "arrival_ts timestamp, data string")
DELIVERED_SCHEMA = (
    "shard_id string, sequence_number string, session_id string, customer_number bigint, "
    "city string, country string, credit_limit decimal(10,2), "
    "browse_history array<struct<product_code:string,quantity:string,in_shopping_cart:boolean>>, "
    "processing_timestamp timestamp, overall_product_quantity bigint, "
    "overall_in_shopping_cart bigint, total_different_products int")
HOUR_FOLDERS = ["year", "month", "day", "hour"]


def read_records(spark: SparkSession, source: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Stream the record Parquet files from the oldest one.

    ``source`` is a folder of Parquet files, or one Parquet file, in which case
    its folder is watched for that file name only.
    """
    import os
    reader = (spark.readStream.schema(RECORD_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if os.path.isfile(source):
        return reader.option("pathGlobFilter", os.path.basename(source)).parquet(os.path.dirname(source))
    return reader.parquet(source)


def _hour_parts(df: DataFrame) -> DataFrame:
    ts = F.col("arrival_ts")
    return df.select("*", F.year(ts).alias("year"), F.format_string("%02d", F.month(ts)).alias("month"),
                     F.format_string("%02d", F.dayofmonth(ts)).alias("day"),
                     F.format_string("%02d", F.hour(ts)).alias("hour"))


def by_folder(df: DataFrame, folders: list[str], files_per_folder: int = 2) -> DataFrame:
    """Group rows by output folder before a partitioned write, so each folder
    gets at most ``files_per_folder`` files per batch instead of one per task.
    The salt (a hash of the record key) keeps one busy folder from landing in
    a single task."""
    salt = F.pmod(F.xxhash64("shard_id", "sequence_number"), F.lit(files_per_folder))
    return df.repartition(*[F.col(c) for c in folders], salt)


def start_session_job(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                      home: str = "USA", available_now: bool = True,
                      processing_time: str = "60 seconds", max_files_per_trigger: int = 64,
                      files_per_folder: int = 2) -> StreamingQuery:
    """Start the query that delivers sessions and rejects."""
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    decoded = ops.decode(ops.distinct_records(read_records(spark, source_dir, max_files_per_trigger)))

    def write(df: DataFrame, path: str, parts: list[str]) -> None:
        (by_folder(_hour_parts(df).drop("arrival_ts"), parts, files_per_folder).write.mode("overwrite")
         .option("ignoreNullFields", "false").partitionBy(*parts).json(path))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            good = ops.with_route(ops.enrich(batch), home)
            write(good.select(*ops.ENRICHED_COLUMNS, "route", "arrival_ts"), f"{output_dir}/sessions/batch_id={batch_id}",
                  ["route", *HOUR_FOLDERS])
            write(ops.rejects(batch, "arrival_ts"), f"{output_dir}/errors/batch_id={batch_id}", HOUR_FOLDERS)
        finally:
            batch.unpersist()

    w = decoded.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint_dir)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)).start()


def run_until_caught_up(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                        home: str = "USA") -> None:
    """Process everything available now and stop (a restartable batch run)."""
    start_session_job(spark, source_dir, output_dir, checkpoint_dir, home, available_now=True).awaitTermination()


def read_delivered(spark: SparkSession, output_dir: str) -> DataFrame:
    """Delivered sessions with their route, all batches together."""
    df = spark.read.schema(DELIVERED_SCHEMA + ", route string").json(f"{output_dir}/sessions")
    return df.select(*ops.ENRICHED_COLUMNS, "route")


def read_rejected(spark: SparkSession, output_dir: str) -> DataFrame:
    return (spark.read.schema("shard_id string, sequence_number string, reason string, data string")
            .json(f"{output_dir}/errors"))
