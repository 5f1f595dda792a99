"""Restartable streaming job that adds recommendations to each session record.

read stream -> drop replayed records -> decode -> enrich -> foreachBatch:
score the batch's distinct user profiles against the item vectors (exact
top-k needs ranking, which a streaming plan cannot do) and attach the
precomputed nearest-item list of one browsed product -> JSON files by arrival
hour.

Each micro-batch is written under its own ``batch_id=N`` folder with mode
overwrite, so a batch re-run after a failure replaces its own output instead
of adding to it; the checkpoint records which batches are done, so a restart
neither loses nor repeats records.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import recommend as rec
from cartwheel.operators import sessions as ops
from cartwheel.session import use_utc
from cartwheel.streaming.sessions import DELIVERED_SCHEMA, HOUR_FOLDERS, _hour_parts, by_folder, read_records

RECOMMENDED_SCHEMA = (DELIVERED_SCHEMA
                      + ", recommended_items array<struct<id:string,score:double>>"
                      + ", similar_items struct<product_code:string,"
                        "similar_items:array<struct<id:string,distance:double>>>")


def start_recommendation_job(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                             model: rec.UserModel, items: DataFrame, similar_lists: DataFrame,
                             k: int = 5, seed: int = 42, available_now: bool = True,
                             processing_time: str = "60 seconds", max_files_per_trigger: int = 64):
    """Start the query; ``model``, ``items`` and ``similar_lists`` should be
    materialized tables so batches do not recompute them."""
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    enriched = ops.enrich(ops.decode(ops.distinct_records(read_records(spark, source, max_files_per_trigger))))
    enriched = enriched.select(*ops.ENRICHED_COLUMNS, "arrival_ts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept on disk: otherwise each use would decode the records and drop replays again.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            out = rec.recommend_sessions(batch, model, items, similar_lists, k, seed)
            out = by_folder(_hour_parts(out).drop("arrival_ts"), HOUR_FOLDERS)
            (out.write.mode("overwrite").option("ignoreNullFields", "false").partitionBy(*HOUR_FOLDERS)
             .json(f"{output_dir}/recommendations/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    w = (enriched.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def read_recommended(spark: SparkSession, output_dir: str) -> DataFrame:
    return (spark.read.schema(RECOMMENDED_SCHEMA).json(f"{output_dir}/recommendations")
            .select(*ops.ENRICHED_COLUMNS, "recommended_items", "similar_items"))
