"""Restartable streaming job that adds up the demand for each product by hour.

read stream -> drop replayed records -> decode -> add up the batch by arrival hour and
product -> one folder for each batch.

Sums of different batches can be added, so a batch writes only what its own records
add.  A record may come any time late: it counts in the hour of its arrival time, and no
hour is ever closed.  The state store holds the keys of known records, no sums.  A batch
that is repeated after a failure overwrites its own ``batch_id=N`` folder, so nothing
is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators import sessions as ops
from cartwheel.session import use_utc
from cartwheel.streaming.sessions import read_records

DEMAND_SCHEMA = "hour timestamp, product_code string, sessions bigint, quantity bigint, cart_quantity bigint"


def start_demand_job(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str, available_now: bool = True,
                     processing_time: str = "60 seconds", max_files_per_trigger: int = 64) -> StreamingQuery:
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    sessions = ops.enrich(ops.decode(ops.distinct_records(read_records(spark, source, max_files_per_trigger))))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ops.product_demand(batch).write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    w = (sessions.select("arrival_ts", "browse_history").writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint_dir))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)).start()


def read_demand(spark: SparkSession, output_dir: str) -> DataFrame:
    """The demand from all batches so far."""
    batches = spark.read.schema(DEMAND_SCHEMA).parquet(output_dir)
    return batches.groupBy("hour", "product_code").agg(*[F.sum(c).alias(c) for c in ops.DEMAND])
